"""Sample documents so that tokens meet target shares in several dimensions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics.llm.store import written
from wearlytics.llm.words import Words, pieces

DIMENSIONS = ("source", "lang", "topic")
#: Name of the null values in given targets.
NONE = "(none)"
#: Share of the drawn tokens that may be in the wrong group when targets count as met.
#: Without it, one tiny group that can't reach its share would hold all others back.
MISSED = 0.005
TOPICS = 8
TOPIC_WORD_BYTES = 7


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        words = Words(batch.column("text"))
        long = words.end - words.start >= TOPIC_WORD_BYTES
        group = words.text_of[long] * TOPICS + (words.hash[long] % np.uint64(TOPICS)).astype(np.int64)
        counts = np.bincount(group, minlength=batch.num_rows * TOPICS).reshape(-1, TOPICS)
        topic = [f"topic{t}" if n else None for t, n in zip(counts.argmax(1), counts.max(1))]
        yield pa.record_batch(
            [batch.column("doc_id"), batch.column("source"), batch.column("lang"), pa.array(topic, pa.string()),
             pa.array(np.diff(words.first))], ["doc_id", "source", "lang", "topic", "n_tokens"])


def tempered(tokens: np.ndarray, power: float) -> np.ndarray:
    """Target shares between the given ones (power 1) and equal ones (power 0)."""
    raised = np.where(tokens > 0, np.maximum(tokens, 1e-300) ** power, 0)
    return raised / raised.sum()


def rake(tokens: np.ndarray, groups: list[np.ndarray], targets: list[np.ndarray], budget: float,
         steps: int = 500) -> np.ndarray:
    """Sampling rate of each cell by iterative proportional fitting.

    Scales the cells of each group in turn until the expected tokens of every
    dimension's groups match their target shares of ``budget``.  No rate
    exceeds 1, so a scarce cell is taken whole and others make up for it as
    far as the targets allow.
    """
    rate = np.full(len(tokens), min(1.0, budget / max(tokens.sum(), 1)))
    for _ in range(steps):
        before = rate.copy()
        for group, target in zip(groups, targets):
            have = np.bincount(group, rate * tokens, len(target))
            factor = np.divide(target * budget, have, out=np.ones(len(target)), where=have > 0)
            rate = np.minimum(rate * factor[group], 1.0)
        if np.abs(rate - before).max() < 1e-9:
            break
    return rate


def largest_budget(tokens: np.ndarray, groups: list[np.ndarray], targets: list[np.ndarray]) -> float:
    """The most tokens that can be drawn with every dimension's targets still met.

    Targets that contradict each other are missed by any draw; they count as
    met as long as a larger draw misses them by no more than a small one.
    """
    def missed(budget: float) -> float:
        drawn = rake(tokens, groups, targets, budget) * tokens
        return max(np.abs(np.bincount(g, drawn, len(t)) / budget - t).sum() / 2 for g, t in zip(groups, targets))

    low, high = tokens.sum() / 1000, tokens.sum()
    most = missed(low) + MISSED
    if missed(high) <= most:
        return high
    while high - low > tokens.sum() / 1000:
        middle = (low + high) / 2
        low, high = (middle, high) if missed(middle) <= most else (low, middle)
    return low


def _code(value: Column) -> Column:
    """A number for each value, null included."""
    return F.xxhash64(value, value.isNull())


def _target_shares(spark: SparkSession, values: np.ndarray, target: dict[str, float]) -> np.ndarray:
    """The given share of each coded value; values that aren't named get none."""
    named = spark.createDataFrame([(name, float(x)) for name, x in target.items()] + [(None, float(target.get(NONE, 0.0)))],
                                  "name string, share double").select(_code(F.col("name")).alias("code"), "share").toArrow()
    code, share = named["code"].to_numpy(), named["share"].to_numpy()
    order = np.argsort(code)
    place = np.minimum(np.searchsorted(code[order], values), len(code) - 1)
    out = np.where(code[order][place] == values, share[order][place], 0.0)
    return out / max(out.sum(), 1e-300)


def mix_sources(docs: DataFrame, keep: float | None = 0.5, power: float = 0.7,
                targets: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """Sample documents towards target token shares by source, language and topic.

    ``keep`` is the share of all tokens to draw; None draws as many as the
    targets allow.  ``targets`` gives, by
    dimension (source, lang, topic), the wanted share of each value; a
    dimension that it leaves out is evened out by ``power``, from 1 (as it
    is) to 0 (all equal).  A document's topic is the group, of TOPICS groups
    of the vocabulary, that most of its long words are in.

    Returns doc_id, source, lang, topic, ``n_tokens`` (words),
    ``probability`` (its cell's rate) and ``kept``, drawn by a hash of the
    doc_id.  Every value has a share of its own, however many there are; so
    have null values, which ``targets`` calls NONE.  A null text has no tokens
    and is drawn at its cell's rate.  Each row gives one row; rows with one
    doc_id, or none, are drawn alike.  Other columns are ignored.

    Tokens are summed by cell in Spark.  Of each combination of values that
    occurs, four numbers come to the driver, which needs the memory for them.
    """
    sized = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                                F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"))
                    .mapInArrow(_measure, "doc_id long, source string, lang string, topic string, n_tokens long"), "sizes")
    codes = [f"_{d}" for d in DIMENSIONS]
    coded = {f"_{d}": _code(F.col(d)) for d in DIMENSIONS}
    cells = sized.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("n")).select(*(coded[c].alias(c) for c in codes), "n").toArrow()
    tokens = cells["n"].to_numpy().astype(float)
    groups, wanted = [], []
    for d in DIMENSIONS:
        values, group = np.unique(cells[f"_{d}"].to_numpy(), return_inverse=True)
        share = tempered(np.bincount(group, tokens, len(values)), power) if tokens.sum() else np.ones(len(values))
        if targets and d in targets:
            share = _target_shares(docs.sparkSession, values, targets[d])
        groups.append(group)
        wanted.append(share)
    if tokens.sum():
        rate = rake(tokens, groups, wanted, largest_budget(tokens, groups, wanted) if keep is None else keep * tokens.sum())
    else:
        rate = np.full(len(tokens), 1.0 if keep is None else keep)
    rates = written(docs.sparkSession.createDataFrame(cells.select(codes).append_column("probability", pa.array(rate, pa.float64()))),
                    "rates")
    even = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.lit("mix")), F.lit(1 << 52)) / float(1 << 52)
    return (sized.withColumns(coded).join(rates, codes)
            .select("doc_id", *DIMENSIONS, "n_tokens", "probability", (even < F.col("probability")).alias("kept")))
