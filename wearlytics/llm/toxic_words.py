"""Find toxic texts by words and word beginnings that clean texts hardly ever have."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.llm.words import Words, equal_groups, mix, pieces

#: Bytes of the word beginnings that count next to whole words.
BEGINNINGS = (4, 6, 8)
#: A word counts as seen once, and again as seen so many times in one text.
TIMES = (1, 2, 4)
#: Log likelihood ratio that a word needs to be told from chance.
LEAST_EVIDENCE = 12
#: Labelled documents that the model is fitted on, at most.
MAX_LABELLED = 20000


class ToxicWords(NamedTuple):
    """Hashes of the telling words, ascending, their weights by TIMES, and the intercept."""

    key: np.ndarray
    weight: np.ndarray
    base: float

    def found(self, column: pa.Array) -> np.ndarray:
        """Whether each text is more likely toxic than not."""
        score = np.full(len(column), self.base)
        if len(self.key):
            text, word, n = _known(column, self.key)
            for i, times in enumerate(TIMES):
                score += np.bincount(text, self.weight[word, i] * (n >= times), len(column))
        return score > 0


NO_WORDS = ToxicWords(np.zeros(0, np.uint64), np.zeros((0, len(TIMES))), -1.0)


def _keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every word and word beginning, without case and punctuation."""
    words = Words(pc.replace_substring_regex(pc.utf8_lower(column), r"[\p{P}\p{S}]+", " "))
    parts = [words.hash] + [mix(words.span_hash(words.start, np.minimum(words.start + k, words.end)) + np.uint64(k))
                            for k in BEGINNINGS]
    return np.tile(words.text_of, len(parts)), np.concatenate(parts)


def _counted(text: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct keys, with how often it has them."""
    example, of = equal_groups(mix(key + mix(text.astype(np.uint64) + np.uint64(1))))
    return text[example], key[example], np.bincount(of, minlength=len(example))


def _known(column: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place in ``known`` and count of the known keys in each text."""
    text, key = _keys(column)
    place = np.minimum(np.searchsorted(known, key), len(known) - 1)
    hit = known[place] == key
    text, key, n = _counted(text[hit], key[hit])
    return text, np.searchsorted(known, key), n


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["key", *(f"{kind}{times}" for times in TIMES for kind in ("toxic", "clean"))]
    for batch in pieces(batches):
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        text, key, n = _counted(*_keys(batch.column("text")))
        example, of = equal_groups(key)
        sums = [np.bincount(of, (n >= times) & (toxic[text] == kind), len(example)).astype(np.int64)
                for times in TIMES for kind in (True, False)]
        yield pa.record_batch([pa.array(key[example].view(np.int64)), *map(pa.array, sums)], names)


def _look_up(known: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            text, word, n = _known(batch.column("text"), known)
            order = np.argsort(text, kind="stable")
            at = pa.array(np.searchsorted(text[order], np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.record_batch([batch.column("toxic"), pa.ListArray.from_arrays(at, pa.array(word[order])),
                                   pa.ListArray.from_arrays(at, pa.array(n[order]))], ["toxic", "word", "n"])
    return run


def _evidence(toxic: str, clean: str, share: float) -> str:
    """SQL for how far a key's share of toxic texts exceeds that of all texts, as a log likelihood ratio."""
    own = f"({toxic} / ({toxic} + {clean}))"
    return (f"if({toxic} > 0 and {own} > {share!r}D, {toxic} * ln({own} / {share!r}D) + "
            f"if({clean} > 0, {clean} * ln((1 - {own}) / {1 - share!r}D), 0), 0)")


def _fit(toxic: np.ndarray, text: np.ndarray, feature: np.ndarray, features: int) -> tuple[np.ndarray, float]:
    """Logistic regression on the features that each text has."""
    w, mean, square = (np.zeros(features + 1) for _ in range(3))
    w[-1] = np.log(toxic.mean() / (1 - toxic.mean()))
    for t in range(1, 401):
        score = np.bincount(text, w[feature], len(toxic)) + w[-1]
        miss = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic
        slope = np.append(np.bincount(feature, miss[text], features), miss.sum()) / len(toxic)
        slope[:-1] += 1e-4 * w[:-1]
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        w -= 0.05 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return w[:-1], float(w[-1])


def not_toxic(labels: DataFrame) -> DataFrame:
    """The labels without those of toxic documents."""
    return labels.where("coalesce(toxic, 0) = 0") if "toxic" in labels.columns else labels


def fit_toxic_words(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicWords:
    """Learn from labelled documents which words tell toxic texts.

    Uses the ``max_labelled`` labelled rows of smallest id hash.  Words that
    toxic texts have more often than chance allows are weighed together by a
    logistic regression.  Without labels of both kinds no text is toxic.
    """
    if "toxic" not in labels.columns:
        return NO_WORDS
    sample = (labels.select(F.col("doc_id"), (F.col("toxic").cast("double") > 0).alias("toxic"))
              .where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text")
    share = texts.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    if not share or share == 1:
        return NO_WORDS
    sums = [f"{kind}{times}" for times in TIMES for kind in ("toxic", "clean")]
    counts = (texts.mapInArrow(_count, "key long, " + ", ".join(f"{x} long" for x in sums))
              .groupBy("key").agg(*(F.sum(x).alias(x) for x in sums)))
    telling = F.greatest(*(F.expr(_evidence(f"toxic{x}", f"clean{x}", share)) for x in TIMES)) > LEAST_EVIDENCE
    key = np.sort(counts.where(telling).select("key").toArrow()["key"].to_numpy().view(np.uint64))
    if not len(key):
        return NO_WORDS
    rows = texts.mapInArrow(_look_up(key), "toxic boolean, word array<long>, n array<long>").toArrow().combine_chunks()
    word, n = (pc.list_flatten(rows[x]).to_numpy() for x in ("word", "n"))
    text = pc.list_parent_indices(rows["word"]).to_numpy()
    seen = [n >= times for times in TIMES]
    weight, base = _fit(rows["toxic"].to_numpy().astype(float), np.concatenate([text[x] for x in seen]),
                        np.concatenate([word[x] * len(TIMES) + i for i, x in enumerate(seen)]), len(key) * len(TIMES))
    return ToxicWords(key, weight.reshape(-1, len(TIMES)), base)
