"""Select the documents that look most like a target set (importance resampling)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.llm.quality_rules import KINDS, hashed_features
from wearlytics.llm.store import written
from wearlytics.llm.toxic_words import NO_WORDS, ToxicWords, fit_toxic_words, not_toxic
from wearlytics.llm.words import Words, pieces

BUCKETS = 1 << 15
#: Labelled documents that the target model is fitted on, at most.
MAX_TARGET = 20000
#: A text's mean log ratio counts as if it had so many n-grams of each kind, so
#: that long texts don't outweigh short ones.
EVIDENCE = 1000
#: Bins of one step of the search for the k-th largest key.
BINS = 1 << 14


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(KINDS * BUCKETS, np.int64)
    for batch in pieces(batches):
        for k, (bucket, _) in enumerate(hashed_features(Words(batch.column("text"), lower=False), BUCKETS)):
            total[k * BUCKETS:(k + 1) * BUCKETS] += np.bincount(bucket, minlength=BUCKETS)
    some = np.flatnonzero(total)
    yield pa.record_batch([pa.array(some), pa.array(total[some])], ["bucket", "n"])


def ngram_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each hashed n-gram bucket in these texts, by kind.

    Every text counts in full; BUCKETS numbers a kind come to the driver.
    """
    rows = docs.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.ones(KINDS * BUCKETS)
    for row in rows.collect():
        total[row.bucket] += row.n
    total = total.reshape(KINDS, BUCKETS)
    return np.log(total / total.sum(1, keepdims=True))


def _weigh(ratio: np.ndarray, toxic: ToxicWords):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            out = np.zeros(batch.num_rows)
            for (bucket, at), own in zip(hashed_features(Words(batch.column("text"), lower=False), BUCKETS), ratio):
                total = np.concatenate([[0.0], np.cumsum(own[bucket])])
                out += EVIDENCE * (total[at[1:]] - total[at[:-1]]) / np.maximum(np.diff(at), 1)
            yield pa.record_batch([batch.column("doc_id"), pa.array(out), pa.array(toxic.found(batch.column("text")))],
                                  ["doc_id", "log_weight", "toxic"])
    return run


def largest(keys: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of largest ``key``; of equal keys, those of smallest doc_id hash.

    Counts keys in bins and goes on inside the bin that holds the k-th, until
    it holds one value or few rows; nothing is sorted or collected as a whole.
    """
    low, high, n = keys.agg(F.min("key"), F.max("key"), F.count("key")).first()
    if k >= n:
        return keys
    if k <= 0:
        return keys.limit(0)
    above, inside = 0, keys
    while True:
        width = (high - low) / BINS
        if n <= BINS or low + width == low or width == 0:
            break
        slot = F.least(F.floor((F.col("key") - low) / width), F.lit(BINS - 1))
        counts = {r.slot: r for r in inside.groupBy(slot.alias("slot")).agg(
            F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect()}
        for s in sorted(counts, reverse=True):
            if above + counts[s].n >= k:
                break
            above += counts[s].n
        low, high, n = counts[s].low, counts[s].high, counts[s].n
        inside = keys.where(F.col("key").between(low, high))
    if n > BINS:  # very many equal keys: the hash decides
        ties = largest(inside.select("doc_id", F.xxhash64("doc_id").cast("double").alias("key")), k - above)
        last = ties.join(inside.select("doc_id", F.col("key").alias("_key")), "doc_id").select("doc_id", F.col("_key").alias("key"))
    else:
        last = inside.orderBy(F.desc("key"), F.xxhash64("doc_id")).limit(k - above)
    return keys.where(F.col("key") > high).unionByName(last.select(*keys.columns))


def resample(docs: DataFrame, target: DataFrame, share: float, toxic: ToxicWords = NO_WORDS) -> DataFrame:
    """Draw a share of the documents, those most like the target texts first.

    Two generative models of hashed byte 4-grams, words and word pairs are
    counted, one on the ``target`` texts and one on all ``docs``.  A
    document's log weight is the ratio of its probabilities under the two, at
    an equal length for all documents.
    With Gumbel noise added, the top k are a sample without replacement by
    weight; the noise comes from the doc_id, so a repeated run agrees.
    Returns doc_id, ``log_weight`` and ``kept``.

    A document with a text that ``toxic`` finds is never drawn, however much
    the rest of it is like the target; ``share`` is that of the others.

    A null, empty or blank text has log weight 0.  A doc_id that comes more
    than once is one document, at its largest weight.  Rows without a doc_id
    are left out; other columns are ignored.  Without target texts all
    weights are 0, and the noise alone draws.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    fitted = ngram_model(target)
    ratio = fitted - ngram_model(docs) if np.ptp(fitted) else np.zeros_like(fitted)
    even = (F.pmod(F.xxhash64("doc_id", F.lit("gumbel")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = (docs.mapInArrow(_weigh(ratio, toxic), "doc_id long, log_weight double, toxic boolean")
              .groupBy("doc_id").agg(F.max("log_weight").alias("log_weight"), F.max("toxic").alias("toxic"))
              .withColumn("key", F.col("log_weight") - F.log(-F.log(even))))
    scored = written(scored, "weights")
    clean = scored.where("not toxic").select("doc_id", "key")
    drawn = largest(clean, round(share * clean.count()))
    return (scored.join(drawn.select("doc_id", F.lit(True).alias("kept")), "doc_id", "left")
            .select("doc_id", "log_weight", F.coalesce("kept", F.lit(False)).alias("kept")))


def select_quality(docs: DataFrame, labels: DataFrame, max_target: int = MAX_TARGET) -> DataFrame:
    """Drop toxic documents, and keep those of the others that are most like good ones.

    Good are rows of ``quality`` 1 that aren't labelled ``toxic``.  The target
    is the ``max_target`` good rows of smallest id hash; their share among all
    labels that aren't toxic is the share that is kept of such documents.
    Without labels every document stays.  For the rest, see ``resample``.
    """
    toxic = fit_toxic_words(docs, labels)
    labels = not_toxic(labels).where("doc_id is not null and quality is not null")
    share = labels.agg(F.avg((F.col("quality") > 0).cast("double"))).first()[0]
    good = (labels.where("quality > 0").select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_target))
    return resample(docs, docs.join(F.broadcast(good), "doc_id"), 1.0 if share is None else share, toxic)
