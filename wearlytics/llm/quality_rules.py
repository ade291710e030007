"""Quality rules for documents: word counts and a calibrated n-gram classifier."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.llm.toxic_words import ToxicWords, fit_toxic_words, not_toxic
from wearlytics.llm.words import Words, mix, pieces

#: Hashed features of each kind: byte 4-grams, words, word pairs.
BUCKETS = 1 << 12
KINDS = 3
#: Labelled documents that the classifier is fitted on, at most.
MAX_LABELLED = 4000
#: A document needs this calibrated probability of being good.
MIN_PROBABILITY = 0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def hashed_features(words: Words, buckets: int = BUCKETS) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind, the bucket of every n-gram and each text's first one."""
    data, n = words.data.astype(np.uint32), len(words.data)
    gram = np.zeros(n, np.uint32)
    if n > 3:
        gram[:-3] = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    # A text's last three starts reach past its end; they are n-grams of blanks.
    last = (words.at[1:, None] - np.array([1, 2, 3])).ravel()
    gram[last[last >= 0]] = 0x20202020
    shift = np.uint64(64 - buckets.bit_length() + 1)
    gram = gram * np.uint32(0x9E3779B1) >> np.uint32(32 - buckets.bit_length() + 1)
    pair = words.hash.copy()
    pair[1:] = mix(words.hash[1:] * np.uint64(3) + words.hash[:-1])
    # A word right after itself is one event, whatever the word.
    pair[1:][words.hash[1:] == words.hash[:-1]] = 0
    return [(gram.astype(np.int64), words.at),
            ((words.hash >> shift).astype(np.int64), words.first),
            ((pair >> shift).astype(np.int64), words.first)]


def _means(words: Words, weights: np.ndarray) -> np.ndarray:
    """Sum over the kinds of the mean weight of a text's n-grams."""
    out = np.zeros(len(words.at) - 1)
    for (bucket, at), own in zip(hashed_features(words), weights):
        total = np.concatenate([[0.0], np.cumsum(own[bucket])])
        out += (total[at[1:]] - total[at[:-1]]) / np.maximum(np.diff(at), 1)
    return out


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        words = Words(batch.column("text"), lower=False)
        shares = np.zeros((batch.num_rows, KINDS, BUCKETS), np.float32)
        for k, (bucket, at) in enumerate(hashed_features(words)):
            for i in range(batch.num_rows):
                own = bucket[at[i]:at[i + 1]]
                shares[i, k] = np.bincount(own, minlength=BUCKETS) / max(len(own), 1)
        yield pa.record_batch([batch.column("good"), pa.array([(x * 256).astype(np.float16).tobytes() for x in shares], pa.binary())],
                              ["good", "shares"])


def _descend(x: np.ndarray, good: np.ndarray, steps: int, rate: float, decay: float) -> np.ndarray:
    """Weights of a logistic regression; the last one is the intercept."""
    w, mean, square = (np.zeros(x.shape[1] + 1, np.float32) for _ in range(3))
    for t in range(1, steps + 1):
        miss = 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30))) - good
        slope = np.append(miss.astype(np.float32) @ x, miss.sum()).astype(np.float32) / len(x) + decay * w
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        w -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return w


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> tuple[np.ndarray, float, float]:
    """Fit the classifier: n-gram weights, and slope and intercept of its calibration.

    Uses the ``max_labelled`` labelled rows of smallest id hash.  Four fifths
    fit a logistic regression on shares of hashed n-grams; the others fit the
    logistic curve that turns its scores into probabilities.  Rows with a
    null label are left out.  Without labels of both kinds, every document
    counts as good.
    """
    sample = (labels.select("doc_id", F.col("quality").cast("double").alias("good"))
              .where("doc_id is not null and good is not null").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("good", "text")
            .mapInArrow(_vectors, "good double, shares binary").toArrow())
    good = rows.column("good").to_numpy()
    if len(set(good.tolist())) < 2:
        return np.zeros((KINDS, BUCKETS)), 0.0, 30.0
    # The held-out fifth goes last, so that both parts are views of one array.
    order = np.argsort(np.arange(len(good)) % 5 == 4, kind="stable")
    good, cut = good[order], len(good) - len(good) // 5
    x, shares = np.empty((len(good), KINDS * BUCKETS), np.float32), rows.column("shares").combine_chunks()
    for i, k in enumerate(order.tolist()):
        x[i] = np.frombuffer(shares[k].as_buffer(), np.float16)
    x /= 256
    del rows, shares
    scale = 1 / (np.sqrt(np.einsum("ij,ij->j", x, x) / len(x)) + 1e-4)
    x *= scale / np.sqrt(KINDS * BUCKETS)
    w = _descend(x[:cut], good[:cut], 300, 0.05, 1e-4)
    held = slice(cut, None) if len(set(good[cut:].tolist())) == 2 else slice(0, cut)
    slope, base = _descend((x[held] @ w[:-1])[:, None], good[held], 400, 0.05, 1e-3)
    weights = (w[:-1] * scale / np.sqrt(KINDS * BUCKETS)).reshape(KINDS, BUCKETS)
    return weights.astype(np.float64), float(slope), float(base)


def text_counts(words: Words) -> dict[str, np.ndarray]:
    """Counts that the rules use, for each text."""
    texts = len(words.at) - 1
    n_words = np.diff(words.first)

    def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[at[1:]] - total[at[:-1]]

    lead = (words.data & 0xC0) != 0x80  # the first byte of each code point
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.start] += 1
    np.subtract.at(inside, words.end, 1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)

    breaks = np.flatnonzero(words.data == 10)
    line_start = np.unique(np.concatenate([words.at[:-1], breaks + 1]))
    line_start = line_start[line_start < len(words.data)]
    line_end = np.append(line_start[1:], len(words.data))
    line_end -= words.data[line_end - 1] == 10 if len(line_end) else 0
    filled = np.searchsorted(words.start, line_start) < np.searchsorted(words.start, line_end)
    line_start, line_end = line_start[filled], line_end[filled]
    line_of = np.searchsorted(words.at, line_start, "right") - 1
    key = mix(words.span_hash(line_start, line_end) + mix(line_of.astype(np.uint64)))
    repeated = np.ones(len(key), bool)
    repeated[np.unique(key, return_index=True)[1]] = False

    gram, starts = words.shingles(3)
    key = mix(gram + mix(words.text_of[starts].astype(np.uint64))) if len(starts) else gram
    _, group, count = np.unique(key, return_inverse=True, return_counts=True)
    again = starts[count[group] > 1] if len(starts) else starts
    in_again = np.zeros(len(words), bool)
    for i in range(3):
        in_again[again + i] = True
    return {"n_words": n_words, "word_chars": per_text(lead & inside, words.at),
            "n_symbols": per_text(_SYMBOL[words.data], words.at),
            "n_dup_lines": np.bincount(line_of, weights=repeated, minlength=texts).astype(np.int64),
            "n_repeat_words": per_text(in_again, words.first)}


def _judge(weights: np.ndarray, slope: float, base: float, least: float, toxic: ToxicWords):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = Words(batch.column("text"), lower=False)
            counts = text_counts(words)
            failed = ((counts["n_words"] < MIN_WORDS)
                      | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]))
            chance = 1 / (1 + np.exp(-np.clip(slope * _means(words, weights) + base, -30, 30)))
            bad = toxic.found(batch.column("text"))
            yield pa.record_batch(
                [batch.column("doc_id"), *(pa.array(x.astype(np.int64)) for x in counts.values()),
                 pa.array(failed), pa.array(chance), pa.array(bad), pa.array(~failed & ~bad & (chance >= least))],
                ["doc_id", *counts, "base_failed", "probability", "toxic", "kept"])
    return run


def judge_quality(docs: DataFrame, labels: DataFrame, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Apply the quality rules to every whole text.

    Returns doc_id, the counts ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines`` (lines with a word
    that repeat an earlier line) and ``n_repeat_words`` (words in three-word
    windows found twice or more), then ``base_failed`` (under MIN_WORDS words,
    or mostly repeated ones), the calibrated ``probability`` of good quality,
    ``toxic`` (has words that labelled toxic texts have) and ``kept``.

    A null text has no words and fails.  Each input row gives one row, with
    its doc_id even if null or repeated.  Other columns are ignored.
    """
    toxic = fit_toxic_words(docs, labels)
    fitted = fit_quality(docs, not_toxic(labels))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _judge(*fitted, min_probability, toxic),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, probability double, toxic boolean, kept boolean")
