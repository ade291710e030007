"""Score texts with a language model of mixed context predictors.

The text is predicted bit by bit.  For each of several context lengths, a
hashed table tells how often the next bit was 0 or 1 in the training texts.
A logistic mixer combines these predictions; which set of weights it uses
depends on how much the longest known context has seen.  A last table corrects
the mixed probability by how often such a probability came true.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.llm.store import written
from wearlytics.llm.words import Words, equal_groups, mix, pieces

#: Context lengths in bytes (-1: the word so far), and address bits of each one's table.
ORDERS = (0, 1, 2, 3, 4, 5, -1)
TABLE_BITS = (8, 16, 18, 20, 21, 22, 22)
SLOTS = np.concatenate([[0], np.cumsum([1 << b for b in TABLE_BITS])])
RANGES = 256
RANGE_SLOTS = int(-(-SLOTS[-1] // RANGES))
#: Input splits that one task reads: fewer tables to add up, fewer n-grams to score anew.
SPLITS_A_TASK = 4
#: n-grams after which the mixer's weights change.
STEP = 4096
#: What an n-gram counts for in the mixer, by how often it was seen.
WEIGHT = np.arange(1001, dtype=np.float32) ** np.float32(0.75)
#: Size of the mixer's changes, and after how many of them it has halved.
RATE, HALVED = 0.1, 800
#: Words whose counts every task gets; rarer ones are joined.
FREQUENT = 1 << 17
#: Distinct n-grams that a task gathers before it adds them to its tables.
MAX_WAITING = 1 << 20
#: Scores of distinct n-grams that a task remembers.
MAX_KNOWN = 1 << 21
#: Texts are read in pieces of so many bytes, whose arrays take some hundred times as much.
PIECE = 1 << 19
LEVELS = 32
END = 0

COUNTS = "kind byte, code long, prefix long, n long, data binary"
GRAM, WORD, TABLE, MIXER = range(4)


def byte_stream(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text as its words, a blank after each, and END.

    Returns the bytes, the hash of the word before each byte, as far as it
    has come, and where each text starts.
    """
    length = words.end - words.start + 1
    at = np.concatenate([[0], np.cumsum(length)])
    start = at[words.first] + np.arange(len(words.first))
    begin = np.repeat(words.start, length)
    place = begin + np.arange(at[-1]) - np.repeat(at[:-1], length)
    inside = np.ones(start[-1], bool)
    inside[start[1:] - 1] = False
    out, prefix = np.full(len(inside), END, np.uint8), np.ones(len(inside), np.uint64)
    text = words.data[np.minimum(place, max(len(words.data) - 1, 0))]
    text[at[1:] - 1] = 0x20
    out[inside] = text
    prefix[inside] = words.span_hash(begin, place)
    return out, prefix, start


def context_grams(stream: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The last six bytes at each position, the newest lowest; zeros before a text."""
    gram = np.zeros(len(stream), np.uint64)
    for k in range(6):
        gram[k:] |= stream[:len(stream) - k].astype(np.uint64) << np.uint64(8 * k)
    for k in range(5):
        at = start[:-1] + k
        at = at[at < start[1:]]
        gram[at] &= np.uint64((1 << 8 * (k + 1)) - 1)
    return gram


def distinct_grams(words: Words) -> tuple[np.ndarray, ...]:
    """Distinct n-grams with their word so far: key, gram, prefix, positions' entries, starts."""
    stream, prefix, start = byte_stream(words)
    gram = context_grams(stream, start)
    key = mix(gram * np.uint64(0x9E3779B97F4A7C15) + prefix)
    example, of = equal_groups(key)
    return key[example], gram[example], prefix[example], of, start


def _slots(gram: np.ndarray, prefix: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the 8 bits of the newest byte: its value and a table slot for each context."""
    byte = (gram & np.uint64(255)).astype(np.int64)
    contexts = [mix(prefix if o < 0 else ((gram >> np.uint64(8)) & np.uint64((1 << 8 * o) - 1)) * np.uint64(0x9E3779B97F4A7C15))
                for o in ORDERS]
    for k in range(8):
        node = ((1 << k) | (byte >> (8 - k))).astype(np.uint64)
        step = node * np.uint64(0xD6E8FEB86659FD93)
        slots = np.empty((len(ORDERS), len(gram)), np.int64)
        for i, bits in enumerate(TABLE_BITS):
            code = node if i == 0 else (contexts[i] + step) >> np.uint64(64 - bits)
            slots[i] = code.astype(np.int64) + SLOTS[i]
        yield (byte >> (7 - k)) & 1, slots


def _merged(code: list[np.ndarray], n: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, of = np.unique(np.concatenate(code), return_inverse=True)
    return key, np.bincount(of, np.concatenate(n)).astype(np.int64)


def _joined(lists: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Several lists of counted n-grams (key, gram, prefix, count) as one, by key.  Empties ``lists``."""
    columns = list(zip(*lists))
    lists.clear()
    key = np.concatenate(columns[0])
    example, of = equal_groups(key)
    n = np.bincount(of, np.concatenate(columns.pop()), len(example)).astype(np.int64)
    del of
    return [key[example], *(np.concatenate(columns.pop(1))[example] for _ in range(2)), n]


def _piece_grams(words: Words) -> list[np.ndarray]:
    """A piece's distinct n-grams, counted: key, gram, prefix, count."""
    key, gram, prefix, of, _ = distinct_grams(words)
    return [key, gram, prefix, np.bincount(of, minlength=len(key))]


def _add_grams(table: np.ndarray, grams: list[np.ndarray], learn=None) -> None:
    """Add counted n-grams to the bit tables; ``learn`` gets each step's bits once they are in."""
    for first in range(0, len(grams[0]), STEP):
        _, gram, prefix, n = (x[first:first + STEP] for x in grams)
        n = n.astype(np.uint32)
        for bit, slots in _slots(gram, prefix):
            for row in slots:
                np.add.at(table, row * 2 + bit, n)
            if learn:
                learn(table, slots, bit, n)


def _count(batches: Iterator[pa.RecordBatch], learn=None) -> Iterator[pa.RecordBatch]:
    """What a task's training texts add to the bit tables and to the word counts.

    All of their n-grams go to ``learn``; without it they are rows, too, which
    take more room than the texts.
    """
    table = np.zeros(RANGE_SLOTS * RANGES * 2, np.uint32)
    codes, counts, held = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    waiting, joined = [[np.zeros(0, np.uint64)] * 3 + [np.zeros(0, np.int64)]], 0

    def rows(kind, code, prefix, n, data=None):
        for at in range(0, len(code), 1 << 17):
            part = slice(at, at + (1 << 17))
            size = len(code[part])
            yield pa.record_batch([pa.array(np.full(size, kind, np.int8)), pa.array(code[part].view(np.int64)),
                                   pa.array(prefix[part].view(np.int64)), pa.array(n[part]),
                                   pa.array(data, pa.binary()) if data else pa.nulls(size, pa.binary())],
                                  ["kind", "code", "prefix", "n", "data"])

    for batch in pieces(batches, PIECE):
        words = Words(batch.column("text"))
        code, n = np.unique(words.hash, return_counts=True)
        waiting.append(_piece_grams(words))
        # What a piece took is free again before the next step needs room.
        del words
        if sum(len(x[0]) for x in waiting) - joined > MAX_WAITING // 4:
            waiting = [_joined(waiting)]
            joined = len(waiting[0][0])
        if joined > MAX_WAITING:
            _add_grams(table, waiting[0], learn)
            if not learn:
                yield from rows(GRAM, *waiting[0][1:])
            waiting, joined = [[x[:0] for x in waiting[0]]], 0
        codes.append(code)
        counts.append(n)
        held += len(code)
        if held > 1 << 19:
            code, n = _merged(codes, counts)
            codes, counts, held = [code], [n], len(code) // 2
    waiting = _joined(waiting)
    _add_grams(table, waiting, learn)
    if not learn:
        yield from rows(GRAM, *waiting[1:])
    del waiting
    code, n = _merged(codes, counts)
    yield from rows(WORD, code, np.zeros_like(code), n)
    for i, block in enumerate(table.reshape(RANGES, -1)):
        yield from rows(TABLE, np.array([i]), np.zeros(1, np.int64), np.ones(1, np.int64), [zlib.compress(block.tobytes(), 1)])


def _small(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts of both bits scaled down to 255; what was seen stays at 1 or more."""
    scale = 255 / np.maximum(np.maximum(zeros, ones), 255)
    return np.maximum(zeros * scale, zeros > 0), np.maximum(ones * scale, ones > 0)


def _packed(table: pa.Table) -> pa.Table:
    """The sum of a range's tables, as pairs of small numbers: counts scaled down to 255."""
    counts = np.zeros(RANGE_SLOTS * 2)
    for data in table.column("data"):
        counts += np.frombuffer(zlib.decompress(data.as_py()), np.uint32)
    small = np.rint(np.stack(_small(counts[::2], counts[1::2]), 1)).astype(np.uint8)
    return pa.table({"range": table.column("code")[:1], "counts": pa.array([small.tobytes()], pa.binary())})


def _stretched(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of a 1 bit by counts of both bits, and the counts' sum."""
    return np.log((ones + np.float32(0.05)) / (zeros + np.float32(0.05))), zeros + ones


def _by_pair() -> tuple[np.ndarray, np.ndarray]:
    """``_stretched`` of every pair of small counts, by the pair read as one number."""
    return _stretched(*np.arange(1 << 16, dtype=np.uint16).view(np.uint8).reshape(-1, 2).T.astype(np.float32))


def _inputs(odds: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mixer inputs, a row for each context and one constant, and the weight set."""
    x = np.full((len(ORDERS) + 1, odds.shape[1]), 0.3, np.float32)
    x[:-1] = odds
    longest, seen = np.zeros(odds.shape[1], np.int8), total[0]
    for i in range(1, len(ORDERS)):
        known = total[i] > 0
        longest = np.where(known, np.int8(i), longest)
        seen = np.where(known, total[i], seen)
    return x, (longest * np.int8(4) + (seen >= 2) + (seen >= 4) + (seen >= 16)).astype(np.int64)


def _chance(x: np.ndarray, gate: np.ndarray, weights: np.ndarray) -> np.ndarray:
    score = np.zeros(x.shape[1], np.float32)
    for i, row in enumerate(x):
        score += weights[:, i].take(gate) * row
    return np.clip(score, -12, 12)


def _level(score: np.ndarray) -> np.ndarray:
    return ((score + 12) * ((LEVELS - 1) / 24) + 0.5).astype(np.int64)


class _Mixer:
    """A task's mixer weights, how much each set of them has seen, and how often a mixed probability came true."""

    def __init__(self):
        self.weights = np.full((4 * len(ORDERS), len(ORDERS) + 1), 0.3, np.float32)
        self.seen = np.zeros(len(self.weights))
        self.hits = np.zeros((len(self.weights), LEVELS, 2))
        self.steps = 0

    def learn(self, table: np.ndarray, slots: np.ndarray, bit: np.ndarray, n: np.ndarray) -> None:
        """Change the weights by a bit of counted n-grams, predicted from ``table`` less one time that it was seen."""
        weight = WEIGHT.take(np.minimum(n, len(WEIGHT) - 1))
        others = table.view(np.uint64)[slots] - (np.uint64(1) << (bit * 32).astype(np.uint64))
        zeros, ones = others.astype(np.uint32).astype(np.float32), (others >> np.uint64(32)).astype(np.float32)
        x, gate = _inputs(*_stretched(*_small(zeros, ones)))
        score = _chance(x, gate, self.weights)
        miss = (bit - 1 / (1 + np.exp(-score))).astype(np.float32) * weight
        total = np.bincount(gate, weight, len(self.weights))
        rate = RATE / (1 + self.steps / HALVED) / (total + 20)
        for i, row in enumerate(x):
            self.weights[:, i] += rate * np.bincount(gate, miss * row, len(total))
        self.seen += total
        self.steps += 1
        place = (gate * LEVELS + _level(score)) * 2 + bit
        self.hits += np.bincount(place, weight, self.hits.size).reshape(self.hits.shape)

    def row(self) -> pa.RecordBatch:
        data = np.concatenate([self.weights.ravel(), self.seen, self.hits.ravel()]).tobytes()
        return pa.record_batch([pa.array([MIXER], pa.int8()), *[pa.array([0])] * 3, pa.array([data], pa.binary())],
                               ["kind", "code", "prefix", "n", "data"])


def _count_and_learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's counts and the mixer that has learned from all of its n-grams."""
    mixer = _Mixer()
    yield from _count(batches, mixer.learn)
    yield mixer.row()


def joined_mixer(tasks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Mixer weights and the correction table from those of all tasks, by how much each has seen."""
    start = _Mixer()
    sets, inputs = start.weights.shape
    total, weights = np.zeros((sets, 1)), np.zeros((sets, inputs))
    centre = 1 / (1 + np.exp(-(np.arange(LEVELS) * 24 / (LEVELS - 1) - 12)))
    hits = start.hits + 20 * np.stack([1 - centre, centre], 1)
    for data in tasks:
        own, seen, came = np.split(np.frombuffer(data), [sets * inputs, sets * (inputs + 1)])
        total += seen[:, None]
        weights += own.reshape(sets, inputs) * seen[:, None]
        hits += came.reshape(hits.shape)
    weights = np.where(total > 0, weights / np.maximum(total, 1e-9), start.weights)
    return weights.astype(np.float32), (hits[..., 1] / hits.sum(2)).astype(np.float32)


def gram_scores(gram: np.ndarray, prefix: np.ndarray, table: np.ndarray, weights: np.ndarray, refined: np.ndarray) -> np.ndarray:
    """Log10 probability of each n-gram's newest byte after the others."""
    out = np.zeros(len(gram))
    (odds, total), pairs = _by_pair(), table.view(np.uint16)[:, 0]
    for first in range(0, len(gram), 1 << 13):
        part = slice(first, first + (1 << 13))
        for bit, slots in _slots(gram[part], prefix[part]):
            pair = pairs[slots]
            x, gate = _inputs(odds[pair], total[pair])
            score = _chance(x, gate, weights)
            p = (1 / (1 + np.exp(-score)) + refined[gate, _level(score)]) / 2
            out[part] += np.log10(np.where(bit == 1, p, 1 - p))
    return out


def _score(sent, weights: np.ndarray, refined: np.ndarray, words_seen: np.ndarray, counts: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        known, known_score = np.zeros(1, np.uint64), np.zeros(1)
        for batch in pieces(batches, PIECE):
            words = Words(batch.column("text"))
            key, gram, prefix, of, start = distinct_grams(words)
            new = known[np.minimum(np.searchsorted(known, key), len(known) - 1)] != key
            place = np.searchsorted(known, key[new])
            known_score = np.insert(known_score, place, gram_scores(gram[new], prefix[new], table, weights, refined))
            known = np.insert(known, place, key[new])
            score = np.add.reduceat(known_score[np.searchsorted(known, key)][of], start[:-1])

            at = np.minimum(np.searchsorted(words_seen, words.hash), max(len(words_seen) - 1, 0))
            frequent = words_seen[at] == words.hash if len(words_seen) else np.zeros(len(words), bool)
            one = np.where(frequent, np.log10(counts[at] + 1.0), 0) if len(counts) else np.zeros(len(words))
            sums = np.concatenate([[0.0], np.cumsum(one)])
            found = np.concatenate([[0], np.cumsum(frequent)])
            rare = words.hash[~frequent].view(np.int64)
            rare_at = words.first - found[words.first]
            if len(known) > MAX_KNOWN:
                known, known_score = known[:1], known_score[:1]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(words.first) + 1),
                 pa.array(np.diff(found[words.first])), pa.array(np.diff(sums[words.first])), pa.array(score), pa.array(np.diff(start)),
                 pa.ListArray.from_arrays(rare_at.astype(np.int32), rare)],
                ["doc_id", "held_out", "n_tokens", "n_known", "base", "score", "n_bytes", "rare"])
    return run


def score_texts(docs: DataFrame, held_out: str, frequent: int = FREQUENT) -> DataFrame:
    """Log10 probability of every whole text, with a word-count baseline.

    Learns from the rows for which the SQL condition ``held_out`` is not
    true.  Both models see lower-cased A-Z words and each text's end; white
    space counts as one blank.  Returns doc_id, ``held_out``, ``n_tokens``
    (words and the end), ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (add-one word counts), ``score`` (the mixed model) and
    ``bits_per_byte`` of that model.

    A null or blank text is its end alone.  A doc_id that comes more than
    once is one document for the result, at its smallest score, but each of
    its rows is learned from.  Rows without a doc_id are left out; other
    columns are ignored.  Without training rows the model is uniform.

    All training texts are counted, and the counts are summed in Spark into
    tables of a fixed size.  While a task counts, its mixer learns from all of
    its n-grams; the mean of the tasks' mixers scores the texts.  Of the words,
    the ``frequent`` most common ones go to every task and the counts of the
    others are joined.
    """
    spark = docs.sparkSession
    docs = (docs.where("doc_id is not null")
            .withColumn("_out", F.coalesce(F.expr(held_out), F.lit(False)))
            .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("_out").alias("held_out"), "text"))
    train = docs.where("not held_out")
    splits = train.rdd.getNumPartitions()
    tasks = max(spark.sparkContext.defaultParallelism, splits // SPLITS_A_TASK)
    counted = written(train.select("text").coalesce(tasks).mapInArrow(_count_and_learn, COUNTS), "counts")
    words = written(counted.where(F.col("kind") == WORD).groupBy("code").agg(F.sum("n").alias("n")), "words")
    table = np.zeros((RANGES, RANGE_SLOTS * 2), np.uint8)
    for row in (counted.where(F.col("kind") == TABLE).select("code", "data").groupBy("code")
                .applyInArrow(_packed, "range long, counts binary").collect()):
        table[row["range"]] = np.frombuffer(row["counts"], np.uint8)
    table = table.reshape(-1, 2)
    table = spark.sparkContext.broadcast(table)
    weights, refined = joined_mixer([row["data"] for row in counted.where(F.col("kind") == MIXER).select("data").collect()])

    ends = train.count()
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n, v = total[0] + ends, total[1] + (ends > 0)
    common = words.orderBy(F.desc("n"), "code").limit(frequent).toArrow()
    code = common["code"].to_numpy().view(np.uint64)
    order = np.argsort(code)
    scored = written(docs.coalesce(tasks).mapInArrow(
        _score(table, weights, refined, code[order], common["n"].to_numpy()[order]),
        "doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, n_bytes long, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = (scored.select("row", F.explode("rare").alias("code")).join(words, "code")
            .groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("base_more")))
    each = scored.drop("rare").groupBy("doc_id").agg(F.min(F.struct("score", "held_out", "n_tokens", "n_known", "base", "n_bytes", "row")).alias("r"))
    more = F.coalesce("more", F.lit(0))
    return each.select("doc_id", "r.*").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + more + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("base_more", F.lit(0.0)) + float(np.log10(ends + 1.0))
         - F.col("n_tokens") * float(np.log10(n + v + 1.0))).alias("base_score"), "score",
        (-F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"))

