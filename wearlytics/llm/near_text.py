"""Near-duplicate documents by MinHash bands and odd sketches.

Each text is a set of word shingles.  MinHash samples of a set make bands.
The same samples, folded into a bitmap in which each sample flips one bit (an
odd sketch), tell from the population count of two sketches' XOR how far two
sets differ.  Documents that share a band and have close sketches are
candidates, which are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearlytics.llm.components import components
from wearlytics.llm.store import dealt, discard, written
from wearlytics.llm.words import Words, distinct_shingles, mix, pieces

BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 2048
#: Expected documents in one part of a band's group, of which only sketches are compared.
PART_DOCS = 2048
#: Expected documents and shingles in one block of a large candidate cluster.
BLOCK_DOCS, BLOCK_SHINGLES = 256, 1 << 20

_rng = np.random.default_rng(11)
_FACTOR = _rng.integers(0, 2**31, SAMPLES).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def contents(ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of each set ``ids[at[i]:at[i + 1]]``, whatever its order."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(ids.astype(np.uint64)))])
    return (total[at[1:]] - total[at[:-1]]).view(np.int64)


def min_hashes(ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """SAMPLES MinHash values for each non-empty set ``ids[at[i]:at[i + 1]]``."""
    code = (mix(ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(at) - 1, SAMPLES), np.uint32)
    first = 0
    while first < len(out):  # as many sets at once as stay in the processor's cache
        last = max(first + 1, int(np.searchsorted(at, at[first] + (1 << 15), "right")) - 1)
        part, starts = code[at[first]:at[last]], at[first:last] - at[first]
        for k in range(SAMPLES):
            x = part * _FACTOR[k]
            x ^= x >> np.uint32(15)
            x *= np.uint32(0x2C1B3C6D)
            out[first:last, k] = np.minimum.reduceat(x, starts)
        first = last
    return out


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """SKETCH_BITS parity bits a row: each of its samples flips one."""
    spot = mix(samples.astype(np.uint64) * np.uint64(SAMPLES) + np.arange(SAMPLES, dtype=np.uint64))
    spot = (spot % np.uint64(SKETCH_BITS)).astype(np.int64)
    rows = np.arange(len(samples))[:, None] * SKETCH_BITS
    flips = np.bincount((rows + spot).ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(flips.astype(np.uint8).reshape(len(samples), -1), axis=1).view(np.uint64)


def flips_allowed(threshold: float) -> int:
    """XOR population count that sets of this similarity practically never exceed.

    The samples that differ are binomial; seven deviations are allowed, and
    each differing sample flips up to two bits.
    """
    differ = SAMPLES * (1 - threshold)
    differ += 7 * (differ * threshold) ** 0.5 + 3
    bits = SKETCH_BITS / 2 * (1 - np.exp(-4 * differ / SKETCH_BITS))
    return int(min(2 * differ, bits + 3 * (bits / 2) ** 0.5))


def _sketches(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)


def spanning(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Fewer than n links that connect what is connected; ``linked(x, others)`` tells x's links."""
    left, found = np.arange(n), []
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            x = reached.pop()
            near = linked(x, left)
            new = left[near].tolist()
            found += [(x, y) for y in new]
            reached += new
            left = left[~near]
    return found


def _named(docs: np.ndarray, found: list[tuple[int, int]]) -> pa.Table:
    a, b = np.array(found, np.int64).reshape(-1, 2).T
    return pa.table({"a": pa.array(docs[a], pa.int64()), "b": pa.array(docs[b], pa.int64())})


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            ids, at = distinct_shingles(Words(batch.column("text")), width)
            size = np.diff(at)
            full = np.flatnonzero(size)
            keys = np.zeros((len(full), BANDS), np.uint64)
            sketch = [None] * len(size)
            if len(full):
                samples = min_hashes(ids, np.append(at[full], len(ids)))
                for i, bits in zip(full, odd_sketches(samples)):
                    sketch[i] = bits.tobytes()
                for k in range(BANDS):
                    for r in range(ROWS):
                        keys[:, k] = mix(keys[:, k] * np.uint64(0x9E3779B97F4A7C15)
                                         + samples[:, k * ROWS + r] + np.uint64(k + 1))
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(size),
                pa.array(contents(ids, at)),
                pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(size > 0) * BANDS]).astype(np.int32),
                                         keys.view(np.int64).ravel()),
                pa.array(sketch, pa.binary())],
                ["doc_id", "n_shingles", "content", "bands", "sketch"])
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            ids, at = distinct_shingles(Words(batch.column("text")), width)
            # Of several texts under one doc_id, only the chosen one counts.
            chosen = (contents(ids, at) == batch.column("content").to_numpy()) & (np.diff(at) > 0)
            if not chosen.any():
                continue
            ids, batch = ids[np.repeat(chosen, np.diff(at))], batch.filter(pa.array(chosen))
            at = np.concatenate([[0], np.cumsum(np.diff(at)[chosen])])
            yield pa.record_batch([
                batch.column("cluster"), batch.column("blocks"), batch.column("doc_id"),
                pa.array([ids[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary()),
                batch.column("sketch")],
                ["cluster", "blocks", "doc_id", "shingles", "sketch"])
    return run


def _links(percent: int):
    """Links that connect what is connected among a group's documents."""
    allowed = flips_allowed(percent / 100)

    def run(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_buffer(), np.int64) for x in group.column("shingles").combine_chunks()]
        sketch = _sketches(group.column("sketch"))
        size = np.array([len(x) for x in sets])
        starts = np.cumsum(size) - size
        names, flat = np.unique(np.concatenate(sets), return_inverse=True)
        mine = np.zeros(len(names), bool)

        def linked(x: int, others: np.ndarray) -> np.ndarray:
            near = np.bitwise_count(sketch[others] ^ sketch[x]).sum(1) <= allowed
            if near.any():
                own = flat[starts[x]:starts[x] + size[x]]
                mine[own] = True
                common = np.add.reduceat(mine[flat].astype(np.int64), starts)[others]
                mine[own] = False
                near &= 100 * common >= percent * (size[x] + size[others] - common)
            return near
        return _named(group.column("doc_id").to_numpy(), spanning(len(sets), linked))
    return run


def _near_pivot(allowed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = np.bitwise_count(_sketches(batch.column("sketch")) ^ _sketches(batch.column("pivot_sketch"))).sum(1)
            yield pa.record_batch([*(batch.column(x) for x in ("pivot", "doc_id", "sketch")), pa.array(apart <= allowed)],
                                  ["pivot", "doc_id", "sketch", "near"])
    return run


def _near_sketches(allowed: int):
    def run(group: pa.Table) -> pa.Table:
        sketch = _sketches(group.column("sketch"))
        found = spanning(len(sketch), lambda x, others: np.bitwise_count(sketch[others] ^ sketch[x]).sum(1) <= allowed)
        return _named(group.column("doc_id").to_numpy(), found)
    return run


def candidate_links(signed: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all documents with a common band and close sketches.

    ``signed`` has doc_id, ``bands`` and ``sketch``, one row a document.  All
    documents of a band are compared with its smallest, the pivot.  Those
    close to it are connected by that alone, so a group of near copies costs
    one comparison each.  Only those far from it are compared with the whole
    group, part by part.
    """
    allowed = flips_allowed(percent / 100)
    keys = signed.select("doc_id", F.explode("bands").alias("band"))
    pivots = dealt(keys.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("top"))
                   .where("pivot < top").select("band", "pivot"))
    sketch = signed.select("doc_id", "sketch")
    of_pivot = sketch.toDF("pivot", "pivot_sketch")
    group = (keys.join(pivots, "band").select("pivot", "doc_id").distinct()
             .join(sketch, "doc_id").join(dealt(of_pivot), "pivot")
             .mapInArrow(_near_pivot(allowed), "pivot long, doc_id long, sketch binary, near boolean"))
    group = written(group, "candidates")

    def parts(which: str) -> Column:
        return F.ceil(F.count_if(F.expr(which)) / PART_DOCS).cast("int")
    sizes = group.groupBy("pivot").agg(parts("near").alias("close"), parts("not near").alias("far")).where("far > 0")
    # The parts with close documents come first; each part meets all with far ones.
    pairs = (group.join(dealt(sizes), "pivot")
             .withColumn("own", F.expr("int(if(near, pmod(xxhash64(doc_id), close), close + pmod(xxhash64(doc_id), far)))"))
             .withColumn("other", F.explode(F.expr("sequence(if(near, close, 0), close + far - 1)")))
             .where("own <> other")
             .select("pivot", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "doc_id", "sketch"))
    return (group.where("near and doc_id <> pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b"))
            .unionByName(pairs.groupBy("pivot", "i", "j").applyInArrow(_near_sketches(allowed), "a long, b long")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose word-shingle sets are similar.

    Lower-cases A-Z, takes words between white space and each whole text's
    set of distinct ``width``-word shingles.  Two documents are linked when
    100 * shared shingles >= ``percent`` * all shingles of both.  Returns, for
    each doc_id, ``n_shingles``, ``component_id`` (smallest doc_id reachable
    over links) and ``kept`` (it is that document).

    A text with fewer words is one shingle.  Null, empty and blank texts have
    none and are linked with nothing.  A doc_id that comes more than once is
    one document, with the text of the smallest content hash.  Rows without a
    doc_id are left out.  Other columns are ignored.  A table without rows
    gives one without rows.

    Equal sets are folded into their smallest document first.  Only those
    share bands, so thousands of copies cost no more than one.  Documents
    joined by a shared band and close sketches make candidate clusters, so
    texts that merely have much in common don't; a large cluster is cut into
    blocks, and each pair of blocks is searched by itself.  Of a pair at
    similarity 0.8, 32 bands of 4 miss 5 in 100 million.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    marks = docs.mapInArrow(_signatures(width), "doc_id long, n_shingles long, content long, bands array<long>, sketch binary")
    marks = written(marks, "signatures")
    each = (marks.groupBy("doc_id").agg(F.min(F.struct("content", "n_shingles")).alias("s"))
            .select("doc_id", "s.content", "s.n_shingles"))
    each = written(each, "documents")
    classes = each.where("n_shingles > 0").groupBy("content", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    classes = written(classes, "classes")

    signed = written(marks.join(classes.select(F.col("first_id").alias("doc_id"), "content"), ["doc_id", "content"])
                     .dropDuplicates(["doc_id"]), "signed")
    discard(marks)
    clusters = components(candidate_links(signed, percent))
    clusters = written(clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
                       .unionByName(clusters.select(F.col("component").alias("doc_id"),
                                                    F.col("component").alias("cluster")).distinct()), "clusters")
    clusters = clusters.join(signed.drop("bands"), "doc_id")
    sizes = (clusters.groupBy("cluster")
             .agg(F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("n_shingles") / BLOCK_SHINGLES))
                  .cast("int").alias("blocks")))
    members = clusters.join(dealt(sizes), "cluster")
    full = (docs.join(members, "doc_id").select("cluster", "blocks", "doc_id", "content", "sketch", "text")
            .mapInArrow(_sets(width), "cluster long, blocks int, doc_id long, shingles binary, sketch binary"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pairs = (full.withColumn("own", own)
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .where("own <> other or blocks = 1")
             .select("cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "doc_id", "shingles", "sketch"))
    links = pairs.groupBy("cluster", "i", "j").applyInArrow(_links(percent), "a long, b long")
    found = components(links)

    named = classes.join(found, classes.first_id == found.node, "left").select(
        "content", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    return (each.join(dealt(named), ["content", "n_shingles"], "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id",
                    (F.col("doc_id") == F.col("component_id")).alias("kept")))
