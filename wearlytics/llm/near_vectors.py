"""Pairs of embeddings with a cosine above a threshold, without comparing all.

Unit vectors at cosine c are at squared distance 2 - 2c.  After a rotation,
the vectors are cut into blocks of coordinates; in at least one block, a pair
is no farther apart than its equal share of that distance (pigeonhole).  So a
range join in each block finds every pair, and the exact cosine confirms it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearlytics.llm.components import components
from wearlytics.llm.store import dealt, written

BLOCKS = 8
#: Coordinates of a block that lay out its grid; a cell is so many radii wide.
GRID_AXES, CELL_RADII = 3, 3.0
#: Expected vectors in one part of a grid cell.
PART_VECTORS = 128


def _rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in a fixed random basis, one row a block, padded with zeros."""
    size = vectors.shape[1]
    basis = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]
    unit = vectors / np.sqrt((vectors**2).sum(1))[:, None]
    width = -(-size // BLOCKS)
    out = np.zeros((len(vectors), BLOCKS * width))
    out[:, :size] = unit @ basis
    return out.reshape(len(vectors), BLOCKS, width)


def _budget(cosine: float) -> float:
    """A block's share of the squared distance, with room for rounding."""
    return (2 - 2 * cosine) / BLOCKS * (1 + 1e-9) + 1e-12


def _cells(cosine: float):
    radius = _budget(cosine) ** 0.5
    side = radius * CELL_RADII

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            sizes = np.diff(lists.offsets.to_numpy())
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                part = batch.take(pa.array(rows))
                vectors = part.column("embedding").flatten().to_numpy().reshape(len(rows), size)
                blocks = _rotated(vectors)
                axes = min(GRID_AXES, blocks.shape[2])
                # Two values at most a radius apart both reach the cell of their midpoint.
                low = np.floor((blocks[:, :, :axes] - radius / 2 * 1.001) / side).astype(np.int64)
                high = np.floor((blocks[:, :, :axes] + radius / 2 * 1.001) / side).astype(np.int64)
                for steps in product((0, 1), repeat=axes):
                    own = (high - low >= np.array(steps)).all(2)
                    row, block = np.nonzero(own)
                    if len(row):
                        cell = low[row, block] + np.array(steps)
                        take = part.take(pa.array(row))
                        yield pa.record_batch(
                            [take.column("vec_id"), take.column("label"), take.column("copies"),
                             pa.array([x.tobytes() for x in vectors[row]], pa.binary()), pa.array(block),
                             pa.ListArray.from_arrays(np.arange(0, cell.size + 1, axes, np.int32), cell.ravel())],
                            ["vec_id", "label", "copies", "vector", "block", "cell"])
    return run


def _search(cosine: float):
    budget = _budget(cosine)
    side = budget**0.5 * CELL_RADII

    def run(group: pa.Table) -> pa.Table:
        ids, copies, part = (group.column(x).to_numpy() for x in ("vec_id", "copies", "part"))
        lists = [np.frombuffer(x.as_buffer(), np.float64) for x in group.column("vector").combine_chunks()]
        block, cell = group.column("block")[0].as_py(), np.array(group.column("cell")[0].as_py())
        vectors = np.stack(lists)
        blocks = _rotated(vectors)
        own = blocks[:, block]
        norm = (own**2).sum(1)
        near = norm[:, None] + norm - 2 * own @ own.T <= budget + 1e-9
        near &= np.triu(np.ones(near.shape, bool), 1)
        if part.min() != part.max():
            near &= part[:, None] != part
        a, b = np.nonzero(near)
        apart = ((blocks[a] - blocks[b]) ** 2).sum(2) <= budget
        middle = np.floor((own[a, :len(cell)] + own[b, :len(cell)]) / 2 / side).astype(np.int64)
        # A pair that several blocks or cells find counts in one of them.
        mine = apart.any(1) & (apart.argmax(1) == block) & (middle == cell).all(1)
        a, b = a[mine], b[mine]
        length = np.sqrt((vectors**2).sum(1))
        linked = (vectors[a] * vectors[b]).sum(1) / (length[a] * length[b]) >= cosine
        a, b = a[linked], b[linked]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        tree_a, tree_b = _forest(len(ids), a, b)
        some = np.flatnonzero(links)
        return pa.table({
            "vec_id": np.concatenate([ids[some], ids[tree_a]]).astype(np.int64),
            "n_links": np.concatenate([links[some], np.zeros(len(tree_a))]).astype(np.int64),
            "other": pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(ids[tree_b], pa.int64())])})
    return run


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what all links connect: fewer than n."""
    if len(a) < n:
        return a, b
    linked = np.zeros((n, n), bool)
    linked[a, b] = linked[b, a] = True
    left, tree = linked.any(1), []
    while left.any():
        reached = [int(left.argmax())]
        left[reached[0]] = False
        while reached:
            x = reached.pop()
            new = np.flatnonzero(linked[x] & left)
            left[new] = False
            tree += [(x, y) for y in new.tolist()]
            reached += new.tolist()
    x, y = np.array(tree, np.int64).reshape(-1, 2).T
    return x, y


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link embeddings of one label whose cosine is at least ``cosine``.

    ``vectors`` has vec_id, embedding (array of numbers) and label.  Returns
    for each vec_id ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id reachable over links, itself included)
    and ``kept`` (it is that vector).

    Vectors that are null, empty, zero or hold null or non-finite values, and
    those with a null label, are linked with nothing; so are vectors of
    different lengths.  A vec_id that comes more than once is one vector, the
    smallest.  Rows without a vec_id are left out; other columns are ignored.

    Equal vectors are folded into one that counts for all.  Grid cells with
    many vectors are cut into parts, and each pair of parts is searched by
    itself, so no task holds more than two parts.
    """
    rows = (vectors.where("vec_id is not null")
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                    F.col("embedding").cast("array<double>").alias("embedding"))
            .groupBy("vec_id").agg(F.min(F.struct("embedding", "label")).alias("r"))
            .select("vec_id", "r.label", "r.embedding"))
    good = F.expr("""label is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))""")
    rows = written(rows.withColumn("content", F.when(good, F.sha2(F.to_json("embedding"), 256))), "vectors")
    same = written(rows.where("content is not null").groupBy("label", "content")
                   .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "classes")
    first = rows.join(same.withColumnRenamed("first_id", "vec_id").select("vec_id", "copies"), "vec_id")
    cells = written(first.select("vec_id", "label", "copies", "embedding").mapInArrow(
        _cells(cosine), "vec_id long, label string, copies long, vector binary, block long, cell array<long>"), "cells")
    key = ["label", "block", "cell"]
    parts = cells.groupBy(*key).agg(F.ceil(F.count("*") / PART_VECTORS).cast("int").alias("parts"))
    spread = (cells.join(dealt(parts), key)
              .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int"))
              .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
              .withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other")))
    found = written(spread.groupBy(*key, "i", "j").applyInArrow(
        _search(cosine), "vec_id long, n_links long, other long"), "found")
    counts = found.where("other is null").groupBy("vec_id").agg(F.sum("n_links").alias("links"))
    reach = components(found.where("other is not null").select("vec_id", "other"))
    named = (same.join(counts, same.first_id == counts.vec_id, "left").drop("vec_id")
             .join(reach, F.col("first_id") == F.col("node"), "left")
             .select("label", "content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    return (rows.select("vec_id", "label", "content").join(dealt(named), ["label", "content"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
