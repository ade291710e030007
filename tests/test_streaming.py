"""Streaming jobs: restarts, repeated deliveries and late files.

The landing files are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wearlytics.operators import sequence as SQ
from wearlytics.session import fresh_dir
from wearlytics.sources.lines import score_rows
from wearlytics.streaming import jobs as J
from wearlytics.streaming import store as S

UUID = "00000000-0000-4000-8000-000000000002"
FOLDER = f"2023-03-04_12:30:05.1_acme_one_1.2.3-4_{UUID}"
LINES = "path string, line_no int, line string"
T0 = 1_680_000_000_000


def _land(spark, landing, rows):
    spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(landing)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_points_and_blocks_stream(spark):
    landing, table, ckpt, view = (fresh_dir(spark, n) for n in ("land", "tab", "ck", "view"))
    table2, ckpt2 = fresh_dir(spark, "tab2"), fresh_dir(spark, "ck2")
    a, b = f"{FOLDER}/points/{T0}-a.csv", f"{FOLDER}/points/{T0 + 600_000}-b.csv"
    first = [(a, i, f"{T0 + i * 200_000},{i},1,1,x") for i in range(3)]
    second = [(b, i, f"{T0 + 900_000 + i * 200_000},{i},1,1,x") for i in range(2)]
    late = [(f"{FOLDER}/points/{T0 + 500_000}-c.csv", 0, f"{T0 + 650_000},5,1,1,x")]

    def start_points():
        return J.ingest_points_stream(spark, landing, table, ckpt, max_files_per_trigger=1)

    def start_blocks():
        return J.activity_blocks_stream(spark, landing, table2, view, ckpt2, max_files_per_trigger=1)

    _land(spark, landing, first)
    _run(start_points())
    _run(start_blocks())
    assert len(J.read_activity_blocks(spark, view).collect()) == 1
    _land(spark, landing, second + [first[1]])
    _run(start_points())
    _run(start_blocks())
    assert len(J.read_activity_blocks(spark, view).collect()) == 2
    _land(spark, landing, late)
    _run(start_points())
    _run(start_blocks())

    everything = spark.createDataFrame(first + second + late, LINES)
    stored = spark.read.parquet(table)
    assert stored.count() == 6
    assert stored.groupBy("path", "line_no").count().where("count > 1").count() == 0
    expected = {tuple(r) for r in SQ.blocks(score_rows(everything)).collect()}
    got = {tuple(r) for r in J.read_activity_blocks(spark, view)
           .select("user_uuid", "block_start", "block_end", "n_rows").collect()}
    assert got == expected and len(got) == 1  # the late file joined the two blocks


def test_quality_stream_listing_after_lines(spark):
    lines_landing, listing_landing = fresh_dir(spark, "rl"), fresh_dir(spark, "fl")
    facts, files, view, ckpt = (fresh_dir(spark, n) for n in ("facts", "files", "qv", "ck"))
    path = f"{FOLDER}/raw/{T0}-r.csv"
    good = ",".join(["1"] * 4 + ["1", "2", "3", "4", "5", "6", "3900"])
    bad = ",".join(["600"] * 3 + ["1"] + ["1", "2", "3", "4", "5", "6", "3900"])

    def run():
        _run(J.quality_stream(spark, lines_landing, listing_landing, facts, files, view, ckpt))

    _land(spark, lines_landing, [(path, i, f"{good},{T0 + i}") for i in range(10)])
    spark.createDataFrame([(f"{FOLDER}/raw/{T0}-empty.csv", 0, dt.datetime(2023, 4, 1))],
                          J.LISTING_SCHEMA).write.mode("append").parquet(listing_landing)
    run()
    got = {r.path.split("/")[-1]: r.verdict for r in J.read_quality(spark, view).collect()}
    assert got == {f"{T0}-empty.csv": "severe"}  # the first file is not listed yet
    # The listed size is that of eleven lines; ten have arrived.
    size = 10 * len(f"{good},{T0}\n") + len(f"{bad},{T0}\n")
    spark.createDataFrame([(path, size, dt.datetime(2023, 4, 1))], J.LISTING_SCHEMA) \
        .write.mode("append").parquet(listing_landing)
    run()
    assert J.read_quality(spark, view).where(F.col("n_rows") > 0).count() == 0
    _land(spark, lines_landing, [(path, 10, f"{bad},{T0 + 10}"), (path, 0, f"{good},{T0}")])
    run()
    got = {r.path.split("/")[-1]: (r.n_rows, r.n_faulty, r.verdict)
           for r in J.read_quality(spark, view).where(F.col("n_rows") > 0).collect()}
    assert got == {f"{T0}-r.csv": (11, 1, "severe")}


@pytest.mark.parametrize("start", [
    lambda spark, land, table, view, ckpt: J.ingest_points_stream(spark, land, table, ckpt),
    J.daily_summary_stream,
    J.activity_blocks_stream,
    J.log_events_stream,
])
def test_many_users_share_stored_files(spark, start):
    """A batch adds few files to the stored table, however many users it holds."""
    landing, table, view, ckpt = (fresh_dir(spark, n) for n in ("land", "tab", "view", "ck"))
    times = {"points": f"{T0},5,1,1,x", "logs": "2023-04-01 12:30:05.1, Ble, INFO, hi"}
    _land(spark, landing, [(f"{FOLDER[:-3]}{i:03d}/{kind}/{T0}-a.csv", 0, times[kind])
                           for i in range(60) for kind in times])
    _run(start(spark, landing, table, view, ckpt))
    stored = spark.read.parquet(table)
    assert stored.select("user_uuid").distinct().count() == 60
    assert len(stored.inputFiles()) <= 4


@pytest.mark.parametrize("start", [
    lambda spark, land, table, view, ckpt: J.ingest_points_stream(spark, land, table, ckpt),
    J.daily_summary_stream,
    J.activity_blocks_stream,
    J.log_events_stream,
])
def test_kept_batch_has_few_partitions(spark, start, monkeypatch):
    """Kept rows don't stay in as many partitions as a shuffle made."""
    found = []

    def partitions_of(rows, partition):
        found.append(rows.rdd.getNumPartitions())
        return S.partitions_of(rows, partition)

    monkeypatch.setattr(J, "partitions_of", partitions_of)
    landing, table, view, ckpt = (fresh_dir(spark, n) for n in ("land", "tab", "view", "ck"))
    _land(spark, landing, [(f"{FOLDER}/points/{T0}-a.csv", 0, f"{T0},5,1,1,x"),
                           (f"{FOLDER}/logs/{T0}-a.csv", 0, "2023-04-01 12:30:05.1, Ble, INFO, hi")])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        _run(start(spark, landing, table, view, ckpt))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found and max(found) <= 2 * spark.sparkContext.defaultParallelism
    assert spark.read.parquet(table).count() == 1


def test_line_comes_again_with_new_lines_of_its_file(spark):
    """Of a file that comes again, only the lines not stored yet are added."""
    table = fresh_dir(spark, "tab")
    schema = "path string, line_no int, day string"
    for rows in ([("a", 0, "x"), ("b", 0, "x")], [("a", 0, "x"), ("a", 1, "x"), ("a", 1, "x"), ("c", 0, "y")]):
        batch = spark.createDataFrame(rows, schema)
        S.append_new(batch, table, J.LINE_KEY, "day", S.partitions_of(batch, "day"))
    stored = spark.read.parquet(table).select("path", "line_no", "day").collect()
    assert sorted(map(tuple, stored)) == [("a", 0, "x"), ("a", 1, "x"), ("b", 0, "x"), ("c", 0, "y")]
