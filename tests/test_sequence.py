"""The day-bucketed ordered operators equal plain per-user sequential
computations (brute force in Python) on rows that cross day edges, have
days with very few rows, repeat times, and contain nulls."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from wearlytics.operators import raw as R
from wearlytics.operators import sequence as SQ
from wearlytics.operators.timeslice import range_join

EPOCH = dt.datetime(1970, 1, 1)
DAY_MS = 86_400_000


def _times(rng, n, start_ms):
    """Times with gaps of every size: ties, short steps, exactly 5 minutes,
    hours, and whole days; several land right around midnight."""
    t, out = start_ms, []
    for _ in range(n):
        step = rng.choice([0, 1000, 299_999, 300_000, 300_001, 3_600_000, DAY_MS,
                           2 * DAY_MS + 5, rng.randint(0, 900_000)])
        t += step
        out.append(t)
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    out = []
    for u in range(4):
        start = 1_685_577_000_000 + u * 1000  # late evening of 2023-05-31 UTC
        for i, t in enumerate(_times(rng, 150 if u else 20, start)):
            x = rng.randint(-50, 50)
            out.append((f"user-{u}", f"f{u}/{i // 40}", i, t,
                        None if rng.random() < 0.05 else float(rng.randint(0, 100)),
                        [x, rng.randint(-50, 50), rng.randint(-50, 50)]))
    return out


@pytest.fixture(scope="module")
def df(spark, rows):
    schema = "user_uuid string, path string, line_no int, t bigint, score double, acc array<int>"
    return spark.createDataFrame(rows, schema).withColumn("ts", F.timestamp_millis("t"))


def _by_user(rows):
    users = {}
    for r in sorted(rows, key=lambda r: (r[0], r[3], r[1], r[2])):
        users.setdefault(r[0], []).append(r)
    return users


def _ts(ms):
    return EPOCH + dt.timedelta(milliseconds=ms)


def test_blocks_match_sequential(df, rows):
    expected = set()
    for user, seq in _by_user(rows).items():
        start = prev = None
        n = 0
        for r in seq:
            if prev is None or r[3] - prev > 300_000:
                if start is not None:
                    expected.add((user, _ts(start), _ts(prev), n))
                start, n = r[3], 0
            n += 1
            prev = r[3]
        expected.add((user, _ts(start), _ts(prev), n))
    got = {tuple(r) for r in SQ.blocks(df).select("user_uuid", "block_start", "block_end",
                                                  "n_rows").collect()}
    assert got == expected
    assert any(b[1].date() != b[2].date() for b in expected), "a block should cross midnight"


def test_previous_value_matches_sequential(df, rows):
    expected = {}
    for user, seq in _by_user(rows).items():
        prev = None
        for i, r in enumerate(seq):
            expected[(r[1], r[2])] = None if i == 0 or r[4] is None or prev is None else r[4] - prev
            prev = r[4]
    out = SQ.with_previous(df, ["score"], ["ts", "path", "line_no"])
    got = {(r.path, r.line_no): (None if r.score is None or r.prev_score is None
                                 else r.score - r.prev_score) for r in out.collect()}
    assert got == expected


def test_movement_matches_sequential(df, rows):
    expected = {}
    for user, seq in _by_user(rows).items():
        d = [None]
        for i in range(1, len(seq)):
            d.append(sum(abs(a - b) for a, b in zip(seq[i][5], seq[i - 1][5])))
        for i, r in enumerate(seq):
            expected[(r[1], r[2])] = 0.0 if i < 15 else sum(d[i - 14:i + 1]) / 15 / 8
    got = {(r.path, r.line_no): r.movement for r in R.movement_score(df).collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)


@pytest.mark.parametrize("i", [0, 1, 17, 149, 150])
def test_nth_in_order(df, rows, i):
    expected = {(u, seq[i][1], seq[i][2]) for u, seq in _by_user(rows).items() if len(seq) > i}
    got = {(r.user_uuid, r.path, r.line_no)
           for r in SQ.nth_in_order(df, i, ["ts", "path", "line_no"]).collect()}
    assert got == expected


def test_range_join_matches_pairs(spark, df, rows):
    spans = [("user-1", rows[30][3], rows[30][3] + 7_200_000),
             ("user-1", rows[30][3] + 3_600_000, rows[30][3] + 3 * DAY_MS),
             ("user-2", rows[200][3], rows[200][3]),
             ("user-9", 0, 10 ** 13)]
    sdf = spark.createDataFrame(spans, "user_uuid string, b bigint, e bigint").select(
        "user_uuid", F.timestamp_millis("b").alias("start"), F.timestamp_millis("e").alias("end"))
    expected = {(r[1], r[2], s[1]) for r in rows for s in spans if r[0] == s[0] and s[1] <= r[3] <= s[2]}
    got = {(r.path, r.line_no, int(r.start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000))
           for r in range_join(df, sdf, "ts", "start", "end", bucket_ms=3_600_000).collect()}
    assert got == expected


def test_first_in_order_ties_and_null_time(spark):
    rows = [("a", 5, "p2", 1), ("a", 5, "p1", 9), ("a", 7, "p0", 0),
            ("b", None, "p9", 3), ("b", 1, "p0", 0), ("c", 2, "p1", 2), ("c", 2, "p1", 1)]
    df = spark.createDataFrame(rows, "user_uuid string, t bigint, path string, line_no int") \
        .withColumn("ts", F.timestamp_millis("t")).drop("t")
    got = {r.user_uuid: (r.path, r.line_no)
           for r in SQ.nth_in_order(df, 0, ["ts", "path", "line_no"]).collect()}
    assert got == {"a": ("p1", 9), "b": ("p9", 3), "c": ("p1", 1)}
