"""Sensor outages and totals by setting on small made-up logs, against plain Python."""

import datetime as dt
import random

from wearlytics.operators.logs import sensor_outages
from wearlytics.operators.timeslice import totals_by_setting

START = dt.datetime(2023, 5, 1, 23, 58)
ENTRIES = "user_uuid string, path string, line_no int, ts timestamp_ntz, message string"
DAY = 86_400_000_000


def outages(spark, *entries, user="u"):
    rows = [(user, "p", i, START + dt.timedelta(seconds=s), m) for i, (s, m) in enumerate(entries)]
    found = sensor_outages(spark.createDataFrame(rows, ENTRIES)).orderBy("line_no").collect()
    return [(r.sensor, r.line_no, r.reconnected_at is not None, r.seconds, r.n_losses) for r in found]


def test_losses_until_the_reconnection_are_one_outage(spark):
    assert outages(spark, (0, "connected to FT0A1"), (10, "disconnected from FT0A1"), (10, "disconnected from FT0A1"),
                   (20, "connected to FT0B2"), (200, "re-connected to FT0A1"), (210, "disconnected from FT0A1 (was FT0B2)"),
                   (215, "disconnected from nothing"), (230, "idle")) == [("FT0A1", 1, True, 190, 2), ("FT0A1", 5, False, 20, 1)]


def test_an_outage_ends_with_its_block(spark):
    # 300 seconds without an entry stay in the block, 301 don't; the next connection is in another block.
    assert outages(spark, (0, "disconnected from FT0A1"), (300, "idle"), (601, "connected to FT0A1"),
                   (602, "FT0C3 disconnected from FT0A1, then connected to FT0B2")) == [("FT0A1", 0, False, 300, 1), ("FT0A1", 3, False, 0, 1)]


def test_no_entries_no_outages(spark):
    assert outages(spark) == []
    assert outages(spark, (0, None), (1, "")) == []


def test_totals_by_setting_across_days(spark):
    r = random.Random(5)
    rows = [(r.choice("ab"), r.randrange(6 * DAY // 10**9) * 10**9, r.choice([None, 1.0, 2.0, 7.0])) for _ in range(300)]
    settings = [(r.choice("ab"), r.randrange(DAY // 10**9, 5 * DAY // 10**9) * 10**9, r.choice("pq"), i, r.randrange(4)) for i in range(12)]
    settings += [("a", settings[0][1], "z", 1, 9), ("a", settings[0][1], "z", 0, 8), ("c", 5, "p", 0, 1)]
    expected = {}
    for user, at, value in rows:
        held = max((s[1:] for s in settings if s[0] == user and s[1] <= at), default=(None,))[-1]
        expected.setdefault((user, held), []).append((at // DAY, value))
    got = totals_by_setting(spark.createDataFrame(rows, "user_uuid string, at long, score double"),
                            spark.createDataFrame(settings, "user_uuid string, at long, path string, line_no int, setting int"), "score")
    got = {(x.user_uuid, x.setting): (x.n_rows, x.n_days, x["mean"]) for x in got.collect()}
    assert got.keys() == expected.keys()
    for key, own in expected.items():
        values = [v for _, v in own if v is not None]
        mean = sum(values) / len(values) if values else None
        assert got[key] == (len(own), len({d for d, _ in own}), mean)
