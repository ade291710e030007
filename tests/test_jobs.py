"""Jobs checked on small made-up rows and against reference SQL."""

import datetime as dt
import os
import random

import pytest

from tests.conftest import write_tables
from tests.reference import diff_rows, duckdb_rows
from wearlytics import tables
from wearlytics.plans import ingest, privacy, raw, roundtrip, scores, study, users

FOLDER = "2023-03-01_10:00:00.000001_acme_one_1.2.3-4_" + "0" * 35 + "a"
LINES = "path string, line_no int, line string"
T0 = 1_680_000_000_000


def point_table(spark, tmp_path, lines, name="p"):
    return write_tables(spark, tmp_path / name, point_lines=(
        [(f"{FOLDER}/points/{T0}-a.csv", i, x) for i, x in enumerate(lines)], LINES))


def test_data_points_fail_on_a_null_however_they_are_used(spark, tmp_path):
    good = point_table(spark, tmp_path, [f"{T0},50,1.5,0,walk", "0,1,,,"], "good")
    assert [tuple(r)[1:] for r in scores.data_points(spark, good).collect()] == [(T0, 1.5)]
    bad = point_table(spark, tmp_path, [f"{T0},50,1.5,0,walk", f"{T0},50,,0,walk"], "bad")
    for use in (lambda df: df.count(), lambda df: df.select("t_ms").collect(), lambda df: df.collect()):
        with pytest.raises(Exception, match="null posture in score rows"):
            use(scores.data_points(spark, bad))


def test_bad_cells_cost_their_row_or_value_only(spark, tmp_path):
    root = point_table(spark, tmp_path, [f"{T0},50f,0x1p3,NaN,a", f"{T0}000000,1,1,1,b", f"{T0},-1.5e1,.5, 2,c"])
    got = {r.activity: (r.score, r.posture, r.movement) for r in ingest.ingest_points(spark, root, str(tmp_path / "o")).collect()}
    assert got == {"a": (None, None, None), "c": (-15.0, 0.5, 2.0)}
    dropped = spark.read.parquet(str(tmp_path / "o" / "dropped_lines")).first()
    assert (dropped.n_lines, dropped.n_dropped) == (3, 1)


def test_user_day_reads_the_day(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = scores.user_day_scores(spark, root).collect()
    assert rows
    user, day = rows[0].user_uuid, scores.user_day_scores(spark, root).selectExpr("date(min(ts)) d").first().d
    same = scores.one_day(spark, root, day).where(f"user_uuid = '{user}'").collect()
    assert {(r.path, r.line_no) for r in rows} == {(r.path, r.line_no) for r in same}
    assert scores.user_day_scores(spark, root, "nobody", day).count() == 0


def test_posture_by_activity(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    _, expected = duckdb_rows(root, raw.POSTURE_BY_ACTIVITY_SQL)
    assert diff_rows(raw.posture_by_activity(spark, root).collect(), expected) == ""


def test_blanks_in_paths_survive_csv(spark, tmp_path):
    path = f"{FOLDER}/raw/a 1 "
    root = write_tables(spark, tmp_path / "t", raw_lines=([(path, 0, ",".join(["1"] * 43 + [str(T0)]))], LINES))
    rows = roundtrip.roundtrip_csv(spark, root, str(tmp_path / "csv")).collect()
    assert [r.path for r in rows] == [path]


def test_sensor_faults_take_any_reading(spark, tmp_path):
    line = ",".join(["-2147483648", "501", "-500", *["1"] * 40, str(T0)])
    root = write_tables(spark, tmp_path, raw_lines=([(f"{FOLDER}/raw/{T0}-a.csv", 0, line)], LINES))
    over = {r.position: r.n_over for r in study.sensor_faults(spark, root).collect() if r.side == "left"}
    assert (over[1], over[2], over[3]) == (1, 1, 0)


def session_table(spark, tmp_path, scored, alerts):
    """Scores (ms, score) and alerts (second, strength) of one user, all made up."""
    lines = [(f"{FOLDER}/points/1-a.csv", i, f"{t},{x},1,1,a") for i, (t, x) in enumerate(scored)]
    for i, (second, strength) in enumerate(alerts):
        at = dt.datetime.fromtimestamp(second, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.5")
        lines.append((f"{FOLDER}/logs/1-a.csv", i, f"{at}, VibrationTrigger, INFO, vibration: {strength}"))
    return write_tables(spark, tmp_path, session_lines=(lines, LINES))


def test_vibration_effect_by_brute_force(spark, tmp_path):
    r = random.Random(1)
    midnight = 1_680_048_000
    scored = [(midnight * 1000 + r.randrange(-400_000, 400_000), r.choice(["", 10, 20, 55])) for _ in range(150)]
    scored += [((midnight + 5) * 1000 - 1, 1), ((midnight + 5) * 1000, 2)]
    alerts = [(midnight + r.randrange(-500, 500), r.choice([1, 2, "x"])) for _ in range(40)] + [(midnight + 5, 1)] * 2
    sides = {}
    for a, strength in alerts:
        near = [[x for t, x in scored if x != "" and low <= t - a * 1000 < low + 60_000] for low in (-60_000, 0)]
        if all(near):
            sides.setdefault(None if strength == "x" else strength, []).append([sum(n) / len(n) for n in near])
    got = {x.strength: x for x in study.vibration_effect(spark, session_table(spark, tmp_path, scored, alerts)).collect()}
    assert set(got) == set(sides) and len(sides) == 3
    for strength, pairs in sides.items():
        before, after = (sum(x) / len(pairs) for x in zip(*pairs))
        x = got[strength]
        assert x.n_alerts == len(pairs)
        assert (x.mean_before, x.mean_after, x.mean_change) == pytest.approx((before, after, after - before))


def test_erased_user_is_gone_and_nobody_else(spark, data_dir, tmp_path):
    root, once, twice = os.path.join(data_dir, "sf0.001"), str(tmp_path / "1"), str(tmp_path / "2")
    user = scores.busiest_user(spark, root)
    assert sum(r.n_removed for r in privacy.erase_user(spark, root, user, once).collect()) > 0
    for name, column in tables.STORED_TABLES.items():
        before, after = (spark.read.parquet(f"{x}/{name}.parquet") for x in (root, once))
        others = before.where(f"not endswith(split_part({column}, '/', 1), '_{user}')")
        assert others.exceptAll(after).isEmpty() and after.exceptAll(others).isEmpty(), name
    assert all(r.n_removed == 0 for r in privacy.erase_user(spark, once, user, twice).collect())


def test_release_holds_no_small_group(spark, data_dir, tmp_path):
    root, out, links = os.path.join(data_dir, "sf0.01"), str(tmp_path / "release"), str(tmp_path / "links")
    for k in (2, 4, 100):
        release = privacy.research_release(spark, root, k, f"{out}{k}", f"{links}{k}")
        rows = release.collect()
        groups = {}
        for r in rows:
            groups.setdefault(r.gender, set()).add(r.pseudonym)
        assert all(len(g) >= k for g in groups.values()), k
        assert bool(rows) == (k < 100)
        users = {r.user_uuid: r.pseudonym for r in spark.read.parquet(f"{links}{k}").collect()}
        assert len(set(users.values())) == len(users)
        text = " ".join(str(r) for r in rows)
        assert not any(u in text for u in users) and "date" not in str(release.dtypes)
