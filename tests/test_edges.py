"""Hand-built edge rows for the readers and operators.

All rows below are made up for these tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import write_tables
from wearlytics.functions.paths import begin_ms_of_name, user_of_path
from wearlytics.functions.times import ntz_to_millis, parse_app_time, parse_app_time_frac
from wearlytics.operators import histogram as H
from wearlytics.operators import raw as R
from wearlytics.plans import catalog, ingest, logs, raw, scores
from wearlytics.sources.catalog import upload_catalog
from wearlytics.sources.lines import log_entries, raw_rows, score_rows

UUID = "00000000-0000-4000-8000-000000000001"
FOLDER = f"2023-03-04_12:30:05.123456_acme_one_1.2.3-4_{UUID}"
FOLDER_US = f"2023-03-04_12_30_05.123456_acme_one_x_1.2.3-4_{UUID}"
LINES = "path string, line_no int, line string"


def test_folder_names(spark):
    names = [(FOLDER,), (FOLDER_US,), (f"2023-03-04_12:30:05.123456_acme_one_1.2.3_{UUID}",),
             ("notes",), ("tmp upload 3",)]
    cat = upload_catalog(spark.createDataFrame(names, "dir_name string")).collect()
    assert {r.dir_name for r in cat} == {FOLDER, FOLDER_US}
    by_name = {r.dir_name: r for r in cat}
    assert by_name[FOLDER_US].model == "one_x"
    assert by_name[FOLDER].initial_app_start == dt.datetime(2023, 3, 4, 12, 30, 5, 123456)
    assert (by_name[FOLDER].major, by_name[FOLDER].build) == (1, 4)


def test_path_parts(spark):
    df = spark.createDataFrame([(f"{FOLDER}/points/1-a.csv",), ("notes/points/1-a.csv",),
                                ("x/raw/abc-1.csv",), ("x/raw/123.csv",), ("x/raw/0042-q",)],
                               "path string")
    got = df.select(user_of_path("path").alias("u"),
                    begin_ms_of_name(F.substring_index("path", "/", -1)).alias("b")).collect()
    assert [r.u for r in got] == [UUID, None, None, None, None]
    assert [r.b for r in got] == [1, 1, 0, 0, 42]


def test_score_rows(spark):
    p = f"{FOLDER}/points/1-a.csv"
    lines = [(p, 0, "1000,50.5,3.0,1.0,sitting"), (p, 0, "1000,50.5,3.0,1.0,sitting"),
             (p, 1, "0,1,1,1,x"), (p, 2, "-5,1,1,1,x"), (p, 3, "t17,1,1,1,x"),
             (p, 4, "2000,,4.0,2.0,lying"), (p, 5, "3000,7,8"), (p, 6, "4000,1,2,3,walk,extra"),
             ("notes/points/1-a.csv", 0, "1000,1,1,1,x")]
    out = {r.line_no: r for r in score_rows(spark.createDataFrame(lines, LINES)).collect()}
    assert sorted(out) == [0, 4, 5, 6]
    assert out[4].score is None and out[4].posture == 4.0
    assert out[5].movement is None and out[5].activity is None
    assert out[6].activity == "walk"
    assert out[0].ts == dt.datetime(1970, 1, 1, 0, 0, 1)


def test_raw_rows_both_widths(spark):
    p = f"{FOLDER}/raw/1-a.csv"
    n18 = ",".join(["1"] * 36 + ["2", "3", "4", "5", "6", "7", "3900", "5000"])
    n2 = "1,,3,x,2,3,4,5,6,7,3900,6000"
    lines = [(p, 0, n18), (p, 1, n2), (p, 2, "1,2,3,4,5,6,7"), (p, 3, "1,2,3,4,5,6,7,8,9,10,11,0")]
    out = {r.line_no: r for r in raw_rows(spark.createDataFrame(lines, LINES)).collect()}
    assert sorted(out) == [0, 1]
    assert out[0].n_sensors == 18 and len(out[0].left) == 18 and out[0].acc == [2, 3, 4]
    assert out[1].left == [1, None] and out[1].right == [3, None]
    assert out[1].gyro == [5, 6, 7] and out[1].v == 3900


def test_log_lines(spark):
    p = f"{FOLDER}/logs/1-a.csv"
    lines = [(p, 0, "2023-03-04 12:30:05.123456, Trigger, INFO, vibration: 3"),
             (p, 1, "2023-03-04 12_30_05.123456, Ble, WARNING, disconnected from FTA12"),
             (p, 2, "2023-03-04 12:30:05.5, Store, SEVER, a,b,c"),
             (p, 3, "2023-03-04 12:30:05.5, Store, SEVERE, kept"),
             (p, 4, "not a time, Store, INFO, dropped"),
             (p, 5, "2023-03-04 12:30:05.5, too, short"),
             (p, 6, "  2023-03-04 12:30:05.5, Store, INFO, leading blanks   "),
             (p, 7, "2023-03-04 12:30:05, Store, severe, wrong case")]
    out = {r.line_no: r for r in log_entries(spark.createDataFrame(lines, LINES)).collect()}
    assert sorted(out) == [0, 1, 2, 3]
    assert out[2].level == "SEVERE" and out[2].message == "a, b, c"
    assert out[1].ts == dt.datetime(2023, 3, 4, 12, 30, 5)


def test_time_parsers(spark):
    texts = ["2023-03-04 12:30:05.123456789", "2023-03-04 12_30_05.5", "2023-03-04 12:30:05",
             " 2023-03-04 12:30:05.1", "2023-02-30 12:30:05.1", "1969-12-31 23:59:59.9995"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_app_time("t").alias("a"), parse_app_time_frac("t").alias("b")).collect()
    assert got[0].b == dt.datetime(2023, 3, 4, 12, 30, 5, 123456)
    assert got[1].a == dt.datetime(2023, 3, 4, 12, 30, 5)
    assert got[2].a is not None and got[2].b is None
    assert got[3].a is None and got[4].a is None and got[4].b is None
    ms = df.select(ntz_to_millis(parse_app_time_frac("t")).alias("m")).collect()
    assert ms[5].m == -1  # floored toward minus infinity


def test_histogram_equal_columns(spark):
    n = 9_999
    df = spark.range(1, n + 1).select(F.col("id").cast("double").alias("d0"),
                                      F.col("id").cast("double").alias("d1"))
    got = {r.bin: r["count"] for r in H.nd_histogram(df, ["d0", "d1"], 3).collect()}
    assert got == {0: 3333, 1: 0, 2: 0, 3: 0, 4: 3333, 5: 0, 6: 0, 7: 0, 8: 3333}


def test_histogram_spill_and_drop(spark):
    rows = [(0.5, 11.0), (0.5, 25.0), (9.9, 11.0), (-3.0, -3.0), (float("nan"), 1.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = {r.bin: r["count"] for r in H.nd_histogram(df, ["a", "b"], 2, [(0, 10), (0, 10)])
           .where("count > 0").collect()}
    # (0.5, 11): i = (0, 2), flat 2 - spills into the next major bin;
    # (0.5, 25): i = (0, 5), flat 5 >= 4 - dropped;
    # (9.9, 11): i = (1, 2), flat 4 - dropped; negatives go to bin 0;
    # NaN and null rows are dropped.
    assert got == {0: 1, 2: 1}


def test_histogram_dense_groups_and_data_bounds(spark):
    rows = [("u1", 0.0, 0.0), ("u1", 4.0, 4.0), ("u1", float("nan"), 1.0),
            ("u2", 2.0, 2.0), ("u2", 2.0, None)]
    df = spark.createDataFrame(rows, "g string, a double, b double")
    got = sorted((r.g, r.bin, r["count"]) for r in
                 H.nd_histogram(df, ["a", "b"], 2, by=["g"], dense=True).collect())
    # Bounds come from the clean rows: a and b both span [0, 4]; 2.0 sits
    # just below the middle edge, 4.0 lands in the last bin.
    assert got == [("u1", 0, 1), ("u1", 1, 0), ("u1", 2, 0), ("u1", 3, 1),
                   ("u2", 0, 1), ("u2", 1, 0), ("u2", 2, 0), ("u2", 3, 0)]
    edges = {r.dim: r.edges for r in H.histogram_borders(df, ["a", "b"], 2).collect()}
    assert edges == {0: [0.0, 2.0, 4.0], 1: [0.0, 2.0, 4.0]}


def test_quality_verdicts(spark, tmp_path):
    def line(over, t):
        vals = ["600"] * over + ["10"] * (36 - over)
        return ",".join(vals + ["1", "2", "3", "4", "5", "6", "3900", str(t)])

    files = {}
    for name, faulty in [("ok", 1), ("susp", 2), ("sev", 3)]:
        files[f"{FOLDER}/raw/{name}.csv"] = [line(3 if i < faulty else 2, 1000 + i) for i in range(100)]
    edge = ",".join(["500"] * 5 + ["-500"] * 5 + ["0"] * 26 + ["1"] * 6 + ["3900", "1000"])
    files[f"{FOLDER}/raw/edge.csv"] = [edge]
    rows = [(p, i, ln) for p, ls in files.items() for i, ln in enumerate(ls)]
    listing = [(p, 1, dt.datetime(2023, 3, 5)) for p in files] + \
        [(f"{FOLDER}/raw/empty.csv", 0, dt.datetime(2023, 3, 5))]
    root = write_tables(spark, tmp_path, raw_lines=(rows, LINES),
                        file_listing=(listing, "path string, size_bytes bigint, modified_at timestamp"))
    got = {r.path.split("/")[-1]: (r.n_rows, r.n_faulty, r.verdict)
           for r in raw.quality_report(spark, root).collect()}
    assert got == {"ok.csv": (100, 1, "ok"), "susp.csv": (100, 2, "suspicious"),
                   "sev.csv": (100, 3, "severe"), "edge.csv": (1, 0, "ok"),
                   "empty.csv": (0, 0, "severe")}


def test_data_points_fails_on_null(spark, tmp_path):
    p = f"{FOLDER}/points/1-a.csv"
    root = write_tables(spark, tmp_path, point_lines=([(p, 0, "1000,1,,1,x")], LINES))
    with pytest.raises(Exception):
        scores.data_points(spark, root).collect()


def test_blocks_tie_and_exact_gap(spark, tmp_path):
    p = f"{FOLDER}/points/1-a.csv"
    ts = [1_000_000, 1_000_000, 1_300_000, 1_600_001, 1_600_001]
    root = write_tables(spark, tmp_path, point_lines=(
        [(p, i, f"{t},1,1,1,x") for i, t in enumerate(ts)], LINES))
    got = sorted((r.n_rows,) for r in scores.activity_blocks(spark, root).collect())
    assert got == [(2,), (3,)]


APP_OK = ('{"shirtComfort": "comfy", "sensorIsMoving": "good", "shirtWearDuration": "day", '
          '"shirtWearWeekly": "two", "usageDuration": "four", "appUsability": "na", '
          '"deviceBenefit": "useful", "vibrationIs": "weak", "reductionWhileSitting": "good", '
          '"occuredBugs": "no", "buyDevice": "yes", "shirtWearLocations": {"work": true}, '
          '"vibrationBenefit": 1, "saturationBenefit": 2.5, "evaluationBenefit": 3, '
          '"miniExerciseBenefit": 4, "trainingBenefit": 5, "vibrationLevelPref": 6, '
          '"devicePrice": 7, "increaseWhileMoving": "good", "eMail": "someone@example.invalid", '
          '"otherWishes": null, "extra": 1}')
HEALTH_OK = ('{"gender": "male", "backpainFrequency": "no", "painProblems": "no", '
             '"standingDesk": "yes", "sittingStandingSwitch": "never", "heavyObject": "no", '
             '"highObject": "no", "longStanding": "no", "lowObject": "no", '
             '"knowAboutProgram": "na", "age": 17, "weight": 2.5, "bodyHeight": 20, '
             '"backpainLevel": 1, "walkingPainLevel": 1, "postureSelf": 1, "mobilifySelf": 1, '
             '"movementAtWork": 1, "movementFreeTime": 1, "ifBackpainWhere": {"hip": true}, '
             '"ifBackpainWhereLR": {"hip": -2, "na": 1.5, "lumbal": 3}, '
             '"walkingPain": {"no": false}, "motivatedForProgram": null}')


def _feedback(spark, tmp_path, docs):
    fb = f"{FOLDER}/feedback"
    rows = [(f"{fb}/{name}", content) for name, content in docs]
    return write_tables(spark, tmp_path, feedback_files=(rows, "path string, content string"))


def test_daily_activity_labels(spark, tmp_path):
    da = f"{FOLDER}/dailyActivity"
    rows = [(f"{da}/2023-03-05 07_00_00.txt", "office\nnotes"), (f"{da}/2023-03-06 07:00:00.txt", " office"),
            (f"{da}/2023-03-07 07:00:00.txt", "Office"), (f"{da}/2023-03-08 07:00:00.txt", ""),
            (f"{da}/bad name.txt", "travel"), (f"{da}/2023-03-09 07:00:00.txt", "homeOffice")]
    root = write_tables(spark, tmp_path, activity_files=(rows, "path string, content string"))
    got = {r.path.split("/")[-1]: r.label for r in ingest.ingest_daily_activity(spark, root).collect()}
    assert got == {"2023-03-05 07_00_00.txt": "Office", "2023-03-06 07:00:00.txt": "Other",
                   "2023-03-07 07:00:00.txt": "Other", "2023-03-08 07:00:00.txt": "Other",
                   "2023-03-09 07:00:00.txt": "Homeoffice"}


def test_sensor_names_first_match_per_file(spark, tmp_path):
    p1, p2 = f"{FOLDER}/logs/1-a.csv", f"{FOLDER}/logs/2-b.csv"
    rows = [(p1, 2, "x FTAAA"), (p1, 0, "nothing"), (p1, 1, "FT00B then FT00C"),
            (p2, 0, "lower ft123 and FTzzz"), (p2, 5, "FTB00")]
    root = write_tables(spark, tmp_path, log_lines=(rows, LINES))
    got = logs.sensor_names(spark, root).first()
    assert got.sensors == ["FT00B", "FTB00"]


def test_app_version_and_rollup(spark, tmp_path):
    dirs = [(FOLDER, dt.datetime(2023, 3, 4)), (FOLDER_US, dt.datetime(2023, 3, 5)),
            (f"2023-03-04_12:30:05.1_acme_one_1.2.x-4_{UUID}", dt.datetime(2023, 3, 5)),
            ("a_b", dt.datetime(2023, 3, 5))]
    root = write_tables(spark, tmp_path, upload_dirs=(dirs, "dir_name string, listed_at timestamp"))
    versions = {r.text: r.valid for r in catalog.app_version(spark, root).collect()}
    assert versions == {"1.2.3-4": True, "1.2.x-4": False}
    starts = {r.brand: r.n_dirs for r in catalog.first_start(spark, root).collect()}
    assert starts == {"acme": 2, None: 2}


def test_unpack_pads_short_arrays(spark):
    df = spark.createDataFrame([("p", 0, [1, 2], [3, 4], [5, 6, 7], [8, 9, 10], 1, dt.datetime(2023, 1, 1))],
                               "path string, line_no int, left array<int>, right array<int>, "
                               "acc array<int>, gyro array<int>, v int, ts timestamp")
    row = R.unpack_arrays(df).first()
    assert (row.l2, row.l3, row.l18, row.r1, row.gamma) == (2, None, None, 3, 10)


def test_field_helpers_match_split(spark):
    from wearlytics.functions.fields import field_count, first_field, last_field, nth_field
    texts = ["", ",", "a", "a,b", "a,,", ",b,c,", "ä,ß,€,x", "1,2,3,4,5,6"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", field_count("s").alias("n"), first_field("s").alias("f"),
                     last_field("s").alias("l"), nth_field("s", 2).alias("third")).collect()
    for r in rows:
        parts = r.s.split(",")
        assert (r.n, r.f, r.l) == (len(parts), parts[0], parts[-1])
        assert r.third == (parts[2] if len(parts) > 2 else None)


def test_raw_motion_check_on_text_matches_parsed(spark):
    def line(n, x="1", y="2", z="3", t="1680000000000"):
        return ",".join(["5"] * (2 * n) + [x, y, z, "4", "5", "6", "3900", t])
    lines = [line(18), line(2), line(18, x=""), line(2, y="abc"), line(18, z="1.5"),
             line(2, x="-7"), line(18, t="0"), "1,2,3", ""]
    df = spark.createDataFrame([(f"{FOLDER}/raw/1680000000000-a.csv", i, s)
                                for i, s in enumerate(lines)], LINES)
    parsed = raw_rows(df).where(F.get("acc", 0).isNotNull() & F.get("acc", 1).isNotNull()
                                & F.get("acc", 2).isNotNull())
    checked = raw_rows(df, require_motion=True)
    assert sorted(r.line_no for r in checked.collect()) == \
        sorted(r.line_no for r in parsed.collect()) == [0, 1, 5]


def test_scan_stage_filters_do_not_split_lines(spark, tmp_path, capsys):
    raw_line = ",".join(["1"] * 36 + ["2", "3", "4", "5", "6", "7", "3900", "1680000000000"])
    root = write_tables(spark, tmp_path,
                        raw_lines=([(f"{FOLDER}/raw/1-a.csv", 0, raw_line)], LINES),
                        point_lines=([(f"{FOLDER}/points/1-a.csv", 0, "1680000000000,50,1,1,x")],
                                     LINES),
                        log_lines=([(f"{FOLDER}/logs/1-a.csv", 0,
                                     "2023-03-04 12:30:05.1, Ble, INFO, hi")], LINES),
                        solved_angles=([(f"{FOLDER}/raw/1-a.csv", 0, 0.2, [0.01] * 18, 50.0, 400.0)],
                                       "path string, line_no int, pitch double, alpha array<double>, "
                                       "end_y double, end_z double"))
    jobs = [raw.movement_score, raw.posture_distribution, raw.nth_sample,
            scores.between, scores.one_day, logs.log_search]
    for job in jobs:
        job(spark, root).explain("formatted")
        plan = capsys.readouterr().out
        # Every Filter that reads the line text sits in the scan stage.
        line_filters = [section for section in plan.split("\n\n")
                        if ") Filter" in section.split("\n")[0] and "line#" in section]
        assert line_filters, job.__name__
        for section in line_filters:
            assert "split(" not in section, (job.__name__, section)
