"""Stores of real files, and typed tables as input."""

import datetime as dt
import os

import pytest

from tests.reference import diff_rows
from wearlytics.plans import ingest, raw, scores
from wearlytics.sources.store import import_store, numbered_lines

USER = "0" * 35 + "a"
FOLDER = f"2023-03-01_10:00:00.000001_acme_one two+_1.2.3-4_{USER}"
T0 = 1_680_000_000_000


def write_files(store, files):
    for name, text in files.items():
        path = os.path.join(store, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(text)


def test_load_upload_store(spark, tmp_path):
    points = f"{T0},50,1,0,walk\n0,1,1,1,x\r\n\n{T0 + 1},60,é,0,b\rc\n"
    store = str(tmp_path / "a store")
    write_files(store, {
        f"{FOLDER}/points/{T0}-a b%20:+.csv": points, f"{FOLDER}/points/{T0}-empty.csv": "",
        f"{FOLDER}/raw/x.csv": ",".join(["1"] * 11 + [str(T0)]) + "\n",
        f"{FOLDER}/logs/x.csv": "2023-03-01 10:00:00.1, a, INFO, b, c\nno entry\n",
        f"{FOLDER}/dailyActivity/2023-03-01 10:00:00.txt": "", f"{FOLDER}/dailyActivity/note.txt": "office",
        f"{FOLDER}/feedback/app_2023-03-01 10:00:00.1.json": "{}", f"{FOLDER}/other/x.bin": "x",
        f"2023-03-01/points/{T0}-a.csv": points})
    got = {r.path.split("/", 1)[1]: (r.user_uuid, r.kind, r.size_bytes, r.n_rows)
           for r in ingest.load_upload_store(spark, store, str(tmp_path / "out")).collect()}
    assert got == {
        f"points/{T0}-a b%20:+.csv": (USER, "points", len(points.encode()), 2), f"points/{T0}-empty.csv": (USER, "points", 0, 0),
        "raw/x.csv": (USER, "raw", 36, 1), "logs/x.csv": (USER, "logs", 46, 1),
        "dailyActivity/2023-03-01 10:00:00.txt": (USER, "dailyActivity", 0, 1),
        "dailyActivity/note.txt": (USER, "dailyActivity", 6, 0),
        "feedback/app_2023-03-01 10:00:00.1.json": (USER, "feedback", 2, 0)}
    typed = spark.read.parquet(str(tmp_path / "out" / "typed" / "points")).orderBy("line_no").collect()
    assert [(r.line_no, r.score, r.posture, r.activity) for r in typed] == [(0, 50, 1, "walk"), (3, 60, None, "b\rc")]


def test_lines_of_split_files_are_numbered(spark, tmp_path):
    lines = [f"{i}," + "x" * (i % 50) for i in range(3000)]
    write_files(str(tmp_path / "store"), {f"{FOLDER}/points/{k}.csv": "\n".join(lines) + "\n" for k in "ab"})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        root = import_store(spark, str(tmp_path / "store"), str(tmp_path / "root"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    rows = spark.read.parquet(f"{root}/point_lines.parquet").collect()
    assert sorted((r.path[-5], r.line_no, r.line) for r in rows) == sorted((k, i, x) for k in "ab" for i, x in enumerate(lines))
    staged = spark.createDataFrame([("p", 9, 5, "c"), ("p", 0, 7, "a"), ("p", 0, 8, "b")], "path string, block long, id long, value string")
    assert sorted((r.line_no, r.line) for r in numbered_lines(staged).collect()) == [(0, "a"), (1, "b"), (2, "c")]


@pytest.fixture(scope="module")
def typed(spark, data_dir, tmp_path_factory):
    root, out = os.path.join(data_dir, "sf0.001"), str(tmp_path_factory.mktemp("typed"))
    ingest.ingest_points(spark, root, out)
    ingest.ingest_raw(spark, root, out)
    return root, out


def test_jobs_read_typed_tables(spark, typed):
    for job in (scores.daily_summary, scores.user_score_summary, scores.activity_blocks, scores.diff, scores.between,
                raw.movement_score, raw.nth_sample):
        a, b = (job(spark, root) for root in typed)
        assert diff_rows(a.collect(), b.collect()) == "", job.__name__


def test_user_day_reads_one_folder(spark, typed, capsys):
    root, out = typed
    some = scores.user_day_scores(spark, root).first()
    day = some.ts.date()
    a, b = (scores.user_day_scores(spark, x, some.user_uuid, day) for x in typed)
    assert b.count() and diff_rows(a.collect(), b.collect()) == ""
    b.explain("formatted")
    plan = capsys.readouterr().out
    pruned = next(x for x in plan.splitlines() if "PartitionFilters" in x)
    assert "day" in pruned and "user_group" in pruned
    assert {dt.date.fromisoformat(x.split("day=")[1].split("/")[0]) for x in b.inputFiles() if "day=" in x}
    with pytest.raises(ValueError):
        scores.user_day_scores(spark, out)
