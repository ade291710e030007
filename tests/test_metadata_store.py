"""Metadata merged batch by batch, from stored parts of each upload folder.

All uploads are made up for the test.
"""

import datetime as dt

import pytest

from wearlytics import tables as T
from wearlytics.plans.users import user_metadata
from wearlytics.session import fresh_dir
from wearlytics.streaming import metadata as M

ANN, BEN = (f"00000000-0000-4000-8000-00000000000{i}" for i in (1, 2))
T0 = 1_680_000_000_000
NIGHTS = [dt.datetime(2023, 4, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]
LINES = "path string, line_no int, line string"


def folder(day, user, version="1.2.3-4"):
    return f"2023-03-{day:02}_12:30:05.1_acme_one_{version}_{user}"


#: Folder, the night it was listed, sensor in its log, score rows.  The first two share a day.
UPLOADS = [(folder(4, ANN), 0, "FT0A1", 40), (folder(5, ANN, "1.3.0-1"), 1, "FT0A2", 30),
           (folder(4, BEN), 0, "FT0B1", 60), (folder(6, BEN), 2, None, 0), ("not an upload", 1, "FTFFF", 9)]


def snapshot(spark, folders):
    """Tables that list all uploads but hold only the lines of ``folders``."""
    root = fresh_dir(spark, "snapshot")
    mine = [u for u in UPLOADS if u[0] in folders]
    scores = {u[0]: 10 * k for k, u in enumerate(UPLOADS)}
    points = [(f"{d}/points/{T0}-a.csv", i, f"{T0 + i * 1000},{i + scores[d]},1,1,x") for d, _, _, n in mine for i in range(n)]
    logs = [(f"{d}/logs/{T0}-a.csv", 0, f"2023-03-28 10:40:00,Link, INFO, connected to {s}") for d, _, s, _ in mine if s]
    tables = {T.UPLOAD_DIRS: ([(d, NIGHTS[n]) for d, n, _, _ in UPLOADS], "dir_name string, listed_at timestamp"),
              T.POINT_LINES: (points + points[:3], LINES), T.LOG_LINES: (logs, LINES),
              T.ACTIVITY_FILES: ([], "path string, content string"),
              T.FEEDBACK_FILES: ([], "path string, content string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df):
    return sorted(tuple(r) for r in df.select(*M.UPSERT_COLUMNS).collect())


@pytest.fixture(scope="module")
def expected(spark):
    return rows(user_metadata(spark, snapshot(spark, {u[0] for u in UPLOADS})))


def test_a_batch_reads_only_its_own_lines(spark, expected):
    store, before = fresh_dir(spark, "metadata"), None
    for night, end in enumerate(NIGHTS):
        root = snapshot(spark, {u[0] for u in UPLOADS if u[1] == night})  # earlier lines are gone
        got = M.merge_upload_batch(spark, root, store, end, before)
        before = end
    assert rows(got) == expected
    ann = got.where(got.user_uuid == ANN).first()
    assert (ann.sensors, ann.measured_days, ann.app_version) == (["FT0A1", "FT0A2"], 1, "1.3.0-1")


def test_repeated_and_stopped_runs_change_nothing(spark, expected, monkeypatch):
    store, root = fresh_dir(spark, "metadata"), snapshot(spark, {u[0] for u in UPLOADS})
    M.merge_upload_batch(spark, root, store, NIGHTS[0])
    first = rows(M.read_current(spark, store))
    with monkeypatch.context() as stop:
        stop.setattr(M.U, "core_metadata", lambda *parts: 1 / 0)  # after the parts are written
        with pytest.raises(ZeroDivisionError):
            M.merge_upload_batch(spark, root, store, NIGHTS[2], NIGHTS[0])
    assert rows(M.read_current(spark, store)) == first
    M.merge_upload_batch(spark, root, store, NIGHTS[2], NIGHTS[0])
    assert rows(M.merge_upload_batch(spark, root, store, NIGHTS[2])) == expected
