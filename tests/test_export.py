import datetime as dt

from wearlytics.session import fresh_dir
from wearlytics.sinks.export import export_users


def test_a_user_has_one_file_for_many_days(spark):
    users, key = [f"user-{i}" for i in range(5)], "spark.sql.adaptive.coalescePartitions.enabled"
    rows = spark.createDataFrame([(u, dt.datetime(2023, 4, day)) for u in users for day in range(1, 21)],
                                 "user_uuid string, ts timestamp")
    metadata = spark.createDataFrame([(u, "x") for u in users], "user_uuid string, brand string")
    out, before = fresh_dir(spark, "export"), spark.conf.get(key)
    spark.conf.set(key, "false")  # as if each task had much to write
    try:
        got = export_users(spark, out, metadata, rows, rows, rows).collect()
    finally:
        spark.conf.set(key, before)
    assert {(r.user_uuid, r.kind, r.n_rows) for r in got} == {
        (u, kind, n) for u in users for kind, n in (("metadata", 1), ("logs", 20), ("raw", 20), ("points", 20))}
    for kind in ("logs", "raw", "points"):
        assert len(spark.read.parquet(f"{out}/{kind}").inputFiles()) == len(users)
