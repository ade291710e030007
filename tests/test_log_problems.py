"""Problems in the app log by message template; all entries are made up."""

import datetime as dt

from wearlytics.operators.logs import log_problems
from wearlytics.sources.catalog import upload_catalog

ANN, BEN = (f"00000000-0000-4000-8000-00000000000{i}" for i in (1, 2))
OLD, NEW = (f"2023-03-0{i}_12:30:05.1_acme_one_1.{v}.0-1_{ANN}" for i, v in ((1, 9), (2, 10)))
LOST = f"2023-03-03_12:30:05.1_acme_one_0.1.0-1_{BEN}"  # not in the catalog
T0 = dt.datetime(2023, 3, 4)


def problems(spark, rows):
    entries = [(d[-36:], f"{d}/logs/a.csv", T0 + dt.timedelta(seconds=i), "Link", level, m) for i, (d, level, m) in enumerate(rows)]
    df = spark.createDataFrame(entries, "user_uuid string, path string, ts timestamp_ntz, logger string, level string, message string")
    dirs = spark.createDataFrame([(OLD,), (NEW,), (NEW,)], "dir_name string")
    return {r.template: (r.n_entries, r.n_users, r.first_version) for r in log_problems(df, upload_catalog(dirs)).collect()}


def test_messages_that_differ_in_numbers_are_one_problem(spark):
    assert problems(spark, [
        (NEW, "WARNING", "FT0A1 lost after 12 s\\n#0 main.dart:77"), (OLD, "SEVERE", " FT0B2 lost after 3 s"),
        (LOST, "SHOUT", "FT0B2 lost after 45 s "), (OLD, "INFO", "FT0B2 lost after 4 s"),
        (LOST, "WARNING", "\\nonly a trace"), (NEW, "WARNING", "Lost"), (NEW, "WARNING", "Lost"),
    ]) == {"<sensor> lost after # s": (3, 2, "1.9.0-1"), "": (1, 1, None), "Lost": (2, 1, "1.10.0-1")}


def test_no_problems(spark):
    assert problems(spark, [(NEW, "INFO", "fine")]) == {}
