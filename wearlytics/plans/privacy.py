"""Jobs that protect participants: erasing one who withdraws, and data fit to publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearlytics import tables as T
from wearlytics.functions import surveys as S
from wearlytics.functions.paths import folder_of
from wearlytics.operators.surveys import latest_valid
from wearlytics.plans import inputs
from wearlytics.plans.ingest import timed_surveys
from wearlytics.plans.scores import USER_SCORE_SUMMARY_SQL, busiest_user, user_score_summary
from wearlytics.plans.surveys import TIMED_SURVEYS_SQL
from wearlytics.session import fresh_dir


def erase_user(spark: SparkSession, root: str, user_uuid: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Store all tables anew without one user's rows, and report what went.

    A row is the user's if its upload folder ends in '_' and the uuid, however
    the rest is named. Other rows stay as they are, repeated ones included.
    Returns ``table_name``, ``n_before``, ``n_removed`` and ``n_left``, which is
    counted in the new table. By default, erases the user with most score files.

    The tables in ``root`` aren't touched, so a stopped run loses nothing: run
    it again with another ``out_dir``. Once it has ended, let readers use
    ``out_dir`` and delete ``root``; this job removes no files itself.
    """
    user_uuid = busiest_user(spark, root) if user_uuid is None else user_uuid
    out_dir = out_dir or fresh_dir(spark, "without-user")
    counts = []
    for name, column in T.STORED_TABLES.items():
        rows = T.read_table(spark, root, name)
        theirs = folder_of(column).endswith(f"_{user_uuid}") if user_uuid else F.lit(False)
        rows.where(~F.coalesce(theirs, F.lit(False))).write.parquet(T.table_path(out_dir, name))
        counts.append((name, rows.count(), T.read_table(spark, out_dir, name).count()))
    return (spark.createDataFrame(counts, "table_name string, n_before long, n_left long")
            .select("table_name", "n_before", (F.col("n_before") - F.col("n_left")).alias("n_removed"), "n_left"))


def research_release(spark: SparkSession, root: str, k: int = 5, out_dir: str | None = None,
                     link_dir: str | None = None) -> DataFrame:
    """Daily score summaries without identities, dates or groups of fewer than ``k`` users.

    Each user gets a random ``pseudonym``. What links it to the user is written
    to ``link_dir``: keep that folder secret, or delete it. ``study_day`` counts
    from the user's first app start. A ``gender`` that fewer than ``k`` users
    have is null; if fewer than ``k`` have none then, these users are left out.
    The release is written to ``out_dir`` and returned.
    """
    out_dir, link_dir = out_dir or fresh_dir(spark, "release"), link_dir or fresh_dir(spark, "release-links")
    days = user_score_summary(spark, root).select("user_uuid", F.explode("days").alias("d"))
    starts = inputs.catalog(spark, root).groupBy("user_uuid").agg(F.min("initial_app_start").alias("start"))
    latest = latest_valid(timed_surveys(spark, root), S.HEALTH).select(
        "user_uuid", S.string_of(F.col(f"{S.HEALTH}._doc"), "gender").alias("gender"))
    users = (days.select("user_uuid").distinct().join(starts, "user_uuid").join(latest, "user_uuid", "left")
             .select("*", F.expr("uuid()").alias("pseudonym")))
    # Written once: a repeated task would draw other pseudonyms.
    users.write.parquet(link_dir)
    users = spark.read.schema(users.schema).parquet(link_dir)
    # One row for each answer to choose from, so these counts are small.
    common = (users.where("gender is not null").groupBy("gender").agg(F.count("*").alias("n"))
              .where(F.col("n") >= k).select("gender", F.col("gender").alias("shown")))
    shown = users.join(F.broadcast(common), "gender", "left").drop("gender")
    if shown.where("shown is null").count() < k:
        shown = shown.where("shown is not null")
    release = days.join(shown, "user_uuid").select(
        "pseudonym", F.datediff("d.day", F.to_date("start")).alias("study_day"), F.col("shown").alias("gender"),
        "d.average_score", "d.duration", "d.min_score", "d.max_score")
    release.repartition("pseudonym").sortWithinPartitions("pseudonym", "study_day").write.parquet(out_dir)
    return spark.read.schema(release.schema).parquet(out_dir)


ERASE_USER_SQL = """WITH users AS (
  SELECT right(split_part(path, '/', 1), 36) AS u, count(*) AS n FROM file_listing
  WHERE regexp_matches(split_part(path, '/', 1), '""" + inputs.FOLDER_RE + """') AND split_part(path, '/', 2) = 'points'
    AND regexp_matches(path, '/0*[1-9][0-9]*-[^/]*$') GROUP BY u ORDER BY n DESC, u LIMIT 1),
folders AS (""" + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, split_part({column}, '/', 1) AS folder FROM {name}"
    for name, column in T.STORED_TABLES.items()) + """)
SELECT table_name, count(*) AS n_before, count(*) FILTER (WHERE ends_with(folder, '_' || u)) AS n_removed,
  count(*) FILTER (WHERE NOT ends_with(folder, '_' || u)) AS n_left
FROM folders, users GROUP BY table_name"""

#: All columns of a release but the random pseudonyms, for k = 5.
RELEASED_DAYS_SQL = f"""WITH {inputs.CATALOG_SQL}, summary AS ({USER_SCORE_SUMMARY_SQL}), surveys AS ({TIMED_SURVEYS_SQL}),
days AS (SELECT user_uuid, unnest(days) AS d FROM summary),
starts AS (SELECT user_uuid, min(initial_app_start) AS start FROM catalog GROUP BY user_uuid),
latest AS (SELECT user_uuid, arg_max(json_extract_string(content, '$.gender'), (answered_at, path)) AS gender
  FROM surveys WHERE kind = 'health' GROUP BY user_uuid),
users AS (SELECT user_uuid, start, gender FROM starts LEFT JOIN latest USING (user_uuid)
  WHERE user_uuid IN (SELECT user_uuid FROM days)),
shown AS (SELECT user_uuid, start, CASE WHEN count(gender) OVER (PARTITION BY gender) >= 5 THEN gender END AS gender FROM users)
SELECT date_diff('day', CAST(start AS DATE), d.day) AS study_day, gender, d.average_score, d.duration, d.min_score, d.max_score
FROM days JOIN shown USING (user_uuid)
WHERE gender IS NOT NULL OR (SELECT count(*) FROM shown WHERE gender IS NULL) >= 5"""
