"""User activity jobs over ``user_id,day`` lines (the ``user_day_lines`` table).

Lines are validated by :mod:`keyline.functions.userdays`; invalid lines never count. Users are
skewed (a few users have many lines), so all counts are native aggregations combined per task,
and distinct days are found by grouping ``(user_id, day)`` first, which also spreads a heavy
user's lines over many tasks before the per-user step.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.functions.strings import code_point_length
from keyline.functions.userdays import with_user_day
from keyline.operators.layout import checkpointed, saved
from keyline.operators.ordering import top_k_per_group
from keyline.operators.segments import nearest, segment_centres
from keyline.session import new_run_dir
from keyline.sources.tables import read_lines
from keyline.sources.text import write_text

log = logging.getLogger("keyline")

# SQL form of the validation over a view named user_day_lines, for checking
_STRIP = r"regexp_replace({x}, '^[\s]+|[\s]+$', '', 'g')"
_LINE = _STRIP.format(x="value")
_VALIDATED = (
    "SELECT *, CASE WHEN ok THEN u END AS user_id, CASE WHEN ok THEN d END AS day FROM ("
    "SELECT *, coalesce(len(string_split(line, ',')) = 2 AND u <> '' AND d IS NOT NULL, false) AS ok FROM ("
    f"SELECT *, {_STRIP.format(x='split_part(line, chr(44), 1)')} AS u, "
    f"CASE WHEN regexp_full_match({_STRIP.format(x='split_part(line, chr(44), 2)')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    f"THEN TRY_CAST({_STRIP.format(x='split_part(line, chr(44), 2)')} AS DATE) END AS d FROM ("
    f"SELECT *, {_LINE} AS line FROM user_day_lines)))"
)
_VALID = f"SELECT user_id, day FROM ({_VALIDATED}) WHERE ok"
# (user_id, day) of every valid line, repeats kept
VALID_USER_DAYS_SQL = _VALID


def validated_lines(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """User/day lines with ``user_id``, ``day`` (null when invalid) and ``valid``."""
    return with_user_day(read_lines(spark, data_dir, "user_day_lines", columns or ["value"]))


def valid_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(user_id, day)`` of every valid line, repeats kept."""
    return validated_lines(spark, data_dir).filter("valid").select("user_id", "day")


def _user_days_with_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    # invalid lines stay in as (null, null) and are dropped after aggregating; a filter before
    # would be pushed into the scan's projection and parse every line twice
    return validated_lines(spark, data_dir).select("user_id", "day")


def user_day_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: valid lines, distinct days, first and last day.

    ``(user_id, day)`` is counted first, so a user's distinct days come from one row per day.
    """
    per_day = _user_days_with_invalid(spark, data_dir).groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("_n"))
    per_user = per_day.groupBy("user_id").agg(
        F.sum("_n").cast("long").alias("n_lines"),
        F.count(F.lit(1)).alias("n_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return per_user.filter(F.col("last_day").isNotNull())


USER_DAY_COUNT_SQL = (
    "SELECT user_id, count(*) AS n_lines, count(DISTINCT day) AS n_days, min(day) AS first_day, max(day) AS last_day "
    f"FROM ({_VALID}) GROUP BY user_id"
)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per day among valid lines.

    Distinct ``(day, user_id)`` pairs first (combined per task), then one row per pair counted
    per day; no exact distinct set is ever held in one aggregation buffer.
    """
    pairs = _user_days_with_invalid(spark, data_dir).select("day", "user_id").distinct()
    per_day = pairs.groupBy("day").agg(F.count("user_id").alias("users"))
    return per_day.filter(F.col("users") > 0)


DAILY_ACTIVE_USERS_SQL = f"SELECT day, count(DISTINCT user_id) AS users FROM ({_VALID}) GROUP BY day"


def user_days_ingest_report(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    """Validate lines into a de-duplicated ``(user_id, day)`` table and a quarantine table.

    Writes both tables as Parquet under a fresh run folder: ``valid`` with the distinct pairs,
    ``quarantine`` with every invalid row's ``path, line_no, value``. The validation runs once:
    its result is saved as Parquet, and both writes and the counts read the columns they need from
    there. Returns the valid table read back and a report with valid, invalid and duplicate line counts.
    """
    validated = validated_lines(spark, data_dir, ["path", "line_no", "value"])
    # valid rows keep only their parsed pair, invalid rows only their raw line
    slim = validated.select(
        F.when(~F.col("valid"), F.col("path")).alias("path"),
        F.when(~F.col("valid"), F.col("line_no")).alias("line_no"),
        F.when(~F.col("valid"), F.col("value")).alias("value"),
        "user_id",
        "day",
        "valid",
    )
    run = new_run_dir(spark, "user_days_ingest")
    checked = saved(slim, f"{run}/checked")
    valid = checked.filter("valid").select("user_id", "day")
    pairs = valid.distinct()
    pairs.write.mode("errorifexists").parquet(f"{run}/valid")
    checked.filter(~F.col("valid")).select("path", "line_no", "value").write.mode("errorifexists").parquet(f"{run}/quarantine")
    table = spark.read.parquet(f"{run}/valid")
    counts = checked.agg(
        F.count(F.when(F.col("valid"), 1)).alias("valid"),
        F.count(F.when(~F.col("valid"), 1)).alias("invalid"),
    ).first()
    distinct_pairs = table.count()
    report = {
        "valid": int(counts["valid"]),
        "invalid": int(counts["invalid"]),
        "duplicates": int(counts["valid"]) - distinct_pairs,
        "valid_table": f"{run}/valid",
        "quarantine_table": f"{run}/quarantine",
    }
    log.info("user_days_ingest: %s", report)
    return table, report


def user_days_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The de-duplicated valid ``(user_id, day)`` table; invalid lines are quarantined."""
    return user_days_ingest_report(spark, data_dir)[0]


USER_DAYS_INGEST_SQL = f"SELECT DISTINCT user_id, day FROM ({_VALID})"


def clean_lines(spark: SparkSession, data_dir: str, min_length: int = 5) -> DataFrame:
    """Keep lines longer than ``min_length`` code points, checkpoint them, write them twice.

    Nothing is parsed, trimmed or de-duplicated. The kept rows are saved in the session's
    checkpoint folder before the writes, so both text folders come from the same saved rows.
    Returns the kept ``(path, line_no, value)`` rows.
    """
    lines = read_lines(spark, data_dir, "user_day_lines")
    kept_rows = checkpointed(lines.filter(code_point_length("value") > min_length))
    run = new_run_dir(spark, "clean_lines")
    write_text(kept_rows, f"{run}/first")
    write_text(kept_rows, f"{run}/second")
    log.info("clean_lines wrote %s/{first,second}", run)
    return kept_rows


CLEAN_LINES_SQL = "SELECT path, line_no, value FROM user_day_lines WHERE length(value) > 5"


def user_longest_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: the longest run of consecutive active days, with its first and last day.

    Gaps and islands over each user's distinct days: ``day - rank`` is constant along a run.
    Ties between equally long runs go to the earliest. A user's distinct days are bounded by the
    calendar, so the per-user window never grows with the number of lines.
    """
    per_day = _user_days_with_invalid(spark, data_dir).groupBy("user_id", "day").agg(F.count("day").alias("_n"))
    days = per_day.filter(F.col("_n") > 0).select("user_id", "day")
    island = F.date_sub("day", F.row_number().over(Window.partitionBy("user_id").orderBy("day")))
    runs = (
        days.withColumn("_island", island)
        .groupBy("user_id", "_island")
        .agg(F.count(F.lit(1)).alias("longest"), F.min("day").alias("start_day"), F.max("day").alias("end_day"))
    )
    best = top_k_per_group(runs, ["user_id"], 1, [F.desc("longest"), F.asc("start_day")])
    return best.select("user_id", "longest", "start_day", "end_day")


USER_LONGEST_STREAK_SQL = (
    "SELECT user_id, longest, start_day, end_day FROM ("
    "SELECT user_id, count(*) AS longest, min(day) AS start_day, max(day) AS end_day, "
    "row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, min(day)) AS r "
    "FROM (SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS g "
    f"FROM (SELECT DISTINCT user_id, day FROM ({_VALID}))) GROUP BY user_id, g) WHERE r = 1"
)


def user_activity_gaps(spark: SparkSession, data_dir: str, min_gap_days: int = 7) -> DataFrame:
    """Per user: how many breaks of more than ``min_gap_days`` days separate consecutive active
    days, and the longest break (0 when the user was active on one day only).

    ``lag`` over each user's distinct days, whose number the calendar bounds.
    """
    per_day = _user_days_with_invalid(spark, data_dir).groupBy("user_id", "day").agg(F.count("day").alias("_n"))
    days = per_day.filter(F.col("_n") > 0).select("user_id", "day")
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("user_id").orderBy("day")))
    gaps = days.withColumn("_gap", gap)
    return gaps.groupBy("user_id").agg(
        F.count(F.when(F.col("_gap") > min_gap_days, 1)).alias("n_gaps"),
        F.coalesce(F.max("_gap"), F.lit(0)).alias("longest_gap"),
    )


USER_ACTIVITY_GAPS_SQL = (
    "SELECT user_id, count(*) FILTER (WHERE g > 7) AS n_gaps, CAST(coalesce(max(g), 0) AS INTEGER) AS longest_gap FROM ("
    "SELECT user_id, CAST(day - lag(day) OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS g "
    f"FROM (SELECT DISTINCT user_id, day FROM ({_VALID}))) GROUP BY user_id"
)


def user_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For users grouped by their first active week, how many are active again in each later week.

    Weeks start on Monday. Users are reduced to one row per active week first; everything after the
    count per (first week, week) is as small as the calendar.
    """
    week = F.date_trunc("week", "day").cast("date")
    active = valid_user_days(spark, data_dir).select("user_id", week.alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_id"))
    counts = active.withColumn("first_week", first).groupBy("first_week", "week").agg(F.count(F.lit(1)).alias("users"))
    weeks = counts.withColumn("weeks", F.collect_set("week").over(Window.partitionBy(F.lit(0))))
    cohorts = weeks.filter(F.col("week") == F.col("first_week")).withColumnRenamed("users", "cohort")
    later = F.filter("weeks", lambda w: w > F.col("first_week"))
    grid = cohorts.select("first_week", F.explode(later).alias("week"), "cohort")
    return grid.join(counts, ["first_week", "week"], "left").select("first_week", "week", "cohort", F.coalesce("users", F.lit(0)).alias("users"))


USER_WEEKLY_RETENTION_SQL = (
    f"WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', day) AS DATE) AS week FROM ({_VALID})), "
    "f AS (SELECT user_id, min(week) AS first_week FROM a GROUP BY user_id), "
    "c AS (SELECT first_week, count(*) AS cohort FROM f GROUP BY first_week) "
    "SELECT c.first_week, w.week, c.cohort, (SELECT count(*) FROM a JOIN f USING (user_id) "
    "WHERE f.first_week = c.first_week AND a.week = w.week) AS users "
    "FROM c JOIN (SELECT DISTINCT week FROM a) w ON w.week > c.first_week"
)


def weekday_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(user_id, profile)``: the shares of a user's active days that fall on Monday to Sunday."""
    days = valid_user_days(spark, data_dir).distinct().withColumn("_weekday", F.weekday("day"))
    shares = [F.count(F.when(F.col("_weekday") == i, 1)) / F.count(F.lit(1)) for i in range(7)]
    return days.groupBy("user_id").agg(F.array(*shares).alias("profile"))


def user_segments(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """Users divided into segments by the weekdays on which they are active: ``(user_id, segment)``.

    The profiles are stored once; the passes that move the segments' centres read them from there.
    """
    profiles = saved(weekday_profiles(spark, data_dir), f"{new_run_dir(spark, 'user_segments')}/profiles")
    centres = segment_centres(profiles, segments)
    return profiles.select("user_id", (nearest(F.col("profile"), centres) if centres else F.lit(0)).alias("segment"))
