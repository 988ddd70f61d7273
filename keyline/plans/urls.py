"""Access-log jobs: (course, teacher) pairs cut out of URL lines (the ``access_lines`` table).

A line such as ``http://java.cc.example/zs`` gives course ``java`` and teacher ``zs``; see
:mod:`keyline.functions.urls` for the exact rule. Unparseable lines (no ``/``, empty, a course
field made only of dots) are counted apart and never join a pair.

Skew: one (course, teacher) pair can hold a large share of all lines. Every count here is a
native aggregation, combined inside each task before the shuffle, so a hot pair travels as one
partial count per task. Long lines (query strings of thousands of characters) are cut down to
their two short fields before any shuffle.
"""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from keyline.functions.urls import parse_course_teacher_arrow, url_segments
from keyline.operators.aggregates import count_by_key
from keyline.operators.joins import keyed_join
from keyline.operators.layout import checkpointed, saved
from keyline.operators.ordering import top_k, top_k_per_group
from keyline.operators.sketches import approx_distinct, cube_with_distinct, heavy_hitters
from keyline.session import new_run_dir
from keyline.sources.tables import read_lines
from keyline.sources.versions import VersionedTable

log = logging.getLogger("keyline")

# SQL form of the parsing rule over a view named access_lines, for checking
_PARSED = (
    "SELECT *, split_part(parent, '.', 1) AS course, f[-1] AS teacher, "
    "coalesce(position('/' IN body) > 0 AND NOT (parent <> '' AND ltrim(parent, '.') = ''), false) AS ok "
    "FROM (SELECT *, f[-2] AS parent FROM (SELECT *, string_split(body, '/') AS f "
    "FROM (SELECT *, rtrim(value, '/') AS body FROM access_lines)))"
)
_PAIRS = f"SELECT course, teacher FROM ({_PARSED}) WHERE ok"


def parsed_lines(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Access-log lines with ``course`` and ``teacher`` (both null when unparseable)."""
    lines = read_lines(spark, data_dir, "access_lines", columns or ["value"])
    keep = [c for c in lines.columns if c != "value"]
    seg = url_segments("value")
    return lines.select(*keep, seg["course"].alias("course"), seg["teacher"].alias("teacher"))


def _count_parsable(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Lines per ``keys``; unparseable lines are grouped apart and dropped after counting.

    Filtering before the aggregation would be pushed into the scan's projection and cut every
    line twice; the test on ``count(teacher)`` stays above the aggregation.
    """
    counts = parsed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count("teacher").alias("_ok"))
    return counts.filter(F.col("_ok") > 0).drop("_ok")


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(course, teacher, n)`` over parsable lines."""
    return _count_parsable(parsed_lines(spark, data_dir), ["course", "teacher"])


def _with_unparseable_report(counts: DataFrame, job: str) -> tuple[DataFrame, int]:
    """Split a pair count whose null pair counts unparseable lines into rows and that number.

    The counts are checkpointed once, so the report and the returned rows read the same saved
    result instead of recomputing it.
    """
    saved = checkpointed(counts)
    bad = saved.filter(F.col("course").isNull()).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    log.info("%s: %d unparseable lines", job, bad)
    return saved.filter(F.col("course").isNotNull()), int(bad)


def url_segment_count_report(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """``((course, teacher, n) rows, unparseable line count)`` in one aggregation."""
    counts = count_by_key(parsed_lines(spark, data_dir), ["course", "teacher"], "n")
    return _with_unparseable_report(counts, "url_segment_count")


def url_segment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per (course, teacher); logs the number of unparseable lines."""
    return url_segment_count_report(spark, data_dir)[0]


URL_SEGMENT_COUNT_SQL = f"SELECT course, teacher, count(*) AS n FROM ({_PAIRS}) GROUP BY course, teacher"


def url_segment_count_dedup_report(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """As :func:`url_segment_count_report`, counting each (path, line_no) log line once.

    Resent copies are exact copies, so de-duplicating the parsed ``(path, line_no, course,
    teacher)`` equals de-duplicating the raw lines while shuffling short fields only. The first
    shuffle is keyed by the line, which spreads hot pairs evenly; the second carries partial
    counts.
    """
    parsed = parsed_lines(spark, data_dir, ["path", "line_no", "value"])
    distinct_lines = parsed.dropDuplicates(["path", "line_no", "course", "teacher"])
    counts = count_by_key(distinct_lines, ["course", "teacher"], "n")
    return _with_unparseable_report(counts, "url_segment_count_dedup")


def url_segment_count_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per (course, teacher) with resent copies of a log line counted once."""
    return url_segment_count_dedup_report(spark, data_dir)[0]


URL_SEGMENT_COUNT_DEDUP_SQL = (
    "SELECT course, teacher, count(*) AS n FROM "
    f"(SELECT DISTINCT path, line_no, course, teacher FROM ({_PARSED}) WHERE ok) GROUP BY course, teacher"
)


def course_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per course over all its teachers."""
    return _count_parsable(parsed_lines(spark, data_dir), ["course"])


COURSE_LINE_COUNT_SQL = f"SELECT course, count(*) AS n FROM ({_PAIRS}) GROUP BY course"


def top_url_segments(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` pairs with the most lines: ``(rank, course, teacher, n)``, ties by course, teacher."""
    ranked = top_k(pair_counts(spark, data_dir), k, [F.desc("n"), F.asc("course"), F.asc("teacher")])
    return ranked.select("rank", "course", "teacher", "n")


TOP_URL_SEGMENTS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, course, teacher) AS INTEGER) AS rank, course, teacher, n "
    f"FROM (SELECT course, teacher, count(*) AS n FROM ({_PAIRS}) GROUP BY course, teacher) "
    "ORDER BY n DESC, course, teacher LIMIT 10"
)


def top_teachers_per_course(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each course's ``k`` teachers with the most lines: ``(course, rank, teacher, n)``.

    Spark keeps ``k`` rows per course in every task before the shuffle (group limit).
    """
    ranked = top_k_per_group(pair_counts(spark, data_dir), ["course"], k, [F.desc("n"), F.asc("teacher")])
    return ranked.select("course", "rank", "teacher", "n")


TOP_TEACHERS_PER_COURSE_SQL = (
    "SELECT course, rank, teacher, n FROM (SELECT course, teacher, n, "
    "CAST(row_number() OVER (PARTITION BY course ORDER BY n DESC, teacher) AS INTEGER) AS rank "
    f"FROM (SELECT course, teacher, count(*) AS n FROM ({_PAIRS}) GROUP BY course, teacher)) WHERE rank <= 3"
)


def course_teachers(spark: SparkSession, data_dir: str, prefix_chars: int = 2) -> DataFrame:
    """Per course: its lines and its distinct teachers, sorted.

    Pairs are counted first, so each teacher reaches its course's group once, not once per line.
    Teachers are then sorted per (course, first ``prefix_chars`` characters): prefixes follow the
    same code-point order as whole names, so putting the sorted pieces in prefix order gives the
    sorted list, and a course with very many teachers is sorted by many tasks.
    """
    counts = pair_counts(spark, data_dir)
    pieces = counts.groupBy("course", F.substring("teacher", 1, prefix_chars).alias("_prefix")).agg(
        F.sum("n").alias("_n"), F.array_sort(F.collect_list("teacher")).alias("_sorted")
    )
    merged = pieces.groupBy("course").agg(
        F.sum("_n").cast("long").alias("n"),
        F.array_sort(F.collect_list(F.struct("_prefix", "_sorted"))).alias("_pieces"),
    )
    return merged.select("course", "n", F.flatten(F.transform("_pieces", lambda p: p["_sorted"])).alias("teachers"))


COURSE_TEACHERS_SQL = (
    "SELECT course, CAST(sum(n) AS BIGINT) AS n, list_sort(list(teacher)) AS teachers "
    f"FROM (SELECT course, teacher, count(*) AS n FROM ({_PAIRS}) GROUP BY course, teacher) GROUP BY course"
)


def url_parse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its course and teacher, cut by a vectorised Python row function.

    The function receives Arrow batches of lines and returns both fields at once; it applies the
    same rule as the native expressions. Unparseable lines get nulls.
    """
    lines = read_lines(spark, data_dir, "access_lines")

    @F.arrow_udf("course string, teacher string")
    def cut(values: pa.Array) -> pa.Array:
        return parse_course_teacher_arrow(values)

    parsed = lines.withColumn("_ct", cut("value"))
    return parsed.select("path", "line_no", "value", F.col("_ct.course").alias("course"), F.col("_ct.teacher").alias("teacher"))


URL_PARSE_ROWS_SQL = (
    "SELECT path, line_no, value, CASE WHEN ok THEN course END AS course, CASE WHEN ok THEN teacher END AS teacher "
    f"FROM ({_PARSED})"
)


def approx_distinct_teachers_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct teachers per course (HyperLogLog sketch, ~1% error)."""
    est = approx_distinct(parsed_lines(spark, data_dir), "teacher", group=["course"], name="est")
    return est.filter(F.col("est") > 0)


def approx_top_url_segments(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Pairs holding at least ``share`` of parsable lines, with estimated counts (Misra-Gries)."""
    return heavy_hitters(parsed_lines(spark, data_dir), ["course", "teacher"], share, name="n_est", skip_nulls=True)


def teacher_course_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per teacher: the number of distinct courses it appears under and its lines.

    The inverse view of :func:`course_teachers`, from the same pre-counted pairs.
    """
    return pair_counts(spark, data_dir).groupBy("teacher").agg(
        F.count(F.lit(1)).alias("n_courses"), F.sum("n").cast("long").alias("n")
    )


TEACHER_COURSE_COUNT_SQL = (
    "SELECT teacher, count(DISTINCT course) AS n_courses, count(*) AS n "
    f"FROM ({_PAIRS}) GROUP BY teacher"
)


def url_segment_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per (log file, course, teacher), for comparing files with each other."""
    return _count_parsable(parsed_lines(spark, data_dir, ["path", "value"]), ["path", "course", "teacher"])


URL_SEGMENT_COUNT_BY_FILE_SQL = (
    f"SELECT path, course, teacher, count(*) AS n FROM ({_PARSED}) WHERE ok GROUP BY path, course, teacher"
)


def course_line_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course: its lines and their share of all parsable lines.

    The total is a scalar subquery over the per-course counts (one row per course), so no task
    ever sees more than the course table.
    """
    per_course = course_line_count(spark, data_dir)
    total = per_course.select(F.sum("n")).scalar()
    return per_course.select("course", "n", (F.col("n") / total).alias("share"))


COURSE_LINE_SHARE_SQL = (
    "SELECT course, n, n / sum(n) OVER () AS share FROM "
    f"(SELECT course, count(*) AS n FROM ({_PAIRS}) GROUP BY course)"
)


def teacher_first_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per teacher: the first log file (by name) and line where it appears, over parsable lines."""
    parsed = parsed_lines(spark, data_dir, ["path", "line_no", "value"])
    first = parsed.groupBy("teacher").agg(F.min(F.struct("path", "line_no")).alias("_at"), F.count("course").alias("_ok"))
    return first.filter(F.col("_ok") > 0).select(
        "teacher", F.col("_at.path").alias("path"), F.col("_at.line_no").alias("line_no")
    )


TEACHER_FIRST_FILE_SQL = (
    "SELECT teacher, arg_min(path, (path, line_no)) AS path, arg_min(line_no, (path, line_no)) AS line_no "
    f"FROM ({_PARSED}) WHERE ok GROUP BY teacher"
)


def unparseable_line_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparseable access-log lines counted by reason: ``empty`` (an empty line), ``one_field``
    (fewer than two ``/`` fields once trailing empty fields are dropped) or ``dots_course`` (the
    course field is made only of dots)."""
    lines = read_lines(spark, data_dir, "access_lines", ["value"])
    body = F.rtrim(F.col("value"), F.lit("/"))
    reason = (
        F.when(F.col("value") == "", "empty")
        .when(F.instr(body, "/") == 0, "one_field")
        .when(url_segments("value")["course"].isNull(), "dots_course")
    )
    # parsable lines fall into a null reason, dropped after counting (see _count_parsable)
    counts = lines.select(reason.alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n"), F.count("reason").alias("_ok")
    )
    return counts.filter(F.col("_ok") > 0).drop("_ok")


UNPARSEABLE_LINE_KINDS_SQL = (
    "SELECT reason, count(*) AS n FROM (SELECT CASE WHEN value = '' THEN 'empty' "
    "WHEN position('/' IN body) = 0 THEN 'one_field' WHEN NOT ok THEN 'dots_course' END AS reason "
    f"FROM ({_PARSED})) WHERE reason IS NOT NULL GROUP BY reason"
)


def teacher_course_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per teacher: how often the next line of one log file moves the teacher to another course.

    Resent copies of a log line count once; other teachers' lines in between don't matter.
    """
    lines = parsed_lines(spark, data_dir, ["path", "line_no", "value"]).dropDuplicates(["path", "line_no", "course", "teacher"])
    order = Window.partitionBy("path", "teacher").orderBy("line_no")
    moved = F.col("course") != F.lag("course").over(order)
    switches = lines.select("teacher", moved.alias("moved")).groupBy("teacher").agg(F.count_if("moved").alias("switches"))
    return switches.filter(F.col("teacher").isNotNull())


TEACHER_COURSE_SWITCHES_SQL = (
    "SELECT teacher, count(*) FILTER (course <> before) AS switches FROM ("
    "SELECT teacher, course, lag(course) OVER (PARTITION BY path, teacher ORDER BY line_no) AS before "
    f"FROM (SELECT DISTINCT path, line_no, course, teacher FROM ({_PARSED}) WHERE ok)) GROUP BY teacher"
)


def access_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and estimated distinct teachers per log folder and course, with all subtotals."""
    parsed = parsed_lines(spark, data_dir, ["path", "value"])
    file = F.substring_index("path", "/", -1)
    folder = F.substring(F.col("path"), F.lit(1), F.length("path") - F.length(file) - 1)
    return cube_with_distinct(parsed.withColumn("folder", folder), ["folder", "course"], "teacher", "lines", "teachers")


#: As :func:`access_log_summary`, with exact numbers of teachers.
EXACT_ACCESS_LOG_SUMMARY = (
    "SELECT CASE WHEN path LIKE '%/%' THEN regexp_replace(path, '/[^/]*$', '') ELSE '' END AS folder, course, "
    f"count(*) AS lines, count(DISTINCT teacher) AS teachers FROM ({_PARSED}) WHERE ok GROUP BY CUBE (folder, course)"
)

ACCESS_TABLE = "path string, line_no bigint, course string, teacher string, value string, state string"
#: A load names the files it holds lines of to the scan of the table, if they are no more than this.
NAMED_FILES = 1000
#: Log lines that one task of a load sorts at once, about, so that its memory stays the same for a log of any length.
LINES_PER_TASK = 1_000_000


def load_access_lines(lines: DataFrame, table: VersionedTable) -> dict[str, int]:
    """Add the log lines that ``table`` doesn't hold yet, each once, in one step that happens whole or not at all.

    The table is partitioned by ``state``: ``loaded`` has ``path, line_no, course, teacher``, ``quarantined``
    the ``path, line_no, value`` of lines that can't be parsed. Lines are told apart by path and number, so a
    load that is repeated, after a failure or by mistake, adds nothing. Returns the numbers of lines loaded and
    quarantined, of copies within ``lines``, and of lines that were there before.
    """
    seg = url_segments("value")
    state = F.when(F.col("course").isNull(), "quarantined").otherwise("loaded").alias("state")
    parsed = lines.select("path", "line_no", "value", seg["course"].alias("course"), seg["teacher"].alias("teacher"))
    slim = parsed.select("path", "line_no", "course", "teacher", F.when(F.col("course").isNull(), F.col("value")).alias("value"), state)
    given, distinct = lines.count(), Observation()
    most, held = given, table.everything(ACCESS_TABLE)
    if held is not None:
        paths = [row["path"] for row in lines.select("path").distinct().limit(NAMED_FILES + 1).collect()]
        if len(paths) <= NAMED_FILES:
            held = held.filter(F.col("path").isin(paths))
        most = max(given, held.count())
    # dealt out before copies are looked for: otherwise each reading task first sorts all it reads
    dealt = 1 + most // LINES_PER_TASK, "path", "line_no"
    new = slim.repartition(*dealt).dropDuplicates(["path", "line_no"]).observe(distinct, F.count(F.lit(1)).alias("n"))
    if held is not None:
        new = new.join(held.select("path", "line_no").repartition(*dealt), ["path", "line_no"], "left_anti")
    target = table.write(new, len(table.versions()), ["state"])
    added = dict(lines.sparkSession.read.schema(ACCESS_TABLE).parquet(target).groupBy("state").count().collect())
    report = {"loaded": added.get("loaded", 0), "quarantined": added.get("quarantined", 0)}
    report |= {"resent": given - distinct.get["n"], "known": distinct.get["n"] - sum(report.values())}
    log.info("access log load into %s: %s", table.path, report)
    return report


def access_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access log in a clean table: each parsable line once; unparseable lines are quarantined."""
    table = VersionedTable(spark, new_run_dir(spark, "access_log"))
    load_access_lines(read_lines(spark, data_dir, "access_lines"), table)
    return table.everything(ACCESS_TABLE).filter("state = 'loaded'").select("path", "line_no", "course", "teacher")


ACCESS_LOG_INGEST_SQL = f"SELECT DISTINCT path, line_no, course, teacher FROM ({_PARSED}) WHERE ok"


def related_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses that share teachers: ``(course_a, course_b, shared, overlap)``.

    ``overlap`` is the number of shared teachers divided by the number of teachers of either course. Courses meet
    by teacher only, and a teacher of very many courses is split over several tasks.
    """
    staff = _count_parsable(parsed_lines(spark, data_dir), ["course", "teacher"]).select("course", "teacher")
    staff = saved(staff, f"{new_run_dir(spark, 'related_courses')}/staff")
    sizes = staff.groupBy("course").agg(F.count(F.lit(1)).alias("size"))
    a, b = (staff.select("teacher", F.col("course").alias(f"course_{side}")) for side in "ab")
    shared = keyed_join(a, b, "teacher").filter("course_a < course_b").groupBy("course_a", "course_b").agg(F.count(F.lit(1)).alias("shared"))
    for side in "ab":
        shared = shared.join(sizes.select(F.col("course").alias(f"course_{side}"), F.col("size").alias(f"size_{side}")), f"course_{side}")
    overlap = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return shared.select("course_a", "course_b", "shared", overlap.alias("overlap"))


RELATED_COURSES_SQL = (
    f"WITH s AS (SELECT DISTINCT course, teacher FROM ({_PAIRS})), c AS (SELECT course, count(*) AS size FROM s GROUP BY course), "
    "p AS (SELECT a.course AS course_a, b.course AS course_b, count(*) AS shared "
    "FROM s a JOIN s b ON a.teacher = b.teacher AND a.course < b.course GROUP BY ALL) "
    "SELECT course_a, course_b, shared, shared / (x.size + y.size - shared) AS overlap "
    "FROM p JOIN c x ON x.course = course_a JOIN c y ON y.course = course_b"
)
