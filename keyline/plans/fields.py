"""Field-level jobs: splitting lines into fields, lengths, array access, integer arithmetic, and
reshaping keyed records.

Each shows one column function over a whole table; all run as native expressions except
``udtf_rows``, whose generator is a vectorised Python function over Arrow batches.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.functions.strings import code_point_length, split_keep_inner, utf16_length
from keyline.functions.urls import url_segments
from keyline.operators.joins import cogroup
from keyline.operators import rows as row_ops
from keyline.sources.tables import read_ints, read_lines, read_pairs

# SQL list of '/'-separated fields of an access-log line, trailing empty fields dropped
_FIELDS = (
    "CASE WHEN value = '' THEN [''] WHEN rtrim(value, '/') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, '/'), '/') END"
)


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ``/``-separated field of every access-log line, with its 0-based position.

    Empty fields between slashes are kept, empty fields at the end dropped.
    """
    lines = read_lines(spark, data_dir, "access_lines")
    fields = F.posexplode(split_keep_inner("value", "/")).alias("idx", "field")
    return lines.select("path", "line_no", fields).withColumn("idx", F.col("idx").cast("int"))


SPLIT_FIELDS_SQL = (
    "SELECT path, line_no, CAST(unnest(range(len(f))) AS INTEGER) AS idx, unnest(f) AS field "
    f"FROM (SELECT path, line_no, {_FIELDS} AS f FROM access_lines)"
)


def string_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of every text line in code points and in UTF-16 units."""
    lines = read_lines(spark, data_dir, "word_lines")
    return lines.select(
        "path", "line_no", code_point_length("value").cast("int").alias("n_chars"), utf16_length("value").alias("n_utf16")
    )


STRING_LENGTH_SQL = (
    "SELECT path, line_no, CAST(length(value) AS INTEGER) AS n_chars, "
    r"CAST(length(value) + length(regexp_replace(value, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS n_utf16 "
    "FROM word_lines"
)


def array_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per access-log line: number of ``/`` fields, the first field and the second-to-last one.

    Lines with fewer than two fields have no second-to-last field (null) instead of failing.
    """
    lines = read_lines(spark, data_dir, "access_lines")
    f = split_keep_inner("value", "/")
    return lines.select(
        "path",
        "line_no",
        F.size(f).cast("int").alias("n_fields"),
        F.try_element_at(f, F.lit(1)).alias("head"),
        F.when(F.size(f) >= 2, F.element_at(f, -2)).alias("parent"),
    )


ARRAY_ACCESS_SQL = (
    "SELECT path, line_no, CAST(len(f) AS INTEGER) AS n_fields, f[1] AS head, "
    f"CASE WHEN len(f) >= 2 THEN f[-2] END AS parent FROM (SELECT path, line_no, {_FIELDS} AS f FROM access_lines)"
)


def array_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key of either keyed table: its co-grouped value arrays, each summed in 64 bits.

    Shows summing a gathered array (``aggregate``) on the groups a co-group builds; nulls add
    nothing and an empty group sums to 0.
    """
    a = read_pairs(spark, data_dir, "pairs_a", ["k", "v"])
    b = read_pairs(spark, data_dir, "pairs_b", ["k", "v"])
    groups = cogroup(a, b, key="k", value="v", names=["a", "b"])

    def total(arr):
        return F.aggregate(arr, F.lit(0).cast("long"), lambda s, x: s + F.coalesce(x.cast("long"), F.lit(0).cast("long")))

    return groups.select("k", total(F.col("a")).alias("sum_a"), total(F.col("b")).alias("sum_b"))


ARRAY_SUM_SQL = (
    "SELECT coalesce(x.k, y.k) AS k, coalesce(x.s, 0) AS sum_a, coalesce(y.s, 0) AS sum_b FROM "
    "(SELECT k, CAST(coalesce(sum(v), 0) AS BIGINT) AS s FROM pairs_a GROUP BY k) x FULL JOIN "
    "(SELECT k, CAST(coalesce(sum(v), 0) AS BIGINT) AS s FROM pairs_b GROUP BY k) y ON x.k IS NOT DISTINCT FROM y.k"
)


def int_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer arithmetic and comparisons per value, in 64 bits: ``v*10+1``, ``(v-50) % 7``
    (sign of the dividend), ``v > 5`` and ``v`` even."""
    v = F.col("v").cast("long")
    return read_ints(spark, data_dir, "ints_a", ["pos", "v"]).select(
        "pos", (v * 10 + 1).alias("a"), ((v - 50) % 7).alias("b"), (v > 5).alias("c"), (v % 2 == 0).alias("d")
    )


INT_ARITHMETIC_SQL = (
    "SELECT pos, CAST(v AS BIGINT) * 10 + 1 AS a, (CAST(v AS BIGINT) - 50) % 7 AS b, v > 5 AS c, v % 2 = 0 AS d FROM ints_a"
)


def key_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed records ``((course, teacher), 1)`` from every parsable access-log line."""
    seg = url_segments("value")
    lines = read_lines(spark, data_dir, "access_lines", ["value"])
    parsed = lines.select(seg["course"].alias("course"), seg["teacher"].alias("teacher"))
    return row_ops.key_by(parsed.filter(F.col("course").isNotNull()), ["course", "teacher"], value_name="value")


KEY_BY_SQL = (
    "SELECT course, teacher, 1 AS value FROM (SELECT f[-1] AS teacher, split_part(f[-2], '.', 1) AS course, "
    "len(f) >= 2 AND NOT (f[-2] <> '' AND ltrim(f[-2], '.') = '') AS ok "
    f"FROM (SELECT {_FIELDS} AS f FROM access_lines)) WHERE ok"
)


def map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every keyed record with its value plus one (64 bits), key untouched."""
    pairs = read_pairs(spark, data_dir, "pairs_a", ["pos", "k", "v"])
    return row_ops.map_values(pairs, "v", F.col("v").cast("long") + 1)


MAP_VALUES_SQL = "SELECT pos, k, CAST(v AS BIGINT) + 1 AS v FROM pairs_a"


def flatten_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records keyed by the pair ``(k, slice)`` flattened back into ``k, slice, v`` columns."""
    pairs = read_pairs(spark, data_dir, "pairs_a", ["k", "v", "slice"])
    nested = pairs.select(F.struct("k", "slice").alias("key"), "v")
    return row_ops.flatten_key(nested, "key", "v")


FLATTEN_KEY_SQL = "SELECT k, slice, v FROM pairs_a"


def udtf_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word of every text line, made by a Python generator over Arrow batches.

    The generator returns each line's word list (Arrow kernels, one call per batch);
    ``posexplode`` turns the lists into rows. Same rows as :func:`keyline.plans.words.flat_map`.
    """

    @F.arrow_udf("array<string>")
    def words_of(values: pa.Array) -> pa.Array:
        trimmed = pc.utf8_rtrim(values, characters=" ")
        words = pc.split_pattern(trimmed, " ")
        # a line of only spaces has no words; an empty line keeps its one empty word
        blank = pc.and_(pc.not_equal(values, ""), pc.equal(trimmed, ""))
        none = pa.array([[]] * len(values), type=pa.list_(pa.string()))
        return pc.if_else(blank, none, words)

    lines = read_lines(spark, data_dir, "word_lines")
    out = lines.select("path", "line_no", F.posexplode(words_of("value")).alias("idx", "word"))
    return out.withColumn("idx", F.col("idx").cast("int"))


UDTF_ROWS_SQL = (
    "SELECT path, line_no, CAST(unnest(range(len(w))) AS INTEGER) AS idx, unnest(w) AS word FROM ("
    "SELECT path, line_no, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END AS w FROM word_lines)"
)
