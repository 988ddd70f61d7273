"""Text folders: reading lines, writing lines and keyed records.

Text output follows the usual Hadoop layout: a folder of ``part-*`` files, one line per row,
written only if the folder does not exist yet (``errorifexists``), so a rerun never silently
replaces earlier results. Empty partitions write no file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.functions.records import record_text
from keyline.functions.strings import path_matches


def read_text(spark: SparkSession, path, with_path: bool = False, line_sep: str | None = None) -> DataFrame:
    """Lines of the text files at ``path`` (a file, folder, glob or list of them) as ``value``.

    Files whose names start with ``_`` or ``.`` are skipped. By default a line ends at LF, CR or
    CRLF, which is removed; ``line_sep`` names a single separator instead (``"\n"`` keeps a
    carriage return inside the line). With ``with_path`` a ``path`` column names the file each
    line came from.
    """
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    df = reader.text(path)
    if with_path:
        df = df.select(F.col("_metadata.file_path").alias("path"), "value")
    return df


def select_files(lines: DataFrame, pattern: str, path: str = "path") -> DataFrame:
    """Rows of a line table whose file name matches the glob ``pattern``.

    ``*`` matches any characters except ``/``, as a shell does.
    """
    return lines.filter(path_matches(path, pattern))


def num_partitions(df: DataFrame) -> int:
    """Number of partitions the plan of ``df`` produces (plans it, does not run it)."""
    return df.rdd.getNumPartitions()


def with_min_splits(df: DataFrame, min_splits: int) -> DataFrame:
    """Spread ``df`` over at least ``min_splits`` partitions.

    Large inputs already arrive in many file splits and are left alone; only an input with fewer
    splits is redistributed, round robin.
    """
    if min_splits and num_partitions(df) < min_splits:
        return df.repartition(min_splits)
    return df


def write_text(df: DataFrame, path: str, column: str = "value") -> str:
    """Write one string column as lines into a new folder; fails if ``path`` exists."""
    out = df.select(F.col(column).cast("string").alias("value"))
    out.write.mode("errorifexists").option("lineSep", "\n").text(path)
    return path


def records_as_text(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``df`` as one ``value`` line per row: ``(c1,c2,...)``, groups as ``[a, b]``, nulls as ``null``."""
    return df.select(record_text(df, columns).alias("value"))


def write_records(df: DataFrame, path: str, columns: list[str] | None = None) -> str:
    """Write each row as a ``(c1,c2,...)`` line into a new folder; fails if ``path`` exists."""
    return write_text(records_as_text(df, columns), path)


def rows_in_order(df: DataFrame, *order: str):
    """Every row of ``df`` returned to the caller in ``order``, one partition at a time.

    A range-partitioned sort puts each ordered run in one task; ``toLocalIterator`` then fetches
    the partitions in turn, so the caller's memory holds one partition, never the whole result.
    """
    return df.orderBy(*order).toLocalIterator()


def read_text_lines(spark: SparkSession, path, line_sep: str | None = None) -> DataFrame:
    """Text files as a line table ``(path, line_no, value)``, ``line_no`` 0-based within each file.

    A large file is read as several blocks by several tasks. Each line belongs to the block it
    starts in, and a block's lines reach its task in file order, so a line's number is the
    number of lines in the file's earlier blocks plus its position in its own block. The
    per-block table (one row per block) carries the offsets; nothing is shuffled by line.
    """
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        "value",
        F.monotonically_increasing_id().alias("_id"),
    )
    blocks = raw.groupBy("path", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    lines = raw.join(offsets, ["path", "_block"])
    return lines.select("path", (F.col("_offset") + F.col("_id") - F.col("_first")).alias("line_no"), "value")
