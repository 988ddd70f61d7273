"""Reading the Parquet tables a job works on.

A data folder holds one ``<name>.parquet`` per table. Line tables (``access_lines``,
``word_lines``, ``user_day_lines``) carry one text line per row as ``(path, line_no, value)``,
which is what a text reader sees, plus the file name and line number. Keyed tables
(``pairs_a``, ``pairs_b``) carry ``(pos, k, v, slice)`` and integer lists (``ints_a``, ``ints_b``)
``(pos, v, slice)``: ``pos`` is the input position and ``slice`` the partition a record was
distributed into.

Reads are lazy and project only the columns asked for, so Parquet column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """The table ``name`` of ``data_dir``, optionally projected to ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_lines(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """A line table ``(path, line_no, value)``."""
    return read_table(spark, data_dir, name, columns or ["path", "line_no", "value"])


def read_pairs(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """A keyed table ``(pos, k, v, slice)``."""
    return read_table(spark, data_dir, name, columns or ["pos", "k", "v", "slice"])


def read_ints(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """An integer list ``(pos, v, slice)``."""
    return read_table(spark, data_dir, name, columns or ["pos", "v", "slice"])
