"""Reuse jobs: one result feeding several outputs from a cache, a disk copy or a checkpoint, and
a text round trip.

Each output is written as Parquet under a fresh run folder while the kept result is live, and
the job returns those written outputs read back, so the returned rows are the ones the reads
produced and no cache entry outlives the job.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators.aggregates import count_by_key
from keyline.operators.layout import checkpointed, kept
from keyline.session import new_run_dir
from keyline.sources.tables import read_lines, read_pairs
from keyline.sources import text as text_io

log = logging.getLogger("keyline")


def _write_runs(result: DataFrame, run: str, reads: int) -> None:
    for i in range(reads):
        result.write.mode("errorifexists").parquet(f"{run}/read{i}")


def _read_runs(spark: SparkSession, run: str, reads: int) -> DataFrame:
    parts = [spark.read.parquet(f"{run}/read{i}").select(F.lit(i).cast("long").alias("run"), "*") for i in range(reads)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cache_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per key of ``pairs_a`` computed once, kept in memory and read twice: ``(run, k, n)``."""
    counts = count_by_key(read_pairs(spark, data_dir, "pairs_a", ["k"]), ["k"], "n")
    run = new_run_dir(spark, "cache_reuse")
    with kept(counts, "memory"):
        _write_runs(counts, run, 2)
    return _read_runs(spark, run, 2)


CACHE_REUSE_SQL = "SELECT run, k, count(*) AS n FROM pairs_a, range(2) t(run) GROUP BY run, k"


def persist_disk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest value per key kept on local disk only and read twice: ``(run, k, v)``."""
    top = read_pairs(spark, data_dir, "pairs_a", ["k", "v"]).groupBy("k").agg(F.max("v").alias("v"))
    run = new_run_dir(spark, "persist_disk")
    with kept(top, "disk"):
        _write_runs(top, run, 2)
    return _read_runs(spark, run, 2)


PERSIST_DISK_SQL = "SELECT run, k, max(v) AS v FROM pairs_a, range(2) t(run) GROUP BY run, k"


def unpersist_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per key filled into the cache, released, then computed again; returns the second
    result, which equals the first."""
    counts = count_by_key(read_pairs(spark, data_dir, "pairs_a", ["k"]), ["k"], "n")
    run = new_run_dir(spark, "unpersist_recompute")
    with kept(counts, "memory"):
        counts.write.mode("errorifexists").parquet(f"{run}/cached")
    counts.write.mode("errorifexists").parquet(f"{run}/recomputed")
    return spark.read.parquet(f"{run}/recomputed")


UNPERSIST_RECOMPUTE_SQL = "SELECT k, count(*) AS n FROM pairs_a GROUP BY k"


def checkpoint_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with ``v > 5`` saved to the checkpoint folder; the returned frame reads the saved
    rows, so its lineage starts there."""
    pairs = read_pairs(spark, data_dir, "pairs_a", ["pos", "v"])
    return checkpointed(pairs.filter(F.col("v") > 5))


CHECKPOINT_REUSE_SQL = "SELECT pos, v FROM pairs_a WHERE v > 5"


def write_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text line written to a new text folder and read back; the multiset is unchanged."""
    lines = read_lines(spark, data_dir, "word_lines", ["value"])
    run = new_run_dir(spark, "write_text")
    text_io.write_text(lines, f"{run}/out")
    return text_io.read_text(spark, f"{run}/out", line_sep="\n")


WRITE_TEXT_SQL = "SELECT value FROM word_lines"
