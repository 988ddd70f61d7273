"""Integer-list jobs over ``ints_a`` and ``ints_b`` (``pos, v, slice``).

``pos`` is the input position (unique) and ``slice`` the slice a value was distributed into.
Order-dependent jobs order by ``pos``; seeded folds count seeds per ``slice``. Arithmetic is
done in 64 bits, so products and sums beyond the 32-bit range are exact.
"""

from __future__ import annotations

import logging

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators import aggregates as agg_ops
from keyline.operators.joins import keys_in_all
from keyline.operators.layout import coalesce_rows as merge_partitions
from keyline.operators.layout import repartition_rows as spread_rows
from keyline.operators.layout import write_from_partitions
from keyline.operators.ordering import assign_contiguous_slices, take_first, top_values
from keyline.operators.rows import map_partitions_with_index as run_over_slices
from keyline.session import new_run_dir
from keyline.sources.tables import read_ints
from keyline.sources.text import records_as_text, write_text

log = logging.getLogger("keyline")


def _ints(spark: SparkSession, data_dir: str, columns: list[str] | None = None, name: str = "ints_a") -> DataFrame:
    return read_ints(spark, data_dir, name, columns)


def map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``v10 = v * 10`` in 64 bits for every row; null stays null."""
    return _ints(spark, data_dir, ["pos", "v"]).select("pos", (F.col("v").cast("long") * 10).alias("v10"))


MAP_ROWS_SQL = "SELECT pos, CAST(v AS BIGINT) * 10 AS v10 FROM ints_a"


def collect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``map_rows`` sorted by ``pos``, for returning every row to the caller in input order.

    The sort is a range shuffle, so each task returns one ordered run; callers stream it with
    ``toLocalIterator()`` rather than holding everything at once.
    """
    return map_rows(spark, data_dir).orderBy("pos")


COLLECT_ROWS_SQL = MAP_ROWS_SQL + " ORDER BY pos"


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows, nulls and repeats included."""
    return agg_ops.count_rows(_ints(spark, data_dir, ["pos"]), "n")


COUNT_ROWS_SQL = "SELECT count(*) AS n FROM ints_a"


def reduce_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """64-bit sum of all non-null values (null if none)."""
    return agg_ops.reduce_all(_ints(spark, data_dir, ["v"]), "v", "total")


REDUCE_ALL_SQL = "SELECT CAST(sum(v) AS BIGINT) AS total FROM ints_a"


def fold_all(spark: SparkSession, data_dir: str, zero: int = 100) -> DataFrame:
    """Sum of values plus ``zero`` once per slice (0 .. largest slice) and once more."""
    return agg_ops.fold_all(_ints(spark, data_dir, ["v", "slice"]), "v", zero, "add", "slice", None, "total")


FOLD_ALL_SQL = "SELECT CAST(coalesce(sum(v), 0) + 100 * (max(slice) + 2) AS BIGINT) AS total FROM ints_a"


def aggregate_all(spark: SparkSession, data_dir: str, zero: int = 100) -> DataFrame:
    """``zero`` minus every slice result, each slice starting at ``zero`` and adding its values."""
    return agg_ops.aggregate_all(_ints(spark, data_dir, ["v", "slice"]), "v", zero, "add", "subtract", "slice", None, "total")


AGGREGATE_ALL_SQL = "SELECT CAST(100 - (coalesce(sum(v), 0) + 100 * (max(slice) + 1)) AS BIGINT) AS total FROM ints_a"


def take_n(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` rows with the smallest ``pos``, in order."""
    return take_first(_ints(spark, data_dir, ["pos", "v"]), n, "pos")


TAKE_N_SQL = "SELECT pos, v FROM ints_a ORDER BY pos LIMIT 2"


def top_n(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` largest non-null values, duplicates kept: ``(rank, v)``."""
    return top_values(_ints(spark, data_dir, ["v"]), n, "v", "rank")


TOP_N_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY v DESC) AS INTEGER) AS rank, v "
    "FROM (SELECT v FROM ints_a WHERE v IS NOT NULL ORDER BY v DESC LIMIT 2)"
)


def intersect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values present in both lists (null counts as a value)."""
    return keys_in_all(_ints(spark, data_dir, ["v"]), _ints(spark, data_dir, ["v"], "ints_b"), key="v")


INTERSECT_ROWS_SQL = "SELECT v FROM ints_a INTERSECT SELECT v FROM ints_b"


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct value once, null included."""
    return agg_ops.distinct_values(_ints(spark, data_dir, ["v"]), "v")


DISTINCT_ROWS_SQL = "SELECT DISTINCT v FROM ints_a"


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with an even value (negative values and 0 included; null dropped)."""
    return _ints(spark, data_dir, ["pos", "v"]).filter(F.col("v") % 2 == 0)


FILTER_ROWS_SQL = "SELECT pos, v FROM ints_a WHERE v % 2 = 0"


def _keep_even(index: int, batches):
    # user function: runs once per slice over its pandas batches
    for pdf in batches:
        v = pdf["v"]
        yield pdf[v.notna() & (v.fillna(1) % 2 == 0)][["pos", "v"]]


def map_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Even values kept by a user function that runs once over each slice."""
    return run_over_slices(_ints(spark, data_dir, ["pos", "v", "slice"]), _keep_even, "pos bigint, v int", index="slice")


MAP_PARTITIONS_SQL = FILTER_ROWS_SQL


def _tag_with_index(index: int, batches):
    # user function: emits (index, value) for each row of a slice
    for pdf in batches:
        yield pdf.assign(idx=index)[["pos", "idx", "v"]]


def map_partitions_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row tagged with the index of its slice by a per-slice user function."""
    ints = _ints(spark, data_dir, ["pos", "v", "slice"])
    return run_over_slices(ints.select("pos", "v", "slice"), _tag_with_index, "pos bigint, idx int, v int", index="slice")


MAP_PARTITIONS_WITH_INDEX_SQL = "SELECT pos, slice AS idx, v FROM ints_a"


def from_values(spark: SparkSession, data_dir: str, num_slices: int = 4) -> DataFrame:
    """Rows ordered by ``pos`` cut into ``num_slices`` contiguous slices (sizes differ by <= 1)."""
    ints = _ints(spark, data_dir, ["pos", "v"])
    return assign_contiguous_slices(ints, "pos", num_slices, "new_slice").select("pos", "v", "new_slice")


FROM_VALUES_SQL = (
    "SELECT pos, v, CAST(floor(((row_number() OVER (ORDER BY pos)) * 4 - 1) / count(*) OVER ()) AS INTEGER) AS new_slice "
    "FROM ints_a"
)


def repartition_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Spread rows round robin over exactly ``n`` partitions and write them as ``n`` part files."""
    ints = _ints(spark, data_dir)
    spread = spread_rows(ints, n)
    run = new_run_dir(spark, "repartition_rows")
    write_text(records_as_text(spread), f"{run}/out")
    log.info("repartition_rows wrote %s/out", run)
    return ints


REPARTITION_ROWS_SQL = "SELECT pos, v, slice FROM ints_a"


def coalesce_rows(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Merge partitions down to at most ``n`` without a shuffle and write them."""
    ints = _ints(spark, data_dir)
    run = new_run_dir(spark, "coalesce_rows")
    write_text(records_as_text(merge_partitions(ints, n)), f"{run}/out")
    log.info("coalesce_rows wrote %s/out", run)
    return ints


COALESCE_ROWS_SQL = REPARTITION_ROWS_SQL


def _summary(batches):
    # user function: runs once per partition and leaves one row about it
    n, first, total = 0, None, 0
    for batch in batches:
        if batch.num_rows:
            low = pc.min(batch.column("pos")).as_py()
            first = low if first is None else min(first, low)
            n += batch.num_rows
            total += pc.sum(batch.column("v")).as_py() or 0
    if n:
        yield pa.RecordBatch.from_pydict({"first_pos": [first], "rows": [n], "sum_v": [total]})


def foreach_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a side effect once per partition on the executors: each leaves a summary file.

    Returns the summaries read back: ``first_pos`` (smallest position in the partition), ``rows``
    and ``sum_v``; their ``rows`` add up to the table's row count.
    """
    ints = _ints(spark, data_dir, ["pos", "v"])
    folder = f"{new_run_dir(spark, 'foreach_partition')}/summaries"
    summary = "first_pos bigint, rows bigint, sum_v bigint"
    write_from_partitions(ints, _summary, summary, folder)
    return spark.read.schema(summary).json(folder)
