"""Order-dependent operators: row positions, first-n, top-n, ranked top-k, slices.

DataFrames promise no row order, so every operator here names the column that defines it.
Ranking a whole table never funnels all rows through one task: positions come from sorted parts
plus per-part offsets, and top-k keeps only k rows per task before merging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.operators.layout import saved
from keyline.session import new_run_dir


def _order_cols(order) -> list[Column]:
    if isinstance(order, (list, tuple)):
        return [o if isinstance(o, Column) else F.col(o) for o in order]
    return [order if isinstance(order, Column) else F.col(order)]


def sorted_parts(df: DataFrame, order, part: str = "_part", place: str = "_place") -> DataFrame:
    """The rows sorted by ``order`` and stored, with the part of the whole order they lie in and their place there.

    Spark takes the parts' bounds from a sample of the values, so parts have about equal sizes whatever the
    values are. The bounds would come out differently each time the sort runs; storing its result fixes them.
    Only rows that are equal in ``order`` stay together.
    """
    # within a partition the ids go up from the partition's number in the upper bits
    number = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    rows = df.orderBy(*_order_cols(order)).withColumns({part: F.spark_partition_id(), place: number})
    return saved(rows, new_run_dir(df.sparkSession, "sorted-parts"))


def part_offsets(parts: DataFrame, part: str = "_part") -> DataFrame:
    """``(part, offset, total)``: how many rows the parts before hold, and all parts. One row per part."""
    sizes = parts.groupBy(part).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offset = F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    return sizes.select(part, offset, F.sum("_n").over(everything).alias("_total"))


def with_row_index(df: DataFrame, order, name: str = "row_index", total: str | None = None) -> DataFrame:
    """Add the 0-based rank of each row by ``order`` as ``name`` (and the row count as ``total``, when named).

    ``order`` is a column or several, of any sortable type. One shuffle sorts the rows into
    :func:`sorted_parts`; a rank is a row's place in its part plus the sizes of the parts before, a table
    with one row per part. Rows equal in ``order`` get different ranks, in any order.
    """
    parts = sorted_parts(df, order)
    ranked = parts.join(F.broadcast(part_offsets(parts)), "_part")
    rank = (F.col("_offset") + F.col("_place")).alias(name)
    return ranked.select(*df.columns, rank, *([F.col("_total").alias(total)] if total else []))


def assign_contiguous_slices(df: DataFrame, order, num_slices: int, name: str = "new_slice") -> DataFrame:
    """Cut the rows, ordered by ``order``, into ``num_slices`` contiguous slices.

    Row ``r`` of ``N`` goes to slice ``floor(((r + 1) * num_slices - 1) / N)``, so slice sizes
    differ by at most one row and follow the order, as when a local list is distributed.
    """
    indexed = with_row_index(df, order, "_r", total="_total")
    slice_no = F.expr(f"((_r + 1) * {num_slices} - 1) div _total").cast("int")
    return indexed.withColumn(name, slice_no).drop("_r", "_total")


def take_first(df: DataFrame, n: int, order) -> DataFrame:
    """The ``n`` rows with the smallest ``order``, in that order (top-n per task, then merged)."""
    return df.orderBy(*_order_cols(order)).limit(n)


def top_values(df: DataFrame, n: int, value: str, rank: str = "rank") -> DataFrame:
    """The ``n`` largest non-null ``value``s, duplicates kept, with ``rank`` 1 for the largest."""
    top = df.filter(F.col(value).isNotNull()).select(value).orderBy(F.desc(value)).limit(n)
    return ranked(top, [F.desc(value)], rank).select(rank, value)


def ranked(small: DataFrame, order: list[Column], rank: str = "rank") -> DataFrame:
    """Number the rows of an already-limited DataFrame 1, 2, ... by ``order``.

    Only for a handful of rows (after ``limit``): the window has no partitioning.
    """
    return small.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` column."""
    return ranked(df.orderBy(*order).limit(k), order, rank)


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """Within each group, the first ``k`` rows by ``order`` with a 1-based ``rank``.

    ``row_number() <= k`` lets Spark insert a partial per-task group limit before the shuffle,
    so a large group sends at most ``k`` rows per task across the network.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= k)
