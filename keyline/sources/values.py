"""Distributing values into numbered slices.

A local list becomes a DataFrame with its input position ``pos`` and the slice each value falls
into. Position ``i`` of ``n`` values goes to slice ``floor(((i + 1) * num_slices - 1) / n)``:
contiguous runs that differ in size by at most one, the layout seeded folds depend on.
For a table that is already distributed, :func:`keyline.operators.ordering.assign_contiguous_slices`
computes the same slices without gathering it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def slice_of(position: int, count: int, num_slices: int) -> int:
    """Slice of 0-based ``position`` among ``count`` values cut into ``num_slices`` runs."""
    return ((position + 1) * num_slices - 1) // count


def from_values(spark: SparkSession, values: list, num_slices: int = 1, value_type: str = "int", name: str = "v") -> DataFrame:
    """A small local list as ``(pos bigint, <name> <value_type>, slice int)``.

    For lists built on the caller's machine (settings, fixtures); tables should be read, not
    shipped through the driver.
    """
    n = len(values)
    rows = [(i, x, slice_of(i, n, num_slices)) for i, x in enumerate(values)]
    return spark.createDataFrame(rows, f"pos bigint, {name} {value_type}, slice int")


def from_pairs(spark: SparkSession, pairs: list, num_slices: int = 1, key_type: str = "string", value_type: str = "int") -> DataFrame:
    """A small local list of ``(k, v)`` pairs as ``(pos, k, v, slice)``."""
    n = len(pairs)
    rows = [(i, k, v, slice_of(i, n, num_slices)) for i, (k, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, f"pos bigint, k {key_type}, v {value_type}, slice int")
