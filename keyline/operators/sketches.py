"""Approximate aggregates with bounded memory: distinct counts, quantiles, heavy hitters.

All three are mergeable summaries: every task builds a small summary of its rows and the
summaries are merged, so neither a task nor the driver ever holds the data.

- Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), mergeable across tasks.
- Quantiles use Spark's ``percentile_approx`` summary; results are values found in the input.
- Heavy hitters use Spark's ``approx_top_k`` summary.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, group: list[str] | None = None, lg_k: int = 14, name: str = "est") -> DataFrame:
    """Estimated number of distinct non-null ``col`` values (per ``group``).

    A HyperLogLog sketch with ``2 ** lg_k`` buckets per group (relative standard error about
    ``1.04 / sqrt(2 ** lg_k)``, 0.8% at the default), built per task and merged. The sketch skips
    empty strings, so each value gets a character in front.
    """
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(col).cast("string")), lg_k)).cast("double").alias(name)
    return df.groupBy(*group).agg(est) if group else df.agg(est)


def approx_quantiles(df: DataFrame, col: str, probabilities: list[float], accuracy: int = 10_000, p_name: str = "p", name: str = "q") -> DataFrame:
    """One row per probability: a value of ``col`` whose rank is within ``N / accuracy`` of ``p * N``."""
    qs = df.agg(F.percentile_approx(col, list(probabilities), accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("_q").alias("q"))
    return qs.select(F.explode(pairs).alias("_pq")).select(F.col("_pq.p").alias(p_name), F.col("_pq.q").alias(name))


def _encode(keys: list[str]):
    """One string per row for a key combination: each field as ``<length>:<text>`` (``-:`` for
    null), so any text, separators included, decodes unambiguously."""
    parts = []
    for c in keys:
        text = F.col(c).cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-:")))
    return F.concat(*parts)


def _decode(encoded: str, keys: list[str], types: dict[str, str]) -> list:
    cols = []
    rest = F.col(encoded)
    for c in keys:
        size = F.substring_index(rest, ":", 1)
        start = F.length(size) + 2
        width = F.when(size == "-", F.lit(0)).otherwise(size.cast("int"))
        cols.append(F.when(size != "-", F.substring(rest, start, width)).cast(types[c]).alias(c))
        rest = F.substring(rest, start + width, F.lit(1 << 30))
    return cols


def heavy_hitters(df: DataFrame, keys: list[str], share: float, k: int = 16_384, name: str = "n_est", skip_nulls: bool = False) -> DataFrame:
    """Key combinations holding at least ``share`` of the rows, with estimated counts.

    Built on Spark's mergeable top-k summary, which tracks ``k`` combinations: the estimates are
    exact while there are fewer, and off by a small part of the rows otherwise. With ``skip_nulls``
    rows with a null key field are left out, of the total too; otherwise a null field is a value
    of its own.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = df.dropna(subset=keys) if skip_nulls else df
    most = min(k, 2 * math.ceil(1 / share))  # no more than 1 / share combinations can reach the share
    summary = rows.select(_encode(keys).alias("_key")).agg(
        F.expr(f"approx_top_k(_key, {most}, {k})").alias("_top"), F.count(F.lit(1)).alias("_rows")
    )
    hits = summary.select(F.explode("_top").alias("_hit"), "_rows").select("_hit.item", "_hit.count", "_rows")
    hits = hits.filter(F.col("count") >= F.col("_rows") * share)
    return hits.select(*_decode("item", keys, types), F.col("count").cast("long").alias(name))


def cube_with_distinct(df: DataFrame, dims: list[str], col: str, rows: str = "n", name: str = "est", lg_k: int = 14) -> DataFrame:
    """Row counts and estimated distinct ``col`` values for every combination of ``dims`` and all subtotals.

    The data is grouped once; each subtotal merges the sketches of its groups, so values that several groups share
    count once. A dimension is null where a row is a subtotal over it; rows with a null dimension are left out.
    The relative standard error is that of :func:`approx_distinct`.
    """
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), F.col(col).cast("string")), lg_k).alias("_sketch")
    groups = df.groupBy(*dims).agg(F.count(F.lit(1)).alias("_rows"), sketch).dropna(subset=dims)
    merged = F.hll_sketch_estimate(F.hll_union_agg("_sketch")).cast("double").alias(name)
    return groups.cube(*dims).agg(F.sum("_rows").alias(rows), merged).filter(F.col(rows).isNotNull())
