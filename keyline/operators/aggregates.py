"""Keyed and global aggregation, including seeded folds.

Named reductions (``add``, ``max``, ``min``) map to Spark's native aggregates, which combine
rows inside each task before the shuffle, so a hot key costs one partial row per task.

Seeded folds: a fold with a seed (zero value) adds the seed once for every slice (partition) of
the input, and a global fold adds it once more when merging. Their result therefore depends on
how the input was sliced. Here the slicing is data, a ``slice`` column, never Spark's physical
partitioning, so answers do not change with cluster size or adaptive execution:

==========================  ==========================================================
``fold_by_key(z, add)``     ``sum + z * (slices holding the key)``
``fold_all(z, add)``        ``sum + z * (S + 1)`` with ``S`` slices, empty ones included
``aggregate_all(z, +, -)``  ``z - (sum + z * S)``
==========================  ==========================================================
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

SEQ_OPS = ("add", "max", "min")
COMB_OPS = ("add", "max", "min", "subtract")


def _seq(op: str, zero: Column, v: Column) -> Column:
    if op == "add":
        return zero + F.coalesce(F.sum(v), F.lit(0))
    if op == "max":
        return F.greatest(zero, F.max(v))
    if op == "min":
        return F.least(zero, F.min(v))
    raise ValueError(f"seq op must be one of {SEQ_OPS}")


def _combine(op: str, p: Column, order: Column) -> Column:
    """Reduce the partials ``p`` of a group; ``order`` fixes the first partial for ``subtract``."""
    if op == "add":
        return F.sum(p)
    if op == "max":
        return F.max(p)
    if op == "min":
        return F.min(p)
    if op == "subtract":
        first = F.min_by(p, order)
        return first - (F.sum(p) - first)
    raise ValueError(f"comb op must be one of {COMB_OPS}")


def _merge_into(op: str, zero: Column, total_of_partials: Column) -> Column:
    if op == "add":
        return zero + total_of_partials
    if op == "subtract":
        return zero - total_of_partials
    if op == "max":
        return F.greatest(zero, total_of_partials)
    if op == "min":
        return F.least(zero, total_of_partials)
    raise ValueError(f"comb op must be one of {COMB_OPS}")


def reduce_by_key(df: DataFrame, key="k", value: str = "v", op: str = "add", name: str | None = None) -> DataFrame:
    """Reduce each key's non-null values with ``op`` (``add`` sums into 64 bits)."""
    keys = key if isinstance(key, list) else [key]
    v = F.col(value)
    agg = {"add": F.sum(v.cast("long")), "max": F.max(v), "min": F.min(v)}[op]
    return df.groupBy(*keys).agg(agg.alias(name or value))


def count_by_key(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Rows per key combination, as ``bigint``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def aggregate_by_key(
    df: DataFrame,
    key: str = "k",
    value: str = "v",
    zero: int = 0,
    seq: str = "add",
    comb: str = "add",
    slice_col: str = "slice",
    name: str | None = None,
) -> DataFrame:
    """Per key: within each slice start from ``zero`` and fold values with ``seq``; then fold the
    slice results with ``comb``. Rows with a null value are ignored.

    Two aggregation levels: ``(key, slice)`` then ``key``. The first shuffle spreads a hot key
    over its slices; the second carries one row per (key, slice).
    """
    z = F.lit(zero).cast("long")
    v = F.col(value).cast("long")
    partials = (
        df.filter(F.col(value).isNotNull())
        .groupBy(key, slice_col)
        .agg(_seq(seq, z, v).alias("_p"))
    )
    return partials.groupBy(key).agg(_combine(comb, F.col("_p"), F.col(slice_col)).cast("long").alias(name or value))


def fold_by_key(df: DataFrame, key: str = "k", value: str = "v", zero: int = 0, op: str = "add", slice_col: str = "slice", name: str | None = None) -> DataFrame:
    """Per key, fold values with ``op`` from ``zero``, the seed counted once per slice holding the key."""
    return aggregate_by_key(df, key, value, zero, op, op, slice_col, name)


def _all_slices(df: DataFrame, slice_col: str, num_slices: int | None) -> DataFrame:
    """Every slice number from 0 to the last one, empty slices included (one row each)."""
    if num_slices is not None:
        return df.sparkSession.range(num_slices).select(F.col("id").cast("int").alias(slice_col))
    top = df.agg(F.max(slice_col).alias("_top")).filter(F.col("_top").isNotNull())
    return top.select(F.explode(F.sequence(F.lit(0), "_top")).alias(slice_col))


def aggregate_all(
    df: DataFrame,
    value: str = "v",
    zero: int = 0,
    seq: str = "add",
    comb: str = "add",
    slice_col: str = "slice",
    num_slices: int | None = None,
    name: str = "total",
) -> DataFrame:
    """Fold all values: each slice starts from ``zero`` and folds its values with ``seq``; the
    merge starts from ``zero`` again and folds every slice result in with ``comb``.

    Slices run from 0 to ``num_slices - 1`` (default: the largest slice value); empty slices
    contribute ``zero``. A row with a null value only marks its slice. The data is aggregated once by
    slice; the rest works on one row per slice. Without rows and ``num_slices`` there is no slice.
    """
    z = F.lit(zero).cast("long")
    v = F.col(value).cast("long")
    partials = df.groupBy(slice_col).agg(F.coalesce(_seq(seq, z, v), z).alias("_p"))
    slices = F.lit(num_slices) if num_slices is not None else F.coalesce(F.max(slice_col) + 1, F.lit(0))
    if comb in ("add", "subtract"):
        empty = slices - F.count(F.lit(1))
        total = _merge_into(comb, z, F.coalesce(F.sum("_p"), F.lit(0)) + empty * z)
    else:
        total = _merge_into(comb, z, F.max("_p") if comb == "max" else F.min("_p"))
    return partials.agg(F.coalesce(total, z).cast("long").alias(name))


def fold_all(df: DataFrame, value: str = "v", zero: int = 0, op: str = "add", slice_col: str = "slice", num_slices: int | None = None, name: str = "total") -> DataFrame:
    """Fold all values with ``op``: the seed once per slice and once more in the merge."""
    return aggregate_all(df, value, zero, op, op, slice_col, num_slices, name)


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def reduce_all(df: DataFrame, value: str = "v", name: str = "total") -> DataFrame:
    """One row: the 64-bit sum of the non-null values, null if there are none."""
    return df.agg(F.sum(F.col(value).cast("long")).alias(name))


def distinct_values(df: DataFrame, *cols: str) -> DataFrame:
    """Each distinct combination of ``cols`` once; null is a value of its own."""
    return df.select(*cols).distinct()


def _chunk(order: str, chunk_size: int):
    return F.floor(F.col(order) / F.lit(chunk_size)).cast("long")


def group_records(
    df: DataFrame, key: str, order: str, name: str = "recs", columns: list[str] | None = None, chunk_size: int = 100_000
) -> DataFrame:
    """Whole records gathered under their key, sorted by ``order`` (which leads each struct).

    Built in two levels: records are first gathered and sorted per ``(key, order chunk)``, where a
    chunk spans ``chunk_size`` consecutive ``order`` values, then the sorted chunks of each key
    are put in order and concatenated. A hot key is sorted by many tasks, one chunk each; only
    the final concatenation, whose output is the one row the result needs, runs in one task.
    """
    cols = columns or df.columns
    fields = [order] + [c for c in cols if c != order]
    chunks = df.groupBy(key, _chunk(order, chunk_size).alias("_chunk")).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("_part")
    )
    merged = chunks.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("_chunk", "_part"))).alias("_parts"))
    return merged.select(key, F.flatten(F.transform("_parts", lambda p: p["_part"])).alias(name))


def join_values_in_order(
    df: DataFrame, key: str, order: str, value: str, sep: str = ",", name: str = "s", chunk_size: int = 100_000
) -> DataFrame:
    """Each key's values in ``order`` written in decimal and joined by ``sep``; null prints ``null``.

    Two levels as in :func:`group_records`: each ``(key, order chunk)`` becomes one sorted piece of
    text, then the pieces of a key are joined in chunk order.
    """
    text = F.coalesce(F.col(value).cast("string"), F.lit("null"))
    chunks = df.groupBy(key, _chunk(order, chunk_size).alias("_chunk")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(order), text.alias("_t")))).alias("_e")
    )
    pieces = chunks.select(key, "_chunk", F.array_join(F.transform("_e", lambda e: e["_t"]), sep).alias("_piece"))
    merged = pieces.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("_chunk", "_piece"))).alias("_pieces"))
    return merged.select(key, F.array_join(F.transform("_pieces", lambda p: p["_piece"]), sep).alias(name))


class MergeableAggregate:
    """A user-written aggregate in two parts.

    ``partial`` runs in Python over a pandas batch and returns one state row per key in that
    batch (keys plus the ``state_schema`` columns). ``merge`` names, per state column, the Spark
    aggregate that combines states (``sum``, ``max``, ``min``), so merging is native and combined
    before the shuffle. ``finish`` may turn merged states into result columns.
    """

    state_schema: str = ""
    merge: dict[str, str] = {}

    def partial(self, batch: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        raise NotImplementedError

    def finish(self, merged: DataFrame, keys: list[str]) -> DataFrame:
        return merged


_MERGERS: dict[str, Callable[[Column], Column]] = {"sum": F.sum, "max": F.max, "min": F.min}


def merge_aggregate(df: DataFrame, keys: list[str], agg: MergeableAggregate, columns: list[str]) -> DataFrame:
    """Run a :class:`MergeableAggregate`: Python partials per Arrow batch, native merge by key."""
    key_fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    schema = ", ".join(f"{k} {key_fields[k]}" for k in keys) + ", " + agg.state_schema
    source = df.select(*keys, *[c for c in columns if c not in keys])

    def run(batches):
        for pdf in batches:
            if len(pdf):
                yield agg.partial(pdf, keys)

    states = source.mapInPandas(run, schema)
    merged = states.groupBy(*keys).agg(*[_MERGERS[how](F.col(c)).alias(c) for c, how in agg.merge.items()])
    return agg.finish(merged, keys)


def merge_records(df: DataFrame, key: str, rule: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], held: int = 100_000) -> DataFrame:
    """One record per key, made by a rule that turns two records of a key into one.

    ``rule`` gets two frames of equal length with the columns of ``df`` (Arrow types, so large integers and
    nulls stay exact). Row ``i`` of both holds two records of one key; row ``i`` of its result is what becomes
    of them. It may keep one of the two or make a new one, but must not depend on which comes first or on the
    order of merging. A null key is a key of its own.

    Records are merged within each task first, which holds up to ``held`` keys at a time, so a hot key leaves
    a task as a few records. After the shuffle the keys come sorted, and a task holds one record of the last.
    """

    def merged(frame: pd.DataFrame) -> pd.DataFrame:
        while True:
            codes = frame[key].factorize(use_na_sentinel=False)[0]
            frame = frame.iloc[codes.argsort(kind="stable")]
            codes.sort()
            place = pd.Series(codes).groupby(codes).cumcount().to_numpy()
            second = (place % 2).nonzero()[0]
            if not len(second):
                return frame
            pairs = [frame.iloc[i].reset_index(drop=True) for i in (second - 1, second)]
            alone = (place % 2 == 0) & ~np.isin(np.arange(len(place)), second - 1)
            frame = pd.concat([frame[alone], rule(*pairs)[frame.columns]], ignore_index=True)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        return (batch.to_pandas(types_mapper=pd.ArrowDtype) for batch in batches if len(batch))

    def before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for frame in frames(batches):
            kept = merged(frame if kept is None else pd.concat([kept, frame], ignore_index=True))
            if len(kept) > held:
                yield pa.RecordBatch.from_pandas(kept, schema, preserve_index=False)
                kept = None
        if kept is not None:
            yield pa.RecordBatch.from_pandas(kept, schema, preserve_index=False)

    def after(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for frame in frames(batches):
            frame = merged(frame if last is None else pd.concat([last, frame], ignore_index=True))
            # the batch's last key may go on in the next one
            last, done = frame.iloc[-1:], frame.iloc[:-1]
            if len(done):
                yield pa.RecordBatch.from_pandas(done, schema, preserve_index=False)
        if last is not None:
            yield pa.RecordBatch.from_pandas(last, schema, preserve_index=False)

    schema = to_arrow_schema(df.schema)
    partial = df.mapInArrow(before, df.schema)
    return partial.repartition(key).sortWithinPartitions(key).mapInArrow(after, df.schema)


def aggregate_by_key_python(
    df: DataFrame,
    key: str,
    value: str,
    zero,
    seq: Callable,
    comb: Callable,
    acc_type: str = "bigint",
    slice_col: str = "slice",
    order: str = "pos",
    name: str = "acc",
) -> DataFrame:
    """Per key, fold with arbitrary Python functions, the seed applied once per slice.

    Within each ``(key, slice)`` the values, in ``order``, are folded with ``seq`` starting from a
    fresh copy of ``zero``; the slice results of a key, in slice order, are then folded with
    ``comb`` starting from the first. Neither function needs to be associative or commutative,
    and the accumulator may have another type than the values (``acc_type``).

    This is the slow path: each ``(key, slice)`` group is folded row by row in Python, so use
    the named operations of :func:`aggregate_by_key` whenever they can express the fold. A
    group is at most one slice of one key; the second level sees one row per slice.
    """
    import copy

    key_type = df.schema[key].dataType.simpleString()
    slice_type = df.schema[slice_col].dataType.simpleString()

    def fold_slice(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable")
        acc = copy.deepcopy(zero)
        for v in pdf[value].astype(object):
            acc = seq(acc, None if pd.isna(v) else v)
        return pd.DataFrame({key: [pdf[key].iloc[0]], slice_col: [pdf[slice_col].iloc[0]], "_acc": [acc]})

    def merge_slices(pdf: pd.DataFrame) -> pd.DataFrame:
        accs = pdf.sort_values(slice_col, kind="stable")["_acc"].tolist()
        acc = accs[0]
        for other in accs[1:]:
            acc = comb(acc, other)
        return pd.DataFrame({key: [pdf[key].iloc[0]], name: [acc]})

    partials = df.select(key, slice_col, order, value).groupBy(key, slice_col).applyInPandas(
        fold_slice, f"{key} {key_type}, {slice_col} {slice_type}, _acc {acc_type}"
    )
    return partials.groupBy(key).applyInPandas(merge_slices, f"{key} {key_type}, {name} {acc_type}")


def aggregate_all_python(
    df: DataFrame,
    value: str,
    zero,
    seq: Callable,
    comb: Callable,
    acc_type: str = "bigint",
    slice_col: str = "slice",
    order: str = "pos",
    num_slices: int | None = None,
    name: str = "total",
) -> DataFrame:
    """Fold all values with arbitrary Python functions: each slice folds its values in ``order``
    with ``seq`` from a fresh ``zero``; the merge starts from ``zero`` again and folds every slice
    result in, in slice order, with ``comb``. Empty slices contribute ``zero``.

    The slow path for folds the named operations of :func:`aggregate_all` cannot express; each
    slice is folded by one Python task and the merge sees one row per slice.
    """
    import copy

    slice_type = df.schema[slice_col].dataType.simpleString()

    def fold_slice(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable")
        acc = copy.deepcopy(zero)
        for v in pdf[value].astype(object):
            acc = seq(acc, None if pd.isna(v) else v)
        return pd.DataFrame({slice_col: [pdf[slice_col].iloc[0]], "_acc": [acc]})

    partials = df.select(slice_col, order, value).groupBy(slice_col).applyInPandas(
        fold_slice, f"{slice_col} {slice_type}, _acc {acc_type}"
    )
    every = _all_slices(df, slice_col, num_slices).select(F.col(slice_col).cast(slice_type).alias(slice_col))
    filled = every.join(partials.withColumn("_empty", F.lit(False)), slice_col, "left").fillna({"_empty": True})

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = copy.deepcopy(zero)
        for part, empty in pdf.sort_values(slice_col, kind="stable")[["_acc", "_empty"]].itertuples(index=False):
            acc = comb(acc, copy.deepcopy(zero) if empty else part)
        return pd.DataFrame({name: [acc]})

    return filled.groupBy().applyInPandas(merge, f"{name} {acc_type}")
