"""Keyed joins, co-grouping and key intersection.

Keys match null-safely: a null key is a key of its own and matches a null key on the other side,
as keyed records do when keys are plain values (``<=>`` instead of SQL ``=``). Spark still plans
``<=>`` as an equi-join.

Skew: a key's load is its rows on both sides plus the pairs they make. :func:`keyed_join` gets the
loads from one aggregation over both key columns. A key with more than an even share of the total
is laid out as a grid: its left rows are dealt over the grid's rows, its right rows over the
columns, and each cell is joined on its own. At most as many keys as there are shares can have more
than one, so the table of hot keys stays small whatever the input size.

Co-grouping first counts equal ``(key, input, value)`` triples (combined before the shuffle),
then gathers one short list per key, so a hot key with repeated values travels as counts.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

JOIN_TYPES = ("inner", "left", "right", "full")


def hot_keys(left: DataFrame, right: DataFrame, key: str, shares: int) -> list[tuple]:
    """The keys whose join makes more than ``1 / shares`` of all work, fewer than ``shares`` of them.

    Returns (key, grid rows, grid columns, whether both sides have it). A grid has about as many cells
    as the key has shares of the work, and the shape that copies the fewest rows.
    """
    sides = left.select(F.col(key).alias("k"), F.lit(1).alias("l"), F.lit(0).alias("r")).union(right.select(key, F.lit(0), F.lit(1)))
    rows = sides.groupBy("k").agg(F.sum("l").cast("double").alias("l"), F.sum("r").cast("double").alias("r"))
    total = Observation()
    loads = rows.withColumn("load", F.col("l") + F.col("r") + F.col("l") * F.col("r")).observe(total, F.sum("load").alias("load"))
    heaviest = loads.orderBy(F.desc("load")).limit(shares).collect()
    grids = []
    for k, l, r, load in heaviest:
        cells = ceil(load * shares / total.get["load"])
        if cells > 1 and shares > 1:
            down = min(cells, max(1, round(sqrt(cells * l / r)))) if r else cells
            grids.append((k, down, ceil(cells / down), l > 0 and r > 0))
    return grids


def _row_salt(df: DataFrame, buckets: Column) -> Column:
    # deterministic per row, so a recomputed partition lands in the same buckets
    return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), buckets).cast("int")


def keyed_join(
    left: DataFrame, right: DataFrame, key: str = "k", how: str = "inner", shares: int | None = None, presence: bool = False
) -> DataFrame:
    """Join two keyed inputs on ``key`` (null-safe), splitting hot keys over several tasks.

    ``how`` is ``inner``, ``left``, ``right`` or ``full``. Output: ``key`` (from whichever side
    is present), then the other columns of ``left`` and of ``right`` (names must not clash).
    Every matching pair gives one row; unmatched rows of the kept sides get nulls.

    Keys with more than ``1 / shares`` of the work are split, see :func:`hot_keys`; ``shares`` is the
    number of shuffle partitions unless given, and with 1 no key is split. Equal rows of one side
    stay together. With ``presence`` two boolean columns, ``left_present`` and ``right_present``,
    tell a missing side from a present row whose values are null.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"how must be one of {JOIN_TYPES}")
    lcols = [c for c in left.columns if c != key]
    rcols = [c for c in right.columns if c != key]
    clash = set(lcols) & set(rcols)
    if clash:
        raise ValueError(f"column names on both sides: {sorted(clash)}")

    shares = shares or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grids = hot_keys(left, right, key, shares) if shares > 1 else []
    flags = [F.col("_lkp").isNotNull().alias("left_present"), F.col("_rkp").isNotNull().alias("right_present")] if presence else []
    if not grids:
        l = left.withColumnRenamed(key, "_lk").withColumn("_lkp", F.lit(True))
        r = right.withColumnRenamed(key, "_rk").withColumn("_rkp", F.lit(True))
        joined = l.join(r, l["_lk"].eqNullSafe(r["_rk"]), how)
        return joined.select(F.coalesce("_lk", "_rk").alias(key), *lcols, *rcols, *flags)

    key_type = left.schema[key].dataType.simpleString()
    hot = left.sparkSession.createDataFrame(grids, f"_hk {key_type}, _down int, _across int, _both boolean")

    def in_cells(df: DataFrame, name: str, cells: Column) -> DataFrame:
        tagged = df.join(F.broadcast(hot), df[key].eqNullSafe(F.col("_hk")), "left")
        cells = F.when(F.col("_down").isNull(), F.array(F.lit(0))).otherwise(cells)
        others = [c for c in df.columns if c != key]
        return tagged.select(F.col(key).alias(name), *others, F.lit(True).alias(name + "p"), F.col("_both").alias(name + "b"), F.explode(cells).alias(name + "c"))

    row, column = _row_salt(left, F.col("_down")), _row_salt(right, F.col("_across"))
    l = in_cells(left, "_lk", F.transform(F.sequence(F.lit(0), F.col("_across") - 1), lambda j: row * F.col("_across") + j))
    r = in_cells(right, "_rk", F.transform(F.sequence(F.lit(0), F.col("_down") - 1), lambda i: i * F.col("_across") + column))
    joined = l.join(r, l["_lk"].eqNullSafe(r["_rk"]) & (l["_lkc"] == r["_rkc"]), how)
    # a row of a key that both sides have meets all its partners, though perhaps not in every cell
    alone = F.coalesce("_lkb", "_rkb", F.lit(False)) & (F.col("_lkp").isNull() | F.col("_rkp").isNull())
    return joined.filter(~alone).select(F.coalesce("_lk", "_rk").alias(key), *lcols, *rcols, *flags)


def _order_of(field: str) -> list[Column]:
    # ascending, NaN after the numbers, nulls last
    return [F.col(field).isNull().alias(f"{field}n"), F.col(field)]


def cogroup(
    *inputs: DataFrame, key: str = "k", value: str | list[str] | list[str | list[str]] = "v", names: list[str] | None = None
) -> DataFrame:
    """For every key in any input, one array of values per input.

    ``value`` names the column to gather, for all inputs or one for each; a list of columns in its place
    gathers records with those fields. The inputs' values may have different types, and keep them.

    Arrays hold every value (duplicates and nulls included), sorted ascending with nulls last, records by
    their fields in turn. They are empty, never null, when the key is absent from that input. The same
    DataFrame given twice is read and shuffled once and its array reused. One aggregation shuffle on
    ``(key, input, value)``, left out where values hold floating-point numbers, and one on ``key``.
    """
    names = names or [f"g{i}" for i in range(len(inputs))]
    values = [value] * len(inputs) if isinstance(value, str) else value
    if not len(names) == len(values) == len(inputs):
        raise ValueError("one name and one value per input")
    unique: list[tuple[DataFrame, str | list[str]]] = []
    place = []
    for df, own in zip(inputs, values):
        known = [i for i, (seen, columns) in enumerate(unique) if seen is df and columns == own]
        place.append(known[0] if known else len(unique))
        if not known:
            unique.append((df, own))

    # fields of one type share a column of the tagged union, which has as many columns of it as one input needs
    slots: list[dict[str, str]] = []
    types: dict[str, str] = {}
    for df, own in unique:
        fields: dict[str, str] = {}
        for column in [own] if isinstance(own, str) else own:
            kind = df.schema[column].dataType.simpleString()
            same = sum(types[slot] == kind for slot in fields.values())
            slot = ([s for s, t in types.items() if t == kind][same:] or [f"_v{len(types)}"])[0]
            types[slot] = kind
            fields[column] = slot
        slots.append(fields)

    def tagged(i: int) -> DataFrame:
        column_of = {slot: column for column, slot in slots[i].items()}
        own = [F.col(column_of[s]).alias(s) if s in column_of else F.lit(None).cast(t).alias(s) for s, t in types.items()]
        return unique[i][0].select(F.col(key).alias("_k"), F.lit(i).alias("_tag"), *own)

    rows = reduce(DataFrame.unionByName, [tagged(i) for i in range(len(unique))])
    if any("float" in t or "double" in t for t in types.values()):
        rows = rows.withColumn("_c", F.lit(1))  # grouping would turn -0.0 into 0.0
    else:
        rows = rows.groupBy("_k", "_tag", *types).agg(F.count(F.lit(1)).cast("int").alias("_c"))

    def gathered(i: int) -> Column:
        entry = F.struct(*[c for slot in slots[i].values() for c in _order_of(slot)], "_c")
        return F.array_sort(F.collect_list(F.when(F.col("_tag") == i, entry))).alias(f"_e{i}")

    def values_of(i: int) -> Column:
        def repeated(entry: Column) -> Column:
            fields = [entry[slot].alias(column) for column, slot in slots[i].items()]
            return F.array_repeat(fields[0] if isinstance(unique[i][1], str) else F.struct(*fields), entry["_c"])

        return F.flatten(F.transform(f"_e{i}", repeated))

    groups = rows.groupBy("_k").agg(*[gathered(i) for i in range(len(unique))])
    return groups.select(F.col("_k").alias(key), *[values_of(i).alias(name) for i, name in zip(place, names)])


def group_values(df: DataFrame, key: str = "k", value: str = "v", name: str = "vs") -> DataFrame:
    """Every value of each key in one sorted array (nulls last, duplicates kept)."""
    return cogroup(df, key=key, value=value, names=[name])


def keys_in_all(*inputs: DataFrame, key: str = "k") -> DataFrame:
    """Distinct keys present in every input, null included when every input holds a null key.

    One shuffle: a tagged union grouped by key, where each input sets one bit. Partial
    aggregation leaves one row per key and task before the shuffle.
    """
    tagged = reduce(
        DataFrame.unionByName,
        [df.select(F.col(key).alias(key), F.lit(1 << i).cast("long").alias("_bit")) for i, df in enumerate(inputs)],
    )
    want = (1 << len(inputs)) - 1
    return tagged.groupBy(key).agg(F.bit_or("_bit").alias("_bits")).filter(F.col("_bits") == want).select(key)
