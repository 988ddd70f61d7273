"""Operators over points and spans of time: as-of joins, overlaps, sessions.

None of them gives a whole key to one task: a key with a large share of the rows is cut by time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyline.operators.layout import saved
from keyline.session import new_run_dir


def as_of_join(left: DataFrame, right: DataFrame, key: str, at: str, tie: str, name: str = "match") -> DataFrame:
    """Each row of ``left`` with the latest row of ``right`` that has the same key and isn't later.

    Both inputs have the columns ``key`` and ``at``; of equally late rows of ``right`` the one with the largest
    ``tie`` counts. It becomes the struct column ``name``, null if there is none. A row with a null ``key`` or
    ``at`` stays on the left, unmatched, and matches nothing on the right.

    Both inputs are sorted together by key and time, in one shuffle whose parts have about equal sizes
    whatever the keys. A task carries the last row of ``right`` along as it reads. What a part starts with,
    the parts before decide: one row about each tells what it hands on.
    """
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    own, other = left.select(F.struct("*").alias("own")).schema["own"].dataType, right.select(F.struct("*").alias("own")).schema["own"].dataType
    key_type = left.schema[key].dataType
    points = right.filter(known).select(
        F.col(key).alias("k"), F.col(at).alias("t"), F.lit(0).alias("side"), F.col(tie).alias("tie"), F.lit(None).cast(own).alias("own"), F.struct("*").alias("found")
    )
    asked = left.filter(known).select(
        F.col(key).alias("k"), F.col(at).alias("t"), F.lit(1).alias("side"), F.lit(None).cast(right.schema[tie].dataType).alias("tie"), F.struct("*").alias("own"), F.lit(None).cast(other).alias("found")
    )
    in_order = points.union(asked).orderBy("k", "t", "side", "tie").select("k", "side", "own", "found")
    fields = {"own": own, "found": other, "part": T.IntegerType(), "open": T.BooleanType(), "first": key_type, "last": key_type, "one_key": T.BooleanType()}
    schema = T.StructType([T.StructField(n, t) for n, t in fields.items()])

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, first, last, held, one_key = TaskContext.get().partitionId(), None, None, None, True
        for batch in filter(len, batches):
            rows = pa.concat_batches([held, batch]) if held is not None else batch
            keys, place = rows.column("k"), np.arange(len(rows))
            first = keys[0] if first is None else first
            one_key = one_key and keys[0] == first
            changed = np.append(False, pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False))
            start = np.maximum.accumulate(np.where(changed, place, 0))
            point = rows.column("side").to_numpy() == 0
            latest = np.maximum.accumulate(np.where(point, place, -1))
            latest = np.where(latest >= start, latest, -1)
            ask = np.flatnonzero(~point)
            n = len(ask)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("own").take(pa.array(ask)),
                    rows.column("found").take(pa.array(latest[ask], mask=latest[ask] < 0)),
                    pa.array(np.full(n, part), pa.int32()),
                    pa.array((latest[ask] < 0) & (start[ask] == 0) & one_key),
                    *[pa.nulls(n, keys.type)] * 2,
                    pa.nulls(n, pa.bool_()),
                ],
                names=schema.names,
            )
            one_key = one_key and not changed.any()
            last, held = keys[-1], rows.slice(latest[-1], 1) if latest[-1] >= 0 else None
        if first is not None:
            found = held.column("found") if held is not None else pa.nulls(1, batch.column("found").type)
            row = [pa.nulls(1, batch.column("own").type), found, pa.array([part], pa.int32()), pa.nulls(1, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*row, pa.array([first.as_py()], first.type), pa.array([last.as_py()], last.type), pa.array([one_key])], names=schema.names)

    joined = saved(in_order.mapInArrow(carry, schema), new_run_dir(left.sparkSession, "as-of-join"))
    handed, before = [], None  # before: the last key so far and its latest row, if it has one
    for border in joined.filter(F.col("own").isNull()).orderBy("part").collect():  # one row per part
        comes = before[1] if before and before[0] == border["first"] else None
        if comes is not None:
            handed.append((border["part"], comes))
        found = border["found"] or (comes if border["one_key"] else None)
        before = (border["last"], found) if found is not None else None
    carried = left.sparkSession.createDataFrame(handed, T.StructType([T.StructField("part", T.IntegerType()), T.StructField("carried", other)]))
    rows = joined.filter(F.col("own").isNotNull()).join(F.broadcast(carried), "part", "left")
    match = F.coalesce("found", F.when(F.col("open"), F.col("carried"))).alias(name)
    return rows.select("own.*", match).union(left.filter(~known).select("*", F.lit(None).cast(other).alias(name)))


def overlap_join(left: DataFrame, right: DataFrame, key: str, start: str, end: str, step: int = 4) -> DataFrame:
    """Every pair of rows with the same key whose spans share a point, as structs ``left`` and ``right``.

    Both inputs have the columns ``key``, ``start`` and ``end``, the last two integers with
    ``start <= end``; both ends belong to a span. Rows with a null in any of them pair with nothing.

    A span has a level by its length and lies in one or two of the level's buckets, each at most ``step`` times
    as wide as the span. A shorter span is looked up in the buckets of each longer level that occurs,
    so a row has few copies whatever the lengths are, and a key with many rows is spread over time. A pair
    counts in the bucket where the later of its spans starts, and so only once.
    """

    def spans(df: DataFrame) -> DataFrame:
        level = F.ceil(F.log(float(step), F.col(end) - F.col(start) + 1)).cast("int")
        return df.select(F.col(key).alias("k"), F.col(start).alias("s"), F.col(end).alias("e"), level.alias("level"), F.struct("*").alias("row")).dropna(subset=["k", "s", "e"])

    def bucket(point: Column, level: Column) -> Column:
        width = F.pow(F.lit(float(step)), level).cast("long")
        return F.floor((point - F.pmod(point, width)) / width)

    def in_buckets(df: DataFrame, side: str) -> DataFrame:
        b = F.explode(F.sequence(bucket(F.col("s"), F.col("at")), bucket(F.col("e"), F.col("at")))).alias("bucket")
        return df.select("k", "at", b, *[F.col(c).alias(f"{c}_{side}") for c in ("s", "e", "row")])

    def pairs(longer: DataFrame, shorter: DataFrame, names: tuple[str, str], equal: bool) -> DataFrame:
        levels = sorted(row["level"] for row in longer.select("level").distinct().collect())  # a few dozen at most
        above = F.filter(F.lit(levels).cast("array<int>"), lambda x: (x >= F.col("level")) if equal else (x > F.col("level")))
        a = in_buckets(longer.withColumn("at", F.col("level")), "a")
        b = in_buckets(shorter.withColumn("at", F.explode(above)), "b")
        meet = (F.col("s_a") <= F.col("e_b")) & (F.col("s_b") <= F.col("e_a"))
        both = a.join(b, ["k", "at", "bucket"]).filter(meet & (F.col("bucket") == bucket(F.greatest("s_a", "s_b"), F.col("at"))))
        return both.select(F.col("row_a").alias(names[0]), F.col("row_b").alias(names[1])).select("left", "right")

    l, r = spans(left), spans(right)
    return pairs(l, r, ("left", "right"), equal=True).union(pairs(r, l, ("right", "left"), equal=False))


def merged_sessions(spans: DataFrame, key: str, gap: str) -> DataFrame:
    """Join spans ``(key, started_at, ended_at, n_events)`` of a key that are at most ``gap`` apart."""
    before = Window.partitionBy(key).orderBy("started_at", "ended_at").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(key).orderBy("started_at", "ended_at").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("started_at") > F.max("ended_at").over(before) + F.expr(f"INTERVAL {gap}"), F.lit(True))
    numbered = spans.withColumn("_new", apart.cast("int")).withColumn("_session", F.sum("_new").over(so_far))
    ends = F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n_events").alias("n_events")
    return numbered.groupBy(key, "_session").agg(*ends).drop("_session")


def event_spans(events: DataFrame, key: str, at: str, gap: str) -> DataFrame:
    """Events counted in windows as long as ``gap``: those of one window always belong to one session.

    Combined in each task before the shuffle, so a key with very many events leaves it as one row per window.
    Events with a null ``key`` or ``at`` are left out.
    """
    known = events.filter(F.col(key).isNotNull() & F.col(at).isNotNull())
    ends = F.min(at).alias("started_at"), F.max(at).alias("ended_at"), F.count(F.lit(1)).alias("n_events")
    return known.groupBy(key, F.window(at, gap).alias("_window")).agg(*ends).drop("_window")


def sessions(events: DataFrame, key: str, at: str, gap: str = "30 minutes") -> DataFrame:
    """A key's events in sessions ``(key, started_at, ended_at, n_events)``: one ends where more than ``gap`` passes."""
    return merged_sessions(event_spans(events, key, at, gap), key, gap)
