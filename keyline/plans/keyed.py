"""Keyed-record jobs over ``pairs_a`` and ``pairs_b`` (``pos, k, v, slice``).

Keys match by exact text and null-safely: case and spaces count, ``''`` is a key and a null key
is one key of its own. ``pairs_a`` is skewed (a dozen hot keys hold about a third of its rows),
so joins split hot keys over several tasks (:func:`keyline.operators.keyed_join`) and groupings
count equal values before gathering them (:func:`keyline.operators.cogroup`).
"""

from __future__ import annotations

import logging
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators import aggregates as agg_ops
from keyline.operators.aggregates import MergeableAggregate, count_by_key, group_records, join_values_in_order, merge_aggregate, merge_records
from keyline.operators.joins import cogroup, keyed_join, keys_in_all
from keyline.operators.layout import saved
from keyline.functions.records import record_text
from keyline.operators.ordering import part_offsets, sorted_parts, top_k
from keyline.session import new_run_dir
from keyline.sources.tables import read_pairs, read_table
from keyline.sources import text as text_io
from keyline.sources.text import records_as_text, write_text

log = logging.getLogger("keyline")


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    a = read_pairs(spark, data_dir, "pairs_a", ["pos", "k", "v"]).withColumnRenamed("pos", "pos_a")
    b = read_pairs(spark, data_dir, "pairs_b", ["pos", "k", "v"]).withColumnRenamed("pos", "pos_b").withColumnRenamed("v", "w")
    return a, b


def _join(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    a, b = _sides(spark, data_dir)
    return keyed_join(a, b, "k", how).select("k", "pos_a", "v", "pos_b", "w")


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a ``pairs_a`` and a ``pairs_b`` row with the same key."""
    return _join(spark, data_dir, "inner")


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inner join plus ``pairs_a`` rows without a match."""
    return _join(spark, data_dir, "left")


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inner join plus ``pairs_b`` rows without a match."""
    return _join(spark, data_dir, "right")


def join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inner join plus the unmatched rows of both sides."""
    return _join(spark, data_dir, "full")


def _join_sql(how: str) -> str:
    return (
        "SELECT coalesce(a.k, b.k) AS k, a.pos AS pos_a, a.v AS v, b.pos AS pos_b, b.v AS w "
        f"FROM pairs_a a {how} JOIN pairs_b b ON a.k IS NOT DISTINCT FROM b.k"
    )


JOIN_INNER_SQL = _join_sql("INNER")
JOIN_LEFT_SQL = _join_sql("LEFT")
JOIN_RIGHT_SQL = _join_sql("RIGHT")
JOIN_FULL_SQL = _join_sql("FULL")


def common_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys present in both tables (null included when both hold one)."""
    a = read_pairs(spark, data_dir, "pairs_a", ["k"])
    b = read_pairs(spark, data_dir, "pairs_b", ["k"])
    return keys_in_all(a, b, key="k")


COMMON_KEYS_SQL = "SELECT k FROM pairs_a INTERSECT SELECT k FROM pairs_b"


def top_keys(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most rows of ``pairs_a``: ``(rank, k, n)``, ties by key, null last."""
    counts = count_by_key(read_pairs(spark, data_dir, "pairs_a", ["k"]), ["k"], "n")
    return top_k(counts, k, [F.desc("n"), F.asc_nulls_last("k")]).select("rank", "k", "n")


TOP_KEYS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, k ASC NULLS LAST) AS INTEGER) AS rank, k, n "
    "FROM (SELECT k, count(*) AS n FROM pairs_a GROUP BY k) ORDER BY n DESC, k ASC NULLS LAST LIMIT 10"
)


def _written_pairs(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Compute ``df`` once, write it as text and return the saved rows."""
    run = new_run_dir(spark, job)
    df = saved(df, f"{run}/rows")
    text_io.write_records(df, f"{run}/out")
    log.info("%s wrote %s/out", job, run)
    return df


def reduce_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """64-bit sum of each key's non-null values, written as ``(k,v)`` lines."""
    totals = agg_ops.reduce_by_key(read_pairs(spark, data_dir, "pairs_a", ["k", "v"]), "k", "v", "add")
    return _written_pairs(spark, totals, "reduce_by_key")


REDUCE_BY_KEY_SQL = "SELECT k, CAST(sum(v) AS BIGINT) AS v FROM pairs_a GROUP BY k"


def group_by_key(spark: SparkSession, data_dir: str, partitions: int = 4) -> DataFrame:
    """Each key's values in one sorted group, written as ``(k,[v1, v2, ...])`` lines over
    ``partitions`` output partitions hashed by key."""
    groups = cogroup(read_pairs(spark, data_dir, "pairs_a", ["k", "v"]), key="k", value="v", names=["vs"])
    run = new_run_dir(spark, "group_by_key")
    groups = saved(groups, f"{run}/rows")
    lines = groups.select("k", record_text(groups).alias("value"))
    write_text(lines.repartition(partitions, "k"), f"{run}/out")
    log.info("group_by_key wrote %s/out", run)
    return groups


def _list_sql(table: str, name: str) -> str:
    return f"SELECT k, list_sort(list(v), 'ASC', 'NULLS LAST') AS {name} FROM {table} GROUP BY k"


GROUP_BY_KEY_SQL = _list_sql("pairs_a", "vs")


def group_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole ``(pos, k, v)`` records gathered under their key, sorted by ``pos``."""
    return group_records(read_pairs(spark, data_dir, "pairs_a", ["pos", "k", "v"]), "k", "pos", "recs")


GROUP_BY_SQL = "SELECT k, list(struct_pack(pos := pos, k := k, v := v) ORDER BY pos) AS recs FROM pairs_a GROUP BY k"


def fold_by_key(spark: SparkSession, data_dir: str, zero: int = 10) -> DataFrame:
    """Per key: sum of values plus ``zero`` once per slice holding the key; written as text."""
    folded = agg_ops.fold_by_key(read_pairs(spark, data_dir, "pairs_a", ["k", "v", "slice"]), "k", "v", zero, "add", "slice")
    return _written_pairs(spark, folded, "fold_by_key")


FOLD_BY_KEY_SQL = (
    "SELECT k, CAST(sum(v) + 10 * count(DISTINCT slice) AS BIGINT) AS v FROM pairs_a WHERE v IS NOT NULL GROUP BY k"
)


def aggregate_by_key(spark: SparkSession, data_dir: str, zero: int = 10) -> DataFrame:
    """Per key: each slice starts at ``zero`` and adds its values; slice results are added."""
    agg = agg_ops.aggregate_by_key(read_pairs(spark, data_dir, "pairs_a", ["k", "v", "slice"]), "k", "v", zero, "add", "add", "slice")
    return _written_pairs(spark, agg, "aggregate_by_key")


AGGREGATE_BY_KEY_SQL = (
    "SELECT k, CAST(sum(p) AS BIGINT) AS v FROM "
    "(SELECT k, slice, 10 + sum(v) AS p FROM pairs_a WHERE v IS NOT NULL GROUP BY k, slice) GROUP BY k"
)


class SumCount(MergeableAggregate):
    """Total and count of non-null values, as a user-written mergeable aggregate.

    ``partial`` runs in pandas over each batch; states are merged by adding.
    """

    state_schema = "total bigint, n bigint"
    merge = {"total": "sum", "n": "sum"}

    def partial(self, batch: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
        values = batch["v"].astype("Int64")
        grouped = values.groupby([batch[k] for k in keys], dropna=False, sort=False)
        out = pd.DataFrame({"total": grouped.sum(min_count=0), "n": grouped.count()}).reset_index()
        out.columns = [*keys, "total", "n"]
        return out.astype({"total": "int64", "n": "int64"})


def key_sum_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: total of non-null values (0 if none) and how many there are, via :class:`SumCount`."""
    pairs = read_pairs(spark, data_dir, "pairs_a", ["k", "v"])
    return merge_aggregate(pairs, ["k"], SumCount(), ["v"]).select("k", "total", "n")


KEY_SUM_COUNT_SQL = "SELECT k, CAST(coalesce(sum(v), 0) AS BIGINT) AS total, count(v) AS n FROM pairs_a GROUP BY k"


def newest_record(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Of two records of a key, an update before an existing one, then the one with the larger ``pos``."""
    later = (b["updated"] & ~a["updated"]) | ((a["updated"] == b["updated"]) & (b["pos"] > a["pos"]))
    return pd.concat([a, b], ignore_index=True).iloc[np.arange(len(a)) + later.to_numpy(bool) * len(a)]


def merge_key_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pairs_b`` as updates merged into ``pairs_a``: the newest record of each key, by :func:`newest_record`.

    ``updated`` tells whether it comes from the updates. Merging the same updates again changes nothing.
    """
    existing, updates = (read_pairs(spark, data_dir, name, ["k", "v", "pos"]) for name in ("pairs_a", "pairs_b"))
    both = existing.withColumn("updated", F.lit(False)).unionByName(updates.withColumn("updated", F.lit(True)))
    return merge_records(both, "k", newest_record)


MERGE_KEY_UPDATES_SQL = (
    "SELECT k, v, pos, updated FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY updated DESC, pos DESC) AS place "
    "FROM (SELECT k, v, pos, false AS updated FROM pairs_a UNION ALL SELECT k, v, pos, true FROM pairs_b)) WHERE place = 1"
)


def join_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's values in ``pos`` order, comma-joined; null values print as ``null``."""
    pairs = read_pairs(spark, data_dir, "pairs_a", ["pos", "k", "v"])
    return join_values_in_order(pairs, "k", "pos", "v", ",", "s")


JOIN_STRINGS_SQL = (
    "SELECT k, string_agg(coalesce(CAST(v AS VARCHAR), 'null'), ',' ORDER BY pos) AS s FROM pairs_a GROUP BY k"
)


def cogroup_two(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key in either table: the sorted values of each side (empty when absent)."""
    a = read_pairs(spark, data_dir, "pairs_a", ["k", "v"])
    b = read_pairs(spark, data_dir, "pairs_b", ["k", "v"])
    return cogroup(a, b, key="k", value="v", names=["a", "b"])


_GROUPS = (
    f"FROM ({_list_sql('pairs_a', 'a')}) x FULL JOIN ({_list_sql('pairs_b', 'b')}) y ON x.k IS NOT DISTINCT FROM y.k"
)
COGROUP_TWO_SQL = (
    "SELECT coalesce(x.k, y.k) AS k, coalesce(x.a, []::INTEGER[]) AS a, coalesce(y.b, []::INTEGER[]) AS b " + _GROUPS
)


def cogroup_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-group ``pairs_a, pairs_b, pairs_a, pairs_b``; repeated inputs are read and shuffled once."""
    a = read_pairs(spark, data_dir, "pairs_a", ["k", "v"])
    b = read_pairs(spark, data_dir, "pairs_b", ["k", "v"])
    return cogroup(a, b, a, b, key="k", value="v", names=["a", "b", "c", "d"])


COGROUP_MANY_SQL = (
    "SELECT coalesce(x.k, y.k) AS k, coalesce(x.a, []::INTEGER[]) AS a, coalesce(y.b, []::INTEGER[]) AS b, "
    "coalesce(x.a, []::INTEGER[]) AS c, coalesce(y.b, []::INTEGER[]) AS d " + _GROUPS
)


def cogroup_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with their line items: one nested record per order key, unmatched ones on both sides included."""
    orders = read_table(spark, data_dir, "orders").select(F.col("o_orderkey").alias("orderkey"), F.col("o_orderstatus").alias("status"), F.col("o_totalprice").alias("total"))
    items = read_table(spark, data_dir, "lineitem").select(
        F.col("l_orderkey").alias("orderkey"), F.col("l_linenumber").alias("line"), F.col("l_partkey").alias("part"),
        F.col("l_quantity").alias("quantity"), F.col("l_extendedprice").alias("price"),
    )
    records = [["status", "total"], ["line", "part", "quantity", "price"]]
    return cogroup(orders, items, key="orderkey", value=records, names=["orders", "items"])


COGROUP_ORDER_ITEMS_SQL = """
WITH o AS (
    SELECT o_orderkey AS k, list(struct_pack(status := o_orderstatus, total := o_totalprice)
        ORDER BY o_orderstatus NULLS LAST, o_totalprice NULLS LAST) AS orders
    FROM orders GROUP BY k
), i AS (
    SELECT l_orderkey AS k, list(struct_pack(line := l_linenumber, part := l_partkey, quantity := l_quantity, price := l_extendedprice)
        ORDER BY l_linenumber NULLS LAST, l_partkey NULLS LAST, l_quantity NULLS LAST, l_extendedprice NULLS LAST) AS items
    FROM lineitem GROUP BY k
)
SELECT coalesce(o.k, i.k) AS orderkey, coalesce(orders, []) AS orders, coalesce(items, []) AS items
FROM o FULL JOIN i ON o.k IS NOT DISTINCT FROM i.k
"""


def sorted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``pairs_a`` records sorted by key (null first) and ``pos``, numbered in that order.

    Also written as ``(k,v)`` lines into a new folder, whose files hold the sorted lines when read by name:
    each file is one part of the order.
    """
    parts = sorted_parts(read_pairs(spark, data_dir, "pairs_a", ["pos", "k", "v"]), [F.asc_nulls_first("k"), "pos"])
    offsets = part_offsets(parts)
    files = (offsets.agg(F.max("_part")).first()[0] or 0) + 1
    lines = parts.select("_part", "_place", record_text(parts, ["k", "v"]).alias("value"))
    run = new_run_dir(spark, "sorted_records")
    write_text(lines.repartitionById(files, "_part").sortWithinPartitions("_place"), f"{run}/out")
    log.info("sorted_records wrote %s/out", run)
    numbered = parts.join(F.broadcast(offsets), "_part")
    return numbered.select((F.col("_offset") + F.col("_place")).alias("row_no"), "pos", "k", "v")


SORTED_RECORDS_SQL = "SELECT row_number() OVER (ORDER BY k NULLS FIRST, pos) - 1 AS row_no, pos, k, v FROM pairs_a"


def key_totals_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key in either table: the 64-bit sums of its non-null values on each side.

    A tagged union grouped once by key, instead of two aggregations and a join: one shuffle,
    combined per task.
    """
    a = read_pairs(spark, data_dir, "pairs_a", ["k", "v"]).withColumn("_side", F.lit(0))
    b = read_pairs(spark, data_dir, "pairs_b", ["k", "v"]).withColumn("_side", F.lit(1))
    both = a.unionByName(b)
    v = F.col("v").cast("long")
    return both.groupBy("k").agg(
        F.sum(F.when(F.col("_side") == 0, v)).alias("sum_a"),
        F.sum(F.when(F.col("_side") == 1, v)).alias("sum_b"),
    )


KEY_TOTALS_FULL_JOIN_SQL = (
    "SELECT coalesce(x.k, y.k) AS k, x.s AS sum_a, y.s AS sum_b FROM "
    "(SELECT k, CAST(sum(v) AS BIGINT) AS s FROM pairs_a GROUP BY k) x FULL JOIN "
    "(SELECT k, CAST(sum(v) AS BIGINT) AS s FROM pairs_b GROUP BY k) y ON x.k IS NOT DISTINCT FROM y.k"
)


def write_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every ``pairs_a`` row as a ``(k,v)`` line into a new folder; returns the lines."""
    lines = records_as_text(read_pairs(spark, data_dir, "pairs_a", ["k", "v"]))
    run = new_run_dir(spark, "write_records")
    write_text(lines, f"{run}/out")
    log.info("write_records wrote %s/out", run)
    return lines


WRITE_RECORDS_SQL = (
    "SELECT '(' || coalesce(k, 'null') || ',' || coalesce(CAST(v AS VARCHAR), 'null') || ')' AS value FROM pairs_a"
)


def key_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys written in more than one way, which an exact join would miss: ``(group_key, spellings, n_a, n_b)``.

    Spellings belong together when they differ only in spaces around them and in the case of A to Z.
    ``n_a`` and ``n_b`` are the rows of ``pairs_a`` and ``pairs_b``. Each spelling is counted before they are grouped.
    """
    a, b = (read_pairs(spark, data_dir, name, ["k"]).filter(F.col("k").isNotNull()) for name in ("pairs_a", "pairs_b"))
    rows = a.select("k", F.lit(1).alias("a"), F.lit(0).alias("b")).union(b.select("k", F.lit(0), F.lit(1)))
    counts = rows.groupBy("k").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    plain = F.translate(F.trim("k"), ascii_uppercase, ascii_lowercase)
    groups = counts.groupBy(plain.alias("group_key")).agg(
        F.array_sort(F.collect_list("k")).alias("spellings"), F.sum("a").alias("n_a"), F.sum("b").alias("n_b")
    )
    return groups.filter(F.size("spellings") > 1)


KEY_SPELLINGS_SQL = (
    f"SELECT translate(trim(k, ' '), '{ascii_uppercase}', '{ascii_lowercase}') AS group_key, list_sort(list(DISTINCT k)) AS spellings, "
    "count(*) FILTER (a) AS n_a, count(*) FILTER (NOT a) AS n_b "
    "FROM (SELECT k, true AS a FROM pairs_a UNION ALL SELECT k, false FROM pairs_b) WHERE k IS NOT NULL "
    "GROUP BY group_key HAVING count(DISTINCT k) > 1"
)
