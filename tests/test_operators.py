"""Operators on small inputs built here, hand-checked examples and odd rows included.

Expected values are worked out by hand (or by a brute-force Python model) from the semantics of
keyed records: null keys are keys, folds add their seed once per slice, groups keep duplicates.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyline.operators import (
    aggregate_all,
    aggregate_by_key,
    assign_contiguous_slices,
    cogroup,
    count_rows,
    distinct_values,
    fold_all,
    fold_by_key,
    group_records,
    group_values,
    heavy_hitters,
    join_values_in_order,
    hot_keys,
    keyed_join,
    keys_in_all,
    map_partitions,
    map_partitions_with_index,
    merge_aggregate,
    reduce_all,
    reduce_by_key,
    take_first,
    top_k_per_group,
    top_values,
    with_row_index,
)
from keyline.plans.keyed import SumCount
from keyline.sources import from_pairs, from_values, slice_of


def rows(df):
    return [tuple(r) for r in df.collect()]


# -- seeded folds -------------------------------------------------------------------------------

FOLD_INPUT = [("spark", 1), ("hadoop", 2), ("scala", 2), ("hive", 3), ("spark", 3), ("hadoop", 1), ("scala", 11), ("hive", 2), ("hive", 1)]


def test_fold_by_key_counts_seed_per_slice(spark):
    df = from_pairs(spark, FOLD_INPUT, num_slices=3)
    got = dict(rows(fold_by_key(df, "k", "v", zero=10)))
    assert got == {"spark": 24, "hadoop": 23, "scala": 33, "hive": 26}
    assert dict(rows(aggregate_by_key(df, "k", "v", 10, "add", "add"))) == got


def test_aggregate_by_key_max_then_add(spark):
    df = from_pairs(spark, FOLD_INPUT, num_slices=3)
    # per slice: greatest(10, max), then add across slices
    got = dict(rows(aggregate_by_key(df, "k", "v", 10, "max", "add")))
    assert got == {"spark": 20, "hadoop": 20, "scala": 21, "hive": 20}


def test_global_folds(spark):
    df = from_values(spark, [1, 2, 3, 4], num_slices=2)
    assert rows(fold_all(df, "v", 100)) == [(310,)]
    assert rows(aggregate_all(df, "v", 100, "add", "subtract")) == [(-110,)]
    assert rows(reduce_all(df)) == [(10,)]
    assert rows(count_rows(df)) == [(4,)]


def test_empty_slices_still_add_their_seed(spark):
    df = from_values(spark, [1, 2], num_slices=1)
    assert rows(fold_all(df, "v", 100, num_slices=4)) == [(503,)]


def test_empty_input(spark):
    df = spark.createDataFrame([], "pos bigint, v int, slice int")
    assert rows(count_rows(df)) == [(0,)]
    assert rows(reduce_all(df)) == [(None,)]
    assert rows(fold_all(df, "v", 100, num_slices=2)) == [(300,)]


def test_sums_widen_past_32_bits(spark):
    df = from_values(spark, [2147483647, 1])
    assert rows(reduce_all(df)) == [(2147483648,)]


def test_slices_of_a_local_list():
    assert [slice_of(i, 9, 2) for i in range(9)] == [0, 0, 0, 0, 1, 1, 1, 1, 1]
    assert [slice_of(i, 4, 2) for i in range(4)] == [0, 0, 1, 1]


def test_contiguous_slices_of_a_table_match_a_local_list(spark):
    # gaps in pos: ranks, not positions, decide the slice
    values = list(range(0, 3000, 3))
    df = spark.createDataFrame([(p, p % 7) for p in values], "pos bigint, v int")
    got = dict((p, s) for p, _, s in rows(assign_contiguous_slices(df, "pos", 4)))
    assert got == {p: slice_of(i, len(values), 4) for i, p in enumerate(values)}


def test_row_index_across_many_parts(spark):
    positions = [p * p for p in range(1, 400)]
    df = spark.createDataFrame([(p,) for p in positions], "pos bigint")
    got = dict(rows(with_row_index(df, "pos", "r").select("pos", "r")))
    assert got == {p: i for i, p in enumerate(positions)}


# -- keyed aggregation ---------------------------------------------------------------------------

WORDS = "spark hadoop hive spark spark spark flink hbase kafka kafka kafka kafka hadoop flink hive flink".split()


def test_reduce_and_group_by_key(spark):
    df = from_pairs(spark, [(w, 1) for w in WORDS], num_slices=4)
    assert dict(rows(reduce_by_key(df))) == {"spark": 4, "kafka": 4, "flink": 3, "hadoop": 2, "hive": 2, "hbase": 1}
    groups = dict(rows(group_values(df)))
    assert groups["spark"] == [1, 1, 1, 1] and groups["hbase"] == [1]
    recs = dict(rows(group_records(df.select("pos", "k", "v"), "k", "pos")))
    assert [r.pos for r in recs["hadoop"]] == [1, 12]


def test_groups_keep_nulls_and_duplicates(spark):
    df = spark.createDataFrame(
        [(None, 2), (None, None), ("a", 3), ("a", 3), ("a", None), ("a", -1), ("", 0)], "k string, v int"
    )
    got = dict(rows(group_values(df)))
    assert got == {None: [2, None], "a": [-1, 3, 3, None], "": [0]}


def test_join_values_in_order(spark):
    df = spark.createDataFrame([(3, "a", 1), (1, "a", None), (2, "a", 7), (5, None, 4)], "pos bigint, k string, v int")
    assert dict(rows(join_values_in_order(df, "k", "pos", "v"))) == {"a": "null,7,1", None: "4"}


def test_user_aggregate_merges_partials(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", None), ("b", 5), (None, 2), (None, 3), ("c", None)], "k string, v int"
    ).repartition(3)
    got = {r.k: (r.total, r.n) for r in merge_aggregate(df, ["k"], SumCount(), ["v"]).collect()}
    assert got == {"a": (1, 1), "b": (5, 1), None: (5, 2), "c": (0, 0)}


# -- joins and co-groups -------------------------------------------------------------------------

LEFT = [("scala", 2), ("hadoop", 3), ("hive", 1)]
RIGHT = [("scala", 4), ("hadoop", 2), ("spark", 5), ("hadoop", 4)]


def _join_sides(spark, left, right):
    l = spark.createDataFrame(left, "k string, v int")
    r = spark.createDataFrame(right, "k string, w int")
    return l, r


@pytest.mark.parametrize(
    "how,extra",
    [("inner", []), ("left", [("hive", 1, None)]), ("right", [("spark", None, 5)]), ("full", [("hive", 1, None), ("spark", None, 5)])],
)
def test_joins_on_a_small_example(spark, how, extra):
    l, r = _join_sides(spark, LEFT, RIGHT)
    got = sorted(rows(keyed_join(l, r, "k", how)), key=repr)
    inner = [("scala", 2, 4), ("hadoop", 3, 2), ("hadoop", 3, 4)]
    assert got == sorted(inner + extra, key=repr)


def _brute_join(left, right, how):
    out = []
    matched_r = set()
    for i, (lk, lv) in enumerate(left):
        hits = [(j, rw) for j, (rk, rw) in enumerate(right) if rk == lk]
        for j, rw in hits:
            out.append((lk, lv, rw))
            matched_r.add(j)
        if not hits and how in ("left", "full"):
            out.append((lk, lv, None))
    if how in ("right", "full"):
        out += [(rk, None, rw) for j, (rk, rw) in enumerate(right) if j not in matched_r]
    return sorted(out, key=repr)


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
@pytest.mark.parametrize("shares", [1, 20])
def test_skew_split_join_equals_brute_force(spark, how, shares):
    # one hot key on the left, one hot key on the right, null and empty keys on both sides
    left = [("hot", i) for i in range(40)] + [(None, 1), (None, 2), ("", 3), ("x", 4), ("lonely", 5), ("Hot", 6)]
    right = [("hot", 100), ("hot", 101), (None, 102), ("", 103), ("y", 104)] + [("rhot", j) for j in range(30)]
    left += [("rhot", 7)]
    l, r = _join_sides(spark, left, right)
    got = sorted(rows(keyed_join(l, r, "k", how, shares=shares)), key=repr)
    assert got == _brute_join(left, right, how)


def test_key_with_many_rows_on_both_sides_is_split_on_both(spark):
    left = spark.range(300).selectExpr("if(id < 290, 'hot', 'x' || id) AS k", "id AS v")
    right = spark.range(300).selectExpr("if(id < 290, 'hot', 'y' || id) AS k", "id AS w")
    ((key, down, across, both),) = hot_keys(left, right, "k", 16)
    assert (key, down, across, both) == ("hot", 4, 4, True)
    joined = keyed_join(left, right, "k", "full", shares=16)
    assert joined.count() == joined.distinct().count() == 290 * 290 + 20


def test_cogroup_two_and_many(spark):
    l, r = _join_sides(spark, LEFT, RIGHT)
    r = r.withColumnRenamed("w", "v")
    two = {k: (a, b) for k, a, b in rows(cogroup(l, r, names=["a", "b"]))}
    assert two == {"scala": ([2], [4]), "hadoop": ([3], [2, 4]), "hive": ([1], []), "spark": ([], [5])}
    a = spark.createDataFrame([("spark", 2), ("hadoop", 3), ("scala", 2), ("scala", 3)], "k string, v int")
    b = spark.createDataFrame([("spark", 1), ("hive", 3), ("scala", 4)], "k string, v int")
    many = {k: rest for k, *rest in rows(cogroup(a, b, a, b, names=["a", "b", "c", "d"]))}
    assert many["scala"] == [[2, 3], [4], [2, 3], [4]]
    assert many["hive"] == [[], [3], [], [3]]
    assert many["hadoop"] == [[3], [], [3], []]


def test_keys_in_all_treats_null_as_a_key(spark):
    a = spark.createDataFrame([(1,), (2,), (3,), (5,), (7,), (None,), (1,)], "v int")
    b = spark.createDataFrame([(2,), (5,), (6,), (8,), (10,), (None,), (5,)], "v int")
    assert sorted(rows(keys_in_all(a, b, key="v")), key=repr) == sorted([(2,), (5,), (None,)], key=repr)
    c = spark.createDataFrame([(1,), (1,), (2,)], "v int")
    d = spark.createDataFrame([(1,), (1,)], "v int")
    assert rows(keys_in_all(c, d, key="v")) == [(1,)]


def test_distinct_values(spark):
    df = from_values(spark, [1, 2, 3, 4, 2, 4], num_slices=2)
    assert sorted(rows(distinct_values(df, "v"))) == [(1,), (2,), (3,), (4,)]


# -- ordering ------------------------------------------------------------------------------------

def test_take_and_top(spark):
    df = from_values(spark, [5, 7, 8, 6, 9, 1, 2, 3, 4], num_slices=2)
    assert rows(take_first(df.select("pos", "v"), 2, "pos")) == [(0, 5), (1, 7)]
    assert rows(top_values(df, 2, "v")) == [(1, 9), (2, 8)]
    dup = from_values(spark, [9, 9, 8, None])
    assert rows(top_values(dup, 2, "v")) == [(1, 9), (2, 9)]


def test_top_k_per_group(spark):
    df = spark.createDataFrame(
        [("a", "t1", 5), ("a", "t2", 5), ("a", "t3", 9), ("a", "t4", 1), ("b", "x", 2)], "c string, t string, n long"
    )
    got = rows(top_k_per_group(df, ["c"], 3, [F.desc("n"), F.asc("t")]).select("c", "rank", "t"))
    assert sorted(got) == [("a", 1, "t3"), ("a", 2, "t1"), ("a", 3, "t2"), ("b", 1, "x")]


# -- partition functions -------------------------------------------------------------------------

def test_map_partitions_sees_batches(spark):
    df = from_values(spark, [1, 2, 3, 4, None, -2, 0], num_slices=2)

    def keep_even(batches):
        for pdf in batches:
            yield pdf[pdf["v"].notna() & (pdf["v"].fillna(1) % 2 == 0)][["pos", "v"]]

    got = sorted(r.v for r in map_partitions(df.select("pos", "v"), keep_even, "pos bigint, v int").collect())
    assert got == [-2, 0, 2, 4]


def test_each_slice_is_handed_over_once_and_whole(spark):
    """Slices larger than an Arrow batch, spread over several physical partitions."""
    df = spark.range(30_000).select((F.col("id") % 2).cast("int").alias("slice"), F.col("id").cast("int").alias("v")).repartition(6)

    def summary(index, batches):
        sizes = [len(pdf) for pdf in batches]
        yield pd.DataFrame({"idx": [index], "n": [sum(sizes)], "calls": [len(sizes)]})

    got = sorted(rows(map_partitions_with_index(df, summary, "idx int, n int, calls int", index="slice")))
    assert [g[:2] for g in got] == [(0, 15_000), (1, 15_000)]
    assert all(g[2] > 1 for g in got)


# -- sketches ------------------------------------------------------------------------------------

def test_heavy_hitters_against_exact_counts(spark):
    # a skewed stream: one pair with 30% of rows, a few with 2-5%, a long tail of rare pairs
    data = [("c0", "hot")] * 3000
    for i in range(1, 5):
        data += [(f"c{i}", f"t{i}")] * (150 + 80 * i)
    data += [(f"c{i % 40}", f"rare{i}") for i in range(5000)]
    df = spark.createDataFrame(data, "course string, teacher string").repartition(6)
    exact = Counter(data)
    n = len(data)
    got = {(r.course, r.teacher): r.n_est for r in heavy_hitters(df, ["course", "teacher"], 0.01, k=50).collect()}
    for pair, c in exact.items():
        if c >= 0.01 * n:
            assert pair in got
    for pair, est in got.items():
        assert exact[pair] >= 0.005 * n
        assert abs(est - exact[pair]) <= 0.001 * n + n / 51


def test_heavy_hitters_keep_awkward_keys_and_nulls(spark):
    # keys holding the encoding's separator, digits, empty strings and nulls must come back intact
    data = [("3:ab", "x:"), ("", "")] * 200 + [(None, "t")] * 150 + [("a", None)] * 100 + [(f"c{i}", f"t{i}") for i in range(300)]
    df = spark.createDataFrame(data, "course string, teacher string").repartition(3)
    exact = Counter(data)
    got = {(r.course, r.teacher): r.n_est for r in heavy_hitters(df, ["course", "teacher"], 0.05, k=20).collect()}
    assert set(got) == {p for p, c in exact.items() if c >= 0.05 * len(data)}
    skipped = {(r.course, r.teacher) for r in heavy_hitters(df, ["course", "teacher"], 0.05, k=20, skip_nulls=True).collect()}
    assert skipped == {("3:ab", "x:"), ("", "")}


# -- properties: results do not depend on physical partitioning ----------------------------------

_pair = st.tuples(st.sampled_from(["a", "b", "B", "", " b", None]), st.one_of(st.none(), st.integers(-5, 5)))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(_pair, min_size=0, max_size=25), slices=st.integers(1, 4), parts=st.integers(1, 5))
def test_seeded_fold_matches_a_python_model(spark, rows, slices, parts):
    df = from_pairs(spark, rows, num_slices=slices).repartition(parts)
    got = dict(rows_of(fold_by_key(df, "k", "v", zero=10)))
    model: dict = defaultdict(lambda: [0, set()])
    for i, (k, v) in enumerate(rows):
        if v is not None:
            model[k][0] += v
            model[k][1].add(slice_of(i, len(rows), slices))
    assert got == {k: total + 10 * len(seen) for k, (total, seen) in model.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=st.lists(_pair, max_size=15), right=st.lists(_pair, max_size=15), parts=st.integers(1, 4))
def test_cogroup_matches_a_python_model(spark, left, right, parts):
    a = spark.createDataFrame(left, "k string, v int").repartition(parts)
    b = spark.createDataFrame(right, "k string, v int").repartition(parts)
    got = {k: (x, y) for k, x, y in rows_of(cogroup(a, b, names=["x", "y"]))}

    def sort_nulls_last(vals):
        return sorted(v for v in vals if v is not None) + [None] * sum(v is None for v in vals)

    keys = {k for k, _ in left} | {k for k, _ in right}
    want = {
        k: (sort_nulls_last([v for kk, v in left if kk == k]), sort_nulls_last([v for kk, v in right if kk == k]))
        for k in keys
    }
    assert got == want


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_ordered_gathering_across_many_chunks(spark):
    rows = [(p, "hot" if p % 3 else "cold", None if p % 7 == 0 else p * 10) for p in range(-20, 40)]
    df = spark.createDataFrame(rows, "pos bigint, k string, v int").repartition(4)
    got = dict(rows_of(join_values_in_order(df, "k", "pos", "v", chunk_size=4)))
    for key in ("hot", "cold"):
        want = ",".join("null" if v is None else str(v) for p, k, v in sorted(rows) if k == key)
        assert got[key] == want
    recs = dict(rows_of(group_records(df, "k", "pos", chunk_size=3)))
    assert [r.pos for r in recs["hot"]] == [p for p, k, _ in sorted(rows) if k == "hot"]


def test_python_fold_equals_named_fold_and_a_model(spark):
    from keyline.operators import aggregate_by_key_python

    df = from_pairs(spark, FOLD_INPUT + [("hive", None), (None, 4), (None, 5)], num_slices=3).repartition(2)
    added = dict(rows_of(aggregate_by_key_python(df, "k", "v", 10, lambda a, v: a + (v or 0), lambda a, b: a + b)))
    assert added == dict(rows_of(fold_by_key(df.filter("v is not null"), "k", "v", zero=10)))

    # order-dependent functions: doubling then adding within a slice, subtracting across slices
    def seq(acc, v):
        return acc * 2 + (v or 0)

    got = dict(rows_of(aggregate_by_key_python(df, "k", "v", 1, seq, lambda a, b: a - b)))
    pairs = FOLD_INPUT + [("hive", None), (None, 4), (None, 5)]
    per_slice: dict = defaultdict(dict)
    for i, (k, v) in enumerate(pairs):
        s = slice_of(i, len(pairs), 3)
        per_slice[k][s] = seq(per_slice[k].get(s, 1), v)
    want = {}
    for k, parts in per_slice.items():
        ordered = [parts[s] for s in sorted(parts)]
        acc = ordered[0]
        for other in ordered[1:]:
            acc = acc - other
        want[k] = acc
    assert got == want


def test_python_global_fold(spark):
    from keyline.operators import aggregate_all_python

    df = from_values(spark, [1, 2, 3, 4], num_slices=2)
    assert rows_of(aggregate_all_python(df, "v", 100, lambda a, v: a + v, lambda a, b: a + b)) == [(310,)]
    assert rows_of(aggregate_all_python(df, "v", 100, lambda a, v: a + v, lambda a, b: a - b)) == [(-110,)]
    # empty slices still contribute their seed
    two = from_values(spark, [1, 2], num_slices=1)
    assert rows_of(aggregate_all_python(two, "v", 100, lambda a, v: a + v, lambda a, b: a + b, num_slices=4)) == [(503,)]


def test_seed_once_for_a_slice_larger_than_an_arrow_batch(spark):
    from keyline.operators import aggregate_by_key_python

    big = spark.range(25_000).select(F.col("id").alias("pos"), F.lit("a").alias("k"), F.lit(1).alias("v"), F.lit(0).alias("slice"))
    assert rows_of(fold_by_key(big, "k", "v", zero=10)) == [("a", 25_010)]
    assert rows_of(aggregate_by_key_python(big, "k", "v", 10, lambda a, v: a + v, lambda a, b: a + b)) == [("a", 25_010)]


@pytest.mark.parametrize("shares", [1, 8])
def test_presence_flags_tell_missing_from_null(spark, shares):
    # "a" is hot on the left with eight shares, so both join paths are covered
    l = spark.createDataFrame([("a", None), ("a", None), ("a", None), ("b", 1)], "k string, v int")
    r = spark.createDataFrame([("a", 5), ("c", None)], "k string, w int")
    got = sorted(rows_of(keyed_join(l, r, "k", "full", shares=shares, presence=True)), key=repr)
    assert got == sorted(
        [("a", None, 5, True, True)] * 3 + [("b", 1, None, True, False), ("c", None, None, False, True)], key=repr
    )


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    left=st.lists(_pair, max_size=20),
    right=st.lists(_pair, max_size=20),
    how=st.sampled_from(["inner", "left", "right", "full"]),
    split=st.booleans(),
)
def test_join_matches_brute_force_on_random_input(spark, left, right, how, split):
    l = spark.createDataFrame(left, "k string, v int")
    r = spark.createDataFrame(right, "k string, w int")
    got = sorted(rows_of(keyed_join(l, r, "k", how, shares=9 if split else 1)), key=repr)
    assert got == _brute_join(left, right, how)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=st.lists(st.one_of(st.none(), st.integers(-3, 3)), max_size=15), b=st.lists(st.one_of(st.none(), st.integers(-3, 3)), max_size=15))
def test_keys_in_all_matches_set_intersection(spark, a, b):
    da = spark.createDataFrame([(x,) for x in a], "v int")
    db = spark.createDataFrame([(x,) for x in b], "v int")
    got = sorted((r.v for r in keys_in_all(da, db, key="v").collect()), key=repr)
    assert got == sorted(set(a) & set(b), key=repr)
