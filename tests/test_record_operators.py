"""Typed co-groups, user-written merge rules, ranks of any order, and field jobs on rows worked out by hand."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest

from keyline.operators import cogroup, merge_records, with_row_index
from keyline.plans import fields, integers


def test_cogroup_keeps_each_inputs_type(spark):
    nan = math.nan
    numbers = spark.createDataFrame([("a", 2), ("a", None), ("a", 1), (None, 5)], "k string, v int")
    texts = spark.createDataFrame([("a", "x"), ("b", "10"), ("b", "9")], "k string, v string")
    found = {r["k"]: tuple(r)[1:] for r in cogroup(numbers, texts, numbers, names=["n", "t", "again"]).collect()}
    assert found == {"a": ([1, 2, None], ["x"], [1, 2, None]), "b": ([], ["9", "10"][::-1], []), None: ([5], [], [5])}

    records = spark.createDataFrame([("a", 1, nan, 7), ("a", 1, None, 8), ("a", 1, 2.5, 9), ("a", None, 0.0, 1), ("a", 1, -0.0, 3), ("a", 1, nan, 7)], "k string, n int, x double, m int")
    both = cogroup(records, texts, value=[["n", "x", "m"], "v"], names=["r", "t"])
    assert both.schema["r"].dataType.simpleString() == "array<struct<n:int,x:double,m:int>>"
    rows = {r["k"]: [tuple(x) for x in r["r"]] for r in both.collect()}
    assert repr(rows["a"]) == repr([(1, -0.0, 3), (1, 2.5, 9), (1, nan, 7), (1, nan, 7), (1, None, 8), (None, 0.0, 1)])
    assert rows["b"] == []


@pytest.mark.parametrize("held", [1, 100_000])
def test_records_merge_by_a_rule_of_two(spark, held):
    """The rule makes new records: it adds counts beyond 2^53 and keeps the longest name, the first in the alphabet of equal ones."""
    rng = random.Random(held)
    rows = [(rng.choice(["hot"] * 9 + ["a", "b", "", None]), rng.randrange(1 << 51), rng.choice(["x", "yy", "zz", None])) for _ in range(3000)]

    def rule(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        names = [min((n for n in pair if not pd.isna(n)), key=lambda n: (-len(n), n), default=None) for pair in zip(a["name"], b["name"], strict=True)]
        return pd.DataFrame({"k": a["k"], "n": a["n"] + b["n"], "name": pd.array(names, a["name"].dtype)})

    expected = {}
    for k, n, name in rows:
        total, best = expected.get(k, (0, None))
        expected[k] = (total + n, min((x for x in (best, name) if x), key=lambda x: (-len(x), x), default=None))
    for parts in (1, 7):
        df = spark.createDataFrame(rows, "k string, n long, name string").repartition(parts)
        merged = [tuple(r) for r in merge_records(df, "k", rule, held).collect()]
        assert len(merged) == len(expected) and {k: (n, name) for k, n, name in merged} == expected
    assert merge_records(df.filter("false"), "k", rule).count() == 0


def test_ranks_of_far_apart_and_of_compound_values(spark):
    values = [-(1 << 63), (1 << 63) - 1, *range(0, 3000, 7)]
    df = spark.createDataFrame([(v, str(v)) for v in values], "pos long, t string").repartition(5)
    assert dict(with_row_index(df, "pos", "r").select("pos", "r").collect()) == {v: i for i, v in enumerate(sorted(values))}
    by_text = with_row_index(df, ["t", "pos"], "r", total="n").collect()
    assert [r["t"] for r in sorted(by_text, key=lambda r: r["r"])] == sorted(map(str, values))
    assert {r["n"] for r in by_text} == {len(values)}
    assert with_row_index(df.filter("false"), "pos", "r").count() == 0


@pytest.fixture
def small_tables(spark, tmp_path):
    lines = [("l", 0, "http://art.site/ann/"), ("l", 1, ""), ("l", 2, "///"), ("l", 3, "a//b"), ("l", 4, "word"), ("l", 5, "x/...")]
    tables = {
        "access_lines": spark.createDataFrame(lines, "path string, line_no long, value string"),
        "word_lines": spark.createDataFrame([("w", 0, " a  b "), ("w", 1, ""), ("w", 2, "  "), ("w", 3, "é\tx")], "path string, line_no long, value string"),
        "pairs_a": spark.createDataFrame([(0, "a", 2147483647, 0), (1, "a", 1, 1), (2, None, None, 1)], "pos long, k string, v int, slice int"),
        "pairs_b": spark.createDataFrame([(0, "b", -4, 0)], "pos long, k string, v int, slice int"),
        "ints_a": spark.createDataFrame([(0, 2147483647, 0), (1, -2, 0), (2, None, 0)], "pos long, v int, slice int"),
        "no_ints/ints_a": spark.createDataFrame([], "pos long, v int, slice int"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_field_jobs(spark, small_tables):
    def rows(job):
        return sorted(map(tuple, job(spark, small_tables).collect()), key=repr)

    assert rows(fields.key_by) == sorted([("art", "ann", 1), ("", "b", 1), ("x", "...", 1)], key=repr)
    assert rows(fields.flatten_key) == sorted([("a", 0, 2147483647), ("a", 1, 1), (None, 1, None)], key=repr)
    expected = [("l", 0, 4, "http:", "art.site"), ("l", 1, 1, "", None), ("l", 2, 0, None, None), ("l", 3, 3, "a", ""), ("l", 4, 1, "word", None), ("l", 5, 2, "x", "x")]
    assert rows(fields.array_access) == expected
    assert rows(fields.array_sum) == sorted([("a", 2147483648, 0), (None, 0, 0), ("b", 0, -4)], key=repr)
    assert rows(fields.int_arithmetic) == [(0, 21474836471, (2147483647 - 50) % 7, True, False), (1, -19, -3, False, True), (2, None, None, None, None)]
    assert rows(fields.udtf_rows) == [("w", 0, 0, ""), ("w", 0, 1, "a"), ("w", 0, 2, ""), ("w", 0, 3, "b"), ("w", 1, 0, ""), ("w", 3, 0, "é\tx")]


def test_partition_summaries_of_an_empty_table(spark, small_tables):
    assert integers.foreach_partition(spark, small_tables).agg({"rows": "sum"}).first()[0] == 3
    assert integers.foreach_partition(spark, f"{small_tables}/no_ints").collect() == []
