"""Jobs on a few rows whose results were worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from keyline.operators import aggregate_all, approx_distinct, fold_all
from keyline.plans import fields, integers, urls, userdays


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("worked"))
    lines = [("http://maths.site/ann", 0), ("http://art.site/ann", 1), ("http://art.site/bob", 2), ("nothing", 3), ("http://art.site/ann/", 4), ("http://maths.site/ann", 5)]
    data = [("a.log", n, v) for v, n in [*lines, lines[1]]]
    spark.createDataFrame(data, "path string, line_no long, value string").write.parquet(f"{folder}/access_lines.parquet")
    days = ["u1,2024-01-01", "u1,2024-01-09", "u2, 2024-01-03", "u3,2024-01-16", "u4,0000-01-01", "short", "sixsix"]
    spark.createDataFrame([("d.txt", n, v) for n, v in enumerate(days)], "path string, line_no long, value string").write.parquet(f"{folder}/user_day_lines.parquet")
    ints = [(0, 3, 0), (1, -4, 0), (2, None, 1), (3, 2147483647, 2), (4, 6, 2)]
    spark.createDataFrame(ints, "pos long, v int, slice int").write.parquet(f"{folder}/ints_a.parquet")
    pairs = [(0, "x", 5, 0), (1, None, 7, 0), (2, "x", None, 1)]
    for name in ("pairs_a", "pairs_b"):
        spark.createDataFrame(pairs, "pos long, k string, v int, slice int").write.parquet(f"{folder}/{name}.parquet")
    return folder


def result(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_integer_rows(spark, tables):
    assert sorted(r["pos"] for r in integers.filter_rows(spark, tables).collect()) == [1, 4]
    assert result(integers.map_partitions(spark, tables)) == [(1, -4), (4, 6)]
    assert result(integers.map_partitions_with_index(spark, tables)) == [(0, 0, 3), (1, 0, -4), (2, 1, None), (3, 2, 2147483647), (4, 2, 6)]
    assert 21474836470 in [v for r in integers.map_rows(spark, tables).collect() for v in r]


def test_keyed_rows(spark, tables):
    assert {r["pos"]: r["v"] for r in fields.map_values(spark, tables).collect()} == {0: 6, 1: 8, 2: None}
    assert fields.flatten_key(spark, tables).count() == 3
    assert fields.key_by(spark, tables).count() == 6


def test_clean_lines_are_longer_than_five_characters(spark, tables):
    found = {r["value"] for r in userdays.clean_lines(spark, tables).collect()}
    assert "sixsix" in found and "short" not in found


def test_folds_count_every_slice_and_start_from_the_seed(spark):
    df = spark.createDataFrame([(1, 0), (2, 3), (None, 1)], "v int, slice int")
    assert fold_all(df, zero=100).first()[0] == 503
    assert aggregate_all(df, zero=100, comb="subtract").first()[0] == -303
    nothing = df.filter("false")
    assert fold_all(nothing, zero=100).first()[0] == aggregate_all(nothing, zero=100, comb="subtract").first()[0] == 100


def test_the_empty_word_is_counted(spark):
    assert round(approx_distinct(spark.createDataFrame([("",), ("a",), ("b",), ("c",), (None,)], "w string"), "w").first()[0]) == 4


def test_teachers_switch_courses_within_a_file(spark, tables):
    assert result(urls.teacher_course_switches(spark, tables)) == [("ann", 2), ("bob", 0)]


def test_weekly_retention(spark, tables):
    first, second, third = (dt.date(2024, 1, d) for d in (1, 8, 15))
    assert set(result(userdays.user_weekly_retention(spark, tables))) == {(first, second, 2, 1), (first, third, 2, 0)}
