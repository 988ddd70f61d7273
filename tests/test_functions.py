"""Column functions: word splitting, URL segments, user/day validation, record text, globs."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from keyline.functions import (
    code_point_length,
    glob_to_regex,
    parse_course_teacher_pandas,
    path_matches,
    record_text,
    split_keep_inner,
    split_regex_keep_inner,
    split_words,
    url_segments,
    user_day_struct,
    utf16_length,
)


def _one_col(spark, values, ddl="value string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


SPLIT_CASES = [
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("  ", []),
    ("hello world", ["hello", "world"]),
    ("\ta\t b", ["\ta\t", "b"]),
    ("x", ["x"]),
]


def test_split_words_follows_jvm_rule(spark):
    df = _one_col(spark, [c for c, _ in SPLIT_CASES] + [None])
    got = {r.value: r.w for r in df.select("value", split_words("value").alias("w")).collect()}
    for text, want in SPLIT_CASES:
        assert got[text] == want, text
    assert got[None] is None


def test_split_on_other_characters(spark):
    df = _one_col(spark, ["a/b//c//", "//", "", "a.b.", "..."])
    rows = df.select("value", split_keep_inner("value", "/").alias("s"), split_keep_inner("value", ".").alias("d")).collect()
    got = {r.value: (r.s, r.d) for r in rows}
    assert got["a/b//c//"][0] == ["a", "b", "", "c"]
    assert got["//"][0] == []
    assert got[""][0] == [""]
    assert got["a.b."][1] == ["a", "b"]
    assert got["..."][1] == []


def test_regex_split_drops_trailing_empties(spark):
    df = _one_col(spark, ["a1b22", "12", "", "x"])
    got = {r.value: r.s for r in df.select("value", split_regex_keep_inner("value", "[0-9]").alias("s")).collect()}
    assert got == {"a1b22": ["a", "b"], "12": [], "": [""], "x": ["x"]}


def test_lengths_in_code_points_and_utf16(spark):
    # a letter followed by an emoji outside the Basic Multilingual Plane
    df = _one_col(spark, ["a\U0001F600", "12345", "123456"])
    rows = df.select("value", code_point_length("value").alias("cp"), utf16_length("value").alias("u16")).collect()
    got = {r.value: (r.cp, r.u16) for r in rows}
    assert got["a\U0001F600"] == (2, 3)
    assert got["12345"] == (5, 5)


# access-log lines made up for the test, odd forms included
URL_CASES = [
    ("http://maths.site.example/ann", ("maths", "ann")),
    ("http://maths.site.example/ann/", ("maths", "ann")),
    ("http://a.h.example/t/", ("a", "t")),
    ("http://h.example/c/8?x=1", ("c", "8?x=1")),
    ("http://a.com/fr/8?x=1", ("fr", "8?x=1")),
    ("nohost", (None, None)),
    ("", (None, None)),
    ("///", (None, None)),
    ("a//", (None, None)),
    ("/t", ("", "t")),
    ("http://.../t", (None, None)),
    ("http://x//t", ("", "t")),
    ("http://.x/t", ("", "t")),
    (" http://Java.CC.com:8080/ZS \r", ("Java", "ZS \r")),
    ("http://c.site/ä/%41", ("ä", "%41")),
]


def test_url_segments_native(spark):
    df = _one_col(spark, [u for u, _ in URL_CASES])
    seg = url_segments("value")
    got = {r.value: (r.c, r.t) for r in df.select("value", seg["course"].alias("c"), seg["teacher"].alias("t")).collect()}
    for url, want in URL_CASES:
        assert got[url] == want, url


def test_url_segments_pandas_matches_native_rule():
    out = parse_course_teacher_pandas(pd.Series([u for u, _ in URL_CASES] + [None]))
    for (url, want), (_, row) in zip(URL_CASES, out.iterrows()):
        assert (row["course"], row["teacher"]) == want, url
    assert out.iloc[-1].tolist() == [None, None]


def test_url_segments_native_and_pandas_agree_on_access_log(spark, odd):
    lines = spark.read.parquet(f"{odd}/access_lines.parquet").select("value")
    native = lines.select("value", url_segments("value").alias("s")).collect()
    py = parse_course_teacher_pandas(pd.Series([r.value for r in native]))
    for r, (_, p) in zip(native, py.iterrows()):
        assert (r.s.course, r.s.teacher) == (p["course"], p["teacher"]), r.value


# user/day lines made up for the test, invalid forms included
USER_DAY_CASES = [
    ("id000001234,2018-03-01", ("id000001234", dt.date(2018, 3, 1))),
    ("id01, 2018-03-02", ("id01", dt.date(2018, 3, 2))),
    ("ID01,2018-03-02\r", ("ID01", dt.date(2018, 3, 2))),
    ("  id01 , 2018-12-31  ", ("id01", dt.date(2018, 12, 31))),
    ("id01,", (None, None)),
    ("id01,2018-13-01", (None, None)),
    ("id01,2018-02-30", (None, None)),
    ("id01,2018-3-1", (None, None)),
    ("id01,2018-03-01,web", (None, None)),
    ("user_id,day", (None, None)),
    ("", (None, None)),
    ("id01", (None, None)),
    (",2018-03-01", (None, None)),
    ("id0", (None, None)),
]


def test_user_day_validation(spark):
    df = _one_col(spark, [c for c, _ in USER_DAY_CASES])
    ud = user_day_struct("value")
    got = {r.value: (r.u, r.d) for r in df.select("value", ud["user_id"].alias("u"), ud["day"].alias("d")).collect()}
    for line, want in USER_DAY_CASES:
        assert got[line] == want, line


def test_record_text(spark):
    df = spark.createDataFrame(
        [("scala", 33, [1, None, 2]), (None, None, []), (" a", -1, None)], "k string, v int, vs array<int>"
    )
    got = sorted(r.t for r in df.select(record_text(df).alias("t")).collect())
    assert got == ["( a,-1,null)", "(null,null,[])", "(scala,33,[1, null, 2])"]
    pairs = df.select(record_text(df, ["k", "v"]).alias("t")).collect()
    assert sorted(r.t for r in pairs) == ["( a,-1)", "(null,null)", "(scala,33)"]


@pytest.mark.parametrize(
    "path,hit",
    [
        ("in/word1.txt", True),
        ("in/wordlist_00000009.txt", True),
        ("in/word.txt", True),
        ("in/words/word00000083.txt", False),
        ("in/word1.log", False),
        ("in/readme-1.txt", False),
        ("xin/word1.txt", False),
        ("in/word1.txt.bak", False),
    ],
)
def test_word_file_glob(spark, path, hit):
    df = _one_col(spark, [path], "path string")
    assert df.select(path_matches("path", "in/word*.txt").alias("m")).first().m is hit


def test_glob_to_regex():
    assert glob_to_regex("in/word*.txt") == r"^in/word[^/]*\.txt$"
    assert glob_to_regex("a?[!x].md") == r"^a[^/][^x]\.md$"


def test_record_text_of_nested_groups(spark):
    df = spark.createDataFrame(
        [("a", [(1, "a", 2), (3, "a", None)]), (None, [])],
        "k string, recs array<struct<pos:bigint,k:string,v:int>>",
    )
    got = sorted(r.t for r in df.select(record_text(df).alias("t")).collect())
    assert got == ["(a,[(1,a,2), (3,a,null)])", "(null,[])"]
