"""Streaming jobs: restart from the checkpoint without losing or repeating input."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from keyline.plans.words import count_words
from keyline.streaming import text_streams


# every line written by these tests is made up for the test


def _write_file(spark, folder, rows):
    pdf = pd.DataFrame(rows, columns=["path", "line_no", "value"])
    spark.createDataFrame(pdf, "path string, line_no bigint, value string").coalesce(1).write.parquet(folder)


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_word_count_stream_survives_restart(spark, tmp_path):
    src, ckpt, table = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "table")
    first = [("in/word1.txt", 0, "hello world"), ("in/word1.txt", 1, "hello spark"), ("in/notes1.txt", 0, "hello skip")]
    second = [("in/word2.txt", 0, "hello  world "), ("in/word2.txt", 1, ""), ("in/word2.txt", 2, "   ")]
    _write_file(spark, f"{src}/a", first)
    q = text_streams.start_word_count(spark, f"{src}/*", ckpt, table)
    q.awaitTermination()
    after_first = _as_dict(text_streams.current_counts(spark, table, ["word"], ["n"]), "word", "n")
    assert after_first == {"hello": 2, "world": 1, "spark": 1}

    # rerun with nothing new: the output must not change
    text_streams.start_word_count(spark, f"{src}/*", ckpt, table).awaitTermination()
    _write_file(spark, f"{src}/b", second)
    text_streams.start_word_count(spark, f"{src}/*", ckpt, table).awaitTermination()
    final = _as_dict(text_streams.current_counts(spark, table, ["word"], ["n"]), "word", "n")
    batch = spark.createDataFrame(first + second, "path string, line_no bigint, value string").filter(F.col("path").startswith("in/word"))
    assert final == _as_dict(count_words(batch), "word", "n")
    assert final == {"hello": 3, "world": 2, "spark": 1, "": 2}


def test_clean_lines_stream_appends_each_line_once(spark, tmp_path):
    src, ckpt, out = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    _write_file(spark, f"{src}/a", [("f", 0, "id01,2018-03-01"), ("f", 1, "id0"), ("f", 2, "id01,2018-03-01")])
    text_streams.start_clean_lines(spark, f"{src}/*", ckpt, out).awaitTermination()
    _write_file(spark, f"{src}/b", [("g", 0, "12345"), ("g", 1, "123456")])
    text_streams.start_clean_lines(spark, f"{src}/*", ckpt, out).awaitTermination()
    text_streams.start_clean_lines(spark, f"{src}/*", ckpt, out).awaitTermination()
    got = sorted(r.value for r in spark.read.parquet(out).collect())
    assert got == ["123456", "id01,2018-03-01", "id01,2018-03-01"]


def test_user_day_stream_counts_late_days(spark, tmp_path):
    src, ckpt, table = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "table")
    _write_file(spark, f"{src}/a", [("u", 0, "id1,2018-03-05"), ("u", 1, "id1,2018-03-06"), ("u", 2, "id2,2018-04-01")])
    text_streams.start_user_day_count(spark, f"{src}/*", ckpt, table).awaitTermination()
    # a late day for id1, a repeated day, and invalid lines
    _write_file(spark, f"{src}/b", [("v", 0, "id1,2018-03-01"), ("v", 1, "id1,2018-03-06\r"), ("v", 2, "user_id,day"), ("v", 3, "id2,2018-13-01")])
    text_streams.start_user_day_count(spark, f"{src}/*", ckpt, table).awaitTermination()
    got = {r.user_id: (r.n_days, str(r.last_day)) for r in text_streams.current_counts(spark, table, ["user_id"], ["n_days", "last_day"]).collect()}
    assert got == {"id1": (3, "2018-03-06"), "id2": (1, "2018-04-01")}


def test_url_stream_counts_unparseable_apart(spark, tmp_path):
    src, ckpt, table = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "table")
    _write_file(spark, f"{src}/a", [("l", 0, "http://maths.site.example/ann"), ("l", 1, "nohost"), ("l", 2, "http://maths.site.example/ann/")])
    text_streams.start_url_segment_count(spark, f"{src}/*", ckpt, table).awaitTermination()
    got = {(r.course, r.teacher): r.n for r in text_streams.current_counts(spark, table, ["course", "teacher"], ["n"]).collect()}
    assert got == {("maths", "ann"): 2, (None, None): 1}


def test_word_count_stream_over_raw_text_files(spark, tmp_path):
    src, ckpt, table = tmp_path / "in", str(tmp_path / "ckpt"), str(tmp_path / "table")
    src.mkdir()
    for i in (1, 2, 3):
        (src / f"word{i}.txt").write_text("hello world\nhello spark")
    (src / "notes.txt").write_text("hello nobody")
    q = text_streams.start_word_count(spark, f"{src}/word*.txt", ckpt, table, pattern=None, source_format="text")
    q.awaitTermination()
    assert _as_dict(text_streams.current_counts(spark, table, ["word"], ["n"]), "word", "n") == {"hello": 6, "world": 3, "spark": 3}
