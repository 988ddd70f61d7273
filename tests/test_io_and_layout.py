"""Text sources and sinks, layout operators, caching, checkpoints and the jobs' written folders."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from keyline.operators import checkpointed, coalesce_rows, foreach_partition, kept, repartition_rows
from keyline.plans import integers, keyed, userdays, words
from keyline.plans.words import count_words
from keyline.session import checkpoint_dir, work_root
from keyline.sources import read_text, select_files, with_min_splits, write_records, write_text
from keyline.sources.values import from_values


@pytest.fixture()
def text_dir(tmp_path):
    # small word, log and user/day files, made up for the test
    files = {
        "word_garden.txt": "rake hoe rake\n\nseed tray",
        "word_kitchen.txt": "pan  pot\nseed",
        "visits.log": "http://algebra.campus.example/mona\nhttp://algebra.campus.example/mona\nhttp://music.campus.example/ole\nnothing to parse",
        "days.txt": "kim,2022-02-03\nlee,2022-02-04\nkim,2022-02-28",
    }
    for name, body in files.items():
        (tmp_path / name).write_text(body)
    return tmp_path


def _lines_of(folder):
    out = []
    for part in sorted(glob.glob(f"{folder}/part-*")):
        with open(part) as f:
            out += f.read().splitlines()
    return out


def test_word_count_over_text_files(spark, text_dir):
    lines = read_text(spark, f"{text_dir}/word*.txt", with_path=True)
    assert lines.count() == 5
    counts = dict((r.word, r.n) for r in count_words(lines).collect())
    assert counts == {"rake": 2, "hoe": 1, "": 2, "seed": 2, "tray": 1, "pan": 1, "pot": 1}


def test_url_counts_over_a_text_file(spark, text_dir):
    from keyline.functions import url_segments

    lines = read_text(spark, f"{text_dir}/visits.log")
    seg = url_segments("value")
    got = {(r.c, r.t): r.n for r in lines.groupBy(seg["course"].alias("c"), seg["teacher"].alias("t")).agg(F.count("*").alias("n")).collect()}
    assert got == {("algebra", "mona"): 2, ("music", "ole"): 1, (None, None): 1}


def test_directory_copy_and_write_refuses_existing(spark, text_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("copy") / "out")
    lines = with_min_splits(read_text(spark, str(text_dir)), 5)
    assert lines.rdd.getNumPartitions() >= 5
    write_text(lines, out)
    assert sorted(_lines_of(out)) == sorted(r.value for r in read_text(spark, str(text_dir)).collect())
    assert len(_lines_of(out)) == 12
    with pytest.raises(AnalysisException):
        write_text(lines, out)


def test_select_files_by_glob(spark):
    lines = spark.createDataFrame(
        [("in/word1.txt", "a"), ("in/words/word2.txt", "b"), ("in/wordlist_1.txt", "c"), ("in/word3.md", "d")], "path string, value string"
    )
    assert sorted(r.value for r in select_files(lines, "in/word*.txt").collect()) == ["a", "c"]


def test_write_records_format(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("rec") / "out")
    df = spark.createDataFrame([("scala", 33), (None, 1), ("a b", None)], "k string, v int")
    write_records(df, out)
    assert sorted(_lines_of(out)) == ["(a b,null)", "(null,1)", "(scala,33)"]


def test_repartition_and_coalesce_layout(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("layout")
    df = from_values(spark, list(range(1, 7)), num_slices=2)
    three = repartition_rows(df, 3)
    assert three.rdd.getNumPartitions() == 3
    write_text(three.select(F.col("v").cast("string").alias("value")), str(base / "three"))
    parts = glob.glob(str(base / "three" / "part-*"))
    assert len(parts) == 3
    assert sorted(int(x) for x in _lines_of(base / "three")) == [1, 2, 3, 4, 5, 6]
    many = df.repartition(4)
    two = coalesce_rows(many, 2)
    assert two.rdd.getNumPartitions() == 2
    plan = two._jdf.queryExecution().executedPlan().toString()
    assert "Coalesce 2" in plan and "RoundRobinPartitioning(2)" not in plan
    assert coalesce_rows(df, 10).rdd.getNumPartitions() <= df.rdd.getNumPartitions()


def test_kept_releases_the_cache(spark):
    df = from_values(spark, [1, 2, 3]).withColumn("w", F.col("v") * 2)
    with kept(df, "disk") as k:
        assert k.storageLevel.useDisk and not k.storageLevel.useMemory
        assert k.count() == 3
    assert not df.storageLevel.useDisk and not df.storageLevel.useMemory
    with kept(df, "memory") as k:
        assert k.storageLevel.useMemory and not k.storageLevel.useDisk
    assert not df.is_cached


def test_checkpoint_writes_to_the_configured_folder(spark):
    before = set(glob.glob(f"{checkpoint_dir(spark)}/**/rdd-*", recursive=True))
    saved = checkpointed(from_values(spark, [1, 2, 3, 6]).filter(F.col("v") > 1))
    after = set(glob.glob(f"{checkpoint_dir(spark)}/**/rdd-*", recursive=True))
    assert after - before
    assert sorted(r.v for r in saved.collect()) == [2, 3, 6]


def test_foreach_partition_runs_once_per_partition(spark, tmp_path_factory):
    out = tmp_path_factory.mktemp("side")
    df = from_values(spark, [1, 2, 3, 4], num_slices=2).repartitionByRange(2, "pos")

    def touch(rows):
        rows = list(rows)
        if rows:
            (out / f"p{min(r.pos for r in rows)}").write_text(str(len(rows)))

    foreach_partition(df, touch)
    assert sorted(os.listdir(out)) == ["p0", "p2"]


def _run_folders(spark, job):
    return sorted(glob.glob(f"{work_root(spark)}/{job}-*"))


def test_word_count_writes_three_equal_folders(spark, odd):
    counts = words.word_count(spark, odd)
    run = _run_folders(spark, "word_count")[-1]
    first, second, third = (sorted(_lines_of(f"{run}/{n}")) for n in ("first", "second", "third"))
    assert first == second == third
    assert len(first) == counts.count()
    assert not counts.is_cached


def test_clean_lines_writes_two_equal_folders(spark, odd):
    kept_rows = userdays.clean_lines(spark, odd)
    run = _run_folders(spark, "clean_lines")[-1]
    a, b = (_lines_of(f"{run}/{n}") for n in ("first", "second"))
    assert sorted(a) == sorted(b)
    assert len(a) == kept_rows.count()


def test_ingest_report_and_tables(spark, odd):
    table, report = userdays.user_days_ingest_report(spark, odd)
    total = spark.read.parquet(f"{odd}/user_day_lines.parquet").count()
    quarantine = spark.read.parquet(report["quarantine_table"])
    assert report["valid"] + report["invalid"] == total
    assert quarantine.count() == report["invalid"]
    assert table.count() == report["valid"] - report["duplicates"]


def test_repartition_job_writes_three_files(spark, odd):
    integers.repartition_rows(spark, odd)
    run = _run_folders(spark, "repartition_rows")[-1]
    sizes = [os.path.getsize(p) for p in glob.glob(f"{run}/out/part-*")]
    assert len(sizes) == 3
    assert max(sizes) < 1.2 * min(sizes)


def test_coalesce_job_writes_at_most_two_files(spark, odd):
    integers.coalesce_rows(spark, odd)
    run = _run_folders(spark, "coalesce_rows")[-1]
    assert 1 <= len(glob.glob(f"{run}/out/part-*")) <= 2


def test_group_by_key_job_writes_four_partitions(spark, odd):
    keyed.group_by_key(spark, odd)
    run = _run_folders(spark, "group_by_key")[-1]
    assert len(glob.glob(f"{run}/out/part-*")) <= 4
    lines = _lines_of(f"{run}/out")
    assert len(lines) == spark.read.parquet(f"{odd}/pairs_a.parquet").select("k").distinct().count()


def test_foreach_partition_job_summaries_cover_every_row(spark, odd):
    summaries = integers.foreach_partition(spark, odd)
    assert summaries.agg(F.sum("rows")).first()[0] == spark.read.parquet(f"{odd}/ints_a.parquet").count()


def test_rows_in_order_streams_every_row(spark):
    from keyline.sources import rows_in_order

    df = from_values(spark, [5, 3, 9, 1], num_slices=2).select("pos", "v").repartition(3)
    assert [r.v for r in rows_in_order(df, "v")] == [1, 3, 5, 9]


def test_text_files_become_a_line_table_with_exact_line_numbers(spark, tmp_path):
    from keyline.sources import read_text_lines

    folder = tmp_path / "logs"
    folder.mkdir()
    # made-up log files: long enough to be read as several blocks each
    expected = {}
    for f in range(3):
        lines = [f"http://c{f}.site.example/t{i % 17}" + ("" if i % 5 else "?ref=" + "x" * (i % 40)) for i in range(3000)]
        lines[7] = ""
        text = "\n".join(lines)
        (folder / f"access-{f}.log").write_text(text)
        expected[f"access-{f}.log"] = lines
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        table = read_text_lines(spark, str(folder))
        assert table.rdd.getNumPartitions() > 3
        got = table.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == sum(len(v) for v in expected.values())
    for row in got:
        assert expected[row.path.rsplit("/", 1)[1]][row.line_no] == row.value


def test_line_table_of_crlf_files_without_final_newline(spark, tmp_path):
    from keyline.sources import read_text_lines

    # made-up user/day file with Windows line endings and no newline at the end
    (tmp_path / "user_info.txt").write_bytes(b"amy,2018-03-01\r\namy,2018-03-02\r\n\r\nben,2018-03-04")
    got = sorted((r.line_no, r.value) for r in read_text_lines(spark, str(tmp_path)).collect())
    assert got == [(0, "amy,2018-03-01"), (1, "amy,2018-03-02"), (2, ""), (3, "ben,2018-03-04")]
