"""As-of joins, overlaps, sessions and repeatable loads against brute force. All rows are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from keyline.operators.moments import as_of_join, overlap_join, sessions
from keyline.plans import urls
from keyline.sources.versions import VersionedTable
from keyline.streaming import text_streams

START = datetime(2024, 2, 28, 23, 50)


@pytest.mark.parametrize("parts", [1, 13])
def test_as_of_join_carries_rows_across_tasks(spark, parts):
    """One key has most rows and its points of reference stand far apart, so whole parts hold none."""
    rng = random.Random(parts)
    left = [(rng.choice(["hot"] * 8 + ["a", "b", None]), rng.choice([None, *range(200)]), i) for i in range(600)]
    right = [(k, t, tie) for k, t in [("hot", 3), ("hot", 90), ("b", 50), (None, 1), ("hot", None), ("b", 50), ("c", 2)] for tie in (1, 2)]
    l, r = spark.createDataFrame(left, "k string, t int, i int"), spark.createDataFrame(right, "k string, t int, tie int")
    before = {c: spark.conf.get(c) for c in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = {row["i"]: row["match"] and tuple(row["match"]) for row in as_of_join(l, r, "k", "t", "tie").collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for k, t, i in left:
        earlier = [p for p in right if k is not None and t is not None and p[0] == k and p[1] is not None and p[1] <= t]
        assert found[i] == max(earlier, key=lambda p: p[1:], default=None)
    assert len(found) == len(left)


def test_overlaps_match_brute_force(spark):
    rng = random.Random(2)

    def spans(n: int) -> list[tuple]:
        out = []
        for i in range(n):
            start = rng.randrange(-3000, 3000)
            out.append((i, rng.choice(["hot", "hot", "x", None]), start, start + rng.choice([0, 1, 5, 63, 64, 900, 5000])))
        return [*out, (n, "hot", None, 4), (n + 1, "hot", 4, None)]

    left, right = spans(150), spans(120)
    names = "i int, k string, s long, e long"
    pairs = overlap_join(spark.createDataFrame(left, names), spark.createDataFrame(right, names), "k", "s", "e")
    found = sorted((r["left"]["i"], r["right"]["i"]) for r in pairs.collect())
    whole = [[r for r in side if None not in r] for side in (left, right)]
    assert found == sorted((a[0], b[0]) for a in whole[0] for b in whole[1] if a[1] == b[1] and a[2] <= b[3] and b[2] <= a[3])


def plain_sessions(events: list[tuple]) -> set[tuple]:
    out: list[list] = []
    for user, at in sorted(e for e in events if None not in e):
        if out and out[-1][0] == user and at <= out[-1][2] + timedelta(minutes=30):
            out[-1][2:] = [at, out[-1][3] + 1]
        else:
            out.append([user, at, at, 1])
    return {tuple(s) for s in out}


def test_sessions_of_a_table_and_of_a_stream(spark, tmp_path):
    """Late events join sessions that were apart; the stream's table stays one version or two."""
    rng = random.Random(3)
    events = [(rng.choice([1, 1, 2, None]), START + timedelta(minutes=rng.choice([10, 15, 30]) * rng.randrange(200))) for _ in range(300)]
    events += [(3, START), (3, START + timedelta(minutes=30)), (3, START + timedelta(minutes=60, microseconds=1)), (2, None)]
    df = spark.createDataFrame(events, "user_id long, ts timestamp_ntz")
    assert {tuple(r) for r in sessions(df, "user_id", "ts").collect()} == plain_sessions(events)

    source, checkpoint, table = (str(tmp_path / name) for name in ("in", "checkpoint", "table"))
    rng.shuffle(events)
    for wave in range(3):
        for part in range(2):
            spark.createDataFrame(events[wave * 2 + part :: 6], df.schema).coalesce(1).write.parquet(f"{source}/{wave}{part}")
        text_streams.start_user_sessions(spark, f"{source}/*", checkpoint, table, max_files_per_trigger=1).awaitTermination()
    found = text_streams.current_counts(spark, table, ["user_id"], ["started_at", "ended_at", "n_events"])
    assert {tuple(r) for r in found.collect()} == plain_sessions(events)
    assert len(VersionedTable(spark, table).versions()) <= 2 * 3  # two from each run, not one from each batch


def test_versions_count_once_they_are_finished(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    assert table.latest() is None and table.versions() == []
    for number in (1, 2, 10, 10):
        table.write(spark.range(number), number)
    (tmp_path / "table" / "version=000000000011-cut").mkdir()  # what an interrupted write leaves
    assert table.latest().count() == 10 and table.latest(before=10).count() == 2
    table.drop_replaced(keep=1)
    assert [number for number, _ in VersionedTable(spark, table.path).versions()] == [10]


def test_loading_the_access_log_again_adds_nothing(spark, tmp_path):
    rows = [("a.log", 0, "http://x.site/t"), ("a.log", 1, "nothing"), ("a.log", 0, "http://x.site/t"), ("b.log", 0, "http://y.site/u")]
    lines = spark.createDataFrame(rows, "path string, line_no long, value string")
    table = VersionedTable(spark, str(tmp_path / "log"))
    assert urls.load_access_lines(lines.filter("false"), table) == {"loaded": 0, "quarantined": 0, "resent": 0, "known": 0}
    assert urls.load_access_lines(lines.filter("path = 'a.log'"), table) == {"loaded": 1, "quarantined": 1, "resent": 1, "known": 0}
    assert urls.load_access_lines(lines, table) == {"loaded": 1, "quarantined": 0, "resent": 1, "known": 2}
    held = sorted(map(tuple, table.everything(urls.ACCESS_TABLE).collect()))
    assert held == [("a.log", 0, "x", "t", None, "loaded"), ("a.log", 1, None, None, "nothing", "quarantined"), ("b.log", 0, "y", "u", None, "loaded")]
    assert urls.load_access_lines(lines, table) == {"loaded": 0, "quarantined": 0, "resent": 1, "known": 3}
    assert sorted(map(tuple, table.everything(urls.ACCESS_TABLE).collect())) == held


def test_a_long_access_log_is_loaded_by_many_tasks(spark, tmp_path, monkeypatch):
    """Each task writes its own file, so the files show how many lines a task had."""
    monkeypatch.setattr(urls, "LINES_PER_TASK", 50, raising=False)
    lines = spark.range(1000).select(F.lit("a.log").alias("path"), F.col("id").alias("line_no"), F.lit("http://x.site/t").alias("value"))
    table = VersionedTable(spark, str(tmp_path / "log"))
    assert urls.load_access_lines(lines.unionAll(lines), table) == {"loaded": 1000, "quarantined": 0, "resent": 1000, "known": 0}
    by_task = table.everything(urls.ACCESS_TABLE).groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in by_task) == 1000 and max(r["count"] for r in by_task) <= 100
    assert urls.load_access_lines(lines.limit(10), table) == {"loaded": 0, "quarantined": 0, "resent": 0, "known": 10}


def test_access_log_summary_is_close(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW access_lines AS SELECT * FROM read_parquet('{sf001}/access_lines.parquet')")
    exact = {row[:2]: row[2:] for row in con.execute(urls.EXACT_ACCESS_LOG_SUMMARY).fetchall()}
    found = {(r["folder"], r["course"]): (r["lines"], r["teachers"]) for r in urls.access_log_summary(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    assert all(lines == exact[k][0] and abs(n - exact[k][1]) <= 0.05 * exact[k][1] for k, (lines, n) in found.items())
