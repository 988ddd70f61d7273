"""The command-line runner lists jobs and writes a job's result as Parquet."""

from __future__ import annotations

from keyline.__main__ import main


def test_list_names_the_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "words.word_count " in out and "keyed.join_full " in out


def test_run_writes_the_result(spark, odd, tmp_path):
    target = str(tmp_path / "count")
    assert main(["run", "integers.count_rows", odd, "--out", target]) == 0
    assert spark.read.parquet(target).first().n == spark.read.parquet(f"{odd}/ints_a.parquet").count()


def test_explain_prints_the_plan(spark, odd, capsys):
    assert main(["run", "keyed.top_keys", odd, "--explain", "--show", "3"]) == 0
    out = capsys.readouterr().out
    assert "Physical Plan" in out and "TakeOrderedAndProject" in out
