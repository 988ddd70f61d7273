"""Jobs give whole, exact results when tasks fail and are retried.

Runs in a separate Spark application that allows task retries (``local[2,3]``); a pass-through
function fails the first attempt of some tasks, so their partitions are computed twice.
"""

from __future__ import annotations

import json
import os
import subprocess
import sys
import textwrap
from pathlib import Path

REPO = Path(__file__).resolve().parents[1]

SCRIPT = textwrap.dedent(
    """
    import json, os, sys, tempfile
    sys.path.insert(0, sys.argv[1])
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, functions as F
    from keyline.operators import keyed_join, foreach_partition_batches, fold_by_key

    scratch = tempfile.mkdtemp(prefix="retry-", dir="/tmp")
    spark = (SparkSession.builder.master("local[2,3]").config("spark.sql.shuffle.partitions", "4")
             .config("spark.ui.enabled", "false").config("spark.checkpoint.dir", scratch + "/ck").getOrCreate())
    spark.sparkContext.setLogLevel("OFF")

    marks = scratch + "/failed"
    os.makedirs(marks)

    @F.pandas_udf("long")
    def flaky(pos):
        ctx = TaskContext.get()
        if ctx.attemptNumber() == 0 and ctx.partitionId() % 2 == 0:
            open(f"{marks}/{ctx.stageId()}-{ctx.partitionId()}", "w").close()
            raise RuntimeError("injected failure on a first attempt")
        return pos

    data = os.environ["TEST_DATA_DIR"] + "/odd"
    a = spark.read.parquet(data + "/pairs_a.parquet").select("pos", "k", "v").repartition(4)
    a = a.withColumn("pos", flaky("pos")).withColumnRenamed("pos", "pos_a")
    b = spark.read.parquet(data + "/pairs_b.parquet").select(F.col("pos").alias("pos_b"), "k", F.col("v").alias("w"))
    joined = keyed_join(a, b, "k", "full", shares=50)
    out = {"join_rows": joined.count(), "join_pairs": joined.filter("pos_a is not null and pos_b is not null").count()}

    folded = fold_by_key(spark.read.parquet(data + "/pairs_a.parquet").repartition(4).withColumn("v", flaky("v").cast("int")), "k", "v", 10)
    out["fold_total"] = folded.agg(F.sum("v")).first()[0]

    side = scratch + "/side"
    os.makedirs(side)

    def summarize(batches):
        rows = 0
        first = None
        for batch in batches:
            rows += batch.num_rows
            if batch.num_rows:
                low = min(batch.column("pos").to_pylist())
                first = low if first is None else min(first, low)
        if rows:
            with open(f"{side}/{first}.json", "w") as fh:
                fh.write(json.dumps({"rows": rows}))
        ctx = TaskContext.get()
        if ctx.attemptNumber() == 0 and ctx.partitionId() == 1:
            raise RuntimeError("injected failure after the side effect")

    ints = spark.read.parquet(data + "/ints_a.parquet").select("pos").repartition(3)
    foreach_partition_batches(ints, summarize)
    out["side_files"] = len(os.listdir(side))
    out["side_rows"] = sum(json.load(open(f"{side}/{f}"))["rows"] for f in os.listdir(side))
    out["injected"] = len(os.listdir(marks))
    print("RESULT " + json.dumps(out))
    """
)


def test_results_survive_task_retries(tmp_path, odd):
    import duckdb

    script = tmp_path / "retry_job.py"
    script.write_text(SCRIPT)
    run = subprocess.run(
        [sys.executable, str(script), str(REPO)], capture_output=True, text=True, timeout=600, env=dict(os.environ)
    )
    lines = [x for x in run.stdout.splitlines() if x.startswith("RESULT ")]
    assert lines, run.stderr[-3000:]
    got = json.loads(lines[0][len("RESULT "):])

    con = duckdb.connect()
    for t in ("pairs_a", "pairs_b", "ints_a"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    full = con.execute("SELECT count(*) FROM pairs_a a FULL JOIN pairs_b b ON a.k IS NOT DISTINCT FROM b.k").fetchall()[0][0]
    pairs = con.execute("SELECT count(*) FROM pairs_a a JOIN pairs_b b ON a.k IS NOT DISTINCT FROM b.k").fetchall()[0][0]
    fold = con.execute(
        "SELECT sum(t) FROM (SELECT sum(v) + 10 * count(DISTINCT slice) AS t FROM pairs_a WHERE v IS NOT NULL GROUP BY k)"
    ).fetchall()[0][0]
    rows = con.execute("SELECT count(*) FROM ints_a").fetchall()[0][0]
    assert got["injected"] > 0
    assert got["join_rows"] == full
    assert got["join_pairs"] == pairs
    assert got["fold_total"] == fold
    assert got["side_files"] == 3
    assert got["side_rows"] == rows
