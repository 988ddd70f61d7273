"""Command line: run a ready-made job over a data folder.

    python -m keyline list
    python -m keyline run words.word_count /data/lines --out /results/word_count
    spark-submit --py-files keyline.zip keyline/__main__.py run keyed.join_full /data/pairs --out /results/jf

``run`` builds (or joins) a Spark session, runs ``keyline.plans.<module>.<job>(spark, data_dir)``
and writes the result as Parquet to ``--out`` (a new folder), or prints the first rows;
``--explain`` prints the formatted physical plan first.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ["words", "urls", "userdays", "keyed", "integers", "fields", "reuse", "events"]


def _jobs() -> dict:
    jobs = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"keyline.plans.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[f"{name}.{attr}"] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="keyline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", help="module.job, as printed by 'list'")
    run.add_argument("data_dir", help="folder holding the <table>.parquet inputs")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--explain", action="store_true", help="print the formatted physical plan first")
    run.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return 0

    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m keyline list'")
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"keyline {args.job}")
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.explain:
        result.explain("formatted")
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
