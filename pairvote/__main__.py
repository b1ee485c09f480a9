"""Run one job over a folder of vote tables from the command line.

    python -m pairvote --list
    python -m pairvote JOB FOLDER [--out PATH] [--show N]

With ``--out`` the result is written as Parquet to PATH; otherwise its first N rows
(20 by default) are shown. The session is stopped at the end.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from pairvote.plans import analytics, building_blocks, models, reports, write_jobs

MODULES = (reports, analytics, models, write_jobs, building_blocks)


def jobs() -> dict:
    """Every job of the form ``name(spark, folder, ...)`` in the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m pairvote", description="Run one vote-report job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding pair_votes.parquet and the other tables")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    return parser


def run(spark: SparkSession, argv) -> int:
    """Run the command line ``argv`` in ``spark``; returns the exit status."""
    args = _parser().parse_args(argv)
    known = jobs()
    if args.list:
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.folder:
        print(f"unknown job or missing folder; known jobs: {', '.join(sorted(known))}", file=sys.stderr)
        return 2
    result = known[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


def main(argv=None) -> int:
    spark = SparkSession.builder.appName("pairvote").getOrCreate()
    try:
        return run(spark, sys.argv[1:] if argv is None else argv)
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
