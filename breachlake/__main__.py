"""Run one job from the command line, for example with spark-submit.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/breachlake \\
        -m breachlake most_targeted_sectors /data/breaches --out /reports/sectors

    spark-submit ... -m breachlake incident_table_load /data/breaches --table breaches
    spark-submit ... -m breachlake most_targeted_sectors table:breaches

Without ``--out`` the first rows are printed. ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from breachlake.plans import account_jobs, incident_jobs, learning_jobs, stream_jobs

HELPERS = {"feed_path", "raw_feed", "incidents", "incident_rows", "table", "changed_accounts", "table_stream", "earlier_epochs"}


def jobs() -> dict:
    found = {}
    for module in (incident_jobs, account_jobs, stream_jobs, learning_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in HELPERS:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="breachlake", description="Run a breachlake job over a data folder.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables as Parquet, or table:<name> for incidents loaded before")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--state", help="folder in which a streaming job or an account batch keeps its result and progress between runs")
    parser.add_argument("--table", help="name of the table that a load fills")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder")
    given = {name: value for name, value in (("state_dir", args.state), ("table", args.table)) if value}
    for name in given.keys() - inspect.signature(available[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no --{name.removesuffix('_dir')}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"breachlake-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir, **given)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
