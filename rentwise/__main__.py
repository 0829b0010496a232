"""Run one job from the command line.

    python -m rentwise JOB TABLE_FOLDER [--out FOLDER] [--format parquet|csv|json] [--show N]
    spark-submit --py-files rentwise.zip -m rentwise ...   (or a driver script calling main())

Without ``--out`` the first rows are printed.  Jobs that land data themselves
(exports, upserts, the feed landing, the all-reports run) write under
``--out`` and print what they return.  ``--list`` prints the job names.
Under spark-submit the session takes its master and settings from the
submission; otherwise a local session with the recommended settings is built.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rentwise import jobs
from rentwise.session import RECOMMENDED_CONF


def job_names() -> list[str]:
    """Public functions of :mod:`rentwise.jobs` taking (spark, root)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rentwise", description="Run one rental job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding one Parquet file or folder per table")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.root:
        parser.error(f"give a job ({', '.join(job_names())}) and a table folder")

    from pyspark.sql import SparkSession
    builder = SparkSession.builder.appName(f"rentwise-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    job = getattr(jobs, args.job)
    if args.out and "out" in inspect.signature(job).parameters:
        # Jobs that land data write their own output under --out; show what they return.
        job(spark, args.root, out=args.out).show(args.show, truncate=False)
        return 0
    result = job(spark, args.root)
    if args.out and args.format == "csv":
        from rentwise.sources.csv_export import write_csv
        write_csv(result, args.out)
    elif args.out:
        getattr(result.write.mode("overwrite"), args.format)(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
