"""Run one job from the command line.

    python -m payrisk JOB FOLDER [OUTPUT]

``FOLDER`` holds the input tables as Parquet. With ``OUTPUT`` the job's rows
are written there as Parquet, in a folder that must not exist yet; without it
the first rows are printed. Session settings come from ``spark-submit`` or the
environment; ``python -m payrisk --list`` names every job.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from payrisk.jobs.registry import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="payrisk", description="Run a payment-default job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder of input Parquet tables")
    parser.add_argument("output", nargs="?", help="new Parquet folder for the job's rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.folder:
        parser.error(f"give a job name (one of --list) and an input folder; got {args.job!r}")
    spark = SparkSession.builder.appName(f"payrisk-{args.job}").getOrCreate()
    rows = JOBS[args.job](spark, args.folder)
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
