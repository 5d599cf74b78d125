"""Run one job from the command line.

    python -m tributary JOB SOURCE_DIR [--out PATH] [--format parquet] [--show N]

JOB is the name of a job function in ``tributary.plans`` (for example
``product_leaderboard``); SOURCE_DIR holds the input tables. Without
``--out`` the first N rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tributary.plans import cards, devices, edits, fleet, orders, retail, telemetry

FAMILIES = [retail, orders, cards, telemetry, devices, edits, fleet]


def find_job(name: str):
    for module in FAMILIES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tributary", description="Run one job over a folder of tables.")
    parser.add_argument("job")
    parser.add_argument("source_dir")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format with --out")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tributary {args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
