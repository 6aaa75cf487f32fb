"""Run one job from the command line.

    spark-submit -m hiresight JOB BASE_DIR [--rows N]
    python -m hiresight JOB BASE_DIR [--rows N]

JOB is the name of a job in ``hiresight.plans`` (for example
``location_mentions`` or ``live_feed_flow``); BASE_DIR holds the tables.
The session comes from the environment (``spark-submit`` options or
``spark-defaults.conf``); set ``spark.checkpoint.dir`` to a shared folder on
a cluster.  The first N result rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from hiresight.plans import batch, feed, history, live, models, report

MODULES = [batch, feed, history, live, models, report]


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and not name.isupper():
            return job
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hiresight", description="Run one hiresight job.")
    parser.add_argument("job")
    parser.add_argument("base_dir")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None:
        parser.error(f"unknown job {args.job!r}")
    spark = SparkSession.builder.appName(f"hiresight-{args.job}").getOrCreate()
    job(spark, args.base_dir).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
