"""Entry points that run several jobs in sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hiresight.plans import batch
from hiresight.runtime import run_dir

REPORT_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("output", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def batch_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the batch report jobs one after another: short titles, the location
    catalog, the keyword ranking and jobs per agency, each written as CSV
    under one report folder.  Returns one row per job with its output folder
    and row count."""
    root = out_dir or run_dir(spark, "batch_report")
    steps = [
        ("short_titles", batch.short_titles),
        ("location_catalog", batch.location_catalog),
        ("keyword_ranking", batch.keyword_ranking),
        ("agency_job_counts", batch.agency_job_counts),
    ]
    summary = []
    for name, job in steps:
        path = f"{root}/{name}"
        result = job(spark, base_dir, out_dir=path)
        summary.append((name, path, result.count()))
        result.unpersist()
    return spark.createDataFrame(summary, REPORT_SCHEMA)
