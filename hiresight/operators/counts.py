"""Grouped counts over posting tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "count") -> DataFrame:
    """Rows per distinct key; a null key is a group of its own.

    One hash aggregation: partial counts per task, then one shuffle of at most
    one row per key and task, so a hot key costs nothing extra.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def jobs_per_company(postings: DataFrame, column: str = "company_id") -> DataFrame:
    """Postings per company id (or any company column)."""
    return count_by(postings.select(column), column)


def jobs_per_role(postings: DataFrame, column: str = "title") -> DataFrame:
    """Postings per exact job title."""
    return count_by(postings.select(F.col(column).alias("title")), "title")


def jobs_per_location(postings: DataFrame, column: str = "location") -> DataFrame:
    """Postings per exact location."""
    return count_by(postings.select(F.col(column).alias("location")), "location")


def company_location_counts(postings: DataFrame) -> DataFrame:
    """Postings per company id and location pair."""
    return count_by(postings.select("company_id", "location"), ["company_id", "location"], "postings")


def agency_open_positions(city_jobs: DataFrame) -> DataFrame:
    """Jobs and open positions per agency.

    A job is a distinct (agency, job_id); its internal, external and repeated
    rows count once, with the largest number of positions among them.  Two
    aggregations, both with partial aggregation before their shuffle.
    """
    jobs = (city_jobs.groupBy("agency", "job_id")
            .agg(F.max("number_of_positions").alias("positions")))
    return jobs.groupBy("agency").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sum("positions").cast("bigint").alias("positions"),
    )


def workplace_share_by_category(merged: DataFrame) -> DataFrame:
    """Remote, hybrid, on-site and unknown postings per category, with the
    remote share."""
    w = F.col("Workplace")
    counts = merged.groupBy("Category").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(w == "Remote").alias("remote"),
        F.count_if(w == "Hybrid").alias("hybrid"),
        F.count_if(w == "On-site").alias("onsite"),
        F.count_if(w.isNull() | ~w.isin("Remote", "Hybrid", "On-site")).alias("unknown"),
    )
    return counts.withColumn("remote_share", F.try_divide(F.col("remote").cast("double"), F.col("postings")))


def _days(start: str, end: str):
    """Days from ``start`` to ``end`` as a fraction; null if either is null."""
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / 86_400_000_000.0


def posting_freshness(postings: DataFrame) -> DataFrame:
    """How long postings stay open, per work type.

    Copies of a job (equal ``job_id``) count once.  Per
    ``formatted_work_type`` (null is a group): postings, relisted (listed
    later than first listed), mean days from listing to expiry, and closed
    postings with their mean days from listing to closing.
    """
    jobs = postings.dropDuplicates(["job_id"])
    return jobs.groupBy("formatted_work_type").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("listed_time") > F.col("original_listed_time")).cast("bigint").alias("relisted"),
        F.avg(_days("listed_time", "expiry")).alias("avg_days_to_expiry"),
        F.count("closed_time").alias("closed"),
        F.avg(_days("listed_time", "closed_time")).alias("avg_days_to_close"),
    )


def sponsored_share_by_domain(postings: DataFrame) -> DataFrame:
    """Per posting domain (null is a group), copies counted once: postings,
    sponsored share, and mean applies and views per posting."""
    jobs = postings.dropDuplicates(["job_id"])
    out = jobs.groupBy("posting_domain").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("sponsored") == 1).cast("bigint").alias("sponsored"),
        F.avg("applies").alias("avg_applies"),
        F.avg("views").alias("avg_views"),
    )
    return out.withColumn("sponsored_share", F.col("sponsored") / F.col("postings"))
