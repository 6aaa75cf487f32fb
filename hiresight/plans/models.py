"""Model jobs: remote-flag classifier, salary estimator and topic clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.operators import models
from hiresight.sources.tables import read_table


def remote_flag_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether a posting allows remote work, learned from its title and
    description on flagged postings; every posting scored."""
    postings = read_table(spark, base_dir, "job_postings").select(
        "job_id", "title", "description", "remote_allowed")
    return models.remote_flag_model(postings)


def salary_estimate_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """A posting's yearly salary estimated from title, location, experience
    level and skills; every posting scored."""
    postings = read_table(spark, base_dir, "job_postings").select(
        "job_id", "title", "location", "formatted_experience_level", "skills_desc",
        "max_salary", "med_salary", "min_salary", "pay_period", "currency")
    return models.salary_estimate_model(postings)


def posting_topic_clusters(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """Descriptions of the main postings and online announcements clustered
    into ``k`` topics."""
    main = read_table(spark, base_dir, "job_postings").dropDuplicates(["job_id"]).select(
        F.lit("job_postings").alias("source"), F.col("job_id").cast("string").alias("posting_id"),
        F.col("description").alias("text"))
    online = read_table(spark, base_dir, "online_jobs").select(
        F.lit("online_jobs").alias("source"),
        F.sha2(F.col("jobpost"), 256).alias("posting_id"),
        F.col("JobDescription").alias("text")).dropDuplicates(["posting_id"])
    return models.topic_clusters(main.unionByName(online), k=k)
