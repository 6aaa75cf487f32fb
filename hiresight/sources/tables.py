"""Posting tables stored as Parquet, one table per name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``.  Parquet keeps filters and column
    pruning at the scan, so callers select only what they use."""
    return spark.read.parquet(table_path(base_dir, name))
