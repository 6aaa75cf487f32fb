"""Remote-work counts and shares.

Two encodings of the remote flag exist: the text ``1.0`` (the numeric export)
and ``true`` in any letter case (the boolean export).  They are kept apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.functions.parse import parse_boolean


def is_remote_numeric(c: str | Column = "remote_allowed") -> Column:
    """The flag is exactly the text ``1.0``; never null."""
    c = F.col(c) if isinstance(c, str) else c
    return c.eqNullSafe("1.0")


def filter_remote(df: DataFrame, encoding: str = "numeric", column: str = "remote_allowed") -> DataFrame:
    """Keep remote postings: ``numeric`` (``1.0``), ``boolean`` (``true``) or ``any``."""
    numeric = is_remote_numeric(column)
    boolean = parse_boolean(column)
    pred = {"numeric": numeric, "boolean": boolean, "any": numeric | boolean}[encoding]
    return df.where(pred)


def remote_count(postings: DataFrame) -> DataFrame:
    """One row, ``remote_count``: rows whose flag is ``1.0`` (0 for no rows)."""
    return postings.agg(F.count_if(is_remote_numeric()).cast("bigint").alias("remote_count"))


def remote_count_boolean(postings: DataFrame) -> DataFrame:
    """``key = 'remote'`` with the number of rows whose flag reads ``true``;
    no row at all when none match, as a map-reduce counter emits nothing."""
    return (postings.where(parse_boolean("remote_allowed"))
            .groupBy(F.lit("remote").alias("key"))
            .agg(F.count(F.lit(1)).alias("count")))


def remote_share(postings: DataFrame) -> DataFrame:
    """Remote postings, all postings and their ratio (null for no rows)."""
    out = postings.agg(
        F.count_if(is_remote_numeric()).cast("bigint").alias("remote_count"),
        F.count(F.lit(1)).alias("total"),
    )
    return out.withColumn("remote_share", F.try_divide(F.col("remote_count").cast("double"), F.col("total")))


def remote_share_by_company(postings: DataFrame) -> DataFrame:
    """Per company id: all rows, remote rows and the remote share."""
    out = postings.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_remote_numeric()).cast("bigint").alias("remote_count"),
    )
    return out.withColumn("remote_share", F.try_divide(F.col("remote_count").cast("double"), F.col("total")))
