"""Column selection and whole-table transforms."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Pick and rename columns; source names match regardless of letter case,
    as Spark resolves them."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose ``column`` is null."""
    return df.where(F.col(column).isNotNull())


def uppercase_all(df: DataFrame) -> DataFrame:
    """Every column as upper-cased text under its own name, in order.
    Numbers become plain decimal text and booleans ``TRUE``/``FALSE``."""
    return df.select(*[F.upper(F.col(f"`{c}`").cast("string")).alias(c) for c in df.columns])
