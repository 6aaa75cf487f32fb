"""Cross-layout views of the five posting tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.functions.text import normalise_title
from hiresight.schemas import LAYOUTS


def unified_postings(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per posting of every layout: source, title, company, location.

    Values are copied unchanged; an integer company id becomes plain decimal
    text and a layout without the column gives null.
    """
    frames = []
    for name, df in tables.items():
        layout = LAYOUTS[name]

        def pick(role: str):
            col = layout[role]
            return (F.col(col).cast("string") if col else F.lit(None).cast("string")).alias(role)

        frames.append(df.select(F.lit(name).alias("source"), pick("title"), pick("company"), pick("location")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def role_mentions_all(unified: DataFrame) -> DataFrame:
    """Postings per normalised title over all layouts, and how many layouts
    contributed.  Partial aggregation per (title, source) runs before the
    shuffle, so the set of sources per title never exceeds the layout count."""
    t = normalise_title("title")
    titled = unified.select(t.alias("title"), "source").where(
        F.col("title").isNotNull() & (F.col("title") != ""))
    per_source = titled.groupBy("title", "source").agg(F.count(F.lit(1)).alias("n"))
    return per_source.groupBy("title").agg(
        F.sum("n").cast("bigint").alias("postings"),
        F.count(F.lit(1)).cast("int").alias("sources"),
    )


def company_mentions(tables: Mapping[str, DataFrame], columns: Mapping[str, str]) -> DataFrame:
    """Postings per exact company name over the given tables; null is a group."""
    frames = [df.select(F.col(columns[n]).alias("company")) for n, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.groupBy("company").agg(F.count(F.lit(1)).alias("count"))
