"""Location and title lists, and location mention counts.

Sources are stacked, never joined: each contributes one aligned column, so
Catalyst pushes filters through the union into every scan and each scan
reads only that column.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.functions.text import text_length


def union_sources(sources: Mapping[str, DataFrame], columns: Mapping[str, str], alias: str,
                  tag: str | None = None) -> DataFrame:
    """Stack one column from several tables under one name, keeping repeats.

    ``columns`` maps each source name to its column.  With ``tag``, a column of
    that name carries the source name.
    """
    frames = []
    for name, df in sources.items():
        cols = [F.col(columns[name]).alias(alias)]
        if tag:
            cols.insert(0, F.lit(name).alias(tag))
        frames.append(df.select(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def short_titles(sources: Mapping[str, DataFrame], columns: Mapping[str, str], below: int = 40) -> DataFrame:
    """Titles shorter than ``below`` code points, untrimmed, repeats kept."""
    titles = union_sources(sources, columns, "title")
    return titles.where(F.col("title").isNotNull() & (text_length("title") < below))


def distinct_values(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Distinct values of one column; null survives once."""
    return df.select(F.col(column).alias(alias or column)).distinct()


def location_catalog(sources: Mapping[str, DataFrame], columns: Mapping[str, str],
                     scope: str = "source") -> DataFrame:
    """Distinct locations.  ``source``: distinct within each source, then
    stacked, so a location appears once per source that has it.  ``global``:
    distinct over all sources.  Either way it is one aggregation over one
    tagged union, not one shuffle per source."""
    if scope == "global":
        return union_sources(sources, columns, "location").distinct()
    if scope != "source":
        raise ValueError("scope must be 'source' or 'global'")
    tagged = union_sources(sources, columns, "location", tag="_source").distinct()
    return tagged.select("location")


def location_mentions(sources: Mapping[str, DataFrame], columns: Mapping[str, str],
                      now: _dt.datetime | Column | None = None) -> DataFrame:
    """Non-null locations with their number of rows over all sources, stamped
    with ``now`` (the caller's run time, or the query's current time)."""
    stamp = now if isinstance(now, Column) else (
        F.current_timestamp() if now is None else F.lit(now).cast("timestamp"))
    locs = union_sources(sources, columns, "location").where(F.col("location").isNotNull())
    return (locs.groupBy("location").agg(F.count(F.lit(1)).alias("mentioned_times"))
            .withColumn("createdat", stamp))


def merge_catalogs(batch: DataFrame, streamed: DataFrame | None) -> DataFrame:
    """Set union of a batch location list and a streamed one; a missing
    streamed list counts as empty."""
    out = batch.select("location")
    if streamed is not None:
        out = out.unionByName(streamed.select("location"))
    return out.distinct()


def combined_location_counts(batch: DataFrame, live: DataFrame) -> DataFrame:
    """Add batch and live location counts under lower-cased keys.

    Keys are lower-cased but not trimmed; null and empty keys are dropped.
    """
    both = batch.select("location", "mentioned_times").unionByName(
        live.select("location", "mentioned_times"))
    key = F.lower("location")
    return (both.where(F.col("location").isNotNull() & (F.col("location") != ""))
            .groupBy(key.alias("location"))
            .agg(F.sum("mentioned_times").cast("bigint").alias("mentioned_times")))
