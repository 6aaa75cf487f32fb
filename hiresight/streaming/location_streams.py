"""Streaming jobs over the locations topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hiresight.sinks.keyed import KeyedTable
from hiresight.streaming.runner import start


def message_text(value: str | Column = "value") -> Column:
    """A message value decoded as UTF-8, exactly as sent."""
    return (F.col(value) if isinstance(value, str) else value).cast("string")


def message_location(value: str | Column = "value") -> Column:
    """The location a message names.  A value starting with ``{`` is read as a
    JSON object and its ``location`` field taken (null if invalid or absent);
    any other value is the location itself, untrimmed."""
    text = message_text(value)
    parsed = F.from_json(text, "location string")["location"]
    return F.when(F.substring(text, 1, 1) == "{", parsed).otherwise(text)


def location_mentions(messages: DataFrame) -> DataFrame:
    """Running count and latest processing time per location.

    Works on a stream (stateful aggregation, update mode) and on a batch
    alike.  The stamp is taken before the aggregation, so it is the time of
    the micro-batch that last saw the location.
    """
    located = messages.select(message_location().alias("location"), F.current_timestamp().alias("seen"))
    return located.groupBy("location").agg(
        F.count(F.lit(1)).alias("mentioned_times"), F.max("seen").alias("last_mentioned"))


def upsert_location_counts(messages: DataFrame, table: KeyedTable, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Upsert the changed running totals of every micro-batch into the live
    location table; null and empty locations are never written."""
    counts = location_mentions(messages)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, version=batch_id + 1)

    return start(counts.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint, trigger)


def new_locations(messages: DataFrame, known: DataFrame) -> DataFrame:
    """Streamed values not in the known list, each emitted once.

    The known list joins as the static side of a stream-static anti join;
    Spark broadcasts it only when its statistics say it is small.  Only new
    values enter the deduplication state.
    """
    streamed = messages.select(message_text().alias("location")).where(F.col("location").isNotNull())
    unknown = streamed.join(known.select("location").where(F.col("location").isNotNull()).distinct(),
                            "location", "left_anti")
    return unknown.dropDuplicates(["location"])
