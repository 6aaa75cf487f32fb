"""Word counts over streams of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hiresight.functions.text import split_on_space, split_on_space_trailing_dropped
from hiresight.sinks.keyed import KeyedTable
from hiresight.streaming.runner import start


def cumulative_word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Running count of space-separated tokens (trailing empty tokens dropped,
    null gives none).  Stateful: complete mode re-emits the whole table."""
    words = lines.select(F.explode(split_on_space_trailing_dropped(F.col(column))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def write_complete_table(counts: DataFrame, table: KeyedTable, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """After every micro-batch, commit the complete table as a new version."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.replace(batch, batch_id + 1)

    return start(counts.writeStream.outputMode("complete").foreachBatch(write_batch), checkpoint, trigger)


def batch_word_count(batch: DataFrame, column: str = "value") -> DataFrame:
    """Word count of one micro-batch: split at single spaces, empty tokens
    counted, null lines ignored."""
    words = batch.where(F.col(column).isNotNull()).select(F.explode(split_on_space(F.col(column))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def micro_batch_word_counts(lines: DataFrame, out_dir: str, checkpoint: str, column: str = "value",
                            trigger: dict | None = None) -> StreamingQuery:
    """Word counts within each micro-batch, no state carried between batches.
    Each batch overwrites its own ``batch_id`` folder, so a replay is harmless."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_word_count(batch, column).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return start(lines.writeStream.foreachBatch(write_batch), checkpoint,
                 trigger or {"processingTime": "1 second"})
