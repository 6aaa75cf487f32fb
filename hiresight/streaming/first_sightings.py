"""Values of a stream the first time they appear, in memory that does not grow.

A Bloom filter stands for the values seen so far.  It is a table of blocks with
256 bits each; a value has one block and eight bits in it.  A micro-batch reads
only the blocks of its own values and adds their bits.  A value seen before is
never reported again.  A new one is missed if others have set all its bits,
which befalls fewer than one in a thousand while there are at most sixteen
values a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hiresight.functions.text import replace_newlines
from hiresight.runtime import stored
from hiresight.sinks.keyed import SummaryTable
from hiresight.streaming.runner import start

#: 128 MiB of bits, for 67 million values.
BLOCKS = 1 << 22
WORDS = [f"bits{i}" for i in range(4)]


def seen_values(spark: SparkSession, path: str) -> SummaryTable:
    """The filter's blocks; bits of several writes are joined on reading."""
    schema = T.StructType.fromDDL(", ".join(["block long", *[f"{w} long" for w in WORDS]]))
    return SummaryTable(spark, path, schema, {w: F.bit_or for w in WORDS})


def _bits(value: Column, word: int) -> Column:
    """Two of the 64 bits of a word."""
    places = F.xxhash64(value, F.lit(word + 1))
    one = F.lit(1).cast("long")
    return F.call_function("shiftleft", one, F.pmod(places, F.lit(64)).cast("int")).bitwiseOR(
        F.call_function("shiftleft", one, F.pmod(F.shiftrightunsigned(places, 32), F.lit(64)).cast("int")))


def new_values(batch: DataFrame, seen: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """The distinct values (column ``value``) that the blocks ``seen`` do not hold, each with its block and bits."""
    own = batch.select("value").distinct().select(
        "value", F.pmod(F.xxhash64("value"), F.lit(blocks)).alias("block"), *[_bits(F.col("value"), i).alias(w) for i, w in enumerate(WORDS)])
    known = seen.select("block", *[F.col(w).alias(f"seen_{w}") for w in WORDS])
    held = F.lit(True)
    for w in WORDS:
        held = held & (F.col(f"seen_{w}").bitwiseAND(F.col(w)) == F.col(w))
    return own.join(known, "block", "left").where(~F.coalesce(held, F.lit(False))).select("value", "block", *WORDS)


def follow_new_values(values: DataFrame, column: str, path: str, seen: SummaryTable, checkpoint: str,
                      blocks: int = BLOCKS, trigger: dict | None = None) -> StreamingQuery:
    """Write each non-null value of ``column`` to a text folder when it first appears, line breaks replaced by spaces.

    Every micro-batch has a folder of its own under ``path``; a replayed batch
    finds the filter as it was before and writes the same values.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = stored(batch.where(F.col(column).isNotNull()).select(replace_newlines(column).alias("value")).distinct(), "batch-values")
        touched = lines.select(F.pmod(F.xxhash64("value"), F.lit(blocks)).alias("block")).distinct()
        found = stored(new_values(lines, seen.current(batch_id + 1, touched), blocks), "new-values")
        found.select("value").write.mode("overwrite").text(f"{path}/batch={batch_id:012d}")
        seen.add(found.select("block", *WORDS), batch_id + 1)

    return start(values.writeStream.foreachBatch(write_batch), checkpoint, trigger)
