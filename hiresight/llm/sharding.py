"""Reproducible shuffle of a table into equally long shards.

Rows get global numbers in key order.  A keyed Feistel permutation maps each
number to its place in the shuffled order, so the shard and the slot of any
row can be computed from its number alone, without moving the row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.llm.tables import number_rows
from hiresight.sources.tables import read_table

HALF_ROUNDS = 6
WALKS = 16


def feistel_place(number: Column, n_rows: int, seed: int) -> Column:
    """The place of row ``number`` in a permutation of ``0 .. n_rows - 1``.

    The Feistel network works on pairs from ``Z_a x Z_b`` with ``a * b`` just
    over ``n_rows``; a place outside the range is permuted again (cycle
    walking).  Fewer than one place in ``sqrt(n_rows)`` is outside, so sixteen
    walks suffice; should they not, the job fails and gives no wrong place.
    """
    a = max(1, math.isqrt(max(n_rows - 1, 0)) + 1)
    b = max(1, -(-n_rows // a))

    def half_round(pair: Column, step: Column) -> Column:
        left, right = pair["l"], pair["r"]
        return F.when(step % 2 == 0,
                      F.struct(F.pmod(left + F.pmod(F.xxhash64(right, step, F.lit(seed)), F.lit(a)), F.lit(a)).alias("l"),
                               right.alias("r"))
                      ).otherwise(
                      F.struct(left.alias("l"),
                               F.pmod(right + F.pmod(F.xxhash64(left, step, F.lit(seed)), F.lit(b)), F.lit(b)).alias("r")))

    def permuted(place: Column) -> Column:
        start = F.struct(F.floor(place / F.lit(b)).alias("l"), F.pmod(place, F.lit(b)).alias("r"))
        if n_rows > 1 << 50:
            raise ValueError("row numbers beyond 2**50 are not exact in the division")
        return F.aggregate(F.sequence(F.lit(0), F.lit(HALF_ROUNDS - 1)), start, half_round,
                           lambda pair: pair["l"] * F.lit(b) + pair["r"])

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(WALKS)), permuted(number),
                         lambda place, _: F.when(place < n_rows, place).otherwise(permuted(place)))
    return F.aggregate(F.array(walked), F.lit(0).cast("long"), lambda _, place: F.when(
        place < n_rows, place).otherwise(F.raise_error(F.lit("cycle walking did not end")).cast("long")))


def shard_rows(df: DataFrame, shards: int, order_by: Sequence[Column], seed: int = 20) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Shard sizes differ by one row at most.  The same rows, shard count and
    seed give the same shuffle on any cluster.  ``order_by`` must tell apart
    all rows that are not interchangeable; nulls, repeated rows and an empty
    table are fine.  Columns already named ``shard`` or ``slot`` are replaced.
    """
    numbered = number_rows(df.drop("shard", "slot"), order_by, "__row")
    n_rows = numbered.count()
    place = feistel_place(F.col("__row"), n_rows, seed)
    return (numbered.withColumn("__place", place)
            .withColumn("shard", F.pmod("__place", F.lit(shards)).cast("int"))
            .withColumn("slot", F.floor(F.col("__place") / shards).cast("long"))
            .drop("__row", "__place"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents into 24 shards of equal row counts.

    Returns doc_id, size (UTF-8 bytes of the text plus 8; a null text has
    no bytes), text_crc32 (0 for a null text), law (``rows``: counts differ by
    one at most), shard, slot and grown_shard (null under this law).
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    dealt = shard_rows(docs, 24, [F.col("doc_id"), F.col("text_crc32"), F.col("size")])
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
