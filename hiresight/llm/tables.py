"""Global row numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hiresight.runtime import stored


def number_rows(df: DataFrame, order_by: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Add a gapless global row number, from 0, in the order of ``order_by``.

    Rows are range-partitioned and sorted, written once, and numbered from the
    offsets of their partitions, so no task sees more than its own range.
    Rows that tie in ``order_by`` are spread at random over the ranges that
    hold them; name enough columns that tied rows are interchangeable.
    """
    keys = [*order_by, F.col("__tie")]
    ranged = (df.withColumn("__tie", F.rand(17))
              .repartitionByRange(*keys)
              .sortWithinPartitions(*keys)
              .drop("__tie")
              .withColumn("__at", F.monotonically_increasing_id()))
    table = stored(ranged, "row-numbers").withColumn("__part", F.shiftright("__at", 33))
    # One row per written partition: small enough for one task and for a broadcast.
    sizes = table.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    in_part = F.col("__at").bitwiseAND(F.lit((1 << 33) - 1))
    return (table.join(F.broadcast(starts), "__part")
            .withColumn(name, F.col("__start") + in_part)
            .drop("__at", "__part", "__start"))
