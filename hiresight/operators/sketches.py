"""Approximate metrics in bounded memory.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), whose size is
fixed by ``lg_k`` whatever the number of rows, and which merge across tasks,
micro-batches and runs (``hll_union_agg``); quantiles use Spark's mergeable
quantile summaries (``percentile_approx``), whose size depends only on the
accuracy.  Both merge partial results before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def distinct_sketch(values: DataFrame, column: str, lg_k: int = 16) -> DataFrame:
    """One row, ``sketch``: an HLL sketch of the non-null values.  With
    ``lg_k = 16`` the relative standard error is about 0.4%, in 64 KiB."""
    return values.agg(F.hll_sketch_agg(column, lg_k).alias("sketch"))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """One row, ``sketch``: the union of the sketches in column ``sketch``."""
    return sketches.agg(F.hll_union_agg("sketch", True).alias("sketch"))


def approx_distinct(values: DataFrame, column: str, lg_k: int = 16, alias: str = "approx") -> DataFrame:
    """One row: the estimated number of distinct non-null values."""
    sketch = distinct_sketch(values, column, lg_k)
    return sketch.select(F.hll_sketch_estimate("sketch").cast("double").alias(alias))


def approx_quantiles(values: DataFrame, column: str, quantiles: Sequence[float] = DEFAULT_QUANTILES,
                     accuracy: int = 10_000) -> DataFrame:
    """One row per quantile ``q`` with a value of ``column`` whose rank is
    within ``1/accuracy`` of ``q``; no rows when there are no values."""
    qs = [float(q) for q in quantiles]
    agg = values.agg(F.percentile_approx(column, qs, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))
    out = agg.where(F.col("v").isNotNull()).select(F.explode(pairs).alias("p"))
    return out.select(F.col("p.q").alias("q"), F.col("p.value").alias(column))


def top_words(words: DataFrame, k: int = 20, tracked: int = 100_000) -> DataFrame:
    """The ``k`` most frequent values of ``word`` and their counts, estimated.

    One pass keeps at most ``tracked`` words per task, whose sketches merge.
    A count is off by at most 3.5 / ``tracked`` of all words: with 100,000
    tracked that is under 1 % of any word that makes up 0.35 % of the text.
    """
    top = words.agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top")).select(F.explode("top").alias("t"))
    return top.select(F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("approx_count"))
