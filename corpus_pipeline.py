"""Prepare a text corpus for training: drop junk, drop near copies, mix the
sources to their target weights, and encode what is left.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, base_dir)``
and returns a DataFrame; ``run`` writes it and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.llm import mixing, pieces, quality, simhash
from hiresight.runtime import stored
from hiresight.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.good_documents(docs, read_table(spark, base_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or drop documents so that every source comes near its target.

    A document that the mix takes twice appears twice.
    """
    mixed = mixing.mix_sources(docs, mixing.word_count(F.col("text")), result="__mix")
    return mixed.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("__mix.copies")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the texts into SentencePiece ids, one row per document."""
    return pieces.encode_texts(docs, pieces.model_path())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
