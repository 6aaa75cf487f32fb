"""Streaming sources.

Broker topics arrive as records with ``topic, partition, offset, timestamp,
key, value``.  On a cluster with the Kafka connector they come straight from
``format("kafka")``; the same columns can also be followed from a folder of
Parquet record files, which is how exported topics and tests replay them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hiresight.schemas import BROKER_RECORD_SCHEMA
from hiresight.sinks import fs
from hiresight.sources.tables import table_path


def stream_records(spark: SparkSession, path: str | None = None, *,
                   kafka_options: dict[str, str] | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow broker records.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``subscribe``,
    ``startingOffsets`` ...) this is a Kafka source; otherwise ``path`` is a
    folder or glob of Parquet files holding the record columns.
    """
    if kafka_options:
        return spark.readStream.format("kafka").options(**kafka_options).load()
    if path is None:
        raise ValueError("give a path or kafka_options")
    reader = spark.readStream.schema(BROKER_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_json_files(spark: SparkSession, path: str, schema: T.StructType,
                      max_files_per_trigger: int = 1) -> DataFrame:
    """Follow a folder of JSON-lines files with a fixed schema, a bounded
    number of files per trigger."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", str(max_files_per_trigger))
            .json(path))


def stream_text_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a folder of text files, one row per line in ``value``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(path)


def stream_table_column(spark: SparkSession, path: str, schema: T.StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow Parquet files of a given schema (for example exported text lines)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the Parquet files of table ``name`` under ``base_dir`` as a
    stream: a folder of part files, or a single ``name.parquet`` file, which
    is picked out of its folder by name."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base_dir, name)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
