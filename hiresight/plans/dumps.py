"""Jobs over scraped dumps: large files that hold one JSON array of postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.operators import feed
from hiresight.runtime import run_dir
from hiresight.schemas import BROKER_RECORD_SCHEMA, POSTING_FIELDS
from hiresight.sources.json_arrays import scan_large_dump


def publish_dump(spark: SparkSession, dump: str, topic_dir: str | None = None, kafka_options: dict[str, str] | None = None,
                 topic: str = "job_data_topic", size: int = 5, partitions: int = 3) -> DataFrame:
    """Load one scraped dump and publish its postings to the scraper topic, ``size`` to a message.

    Messages follow the order of the file and are dealt over the topic's
    partitions in turn.  They are written as record files to ``topic_dir``,
    and to Kafka too if ``kafka_options`` are given.  Returns the postings
    read back from the records: message, position and the posting fields.
    """
    path = topic_dir or run_dir(spark, "scraper-topic")
    messages = feed.pack_messages(scan_large_dump(spark, dump), "index", size)
    records = messages.select(
        F.lit(topic).alias("topic"), (F.col("message_no") % partitions).cast("int").alias("partition"),
        F.floor(F.col("message_no") / partitions).alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(None).cast("binary").alias("key"), "value")
    records.write.parquet(path)
    written = spark.read.schema(BROKER_RECORD_SCHEMA).parquet(path)
    if kafka_options:
        written.select("topic", "partition", "value").write.format("kafka").options(**kafka_options).save()
    message = (F.col("offset") * partitions + F.col("partition")).alias("message")
    return feed.parse_postings(written, keep=("partition", "offset")).select(message, "position", *POSTING_FIELDS)
