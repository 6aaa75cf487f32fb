"""Jobs that are closed because nobody scraped them again.

What is kept of a job is one short row for each period as long as the waiting
time: two scrapes within a period can't have a closing between them.  Such
rows merge in any order, so a micro-batch only adds its own, late records fall
into place, and a job closes when time has passed, without a record of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hiresight.operators import feed
from hiresight.sinks.keyed import SummaryTable
from hiresight.streaming.runner import start

DAY = 86_400_000_000
#: The key that keeps the time of the latest record; no job has an empty URL.
CLOCK = ""


def scrape_table(spark: SparkSession, path: str) -> SummaryTable:
    """First, last and number of scrapes of each job and period, with the latest posting."""
    latest = "struct<timestamp:timestamp,partition:int,offset:bigint,position:int,title:string,companyName:string>"
    schema = T.StructType.fromDDL(f"joburl string, period long, first timestamp, last timestamp, scrapes long, latest {latest}")
    return SummaryTable(spark, path, schema, {"first": F.min, "last": F.max, "scrapes": lambda c: F.sum(c).cast("long"), "latest": F.max})


def follow_scrapes(records: DataFrame, table: SummaryTable, checkpoint: str, days: int = 30, trigger: dict | None = None) -> StreamingQuery:
    """Add the scrapes of every micro-batch to ``table``; a replayed batch changes nothing."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        postings = feed.resolve_posting_escapes(feed.parse_postings(batch, fields=["jobUrl", "title", "companyName"]))
        scrapes = postings.select(feed.job_key().alias("joburl"), "timestamp", F.struct(*feed.RECENCY, "title", "companyName").alias("latest"))
        clock = batch.select(F.lit(CLOCK).alias("joburl"), "timestamp", F.lit(None).cast(scrapes.schema["latest"].dataType).alias("latest"))
        period = F.when(F.col("joburl") != CLOCK, F.floor(F.unix_micros("timestamp") / F.lit(days * DAY))).otherwise(0)
        rows = scrapes.where("joburl is not null").unionByName(clock).select(
            "joburl", period.alias("period"), F.col("timestamp").alias("first"), F.col("timestamp").alias("last"), F.lit(1).alias("scrapes"), "latest")
        table.add(rows, batch_id + 1)

    return start(records.writeStream.foreachBatch(write_batch), checkpoint, trigger)


def closed_jobs(table: SummaryTable, days: int = 30) -> DataFrame:
    """Every closing up to the latest record: joburl, closed_at, first_seen,
    last_seen and scrapes since the job opened, title and companyName of the last."""
    rows = table.current()
    jobs, now = rows.where(F.col("joburl") != CLOCK), rows.where(F.col("joburl") == CLOCK).select(F.col("last").alias("now"))
    order, wait = Window.partitionBy("joburl").orderBy("period"), F.make_dt_interval(F.lit(days))
    opened = F.coalesce(F.col("first") > F.lag("last").over(order) + wait, F.lit(False)).cast("int")
    spans = jobs.withColumn("opened", opened).withColumn("span", F.sum("opened").over(order)).groupBy("joburl", "span").agg(
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"), F.sum("scrapes").alias("scrapes"), F.max("latest").alias("latest"))
    return (spans.withColumn("closed_at", F.col("last_seen") + wait).join(F.broadcast(now), F.col("closed_at") <= F.col("now"))  # one row
            .select("joburl", "closed_at", "first_seen", "last_seen", "scrapes", "latest.title", "latest.companyName"))
