"""Streaming jobs over the scraper feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hiresight.functions.text import replace_newlines
from hiresight.functions.parse import utc_hour
from hiresight.operators import feed
from hiresight.operators.sketches import distinct_sketch, merge_sketches
from hiresight.schemas import KEPT_FIELDS, SERVING_POSTINGS_SCHEMA
from hiresight.sinks.keyed import CountTable, KeyedTable
from hiresight.sources.streams import stream_json_files
from hiresight.streaming.runner import start

ARCHIVE_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in KEPT_FIELDS])
INSIGHT_FIELDS = ["salary", "title", "companyName", "location", "postedTime", "description"]
TOPIC_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def archive_postings(records: DataFrame) -> DataFrame:
    """Feed records as the archived postings: nine fields, escapes resolved."""
    return feed.kept_fields(feed.resolve_posting_escapes(feed.parse_postings(records, fields=KEPT_FIELDS)))


def publish(sdf: DataFrame, column: str, target: str | dict[str, str], checkpoint: str,
            trigger: dict | None = None) -> StreamingQuery:
    """Publish the non-null values of one column as unkeyed messages.

    ``target`` is either Kafka sink options (with ``topic``) or a folder,
    where messages are kept as Parquet files with a ``value`` column by the
    exactly-once file sink.
    """
    out = sdf.where(F.col(column).isNotNull()).select(F.col(column).cast("string").alias("value"))
    if isinstance(target, dict):
        return start(out.writeStream.format("kafka").options(**target), checkpoint, trigger)
    return start(out.writeStream.format("parquet").option("path", target), checkpoint, trigger)


def feed_archive_fanout(records: DataFrame, archive_dir: str, routes: dict[str, str | dict[str, str]],
                        checkpoint_root: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Archive parsed postings as JSON lines and publish titles, locations
    and sectors.

    Each route is its own query with its own checkpoint, written by an
    exactly-once sink (file sink or Kafka), so a restart neither loses nor
    duplicates archived rows, and readers of the archive only ever see
    committed files.  Malformed messages simply give no rows.
    """
    postings = archive_postings(records)
    queries = [start(postings.writeStream.format("json").option("ignoreNullFields", "false")
                     .option("path", archive_dir), f"{checkpoint_root}/archive", trigger)]
    for field, target in routes.items():
        queries.append(publish(postings, field, target, f"{checkpoint_root}/{field}", trigger))
    return queries


def live_insights(spark: SparkSession, archive_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The archive followed as a stream, one file per trigger, six columns."""
    return stream_json_files(spark, archive_dir, ARCHIVE_SCHEMA, max_files_per_trigger).select(*INSIGHT_FIELDS)


def distinct_values_stream(values: DataFrame, column: str, alias: str) -> DataFrame:
    """Each non-null value the first time it appears, line breaks replaced by
    spaces.  Deduplication state remembers every value forever."""
    v = values.select(replace_newlines(F.col(column)).alias(alias)).where(F.col(alias).isNotNull())
    return v.dropDuplicates([alias])


def sink_text_stream(sdf: DataFrame, column: str, path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append one value per line to a text folder with the exactly-once file
    sink.  Nulls are dropped and line breaks become spaces."""
    lines = sdf.where(F.col(column).isNotNull()).select(replace_newlines(column).alias("value"))
    return start(lines.writeStream.format("text").option("path", path),
                 checkpoint, trigger)


def serving_rows(records: DataFrame) -> DataFrame:
    """Feed records as rows of the postings serving table, with their recency."""
    postings = feed.parse_postings(records, fields=KEPT_FIELDS)
    lowered = feed.lower_case_postings(postings, keep=feed.RECENCY)
    return lowered.withColumn("joburl", feed.job_key("joburl"))


BatchWriter = Callable[[DataFrame, int], None]


def upsert_serving_postings(records: DataFrame, store: KeyedTable | BatchWriter, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Upsert every micro-batch into the keyed postings table.

    Within and across micro-batches the latest posting of a key wins, by
    record timestamp, partition, offset and array position; ``added_at`` is
    the processing time of the micro-batch that wrote the row.  Version
    ``batch_id + 1`` is written once, so a replayed batch changes nothing.
    ``store`` may also be a function of (rows, batch id) that writes the
    latest posting of every key, with its recency columns, to another store.
    """
    rows = serving_rows(records)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("added_at", F.current_timestamp())
        if isinstance(store, KeyedTable):
            store.upsert(stamped, [F.col(c) for c in feed.RECENCY], batch_id + 1)
        else:
            latest = F.max_by(F.struct(*stamped.columns), F.struct(*feed.RECENCY)).alias("w")
            store(stamped.where(F.col("joburl").isNotNull()).groupBy(F.col("joburl").alias("_k")).agg(latest).select("w.*"), batch_id)

    return start(rows.writeStream.foreachBatch(write_batch), checkpoint, trigger)


def latest_group_counts(records: DataFrame, group_field: str, jobs: KeyedTable, counts: CountTable,
                        checkpoint: str, resolve: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """Keep, per value of ``group_field``, the number of distinct jobs whose
    latest posting carries it.

    Every micro-batch writes the latest posting of its own jobs, and for
    those that are new or changed group a change of +1 and -1.  What it writes
    follows the size of the batch; both tables are versioned by micro-batch,
    so a replay is harmless.
    """
    postings = feed.parse_postings(records, fields=["jobUrl", group_field])
    if resolve:
        postings = feed.resolve_posting_escapes(postings)
    keyed = postings.select(
        feed.job_key().alias("job"), *feed.RECENCY, F.col(group_field).alias("grp"),
    ).where(F.col("job").isNotNull())

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        jobs.upsert(batch, [F.col(c) for c in feed.RECENCY], version)
        touched = batch.select("job").distinct()
        now = jobs.current(version + 1, touched).select("job", "grp", F.lit(1).alias("n"))
        before = jobs.current(version, touched).select("job", "grp", F.lit(-1).alias("n"))
        counts.add(now.unionByName(before).select(F.col("grp").alias(group_field), F.col("n").alias("jobs")), version)

    return start(keyed.writeStream.foreachBatch(write_batch), checkpoint, trigger)


def rescrape_alerts(records: DataFrame, scrapes: KeyedTable, alerts: KeyedTable | BatchWriter, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Keep an alert for every job whose scrapes differ in title or salary.

    ``scrapes`` remembers the latest scrape of each (title, salary) pair of a
    job.  The alerts of the jobs in a micro-batch follow from their two latest
    pairs and go to ``alerts``, a keyed table or a function of (rows, batch id).
    """
    postings = feed.resolve_posting_escapes(feed.parse_postings(records, fields=["jobUrl", "title", "salary"]))
    pair = [F.nullif(F.col(c), F.lit("")).alias(c) for c in ("title", "salary")]
    rows = (postings.select(feed.job_key().alias("joburl"), *pair, *feed.RECENCY).where(F.col("joburl").isNotNull())
            .withColumn("pair", F.to_json(F.struct("title", "salary"))))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        scrapes.upsert(batch, [F.col(c) for c in feed.RECENCY], version)
        known = scrapes.current(version + 1, batch.select("joburl").distinct())
        recency = F.struct(*feed.RECENCY)
        last = known.groupBy("joburl").agg(F.max_by(F.struct("pair", "title", "salary", "timestamp"), recency).alias("last"))
        earlier = known.join(last, "joburl").where(F.col("pair") != F.col("last.pair"))
        found = earlier.groupBy("joburl").agg(F.first("last").alias("last"), F.max_by(F.struct("title", "salary"), recency).alias("before"))
        rows = found.select("joburl", "last.title", "last.salary", F.col("before.title").alias("previous_title"),
                            F.col("before.salary").alias("previous_salary"), F.col("last.timestamp").alias("last_seen"))
        if isinstance(alerts, KeyedTable):
            alerts.upsert(rows, version=version)
        else:
            alerts(rows, batch_id)

    return start(rows.writeStream.foreachBatch(write_batch), checkpoint, trigger)


def hourly_volume_stream(records: DataFrame) -> DataFrame:
    """Postings and contributing records per UTC hour of broker time.

    Each record is reduced to its posting count first, so no distinct count
    is needed.  There is no watermark: a late record, however late and from
    whichever partition, revises its own hour.  The state is one row per hour
    (under 9,000 a year), so it stays small whatever the volume.
    """
    postings = feed.message_postings(F.col("value"), ["jobUrl"])
    per_record = records.select("timestamp", F.coalesce(F.size(postings), F.lit(-1)).alias("n"))
    per_record = per_record.where(F.col("n") > 0)
    return (per_record.groupBy(utc_hour("timestamp").alias("hour_start"))
            .agg(F.sum("n").cast("bigint").alias("postings"), F.count(F.lit(1)).alias("records")))


def feed_titles(records: DataFrame) -> DataFrame:
    """Non-null titles of the feed postings, escapes resolved as archived."""
    titles = feed.resolve_posting_escapes(feed.parse_postings(records, keep=(), fields=["title"]))
    return titles.select("title").where(F.col("title").isNotNull())


def approx_distinct_titles(titles: DataFrame, table: KeyedTable, checkpoint: str,
                           lg_k: int = 16, trigger: dict | None = None) -> StreamingQuery:
    """Keep a running estimate of distinct titles.

    Each micro-batch is reduced to one HLL sketch, merged with the stored
    sketch and committed with its estimate, so the state is one 64 KiB
    sketch however many titles arrive, and a replayed batch changes nothing.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        before = table.current(batch_id + 1).select("sketch")
        merged = merge_sketches(before.unionByName(distinct_sketch(batch, "title", lg_k)))
        estimate = F.hll_sketch_estimate("sketch").cast("double").alias("approx_titles")
        table.replace(merged.select("sketch", estimate), batch_id + 1)

    return start(titles.writeStream.foreachBatch(write_batch), checkpoint, trigger)


__all__ = [
    "ARCHIVE_SCHEMA", "TOPIC_SCHEMA", "SERVING_POSTINGS_SCHEMA", "approx_distinct_titles", "feed_titles",
    "archive_postings", "distinct_values_stream", "feed_archive_fanout", "hourly_volume_stream",
    "latest_group_counts", "live_insights", "publish", "rescrape_alerts", "serving_rows", "sink_text_stream",
    "upsert_serving_postings",
]
