"""Live jobs: the feed and locations topics followed as streams.

Each job starts its queries over the topic records, processes what is
available (``availableNow``) and returns the resulting table.  With a
``trigger`` such as ``{"processingTime": "1 second"}`` it follows the topic
until its queries are stopped (``spark.streams.active``), and then returns.
Pass ``work_dir`` to resume an earlier run from its checkpoints, and
``records`` to follow another stream than the table files, for example
``hiresight.sources.stream_records(spark, kafka_options=...)``.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hiresight.operators import feed, history
from hiresight.plans.batch import LOCATION_SOURCES
from hiresight.plans.feed import FEED_POSTINGS_SQL
from hiresight.runtime import run_dir, stored
from hiresight.schemas import (
    BROKER_RECORD_SCHEMA,
    LIVE_LOCATION_COUNTS_SCHEMA,
    SERVING_POSTINGS_SCHEMA,
)
from hiresight.sinks import fs
from hiresight.sinks.files import sink_text
from hiresight.sinks.keyed import CountTable, KeyedTable
from hiresight.sources.streams import stream_table
from hiresight.sources.tables import read_table
from hiresight.streaming import closings, feed_streams, first_sightings, location_streams, rising_words, word_streams
from hiresight.streaming.runner import finish, start

LINES_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])


def _records(spark: SparkSession, base_dir: str, topic_table: str, max_files: int | None,
             records: DataFrame | None) -> DataFrame:
    if records is not None:
        return records
    return stream_table(spark, base_dir, topic_table, BROKER_RECORD_SCHEMA, max_files)


def _until_written(spark: SparkSession, path: str, queries: list[StreamingQuery], trigger: dict | None) -> None:
    """Wait for the queries, or for the first files of one that keeps running."""
    if trigger is None:
        finish(queries)
    while not fs.exists(spark, f"{path}/_spark_metadata") and all(q.isActive for q in queries):
        time.sleep(0.2)


def _schema(columns: dict[str, str]) -> T.StructType:
    return T.StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in columns.items()))


def _dir(spark: SparkSession, job: str, work_dir: str | None) -> str:
    return work_dir or run_dir(spark, job)


# ---------------------------------------------------------------- feed archive and routes

def feed_archive_fanout(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                        max_files: int | None = None, *, records: DataFrame | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Archive feed postings as JSON lines and publish titles, locations and
    sectors; returns the archive."""
    d = _dir(spark, "feed_archive_fanout", work_dir)
    routes = {f: f"{d}/topics/{f}" for f in ("title", "location", "sector")}
    queries = feed_streams.feed_archive_fanout(_records(spark, base_dir, "feed_messages", max_files, records),
                                               f"{d}/archive", routes, f"{d}/checkpoints", trigger)
    finish(queries)
    return spark.read.schema(feed_streams.ARCHIVE_SCHEMA).json(f"{d}/archive")


def live_insights_view(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                       max_files: int | None = None, *, records: DataFrame | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """The postings archive followed one file per trigger, six columns."""
    d = _dir(spark, "live_insights_view", work_dir)
    archive = f"{d}/archive"
    archiving = feed_streams.feed_archive_fanout(_records(spark, base_dir, "feed_messages", max_files, records), archive, {},
                                                f"{d}/checkpoints/fanout", trigger)
    _until_written(spark, archive, archiving, trigger)
    view = feed_streams.live_insights(spark, archive, max_files_per_trigger=1)
    viewing = start(view.writeStream.format("parquet").option("path", f"{d}/view"), f"{d}/checkpoints/view", trigger)
    finish([*archiving, viewing])
    return spark.read.parquet(f"{d}/view").select(*feed_streams.INSIGHT_FIELDS)


def distinct_titles_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                           max_files: int | None = None, *, records: DataFrame | None = None,
                           trigger: dict | None = None) -> DataFrame:
    """Each feed title the first time it appears, appended to a text folder."""
    d = _dir(spark, "distinct_titles_stream", work_dir)
    titles = feed_streams.distinct_values_stream(
        feed_streams.feed_titles(_records(spark, base_dir, "feed_messages", max_files, records)), "title", "title")
    finish([feed_streams.sink_text_stream(titles, "title", f"{d}/titles", f"{d}/checkpoint", trigger)])
    return spark.read.text(f"{d}/titles").select(F.col("value").alias("title"))


def distinct_industries_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                               max_files: int | None = None, *, records: DataFrame | None = None,
                               trigger: dict | None = None) -> DataFrame:
    """Each feed sector value the first time it appears, appended to a text folder."""
    d = _dir(spark, "distinct_industries_stream", work_dir)
    postings = feed.parse_postings(_records(spark, base_dir, "feed_messages", max_files, records), keep=(), fields=["sector"])
    sectors = feed_streams.distinct_values_stream(postings, "sector", "industry")
    finish([feed_streams.sink_text_stream(sectors, "industry", f"{d}/industries", f"{d}/checkpoint", trigger)])
    return spark.read.text(f"{d}/industries").select(F.col("value").alias("industry"))


def feed_serving_upsert(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                        max_files: int | None = None, *, records: DataFrame | None = None,
                        trigger: dict | None = None, writer: feed_streams.BatchWriter | None = None) -> DataFrame:
    """Upsert lower-cased feed postings into the postings serving table, seeded
    from its stored rows, and publish the lower-cased locations.

    With ``writer``, a function of (rows, batch id), the latest posting of
    every key goes to another keyed store instead; the table then keeps its
    stored rows."""
    d = _dir(spark, "feed_serving_upsert", work_dir)
    table = KeyedTable(spark, f"{d}/serving_postings", SERVING_POSTINGS_SCHEMA, ["joburl"])
    table.seed(read_table(spark, base_dir, "serving_postings"))
    records = _records(spark, base_dir, "feed_messages", max_files, records)
    upsert = feed_streams.upsert_serving_postings(records, writer or table, f"{d}/checkpoints/upsert", trigger)
    locations = feed_streams.publish(feed_streams.serving_rows(records), "location",
                                     f"{d}/topics/location", f"{d}/checkpoints/locations", trigger)
    finish([upsert, locations])
    return table.current()


def feed_hourly_volume(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                       max_files: int | None = None, *, records: DataFrame | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Postings and records per hour of broker time, late records revising
    their own hour."""
    d = _dir(spark, "feed_hourly_volume", work_dir)
    schema = T.StructType([T.StructField("hour_start", T.TimestampType()),
                           T.StructField("postings", T.LongType()), T.StructField("records", T.LongType())])
    table = KeyedTable(spark, f"{d}/hourly", schema, ["hour_start"])
    hourly = feed_streams.hourly_volume_stream(_records(spark, base_dir, "feed_messages", max_files, records))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, version=batch_id + 1)

    finish([start(hourly.writeStream.outputMode("update").foreachBatch(write_batch), f"{d}/checkpoint", trigger)])
    return table.current()


def _latest_group_job(spark: SparkSession, base_dir: str, work_dir: str | None, job: str,
                      field: str, resolve: bool, max_files: int | None, records: DataFrame | None,
                      trigger: dict | None) -> DataFrame:
    d = _dir(spark, job, work_dir)
    jobs_schema = T.StructType([T.StructField("job", T.StringType()), T.StructField("grp", T.StringType())])
    counts_schema = T.StructType([T.StructField(field, T.StringType()), T.StructField("jobs", T.LongType())])
    jobs = KeyedTable(spark, f"{d}/jobs", jobs_schema, ["job"])
    counts = CountTable(spark, f"{d}/counts", counts_schema)
    finish([feed_streams.latest_group_counts(_records(spark, base_dir, "feed_messages", max_files, records), field,
                                             jobs, counts, f"{d}/checkpoint", resolve, trigger)])
    return counts.current()


def live_company_counts(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                        max_files: int | None = None, *, records: DataFrame | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Distinct jobs per company name of each job's latest posting."""
    return _latest_group_job(spark, base_dir, work_dir, "live_company_counts", "companyName", True, max_files, records, trigger)


def live_sector_counts(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                       max_files: int | None = None, *, records: DataFrame | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Distinct jobs per sector of each job's latest posting."""
    return _latest_group_job(spark, base_dir, work_dir, "live_sector_counts", "sector", False, max_files, records, trigger)


def approx_live_distinct_titles(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                                max_files: int | None = None, *, records: DataFrame | None = None,
                                trigger: dict | None = None) -> DataFrame:
    """Running estimate of distinct feed titles, kept as one mergeable sketch."""
    d = _dir(spark, "approx_live_distinct_titles", work_dir)
    schema = T.StructType([T.StructField("sketch", T.BinaryType()),
                           T.StructField("approx_titles", T.DoubleType())])
    table = KeyedTable(spark, f"{d}/estimate", schema, [])
    titles = feed_streams.feed_titles(_records(spark, base_dir, "feed_messages", max_files, records))
    finish([feed_streams.approx_distinct_titles(titles, table, f"{d}/checkpoint", trigger=trigger)])
    return table.current().select("approx_titles")


def live_first_titles(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                      max_files: int | None = None, *, records: DataFrame | None = None,
                      trigger: dict | None = None) -> DataFrame:
    """Each feed title the first time it appears, found with a filter of fixed
    size: no title comes twice, and fewer than one in a thousand is missed."""
    d = _dir(spark, "live_first_titles", work_dir)
    titles = feed_streams.feed_titles(_records(spark, base_dir, "feed_messages", max_files, records))
    seen = first_sightings.seen_values(spark, f"{d}/seen")
    finish([first_sightings.follow_new_values(titles, "title", f"{d}/titles", seen, f"{d}/checkpoint", trigger=trigger)])
    return spark.read.schema("value string, batch long").text(f"{d}/titles").select(F.col("value").alias("title"))


def live_rescrape_alerts(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                         max_files: int | None = None, *, records: DataFrame | None = None,
                         trigger: dict | None = None, writer: feed_streams.BatchWriter | None = None) -> DataFrame:
    """Alerts for jobs whose title or salary changed between two scrapes.

    With ``writer`` the changed alerts of each micro-batch go to another keyed
    store, and the returned table stays empty."""
    d = _dir(spark, "live_rescrape_alerts", work_dir)
    values = {"title": "string", "salary": "string"}
    seen = {"timestamp": "timestamp", "partition": "int", "offset": "long", "position": "int"}
    scrapes = KeyedTable(spark, f"{d}/scrapes", _schema({"joburl": "string", "pair": "string"} | values | seen), ["joburl", "pair"])
    alerts = KeyedTable(spark, f"{d}/alerts", _schema({"joburl": "string"} | values | {
        "previous_title": "string", "previous_salary": "string", "last_seen": "timestamp"}), ["joburl"])
    finish([feed_streams.rescrape_alerts(_records(spark, base_dir, "feed_messages", max_files, records), scrapes,
                                         writer or alerts, f"{d}/checkpoint", trigger)])
    return alerts.current()


def live_closed_jobs(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                     max_files: int | None = None, *, records: DataFrame | None = None,
                     trigger: dict | None = None, days: int = 30) -> DataFrame:
    """Closings of jobs that were not scraped again for ``days`` days, and of
    those that reopened since.  ``closings.closed_jobs`` reads the same rows
    from ``work_dir``/scrapes after any micro-batch."""
    d = _dir(spark, "live_closed_jobs", work_dir)
    table = closings.scrape_table(spark, f"{d}/scrapes")
    finish([closings.follow_scrapes(_records(spark, base_dir, "feed_messages", max_files, records), table, f"{d}/checkpoint", days, trigger)])
    return closings.closed_jobs(table, days)


def live_rising_words(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                      max_files: int | None = None, *, records: DataFrame | None = None,
                      trigger: dict | None = None) -> DataFrame:
    """The twenty words whose share of the postings rises most, this week
    against the last months, kept in a sketch of fixed size."""
    d = _dir(spark, "live_rising_words", work_dir)
    words = rising_words.RisingWords(spark, d)
    finish([rising_words.follow_words(_records(spark, base_dir, "feed_messages", max_files, records), words, f"{d}/checkpoint", trigger)])
    return words.top()


# ---------------------------------------------------------------- locations topic

def live_trending_locations(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                            max_files: int | None = None, *, records: DataFrame | None = None,
                            trigger: dict | None = None) -> DataFrame:
    """The ten locations that rise fastest on each day, this week against the
    week before.  Late records revise the days they count for."""
    d = _dir(spark, "live_trending_locations", work_dir)
    table = CountTable(spark, f"{d}/mentions", _schema({"day": "date", "location": "string", "n": "long"}))
    named = _records(spark, base_dir, "location_messages", max_files, records).select(
        history.utc_date(F.col("timestamp")).alias("day"), F.lower(location_streams.message_location()).alias("location"),
        F.lit(1).cast("long").alias("n")).where("location != ''")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(batch, batch_id + 1)

    finish([start(named.writeStream.foreachBatch(write_batch), f"{d}/checkpoint", trigger)])
    return history.rising_locations(table.current())


def live_location_counts(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                         max_files: int | None = None, *, records: DataFrame | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Running mention counts per location from the locations topic, kept in
    a live table apart from the batch counts."""
    d = _dir(spark, "live_location_counts", work_dir)
    table = KeyedTable(spark, f"{d}/live_locations", LIVE_LOCATION_COUNTS_SCHEMA, ["location"])
    finish([location_streams.upsert_location_counts(_records(spark, base_dir, "location_messages", max_files, records),
                                                    table, f"{d}/checkpoint", trigger)])
    return table.current()


def known_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch location list: distinct locations of the tech, merged and
    online postings."""
    frames = [read_table(spark, base_dir, n).select(F.col(c).alias("location")) for n, c in LOCATION_SOURCES.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def new_locations_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                         max_files: int | None = None, *, records: DataFrame | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Streamed locations not yet in the batch list, each emitted once.

    The exact values are kept as a table; a text folder of their own holds
    them one per line, with line breaks turned into spaces."""
    d = _dir(spark, "new_locations_stream", work_dir)
    known = stored(known_locations(spark, base_dir), "known-locations")
    fresh = location_streams.new_locations(_records(spark, base_dir, "location_messages", max_files, records), known)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table = f"{d}/new_locations/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(table)
        sink_text(spark.read.schema(batch.schema).parquet(table), f"{d}/new_locations_text/batch_id={batch_id}",
                  "location", "overwrite")

    finish([start(fresh.writeStream.foreachBatch(write_batch), f"{d}/checkpoint", trigger)])
    return spark.read.schema("location string, batch_id long").parquet(f"{d}/new_locations").select("location")


# ---------------------------------------------------------------- line streams

def stream_word_count(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                      max_files: int | None = None, *, records: DataFrame | None = None,
                      trigger: dict | None = None) -> DataFrame:
    """Cumulative word count over the export lines followed as a stream; the
    complete table is committed after every micro-batch."""
    d = _dir(spark, "stream_word_count", work_dir)
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
    table = KeyedTable(spark, f"{d}/counts", schema, ["word"])
    lines = records if records is not None else stream_table(spark, base_dir, "posting_lines", LINES_SCHEMA, max_files)
    finish([word_streams.write_complete_table(word_streams.cumulative_word_count(lines), table, f"{d}/checkpoint",
                                              trigger)])
    return table.current()


def micro_batch_word_count(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                           max_files: int | None = None, *, records: DataFrame | None = None,
                           trigger: dict | None = None) -> DataFrame:
    """Word counts within each micro-batch of the export lines followed as a
    stream, with no state between batches."""
    d = _dir(spark, "micro_batch_word_count", work_dir)
    lines = records if records is not None else stream_table(spark, base_dir, "posting_lines", LINES_SCHEMA, max_files)
    finish([word_streams.micro_batch_word_counts(lines, f"{d}/counts", f"{d}/checkpoint",
                                                 trigger=trigger or {"availableNow": True})])
    return spark.read.parquet(f"{d}/counts").select(F.col("batch_id").cast("bigint"), "word", "count")


# ---------------------------------------------------------------- the live flow

def live_feed_flow(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                   max_files: int | None = None, *, records: DataFrame | None = None,
                   location_records: DataFrame | None = None, trigger: dict | None = None) -> DataFrame:
    """The live flow end to end: feed to the postings serving table, the
    lower-cased locations published to the locations topic, and live location
    counts kept over that topic.  Every query has its own checkpoint under
    ``work_dir``, so running again with the same folder resumes."""
    d = _dir(spark, "live_feed_flow", work_dir)
    table = KeyedTable(spark, f"{d}/serving_postings", SERVING_POSTINGS_SCHEMA, ["joburl"])
    table.seed(read_table(spark, base_dir, "serving_postings"))
    records = _records(spark, base_dir, "feed_messages", max_files, records)
    topic = f"{d}/topics/locations"
    queries = [
        feed_streams.upsert_serving_postings(records, table, f"{d}/checkpoints/serving", trigger),
        feed_streams.publish(feed_streams.serving_rows(records), "location", topic, f"{d}/checkpoints/publish", trigger),
    ]
    _until_written(spark, topic, queries, trigger)
    published = spark.readStream.schema(feed_streams.TOPIC_SCHEMA).parquet(topic)
    external = _records(spark, base_dir, "location_messages", max_files, location_records)
    messages = published.unionByName(external.select(F.col("value").cast("string").alias("value")))
    live = KeyedTable(spark, f"{d}/live_locations", LIVE_LOCATION_COUNTS_SCHEMA, ["location"])
    finish([*queries, location_streams.upsert_location_counts(messages, live, f"{d}/checkpoints/live_locations", trigger)])
    sizes = [t.current().agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"))
             for name, t in (("serving_postings", table), ("live_locations", live))]
    return sizes[0].unionByName(sizes[1])


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating the final tables of the live jobs above; the tests
# compare each job with its statement.

DISTINCT_INDUSTRIES_STREAM_SQL = FEED_POSTINGS_SQL + r"""
SELECT DISTINCT regexp_replace(sector, '[\r\n]', ' ', 'g') AS industry
FROM postings WHERE sector IS NOT NULL
"""

LIVE_SECTOR_COUNTS_SQL = FEED_POSTINGS_SQL + r""", ranked AS (
  SELECT sector, row_number() OVER (PARTITION BY lower("jobUrl")
    ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC, position DESC) AS rn
  FROM postings WHERE "jobUrl" IS NOT NULL AND "jobUrl" <> '')
SELECT sector, count(*) AS jobs FROM ranked WHERE rn = 1 GROUP BY sector
"""

FEED_HOURLY_VOLUME_SQL = FEED_POSTINGS_SQL + r"""
SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS hour_start,
  count(*) AS postings, count(DISTINCT ("partition", "offset")) AS records
FROM postings GROUP BY 1
"""

NEW_LOCATIONS_STREAM_SQL = r"""
WITH known AS (
  SELECT location FROM tech_jobs
  UNION ALL SELECT "Location" FROM merged_jobs
  UNION ALL SELECT "Location" FROM online_jobs)
SELECT DISTINCT decode(value) AS location FROM location_messages
WHERE value IS NOT NULL
  AND decode(value) NOT IN (SELECT location FROM known WHERE location IS NOT NULL)
"""

STREAM_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(CASE WHEN value = '' THEN ['']
                     WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM posting_lines WHERE value IS NOT NULL)
GROUP BY word
"""
