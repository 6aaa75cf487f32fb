"""Streaming jobs: the final tables equal the batch answers whatever the
micro-batch split, and a restarted job resumes without losing or repeating
anything.  Topic tables are staged as several files, followed one file per
trigger, and the job is stopped and restarted half way."""

import json
import os
import re
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hiresight.functions.text import replace_newlines
from hiresight.operators import feed
from hiresight.plans import live
from hiresight.schemas import BROKER_RECORD_SCHEMA
from hiresight.streaming.location_streams import location_mentions
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

CHUNKS = 4
SIDE_TABLES = ["tech_jobs", "merged_jobs", "online_jobs", "serving_postings", "posting_lines"]


def stage(spark, source_dir, target_dir, table, upto, order_cols=("partition", "offset")):
    """Write chunks [done, upto) of ``table`` as separate files, in order."""
    src = spark.read.parquet(os.path.join(source_dir, f"{table}.parquet"))
    n = src.count()
    ranked = src.withColumn("_i", F.row_number().over(
        Window.orderBy(*order_cols)) - 1)
    out = os.path.join(target_dir, f"{table}.parquet")
    done = len([f for f in os.listdir(out) if f.endswith(".parquet")]) if os.path.exists(out) else 0
    for c in range(done, upto):
        lo, hi = c * n // CHUNKS, (c + 1) * n // CHUNKS
        (ranked.where((F.col("_i") >= lo) & (F.col("_i") < hi)).drop("_i")
         .coalesce(1).write.mode("append").parquet(out))


@pytest.fixture
def staged(spark, sf001, scratch):
    base = os.path.join(scratch, "tables")
    os.makedirs(base)
    for t in SIDE_TABLES:
        os.symlink(os.path.join(sf001, f"{t}.parquet"), os.path.join(base, f"{t}.parquet"))
    return base


def run_twice(spark, staged, sf001, scratch, job, table="feed_messages", order=("partition", "offset")):
    work = os.path.join(scratch, "work")
    stage(spark, sf001, staged, table, 2, order)
    getattr(live, job)(spark, staged, work_dir=work, max_files=1).collect()
    stage(spark, sf001, staged, table, CHUNKS, order)
    return getattr(live, job)(spark, staged, work_dir=work, max_files=1)


def batch_postings(spark, base):
    return feed.parse_postings(spark.read.parquet(os.path.join(base, "feed_messages.parquet")))


def plain_postings(spark, base):
    """(recency, posting) of every feed posting, read with Python's json."""
    out = []
    for r in spark.read.parquet(os.path.join(base, "feed_messages.parquet")).collect():
        try:
            value = json.loads(bytes(r["value"] or b""))
        except ValueError:
            continue
        items = value if isinstance(value, list) else [value] if isinstance(value, dict) else []
        out += [((r["timestamp"], r["partition"], r["offset"], i), item or {}) for i, item in enumerate(items)]
    return out


def unescape(text):
    """Resolve the escapes that a JSON string may hold."""
    escape = r'\\u[dD][89abAB]\w\w\\u[dD][c-fC-F]\w\w|\\u[0-9a-fA-F]{4}|\\[nrtbf"\\]'
    return text and re.sub(escape, lambda m: json.loads(f'"{m[0]}"'), text)


def test_distinct_titles_resume(spark, staged, sf001, scratch):
    out = run_twice(spark, staged, sf001, scratch, "distinct_titles_stream")
    rows = rows_of_spark(out)
    assert len(rows) == len(set(rows)), "a title was emitted twice"
    expected = (feed.resolve_posting_escapes(batch_postings(spark, sf001))
                .select(replace_newlines("title").alias("title")).where("title is not null").distinct())
    assert_same_rows(rows, rows_of_spark(expected))


def test_distinct_industries_resume(spark, staged, sf001, scratch):
    rows = rows_of_spark(run_twice(spark, staged, sf001, scratch, "distinct_industries_stream"))
    assert_same_rows(rows, rows_of_duck(duck(sf001), live.DISTINCT_INDUSTRIES_STREAM_SQL))


def test_live_sector_counts_resume(spark, staged, sf001, scratch):
    rows = rows_of_spark(run_twice(spark, staged, sf001, scratch, "live_sector_counts"))
    assert_same_rows(rows, rows_of_duck(duck(sf001), live.LIVE_SECTOR_COUNTS_SQL))


def test_live_company_counts_resume(spark, staged, sf001, scratch):
    rows = rows_of_spark(run_twice(spark, staged, sf001, scratch, "live_company_counts"))
    postings = feed.resolve_posting_escapes(batch_postings(spark, sf001))
    latest = feed.latest_postings(postings)
    expected = latest.groupBy("posting.companyName").agg(F.count(F.lit(1)).alias("jobs"))
    assert_same_rows(rows, rows_of_spark(expected))
    total_jobs = latest.count()
    assert sum(r[1] for r in rows) == total_jobs


def test_feed_hourly_volume_resume(spark, staged, sf001, scratch):
    rows = rows_of_spark(run_twice(spark, staged, sf001, scratch, "feed_hourly_volume"))
    assert_same_rows(rows, rows_of_duck(duck(sf001), live.FEED_HOURLY_VOLUME_SQL))


def test_stream_word_count_resume(spark, staged, sf001, scratch):
    os.unlink(os.path.join(staged, "posting_lines.parquet"))
    rows = rows_of_spark(run_twice(spark, staged, sf001, scratch, "stream_word_count",
                                   table="posting_lines", order=("file", "line_no")))
    assert_same_rows(rows, rows_of_duck(duck(sf001), live.STREAM_WORD_COUNT_SQL))


def test_new_locations_resume(spark, staged, sf001, scratch):
    rows = rows_of_spark(run_twice(spark, staged, sf001, scratch, "new_locations_stream",
                                   table="location_messages"))
    assert len(rows) == len(set(rows))
    assert_same_rows(rows, rows_of_duck(duck(sf001), live.NEW_LOCATIONS_STREAM_SQL))


def test_live_location_counts_resume(spark, staged, sf001, scratch):
    out = run_twice(spark, staged, sf001, scratch, "live_location_counts", table="location_messages")
    rows = [(r[0], r[1]) for r in out.collect()]
    assert all(r[2] is not None for r in out.collect())
    batch = location_mentions(spark.read.parquet(os.path.join(sf001, "location_messages.parquet")))
    expected = batch.where("location is not null and location != ''").select("location", "mentioned_times")
    assert_same_rows(rows, rows_of_spark(expected))


def test_feed_serving_upsert_resume(spark, staged, sf001, scratch):
    out = run_twice(spark, staged, sf001, scratch, "feed_serving_upsert")
    columns = [c for c in out.columns if c != "added_at"]
    expected = {r["joburl"]: tuple(r[c] for c in columns)
                for r in spark.read.parquet(os.path.join(sf001, "serving_postings.parquet")).collect()}
    for _, posting in sorted(plain_postings(spark, sf001), key=lambda p: p[0]):
        lowered = {k.lower(): v and v.lower() for k, v in posting.items()}
        row = tuple(unescape(lowered.get(c)) if c in ("title", "companyname", "location", "description") else lowered.get(c)
                    for c in columns)
        if lowered.get("joburl"):
            expected[lowered["joburl"]] = row
    assert_same_rows(rows_of_spark(out.select(*columns)), list(expected.values()))


def test_archive_fanout_resume(spark, staged, sf001, scratch):
    out = run_twice(spark, staged, sf001, scratch, "feed_archive_fanout")
    expected = [tuple(unescape(p.get(c)) if c in ("title", "companyName", "location", "description") else p.get(c)
                      for c in out.columns) for _, p in plain_postings(spark, sf001)]
    assert_same_rows(rows_of_spark(out), expected)


def test_a_job_follows_its_records_until_stopped(spark, staged, sf001, scratch):
    stage(spark, sf001, staged, "feed_messages", 3)
    records = spark.readStream.schema(BROKER_RECORD_SCHEMA).option("maxFilesPerTrigger", "1").parquet(
        os.path.join(staged, "feed_messages.parquet"))
    written = []

    def keep(rows, batch_id):
        written.extend(r["joburl"] for r in rows.collect())

    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(live.feed_serving_upsert, spark, sf001, scratch, records=records,
                          trigger={"processingTime": "1 second"}, writer=keep)
        deadline = time.monotonic() + 90
        while not written and not job.done() and time.monotonic() < deadline:
            time.sleep(0.5)
        assert written and not job.done()
        for query in spark.streams.active:
            query.stop()
        assert job.result(60).count() == spark.read.parquet(os.path.join(sf001, "serving_postings.parquet")).count()


def test_approx_live_titles_within_two_percent(spark, staged, sf001, scratch):
    out = run_twice(spark, staged, sf001, scratch, "approx_live_distinct_titles")
    estimate = out.collect()[0][0]
    exact = (feed.resolve_posting_escapes(batch_postings(spark, sf001))
             .where("title is not null").select("title").distinct().count())
    assert abs(estimate - exact) <= 0.02 * exact


def test_micro_batch_word_count_covers_every_token(spark, staged, sf001, scratch):
    os.unlink(os.path.join(staged, "posting_lines.parquet"))
    out = run_twice(spark, staged, sf001, scratch, "micro_batch_word_count",
                    table="posting_lines", order=("file", "line_no"))
    assert out.select("batch_id").distinct().count() >= 2
    total = out.groupBy().sum("count").collect()[0][0]
    lines = spark.read.parquet(os.path.join(sf001, "posting_lines.parquet")).where("value is not null")
    assert total == lines.select(F.sum(F.size(F.split("value", " ", -1)))).collect()[0][0]
