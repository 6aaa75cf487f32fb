"""Exact checks for jobs whose answer depends on a run time or on earlier
jobs: location mentions, the salary audit, cleaned feed postings, the
insights view, the live flow and the batch report."""

import collections
import datetime as dt
import os
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hiresight.operators import feed
from hiresight.plans import batch, live, report
from hiresight.streaming.location_streams import location_mentions as live_mentions
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tests.test_streams import stage

NOW = dt.datetime(2026, 7, 1, 12, 0, 0)

MENTIONS_SQL = """
SELECT location, count(*) AS mentioned_times, TIMESTAMP '2026-07-01 12:00:00' AS createdat FROM (
  {sources}) WHERE location IS NOT NULL GROUP BY location
"""
THREE = """SELECT location FROM tech_jobs UNION ALL SELECT "Location" FROM merged_jobs
  UNION ALL SELECT "Location" FROM online_jobs"""


def test_location_mentions_with_fixed_now(spark, odd):
    got = rows_of_spark(batch.location_mentions(spark, odd, NOW))
    assert_same_rows(got, rows_of_duck(duck(odd), MENTIONS_SQL.format(sources=THREE)))
    got_all = rows_of_spark(batch.location_mentions_all(spark, odd, NOW))
    four = "SELECT location FROM job_postings UNION ALL " + THREE
    assert_same_rows(got_all, rows_of_duck(duck(odd), MENTIONS_SQL.format(sources=four)))


def test_salary_parse_audit_brute_force(spark, odd):
    table = pq.read_table(os.path.join(odd, "job_postings.parquet"),
                          columns=["max_salary", "med_salary", "min_salary"]).to_pydict()
    plain = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$")
    rows = {r[0]: r for r in batch.salary_parse_audit(spark, odd).collect()}
    for column, values in table.items():
        nulls = sum(v is None for v in values)
        numeric = sum(v is not None and bool(plain.match(v)) for v in values)
        bad = {v for v in values if v is not None and not plain.match(v)}
        _, n, m, u, examples = rows[column]
        assert (n, m, u) == (nulls, numeric, len(values) - nulls - numeric)
        assert len(examples) == len(set(examples)) <= 5 and set(examples) <= bad
        assert examples or not bad


def test_live_insights_view_one_file_per_trigger(spark, sf001, scratch):
    base = os.path.join(scratch, "tables")
    os.makedirs(base)
    stage(spark, sf001, base, "feed_messages", 4)
    got = live.live_insights_view(spark, base, work_dir=os.path.join(scratch, "work"), max_files=1)
    archive = feed.kept_fields(feed.resolve_posting_escapes(
        feed.parse_postings(spark.read.parquet(os.path.join(sf001, "feed_messages.parquet")))))
    expected = archive.select("salary", "title", "companyName", "location", "postedTime", "description")
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))


def test_live_feed_flow_end_to_end_and_resume(spark, sf001, scratch):
    work = os.path.join(scratch, "flow")
    first = dict(live.live_feed_flow(spark, sf001, work_dir=work).collect())
    again = dict(live.live_feed_flow(spark, sf001, work_dir=work).collect())
    assert first == again
    serving = live.feed_serving_upsert(spark, sf001, work_dir=os.path.join(scratch, "serving"))
    assert first["serving_postings"] == serving.count()
    from hiresight.streaming.feed_streams import serving_rows
    published = (serving_rows(spark.read.parquet(os.path.join(sf001, "feed_messages.parquet")))
                 .where("location is not null").select(F.col("location").alias("value")))
    external = spark.read.parquet(os.path.join(sf001, "location_messages.parquet")).select(
        F.col("value").cast("string").alias("value"))
    counts = live_mentions(published.unionByName(external)).where("location is not null and location != ''")
    assert first["live_locations"] == counts.count()


def test_batch_report_writes_each_job(spark, sf001, scratch):
    out = os.path.join(scratch, "report")
    rows = {r[0]: (r[1], r[2]) for r in report.batch_report(spark, sf001, out_dir=out).collect()}
    assert set(rows) == {"short_titles", "location_catalog", "keyword_ranking", "agency_job_counts"}
    for name, (path, n) in rows.items():
        assert os.path.exists(os.path.join(path, "_SUCCESS"))
        assert n == getattr(batch, name)(spark, sf001).count()
    agency = spark.read.option("header", "true").csv(rows["agency_job_counts"][0])
    assert agency.columns == ["agency", "count"]


def test_salary_by_experience_level_brute_force(spark, odd):
    table = pq.read_table(os.path.join(odd, "job_postings.parquet"), columns=[
        "formatted_experience_level", "currency", "max_salary", "med_salary", "min_salary", "pay_period"]).to_pylist()
    plain = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$")
    factor = {"HOURLY": 2080.0, "WEEKLY": 52.0, "BIWEEKLY": 26.0, "MONTHLY": 12.0, "YEARLY": 1.0}

    def num(v):
        return float(v.strip()) if v is not None and plain.match(v) else None

    groups = collections.defaultdict(list)
    for r in table:
        med, mx, mn = num(r["med_salary"]), num(r["max_salary"]), num(r["min_salary"])
        base = med if med is not None else ((mx + mn) / 2 if mx is not None and mn is not None else None)
        f = factor.get(r["pay_period"])
        if base is not None and f is not None:
            groups[r["formatted_experience_level"], r["currency"]].append(base * f)
    got = {(r[0], r[1]): r[1:] for r in batch.salary_by_experience_level(spark, odd).collect()}
    assert set(got) == set(groups)
    for level, values in groups.items():
        _, n, mean, p25, p50, p75 = got[level]
        values.sort()
        assert n == len(values) and abs(mean - sum(values) / n) < 1e-6 * max(1.0, abs(mean))
        for q, v in ((0.25, p25), (0.5, p50), (0.75, p75)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_time_buckets_do_not_depend_on_session_time_zone(spark, sf001):
    records = spark.read.parquet(os.path.join(sf001, "feed_messages.parquet"))
    utc_hours = sorted(map(tuple, feed.hourly_volume(feed.parse_postings(records)).collect()))
    utc_months = sorted(map(tuple, batch.skill_demand_by_month(spark, sf001).collect()), key=str)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        hours = sorted(map(tuple, feed.hourly_volume(feed.parse_postings(records)).collect()))
        months = sorted(map(tuple, batch.skill_demand_by_month(spark, sf001).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[1:] for r in hours] == [r[1:] for r in utc_hours]
    assert months == utc_months


def test_command_line_runner(spark, sf0001, capsys):
    import pytest

    from hiresight.__main__ import main

    assert main(["remote_share", sf0001, "--rows", "1"]) == 0
    assert "remote_share" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["no_such_job", sf0001])


def test_export_lines_writes_accepted_and_quarantine(spark, odd, scratch):
    from hiresight.operators.export_lines import parse_export_lines

    out = os.path.join(scratch, "export")
    accepted = batch.export_lines_parse(spark, odd, out_dir=out)
    rows, rejected = parse_export_lines(spark.read.parquet(os.path.join(odd, "posting_lines.parquet")))
    assert spark.read.parquet(os.path.join(out, "accepted")).count() == accepted.count() == rows.count()
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == rejected.count() > 0
