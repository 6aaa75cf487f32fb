"""Batch jobs over the five posting tables.

Every job reads only the columns it uses (Parquet column pruning), keeps all
rows and returns one DataFrame.  Jobs whose product is a file also write it
under the run folder, as the original reports did.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiresight.functions.parse import utc_month
from hiresight.operators import catalogs, counts, keywords, postings, remote, salary, skills
from hiresight.operators.columns import uppercase_all
from hiresight.operators.export_lines import parse_export_lines
from hiresight.operators.near_duplicates import near_duplicate_pairs
from hiresight.operators.sketches import approx_distinct, approx_quantiles, top_words
from hiresight.plans.common import resolve_now, tables, write_then_return
from hiresight.runtime import run_dir, stored
from hiresight.schemas import LOCATION_COUNTS_SCHEMA, POSTING_TABLES, WORD_COUNTS_SCHEMA
from hiresight.sinks import fs
from hiresight.sinks.files import sink_csv, sink_kv_text
from hiresight.sinks.keyed import KeyedTable
from hiresight.sources.files import scan_result_dir
from hiresight.sources.tables import read_table
from hiresight.streaming.location_streams import location_mentions as live_mentions

# Tables with a location column, and that column's name.
LOCATION_SOURCES = {"tech_jobs": "location", "merged_jobs": "Location", "online_jobs": "Location"}
ALL_LOCATION_SOURCES = {"job_postings": "location", **LOCATION_SOURCES}


def _location_frames(spark: SparkSession, base_dir: str, sources: dict[str, str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, base_dir, n).select(c) for n, c in sources.items()}


# ---------------------------------------------------------------- locations

def location_mentions(spark: SparkSession, base_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    """Mentions of each non-null location over the tech, merged and online
    postings, stamped with the run time.  The flagship batch metric."""
    frames = _location_frames(spark, base_dir, LOCATION_SOURCES)
    return catalogs.location_mentions(frames, LOCATION_SOURCES, resolve_now(now))


def location_mentions_all(spark: SparkSession, base_dir: str, now: _dt.datetime | None = None) -> DataFrame:
    """Location mentions over all four tables that carry a location."""
    frames = _location_frames(spark, base_dir, ALL_LOCATION_SOURCES)
    return catalogs.location_mentions(frames, ALL_LOCATION_SOURCES, resolve_now(now))


def location_catalog(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each distinct location once per source that has it; written as CSV."""
    frames = _location_frames(spark, base_dir, LOCATION_SOURCES)
    result = catalogs.location_catalog(frames, LOCATION_SOURCES, scope="source")
    return write_then_return(spark, "location_catalog", result, sink_csv, out_dir)


def location_catalog_global(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each distinct location once over all three sources; written as CSV."""
    frames = _location_frames(spark, base_dir, LOCATION_SOURCES)
    result = catalogs.location_catalog(frames, LOCATION_SOURCES, scope="global")
    return write_then_return(spark, "location_catalog_global", result, sink_csv, out_dir)


def distinct_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct locations of the main postings table."""
    return catalogs.distinct_values(read_table(spark, base_dir, "job_postings"), "location")


def location_job_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Postings per exact location; written as sorted tab-separated text."""
    result = counts.jobs_per_location(read_table(spark, base_dir, "job_postings"))
    return write_then_return(spark, "location_job_counts", result,
                             lambda df, p: sink_kv_text(df, p, "location", "count"), out_dir, ["location"])


# ---------------------------------------------------------------- titles and companies

def short_titles(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Titles under 40 characters from the main postings and online
    announcements, repeats kept; written as CSV."""
    cols = {"job_postings": "title", "online_jobs": "Title"}
    frames = {n: read_table(spark, base_dir, n).select(c) for n, c in cols.items()}
    result = catalogs.short_titles(frames, cols)
    return write_then_return(spark, "short_titles", result, sink_csv, out_dir)


def role_job_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Postings per exact title; written as tab-separated text sorted by title."""
    result = counts.jobs_per_role(read_table(spark, base_dir, "job_postings"))
    return write_then_return(spark, "role_job_counts", result,
                             lambda df, p: sink_kv_text(df, p, "title", "count"), out_dir, ["title"])


def company_job_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Postings per company id; written as CSV."""
    result = counts.jobs_per_company(read_table(spark, base_dir, "job_postings"), "company_id")
    return write_then_return(spark, "company_job_counts", result, sink_csv, out_dir)


def agency_job_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Postings per agency of the city jobs; written as CSV."""
    result = counts.jobs_per_company(read_table(spark, base_dir, "nyc_jobs"), "agency")
    return write_then_return(spark, "agency_job_counts", result, sink_csv, out_dir)


def agency_open_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs and open positions per agency, each job counted once."""
    return counts.agency_open_positions(read_table(spark, base_dir, "nyc_jobs"))


def company_location_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings per company id and location."""
    return counts.company_location_counts(read_table(spark, base_dir, "job_postings"))


def company_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings per company name over the tech postings and online announcements."""
    cols = {"tech_jobs": "company_name", "online_jobs": "Company"}
    return postings.company_mentions(tables(spark, base_dir, cols), cols)


def unified_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """All five layouts as one table of source, title, company and location."""
    return postings.unified_postings(tables(spark, base_dir, POSTING_TABLES))


def role_mentions_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings per normalised title over all five layouts."""
    return postings.role_mentions_all(unified_postings(spark, base_dir))


def workplace_share_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remote, hybrid and on-site counts per category of the merged export."""
    return counts.workplace_share_by_category(read_table(spark, base_dir, "merged_jobs"))


# ---------------------------------------------------------------- remote work

def remote_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remote postings, flag ``1.0``."""
    return remote.remote_count(read_table(spark, base_dir, "job_postings"))


def remote_count_boolean(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remote postings, flag ``true`` in any case; written as key and count."""
    result = remote.remote_count_boolean(read_table(spark, base_dir, "job_postings"))
    return write_then_return(spark, "remote_count_boolean", result,
                             lambda df, p: sink_kv_text(df, p, "key", "count"), out_dir)


def remote_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of remote postings."""
    return remote.remote_share(read_table(spark, base_dir, "job_postings"))


def remote_share_by_company(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of remote postings per company id."""
    return remote.remote_share_by_company(read_table(spark, base_dir, "job_postings"))


# ---------------------------------------------------------------- salaries

def average_salary(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean posted salary; written as key and value."""
    result = salary.average_salary(read_table(spark, base_dir, "job_postings"))
    return write_then_return(spark, "average_salary", result,
                             lambda df, p: sink_kv_text(df, p, "key", "avg_salary"), out_dir)


def average_salary_by_pay_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, lowest and highest salary per pay period."""
    return salary.average_salary_by_pay_period(read_table(spark, base_dir, "job_postings"))


def average_salary_per_location(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable rows and mean salary per location."""
    return salary.average_salary_by(read_table(spark, base_dir, "job_postings"), "location", with_count="usable")


def average_salary_per_role(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean salary per exact title."""
    return salary.average_salary_by(read_table(spark, base_dir, "job_postings"), "title")


def salary_parse_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing, numeric and unparsable salary figures per salary column."""
    return salary.salary_parse_audit(read_table(spark, base_dir, "job_postings"))


# ---------------------------------------------------------------- skills

def tech_skill_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings and share per flagged skill."""
    return skills.tech_skill_demand(read_table(spark, base_dir, "tech_jobs"))


def skill_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings asking for both skills of a pair."""
    return skills.skill_pairs(read_table(spark, base_dir, "tech_jobs"))


def skill_demand_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each class's postings asking for each skill."""
    return skills.skill_demand_by_class(read_table(spark, base_dir, "tech_jobs"))


def skill_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skill tokens in the free-text skill fields."""
    texts = (read_table(spark, base_dir, "job_postings").select(F.col("skills_desc").alias("text"))
             .unionByName(read_table(spark, base_dir, "online_jobs").select(F.col("RequiredQual").alias("text"))))
    return keywords.skill_keywords(texts)


# ---------------------------------------------------------------- keywords

def _layouts(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return tables(spark, base_dir, POSTING_TABLES)


def keyword_ranking(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every word of four or more characters over all layouts, most frequent
    first; written as CSV."""
    result = keywords.keyword_counts_all(_layouts(spark, base_dir))
    return write_then_return(spark, "keyword_ranking", result, sink_csv, out_dir, keywords.by_count())


def top_keywords(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The twenty most frequent words, ranked."""
    return keywords.keywords_top(keywords.keyword_counts_all(_layouts(spark, base_dir)), k)


def keyword_counts_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per layout."""
    return keywords.keyword_counts_by_source(_layouts(spark, base_dir))


# ---------------------------------------------------------------- raw export lines

def word_count_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classic word count over raw export lines; written as sorted key and count."""
    result = keywords.word_count(read_table(spark, base_dir, "posting_lines").select("value"))
    return write_then_return(spark, "word_count_lines", result,
                             lambda df, p: sink_kv_text(df, p, "word", "count"), out_dir, ["word"])


def positional_field_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Third comma-separated field of raw lines, counted; written as sorted
    key and count."""
    lines = read_table(spark, base_dir, "posting_lines").select("value")
    result = keywords.positional_field_counts(lines)
    return write_then_return(spark, "positional_field_counts", result,
                             lambda df, p: sink_kv_text(df, p, "field", "count"), out_dir, ["field"])


def uppercase_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Smoke job: upper-case every column of the online announcements and
    write a CSV with a header to a new folder, refusing to overwrite."""
    result = uppercase_all(read_table(spark, base_dir, "online_jobs"))
    return write_then_return(spark, "uppercase_export", result,
                             lambda d, p: sink_csv(d, p, mode="error", null_value=""), out_dir)



# ---------------------------------------------------------------- near copies

def near_duplicate_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of postings whose descriptions are near copies (Jaccard >= 0.8
    over 5-word shingles)."""
    docs = read_table(spark, base_dir, "job_postings").select("job_id", "description")
    return near_duplicate_pairs(docs, "job_id", "description")


# ---------------------------------------------------------------- serving tables

def location_mentions_serving(spark: SparkSession, base_dir: str, now: _dt.datetime | None = None,
                              work_dir: str | None = None) -> DataFrame:
    """Upsert the location mention counts into the keyed batch location table
    (seeded from its stored rows) and return the table after the write.  A
    repeated run with the same ``now`` changes nothing."""
    d = work_dir or run_dir(spark, "location_mentions_serving")
    table = KeyedTable(spark, f"{d}/jobs_locations", LOCATION_COUNTS_SCHEMA, ["location"])
    table.seed(read_table(spark, base_dir, "serving_locations"))
    table.upsert(location_mentions(spark, base_dir, now))
    return table.current()


def keyword_mentions_serving(spark: SparkSession, base_dir: str, now: _dt.datetime | None = None,
                             work_dir: str | None = None) -> DataFrame:
    """Count words of four or more characters over all layouts and upsert them
    into the keyed words table; words not counted in this run keep their row."""
    d = work_dir or run_dir(spark, "keyword_mentions_serving")
    counts = keywords.keyword_counts_all(_layouts(spark, base_dir))
    rows = counts.select("word", F.col("count").alias("mentioned_times"),
                         F.lit(resolve_now(now)).cast("timestamp").alias("createdat"))
    table = KeyedTable(spark, f"{d}/words", WORD_COUNTS_SCHEMA, ["word"])
    rows = stored(rows, "keyword-mentions")
    table.upsert(rows)
    return rows


def streamed_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every locations-topic value decoded as UTF-8 exactly as sent."""
    return read_table(spark, base_dir, "location_messages").select(
        F.col("value").cast("string").alias("location"))


def location_catalog_merge(spark: SparkSession, base_dir: str, batch_list_dir: str | None = None,
                           streamed_list_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Set union of the batch location list and the streamed one, written to a
    new folder.  Earlier written lists are read when their folders are given
    (the batch list as CSV, the streamed list as text); otherwise both lists
    are taken from the tables.  A missing streamed list counts as empty."""
    if batch_list_dir:
        batch_list = scan_result_dir(spark, batch_list_dir, "location string")
    else:
        frames = _location_frames(spark, base_dir, LOCATION_SOURCES)
        batch_list = catalogs.union_sources(frames, LOCATION_SOURCES, "location")
    if streamed_list_dir:
        streamed = (spark.read.text(streamed_list_dir).select(F.col("value").alias("location"))
                    if fs.exists(spark, streamed_list_dir) else None)
    else:
        streamed = streamed_locations(spark, base_dir)
    merged = catalogs.merge_catalogs(batch_list, streamed)
    return write_then_return(spark, "location_catalog_merge", merged, sink_csv, out_dir)


def combined_location_counts(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Historical batch counts plus live topic counts under lower-cased keys,
    upserted into their own keyed table."""
    d = work_dir or run_dir(spark, "combined_location_counts")
    batch_counts = location_mentions(spark, base_dir)
    live_counts = live_mentions(read_table(spark, base_dir, "location_messages"))
    combined = catalogs.combined_location_counts(batch_counts, live_counts)
    schema = T.StructType([T.StructField("location", T.StringType()),
                           T.StructField("mentioned_times", T.LongType())])
    table = KeyedTable(spark, f"{d}/combined_locations", schema, ["location"])
    table.upsert(combined)
    return table.current()


# ---------------------------------------------------------------- listing health

def posting_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long postings stay open and how often they are relisted, per work type."""
    cols = ["job_id", "formatted_work_type", "original_listed_time", "listed_time", "expiry", "closed_time"]
    return counts.posting_freshness(read_table(spark, base_dir, "job_postings").select(*cols))


def sponsored_share_by_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sponsored share and engagement (applies, views) per posting domain."""
    cols = ["job_id", "posting_domain", "sponsored", "applies", "views"]
    return counts.sponsored_share_by_domain(read_table(spark, base_dir, "job_postings").select(*cols))


def skill_demand_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions of the known skills in free-text skill fields per month of listing: the
    UTC month of ``listed_time`` for main postings, ``Year`` and ``Month`` for
    online announcements (no month when they do not name a valid one)."""
    main = read_table(spark, base_dir, "job_postings").select(
        utc_month("listed_time").alias("month"), F.col("skills_desc").alias("text"))
    online = read_table(spark, base_dir, "online_jobs").select(
        F.when(F.col("Month").between(1, 12) & F.col("Year").between(1, 9999),
               F.make_date("Year", "Month", F.lit(1))).alias("month"),
        F.col("RequiredQual").alias("text"))
    return keywords.known_skills_by_month(main.unionByName(online))


def salary_by_experience_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly salary (pay period normalised) per experience level and currency:
    postings, mean and approximate quartiles."""
    cols = ["formatted_experience_level", "currency", "max_salary", "med_salary", "min_salary", "pay_period"]
    return salary.salary_by_experience_level(read_table(spark, base_dir, "job_postings").select(*cols))


# ---------------------------------------------------------------- approximate metrics and raw exports

def approx_distinct_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct locations over the four tables with one."""
    frames = _location_frames(spark, base_dir, ALL_LOCATION_SOURCES)
    locs = catalogs.union_sources(frames, ALL_LOCATION_SOURCES, "location")
    return approx_distinct(locs, "location", alias="approx_locations")


def approx_salary_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of yearly posted salaries (midpoint of the
    maximum and minimum figure)."""
    yearly = salary.yearly_salary(read_table(spark, base_dir, "job_postings"))
    return approx_quantiles(yearly, "salary")


def approx_top_keywords(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The twenty most frequent words over all layouts, in one pass."""
    return top_words(keywords.all_layout_words(_layouts(spark, base_dir)), k)


def export_lines_parse(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw export lines into merged-layout rows; rejected records go to
    a quarantine table beside the accepted rows."""
    d = out_dir or run_dir(spark, "export_lines_parse")
    accepted, rejected = parse_export_lines(read_table(spark, base_dir, "posting_lines"))
    rejected.write.mode("overwrite").parquet(f"{d}/quarantine")
    accepted.write.mode("overwrite").parquet(f"{d}/accepted")
    return spark.read.schema(accepted.schema).parquet(f"{d}/accepted")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the tables (one view per table name) stating what the jobs
# above return; the tests compare each job with its statement.

DISTINCT_LOCATIONS_SQL = r"""
SELECT DISTINCT location FROM job_postings
"""

LOCATION_CATALOG_SQL = r"""
SELECT location FROM (SELECT DISTINCT location FROM tech_jobs)
UNION ALL SELECT location FROM (SELECT DISTINCT "Location" AS location FROM merged_jobs)
UNION ALL SELECT location FROM (SELECT DISTINCT "Location" AS location FROM online_jobs)
"""

LOCATION_CATALOG_GLOBAL_SQL = r"""
SELECT DISTINCT location FROM (
  SELECT location FROM tech_jobs
  UNION ALL SELECT "Location" FROM merged_jobs
  UNION ALL SELECT "Location" FROM online_jobs)
"""

LOCATION_JOB_COUNTS_SQL = r"""
SELECT location, count(*) AS count FROM job_postings GROUP BY location
"""

SHORT_TITLES_SQL = r"""
SELECT title FROM job_postings WHERE title IS NOT NULL AND length(title) < 40
UNION ALL SELECT "Title" FROM online_jobs WHERE "Title" IS NOT NULL AND length("Title") < 40
"""

ROLE_JOB_COUNTS_SQL = r"""
SELECT title, count(*) AS count FROM job_postings GROUP BY title
"""

COMPANY_JOB_COUNTS_SQL = r"""
SELECT company_id, count(*) AS count FROM job_postings GROUP BY company_id
"""

AGENCY_JOB_COUNTS_SQL = r"""
SELECT agency, count(*) AS count FROM nyc_jobs GROUP BY agency
"""

AGENCY_OPEN_POSITIONS_SQL = r"""
SELECT agency, count(*) AS jobs, CAST(sum(positions) AS BIGINT) AS positions
FROM (SELECT agency, job_id, max(number_of_positions) AS positions FROM nyc_jobs GROUP BY agency, job_id)
GROUP BY agency
"""

COMPANY_LOCATION_COUNTS_SQL = r"""
SELECT company_id, location, count(*) AS postings FROM job_postings GROUP BY company_id, location
"""

COMPANY_MENTIONS_SQL = r"""
SELECT company, count(*) AS count FROM (
  SELECT company_name AS company FROM tech_jobs UNION ALL SELECT "Company" FROM online_jobs)
GROUP BY company
"""

UNIFIED_POSTINGS_SQL = r"""
SELECT 'job_postings' AS source, title, CAST(company_id AS VARCHAR) AS company, location FROM job_postings
UNION ALL SELECT 'tech_jobs', designation, company_name, location FROM tech_jobs
UNION ALL SELECT 'nyc_jobs', business_title, agency, CAST(NULL AS VARCHAR) FROM nyc_jobs
UNION ALL SELECT 'merged_jobs', "Category", CAST(NULL AS VARCHAR), "Location" FROM merged_jobs
UNION ALL SELECT 'online_jobs', "Title", "Company", "Location" FROM online_jobs
"""

ROLE_MENTIONS_ALL_SQL = r"""
SELECT title, count(*) AS postings, CAST(count(DISTINCT source) AS INTEGER) AS sources
FROM (SELECT source, trim(regexp_replace(lower(title), '\s+', ' ', 'g')) AS title FROM (
SELECT 'job_postings' AS source, title, CAST(company_id AS VARCHAR) AS company, location FROM job_postings
UNION ALL SELECT 'tech_jobs', designation, company_name, location FROM tech_jobs
UNION ALL SELECT 'nyc_jobs', business_title, agency, CAST(NULL AS VARCHAR) FROM nyc_jobs
UNION ALL SELECT 'merged_jobs', "Category", CAST(NULL AS VARCHAR), "Location" FROM merged_jobs
UNION ALL SELECT 'online_jobs', "Title", "Company", "Location" FROM online_jobs))
WHERE title IS NOT NULL AND title <> ''
GROUP BY title
"""

WORKPLACE_SHARE_BY_CATEGORY_SQL = r"""
SELECT "Category", count(*) AS postings,
  count(*) FILTER (WHERE "Workplace" = 'Remote') AS remote,
  count(*) FILTER (WHERE "Workplace" = 'Hybrid') AS hybrid,
  count(*) FILTER (WHERE "Workplace" = 'On-site') AS onsite,
  count(*) FILTER (WHERE "Workplace" IS NULL OR "Workplace" NOT IN ('Remote', 'Hybrid', 'On-site')) AS unknown,
  CAST(count(*) FILTER (WHERE "Workplace" = 'Remote') AS DOUBLE) / count(*) AS remote_share
FROM merged_jobs GROUP BY "Category"
"""

REMOTE_COUNT_SQL = r"""
SELECT count(*) FILTER (WHERE remote_allowed = '1.0') AS remote_count FROM job_postings
"""

REMOTE_COUNT_BOOLEAN_SQL = r"""
SELECT 'remote' AS key, count(*) AS count FROM job_postings WHERE lower(remote_allowed) = 'true' GROUP BY 1
"""

REMOTE_SHARE_SQL = r"""
SELECT count(*) FILTER (WHERE remote_allowed = '1.0') AS remote_count, count(*) AS total,
  CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE remote_allowed = '1.0') AS DOUBLE) / count(*) END AS remote_share
FROM job_postings
"""

REMOTE_SHARE_BY_COMPANY_SQL = r"""
SELECT company_id, count(*) AS total, count(*) FILTER (WHERE remote_allowed = '1.0') AS remote_count,
  CAST(count(*) FILTER (WHERE remote_allowed = '1.0') AS DOUBLE) / count(*) AS remote_share
FROM job_postings GROUP BY company_id
"""

AVERAGE_SALARY_SQL = r"""
SELECT 'salary' AS key, avg(v) AS avg_salary FROM (SELECT (CASE WHEN regexp_full_match(max_salary, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(regexp_replace(max_salary, '^\s+|\s+$', '', 'g') AS DOUBLE) END + CASE WHEN regexp_full_match(med_salary, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(regexp_replace(med_salary, '^\s+|\s+$', '', 'g') AS DOUBLE) END + CASE WHEN regexp_full_match(min_salary, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(regexp_replace(min_salary, '^\s+|\s+$', '', 'g') AS DOUBLE) END) / 3 AS v FROM job_postings) GROUP BY 1
"""

AVERAGE_SALARY_BY_PAY_PERIOD_SQL = r"""
SELECT pay_period, count(*) AS rows, avg(v) AS avg_salary, min(lo) AS lowest, max(hi) AS highest
FROM (SELECT pay_period, (CASE WHEN regexp_full_match(max_salary, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(regexp_replace(max_salary, '^\s+|\s+$', '', 'g') AS DOUBLE) END + CASE WHEN regexp_full_match(med_salary, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(regexp_replace(med_salary, '^\s+|\s+$', '', 'g') AS DOUBLE) END + CASE WHEN regexp_full_match(min_salary, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(regexp_replace(min_salary, '^\s+|\s+$', '', 'g') AS DOUBLE) END) / 3 AS v, CASE WHEN regexp_full_match(min_salary, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(regexp_replace(min_salary, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lo, CASE WHEN regexp_full_match(max_salary, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(regexp_replace(max_salary, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS hi FROM job_postings)
WHERE pay_period IS NOT NULL AND v IS NOT NULL
GROUP BY pay_period
"""

AVERAGE_SALARY_PER_LOCATION_SQL = r"""
SELECT location, count(v) AS usable, avg(v) AS avg_salary FROM (SELECT location, (CASE WHEN regexp_full_match(max_salary, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(regexp_replace(max_salary, '^\s+|\s+$', '', 'g') AS DOUBLE) END + CASE WHEN regexp_full_match(med_salary, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(regexp_replace(med_salary, '^\s+|\s+$', '', 'g') AS DOUBLE) END + CASE WHEN regexp_full_match(min_salary, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(regexp_replace(min_salary, '^\s+|\s+$', '', 'g') AS DOUBLE) END) / 3 AS v FROM job_postings) GROUP BY location
"""

AVERAGE_SALARY_PER_ROLE_SQL = r"""
SELECT title, avg(v) AS avg_salary FROM (SELECT title, (CASE WHEN regexp_full_match(max_salary, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(regexp_replace(max_salary, '^\s+|\s+$', '', 'g') AS DOUBLE) END + CASE WHEN regexp_full_match(med_salary, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(regexp_replace(med_salary, '^\s+|\s+$', '', 'g') AS DOUBLE) END + CASE WHEN regexp_full_match(min_salary, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*') THEN CAST(regexp_replace(min_salary, '^\s+|\s+$', '', 'g') AS DOUBLE) END) / 3 AS v FROM job_postings) GROUP BY title
"""

TECH_SKILL_DEMAND_SQL = r"""
SELECT skill, count(*) FILTER (WHERE flag = 1) AS postings,
  CAST(count(*) FILTER (WHERE flag = 1) AS DOUBLE) / (SELECT count(*) FROM tech_jobs) AS share
FROM (UNPIVOT (SELECT python, cpp, java, hadoop, scala, flask, pandas, spark, numpy, php, sql, mysql, css, mongodb, nltk, tensorflow, linux, ruby, javascript, django, react, reactjs, ai, ui, tableau, nodejs, excel, power_bi, selenium, html, ml FROM tech_jobs) ON python, cpp, java, hadoop, scala, flask, pandas, spark, numpy, php, sql, mysql, css, mongodb, nltk, tensorflow, linux, ruby, javascript, django, react, reactjs, ai, ui, tableau, nodejs, excel, power_bi, selenium, html, ml INTO NAME skill VALUE flag)
GROUP BY skill
"""

SKILL_DEMAND_BY_CLASS_SQL = r"""
WITH rows AS (SELECT row_number() OVER () AS rid, class, python, cpp, java, hadoop, scala, flask, pandas, spark, numpy, php, sql, mysql, css, mongodb, nltk, tensorflow, linux, ruby, javascript, django, react, reactjs, ai, ui, tableau, nodejs, excel, power_bi, selenium, html, ml FROM tech_jobs),
long AS (UNPIVOT rows ON python, cpp, java, hadoop, scala, flask, pandas, spark, numpy, php, sql, mysql, css, mongodb, nltk, tensorflow, linux, ruby, javascript, django, react, reactjs, ai, ui, tableau, nodejs, excel, power_bi, selenium, html, ml INTO NAME skill VALUE flag),
sizes AS (SELECT class, count(*) AS n FROM tech_jobs GROUP BY class)
SELECT l.class, l.skill, count(*) FILTER (WHERE l.flag = 1) AS postings,
  CAST(count(*) FILTER (WHERE l.flag = 1) AS DOUBLE) / any_value(s.n) AS share
FROM long l JOIN sizes s ON l.class IS NOT DISTINCT FROM s.class
GROUP BY l.class, l.skill
"""

SKILL_PAIRS_SQL = r"""
WITH rows AS (SELECT row_number() OVER () AS rid, python, cpp, java, hadoop, scala, flask, pandas, spark, numpy, php, sql, mysql, css, mongodb, nltk, tensorflow, linux, ruby, javascript, django, react, reactjs, ai, ui, tableau, nodejs, excel, power_bi, selenium, html, ml FROM tech_jobs),
long AS (SELECT rid, skill FROM (UNPIVOT rows ON python, cpp, java, hadoop, scala, flask, pandas, spark, numpy, php, sql, mysql, css, mongodb, nltk, tensorflow, linux, ruby, javascript, django, react, reactjs, ai, ui, tableau, nodejs, excel, power_bi, selenium, html, ml INTO NAME skill VALUE flag) WHERE flag = 1)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS pairs
FROM long a JOIN long b ON a.rid = b.rid AND a.skill < b.skill
GROUP BY a.skill, b.skill
"""

SKILL_KEYWORDS_SQL = r"""
SELECT skill, count(*) AS count FROM (
  SELECT unnest(regexp_extract_all(lower(t), '[\p{L}\p{N}+#]+(?:\.[\p{L}\p{N}]+)*')) AS skill FROM (
    SELECT skills_desc AS t FROM job_postings UNION ALL SELECT "RequiredQual" FROM online_jobs))
GROUP BY skill
"""

KEYWORD_RANKING_SQL = r"""
WITH words AS (
  SELECT 'job_postings' AS source, unnest(string_split(concat_ws(' ', CAST("job_id" AS VARCHAR), CAST("company_id" AS VARCHAR), CAST("title" AS VARCHAR), CAST("description" AS VARCHAR), CAST("max_salary" AS VARCHAR), CAST("med_salary" AS VARCHAR), CAST("min_salary" AS VARCHAR), CAST("pay_period" AS VARCHAR), CAST("formatted_work_type" AS VARCHAR), CAST("location" AS VARCHAR), CAST("applies" AS VARCHAR), CAST("remote_allowed" AS VARCHAR), CAST("views" AS VARCHAR), CAST("job_posting_url" AS VARCHAR), CAST("application_url" AS VARCHAR), CAST("application_type" AS VARCHAR), CAST("formatted_experience_level" AS VARCHAR), CAST("skills_desc" AS VARCHAR), CAST("posting_domain" AS VARCHAR), CAST("sponsored" AS VARCHAR), CAST("work_type" AS VARCHAR), CAST("currency" AS VARCHAR), CAST("compensation_type" AS VARCHAR), CAST("scraped" AS VARCHAR)), ' ')) AS word FROM job_postings
  UNION ALL SELECT 'tech_jobs' AS source, unnest(string_split(concat_ws(' ', CAST("company_name" AS VARCHAR), CAST("class" AS VARCHAR), CAST("designation" AS VARCHAR), CAST("location" AS VARCHAR), CAST("total_applicants" AS VARCHAR), CAST("linkedin_followers" AS VARCHAR), CAST("level" AS VARCHAR), CAST("involvement" AS VARCHAR), CAST("employee_count" AS VARCHAR), CAST("industry" AS VARCHAR), CAST("python" AS VARCHAR), CAST("cpp" AS VARCHAR), CAST("java" AS VARCHAR), CAST("hadoop" AS VARCHAR), CAST("scala" AS VARCHAR), CAST("flask" AS VARCHAR), CAST("pandas" AS VARCHAR), CAST("spark" AS VARCHAR), CAST("numpy" AS VARCHAR), CAST("php" AS VARCHAR), CAST("sql" AS VARCHAR), CAST("mysql" AS VARCHAR), CAST("css" AS VARCHAR), CAST("mongodb" AS VARCHAR), CAST("nltk" AS VARCHAR), CAST("tensorflow" AS VARCHAR), CAST("linux" AS VARCHAR), CAST("ruby" AS VARCHAR), CAST("javascript" AS VARCHAR), CAST("django" AS VARCHAR), CAST("react" AS VARCHAR), CAST("reactjs" AS VARCHAR), CAST("ai" AS VARCHAR), CAST("ui" AS VARCHAR), CAST("tableau" AS VARCHAR), CAST("nodejs" AS VARCHAR), CAST("excel" AS VARCHAR), CAST("power_bi" AS VARCHAR), CAST("selenium" AS VARCHAR), CAST("html" AS VARCHAR), CAST("ml" AS VARCHAR)), ' ')) AS word FROM tech_jobs
  UNION ALL SELECT 'nyc_jobs' AS source, unnest(string_split(concat_ws(' ', CAST("job_id" AS VARCHAR), CAST("agency" AS VARCHAR), CAST("posting_type" AS VARCHAR), CAST("number_of_positions" AS VARCHAR), CAST("business_title" AS VARCHAR), CAST("civil_service_title" AS VARCHAR), CAST("title_code_no" AS VARCHAR), CAST("level" AS VARCHAR), CAST("job_category" AS VARCHAR), CAST("full_time_part_time_indicator" AS VARCHAR), CAST("salary" AS VARCHAR)), ' ')) AS word FROM nyc_jobs
  UNION ALL SELECT 'merged_jobs' AS source, unnest(string_split(concat_ws(' ', CAST("_c0" AS VARCHAR), CAST("Category" AS VARCHAR), CAST("Workplace" AS VARCHAR), CAST("Location" AS VARCHAR), CAST("Department" AS VARCHAR), CAST("Type" AS VARCHAR)), ' ')) AS word FROM merged_jobs
  UNION ALL SELECT 'online_jobs' AS source, unnest(string_split(concat_ws(' ', CAST("jobpost" AS VARCHAR), CAST("date" AS VARCHAR), CAST("Title" AS VARCHAR), CAST("Company" AS VARCHAR), CAST("AnnouncementCode" AS VARCHAR), CAST("Term" AS VARCHAR), CAST("Eligibility" AS VARCHAR), CAST("Audience" AS VARCHAR), CAST("StartDate" AS VARCHAR), CAST("Duration" AS VARCHAR), CAST("Location" AS VARCHAR), CAST("JobDescription" AS VARCHAR), CAST("JobRequirment" AS VARCHAR), CAST("RequiredQual" AS VARCHAR), CAST("Salary" AS VARCHAR), CAST("ApplicationP" AS VARCHAR), CAST("OpeningDate" AS VARCHAR), CAST("Deadline" AS VARCHAR), CAST("Notes" AS VARCHAR), CAST("AboutC" AS VARCHAR), CAST("Attach" AS VARCHAR), CAST("Year" AS VARCHAR), CAST("Month" AS VARCHAR)), ' ')) AS word FROM online_jobs)
SELECT word, count(*) AS count FROM words WHERE length(word) >= 4 GROUP BY word ORDER BY count DESC, word
"""

TOP_KEYWORDS_SQL = r"""
WITH words AS (
  SELECT 'job_postings' AS source, unnest(string_split(concat_ws(' ', CAST("job_id" AS VARCHAR), CAST("company_id" AS VARCHAR), CAST("title" AS VARCHAR), CAST("description" AS VARCHAR), CAST("max_salary" AS VARCHAR), CAST("med_salary" AS VARCHAR), CAST("min_salary" AS VARCHAR), CAST("pay_period" AS VARCHAR), CAST("formatted_work_type" AS VARCHAR), CAST("location" AS VARCHAR), CAST("applies" AS VARCHAR), CAST("remote_allowed" AS VARCHAR), CAST("views" AS VARCHAR), CAST("job_posting_url" AS VARCHAR), CAST("application_url" AS VARCHAR), CAST("application_type" AS VARCHAR), CAST("formatted_experience_level" AS VARCHAR), CAST("skills_desc" AS VARCHAR), CAST("posting_domain" AS VARCHAR), CAST("sponsored" AS VARCHAR), CAST("work_type" AS VARCHAR), CAST("currency" AS VARCHAR), CAST("compensation_type" AS VARCHAR), CAST("scraped" AS VARCHAR)), ' ')) AS word FROM job_postings
  UNION ALL SELECT 'tech_jobs' AS source, unnest(string_split(concat_ws(' ', CAST("company_name" AS VARCHAR), CAST("class" AS VARCHAR), CAST("designation" AS VARCHAR), CAST("location" AS VARCHAR), CAST("total_applicants" AS VARCHAR), CAST("linkedin_followers" AS VARCHAR), CAST("level" AS VARCHAR), CAST("involvement" AS VARCHAR), CAST("employee_count" AS VARCHAR), CAST("industry" AS VARCHAR), CAST("python" AS VARCHAR), CAST("cpp" AS VARCHAR), CAST("java" AS VARCHAR), CAST("hadoop" AS VARCHAR), CAST("scala" AS VARCHAR), CAST("flask" AS VARCHAR), CAST("pandas" AS VARCHAR), CAST("spark" AS VARCHAR), CAST("numpy" AS VARCHAR), CAST("php" AS VARCHAR), CAST("sql" AS VARCHAR), CAST("mysql" AS VARCHAR), CAST("css" AS VARCHAR), CAST("mongodb" AS VARCHAR), CAST("nltk" AS VARCHAR), CAST("tensorflow" AS VARCHAR), CAST("linux" AS VARCHAR), CAST("ruby" AS VARCHAR), CAST("javascript" AS VARCHAR), CAST("django" AS VARCHAR), CAST("react" AS VARCHAR), CAST("reactjs" AS VARCHAR), CAST("ai" AS VARCHAR), CAST("ui" AS VARCHAR), CAST("tableau" AS VARCHAR), CAST("nodejs" AS VARCHAR), CAST("excel" AS VARCHAR), CAST("power_bi" AS VARCHAR), CAST("selenium" AS VARCHAR), CAST("html" AS VARCHAR), CAST("ml" AS VARCHAR)), ' ')) AS word FROM tech_jobs
  UNION ALL SELECT 'nyc_jobs' AS source, unnest(string_split(concat_ws(' ', CAST("job_id" AS VARCHAR), CAST("agency" AS VARCHAR), CAST("posting_type" AS VARCHAR), CAST("number_of_positions" AS VARCHAR), CAST("business_title" AS VARCHAR), CAST("civil_service_title" AS VARCHAR), CAST("title_code_no" AS VARCHAR), CAST("level" AS VARCHAR), CAST("job_category" AS VARCHAR), CAST("full_time_part_time_indicator" AS VARCHAR), CAST("salary" AS VARCHAR)), ' ')) AS word FROM nyc_jobs
  UNION ALL SELECT 'merged_jobs' AS source, unnest(string_split(concat_ws(' ', CAST("_c0" AS VARCHAR), CAST("Category" AS VARCHAR), CAST("Workplace" AS VARCHAR), CAST("Location" AS VARCHAR), CAST("Department" AS VARCHAR), CAST("Type" AS VARCHAR)), ' ')) AS word FROM merged_jobs
  UNION ALL SELECT 'online_jobs' AS source, unnest(string_split(concat_ws(' ', CAST("jobpost" AS VARCHAR), CAST("date" AS VARCHAR), CAST("Title" AS VARCHAR), CAST("Company" AS VARCHAR), CAST("AnnouncementCode" AS VARCHAR), CAST("Term" AS VARCHAR), CAST("Eligibility" AS VARCHAR), CAST("Audience" AS VARCHAR), CAST("StartDate" AS VARCHAR), CAST("Duration" AS VARCHAR), CAST("Location" AS VARCHAR), CAST("JobDescription" AS VARCHAR), CAST("JobRequirment" AS VARCHAR), CAST("RequiredQual" AS VARCHAR), CAST("Salary" AS VARCHAR), CAST("ApplicationP" AS VARCHAR), CAST("OpeningDate" AS VARCHAR), CAST("Deadline" AS VARCHAR), CAST("Notes" AS VARCHAR), CAST("AboutC" AS VARCHAR), CAST("Attach" AS VARCHAR), CAST("Year" AS VARCHAR), CAST("Month" AS VARCHAR)), ' ')) AS word FROM online_jobs),
counts AS (SELECT word, count(*) AS count FROM words WHERE length(word) >= 4 GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word LIMIT 20
"""

KEYWORD_COUNTS_BY_SOURCE_SQL = r"""
WITH words AS (
  SELECT 'job_postings' AS source, unnest(string_split(concat_ws(' ', CAST("job_id" AS VARCHAR), CAST("company_id" AS VARCHAR), CAST("title" AS VARCHAR), CAST("description" AS VARCHAR), CAST("max_salary" AS VARCHAR), CAST("med_salary" AS VARCHAR), CAST("min_salary" AS VARCHAR), CAST("pay_period" AS VARCHAR), CAST("formatted_work_type" AS VARCHAR), CAST("location" AS VARCHAR), CAST("applies" AS VARCHAR), CAST("remote_allowed" AS VARCHAR), CAST("views" AS VARCHAR), CAST("job_posting_url" AS VARCHAR), CAST("application_url" AS VARCHAR), CAST("application_type" AS VARCHAR), CAST("formatted_experience_level" AS VARCHAR), CAST("skills_desc" AS VARCHAR), CAST("posting_domain" AS VARCHAR), CAST("sponsored" AS VARCHAR), CAST("work_type" AS VARCHAR), CAST("currency" AS VARCHAR), CAST("compensation_type" AS VARCHAR), CAST("scraped" AS VARCHAR)), ' ')) AS word FROM job_postings
  UNION ALL SELECT 'tech_jobs' AS source, unnest(string_split(concat_ws(' ', CAST("company_name" AS VARCHAR), CAST("class" AS VARCHAR), CAST("designation" AS VARCHAR), CAST("location" AS VARCHAR), CAST("total_applicants" AS VARCHAR), CAST("linkedin_followers" AS VARCHAR), CAST("level" AS VARCHAR), CAST("involvement" AS VARCHAR), CAST("employee_count" AS VARCHAR), CAST("industry" AS VARCHAR), CAST("python" AS VARCHAR), CAST("cpp" AS VARCHAR), CAST("java" AS VARCHAR), CAST("hadoop" AS VARCHAR), CAST("scala" AS VARCHAR), CAST("flask" AS VARCHAR), CAST("pandas" AS VARCHAR), CAST("spark" AS VARCHAR), CAST("numpy" AS VARCHAR), CAST("php" AS VARCHAR), CAST("sql" AS VARCHAR), CAST("mysql" AS VARCHAR), CAST("css" AS VARCHAR), CAST("mongodb" AS VARCHAR), CAST("nltk" AS VARCHAR), CAST("tensorflow" AS VARCHAR), CAST("linux" AS VARCHAR), CAST("ruby" AS VARCHAR), CAST("javascript" AS VARCHAR), CAST("django" AS VARCHAR), CAST("react" AS VARCHAR), CAST("reactjs" AS VARCHAR), CAST("ai" AS VARCHAR), CAST("ui" AS VARCHAR), CAST("tableau" AS VARCHAR), CAST("nodejs" AS VARCHAR), CAST("excel" AS VARCHAR), CAST("power_bi" AS VARCHAR), CAST("selenium" AS VARCHAR), CAST("html" AS VARCHAR), CAST("ml" AS VARCHAR)), ' ')) AS word FROM tech_jobs
  UNION ALL SELECT 'nyc_jobs' AS source, unnest(string_split(concat_ws(' ', CAST("job_id" AS VARCHAR), CAST("agency" AS VARCHAR), CAST("posting_type" AS VARCHAR), CAST("number_of_positions" AS VARCHAR), CAST("business_title" AS VARCHAR), CAST("civil_service_title" AS VARCHAR), CAST("title_code_no" AS VARCHAR), CAST("level" AS VARCHAR), CAST("job_category" AS VARCHAR), CAST("full_time_part_time_indicator" AS VARCHAR), CAST("salary" AS VARCHAR)), ' ')) AS word FROM nyc_jobs
  UNION ALL SELECT 'merged_jobs' AS source, unnest(string_split(concat_ws(' ', CAST("_c0" AS VARCHAR), CAST("Category" AS VARCHAR), CAST("Workplace" AS VARCHAR), CAST("Location" AS VARCHAR), CAST("Department" AS VARCHAR), CAST("Type" AS VARCHAR)), ' ')) AS word FROM merged_jobs
  UNION ALL SELECT 'online_jobs' AS source, unnest(string_split(concat_ws(' ', CAST("jobpost" AS VARCHAR), CAST("date" AS VARCHAR), CAST("Title" AS VARCHAR), CAST("Company" AS VARCHAR), CAST("AnnouncementCode" AS VARCHAR), CAST("Term" AS VARCHAR), CAST("Eligibility" AS VARCHAR), CAST("Audience" AS VARCHAR), CAST("StartDate" AS VARCHAR), CAST("Duration" AS VARCHAR), CAST("Location" AS VARCHAR), CAST("JobDescription" AS VARCHAR), CAST("JobRequirment" AS VARCHAR), CAST("RequiredQual" AS VARCHAR), CAST("Salary" AS VARCHAR), CAST("ApplicationP" AS VARCHAR), CAST("OpeningDate" AS VARCHAR), CAST("Deadline" AS VARCHAR), CAST("Notes" AS VARCHAR), CAST("AboutC" AS VARCHAR), CAST("Attach" AS VARCHAR), CAST("Year" AS VARCHAR), CAST("Month" AS VARCHAR)), ' ')) AS word FROM online_jobs)
SELECT source, word, count(*) AS count FROM words WHERE length(word) >= 4 GROUP BY source, word
"""

WORD_COUNT_LINES_SQL = r"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM posting_lines)
GROUP BY word
"""

POSITIONAL_FIELD_COUNTS_SQL = r"""
SELECT f[3] AS field, count(*) AS count FROM (
  SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM posting_lines)
WHERE len(f) > 3 GROUP BY field
"""

UPPERCASE_EXPORT_SQL = r"""
SELECT upper(replace(CAST("jobpost" AS VARCHAR), 'ß', 'SS')) AS "jobpost", upper(replace(CAST("date" AS VARCHAR), 'ß', 'SS')) AS "date", upper(replace(CAST("Title" AS VARCHAR), 'ß', 'SS')) AS "Title", upper(replace(CAST("Company" AS VARCHAR), 'ß', 'SS')) AS "Company", upper(replace(CAST("AnnouncementCode" AS VARCHAR), 'ß', 'SS')) AS "AnnouncementCode", upper(replace(CAST("Term" AS VARCHAR), 'ß', 'SS')) AS "Term", upper(replace(CAST("Eligibility" AS VARCHAR), 'ß', 'SS')) AS "Eligibility", upper(replace(CAST("Audience" AS VARCHAR), 'ß', 'SS')) AS "Audience", upper(replace(CAST("StartDate" AS VARCHAR), 'ß', 'SS')) AS "StartDate", upper(replace(CAST("Duration" AS VARCHAR), 'ß', 'SS')) AS "Duration", upper(replace(CAST("Location" AS VARCHAR), 'ß', 'SS')) AS "Location", upper(replace(CAST("JobDescription" AS VARCHAR), 'ß', 'SS')) AS "JobDescription", upper(replace(CAST("JobRequirment" AS VARCHAR), 'ß', 'SS')) AS "JobRequirment", upper(replace(CAST("RequiredQual" AS VARCHAR), 'ß', 'SS')) AS "RequiredQual", upper(replace(CAST("Salary" AS VARCHAR), 'ß', 'SS')) AS "Salary", upper(replace(CAST("ApplicationP" AS VARCHAR), 'ß', 'SS')) AS "ApplicationP", upper(replace(CAST("OpeningDate" AS VARCHAR), 'ß', 'SS')) AS "OpeningDate", upper(replace(CAST("Deadline" AS VARCHAR), 'ß', 'SS')) AS "Deadline", upper(replace(CAST("Notes" AS VARCHAR), 'ß', 'SS')) AS "Notes", upper(replace(CAST("AboutC" AS VARCHAR), 'ß', 'SS')) AS "AboutC", upper(replace(CAST("Attach" AS VARCHAR), 'ß', 'SS')) AS "Attach", upper(replace(CAST("Year" AS VARCHAR), 'ß', 'SS')) AS "Year", upper(replace(CAST("Month" AS VARCHAR), 'ß', 'SS')) AS "Month", upper(replace(CAST("IT" AS VARCHAR), 'ß', 'SS')) AS "IT" FROM online_jobs
"""

LOCATION_CATALOG_MERGE_SQL = r"""
SELECT DISTINCT location FROM (
  SELECT location FROM tech_jobs
  UNION ALL SELECT "Location" FROM merged_jobs
  UNION ALL SELECT "Location" FROM online_jobs
  UNION ALL SELECT decode(value) FROM location_messages)
"""

COMBINED_LOCATION_COUNTS_SQL = r"""
WITH batch AS (
  SELECT location FROM tech_jobs
  UNION ALL SELECT "Location" FROM merged_jobs
  UNION ALL SELECT "Location" FROM online_jobs),
live AS (
  SELECT CASE WHEN starts_with(v, '{')
              THEN CASE WHEN json_valid(v) THEN json_extract_string(v, '$.location') END
              ELSE v END AS location
  FROM (SELECT decode(value) AS v FROM location_messages)),
keys AS (
  SELECT lower(location) AS location FROM batch WHERE location IS NOT NULL
  UNION ALL SELECT lower(location) FROM live WHERE location IS NOT NULL)
SELECT location, count(*) AS mentioned_times FROM keys WHERE location <> '' GROUP BY location
"""


POSTING_FRESHNESS_SQL = r"""
WITH jobs AS (SELECT DISTINCT ON (job_id) * FROM job_postings)
SELECT formatted_work_type, count(*) AS postings,
  count(*) FILTER (WHERE listed_time > original_listed_time) AS relisted,
  avg((epoch_us(expiry) - epoch_us(listed_time)) / 86400000000.0) AS avg_days_to_expiry,
  count(closed_time) AS closed,
  avg((epoch_us(closed_time) - epoch_us(listed_time)) / 86400000000.0) AS avg_days_to_close
FROM jobs GROUP BY formatted_work_type
"""

SPONSORED_SHARE_BY_DOMAIN_SQL = r"""
WITH jobs AS (SELECT DISTINCT ON (job_id) * FROM job_postings)
SELECT posting_domain, count(*) AS postings, count(*) FILTER (WHERE sponsored = 1) AS sponsored,
  avg(applies) AS avg_applies, avg(views) AS avg_views,
  CAST(count(*) FILTER (WHERE sponsored = 1) AS DOUBLE) / count(*) AS sponsored_share
FROM jobs GROUP BY posting_domain
"""

SKILL_DEMAND_BY_MONTH_SQL = r"""
WITH texts AS (
  SELECT CAST(date_trunc('month', timezone('UTC', listed_time)) AS DATE) AS month, skills_desc AS t FROM job_postings
  UNION ALL
  SELECT CASE WHEN "Month" BETWEEN 1 AND 12 AND "Year" BETWEEN 1 AND 9999 THEN make_date("Year", "Month", 1) END,
         "RequiredQual" FROM online_jobs)
SELECT month, skill, count(*) AS count FROM (
  SELECT month, CASE token WHEN 'c++' THEN 'cpp' WHEN 'powerbi' THEN 'power_bi' WHEN 'node.js' THEN 'nodejs'
                           WHEN 'react.js' THEN 'reactjs' ELSE token END AS skill
  FROM (SELECT month, unnest(regexp_extract_all(regexp_replace(lower(t), '\bpower\s+bi\b', 'powerbi', 'g'),
                                                '[\p{L}\p{N}+#]+(?:\.[\p{L}\p{N}]+)*')) AS token FROM texts)
  WHERE token NOT IN ('cpp', 'power_bi'))
WHERE skill IN ('python', 'cpp', 'java', 'hadoop', 'scala', 'flask', 'pandas', 'spark', 'numpy', 'php', 'sql', 'mysql', 'css',
  'mongodb', 'nltk', 'tensorflow', 'linux', 'ruby', 'javascript', 'django', 'react', 'reactjs', 'ai', 'ui', 'tableau',
  'nodejs', 'excel', 'power_bi', 'selenium', 'html', 'ml')
GROUP BY month, skill
"""
