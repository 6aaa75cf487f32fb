"""Jobs that follow postings over time, on the feed and in the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.functions.parse import utc_month
from hiresight.functions.text import normalise_title
from hiresight.operators import feed, history, keywords, stated_salaries
from hiresight.operators.salary_trend import SalaryTrend
from hiresight.plans.feed import feed_records
from hiresight.runtime import run_dir, stored
from hiresight.sources.tables import read_table
from hiresight.streaming.feed_streams import serving_rows


def feed_posting_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every job on the feed, with the time it held, written
    as a table; the serving table keeps only the latest."""
    path = out_dir or run_dir(spark, "feed_posting_history")
    versions = history.posting_versions(serving_rows(feed_records(spark, base_dir)))
    versions.write.mode("overwrite").parquet(path)
    return spark.read.schema(versions.schema).parquet(path)


def serving_postings_audit(spark: SparkSession, base_dir: str, repair_dir: str | None = None) -> DataFrame:
    """Compare the postings serving table with a replay of the feed; the
    feed's rows for missing and stale keys are written to a repair table."""
    replayed = history.latest_rows(serving_rows(feed_records(spark, base_dir)))
    audit = history.store_audit(replayed, read_table(spark, base_dir, "serving_postings"))
    broken = audit.where(F.col("status").isin("missing", "stale"))
    replayed.join(broken, "joburl", "left_semi").write.mode("overwrite").parquet(
        repair_dir or run_dir(spark, "serving_postings_repair"))
    return audit


def open_jobs_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs listed, ended and open per UTC day, to follow the job market."""
    return history.open_jobs_daily(read_table(spark, base_dir, "job_postings").select(
        "job_id", "original_listed_time", "expiry", "closed_time"))


def role_distinctive_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words that set each job title's descriptions apart."""
    postings = (read_table(spark, base_dir, "job_postings").select("job_id", normalise_title("title").alias("title"), "description")
                .where("description is not null and title != ''").dropDuplicates(["job_id"]))
    return keywords.distinctive_words(postings)


def salary_per_job_all_sources(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Average salary per job title over every source that states one, apart
    for each currency and pay period.

    One row per posting is written as a table; salaries that are stated but
    cannot be read go to a quarantine table beside it."""
    path = out_dir or run_dir(spark, "salary_per_job_all_sources")
    main = read_table(spark, base_dir, "job_postings").distinct().select(
        F.lit("job_postings").alias("source"), "title", stated_salaries.salary_from_figures().alias("s"),
        F.nullif(F.concat_ws(" | ", "max_salary", "med_salary", "min_salary"), F.lit("")).alias("stated"))
    feed_rows = feed.latest_postings(feed.parse_postings(feed_records(spark, base_dir)))
    texts = [("nyc_jobs", read_table(spark, base_dir, "nyc_jobs").distinct(), "business_title", "salary"),
             ("online_jobs", read_table(spark, base_dir, "online_jobs").distinct(), "Title", "Salary"),
             ("feed_messages", feed_rows, "posting.title", "posting.salary")]
    for source, rows, title, salary in texts:
        main = main.unionByName(rows.select(F.lit(source).alias("source"), F.col(title).alias("title"),
                                            stated_salaries.salary_from_text(F.col(salary)).alias("s"),
                                            F.nullif(F.col(salary), F.lit("")).alias("stated")))
    rows = stored(main.select("source", normalise_title("title").alias("title"), "s.*", "stated"), "stated-salaries")
    rows.where("salary is null and stated is not null").write.mode("overwrite").parquet(f"{path}/quarantine")
    rows.where("salary is not null").write.mode("overwrite").parquet(f"{path}/salaries")
    return stated_salaries.salary_per_title(rows)


def salary_trend_by_title(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Median pay per title, currency, pay period and month, over three months.

    With the ``work_dir`` of an earlier run only new postings are taken in."""
    trend = SalaryTrend(spark, work_dir or run_dir(spark, "salary_trend_by_title"))
    postings = read_table(spark, base_dir, "job_postings").select(
        "job_id", normalise_title("title").alias("title"), utc_month("original_listed_time").alias("month"), stated_salaries.salary_from_figures().alias("s"))
    trend.load(postings.where("s.salary is not null and title != ''").select("job_id", "title", "month", "s.*"))
    return trend.medians()


# ---------------------------------------------------------------- reference SQL

OPEN_JOBS_DAILY_SQL = r"""
WITH jobs AS (
  SELECT DISTINCT job_id, CAST(timezone('UTC', original_listed_time) AS DATE) AS s,
    greatest(CAST(timezone('UTC', original_listed_time) AS DATE), CAST(timezone('UTC', least(expiry, closed_time)) AS DATE)) AS g,
    least(expiry, closed_time) IS NOT NULL AS ends
  FROM job_postings),
days AS (SELECT CAST(unnest(generate_series(min(s), max(s), INTERVAL 1 DAY)) AS DATE) AS day FROM jobs)
SELECT day, (SELECT count(*) FROM jobs WHERE s = day) AS listed,
  (SELECT count(*) FROM jobs WHERE ends AND g = day) AS ended,
  (SELECT count(*) FROM jobs WHERE s <= day AND (NOT ends OR g >= day)) AS open
FROM days
"""

ROLE_DISTINCTIVE_WORDS_SQL = r"""
WITH p AS (
  SELECT DISTINCT job_id, trim(regexp_replace(lower(title), '\s+', ' ', 'g')) AS title, description
  FROM job_postings WHERE description IS NOT NULL),
q AS (SELECT * FROM p WHERE title <> ''),
w AS (SELECT job_id, title, unnest(list_distinct(regexp_extract_all(lower(description), '[\p{L}\p{N}+#]+(?:\.[\p{L}\p{N}]+)*'))) AS word FROM q),
t AS (SELECT title, count(*) AS n FROM q GROUP BY title),
b AS (SELECT word, count(*) AS b FROM w GROUP BY word),
x AS (SELECT title, word, count(*) AS a FROM w GROUP BY title, word),
s AS (
  SELECT title, word, a::DOUBLE AS a, b::DOUBLE AS b, n::DOUBLE AS n, (SELECT count(*) FROM q)::DOUBLE AS m
  FROM x JOIN t USING (title) JOIN b USING (word)),
scored AS (
  SELECT *, 2 * (a * ln(a * m / (n * b))
    + CASE WHEN n > a THEN (n - a) * ln((n - a) * m / (n * (m - b))) ELSE 0 END
    + CASE WHEN b > a THEN (b - a) * ln((b - a) * m / ((m - n) * b)) ELSE 0 END
    + CASE WHEN m - n - b + a > 0 THEN (m - n - b + a) * ln((m - n - b + a) * m / ((m - n) * (m - b))) ELSE 0 END) AS score
  FROM s WHERE a * m > b * n),
ranked AS (SELECT *, row_number() OVER (PARTITION BY title ORDER BY round(score, 9) DESC, word) AS rank FROM scored)
SELECT title, CAST(rank AS INTEGER) AS rank, word, CAST(a AS BIGINT) AS postings, a / n AS share, score FROM ranked WHERE rank <= 10
"""
