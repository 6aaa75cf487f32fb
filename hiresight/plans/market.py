"""Jobs that relate titles, skills, employers and places across the posting tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.functions.text import normalise_title, resolve_escapes
from hiresight.operators import feed, frequent_words, keywords, skill_sets, skill_vectors, spellings, stated_salaries
from hiresight.plans.common import tables
from hiresight.plans.feed import feed_records
from hiresight.runtime import run_dir, stored
from hiresight.schemas import LAYOUTS, POSTING_TABLES, SKILL_COLUMNS
from hiresight.sources.tables import read_table


def location_cleanup(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every location and the standard spelling that it most likely means.

    The mapping, and the mentions of each standard, are written as tables."""
    path = out_dir or run_dir(spark, "location_cleanup")
    names = [read_table(spark, base_dir, t).select(normalise_title(LAYOUTS[t]["location"]).alias("location"))
             for t in ("job_postings", "tech_jobs", "merged_jobs", "online_jobs")]
    rows = names[0].unionByName(names[1]).unionByName(names[2]).unionByName(names[3]).where("location != ''")
    found = spellings.standard_spellings(stored(rows.groupBy("location").agg(F.count(F.lit(1)).alias("mentions")), "location-mentions"))
    found.select("location", "standard", "mentions").write.parquet(f"{path}/spellings")
    found = spark.read.parquet(f"{path}/spellings")
    found.groupBy("standard").agg(F.sum("mentions").alias("mentions")).write.parquet(f"{path}/mentions")
    return found


def job_master_list(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row for each distinct job of all sources that name the employer, written as a table."""
    path = out_dir or run_dir(spark, "job_master_list")
    sources = {t: (read_table(spark, base_dir, t), *[LAYOUTS[t][c] for c in ("title", "company", "location")])
               for t in ("tech_jobs", "nyc_jobs", "online_jobs")}
    latest = feed.latest_postings(feed.parse_postings(feed_records(spark, base_dir)))
    fields = {f: resolve_escapes(f"posting.{f}").alias(f) for f in ("title", "companyName", "location")}
    sources["feed_messages"] = (latest.select(*fields.values()), *fields)
    rows = None
    for name, (table, *columns) in sources.items():
        values = [F.nullif(normalise_title(c), F.lit("")) if c else F.lit(None).cast("string") for c in columns]
        own = table.select(F.lit(name).alias("source"), *[v.alias(c) for v, c in zip(values, ("title", "company", "location"))])
        rows = own if rows is None else rows.unionByName(own)
    jobs = rows.where("title is not null and company is not null").groupBy("title", "company", "location").agg(
        F.count(F.lit(1)).alias("postings"), F.array_sort(F.collect_set("source")).alias("sources"))
    jobs.write.parquet(path)
    return spark.read.parquet(path)


def frequent_keywords(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The words of ``top_keywords``, found without shuffling every word."""
    return frequent_words.most_frequent(keywords.all_layout_words(tables(spark, base_dir, POSTING_TABLES)), k)


def skill_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which further skill tech postings ask for, given two or more others."""
    return skill_sets.skill_recommendations(read_table(spark, base_dir, "tech_jobs").select(*SKILL_COLUMNS))


def related_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten titles whose skills are closest to those of each tech job title."""
    tech = read_table(spark, base_dir, "tech_jobs").select(normalise_title("designation").alias("title"), *SKILL_COLUMNS)
    return skill_vectors.related_titles(tech.where("title != ''"))


def skill_pay_premium(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much more postings pay that ask for a skill, at equal other skills, experience level, currency and pay period."""
    postings = read_table(spark, base_dir, "job_postings").dropDuplicates(["job_id"]).select(
        "formatted_experience_level", "skills_desc", "description", stated_salaries.salary_from_figures().alias("s"))
    priced = postings.where("s.salary > 0").select("formatted_experience_level", "s.*", skill_vectors.skill_flags(["skills_desc", "description"]).alias("vector"))
    return skill_vectors.pay_premium(priced, ["formatted_experience_level", "currency", "pay_period"])
