"""Schemas and column lists shared by sources, operators and sinks."""

from __future__ import annotations

from pyspark.sql import types as T

# How hiresight's CSV files write null, so that it is never confused with an
# empty string or an empty line.
CSV_NULL_MARKER = "\\N"

# The seventeen string fields of one scraped posting, in feed order.
POSTING_FIELDS = [
    "publishedAt", "salary", "title", "jobUrl", "companyName", "companyUrl",
    "location", "postedTime", "applicationsCount", "description", "contractType",
    "experienceLevel", "workType", "sector", "companyId", "posterProfileUrl",
    "posterFullName",
]

POSTING_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in POSTING_FIELDS])

# One feed message: a JSON array of postings.
ENVELOPE_SCHEMA = T.ArrayType(POSTING_SCHEMA)

# The nine posting fields the live jobs keep, in output order.
KEPT_FIELDS = [
    "title", "companyName", "salary", "jobUrl", "companyUrl", "location",
    "postedTime", "sector", "description",
]

# Fields whose leftover JSON escapes are resolved by the feed jobs.
UNESCAPED_FIELDS = ["title", "companyName", "location", "description"]

# Broker records as a Kafka source delivers them.
BROKER_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# The 31 skill flag columns of the tech postings table, in table order.
SKILL_COLUMNS = [
    "python", "cpp", "java", "hadoop", "scala", "flask", "pandas", "spark", "numpy",
    "php", "sql", "mysql", "css", "mongodb", "nltk", "tensorflow", "linux", "ruby",
    "javascript", "django", "react", "reactjs", "ai", "ui", "tableau", "nodejs",
    "excel", "power_bi", "selenium", "html", "ml",
]

# How texts spell the skills whose column names differ from it.
SKILL_SPELLINGS = {
    "cpp": ["c++"], "power_bi": ["powerbi"], "nodejs": ["node.js", "nodejs"], "reactjs": ["react.js", "reactjs"],
}

# Keyed serving tables: postings by job URL, batch location counts, words.
SERVING_POSTINGS_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in (
        "joburl", "title", "companyname", "salary", "companyurl", "location",
        "postedtime", "sector", "description")]
    + [T.StructField("added_at", T.TimestampType())]
)

LOCATION_COUNTS_SCHEMA = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("mentioned_times", T.LongType()),
    T.StructField("createdat", T.TimestampType()),
])

LIVE_LOCATION_COUNTS_SCHEMA = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("mentioned_times", T.LongType()),
    T.StructField("last_mentioned", T.TimestampType()),
])

WORD_COUNTS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("mentioned_times", T.LongType()),
    T.StructField("createdat", T.TimestampType()),
])

# Where each posting layout keeps its title, company and location.
LAYOUTS = {
    "job_postings": {"title": "title", "company": "company_id", "location": "location"},
    "tech_jobs": {"title": "designation", "company": "company_name", "location": "location"},
    "nyc_jobs": {"title": "business_title", "company": "agency", "location": None},
    "merged_jobs": {"title": "Category", "company": None, "location": "Location"},
    "online_jobs": {"title": "Title", "company": "Company", "location": "Location"},
}

POSTING_TABLES = list(LAYOUTS)


def _columns(names: str) -> dict[str, str]:
    """Columns and their types from ``name`` (a string) and ``name:type``."""
    return {name: kind or "string" for name, _, kind in (c.partition(":") for c in names.split())}


# Columns and types of the five posting tables, as their exports are loaded.
EXPORT_TABLES = {
    "job_postings": _columns(
        "job_id:bigint company_id:bigint title description max_salary med_salary min_salary pay_period formatted_work_type "
        "location applies:bigint original_listed_time:timestamp remote_allowed views:bigint job_posting_url application_url "
        "application_type expiry:timestamp closed_time:timestamp formatted_experience_level skills_desc listed_time:timestamp "
        "posting_domain sponsored:bigint work_type currency compensation_type scraped:bigint"),
    "tech_jobs": _columns(
        "company_name class designation location total_applicants:bigint linkedin_followers:bigint level involvement "
        "employee_count:bigint industry " + " ".join(f"{s}:bigint" for s in SKILL_COLUMNS)),
    "nyc_jobs": _columns(
        "job_id:bigint agency posting_type number_of_positions:bigint business_title civil_service_title title_code_no level "
        "job_category full_time_part_time_indicator salary"),
    "merged_jobs": _columns("_c0:bigint Category Workplace Location Department Type"),
    "online_jobs": _columns(
        "jobpost date Title Company AnnouncementCode Term Eligibility Audience StartDate Duration Location JobDescription "
        "JobRequirment RequiredQual Salary ApplicationP OpeningDate Deadline Notes AboutC Attach Year:bigint Month:bigint IT:boolean"),
}
