"""The scraper feed: broker records whose values are JSON arrays of postings.

Parsing is one ``from_json`` against the seventeen fields (or those a job uses)
and one ``posexplode``: no Python, no shuffle, the same on batch and stream.
Only messages that do not fit are read again, element by element.  The
record coordinates (partition, offset, array position) and the broker
timestamp travel with every posting, so later steps can pick the latest
version of a job deterministically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiresight.functions.parse import utc_hour
from hiresight.functions.text import collapse_whitespace, resolve_escapes
from hiresight.schemas import KEPT_FIELDS, POSTING_FIELDS, UNESCAPED_FIELDS

# Order in which two postings of one job are compared: the later one wins.
RECENCY = ["timestamp", "partition", "offset", "position"]


def first_character(text: Column) -> Column:
    """The first character of a JSON text behind its white space."""
    return F.substring(F.regexp_replace(text, r"\A[ \t\r\n]+", ""), 1, 1)


def message_elements(value: Column) -> Column:
    """The elements of a message value as JSON texts: those of an array, or a
    lone object.  Null for anything that is not one whole JSON array or object."""
    text = value.cast("string")
    # As the first of two elements, a text with anything behind its end leaves no list of two.
    single = F.size(F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), "array<string>")) == 2
    return (F.when(single & (first_character(text) == "["), F.from_json(text, "array<string>"))
            .when(single & (first_character(text) == "{"), F.array(text)))


def message_postings(value: Column, fields: Sequence[str] = POSTING_FIELDS) -> Column:
    """The postings of a message value as an array of structs with ``fields``.

    A JSON array gives one posting per element and a lone object one posting;
    an element that is no object gives an all-null posting.  Null for anything
    that is not one whole JSON array or object.  The JSON reader skips values
    of other fields.
    """
    text = value.cast("string")
    posting = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    usual = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), T.ArrayType(T.ArrayType(posting)))
    one_by_one = F.transform(message_elements(value), lambda e: F.from_json(F.when(first_character(e) == "{", e), posting))
    return F.coalesce(F.when(F.size(usual) == 2, usual[0]), one_by_one)


def parse_postings(records: DataFrame, keep: Sequence[str] = ("partition", "offset", "timestamp"),
                   fields: Sequence[str] = POSTING_FIELDS) -> DataFrame:
    """One row per posting of each record, with the posting ``fields``.

    See ``message_postings``; null, ``[]``, truncated JSON and plain text give
    nothing.  Absent fields are null and ``""`` stays ``""``.  ``position`` is
    the 0-based index in the array.  Jobs that need few fields pass only
    those, which makes parsing cheaper.
    """
    exploded = records.select(*keep, F.posexplode(message_postings(F.col("value"), fields)).alias("position", "p"))
    return exploded.select(*keep, "position", *[F.col("p")[f].alias(f) for f in fields])


def kept_fields(postings: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The nine fields the live jobs keep, in their order."""
    return postings.select(*extra, *KEPT_FIELDS)


def resolve_posting_escapes(postings: DataFrame, fields: Sequence[str] = UNESCAPED_FIELDS) -> DataFrame:
    """Resolve leftover escapes in title, company name, location and description."""
    return postings.withColumns({f: resolve_escapes(f) for f in fields if f in postings.columns})


def clean_descriptions(postings: DataFrame) -> DataFrame:
    """Collapse every run of white space in descriptions into one space."""
    return postings.withColumn("description", collapse_whitespace("description"))


def lower_case_postings(postings: DataFrame, fields: Sequence[str] = KEPT_FIELDS,
                        keep: Sequence[str] = ()) -> DataFrame:
    """Lower-case the values and the names of the kept fields, then resolve
    leftover escapes, as the postings serving table stores them."""
    lowered = postings.select(*keep, *[F.lower(F.col(f)).alias(f.lower()) for f in fields])
    return resolve_posting_escapes(lowered, [f.lower() for f in UNESCAPED_FIELDS])


def job_key(url: str | Column = "jobUrl") -> Column:
    """A job's key: its URL lower-cased; null for a null or empty URL."""
    c = F.lower(F.col(url) if isinstance(url, str) else url)
    return F.when(c != "", c)


def message_audit(records: DataFrame) -> DataFrame:
    """Classify each record: ``null``, ``array`` (with its length), ``empty``,
    ``object`` or ``invalid``.  White space around the JSON is allowed."""
    first = first_character(F.col("value").cast("string"))
    sized = records.select("partition", "offset", "value", F.size(message_postings(F.col("value"), ["jobUrl"])).alias("n"))
    status = (F.when(F.col("value").isNull(), "null")
              .when(F.coalesce(F.col("n"), F.lit(-1)) < 0, "invalid")
              .when(first == "{", "object")
              .when(F.col("n") > 0, "array")
              .otherwise("empty"))
    return sized.select("partition", "offset", status.alias("status"),
                        F.greatest(F.coalesce("n", F.lit(0)), F.lit(0)).alias("postings"), "value")


def latest_postings(postings: DataFrame) -> DataFrame:
    """The latest version of every job, keyed by lower-cased URL: joburl,
    versions, last_seen and the fields as one struct ``posting``.

    One aggregation: ``max_by`` over the recency order keeps one candidate per
    key and task before the shuffle, so a job scraped a million times costs
    one row per task.  The fields are nested because column names ignore
    letter case, so ``jobUrl`` could not be stored beside the key ``joburl``.
    """
    keyed = postings.withColumn("_key", job_key()).where(F.col("_key").isNotNull())
    winner = F.max_by(F.struct("timestamp", F.struct(*POSTING_FIELDS).alias("posting")), F.struct(*RECENCY))
    return (keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("versions"), winner.alias("w"))
            .select(F.col("_key").alias("joburl"), "versions", F.col("w.timestamp").alias("last_seen"), "w.posting"))


def rescrape_counts(postings: DataFrame) -> DataFrame:
    """Job URLs found in at least two distinct records, with the number of
    records and the first and last record time."""
    keyed = (postings.select(job_key().alias("joburl"), "partition", "offset", "timestamp")
             .where(F.col("joburl").isNotNull()).distinct())
    out = keyed.groupBy("joburl").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return out.where(F.col("records") >= 2)


def hourly_volume(postings: DataFrame) -> DataFrame:
    """Postings and contributing records per UTC hour of broker time."""
    hour = utc_hour("timestamp").alias("hour_start")
    return postings.groupBy(hour).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_distinct("partition", "offset").alias("records"),
    )


def pack_messages(postings: DataFrame, seq: str, size: int = 5,
                  fields: Sequence[str] = POSTING_FIELDS) -> DataFrame:
    """Pack postings into feed messages: JSON arrays of ``size`` consecutive
    postings by the dense sequence column ``seq`` (0, 1, 2, ...); the last
    message may be shorter.  The inverse of ``parse_postings``.

    Each group holds at most ``size`` rows, so collecting it is bounded.
    Returns ``message_no, value`` with the value as UTF-8 bytes.
    """
    grouped = postings.groupBy(F.floor(F.col(seq) / size).alias("message_no")).agg(
        F.array_sort(F.collect_list(F.struct(F.col(seq).alias("s"), F.struct(*fields).alias("p")))).alias("rows"))
    body = F.to_json(F.transform("rows", lambda r: r["p"]), {"ignoreNullFields": "false"})
    return grouped.select("message_no", F.encode(body, "UTF-8").alias("value"))


def company_page_conflicts(postings: DataFrame) -> DataFrame:
    """Company pages (lower-cased, query string removed) that carry more than
    one company id on the feed: the page, its distinct ids, the smallest and
    largest id and its postings.  Distinct ids are counted exactly after a
    partial aggregation per (page, id), so no page's ids are gathered in one
    list."""
    page = F.substring_index(F.lower(F.col("companyUrl")), "?", 1)
    pairs = (postings.select(page.alias("company_page"), F.col("companyId").alias("company_id"))
             .where((F.col("company_page") != "") & (F.col("company_id") != "")))
    per_id = pairs.groupBy("company_page", "company_id").agg(F.count(F.lit(1)).alias("n"))
    out = per_id.groupBy("company_page").agg(
        F.count(F.lit(1)).alias("company_ids"),
        F.min("company_id").alias("first_id"),
        F.max("company_id").alias("last_id"),
        F.sum("n").cast("bigint").alias("postings"),
    )
    return out.where(F.col("company_ids") > 1)


def rescrape_changes(postings: DataFrame) -> DataFrame:
    """Jobs whose title or salary differs across their scrapes.

    Per lower-cased job URL: postings, distinct titles and salaries (a missing
    one counts as a value), and the first and latest title and salary by
    recency.  One aggregation with partial aggregation (distinct counts are
    exact), so a job scraped very often is never ordered inside one task.
    """
    keyed = postings.withColumn("_key", job_key()).where(F.col("_key").isNotNull())
    rank = F.struct(*RECENCY)
    out = keyed.groupBy("_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(F.struct("title")).alias("titles"),
        F.count_distinct(F.struct("salary")).alias("salaries"),
        F.min_by(F.struct("title", "salary"), rank).alias("first"),
        F.max_by(F.struct("title", "salary"), rank).alias("latest"),
    )
    return out.where((F.col("titles") > 1) | (F.col("salaries") > 1)).select(
        F.col("_key").alias("joburl"), "versions", "titles", "salaries",
        F.col("first.title").alias("first_title"), F.col("latest.title").alias("latest_title"),
        F.col("first.salary").alias("first_salary"), F.col("latest.salary").alias("latest_salary"))


#: JSON types by the first word of a variant's schema; all others are numbers.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "ARRAY": "array", "OBJECT": "object", "VOID": "null"}


def field_report(records: DataFrame) -> DataFrame:
    """The fields that postings really carry: field, json_type, known, postings,
    share of all postings and first_seen.

    Every element that is an object counts, re-deliveries too.  A field named
    twice counts by its last value; the fields of the fixed schema that a
    posting lacks count as ``absent``.
    """
    elements = records.select("timestamp", F.explode(message_elements(F.col("value"))).alias("e")).where(first_character(F.col("e")) == "{")
    fields = elements.select("timestamp", F.map_entries(F.from_json("e", "map<string,variant>")).alias("f")).where("f is not null")
    names = F.col("f.key")
    last = F.filter("f", lambda f, i: ~F.array_contains(F.slice(names, i + 2, F.greatest(F.size(names), F.lit(1))), f["key"]))
    kind = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])

    def typed(f: Column) -> Column:
        found = F.regexp_extract(F.coalesce(F.schema_of_variant(f["value"]), F.lit("VOID")), "^[A-Z]+", 0)
        return F.struct(f["key"].alias("field"), F.coalesce(F.try_element_at(kind, found), F.lit("number")).alias("json_type"))

    absent = F.transform(F.array_except(F.array(*map(F.lit, POSTING_FIELDS)), names),
                         lambda n: F.struct(n.alias("field"), F.lit("absent").alias("json_type")))
    seen = fields.select("timestamp", F.explode(F.concat(F.transform(last, typed), absent)).alias("s")).groupBy("s.field", "s.json_type").agg(
        F.count(F.lit(1)).alias("postings"), F.min("timestamp").alias("first_seen"))
    every = Window.partitionBy()  # a row for each field and type
    total = F.sum(F.when(F.col("field") == POSTING_FIELDS[0], F.col("postings"))).over(every)
    return seen.select("field", "json_type", F.col("field").isin(POSTING_FIELDS).alias("known"), "postings",
                       (F.col("postings") / total).alias("share"), "first_seen")
