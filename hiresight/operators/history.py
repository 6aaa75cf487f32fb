"""What changed over time: posting versions, store repairs, open jobs and
rising locations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiresight.operators.feed import RECENCY

VERSION_FIELDS = ["title", "companyname", "salary", "companyurl", "location", "sector", "description"]
COMPARED_FIELDS = ["title", "companyname", "salary", "companyurl", "location", "postedtime", "sector", "description"]


def utc_date(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def _stretches(rows: DataFrame, keys: list[str], order: list[str], number: str) -> DataFrame:
    """Join neighbouring rows of equal ``v`` and number what is left from 1."""
    window = Window.partitionBy(*keys).orderBy(*order)
    new = (F.row_number().over(window) == 1) | ~F.col("v").eqNullSafe(F.lag("v").over(window))
    numbered = rows.withColumn("new", new).withColumn(number, F.sum(F.col("new").cast("int")).over(window).cast("int"))
    return numbered.groupBy(*keys, number).agg(
        F.first("v").alias("v"), F.sum("scrapes").alias("scrapes"), F.min("valid_from").alias("valid_from"))


def posting_versions(rows: DataFrame) -> DataFrame:
    """The versions of every job in time order, each with the time it held.

    Neighbouring scrapes that agree in all fields form a version; null and
    ``""`` are one missing value.  Scrapes are ordered within a job and day;
    only what changed on each day is then ordered within the job.
    """
    values = F.struct(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in VERSION_FIELDS])
    scrapes = rows.where(F.col("joburl").isNotNull()).select(
        "joburl", utc_date(F.col("timestamp")).alias("day"), *RECENCY, values.alias("v"),
        F.lit(1).alias("scrapes"), F.col("timestamp").alias("valid_from"))
    daily = _stretches(scrapes, ["joburl", "day"], RECENCY, "of_day")
    held = _stretches(daily, ["joburl"], ["day", "of_day"], "version")
    following = F.lead("valid_from").over(Window.partitionBy("joburl").orderBy("version"))
    return held.select("joburl", "version", "v.*", "scrapes", "valid_from", following.alias("valid_to"))


def latest_rows(rows: DataFrame) -> DataFrame:
    """The latest row of every ``joburl``."""
    best = F.max_by(F.struct(*COMPARED_FIELDS), F.struct(*RECENCY)).alias("v")
    return rows.where(F.col("joburl").isNotNull()).groupBy("joburl").agg(best).select("joburl", "v.*")


def store_audit(expected: DataFrame, store: DataFrame, columns: Sequence[str] = COMPARED_FIELDS) -> DataFrame:
    """Compare two keyed tables: ``missing``, ``extra``, ``stale`` or ``current``
    per ``joburl``, and the columns that differ.  Null equals only null."""
    a = expected.select("joburl", F.struct(*columns).alias("a"))
    b = store.select("joburl", F.struct(*columns).alias("b"))
    differing = F.filter(F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in columns]),
                         lambda c: c.isNotNull())
    status = (F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra")
              .when(F.size(differing) > 0, "stale").otherwise("current"))
    return (a.join(b, "joburl", "full").withColumn("status", status)
            .select("joburl", "status", F.when(F.col("status") == "stale", differing)
                    .otherwise(F.array().cast("array<string>")).alias("differing")))


def open_jobs_daily(postings: DataFrame) -> DataFrame:
    """Jobs listed, ended and open on each day between the first and the last start.

    A job is open on its first and on its last day; without an end it stays
    open, and an end before the start counts as the start.
    """
    start = utc_date(F.col("original_listed_time"))
    jobs = postings.dropDuplicates(["job_id"]).select(start.alias("start"), F.greatest(
        start, F.when(F.coalesce("expiry", "closed_time").isNotNull(), utc_date(F.least("expiry", "closed_time")))).alias("end"),
        F.coalesce("expiry", "closed_time").isNotNull().alias("ends"))
    changes = jobs.select(F.explode(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("listed"), F.lit(0).alias("ended")),
        F.struct(F.when(F.col("ends"), F.col("end")).alias("day"), F.lit(0).alias("listed"), F.lit(1).alias("ended")))).alias("c"))
    daily = changes.select("c.*").where("day is not null").groupBy("day").agg(F.sum("listed").alias("listed"), F.sum("ended").alias("ended"))
    days = jobs.agg(F.min("start").alias("a"), F.max("start").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy("day")  # one row per calendar day
    return (days.join(daily, "day", "left").na.fill(0, ["listed", "ended"])
            .withColumn("open", F.sum("listed").over(so_far) - F.sum("ended").over(so_far) + F.col("ended"))
            .select("day", "listed", "ended", "open"))


def rising_locations(mentions: DataFrame, top: int = 10) -> DataFrame:
    """The locations that rise fastest on each day: this week's mentions less
    the week's before.

    ``mentions`` has ``day, location, n``.  Days start with the fourteenth,
    when both weeks are complete; equal rises rank by location.
    """
    span = mentions.agg(F.date_add(F.min("day"), 13).alias("first"), F.max("day").alias("last"))  # one row
    counted = mentions.select("location", "n", F.explode(F.sequence(F.lit(0), F.lit(13))).alias("after"), "day").select(
        "location", F.date_add("day", F.col("after")).alias("day"), "after", "n")
    weeks = counted.groupBy("day", "location").agg(
        F.sum(F.when(F.col("after") < 7, F.col("n")).otherwise(0)).alias("mentions"),
        F.sum(F.when(F.col("after") >= 7, F.col("n")).otherwise(0)).alias("previous"))
    rise = F.col("mentions") - F.col("previous")
    best = Window.partitionBy("day").orderBy(F.desc("rise"), "location")
    return (weeks.join(F.broadcast(span), F.col("day").between(F.col("first"), F.col("last")))
            .withColumn("rise", rise).where("rise > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("day", "rank", "location", "mentions", "previous", "rise"))
