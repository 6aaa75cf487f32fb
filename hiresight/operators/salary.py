"""Salary metrics.  Salaries are text; a posting is usable when its maximum,
median and minimum figures are all plain decimal numbers.  Means are true
means over usable rows (sum and count travel through the shuffle), never a
mean of partial means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.functions.parse import decimal_or_null, is_plain_decimal, salary_mean

SALARY_COLUMNS = ["max_salary", "med_salary", "min_salary"]

# Hours, weeks, months per year, to turn a salary figure into a yearly one.
YEARLY_FACTOR = {"HOURLY": 2080.0, "WEEKLY": 52.0, "BIWEEKLY": 26.0, "MONTHLY": 12.0, "YEARLY": 1.0}


def _value():
    return salary_mean("max_salary", "med_salary", "min_salary")


def average_salary(postings: DataFrame) -> DataFrame:
    """``key = 'salary'`` and the mean of per-posting salary means; null when
    no row is usable, no row for an empty table."""
    return (postings.select(_value().alias("v"))
            .groupBy(F.lit("salary").alias("key"))
            .agg(F.avg("v").alias("avg_salary")))


def average_salary_by(postings: DataFrame, key: str, with_count: str | None = None) -> DataFrame:
    """Mean salary per value of ``key`` over all rows (null is a group); the
    mean is null for a group without usable rows."""
    aggs = [F.avg("v").alias("avg_salary")]
    if with_count:
        aggs.insert(0, F.count("v").alias(with_count))
    return postings.select(key, _value().alias("v")).groupBy(key).agg(*aggs)


def average_salary_by_pay_period(postings: DataFrame) -> DataFrame:
    """Per pay period with usable rows: rows, mean, lowest minimum and highest
    maximum figure."""
    usable = postings.select(
        "pay_period",
        _value().alias("v"),
        decimal_or_null("min_salary").alias("lo"),
        decimal_or_null("max_salary").alias("hi"),
    ).where(F.col("pay_period").isNotNull() & F.col("v").isNotNull())
    return usable.groupBy("pay_period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("v").alias("avg_salary"),
        F.min("lo").alias("lowest"),
        F.max("hi").alias("highest"),
    )


def salary_parse_audit(postings: DataFrame, examples: int = 5) -> DataFrame:
    """Per salary column: nulls, plain numbers and unparsable values, with up
    to ``examples`` distinct unparsable values.

    One scan and one aggregation.  The examples are the values with the
    smallest hash under a few different seeds, each kept by ``min_by``, so the
    aggregation buffer stays a handful of values however many rows a column has.
    """
    long = postings.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in SALARY_COLUMNS
    ])).alias("s")).select("s.column", "s.v")
    numeric = is_plain_decimal("v")
    bad = F.when(F.col("v").isNotNull() & ~numeric, F.col("v"))
    picks = [F.min_by(bad, F.when(bad.isNotNull(), F.xxhash64(bad, F.lit(seed))))
             for seed in range(2 * examples)]
    out = long.groupBy("column").agg(
        F.count_if(F.col("v").isNull()).cast("bigint").alias("nulls"),
        F.count_if(numeric).cast("bigint").alias("numeric"),
        F.count_if(F.col("v").isNotNull() & ~numeric).cast("bigint").alias("unparsable"),
        F.array(*picks).alias("picks"),
    )
    ex = F.slice(F.array_sort(F.array_distinct(F.filter("picks", lambda x: x.isNotNull()))), 1, examples)
    return out.select("column", "nulls", "numeric", "unparsable", ex.alias("examples"))


def yearly_salary(postings: DataFrame) -> DataFrame:
    """Midpoint of the maximum and minimum figure for yearly postings whose
    two figures are plain decimal numbers; repeats kept."""
    mid = (decimal_or_null("max_salary") + decimal_or_null("min_salary")) / 2.0
    return (postings.where(F.col("pay_period") == "YEARLY")
            .select(mid.alias("salary")).where(F.col("salary").isNotNull()))


def yearly_salary_value() -> Column:
    """A posting's yearly salary: its median figure, else the midpoint of its
    maximum and minimum, times the periods per year of its pay period."""
    med = decimal_or_null("med_salary")
    mid = (decimal_or_null("max_salary") + decimal_or_null("min_salary")) / 2.0
    factor = F.create_map(*[x for k, v in YEARLY_FACTOR.items() for x in (F.lit(k), F.lit(v))])[F.col("pay_period")]
    return F.coalesce(med, mid) * factor


def salary_by_experience_level(postings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Yearly salary per experience level and currency (null is a group) over
    postings with a usable figure: postings, mean and approximate quartiles.  The
    quartiles come from mergeable quantile summaries, so no level's salaries
    are gathered in one place."""
    yearly = postings.select("formatted_experience_level", "currency", yearly_salary_value().alias("y"))
    usable = yearly.where(F.col("y").isNotNull())
    out = usable.groupBy("formatted_experience_level", "currency").agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg("y").alias("avg_yearly"),
        F.percentile_approx("y", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return out.select("formatted_experience_level", "currency", "postings", "avg_yearly",
                      F.col("q")[0].alias("p25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("p75"))
