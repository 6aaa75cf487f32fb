"""Salaries of all sources, from figures or from text such as
``$61,000.00 - $92,500.00 Annual`` or ``€45/hr``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.functions.parse import decimal_or_null, is_plain_decimal

AMOUNT = r"[$€£]?\d[\d, ]*(?:\.\d+)?"
UNIT = r"(?:\s*/\s*|\s+)?(?:per\s+)?(yr|year|annual|yearly|hr|hour|hourly|mo|month|monthly)?"
SALARY_TEXT = rf"(?i)\A\s*({AMOUNT}){UNIT}(?: - ({AMOUNT}){UNIT})?\s*\z"

#: What the texts write for a pay period or a currency.
PERIODS = {"yr": "YEARLY", "year": "YEARLY", "annual": "YEARLY", "yearly": "YEARLY", "hr": "HOURLY", "hour": "HOURLY",
           "hourly": "HOURLY", "mo": "MONTHLY", "month": "MONTHLY", "monthly": "MONTHLY"}
CURRENCIES = {"$": "USD", "€": "EUR", "£": "GBP"}


def _named(names: dict[str, str], key: Column) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), key)


def salary_from_text(text: Column) -> Column:
    """Struct of salary (the mean of the one or two amounts), currency and
    pay_period; the salary is null for a text of another form."""
    part = [F.nullif(F.regexp_extract(text, SALARY_TEXT, i), F.lit("")) for i in range(1, 5)]
    first, second = (F.regexp_replace(p, r"[^\d.]", "").try_cast("double") for p in (part[0], part[2]))
    return F.struct(((first + F.coalesce(second, first)) / 2).alias("salary"),
                    _named(CURRENCIES, F.substring(part[0], 1, 1)).alias("currency"),
                    _named(PERIODS, F.lower(F.coalesce(part[3], part[1]))).alias("pay_period"))


def salary_from_figures() -> Column:
    """The same from the figure columns: the mean of those that are stated,
    null if one of them is no plain number."""
    figures = [F.col(c) for c in ("max_salary", "med_salary", "min_salary")]
    stated = F.filter(F.array(*map(decimal_or_null, figures)), lambda x: x.isNotNull())
    sound = F.forall(F.array(*[F.coalesce(is_plain_decimal(c), F.lit(True)) for c in figures]), lambda x: x)
    mean = F.aggregate(stated, F.lit(0.0), lambda a, b: a + b) / F.nullif(F.size(stated), F.lit(0))
    return F.struct(F.when(sound, mean).alias("salary"), "currency", "pay_period")


def salary_per_title(rows: DataFrame) -> DataFrame:
    """Postings, mean salary and number of sources per title, currency and pay
    period (null is a group), over ``source, title, salary, currency, pay_period``."""
    return (rows.where("salary is not null and title != ''").groupBy("title", "currency", "pay_period")
            .agg(F.count(F.lit(1)).alias("postings"), F.avg("salary").alias("avg_salary"),
                 F.count_distinct("source").cast("int").alias("sources")))
