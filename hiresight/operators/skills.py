"""Demand for the flagged skills of the tech postings.

The 31 flags are columns of one table, so every metric here is one scan and
one aggregation of conditional counts; no unpivot of the rows is needed
before the aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.schemas import SKILL_COLUMNS


def _flag(c: str):
    return F.col(c).eqNullSafe(1)


def _unpivot(wide: DataFrame, names: Sequence[str], keys: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(n).alias(name_col), F.col(f"`{n}`").alias(value_col)) for n in names])
    return wide.select(*keys, F.explode(pairs).alias("_p")).select(*keys, f"_p.{name_col}", f"_p.{value_col}")


def tech_skill_demand(tech: DataFrame, skills: Sequence[str] = SKILL_COLUMNS) -> DataFrame:
    """Per skill: postings whose flag is 1, and their share of all postings."""
    wide = tech.agg(F.count(F.lit(1)).alias("_total"),
                    *[F.count_if(_flag(s)).cast("bigint").alias(s) for s in skills])
    long = _unpivot(wide, skills, ["_total"], "skill", "postings")
    return long.select("skill", "postings",
                       F.try_divide(F.col("postings").cast("double"), F.col("_total")).alias("share"))


def skill_demand_by_class(tech: DataFrame, skills: Sequence[str] = SKILL_COLUMNS) -> DataFrame:
    """Per job class and skill: postings with the flag and their share of the class."""
    wide = tech.groupBy("class").agg(F.count(F.lit(1)).alias("_total"),
                                     *[F.count_if(_flag(s)).cast("bigint").alias(s) for s in skills])
    long = _unpivot(wide, skills, ["class", "_total"], "skill", "postings")
    return long.select("class", "skill", "postings",
                       F.try_divide(F.col("postings").cast("double"), F.col("_total")).alias("share"))


def skill_pairs(tech: DataFrame, skills: Sequence[str] = SKILL_COLUMNS) -> DataFrame:
    """Postings asking for both skills of each unordered pair; pairs with no
    posting are left out.

    Each row lists its own flagged skills in code-point order and emits the
    pairs among them (at most 465 per row, bounded by the flag count); one
    aggregation with partial counts then sums them, so rows are never paired
    with other rows.
    """
    names = sorted(skills)
    flagged = F.filter(
        F.array(*[F.when(_flag(s), F.lit(s)) for s in names]), lambda x: x.isNotNull())
    pairs = F.flatten(F.transform(
        F.col("_skills"),
        lambda a, i: F.transform(F.slice(F.col("_skills"), i + 2, len(names)),
                                 lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")))))
    exploded = (tech.select(flagged.alias("_skills"))
                .select(F.explode(pairs).alias("p")).select("p.skill_a", "p.skill_b"))
    return exploded.groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("pairs"))
