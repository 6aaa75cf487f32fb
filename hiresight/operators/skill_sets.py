"""Sets of skills that postings ask for together."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.runtime import stored
from hiresight.schemas import SKILL_COLUMNS

SCHEMA = "given string, skill string, postings long, support double, confidence double, lift double"


def skill_recommendations(tech: DataFrame, share: float = 0.01, least: int = 10, skills: Sequence[str] = SKILL_COLUMNS) -> DataFrame:
    """Which skill postings ask for, given two or more others.

    Frequent sets, those in at least ``share`` of all rows and ``least`` rows,
    come from a frequent-pattern tree that is split over the cluster by skill.
    Each set of three or more gives a row for each of its skills.
    """
    total = tech.count()
    need = max(least, math.ceil(share * total - 1e-9))
    if total < need:
        return tech.sparkSession.createDataFrame([], SCHEMA)
    asked = F.filter(F.array(*[F.when(F.col(s) == 1, F.lit(s)) for s in sorted(skills)]), lambda s: s.isNotNull())
    tree = FPGrowth(itemsCol="skills", minSupport=(need - 0.5) / total).fit(tech.select(asked.alias("skills")))
    sets = stored(tree.freqItemsets.select(F.array_join(F.array_sort("items"), ",").alias("given"), F.array_sort("items").alias("items"),
                                           F.col("freq").alias("postings")), "skill-sets")
    rules = sets.where(F.size("items") > 2).select("items", "postings", F.explode("items").alias("skill")).select(
        F.array_join(F.array_remove("items", F.col("skill")), ",").alias("given"), "skill", "postings")
    given = sets.select("given", F.col("postings").alias("of_given"))
    single = sets.where(F.size("items") == 1).select(F.col("given").alias("skill"), F.col("postings").alias("of_skill"))
    confidence = F.col("postings") / F.col("of_given")
    return rules.join(given, "given").join(single, "skill").select(
        "given", "skill", "postings", (F.col("postings") / total).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("of_skill") / total)).alias("lift"))
