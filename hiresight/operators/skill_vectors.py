"""Relations between skills, titles and pay, from one vector of skills per row.

The sums over all rows are matrices as large as the list of skills, squared;
only those reach the driver, which solves the small systems.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiresight.operators.keywords import SKILL_TOKEN
from hiresight.runtime import stored
from hiresight.schemas import SKILL_COLUMNS

BLOCK_TITLES = 8192
#: Texts of skills whose column names are not their only or not their own spelling.
SPELLINGS = {"cpp": ["c++"], "power_bi": ["power bi"], "nodejs": ["nodejs", "node.js"], "reactjs": ["reactjs", "react.js"]}


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def weighted_products(rows: DataFrame, width: int) -> np.ndarray:
    """The sum of ``weight`` times ``vector`` times its transpose over all rows; vectors have ``width`` entries."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                total += (x * batch.column(1).to_numpy()[:, None]).T @ x
        yield pa.record_batch([pa.array(np.arange(total.size), pa.int32()), pa.array(total.ravel())], names=["place", "amount"])

    sums = rows.select(F.col("vector").cast("array<double>"), F.col("weight").cast("double")).mapInArrow(add, "place int, amount double")
    found = sums.groupBy("place").agg(F.sum("amount")).orderBy("place").collect()  # width squared rows
    return np.array([r[1] for r in found] or [0.0] * width ** 2).reshape(width, width)


def related_titles(postings: DataFrame, top: int = 10, back: float = 0.5, skills: Sequence[str] = SKILL_COLUMNS) -> DataFrame:
    """For each title the ``top`` others that a random walk over shared skills reaches most.

    ``postings`` has title and the skill flags.  The walk goes from title to
    skill to title in proportion to the postings that link them, and returns to
    its start with chance ``back`` at each step.  As all ways lead through the
    skills, its long-run shares follow from a system of their size: the score
    of two titles is the product of their vectors.  Titles without skills are left out.
    """
    counts = postings.groupBy("title").agg(F.array(*[F.count_if(F.col(s) == 1).cast("double") for s in skills]).alias("vector"))
    total = F.aggregate("vector", F.lit(0.0), lambda a, b: a + b)
    titles = stored(counts.withColumn("total", total).where("total > 0").withColumn("weight", 1 / F.col("total")), "title-skills")
    shared, on = weighted_products(titles, len(skills)), (1 - back) ** 2
    of_skill = shared.sum(axis=1)  # each title's vector over its total adds up to one
    used = of_skill > 0
    inner = np.linalg.inv(np.diag(of_skill[used]) - on * shared[np.ix_(used, used)]) if used.any() else np.zeros((0, 0))
    spread = np.linalg.cholesky(back * on * (inner + inner.T) / 2)
    blocks = max(1, -(-titles.count() // BLOCK_TITLES))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = _matrix(batch.column(1))[:, used] @ spread / np.sqrt(batch.column(2).to_numpy())[:, None]
                yield pa.record_batch([batch.column(0), pa.array(list(own), pa.list_(pa.float64()))], names=["title", "vector"])

    placed = stored(titles.select("title", "vector", "total").mapInArrow(place, "title string, vector array<double>").withColumn(
        "block", F.pmod(F.xxhash64("title"), F.lit(blocks)).cast("int")), "title-vectors")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    mine = placed.select("title", "vector", F.col("block").alias("a"), every.alias("b"))
    others = placed.select("title", "vector", every.alias("a"), F.col("block").alias("b"))

    def best(mine: pa.Table, others: pa.Table) -> pa.Table:
        others = others.sort_by("title")
        names, found = others["title"].to_pylist(), []
        data = _matrix(others["vector"].combine_chunks()).T if names else None
        place = {name: i for i, name in enumerate(names)}
        for title, vector in zip(mine["title"].to_pylist(), mine["vector"].to_pylist()) if names else ():
            scores = np.round(np.array(vector) @ data, 12)
            if title in place:
                scores[place[title]] = 0
            least = max(np.partition(scores, -top)[-top] if len(scores) > top else 0, 1e-12)
            near = np.flatnonzero(scores >= least)
            found += [(title, names[i], float(scores[i])) for i in near[np.argsort(-scores[near], kind="stable")[:top]]]
        return pa.table([pa.array([r[i] for r in found], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.float64()))],
                        names=["title", "related_title", "score"])

    found = mine.groupBy("a", "b").cogroup(others.groupBy("a", "b")).applyInArrow(best, "title string, related_title string, score double")
    order = Window.partitionBy("title").orderBy(F.desc("score"), "related_title")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("title", "rank", "related_title", "score")


def skill_flags(texts: Sequence[str], skills: Sequence[str] = SKILL_COLUMNS):
    """An array of 1.0 or 0.0 for each skill: whether one of the text columns names it, in any spelling."""
    words = F.concat_ws(" | ", *[F.array_join(F.regexp_extract_all(F.lower(F.coalesce(t, F.lit(""))), F.lit(SKILL_TOKEN), 0), " ") for t in texts])
    padded = F.array(F.concat(F.lit(" "), words, F.lit(" ")))  # one element, so that the texts are split once
    return F.transform(padded, lambda text: F.array(*[
        F.greatest(*[F.contains(text, F.lit(f" {name} ")).cast("double") for name in SPELLINGS.get(s, [s])], F.lit(0.0)) for s in skills]))[0]


def pay_premium(postings: DataFrame, groups: Sequence[str], skills: Sequence[str] = SKILL_COLUMNS) -> DataFrame:
    """How much more postings pay that ask for a skill, all else equal: skill, postings and premium.

    ``postings`` has ``vector`` (flags of the skills), ``salary`` (above 0) and
    the ``groups``, each combination of which has a level of its own.  A least
    squares fit of the logarithm of the salary, with the squares of the skills'
    effects added, holds rare skills near zero.  No rows for an empty table.
    """
    spark, width = postings.sparkSession, len(skills) + 2
    rows = stored(postings.select(*groups, F.concat("vector", F.array(F.log("salary"), F.lit(1.0))).alias("vector")), "priced-skills")
    sums = rows.groupBy(*groups).agg(F.array(*[F.sum(F.col("vector")[i]) for i in range(width)]).alias("vector"))
    all_rows = weighted_products(rows.withColumn("weight", F.lit(1.0)), width)
    between = weighted_products(sums.withColumn("weight", 1 / F.col("vector")[width - 1]), width)
    if not all_rows[-1, -1]:
        return spark.createDataFrame([], "skill string, postings long, premium double")
    n = len(skills)
    within = all_rows - between
    effects = np.linalg.solve(within[:n, :n] + np.eye(n), within[:n, n])
    return spark.createDataFrame([(s, int(round(all_rows[i, -1])), float(np.expm1(effects[i]))) for i, s in enumerate(skills)],
                                 "skill string, postings long, premium double")
