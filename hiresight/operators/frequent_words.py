"""The most frequent words, exact, without shuffling every word.

Each task counts its own words and keeps the counts in place.  The sums of the
tasks' leading words give a bound that the k-th most frequent word reaches.  A
word that reaches it must have a fair share of it in some task, so only counts
of that size are added up next; they bound every other word from above.  The
few words that can still win are counted in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.operators.keywords import keywords_top
from hiresight.runtime import stored

MERGE_ROWS = 1 << 20


def counts_by_task(words: DataFrame, k: int) -> DataFrame:
    """Counts of column ``word`` within each task: task, word, n and whether the word is among the task's ``k`` most frequent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, rows = None, [], 0

        def merged() -> pa.Table:
            return pa.concat_tables([*([total] if total else []), *waiting]).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])

        for batch in batches:
            found = pc.value_counts(batch.column(0).cast(pa.string()))
            waiting.append(pa.table([found.field("values"), found.field("counts")], names=["word", "n"]))
            rows += len(found)
            if rows > MERGE_ROWS:
                total, waiting, rows = merged(), [], 0
        if waiting or total:
            total = merged().sort_by([("n", "descending")])
            task = pa.array([TaskContext.get().partitionId()] * len(total), pa.int32())
            leading = pa.array([i < k for i in range(len(total))], pa.bool_())
            yield from pa.table([task, total["word"], total["n"], leading], names=["task", "word", "n", "leading"]).combine_chunks().to_batches()

    return words.select("word").where("word is not null").mapInArrow(count, "task int, word string, n long, leading boolean")


def _least_of_top(rows: DataFrame, column: str, k: int) -> int:
    top = rows.orderBy(F.desc(column)).limit(k).select(column).collect()
    return top[-1][0] if len(top) == k else 0


def words_that_can_win(counts: DataFrame, k: int) -> DataFrame:
    """The words of ``counts_by_task`` that may be among the ``k`` most frequent."""
    tasks = counts.agg(F.count_distinct("task")).first()[0]
    reached = _least_of_top(counts.where("leading").groupBy("word").agg(F.sum("n").alias("least")), "least", k)
    share = reached / max(tasks, 1)  # a word with less than this in every task cannot reach the bound
    partly = stored(counts.where(F.col("n") >= share).groupBy("word").agg(F.sum("n").alias("least"), F.count(F.lit(1)).alias("in_tasks")), "large-counts")
    most = F.col("least") + (tasks - F.col("in_tasks")) * share
    return partly.where(most >= max(reached, _least_of_top(partly, "least", k))).select("word")


def most_frequent(words: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent values of column ``word``, with rank and count; ties go by word.  Null does not count."""
    counts = stored(counts_by_task(words, k), "task-counts")
    full = counts.join(words_that_can_win(counts, k), "word", "left_semi").groupBy("word").agg(F.sum("n").alias("count"))
    return keywords_top(full, k)
