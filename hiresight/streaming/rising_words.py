"""Words that rise on the scraper feed, in memory that does not grow with it.

A posting's weight halves every week in ``recent`` and every four weeks in
``usual``.  The weights of its words are added to the cells of a count-min
sketch: several rows of cells, in each of which a word has one place.  The
least of a word's cells bounds its weight from above, and closely so.  The
words themselves are kept only while they are frequent enough to be listed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hiresight.operators import feed
from hiresight.operators.keywords import SKILL_TOKEN
from hiresight.runtime import stored
from hiresight.sinks.keyed import KeyedTable, SummaryTable
from hiresight.streaming.runner import start

RECENT_DAYS, USUAL_DAYS = 7, 28
ROWS, CELLS = 4, 1 << 20
#: Words in a smaller share of the recent postings are not kept: their rise is smaller still.
LEAST_SHARE = 0.001
#: Weights grow from this day on, so that stored ones need no change as time passes; doubles hold them for 19 years.
FROM = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
TOTAL = -1


class RisingWords:
    """The sketch and the kept words, both versioned by micro-batch, so that a replayed batch changes nothing."""

    def __init__(self, spark: SparkSession, path: str):
        cells = T.StructType.fromDDL("row int, cell long, recent double, usual double")
        self.sketch = SummaryTable(spark, f"{path}/sketch", cells, {"recent": F.sum, "usual": F.sum})
        self.words = KeyedTable(spark, f"{path}/words", T.StructType.fromDDL("word string"), ["word"])

    def add(self, records: DataFrame, version: int) -> None:
        postings = feed.resolve_posting_escapes(feed.parse_postings(records, fields=["title", "description"]))
        age = (F.unix_micros("timestamp") - F.lit(int(FROM.timestamp()) * 1_000_000)) / F.lit(86_400_000_000.0)
        weights = [F.pow(F.lit(2.0), age / days).alias(name) for name, days in (("recent", RECENT_DAYS), ("usual", USUAL_DAYS))]
        found = [F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(SKILL_TOKEN), 0) for c in ("title", "description")]
        # A null among the words stands for the posting itself.
        words = F.concat(F.array_distinct(F.concat(*found)), F.array(F.lit(None).cast("string")))
        new = stored(postings.select(*weights, F.explode(words).alias("word")).groupBy("word").agg(
            F.sum("recent").alias("recent"), F.sum("usual").alias("usual")), "batch-words")
        cells = F.when(F.col("word").isNull(), F.array(F.struct(F.lit(TOTAL).alias("row"), F.lit(0).cast("long").alias("cell")))).otherwise(_cells())
        self.sketch.add(new.select("recent", "usual", F.explode(cells).alias("c")).select("c.*", "recent", "usual"), version)
        known = self.words.current(version).unionByName(new.select("word").where("word is not null")).distinct()
        self.words.replace(self.shares(known, version + 1).where(F.col("recent") >= LEAST_SHARE), version)

    def shares(self, words: DataFrame, before: int | None = None) -> DataFrame:
        """The share of the postings that have each word, by recent and by usual weight: word, recent and usual."""
        cells = self.sketch.current(before)
        total = cells.where(F.col("row") == TOTAL).select(F.col("recent").alias("all_recent"), F.col("usual").alias("all_usual"))
        least = words.select("word", F.explode(_cells()).alias("c")).select("word", "c.*").join(cells, ["row", "cell"]).groupBy("word").agg(
            F.min("recent").alias("recent"), F.min("usual").alias("usual"))
        return least.join(F.broadcast(total)).select(  # one row
            "word", (F.col("recent") / F.col("all_recent")).alias("recent"), (F.col("usual") / F.col("all_usual")).alias("usual"))

    def top(self, k: int = 20) -> DataFrame:
        """The words that rise most now: word, recent, usual and rise."""
        rise = F.col("recent") - F.col("usual")
        return self.shares(self.words.current()).withColumn("rise", rise).where("rise > 0").orderBy(F.desc("rise"), "word").limit(k)


def _cells() -> Column:
    return F.array(*[F.struct(F.lit(i).alias("row"), F.pmod(F.xxhash64("word", F.lit(i)), F.lit(CELLS)).alias("cell")) for i in range(ROWS)])


def follow_words(records: DataFrame, words: RisingWords, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add every micro-batch to ``words``."""
    return start(records.writeStream.foreachBatch(lambda batch, batch_id: words.add(batch, batch_id + 1)), checkpoint, trigger)
