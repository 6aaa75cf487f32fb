"""Map misspelled locations to the spelling that they most likely mean.

Spellings within two edits are found without comparing all pairs: two strings
that differ by one edit become equal when at most one character is deleted
from each, so each spelling is indexed under all strings that such deletions
leave.  Long names would leave too many; they are indexed under thirds of the
name, one of which two edits must leave whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.runtime import stored

TWO_EDITS_FROM = 8
LONG_NAME = 40
MORE_MENTIONS = 3


def _without_one(text: Column) -> Column:
    """The text without each of its characters in turn."""
    return F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(
        F.left(text, i - 1), F.substr(text, i + 1)))).otherwise(F.array().cast("array<string>"))


def _third(text: Column, length: Column, i: int, shift: int) -> Column:
    """The part of ``text`` where the ``i``-th third of a name of ``length`` stands, moved by ``shift``, with length and number."""
    start, stop = F.floor(length * i / 3), F.floor(length * (i + 1) / 3)
    return F.concat_ws(" ", length, F.lit(i), F.substr(text, F.greatest(start + shift + 1, F.lit(1)).cast("int"), (stop - start).cast("int")))


def near_keys(name: Column) -> tuple[Column, Column]:
    """Two arrays of keys.  If names are within one edit, or two from eight
    characters on, the first array of one and the second of the other share a key."""
    size = F.length(name)
    one = _without_one(name)
    two = F.when(size >= TWO_EDITS_FROM, F.flatten(F.transform(one, _without_one))).otherwise(F.array().cast("array<string>"))
    none = F.array().cast("array<string>")
    deleted = F.when(size <= LONG_NAME, F.array_distinct(F.concat(F.array(name), one, two))).otherwise(none)
    thirds = F.array(*[_third(name, size, i, 0) for i in range(3)])
    moved = F.array(*[_third(name, size + more, i, shift) for more in range(-2, 3) for i in range(3) for shift in range(-2, 3)])
    long = size >= LONG_NAME - 1
    return F.concat(deleted, F.when(long, thirds).otherwise(none)), F.concat(deleted, F.when(long, moved).otherwise(none))


def standard_spellings(mentions: DataFrame) -> DataFrame:
    """Add ``standard`` to a table of (location, mentions) with one row per location.

    Spellings are near if they agree from the first comma on and the parts
    before it differ by one edit, or by two if both have eight characters.  A
    location means the near one with the most mentions, if it has three times
    its own; this is followed until one means no other, which is the standard.
    """
    city = F.substring_index("location", ",", 1)
    known = mentions.select("location", "mentions", city.alias("city")).withColumn("rest", F.substr("location", F.length("city") + 1))
    indexed, sought = near_keys(F.col("city"))

    def under(keys: Column, prefix: str) -> DataFrame:
        rows = known.withColumn("text", F.explode(keys)).withColumn("key", F.xxhash64("rest", "text"))
        return rows.select("key", *[F.col(c).alias(prefix + c) for c in known.columns])

    edits = F.when((F.length("city") >= TWO_EDITS_FROM) & (F.length("to_city") >= TWO_EDITS_FROM), 2).otherwise(1)
    near = under(sought, "").join(under(indexed, "to_"), "key").where(
        (F.col("to_mentions") >= MORE_MENTIONS * F.col("mentions")) & F.col("rest").eqNullSafe(F.col("to_rest"))
        & (F.levenshtein("city", "to_city") <= edits))
    meant = near.groupBy("location").agg(F.min_by("to_location", F.struct(-F.col("to_mentions"), "to_location")).alias("standard"))
    found = stored(mentions.join(meant, "location", "left").withColumn("standard", F.coalesce("standard", "location")), "spellings")
    while True:  # every turn doubles the steps followed, and each step has three times the mentions
        following = found.select(F.col("location").alias("standard"), F.col("standard").alias("next")).where("standard != next")
        moved = stored(found.join(following, "standard", "left").select(
            "location", F.coalesce("next", "standard").alias("standard"), "mentions", F.col("next").isNotNull().alias("moved")), "spellings")
        found = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return found
