"""First sightings from a filter of fixed size against the exact list of values."""

from pyspark.sql import functions as F

from hiresight.plans import live
from hiresight.schemas import BROKER_RECORD_SCHEMA
from hiresight.streaming import first_sightings


def test_few_values_are_missed_and_none_comes_twice(spark, scratch):
    blocks, parts = 1000, 4
    seen, found = first_sightings.seen_values(spark, f"{scratch}/seen"), []
    for i in range(parts):  # every part repeats half of the one before
        values = spark.range(i * 4000 - 2000 * (i > 0), (i + 1) * 4000).select(F.concat(F.lit("title "), "id").alias("value"))
        new = first_sightings.new_values(values.unionByName(values), seen.current(), blocks).cache()
        found += [r[0] for r in new.select("value").collect()]
        seen.add(new.select("block", *first_sightings.WORDS))
    assert len(found) == len(set(found))
    missed = {f"title {i}" for i in range(16 * blocks)} - set(found)
    assert len(missed) <= 16 and set(found) <= {f"title {i}" for i in range(16 * blocks)}
    assert seen.current().count() <= blocks


def test_stop_and_restart(spark, sf001, scratch):
    rows = spark.read.parquet(f"{sf001}/feed_messages.parquet").collect()
    half, before = len(rows) // 2, 0
    for a, b in ((0, half), (half, len(rows))):
        spark.createDataFrame(rows[a:b], BROKER_RECORD_SCHEMA).repartition(3).write.mode("append").parquet(f"{scratch}/t/feed_messages.parquet")
        got = [r[0] for r in live.live_first_titles(spark, f"{scratch}/t", f"{scratch}/work", max_files=1).collect()]
        exact = {r[0] for r in live.distinct_titles_stream(spark, f"{scratch}/t").collect()}
        assert len(got) == len(set(got)) > before and set(got) == exact
        before = len(got)


def test_odd_values(spark, scratch):
    # Made up for the test: line breaks, an empty title and repeats.
    spark.createDataFrame([("a\nb",), ("a b",), ("",), (None,), ("",), ("A b",)], "title string").write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("title string").parquet(f"{scratch}/in")
    seen = first_sightings.seen_values(spark, f"{scratch}/seen")
    first_sightings.follow_new_values(stream, "title", f"{scratch}/out", seen, f"{scratch}/checkpoint").awaitTermination()
    assert sorted(r[0] for r in spark.read.text(f"{scratch}/out").select("value").collect()) == ["", "A b", "a b"]
