"""Column helpers and packing postings into feed messages."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from hiresight.operators import feed
from hiresight.operators.columns import filter_not_null, project_columns, uppercase_all
from hiresight.schemas import POSTING_FIELDS


def test_project_columns_ignores_case(spark):
    df = spark.createDataFrame([("Oslo", "x")], "Location string, other string")
    out = project_columns(df, {"location": "loc"})
    assert out.columns == ["loc"] and out.collect() == [("Oslo",)]
    assert filter_not_null(spark.createDataFrame([(None,), ("a",)], "v string"), "v").count() == 1


def test_uppercase_all(spark):
    df = spark.createDataFrame([("straße x", 2026, True, None)], "a string, n bigint, b boolean, z string")
    assert uppercase_all(df).collect() == [("STRASSE X", "2026", "TRUE", None)]


def test_pack_then_parse_returns_the_postings(spark, sf001):
    records = spark.read.parquet(os.path.join(sf001, "feed_messages.parquet"))
    postings = feed.parse_postings(records).where(F.col("jobUrl").isNotNull())
    w = Window.orderBy("partition", "offset", "position")
    numbered = postings.withColumn("seq", F.row_number().over(w) - 1)
    packed = feed.pack_messages(numbered, "seq")
    n = numbered.count()
    sizes = sorted(r[0] for r in packed.select(F.size(F.from_json(F.col("value").cast("string"),
                                                                    "array<string>"))).collect())
    assert sizes.count(5) == n // 5 and sum(sizes) == n
    reparsed = feed.parse_postings(packed.select(
        F.lit(0).alias("partition"), F.col("message_no").alias("offset"), F.lit(None).cast("timestamp").alias("timestamp"),
        "value"))
    back = reparsed.select(*POSTING_FIELDS).collect()
    assert sorted(map(tuple, back), key=str) == sorted(map(tuple, numbered.select(*POSTING_FIELDS).collect()), key=str)


def test_pack_twelve_gives_five_five_two(spark):
    rows = [(i, f"t{i}") for i in range(12)]
    df = spark.createDataFrame(rows, "seq bigint, title string")
    packed = feed.pack_messages(df, "seq", fields=["title"])
    sizes = [r[0] for r in packed.orderBy("message_no").select(
        F.size(F.from_json(F.col("value").cast("string"), "array<string>"))).collect()]
    assert sizes == [5, 5, 2]
