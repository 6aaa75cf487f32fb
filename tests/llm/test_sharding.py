"""Sharding: a gapless, even, reproducible shuffle."""

import zlib

import pytest
from pyspark.sql import functions as F

from hiresight.llm.sharding import document_shards, feistel_place, shard_rows

SCHEMA = "doc_id long, text string, shard string"


@pytest.mark.parametrize("n", [1, 2, 3, 7, 100, 1009, 20000])
def test_places_are_a_permutation(spark, n):
    places = [r[0] for r in spark.range(n).select(feistel_place(F.col("id"), n, 5)).collect()]
    assert sorted(places) == list(range(n))
    if n >= 1009:
        assert places != sorted(places)


def test_shards_are_even_and_gapless_with_odd_rows(spark):
    rows = [(i, f"text {i}", "old") for i in range(500)] + [(None, None, None)] * 40 + [(7, "", "x")] * 30
    rows += [(1000, "long " * 100_000, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    order = [F.col("doc_id"), F.xxhash64("text")]
    got = shard_rows(df, 7, order).collect()
    assert len(got) == len(rows)
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(s) for s in slots.values()]
    assert max(counts) - min(counts) <= 1
    again = shard_rows(df.repartition(13), 7, order).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))


def test_empty_table(spark):
    assert shard_rows(spark.createDataFrame([], SCHEMA), 3, [F.col("doc_id")]).count() == 0


def test_document_shards(spark, tmp_path):
    texts = ["é", None, "", "abc"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    for r in document_shards(spark, str(tmp_path)).collect():
        data = (texts[r["doc_id"]] or "").encode()
        assert r["size"] == len(data) + 8
        assert r["text_crc32"] == zlib.crc32(data)
