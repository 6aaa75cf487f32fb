"""Containment sketches against exact shingle sets and plain neighbours."""

import hashlib
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from hiresight.llm import containment as c


def shingles(text, k=5):
    words = (text or "").split()
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))}


def plain_sketch(text, share):
    """The kept hashes of the shingles, or the smallest of all."""
    hashes = []
    for shingle in shingles(text):
        h = 42
        for word in shingle:
            h = xxhash.xxh64_intdigest(word.encode(), h)
        hashes.append(h - (h >> 63 << 64))
    return {h for h in hashes if h < -(1 << 63) + share * (1 << 64)} or {min(hashes)}


def test_estimates_between_unequal_texts(spark):
    rng = random.Random(2)
    long = [f"w{rng.randrange(9999)}" for _ in range(20_000)]
    rows = []
    for i in range(40):
        at = rng.randrange(15_000)
        part = long[at:at + 1500 + 50 * i]
        cut = rng.randrange(len(part))
        part[cut:] = [f"z{rng.randrange(9999)}" for _ in part[cut:]]
        rows.append((i, " ".join(part), " ".join(long)))
    df = spark.createDataFrame(rows, "i int, a string, b string")
    for i, near in df.select("i", c.containment(c.sketch(F.col("a")), c.sketch(F.col("b")))).collect():
        a, b = shingles(rows[i][1]), shingles(rows[i][2])
        assert near == pytest.approx(len(a & b) / len(a), abs=0.15)


def test_short_texts_inside_long_ones(spark):
    rng = random.Random(5)
    long = [f"w{rng.randrange(9999)}" for _ in range(3000)]
    rows = []
    for n in range(5, 45):
        at = rng.randrange(2900)
        part = long[at:at + n]
        rows += [(" ".join(part), " ".join(long)), (" ".join(part + ["other"] * (n // 2)), " ".join(long))]
    df = spark.createDataFrame(rows, "a string, b string")
    for text, other, near in df.select("a", "b", c.containment(c.sketch(F.col("a"), share=1), c.sketch(F.col("b"), share=1))).collect():
        a, b = shingles(text), shingles(other)
        assert near == pytest.approx(len(a & b) / len(a))


@pytest.mark.parametrize("share", [1 / 8, 1])
def test_merged_sketches_are_the_sketch_of_both(spark, share):
    rng = random.Random(3)
    for n in (2, 4, 300):
        a, b = (" ".join(f"w{rng.randrange(50)}" for _ in range(n)) for _ in range(2))
        df = spark.createDataFrame([(a, b)], "a string, b string")
        a, b = c.sketch(F.col("a"), share=share), c.sketch(F.col("b"), share=share)
        one, two, both = df.select(a, b, c.merge(a, b, share)).first()
        low = sorted({h for h in one + two if h < -(1 << 63) + share * (1 << 64)})
        assert both == (low or [min(one + two)])


@pytest.mark.parametrize("block_rows", [2000, 3, 1])
def test_next_row(spark, monkeypatch, block_rows):
    monkeypatch.setattr(c, "BLOCK_ROWS", block_rows)
    ids = random.Random(4).sample(range(-500, 10**12), 150)
    df = spark.createDataFrame([(i, f"t{i}", "x") for i in ids], "doc_id long, text string, next string").repartition(7)
    got = {r["doc_id"]: r["next"]["text"] for r in c.with_next(df, "doc_id", ["text"]).collect()}
    ids.sort()
    assert got == {i: f"t{j}" for i, j in zip(ids, ids[1:] + ids[:1])}


def test_documents(spark, tmp_path):
    texts = ["one two three four five six seven", "é🙂x", "", None, "one two three four five six seven", "word " * 60_000, "a"]
    rows = [(3 * i, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in c.document_fingerprints(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(t or "" for t in texts):
        r, follower = got[3 * i], texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + follower[:half]
        assert r["n_chars"] == len(text)
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        for near, other in ((r["near_edited"], edited), (r["near_next"], follower)):
            one, two = plain_sketch(text, 0.5), plain_sketch(other, 0.5)
            assert near == pytest.approx(len(one & two) / min(len(one), len(two)))
        assert (r["fingerprint"] == r["edited_fingerprint"]) or text != edited
    assert got[0]["fingerprint"] == got[12]["fingerprint"] != got[3]["fingerprint"]


def test_repeated_null_and_no_rows(spark, tmp_path):
    schema = "doc_id long, text string"
    df = spark.createDataFrame([(None, "a"), (None, None), (1, "b"), (1, "b"), (1, "c")], schema)
    assert c.with_next(df, "doc_id", ["text"]).where("next is not null").count() == 5
    df.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert c.document_fingerprints(spark, str(tmp_path)).count() == 0
