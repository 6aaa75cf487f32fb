"""Quality scores: statistics, calibration and held-out accuracy."""

import random

import numpy as np
from pyspark.sql import functions as F

from hiresight.llm import quality

SCHEMA = "doc_id long, text string, score string, predicted string"


def made_up(n, seed=1):
    """Prose and junk made up for the test; every third row is junk."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randrange(2, 9))) for _ in range(3000)]
    rows, labels = [], []
    for i in range(n):
        text = " ".join(rng.choice(words) for _ in range(rng.randrange(20, 200))) + "."
        if i % 3 == 0:
            text = [text.upper().replace(" ", "!! "), (rng.choice(words) + " ") * 80, text.replace(" ", " $$$ | ")][i // 3 % 3]
        rows.append((i, text, "x", None))
        labels.append((i, int(i % 3 != 0)))
    return rows, labels


def test_statistics_are_finite():
    for text in [None, "", " ", "\n\n", "a", "é", "1" * 10, "x y " * 100_000, "|" * 70_000]:
        values = quality.text_statistics(text)
        assert len(values) == quality.STATISTICS and np.isfinite(values).all()


def test_isotonic_matches_the_best_monotone_fit():
    good, rows = np.array([0., 2, 1, 5, 3, 9]), np.array([4., 4, 4, 8, 6, 9])
    fit = quality.isotonic(good, rows)
    assert (np.diff(fit) >= 0).all()
    # The fit at i is the smallest over j >= i of the largest mean over k <= i of rows k to j.
    best = [min(max(good[k:j + 1].sum() / rows[k:j + 1].sum() for k in range(i + 1)) for j in range(i, 6)) for i in range(6)]
    assert np.allclose(fit, best)


def test_held_out_documents_are_told_apart(spark, tmp_path):
    rows, labels = made_up(1500)
    rows += [(None, None, None, None), (9001, "", "x", "y"), (9002, "fine words here " * 50_000, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    marks = spark.createDataFrame(labels + [(None, 1), (5, None), (8888, 0)], "doc_id long, quality int")
    marks = marks.withColumn("quality", F.when(quality.held_out(), 1 - F.col("quality")).otherwise(F.col("quality")))
    marks.write.parquet(str(tmp_path / "labels.parquet"))  # held-out labels are wrong: learning from them would show
    got = quality.document_quality(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    truth = dict(labels)
    right = [r["predicted"] == truth[r["doc_id"]] for r in got if r["held_out"] and r["doc_id"] in truth]
    assert len(right) > 200 and sum(right) / len(right) > 0.97
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in got)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", "x", None)], SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.fit_quality(docs, none) is None
    assert quality.good_documents(docs, none).collect() == docs.collect()
    assert quality.good_documents(docs.limit(0), none).count() == 0
    one_class = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert quality.good_documents(docs, one_class).count() == 1
