"""Eigenpairs against numpy's, and whitened embeddings against exact sums."""

import math
from fractions import Fraction

import numpy as np
import pytest

from hiresight.llm import whitening
from hiresight.llm.spectrum import count_above, leading_pairs


def symmetric(values, seed=0):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    a = (q * values) @ q.T
    return (a + a.T) / 2


CASES = {
    "spread": np.arange(20.0, 0, -1), "close": np.r_[5 + 1e-9 * np.arange(4), 1, 0.5, 0.1], "equal": np.r_[[3.0] * 5, [1.0] * 5],
    "low rank": np.r_[7.0, 3.0, np.zeros(8)], "wide": 10.0 ** np.arange(8, -8, -1), "one": np.array([2.0]), "zero": np.zeros(4),
}


@pytest.mark.parametrize("name", CASES)
def test_eigenpairs(name):
    a = symmetric(CASES[name])
    expected = np.linalg.eigvalsh(a)[::-1]
    scale = max(expected[0], 1e-300)
    for shift in [-1.0, 0.3, 2.0, 6.0]:
        if np.abs(expected - shift).min() > 1e-12 * scale:
            assert count_above(a, shift) == (expected > shift).sum()
    values, vectors = leading_pairs(a, 8)
    assert len(values) == min(8, (CASES[name] > 1e-12 * scale).sum())
    assert np.allclose(values, expected[:len(values)], rtol=0, atol=1e-13 * scale)
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.linalg.norm(a @ vectors.T - vectors.T * values) <= 1e-12 * scale


def test_pivots_of_two_rows():
    a = np.array([[0.0, 1, 0], [1, 0, 0], [0, 0, 0]])
    assert [count_above(a, s) for s in (-2, -0.5, 0.5, 2)] == [3, 2, 1, 0]
    assert np.allclose(leading_pairs(a, 3)[0], [1])


def write(spark, folder, vectors):
    rows = [(i, v, "x", 1.0, None) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string, whitened double, vector string").repartition(3).write.parquet(
        f"{folder}/embeddings.parquet")


def test_whitened_embeddings(spark, tmp_path):
    rng = np.random.default_rng(1)
    good = (rng.standard_normal((300, 12)) * np.linspace(0.1, 2, 12)).astype(np.float32).tolist()
    write(spark, tmp_path, [*good, good[0], None, [None] + good[1][1:], [math.nan] + good[1][1:], [math.inf] + good[1][1:]])
    got = whitening.embedding_whitening(spark, str(tmp_path)).collect()
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for v in [*good, good[0]]])
    n = len(x)
    assert len(got) == 8 * n and {r["vec_id"] for r in got} == set(range(n))
    sums = [int(s) for s in x.sum(axis=0)]
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    for r in got:
        k = -r["component"]
        assert r["n"] == n and r["deviation"] == sum((n * int(a) - s) ** 2 for a, s in zip(x[r["vec_id"]], sums))
        assert math.isclose(r["explained"], values[k] / values.sum(), rel_tol=1e-9) and r["identity_error"] < 1e-9
        own = (x[r["vec_id"]] - x.mean(axis=0)) @ vectors[:, k] / math.sqrt(values[k])
        assert math.isclose(abs(r["whitened"]), abs(own), abs_tol=1e-8)


def test_covariance_does_not_round(spark):
    rows = [(i, [10**15 + i, -(10**15) + 3 * i, 7]) for i in range(5)]
    model = whitening.fit(spark.createDataFrame(rows, "id int, vector array<long>"), 8)
    assert np.allclose(model.values, [2.0 * 10]) and model.total == float(Fraction(20))
    assert model.deviations(np.array([r[1] for r in rows])) == [(5 * i - 10) ** 2 * 10 for i in range(5)]


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [[]]], ids=["no rows", "null", "one", "equal", "empty"])
def test_nothing_to_whiten(spark, tmp_path, vectors):
    write(spark, tmp_path, vectors) if vectors else spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.embedding_whitening(spark, str(tmp_path)).collect() == []


def test_short_vectors_end_in_zeros(spark):
    df = spark.createDataFrame([(1, [4, 2]), (2, [0]), (3, [2, 8])], "id int, vector array<long>")
    rows = whitening.whiten(df, 8).collect()
    assert len(rows) == 3 and all(len(r["whitened"]) == 2 and r["identity_error"] < 1e-12 for r in rows)
