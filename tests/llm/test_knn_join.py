"""Top-k search against brute force."""

import numpy as np
import pytest

from hiresight.llm import knn_join


def brute_force(rows, k):
    """(query, rank, id, score) over all pairs in whole numbers."""
    out = []
    for q, v in rows:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)
            out += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def whole(vector):
    return [int(np.floor(float(np.float32(x)) * 256)) for x in vector]


@pytest.mark.parametrize("group_queries, block_vectors", [(16_384, 32_768), (3, 100)])
def test_matches_brute_force(spark, tmp_path, monkeypatch, group_queries, block_vectors):
    monkeypatch.setattr(knn_join, "GROUP_QUERIES", group_queries)
    monkeypatch.setattr(knn_join, "BLOCK_VECTORS", block_vectors)
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((6, 16)) * 3
    vectors = [(centres[rng.integers(6)] + rng.standard_normal(16) * 0.2).tolist() for _ in range(900)]
    vectors[100:400] = [vectors[0]] * 300  # ties
    vectors[450] = [0.5, 1.0]
    rows = [(i, v) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2050, [1.0, None]), (2100, [float("nan")] * 16), (2150, [float("inf")] * 16), (None, vectors[1])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows + odd + rows[:3]], "vec_id long, embedding array<float>, score string")
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    got = knn_join.embedding_neighbours(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == brute_force([(i, whole(v)) for i, v in rows], 5)


def test_rows_of_a_large_cell_are_split():
    counts = np.array([2, 1000, 0, 5, 9, 31, 1])
    load = np.zeros(200)
    for count, first, among in zip(counts, *knn_join._shares(counts, 10)):
        load[first:first + among] += count / max(among, 1)
    assert load.sum() == pytest.approx(counts.sum()) and load.max() <= 20


def test_most_cells_are_skipped_where_vectors_cluster(spark, monkeypatch):
    monkeypatch.setattr(knn_join, "GROUP_QUERIES", 20)
    monkeypatch.setattr(knn_join, "BLOCK_VECTORS", 100)
    tables, bounds = [], knn_join.serving_cells
    monkeypatch.setattr(knn_join, "serving_cells", lambda *x: tables.append(bounds(*x)) or tables[-1])
    rng = np.random.default_rng(2)
    # Sixteen clusters at right angles to each other, which share no large inner product.
    vectors = np.floor(np.eye(16)[rng.integers(16, size=4000)] * 5000 + rng.standard_normal((4000, 16)) * 40)
    rows = [(i, v.tolist(), i % 10 == 0) for i, v in enumerate(vectors)]
    got = sorted(map(tuple, knn_join.top_k(spark.createDataFrame(rows, "id long, vector array<double>, query boolean"), 5).collect()))
    scores, expected = vectors @ vectors.T, []
    for q in range(0, 4000, 10):
        best = [i for i in np.lexsort((np.arange(4000), -scores[q])) if i != q][:5]
        expected += [(q, r, int(i), int(scores[q, i])) for r, i in enumerate(best, 1)]
    assert got == expected
    assert tables[0].mean() < 0.2


def test_far_groups_get_no_data():
    pivots = np.array([[10.0, 0], [-10.0, 0]])
    near = [(c, 0.1) for c in (0, 1) for _ in range(4)]
    least = knn_join._least_scores(pivots, np.array([0.5, 0.5]), near, 3)
    assert (least > 90).all()


def test_few_and_no_rows(spark, tmp_path):
    schema = "vec_id long, embedding array<float>"
    spark.createDataFrame([(0, [1.0]), (50, [2.0]), (3, [-1.0])], schema).write.parquet(str(tmp_path / "a/embeddings.parquet"))
    got = [tuple(r) for r in knn_join.embedding_neighbours(spark, str(tmp_path / "a")).orderBy("query_id", "rank").collect()]
    assert got == [(0, 1, 50, 131072), (0, 2, 3, -65536), (50, 1, 0, 131072), (50, 2, 3, -131072)]
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "b/embeddings.parquet"))
    assert knn_join.embedding_neighbours(spark, str(tmp_path / "b")).count() == 0


def test_large_scores_keep_their_order():
    ids, data = np.arange(4), np.array([[3e9], [3e9], [1e9], [2e9]])
    query, found, score = knn_join.best_of_block(np.array([[1e6]]), np.array([9]), data, ids, 3)
    assert found.tolist() == [0, 1, 3] and score[0] == 3 * 10**15
