"""Exact top-k search by inner product as a Voronoi join.

Pivots cut the space into cells.  Small summaries of the cells bound the k-th
best score of all queries in a cell from below, and their score with the
vectors of any other cell from above.  Queries of neighbouring cells form
groups, and vectors of neighbouring cells form blocks.  A query goes only to
the blocks whose cells may serve it, and a vector only to the groups that it
may serve itself.  Each pair of a group and a block is solved locally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hiresight.runtime import stored
from hiresight.sources.tables import read_table

MAX_PIVOTS = 512
GROUP_QUERIES = 16_384
BLOCK_VECTORS = 32_768
SCORES = 1 << 22
SLACK = 1e-9
#: Ids are dealt out, and pivots drawn, by a hash below this number.
SPREAD = 1 << 31
#: Vectors that are looked at for each pivot chosen.
DRAWN_PER_PIVOT = 4


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a list column as rows; short ones end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat, sizes = column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
    if (sizes == width).all():
        return flat.reshape(len(column), width).astype(float)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query id, id, score) of the k best rows of ``data`` for every query.

    ``ids`` ascend, so that equal scores go to the smaller id.  A query never
    finds its own id.
    """
    found = [np.empty((3, 0), dtype=np.int64)]
    n, step = len(ids), max(1, SCORES // max(len(ids), 1))
    for i in range(0, len(queries), step):
        score = queries[i:i + step] @ data.T
        own = query_ids[i:i + step, None] == ids
        take = min(k, n)
        if np.abs(score).max(initial=0) * n < 1 << 52:  # score and place fit into one exact number
            order = np.where(own, -np.inf, score * n - np.arange(n))
            top = np.argpartition(-order, take - 1, axis=1)[:, :take] if take else np.empty((len(score), 0), dtype=int)
        else:
            top = np.argsort(np.where(own, np.inf, -score), axis=1, kind="stable")[:, :take]
        row = np.arange(len(score))[:, None]
        keep = ~own[row, top]
        found.append(np.stack([np.broadcast_to(query_ids[i:i + step, None], top.shape)[keep], ids[top][keep],
                               score[row, top][keep].astype(np.int64)]))
    return tuple(np.concatenate(found, axis=1))


def _far_apart(vectors: np.ndarray, wanted: int) -> np.ndarray:
    """The first vector, then always the one farthest from those chosen, so that no cluster goes without."""
    chosen, away = [0], np.full(len(vectors), np.inf)
    while len(chosen) < min(wanted, len(vectors)):
        away = np.minimum(away, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(np.argmax(away)))
    return vectors[chosen]


def _in_neighbouring_order(pivots: np.ndarray) -> np.ndarray:
    """The pivots in a chain that goes on to the nearest one left."""
    left, chain = pivots.copy(), []
    at = 0
    while len(left):
        chain.append(left[at])
        left = np.delete(left, at, axis=0)
        at = int(np.argmin(((left - chain[-1]) ** 2).sum(axis=1))) if len(left) else 0
    return np.array(chain)


def _assign(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add the nearest pivot as ``cell`` and the distance to it as ``away``."""
    squares = (pivots ** 2).sum(axis=1)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["vector"], pivots.shape[1])
            cell = np.argmin(squares - 2 * x @ pivots.T, axis=1) if len(x) else np.empty(0, dtype=int)
            away = np.sqrt(((x - pivots[cell]) ** 2).sum(axis=1))
            yield pa.record_batch([*batch.columns, pa.array(cell, pa.int32()), pa.array(away)], names=[*batch.schema.names, "cell", "away"])

    return vectors.select("id", "vector", "query", "spread").mapInArrow(
        assign, "id long, vector array<double>, query boolean, spread long, cell int, away double")


def _least_scores(pivots: np.ndarray, radius: np.ndarray, near: list, k: int) -> np.ndarray:
    """For every query cell a score that the k-th best of each of its queries reaches.

    ``near`` has (cell, away) of the k + 1 vectors nearest to each pivot; one
    of them may be the query itself.
    """
    if len(near) <= k:
        return np.full(len(pivots), -np.inf)
    cell, away = np.array([r[0] for r in near]), np.array([r[1] for r in near])
    length = np.sqrt((pivots ** 2).sum(axis=1))
    least = (pivots @ pivots.T - radius[:, None] * length)[:, cell] - (length + radius)[:, None] * away
    return -np.partition(-least, k, axis=1)[:, k]


def serving_cells(pivots: np.ndarray, query_radius: np.ndarray, radius: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Table of (query cell, cell): whether a vector of the cell can score as high as ``least`` with a query."""
    length = np.sqrt((pivots ** 2).sum(axis=1))
    most = pivots @ pivots.T + query_radius[:, None] * length + (length + query_radius)[:, None] * radius
    return most + SLACK * np.abs(most) + SLACK >= least[:, None]


def _shares(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For every cell its first part and over how many parts its rows are dealt.

    Small neighbouring cells share a part; none gets many more than twice ``size`` rows.
    """
    return (np.cumsum(counts) - counts) // size, -(-counts // size)


def top_k(vectors: DataFrame, k: int) -> DataFrame:
    """The k highest integer inner products of every query with all other rows.

    ``vectors`` has id (long), vector (array of whole doubles) and query
    (boolean).  Returns query_id, rank (from 1), vec_id and score; ties go to
    the smaller id, and a query with fewer than k other rows gets them all.
    Rows without an id or a vector take no part; rows that share an id count
    once, with the smallest vector.  Missing trailing components are zeros.
    Scores are exact below 2**53.
    """
    vectors = stored(vectors.where("id is not null and vector is not null").groupBy("id")
                     .agg(F.min("vector").alias("vector"), F.max("query").alias("query"))
                     .withColumn("spread", F.pmod(F.xxhash64("id"), F.lit(SPREAD))), "vectors")
    n, n_queries, width = vectors.agg(F.count(F.lit(1)), F.count_if("query"), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    wanted = min(MAX_PIVOTS, int(np.ceil(np.sqrt(n_queries))))
    looked_at = DRAWN_PER_PIVOT * wanted  # 2,048 at most; the limit on the hash keeps nearly all other rows from being sorted
    few = vectors.where(F.col("spread") <= 2 * SPREAD * (looked_at + 10) // max(n, 1))
    drawn = [r[0] for r in few.orderBy("spread", "id").limit(looked_at).select("vector").collect()]
    pivots = _in_neighbouring_order(_far_apart(matrix(pa.array(drawn or [[]], pa.list_(pa.float64())), width), wanted))
    cells = stored(_assign(vectors, pivots), "cells")
    nearest = Window.partitionBy("cell").orderBy("away", "id")
    near = cells.select("cell", "away", F.row_number().over(nearest).alias("n")).where(F.col("n") <= k + 1).collect()
    query_radius, radius = np.zeros(len(pivots)), np.zeros(len(pivots))
    query_counts, counts = np.zeros(len(pivots), dtype=int), np.zeros(len(pivots), dtype=int)
    for cell, *found in cells.groupBy("cell").agg(F.coalesce(F.max(F.when(F.col("query"), F.col("away"))), F.lit(0.0)), F.max("away"),
                                                  F.count_if("query"), F.count(F.lit(1))).collect():
        query_radius[cell], radius[cell], query_counts[cell], counts[cell] = found
    least = _least_scores(pivots, query_radius, near, k)
    used = query_counts > 0
    serving = serving_cells(pivots, query_radius, radius, least) & used[:, None] & (counts > 0)
    group, groups = _shares(query_counts, GROUP_QUERIES)
    block, blocks = _shares(counts, BLOCK_VECTORS)

    def part(batch: pa.RecordBatch, first: np.ndarray, among: np.ndarray) -> np.ndarray:
        cell = batch["cell"].to_numpy()
        return first[cell] + batch["spread"].to_numpy() % np.maximum(among[cell], 1)

    def send(batch: pa.RecordBatch, rows: np.ndarray, group: np.ndarray, block: np.ndarray) -> pa.RecordBatch:
        at = pa.array(rows)
        return pa.record_batch([pa.array(group, pa.int64()), pa.array(block, pa.int64()), batch["id"].take(at), batch["vector"].take(at)],
                               names=["group", "block", "id", "vector"])

    def send_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send every query to the blocks of the cells that may serve it."""
        for batch in batches:
            own, cell = part(batch, group, groups), batch["cell"].to_numpy()
            for b in range((block + blocks).max()):
                rows = np.flatnonzero(serving[:, (block <= b) & (b < block + blocks)].any(axis=1)[cell])
                if len(rows):
                    yield send(batch, rows, own[rows], np.full(len(rows), b))

    def send_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send every vector to the groups that it may serve."""
        for batch in batches:
            x, own = matrix(batch["vector"], width), part(batch, block, blocks)
            most = x @ pivots.T + np.sqrt((x ** 2).sum(axis=1))[:, None] * query_radius
            serves = (most + SLACK * np.abs(most) + SLACK >= least) & serving.T[batch["cell"].to_numpy()]
            for g in range((group + groups).max()):
                rows = np.flatnonzero(serves[:, (group <= g) & (g < group + groups)].any(axis=1))
                if len(rows):
                    yield send(batch, rows, np.full(len(rows), g), own[rows])

    sent = "group long, block long, id long, vector array<double>"
    queries, data = cells.where("query").mapInArrow(send_queries, sent), cells.mapInArrow(send_vectors, sent)

    def solve(key: tuple, mine: pa.Table, others: pa.Table) -> pa.Table:
        others = others.sort_by("id")
        found = best_of_block(matrix(mine["vector"], width), mine["id"].to_numpy(), matrix(others["vector"], width),
                              others["id"].to_numpy(), k)
        return pa.table([pa.array(x) for x in found], names=["query_id", "vec_id", "score"])

    found = queries.groupBy("group", "block").cogroup(data.groupBy("group", "block")).applyInArrow(
        solve, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, among all others.

    Components count as whole 256ths.  Embeddings that are null or hold null
    or non-finite components take no part.  Returns query_id, rank, vec_id and
    score.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = read_table(spark, base_dir, "embeddings").where(F.col("embedding").isNotNull() & usable)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    return top_k(rows.select(F.col("vec_id").cast("long").alias("id"), whole.alias("vector"),
                             (F.col("vec_id") % 50 == 0).alias("query")), 5)
