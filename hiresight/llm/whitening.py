"""Whiten embeddings: project them on their leading principal components, scaled to variance 1.

Two passes fit the model.  Both sum whole numbers, so that the covariance is
exact and does not depend on how the rows are dealt out.  Only sums of the
size of the covariance reach the driver, which finds its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.llm.batches import BATCH_BYTES
from hiresight.llm.spectrum import leading_pairs
from hiresight.runtime import stored
from hiresight.sources.tables import read_table

EXACT = 1 << 53
LONG = 1 << 63


def whole_matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a list of whole numbers as rows; short ones end in zeros."""
    flat, sizes = column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _parts(batch: pa.RecordBatch, column: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    rows = max(1, BATCH_BYTES // (8 * width))
    for i in range(0, batch.num_rows, rows):
        part = batch.slice(i, rows)
        yield part, whole_matrix(part.column(column), width)


def _summed(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """The sum of ``measure`` over all rows, entry by entry, in whole numbers of any size."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for _, rows in _parts(batch, 0, width):
                total = total + measure(rows).astype(object)
        if not isinstance(total, int):
            yield pa.record_batch([pa.array(np.arange(total.size), pa.int32()), pa.array([Decimal(x) for x in total.ravel()], pa.decimal128(38, 0))],
                                  names=["place", "amount"])

    sums = vectors.select("vector").mapInArrow(add, "place int, amount decimal(38,0)").groupBy("place").agg(F.sum("amount").alias("amount"))
    return [int(r["amount"]) for r in sums.orderBy("place").collect()]  # one row for each entry of the measure


def _products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` without rounding."""
    most = int(np.abs(rows).max(initial=0))
    if most * most * len(rows) < EXACT:
        return (rows.astype(float).T @ rows.astype(float)).astype(np.int64)
    return rows.astype(object).T @ rows.astype(object)


@dataclass(frozen=True)
class Whitening:
    """The fitted model: ``n`` vectors with per-dimension ``sums``, and the components found in them."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    total: float

    @property
    def explained(self) -> list[float]:
        return (self.values / self.total).tolist() if len(self.values) else []

    def centred(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows less the whole part of their mean, and the rest of the mean times n."""
        whole = np.array([s // self.n for s in self.sums], dtype=np.int64)
        return rows - whole, np.array([s % self.n for s in self.sums], dtype=np.int64)

    def project(self, rows: np.ndarray) -> np.ndarray:
        near, rest = self.centred(rows)
        return (near - rest / self.n) @ (self.vectors / np.sqrt(self.values)[:, None]).T

    def deviations(self, rows: np.ndarray) -> list[int]:
        """Sum over the dimensions of (n * x - sum) squared, exact."""
        near, rest = self.centred(rows)
        most = self.n * int(np.abs(near).max(initial=0)) + self.n
        if most * most * rows.shape[1] >= LONG:
            near, rest = near.astype(object), rest.astype(object)
        return ((self.n * near - rest) ** 2).sum(axis=1).tolist()


def fit(vectors: DataFrame, components: int) -> Whitening:
    """Fit on the whole-number vectors in column ``vector``; short ones end in zeros."""
    n, width = vectors.agg(F.count("vector"), F.max(F.size("vector"))).first()
    if not n or not width:
        return Whitening(n, [], np.empty(0), np.empty((0, 0)), 0.0)
    sums = _summed(vectors, width, lambda rows: rows.sum(axis=0))
    model = Whitening(n, sums, np.empty(0), np.empty((0, width)), 0.0)
    products = _summed(vectors, width, lambda rows: _products(model.centred(rows)[0]))
    rest = [s % n for s in sums]
    # Whole numbers up to the last step, whose quotient is rounded once.
    covariance = np.array([[(n * products[i * width + j] - rest[i] * rest[j]) / (n * n) for j in range(width)] for i in range(width)])
    return Whitening(n, sums, *leading_pairs(covariance, components), float(np.trace(covariance)))


def whiten(vectors: DataFrame, components: int) -> DataFrame:
    """One row per vector: id, ``deviation``, ``whitened`` (one entry per component), ``n``, ``explained`` and ``identity_error``.

    ``vectors`` has id and vector (array of whole numbers), not null.
    Components without variance are left out, so there may be fewer than asked
    for, and none if all vectors are equal.  ``deviation`` is null where it
    exceeds a long.  ``identity_error`` is the largest entry of the covariance
    of the whitened vectors less the identity.
    """
    model = fit(vectors, components)
    id_type = vectors.schema["id"].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, rows in _parts(batch, 1, len(model.sums) or 1):
                deviation = [x if x < LONG else None for x in model.deviations(rows)]
                yield pa.record_batch([part.column(0), pa.array(deviation, pa.int64()), pa.array(list(model.project(rows)), pa.list_(pa.float64()))],
                                      names=["id", "deviation", "whitened"])

    rows = vectors.select("id", "vector")
    rows = stored((rows if len(model.values) else rows.limit(0)).mapInArrow(
        project, f"id {id_type}, deviation long, whitened array<double>"), "whitened")
    pairs = [(i, j) for i in range(len(model.values)) for j in range(i + 1)]
    error = F.greatest(F.lit(0.0), *[F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j)) for i, j in pairs], F.lit(0.0))
    return rows.withColumns({"n": F.lit(model.n).cast("long"), "explained": F.array(*map(F.lit, model.explained)).cast("array<double>"),
                             "identity_error": F.lit(rows.agg(error).first()[0])})


def embedding_whitening(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whiten all embeddings over their eight leading components.

    Entries count as whole 1024ths, moved by 100,000.  Embeddings that are
    null or hold null or non-finite entries take no part.  Returns one row for
    each embedding and component: vec_id, component (from 1), n, deviation,
    whitened, explained (the component's share of the variance) and
    identity_error.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024) + 100_000)
    rows = read_table(spark, base_dir, "embeddings").where(F.col("embedding").isNotNull() & usable)
    found = whiten(rows.select(F.col("vec_id").alias("id"), whole.alias("vector")), 8)
    return found.select("*", F.posexplode("whitened").alias("place", "value")).select(
        F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.get("explained", F.col("place")).alias("explained"), "identity_error")
