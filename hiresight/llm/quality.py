"""Score texts for quality with a classifier learned from labelled documents.

Random Fourier features of document statistics approximate a Gaussian kernel.
Every partition sums its normal equations, ridge regression solves the sum,
and an isotonic curve turns the raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.runtime import stored
from hiresight.sources.tables import read_table

MAX_LABELLED = 20_000
FEATURES = 200
WIDTH = 8.0
RIDGE = 1e-4
BINS = 400
KEEP_SCORE = 0.7
HELD_OUT = 2

_CLASS = np.full(256, 5)  # 0 lower case, 1 upper case, 2 digits, 3 white space, 4 other ASCII, 5 beyond ASCII
_CLASS[:128] = 4
for _i, _chars in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\v\f\r"]):
    _CLASS[list(_chars)] = _i
_PLAIN_MARKS = list(b".,;:'\"-()?")


def text_statistics(text: str | None) -> list[float]:
    """Shares and lengths that tell prose from junk; all finite, also for empty texts."""
    data = (text or "").encode()
    size = max(len(data), 1)
    count = np.zeros(256, dtype=np.int64)
    for i in range(0, len(data), 1 << 16):
        count += np.bincount(np.frombuffer(data, dtype=np.uint8, count=min(1 << 16, len(data) - i), offset=i), minlength=256)
    kinds = np.bincount(_CLASS, weights=count, minlength=6)
    letters = max(kinds[0] + kinds[1] + kinds[5], 1)
    words, lines = data.split(), data.split(b"\n")
    n = max(len(words), 1)
    distinct = len(set(words))
    return [
        np.log1p(len(words)),
        len(data) / n if words else 0.0,
        kinds[1] / letters,
        kinds[2] / size,
        kinds[3] / size,
        (kinds[4] - count[_PLAIN_MARKS].sum()) / size,
        count[_PLAIN_MARKS].sum() / size,
        kinds[5] / size,
        np.log1p(distinct) / np.log1p(n),
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        np.log1p(len(words) / len(lines)),
        count[ord("|")] / n,
        count[ord(".")] / n,
    ]


STATISTICS = 14


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier; a few thousand numbers, whatever it was fitted on."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    values: np.ndarray

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features(statistics, self.mean, self.spread) @ self.weights

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        """Calibrated scores; a thousandth of the raw score keeps the order of equal ones."""
        raw = self.raw(statistics)
        return np.clip(0.999 * np.interp(raw, self.knots, self.values) + 0.001 * np.clip(raw, 0, 1), 0, 1)

    def score(self, text: Column) -> Column:
        """The probability, from 0 to 1, that a text is of good quality."""
        model = self

        @F.pandas_udf("double")
        def scores(texts: pd.Series) -> pd.Series:
            if not len(texts):
                return pd.Series([], dtype="float64")
            return pd.Series(model.probability(np.array([text_statistics(t) for t in texts])))

        return scores(text)


def fourier_features(statistics: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Random Fourier features of the standardised statistics, and a constant."""
    rng = np.random.default_rng(10)
    directions = rng.standard_normal((STATISTICS, FEATURES)) / WIDTH
    phases = rng.uniform(0, 2 * np.pi, FEATURES)
    x = np.clip((statistics - mean) / spread, -8, 8)
    return np.column_stack([np.sqrt(2 / FEATURES) * np.cos(x @ directions + phases), np.ones(len(x))])


def isotonic(good: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Non-decreasing shares that fit ``good / rows`` best: pool adjacent violators."""
    pools: list[list[float]] = []
    for g, n in zip(good, rows):
        pools.append([g, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            g, n, k = pools.pop()
            pools[-1] = [pools[-1][0] + g, pools[-1][1] + n, pools[-1][2] + k]
    return np.concatenate([np.full(int(k), g / n) for g, n, k in pools])


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", max_labelled: int = MAX_LABELLED) -> QualityModel | None:
    """Learn from the documents that ``labels`` marks 1 (good) or 0.

    At most ``max_labelled`` labelled rows are used, those with the smallest
    hash of their id.  Four in five fit the ridge scores, the fifth fits the
    isotonic curve.  None if no labelled document is left.
    """
    drawn = F.xxhash64(F.lit("quality"), id_column)
    # Bounded by max_labelled, so it can be broadcast.
    chosen = (labels.where(F.col(id_column).isNotNull() & F.col(label_column).isin(0, 1))
              .select(F.col(id_column).alias("__id"), F.col(label_column).cast("double").alias("label"), drawn.alias("drawn"))
              .orderBy("drawn", "label").limit(max_labelled))

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts])

    rows = stored(docs.select(id_column, text_column).join(F.broadcast(chosen), F.col(id_column) == F.col("__id"))
                  .select(statistics(text_column).alias("x"), "label", (F.pmod("drawn", F.lit(5)) == 0).alias("curve")),
                  "labelled")
    moments = rows.agg(F.count(F.lit(1)), *[f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]).first()
    if not moments[0]:
        return None
    mean, spread = np.array(moments[1:], dtype=float).reshape(2, STATISTICS)
    spread = np.maximum(spread, 1e-6)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                z = fourier_features(np.array(batch["x"].to_pylist()), mean, spread)
                total += z.T @ np.column_stack([z, batch["label"].to_numpy()])
        yield pa.record_batch([pa.array([total.tobytes()])], names=["sums"])

    sums = (rows.where("not curve").mapInArrow(equations, "sums binary").rdd
            .map(lambda row: np.frombuffer(row["sums"])).treeReduce(np.add)).reshape(FEATURES + 1, FEATURES + 2)
    penalty = np.diag(np.r_[np.full(FEATURES, RIDGE * max(sums[-1, -2], 1)), 1e-9])
    weights = np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1])
    plain = QualityModel(mean, spread, weights, np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    @F.pandas_udf("double")
    def raw(x: pd.Series) -> pd.Series:
        return pd.Series(plain.raw(np.stack(x)) if len(x) else [], dtype="float64")

    at = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(2.0), "raw")) * BINS)
    bins = (rows.where("curve").select(raw("x").alias("raw"), "label").groupBy(at.alias("at"))
            .agg(F.sum("label"), F.count(F.lit(1))).orderBy("at").collect())  # at most 3 * BINS + 1 rows
    if not bins:
        return plain
    knots, good, n = np.array(bins, dtype=float).T
    return QualityModel(mean, spread, weights, knots / BINS, isotonic(good, n))


def scored(docs: DataFrame, model: QualityModel | None, text_column: str = "text") -> Column:
    """The quality score of each text; 1 for all if there was nothing to learn from."""
    return F.lit(1.0) if model is None else model.score(F.col(text_column))


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row's label is kept for evaluation: one id in four, by its CRC-32."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(4)) == HELD_OUT, F.lit(False))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least 0.7, with all their columns."""
    model = fit_quality(docs, labels.where(~held_out()))
    return docs.where(scored(docs, model) >= KEEP_SCORE)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents; labels of the held-out ids are never learned from.

    Returns doc_id, held_out, score (0 to 1, higher is better) and predicted
    (1 if the score is at least 0.7).
    """
    docs = read_table(spark, base_dir, "documents")
    model = fit_quality(docs, read_table(spark, base_dir, "labels").where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), scored(docs, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
