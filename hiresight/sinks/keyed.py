"""Keyed serving tables that grow by what each write changes.

Every write adds a folder that holds its own rows only, numbered by version
(for a stream, by micro-batch).  Reading merges the folders: per key the row
of the highest order wins, or for counts the sum of all changes.  ``fold``
merges the folders so far into one, so that readers need fewer of them; a
table folds itself after every ``FOLD_AFTER`` folders.
Nothing is deleted or overwritten: a reader keeps its rows for as long as it
likes, and a replayed version is written once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiresight.sinks import fs


FOLD_AFTER = 50


class _Folders:
    """Numbered folders of rows; a ``base`` replaces all before it."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def committed(self) -> dict[int, str]:
        """The complete folders by version."""
        found = {}
        for name in fs.list_subdirs(self.spark, self.path):
            kind, _, version = name.partition("=")
            if kind in ("base", "rows") and fs.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                found[int(version), kind] = name
        return {version: name for (version, _), name in sorted(found.items(), key=lambda x: (x[0][0], x[0][1] == "base"))}

    def write(self, rows: DataFrame, version: int | None, kind: str = "rows") -> int:
        """Add a folder, unless that version is already there."""
        done = self.committed()
        version = max(done, default=-1) + 1 if version is None else version
        if version not in done:
            names = list(done.values())
            if kind == "rows" and len(names) - max((i for i, n in enumerate(names) if n.startswith("base=")), default=0) > FOLD_AFTER:
                self.fold()
            rows.write.mode("overwrite").parquet(f"{self.path}/{kind}={version:012d}")
        return version

    def fold(self) -> None:
        """Write the merged rows as one folder that later reads start from; without a merge, nothing."""

    def rebase(self, rows: DataFrame) -> None:
        """Let ``rows``, the merge of all folders, stand for them under the last one's version."""
        version = max(self.committed())
        if not self.committed()[version].startswith("base="):
            rows.write.mode("overwrite").parquet(f"{self.path}/base={version:012d}")

    def read(self, before: int | None = None) -> DataFrame | None:
        """The rows of the last base and of all folders after it."""
        names = [n for v, n in self.committed().items() if before is None or v < before]
        if not names:
            return None
        last_base = max((i for i, n in enumerate(names) if n.startswith("base=")), default=0)
        schema = self.spark.read.parquet(f"{self.path}/{names[-1]}").schema
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{n}" for n in names[last_base:]])

    def none(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)


class KeyedTable(_Folders):
    """One row per key.  Upserts never write null and empty keys."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def _named(self, rows: DataFrame) -> DataFrame:
        for key in self.keys:
            rows = rows.where(F.col(key).isNotNull() & (F.col(key).cast("string") != ""))
        return rows

    def _winners(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """The row of the highest ``_order`` per key; one candidate per key and task is shuffled."""
        if not self.keys:
            return rows.select(*columns)
        best = F.max_by(F.struct(*columns), "_order").alias("_row")
        return rows.groupBy(*[F.col(k).alias(f"_{k}") for k in self.keys]).agg(best).select("_row.*")

    def seed(self, rows: DataFrame) -> None:
        """Start the table from stored rows, once; later calls change nothing."""
        if not self.committed():
            self.write(self._named(rows).select(*self.schema.names, F.lit(0).alias("_version")), 0, "base")

    def upsert(self, incoming: DataFrame, order: Sequence[Column] = (), version: int | None = None) -> int:
        """Write the winning row of every incoming key as one new version.

        With ``order`` the highest row of a key stands, however late it comes;
        without, the latest version's.  Returns the version.
        """
        version = max(self.committed(), default=-1) + 1 if version is None else version
        rank = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)]) if order else F.lit(0)
        rows = self._named(incoming).withColumn("_order", rank).withColumn("_version", F.lit(version))
        kept = [*self.schema.names, "_version", *(["_order"] if order else [])]
        return self.write(self._winners(rows, kept), version)

    def replace(self, rows: DataFrame, version: int | None = None) -> int:
        """Write the complete table as one new version."""
        return self.write(rows.select(*self.schema.names, F.lit(version or 0).alias("_version")), version, "base")

    def _merged(self, before: int | None = None, only: DataFrame | None = None) -> DataFrame | None:
        rows = self.read(before)
        if rows is None:
            return None
        if only is not None:
            rows = rows.join(only, only.columns, "left_semi")
        kept = [c for c in rows.columns if c.startswith("_")]  # _version, and _order where one was given
        rows = rows.select(*self.schema.names, F.struct(*kept).alias("_kept"), F.struct(*sorted(kept)).alias("_order"))
        return self._winners(rows, [*self.schema.names, "_kept"]).select(*self.schema.names, "_kept.*")

    def current(self, before: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """The table now, or as it was before a version; empty if nothing is stored.

        ``only`` holds the keys (or some of the key columns) whose rows are wanted; no others are merged.
        """
        merged = self._merged(before, only)
        return self.none() if merged is None else merged.select(*self.schema.names)

    def fold(self) -> None:
        """Write the merged rows as one folder that later reads start from."""
        merged = self._merged()
        if merged is not None:
            self.rebase(merged)


class CountTable(_Folders):
    """A count per key, kept as changes that are added up on reading.

    ``schema`` has the key columns and then the count; null is a key of its
    own, and keys whose count is 0 are not there.
    """

    def add(self, changes: DataFrame, version: int | None = None) -> int:
        return self.write(self._summed(changes), version)

    def _summed(self, rows: DataFrame) -> DataFrame:
        *keys, count = self.schema.names
        return rows.groupBy(*keys).agg(F.sum(count).cast("bigint").alias(count)).where(F.col(count) != 0)

    def current(self, before: int | None = None) -> DataFrame:
        rows = self.read(before)
        return self.none() if rows is None else self._summed(rows)

    def fold(self) -> None:
        """Write the sums as one folder that later reads start from."""
        if self.committed():
            self.rebase(self.current())


class SummaryTable(_Folders):
    """Summaries per key that merge, such as sums, extremes and sketches.

    ``merge`` names the aggregate that joins two values of each column that is
    no key.  Writers add summaries of new rows only, without reading the table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, merge: Mapping[str, Callable[[str], Column]]):
        super().__init__(spark, path, schema)
        self.merge = dict(merge)

    def _joined(self, rows: DataFrame) -> DataFrame:
        keys = [c for c in self.schema.names if c not in self.merge]
        return rows.groupBy(*keys).agg(*[join(c).alias(c) for c, join in self.merge.items()]).select(*self.schema.names)

    def add(self, summaries: DataFrame, version: int | None = None) -> int:
        return self.write(self._joined(summaries), version)

    def current(self, before: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """The merged summaries; with ``only``, those of the keys that it holds."""
        rows = self.read(before)
        if rows is None:
            return self.none()
        return self._joined(rows if only is None else rows.join(only, only.columns, "left_semi"))

    def fold(self) -> None:
        if self.committed():
            self.rebase(self.current())
