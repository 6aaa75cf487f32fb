"""The five posting exports as CSV files, read into typed tables.

Every export is known by its own header.  Columns are found by name, whatever
their order and letter case, and get the names and types that the jobs use.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.schemas import EXPORT_TABLES
from hiresight.sources.tables import read_table, table_path

#: Headers that do not become the column name by rule.
HEADER_NAMES = {"c++": "cpp", "# of positions": "number_of_positions"}


def column_name(header: str) -> str:
    """The column that a header names, in lower case: ``Job ID`` is ``job_id``."""
    header = header.strip().lower()
    return HEADER_NAMES.get(header, re.sub(r"[^a-z0-9_]+", "_", header))


def load_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the CSV export of ``table`` (a file, a folder or a glob).

    Quotes, commas, line breaks and outer spaces within values stay; an empty
    field is null, and so is a value that does not fit its column's type.
    Columns the table does not know are left out; a missing one is an error.
    """
    raw = spark.read.csv(path, header=True, multiLine=True, escape='"', ignoreLeadingWhiteSpace=False,
                         ignoreTrailingWhiteSpace=False)
    found = {column_name(c): c for c in raw.columns}  # Spark names an unnamed first column _c0
    wanted = EXPORT_TABLES[table]
    if missing := [c for c in wanted if c.lower() not in found]:
        raise ValueError(f"the export of {table} lacks {', '.join(missing)}")
    return raw.select(*[F.nullif(F.col(f"`{found[c.lower()]}`"), F.lit("")).try_cast(kind).alias(c) for c, kind in wanted.items()])


def import_exports(spark: SparkSession, exports: dict[str, str], base_dir: str) -> DataFrame:
    """Load exports (table name to path) into tables under ``base_dir``, where
    every batch job can read them, and report each loaded column.

    The report has table_name, column_name, rows, filled, distinct_values and
    characters (of text columns, else null).
    """
    reports = []
    for table, path in exports.items():
        load_export(spark, path, table).write.parquet(table_path(base_dir, table))
        loaded = read_table(spark, base_dir, table)
        # Values meet by a hash, so that long texts are not shuffled.
        cells = loaded.select(F.explode(F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.lit(kind == "string").alias("text"), F.col(c).cast("string").alias("v"))
            for c, kind in loaded.dtypes])).alias("c")).select("c.column_name", "c.text", F.sha2("c.v", 256).alias("h"),
                                                              F.length("c.v").cast("long").alias("size"))
        values = cells.groupBy("column_name", "text", "h").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
        reports.append(values.groupBy(F.lit(table).alias("table_name"), "column_name").agg(
            F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("h").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"),
            F.count("h").alias("distinct_values"), F.when(F.first("text"), F.coalesce(F.sum("size"), F.lit(0))).alias("characters")))
    report = reports[0]
    for more in reports[1:]:
        report = report.unionByName(more)
    return report
