"""File sources: CSV exports in several layouts, text lines and JSON dumps."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiresight.schemas import CSV_NULL_MARKER, ENVELOPE_SCHEMA
from hiresight.sinks import fs

NULL_MARKER = CSV_NULL_MARKER

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": NULL_MARKER,
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def scan_csv(spark: SparkSession, path: str | list[str], schema: T.StructType | str | None = None,
             multi_line: bool = True, **options: str) -> DataFrame:
    """Read CSV files with a header.  Without a schema every column is a string.

    Quoted fields may hold commas, quotes and line breaks.  A multi-line file
    cannot be split, so parallelism then comes from the number of files.
    """
    opts = dict(CSV_READ_OPTIONS, multiLine=str(multi_line).lower(), **options)
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a header, inferring column types (an extra pass)."""
    return scan_csv(spark, path, inferSchema="true")


def scan_csv_layouts(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read CSV files of different layouts as one table.

    Each path is read with its own header, so no header becomes data; columns
    are matched by name and missing ones are null.
    """
    frames = [scan_csv(spark, p) for p in paths]
    if not frames:
        raise ValueError("no paths given")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def scan_csv_folder(spark: SparkSession, pattern: str) -> DataFrame:
    """Read every CSV file of a folder (or glob) as one table, though their
    layouts differ.

    Only the header line of each file is read up front; files with the same
    header form one scan with that header, and the scans are matched by
    column name, so there is one scan per layout rather than per file.
    """
    by_header: dict[str, list[str]] = defaultdict(list)
    for path in fs.glob_files(spark, pattern):
        header = fs.first_line(spark, path)
        if header is not None:
            by_header[header.rstrip("\r")].append(path)
    if not by_header:
        raise ValueError(f"no CSV files match {pattern}")
    frames = [scan_csv(spark, paths) for _, paths in sorted(by_header.items())]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def scan_result_dir(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read back the CSV part files an earlier job wrote to ``path``."""
    return scan_csv(spark, path, schema=schema, pathGlobFilter="*.csv")


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, in a ``value`` column."""
    return spark.read.text(path)


def scan_json_dump(spark: SparkSession, path: str) -> DataFrame:
    """Scraped dumps, each file one JSON array of postings, one row per posting."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(F.explode(F.from_json("value", ENVELOPE_SCHEMA)).alias("p")).select("p.*")
