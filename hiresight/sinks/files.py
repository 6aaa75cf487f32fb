"""File sinks.  Writes go through Spark's output committer, so a lost task is
retried without leaving partial files behind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.schemas import CSV_NULL_MARKER as NULL_MARKER
from hiresight.streaming.runner import start

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def sink_csv(df: DataFrame, path: str, mode: str = "overwrite", null_value: str = NULL_MARKER) -> None:
    """CSV with a header.  ``overwrite`` replaces earlier output; ``error``
    refuses to touch an existing folder.  Values keep their spaces, quotes and
    line breaks.  Null is written as ``null_value``: the default marker keeps
    a null apart from an empty line even in a one-column file; ``""`` gives
    the common encoding (null unquoted and empty, the empty string quoted)
    that any CSV reader understands for files of several columns."""
    df.write.options(**dict(CSV_WRITE_OPTIONS, nullValue=null_value)).mode(mode).csv(path)


def sink_kv_text(df: DataFrame, path: str, key: str, value: str, mode: str = "overwrite") -> None:
    """Tab-separated key and value per line, no header, as classic
    map-reduce output.  Rows keep the DataFrame's order.  Tabs and line breaks
    become spaces, so that every row is one line of two fields; null is empty."""
    fields = [F.regexp_replace(F.coalesce(F.col(c).cast("string"), F.lit("")), r"[\t\r\n]", " ") for c in (key, value)]
    df.select(F.concat_ws("\t", *fields).alias("value")).write.mode(mode).text(path)


def sink_json_lines(df: DataFrame, path: str, mode: str = "append") -> None:
    """JSON lines; null fields are written as JSON null, not dropped."""
    df.write.option("ignoreNullFields", "false").mode(mode).json(path)


def sink_text(df: DataFrame, path: str, column: str, mode: str = "append") -> None:
    """One value per line.  Nulls are dropped and line breaks become spaces,
    since text output cannot hold either."""
    out = df.where(F.col(column).isNotNull()).select(
        F.regexp_replace(F.col(column), r"[\r\n]", " ").alias("value"))
    out.write.mode(mode).text(path)


def sink_console(df: DataFrame, n: int = 20) -> None:
    """Print the first rows, as a quick look at a result."""
    df.show(n, truncate=False)


def stream_sink_console(sdf: DataFrame, checkpoint: str, mode: str = "append", trigger: dict | None = None):
    """Print each micro-batch (append, update or complete mode)."""
    return start(sdf.writeStream.format("console").outputMode(mode).option("truncate", "false"),
                 checkpoint, trigger)
