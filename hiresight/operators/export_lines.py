"""Parse raw CSV export lines into records.

Lines arrive as rows (file, line number, text).  A record may span lines
when a quoted field holds a line break, so whether a line starts a record
depends on every earlier line of its file.  A quote opens a field only where
the field starts; elsewhere in an unquoted field it is plain text.  Each line
therefore either leaves the file inside quotes, leaves it outside, keeps what
was before it, or swaps it.  These steps are added up in two levels (per
chunk of lines, then per file over chunk totals), so that no file, however
large, is ever held by one task.  Records are then assembled by grouping
their lines, and fields are cut with one regular expression per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiresight.runtime import stored

MERGED_COLUMNS = ["Category", "Workplace", "Location", "Department", "Type"]

# Possessive loops: long fields neither recurse nor backtrack.
INSIDE = r'[^"]*+(?:""[^"]*+)*+'              # text within quotes, quotes in it doubled
FIELD = rf'(?:"{INSIDE}"[^,]*+|[^",][^,]*+)?+'  # a whole field, perhaps empty
LEFT_OPEN = rf'(?:{FIELD},)*+"{INSIDE}\z'      # ... up to a last field that no quote closes


def _steps(text: Column) -> tuple[Column, Column]:
    """Whether a line ends inside quotes if it starts outside, and inside."""
    from_outside = text.rlike(rf"\A{LEFT_OPEN}")
    from_inside = text.rlike(rf'\A{INSIDE}(?:\z|"[^,]*+,{LEFT_OPEN})')
    return from_outside, from_inside


def _after(fixed: Column, swaps: Column, start: Column) -> Column:
    """The state after some lines: that of the last line that fixes it, or
    ``start``, swapped as often as lines since then swap it."""
    since = swaps - F.coalesce(fixed["swaps"], F.lit(0))
    return (F.coalesce(fixed["state"], start).cast("int") + since) % 2 == 1


def assemble_records(lines: DataFrame, chunk_lines: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """``(records, open_tail)``.

    ``records`` has ``file, line_no, record``: lines joined into records, one
    trailing CR removed from each line; blank lines outside quotes give no
    record.  ``open_tail`` has the lines of a file's last record when its
    quote is never closed: such a record would run to the end of the file,
    so its lines are returned one by one (``file, line_no, record``) instead
    of being gathered into one string by one task.
    """
    text = lines.select("file", "line_no", F.regexp_replace("value", "\r\\z", "").alias("text"),
                        F.floor((F.col("line_no") - 1) / chunk_lines).alias("chunk"))
    outside, inside = _steps(F.coalesce("text", F.lit("")))
    stepped = text.withColumn("outside", outside).withColumn("inside", inside)
    in_chunk = Window.partitionBy("file", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    running = (stepped.withColumn("swaps", F.sum((F.col("outside") & ~F.col("inside")).cast("int")).over(in_chunk))
               .withColumn("fixed", F.last(F.when(F.col("outside") == F.col("inside"), F.struct(
                   F.col("outside").alias("state"), "swaps")), ignorenulls=True).over(in_chunk))
               .select("file", "chunk", "line_no", "text", "swaps", "fixed"))
    lines = stored(running, "export-lines")

    # One row per chunk: the state at its start follows from the chunks before it.
    chunks = lines.groupBy("file", "chunk").agg(F.max_by(F.struct("swaps", "fixed"), "line_no").alias("end"))
    earlier = Window.partitionBy("file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("end.swaps").over(earlier)
    chunks = (chunks.withColumn("swaps_before", F.coalesce(total, F.lit(0)))
              .withColumn("known", F.last(F.when(F.col("end.fixed").isNotNull(), F.struct(
                  F.col("end.fixed.state").alias("state"),
                  (F.col("swaps_before") + F.col("end.fixed.swaps")).alias("swaps"))), ignorenulls=True).over(earlier))
              .withColumn("open_before", _after(F.col("known"), F.col("swaps_before"), F.lit(False)))
              .select("file", "chunk", "open_before"))

    # A line starts a record if the line before it ends outside quotes.
    per_chunk = Window.partitionBy("file", "chunk").orderBy("line_no")
    ended = (lines.join(chunks, ["file", "chunk"])
             .withColumn("open_after", _after(F.col("fixed"), F.col("swaps"), F.col("open_before")))
             .withColumn("open_at", F.coalesce(F.lag("open_after").over(per_chunk), F.col("open_before")))
             .withColumn("first", F.last(F.when(~F.col("open_at"), F.col("line_no")), ignorenulls=True).over(
                 per_chunk.rowsBetween(Window.unboundedPreceding, 0)))
             .select("file", "chunk", "line_no", "text", "first", "open_after"))
    ended = stored(ended, "export-states")
    lasts = (ended.groupBy("file", "chunk").agg(F.max("first").alias("last"), F.max_by("open_after", "line_no").alias("open"))
             .withColumn("first_before", F.max("last").over(earlier)))
    files = lasts.groupBy("file").agg(F.max_by("open", "chunk").alias("open"), F.max("last").alias("last"))
    located = (ended.join(lasts.select("file", "chunk", "first_before"), ["file", "chunk"])
               .join(files.where("open").select("file", F.col("last").alias("open_from")), "file", "left")
               .withColumn("first", F.coalesce("first", "first_before"))
               .withColumn("tail", F.coalesce(F.col("first") == F.col("open_from"), F.lit(False))))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda s: s["text"]), "\n")
    records = located.where("not tail").groupBy("file", F.col("first").alias("line_no")).agg(joined.alias("record"))
    return records.where("record != ''"), located.where("tail").select("file", "line_no", F.col("text").alias("record"))


def split_record(record: Column) -> Column:
    """The fields of a record, still quoted."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({FIELD})"), 1)


def unquote(field: Column) -> Column:
    """A field's value: outer quotes removed and doubled quotes undone; an
    empty field, quoted or not, is null."""
    inside = F.regexp_replace(F.regexp_extract(field, rf'\A"({INSIDE})"', 1), '""', '"')
    after = F.regexp_replace(field, rf'\A"{INSIDE}"', "")
    value = F.when(field.startswith('"'), F.concat(inside, after)).otherwise(field)
    return F.when(value != "", value)


def parse_export_lines(lines: DataFrame, width: int = 6,
                       chunk_lines: int = 100_000) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``.  The first record of each file (its header) is
    dropped; a record of exactly ``width`` fields becomes a merged-layout row,
    any other record is rejected with its file, first line and text.  A
    record whose quote never closes is rejected line by line."""
    records, open_tail = assemble_records(lines, chunk_lines)
    records = stored(records, "export-records")
    header = records.groupBy("file").agg(F.min("line_no").alias("_header_line"))
    split = (records.join(header, "file").where(F.col("line_no") != F.col("_header_line")).drop("_header_line")
             .withColumn("fields", split_record(F.col("record"))))
    fits = F.size("fields") == width
    cleaned = split.where(fits).withColumn("v", F.transform("fields", unquote))
    first = F.col("v")[0]
    rows = cleaned.select(
        "file", "line_no",
        F.when(first.rlike(r"^[+-]?[0-9]+\z"), first.try_cast("bigint")).alias("_c0"),
        *[F.col("v")[i + 1].alias(c) for i, c in enumerate(MERGED_COLUMNS)],
    )
    return rows, split.where(~fits).select("file", "line_no", "record").unionByName(open_tail)
