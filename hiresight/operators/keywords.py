"""Word and keyword counts over posting text.

Words of a table are taken from every string and integer column in one scan:
the values are joined with single spaces and split once, which gives the same
pieces as splitting each value on its own.  The explode feeds one hash
aggregation with partial counts, so frequent words never concentrate in a task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hiresight.functions.text import split_on_space, split_on_whitespace
from hiresight.schemas import SKILL_COLUMNS, SKILL_SPELLINGS

_WORD_TYPES = (T.StringType, T.LongType, T.IntegerType, T.ShortType, T.ByteType)

# A skill token: runs of letters, digits, "+" and "#", optionally followed by
# groups of "." and letters or digits ("node.js", "c++", "c#").
SKILL_TOKEN = r"[\p{L}\p{N}+#]+(?:\.[\p{L}\p{N}]+)*"


def word_columns(df: DataFrame, columns: Sequence[str] | None = None) -> list[str]:
    """String and integer columns; timestamps, booleans and others are skipped."""
    if columns is not None:
        return list(columns)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _WORD_TYPES)]


def table_words(df: DataFrame, columns: Sequence[str] | None = None, min_length: int = 4) -> DataFrame:
    """One row per space-separated piece of at least ``min_length`` code points
    over the chosen columns of ``df``, in a ``word`` column."""
    cols = [F.col(c).cast("string") for c in word_columns(df, columns)]
    joined = F.concat_ws(" ", *cols)
    words = df.select(F.explode(split_on_space(joined)).alias("word"))
    return words.where(F.length("word") >= min_length)


def keyword_counts(df: DataFrame, columns: Sequence[str] | None = None, min_length: int = 4) -> DataFrame:
    """Occurrences of each word of at least ``min_length`` code points."""
    return table_words(df, columns, min_length).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def all_layout_words(tables: Mapping[str, DataFrame], min_length: int = 4, tag: str | None = None) -> DataFrame:
    """Words of every table, each read with its own columns, stacked."""
    frames = []
    for name, df in tables.items():
        w = table_words(df, None, min_length)
        frames.append(w.select(F.lit(name).alias(tag), "word") if tag else w)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def keyword_counts_all(tables: Mapping[str, DataFrame], min_length: int = 4) -> DataFrame:
    """Word counts over all tables together."""
    return all_layout_words(tables, min_length).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def keyword_counts_by_source(tables: Mapping[str, DataFrame], min_length: int = 4) -> DataFrame:
    """Word counts per table."""
    return (all_layout_words(tables, min_length, tag="source")
            .groupBy("source", "word").agg(F.count(F.lit(1)).alias("count")))


def by_count() -> list[Column]:
    """Order of words: by descending count, ties by word in code-point order."""
    return [F.desc("count"), F.asc("word")]


def keywords_top(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words with their rank.  Planned as a top-k
    (``TakeOrderedAndProject``): each task keeps ``k`` rows, no full sort."""
    top = counts.orderBy(*by_count()).limit(k)
    w = Window.orderBy(*by_count())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def skill_keywords(texts: DataFrame, column: str = "text") -> DataFrame:
    """Lower-cased skill tokens of free text and their counts."""
    tokens = texts.select(F.explode(F.regexp_extract_all(F.lower(F.col(column)), F.lit(SKILL_TOKEN), 0)).alias("skill"))
    return tokens.groupBy("skill").agg(F.count(F.lit(1)).alias("count"))


def word_count(lines: DataFrame, column: str = "value") -> DataFrame:
    """Classic word count: white-space separated tokens, no filter."""
    words = lines.select(F.explode(split_on_whitespace(F.col(column))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def extract_fields(lines: DataFrame, column: str = "value") -> DataFrame:
    """Split raw lines at every comma, ignoring quotes, and drop trailing
    empty fields, in a ``fields`` array column."""
    fields = F.split(F.regexp_replace(F.col(column), r",+\z", ""), ",", -1)
    return lines.withColumn("fields", F.when(F.col(column) == "", F.array().cast("array<string>")).otherwise(fields))


def positional_field_counts(lines: DataFrame, index: int = 2, more_than: int = 3, column: str = "value") -> DataFrame:
    """Count field ``index`` of lines that have more than ``more_than`` fields."""
    f = extract_fields(lines, column)
    picked = f.where(F.size("fields") > more_than).select(F.col("fields")[index].alias("field"))
    return picked.groupBy("field").agg(F.count(F.lit(1)).alias("count"))


def known_skills_by_month(texts: DataFrame, column: str = "text", month: str = "month") -> DataFrame:
    """Mentions of each flagged skill per month, under any of its spellings;
    rows without a month form one group of their own."""
    text = F.regexp_replace(F.lower(F.col(column)), r"\bpower\s+bi\b", "powerbi")
    names = F.create_map(*[F.lit(x) for s in SKILL_COLUMNS for w in SKILL_SPELLINGS.get(s, [s]) for x in (w, s)])
    tokens = texts.select(month, F.explode(F.regexp_extract_all(text, F.lit(SKILL_TOKEN), 0)).alias("token"))
    known = tokens.select(month, F.try_element_at(names, "token").alias("skill")).where("skill is not null")
    return known.groupBy(month, "skill").agg(F.count(F.lit(1)).alias("count"))


def distinctive_words(postings: DataFrame, top: int = 10) -> DataFrame:
    """The words that set the descriptions of a title apart.

    ``postings`` has ``title, description``, one row per posting.  Words are
    skill tokens, each once per posting, scored by the log-likelihood ratio of
    title against word; only words more frequent under the title than overall
    count.  Equal scores rank by word.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("description"), F.lit(SKILL_TOKEN), 0))
    total = postings.count()
    sizes = postings.groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    both = postings.select("title", F.explode(words).alias("word")).groupBy("title", "word").agg(F.count(F.lit(1)).alias("a"))
    overall = both.groupBy("word").agg(F.sum("a").alias("b"))
    a, b, n, N = F.col("a"), F.col("b"), F.col("n"), F.lit(float(total))

    def cell(seen, row, column):
        return F.when(seen > 0, seen * F.log(seen * N / (row * column))).otherwise(0.0)

    score = 2 * (cell(a, n, b) + cell(n - a, n, N - b) + cell(b - a, N - n, b) + cell(N - n - b + a, N - n, N - b))
    best = Window.partitionBy("title").orderBy(F.round("score", 9).desc(), "word")  # sums of equal parts may differ in the last digits
    return (both.join(sizes, "title").join(overall, "word").where(a * N > b * n).withColumn("score", score)
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("title", "rank", "word", F.col("a").alias("postings"), (a / n).alias("share"), "score"))
