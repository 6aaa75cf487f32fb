"""Mix sources to target weights by whole copies of documents.

Every document of a source is due the same number of copies, target over
size.  The whole part is given to all of them.  The fractional part is
settled by pivotal rounding: two documents trade probability mass, weighted
by their sizes, until one of them is in or out.  The open document of each
node goes on to the next level of a reduction tree, so a source ends with one
open document and misses its target by less than that document's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.llm.tables import number_rows
from hiresight.runtime import stored
from hiresight.sources.tables import read_table

FAN_IN_BITS = 6
WEIGHTS = (3.0, 1.0, 2.0)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of (source, source_size).

    Sources in code-point order (null last) take the ``weights`` in turn.
    Their targets add up to ``share`` of all sizes; none is above ``most``
    times its source's size, and what is cut off is shared again by weight.
    """
    numbered = number_rows(sizes, [F.col("source").asc_nulls_last()], "__rank")
    cycle = F.array(*[F.lit(w) for w in weights])
    table = stored(numbered.select(
        "source", "source_size", F.get(cycle, F.pmod("__rank", F.lit(len(weights))).cast("int")).alias("__weight"),
        (F.col("source_size") * F.lit(float(most))).alias("__cap")), "mix-sources")
    due = share * float(table.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0])
    level, full = 0.0, -1
    while True:  # every turn fills at least one more source, or ends
        capped = F.col("__weight") * F.lit(level) >= F.col("__cap")
        got = table.agg(F.count_if(capped).alias("n"),
                        F.coalesce(F.sum(F.when(capped, F.col("__cap"))), F.lit(0.0)).alias("taken"),
                        F.coalesce(F.sum(F.when(~capped, F.col("__weight"))), F.lit(0.0)).alias("open")).first()
        if got["n"] == full or not got["open"]:
            break
        full, level = got["n"], max(level, (due - got["taken"]) / got["open"])
    target = F.least(F.col("__weight") * F.lit(level), F.col("__cap"))
    return table.select("source", "source_size", target.alias("target"))


ITEM = "struct<size:double,row:bigint,p:double>"
SETTLED = "array<struct<row:bigint,extra:int>>"


def _draw(seed: int, *rows: Column) -> Column:
    """A number from 0 up to 1 that depends on the rows and the seed alone."""
    return F.xxhash64(*rows, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))


def _duel(state: Column, new: Column, seed: int) -> Column:
    """Move mass between the open row of ``state`` and ``new`` until one is settled.

    The open row gets ``gain`` or gives ``loss``, each with the chance that
    keeps the expected share of both rows as it is.
    """
    old, done = state["open"], state["settled"]
    gain = F.least((1 - old["p"]) * old["size"], new["p"] * new["size"])
    loss = F.least(old["p"] * old["size"], (1 - new["p"]) * new["size"])

    def moved(mass: Column, old_is_full: Column, old_end: int) -> Column:
        """The state after the open row got ``mass``: it is settled at ``old_end``, or the new row is at the other."""
        def settle(row: Column, extra: int, left: Column, p: Column) -> Column:
            return F.struct(F.struct(left["size"].alias("size"), left["row"].alias("row"), p.alias("p")).cast(ITEM).alias("open"), F.concat(
                done, F.array(F.struct(row["row"].alias("row"), F.lit(extra).alias("extra")))).cast(SETTLED).alias("settled"))

        return (F.when(old_is_full, settle(old, old_end, new, new["p"] - mass / new["size"]))
                .otherwise(settle(new, 1 - old_end, old, old["p"] + mass / old["size"])))

    up = _draw(seed, old["row"], new["row"]) * (gain + loss) < loss
    return (F.when(old["row"].isNull(), F.struct(new.cast(ITEM).alias("open"), done.alias("settled")))
            .when(up, moved(gain, (1 - old["p"]) * old["size"] <= new["p"] * new["size"], 1))
            .otherwise(moved(-loss, old["p"] * old["size"] <= (1 - new["p"]) * new["size"], 0)))


def pivotal_round(rows: DataFrame, n_rows: int, seed: int) -> DataFrame:
    """Settle (part, row, size, p) into (row, extra) with extra 0 or 1.

    ``row`` numbers the rows from 0 to ``n_rows`` - 1 with each part's rows
    side by side; sizes are positive.  Each node of the tree takes at most 64
    rows.  Within a part the sum of size times p changes only by the last
    open row.
    """
    start = F.struct(F.lit(None).cast(ITEM).alias("open"), F.array().cast(SETTLED).alias("settled"))
    level = rows.select("part", F.struct("size", "row", "p").cast(ITEM).alias("item"), F.col("row").alias("node"))
    settled, span = [], n_rows
    while True:
        nodes = (level.withColumn("node", F.shiftright("node", FAN_IN_BITS))
                 .groupBy("part", "node").agg(F.sort_array(F.collect_list("item"), asc=False).alias("items"))
                 .select("part", "node", F.aggregate("items", start, lambda s, x: _duel(s, x, seed)).alias("state")))
        nodes = stored(nodes.select("part", "node", "state.open", "state.settled"), "mix-level")
        settled.append(nodes.select(F.explode("settled").alias("s")).select("s.row", "s.extra"))
        span = -(-span >> FAN_IN_BITS)
        if span <= 1:
            break
        level = nodes.select("part", F.struct("open.size", "open.row", "open.p").cast(ITEM).alias("item"), "node")
    out = nodes.select("open.row", (_draw(seed, F.col("open.row")) < F.col("open.p")).cast("int").alias("extra"))
    for s in settled:
        out = out.unionByName(s)
    return out


def mix_sources(docs: DataFrame, size: Column, source: str = "source",
                weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                seed: int = 6, result: str = "mix") -> DataFrame:
    """Add the column ``result`` to the documents: size, source_size, target and copies.

    ``copies`` says how often the mix takes the document whole.  A source's
    taken sizes miss its target by less than the size of one document.
    Documents of size 0 get no copies.  Null sources form a source of their
    own; repeated rows are mixed one by one; the same rows and seed give the
    same mix.  A column already named ``result`` is replaced.
    """
    docs = docs.drop(result)
    order = [F.col(source).asc_nulls_last(), F.xxhash64(*[c for c, kind in docs.dtypes if "map<" not in kind])]
    numbered = number_rows(docs.withColumn("__size", size), order, "__row")
    sized = numbered.select(F.col("__row").alias("row"), F.col("__size").cast("double").alias("size"),
                            F.col(source).alias("of"))
    sizes = numbered.groupBy(F.col(source).alias("source")).agg(F.sum("__size").alias("source_size"))
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = stored(source_targets(sizes, weights, share, most)
                   .withColumn("whole", F.floor(due + 1e-9).cast("int"))
                   .withColumn("p", F.greatest(due - F.col("whole"), F.lit(0.0))), "mix-rates")
    rated = sized.join(rates, F.col("of").eqNullSafe(F.col("source")))
    extra = pivotal_round(rated.where((F.col("p") > 1e-9) & (F.col("size") > 0))
                          .select(F.struct("source").alias("part"), "row", "size", "p"), numbered.count(), seed)
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce("extra", F.lit(0))).otherwise(0)
    mixed = rated.join(extra, "row", "left").select(F.col("row").alias("__row"), F.struct(
        F.col("size").cast("long").alias("size"), "source_size", "target", copies.alias("copies")).alias(result))
    return numbered.join(mixed, "__row").drop("__row", "__size")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all documents to 150 % of their words, sources weighing 3, 1, 2 in turn.

    Returns doc_id, size (words), source_size, target (of its source) and
    taken (words the mix takes of the document, repeats counted).
    """
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("words"))
    return mix_sources(docs, F.col("words")).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
