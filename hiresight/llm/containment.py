"""Document fingerprints that estimate containment, whatever the lengths.

A sketch keeps every shingle hash below a fixed share of the hash range.  The
sketch of a long text is therefore longer, the union of two sketches is the
sketch of the joint shingles, and the overlap of two sketches estimates how
much of the shorter text the longer one holds.  Half of all hashes are kept: a
text of n shingles is off by about sqrt(c * (1 - c) / n) at containment c.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hiresight.sources.tables import read_table

SHINGLE_WORDS = 5
KEPT_SHARE = 0.5
BLOCK_ROWS = 2000
MAX_BLOCKS = 10_000


def _kept(hashes: Column, share: float) -> Column:
    """Those of the hashes that fall below ``share`` of the range, or else the smallest; sorted and distinct."""
    if share >= 1:
        return F.sort_array(F.array_distinct(hashes))
    limit = F.lit(int(-(1 << 63) + share * (1 << 64)))
    low = F.sort_array(F.array_distinct(F.filter(hashes, lambda h: h < limit)))
    return F.when(F.size(low) > 0, low).otherwise(F.array(F.array_min(hashes)))


def sketch(text: Column, words: int = SHINGLE_WORDS, share: float = KEPT_SHARE) -> Column:
    """Sorted distinct hashes of the word shingles that fall below ``share`` of the range.

    A text with fewer words has one shingle, all of it.  If no hash is low
    enough the smallest is kept, so a sketch is never empty; null and
    wordless texts share one sketch.  Texts with few times 1 / ``share`` words
    may miss what they have in common; a share of 1 keeps all.
    """
    split = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def hashes(found: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(found) - words, F.lit(0))),
                           lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(words)]))

    # One-element arrays bind the words and the hashes, so that each is computed once.
    return F.transform(F.transform(F.array(split), hashes), lambda found: _kept(found, share))[0]


def merge(one: Column, other: Column, share: float = KEPT_SHARE) -> Column:
    """The sketch of the shingles of both texts together."""
    return _kept(F.array_union(one, other), share)


def containment(one: Column, other: Column) -> Column:
    """Share, 0 to 1, of the smaller sketch's hashes that the larger one has."""
    return F.size(F.array_intersect(one, other)) / F.least(F.size(one), F.size(other))


def with_next(rows: DataFrame, key: str, payload: list[str], name: str = "next") -> DataFrame:
    """Add a struct ``name`` with the ``payload`` of the next row in ascending ``key`` order.

    The last row gets the first one's.  ``key`` is a long column, unique but
    for odd rows: nulls come first, ties go by the hash of the payload.  Rows
    are dealt into blocks of neighbouring keys, and the first row of each
    block is also sent to the block before it.
    """
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    n_rows = rows.count()
    blocks = min(max(n_rows // BLOCK_ROWS, 1), MAX_BLOCKS)
    bounds = rows.agg(F.min(order), F.percentile_approx(order, [i / blocks for i in range(1, blocks + 1)], 100 * blocks)).first()
    bounds = sorted({b for b in (bounds[0], *(bounds[1] or [])) if b is not None}) or [0]
    table = F.from_json(F.lit(str(bounds)), "array<bigint>")
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    block = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.coalesce(F.get(table, at + step) <= F.col("__order"), F.lit(False)), at + step).otherwise(at))
    before = F.when(F.col("__block") == 0, len(bounds) - 1).otherwise(F.col("__block") - 1)
    places = F.when(F.get(table, F.col("__block")) == F.col("__order"), F.array(
        F.struct(F.col("__block").alias("block"), F.lit(False).alias("guest")),
        F.struct(before.alias("block"), F.lit(True).alias("guest"))
    )).otherwise(F.array(F.struct(F.col("__block").alias("block"), F.lit(False).alias("guest"))))
    dealt = (rows.withColumn("__order", order).withColumn("__block", block)
             .withColumn("__tie", F.xxhash64(*payload)).withColumn("__place", F.explode(places)))
    window = Window.partitionBy("__place.block").orderBy("__place.guest", "__order", "__tie")
    return (dealt.withColumn(name, F.lead(F.struct(*payload)).over(window)).where("not __place.guest")
            .drop("__order", "__block", "__tie", "__place"))


def _text(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document and an edited form of it.

    The edited form replaces the second half of the text by as many characters
    from the start of the next document.  Returns doc_id, n_chars,
    edited_sha256, fingerprint and edited_fingerprint (the sketches in
    hexadecimal digits), near_edited and near_next (the containment between
    the document and its edited form, and the next document).
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(docs, "doc_id", ["text"])  # texts take less room on the way than their sketches
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next.text", half))
    return (paired.withColumn("edited", edited)
            .withColumns({"sketch": sketch(F.col("text")), "next_sketch": sketch(F.col("next.text")), "edited_sketch": sketch(F.col("edited"))})
            .select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                    _text(F.col("sketch")).alias("fingerprint"), _text(F.col("edited_sketch")).alias("edited_fingerprint"),
                    containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                    containment(F.col("sketch"), F.col("next_sketch")).alias("near_next")))
