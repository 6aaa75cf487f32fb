"""Near-duplicate postings by MinHash locality-sensitive hashing.

Each description becomes the set of its 5-word shingles; identical sets are
collapsed to one representative.  ``bands * rows``
MinHash values are computed in one aggregation over the exploded shingles,
where the texts already lie by id.  Documents sharing one band of the signature
become candidates; every candidate is then verified with its exact Jaccard
similarity, so no reported pair is false and the similarity is exact.

Shingle sets are larger than their texts and hardly compress.  They are
therefore neither shuffled nor written as a whole: only hashes of them are
kept, and the sets of candidates are built again from their texts.

With 12 bands of 5 rows a pair at similarity 0.8 becomes a candidate with
probability 1 - (1 - 0.8^5)^12 > 0.99, and higher similarities more often.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.runtime import stored

SHINGLE_WORDS = 5


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, k: int = SHINGLE_WORDS) -> DataFrame:
    """``id, shingles``: the distinct 64-bit hashes of the runs of ``k``
    consecutive lower-cased words of each text with at least ``k`` words.

    The runs are built by zipping ``k`` shifted slices of the word array, so
    the work is linear in the text length.  (A lambda that indexes the word
    array would let the optimizer re-evaluate the word split per run.)
    """
    words = F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(r"(?U)\S+"), 0)
    with_words = docs.select(F.col(id_col).alias("id"), words.alias("w")).where(F.size("w") >= k)
    runs = F.greatest(F.size("w") - k + 1, F.lit(0))
    shifted = [F.slice("w", j + 1, runs).alias(f"s{j}") for j in range(k)]
    shingles = F.array_distinct(F.transform(
        F.arrays_zip(*shifted), lambda z: F.xxhash64(*[z[f"s{j}"] for j in range(k)])))
    return with_words.select("id", shingles.alias("shingles"))


def _set_keys(sets: DataFrame) -> DataFrame:
    """``id, k1, k2, shingles``: two independent hashes of the array (96 bits) name the set."""
    return sets.select("id", F.xxhash64("shingles").alias("k1"), F.hash("shingles").alias("k2"), "shingles")


def band_buckets(sets: DataFrame, bands: int, rows: int) -> DataFrame:
    """``id, k1, k2, buckets``: one hash for each band of ``rows`` MinHash values of a shingle set.

    No set is empty, so ``explode_outer`` gives the rows of ``explode``, for
    which the optimizer would build every set once more to test its size.
    """
    exploded = _set_keys(sets).select("id", "k1", "k2", F.explode_outer("shingles").alias("h"))
    mins = [F.min(F.xxhash64(F.col("h"), F.lit(i))).alias(f"m{i}") for i in range(bands * rows)]
    buckets = [F.xxhash64(F.lit(b), *[f"m{b * rows + r}" for r in range(rows)]) for b in range(bands)]
    return exploded.groupBy("id", "k1", "k2").agg(*mins).select("id", "k1", "k2", F.array(*buckets).alias("buckets"))


def _candidate_pairs(signed: DataFrame) -> DataFrame:
    """Pairs of ids sharing at least one bucket."""
    buckets = signed.select("id", F.explode("buckets").alias("bucket"))
    a, b = (buckets.select(F.col("id").alias(name), "bucket") for name in ("id_a", "id_b"))
    return a.join(b, "bucket").where(F.col("id_a") < F.col("id_b")).select("id_a", "id_b").distinct()


def near_duplicate_pairs(docs: DataFrame, id_col: str = "job_id", text_col: str = "description",
                         threshold: float = 0.8, bands: int = 12, rows: int = 5) -> DataFrame:
    """Pairs of different ids whose shingle sets have Jaccard similarity of at
    least ``threshold``: ``id_a < id_b`` and the exact similarity.

    Texts with identical shingle sets are first collapsed to one
    representative (the smallest id), found by an aggregation rather than by
    pairing them, so LSH candidates and exact verification run once per
    distinct set.  Representative pairs are then expanded to their members,
    and members of one set pair with each other at similarity 1.
    """
    signed = stored(band_buckets(shingle_sets(docs.dropDuplicates([id_col]), id_col, text_col), bands, rows), "shingle-buckets")
    keys = signed.select("id", "k1", "k2")
    rep_of = keys.groupBy("k1", "k2").agg(F.min("id").alias("rep"))
    members = stored(keys.join(rep_of, ["k1", "k2"]).select("id", "rep"), "shingle-members")
    reps = members.where(F.col("id") == F.col("rep")).select("id")
    candidates = stored(_candidate_pairs(signed.join(reps, "id")), "shingle-candidates")

    # Where rows of one id differ in their text, the keys find the one whose buckets were compared.
    wanted = candidates.select(F.explode(F.array("id_a", "id_b")).alias(id_col)).distinct()
    found = _set_keys(shingle_sets(docs.join(wanted, id_col, "left_semi"), id_col, text_col))
    sets = stored(found.join(keys, ["id", "k1", "k2"]).dropDuplicates(["id"]).select("id", "shingles"), "shingle-sets")
    sa = sets.select(F.col("id").alias("id_a"), F.col("shingles").alias("sa"))
    sb = sets.select(F.col("id").alias("id_b"), F.col("shingles").alias("sb"))
    inter = F.size(F.array_intersect("sa", "sb"))
    sim = (inter / (F.size("sa") + F.size("sb") - inter)).cast("double")
    rep_pairs = (candidates.join(sa, "id_a").join(sb, "id_b")
                 .select("id_a", "id_b", sim.alias("similarity"))
                 .where(F.col("similarity") >= threshold))

    ma = members.select(F.col("id").alias("x"), F.col("rep").alias("id_a"))
    mb = members.select(F.col("id").alias("y"), F.col("rep").alias("id_b"))
    across = rep_pairs.join(ma, "id_a").join(mb, "id_b").select("x", "y", "similarity")
    within = (members.alias("l").join(members.alias("r"), "rep")
              .where(F.col("l.id") < F.col("r.id"))
              .select(F.col("l.id").alias("x"), F.col("r.id").alias("y"), F.lit(1.0).alias("similarity")))
    out = across.unionByName(within)
    return out.select(F.least("x", "y").alias(f"{id_col}_a"), F.greatest("x", "y").alias(f"{id_col}_b"),
                      "similarity")
