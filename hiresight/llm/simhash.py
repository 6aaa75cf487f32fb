"""Near-duplicate documents by SimHash fingerprints.

A fingerprint takes the majority of every bit over the hashes of a document's
word shingles.  Fingerprints that differ in few bits are linked, and linked
documents form a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.llm.components import connected_components
from hiresight.llm.gray_index import spanning_links
from hiresight.runtime import stored
from hiresight.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
GROUP_ROWS = 200_000
HASH_SEED = 42


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text; 0 if it has no words."""
    words = (text or "").encode().lower().split()  # both know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    stops = list(accumulate(map(len, words), lambda at, n: at + n + 1))
    starts = [0, *(s + 1 for s in stops[:-1])]
    ends = stops[shingle_words - 1:] or stops[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], dtype=np.uint64)
    votes = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 15):
        piece = hashes[i:i + (1 << 15)]
        votes += np.unpackbits(piece.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed 64-bit number; 0 for null and empty texts."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def _gray_rank(code: Column) -> Column:
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _link_groups(max_distance: int):
    """Link the close patterns of each (key, pair), group by group as they stream in."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((0, 3), dtype=np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            starts = np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)]
            alone = starts & np.r_[starts[1:], True]
            rank, group = rows[~alone, 2].view(np.uint64), np.cumsum(starts)[~alone]
            code = rank ^ (rank >> np.uint64(1))
            a, b = spanning_links(group, code, max_distance)
            return pa.record_batch([pa.array(code[a].view(np.int64)), pa.array(code[b].view(np.int64))], schema=schema)

        for batch in batches:
            rows = np.column_stack([batch.column(i).to_numpy() for i in range(3)])
            kept = np.concatenate([kept, rows])
            last = np.flatnonzero((kept[:, :2] != kept[-1, :2]).any(axis=1)) if len(kept) else []
            if len(last) and last[-1] + 1 >= 1 << 15:
                yield links(kept[:last[-1] + 1])
                kept = kept[last[-1] + 1:]
        if len(kept):
            yield links(kept)

    return link


def fingerprint_links(codes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect distinct codes within ``max_distance`` bits.

    ``codes`` has one column, ``code``, without repeats.  The 64 bits are cut
    into ``max_distance`` + 2 blocks, of which two close codes share at least
    two.  Codes with two equal blocks meet in a group and are linked there; a
    group of n codes gives fewer than n links.  A group over 200,000 codes is
    dealt out in parts, and every pair of parts meets in a group of its own.
    """
    cuts = [round(i * 64 / (max_distance + 2)) for i in range(max_distance + 3)]
    blocks = [(low, high - low) for low, high in zip(cuts, cuts[1:])]
    take = [F.shiftrightunsigned("code", low).bitwiseAND(F.lit((1 << n) - 1)) for low, n in blocks]
    keys = [F.shiftleft(F.shiftleft(take[i], blocks[j][1]).bitwiseOR(take[j]), 8).bitwiseOR(F.lit(k))
            for k, (i, j) in enumerate(combinations(range(len(blocks)), 2))]
    keyed = codes.select(F.explode(F.array(*keys)).alias("key"), _gray_rank(F.col("code")).alias("rank"))
    # At most one row for every 200,000 keyed codes, so it can be broadcast.
    large = (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > GROUP_ROWS)
             .select("key", F.ceil(2 * F.col("n") / GROUP_ROWS).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("rank"), F.col("parts")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: (F.greatest(own, other) * F.col("parts") + F.least(own, other)).cast("long"))
    groups = keyed.join(F.broadcast(large), "key", "left").select(
        "key", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(-1).cast("long"))).otherwise(meets)).alias("pair"), "rank")
    return (groups.repartition("key", "pair").sortWithinPartitions("key", "pair", "rank")
            .mapInArrow(_link_groups(max_distance), "a long, b long"))


def fingerprint_components(docs: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(code, component) for every distinct ``fingerprint`` of ``docs``.

    ``component`` is the smallest fingerprint that links lead to.
    """
    codes = stored(docs.select(F.col("fingerprint").alias("code")).distinct(), "fingerprints")
    components = connected_components(fingerprint_links(codes, max_distance))
    return codes.join(components.withColumnRenamed("node", "code"), "code", "left").select(
        "code", F.coalesce("component", "code").alias("component"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id of the group, the document's own if
    nothing is near.  Texts without words have fingerprint 0 and are linked
    like any other.  Null ids never name a group unless all its ids are null.
    Repeated rows stay repeated; an empty table gives an empty result.
    """
    marked = stored(docs.select(F.col(id_column).alias("__id"), fingerprint(F.col(text_column), shingle_words).alias(
        "fingerprint")), "marked")
    least = marked.groupBy(F.col("fingerprint").alias("code")).agg(F.min("__id").alias("id"))
    groups = fingerprint_components(marked, max_distance).join(least, "code")
    names = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    named = groups.join(names, "component").select(F.col("code").alias("fingerprint"), "component_id")
    return marked.join(named, "fingerprint").select(F.col("__id").alias(id_column), "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without near duplicates: the document with the smallest id of each group stays.

    Null ids come last, ties fall to the smaller hash of the text, and of rows
    that share both one stays.
    """
    key = F.xxhash64(F.struct(id_column), text_column)
    marked = stored(docs.select(F.struct(F.col(id_column).isNull().alias("none"), F.col(id_column).alias("id"),
                                         key.alias("key")).alias("row"),
                                fingerprint(F.col(text_column), shingle_words).alias("fingerprint")), "marked")
    least = marked.groupBy(F.col("fingerprint").alias("code")).agg(F.min("row").alias("row"))
    kept = (fingerprint_components(marked, max_distance).join(least, "code")
            .groupBy("component").agg(F.min("row").alias("row"))
            .select(F.col("row.key").alias("__key"), F.col("row.id").alias("__id")))
    return (docs.withColumn("__key", key).join(kept, "__key", "left_semi")
            .dropDuplicates(["__key"]).drop("__key"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, at most four differing bits.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id.
    """
    found = near_duplicate_groups(read_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
