"""Encode texts into byte-level BPE ids and back, by the merges of a vocabulary file.

A word starts as a doubly linked list of its bytes.  A priority queue holds
the rank and place of every neighbouring pair that has a merge; the best pair
is joined, its new neighbours enter the queue, and entries whose pair has gone
are skipped.  Decoding concatenates the vocabulary strings of the ids.  Ids
and texts equal those of the tokenizers library.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.llm.batches import by_bytes
from hiresight.llm.token_files import WHITE, WORDS
from hiresight.llm.windows import encode_in_windows
from hiresight.sources.tables import read_table

KNOWN_PIECES = 700_000
KNOWN_CHARS = 100
#: Longer words are encoded in windows of this size.
WINDOW_BYTES = 1 << 19
PLACE = (1 << 32) - 1
ID_BITS = 24
ID = (1 << ID_BITS) - 1


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: itself if it
    is printable, else the next free one from U+0100."""
    printable = {b for b in range(256) if chr(b).isprintable() and chr(b) != " "}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


#: A space behind white space may belong to the word before it; any other space starts a word.
UNSURE_SPACE = re.compile(f"[{WHITE}] ")


class PairEncoder(dict):
    """Pieces of text and the bytes of their ids (32-bit); a missing piece is encoded when it is asked for.

    No word crosses the end of a piece.
    """

    def __init__(self, definition: str):
        super().__init__()
        content = json.loads(definition)
        vocabulary, byte_of = content["model"]["vocab"], byte_characters()
        self.pieces = [b""] * (1 + max([*vocabulary.values(), *(t["id"] for t in content["added_tokens"])]))
        for name, i in vocabulary.items():
            self.pieces[i] = bytes(map(byte_of.__getitem__, name))
        self.byte_id = [vocabulary[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])]
        self.merges = {}
        for rank, pair in enumerate(content["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocabulary[left], vocabulary[right]] = rank << ID_BITS | vocabulary[left + right]
        self.added = {t["content"]: t["id"] for t in content["added_tokens"]}
        for name, i in self.added.items():
            self.pieces[i] = name.encode()
        self.split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None

    def __missing__(self, piece: str) -> bytes:
        words = WORDS.findall(piece)
        ids = self.merge(piece.encode()).tobytes() if len(words) == 1 else b"".join(map(self.__getitem__, words))
        if len(piece) <= KNOWN_CHARS:
            self[piece] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        """The bytes of the ids of a text without added tokens."""
        if UNSURE_SPACE.search(text):
            pieces = WORDS.findall(text)
        else:
            first, *rest = text.split(" ")
            pieces = [first, *[" " + piece for piece in rest]]
        return b"".join(map(self.__getitem__, pieces))

    def merge(self, data: bytes) -> array:
        """The ids of one word."""
        if len(data) <= WINDOW_BYTES:
            return self._merge(data)

        def part(first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
            ids = np.frombuffer(self._merge(data[first:last]), dtype=np.int32)
            sizes = np.fromiter((len(self.pieces[i]) for i in ids), np.int64, len(ids))
            return first + np.cumsum(sizes) - sizes, ids

        return array("i", encode_in_windows(part, len(data), WINDOW_BYTES)[1].tobytes())

    def _merge(self, data: bytes) -> array:
        find, ids = self.merges.get, list(map(self.byte_id.__getitem__, data))
        n = len(ids)
        queue = [found << 32 | i for i, found in enumerate(map(find, zip(ids, ids[1:]))) if found]
        if not queue:
            return array("i", ids)
        after, before = range(1, n + 1), range(-1, n - 1)
        after, before = (list(after), list(before)) if n <= KNOWN_CHARS else (array("q", after), array("q", before))
        heapify(queue)
        while queue:
            entry = heappop(queue)
            left, merge = entry & PLACE, entry >> 32
            right = after[left]
            if right == n or find((ids[left], ids[right])) != merge:
                continue  # the pair that this entry stood for has gone
            merged = ids[left] = merge & ID
            ids[right] = -1
            after[left] = following = after[right]
            if following < n:
                before[following] = left
                if found := find((merged, ids[following])):
                    heappush(queue, found << 32 | left)
            if left and (found := find((ids[before[left]], merged))):
                heappush(queue, found << 32 | before[left])
        return array("i", [i for i in ids if i >= 0])

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; strings of added tokens are those tokens."""
        if len(self) > KNOWN_PIECES:
            self.clear()
        if self.split is None or not any(name in text for name in self.added):
            return np.frombuffer(self._encode(text), dtype=np.int32)
        parts = [array("i", [self.added[part]]).tobytes() if part in self.added else self._encode(part) for part in self.split.split(text)]
        return np.frombuffer(b"".join(parts), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def pair_encoder(definition: str) -> PairEncoder:
    return PairEncoder(definition)


def encode_and_decode(docs: DataFrame, vocabulary_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``ids`` and ``decoded``, the text that they give.

    Null and empty texts have no ids and decode to the empty text.  Rows keep
    their number, repeated or not; other columns are left out.  The file is
    read once, on the driver.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        definition = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(definition)
        for batch in batches:
            for part in by_bytes(batch, 1):
                ids = [encoder.encode(text.as_py() or "") for text in part.column(1)]
                offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids))),
                                       pa.array([encoder.decode(x) for x in ids], pa.string())], names=[id_column, "ids", "decoded"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(encode, f"`{id_column}` {id_type}, ids array<int>, decoded string")


def document_byte_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents and decode their ids.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas)
    and decoded_sha256 (of the decoded text).
    """
    coded = encode_and_decode(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
