"""Encode texts into SentencePiece ids and back, a batch at a time.

The distinct words of a batch are joined into one text, and a suffix array
over it is searched for every piece of the vocabulary.  The matches are the
edges of a lattice, kept in order of position.  Each word is then relaxed as
its BPE model asks: the best edge over two neighbouring pieces joins them,
the leftmost of equals first, until no edge fits.  Ids equal those of the
sentencepiece library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiresight.llm.windows import encode_in_windows
from hiresight.sources.tables import read_table

SPACE = "▁"
BATCH_BYTES = 8 << 20
INDEX_CHARS = 1 << 19
LONG_WORD = 1000
NONE = np.iinfo(np.int64).max


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i] + lengths[i] - 1``, one run after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class PieceModel:
    """A BPE model with byte fallback, read from the bytes of a ``.model`` file."""

    def __init__(self, proto: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        size = model.vocab_size()
        names = [model.id_to_piece(i) for i in range(size)]
        ranks = {s: k for k, s in enumerate(sorted({model.get_score(i) for i in range(size)}, reverse=True))}
        self.rank = np.array([ranks[model.get_score(i)] for i in range(size)])
        self.byte_id = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        byte_of = {int(i): b for b, i in enumerate(self.byte_id)}
        self.decoded = [b"" if i in special else bytes([byte_of[i]]) if i in byte_of
                        else names[i].replace(SPACE, " ").encode() for i in range(size)]
        usual = [i for i in range(size) if i not in special and i not in byte_of]
        # Codes of characters: 0 ends a word, 1 stands for all characters that no piece has.
        alphabet = sorted({c for i in usual for c in names[i]})
        self.code = np.ones(0x110000, dtype=np.int64)
        self.code[[ord(c) for c in alphabet]] = np.arange(2, len(alphabet) + 2)
        self.char_id = np.full(len(alphabet) + 2, -1)
        for i in usual:
            if len(names[i]) == 1:
                self.char_id[self.code[ord(names[i])]] = i
        self.long_ids = np.array([i for i in usual if len(names[i]) > 1])
        self.long_sizes = np.array([len(names[i]) for i in self.long_ids])
        self.longest = int(self.long_sizes.max())
        self.long_codes = np.zeros((len(self.long_ids), self.longest), dtype=np.int64)
        self.long_codes[np.arange(self.longest) < self.long_sizes[:, None]] = self.code[[ord(c) for i in self.long_ids for c in names[i]]]

    def edges(self, codes: np.ndarray) -> np.ndarray:
        """Table of (position, length): the id of the piece that matches there, or 0.

        The suffix array sorts the text by packs of characters, then by pairs
        of packs, and so on, until a key is as long as the longest piece.
        Every piece is looked up in it by binary search.
        """
        # Only characters of this text matter; the fewer there are, the more fit into a pack.
        used = np.flatnonzero(np.bincount(codes))
        narrow = np.full(len(self.char_id), -1)
        narrow[used] = np.arange(len(used))
        bits, n = max(1, (len(used) - 1).bit_length()), len(codes)
        names = narrow[self.long_codes]
        possible = (names >= 0).all(axis=1)
        names, length, ids = names[possible], self.long_sizes[possible], self.long_ids[possible]
        per, packs = 62 // bits, 1
        while packs * per < self.longest:
            packs *= 2
        padded = np.r_[narrow[codes], np.zeros(2 * packs * per, dtype=np.int64)]
        shifts = bits * np.arange(per - 1, -1, -1)
        key = padded[:len(padded) - per + 1] << shifts[0]
        for j, shift in enumerate(shifts[1:], 1):
            key |= padded[j:len(padded) - per + 1 + j] << shift
        # The range of each pack of each piece; what lies behind its end may be anything.
        inside = np.arange(packs * per) < length[:, None]
        names = np.pad(names, ((0, 0), (0, max(0, packs * per - self.longest))))[:, :packs * per]
        low, high = ((np.where(inside, names, rest).reshape(-1, packs, per) << shifts).sum(axis=2)
                     for rest in (0, (1 << bits) - 1))
        width = per
        high += 1
        while True:
            order = np.argsort(key)
            ordered = key[order]
            if packs == 1:
                break
            new = np.r_[True, ordered[1:] != ordered[:-1]]
            rank = np.empty(len(key), dtype=np.int64)
            rank[order] = np.cumsum(new) - 1
            values = ordered[new]
            low, high = np.searchsorted(values, low), np.searchsorted(values, high)
            whole = length[:, None] >= width * (1 + np.arange(0, packs, 2))
            base = len(values) + 1
            missing = (high <= low)[:, 0::2] | (whole & (high <= low)[:, 1::2])
            first, last = low[:, 0::2] * base, high[:, 0::2] * base
            last = np.where(whole, first + high[:, 1::2], last)
            first = np.where(whole, first + low[:, 1::2], first)
            low, high = first, np.where(missing, first, last)
            key = rank[:-width] * base + rank[width:]
            packs, width = packs // 2, width * 2
        low, high = np.searchsorted(ordered, low[:, 0]), np.searchsorted(ordered, high[:, 0])
        count = np.maximum(high - low, 0)
        at = order[_ragged(low, count)]
        table = np.zeros((n + 1, self.longest + 1), dtype=np.uint16 if len(self.rank) < 1 << 16 else np.uint32)
        table[at, np.repeat(length, count)] = np.repeat(ids, count)
        return table

    def relax(self, codes: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Starts of the pieces in the text, word ends included."""
        start = np.arange(len(codes))
        last = np.flatnonzero(codes == 0)
        size = np.diff(np.r_[-1, last])
        done = []
        for word in np.flatnonzero(size > LONG_WORD):
            done.append(self._relax_long(int(last[word] - size[word] + 1), int(last[word]), table))
        active = np.repeat(size <= LONG_WORD, size)
        start, first = start[active], np.cumsum(np.r_[0, size[size <= LONG_WORD]])[:-1]

        def best(i: np.ndarray) -> np.ndarray:
            """Rank and place of the edge over the pieces ``i`` and ``i + 1``."""
            left, right = start[i], start[np.minimum(i + 2, len(start) - 1)]
            span = right - left  # beyond the word's end there is no edge, for a 0 stands between
            fits = (i + 2 < len(start)) & (span <= self.longest)
            piece = np.where(fits, table[left, np.clip(span, 0, self.longest)], 0)
            return np.where(piece > 0, self.rank[piece], NONE >> 32)

        if len(start):
            rank = best(np.arange(len(start)))
        while len(start):
            choice = np.minimum.reduceat((rank << 32) | np.arange(len(start)), first)
            at = choice & 0xFFFFFFFF
            open_word = choice >> 32 < NONE >> 32
            size = np.diff(np.r_[first, len(start)])
            keep = np.repeat(open_word, size)
            done.append(start[~keep])
            at = at[open_word]
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1
            start, rank = start[keep], rank[keep]
            if not len(start):
                break
            first = np.cumsum(np.r_[0, size[open_word] - 1])[:-1]
            at = moved[at]
            rank[at] = best(at)
            before = at[at > 0] - 1
            rank[before] = best(before)
        return np.sort(np.concatenate(done)) if done else start

    def _relax_long(self, start: int, stop: int, table: np.ndarray) -> np.ndarray:
        """The same for one long word, with a heap of edges."""
        after = list(range(1, stop - start + 1)) + [stop - start]
        before = list(range(-1, stop - start))
        alive = [True] * (stop - start) + [False]

        def edge(left: int) -> tuple[int, int, int] | None:
            middle = after[left]
            span = after[middle] - left if alive[middle] else 0
            piece = int(table[start + left, span]) if 1 < span <= self.longest else 0
            return (int(self.rank[piece]), left, span) if piece else None

        heap = [e for e in map(edge, range(stop - start)) if e]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            left = entry[1]
            if not alive[left] or edge(left) != entry:
                continue
            gone = after[left]
            alive[gone] = False
            after[left] = after[gone]
            before[after[left]] = left
            for place in (left, before[left]):
                if place >= 0 and (e := edge(place)):
                    heappush(heap, e)
        return np.r_[start + np.flatnonzero(alive), stop]

    def _pieces(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ids of the pieces, word ends included; the id is -1 for a character without a piece."""
        table = self.edges(codes)
        start = self.relax(codes, table)
        span = np.diff(np.r_[start, len(codes)])
        return start, np.where(span == 1, self.char_id[codes[start]], table[start, np.minimum(span, self.longest)]).astype(np.int64)

    def _part_pieces(self, text: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ids of the pieces of a part of one word."""
        start, piece = self._pieces(np.r_[self.code[text[first:last]], 0])
        return start[:-1] + first, piece[:-1]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every word, each with a space before it, as offsets and flat ids."""
        lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False) + 2
        counts, ids, i = [], [], 0
        ends = np.cumsum(lengths)
        while i < len(words):
            j = max(i + 1, int(np.searchsorted(ends, (ends[i - 1] if i else 0) + INDEX_CHARS, "right")))
            text = np.frombuffer((SPACE + ("\0" + SPACE).join(words[i:j].to_pylist()) + "\0").encode("utf-32-le"), dtype="<u4")
            stops = np.cumsum(lengths[i:j]) - 1
            if len(text) > INDEX_CHARS:  # one long word, and the end behind it
                start, piece = encode_in_windows(partial(self._part_pieces, text), len(text) - 1, INDEX_CHARS)
                word = np.zeros(len(start), dtype=np.int64)
            else:
                codes = self.code[text]
                codes[stops] = 0
                start, piece = self._pieces(codes)
                real = codes[start] != 0
                word = np.cumsum(~real)[real]
                start, piece = start[real], piece[real]
            strange = np.flatnonzero(piece < 0)  # characters without a piece are spelt in bytes
            if len(strange):
                spelt = [chr(c).encode() for c in text[start[strange]]]
                times = np.ones(len(piece), dtype=np.int64)
                times[strange] = [len(s) for s in spelt]
                word, unknown = np.repeat(word, times), np.repeat(piece < 0, times)
                piece = np.repeat(piece, times)
                piece[unknown] = self.byte_id[np.frombuffer(b"".join(spelt), dtype=np.uint8)]
            counts.append(np.bincount(word, minlength=j - i))
            ids.append(piece)
            i = j
        return np.r_[0, np.cumsum(np.concatenate(counts or [[]]))].astype(np.int64), np.concatenate(ids or [[]]).astype(np.int32)

    def _encode_split(self, parts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """(ids per text, flat ids) of texts that are split at their spaces."""
        coded = parts.flatten().dictionary_encode()
        offsets, ids = self.encode_words(coded.dictionary)
        word = coded.indices.to_numpy(zero_copy_only=False)
        lengths = np.diff(offsets)[word]
        bounds = np.r_[0, np.cumsum(lengths)][np.r_[0, np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False))]]
        return np.diff(bounds), ids[_ragged(offsets[word], lengths)]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """A list of ids for every text; an empty one for null and empty texts."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        # Runs of spaces, and spaces at an end, belong to the word behind them.
        odd = pc.match_substring_regex(texts, f"^ |  | $|^$|{SPACE}").to_numpy(zero_copy_only=False)
        plain, ragged = np.flatnonzero(~odd), np.flatnonzero(odd)
        counts = np.zeros(len(texts), dtype=np.int64)
        counts[plain], ids = self._encode_split(pc.split_pattern(texts.take(pa.array(plain)), " "))
        if len(ragged):
            words = [[w[1:] for w in re.findall(f"{SPACE}+[^{SPACE}]+|{SPACE}+", (SPACE + t).replace(" ", SPACE))] if t else []
                     for t in texts.take(pa.array(ragged)).to_pylist()]
            counts[ragged], more = self._encode_split(pa.array(words, pa.list_(pa.string())))
            order = np.r_[plain, ragged]
            starts = np.empty(len(texts), dtype=np.int64)
            starts[order] = np.cumsum(counts[order]) - counts[order]
            ids = np.concatenate([ids, more])[_ragged(starts, counts)]
        return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(ids))

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.decoded.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=2)
def piece_model(proto: bytes) -> PieceModel:
    return PieceModel(proto)


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_texts(docs: DataFrame, model_file: str, text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``ids``, ``n_ids`` and ``round_trip``.

    ``round_trip`` says whether decoding the ids gives the text again; only
    texts with the character U+2581, which stands for a space in the pieces,
    come back changed.  Null and empty texts have no ids.  Rows keep their
    number, repeated or not.  The model file is read once, on the driver.
    """
    with open(model_file, "rb") as file:
        proto = file.read()
    id_type = docs.schema[id_column].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(proto)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            i = 0
            while i < batch.num_rows:
                j = max(i + 1, int(np.searchsorted(sizes, (sizes[i - 1] if i else 0) + BATCH_BYTES, "right")))
                texts = batch.column(1)[i:j]
                ids = model.encode(texts)
                same = [model.decode(x.values.to_numpy().tolist()) == (t.as_py() or "") for x, t in zip(ids, texts)]
                yield pa.record_batch([batch.column(0)[i:j], ids, pc.list_value_length(ids), pa.array(same, pa.bool_())],
                                      names=[id_column, "ids", "n_ids", "round_trip"])
                i = j

    return docs.select(id_column, text_column).mapInArrow(
        encode, f"`{id_column}` {id_type}, ids array<int>, n_ids int, round_trip boolean")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents, decode them again and compare.

    Returns doc_id, ids, n_ids and round_trip.
    """
    return encode_texts(read_table(spark, base_dir, "documents"), model_path())
