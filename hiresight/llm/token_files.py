"""Token ids of a corpus in compact binary files with random access.

A file holds one zstandard frame for every document, compressed with a
dictionary that all files share, then an index of the frames and a footer:

    frames | index (Arrow IPC: key, offset, n_ids) | footer (48 bytes)

The footer names the place of the index, the bytes of an id and the SHA-256
of the dictionary.  One short document can be read without its neighbours.
A manifest lists the files that belong to a table: a task that runs twice
leaves a second file, which nothing names.
"""

from __future__ import annotations

import hashlib
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer, pre_tokenizers

from hiresight.llm.batches import by_bytes
from hiresight.runtime import run_dir, stored
from hiresight.sources.tables import read_table

FOOTER = "<qii32s"
LEVEL = 1
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 20_000
SAMPLE_PIECES = 5
DICTIONARY_BYTES = 32 << 10
BATCH_BYTES = 24 << 20
KNOWN_CHUNKS = 700_000
WHITE = "\t-\r \x85\xa0  -     　"
#: The split pattern of the byte-level vocabulary.
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")


class BatchTokenizer:
    """Encodes texts with a byte-level BPE file of the tokenizers library.

    Every distinct word of a batch is encoded once, and remembered for the next.  Strings of added
    tokens become those tokens, as in a plain call of the library.
    """

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        names = {i: t for t, i in self.library.get_vocab(with_added_tokens=False).items()}
        self.size = max(self.library.get_vocab().values()) + 1
        self.added = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.shortest = min(map(len, self.added), default=0)
        names |= {i: token.content for i, token in self.library.get_added_tokens_decoder().items()}
        self.id_bytes = np.array([len(names.get(i, "")) for i in range(self.size)])
        self.known: dict[str, bytes] = {}  # chunks of text and the bytes of their ids

    def _words(self, chunk: str) -> list[str]:
        """The words of a chunk; added tokens stand alone."""
        if not any(token in chunk for token in self.added):
            return WORDS.findall(chunk)
        parts = regex.split("(" + "|".join(map(regex.escape, self.added)) + ")", chunk)
        return [word for part in parts for word in ([part] if part in self.added else WORDS.findall(part))]

    def _learn(self, chunks: list[str]) -> None:
        """Encode the distinct words of new chunks in one call; the bytes of the ids tell where each word ends."""
        split = [[c] if c.isalpha() or c[:1] == " " and c[1:].isalpha() else WORDS.findall(c) if len(c) < self.shortest else self._words(c)
                 for c in chunks]
        words = list(dict.fromkeys(chain.from_iterable(split)))
        found = self.library.encode_batch_fast([words], is_pretokenized=True, add_special_tokens=False)[0].ids
        ids = np.array(found, dtype=np.int32)
        ends = np.searchsorted(np.cumsum(self.id_bytes[ids]), np.cumsum([len(w.encode()) for w in words])) + 1
        data, ends = ids.tobytes(), (4 * ends).tolist()
        own = {word: data[i:j] for word, i, j in zip(words, [0, *ends], ends)}
        for chunk, parts in zip(chunks, split):
            self.known[chunk] = own[parts[0]] if len(parts) == 1 else b"".join([own[w] for w in parts])

    def _chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Offsets and flat ids of pieces of text that no word crosses."""
        if len(self.known) > KNOWN_CHUNKS:
            self.known.clear()
        ids = list(map(self.known.get, chunks))
        if new := [i for i, x in enumerate(ids) if x is None]:
            self._learn([chunks[i] for i in new])
            for i in new:
                ids[i] = self.known[chunks[i]]
        return np.cumsum([0, *map(len, ids)]) // 4, np.frombuffer(b"".join(ids), dtype=np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Offsets and flat ids of a batch of texts; null is empty."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        # A space after a character that is not white always starts a word, unless an added token stands there.
        unsure = pc.match_substring_regex(texts, f"[{WHITE}] ")
        for token in self.added:
            unsure = pc.or_(unsure, pc.match_substring(texts, token))
        odd = np.flatnonzero(unsure.to_numpy(zero_copy_only=False))
        if len(odd):
            keep = np.ones(len(texts), dtype=bool)
            keep[odd] = False
            parts = pc.split_pattern(pc.if_else(pa.array(keep), texts, ""), " ")
        else:
            parts = pc.split_pattern(texts, " ")
        first = parts.offsets.to_numpy()[:-1] - parts.offsets[0].as_py()
        coded = parts.flatten().dictionary_encode()
        starts = parts.flatten().take(pa.array(first)).to_pylist()
        for place, text in zip(odd.tolist(), texts.take(pa.array(odd)).to_pylist()):
            starts[place] = text
        offsets, ids = self._chunks(pc.binary_join_element_wise(" ", coded.dictionary, "").to_pylist() + starts)
        for place in odd.tolist():  # whole texts are not worth keeping
            self.known.pop(starts[place], None)
        chunk = coded.indices.to_numpy(zero_copy_only=False).copy()
        chunk[first] = len(coded.dictionary) + np.arange(len(texts))
        lengths = np.diff(offsets).astype(np.int32)[chunk]
        ends = np.cumsum(lengths, dtype=np.int64)
        bounds = np.r_[0, ends][np.r_[first, len(chunk)]]
        shift = (offsets[chunk] - ends + lengths).astype(np.int32)  # a batch has far fewer ids than fit
        return bounds, ids[np.repeat(shift, lengths) + np.arange(bounds[-1], dtype=np.int32)]


@lru_cache(maxsize=2)
def batch_tokenizer(definition: str) -> BatchTokenizer:
    return BatchTokenizer(definition)


def _sample(text: Column) -> Column:
    """The text, or ``SAMPLE_CHARS`` characters of a longer one in pieces spread from its start to its end."""
    size = SAMPLE_CHARS // SAMPLE_PIECES
    starts = [F.floor((F.length(text) - size) * i / (SAMPLE_PIECES - 1)).cast("int") + 1 for i in range(SAMPLE_PIECES)]
    return F.when(F.length(text) > SAMPLE_CHARS, F.concat(*[F.substring(text, at, size) for at in starts])).otherwise(text)


def train_dictionary(docs: DataFrame, definition: str, id_column: str, text_column: str) -> bytes:
    """A zstandard dictionary from the ids of at most 1000 documents.

    Those with the smallest hash of their id are taken, up to 20,000
    characters of each, from its whole length.  Empty if there is too little text to learn from.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = batch_tokenizer(definition)
        for batch in batches:
            bounds, ids = own.encode(batch.column(0))
            ids = ids.astype(_id_type(own.size))
            yield pa.record_batch([pa.array([ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())], names=["ids"])

    # Hashes below a limit that about enough rows keep; only the texts of those rows are sampled and sent to one task.
    limit = min((1 << 63) - 1, (SAMPLE_DOCUMENTS << 64) // max(docs.count(), 1))
    drawn = F.shiftrightunsigned(F.xxhash64(id_column), 1)
    chosen = (docs.where(F.col(id_column).isNotNull() & (drawn <= F.lit(limit)))
              .select(_sample(F.col(text_column)).alias("text"), drawn.alias("drawn"))
              .orderBy("drawn", "text").limit(SAMPLE_DOCUMENTS).select("text"))
    samples = [bytes(r["ids"]) for r in chosen.mapInArrow(encode, "ids binary").collect() if r["ids"]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _id_type(size: int) -> np.dtype:
    return np.dtype("<u2") if size <= 1 << 16 else np.dtype("<u4")


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int | None = None,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode all texts into files under ``folder``, in ascending order of ``id_column``.

    Returns the manifest: file, n_documents, n_ids and ``start``, the number
    of ids in all files before it.  ``end_id`` is added to every document.
    Null ids come first; rows that share an id are in order of their text.
    ``folder`` must be reachable from all executors.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    definition = spark.sparkContext.broadcast(definition)
    dictionary = train_dictionary(docs, definition.value, id_column, text_column)
    digest = hashlib.sha256(dictionary).digest()
    store, root = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    with store.open_output_stream(f"{root}/{digest.hex()}.dictionary") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, task = batch_tokenizer(definition.value), TaskContext.get()
        kind = _id_type(max(own.size, (end_id or 0) + 1))
        packer = zstandard.ZstdCompressor(LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}.ids"
        out, keys, sizes, counts = None, [], [], []
        for batch in batches:
            out = out or store.open_output_stream(f"{root}/{name}")
            for part in by_bytes(batch, 1, BATCH_BYTES):
                keys.append(part.column(0))
                bounds, ids = own.encode(part.column(1))
                ids = ids.astype(kind)
                for a, b in zip(bounds, bounds[1:]):
                    one = ids[a:b] if end_id is None else np.append(ids[a:b], kind.type(end_id))
                    frame = packer.compress(one.tobytes())
                    out.write(frame)
                    sizes.append(len(frame))
                    counts.append(len(one))
        if out:
            ends = np.cumsum(sizes)
            index = pa.record_batch([pa.concat_arrays(keys), pa.array(ends - sizes), pa.array(counts, pa.int64())], names=["key", "offset", "n_ids"])
            with pa.ipc.new_stream(out, index.schema) as writer:
                writer.write_batch(index)
            out.write(struct.pack(FOOTER, int(ends[-1]), kind.itemsize, 0, digest))
            out.close()
            yield pa.record_batch([pa.array([x]) for x in (name, len(counts), sum(counts))], names=["file", "n_documents", "n_ids"])

    order = [F.col(id_column), F.xxhash64(text_column)]
    written = stored(docs.select(id_column, text_column).repartitionByRange(*order).sortWithinPartitions(*order)
                     .mapInArrow(write, "file string, n_documents long, n_ids long"), "token-manifest")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return written.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


class TokenFile:
    """Reads one file; ``documents`` are numbered from 0 in the order of the file."""

    def __init__(self, folder: str, name: str):
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        self.data = store.open_input_file(f"{root}/{name}")
        end = self.data.size() - struct.calcsize(FOOTER)
        self.data.seek(end)
        self.index_at, width, _, digest = struct.unpack(FOOTER, self.data.read())
        self.kind = np.dtype(f"<u{width}")
        self.data.seek(self.index_at)
        self.index = pa.ipc.open_stream(self.data.read(end - self.index_at)).read_all()
        self.offsets = np.r_[self.index["offset"].to_numpy(), self.index_at]
        with store.open_input_stream(f"{root}/{digest.hex()}.dictionary") as file:
            dictionary = file.read()
        if hashlib.sha256(dictionary).digest() != digest:
            raise ValueError(f"the dictionary of {name} is damaged")
        self.unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)

    def ids(self, document: int) -> np.ndarray:
        """The ids of one document; only its frame is read."""
        self.data.seek(self.offsets[document])
        frame = self.data.read(self.offsets[document + 1] - self.offsets[document])
        return np.frombuffer(self.unpacker.decompress(frame), dtype=self.kind)


def read_token_files(manifest: DataFrame, folder: str, key_type: str = "long") -> DataFrame:
    """One row per document from the files: key, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is over
    the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(folder, row["file"])
                counts = file.index["n_ids"].to_numpy()
                sums = [zlib.crc32(file.ids(i).astype("<u4").tobytes()) for i in range(len(counts))]
                yield pa.record_batch([file.index["key"].combine_chunks(), pa.array(row["start"] + np.cumsum(counts) - counts),
                                       pa.array(counts), pa.array(sums, pa.int64())], names=["key", "start", "n_tokens", "ids_crc32"])

    return (manifest.select("file", "start").repartition(max(1, manifest.count()))
            .mapInArrow(read, f"key {key_type}, start long, n_tokens long, ids_crc32 long"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, each ended by id 2, and read them back.

    Returns doc_id, start (ids of all documents before it), n_tokens (with the
    end id) and ids_crc32.
    """
    folder = run_dir(spark, "token-files")
    manifest = write_token_files(read_table(spark, base_dir, "documents"),
                                 os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder, end_id=2)
    return read_token_files(manifest, folder).withColumnRenamed("key", "doc_id")
