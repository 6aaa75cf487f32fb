"""One large JSON array, read by many tasks.

A JSON file can't be cut at line breaks, and whether a bracket in its middle
counts depends on all quotes before it.  So the file is read twice.  First
every block is summed up for both cases, that it starts inside a string and
that it doesn't; the sums of all blocks, one short row each, then tell how
each of them really starts.  With that, the data source ``json_arrays`` gives
every block's elements on their own.
"""

from __future__ import annotations

import json
import re
from ast import literal_eval
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from hiresight.operators.feed import first_character
from hiresight.schemas import POSTING_SCHEMA
from hiresight.sinks import fs

BLOCK_BYTES = 32 << 20
AHEAD_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
REST_OF_STRING = re.compile(rb'(?:[^"\\]|\\.)*"', re.S)
STRING = re.compile(rb'"(?:[^"\\]|\\.)*"', re.S)
#: A whole string, a quote whose string goes on behind the text, or a mark of structure.
TOKEN = re.compile(rb'"(?:[^"\\]|\\.)*"|["\[\]{},]', re.S)


class _Text:
    """A file of any file system that pyarrow knows, read by place."""

    def __init__(self, path: str):
        store, name = pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))
        self.file = store.open_input_file(name)

    def read(self, start: int, size: int) -> bytes:
        self.file.seek(start)
        return self.file.read(size)

    def cut(self, at: int) -> int:
        """The first place from ``at`` on with no backslash before it, so that no escape is cut."""
        while at and at < self.file.size() and self.read(at - 1, 1) == b"\\":
            at += 1
        return min(at, self.file.size())


def summary(data: bytes, inside: bool) -> tuple[bool, int, dict[int, int]]:
    """For a block that starts inside a string or not: whether it ends inside one, the change in depth, and
    the commas at each depth, counted from that of its start."""
    if inside:
        rest = REST_OF_STRING.match(data)
        if not rest:
            return True, 0, {}
        data = data[rest.end():]
    bare = STRING.sub(b"", data)
    cut = bare.find(b'"')
    codes = np.frombuffer(bare if cut < 0 else bare[:cut], dtype=np.uint8)
    depth = np.cumsum(np.isin(codes, list(b"[{")).astype(int) - np.isin(codes, list(b"]}")))
    return cut >= 0, int(depth[-1]) if len(depth) else 0, dict(zip(*(x.tolist() for x in np.unique(depth[codes == ord(",")], return_counts=True))))


def elements(text: _Text, start: int, stop: int, inside: bool, depth: int, commas: int) -> Iterator[tuple[int, bytes]]:
    """(index, JSON text) of the elements that follow a separator in the block; the last may end behind it."""
    data, end, at = text.read(start, stop - start + AHEAD_BYTES), stop - start, 0
    if inside:
        rest = REST_OF_STRING.match(data)
        if not rest:
            return
        at = rest.end()
    begin = None
    while True:
        for token in TOKEN.finditer(data, at):
            place, mark = token.start(), token[0]
            if mark == b'"':
                break
            depth += (mark in b"[{") - (mark in b"]}")
            if depth == 0 or depth == 1 and mark in b",[":
                if begin is not None and data[begin:place].strip():
                    yield commas, data[begin:place].strip()
                if depth == 0 or place >= end:
                    return
                commas += mark == b","
                begin = token.end()
        more = text.read(start + len(data), max(AHEAD_BYTES, len(data))) if begin is not None else b""
        if not more:
            return
        data, at, depth = data + more, begin, 1


def block_starts(sums: list[tuple]) -> list[tuple[bool, int, int]]:
    """Whether each block of a file starts inside a string, its depth and the number of elements that end before it."""
    starts, inside, depth, commas = [], False, 0, 0
    for both in sums:
        starts.append((inside, depth, commas))
        inside, change, found = both[inside]
        commas, depth = commas + found.get(1 - depth, 0), depth + change
    return starts


class JsonArrays(DataSource):
    """The elements of JSON array files: file, index and value (the element's JSON text).

    Option ``blocks`` lists (file, start, stop, inside, depth, commas) of every block.
    """

    @classmethod
    def name(cls) -> str:
        return "json_arrays"

    def schema(self) -> str:
        return "file string, index long, value string"

    def reader(self, schema) -> DataSourceReader:
        return _BlockReader(json.loads(self.options["blocks"]))


class _BlockReader(DataSourceReader):
    def __init__(self, blocks: list[list]):
        self.blocks = blocks

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(block) for block in self.blocks] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        path, *block = partition.value
        indexes, values, size = [], [], 0

        def batch() -> pa.RecordBatch:
            return pa.record_batch([pa.array([path] * len(values), pa.string()), pa.array(indexes, pa.int64()),
                                    pa.array([v.decode("utf-8", "replace") for v in values], pa.string())], names=["file", "index", "value"])

        for index, value in elements(_Text(path), *block):
            indexes.append(index)
            values.append(value)
            size += len(value)
            if size > BATCH_BYTES:
                yield batch()
                indexes, values, size = [], [], 0
        yield batch()


def scan_json_arrays(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The elements of every JSON array file that ``path`` (a file, folder or glob) names.

    Returns file, index (from 0, in the order of the file) and value, the
    element's JSON text.  Of a file that breaks off, the last element is
    passed over.  Executors must reach the files through pyarrow.
    """
    files = [(path, _Text(path).file.size()) for path in fs.glob_files(spark, path)]
    places = [(path, at, min(at + block_bytes, size)) for path, size in files for at in range(0, size, block_bytes)]

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text = _Text(row["file"])
                start, stop = text.cut(row["start"]), text.cut(row["stop"])
                data = text.read(start, stop - start)
                sums = repr((summary(data, False), summary(data, True)))
                yield pa.record_batch([pa.array([x]) for x in (row["file"], start, stop, sums)], names=["file", "start", "stop", "sums"])

    blocks: list[tuple] = []
    if places:
        ranges = spark.createDataFrame(places, "file string, start long, stop long").repartition(len(places))
        found = sorted(map(tuple, ranges.mapInArrow(sum_up, "file string, start long, stop long, sums string").collect()))
        for _, own in groupby(found, key=lambda block: block[0]):
            own = list(own)
            blocks += [(*block[:3], *start) for block, start in zip(own, block_starts([literal_eval(block[3]) for block in own]))]
    spark.dataSource.register(JsonArrays)
    return spark.read.format("json_arrays").option("blocks", json.dumps(blocks)).load()


def scan_large_dump(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The postings of scraped dumps, however large a file is: file, index and the posting fields.

    An element that is no object gives an all-null posting.
    """
    value = F.col("value")
    posting = F.from_json(F.when(first_character(value) == "{", value), POSTING_SCHEMA)
    return scan_json_arrays(spark, path, block_bytes).select("file", "index", posting.alias("p")).select("file", "index", "p.*")
