"""Convert legacy ARC web archives to WARC files, and read WARC files.

An ARC file opens with a record that names its version and the fields of all
following header lines; every record is as long as its header line declares.
The converter gives each record a WARC identifier, timestamp, type and
digests.  Of records with equal payloads one stays whole and the others
become revisits of it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresight.runtime import stored

#: Fields of an ARC header line, by version of the format.
ARC_FIELDS = {
    "1": ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    "2": ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename",
          "Archive-length"],
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
HTTP_HEAD = re.compile(rb"\r?\n\r?\n")


@dataclass(frozen=True)
class ArcRecord:
    fields: dict[str, str]
    content: bytes
    whole: bool

    @property
    def head(self) -> bytes:
        """The HTTP header with its blank line; empty for other contents."""
        found = HTTP_HEAD.search(self.content) if self.content.startswith(b"HTTP/") else None
        return self.content[:found.end()] if found else b""

    @property
    def payload(self) -> bytes:
        return self.content[len(self.head):]

    @property
    def time(self) -> str:
        """The 14-digit date as WARC writes it; digits that lack are the earliest."""
        digits = re.sub(r"\D", "", self.fields["Archive-date"])[:14]
        d = digits + "19700101000000"[len(digits):]
        return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """The records of an ARC file after its opening one.

    Lines that are no header are passed over.  A last record that is cut off
    comes with what there is of it.
    """
    names, opened = ARC_FIELDS["1"], False
    while line := stream.readline():
        parts = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(names) - 1)
        about_file = line.startswith(b"filedesc://") and not opened  # a later page may have such an address
        if about_file:
            parts = line.decode("utf-8", "replace").split()
        elif len(parts) < len(names):
            continue
        if not parts[-1].isdecimal():
            continue
        content, opened = stream.read(int(parts[-1])), True
        if about_file:
            about = content.decode("utf-8", "replace").split("\n")
            named = about[1].split() if len(about) > 1 else []
            names = named if "Archive-length" in named else ARC_FIELDS.get(about[0][:1], names)
            continue
        yield ArcRecord(dict(zip(names, parts)), content, len(content) == int(parts[-1]))


def base32_sha1(data: bytes) -> str:
    return b32encode(hashlib.sha1(data).digest()).decode()


class _Unpacked(io.RawIOBase):
    """The contents of a gzip file, up to where it breaks off."""

    def __init__(self, raw: BinaryIO):
        self.raw, self.left, self.unpacker = raw, b"", zlib.decompressobj(wbits=31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            if self.unpacker.eof:  # the next member follows, or zeros that fill up the file
                self.left, self.unpacker = self.left.lstrip(b"\0"), zlib.decompressobj(wbits=31)
            self.left = self.left or self.raw.read(1 << 16)
            if not self.left:
                return 0
            data = self.unpacker.decompress(self.left, len(buffer))
            self.left = self.unpacker.unconsumed_tail or self.unpacker.unused_data
            if data:
                buffer[:len(data)] = data
                return len(data)


def _open(path: str) -> BinaryIO:
    """A file of any file system pyarrow knows, unpacked if its name ends in .gz."""
    store, name = pyarrow.fs.FileSystem.from_uri(path)
    raw = store.open_input_stream(name, compression=None)
    return io.BufferedReader(_Unpacked(raw) if path.endswith(".gz") else raw, 1 << 16)


def _record_id(path: str, place: int) -> str:
    """The same record of the same file always gets the same identifier."""
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{place}')}"


def _header(data: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^" + re.escape(name.encode()) + rb":[ \t]*([^\r\n]*)", data)
    return found[1].decode("utf-8", "replace").strip() if found else None


def _number(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"-?\d{1,18}", text) else None


def warc_record(kind: str, record_id: str, headers: dict[str, str | None], content: bytes) -> bytes:
    """One WARC record as a gzip member of its own."""
    lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>",
             *(f"{k}: {v}" for k, v in headers.items() if v is not None), f"Content-Length: {len(content)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + content + b"\r\n\r\n", compresslevel=1, mtime=0)


def convert(record: ArcRecord, record_id: str, digest: str, refers_to: str | None) -> bytes:
    """An ARC record as a WARC response, resource or, with ``refers_to``, revisit."""
    fields, http = record.fields, bool(record.head)
    content = record.head if refers_to else record.content
    address = fields.get("IP-address", "")
    return warc_record("revisit" if refers_to else "response" if http else "resource", record_id, {
        "WARC-Date": record.time,
        "WARC-Target-URI": fields["URL"],
        "WARC-IP-Address": address if address not in ("", "-", "0.0.0.0") else None,
        "WARC-Profile": REVISIT_PROFILE if refers_to else None,
        "WARC-Refers-To": f"<{refers_to}>" if refers_to else None,
        "WARC-Truncated": None if record.whole else "unspecified",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(content)}",
        "Content-Type": "application/http; msgtype=response" if http else fields.get("Content-type") or "application/octet-stream",
    }, content)


def convert_archives(archives: DataFrame, folder: str, key_header: str, least_bytes: int = 0) -> DataFrame:
    """Convert the ARC files in column ``path`` to WARC files under ``folder``.

    ``key_header`` names an HTTP header that numbers the records.  Of records
    with equal payloads of at least ``least_bytes`` bytes the one with the
    largest number stays whole (the first in path order among equals), and
    the others revisit it.  Returns one row (file, n_records) for each archive;
    only the files it names belong to the result.  All executors must reach
    the archives and ``folder``.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows = [(path, i, _number(_header(r.head, key_header)), base32_sha1(r.payload), len(r.payload))
                        for i, r in enumerate(read_arc(_open(path)))]
                yield pa.RecordBatch.from_pylist([dict(zip(("path", "place", "key", "digest", "bytes"), r)) for r in rows],
                                                 pa.schema([("path", pa.string()), ("place", pa.int64()), ("key", pa.int64()),
                                                            ("digest", pa.string()), ("bytes", pa.int64())]))

    paths = archives.select("path").where("path is not null").distinct()
    paths = paths.repartition(max(1, paths.count()), "path")
    records = stored(paths.mapInArrow(scan, "path string, place long, key long, digest string, bytes long"), "arc-records")
    wide = records.where(F.col("bytes") >= least_bytes)
    whole = wide.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.max_by(
        F.struct("path", "place"), F.struct("key", F.hash("path"), -F.col("place"))).alias("whole")).where("n > 1")
    revisits = wide.join(whole, "digest").where(F.struct("path", "place") != F.col("whole"))
    # As many rows for a path as its archive has records.
    planned = paths.join(revisits.groupBy("path").agg(F.collect_list(F.struct(
        "place", F.col("whole.path").alias("of"), F.col("whole.place").alias("at"))).alias("revisits")), "path", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                path, refers = row["path"], {r["place"]: _record_id(r["of"], r["at"]) for r in row["revisits"] or []}
                name = f"{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}-{TaskContext.get().taskAttemptId()}.warc.gz"
                count = 0
                with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                    out.write(warc_record("warcinfo", _record_id(path, -1), {
                        "WARC-Date": "1970-01-01T00:00:00Z", "Content-Type": "application/warc-fields"}, f"source: {path}\r\n".encode()))
                    for count, record in enumerate(read_arc(_open(path)), 1):
                        out.write(convert(record, _record_id(path, count - 1), base32_sha1(record.payload), refers.get(count - 1)))
                yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([count], pa.int64())], names=["file", "n_records"])

    store, root = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    return stored(planned.mapInArrow(write, "file string, n_records long"), "warc-manifest")


def read_warc(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """(header, content) of every record; the header ends in a line break."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = b""
        while (line := stream.readline()).strip():
            head += line
        yield head, stream.read(_number(_header(head, "Content-Length")) or 0)


def read_archives(files: DataFrame, key_header: str) -> DataFrame:
    """The records of the WARC files in column ``file``, without warcinfo.

    Returns record_id, key (the number in ``key_header``), record_type, uri,
    refers_to (key of the record that a revisit refers to), payload_bytes and
    payload_digest.  Both belong to the full payload, which for a revisit is
    that of the other record.  A payload that does not match its digest fails.
    """
    schema = pa.schema([(x, pa.string()) for x in ("record_id", "record_type", "uri", "refers_id", "payload_digest")]
                       + [("key", pa.int64()), ("payload_bytes", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["file"].to_pylist():
                rows = []
                for head, content in read_warc(_open(path)):
                    kind = _header(head, "WARC-Type")
                    if kind == "warcinfo":
                        continue
                    record = ArcRecord({}, content, True)
                    digest = (_header(head, "WARC-Payload-Digest") or "").removeprefix("sha1:")
                    if kind != "revisit" and digest != base32_sha1(record.payload):
                        raise ValueError(f"{path}: a payload does not match its digest {digest}")
                    rows.append({"record_id": _header(head, "WARC-Record-ID"), "record_type": kind, "uri": _header(head, "WARC-Target-URI"),
                                 "refers_id": _header(head, "WARC-Refers-To"), "payload_digest": digest,
                                 "key": _number(_header(record.head, key_header)),
                                 "payload_bytes": None if kind == "revisit" else len(record.payload)})
                yield pa.RecordBatch.from_pylist(rows, schema)

    records = stored(files.select("file").repartition(max(1, files.count())).mapInArrow(
        read, "record_id string, record_type string, uri string, refers_id string, payload_digest string, key long, payload_bytes long"),
        "warc-records")
    whole = records.where("record_type != 'revisit'").select(
        F.col("record_id").alias("refers_id"), F.col("key").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"))
    return records.join(whole, "refers_id", "left").select(
        "record_id", "key", "record_type", "uri", "refers_to",
        F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"), "payload_digest")
