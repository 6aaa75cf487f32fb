"""ARC records of both versions, odd ones included, become readable WARC records."""

import gzip
import io

import pytest

from hiresight.llm import archives

V1 = b"filedesc://a.arc 0.0.0.0 20010203040506 text/plain 75\n1 0 x\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = ("filedesc://b.arc 0.0.0.0 20010203040506 text/plain {}\n2 0 x\n" + " ".join(archives.ARC_FIELDS["2"]) + "\n")
V2 = V2.format(len(V2.split("\n", 1)[1])).encode()


def http(key, body):
    return b"HTTP/1.0 200 OK\r\nX-Key: %d\r\n\r\n" % key + body


def record(url, content, more=""):
    return f"{url} 192.0.2.7 2001020304 text/html{more} {len(content)}\n".encode() + content + b"\n"


def test_header_lines_of_both_versions():
    one = V1.replace(b"75", str(len(V1.split(b"\n", 1)[1])).encode())
    data = one + record("http://x/with a space", b"abc\n\ndef") + b"\nnoise\n" + record("http://y/", b"")
    got = list(archives.read_arc(io.BytesIO(data)))
    assert [(r.fields["URL"], r.content) for r in got] == [("http://x/with a space", b"abc\n\ndef"), ("http://y/", b"")]
    assert got[0].time == "2001-02-03T04:00:00Z"
    data = V2 + record("http://x/", http(1, b"body"), " 200 - - 0 b.arc") + record("http://z/", b"cut off", " 404 - - 9 b.arc")[:-4]
    whole, cut = archives.read_arc(io.BytesIO(data))
    assert whole.payload == b"body" and whole.fields["Result-code"] == "200" and whole.whole
    assert cut.content == b"cut " and not cut.whole


@pytest.fixture
def converted(spark, tmp_path):
    one = V1.replace(b"75", str(len(V1.split(b"\n", 1)[1])).encode())
    same = "é".encode() * 1000
    files = {"a.arc": one + record("u1", http(1, same)) + record("u2", http(2, b"")) + record("u3", http(3, same)),
             "b.arc.gz": gzip.compress(V2) + b"".join(gzip.compress(record(f"u{k}", http(k, b), " 200 - - 0 b")) for k, b in [
                 (9, same), (4, b""), (5, b"alone"), (6, b"x" * 3_000_000)]),
             "c.arc": one + record("dns:x", b"no http here"), "d.arc": b""}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    paths = [(f"file://{tmp_path}/{n}",) for n in files] + [(None,), (f"file://{tmp_path}/a.arc",)]
    return archives.convert_archives(spark.createDataFrame(paths, "path string"), f"file://{tmp_path}/out", "X-Key")


def test_equal_payloads_are_revisits(converted):
    rows = archives.read_archives(converted, "X-Key").collect()
    got = {r["key"]: (r["record_type"], r["refers_to"], r["payload_bytes"]) for r in rows}
    assert got == {1: ("revisit", 9, 2000), 3: ("revisit", 9, 2000), 9: ("response", None, 2000), 2: ("revisit", 4, 0),
                   4: ("response", None, 0), 5: ("response", None, 5), 6: ("response", None, 3_000_000), None: ("resource", None, 12)}
    assert len({r["record_id"] for r in rows}) == len(rows) == 8
    assert all(r["payload_digest"] == archives.base32_sha1(b"") for r in rows if r["payload_bytes"] == 0)


def test_warc_records_are_well_formed(converted):
    for file, count in converted.collect():
        records = list(archives.read_warc(archives._open(file)))
        assert len(records) == count + 1
        for head, content in records[1:]:
            assert archives._header(head, "WARC-Block-Digest") == "sha1:" + archives.base32_sha1(content)
            assert archives._header(head, "WARC-Date").startswith("2001-02-03T04")


def test_no_archives(spark, tmp_path):
    none = archives.convert_archives(spark.createDataFrame([], "path string"), f"file://{tmp_path}/out", "X-Key")
    assert archives.read_archives(none, "X-Key").count() == 0


@pytest.mark.parametrize("end", [1, 9, 30, 200, 5000])
def test_packed_file_that_breaks_off(tmp_path, end):
    members = [record(f"u{k}", bytes(range(256)) * 40 + b"%d" % k, " 200 - - 0 b") for k in range(3)]
    data = gzip.compress(V2) + b"".join(map(gzip.compress, members)) + b"\0" * 7
    (tmp_path / "whole.arc.gz").write_bytes(data)
    (tmp_path / "cut.arc.gz").write_bytes(data[:-7 - end])
    whole = list(archives.read_arc(archives._open(f"file://{tmp_path}/whole.arc.gz")))
    got = list(archives.read_arc(archives._open(f"file://{tmp_path}/cut.arc.gz")))
    assert len(whole) == 3 and all(r.whole for r in whole)
    assert got[:2] == (whole[:2] if len(got) > 1 else got) and all(w.content.startswith(g.content) for w, g in zip(whole, got))


def test_page_with_the_address_of_a_version_record():
    data = V2 + record("filedesc://page", b"kept", " 200 - - 0 b.arc") + record("http://z/", b"too", " 200 - - 0 b.arc")
    assert [r.content for r in archives.read_arc(io.BytesIO(data))] == [b"kept", b"too"]
