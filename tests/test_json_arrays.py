"""Large JSON arrays, cut at every kind of place, against Python's json module."""

import json
import random

import pytest

from hiresight.sources import json_arrays
from hiresight.sources.files import scan_json_dump
from hiresight.sources.json_arrays import scan_json_arrays, scan_large_dump

ODD = ['"', "\\", '\\"', '","', "],[", "}{", "é漢🙂", "\n", "", "a" * 300, '{"title": "x"}, ', "\\\\", " [ ", None]


def postings(n, rng):
    """Made-up postings whose texts look like JSON."""
    return [{"title": rng.choice(ODD), "description": "".join(filter(None, rng.choices(ODD, k=4))), "tags": [{"x": [1, 2]}, "]"], "jobUrl": str(i)}
            for i in range(n)]


LAYOUTS = {"plain": {}, "indented": {"indent": 1}, "dense": {"ensure_ascii": False, "separators": (",", ":")}}


def rows_of(block):
    rng = random.Random(block)
    return [*postings(40, rng), None, 5, "a, b", [1, [2]], {}, *postings(1, rng)]


@pytest.mark.parametrize("block", [1, 2, 7, 64, 1000, 1 << 20])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_blocks(tmp_path, monkeypatch, block, layout):
    monkeypatch.setattr(json_arrays, "AHEAD_BYTES", 5)
    rows, path = rows_of(block), tmp_path / "dump.json"
    path.write_text(json.dumps(rows, **LAYOUTS[layout]), encoding="utf-8")
    text, size = json_arrays._Text(str(path)), path.stat().st_size
    cuts = [(text.cut(at), text.cut(min(at + block, size))) for at in range(0, size, block)]
    data = [text.read(a, b - a) for a, b in cuts]
    starts = json_arrays.block_starts([(json_arrays.summary(d, False), json_arrays.summary(d, True)) for d in data])
    got = [e for cut, start in zip(cuts, starts) for e in json_arrays.elements(text, *cut, *start)]
    assert [i for i, _ in got] == list(range(len(rows))) and [json.loads(v) for _, v in got] == rows


def test_elements_by_many_tasks(spark, tmp_path):
    rows = rows_of(3)
    (tmp_path / "dump.json").write_text(json.dumps(rows), encoding="utf-8")
    found = scan_json_arrays(spark, str(tmp_path / "dump.json"), 500)
    assert found.rdd.getNumPartitions() > 10
    got = found.orderBy("index").collect()
    assert [r["index"] for r in got] == list(range(len(rows))) and [json.loads(r["value"]) for r in got] == rows


@pytest.mark.parametrize("text, count", [("[]", 0), (" [ ] ", 0), ("", 0), ("[1]", 1), ('[{"a": 1}, {"b": "cut', 1), ('[1, 2', 1)])
def test_short_and_broken_files(spark, tmp_path, text, count):
    (tmp_path / "dump.json").write_text(text)
    assert scan_json_arrays(spark, str(tmp_path / "dump.json"), 4).count() == count


def test_same_postings_as_the_reader_of_whole_files(spark, tmp_path):
    rng = random.Random(5)
    for name in "abc":
        (tmp_path / f"{name}.json").write_text(json.dumps([*postings(60, rng), None]), encoding="utf-8")
    large = scan_large_dump(spark, str(tmp_path), 3000)
    assert large.rdd.getNumPartitions() > 6
    whole = scan_json_dump(spark, str(tmp_path))
    assert sorted(map(str, large.drop("file", "index").collect())) == sorted(map(str, whole.collect()))
    assert large.groupBy("file").count().count() == 3
