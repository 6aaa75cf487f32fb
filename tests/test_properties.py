"""Property tests: the text functions agree with plain-Python statements of
the same rules on generated strings.  Each test sends a whole generated
batch through one Spark query."""

import json
import tempfile
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from hiresight.functions import (
    collapse_whitespace,
    normalise_title,
    resolve_escapes,
    split_on_space_trailing_dropped,
    split_on_whitespace,
)

BS = "\\"
PIECES = st.sampled_from([
    "a", "Z", "ü", " ", "  ", "\t", "\n", "\r", "\f", "\u000b", ",", '"', "x y",
    BS, BS + "n", BS + "t", BS + '"', BS + BS, BS + "u00fc", BS + "u00FC", BS + "ud83d" + BS + "ude00",
    BS + "x41", BS + "/", "C:" + BS + "users", BS + "ud83d", BS + "ude00", BS + "u12",
])
TEXTS = st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=1, max_size=60)


def python_resolve(s):
    one = r"\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}|\\u(?![dD][89a-fA-F])[0-9a-fA-F]{4}"
    pattern = rf'(?:{one})+|\\[nrtbf"\\]'
    return re.sub(pattern, lambda m: json.loads('"' + m.group(0) + '"'), s)


def python_split_space(s):
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def run(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    return [r[1] for r in sorted(df.select("i", expr("v")).collect())]


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_resolve_escapes_matches_python(spark, texts):
    assert run(spark, texts, resolve_escapes) == [python_resolve(t) for t in texts]


@settings(max_examples=15, deadline=None)
@given(TEXTS)
def test_splits_and_whitespace_match_python(spark, texts):
    assert run(spark, texts, split_on_space_trailing_dropped) == [python_split_space(t) for t in texts]
    assert run(spark, texts, split_on_whitespace) == [re.findall(r"[^ \t\n\r\f]+", t) for t in texts]
    assert run(spark, texts, collapse_whitespace) == [re.sub(r"[ \t\n\r\f\v]+", " ", t) for t in texts]
    assert run(spark, texts, normalise_title) == [" ".join(re.split(r"[ \t\n\r\f\v]+", t.lower().strip(" \t\n\r\f\v"))) if t.strip(" \t\n\r\f\v") else "" for t in texts]


KEYS = st.sampled_from(["a", "b", "c", "", None])
VALUES = st.one_of(st.none(), st.text(alphabet="xyz", max_size=3))
ROWS = st.lists(st.tuples(KEYS, VALUES, st.integers(min_value=0, max_value=5)), max_size=12)


@settings(max_examples=15, deadline=None)
@given(ROWS, ROWS)
def test_upsert_matches_python(spark, stored_rows, incoming_rows):
    from pyspark.sql import functions as F

    from hiresight.sinks.keyed import KeyedTable

    schema = "k string, v string, t int"
    stored = {}
    for k, v, t in stored_rows:
        stored.setdefault(k, (k, v, t))
    stored_df = spark.createDataFrame(list(stored.values()), schema)
    # Incoming rows differing only in value but tied in order make the winner
    # arbitrary; keep one row per (key, order) so the answer is defined.
    ties = {}
    for k, v, t in incoming_rows:
        ties.setdefault((k, t), (k, v, t))
    incoming_df = spark.createDataFrame(list(ties.values()), schema)
    expected = {k: row for k, row in stored.items() if k}
    for k, v, t in sorted(ties.values(), key=lambda r: r[2]):
        if k:
            expected[k] = (k, v, t)
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="hiresight-test-"), stored_df.schema, ["k"])
    table.seed(stored_df)
    half = incoming_df.where("t % 2 = 0")
    table.upsert(incoming_df.subtract(half), [F.col("t")])
    table.upsert(half, [F.col("t")])
    assert sorted(map(tuple, table.current().collect())) == sorted(expected.values())


FIELD_VALUES = st.one_of(st.none(), st.just(""), st.text(alphabet="aZü é\\\"\n", max_size=6),
                         st.integers(-5, 99), st.booleans())
POSTING = st.dictionaries(st.sampled_from(["title", "jobUrl", "salary", "location", "Title"]), FIELD_VALUES, max_size=4)
MESSAGE = st.one_of(
    st.none(),
    st.just("[]"), st.just("[null]"), st.just("not json"), st.just('[{"title": "cut'),
    POSTING.map(json.dumps),
    st.lists(st.one_of(st.none(), POSTING), min_size=1, max_size=4).map(json.dumps),
    st.lists(st.one_of(POSTING, st.integers(0, 9), st.just("text"), st.just([{"title": "deep"}])), max_size=4).map(json.dumps),
    st.sampled_from(['[{"title": "a"}] more', '{"title": "a"}{"title": "b"}', '{"title": "a"},{"title": "b"}', "3", '"text"', "[1]]", "null"]),
)


def python_postings(messages):
    fields = ["title", "jobUrl", "salary", "location"]
    out = []
    for offset, text in enumerate(messages):
        if text is None:
            continue
        try:
            value = json.loads(text)
        except ValueError:
            continue
        items = [value] if isinstance(value, dict) else value if isinstance(value, list) else []
        for position, item in enumerate(items):
            item = item if isinstance(item, dict) else {}
            row = []
            for f in fields:
                v = item.get(f)
                row.append(v if v is None or isinstance(v, str) else json.dumps(v))
            out.append((offset, position, *row))
    return sorted(out, key=str)


@settings(max_examples=15, deadline=None)
@given(st.lists(MESSAGE, min_size=1, max_size=25))
def test_feed_parsing_matches_python_json(spark, messages):
    from hiresight.operators import feed

    records = spark.createDataFrame(
        [(0, i, None, None if m is None else m.encode("utf-8")) for i, m in enumerate(messages)],
        "partition int, offset bigint, timestamp timestamp, value binary")
    got = feed.parse_postings(records, fields=["title", "jobUrl", "salary", "location"])
    rows = sorted((tuple(r) for r in got.select("offset", "position", "title", "jobUrl", "salary", "location")
                   .collect()), key=str)
    assert rows == python_postings(messages)


CELL = st.one_of(st.just(""), st.text(alphabet='ab ,"\nü', max_size=5))
RECORD = st.lists(CELL, min_size=4, max_size=7)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(RECORD, min_size=1, max_size=6), min_size=1, max_size=3), st.booleans())
def test_export_parsing_matches_python_csv(spark, files, crlf):
    import csv
    import io

    from hiresight.operators.export_lines import parse_export_lines

    rows, expected = [], []
    for n, records in enumerate(files):
        buf = io.StringIO()
        writer = csv.writer(buf, lineterminator="\n")
        writer.writerow(["", "Category", "Workplace", "Location", "Department", "Type"])
        for rec in records:
            writer.writerow(rec)
        lines = buf.getvalue().split("\n")[:-1]
        name = f"f{n}.csv"
        rows += [(name, i + 1, line + ("\r" if crlf else "")) for i, line in enumerate(lines)]
        reader = csv.reader(io.StringIO("\n".join(lines)))
        prev, header = 0, True
        for rec in reader:
            start, prev = prev + 1, reader.line_num
            if not rec:
                continue
            if header:
                header = False
                continue
            if len(rec) == 6:
                c0 = int(rec[0]) if rec[0].lstrip("+-").isdigit() else None
                expected.append((name, start, c0, *[x if x != "" else None for x in rec[1:]]))
    df = spark.createDataFrame(rows, "file string, line_no bigint, value string")
    got, _ = parse_export_lines(df, chunk_lines=2)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet='a,," ', max_size=9), min_size=1, max_size=12), st.sampled_from([1, 2, 5, 100]))
def test_stray_quotes_match_python_csv(spark, lines, chunk_lines):
    """Made-up damaged lines: quotes at any place, also across chunk edges."""
    import csv

    from hiresight.operators.export_lines import parse_export_lines

    lines = ["header", '1,5" pipe,"",x,y,z', *lines]
    records, start = [], 1
    reader = csv.reader([line + "\n" for line in lines] + ["end"])
    for rec in reader:
        records.append((start, rec))
        start = reader.line_num + 1
    closed = records[-1][1] == ["end"]  # else the last quote stays open and its lines are rejected one by one
    expected = [(at, int(rec[0]) if rec[0].isdigit() else None, *[x or None for x in rec[1:]])
                for at, rec in records[1:-1] if len(rec) == 6]
    df = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], "file string, line_no bigint, value string")
    rows, rejected = parse_export_lines(df.repartition(2), chunk_lines=chunk_lines)
    assert sorted((tuple(r)[1:] for r in rows.collect()), key=str) == sorted(expected, key=str)
    if not closed:
        tail = [(i, line) for i, line in enumerate(lines, 1) if i >= records[-1][0]]
        assert set(tail) <= {(r["line_no"], r["record"]) for r in rejected.collect()}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(MESSAGE, st.just("  [ ]  "), st.just(' {"title": "x"} ')), min_size=1, max_size=25))
def test_message_audit_matches_python_json(spark, messages):
    from hiresight.operators import feed

    def classify(text):
        if text is None:
            return "null", 0
        try:
            value = json.loads(text)
        except ValueError:
            return "invalid", 0
        if isinstance(value, list):
            return ("array", len(value)) if value else ("empty", 0)
        if isinstance(value, dict):
            return "object", 1
        return "invalid", 0

    records = spark.createDataFrame(
        [(0, i, None if m is None else m.encode("utf-8")) for i, m in enumerate(messages)],
        "partition int, offset bigint, value binary")
    got = sorted((r["offset"], r["status"], r["postings"]) for r in feed.message_audit(records).collect())
    assert got == [(i, *classify(m)) for i, m in enumerate(messages)]


NAMES = st.sampled_from(["acme", "Acme ", "ACME inc", "beta", "gamma", "delta", " zeta"])
LINKS = st.sampled_from(["p1", "p2?x=1", "P2", "p3", "p4", "?q", ""])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(NAMES, LINKS), max_size=14), st.integers(2, 12))
def test_alias_groups_match_union_find(spark, pairs, chain):
    from hiresight.operators.aliases import alias_groups

    # A chain n0 - l0 - n1 - l1 - ... needs many rounds of propagation.
    pairs = list(pairs) + [(f"n{i}", f"l{i}") for i in range(chain)] + [(f"n{i + 1}", f"l{i}") for i in range(chain)]
    df = spark.createDataFrame(pairs, "companyName string, companyUrl string")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    names = set()
    for name, url in pairs:
        n, link = name.strip().lower(), url.lower().split("?", 1)[0]
        if n and link:
            names.add(n)
            a, b = find(("n", n)), find(("l", link))
            if a != b:
                parent[a] = b
    groups = {}
    for n in names:
        groups.setdefault(find(("n", n)), set()).add(n)
    expected = sorted((n, min(g), len(g)) for g in groups.values() for n in g)
    assert sorted(map(tuple, alias_groups(df).collect())) == expected


WORDY = st.lists(st.sampled_from(["Data", "data,", "C++", "c#", "Node.js.", ".NET", "Power BI", "SQL;", "ü7", "  ",
                                  "\t", "naïve", "x.y.z", "++", "#", "3.5"]), max_size=10).map(" ".join)


@settings(max_examples=12, deadline=None)
@given(st.lists(st.one_of(st.none(), WORDY), min_size=1, max_size=20))
def test_words_and_skill_tokens_match_python(spark, texts):
    import collections

    import regex

    from hiresight.operators import keywords

    df = spark.createDataFrame([(t,) for t in texts], "text string")
    words = collections.Counter(w for t in texts if t is not None for w in t.split(" ") if len(w) >= 4)
    assert dict(keywords.keyword_counts(df, ["text"]).collect()) == dict(words)
    tokens = collections.Counter(tok for t in texts if t is not None
                                 for tok in regex.findall(keywords.SKILL_TOKEN, t.lower()))
    assert dict(keywords.skill_keywords(df).collect()) == dict(tokens)
