"""Spellings, frequent words, skill sets, related titles and pay premiums against plain Python."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hiresight.functions.text import normalise_title
from hiresight.operators import frequent_words, skill_vectors, spellings
from hiresight.plans import batch, market
from hiresight.schemas import SKILL_COLUMNS


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_standards(mentions):
    by_rest, meant = defaultdict(list), {}
    for name in mentions:
        city, comma, rest = name.partition(",")
        by_rest[comma + rest].append((city, name))
    for group in by_rest.values():
        for city, name in group:
            near = [(-mentions[o], o) for c, o in group if mentions[o] >= 3 * mentions[name] and o != name
                    and abs(len(c) - len(city)) <= 2 and edits(c, city) <= (2 if min(len(c), len(city)) >= 8 else 1)]
            meant[name] = min(near)[1] if near else name
    for name in meant:
        while meant[meant[name]] != meant[name]:
            meant[name] = meant[meant[name]]
    return meant


def misspelled(rng, name, times):
    for _ in range(times):
        at = rng.randrange(len(name) + 1)
        name = name[:at] + rng.choice(["", "x", "é", name[at:at + 1]]) + name[at + rng.randrange(2):]
    return name


def test_spellings(spark):
    rng, mentions = random.Random(4), {}
    names = ["berlin, germany", "berlin", "new york city, ny", "münchen", "ulm", "a", ",x", "san francisco, ca", "b" * 39, "long name " * 5 + ", y", "word " * 30]
    for name in names:
        mentions[name] = 3000
        for _ in range(60):
            other = misspelled(rng, name.partition(",")[0], rng.randrange(1, 5)) + "".join(name.partition(",")[1:])
            mentions.setdefault(other, rng.choice([1, 2, 9, 30, 1000]))
    got = spellings.standard_spellings(spark.createDataFrame(list(mentions.items()), "location string, mentions long")).collect()
    assert {r["location"]: r["standard"] for r in got} == plain_standards(mentions)
    assert {r["location"]: r["mentions"] for r in got} == mentions


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_location_cleanup(spark, request, folder, scratch):
    base = request.getfixturevalue(folder)
    got = market.location_cleanup(spark, base, scratch + "/out").collect()
    mentions = {r["location"]: r["mentions"] for r in got}
    assert {r["location"]: r["standard"] for r in got} == plain_standards(mentions)
    totals = dict(map(tuple, spark.read.parquet(scratch + "/out/mentions").collect()))
    assert sum(totals.values()) == sum(mentions.values()) and set(totals) == {r["standard"] for r in got}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_frequent_keywords(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert market.frequent_keywords(spark, base).orderBy("rank").collect() == batch.top_keywords(spark, base).orderBy("rank").collect()


def test_few_words_are_counted_in_full(spark):
    rng = random.Random(1)
    words = [f"w{int(rng.paretovariate(0.5))}" for _ in range(40_000)] + [None, ""]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    expected = sorted(Counter(w for w in words if w is not None).items(), key=lambda x: (-x[1], x[0]))
    assert [tuple(r)[1:] for r in frequent_words.most_frequent(df, 20).orderBy("rank").collect()] == expected[:20]
    assert frequent_words.words_that_can_win(frequent_words.counts_by_task(df, 20), 20).count() < 60 and len(expected) > 2000
    assert frequent_words.most_frequent(df, 10**6).count() == len(expected)
    assert frequent_words.most_frequent(df.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_skill_recommendations(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = [tuple(s for s in sorted(SKILL_COLUMNS) if r[s] == 1) for r in spark.read.parquet(f"{base}/tech_jobs.parquet").collect()]
    need = max(10, math.ceil(len(rows) / 100))
    frequent, level = {}, {(s,) for s in SKILL_COLUMNS}
    while level:
        counts = {items: sum(set(items) <= set(r) for r in rows) for items in level}
        frequent |= {items: n for items, n in counts.items() if n >= need}
        level = {tuple(sorted({*items, s})) for items in counts if items in frequent for s in SKILL_COLUMNS if s not in items}
        level = {items for items in level if all(part in frequent for part in combinations(items, len(items) - 1))}
    expected = {}
    for items, n in frequent.items():
        for s in items if len(items) > 2 else ():
            given = tuple(x for x in items if x != s)
            confidence = n / frequent[given]
            expected[",".join(given), s] = (n, n / len(rows), confidence, confidence / (frequent[s,] / len(rows)))
    got = {(r[0], r[1]): tuple(r)[2:] for r in market.skill_recommendations(spark, base).collect()}
    assert got.keys() == expected.keys() and all(got[k] == pytest.approx(expected[k]) for k in got)


@pytest.mark.parametrize("block", [8192, 7])
def test_related_titles(spark, sf0001, monkeypatch, block):
    """Against the dense long-run shares of a walk over all titles and skills."""
    monkeypatch.setattr(skill_vectors, "BLOCK_TITLES", block)
    weights = defaultdict(lambda: np.zeros(31))
    for r in spark.read.parquet(f"{sf0001}/tech_jobs.parquet").withColumn("t", normalise_title("designation")).where("t != ''").collect()[:400]:
        weights[r["t"]] += [r[s] == 1 for s in SKILL_COLUMNS]
    names = sorted(t for t in weights if weights[t].any())[:60]
    w = np.array([weights[t] for t in names])
    n, d = len(names), w.sum(axis=1)
    step = np.zeros((n + 31, n + 31))
    step[:n, n:], step[n:, :n] = w / d[:, None], (w / np.maximum(w.sum(axis=0), 1)).T
    shares = 0.5 * np.linalg.inv(np.eye(n + 31) - 0.5 * step)[:n, :n]
    scores = np.round(shares * np.sqrt(d[:, None] / d), 12)
    rows = [(t, *[int(i < c) for c in map(int, weights[t])]) for t in names for i in range(int(weights[t].max()))] + [("no skills", *[0] * 31)]
    got = defaultdict(list)
    for r in skill_vectors.related_titles(spark.createDataFrame(rows, ["title", *SKILL_COLUMNS])).orderBy("title", "rank").collect():
        got[r["title"]].append(r["score"])
        assert r["score"] == pytest.approx(scores[names.index(r["title"]), names.index(r["related_title"])], abs=2e-12)
    for i, t in enumerate(names):
        best = sorted((s for j, s in enumerate(scores[i]) if j != i and s > 0), reverse=True)[:10]
        assert got.get(t, []) == pytest.approx(best, abs=2e-12)


def test_pay_premium(spark):
    rng = np.random.default_rng(2)
    flags, group = rng.integers(0, 2, (300, 31)).astype(float), rng.integers(0, 4, 300)
    flags[:, 5] = 0
    y = 10 + group + flags @ np.linspace(-0.2, 0.3, 31) + rng.standard_normal(300) / 20
    rows = [(None if g == 0 else str(g), f.tolist(), float(np.exp(v))) for g, f, v in zip(group, flags, y)]
    x = np.hstack([flags, np.eye(4)[group]])
    expected = np.expm1(np.linalg.solve(x.T @ x + np.diag([1.0] * 31 + [0] * 4), x.T @ y)[:31])
    got = skill_vectors.pay_premium(spark.createDataFrame(rows, "g string, vector array<double>, salary double"), ["g"]).collect()
    assert [r["premium"] for r in got] == pytest.approx(expected.tolist(), abs=1e-9)
    assert [(r["skill"], r["postings"]) for r in got] == [(s, int(n)) for s, n in zip(SKILL_COLUMNS, flags.sum(axis=0))]


def test_skill_flags(spark):
    texts = {"Python, C++ and Power  BI": {"python", "cpp", "power_bi"}, "node.js. React.js": {"nodejs", "reactjs"}, "react nodejs power": {"react", "nodejs"},
             "cpp power_bi javascripts": {"power_bi"}, None: set()}
    df = spark.createDataFrame([(t,) for t in texts], "a string").withColumn("b", F.lit("bi sql"))
    for r in df.select("a", skill_vectors.skill_flags(["a", "b"]).alias("v")).collect():
        assert {s for s, f in zip(SKILL_COLUMNS, r["v"]) if f} == texts[r["a"]] | {"sql"}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_job_master_list(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = market.job_master_list(spark, base).collect()
    keys = {(r["title"], r["company"], r["location"]) for r in got}
    assert len(keys) == len(got) and all(t and c and l != "" for t, c, l in keys)
    tech = spark.read.parquet(f"{base}/tech_jobs.parquet").select(normalise_title("designation"), normalise_title("company_name"), normalise_title("location")).collect()
    expected = Counter((t, c, l or None) for t, c, l in tech if t and c)
    for r in got:
        mine = expected[r["title"], r["company"], r["location"]]
        assert r["postings"] >= mine and ("tech_jobs" in r["sources"]) == (mine > 0) and r["sources"] == sorted(r["sources"])
        assert r["sources"] != ["tech_jobs"] or r["postings"] == mine
