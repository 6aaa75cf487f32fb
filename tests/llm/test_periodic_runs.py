"""Periodic runs against a plain search of every period, on made-up words."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hiresight.llm import periodic_runs


def plain_runs(words):
    """Every maximal stretch of each period, if no smaller period holds in it."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = q
        while i < len(words):
            if words[i] != words[i - q]:
                i += 1
                continue
            start = i - q
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            if i - start >= max(24, 3 * q) and not any(
                    all(words[k] == words[k - p] for k in range(start + p, i)) for p in range(1, q)):
                found[start, q] = (start, i - start, q)
    return [found[k] for k in sorted(found)]


def text_of(rng, kinds):
    """Made-up words in which stretches of several periods, some of them nested, follow each other."""
    words = []
    for _ in range(rng.randrange(1, 6)):
        phrase = [rng.choice("abcdefgh"[:kinds]) for _ in range(rng.randrange(1, 30))]
        if rng.random() < 0.3:
            phrase = phrase[:4] * rng.randrange(1, 9) + phrase
        words += (phrase * 12)[:rng.randrange(1, 12 * len(phrase))] if rng.random() < 0.7 else phrase
    return words


@pytest.mark.parametrize("kinds", [1, 2, 3, 8])
def test_made_up_words(kinds):
    rng = random.Random(kinds)
    for _ in range(150):
        words = text_of(rng, kinds)
        assert periodic_runs.find_runs(words) == plain_runs(words), words


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from("ab"), max_size=80))
def test_any_words(words):
    assert periodic_runs.find_runs(words) == plain_runs(words)


def test_documents(spark):
    rng = random.Random(9)
    texts = [None, "", "   ", "\t a\n", "\xa0 " * 30, "é " * 24, "a " * 23, "a\r\nb " * 12, " x" * 40_000]
    for _ in range(120):
        unique = [f"w{rng.random()}" for _ in range(rng.randrange(40))]
        texts.append(rng.choice([" ", "  ", "\n"]).join([*unique, *text_of(rng, 8), *unique[:20]]))
    texts.append(texts[-1])
    df = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], "doc_id int, text string, runs string, collapsed int").repartition(3)
    got = {r["doc_id"]: r for r in periodic_runs.collapse_runs(df).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 10_000 else [(0, 40_000, 1)]
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert [tuple(r) for r in got[i]["runs"]] == runs
        assert got[i]["collapsed"].encode() == b" ".join(w for k, w in enumerate(words) if k not in dropped)


def test_empty_table(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
