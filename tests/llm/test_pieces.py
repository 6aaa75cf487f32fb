"""Ids must equal those of the sentencepiece library, and decode to the text."""

import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from hiresight.llm import pieces

ODD = ["", None, " ", "  ", "a", " a", "a ", "  a  b ", "a\tb\n\n c", "ﬁ Ａ é é ​", "\x00\x1f", "漢字 ひらがな 🙂🙂", "aaaaaaaaaaaaaaaaaaaaaaa",
       "-" * 50 + " " * 40 + "=" * 33, "</s><unk> <s>", "x\r\ny", "1234567890 3.14159", "      indented\n        more", "über Straße",
       "international internationalisation representation"]


@pytest.fixture(scope="module")
def models():
    path = pieces.model_path()
    with open(path, "rb") as file:
        return pieces.PieceModel(file.read()), sentencepiece.SentencePieceProcessor(model_file=path)


def check(models, texts):
    own, library = models
    got = own.encode(pa.array(texts, pa.string())).to_pylist()
    assert got == [library.encode(t or "") for t in texts]
    for ids, text in zip(got, texts):
        assert own.decode(ids) == (text or "").replace(pieces.SPACE, " ")


def test_odd_texts(models):
    check(models, ODD)
    check(models, [])
    check(models, [f"a{pieces.SPACE}b {pieces.SPACE}"])


def test_made_up_texts(models):
    rng = random.Random(4)
    parts = ["th", "er", "ing", "ung", "ción", "eau", "a", "e", "s", "$$$", "!!", ".", "Z", "9", "ß"]
    check(models, [" ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 9))) for _ in range(200)) for _ in range(100)])


def test_long_words(models, monkeypatch):
    rng = random.Random(5)
    texts = ["".join(rng.choice("abcdeinrst") for _ in range(n)) for n in (900, 1100, 20_000)] + [" " * 3000 + "x", "ab" * 2000]
    check(models, texts)
    monkeypatch.setattr(pieces, "INDEX_CHARS", 50)
    monkeypatch.setattr(pieces, "LONG_WORD", 5)
    check(models, ODD + texts[:1])


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" etaoinshr.\n"), st.characters(exclude_categories=["Cs"])), max_size=60), max_size=5))
def test_any_text(models, texts):
    check(models, texts)


def test_tables(spark):
    schema = "doc_id long, text string, ids string, n_ids string"
    df = spark.createDataFrame([(i % 5, t, "x", None) for i, t in enumerate(ODD * 2)] + [(None, "long text " * 50_000, None, None)], schema)
    got = pieces.encode_texts(df, pieces.model_path()).collect()
    assert len(got) == 2 * len(ODD) + 1
    assert all(r["round_trip"] and len(r["ids"]) == r["n_ids"] for r in got)
    assert pieces.encode_texts(df.limit(0), pieces.model_path()).count() == 0
