"""Token files: ids equal the library's, and come back from the files."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hiresight.llm import token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", None, " ", "  ", "a", " a", "a ", "  a   b ", "a\tb\n\n c", "a \n b", "it's we'll 'S", "é é ​x", "\x1c \x1f\x85 b", "漢字 🙂🙂",
       "x\r\n\r\n  y", "1234.5 abc123def", "<|endoftext|>", "hello<|endoftext|> world", "a \n <|endoftext|><|endoftext|>  b<|endof", "!!! $$$ ***", "　 a  b", "O'Neill's"]


@pytest.fixture(scope="module")
def tokenizers():
    with open(PATH, encoding="utf-8") as file:
        text = file.read()
    library = Tokenizer.from_str(text)
    return token_files.BatchTokenizer(text), library


def check(tokenizers, texts):
    own, library = tokenizers
    bounds, ids = own.encode(pa.array(texts, pa.string()))
    got = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert got == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_odd_texts(tokenizers):
    check(tokenizers, ODD)
    check(tokenizers, [])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.one_of(st.sampled_from(" eta'sl.\n\t1"), st.characters(exclude_categories=["Cs"])), max_size=40), max_size=5))
def test_any_text(tokenizers, texts):
    check(tokenizers, texts)


def test_files_hold_all_documents_in_order(spark, tmp_path, tokenizers):
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choice(["the", "of", "ing", "zu"]) * rng.randrange(1, 4) for _ in range(300)) for _ in range(300)]
    texts.append("very long text " * 50_000)
    rows = [(i * 37 % 1009 - 100, t, "x", None) for i, t in enumerate(texts)] + [(None, "a", None, None), (None, "b", None, None), (5000, "c", "", "")]
    df = spark.createDataFrame(rows, "doc_id long, text string, file string, key string").repartition(5)
    folder = "file://" + str(tmp_path / "ids")
    manifest = token_files.write_token_files(df, PATH, folder, end_id=2)
    got = token_files.read_token_files(manifest, folder).orderBy("start").collect()
    at = 0
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    encoded = {r[:2]: tokenizers[1].encode(r[1] or "", add_special_tokens=False).ids + [2] for r in rows}
    assert [r["key"] for r in got] == [r[0] for r in expected]
    for r, (key, text, *_) in zip(got, expected):
        assert r["start"] == at
        at += r["n_tokens"]
        if key is not None:
            ids = encoded[key, text]
            assert (r["n_tokens"], r["ids_crc32"]) == (len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
    first = manifest.orderBy("start").first()
    file = token_files.TokenFile(folder, first["file"])
    assert file.ids(5).tolist() == encoded[expected[5][:2]]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert token_files.document_tokens(spark, str(tmp_path)).count() == 0


def test_samples_reach_the_end_of_long_texts(spark):
    texts = ["short", "é" * 20_000, "a" * 30_000 + "b" * 30_000 + "end", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = [r[0] for r in df.orderBy("i").select(token_files._sample(df["text"])).collect()]
    assert got[:2] == texts[:2] and got[3] is None
    assert len(got[2]) == 20_000 and got[2].startswith("a") and got[2].endswith("bend")


def test_few_rows_are_drawn_for_the_dictionary(spark, tokenizers):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "concat('word ', id % 50) AS text")
    with open(PATH, encoding="utf-8") as file:
        assert token_files.train_dictionary(docs, file.read(), "doc_id", "text")
