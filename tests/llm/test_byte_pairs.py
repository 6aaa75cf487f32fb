"""Own byte-pair ids and decoded texts equal those of the tokenizers library."""

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hiresight.llm import byte_pairs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", None, " ", "  a   b ", "a\tb\n\n c", "it's we'll 'S", "é é ​x", "\x1c \x1f\x85 b", "漢字 🙂🙂", "x\r\n\r\n  y", "\0 \x7f",
       "1234.5 abc123def", "<|endoftext|>", "hello <|endoftext|> world<|endoftext|><|endof", "!!! $$$ ***", "　 a\xa0 b", "a" * 3000, "漢" * 2000]


@pytest.fixture(scope="module")
def encoders():
    with open(PATH, encoding="utf-8") as file:
        text = file.read()
    return byte_pairs.PairEncoder(text), Tokenizer.from_str(text)


def check(encoders, text):
    own, library = encoders
    ids = own.encode(text)
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert own.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


@pytest.mark.parametrize("text", [t for t in ODD if t is not None], ids=range(len(ODD) - 1))
def test_odd_texts(encoders, text):
    check(encoders, text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" eta'sl.\n\t1"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_any_text(encoders, text):
    check(encoders, text)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 50256), max_size=20))
def test_any_ids_decode(encoders, ids):
    import numpy as np
    assert encoders[0].decode(np.array(ids, dtype=np.int32)) == encoders[1].decode(ids, skip_special_tokens=False)


def test_document_digests(spark, tmp_path, encoders):
    rows = [(i, t, "x", None) for i, t in enumerate(ODD)] + [(3, "same id", "", ""), (None, "no id", None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(map(tuple, byte_pairs.document_byte_pairs(spark, str(tmp_path)).collect()), key=str)
    expected = []
    for key, text, *_ in rows:
        ids = encoders[1].encode(text or "", add_special_tokens=False).ids
        decoded = encoders[1].decode(ids, skip_special_tokens=False)
        expected.append((key, len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), decoded))))
    assert got == sorted(expected, key=str)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert byte_pairs.document_byte_pairs(spark, str(tmp_path)).count() == 0
