"""Long words encoded in windows get the ids of the whole word."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from hiresight.llm import byte_pairs, pieces, windows

PARTS = ["th", "er", "ing", "ung", "ción", "a", "e", "s", "zz", "ß", "漢", "🙂", "x" * 9]


def words():
    rng = random.Random(8)
    made = ["".join(rng.choice(PARTS) for _ in range(n)) for n in (1, 20, 300, 300, 2000)]
    return made + ["a" * 999, "ab" * 500, "aab" * 333, "international" * 70, "漢字" * 200, "e" * 500 + "th" * 300]


@pytest.mark.parametrize("window, overlap", [(7, 1), (40, 2), (100, 64)])
def test_pieces_and_byte_pairs(monkeypatch, window, overlap):
    monkeypatch.setattr(windows, "OVERLAP_PIECES", overlap)
    monkeypatch.setattr(pieces, "INDEX_CHARS", window)
    monkeypatch.setattr(byte_pairs, "WINDOW_BYTES", window)
    path = pieces.model_path()
    with open(path, "rb") as file:
        model = pieces.PieceModel(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert model.encode(pa.array(words())).to_pylist() == [library.encode(w) for w in words()]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    own, library = byte_pairs.PairEncoder(definition), Tokenizer.from_str(definition)
    for word in words():
        assert own.encode(word).tolist() == library.encode(word, add_special_tokens=False).ids


def test_windows_without_a_common_piece_reach_further_back():
    """Units pair up from the start of the word, so a window from an odd place agrees nowhere unless it starts earlier."""
    calls = []

    def encode(a, b):
        import numpy as np
        calls.append(a)
        return np.arange(a, b, 2), np.full(len(range(a, b, 2)), 7 if a == 0 else 8 + a)

    start, ids = windows.encode_in_windows(encode, 1001, 200)
    assert start.tolist() == list(range(0, 1001, 2)) and set(ids.tolist()) == {7} and calls[-1] == 0
