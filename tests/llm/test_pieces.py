"""Piece ids against the sentencepiece library, for whole texts."""

from __future__ import annotations

import os
import random
from array import array

import pytest

from grantlake.llm import piece_ids
from tests.llm.rows import by_id, documents, odd_texts, prose


@pytest.fixture(scope="module")
def encoder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return piece_ids.PieceEncoder(piece_ids.default_pieces())


def library_ids(encoder, text: str) -> bytes:
    return array("I", encoder.library.encode(text, add_bos=True, add_eos=True)).tobytes()


def test_random_texts_have_the_librarys_ids(encoder):
    rng = random.Random(5)
    # Made-up texts of characters that merge in many ways, or not at all.
    letters = "ab th e▁\n<>/s0x1é🙂數­\x00﻿‍'.,²»  "
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 40)))
        assert encoder.encode(text) == library_ids(encoder, text), repr(text)
    encoder.check()


def test_long_runs_and_full_cache(encoder, monkeypatch):
    monkeypatch.setattr(piece_ids, "MAX_CACHED_RUNS", 10)
    for text in ("a" * 20_000, "thethat" * 3000, prose(4, 500), " " * 1001):
        assert encoder.encode(text) == library_ids(encoder, text)


def test_check_notices_wrong_ids(encoder):
    encoder.check()
    encoder._unchecked.append(("▁the", array("I", [5]).tobytes()))
    with pytest.raises(ValueError, match="differ"):
        encoder.check()


def test_documents_encode_and_decode(spark, encoder):
    texts = odd_texts()
    frame = documents(spark, texts).withColumnRenamed("source", "piece_ids")
    encoded = piece_ids.encode_pieces(frame)
    rows = by_id(encoded)
    assert encoded.columns == ["doc_id", "text", "lang", "n_chars", "piece_ids"]
    for i, text in enumerate(texts):
        assert bytes(rows[i].piece_ids) == library_ids(encoder, text or "")
    decoded = by_id(piece_ids.decode_pieces(encoded))
    for i, text in enumerate(texts):
        assert decoded[i].decoded == encoder.library.decode(encoder.library.encode(text or "", add_bos=True, add_eos=True))
    assert piece_ids.encode_pieces(documents(spark, [])).count() == 0
