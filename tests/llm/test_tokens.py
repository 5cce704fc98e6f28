"""Token counts, packing and token files against the tokenizer itself."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantlake.llm import packing, token_counts, token_files, word_ids
from grantlake.llm.word_ids import WordIds, default_vocabulary
from tests.llm.rows import by_id, documents, odd_texts, prose

if not os.environ.get("TOKENIZER_DIR"):
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)


@pytest.fixture(scope="module")
def encode():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(default_vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_tokenizer_at_every_prefix(spark, encode):
    texts = odd_texts()
    found = by_id(token_counts.count_prefix_tokens(documents(spark, texts).withColumn("N_Tokens", F.lit("clash"))))
    ids = WordIds(default_vocabulary())
    for i, text in enumerate(texts):
        assert found[i].n_tokens == len(encode(text)) == found[i].prefix_tokens[-1]
        assert found[i].n_bytes == len((text or "").encode())
        for cut in (0, 1, 7, 31):
            part = (text or "")[:cut]
            assert token_counts.tokens_at(text or "", found[i].prefix_tokens, cut, ids) == len(encode(part))
    frame = token_counts.count_prefix_tokens(documents(spark, [prose(3, 60)]))
    kept = frame.select(token_counts.words_within(F.col("prefix_tokens"), 50)).first()[0]
    words = prose(3, 60).split()
    assert len(encode(" ".join(words[:kept]))) <= 50 < len(encode(" ".join(words[:kept + 1])))


def test_full_word_list_keeps_early_words(monkeypatch, encode):
    monkeypatch.setattr(word_ids, "MAX_CACHED_WORDS", 100)
    ids = WordIds(default_vocabulary())
    ids.words(b"early words")
    # Invented words, each met once.
    for i in range(300):
        late = "Neu" + "".join("abcdefghij"[int(digit)] for digit in str(i)) + "\u00e9"[:i % 2] + ")."[:i % 3]
        found = np.frombuffer(b"".join(ids.words(late.encode())), "<u4")
        assert found.tolist() == encode(late)
        assert len(ids) < 110 and b"early" in ids and b"words" in ids


def test_packing_places_every_token_once_and_wastes_little(spark, encode):
    texts = odd_texts() + [prose(i, 5 + 7 * i) for i in range(200)] + ["same text"] * 100
    rows = packing.pack_documents(documents(spark, texts), capacity=256, with_ids=True).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append(row)
        assert row.ids_crc32 == zlib.crc32(row.ids) and row.length == len(row.ids) // 4
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    total = 0
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda row: row.piece)
        ids = [int(x) for row in own for x in np.frombuffer(row.ids, "<u4")]
        assert ids == [*encode(text), 0]
        assert [row.start for row in own] == list(range(0, len(ids), 256))
        total += len(ids)
    assert len(sequences) <= 1.02 * total / 256 + 1


def test_plan_fills_gaps_exactly_with_single_pair_and_triple_sums():
    assert packing.plan_sequences({7: 2, 3: 2}, 10) == [((7, 3), 2)]
    assert packing.plan_sequences({6: 1, 3: 1, 1: 1}, 10) == [((6, 3, 1), 1)]
    assert [sum(lengths) for lengths, _ in packing.plan_sequences({5: 1, 2: 2, 1: 1}, 10)] == [10]
    counts = {length: 50 for length in range(1, 101)}
    plan = packing.plan_sequences(counts, 100)
    used = Counter()
    for lengths, times in plan:
        for length in lengths:
            used[length] += times
    assert used == counts and sum(times for _, times in plan) <= 1.01 * sum(k * v for k, v in counts.items()) / 100


@pytest.mark.parametrize("ids", [[], [5], [0] * 5000, list(range(49408)), [65534, 0] * 3000])
def test_blocks_return_their_ids(ids):
    assert token_files.decode_blocks(token_files.encode_blocks(np.array(ids, np.int64))).tolist() == ids


def test_repetition_is_compressed_and_damage_is_noticed():
    rng = np.random.default_rng(1)
    ids = np.tile(rng.integers(0, 40000, 50), 200)
    blocks = token_files.encode_blocks(ids)
    assert sum(map(len, blocks)) < len(ids)
    broken = bytearray(blocks[1])
    broken[-1] ^= 1
    with pytest.raises(ValueError):
        token_files.decode_blocks([blocks[0], bytes(broken)])


def test_token_files_hold_all_documents_in_order(spark, encode, tmp_path):
    texts = odd_texts() + [prose(i, 30) for i in range(50)]
    shuffled = documents(spark, texts, ids=[3 * i % 64 for i in range(64)])
    token_files.write_token_files(shuffled, str(tmp_path / "ids"))
    found = by_id(token_files.read_token_files(spark, str(tmp_path / "ids"), with_ids=True))
    start = 0
    for doc_id, text in sorted((3 * i % 64, text) for i, text in enumerate(texts)):
        ids = [*encode(text), 2]
        assert found[doc_id].ids == ids and found[doc_id].start == start and found[doc_id].n_tokens == len(ids)
        assert found[doc_id].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_empty_tables_give_no_rows(spark, tmp_path):
    empty = documents(spark, [])
    assert token_counts.count_prefix_tokens(empty).count() == 0
    assert packing.pack_documents(empty).count() == 0
    token_files.write_token_files(empty, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
