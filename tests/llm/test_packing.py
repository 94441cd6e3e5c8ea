"""Packing: whole documents back from their pieces, and every capacity kept."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from shopstar.llm.packing import Capacity, best_fit, pack, token_pieces
from tests.llm.support import docs, prose, rows


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_pieces_hold_exactly_the_tokens_of_whole_texts(spark, tokenizer_json):
    texts = ["Hello, World! It's 10.5%...", None, "", " \n ", "x<|endoftext|>Y <|EndOfText|> a",
             "É\u0301«a,b» Straße\u00a0ΑΣ\x1ffoo\u2028bar 中文 🙂!?", "don't,stop.'s", prose(1, 500)]
    whole = Tokenizer.from_str(tokenizer_json)
    want = {i: [*whole.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    found = {}
    pieces = token_pieces(docs(spark, texts), tokenizer_json, 64, with_ids=True)
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.piece)):
        own = found.setdefault(r.doc_id, [])
        assert (r.start, r.length, r.ids_crc32) == (len(own), len(r.ids) // 4, zlib.crc32(r.ids))
        own += np.frombuffer(r.ids, "<u4").tolist()
    assert found == want


def test_sequences_are_gapless_and_hold_every_piece(spark):
    chance = np.random.default_rng(1)
    source = [(i, 0, int(n), "x") for i, n in enumerate(chance.integers(1, 100, 700))]
    source += [(1000, p, 100, "x") for p in range(3)] + [(None, 0, 5, None)] * 2
    pieces = spark.createDataFrame(source, "doc_id long, piece int, length long, more string")
    packed = pack(pieces, Capacity(100, 100, 10_000), group_sequences=200)
    assert rows(packed, *pieces.columns) == rows(pieces, "*")
    used = {}
    for s, offset, n in sorted(rows(packed, "sequence_id", "offset", "length")):
        assert offset == used.get(s, 0)
        used[s] = offset + n
    assert max(used.values()) <= 100
    assert len(used) <= sum(r[2] for r in source) / 100 * 1.02 + 5
    assert pack(pieces.where("length > 100")).count() == 0


def test_short_texts_fill_their_sequences(spark):
    pieces = spark.range(60_000).selectExpr("id as doc_id", "0 as piece", "5L as length", "'x' as offset",
                                            "id as `group`")
    packed = pack(pieces, Capacity(1024, 1024, 1024 ** 2), group_sequences=100)
    assert packed.columns == ["doc_id", "piece", "length", "group", "sequence_id", "offset"]
    assert packed.select("sequence_id").distinct().count() <= 60_000 / 204 * 1.01 + 1


def test_repeated_rows_spread_over_groups(spark):
    pieces = spark.range(4000).selectExpr("7L as doc_id", "0 as piece", "100L as length")
    groups = pack(pieces, Capacity(1000, 1000, 10 ** 6), group_sequences=50).selectExpr(
        "shiftright(sequence_id, 32) as g").groupBy("g").count().collect()
    assert len(groups) == 8 and max(r["count"] for r in groups) < 700


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=80), st.sampled_from(["norm", "dot"]))
def test_every_capacity_holds(lengths, rule):
    capacity = Capacity(50, 4, 2600, (1.0, 0.5, 0.5))
    bins, offsets = best_fit(np.array(lengths, np.int64), capacity, rule)
    for b in set(bins.tolist()):
        own = np.array(lengths)[bins == b]
        assert own.sum() <= 50 and len(own) <= 4 and (own ** 2).sum() <= 2600
        assert sorted(offsets[bins == b]) == sorted(
            np.cumsum([0, *own[np.argsort(offsets[bins == b])]])[:-1])


def test_a_piece_larger_than_a_sequence_is_an_error():
    with pytest.raises(ValueError):
        best_fit(np.array([51]), Capacity(50))
