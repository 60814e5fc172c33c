import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dispensary.llm import grammar, packing
from dispensary.llm.encoding import tokenizer_path, tokenizer_text, word_encoder
from tests.llm.conftest import ODD_TEXTS

WORD = tokenizer_path("word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(WORD)


def library_ids(text):
    return np.array(LIBRARY.encode(text or "", add_special_tokens=False).ids, "<u4")


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=40) | st.text(alphabet="ab'S \n\t\x1c\x85́ é.3<|>", max_size=60))
def test_word_by_word_ids_equal_the_library(text):
    assert word_encoder(tokenizer_text(WORD)).encode(text) == library_ids(text).tobytes()


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 4), max_size=300), st.integers(2, 6))
def test_grammar_round_trip(ids, least_uses):
    ids = np.array(ids, np.uint32)
    rules, lengths, symbols = grammar.compress(ids, 5, least_uses)
    assert grammar.expand(symbols, rules, 5).tolist() == ids.tolist()
    assert grammar.token_counts(symbols, 5, lengths).sum() == len(ids)
    assert [len(grammar.expand(r, rules, 5)) for r in rules] == lengths.tolist()


@pytest.mark.parametrize("shard_tokens", [50, 1_000_000])
def test_documents_come_back_from_the_files(spark, table, scratch, shard_tokens):
    texts = [*ODD_TEXTS, "tell me more " * 3000, "one", "one"]
    ids = [*range(20, 20 + len(ODD_TEXTS)), 3, 7, 7]
    grammar.write_token_shards(table(texts, ids), f"{scratch}/x", WORD, 2, shard_tokens=shard_tokens)
    found = grammar.read_documents(spark, f"{scratch}/x").join(grammar.shard_starts(spark, f"{scratch}/x"), "shard") \
        .selectExpr("doc_id", "before + shard_start as start", "token_ids").orderBy("start").collect()
    expected = [(i, np.append(library_ids(t), np.uint32(2)).tobytes()) for i, t in sorted(zip(ids, texts), key=lambda x: x[0])]
    assert [(r.doc_id, bytes(r.token_ids)) for r in found] == expected
    assert [r.start for r in found] == np.cumsum([0] + [len(t) // 4 for _, t in expected])[:-1].tolist()
    for shard in spark.read.parquet(f"{scratch}/x").collect():
        whole = grammar.tokens_at(shard.asDict(), 0, shard.n_tokens)
        for start, length in ((0, 1), (shard.n_tokens // 2, 7), (shard.n_tokens - 1, 1)):
            assert grammar.tokens_at(shard.asDict(), start, length).tolist() == whole[start:start + length].tolist()


def check_packing(rows, capacity):
    """Sequences are gapless from 0 and within capacity; returns how many there are."""
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values(), default=0) <= capacity
    return len(filled)


def test_packing_places_every_piece_once(spark, table):
    texts = [*ODD_TEXTS, *["a b c"] * 40, *["x " * n for n in range(90)]]
    docs = table(texts, [*range(len(texts) - 1), 3])
    rows = packing.pack(docs, end_id=1, capacity=64).collect()
    tokens = {i: np.append(library_ids(t), np.uint32(1)) for i, t in enumerate(texts[:-1]) if i != 3}
    for i, ids in tokens.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 64)))
        for r in pieces:
            part = ids[r.start:r.start + r.length]
            assert r.start == 64 * r.piece and r.length == len(part) and r.ids_crc32 == zlib.crc32(part.tobytes())
    used = check_packing(rows, 64)
    assert used <= -(-sum(r.length for r in rows) // 64) + 1
    whole = packing.packed_sequences(docs, WORD, 1, capacity=64).collect()
    assert len(whole) == used and all(len(r.token_ids) == 4 * r.n_tokens for r in whole)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30), max_size=12))
def test_sweeps_equal_best_fit_decreasing_or_better_bound(counts):
    placed = packing.sweep(counts, 20)
    spans = sorted((first + i, offset, length) for length, _, many, first, offset in placed for i in range(many))
    assert {n: sum(p[2] for p in placed if p[0] == n) for n in counts} == counts
    fill = {}
    for sequence, offset, length in spans:
        assert fill.get(sequence, 0) == offset
        fill[sequence] = offset + length
    assert all(f <= 20 for f in fill.values())
    plain = []  # best fit, one piece at a time
    for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        fits = [i for i, f in enumerate(plain) if f + length <= 20]
        if fits:
            plain[max(fits, key=lambda i: plain[i])] += length
        else:
            plain.append(length)
    assert len(fill) <= len(plain) * 11 / 9 + 1


def test_empty_tables(spark, table, scratch):
    docs = table(["x"]).where("false")
    assert packing.pack(docs).collect() == []
    grammar.write_token_shards(docs, f"{scratch}/none", WORD, 2)
    assert grammar.read_documents(spark, f"{scratch}/none").collect() == []


def test_latin_words_need_only_the_merges():
    encoder = word_encoder(tokenizer_text(WORD))
    # Made-up words: contractions, runs of marks, digits, accents and letters that change when made small.
    words = ["I'LL", "don't", "''s", "a,'re-b", "x86_64", "ÀÉŸ", "Straße", "ſŉĳ", "naïve!?", "¡no!", "İ", "<b>", "x²", "µ", "\x7f"]
    for word in words:
        assert encoder.encode(word) == library_ids(word).tobytes(), word
    assert encoder.prepares
    encoder.tokenizer, whole = None, encoder.tokenizer
    encoder.known.clear()
    encoder.learn({"Größe", "isn't", "42nd."})
    encoder.tokenizer = whole
    assert len(encoder.known) == 3


def test_long_sequences_are_expanded_without_going_over_them_again_and_again(monkeypatch):
    ids = np.tile(np.arange(1, 65, dtype=np.uint32), 2_000)
    rules, lengths, symbols = grammar.compress(ids, 100)
    seen, plain = [], grammar.expand
    monkeypatch.setattr(grammar, "expand", lambda symbols, *more: seen.append(len(symbols)) or plain(symbols, *more))
    assert (grammar.expand_long(symbols, rules, lengths, 100) == ids).all()
    assert seen == [len(rules)]
    assert (grammar.expand_long(ids, rules[:0], lengths[:0], 100) == ids).all()
