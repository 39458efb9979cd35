"""Token ids, their files and their totals: exact round trips and recounts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wearlytics.llm import codec, token_files, token_totals, tokens
from wearlytics.llm.tokens import encoder
from wearlytics.session import run_dir

PLAIN = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER))


def whole(text: str | None) -> list[int]:
    return PLAIN.encode(text or "", add_special_tokens=False).ids


def test_pieces_are_right_whatever_is_kept(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_PIECES", 20)
    monkeypatch.setattr(tokens, "CHARS_AT_ONCE", 50)
    rng = random.Random(2)
    texts = [" ".join(f"w{int(rng.expovariate(0.05))}" for _ in range(rng.randint(0, 30))) for _ in range(200)]
    own = tokens.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in own.encode(texts)] == [whole(t) for t in texts]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "word", " ", " ", "\n", "\t", "'s", ".", "é", "12", "\x1c", "\u3000", "<|endoftext|>"])))
def test_pieces_give_the_ids_of_the_whole_text(parts):
    text = "".join(parts)
    assert np.frombuffer(next(encoder().encode([text])), "<u4").tolist() == whole(text)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["a", "Wort", "é", "α", "²", "7", "\u0301", " ", "\n", "\r", ".", ",", "!!", "(", "_", "-", "'", "'s", "\0", "\x85"])))
def test_cutting_off_punctuation_leaves_the_ids_alone(parts):
    text = "".join(parts)
    assert np.frombuffer(next(encoder().encode([text])), "<u4").tolist() == whole(text)


def test_a_word_is_encoded_once_whatever_punctuation_follows(monkeypatch):
    own = tokens.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER))
    encoded, library = [], own._whole
    monkeypatch.setattr(own, "_whole", lambda texts: encoded.extend(texts) or library(texts))
    text = " ".join(word + mark for mark in ["", ".", ",", "!!", ":", ")", "%%%", ";"] for word in ["weather", "Straße", "station"])
    assert np.frombuffer(next(own.encode([text])), "<u4").tolist() == whole(text)
    assert "".join(encoded).count("station") == 1


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, codec.MAX_ID), max_size=300), st.integers(1, 40))
def test_blocks_round_trip(ids, times):
    given_ids = np.array(ids * times, np.uint32)
    assert codec.decode(codec.encode(given_ids)).tolist() == given_ids.tolist()


def test_predictable_ids_take_little_room_and_damage_is_noticed():
    rng = np.random.default_rng(1)
    ids = np.tile(rng.integers(0, 50000, 500), 400)
    block = codec.encode(ids)
    assert (codec.decode(block) == ids).all() and len(block) < len(ids) / 4
    for at in (0, 5, 30, len(block) - 1):
        damaged = bytearray(block)
        damaged[at] ^= 1
        with pytest.raises(codec.CorruptBlock):
            codec.decode(bytes(damaged))
    with pytest.raises(codec.CorruptBlock):
        codec.decode(block[:-3])
    with pytest.raises(ValueError):
        codec.encode(np.array([codec.MAX_ID + 1]))


def test_files_hold_every_document_in_order(spark, monkeypatch):
    rng = random.Random(4)
    texts = [None, "", "word " * 30000, *(" ".join(rng.choices(["a", "bc", "Déf.", "\n"], k=rng.randint(1, 60))) for _ in range(300))]
    rows = [(i * 3, t, i) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    monkeypatch.setattr(token_files, "BLOCK_IDS", 2000)
    got = token_files.read_tokens(spark, token_files.write_tokens(docs, run_dir(spark, "test"))).sort("start").collect()
    assert [r.doc_id for r in got] == [3 * i for i in range(len(texts))]
    at = 0
    for r, text in zip(got, texts):
        assert np.frombuffer(r.ids, "<u4").tolist() == [*whole(text), 0]
        assert (r.start, r.n_tokens) == (at, len(r.ids) // 4)
        at += r.n_tokens
    empty = token_files.write_tokens(docs.limit(0), run_dir(spark, "test"))
    assert token_files.read_tokens(spark, empty).count() == 0


def test_totals_follow_inserts_revisions_and_deletions(spark):
    store = run_dir(spark, "test-totals")

    def batch(number, rows, deleted=(), tokenizer=None):
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
        counted = token_totals.count_tokens(docs)
        gone = spark.createDataFrame([(d,) for d in deleted], "doc_id long")
        token_totals.apply_batch(store, number, counted, gone)

    def now():
        return {(r.source, r.lang): (r.n_docs, r.n_tokens, r.added_tokens) for r in token_totals.totals(spark, store).collect()}

    assert now() == {}
    first = [(1, "a b c", "s", "en"), (2, "a b", "s", "en"), (3, None, None, None), (None, "a", "s", "en"), (2, "a", "s", "en")]
    batch(1, first)
    assert now() == {("s", "en"): (3, 6, 6), (None, None): (1, 0, 0)}
    second = [(1, "a b c d", "t", "en"), (4, "x", "s", "en")]
    batch(2, second, deleted=[2, 77, None])
    want = {("s", "en"): (2, 2, 7), (None, None): (1, 0, 0), ("t", "en"): (1, 4, 4)}
    assert now() == want
    # A batch that runs again, even after a later one, changes nothing.
    batch(2, second, deleted=[2, 77, None])
    batch(1, first)
    assert now() == want
    # It may not change once a later one has taken back what it counted.
    with pytest.raises(token_totals.ChangedBatch):
        batch(1, [(1, "a b c d e f", "s", "en")])
    assert now() == want
    batch(3, [], deleted=[1, 3, 4])
    assert now() == {("s", "en"): (1, 1, 7), (None, None): (0, 0, 0), ("t", "en"): (0, 0, 4)}


def test_totals_equal_a_recount_after_random_batches(spark):
    """Documents come, change and go in batches; the totals are those of the documents that stand at the end."""
    rng = random.Random(7)
    store, standing = run_dir(spark, "test-totals"), {}
    ddl = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
    for number in range(1, 5):
        gone = rng.sample(range(60), 8)
        rows = {i: (i, rng.choice(["a", "b", None]), "en", "t", rng.randint(0, 9)) for i in rng.sample(range(60), 25)}
        deleted = spark.createDataFrame([(i,) for i in gone], "doc_id int")
        token_totals.apply_batch(store, number, spark.createDataFrame(list(rows.values()), ddl), deleted)
        standing = {i: r for i, r in standing.items() if i not in gone} | rows
    want: dict = {}
    for _, source, *_, n in standing.values():
        docs, tokens_ = want.get(source, (0, 0))
        want[source] = (docs + 1, tokens_ + n)
    assert {r.source: (r.n_docs, r.n_tokens) for r in token_totals.totals(spark, store).collect()} == want
