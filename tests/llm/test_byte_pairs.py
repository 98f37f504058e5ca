"""Ids against the ``tiktoken`` library, on texts made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortflow.llm import byte_pairs
from cohortflow.llm.subwords import SPLIT, vocabulary_file

RANKS = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
ODD = [
    None, "", " ", "\n\n  \t x", "a", "aaaaaaaaaaaaaaaaaaaaaaaaaaaa", "It's we'll THEY'RE", "1234567 12,5", "naïve café 日本語 🙂🙂 مرحبا",
    "x" * 3000, "=" * 700, " " * 900 + "end", "\x00\x1c\x1d\x1e\x1f\x85 ﻿", "é <|endoftext|> [INST]", "unbelievably antidisestablishmentarianism",
]


def _reference(name: str):
    import tiktoken

    ranks = byte_pairs.read_ranks(vocabulary_file(name))
    return tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("name", RANKS)
def test_ids_equal_those_of_merging(name):
    own, other = byte_pairs.BytePairs.of(vocabulary_file(name)), _reference(name)

    @settings(max_examples=400, deadline=None, derandomize=True)
    @given(st.one_of(st.text(max_size=60), st.text("abehinorst '\n1.é", max_size=80), st.text(" é日本🙂-=", max_size=40)))
    def check(text):
        ids = own.encode(text).tolist()
        assert ids == other.encode_ordinary(text)
        assert own.decode(ids) == text.encode()

    check()
    for text in ODD:
        assert own.encode(text or "").tolist() == other.encode_ordinary(text or "")


def test_every_token_of_the_vocabulary_next_to_every_kind_of_token():
    """Tokens that are text, each followed by a few others."""
    own, other = byte_pairs.BytePairs.of(vocabulary_file(RANKS[0])), _reference(RANKS[0])
    words = [t.decode() for t in own.tokens if t.isascii()]
    text = "".join(a + b for a, b in zip(words, words[7919:] + words[:7919], strict=True))
    assert own.encode(text).tolist() == other.encode_ordinary(text)


def test_long_texts_are_split_between_words(monkeypatch):
    text = "one two, three 4 five's  six\nseven eight " * 50
    own = byte_pairs.BytePairs.of(vocabulary_file(RANKS[0]))
    whole = own.encode(text).tolist()
    monkeypatch.setattr(byte_pairs, "PART", 7)
    assert len(list(byte_pairs._parts(text))) >= 100
    assert own.encode(text).tolist() == whole


def test_forgetting_changes_nothing(monkeypatch):
    own, other = byte_pairs.BytePairs(byte_pairs.read_ranks(vocabulary_file(RANKS[0]))), _reference(RANKS[0])
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 3)
    for text in filter(None, ODD):
        assert own.encode(text).tolist() == other.encode_ordinary(text)
    assert len(own.matches) <= 3 and len(own.fitting) <= 3


def test_texts_in_a_table(spark):
    rows = [(i, text, "clash", "clash") for i, text in enumerate(ODD)] + [(3, ODD[3], "clash", "clash")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string, decoded string").repartition(3)
    other = _reference(RANKS[0])
    got = sorted((r.doc_id, list(r.ids), bytes(r.decoded)) for r in byte_pairs.decode_ids(byte_pairs.encode_texts(docs)).collect())
    assert got == sorted((i, other.encode_ordinary(t or ""), (t or "").encode()) for i, t, *_ in rows)
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(docs.limit(0))).collect() == []


def test_digests_of_all_documents(spark, data_root):
    other = _reference(RANKS[0])
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    want = {}
    for i, text in docs.items():
        ids = other.encode_ordinary(text)
        want[i] = (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in byte_pairs.byte_pair_ids(spark, f"{data_root}/sf0.001").collect()} == want
