from __future__ import annotations

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm.byte_bpe import TreeCodec, decode_ids, encode_texts, read_codec, token_digests

PIECES = ["a", "b", " ", "  ", "\n", "'", "s", "re", "'ll", "é", "9", "42", ".", "%%%", "漢", "🙂", "th", "\t", " x", "\x1c", "\x85", "\xa0"]


@pytest.fixture(scope="module")
def codec():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return read_codec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_any_tree_encodes_as_one_pass(codec):
    small = TreeCodec(codec.lines, leaf=3, window=1)

    @settings(max_examples=3000, deadline=None)
    @given(st.lists(st.sampled_from(PIECES), max_size=40).map("".join))
    def check(text):
        ids = small.encode(text)
        assert ids == small.base.encode_ordinary(text)
        assert small.decode(ids) == text.encode()
    check()


def test_texts_without_a_seam(codec):
    for text in ["a" * 20_000, "漢字" * 5_000, " " * 20_000, "\n" * 9_999 + "x", "'re" * 9_000]:
        assert codec.encode(text) == codec.base.encode_ordinary(text)


def test_round_trip_of_odd_rows(spark, codec):
    texts = [None, "", "<|endoftext|>", "a b\x00", "Some words, and more. " * 5000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    data = {r.id: bytes(r.data) for r in decode_ids(encode_texts(docs, codec), codec).collect()}
    assert data == {i: (t or "").encode() for i, t in enumerate(texts)}
    for r in token_digests(docs, codec).collect():
        ids = codec.base.encode_ordinary(texts[r.id] or "")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((texts[r.id] or "").encode()).hexdigest()
    assert token_digests(docs.limit(0), codec).count() == 0
