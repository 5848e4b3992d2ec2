from __future__ import annotations

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import token_counts as module
from tidemark.llm.token_counts import read_pre_tokenizer, token_counts

PIECES = ["a", "The", " ", "  ", "\n", "'", "'re", "é", "9", "½", ".", "%%", "漢", "🙂", "\t", "\x1c", "\x85", "\xa0", "᠎", "<|endoftext|>", "<|", "՘",
          "\U00011de5", "꟱", "Я", "́"]


@pytest.fixture(scope="module")
def splitter():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return read_pre_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def whole(splitter, text) -> int:
    return len(splitter.library.encode(text or "", add_special_tokens=False))


def test_parts_add_up_to_the_whole_text(splitter):
    @settings(max_examples=4000, deadline=None)
    @given(st.lists(st.one_of(st.sampled_from(PIECES), st.characters(exclude_categories=["Cs"])), max_size=30).map("".join))
    def check(text):
        found, special = splitter.count(text)
        assert sum(n * k for n, k in zip(splitter.pieces(list(found)), found.values())) + special == whole(splitter, text)
    check()


@pytest.mark.parametrize("common", [200_000, 3])
def test_counts_equal_the_library(spark, splitter, monkeypatch, common):
    monkeypatch.setattr(module, "COMMON", common)
    rng = random.Random(1)
    texts = [None, "", "<|endoftext|>" * 3, "x" * 300_000, " word" * 50_000] + ["".join(rng.choices(PIECES, k=rng.randint(1, 700))) for _ in range(200)]
    rows = [(i if i % 50 else None, t, 5, "x", "y") for i, t in enumerate(texts)] + [(3, texts[3], 5, "x", "y")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_bytes int, part string, row string")
    found = token_counts(docs, splitter).collect()
    counts = [(len((t or "").encode()), whole(splitter, t)) for _, t, *_ in rows]
    wanted = [(i, b, n, n > 512) for (i, *_), (b, n) in zip(rows, counts)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, wanted))
    assert token_counts(docs.limit(0), splitter).count() == 0
