"""Token counts of texts from the pieces of each distinct pre-token, counted once."""

from __future__ import annotations

import os
from collections import Counter
from functools import cached_property

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.batches import map_slices
from tidemark.llm.byte_bpe import SPLIT
from tidemark.session import stored

#: At most so many pre-tokens, of at most so many bytes, are looked up inside the tasks; all others are joined by shuffle.
COMMON, COMMON_BYTES = 200_000, 32
#: Texts that decide which pre-tokens are common.  They change no result: only where a pre-token is looked up.
TRIAL_TEXTS = 20_000


class PreTokenizer:
    """Splits texts as one tokenizer file of the ``tokenizers`` library does, and counts the pieces of each part."""

    #: Texts of these characters are split alike by every Unicode version: Latin, Greek, Cyrillic, punctuation, kana, Han, Hangul, emoji.
    settled = regex.compile(r"[\u0000-\u052F\u2010-\u2027\u3041-\u3096\u30A1-\u30FA\u4E00-\u9FA5\uAC00-\uD7A3\U0001F300-\U0001F64F]*")

    def __init__(self, spec: str) -> None:
        self.spec = spec

    def __reduce__(self):
        return PreTokenizer, (self.spec,)

    @cached_property
    def library(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        tokenizer = Tokenizer.from_str(self.spec)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def special(self) -> regex.Pattern | None:
        """Strings that are one token wherever they stand in a text."""
        added = self.library.get_added_tokens_decoder().values()
        if self.library.normalizer or any(t.lstrip or t.rstrip or t.single_word for t in added):
            raise ValueError("tokenizers that normalise texts or trim around added tokens are not supported")
        names = sorted((t.content for t in added), key=len, reverse=True)
        return regex.compile("|".join(map(regex.escape, names))) if names else None

    @cached_property
    def pattern(self) -> regex.Pattern | None:
        """The split pattern, where the file names the standard byte-level one."""
        kind = self.library.pre_tokenizer
        plain = type(kind).__name__ == "ByteLevel" and kind.use_regex and not kind.add_prefix_space
        return regex.compile(SPLIT) if plain else None

    def count(self, text: str) -> tuple[Counter, int]:
        """How often each pre-token stands in ``text``, and the number of special tokens."""
        parts = self.special.split(text) if self.special else [text]
        found: Counter = Counter()
        for part in parts:
            if self.pattern and self.settled.fullmatch(part):
                found.update(self.pattern.findall(part))
            else:
                found.update(part[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(part))
        return found, len(parts) - 1

    def pieces(self, parts: list[str]) -> list[int]:
        return [len(e) for e in self.library.encode_batch_fast(parts, add_special_tokens=False)]


def read_pre_tokenizer(path: str) -> PreTokenizer:
    """The splitter of a tokenizer file in JSON form."""
    with open(path, encoding="utf-8") as file:
        return PreTokenizer(file.read())


def token_counts(docs: DataFrame, splitter: PreTokenizer, limit: int = 512, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every whole text.

    Texts become frequencies of pre-tokens.  Each distinct pre-token is encoded once, and its number of pieces is joined to
    the frequencies and summed.  The most common ones are encoded first and looked up where the texts are split, so the
    shuffled join sees no pre-token that makes up a large share.

    A null or empty text has no tokens.  Special strings inside a text count
    as one token each.  Rows with null or repeated ids each get their own row.
    """
    text = F.col(text_col).cast("string")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), text.alias("text"))
    used = stored(_frequencies(texts, splitter, _common(texts, splitter)), "pre-tokens")
    rare = used.select("row", F.explode(F.arrays_zip("part", "times")).alias("p")).select("row", "p.part", "p.times")
    pieces = stored(_pieces(rare.select("part").distinct(), splitter), "pieces")
    summed = rare.join(pieces, "part").groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("more"))
    tokens = F.col("known") + F.coalesce("more", F.lit(0))
    return used.join(summed, "row", "left").select("id", "n_bytes", tokens.alias("n_tokens"), (tokens > limit).alias("over_limit"))


def _common(texts: DataFrame, splitter: PreTokenizer) -> dict[str, int]:
    """The pieces of the pre-tokens that stand most often in some of the texts."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: Counter = Counter()
        for text in batch["text"].to_pylist():
            found.update(splitter.count(text or "")[0])
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["part", "times"])
    rows = texts.count()
    some = texts.sample(min(1.0, TRIAL_TEXTS / rows), seed=0) if rows else texts
    counts = map_slices(some.select("text"), work, "part string, times long", rows=2048).groupBy("part").agg(F.sum("times").alias("times"))
    often = counts.filter((F.octet_length("part") <= COMMON_BYTES) & (F.col("times") > 5)).orderBy(F.desc("times"), "part").limit(COMMON)
    return {r.part: r.pieces for r in _pieces(often.select("part"), splitter).toLocalIterator()}


def _frequencies(texts: DataFrame, splitter: PreTokenizer, common: dict[str, int]) -> DataFrame:
    """For each text the tokens of its special strings and common pre-tokens, and how often each other pre-token stands in it."""
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        known, part, times, pieces = [], [], [], shared.value
        for text in batch["text"].to_pylist():
            found, tokens = splitter.count(text or "")
            rest = {}
            for p, n in found.items():
                if p in pieces:
                    tokens += n * pieces[p]
                else:
                    rest[p] = n
            known.append(tokens)
            part.append(list(rest))
            times.append(list(rest.values()))
        return pa.RecordBatch.from_arrays([
            batch["row"], batch["id"], batch["n_bytes"], pa.array(known, pa.int64()), pa.array(part, pa.list_(pa.string())), pa.array(times, pa.list_(pa.int32())),
        ], ["row", "id", "n_bytes", "known", "part", "times"])
    return map_slices(texts, work, "row long, id long, n_bytes long, known long, part array<string>, times array<int>")


def _pieces(parts: DataFrame, splitter: PreTokenizer) -> DataFrame:
    """Adds to each distinct pre-token its number of pieces."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch["part"], pa.array(splitter.pieces(batch["part"].to_pylist()), pa.int64())], ["part", "pieces"])
    return map_slices(parts, work, "part string, pieces long", rows=4096)
