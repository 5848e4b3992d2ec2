"""Byte-level BPE over whole texts: encodings of halves joined up a tree, and back."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are cut before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A place where no piece of the split pattern can reach across: ASCII white space after something else.
SEAM = re.compile(r"(?<=\S)[\t-\r ]")


class TreeCodec:
    """Encodes and decodes by the merge ranks of one vocabulary file, without special tokens.

    Encodings form a monoid: the ids of a text are those of its halves,
    joined.  A join re-encodes a window around the boundary.  The window grows on
    either side until it ends where white space follows something
    else.  No piece of the split pattern spans such a seam or looks past it, so the
    tokens outside the window are those of the whole text.  Where there is no
    seam, the window grows to the end of its half.
    """

    def __init__(self, lines: list[bytes], leaf: int = 2048, window: int = 32) -> None:
        self.lines, self.leaf, self.window = lines, leaf, window

    def __reduce__(self):
        return TreeCodec, (self.lines, self.leaf, self.window)

    @cached_property
    def base(self) -> tiktoken.Encoding:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, self.lines) if a}
        return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def parts(self) -> dict[int, bytes]:
        return {int(b): base64.b64decode(a) for a, b in map(bytes.split, self.lines)}

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf:
            return self.base.encode_ordinary(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int, left: list[int], right: list[int]) -> list[int]:
        """Ids of ``text[start:end]`` from those of its two halves."""
        width, low, high = self.window, start, end
        while middle - width > start:
            seams = [m.start() for m in SEAM.finditer(text, middle - width, middle)]
            if seams:
                low = seams[-1]
                break
            width *= 2
        width = self.window
        while True:
            seam = SEAM.search(text, middle + 1, min(end, middle + width))
            if seam or middle + width >= end:
                high = seam.start() if seam else end
                break
            width *= 2
        kept = self._drop(reversed(left), text[low:middle])
        gone = self._drop(iter(right), text[middle:high])
        return left[:len(left) - kept] + self.base.encode_ordinary(text[low:high]) + right[gone:]

    def _drop(self, ids: Iterator[int], covered: str) -> int:
        """Number of ids, from the boundary outwards, that make up ``covered``."""
        size, count = len(covered.encode()), 0
        while size > 0:
            size -= len(self.parts[next(ids)])
            count += 1
        return count

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of the ids: those of either half, concatenated up the tree."""
        if len(ids) <= self.leaf:
            return b"".join(map(self.parts.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def read_codec(rank_file: str, **settings: int) -> TreeCodec:
    """The codec of a rank file: one base64 token and its rank a line."""
    with open(rank_file, "rb") as file:
        return TreeCodec(file.read().splitlines(), **settings)


def encode_texts(docs: DataFrame, codec: TreeCodec, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``ids`` (token ids, array of int) of every whole text; a null text has none."""
    return _mapped(docs, codec, id_col, text_col, "id long, ids array<int>",
                   lambda ids: [pa.array(ids, pa.list_(pa.int32()))])


def decode_ids(tokens: DataFrame, codec: TreeCodec) -> DataFrame:
    """``id`` and ``data`` (the bytes that ``ids`` stand for) of every row; null ids give none."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                yield pa.RecordBatch.from_arrays([part["id"], pa.array([codec.decode(x or []) for x in part["ids"].to_pylist()], pa.binary())], ["id", "data"])
    return tokens.select(F.col("id").cast("long"), "ids").mapInArrow(run, "id long, data binary")


def token_digests(docs: DataFrame, codec: TreeCodec, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Round trip of every whole text: ``id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    The first digest is of the decimal ids joined by one space, the second of
    the bytes decoded from the ids.  Each text is encoded and decoded in one pass,
    so its ids never leave the task.
    """
    sha = lambda data: hashlib.sha256(data).hexdigest()

    def digest(ids: list[list[int]]) -> list[pa.Array]:
        return [pa.array([len(x) for x in ids], pa.int64()), pa.array([sha(" ".join(map(str, x)).encode()) for x in ids], pa.string()),
                pa.array([sha(codec.decode(x)) for x in ids], pa.string())]
    return _mapped(docs, codec, id_col, text_col, "id long, n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _mapped(docs: DataFrame, codec: TreeCodec, id_col: str, text_col: str, schema: str, columns) -> DataFrame:
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                ids = [codec.encode(t or "") for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns(ids)], names)
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string")).mapInArrow(run, schema)
