"""Short license notices in texts, also misspelt ones: exact seeds first, then bounded-error matching."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_slices

#: Bytes of words: digits, letters in lower case, and everything from 0x80 on.  The rest is a gap.
WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


@dataclass(frozen=True)
class Notice:
    """A phrase of lower-case words, the license it names, and the edits (in UTF-8 bytes) it may have."""
    phrase: str
    label: str
    errors: int

    @cached_property
    def seeds(self) -> list[tuple[int, bytes]]:
        """The phrase in ``errors + 1`` pieces with their offsets: so many edits leave one of them untouched."""
        text, n = self.phrase.encode(), self.errors + 1
        edges = [len(text) * i // n for i in range(n + 1)]
        return [(a, text[a:b]) for a, b in zip(edges, edges[1:])]

    @cached_property
    def near(self):
        phrase = regex.escape(self.phrase.encode(), literal_spaces=True)
        return regex.compile(rb"(?b)(?<= )(?:" + phrase + rb"){e<=%d}(?= )" % self.errors)


NOTICES = (
    Notice("mit license", "mit", 1),
    Notice("apache license", "apache", 1),
    Notice("general public license", "gpl", 2),
    Notice("lesser general public license", "lgpl", 2),
    Notice("mozilla public license", "mpl", 2),
    Notice("licensed under cc by nc", "cc-by-nc", 2),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 4),
    Notice("redistribution and use in source and binary forms with or without modification", "bsd", 4),
)


def find(text: str | None, notices: tuple[Notice, ...] = NOTICES) -> tuple[int, list[dict]]:
    """Number of words, and every place of a notice: its label and phrase, first word, words and edits.

    Words are runs of digits, letters and non-ASCII characters; only A-Z are lower-cased.  A notice starts and
    ends at words.  Places that overlap under the same notice are one, the one with the fewest edits.
    """
    words = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()
    line = b" " + b" ".join(words) + b" "
    found = []
    for notice in notices:
        size, k = len(notice.phrase.encode()), notice.errors
        phrase = notice.phrase.encode()
        places: set[tuple[int, int, int]] = set()
        for offset, seed in notice.seeds:
            at = line.find(seed)
            while at >= 0:
                start = at - offset
                if start > 0 and line.startswith(phrase, start) and line[start - 1] == line[start + size] == 32:
                    places.add((0, start, start + size))
                elif k and (m := notice.near.search(line, max(0, start - k - 1), min(len(line), start + size + k + 1))):
                    places.add((sum(m.fuzzy_counts), m.start(), m.end()))
                at = line.find(seed, at + 1)
        taken: list[tuple[int, int]] = []
        exact = [p for p in places if not p[0]]
        near = sorted(p for p in places if p[0])
        ends = sorted((s, e) for _, s, e in exact)
        kept = exact + _apart(near, ends)
        found += [(notice, errors, s, e) for errors, s, e in kept]
    if not found:
        return len(words), []
    # Every place starts and ends beside a gap, so the gaps before it tell its words.
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    first = np.searchsorted(gaps, [s for _, _, s, _ in found]).tolist()
    after = np.searchsorted(gaps, [e for _, _, _, e in found]).tolist()
    return len(words), [{"label": notice.label, "phrase": notice.phrase, "word": a - 1, "errors": errors, "words": b - a + 1}
                        for (notice, errors, _, _), a, b in zip(found, first, after)]


def _apart(near: list[tuple[int, int, int]], ends: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """The inexact places that overlap neither an exact nor a better one; ``ends`` is sorted and gains them."""
    from bisect import bisect_left, insort
    kept = []
    for errors, s, e in near:
        i = bisect_left(ends, (s, e))
        if (i == len(ends) or ends[i][0] >= e) and (i == 0 or ends[i - 1][1] <= s):
            insort(ends, (s, e))
            kept.append((errors, s, e))
    return kept


def license_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words`` and ``notices`` (label, phrase, first word from 0, words, errors) of every whole text.

    Null and empty texts have no words and no notices.
    """
    place = pa.struct([("label", pa.string()), ("phrase", pa.string()), ("word", pa.int64()), ("words", pa.int64()), ("errors", pa.int32())])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, found = zip(*(find(t, notices) for t in batch.column(1).to_pylist())) if batch.num_rows else ((), ())
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(place))], ["id", "n_words", "notices"])
    return map_slices(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string")), work,
                      "id long, n_words long, notices array<struct<label:string,phrase:string,word:long,words:long,errors:int>>")


def license_report(found: DataFrame, base: dict[str, str]) -> DataFrame:
    """Summarise notices per document, apart for the exact places of the ``base`` phrases (phrase to label).

    ``score`` is 1 with an exact notice, less by the share of edited characters otherwise, 0 without any.
    """
    exact = F.filter("notices", lambda n: (n["errors"] == 0) & n["phrase"].isin(*base))
    places = F.transform(exact, lambda n: n["word"])
    labels = lambda of: F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda n: n["label"]))), ",")
    likeness = F.transform("notices", lambda n: 1 - n["errors"] / F.length(n["phrase"]))
    return found.select("id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(places).alias("first_word"),
                        F.array_max(places).alias("last_word"), labels(exact).alias("base_labels"), labels("notices").alias("labels"),
                        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"))
