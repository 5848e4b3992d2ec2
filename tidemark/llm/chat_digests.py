"""Read formatted conversations back and digest what they hold, to check that nothing was lost."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.chat_template import TURN, unescape

SCHEMA = "id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digest conversations formatted with the default template, from their text alone.

    ``turns_sha256`` is of role, newline, text, newline of every turn,
    ``loss_sha256`` of the learned texts; both of the unescaped texts.  Needs the row order that
    ``format_conversations`` returns; text that isn't a turn is an error.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (row for b in batches for i in range(b.num_rows) for row in zip(*(c.to_pylist() for c in b.slice(i, 1).columns)))
        found = []
        for conversation, own in groupby(parts, key=lambda row: row[0]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            count = loss_chars = chars = 0
            rest = ""
            for _, _, text, learned in own:
                chars += len(text)
                for span in learned:
                    said = unescape(text[span["start"]:span["end"]])
                    loss_chars += len(said)
                    loss.update(said.encode("utf-8", "replace"))
                rest, at = rest + text, 0
                while turn := TURN.match(rest, at):
                    turns.update(f"{unescape(turn[1])}\n{unescape(turn[2])}\n".encode("utf-8", "replace"))
                    count, at = count + 1, turn.end()
                rest = rest[at:]
            if rest:
                raise ValueError(f"conversation {conversation} holds text outside its turns: {rest[:80]!r}")
            found.append((conversation, count, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
            if len(found) == 1000:
                yield _batch(found)
                found = []
        yield _batch(found)
    return formatted.mapInArrow(run, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in SCHEMA.split(", ")])
