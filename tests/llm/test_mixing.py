from __future__ import annotations

import re

import pandas as pd

from tidemark.llm.mixing import mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string, size int, target string"


def water_fill(sizes: list[int], weights: list[float], limit: float) -> list[float]:
    """Clamp and reshare until nothing is above its limit."""
    target, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while open_:
        share = left / sum(weights[i] for i in open_)
        over = {i for i in open_ if share * weights[i] > limit * sizes[i]}
        for i in over or open_:
            target[i] = limit * sizes[i] if over else share * weights[i]
        if not over:
            break
        left -= sum(target[i] for i in over)
        open_ -= over
    return target


def rows():
    out = []
    for k, (source, n) in enumerate([("b", 400), ("a", 40), (None, 7), ("é", 3), ("empty", 2), ("c", 90)]):
        out += [(1000 * k + i, None if source == "empty" else " word\x0b" * (i % 9) + "x y", source) for i in range(n)]
    return [(i, t, s, 9, "extra") for i, t, s in out]


def test_targets_and_taken_words(spark):
    data = rows()
    got = pd.DataFrame([r.asDict() for r in mix_sources(spark.createDataFrame(data, SCHEMA)).collect()]).set_index("id")
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in data}
    assert got["size"].to_dict() == size
    names = sorted({r[2] for r in data if r[2]}) + [None]
    total = [sum(size[i] for i, _, s, *_ in data if s == name) for name in names]
    expected = water_fill(total, [1 + i % 3 for i in range(len(names))], 3)
    for name, all_words, target in zip(names, total, expected):
        mine = got.loc[[i for i, _, s, *_ in data if s == name]]
        assert (mine["source_size"] == all_words).all()
        assert (abs(mine["target"] - target) < 1e-6).all()
        assert abs(mine["taken"].sum() - target) <= max(size.values()) / 2
    assert (got["taken"] <= 3 * got["size"]).all()


def test_mixed_documents_repeat_rows_as_planned(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    copies = {r.id: r.copies for r in mix_sources(docs).collect() if r.copies}
    mixed = mixed_documents(docs.repartition(5))
    assert mixed.columns == docs.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == copies


def test_odd_tables(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    one = mix_sources(spark.createDataFrame([(1, "a b", None, 0, "")] * 2 + [(None, None, None, None, None)], SCHEMA)).collect()
    assert sorted((r.size, r.taken, r.target) for r in one) == [(0, 0, 4.0), (2, 2, 4.0), (2, 2, 4.0)]
