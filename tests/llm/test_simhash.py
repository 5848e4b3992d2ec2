from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash

from tidemark.llm.components import connected_components
from tidemark.llm.simhash import fingerprint, index_links, simhash_components


def slow_fingerprint(text, k=3):
    table = {i: i + 32 for i in range(65, 91)}
    words = [w for w in "".join(chr(table.get(ord(c), ord(c))) if c not in "\t\n\x0b\x0c\r" else " " for c in text or "").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(values):
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i in range(len(values)):
            for j in range(i):
                if (values[i] ^ values[j]).bit_count() <= 3 and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_fingerprint_equals_bit_by_bit_count():
    texts = [None, "", " \n\t", "One", "a B", "É é x Y", "the cat sat on the mat " * 50, "x " * 40000, "a b c d e"]
    for t in texts:
        assert fingerprint(t) % 2**64 == slow_fingerprint(t), t


def test_index_links_connect_exactly_what_brute_force_links():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 12, dtype=np.uint64)
    near = [b ^ np.uint64(sum(1 << int(k) for k in rng.choice(64, rng.integers(0, 6), replace=False)))
            for b in base for _ in range(25)]
    values = np.unique(np.array([*near, 0, 1, 2**64 - 1], dtype=np.uint64))
    group = rng.integers(0, 2, len(values))
    a, b = index_links(group, values, 3)
    place = {int(v): i for i, v in enumerate(values)}
    for g in (0, 1):
        mine = [int(v) for v in values[group == g]]
        expected = slow_components(mine)
        root = {v: v for v in mine}
        pairs = [(int(x), int(y)) for x, y in zip(a, b) if group[place[int(x)]] == g]
        assert all((x ^ y).bit_count() >= 1 and root.get(x) is not None and root.get(y) is not None for x, y in pairs)
        def find(v):
            while root[v] != v:
                v = root[v]
            return v
        for x, y in pairs:
            root[find(x)] = find(y)
        got = [find(v) for v in mine]
        assert len(set(zip(expected, got))) == len(set(expected)) == len(set(got))
        assert len(pairs) == len(mine) - len(set(expected))


def test_components_of_chains_stars_and_odd_rows(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(8, 60)]
    links = spark.createDataFrame([*chain, *star, (3, 3), (None, 4), (61, 7), (7, 61)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 60)}, 61: 7}
    assert connected_components(links.limit(0)).count() == 0


def test_documents_group_as_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    vocab = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, "One"), (3, "one")]
    for k in range(12):
        words = list(rng.choice(vocab, 150))
        for j in range(6):
            edited = words.copy()
            for at in rng.integers(0, 150, j // 2):
                edited[at] = "changed"
            rows.append((len(rows), " ".join(edited)))
    # Extra columns that carry the names of results must not disturb them.
    docs = pd.DataFrame([(i, t, "x", 5) for i, t in rows], columns=["doc_id", "text", "fingerprint", "component_id"])
    monkeypatch.setattr("tidemark.llm.simhash.GROUP_ROWS", 3)
    got = simhash_components(spark.createDataFrame(docs, "doc_id long, text string, fingerprint string, component_id int"))
    got = {r.id: r for r in got.collect()}
    prints = [slow_fingerprint(t) for _, t in rows]
    expected = slow_components(prints)
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {
        i: (f"{p:016x}", expected[i]) for i, p in enumerate(prints)}
    assert simhash_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
