from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tidemark.llm import collocations as module
from tidemark.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, a string, piece int"


def expected(rows, least: int, longest: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and f[p[i:j]] <= a}
        found = []
        for p, a in often.items():
            score, _, l, r = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in inside:
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def texts():
    rng = random.Random(5)
    words = ["a", "b", "New", "york", "é", "𝕏", "ｗ", "of", "the", "\x0bc", "\xa0"]
    out = []
    for i in range(300):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ", of the city "]) for _ in range(rng.randint(0, 40)))
        out.append((i, text, rng.choice(["en", "en", "en", "fr", None]), "x", "y", 3))
    return out + out[:40] + [(None, None, "en", None, None, None), (7, "", "xx", "", "", 0), (8, "of the " * 3000, "en", "", "", 0)]


@pytest.mark.parametrize("broadcast", [64 << 20, -1])
def test_equals_brute_force(spark, monkeypatch, broadcast):
    monkeypatch.setattr(module, "BROADCAST_BYTES", broadcast)
    rows = texts()
    found = collocations(spark.createDataFrame(rows, SCHEMA), min_count=6, top=70)
    assert sorted(map(tuple, found.collect())) == expected(rows, 6, 5, 70)


def test_empty_table_and_rare_words(spark):
    docs = spark.createDataFrame([(1, "a b c", "en", "", "", 0)], SCHEMA)
    assert collocations(docs.limit(0)).count() == collocations(docs).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    many = 10 ** 13 + 7
    phrases = spark.createDataFrame([("en", ["a"], many), ("en", ["b"], many + 1), ("en", ["a", "b"], many - 5)], "lang string, words array<string>, a long")
    totals = spark.createDataFrame([("en", 10 ** 15 + 1)], "lang string, n long")
    row = module._scores(phrases, totals).first()
    assert row.score == 1000 * (many - 5) * (10 ** 15 + 1) // (many * (many + 1))


def test_pieces_are_dealt_out_before_they_become_rows_of_words(spark, monkeypatch):
    plans, save = {}, module._Relations.save

    def noted(self, relation, table, position):
        plans[table] = relation._jdf.queryExecution().optimizedPlan().toString()
        return save(self, relation, table, position)
    monkeypatch.setattr(module._Relations, "save", noted)
    collocations(spark.createDataFrame([(1, "a b c. d", "en", "", "", 0)] * 3, SCHEMA), min_count=2).collect()
    assert plans["words"].count("RepartitionByExpression") == 1
    assert plans["words"].index("Generate posexplode") < plans["words"].index("RepartitionByExpression")
