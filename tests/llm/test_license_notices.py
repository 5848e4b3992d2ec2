from __future__ import annotations

import random
import re

from tidemark.llm.license_notices import NOTICES, Notice, find, license_notices, license_report

BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def slow(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for phrase, label in BASE.items() for i in range(len(words)) if words[i:i + len(p := phrase.split())] == p]
    return len(words), sorted(places)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_exact_places_equal_word_by_word_search():
    rng = random.Random(4)
    pieces = ["mit", "MIT", "license", "License,", "licenses", "general", "public", "é", "Apache", "\n", "permit", "x-mit", "License", "İ", "mit license"]
    for text in [None, "", "MIT License", "mit_license mit license", *[" ".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(1500)]]:
        n, found = find(text)
        assert (n, sorted((f["word"], f["label"]) for f in found if f["phrase"] in BASE and not f["errors"])) == slow(text), text


def test_misspelt_notices_within_bounds_only():
    assert [(f["label"], f["errors"], f["word"], f["words"]) for f in find("the Apche License, v2")[1]] == [("apache", 1, 1, 2)]
    assert find("the Apch Licence")[1] == []
    rng = random.Random(1)
    notice = Notice("general public license", "gpl", 2)
    for _ in range(400):
        text = list(notice.phrase)
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(text))
            text[at:at + rng.randint(0, 1)] = rng.choice(["", "q", "zz", "e"])
        text = " ".join("".join(text).split())
        found = find(f"some {text} here", (notice,))[1]
        # A window can begin or end at other words, so edits to the phrase alone give the most it may need.
        assert bool(found) >= (edits(text, notice.phrase) <= 2), text
        assert all(f["errors"] <= 2 for f in found)


def test_report(spark):
    rows = [(1, "MIT License. Then the mit license, the Apche License", "x", 0), (2, None, "y", 0), (3, "GNU general public license " * 5000, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, labels string, id int")
    got = {r.id: r for r in license_report(license_notices(docs), BASE).collect()}
    assert tuple(got[1])[1:] == (9, 2, 0, 4, "mit", "apache,mit", 1.0)
    assert tuple(got[2])[1:] == (0, 0, None, None, "", "", 0.0)
    assert tuple(got[3])[1:] == (20000, 5000, 1, 19997, "gpl", "gpl", 1.0)
    assert license_notices(docs.limit(0)).count() == 0
    assert all(n.phrase == n.phrase.lower() for n in NOTICES)
