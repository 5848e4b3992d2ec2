from __future__ import annotations

import random

from tidemark.llm.toxicity import Ftrl, fit_on_documents, toxicity_scores, without_toxic

SCHEMA = "doc_id long, text string, score int, id string"


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(1500):
        text = rng.choices(words, k=rng.randint(5, 200))
        if i % 5 == 0:  # made-up insults, alone and as a pair of harmless words
            text[rng.randrange(len(text) - 1):][:2] = []
            at = rng.randrange(len(text) - 1)
            text[at:at + 2] = rng.choice([["Vilekin!", "x"], ["dreckl", "y"], ["word1", "word2"]])
        rows.append((i, " ".join(text), 7, "x"))
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1000)] + [(1, None), (None, 1), (2, 9)], "id long, label int")
    model = fit_on_documents(docs.selectExpr("doc_id as id", "text"), labels, Ftrl(epochs=6))
    assert 0 < len(model.buckets) < 3000
    scores = {r.id: r for r in toxicity_scores(docs, model).collect()}
    right = sum(scores[i].predicted == (i % 5 == 0) for i in range(1000, 1500))
    assert right >= 0.95 * 500
    assert sum(scores[i].predicted for i in range(1000, 1500) if i % 5) <= 4
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in scores.items() if not r.predicted}
    odd = spark.createDataFrame([(1, None, 1, ""), (2, "", 1, ""), (3, "Vilekin " * 200_000, 1, ""), (None, "a", None, None)], SCHEMA)
    found = {r.id: r.score for r in toxicity_scores(odd, model).collect()}
    assert found[1] == found[2] < 0.5 and all(0 <= s <= 1 for s in found.values())


def test_without_labels_every_text_scores_a_half(spark):
    docs = spark.createDataFrame([(1, "a")], "id long, text string")
    model = fit_on_documents(docs, spark.createDataFrame([], "id long, label int"))
    assert [r.score for r in toxicity_scores(docs, model, "id").collect()] == [0.5]
    assert without_toxic(docs, model).count() == 1
    assert toxicity_scores(docs.limit(0), model, "id").count() == 0
