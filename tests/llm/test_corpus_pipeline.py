from __future__ import annotations

from corpus_pipeline import drop_near_copies


def test_one_document_of_each_group_stays(spark):
    # Made-up documents: null ids, one id on several texts, and rows repeated exactly.
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in "abcde"]
    rows = [(None, texts[0], "x"), (None, texts[1], "x"), (None, texts[1], "x"), (7, texts[2], "x"), (7, texts[2], "x"),
            (7, texts[3], "x"), (None, texts[4], "x"), (9, texts[4], "y"), (8, texts[4], "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    kept = drop_near_copies(spark, docs, "")
    assert kept.schema == docs.schema
    got = sorted(map(tuple, kept.collect()), key=lambda r: r[1])
    assert got == [(None, texts[0], "x"), (None, texts[1], "x"), (7, texts[2], "x"), (7, texts[3], "x"), (8, texts[4], "z")]
    assert drop_near_copies(spark, docs.limit(0), "").count() == 0
