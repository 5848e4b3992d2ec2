"""Jobs over the text tables under ``root``: each runs one operator on its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (byte_bpe, collocations, embedding_groups, html_text, license_notices, mixing, nearest, simhash,
                          token_counts, toxicity, whitening)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, root: str) -> toxicity.Model:
    """Learn from the labelled documents that are not held out."""
    labels = read(spark, root, "labels").filter(~held_out()).select(F.col("doc_id").cast("long").alias("id"), F.col("toxic").alias("label"))
    docs = read(spark, root, "documents").select(F.col("doc_id").cast("long").alias("id"), "text")
    return toxicity.fit_on_documents(docs, labels)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity by a model learned from the labels of the others folds."""
    scores = toxicity.toxicity_scores(read(spark, root, "documents"), toxicity_model(spark, root))
    return scores.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score", "predicted")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with the byte-level BPE ranks in ``TOKENIZER_DIR`` and decode it again."""
    codec = byte_bpe.read_codec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.token_digests(read(spark, root, "documents"), codec).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources at weights 1, 2, 3 takes of every document."""
    return mixing.mix_sources(read(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and group near duplicates."""
    return simhash.simhash_components(read(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def article_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(read(spark, root, "pages")).withColumnRenamed("id", "page_id")


def duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.95; the smallest id of each group is kept."""
    groups = embedding_groups.near_vectors(read(spark, root, "embeddings"))
    return groups.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document, with the exact places of the three most common names."""
    base = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    found = license_notices.license_notices(read(spark, root, "documents"))
    return license_notices.license_report(found, base).withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all embeddings, by inner product, for every twentieth id."""
    return nearest.nearest(read(spark, root, "embeddings"), F.col("id") % 20 == 0).withColumnRenamed("id", "vec_id")


def frequent_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in the documents of each language."""
    return collocations.collocations(read(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document in bytes and in tokens of the tokenizer in ``TOKENIZER_DIR``; over 512 tokens it needs cutting."""
    splitter = token_counts.read_pre_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_counts.token_counts(read(spark, root, "documents"), splitter).withColumnRenamed("id", "doc_id")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their first 32 principal components, at equal variance."""
    return whitening.whitened_vectors(read(spark, root, "embeddings")).withColumnRenamed("id", "vec_id")
