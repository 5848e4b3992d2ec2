"""From raw documents to token counts: drop toxic texts and near duplicates, mix the sources, encode.

Each stage takes the documents its predecessor kept and returns documents
again, except the last, which returns their token digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import byte_bpe, jobs, mixing, simhash, toxicity
from tidemark.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity model scores 0.5 or more."""
    return toxicity.without_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id, or any if none has an id.

    Ids can be null or repeated, so rows are told apart by a key of their own.  It
    depends on how the table is read, so it is stored with the documents.
    """
    keyed = stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-documents")
    groups = simhash.simhash_components(keyed.select("key", "row.text"), "key", shingle=3, max_bits=3)
    ids = keyed.select(F.col("key").alias("id"), F.col("row.doc_id").alias("doc_id"))
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "id").alias("first"))
    kept = groups.join(ids, "id").groupBy("component_id").agg(first.alias("first")).select("first.id")
    return keyed.join(kept, keyed["key"] == kept["id"], "left_semi").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come to their target sizes."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document in the mix."""
    codec = byte_bpe.read_codec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.token_digests(docs, codec).select(F.col("id").alias("doc_id"), "n_tokens", "ids_sha256", "decoded_sha256")


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_copies), ("source mix", mix_sources), ("tokens", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table, each on the stored result of the one before."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
