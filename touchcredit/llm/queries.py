"""The corpus operators applied to the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from touchcredit.llm import (
    byte_bpe,
    minhash_dedup,
    mixing,
    personal_data,
    quality_rules,
    ranked_search,
    sharding,
    suffix_dedup,
    token_counts,
    toxicity,
    vector_dedup,
    vector_search,
)
from touchcredit.llm.common import table


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes."""
    return sharding.shard_documents(table(spark, folder, "documents"), shards=16)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of one and a half times the corpus takes each document, sources weighted 5, 2 and 1 in turn."""
    mix = mixing.mix_sources(table(spark, folder, "documents"), weights=(5, 2, 1), budget_share=1.5)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the word-level vocabulary, and which exceed a context of 2,048."""
    return token_counts.count_tokens(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), limit=2048)


def byte_level_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return byte_bpe.round_trip_digest(table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, from rules learned on the labelled documents that are not held out."""
    scored = quality_rules.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"), threshold=0.3)
    return scored.select("doc_id", "held_out", "score", "predicted")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learned on the labelled documents that are not held out."""
    return toxicity.score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"), threshold=0.5)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, and the one that stays."""
    return minhash_dedup.near_duplicates(table(spark, folder, "documents"), percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when 50 bytes that an earlier document has are removed, and a digest of the rest."""
    return suffix_dedup.repeat_digest(table(spark, folder, "documents"), length=50)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with one label and a cosine of at least 0.93."""
    return vector_dedup.near_duplicate_vectors(table(spark, folder, "embeddings"), threshold=0.93)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one, among all."""
    rows = table(spark, folder, "embeddings")
    return vector_search.nearest_neighbours(rows, rows.where("vec_id % 100 = 0"), k=10)


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark passage."""
    return ranked_search.ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=10)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, with the terms that the corpus shows to reveal it."""
    return personal_data.span_digest(personal_data.personal_data(table(spark, folder, "documents")))
