"""Prepare a corpus for training: filter, deduplicate, mix and encode.

``STAGES`` lists the stages in order. Each is a function of (spark, docs,
folder) that works on all documents the stage before it kept; ``folder`` holds
the labels that the quality classifier learns from. All stages but the last
return the columns of ``documents``. ``run`` applies them to the documents of a
data folder and stores every stage's result as Parquet under the session's
shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm import byte_bpe, minhash_dedup, mixing, quality_rules, suffix_dedup
from touchcredit.llm.common import stored, table
from touchcredit.llm.queries import vocabulary


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the rule ensemble does not reject."""
    return quality_rules.good_documents(docs, table(spark, folder, "labels"), threshold=0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return minhash_dedup.without_near_duplicates(docs, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 50 bytes and more that an earlier one has."""
    return suffix_dedup.remove_repeats(docs, length=50).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of all sources in the mix's proportions; those that it takes twice appear twice."""
    return mixing.mixed_documents(docs, weights=(5, 2, 1), budget_share=1.5)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the bytes at which each token ends."""
    return byte_bpe.encode_documents(docs, vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline/" + name.replace(" ", "_"))
    return docs
