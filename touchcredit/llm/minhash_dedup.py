"""Find near-duplicate texts: MinHash with tensored banding, confirmed on full shingle sets.

Two small collections of band hashes are computed for each text. Every pair of
one from each collection is a table key, so 8 + 8 bands give 64 tables for the
minhashes of 16. The lower the similarity asked for, the more bands. Texts that share keys, directly or through others, form a
family; within a family all sets are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.common import slices, stored
from touchcredit.llm.components import connected_components
from touchcredit.llm.shingles import mix, shingle_sets

#: Minhashes of a band, and the chance that two texts just similar enough share no band of a collection.
ROWS, MISSED = 3, 0.0005
#: A family is compared in blocks of about this many texts and shingles, two blocks at a time.
BLOCK_TEXTS, BLOCK_SHINGLES = 2_000, 2_000_000
#: Bytes of text that a task turns into shingles at once; each takes about a hundred bytes of memory meanwhile.
SLICE = 1 << 18


def bands_for(percent: int) -> int:
    """Bands of each collection with which a pair at the threshold is missed as rarely as at any other."""
    similarity = min(max(percent, 1), 99) / 100
    return math.ceil(math.log(MISSED) / math.log(1 - similarity**ROWS))


def band_hashes(hashes: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
    """One row of 2 * ``count`` band hashes for each set; sets must not be empty."""
    factors = np.random.default_rng(5).integers(0, 1 << 63, 2 * count * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    bands = np.zeros((len(offsets) - 1, 2 * count), np.uint64)
    for i, factor in enumerate(factors):
        band = i // ROWS
        bands[:, band] = mix(bands[:, band] + np.minimum.reduceat(hashes * factor, offsets[:-1]) + np.uint64(i))
    return bands


def _sketches(docs: DataFrame, kind: str, count: int) -> DataFrame:
    """For each row: id, n_shingles, a 128-bit identity of its set, and its band hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            hashes, offsets = shingle_sets(batch.column("text").to_pylist())
            sizes = np.diff(offsets)
            full = np.flatnonzero(sizes)
            bounds = np.append(offsets[:-1][full], len(hashes))
            bands = np.zeros((len(sizes), 2 * count), np.int64)
            identity = np.zeros((2, len(sizes)), np.int64)
            if len(full):
                bands[full] = band_hashes(hashes, bounds, count).view(np.int64)
                identity[0][full] = np.add.reduceat(hashes, bounds[:-1]).view(np.int64)
                identity[1][full] = np.add.reduceat(mix(hashes), bounds[:-1]).view(np.int64)
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * count), pa.array(half.ravel())) for half in (bands[:, :count], bands[:, count:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), pa.array(identity[0]), pa.array(identity[1]), *lists],
                ["id", "n_shingles", "set_a", "set_b", "left", "right"],
            )

    schema = f"id {kind}, n_shingles long, set_a long, set_b long, left array<long>, right array<long>"
    return docs.mapInArrow(sketch, schema)


def table_keys(sketches: DataFrame) -> DataFrame:
    """(id, key) for every pair of a left and a right band hash.

    One list after the other becomes rows, so that a text's pairs are never held as objects together.
    """
    halves = sketches.select("id", "right", F.explode("left").alias("a")).select("id", "a", F.explode("right").alias("b"))
    return halves.select("id", F.xxhash64("a", "b").alias("key"))


def _compare(percent: int):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Link every text of the group to the smallest id of those it is connected with in the group."""
        group = group.sort_values("id", ignore_index=True)
        sizes = group["shingles"].map(len).to_numpy()
        starts = np.cumsum(sizes) - sizes
        codes = np.unique(np.concatenate(group["shingles"].to_numpy()), return_inverse=True)[1]
        found, has = np.arange(len(group)), np.zeros(codes.max() + 1, np.int64)
        for i, (start, size) in enumerate(zip(starts, sizes)):
            own = codes[start : start + size]
            has[own] = 1
            shared = np.add.reduceat(has[codes], starts)
            has[own] = 0
            linked = np.unique(found[100 * shared >= percent * (size + sizes - shared)])
            if len(linked) > 1:
                found[np.isin(found, linked)] = linked[0]
        ids = group["id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[found]})[found != np.arange(len(group))]

    return compare


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, n_shingles, component_id, kept.

    Texts are linked when their sets of distinct 5-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest id that
    links lead to, and that row is ``kept``. Texts with fewer than five words have all
    their words as one shingle. Null texts and texts without words have none and are
    linked with nothing. Ids should be unique integers; rows that share one count as one
    document. An empty table gives an empty one.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows = stored(_sketches(texts, kind, bands_for(percent)), "near_duplicates")

    # Rows with equal sets are one text from here on, whatever their number.
    same = ["set_a", "set_b", "n_shingles"]
    distinct = rows.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("id"), F.first("left").alias("left"), F.first("right").alias("right"))
    distinct = stored(distinct, "near_duplicates")
    keys = table_keys(distinct)
    shared = keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    families = connected_components(keys.join(shared.drop("last"), "key").where("id != first").select("id", "first"))
    families = families.withColumnRenamed("node", "id").withColumnRenamed("component", "family")

    members = distinct.join(families, "id").select("id", "family", "n_shingles")
    sizes = members.groupBy("family").agg(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = members.join(sizes, "family").select("id", "family", F.ceil("blocks").cast("int").alias("blocks"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            hashes, offsets = shingle_sets(batch.column("text").to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("id", "family", "blocks")] + [lists], ["id", "family", "blocks", "shingles"])

    compared = texts.join(members, "id").select("id", "family", "blocks", "text")
    compared = compared.mapInArrow(sets, f"id {kind}, family {kind}, blocks int, shingles array<long>")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.expr("filter(sequence(0, blocks - 1), b -> b != own OR blocks = 1)"))
    blocked = compared.withColumn("own", own).withColumn("other", other)
    blocked = blocked.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    links = blocked.select("id", "shingles", "family", "low", "high").groupBy("family", "low", "high").applyInPandas(_compare(percent), f"a {kind}, b {kind}")

    components = connected_components(links).withColumnRenamed("node", "id")
    resolved = distinct.join(components, "id", "left").select(*same, F.coalesce("component", "id").alias("component"))
    return (
        rows.select("id", *same)
        .join(resolved, same, "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.coalesce("component", "id").alias("component_id"),
            (F.coalesce("component", "id") == F.col("id")).alias("kept"),
        )
    )


def without_near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that ``near_duplicates`` keeps, with all their columns: one of each group."""
    gone = near_duplicates(docs, percent, id_col, text_col).where("NOT kept").select(id_col).distinct()
    return docs.join(stored(gone, "near_duplicates"), id_col, "left_anti").select(docs.columns)
