"""Find near-duplicate vectors with one-bit codes and exact recomputation.

Each unit vector is rotated at random and reduced to the signs of its
components. The inner product of that code with its own vector is stored:
dividing by it makes the inner product of the code with any other vector an
unbiased estimate of the true one, with a known spread. Pairs whose estimate
is too low for the threshold beyond chance are dropped; the others are
computed exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.common import stored
from touchcredit.llm.components import connected_components
from touchcredit.llm.vectors import matrix, usable_vectors

#: Vectors of a block; every two blocks with one label are compared in a task of their own.
BLOCK = 4_096
#: Standard deviations of the estimate that a pair may lack and still be computed exactly.
CONFIDENCE = 7.0


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same for each size."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def codes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signs of each rotated unit vector as a vector of length one, and its inner product with the vector."""
    signs = np.where(rotated >= 0, 1.0, -1.0) / np.sqrt(rotated.shape[1])
    return signs, (signs * rotated).sum(1)


def may_link(rotated: np.ndarray, signs: np.ndarray, factors: np.ndarray, threshold: float) -> np.ndarray:
    """For each vector (row) and code (column): can the inner product reach the threshold?"""
    estimate = (rotated @ signs.T) / factors
    spread = np.sqrt((1 - np.minimum(factors, 1) ** 2) * max(0.0, 1 - threshold**2) / max(1, rotated.shape[1] - 1)) / factors
    return estimate >= threshold - CONFIDENCE * spread - 1e-9


def _link(threshold: float):
    def link(group: pd.DataFrame) -> pd.DataFrame:
        """How many vectors each one is linked with, and the smallest id it is connected with here."""
        group = group.sort_values("id", ignore_index=True)
        low, high = int(group["low"][0]), int(group["high"][0])
        raw = matrix(group["vector"])
        units = raw / np.linalg.norm(raw, axis=1, keepdims=True)
        rotated = units @ rotation(units.shape[1])
        block, copies = group["block"].to_numpy(), group["copies"].to_numpy()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        signs, factors = codes(rotated[right])
        links, found = np.zeros(len(group), np.int64), np.arange(len(group))
        for rows in np.array_split(left, len(left) // 256 + 1):
            a, b = np.nonzero(may_link(rotated[rows], signs, factors, threshold))
            a, b = rows[a], right[b]
            near = np.concatenate([np.zeros(0, bool), *((units[i] * units[j]).sum(1) >= threshold for i, j in _chunks(a, b))])
            near &= a != b
            a, b = a[near], b[near]
            np.add.at(links, a, copies[b])
            if low != high:
                np.add.at(links, b, copies[a])
            bounds = np.flatnonzero(np.diff(a, prepend=-1))
            for i, others in zip(a[bounds], np.split(b, bounds[1:])):
                joined = np.unique(found[np.append(others, i)])
                if len(joined) > 1:
                    found[np.isin(found, joined)] = joined[0]
        ids = group["id"].to_numpy()
        return pd.DataFrame({"id": ids, "links": links, "to": ids[found]})[links > 0]

    return link


def _chunks(a: np.ndarray, b: np.ndarray, size: int = 1 << 16):
    for start in range(0, len(a), size):
        yield a[start : start + size], b[start : start + size]


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """One row per input row: ``id_col``, n_links, component_id, kept.

    Vectors are linked when their labels are equal and not null, they are equally long and
    their cosine, in double precision, is at least ``threshold``. ``component_id`` is the
    smallest id that links lead to; that row is ``kept``. Vectors that are null, empty, zero
    or hold null or non-finite components are linked with nothing. Equal vectors are
    compared once, whatever their number. Ids should be unique integers.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    usable = usable_vectors(vectors.withColumnRenamed(label_col, "label"), vector_col, id_col, "label").where("label IS NOT NULL")
    rows = usable.withColumn("size", F.size("vector"))
    distinct = stored(rows.groupBy("label", "size", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")

    blocks = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = distinct.join(blocks, ["label", "size"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    keys = ["label", "size", "low", "high"]
    linked = paired.select(*keys, "id", "vector", "copies", "block").groupBy(*keys).applyInPandas(_link(threshold), f"id {kind}, links long, to {kind}")
    linked = stored(linked, "vectors")

    components = connected_components(linked.select("id", "to")).withColumnRenamed("node", "id")
    counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    resolved = distinct.join(counts, "id", "left").join(components, "id", "left").select(
        "label",
        "size",
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )
    found = rows.join(resolved, ["label", "size", "vector"]).select(F.col("id").alias("_id"), "n_links", "component")
    component = F.coalesce("component", id_col)
    return vectors.select(id_col).join(found.distinct(), F.col(id_col) == F.col("_id"), "left").select(
        id_col,
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col(id_col)).alias("kept"),
    )
