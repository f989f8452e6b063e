"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (three rounds of random signs and a fast Hadamard
transform) turns each unit vector; its hash is the signed axis nearest to the
result. Neighbours often share an axis, or have one that is second or third
nearest to the query. Every table has a rotation of its own, every query looks
up its nearest axes in each table, and what it finds there is ranked by exact
distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.llm.common import stored
from touchcredit.llm.vectors import matrix, usable_vectors

#: Vectors that a task ranks at once; larger buckets are split and searched part by part.
PART = 20_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, with rows' lengths kept; the row size must be a power of two."""
    rows, size = x.shape
    width = 1
    while width < size:
        x = x.reshape(rows, -1, 2, width)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(rows, size)
        width *= 2
    return x / np.sqrt(size)


def nearest_axes(vectors: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each vector in each table: (vectors, tables, probes), nearest first."""
    size = 1 << (vectors.shape[1] - 1).bit_length()
    signs = np.random.default_rng(size).choice([-1.0, 1.0], (tables, 3, size))
    padded = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
    out = np.empty((len(vectors), tables, probes), np.int32)
    for table in range(tables):
        turned = padded
        for flips in signs[table]:
            turned = hadamard(turned * flips)
        both = np.concatenate([turned, -turned], axis=1)
        near = np.argpartition(-both, min(probes, both.shape[1]) - 1, axis=1)[:, :probes]
        out[:, table] = np.take_along_axis(near, np.argsort(-np.take_along_axis(both, near, 1), axis=1), 1)
    return out


def _buckets(rows: DataFrame, tables: int, probes: int, kind: str) -> DataFrame:
    """Each vector once for every table and probed axis."""

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, group in frame.groupby(frame["vector"].map(len)):
                if probes > 2 << (size - 1).bit_length():
                    axes = nearest_axes(matrix(group["vector"]), tables, 2 << (size - 1).bit_length())
                else:
                    axes = nearest_axes(matrix(group["vector"]), tables, probes)
                yield pd.DataFrame({"id": group["id"], "vector": group["vector"], "size": size, "axes": list(axes.reshape(len(group), -1)), "width": axes.shape[2]})

    placed = rows.mapInPandas(place, f"id {kind}, vector array<double>, size int, axes array<int>, width int")
    exploded = placed.select("id", "vector", "size", "width", F.posexplode("axes").alias("at", "axis"))
    return exploded.select("id", "vector", "size", "axis", F.floor(F.col("at") / F.col("width")).cast("int").alias("table"))


def _rank(k: int):
    def rank(group: pd.DataFrame) -> pd.DataFrame:
        """The k nearest of the group's rows for each of its queries."""
        asked, held = group[group["asks"]], group[~group["asks"]]
        out = []
        if len(asked) and len(held):
            rows, ids = matrix(held["vector"]), held["id"].to_numpy()
            lengths = (rows**2).sum(1)
            for query, vector in zip(asked["id"], matrix(asked["vector"])):
                rough = lengths - 2 * (rows @ vector)  # orders like the distance, up to rounding
                rough[ids == query] = np.inf
                within = np.partition(rough, min(k, len(rough)) - 1)[min(k, len(rough)) - 1] + 1e-9 * (1 + lengths.max())
                near = np.flatnonzero((rough <= within) & (rough < np.inf))
                exact = np.sqrt(((rows[near] - vector) ** 2).sum(1))
                best = np.lexsort((ids[near], exact))[:k]
                out.append(pd.DataFrame({"query": query, "id": ids[near][best], "score": exact[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query": [], "id": [], "score": []})

    return rank


def _search(rows: DataFrame, asked: DataFrame, k: int, kind: str) -> DataFrame:
    """The k nearest rows of each bucket, or part of one, for the queries that look there: query, id, score."""
    bucket = ["size", "table", "axis"]
    counts = rows.groupBy(*bucket).agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    held = rows.join(counts, bucket).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).drop("parts")
    asks = asked.join(counts, bucket).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    both = held.withColumn("asks", F.lit(False)).unionByName(asks.withColumn("asks", F.lit(True)))
    return both.groupBy(*bucket, "part").applyInPandas(_rank(k), f"query {kind}, id {kind}, score double").distinct()


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    tables: int = 12,
    probes: int = 16,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest rows found for each row of ``queries``: query_id, rank, ``id_col``, score.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller id. A
    query does not find its own id. Vectors that are null, empty, zero or hold null or
    non-finite components take no part, and only equally long vectors are compared. Hashes
    follow the vectors' directions, so recall is best where lengths are alike. A query
    whose buckets hold fewer than ``k`` rows is compared with all equally long vectors.
    Ids should be unique.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    rows = stored(_buckets(usable_vectors(vectors, vector_col, id_col), tables, 1, kind), "neighbours")
    asked = stored(_buckets(usable_vectors(queries, vector_col, id_col), tables, probes, kind), "neighbours")
    place = F.row_number().over(Window.partitionBy("query").orderBy("score", "id"))
    near = stored(_search(rows, asked, k, kind).withColumn("rank", place).where(F.col("rank") <= k), "neighbours")

    # One bucket of all vectors of a length for the queries that found too few.
    full = near.where(F.col("rank") == k).select(F.col("query").alias("id"))
    one = ["id", "vector", F.size("vector").alias("size"), F.lit(0).alias("axis"), F.lit(0).alias("table")]
    short = stored(usable_vectors(queries, vector_col, id_col).join(full, "id", "left_anti").select(*one), "neighbours")
    alike = usable_vectors(vectors, vector_col, id_col).select(*one).join(short.select("size").distinct(), "size", "left_semi")
    rest = _search(alike, short, k, kind).withColumn("rank", place).where(F.col("rank") <= k)
    ranked = near.join(full.withColumnRenamed("id", "query"), "query", "left_semi").unionByName(rest)
    return ranked.select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score")
