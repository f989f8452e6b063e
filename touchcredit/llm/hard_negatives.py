"""Mine hard negatives: rows of another label that score nearly as high as an anchor's own.

Vectors are scaled to integers and stored as bit planes: one bit of eight
dimensions makes a byte. For each anchor and each group of eight dimensions, a
table holds the sums of all 256 subsets of the anchor's components. A row's bytes
look up its partial sums there, and shifting and adding those of all planes gives
the exact inner product without a multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.llm.common import stored

#: A task compares one block of rows with one of anchors: vector components of the rows, and number of anchors.
COMPONENTS, ANCHORS = 1 << 20, 512
NONE = np.zeros(0, np.int64)


def planes_needed(values: np.ndarray) -> np.ndarray:
    """How many bits each integer vector's largest component takes, sign included."""
    largest = np.maximum(values, ~values).max(1)  # -x needs as many bits as x - 1
    return np.frexp(largest.astype(np.float64))[1] + 1


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Two's complement bits of integer vectors, sign plane first, eight dimensions to a byte: (vectors, planes, bytes)."""
    shifts = np.arange(planes - 1, -1, -1)
    return np.packbits((values[:, None, :] >> shifts[:, None]) & 1 != 0, axis=2, bitorder="little")


def subset_sums(vector: np.ndarray) -> np.ndarray:
    """For each eight dimensions of an integer vector, the sums of all subsets: (groups, 256)."""
    groups = np.pad(vector, (0, -len(vector) % 8)).reshape(-1, 8)
    sums = np.zeros((len(groups), 256), np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, bit : bit + 1]
    return sums


def scores(sums: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Inner products of one anchor with many rows.

    ``places`` is (planes, groups, rows): where each byte's sum lies in the flattened tables.
    """
    flat = sums.ravel()
    total = -flat[places[0]].sum(0)  # the sign plane counts negative
    for plane in places[1:]:
        total = (total << 1) + flat[plane].sum(0)
    return total


def _packed(rows: DataFrame, kinds: str) -> DataFrame:
    """Rows with the bit planes of their scaled vectors as bytes; ``planes`` tells how many there are."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, sized in frame.groupby("size"):
                sized = sized.assign(planes=planes_needed(np.stack(sized["scaled"].to_numpy())))
                for planes, alike in sized.groupby("planes"):
                    bits = bit_planes(np.stack(alike["scaled"].to_numpy()), planes)
                    yield alike.drop(columns="scaled").assign(bits=[b.tobytes() for b in bits])

    return rows.mapInPandas(pack, f"{kinds}, size int, planes int, bits binary")


def _tiles(anchors: DataFrame, rows: DataFrame, keys: list[str], best, schema: str) -> DataFrame:
    """Apply ``best`` to every block of anchors with every block of rows that agree on ``keys``."""
    sizes = rows.groupBy(keys).agg(F.ceil(F.count("*") * F.first("size") / COMPONENTS).cast("int").alias("row_blocks"))
    asked = anchors.groupBy(keys).agg(F.ceil(F.count("*") / ANCHORS).cast("int").alias("anchor_blocks"))
    blocks = sizes.join(asked, keys)

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        placed = side.join(blocks, keys).withColumn(own, F.pmod(F.xxhash64("id"), f"{own}s").cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))).drop("row_blocks", "anchor_blocks")

    tile = [*keys, "anchor_block", "row_block"]
    left = dealt(anchors, "anchor_block", "row_block").groupBy(tile)
    right = dealt(rows, "row_block", "anchor_block").groupBy(tile)
    return left.cogroup(right).applyInPandas(best, schema)


def _scored(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple]:
    """Each anchor with some of the rows and their scores; together, all of them."""
    for (size, planes), alike in rows.groupby(["size", "planes"]):
        bits = np.frombuffer(b"".join(alike["bits"]), np.uint8).reshape(len(alike), planes, -1)
        places = np.ascontiguousarray(bits.transpose(1, 2, 0)).astype(np.intp) + 256 * np.arange(bits.shape[2])[:, None]
        for anchor in anchors.itertuples():
            yield anchor, alike, scores(subset_sums(anchor.scaled), places)


def _highest(ids: np.ndarray, found: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest allowed scores, ties to smaller ids."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        at = at[found[at] >= np.partition(found[at], len(at) - k)[len(at) - k]]
    return at[np.lexsort((ids[at], -found[at]))[:k]]


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Hard negatives of the rows for which ``anchor`` holds.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    Components are scaled and rounded down to integers; a score is the inner product
    with the anchor, higher first, ties to the smaller id. Positives are the anchor's
    first ``positives`` other rows of its label. For each, the first ``negatives`` rows
    of other labels come back whose score is at least ``low`` and at most ``high``
    percent of the positive's. A positive with a score below zero has none.

    Rows with a null label or id, or a null, empty or not wholly finite vector, take no
    part, and only equally long vectors are compared. Rows that repeat exactly count
    once; otherwise ids should be unique integers. An empty table gives an empty one.
    Scores are 64-bit integers, so scaled components should stay below 2**28.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    label = vectors.schema[label_col].dataType.simpleString()
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = F.coalesce(finite & (F.size(vector) > 0), F.lit(False)) & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    names = [F.col(id_col).alias("id"), F.col(label_col).alias("own"), scaled.alias("scaled"), F.size(vector).alias("size")]
    anchors = vectors.where(usable & anchor).select(*names).distinct()
    rows = stored(_packed(vectors.where(usable).select(*names), f"id {kind}, own {label}").distinct(), "hard_negatives")

    def nearest(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [(NONE,) * 3]
        for a, alike, score in _scored(asked, held):
            ids = alike["id"].to_numpy()
            best = _highest(ids, score, ids != a.id, positives)
            found.append((np.full(len(best), a.id), ids[best], score[best]))
        return pd.DataFrame({name: np.concatenate(parts) for name, parts in zip(("id", "positive_id", "positive_score"), zip(*found))})

    order = Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id")
    near = _tiles(anchors, rows, ["size", "own"], nearest, f"id {kind}, positive_id {kind}, positive_score long")
    near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    goals = near.groupBy("id").agg(F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores"))

    def between(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [(NONE,) * 5]
        for a, alike, score in _scored(asked, held):
            ids, other = alike["id"].to_numpy(), (alike["own"] != a.own).to_numpy()
            for positive, goal in zip(a.positive_ids, a.positive_scores):
                within = other & (100 * score >= low * goal) & (100 * score <= high * goal)
                best = _highest(ids, score, within, negatives)
                same = (np.full(len(best), value) for value in (a.id, positive, goal))
                found.append((*same, ids[best], score[best]))
        names = ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")
        return pd.DataFrame({name: np.concatenate(parts) for name, parts in zip(names, zip(*found))})

    schema = f"anchor_id {kind}, positive_id {kind}, negative_id {kind}, positive_score long, negative_score long"
    hard = _tiles(anchors.join(goals, "id"), rows, ["size"], between, schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
