"""Mix sources to target weights by choosing documents that add up to a word budget.

Every source gets a target number of words in proportion to its weight, at
most a given multiple of its own size. A target above the source's size takes
whole passes over the source first. What is left is a subset-sum problem over
documents counted by exact length: nearly all of it is filled in proportion
to those counts, and bounded-knapsack dynamic programming picks the lengths
that add up to the rest. Which documents of a length are taken follows from a
seeded hash, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.llm.common import WORD, stored

#: Words that the dynamic programming distributes; the tables it keeps are this many bits long.
EXACT_WORDS = 16_384


def subset_counts(lengths: np.ndarray, available: np.ndarray, budget: int) -> np.ndarray:
    """How many of each length to take, at most ``available``, for the largest total up to ``budget``.

    Exact bounded knapsack: multiples of a length are split into powers of two,
    and a bit set marks the totals that can be reached after each of them.
    """
    items, reach = [], [1]
    mask = (1 << (budget + 1)) - 1
    for i, (length, most) in enumerate(zip(lengths.tolist(), available.tolist())):
        most, step = min(most, budget // length) if length else 0, 1
        while most > 0:
            step = min(step, most)
            items.append((i, step, step * length))
            reach.append(reach[-1] | (reach[-1] << (step * length)) & mask)
            most, step = most - step, step * 2
    taken, total = np.zeros(len(lengths), np.int64), reach[-1].bit_length() - 1
    for (i, count, words), before in zip(reversed(items), reversed(reach[:-1])):
        if not before >> total & 1:  # this total needs the item
            taken[i] += count
            total -= words
    return taken


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words add up to ``budget`` as nearly as can be."""
    size = int((lengths * counts).sum())
    if budget <= 0 or not size:
        return np.zeros(len(lengths), np.int64)
    share = counts * (min(budget, size) / size)
    taken = np.minimum(np.floor(share).astype(np.int64), counts)
    rest = min(budget, size) - int((taken * lengths).sum())
    for i in np.argsort(taken - share, kind="stable"):  # those that rounding cut most come first
        if rest <= EXACT_WORDS:
            break
        if taken[i] < counts[i] and lengths[i] <= rest:
            taken[i] += 1
            rest -= int(lengths[i])
    for i in np.argsort(-lengths, kind="stable"):  # only very long documents leave so much
        if rest <= EXACT_WORDS:
            break
        if lengths[i]:
            more = min(int(counts[i] - taken[i]), rest // int(lengths[i]))
            taken[i] += more
            rest -= more * int(lengths[i])
    return taken + subset_counts(lengths, counts - taken, int(min(rest, EXACT_WORDS)))


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), budget_share: float = 1.5, most_passes: float = 2.0
) -> DataFrame:
    """Adds ``target`` to one row per source (source, source_size).

    Sources in code-point order, null last, take the ``weights`` in turn and share
    ``budget_share`` of all words. No target is above ``most_passes`` times its
    source's size; the excess is shared again by weight. The sources full at the
    end are those with the least size for their weight, so running sums in that
    order give the level at which the rest share what is left.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
    weighed = weighed.withColumn("cap", F.col("source_size") * most_passes).withColumn("fill", F.col("cap") / F.col("weight"))
    by_fill = Window.orderBy("fill", F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everything) * min(budget_share, most_passes) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / F.sum("weight").over(onward)
    levelled = weighed.withColumn("level", level)
    # The level of the first source that is not full holds for all after it; theirs are no higher.
    shared = F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everything)
    target = F.least("cap", F.coalesce(shared * F.col("weight"), F.col("cap")))
    return levelled.withColumn("target", target).select("source", "source_size", "target")


def _plan(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("size", ignore_index=True)
    target, size = float(group.target[0]), int(group.source_size[0])
    passes = int(target // size) if size else 0
    extra = fill_budget(group["size"].to_numpy(), group["n"].to_numpy(), round(target - passes * size))
    return group[["place", "size"]].assign(passes=passes, extra=extra)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    budget_share: float = 1.5,
    most_passes: float = 2.0,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per input row: ``id_col``, size, source_size, target, copies, taken, content.

    ``size`` is the number of words of the text, ``copies`` how often the mix
    takes the document (0 up to ``most_passes``, rounded up), ``taken`` the words
    that makes, ``content`` a hash of text and source. Null and empty texts have size 0 and add nothing; a null source is
    a source of its own; repeated rows are documents each. Sources and the exact
    lengths within a source are summed before they meet in one task.
    """
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.col(id_col), F.lit(seed)).alias("draw"),
            F.xxhash64(text_col, source_col).alias("content"),
        ),
        "mixing",
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.xxhash64("source")  # joins null sources like any other
    targets = source_targets(sizes, weights, budget_share, most_passes).withColumn("place", place)
    placed = sized.withColumn("place", place)

    # Documents of one source and length may be very many: they are ranked within slots of their hash.
    placed = placed.withColumn("slot", F.shiftrightunsigned("draw", 54))
    per_slot = placed.groupBy("place", "size", "slot").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("place", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_slot.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    lengths = per_slot.groupBy("place", "size").agg(F.sum("n").alias("n")).join(targets.drop("source"), "place")
    plan = lengths.groupBy("place").applyInPandas(_plan, "place long, size long, passes long, extra long")
    cuts = starts.join(plan, ["place", "size"]).select("place", "size", "slot", "start", "passes", "extra")

    rank = F.row_number().over(Window.partitionBy("place", "size", "slot").orderBy("draw", "id"))
    chosen = placed.withColumn("rank", rank).join(cuts, ["place", "size", "slot"])
    copies = F.col("passes") + (F.col("start") + F.col("rank") <= F.col("extra")).cast("long")
    return (
        chosen.withColumn("copies", copies)
        .join(targets.select("place", "source_size", "target"), "place")
        .select(F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "content")
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it.

    Rows that repeat are documents each. Options are those of ``mix_sources``.
    """
    mix = mix_sources(docs, id_col=id_col, text_col=text_col, source_col=source_col, **options)
    plans = mix.groupBy(F.col(id_col).alias("id"), "content").agg(F.sort_array(F.collect_list("copies")).alias("copies"))
    same = (docs[id_col] == plans["id"]) & (F.xxhash64(docs[text_col], docs[source_col]) == plans["content"])
    row = F.struct(*(docs[c] for c in docs.columns)).alias("row")
    # Equal rows take the planned numbers of copies in turn.
    turn = F.row_number().over(Window.partitionBy(plans["id"], plans["content"]).orderBy(F.lit(0)))
    chosen = docs.join(plans, same).select(row, F.element_at(plans["copies"], turn).cast("int").alias("copies"))
    return chosen.select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")
