"""Shapley-value attribution over channel coalitions.

A journey's coalition is the set of its ``size`` most recently touched
distinct channels. The coalition table is an aggregation over journeys whose
size depends on the channel count, not on the journey count. Each coalition
``T`` expands to at most ``2^(|T|-1) * |T|`` (subset, channel) rows, so
``size`` bounds the expansion; the value lookups are equi-joins on the
sorted coalition arrays.
"""

from __future__ import annotations

from math import factorial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.constants import SHAPLEY_MAX_COALITION
from touchcredit.operators.paths import recent_channels

# Coalitions larger than this make the subset expansion too wide to be useful.
MAX_COALITION_SIZE = 10


def coalitions(journeys: DataFrame, size: int = SHAPLEY_MAX_COALITION) -> DataFrame:
    """Journeys, conversions and conversion rate per coalition."""
    if not 1 <= size <= MAX_COALITION_SIZE:
        raise ValueError(f"coalition size must be between 1 and {MAX_COALITION_SIZE}")
    grouped = recent_channels(journeys, size).groupBy("coalition").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count_if(F.col("has_conversion") == 1).alias("conversions"),
    )
    return grouped.withColumn("conversion_rate", F.col("conversions") / F.col("journeys"))


def _shapley_weight_table(max_size: int) -> F.Column:
    """Map from (|T| * 100 + |S|) to |S|! (|T| - |S| - 1)! / |T|!."""
    entries = []
    for t in range(1, max_size + 1):
        for s in range(t):
            entries += [F.lit(t * 100 + s), F.lit(factorial(s) * factorial(t - s - 1) / factorial(t))]
    return F.create_map(*entries)


def shapley_credit(coalition_table: DataFrame, size: int = SHAPLEY_MAX_COALITION) -> DataFrame:
    """(channel, credit, share) from a coalition table.

    For each coalition T with conversions and each channel c in T, phi(c, T)
    sums the weighted marginal gains v(S + c) - v(S) over subsets S of T - c,
    with v the coalition's conversion rate (0 when empty or unseen). Credit is
    phi(c, T) * journeys(T), which sums to the conversions of T.
    """
    values = coalition_table.select(F.col("coalition").alias("_key"), F.col("conversion_rate").alias("_v"))
    grand = coalition_table.filter(F.col("conversions") > 0).select("coalition", "journeys")
    t = F.size("coalition")
    # Every (subset mask, member index) pair with the member outside the subset.
    expanded = grand.select(
        "coalition",
        "journeys",
        F.explode(F.sequence(F.lit(0), F.pow(F.lit(2), t).cast("int") - 1)).alias("mask"),
    ).select(
        "coalition", "journeys", "mask", F.posexplode("coalition").alias("j", "channel")
    ).filter(F.bit_get("mask", "j") == 0)
    with_sets = expanded.select(
        "coalition",
        "journeys",
        "channel",
        F.filter("coalition", lambda x, k: F.bit_get(F.col("mask"), k) == 1).alias("without"),
        F.filter(
            "coalition", lambda x, k: (F.bit_get(F.col("mask"), k) == 1) | (k == F.col("j"))
        ).alias("with"),
    )
    lookup_without = values.withColumnRenamed("_key", "without").withColumnRenamed("_v", "v_without")
    lookup_with = values.withColumnRenamed("_key", "with").withColumnRenamed("_v", "v_with")
    joined = with_sets.join(lookup_without, "without", "left").join(lookup_with, "with", "left")
    weight = F.element_at(_shapley_weight_table(size), F.size("coalition") * 100 + F.size("without"))
    gain = F.coalesce("v_with", F.lit(0.0)) - F.when(F.size("without") == 0, F.lit(0.0)).otherwise(
        F.coalesce("v_without", F.lit(0.0))
    )
    credit = joined.groupBy("channel").agg(F.sum(weight * gain * F.col("journeys")).alias("credit"))
    return credit.withColumn("share", F.col("credit") / F.sum("credit").over(Window.partitionBy()))


def shapley(journeys: DataFrame, size: int = SHAPLEY_MAX_COALITION) -> DataFrame:
    """Shapley-value attribution: (channel, credit, share); shares may be negative."""
    return shapley_credit(coalitions(journeys, size), size)


def shapley_single_channel(coalition_table: DataFrame) -> DataFrame:
    """One-channel coalitions with conversions: credit is their conversions, normalized."""
    single = coalition_table.filter((F.size("coalition") == 1) & (F.col("conversions") > 0)).select(
        F.element_at("coalition", 1).alias("channel"), F.col("conversions").cast("double").alias("credit")
    )
    return single.withColumn("share", F.col("credit") / F.sum("credit").over(Window.partitionBy()))
