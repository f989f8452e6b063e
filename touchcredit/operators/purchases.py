"""One journey per purchase, and the revenue report built on them.

A user's sessions are cut after each one that bought. The cut needs the number of
purchases before every session, which is counted in two steps: how many fall on
earlier days, from one row per user and active day, and how many earlier on the same
day. A heavy user's sessions are thus numbered in many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.constants import RULE_MODELS
from touchcredit.functions.channels import map_channel
from touchcredit.operators.journeys import DAY_MICROS
from touchcredit.operators.rules import rule_weight


def number_purchases(sessions: DataFrame, slice_micros: int = DAY_MICROS) -> DataFrame:
    """Sessions that lead to a purchase, with ``day`` and ``purchase`` (0 up to the first one, then 1, and so on).

    ``sessions`` is read twice, so pass a stored table. Users who never buy go
    before their sessions are sorted.
    """
    days = sessions.withColumn("day", F.floor(F.col("session_start") / F.lit(slice_micros)))
    by_user = Window.partitionBy("user_id")
    earlier_days = by_user.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        days.groupBy("user_id", "day")
        .agg(F.sum("has_purchase").alias("bought"))
        .select(
            "user_id",
            "day",
            F.coalesce(F.sum("bought").over(earlier_days), F.lit(0)).alias("before"),
            F.sum("bought").over(by_user).alias("purchases"),
        )
        .where("before < purchases")
    )
    same_day = Window.partitionBy("user_id", "day").orderBy("session_start", "ga_session_id")
    earlier = F.coalesce(F.sum("has_purchase").over(same_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = days.join(starts, ["user_id", "day"]).withColumn("purchase", F.col("before") + earlier)
    return numbered.where("purchase < purchases").drop("before", "purchases")


def purchase_journeys(sessions: DataFrame) -> DataFrame:
    """One row per session that bought, with the channels of the sessions since the purchase before.

    The journey ends in the purchasing session. Its sessions count from one on, each
    as one channel. Sessions after a user's last purchase belong to no journey.
    """
    visit = F.struct("session_start", "ga_session_id", map_channel(F.col("channel_medium")).alias("channel"))
    bought = F.when(F.col("has_purchase") == 1, F.struct("ga_session_id", "event_date", "purchase_value"))
    by_day = number_purchases(sessions).groupBy("user_id", "day", "purchase").agg(
        F.array_sort(F.collect_list(visit)).alias("visits"),
        F.max(bought).alias("bought"),
        F.min("event_date").alias("first"),
    )
    part = F.struct("day", F.transform("visits", lambda v: v["channel"]).alias("channels"))
    whole = by_day.groupBy("user_id", "purchase").agg(
        F.array_sort(F.collect_list(part)).alias("parts"), F.max("bought").alias("bought"), F.min("first").alias("first")
    )
    channels = F.flatten(F.transform("parts", lambda p: p["channels"]))
    return whole.select(
        "user_id",
        F.col("bought.ga_session_id").alias("ga_session_id"),
        F.col("bought.event_date").alias("purchase_date"),
        F.coalesce("bought.purchase_value", F.lit(0.0)).alias("revenue"),
        F.col("first").alias("first_visit_date"),
        F.size(channels).cast("long").alias("journey_length"),
        channels.alias("channel_list"),
    )


def monthly_revenue(journeys: DataFrame, models: tuple[str, ...] = RULE_MODELS) -> DataFrame:
    """(month, model, channel, purchases, revenue) from purchase journeys.

    Every purchase spreads one unit of credit and its revenue over its touches. Channels
    that a month's journeys touch have a row under each model, also with zero credit.
    """
    touches = journeys.select(
        F.substring("purchase_date", 1, 6).alias("month"), "revenue", F.size("channel_list").alias("n"), F.posexplode("channel_list").alias("i", "channel")
    )

    def sums(model: str) -> Column:
        weight = rule_weight(model, F.col("i"), F.col("n"))
        return F.struct(F.lit(model).alias("model"), F.sum(weight).alias("purchases"), F.sum(weight * F.col("revenue")).alias("revenue"))

    credited = touches.groupBy("month", "channel").agg(F.array(*map(sums, models)).alias("credit"))
    return credited.select("month", "channel", F.explode("credit").alias("c")).select("month", "c.model", "channel", "c.purchases", "c.revenue")
