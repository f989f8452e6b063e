"""Rule-based attribution: first click, last click, linear, time decay, position based.

A converting journey spreads one unit of credit over its touches; a
non-converting journey spreads none. A channel repeated in a journey earns
credit at every position. Each weight is a closed-form function of the touch
position ``i`` (from 0) and the journey length ``n``, so a journey's touches
are exploded once and every model is one more sum in the same aggregation.
The models take a journey table or the parts of journeys (:mod:`touchcredit.operators.paths`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.constants import (
    POSITION_END_WEIGHT,
    RULE_MODELS,
    TIME_DECAY_PERIOD,
    TIME_DECAY_RATE,
)
from touchcredit.operators.paths import as_parts


def _time_decay_total(n: Column, decay: float, period: int) -> Column:
    """Sum over j in [0, n) of decay ** floor(j / period), in closed form."""
    full = F.floor(n / F.lit(period))
    rest = n - full * F.lit(period)
    if decay == 1.0:
        return n.cast("double")
    geometric = F.lit(float(period)) * (F.lit(1.0) - F.pow(F.lit(decay), full)) / F.lit(1.0 - decay)
    return geometric + rest * F.pow(F.lit(decay), full)


def rule_weight(
    model: str,
    i: Column,
    n: Column,
    decay: float = TIME_DECAY_RATE,
    period: int = TIME_DECAY_PERIOD,
    end_weight: float = POSITION_END_WEIGHT,
) -> Column:
    """Weight of touch ``i`` of ``n`` under a rule model; weights of a journey sum to 1."""
    last = n - F.lit(1)
    if model == "first_click":
        return F.when(i == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    if model == "last_click":
        return F.when(i == last, F.lit(1.0)).otherwise(F.lit(0.0))
    if model == "linear":
        return F.lit(1.0) / n
    if model == "time_decay":
        raw = F.pow(F.lit(decay), F.floor((last - i) / F.lit(period)))
        return raw / _time_decay_total(n, decay, period)
    if model == "position_based":
        middle = F.lit(1.0 - 2 * end_weight) / (n - F.lit(2))
        return (
            F.when(n == 1, F.lit(1.0))
            .when(n == 2, F.lit(0.5))
            .when((i == 0) | (i == last), F.lit(end_weight))
            .otherwise(middle)
        )
    raise ValueError(f"unknown rule model {model!r}; expected one of {RULE_MODELS}")


def converting_touches(journeys: DataFrame) -> DataFrame:
    """(user_id, i, n, channel) for every touch of every converting journey."""
    touches = as_parts(journeys).filter(F.col("has_conversion") == 1).select(
        "user_id", "before", F.col("touches").alias("n"), F.posexplode("channel_list").alias("i", "channel")
    )
    return touches.select("user_id", "n", (F.col("before") + F.col("i")).alias("i"), "channel")


def journey_credit(journeys: DataFrame, models: tuple[str, ...] = RULE_MODELS, **params) -> DataFrame:
    """Per-touch credit of each converting journey under each rule model, zeros included."""
    touches = converting_touches(journeys)
    i, n = F.col("i"), F.col("n")
    per_model = F.array(
        *[F.struct(F.lit(m).alias("model"), rule_weight(m, i, n, **params).alias("credit")) for m in models]
    )
    return touches.select(
        "user_id", (i + 1).cast("int").alias("touchpoint_number"), "channel", F.explode(per_model).alias("_m")
    ).select(
        "user_id",
        F.col("_m.model").alias("model"),
        "touchpoint_number",
        "channel",
        F.col("_m.credit").alias("credit"),
    )


def rule_credit_long(journeys: DataFrame, models: tuple[str, ...] = RULE_MODELS, **params) -> DataFrame:
    """(model, channel, conversions, share) for several rule models in one pass.

    Touches are exploded once; every model is a column of the same partial
    aggregation by channel, so the shuffle carries one small row per channel
    and map task. Only channels with positive credit are kept per model.
    """
    touches = converting_touches(journeys)
    i, n = F.col("i"), F.col("n")
    sums = touches.groupBy("channel").agg(
        *[F.sum(rule_weight(m, i, n, **params)).alias(m) for m in models]
    )
    stack = F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("conversions")) for m in models])
    long = sums.select("channel", F.explode(stack).alias("_m")).select(
        F.col("_m.model").alias("model"), "channel", F.col("_m.conversions").alias("conversions")
    )
    long = long.filter(F.col("conversions") > 0)
    total = F.sum("conversions").over(Window.partitionBy("model"))
    return long.withColumn("share", F.col("conversions") / total)


def rule_credit(journeys: DataFrame, model: str, **params) -> DataFrame:
    """(channel, conversions, share) under one rule model.

    Conversions sum to the number of converting journeys and shares to 1.
    First and last click read one list element per journey instead of
    exploding the list.
    """
    if model in ("first_click", "last_click"):
        index, end = (1, F.col("before") == 0) if model == "first_click" else (-1, F.col("following").isNull())
        converting = as_parts(journeys).filter((F.col("has_conversion") == 1) & end)
        credited = converting.select(F.try_element_at("channel_list", F.lit(index)).alias("channel")).filter(
            F.col("channel").isNotNull()
        )
        sums = credited.groupBy("channel").agg(F.count(F.lit(1)).cast("double").alias("conversions"))
    else:
        touches = converting_touches(journeys)
        sums = touches.groupBy("channel").agg(
            F.sum(rule_weight(model, F.col("i"), F.col("n"), **params)).alias("conversions")
        )
    sums = sums.filter(F.col("conversions") > 0)
    return sums.withColumn("share", F.col("conversions") / F.sum("conversions").over(Window.partitionBy()))


def first_click(journeys: DataFrame) -> DataFrame:
    return rule_credit(journeys, "first_click")


def last_click(journeys: DataFrame) -> DataFrame:
    return rule_credit(journeys, "last_click")


def linear(journeys: DataFrame) -> DataFrame:
    return rule_credit(journeys, "linear")


def time_decay(journeys: DataFrame, decay: float = TIME_DECAY_RATE, period: int = TIME_DECAY_PERIOD) -> DataFrame:
    return rule_credit(journeys, "time_decay", decay=decay, period=period)


def position_based(journeys: DataFrame, end_weight: float = POSITION_END_WEIGHT) -> DataFrame:
    return rule_credit(journeys, "position_based", end_weight=end_weight)
