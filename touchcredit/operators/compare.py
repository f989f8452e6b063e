"""Side-by-side model comparison and the reports built on it.

A comparison is wide: a ``channel`` column, then one share column per model.
Every column other than ``channel`` counts as a model, in table order, so a
saved comparison with extra or missing models is read as it is. The reports
work on the wide table row by row with array expressions, so none of them
needs a shuffle beyond its final ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.constants import (
    BUDGET_THRESHOLD,
    DIGEST_THRESHOLD,
    RULE_MODELS,
    STATISTICAL_MODELS,
    UNCERTAINTY_THRESHOLD,
    VALUATION_THRESHOLD,
)
from touchcredit.functions.channels import strip_outer_space
from touchcredit.operators.markov import markov, markov_shares
from touchcredit.operators.rules import rule_credit_long
from touchcredit.operators.shapley import shapley


def model_columns(comparison: DataFrame) -> list[str]:
    """Model columns of a wide comparison: every column but ``channel``, in order."""
    return [c for c in comparison.columns if c != "channel"]


def shares_long(journeys: DataFrame, removal_effects: DataFrame | None = None) -> DataFrame:
    """(model, channel, share) of the seven statistical models over one journey table.

    Pass ``removal_effects`` when they are computed anyway, so the Markov
    solve runs once.
    """
    rules_long = rule_credit_long(journeys, RULE_MODELS).select("model", "channel", "share")
    shares = markov(journeys) if removal_effects is None else markov_shares(removal_effects)
    markov_long = shares.select(F.lit("markov").alias("model"), "channel", "share")
    shapley_long = shapley(journeys).select(F.lit("shapley").alias("model"), "channel", "share")
    return rules_long.unionByName(markov_long).unionByName(shapley_long)


def wide_from_long(long: DataFrame, models: tuple[str, ...] = STATISTICAL_MODELS) -> DataFrame:
    """Pivots (model, channel, share) to one column per model, 0.0 where a model has no row."""
    wide = long.groupBy("channel").pivot("model", list(models)).agg(F.first("share"))
    return wide.select("channel", *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in models])


def order_comparison(comparison: DataFrame) -> DataFrame:
    """Sorted by markov descending (or the first model when markov is absent), then channel."""
    models = model_columns(comparison)
    lead = "markov" if "markov" in models else (models[0] if models else "channel")
    return comparison.orderBy(F.col(lead).desc(), F.col("channel"))


def compare_models(journeys: DataFrame, removal_effects: DataFrame | None = None) -> DataFrame:
    """All seven statistical models on the same journeys, shares side by side.

    Callers that reuse ``journeys`` for several models should persist or
    store it first, so the event aggregation runs once.
    """
    return order_comparison(wide_from_long(shares_long(journeys, removal_effects)))


def unpivot_models(comparison: DataFrame) -> DataFrame:
    """(channel, model, share, model_index) for every cell, nulls kept."""
    models = model_columns(comparison)
    cells = F.array(
        *[
            F.struct(F.lit(m).alias("model"), F.col(m).cast("double").alias("share"), F.lit(k).alias("model_index"))
            for k, m in enumerate(models)
        ]
    )
    return comparison.select("channel", F.explode(cells).alias("_c")).select(
        "channel", "_c.model", "_c.share", "_c.model_index"
    )


def comparison_long(comparison: DataFrame) -> DataFrame:
    """One row per (channel, model): the stored share and it in percent."""
    return unpivot_models(comparison).select(
        "channel", "model", "share", (F.col("share") * 100).alias("percent")
    )


def normalize_shares(comparison: DataFrame) -> DataFrame:
    """Rescales each model to shares of its own total; null or NaN cells count as 0.

    When a model's total is not positive its cells are returned unchanged.
    """
    cells = unpivot_models(comparison)
    value = F.when(F.col("share").isNull() | F.isnan("share"), F.lit(0.0)).otherwise(F.col("share"))
    cells = cells.withColumn("_value", value)
    total = F.sum("_value").over(Window.partitionBy("model"))
    return cells.select(
        "channel",
        "model",
        F.when(total > 0, F.col("_value") / total).otherwise(F.col("_value")).alias("share"),
    )


def _percent_cells(comparison: DataFrame, models: list[str]) -> Column:
    """Array of (percent, model_index, model) for the non-null cells of a row."""
    cells = F.array(
        *[
            F.struct(
                (F.col(m).cast("double") * 100).alias("percent"),
                F.lit(k).alias("model_index"),
                F.lit(m).alias("model"),
            )
            for k, m in enumerate(models)
        ]
    )
    return F.filter(cells, lambda c: c["percent"].isNotNull())


def model_disagreement(comparison: DataFrame, models: list[str] | None = None) -> DataFrame:
    """Per channel: least and greatest share in percent and the spread in points."""
    models = models or model_columns(comparison)
    percents = F.transform(_percent_cells(comparison, models), lambda c: c["percent"])
    out = comparison.select(
        "channel", F.array_min(percents).alias("min_percent"), F.array_max(percents).alias("max_percent")
    ).withColumn("spread_points", F.col("max_percent") - F.col("min_percent"))
    return out.orderBy(F.col("spread_points").desc(), F.col("channel"))


def _require(comparison: DataFrame, *columns: str) -> None:
    missing = [c for c in columns if c not in comparison.columns]
    if missing:
        raise ValueError(f"comparison lacks model column(s) {missing}; it has {model_columns(comparison)}")


def _delta_points(a: str = "markov", b: str = "last_click") -> Column:
    return (F.coalesce(F.col(a), F.lit(0.0)) - F.coalesce(F.col(b), F.lit(0.0))) * 100


def direction(delta: Column, threshold: float) -> Column:
    """'undervalued' above +threshold, 'overvalued' below -threshold, else 'similar' (strict)."""
    return (
        F.when(delta > threshold, F.lit("undervalued"))
        .when(delta < -threshold, F.lit("overvalued"))
        .otherwise(F.lit("similar"))
    )


def valuation_delta(comparison: DataFrame, threshold: float = VALUATION_THRESHOLD) -> DataFrame:
    """Markov minus last-click in points, labelled by the threshold. Fails without either model."""
    _require(comparison, "markov", "last_click")
    out = comparison.select(
        "channel",
        F.coalesce(F.col("last_click").cast("double"), F.lit(0.0)).alias("last_click"),
        F.coalesce(F.col("markov").cast("double"), F.lit(0.0)).alias("markov"),
        _delta_points().alias("delta_points"),
    )
    return out.withColumn("direction", direction(F.col("delta_points"), threshold))


def budget_recommendation(comparison: DataFrame, threshold: float = BUDGET_THRESHOLD) -> DataFrame:
    """'increase' / 'decrease' / 'maintain' from the Markov versus last-click gap (labels only)."""
    _require(comparison, "markov", "last_click")
    delta = _delta_points()
    label = (
        F.when(delta > threshold, F.lit("increase"))
        .when(delta < -threshold, F.lit("decrease"))
        .otherwise(F.lit("maintain"))
    )
    return comparison.select("channel", delta.alias("delta_points"), label.alias("recommendation"))


# Percentages are compared at this many decimals, so models whose shares are equal
# in exact arithmetic tie (and go to the earlier model) despite summation noise.
TIE_DECIMALS = 9


def _extremes(comparison: DataFrame, models: list[str]) -> DataFrame:
    """Adds highest/lowest model and percent (ties to the earliest model) and the spread."""
    cells = _percent_cells(comparison, models)

    def keyed(c, order):
        return F.struct(
            F.round(c["percent"], TIE_DECIMALS).alias("k"), order.alias("o"), c["percent"].alias("p"), c["model"].alias("m")
        )

    high = F.array_max(F.transform(cells, lambda c: keyed(c, -c["model_index"])))
    low = F.array_min(F.transform(cells, lambda c: keyed(c, c["model_index"])))
    return comparison.select(
        "*",
        high["m"].alias("highest_model"),
        high["p"].alias("highest_percent"),
        low["m"].alias("lowest_model"),
        low["p"].alias("lowest_percent"),
    ).withColumn("spread_points", F.col("highest_percent") - F.col("lowest_percent"))


def uncertainty(spread: Column, threshold: float = UNCERTAINTY_THRESHOLD) -> Column:
    return F.when(spread > threshold, F.lit("high")).otherwise(F.lit("low"))


def channel_match(name: str) -> Column:
    """Channel equal to ``name`` after stripping outer white space and lower-casing both."""
    return F.lower(strip_outer_space(F.col("channel"))) == F.lower(strip_outer_space(F.lit(name)))


def channel_profiles(comparison: DataFrame, threshold: float = UNCERTAINTY_THRESHOLD) -> DataFrame:
    """For every channel: highest and lowest model, their spread and an uncertainty label."""
    return _extremes(comparison, model_columns(comparison)).select(
        "channel",
        "highest_model",
        "highest_percent",
        "lowest_model",
        "lowest_percent",
        "spread_points",
        uncertainty(F.col("spread_points"), threshold).alias("uncertainty"),
    )


def channel_profile(comparison: DataFrame, name: str, threshold: float = UNCERTAINTY_THRESHOLD) -> DataFrame:
    """The profile of one channel."""
    return channel_profiles(comparison.filter(channel_match(name)), threshold)


def sequence_vs_statistical(comparison: DataFrame, sequence_shares: DataFrame) -> DataFrame:
    """Markov and last-click shares beside sequence-model shares; 0.0 where absent."""
    _require(comparison, "markov", "last_click")
    left = comparison.select("channel", "markov", "last_click")
    right = sequence_shares.select("channel", "lstm_deep_learning")
    joined = left.join(right, "channel", "full")
    return joined.select(
        "channel",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("markov", "last_click", "lstm_deep_learning")],
    )


def with_sequence_shares(comparison: DataFrame, sequence_shares: DataFrame | None) -> DataFrame:
    """Adds lstm_deep_learning by channel (null when absent); channels only there are not added."""
    if sequence_shares is None:
        return comparison.withColumn("lstm_deep_learning", F.lit(None).cast("double"))
    right = sequence_shares.select("channel", F.col("lstm_deep_learning").cast("double"))
    return comparison.join(right, "channel", "left").select(*comparison.columns, "lstm_deep_learning")


def channel_report(
    comparison: DataFrame,
    removal_effects: DataFrame,
    sequence_shares: DataFrame | None,
    kpis: DataFrame,
    threshold: float = DIGEST_THRESHOLD,
) -> DataFrame:
    """One digest row per compared channel: shares, gap, removal effect, sequence share, KPIs.

    ``kpis`` is the single-row journey_kpis table, repeated on every row.
    """
    models = [m for m in STATISTICAL_MODELS if m in comparison.columns]
    base = comparison.select("channel", *models).withColumn("delta_points", _delta_points())
    base = base.withColumn("direction", direction(F.col("delta_points"), threshold))
    base = base.join(removal_effects.select("channel", "removal_effect"), "channel", "left").withColumn(
        "removal_effect", F.coalesce("removal_effect", F.lit(0.0))
    )
    base = with_sequence_shares(base, sequence_shares)
    one = kpis.select(
        F.lit(1).alias("_k"), "journeys", "converting", "conversion_rate_pct", "mean_length", "total_revenue"
    )
    out = base.withColumn("_k", F.lit(1)).join(F.broadcast(one), "_k", "left").drop("_k")
    return out


def channel_deep_dive(
    comparison: DataFrame,
    journey_stats: DataFrame,
    positions: DataFrame,
    threshold: float = UNCERTAINTY_THRESHOLD,
) -> DataFrame:
    """Per compared channel: model agreement, journey reach, conversions and positions."""
    models = [m for m in STATISTICAL_MODELS if m in comparison.columns]
    agreement = _extremes(comparison.select("channel", *models), models).select(
        "channel",
        "highest_model",
        "lowest_model",
        "spread_points",
        uncertainty(F.col("spread_points"), threshold).alias("uncertainty"),
    )
    out = agreement.join(journey_stats, "channel", "left").join(positions, "channel", "left")
    return out.select(
        "channel",
        "highest_model",
        "lowest_model",
        "spread_points",
        "uncertainty",
        F.coalesce("journeys", F.lit(0)).cast("long").alias("journeys"),
        F.coalesce("conversions", F.lit(0)).cast("long").alias("conversions"),
        F.coalesce("conversion_rate_pct", F.lit(0.0)).alias("conversion_rate_pct"),
        F.coalesce("first", F.lit(0)).cast("long").alias("first"),
        F.coalesce("middle", F.lit(0)).cast("long").alias("middle"),
        F.coalesce("last", F.lit(0)).cast("long").alias("last"),
    )


def comparison_drift(saved: DataFrame, current: DataFrame, models: tuple[str, ...] = STATISTICAL_MODELS) -> DataFrame:
    """How far a saved comparison has drifted: (channel, model, saved_share, current_share, drift_points).

    Every channel of either side has a row for each model; a share that is missing or not
    a number counts as 0. Points are positive where the channel has gained since the save.
    """

    def shares(comparison: DataFrame, side: str) -> DataFrame:
        cells = {m: F.col(m).cast("double") if m in comparison.columns else F.lit(None).cast("double") for m in models}
        return comparison.select("channel", F.array(*(F.nanvl(c, F.lit(None)) for c in cells.values())).alias(side))

    both = shares(saved, "saved").join(shares(current, "current"), "channel", "full")
    per_model = F.array(
        *(F.struct(F.lit(m).alias("model"), *(F.coalesce(F.get(side, F.lit(i)), F.lit(0.0)).alias(f"{side}_share") for side in ("saved", "current"))) for i, m in enumerate(models))
    )
    return both.select("channel", F.explode(per_model).alias("m")).select(
        "channel", "m.*", (100 * (F.col("m.current_share") - F.col("m.saved_share"))).alias("drift_points")
    )
