"""Descriptive aggregations over the journey table.

Each is a single pass: journeys are exploded or indexed with array
expressions and aggregated by a small key (a channel, a length), so partial
aggregation runs map-side and the shuffles carry one row per key and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.channels import map_channel


def _rate_pct(num: str, den: str):
    return F.try_divide(F.col(num) * F.lit(100.0), F.col(den))


def journey_kpis(journeys: DataFrame) -> DataFrame:
    """One row: journeys, converting, non-converting, conversion rate %, mean length, revenue."""
    agg = journeys.agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count_if(F.col("has_conversion") == 1).alias("converting"),
        F.avg("journey_length").alias("mean_length"),
        F.coalesce(F.sum("conversion_value"), F.lit(0.0)).alias("total_revenue"),
    )
    return agg.select(
        "journeys",
        "converting",
        (F.col("journeys") - F.col("converting")).alias("non_converting"),
        F.when(F.col("journeys") > 0, _rate_pct("converting", "journeys")).alias("conversion_rate_pct"),
        "mean_length",
        "total_revenue",
    )


def channel_frequency(journeys: DataFrame) -> DataFrame:
    """Touches per channel, repeats counted, and percent of all touches; most frequent first."""
    counts = journeys.select(F.explode("channel_list").alias("channel")).groupBy("channel").agg(
        F.count(F.lit(1)).alias("touches")
    )
    total = F.sum("touches").over(Window.partitionBy())
    return counts.withColumn("percent", F.col("touches") * 100.0 / total).orderBy(
        F.col("touches").desc(), F.col("channel")
    )


def distinct_channels(journeys: DataFrame) -> DataFrame:
    """Sorted distinct channels, each row carrying how many there are."""
    distinct = journeys.select(F.explode("channel_list").alias("channel")).distinct()
    return distinct.withColumn("channel_count", F.count(F.lit(1)).over(Window.partitionBy())).orderBy("channel")


def length_histogram(journeys: DataFrame) -> DataFrame:
    """Journeys and converting journeys per journey length."""
    return journeys.groupBy("journey_length").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count_if(F.col("has_conversion") == 1).alias("converting"),
    ).orderBy("journey_length")


def length_bins(journeys: DataFrame, bins: int = 20) -> DataFrame:
    """Journey lengths in equal-width bins from the shortest to the longest, empty ones too.

    There are as many bins as distinct lengths, at most ``bins``. A length on an inner
    edge belongs to the higher bin, the longest length to the last. Built from the
    per-length histogram, so the binning never touches the journeys again.
    """
    everything = Window.partitionBy()
    per_length = length_histogram(journeys).select(
        F.col("journey_length").cast("long").alias("length"),
        "journeys",
        F.min("journey_length").over(everything).cast("long").alias("low"),
        F.max("journey_length").over(everything).cast("long").alias("high"),
        F.least(F.count(F.lit(1)).over(everything), F.lit(bins)).alias("n"),
    )
    place = F.expr("least((length - low) * n div greatest(high - low, 1), n - 1)")
    counts = per_length.groupBy("low", "high", "n").agg(F.collect_list(F.struct(place.alias("bin"), "journeys")).alias("counts"))
    rows = counts.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("at"))

    def edge(k: Column) -> Column:
        return (F.col("low") + (F.col("high") - F.col("low")) * k / F.col("n")).cast("double")

    within = F.filter("counts", lambda c: c["bin"] == F.col("at"))
    return rows.select(
        (F.col("at") + 1).cast("int").alias("bin"),
        edge(F.col("at")).alias("lower"),
        edge(F.col("at") + 1).alias("upper"),
        F.aggregate(within, F.lit(0).cast("long"), lambda total, c: total + c["journeys"]).alias("journeys"),
    ).orderBy("bin")


def _touch_funnel(journeys: DataFrame, index: int) -> DataFrame:
    grouped = journeys.select(
        F.try_element_at("channel_list", F.lit(index)).alias("channel"), "has_conversion"
    ).filter(F.col("channel").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count_if(F.col("has_conversion") == 1).alias("conversions"),
    )
    return grouped.withColumn("conversion_rate_pct", _rate_pct("conversions", "journeys")).orderBy(
        F.col("journeys").desc(), F.col("channel")
    )


def first_touch_funnel(journeys: DataFrame) -> DataFrame:
    """Journeys, conversions and rate % by opening channel; most journeys first."""
    return _touch_funnel(journeys, 1)


def last_touch_funnel(journeys: DataFrame) -> DataFrame:
    """Journeys, conversions and rate % by closing channel; most journeys first."""
    return _touch_funnel(journeys, -1)


def channel_journey_stats(journeys: DataFrame) -> DataFrame:
    """For every channel: journeys touching it (once each), their conversions and rate %."""
    grouped = journeys.select(
        F.explode(F.array_distinct("channel_list")).alias("channel"), "has_conversion"
    ).groupBy("channel").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count_if(F.col("has_conversion") == 1).alias("conversions"),
    )
    return grouped.withColumn("conversion_rate_pct", _rate_pct("conversions", "journeys"))


def channel_positions(journeys: DataFrame) -> DataFrame:
    """Journeys where each channel is first, somewhere in the middle, or last."""
    n = F.size("channel_list")
    middle = F.slice("channel_list", 2, F.greatest(n - 2, F.lit(0)))
    per_journey = journeys.select(
        F.explode(F.array_distinct("channel_list")).alias("channel"),
        F.try_element_at("channel_list", F.lit(1)).alias("_first"),
        F.try_element_at("channel_list", F.lit(-1)).alias("_last"),
        middle.alias("_middle"),
    )
    return per_journey.groupBy("channel").agg(
        F.count_if(F.col("_first") == F.col("channel")).alias("first"),
        F.count_if(F.array_contains("_middle", F.col("channel"))).alias("middle"),
        F.count_if(F.col("_last") == F.col("channel")).alias("last"),
    )


def top_journeys(journeys: DataFrame, k: int = 10) -> DataFrame:
    """The k longest converting and k longest non-converting journeys (ties by user id).

    The per-group limit keeps only k rows per group on each map task before
    the final ranking, so it never sorts the whole journey table.
    """
    order = Window.partitionBy("has_conversion").orderBy(F.col("journey_length").desc(), F.col("user_id"))
    ranked = journeys.filter(F.col("has_conversion").isin(0, 1)).select(
        "has_conversion", "user_id", "journey_path", "journey_length", "conversion_value"
    ).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select(
        "has_conversion", F.col("rank").cast("int"), "user_id", "journey_path", "journey_length", "conversion_value"
    )


def journey_summary(journeys: DataFrame) -> DataFrame:
    """One row: the headline KPIs, the channel count and a map of touches per channel."""
    freq = journeys.select(F.explode("channel_list").alias("channel")).groupBy("channel").agg(
        F.count(F.lit(1)).alias("touches")
    )
    touches = freq.agg(
        F.count(F.lit(1)).alias("channel_count"),
        F.map_from_entries(F.collect_list(F.struct("channel", "touches"))).alias("channel_touches"),
    )
    kpis = journey_kpis(journeys).withColumn("_k", F.lit(1))
    return kpis.join(F.broadcast(touches.withColumn("_k", F.lit(1))), "_k").drop("_k")


def daily_channel_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions, purchasing sessions and revenue per (session date, entry channel)."""
    channel = map_channel(F.col("channel_medium"))
    return sessions.groupBy("event_date", channel.alias("channel")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("has_purchase") == 1).alias("purchasing_sessions"),
        F.coalesce(F.sum("purchase_value"), F.lit(0.0)).alias("revenue"),
    )


def channel_path_frequency(journeys: DataFrame) -> DataFrame:
    """Journeys, conversions and conversion rate per distinct channel path; most frequent first."""
    grouped = journeys.groupBy("journey_path").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count_if(F.col("has_conversion") == 1).alias("conversions"),
    )
    return grouped.withColumn("conversion_rate", F.col("conversions") / F.col("journeys")).orderBy(
        F.col("journeys").desc(), F.col("journey_path")
    )


def approx_channel_reach(sessions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users per entry channel, from HyperLogLog sketches.

    Exact counting would shuffle every distinct (channel, user) pair; the
    DataSketches HLL aggregate keeps a bounded sketch per channel and task and
    merges sketches in the shuffle. At small counts the sketch holds exact
    coupon lists, so small channels are counted exactly; with lgConfigK 14
    the relative standard error at large counts is below 1%.
    """
    channel = map_channel(F.col("channel_medium"))
    return sessions.select(channel.alias("channel"), "user_id").groupBy("channel").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("users_estimate")
    )


QUANTILES = (0.5, 0.9, 0.95, 0.99)


def approx_length_quantiles(journeys: DataFrame, qs: tuple[float, ...] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate journey-length quantiles (rank error at most 1/accuracy of N)."""
    sketch = journeys.agg(
        F.percentile_approx("journey_length", [float(q) for q in qs], accuracy).alias("_v"),
        F.count(F.lit(1)).alias("_n"),
    ).filter(F.col("_n") > 0)
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return sketch.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.v").cast("long").alias("journey_length")
    )
