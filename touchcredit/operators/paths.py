"""Channel paths in parts: a row for each user and active day instead of one list per user.

The attribution models need each touch's place in its journey, the moves between
touches and the channels touched last, but never a journey as one value. A part holds
a day's channels and how they fit in: the touches before it, the touches in all and the
channel that follows. A heavy user's history thus stays many small rows, which Spark can
spill, while the models return the same results as from whole journeys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.constants import MIN_TOUCHPOINTS, PATH_SEPARATOR
from touchcredit.functions.channels import map_path
from touchcredit.operators.journeys import DAY_MICROS


def journey_parts(
    sessions: DataFrame, min_touchpoints: int = MIN_TOUCHPOINTS, slice_micros: int = DAY_MICROS
) -> DataFrame:
    """(user_id, has_conversion, channel_list, before, touches, following) per user and time slice.

    ``before`` counts the journey's touches in earlier slices, ``touches`` those of the
    whole journey; ``following`` is the first channel of the next slice, null in the last
    one. Users with fewer than ``min_touchpoints`` sessions are left out. A medium that
    holds the path separator becomes several touches.
    """
    visit = F.struct("session_start", "ga_session_id", "channel_medium")
    media = F.transform(F.array_sort(F.collect_list(visit)), lambda v: v["channel_medium"])
    slices = sessions.groupBy("user_id", F.floor(F.col("session_start") / F.lit(slice_micros)).alias("slice")).agg(
        F.array_join(media, PATH_SEPARATOR).alias("media"),
        F.max("has_purchase").alias("bought"),
        F.count(F.lit(1)).alias("sessions"),
    )
    mapped = slices.select("user_id", "slice", "bought", "sessions", map_path(F.col("media")).alias("channel_list"))
    of_user = Window.partitionBy("user_id")
    in_order = of_user.orderBy("slice")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return mapped.select(
        "user_id",
        F.max("bought").over(of_user).cast("int").alias("has_conversion"),
        "channel_list",
        F.coalesce(F.sum(F.size("channel_list")).over(earlier), F.lit(0)).cast("int").alias("before"),
        F.sum(F.size("channel_list")).over(of_user).cast("int").alias("touches"),
        F.lead(F.get("channel_list", F.lit(0))).over(in_order).alias("following"),
        F.sum("sessions").over(of_user).alias("sessions"),
    ).where(F.col("sessions") >= F.lit(min_touchpoints)).drop("sessions")


def in_parts(journeys: DataFrame) -> bool:
    """True for the rows of :func:`journey_parts`, False for a journey table."""
    return {"before", "touches", "following"} <= set(journeys.columns)


def as_parts(journeys: DataFrame) -> DataFrame:
    """Parts as they are; each row of a journey table as a journey in a single part."""
    if in_parts(journeys):
        return journeys
    return journeys.select(
        "user_id",
        "has_conversion",
        "channel_list",
        F.lit(0).alias("before"),
        F.size("channel_list").alias("touches"),
        F.lit(None).cast("string").alias("following"),
    )


def recent_channels(journeys: DataFrame, size: int) -> DataFrame:
    """(has_conversion, coalition) per journey: the sorted set of its ``size`` most recently touched channels."""
    latest = F.array_distinct(F.reverse("channel_list"))
    if not in_parts(journeys):
        return journeys.select("has_conversion", F.array_sort(F.slice(latest, 1, size)).alias("coalition"))
    # Each part gives its own latest channels; a user then has one row per channel at most.
    touched = journeys.select(
        "user_id", "has_conversion", "before", F.posexplode(F.slice(latest, 1, size)).alias("back", "channel")
    )
    last = touched.groupBy("user_id", "channel").agg(
        F.max(F.struct("before", -F.col("back"))).alias("at"), F.max("has_conversion").alias("has_conversion")
    )
    ranked = F.slice(F.sort_array(F.collect_list(F.struct("at", "channel")), asc=False), 1, size)
    return last.groupBy("user_id").agg(F.max("has_conversion").alias("has_conversion"), ranked.alias("ranked")).select(
        "has_conversion", F.array_sort(F.transform("ranked", lambda r: r["channel"])).alias("coalition")
    )
