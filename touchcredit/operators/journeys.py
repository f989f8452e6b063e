"""Sessions to one ordered channel journey per user.

A journey is a user's whole history: sessions after a purchase still count,
and several purchases make one conversion whose value is the sum of session
values. Users with fewer than ``min_touchpoints`` sessions are dropped.

The user-level aggregation never sees raw hits: the session aggregation has
already reduced a heavy user's hits to one row per session, and sessions are
joined into partial paths per (user, day) before the per-user step, which
therefore handles one partial per active day instead of every session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.constants import MIN_TOUCHPOINTS, PATH_SEPARATOR
from touchcredit.functions.channels import map_path
from touchcredit.operators.sessions import sessions as build_sessions
from touchcredit.schemas import JOURNEY_COLUMNS


# Width of the time slices a user's sessions are first grouped into, in microseconds.
DAY_MICROS = 86_400_000_000


def user_paths(
    sessions: DataFrame, min_touchpoints: int = MIN_TOUCHPOINTS, slice_micros: int = DAY_MICROS
) -> DataFrame:
    """Per user: raw medium and source paths in session order, outcome totals and dates.

    Sessions are ordered by (session_start, ga_session_id). The paths are
    assembled in two levels so that no task collects all sessions of a heavy
    user: first per (user, time slice), where each slice's sessions are sorted
    and joined into partial paths, then per user, where at most one partial
    per active slice is ordered and concatenated. Slices are contiguous ranges
    of session_start, so this order equals the order of all sessions.
    """
    visit = F.struct("session_start", "ga_session_id", "channel_medium", "channel_source")
    slice_key = F.floor(F.col("session_start") / F.lit(slice_micros)).alias("_slice")
    parts = sessions.groupBy("user_id", slice_key).agg(
        F.array_sort(F.collect_list(visit)).alias("_visits"),
        F.max("has_purchase").alias("_purchase"),
        F.sum("purchase_value").alias("_value"),
        F.count(F.lit(1)).alias("_sessions"),
        F.min("event_date").alias("_first"),
        F.max("event_date").alias("_last"),
    ).select(
        "user_id",
        "_slice",
        F.array_join(F.transform("_visits", lambda v: v["channel_medium"]), PATH_SEPARATOR).alias("_medium"),
        F.array_join(F.transform("_visits", lambda v: v["channel_source"]), PATH_SEPARATOR).alias("_source"),
        "_purchase",
        "_value",
        "_sessions",
        "_first",
        "_last",
    )
    per_user = parts.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("_slice", "_medium", "_source"))).alias("_parts"),
        F.max("_purchase").alias("has_conversion"),
        F.sum("_value").alias("conversion_value"),
        F.sum("_sessions").alias("journey_length"),
        F.min("_first").alias("first_visit_date"),
        F.max("_last").alias("last_visit_date"),
    )
    return per_user.filter(F.col("journey_length") >= F.lit(min_touchpoints)).select(
        "user_id",
        F.array_join(F.transform("_parts", lambda p: p["_medium"]), PATH_SEPARATOR).alias("journey_medium_path"),
        F.array_join(F.transform("_parts", lambda p: p["_source"]), PATH_SEPARATOR).alias("journey_source_path"),
        F.col("has_conversion").cast("int").alias("has_conversion"),
        "conversion_value",
        F.col("journey_length").cast("long").alias("journey_length"),
        "first_visit_date",
        "last_visit_date",
    )


def with_channels(paths: DataFrame) -> DataFrame:
    """Adds channel_list (mapped medium path pieces) and journey_path (them joined)."""
    return paths.withColumn("channel_list", map_path(F.col("journey_medium_path"))).withColumn(
        "journey_path", F.array_join("channel_list", PATH_SEPARATOR)
    )


def finish_journeys(paths: DataFrame) -> DataFrame:
    """User paths to the journey table: channels mapped, value defaulted, flag 0 or 1."""
    return with_channels(paths).select(
        "user_id",
        "journey_medium_path",
        "journey_source_path",
        F.coalesce(F.col("has_conversion"), F.lit(0)).cast("int").alias("has_conversion"),
        F.coalesce(F.col("conversion_value"), F.lit(0.0)).alias("conversion_value"),
        "journey_length",
        "first_visit_date",
        "last_visit_date",
        "journey_path",
        "channel_list",
    ).select(*JOURNEY_COLUMNS)


def journeys_from_sessions(sessions: DataFrame, min_touchpoints: int = MIN_TOUCHPOINTS) -> DataFrame:
    return finish_journeys(user_paths(sessions, min_touchpoints))


def journeys(events: DataFrame, min_touchpoints: int = MIN_TOUCHPOINTS) -> DataFrame:
    """Raw hits to the journey table, one row per user with enough sessions."""
    return journeys_from_sessions(build_sessions(events), min_touchpoints)


def journeys_with_channel(journeys: DataFrame, channel: str = "paid_search") -> DataFrame:
    """Journeys whose channel_list holds ``channel`` (exact match) at least once."""
    return journeys.filter(F.array_contains("channel_list", channel))


def attribution_input(journeys: DataFrame) -> DataFrame:
    """The (path, conversion) pairs that the statistical models consume."""
    return journeys.select(
        F.col("journey_path").alias("path"),
        (F.col("has_conversion") == 1).alias("conversion"),
    )


def touchpoints(journeys: DataFrame) -> DataFrame:
    """One row per touch with its position and the journey's outcome.

    conversion_value repeats the journey's whole value on every touch of a
    converting journey; it must not be summed across touches.
    """
    converted = F.col("has_conversion") == 1
    exploded = journeys.select(
        "user_id",
        converted.alias("conversion"),
        F.when(converted, F.col("conversion_value")).otherwise(F.lit(0.0)).alias("conversion_value"),
        F.posexplode("channel_list").alias("i", "channel"),
    )
    return exploded.select(
        F.concat_ws("_", "user_id", F.col("i").cast("string")).alias("journey_id"),
        "user_id",
        (F.col("i") + 1).cast("int").alias("touchpoint_number"),
        "channel",
        "conversion",
        "conversion_value",
    )
