"""Hits to sessions: the first, per-(user, session) aggregation.

The session key is ``(user_pseudo_id, ga_session_id)``: session ids are start
seconds, so different users share them. Grouping on both spreads a heavy user
(a crawler holding a large slice of all hits) over many reducers, and the
partial aggregation before the shuffle collapses each session's hits map-side,
so the exchange carries partial sessions, not raw hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.events import (
    is_purchase,
    purchase_value,
    session_id,
    traffic_medium,
    traffic_source,
)


def with_session_id(events: DataFrame) -> DataFrame:
    """Adds ``ga_session_id``: the int value of the first 'ga_session_id' parameter."""
    return events.withColumn("ga_session_id", session_id())


def identified_events(events: DataFrame) -> DataFrame:
    """Hits carrying both a user id and a session id, repeats and late rows kept."""
    return with_session_id(events).filter(
        F.col("user_pseudo_id").isNotNull() & F.col("ga_session_id").isNotNull()
    )


def session_hits(events: DataFrame, *carry: str) -> DataFrame:
    """Identified hits projected to what a session needs and to the columns ``carry``, with traffic defaults applied."""
    return identified_events(events).select(
        F.col("user_pseudo_id").alias("user_id"),
        "ga_session_id",
        "event_date",
        "event_timestamp",
        traffic_medium().alias("channel_medium"),
        traffic_source().alias("channel_source"),
        is_purchase().alias("is_purchase"),
        purchase_value().alias("purchase_value"),
        *carry,
    )


def aggregate_sessions(hits: DataFrame, *by: str) -> DataFrame:
    """One row per (user_id, ga_session_id), and per value of the columns ``by``, from :func:`session_hits` rows.

    Entry traffic is that of the earliest hit, ties broken by the least
    (medium, source) in code-point order, so the result does not depend on
    row order. Every aggregate is idempotent, so repeated hits change nothing.
    """
    entry = F.min(F.struct("event_timestamp", "channel_medium", "channel_source"))
    return hits.groupBy("user_id", "ga_session_id", *by).agg(
        F.min("event_date").alias("event_date"),
        entry.alias("_entry"),
        F.max("is_purchase").alias("has_purchase"),
        F.max("purchase_value").alias("purchase_value"),
    ).select(
        "user_id",
        "ga_session_id",
        "event_date",
        F.col("_entry.channel_medium").alias("channel_medium"),
        F.col("_entry.channel_source").alias("channel_source"),
        F.col("has_purchase").cast("int").alias("has_purchase"),
        "purchase_value",
        F.col("_entry.event_timestamp").alias("session_start"),
        *by,
    )


def merge_sessions(parts: DataFrame, *by: str) -> DataFrame:
    """Whole sessions from rows that each hold what some of a session's hits say.

    Such a row counts like one hit that starts the session and carries its outcome.
    """
    as_hits = parts.withColumnsRenamed({"session_start": "event_timestamp", "has_purchase": "is_purchase"})
    return aggregate_sessions(as_hits, *by)


def sessions(events: DataFrame) -> DataFrame:
    """Raw hits to one row per user session with entry traffic and purchase outcome."""
    return aggregate_sessions(session_hits(events))
