"""Audit of the event export before journeys are built from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.constants import CONVERSION_EVENT
from touchcredit.functions.events import session_id
from touchcredit.schemas import EVENTS


def unusable_reason() -> Column:
    """Why journeys cannot use a hit: 'without_user' or 'without_session'; null for usable hits."""
    return F.when(F.col("user_pseudo_id").isNull(), "without_user").when(session_id().isNull(), "without_session")


def unusable_hits(events: DataFrame) -> DataFrame:
    """The hits that journeys cannot use, as they are, with their ``reason``."""
    return events.withColumn("reason", unusable_reason()).where("reason IS NOT NULL")


def row_digest() -> Column:
    """SHA-256 of all columns of a hit: equal for equal hits, nulls included, and for no others.

    Zeros count as equal whatever their sign, as they do when rows are compared.
    """
    text = F.to_json(F.struct(*EVENTS.names), {"ignoreNullFields": "false"})
    # A quote inside a string is escaped, so these patterns match the two fields only.
    for field, end in (("double_value", "}"), ("purchase_revenue", ",")):
        text = F.replace(text, F.lit(f'{field}":-0.0{end}'), F.lit(f'{field}":0.0{end}'))
    return F.unhex(F.sha2(text, 256))


def repeated_hits(events: DataFrame) -> DataFrame:
    """(shard_date, repeated_hits): rows beyond the first of each group that agree in every column.

    Only a digest of each row is shuffled, never the row with its nested parameters.
    """
    groups = events.groupBy("shard_date", row_digest().alias("digest")).agg((F.count("*") - 1).alias("more"))
    return groups.groupBy("shard_date").agg(F.sum("more").alias("repeated_hits"))


def audit_shards(events: DataFrame) -> DataFrame:
    """One row per export shard: the shard before it, and counts of hits that need attention.

    All counts but ``repeated_hits`` count repeated rows each time. A missing day shows as a
    gap between ``previous_shard_date`` and ``shard_date``.
    """
    purchase = F.col("event_name") == CONVERSION_EVENT
    reason = unusable_reason()
    counts = events.groupBy("shard_date").agg(
        F.count("*").alias("hits"),
        F.count_if(reason == "without_user").alias("without_user"),
        F.count_if(reason == "without_session").alias("without_session"),
        F.count_if(F.col("event_date") < F.col("shard_date")).alias("late_hits"),
        F.count_if(purchase).alias("purchases"),
        F.count_if(purchase & F.col("ecommerce.purchase_revenue").isNull()).alias("purchases_without_revenue"),
    )
    before = F.lag("shard_date").over(Window.orderBy("shard_date"))  # one row per day of the export
    return counts.join(repeated_hits(events), "shard_date", "left").select(
        "shard_date",
        before.alias("previous_shard_date"),
        "hits",
        F.coalesce("repeated_hits", F.lit(0)).alias("repeated_hits"),
        "without_user",
        "without_session",
        "late_hits",
        "purchases",
        "purchases_without_revenue",
    )
