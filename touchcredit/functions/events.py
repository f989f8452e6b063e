"""Expressions over the nested fields of one hit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchcredit.constants import CONVERSION_EVENT, DEFAULT_MEDIUM, DEFAULT_SOURCE, SESSION_PARAM


def event_param(key: str, field: str = "int_value", params: str = "event_params") -> Column:
    """Value field of the first parameter whose key equals ``key`` exactly.

    Null when the list is null or empty, when no entry has the key, or when
    that entry's field is null. Other keys and their order do not matter.
    """
    matches = F.filter(F.col(params), lambda p: p["key"] == F.lit(key))
    return F.get(matches, 0)["value"][field]


def session_id() -> Column:
    """The integer session id of a hit (a string-only value does not count)."""
    return event_param(SESSION_PARAM, "int_value")


def _blank_to(col: Column, default: str) -> Column:
    return F.coalesce(F.nullif(col, F.lit("")), F.lit(default))


def traffic_medium() -> Column:
    """Medium of the hit; null or empty becomes '(none)'. Nothing else changes."""
    return _blank_to(F.col("traffic_source.medium"), DEFAULT_MEDIUM)


def traffic_source() -> Column:
    """Source of the hit; null or empty becomes '(direct)'. Nothing else changes."""
    return _blank_to(F.col("traffic_source.source"), DEFAULT_SOURCE)


def is_purchase() -> Column:
    """1 on a conversion hit (event name compared case-sensitively), else 0."""
    return F.when(F.col("event_name") == F.lit(CONVERSION_EVENT), F.lit(1)).otherwise(F.lit(0))


def purchase_value() -> Column:
    """Revenue on a conversion hit (null if missing), 0.0 on every other hit."""
    return (
        F.when(F.col("event_name") == F.lit(CONVERSION_EVENT), F.col("ecommerce.purchase_revenue"))
        .otherwise(F.lit(0.0))
        .cast("double")
    )
