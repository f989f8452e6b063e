"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_PARAM_VALUE = T.StructType(
    [
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.LongType()),
        T.StructField("double_value", T.DoubleType()),
    ]
)

# One tracked hit, in the layout of a daily analytics export.
EVENTS = T.StructType(
    [
        T.StructField("event_date", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField(
            "event_params",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("key", T.StringType()),
                        T.StructField("value", EVENT_PARAM_VALUE),
                    ]
                )
            ),
        ),
        T.StructField("event_bundle_sequence_id", T.LongType()),
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("user_first_touch_timestamp", T.LongType()),
        T.StructField(
            "device",
            T.StructType(
                [
                    T.StructField("category", T.StringType()),
                    T.StructField("operating_system", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "geo",
            T.StructType(
                [
                    T.StructField("country", T.StringType()),
                    T.StructField("city", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "traffic_source",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("medium", T.StringType()),
                    T.StructField("source", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "ecommerce",
            T.StructType(
                [
                    T.StructField("purchase_revenue", T.DoubleType()),
                    T.StructField("total_item_quantity", T.LongType()),
                    T.StructField("transaction_id", T.StringType()),
                ]
            ),
        ),
        T.StructField("shard_date", T.StringType()),
    ]
)

SESSIONS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("ga_session_id", T.LongType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("channel_medium", T.StringType()),
        T.StructField("channel_source", T.StringType()),
        T.StructField("has_purchase", T.IntegerType()),
        T.StructField("purchase_value", T.DoubleType()),
        T.StructField("session_start", T.LongType()),
    ]
)

_JOURNEY_BASE = [
    T.StructField("user_id", T.StringType()),
    T.StructField("journey_medium_path", T.StringType()),
    T.StructField("journey_source_path", T.StringType()),
    T.StructField("has_conversion", T.IntegerType()),
    T.StructField("conversion_value", T.DoubleType()),
    T.StructField("journey_length", T.LongType()),
    T.StructField("first_visit_date", T.StringType()),
    T.StructField("last_visit_date", T.StringType()),
    T.StructField("journey_path", T.StringType()),
]

# The journey table: one row per user, channel_list in visit order.
JOURNEYS = T.StructType(
    _JOURNEY_BASE + [T.StructField("channel_list", T.ArrayType(T.StringType()))]
)

# The same journey as a text export leaves it: channel_list pipe-joined.
JOURNEY_EXPORT = T.StructType(
    _JOURNEY_BASE + [T.StructField("channel_list", T.StringType())]
)

JOURNEY_COLUMNS: tuple[str, ...] = tuple(f.name for f in JOURNEYS.fields)
