"""Column expressions used by the operators. All are Spark built-ins."""

from touchcredit.functions.channels import channel_ids, map_channel, map_path, strip_outer_space
from touchcredit.functions.events import (
    event_param,
    is_purchase,
    purchase_value,
    session_id,
    traffic_medium,
    traffic_source,
)

__all__ = [
    "channel_ids",
    "event_param",
    "is_purchase",
    "map_channel",
    "map_path",
    "purchase_value",
    "session_id",
    "strip_outer_space",
    "traffic_medium",
    "traffic_source",
]
