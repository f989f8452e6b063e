"""Incremental maintenance of sessions, journeys and their rollups as export shards arrive."""

from touchcredit.streaming.incremental import (
    apply_batch,
    current_journeys,
    current_sessions,
    daily_channel_sessions,
    last_click_shares,
)

__all__ = [
    "apply_batch",
    "current_journeys",
    "current_sessions",
    "daily_channel_sessions",
    "last_click_shares",
]
