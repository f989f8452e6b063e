"""Readers and writers of the tables the jobs exchange."""

from touchcredit.sources.events import read_event_source, read_events
from touchcredit.sources.results import (
    read_comparison,
    read_model_shares,
    read_monthly_revenue,
    read_results,
    read_sequence_shares,
    write_comparison,
    write_monthly_revenue,
)
from touchcredit.sources.snapshots import (
    read_journey_export,
    read_journey_snapshots,
    validate_snapshots,
    write_journey_export,
    write_journey_table,
)
from touchcredit.sources.tables import read_optional_table, read_table, table_path

__all__ = [
    "read_comparison",
    "read_event_source",
    "read_events",
    "read_journey_export",
    "read_journey_snapshots",
    "read_model_shares",
    "read_monthly_revenue",
    "read_optional_table",
    "read_results",
    "read_sequence_shares",
    "read_table",
    "table_path",
    "validate_snapshots",
    "write_comparison",
    "write_journey_export",
    "write_journey_table",
    "write_monthly_revenue",
]
