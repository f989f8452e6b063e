"""The reconciled revenue against the purchase hits and the journeys it explains."""

import os

import pytest

from touchcredit.plans import queries


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_purchases_are_told_and_counted_ones_are_the_journeys_revenue(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rows = queries.revenue_reconciliation_query(spark, root).collect()
    hits = queries.read_events_query(spark, root).where("lower(event_name) = 'purchase'").count()
    assert sum(r["purchases"] for r in rows) == hits
    counted = sum(r["revenue"] for r in rows if r["outcome"] == "counted")
    assert counted == pytest.approx(queries.journey_kpis_query(spark, root).first()["total_revenue"])
