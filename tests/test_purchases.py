"""Purchase journeys and the monthly report on hand-worked users."""

import pytest

from touchcredit.operators.purchases import monthly_revenue, purchase_journeys
from touchcredit.schemas import SESSIONS
from touchcredit.sources import read_monthly_revenue, write_monthly_revenue

DAY = 86_400_000_000


def sessions(spark, visits):
    """Sessions from (user, day, number within the day, medium, revenue or None without a purchase)."""
    rows = [(u, d * 100 + k, f"2026{10 + d // 30}{1 + d % 30:02}", m, "s", int(v is not None), float(v or 0), d * DAY + k) for u, d, k, m, v in visits]
    return spark.createDataFrame(rows, SESSIONS).repartition(3)


# a buys twice on one day and again later, then keeps visiting; b never buys; c buys at once.
VISITS = [
    ("a", 0, 1, "cpc", None), ("a", 3, 1, " Organic", None), ("a", 3, 2, "(none)", 10), ("a", 3, 3, "a > b", 20),
    ("a", 4, 1, "email", None), ("a", 40, 1, "email", None), ("a", 40, 2, "cpc", 5), ("a", 40, 3, "cpc", None), ("a", 50, 1, "cpc", None),
    ("b", 1, 1, "cpc", None), ("b", 2, 1, "cpc", None), ("c", 7, 1, "cpc", 0),
]


def test_history_is_cut_after_each_purchase(spark):
    found = {(r["user_id"], r["ga_session_id"]): r.asDict() for r in purchase_journeys(sessions(spark, VISITS)).collect()}
    assert {k: r["channel_list"] for k, r in found.items()} == {
        ("a", 302): ["paid_search", "organic_search", "direct"],
        ("a", 303): ["other"],
        ("a", 4002): ["email", "email", "paid_search"],
        ("c", 701): ["paid_search"],
    }
    last = found["a", 4002]
    assert (last["purchase_date"], last["first_visit_date"], last["journey_length"], last["revenue"]) == ("20261111", "20261005", 3, 5.0)
    assert purchase_journeys(sessions(spark, VISITS).where("has_purchase = 0")).count() == 0


def test_monthly_sums_and_rewrite_of_one_month(spark, scratch):
    journeys = purchase_journeys(sessions(spark, VISITS)).persist()
    path = f"{scratch}/report"
    write_monthly_revenue(monthly_revenue(journeys), path)
    first = read_monthly_revenue(spark, path).collect()
    for month, purchases, revenue in (("202610", 3, 30), ("202611", 1, 5)):
        for model in ("first_click", "last_click", "linear", "time_decay", "position_based"):
            rows = [r for r in first if (r["month"], r["model"]) == (month, model)]
            assert sum(r["purchases"] for r in rows) == pytest.approx(purchases)
            assert sum(r["revenue"] for r in rows) == pytest.approx(revenue)
    zero = [r for r in first if (r["month"], r["model"], r["channel"]) == ("202611", "first_click", "paid_search")]
    assert [(r["purchases"], r["revenue"]) for r in zero] == [(0.0, 0.0)]

    later = journeys.where("purchase_date >= '20261101'").selectExpr("purchase_date", "revenue * 2 AS revenue", "channel_list")
    write_monthly_revenue(monthly_revenue(later), path)
    again = read_monthly_revenue(spark, path).collect()
    assert sorted(r for r in again if r["month"] == "202610") == sorted(r for r in first if r["month"] == "202610")
    assert sum(r["revenue"] for r in again if (r["month"], r["model"]) == ("202611", "linear")) == pytest.approx(10)
