"""Degenerate journey tables: every model and report still answers, with the right shape."""

import pytest

from tests.helpers import journey_rows
from touchcredit.operators import compare, describe, markov, rules, sequences, shapley


def _all_reports(j):
    return {
        "compare": compare.compare_models(j).collect(),
        "kpis": describe.journey_kpis(j).collect(),
        "frequency": describe.channel_frequency(j).collect(),
        "positions": describe.channel_positions(j).collect(),
        "funnel": describe.first_touch_funnel(j).collect(),
        "credit": rules.journey_credit(j).collect(),
        "coalitions": shapley.coalitions(j).collect(),
    }


def test_empty_input(spark):
    out = _all_reports(journey_rows(spark, []))
    assert out["compare"] == [] and out["frequency"] == [] and out["credit"] == []
    kpis = out["kpis"][0]
    assert kpis["journeys"] == 0 and kpis["conversion_rate_pct"] is None and kpis["total_revenue"] == 0.0


def test_no_conversions(spark):
    j = journey_rows(spark, [("a", ["direct", "email"], 0, 0.0), ("b", ["email"], 0, 0.0)])
    assert rules.linear(j).count() == 0
    assert shapley.shapley(j).count() == 0
    m = {r["channel"]: r for r in markov.markov(j).collect()}
    assert set(m) == {"direct", "email"} and all(r["share"] == 0.0 for r in m.values())
    rows = compare.compare_models(j).collect()
    assert {r["channel"] for r in rows} == {"direct", "email"}
    assert all(r[m_] == 0.0 for r in rows for m_ in ("first_click", "markov", "shapley"))


def test_only_conversions_and_one_channel(spark):
    j = journey_rows(spark, [("a", ["social", "social", "social"], 1, 5.0), ("b", ["social"], 1, 1.0)])
    rows = compare.compare_models(j).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["channel"] == "social"
    for model in ("first_click", "last_click", "linear", "time_decay", "position_based", "markov", "shapley"):
        assert r[model] == pytest.approx(1.0)


def test_one_touch_journeys(spark):
    j = journey_rows(spark, [("a", ["direct"], 1, 5.0), ("b", ["email"], 1, 3.0), ("c", ["direct"], 0, 0.0)])
    credit = rules.journey_credit(j).collect()
    assert all(r["credit"] == 1.0 for r in credit if r["model"] != "first_click" or r["touchpoint_number"] == 1)
    pos = {r["channel"]: (r["first"], r["middle"], r["last"]) for r in describe.channel_positions(j).collect()}
    assert pos == {"direct": (2, 0, 2), "email": (1, 0, 1)}
    feats = sequences.sequence_features(j, 2).collect()
    assert all(f["features"][0][1] == 1.0 and f["features"][1] == [-1.0, -1.0] for f in feats)


def test_unknown_channel_gets_other_id(spark):
    j = journey_rows(spark, [("a", ["tv", "Direct", "direct"], 1, 1.0)])
    ids = sequences.encode_channels(j).first()["channel_ids"]
    assert ids == [4, 4, 2]


def test_comparison_with_a_model_missing(spark):
    t = spark.createDataFrame([("a", 0.5, None), ("b", 0.5, 1.0)], "channel string, first_click double, markov double")
    spreads = {r["channel"]: r["spread_points"] for r in compare.model_disagreement(t).collect()}
    assert spreads == {"a": 0.0, "b": pytest.approx(50.0)}
    with pytest.raises(ValueError):
        compare.budget_recommendation(t)
    prof = compare.channel_profile(t, "a").first()
    assert prof["highest_model"] == "first_click" and prof["lowest_model"] == "first_click"
