"""Model invariants on random small journey tables."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.helpers import journey_rows
from touchcredit.operators import markov, rules, shapley

CHANNELS = ["organic_search", "paid_search", "direct", "referral", "email"]

journey = st.tuples(st.lists(st.sampled_from(CHANNELS), min_size=1, max_size=9), st.integers(0, 1))
tables = st.lists(journey, min_size=1, max_size=25)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tables)
def test_credit_sums_and_markov_base(spark, table):
    rows = [(f"u{k}", chans, conv, float(conv)) for k, (chans, conv) in enumerate(table)]
    j = journey_rows(spark, rows)
    conversions = sum(conv for _, conv in table)
    long = rules.rule_credit_long(j).collect()
    for model in ("first_click", "last_click", "linear", "time_decay", "position_based"):
        total = sum(r["conversions"] for r in long if r["model"] == model)
        assert total == pytest.approx(conversions)
    credit = sum(r["credit"] for r in shapley.shapley(j).collect())
    assert credit == pytest.approx(conversions)
    # Followed step by step, the chain converts as often as the journeys do.
    edges = markov.markov_transitions(j).collect()
    at = {"(start)": 1.0}
    for _ in range(500):
        moved = {state: chance for state, chance in at.items() if state in ("(conversion)", "(null)")}
        for e in edges:
            moved[e["to_state"]] = moved.get(e["to_state"], 0.0) + at.get(e["from_state"], 0.0) * e["probability"]
        at = moved
    assert at.get("(conversion)", 0.0) == pytest.approx(conversions / len(table))
    effects = {r["channel"]: r["removal_effect"] for r in markov.markov_removal_effects(j).collect()}
    assert set(effects) == {c for chans, _ in table for c in chans} and all(0 <= e <= 1 for e in effects.values())
