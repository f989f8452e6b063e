from fractions import Fraction as Fr

import pytest

from tests.helpers import D, E, O, P, R, as_dict, col_sum, fixture_journeys, journey_rows
from touchcredit.operators import markov as mk
from touchcredit.operators import rules, shapley


def approx_map(expected):
    return {k: pytest.approx(float(v), abs=1e-6) for k, v in expected.items()}


@pytest.mark.parametrize(
    "model,expected",
    [
        ("first_click", {D: Fr(1, 4), O: Fr(1, 2), P: Fr(1, 4)}),
        ("last_click", {D: Fr(3, 4), R: Fr(1, 4)}),
        ("linear", {D: Fr(13, 24), O: Fr(7, 24), P: Fr(1, 9), R: Fr(1, 18)}),
        ("time_decay", {D: Fr(53, 96), O: Fr(55, 192), P: Fr(19, 192), R: Fr(1, 16)}),
        ("position_based", {D: Fr(139, 280), O: Fr(69, 280), P: Fr(3, 20), R: Fr(3, 28)}),
    ],
)
def test_rule_model_shares(spark, model, expected):
    out = rules.rule_credit(fixture_journeys(spark), model)
    assert as_dict(out, "channel", "share") == approx_map(expected)
    assert col_sum(out, "conversions") == pytest.approx(4.0)
    long = rules.rule_credit_long(fixture_journeys(spark)).filter(f"model = '{model}'")
    assert as_dict(long, "channel", "share") == approx_map(expected)


def test_journey_credit_sums_to_one_per_journey(spark):
    credit = rules.journey_credit(fixture_journeys(spark))
    sums = credit.groupBy("user_id", "model").sum("credit").collect()
    assert len(sums) == 4 * 5
    assert all(r[2] == pytest.approx(1.0) for r in sums)
    # u7 has nine touches: five models give 45 rows, zeros included
    assert credit.filter("user_id = 'u7'").count() == 45


def test_time_decay_closed_form_matches_direct_sum(spark):
    rows = [(f"j{n}", ["direct"] * n, 1, 1.0) for n in range(1, 40)]
    credit = rules.journey_credit(journey_rows(spark, rows), models=("time_decay",))
    got = {(r["user_id"], r["touchpoint_number"]): r["credit"] for r in credit.collect()}
    for n in range(1, 40):
        raw = [0.5 ** ((n - 1 - i) // 7) for i in range(n)]
        for i in range(n):
            assert got[(f"j{n}", i + 1)] == pytest.approx(raw[i] / sum(raw))


def test_markov_transitions(spark):
    edges = mk.markov_transitions(fixture_journeys(spark))
    assert edges.count() == 18
    per_source = edges.groupBy("from_state").sum("probability").collect()
    assert all(r[1] == pytest.approx(1.0) for r in per_source)


def test_markov_removal_and_shares(spark):
    j = fixture_journeys(spark)
    effects = as_dict(mk.markov_removal_effects(j), "channel", "removal_effect")
    assert effects == approx_map({D: 0.848039, O: 0.583333, P: 0.368182, R: 0.368056, E: 0.130757})
    shares = as_dict(mk.markov(j), "channel", "share")
    assert shares == approx_map({D: 0.368975, O: 0.253803, P: 0.160193, R: 0.160138, E: 0.056891})
    conv = as_dict(mk.markov(j, converting_only=True), "channel", "share")
    assert conv == approx_map({D: 0.370912, O: 0.288487, P: 0.167509, R: 0.173092})


def test_markov_base_probability_is_conversion_rate():
    import pandas as pd

    edges = pd.DataFrame(
        {"from_state": ["(start)", "(start)", "a", "b"], "to_state": ["a", "b", "(conversion)", "(null)"],
         "probability": [0.25, 0.75, 1.0, 1.0]}
    )
    out = mk.solve_removal_effects(edges).set_index("channel")["removal_effect"].to_dict()
    assert out == {"a": pytest.approx(1.0), "b": pytest.approx(0.0)}


def test_markov_no_conversions(spark):
    j = journey_rows(spark, [("a", [D, O], 0, 0), ("b", [O], 0, 0)])
    out = mk.markov(j).collect()
    assert {r["channel"] for r in out} == {D, O}
    assert all(r["removal_effect"] == 0 and r["share"] == 0 for r in out)


def test_shapley(spark):
    j = fixture_journeys(spark)
    out = shapley.shapley(j)
    assert as_dict(out, "channel", "share") == approx_map({D: Fr(31, 32), O: Fr(1, 96), P: Fr(5, 96), R: Fr(-1, 32)})
    assert col_sum(out, "credit") == pytest.approx(4.0)
    single = shapley.shapley_single_channel(shapley.coalitions(j))
    assert as_dict(single, "channel", "share") == {D: pytest.approx(1.0)}


def test_shapley_matches_permutation_enumeration(spark):
    from itertools import permutations

    rows = [
        ("a", [D, O, P, R, E], 1, 1), ("b", [O, P], 0, 0), ("c", [P, O], 1, 1), ("d", [D], 1, 1),
        ("e", [O], 0, 0), ("f", [R, O, P], 1, 1), ("g", [P], 1, 1), ("h", [O, D], 0, 0), ("i", [D, O], 1, 1),
    ]
    j = journey_rows(spark, rows)
    table = {tuple(r["coalition"]): r for r in shapley.coalitions(j).collect()}

    def v(s):
        r = table.get(tuple(sorted(s)))
        return r["conversion_rate"] if r else 0.0

    expected = {}
    for key, r in table.items():
        if r["conversions"] == 0:
            continue
        perms = list(permutations(key))
        for c in key:
            phi = 0.0
            for p in perms:
                before = set(p[: p.index(c)])
                phi += v(before | {c}) - (v(before) if before else 0.0)
            expected[c] = expected.get(c, 0.0) + phi / len(perms) * r["journeys"]
    got = as_dict(shapley.shapley(j), "channel", "credit")
    assert got == approx_map(expected)


def test_approx_channel_reach_exact_for_small_counts(spark):
    from touchcredit.operators.describe import approx_channel_reach

    rows = [(f"user{k}.{k % 7}", "organic" if k % 3 else "cpc") for k in range(250)]
    sessions = spark.createDataFrame(rows, "user_id string, channel_medium string")
    got = {r["channel"]: r["users_estimate"] for r in approx_channel_reach(sessions).collect()}
    assert got == {"organic_search": 166.0, "paid_search": 84.0}


def test_markov_solves_graphs_of_thousands_of_states():
    import numpy as np
    import pandas as pd

    names = [f"c{k}" for k in range(2_500)]
    edges = pd.DataFrame(
        [("(start)", c, 1 / len(names)) for c in names] + [(c, "(conversion)", 0.5) for c in names] + [(c, "(null)", 0.5) for c in names],
        columns=["from_state", "to_state", "probability"],
    )
    out = mk.solve_removal_effects(edges)
    assert len(out) == len(names) and np.allclose(out["removal_effect"], 1 / len(names))


def test_transition_matrix_rows_sum_to_one(spark):
    from tests.helpers import journey_rows

    rows = [("a", ["direct", "email"], 1, 1.0), ("b", ["direct", "direct", "social"], 0, 0.0)]
    matrix = {r["from_state"]: r.asDict() for r in mk.markov_transition_matrix(mk.markov_transitions(journey_rows(spark, rows))).collect()}
    assert set(matrix) == {"(start)", "direct", "email", "social"}
    assert matrix["direct"]["email"] == matrix["direct"]["social"] == 0.5 and matrix["direct"]["direct"] == 0.0
    assert matrix["email"]["conversion"] == matrix["social"]["drop_off"] == 1.0
