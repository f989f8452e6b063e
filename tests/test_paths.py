"""The models give the same results from journeys in parts as from whole journeys."""

import random

import pytest

from tests.oracle_compare import same_rows
from touchcredit.operators import markov, rules, shapley
from touchcredit.operators.compare import compare_models
from touchcredit.operators.journeys import DAY_MICROS, journeys_from_sessions
from touchcredit.operators.paths import journey_parts, recent_channels
from touchcredit.schemas import SESSIONS

MEDIA = ["cpc", " Organic", "(none)", "email", "referral", "social", "newsletter > weekly", "display"]


def made_up_sessions(spark, seed=3, users=60):
    """Users with 1 to 12 sessions and one with 400, several on some days and at equal times."""
    rng = random.Random(seed)
    rows = []
    for u in range(users):
        for k in range(400 if u == 0 else rng.randint(1, 12)):
            start = rng.randint(0, 9) * DAY_MICROS + rng.randint(0, 3)
            rows.append((f"u{u}", k, "20261001", rng.choice(MEDIA), "s", int(rng.random() < 0.1), 1.0, start))
    return spark.createDataFrame(rows, SESSIONS).repartition(5)


@pytest.mark.parametrize(
    "model",
    [
        rules.first_click, rules.last_click, rules.linear, rules.time_decay, rules.position_based, rules.journey_credit,
        markov.markov_transitions, markov.markov, shapley.coalitions, shapley.shapley, compare_models,
        lambda j: markov.markov(j, converting_only=True), lambda j: shapley.coalitions(j, 2),
    ],
)
def test_parts_and_whole_journeys_agree(spark, model):
    sessions = made_up_sessions(spark)
    ok, why = same_rows(model(journey_parts(sessions)).collect(), model(journeys_from_sessions(sessions)).collect())
    assert ok, why


def test_parts_of_a_worked_user(spark):
    visits = [(0, 1, "cpc", 0), (0, 2, "a > b", 0), (2, 3, "email", 1), (5, 4, "cpc", 0)]
    rows = [("a", k, "20261001", m, "s", bought, 0.0, day * DAY_MICROS) for day, k, m, bought in visits]
    sessions = spark.createDataFrame(rows + [("once", 1, "20261001", "cpc", "s", 1, 0.0, 0)], SESSIONS)
    parts = sorted(journey_parts(sessions).collect(), key=lambda r: r["before"])
    assert [tuple(r) for r in parts] == [
        ("a", 1, ["paid_search", "other", "other"], 0, 5, "email"),
        ("a", 1, ["email"], 3, 5, "paid_search"),
        ("a", 1, ["paid_search"], 4, 5, None),
    ]
    assert [r["coalition"] for r in recent_channels(journey_parts(sessions), 2).collect()] == [["email", "paid_search"]]
    assert journey_parts(sessions.limit(0)).count() == 0
