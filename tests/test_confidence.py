"""Bootstrap bounds against all possible resamples of small journey tables."""

from itertools import product

import numpy as np
import pytest

from tests.helpers import D, E, O, P, fixture_journeys, journey_rows
from touchcredit.operators import compare, confidence


def all_deltas(rows, channels):
    """Markov less last-click points of every equally likely resample, by removing channels from the chain one by one."""
    out = []
    for drawn in product(rows, repeat=len(rows)):
        moves = {}
        for _, touches, conv, _ in drawn:
            walk = ["(start)", *touches, "won" if conv else "lost"]
            for a, b in zip(walk, walk[1:]):
                if a != b:
                    moves.setdefault(a, []).append(b)

        def wins(without=None):
            states = [s for s in moves if s != without]
            chances = np.array([[moves[a].count(b) / len(moves[a]) for b in states] for a in states])
            ends = np.array([moves[a].count("won") / len(moves[a]) for a in states])
            return np.linalg.solve(np.eye(len(states)) - chances, ends)[states.index("(start)")]

        base = wins()
        effects = {c: 1 - wins(c) / base if base and c in moves else 0.0 for c in channels}
        last = {c: sum(conv for _, touches, conv, _ in drawn if touches[-1] == c) for c in channels}
        total, won = sum(effects.values()) or 1, sum(last.values()) or 1
        out.append([100 * (effects[c] / total - last[c] / won) for c in channels])
    return np.array(out).round(6)


def test_bounds_hold_over_all_resamples(spark, monkeypatch):
    rows = [("a", [O, P, D], 1, 1), ("b", [P, D, D], 0, 0), ("c", [E, E], 1, 1), ("d", [P, O], 1, 1), ("e", [D, O], 0, 0)]
    deltas = dict(zip([O, P, D, E], all_deltas(rows, [O, P, D, E]).T))
    for paths in (20_000, 2):  # one block of paths, and several
        monkeypatch.setattr(confidence, "PATHS", paths)
        found = confidence.budget_confidence(confidence.path_counts(journey_rows(spark, rows)).persist()).collect()
        assert {r["channel"] for r in found} == set(deltas)
        for r in found:
            every, low, high = deltas[r["channel"]], r["low_points"], r["high_points"]
            assert (every < low - 1e-6).mean() <= 0.05 and (every <= low + 1e-6).mean() >= 0.01
            assert (every > high + 1e-6).mean() <= 0.05 and (every >= high - 1e-6).mean() >= 0.01
            label = np.where(every > 2, "increase", np.where(every < -2, "decrease", "maintain"))
            assert r["agreement"] == pytest.approx((label == r["recommendation"]).mean(), abs=0.05)


def test_exact_columns_and_order_of_rows(spark):
    journeys = fixture_journeys(spark)
    found = {tuple(r) for r in confidence.budget_confidence(confidence.path_counts(journeys).persist(), 400).collect()}
    wanted = {r["channel"]: (r["delta_points"], r["recommendation"]) for r in compare.budget_recommendation(compare.compare_models(journeys)).collect()}
    assert {r[0] for r in found} == set(wanted)
    for channel, delta, advice, *_ in found:
        assert delta == pytest.approx(wanted[channel][0], abs=1e-9) and advice == wanted[channel][1]
    mixed = confidence.path_counts(journeys.orderBy("journey_length").repartition(5)).persist()
    assert {tuple(r) for r in confidence.budget_confidence(mixed, 400).collect()} == found
    assert confidence.budget_confidence(confidence.path_counts(journeys.where("false"))).count() == 0
