"""The learned model on a planted signal, and the store round trip."""

import random

import numpy as np
import pytest

from tests.helpers import journey_rows
from touchcredit.operators import sequence_model as sm
from touchcredit.operators.sequences import stratified_split

CHANNELS = ["organic_search", "paid_search", "direct", "referral", "email", "social"]


def _planted(n=1500, seed=7, both=False):
    """Made-up journeys that convert exactly when paid_search comes before a direct visit.

    With ``both``, every journey holds paid_search and direct once each, so
    only their order tells converters apart.
    """
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        chans = [rng.choice(CHANNELS) for _ in range(rng.randint(2, 6))]
        if both:
            others = [c for c in chans if c not in ("paid_search", "direct")][:4]
            pair = ["paid_search", "direct"] if rng.random() < 0.5 else ["direct", "paid_search"]
            i, j = sorted(rng.sample(range(len(others) + 2), 2))
            chans = others[:]
            chans.insert(i, pair[0])
            chans.insert(j, pair[1])
        converts = any(c == "paid_search" and "direct" in chans[i + 1 :] for i, c in enumerate(chans))
        rows.append((f"u{k:05d}", chans, int(converts), 10.0 if converts else 0.0))
    return rows


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory):
    journeys = journey_rows(spark, _planted()).persist()
    model = sm.fit_sequence_model(journeys, str(tmp_path_factory.mktemp("fit")), epochs=12, max_len=6)
    return journeys, model


def test_learns_planted_signal(fitted):
    journeys, model = fitted
    split = stratified_split(journeys)
    metrics = sm.evaluate_predictions(split, sm.score_journeys(journeys, model)).first()
    assert metrics["auc"] > 0.7
    assert metrics["test_journeys"] == 300


def test_store_round_trip_and_saliency(spark, fitted, tmp_path):
    journeys, model = fitted
    path = str(tmp_path / "model")
    sm.save_model(spark, model, path)
    back = sm.load_model(spark, path)
    assert back.max_len == model.max_len
    a = {r["user_id"]: r["probability"] for r in sm.score_journeys(journeys, model).collect()}
    b = {r["user_id"]: r["probability"] for r in sm.score_journeys(journeys, back).collect()}
    assert a == b
    sal = sm.touch_saliency(journeys, back)
    assert sal.filter("saliency < 0").count() == 0
    shares = sm.sequence_attribution(sal).collect()
    assert sum(r["lstm_deep_learning"] for r in shares) == pytest.approx(1.0)
    with pytest.raises(FileNotFoundError):
        sm.load_model(spark, str(tmp_path / "missing"))


def test_shards_stay_near_their_size_and_ignore_the_cores(spark):
    rows = spark.range(40_000).selectExpr("concat('u', id) AS user_id")
    counts = {n: {r["shard"]: r["count"] for r in sm.with_shards(rows.repartition(n), 40_000, 2_000).groupBy("shard").count().collect()} for n in (2, 4)}
    assert counts[2] == counts[4] and len(counts[2]) == 20
    assert max(counts[2].values()) < 2_300


def test_shard_weights_are_summed_over_all_groups(spark):
    rows = [(k, k + 1, 0.5 * k, 3 + k % 2, np.full(4, float(k)).tobytes()) for k in range(10)]
    states = spark.createDataFrame(rows, sm.STATE).repartition(3)
    out = sm.summed_states(states, len(rows))
    (total,) = out.collect()
    assert (total["rows"], total["loss"], total["t"]) == (55, 22.5, 4)
    assert np.frombuffer(total["state"]).tolist() == [45.0] * 4


def test_changed_journeys_do_not_get_the_old_model(spark):
    from touchcredit.plans.sequence_jobs import model_path

    rows = [("a", ["direct", "email"], 1, 1.0), ("b", ["email", "direct"], 0, 0.0)]
    first = model_path(journey_rows(spark, rows))
    assert first == model_path(journey_rows(spark, rows[::-1]))
    assert first != model_path(journey_rows(spark, [rows[0], ("b", ["email", "direct"], 1, 1.0)]))
