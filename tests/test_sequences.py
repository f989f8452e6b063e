import pytest
from pyspark.errors import PySparkException

from tests.helpers import fixture_journeys, journey_rows
from touchcredit.operators import sequences as S
from touchcredit.operators.sequence_model import prediction_metrics, roc_auc


def test_length_cap_and_features(spark):
    j = fixture_journeys(spark)
    cap = S.sequence_length_cap(j).first()
    assert cap["p95"] == pytest.approx(6.9) and cap["max_len"] == 6
    feats = {r["user_id"]: r["features"] for r in S.sequence_features(j, 6).collect()}
    assert feats["u1"] == [[0, 0], [0.125, 0.5], [0.25, 1], [-1, -1], [-1, -1], [-1, -1]]
    expected = [[0.375, 0.375], [0.25, 0.5], [0, 0.625], [0.25, 0.75], [0.25, 0.875], [0.375, 1]]
    assert feats["u7"] == [[pytest.approx(a), pytest.approx(b)] for a, b in expected]


def test_one_touch_position_is_one(spark):
    j = journey_rows(spark, [("s", ["tv"], 1, 1.0)])
    assert S.sequence_features(j, 3).first()["features"] == [[0.5, 1.0], [-1, -1], [-1, -1]]


def test_stratified_split_counts_and_determinism(spark):
    rows = [(f"u{k}", ["direct"], 1 if k % 7 == 0 else 0, 0.0) for k in range(1003)]
    j = journey_rows(spark, rows)
    split = {r["user_id"]: r for r in S.stratified_split(j).collect()}
    tests = [r for r in split.values() if r["split"] == "test"]
    import math

    assert len(tests) == math.ceil(0.2 * 1003)
    for label in (0, 1):
        n = sum(1 for r in split.values() if r["label"] == label)
        t = sum(1 for r in tests if r["label"] == label)
        assert abs(t - 0.2 * n) <= 1
    again = {r["user_id"]: r["split"] for r in S.stratified_split(j.repartition(5).orderBy("user_id")).collect()}
    assert again == {u: r["split"] for u, r in split.items()}


def test_class_weights(spark):
    split = spark.createDataFrame([(f"u{k}", 1 if k < 2 else 0, "train") for k in range(10)], "user_id string, label int, split string")
    w = {r["label"]: r["weight"] for r in S.class_weights(split).collect()}
    assert w == {0: pytest.approx(0.625), 1: pytest.approx(2.5)}
    with pytest.raises(PySparkException, match="both labels"):
        S.class_weights(split.filter("label = 0")).collect()


def test_metrics(spark):
    scored = spark.createDataFrame(
        [("a", 1.0, 0.9), ("b", 0.0, 0.6), ("c", 1.0, 0.6), ("d", 1.0, 0.4), ("e", 0.0, 0.2)],
        "user_id string, label float, probability double",
    )
    assert roc_auc(scored) == pytest.approx(0.75)
    m = prediction_metrics(scored).first()
    assert m["accuracy"] == pytest.approx(0.6)


def test_training_set_summary_counts_each_set(spark):
    rows = [("train", 1), ("train", 0), ("train", 0), ("train", 1)]
    split = spark.createDataFrame(rows, "split string, label int")
    cap = spark.createDataFrame([(5,)], "max_len int")
    found = {r["split"]: tuple(r)[1:] for r in S.training_set_summary(split, cap).collect()}
    assert found == {"all": (4, 2, 0.5, 5), "train": (4, 2, 0.5, 5), "test": (0, 0, None, 5)}
