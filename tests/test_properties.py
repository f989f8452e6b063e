"""Invariants of the models on the event tables: sums, normalization, order independence."""

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle_compare import same_rows
from touchcredit.operators import compare, markov, rules, shapley
from touchcredit.operators.journeys import journeys
from touchcredit.sources import read_events


@pytest.fixture(scope="module")
def event_journeys(spark, data_root):
    return journeys(read_events(spark, os.path.join(data_root, "odd"))).persist()


def test_results_do_not_depend_on_order_or_partitioning(event_journeys):
    shuffled = event_journeys.repartition(7).orderBy(F.rand(3))
    a = [tuple(r) for r in compare.compare_models(event_journeys).collect()]
    b = [tuple(r) for r in compare.compare_models(shuffled).collect()]
    assert same_rows(a, b)[0]


def test_model_sums(event_journeys):
    converting = event_journeys.filter("has_conversion = 1").count()
    long = rules.rule_credit_long(event_journeys)
    for row in long.groupBy("model").agg(F.sum("conversions").alias("c"), F.sum("share").alias("s")).collect():
        assert row["c"] == pytest.approx(converting) and row["s"] == pytest.approx(1.0)
    sh = shapley.shapley(event_journeys)
    assert sh.agg(F.sum("credit")).first()[0] == pytest.approx(converting)
    assert sh.agg(F.sum("share")).first()[0] == pytest.approx(1.0)


def test_markov_probabilities_and_effects(event_journeys):
    edges = markov.markov_transitions(event_journeys)
    for row in edges.groupBy("from_state").agg(F.sum("probability").alias("p")).collect():
        assert row["p"] == pytest.approx(1.0)
    effects = markov.markov(event_journeys).collect()
    assert all(0.0 <= r["removal_effect"] <= 1.0 for r in effects)
    assert sum(r["share"] for r in effects) == pytest.approx(1.0)
