"""Comparison reports on a two-model table whose shares are exact in binary."""

import pytest

from tests.helpers import fixture_journeys
from touchcredit.operators import compare

ROWS = [("v", 0.25, 0.3125), ("w", 0.25, 0.1875), ("x", 0.125, 0.140625), ("y", 0.125, 0.109375), ("z", 0.25, 0.25)]


@pytest.fixture()
def table(spark):
    return spark.createDataFrame(ROWS, "channel string, last_click double, markov double")


def test_valuation_delta_is_strict(table):
    out = {r["channel"]: r["direction"] for r in compare.valuation_delta(table, 1.5625).collect()}
    assert out == {"v": "undervalued", "w": "overvalued", "x": "similar", "y": "similar", "z": "similar"}


def test_budget_recommendation(table):
    out = {r["channel"]: r["recommendation"] for r in compare.budget_recommendation(table).collect()}
    assert out == {"v": "increase", "w": "decrease", "x": "maintain", "y": "maintain", "z": "maintain"}


def test_channel_profile_ties_to_earliest_model(table):
    z = compare.channel_profile(table, " Z ").collect()
    assert len(z) == 1 and z[0]["highest_model"] == "last_click" and z[0]["lowest_model"] == "last_click"
    v = compare.channel_profile(table, "v").first()
    assert (v["uncertainty"], v["spread_points"]) == ("high", pytest.approx(6.25))
    assert compare.channel_profile(table, "nope").count() == 0


def test_missing_model_is_an_error(spark):
    only = spark.createDataFrame([("a", 0.5)], "channel string, markov double")
    with pytest.raises(ValueError):
        compare.valuation_delta(only)


def test_normalize_and_long(spark):
    t = spark.createDataFrame([("a", 2.0, None), ("b", 6.0, -1.0), ("c", None, float("nan"))], "channel string, m1 double, m2 double")
    shares = {(r["channel"], r["model"]): r["share"] for r in compare.normalize_shares(t).collect()}
    assert shares[("a", "m1")] == 0.25 and shares[("c", "m1")] == 0.0
    assert shares[("b", "m2")] == -1.0
    long = compare.comparison_long(t).collect()
    assert len(long) == 6


def test_sequence_vs_statistical(spark, table):
    seq = spark.createDataFrame([("v", 0.5), ("q", 0.5)], "channel string, lstm_deep_learning double")
    out = {r["channel"]: tuple(r)[1:] for r in compare.sequence_vs_statistical(table, seq).collect()}
    assert out["q"] == (0.0, 0.0, 0.5) and out["w"] == (0.1875, 0.25, 0.0)


def test_length_bins_cover_every_journey(spark):
    from tests.helpers import journey_rows
    from touchcredit.operators.describe import length_bins

    rows = [(f"u{k}", ["direct"] * (1 + k % 13), k % 2, 0.0) for k in range(100)]
    out = length_bins(journey_rows(spark, rows), bins=4).collect()
    assert [(r["bin"], r["lower"], r["upper"]) for r in out] == [(1, 1.0, 4.0), (2, 4.0, 7.0), (3, 7.0, 10.0), (4, 10.0, 13.0)]
    lengths = [1 + k % 13 for k in range(100)]
    assert [r["journeys"] for r in out] == [
        sum(1 for n in lengths if low <= n < high) for low, high in ((1, 4), (4, 7), (7, 10), (10, 14))
    ]


def test_length_bins_may_be_empty_or_single(spark):
    from tests.helpers import journey_rows
    from touchcredit.operators.describe import length_bins

    lengths = [2, 2, 3, 12]
    out = length_bins(journey_rows(spark, [(f"u{k}", ["direct"] * n, 0, 0.0) for k, n in enumerate(lengths)])).collect()
    assert [r["journeys"] for r in out] == [3, 0, 1]
    same = length_bins(journey_rows(spark, [("a", ["direct"] * 3, 0, 0.0), ("b", ["email"] * 3, 1, 1.0)])).collect()
    assert [tuple(r) for r in same] == [(1, 3.0, 3.0, 2)]


def test_profiles_of_all_channels_hold_the_single_ones(spark, data_root):
    import os

    from touchcredit.operators.compare import channel_profile, channel_profiles
    from touchcredit.sources import read_model_shares

    saved = read_model_shares(spark, os.path.join(data_root, "sf0.001"))
    every = {r["channel"]: r for r in channel_profiles(saved).collect()}
    assert len(every) == saved.count()
    assert channel_profile(saved, "direct").first() == every["direct"]


def test_read_event_source_formats(spark, data_root, tmp_path):
    import os

    from touchcredit.sources import read_event_source, read_events

    events = read_events(spark, os.path.join(data_root, "sf0.001"))
    events.write.json(str(tmp_path / "json"))
    back = read_event_source(spark, str(tmp_path / "json"), fmt="json")
    assert back.count() == events.count() and back.schema == events.schema
    events.createOrReplaceTempView("export_view")
    assert read_event_source(spark, table="export_view").count() == events.count()


def test_drift_is_zero_against_itself_and_counts_missing_shares_as_zero(spark):
    current = compare.compare_models(fixture_journeys(spark)).persist()
    same = compare.comparison_drift(current, current).collect()
    assert len(same) == 7 * current.count() and all(r["drift_points"] == 0 for r in same)
    saved = spark.createDataFrame([("tv", 0.25, float("nan"))], "channel string, markov double, linear double")
    found = {(r["channel"], r["model"]): r["drift_points"] for r in compare.comparison_drift(saved, current).collect()}
    assert found["tv", "markov"] == -25 and found["tv", "linear"] == found["tv", "shapley"] == 0
    assert len(found) == 7 * (current.count() + 1) and sum(d for (c, _), d in found.items() if c != "tv") > 0
