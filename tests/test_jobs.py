"""End-to-end jobs: stored results read back equal the queries they store."""

import os

from tests.oracle_compare import same_rows
from touchcredit.plans import jobs, queries
from touchcredit.sources import read_journey_export
from touchcredit.workspace import run_dir


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_extraction_export_round_trip(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    folder = run_dir(spark, "test_extraction")
    from touchcredit.operators.journeys import journeys
    from touchcredit.sources import read_events

    stored = jobs.store_journeys(journeys(read_events(spark, root)), folder)
    back = read_journey_export(spark, f"{folder}/journeys_csv")
    assert same_rows(_rows(back), _rows(stored))[0]
    assert same_rows(_rows(stored), _rows(queries.journeys_query(spark, root)))[0]


def test_model_run_reads_back_comparison(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    ran = jobs.attribution_model_run_job(spark, root)
    assert same_rows(_rows(ran), _rows(queries.compare_models_query(spark, root)))[0]


def test_snapshot_load_quarantines(spark, data_root):
    root = os.path.join(data_root, "odd")
    usable = jobs.journey_snapshot_load_job(spark, root)
    assert usable.filter("has_conversion not in (0, 1) or size(channel_list) = 0").count() == 0
    assert usable.count() < spark.read.parquet(os.path.join(root, "journey_snapshots.parquet")).count()


def test_load_or_extract_journeys(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    fresh = jobs.load_or_extract_journeys(spark, os.path.join(scratch, "missing_export"), root)
    assert same_rows(_rows(fresh), _rows(queries.journeys_query(spark, root)))[0]
    folder = run_dir(spark, "test_export")
    jobs.store_journeys(fresh, folder)
    saved = jobs.load_or_extract_journeys(spark, f"{folder}/journeys_csv", root)
    assert same_rows(_rows(saved), _rows(fresh))[0]


def test_dashboard_refresh_lists_every_view(spark, data_root):
    out = jobs.dashboard_refresh_job(spark, os.path.join(data_root, "sf0.001")).collect()
    views = {r["view"] for r in out}
    assert views == {"overview", "attribution", "deep_dive", "sequence"}
    assert all(r["rows"] > 0 for r in out)


def test_read_results_fallbacks(spark, data_root, scratch):
    from touchcredit.sources import read_results

    src = os.path.join(data_root, "sf0.001")
    only_shares = os.path.join(scratch, "only_shares")
    spark.read.parquet(os.path.join(src, "model_shares.parquet")).write.parquet(
        os.path.join(only_shares, "model_shares.parquet")
    )
    got = read_results(spark, only_shares).collect()
    assert len(got) == 10 and all(r["lstm_deep_learning"] is None for r in got)

    only_events = os.path.join(scratch, "only_events")
    spark.read.parquet(os.path.join(src, "site_events.parquet")).write.parquet(
        os.path.join(only_events, "site_events.parquet")
    )
    computed = read_results(spark, only_events, compute_comparison=lambda: queries.compare_models_query(spark, only_events))
    expected = queries.compare_models_query(spark, src).collect()
    assert sorted(r["channel"] for r in computed.collect()) == sorted(r["channel"] for r in expected)


def test_channel_profile_unknown_name_reports_valid_channels(spark, data_root, caplog):
    import logging

    root = os.path.join(data_root, "sf0.001")
    with caplog.at_level(logging.WARNING, logger="touchcredit.plans.queries"):
        out = queries.channel_profile_query(spark, root, name="no such channel")
    assert out.count() == 0
    assert "valid channels" in caplog.text and "paid_search" in caplog.text
    assert queries.channel_profile_query(spark, root).count() == 1
