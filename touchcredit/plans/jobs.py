"""End-to-end jobs that store their results.

Each job writes under a fresh folder of the session's shared storage (see
:mod:`touchcredit.workspace`) and returns the stored result read back, so
what the caller sees is what later jobs will read.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.constants import MIN_TOUCHPOINTS, VALUATION_THRESHOLD
from touchcredit.operators import audit, compare, confidence, describe, purchases
from touchcredit.operators.journeys import journeys as build_journeys
from touchcredit.plans.queries import stored_sessions
from touchcredit.schemas import JOURNEYS
from touchcredit.sources import (
    read_comparison,
    read_events,
    read_journey_export,
    read_journey_snapshots,
    read_model_shares,
    read_monthly_revenue,
    read_sequence_shares,
    validate_snapshots,
    write_comparison,
    write_journey_export,
    write_journey_table,
    write_monthly_revenue,
)
from touchcredit.sources.tables import is_missing_path
from touchcredit.streaming import current_journeys, upsert_shards
from touchcredit.workspace import run_dir

log = logging.getLogger(__name__)


def store_journeys(journeys: DataFrame, folder: str) -> DataFrame:
    """Writes the journey table and its pipe-joined text export; returns the table read back.

    Reading the stored table back cuts the lineage to the raw events, so every
    later model reads the journeys instead of re-aggregating hits.
    """
    spark = journeys.sparkSession
    write_journey_table(journeys, f"{folder}/journeys")
    stored = spark.read.schema(JOURNEYS).parquet(f"{folder}/journeys")
    write_journey_export(stored, f"{folder}/journeys_csv")
    return stored


def journey_extraction_job(spark: SparkSession, root: str, min_touchpoints: int = MIN_TOUCHPOINTS) -> DataFrame:
    """Raw export shards to the stored journey table and its text export; logs the KPIs."""
    folder = run_dir(spark, "journey_extraction")
    stored = store_journeys(build_journeys(read_events(spark, root), min_touchpoints), folder)
    kpis = describe.journey_kpis(stored)
    kpis.write.mode("overwrite").option("header", True).csv(f"{folder}/journey_kpis")
    log.info("journeys stored at %s: %s", folder, kpis.first().asDict())
    return stored


def _model_run(journeys: DataFrame, folder: str) -> DataFrame:
    spark = journeys.sparkSession
    comparison = compare.compare_models(journeys)
    write_comparison(comparison, f"{folder}/comparison")
    stored = compare.order_comparison(read_comparison(spark, f"{folder}/comparison"))
    disagreement = compare.model_disagreement(stored)
    delta = compare.valuation_delta(stored, VALUATION_THRESHOLD)
    disagreement.write.mode("overwrite").option("header", True).csv(f"{folder}/model_disagreement")
    delta.write.mode("overwrite").option("header", True).csv(f"{folder}/valuation_delta")
    return stored


def attribution_model_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Events to stored journeys (built once), seven models, the stored comparison and reports."""
    folder = run_dir(spark, "attribution_model_run")
    journeys = store_journeys(build_journeys(read_events(spark, root)), folder)
    return _model_run(journeys, folder)


def load_snapshots(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Usable saved journeys; unusable rows are written to ``quarantine_path`` with a reason."""
    usable, quarantined = validate_snapshots(read_journey_snapshots(spark, root))
    if quarantine_path is not None:
        quarantined.write.mode("overwrite").parquet(quarantine_path)
    return usable


def journey_snapshot_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Saved journey exports parsed, with unusable rows quarantined under the shared folder."""
    return load_snapshots(spark, root, f"{run_dir(spark, 'journey_snapshot_load')}/quarantine")


def snapshot_model_run_job(spark: SparkSession, root: str) -> DataFrame:
    """The seven models over saved journeys instead of raw events."""
    folder = run_dir(spark, "snapshot_model_run")
    usable = load_snapshots(spark, root, f"{folder}/quarantine")
    usable.write.mode("overwrite").parquet(f"{folder}/journeys")
    journeys = spark.read.schema(JOURNEYS).parquet(f"{folder}/journeys")
    return _model_run(journeys, folder)


def write_results_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the comparison and the journeys as header-row text files; returns the comparison read back."""
    folder = run_dir(spark, "write_results")
    journeys = store_journeys(build_journeys(read_events(spark, root)), folder)
    comparison = compare.compare_models(journeys)
    write_comparison(comparison, f"{folder}/comparison")
    return compare.order_comparison(read_comparison(spark, f"{folder}/comparison"))


def load_or_extract_journeys(spark: SparkSession, export_path: str, root: str) -> DataFrame:
    """Saved journeys from a text export, or journeys extracted afresh from the events
    under ``root`` (and stored with their export) when no export exists there."""
    try:
        return read_journey_export(spark, export_path)
    except AnalysisException as err:
        if not is_missing_path(err):
            raise
    log.info("no journey export at %s; extracting journeys from %s", export_path, root)
    return store_journeys(build_journeys(read_events(spark, root)), run_dir(spark, "journey_extraction"))


def dashboard_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Recomputes every table behind the dashboard views and lists them.

    Overview and deep-dive tables come from journeys built once from raw
    events; attribution tables from the saved comparison; the sequence view
    from saved sequence shares. Returns (view, name, path, rows).
    """
    folder = run_dir(spark, "dashboard_refresh")
    journeys = store_journeys(build_journeys(read_events(spark, root)), folder)
    saved = read_model_shares(spark, root)
    seq = read_sequence_shares(spark, root)
    tables = {
        ("overview", "journey_kpis"): describe.journey_kpis(journeys),
        ("overview", "channel_frequency"): describe.channel_frequency(journeys),
        ("overview", "length_histogram"): describe.length_histogram(journeys),
        ("overview", "length_bins"): describe.length_bins(journeys),
        ("overview", "first_touch_funnel"): describe.first_touch_funnel(journeys),
        ("overview", "last_touch_funnel"): describe.last_touch_funnel(journeys),
        ("overview", "top_journeys"): describe.top_journeys(journeys, 10),
        ("attribution", "comparison_long"): compare.comparison_long(saved),
        ("attribution", "model_disagreement"): compare.model_disagreement(saved),
        ("attribution", "valuation_delta"): compare.valuation_delta(saved, VALUATION_THRESHOLD),
        ("attribution", "budget_recommendation"): compare.budget_recommendation(saved),
        ("deep_dive", "channel_profiles"): compare.channel_profiles(saved),
        ("deep_dive", "channel_journey_stats"): describe.channel_journey_stats(journeys),
        ("deep_dive", "channel_positions"): describe.channel_positions(journeys),
    }
    if seq is not None:
        tables[("sequence", "sequence_vs_statistical")] = compare.sequence_vs_statistical(saved, seq)
    listing = []
    for (view, name), df in tables.items():
        path = f"{folder}/{view}/{name}"
        df.write.mode("overwrite").parquet(path)
        listing.append((view, name, path))
    index = spark.createDataFrame(listing, "view string, name string, path string")
    counts = None
    for view, name, path in listing:
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(view).alias("view"), F.lit(name).alias("name"), "rows"
        )
        counts = c if counts is None else counts.unionByName(c)
    return index.join(counts, ["view", "name"]).orderBy("view", "name")


def incremental_journey_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Applies the export shard by shard, upserting the journeys of users with new hits."""
    state = run_dir(spark, "incremental_journey_upsert")
    upsert_shards(spark, read_events(spark, root), state, outputs=("sessions", "journeys"))
    return current_journeys(spark, state)


def monthly_revenue_attribution_job(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Purchases and revenue credited to each channel and month under the five rule models, stored by month.

    With ``report``, the path of an earlier report, only the months of ``root`` are rewritten there.
    """
    path = report or f"{run_dir(spark, 'monthly_revenue_attribution')}/report"
    journeys = purchases.purchase_journeys(stored_sessions(spark, root))
    write_monthly_revenue(purchases.monthly_revenue(journeys), path)
    return read_monthly_revenue(spark, path)


def export_shard_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts per export shard of what needs attention; hits that journeys cannot use are stored with their reason."""
    folder = run_dir(spark, "export_shard_audit")
    events = read_events(spark, root)
    audit.unusable_hits(events).write.parquet(f"{folder}/quarantine")
    audit.audit_shards(events).write.parquet(f"{folder}/audit")
    log.info("unusable hits stored at %s/quarantine", folder)
    return spark.read.parquet(f"{folder}/audit")


def budget_confidence_job(spark: SparkSession, root: str) -> DataFrame:
    """How certain each channel's budget recommendation is, from resampled journeys."""
    path = f"{run_dir(spark, 'budget_confidence')}/paths"
    confidence.path_counts(build_journeys(read_events(spark, root))).write.parquet(path)
    return confidence.budget_confidence(spark.read.parquet(path))
