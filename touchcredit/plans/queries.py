"""Named queries over a data folder of Parquet tables.

Each function takes ``(spark, root)``: ``root`` is a folder holding
``site_events.parquet``, ``journey_snapshots.parquet``,
``model_shares.parquet`` and ``sequence_shares.parquet``. The functions
build lazy DataFrames; nothing is computed until the caller acts.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.constants import MIN_TOUCHPOINTS, VALUATION_THRESHOLD
from touchcredit.functions.channels import map_channel
from touchcredit.functions.events import session_id, traffic_medium, traffic_source, is_purchase, purchase_value
from touchcredit.operators import compare, describe, funnel, journeys as J, markov as mk, paths, purchases, reconcile, rules, sequences, shapley as sh
from touchcredit.operators.sessions import identified_events, sessions as build_sessions
from touchcredit.sources import read_events, read_journey_snapshots, read_model_shares, read_sequence_shares
from touchcredit.schemas import JOURNEYS, SESSIONS
from touchcredit.sources.snapshots import validate_snapshots, write_journey_table
from touchcredit.workspace import run_dir

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- hits

def event_param_query(spark: SparkSession, root: str) -> DataFrame:
    """Each hit's session id from its nested parameter list."""
    return read_events(spark, root).select(
        "user_pseudo_id", "event_timestamp", "event_name", session_id().alias("ga_session_id")
    )


def traffic_defaults_query(spark: SparkSession, root: str) -> DataFrame:
    """Each hit's medium and source with defaults for missing values."""
    return read_events(spark, root).select(
        "user_pseudo_id",
        "event_timestamp",
        traffic_medium().alias("channel_medium"),
        traffic_source().alias("channel_source"),
    )


def purchase_flags_query(spark: SparkSession, root: str) -> DataFrame:
    """Each hit's purchase flag and revenue."""
    return read_events(spark, root).select(
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        is_purchase().alias("is_purchase"),
        purchase_value().alias("purchase_value"),
    )


def identified_events_query(spark: SparkSession, root: str) -> DataFrame:
    """Hits with both a user id and a session id."""
    return identified_events(read_events(spark, root)).select(
        "user_pseudo_id", "ga_session_id", "event_date", "event_timestamp", "event_name", "shard_date"
    )


def map_channel_query(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw medium (after defaults) and its channel."""
    media = read_events(spark, root).select(traffic_medium().alias("channel_medium")).distinct()
    return media.select("channel_medium", map_channel(F.col("channel_medium")).alias("channel"))


def read_events_query(spark: SparkSession, root: str) -> DataFrame:
    """The whole event export with its declared nested schema."""
    return read_events(spark, root)


# ---------------------------------------------------------------- sessions and journeys

def events_journeys(spark: SparkSession, root: str, min_touchpoints: int = MIN_TOUCHPOINTS) -> DataFrame:
    return J.journeys(read_events(spark, root), min_touchpoints)


def events_parts(spark: SparkSession, root: str, min_touchpoints: int = MIN_TOUCHPOINTS) -> DataFrame:
    """The same journeys in parts, as the attribution models take them: no user's whole history in one row."""
    return paths.journey_parts(build_sessions(read_events(spark, root)), min_touchpoints)


def stored_journeys(spark: SparkSession, root: str) -> DataFrame:
    """Journeys written to the shared folder and read back, for queries that use them more than
    once: the raw events are read a single time, whatever columns the later steps need."""
    path = f"{run_dir(spark, 'journeys')}/journeys"
    write_journey_table(events_journeys(spark, root), path)
    return spark.read.schema(JOURNEYS).parquet(path)


def stored_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions written to the shared folder and read back, for steps that read them more than once."""
    path = f"{run_dir(spark, 'sessions')}/sessions"
    build_sessions(read_events(spark, root)).write.parquet(path)
    return spark.read.schema(SESSIONS).parquet(path)


def sessions_query(spark: SparkSession, root: str) -> DataFrame:
    """One row per (user, session id): entry medium and source of the earliest hit,
    first date and start, purchase flag and the larger purchase value."""
    return build_sessions(read_events(spark, root))


def user_paths_query(spark: SparkSession, root: str) -> DataFrame:
    """Users with at least two sessions: raw medium and source paths in session order,
    conversion flag, summed value, session count and first and last dates."""
    return J.user_paths(build_sessions(read_events(spark, root)))


def journeys_query(spark: SparkSession, root: str) -> DataFrame:
    """The journey table: user paths plus the mapped channel list and channel path; missing value becomes 0.0."""
    return events_journeys(spark, root)


def purchase_journeys_query(spark: SparkSession, root: str) -> DataFrame:
    """One journey per purchase: the channels of the sessions since the user's previous purchase, up to the one that bought."""
    return purchases.purchase_journeys(stored_sessions(spark, root))


def shopping_funnel_query(spark: SparkSession, root: str) -> DataFrame:
    """Users who reached each step from viewing an item to buying, by the channel of the session they did it in, and how many went on."""
    return funnel.shopping_funnel(identified_events(read_events(spark, root)), build_sessions(read_events(spark, root)))


def acquisition_cohorts_query(spark: SparkSession, root: str) -> DataFrame:
    """Visitors by the month and channel that first brought them: how many are active, buy and spend in each week after."""
    return funnel.acquisition_cohorts(stored_sessions(spark, root))


def revenue_reconciliation_query(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase hit by month and outcome: counted in the journeys' revenue, or the reason why not."""
    return reconcile.reconcile_revenue(read_events(spark, root), stored_sessions(spark, root))


def map_paths_query(spark: SparkSession, root: str) -> DataFrame:
    """Saved raw medium paths mapped to channel paths and lists."""
    snaps = read_journey_snapshots(spark, root).select("user_id", "journey_medium_path")
    mapped = J.with_channels(snaps)
    return mapped.select("user_id", "journey_medium_path", "journey_path", "channel_list")


def attribution_input_query(spark: SparkSession, root: str) -> DataFrame:
    """(path, conversion) per journey, the only input the statistical models see."""
    return J.attribution_input(events_journeys(spark, root))


def journeys_with_channel_query(spark: SparkSession, root: str, channel: str = "paid_search") -> DataFrame:
    """Journeys that touch the given channel (default paid_search) at least once."""
    return J.journeys_with_channel(events_journeys(spark, root), channel).select(
        "user_id", "journey_path", "channel_list", "has_conversion", "conversion_value", "journey_length"
    )


def touchpoints_query(spark: SparkSession, root: str) -> DataFrame:
    """One row per touch: journey_id (user and position), position from 1, channel, and the journey's outcome."""
    return J.touchpoints(events_journeys(spark, root))


# ---------------------------------------------------------------- attribution models

def first_click_query(spark: SparkSession, root: str) -> DataFrame:
    """Conversions credited wholly to each journey's first channel, with shares."""
    return rules.first_click(events_parts(spark, root))


def last_click_query(spark: SparkSession, root: str) -> DataFrame:
    """Conversions credited wholly to each journey's last channel, with shares."""
    return rules.last_click(events_parts(spark, root))


def linear_query(spark: SparkSession, root: str) -> DataFrame:
    """Conversions split equally over all touches, with shares."""
    return rules.linear(events_parts(spark, root))


def time_decay_query(spark: SparkSession, root: str) -> DataFrame:
    """Conversions split with weight halving every seven touches back from the last, with shares."""
    return rules.time_decay(events_parts(spark, root))


def position_based_query(spark: SparkSession, root: str) -> DataFrame:
    """Conversions split 40% first, 40% last and 20% over the middle touches, with shares."""
    return rules.position_based(events_parts(spark, root))


def journey_credit_query(spark: SparkSession, root: str) -> DataFrame:
    """Per-touch credit of each converting journey under each of the five rule models."""
    return rules.journey_credit(events_parts(spark, root))


def markov_transitions_query(spark: SparkSession, root: str) -> DataFrame:
    """Counts and probabilities of moves between (start), channels, (conversion) and (null)."""
    return mk.markov_transitions(events_parts(spark, root))


def markov_transition_matrix_query(spark: SparkSession, root: str) -> DataFrame:
    """Transition probabilities, one row per source state and one column per target."""
    return mk.markov_transition_matrix(mk.markov_transitions(events_parts(spark, root)))


def markov_removal_effects_query(spark: SparkSession, root: str) -> DataFrame:
    """Relative fall in conversion probability when each channel is removed from the chain."""
    return mk.markov_removal_effects(events_parts(spark, root))


def markov_query(spark: SparkSession, root: str) -> DataFrame:
    """Markov attribution: removal effects and their shares, over all journeys."""
    return mk.markov(events_parts(spark, root))


def markov_converting_only_query(spark: SparkSession, root: str) -> DataFrame:
    """Markov attribution computed from converting journeys only."""
    return mk.markov(events_parts(spark, root), converting_only=True)


def coalitions_query(spark: SparkSession, root: str) -> DataFrame:
    """Journeys, conversions and rate per set of the four most recently touched channels."""
    return sh.coalitions(events_parts(spark, root))


def shapley_query(spark: SparkSession, root: str) -> DataFrame:
    """Shapley-value credit and shares over the coalitions; shares may be negative."""
    return sh.shapley(events_parts(spark, root))


def shapley_single_channel_query(spark: SparkSession, root: str) -> DataFrame:
    """Shares from one-channel coalitions with conversions only."""
    return sh.shapley_single_channel(sh.coalitions(events_parts(spark, root)))


def compare_models_query(spark: SparkSession, root: str) -> DataFrame:
    """The seven statistical models' shares side by side, ordered by Markov share."""
    return compare.compare_models(events_parts(spark, root))


# ---------------------------------------------------------------- saved comparison reports

def saved_comparison_drift_query(spark: SparkSession, root: str) -> DataFrame:
    """How far the saved comparison, which reports prefer, is from the one that current events give."""
    return compare.comparison_drift(read_model_shares(spark, root), compare_models_query(spark, root))


def normalize_shares_query(spark: SparkSession, root: str) -> DataFrame:
    """The saved comparison rescaled per model to shares of its own total, one row per (channel, model)."""
    return compare.normalize_shares(read_model_shares(spark, root))


def comparison_long_query(spark: SparkSession, root: str) -> DataFrame:
    """The saved comparison as one row per (channel, model) with share and percent."""
    return compare.comparison_long(read_model_shares(spark, root))


def model_disagreement_query(spark: SparkSession, root: str) -> DataFrame:
    """Per channel of the saved comparison: least and greatest percent and the spread in points."""
    return compare.model_disagreement(read_model_shares(spark, root))


def valuation_delta_query(spark: SparkSession, root: str, threshold: float = VALUATION_THRESHOLD) -> DataFrame:
    """Markov minus last-click in points per saved channel, labelled under-, over- or similarly valued."""
    return compare.valuation_delta(read_model_shares(spark, root), threshold)


def budget_recommendation_query(spark: SparkSession, root: str) -> DataFrame:
    """Increase, decrease or maintain per saved channel from the Markov versus last-click gap."""
    return compare.budget_recommendation(read_model_shares(spark, root))


def channel_profile_query(spark: SparkSession, root: str, name: str = " Paid_Search ") -> DataFrame:
    """Profile of one named channel; when no channel matches, logs the valid names."""
    comparison = read_model_shares(spark, root)
    profile = compare.channel_profile(comparison, name)
    if comparison.filter(compare.channel_match(name)).isEmpty():
        valid = [r["channel"] for r in comparison.select("channel").orderBy("channel").collect()]
        log.warning("no channel matches %r; valid channels: %s", name, ", ".join(valid))
    return profile


def sequence_vs_statistical_query(spark: SparkSession, root: str) -> DataFrame:
    """Saved sequence-model shares beside saved Markov and last-click shares."""
    seq = read_sequence_shares(spark, root)
    if seq is None:
        seq = spark.createDataFrame([], "channel string, lstm_deep_learning double")
    return compare.sequence_vs_statistical(read_model_shares(spark, root), seq)


def channel_report_query(spark: SparkSession, root: str) -> DataFrame:
    """One digest row per channel: seven shares, gap and label, removal effect, sequence share, KPIs."""
    j = stored_journeys(spark, root)
    path = f"{run_dir(spark, 'removal_effects')}/effects"
    mk.markov_removal_effects(j).write.parquet(path)
    effects = spark.read.schema("channel string, removal_effect double").parquet(path)
    return compare.channel_report(
        compare.compare_models(j, effects),
        effects,
        read_sequence_shares(spark, root),
        describe.journey_kpis(j),
    )


def channel_deep_dive_query(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: highest and lowest model, spread, uncertainty, journey reach and positions."""
    j = stored_journeys(spark, root)
    return compare.channel_deep_dive(
        compare.compare_models(j), describe.channel_journey_stats(j), describe.channel_positions(j)
    )


# ---------------------------------------------------------------- descriptive

def journey_kpis_query(spark: SparkSession, root: str) -> DataFrame:
    """Journeys, converting and non-converting counts, conversion rate, mean length and revenue."""
    return describe.journey_kpis(events_journeys(spark, root))


def channel_frequency_query(spark: SparkSession, root: str) -> DataFrame:
    """Touches per channel over all journeys and their percent of all touches."""
    return describe.channel_frequency(events_journeys(spark, root))


def distinct_channels_query(spark: SparkSession, root: str) -> DataFrame:
    """The distinct channels of all journeys, each row carrying their number."""
    return describe.distinct_channels(events_journeys(spark, root))


def length_histogram_query(spark: SparkSession, root: str) -> DataFrame:
    """Journeys and converting journeys per journey length."""
    return describe.length_histogram(events_journeys(spark, root))


def length_bins_query(spark: SparkSession, root: str) -> DataFrame:
    """Journeys per equal-width bin of journey length, as a histogram draws them."""
    return describe.length_bins(events_journeys(spark, root))


def first_touch_funnel_query(spark: SparkSession, root: str) -> DataFrame:
    """Journeys, conversions and rate by the channel that opened each journey."""
    return describe.first_touch_funnel(events_journeys(spark, root))


def last_touch_funnel_query(spark: SparkSession, root: str) -> DataFrame:
    """Journeys, conversions and rate by the channel that closed each journey."""
    return describe.last_touch_funnel(events_journeys(spark, root))


def channel_journey_stats_query(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: journeys touching it, their conversions and rate."""
    return describe.channel_journey_stats(events_journeys(spark, root))


def channel_positions_query(spark: SparkSession, root: str) -> DataFrame:
    """Per channel: journeys it opens, sits inside or closes."""
    return describe.channel_positions(events_journeys(spark, root))


def top_journeys_query(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k longest converting and non-converting journeys."""
    return describe.top_journeys(events_journeys(spark, root), k)


def journey_summary_query(spark: SparkSession, root: str) -> DataFrame:
    """One row: the KPIs, the channel count and a map of touches per channel."""
    return describe.journey_summary(stored_journeys(spark, root))


def approx_channel_reach_query(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per entry channel, from mergeable sketches."""
    return describe.approx_channel_reach(build_sessions(read_events(spark, root)))


def daily_channel_sessions_query(spark: SparkSession, root: str) -> DataFrame:
    """Daily entry-channel report over all sessions (no minimum session count)."""
    return describe.daily_channel_sessions(build_sessions(read_events(spark, root)))


def channel_path_frequency_query(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent channel paths with their conversion rates."""
    return describe.channel_path_frequency(events_journeys(spark, root))


def approx_length_quantiles_query(spark: SparkSession, root: str) -> DataFrame:
    """Approximate journey-length quantiles at 0.5, 0.9, 0.95 and 0.99."""
    return describe.approx_length_quantiles(events_journeys(spark, root))


# ---------------------------------------------------------------- sequence features

def sequence_length_cap_query(spark: SparkSession, root: str) -> DataFrame:
    """The 95th percentile of journey length and the sequence cap min(floor(p95), 8)."""
    return sequences.sequence_length_cap(events_journeys(spark, root))


def encode_channels_query(spark: SparkSession, root: str) -> DataFrame:
    """Each journey's channels as fixed integer ids."""
    return sequences.encode_channels(events_journeys(spark, root))


def sequence_features_query(spark: SparkSession, root: str) -> DataFrame:
    """Each journey as a right-padded sequence of (channel id / 8, relative position) with its label."""
    return sequences.sequence_features(stored_journeys(spark, root))


def stratified_split_query(spark: SparkSession, root: str) -> DataFrame:
    """An 80/20 train/test split per conversion label, fixed by seed and user id."""
    return sequences.stratified_split(stored_journeys(spark, root))


def training_set_summary_query(spark: SparkSession, root: str) -> DataFrame:
    """Sizes, conversions and rates of the whole, train and test sets, with the cap."""
    j = stored_journeys(spark, root)
    return sequences.training_set_summary(sequences.stratified_split(j), sequences.sequence_length_cap(j))


def class_weights_query(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights of the training split."""
    return sequences.class_weights(sequences.stratified_split(stored_journeys(spark, root)))


# ---------------------------------------------------------------- saved journeys

def journey_snapshot_load_query(spark: SparkSession, root: str) -> DataFrame:
    """Usable saved journeys (the quarantine is written by the snapshot job)."""
    usable, _ = validate_snapshots(read_journey_snapshots(spark, root))
    return usable


def read_results_query(spark: SparkSession, root: str) -> DataFrame:
    """The saved comparison with sequence shares added by channel."""
    from touchcredit.sources import read_results

    return read_results(spark, root, compute_comparison=lambda: compare_models_query(spark, root))
