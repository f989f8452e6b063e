"""Shard-by-shard and streamed maintenance equal the batch results."""

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle_compare import same_rows
from touchcredit.operators import describe
from touchcredit.operators.journeys import journeys
from touchcredit.operators.rules import last_click
from touchcredit.operators.sessions import sessions
from touchcredit.schemas import EVENTS
from touchcredit.streaming import (
    current_journeys,
    current_sessions,
    daily_channel_sessions,
    incremental,
    last_click_shares,
)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _hit(user, session, second, shard, medium="cpc", revenue=None):
    """A made-up hit; with ``revenue`` it is a purchase."""
    return {
        "event_date": shard, "event_timestamp": second * 1_000_000, "event_name": "page_view" if revenue is None else "purchase",
        "event_params": [{"key": "ga_session_id", "value": {"int_value": session}}], "event_bundle_sequence_id": 1,
        "user_pseudo_id": user, "traffic_source": {"medium": medium}, "ecommerce": {"purchase_revenue": revenue}, "shard_date": shard,
    }


@pytest.mark.parametrize("rows_per_task", [1, 500_000])
def test_a_batch_stores_only_what_it_touches(spark, scratch, monkeypatch, rows_per_task):
    monkeypatch.setattr(incremental, "ROWS_PER_TASK", rows_per_task)
    days = [
        [_hit("a", 1, 100, "20240101"), _hit("a", 2, 200, "20240101", "email", 5.0), _hit("b", 1, 100, "20240101")],
        [_hit("b", 3, 300, "20240102", "organic", 7.0), _hit("c", 3, 300, "20240102")],
        # late: the session of b starts earlier than known, by another channel
        [_hit("b", 3, 250, "20240103", "email"), _hit("c", 4, 400, "20240103", revenue=1.0)],
        [_hit("a", 5, 500, "20240104", "referral")],
    ]
    events = spark.createDataFrame([h for day in days for h in day], EVENTS)
    for k, day in enumerate(days):
        incremental.apply_batch(spark, spark.createDataFrame(day, EVENTS), scratch, k, compact_every=3)
    for k, users in enumerate(["a", "b", "bc", "a"]):
        assert {r["user_id"] for r in spark.read.parquet(f"{scratch}/journeys/batch_id={k}").collect()} == set(users)
    assert same_rows(_rows(current_journeys(spark, scratch)), _rows(journeys(events)))[0]
    assert same_rows(_rows(current_sessions(spark, scratch)), _rows(sessions(events)))[0]
    assert same_rows(_rows(daily_channel_sessions(spark, scratch)), _rows(describe.daily_channel_sessions(sessions(events))))[0]
    assert same_rows(_rows(last_click_shares(spark, scratch)), _rows(last_click(journeys(events))))[0]


def test_a_large_batch_is_shared_by_several_tasks(spark, scratch):
    # made-up hits: 12,000 users, who come back the next day by another channel and buy something
    user = F.concat(F.lit("u"), F.col("id").cast("string"))
    days = []
    for k, medium in enumerate(["cpc", "email"]):
        hit = spark.createDataFrame([_hit("", k, 100 + k, f"2024010{k + 1}", medium, revenue=2.0)], EVENTS)
        days.append(hit.crossJoin(spark.range(12_000)).withColumn("user_pseudo_id", user).drop("id"))
        incremental.apply_batch(spark, days[-1], scratch, k)
    events = days[0].unionByName(days[1])
    files = spark.read.parquet(f"{scratch}/journeys/batch_id=1").select(F.input_file_name()).distinct().count()
    assert files > 1
    assert same_rows(_rows(current_journeys(spark, scratch)), _rows(journeys(events)))[0]
    assert same_rows(_rows(daily_channel_sessions(spark, scratch)), _rows(describe.daily_channel_sessions(sessions(events))))[0]
    assert same_rows(_rows(last_click_shares(spark, scratch)), _rows(last_click(journeys(events))))[0]


def test_a_batch_without_usable_hits_changes_nothing(spark, scratch):
    day = [_hit("a", 1, 100, "20240101"), _hit("a", 2, 200, "20240101", "email", 5.0)]
    nobody = [_hit(None, 3, 300, "20240102")]
    for k, hits in enumerate([nobody, day, nobody, day]):
        incremental.apply_batch(spark, spark.createDataFrame(hits, EVENTS), scratch, k)
    assert [r["rows"] for r in incremental.applied_batches(spark, scratch)] == [0, 2, 2, 4]
    assert [tuple(r) for r in last_click_shares(spark, scratch).collect()] == [("email", 1.0, 1.0)]
    assert sum(r["sessions"] for r in daily_channel_sessions(spark, scratch).collect()) == 2


def test_a_batch_of_sessions_is_two_jobs(spark, scratch):
    hits = spark.createDataFrame([_hit("a", 1, 100, "20240101"), _hit("b", 1, 100, "20240101")], EVENTS).coalesce(1)
    spark.sparkContext.setJobGroup(scratch, "one batch")
    marker = incremental.apply_batch(spark, hits, scratch, 0, outputs=("sessions",))
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(scratch)
    spark.sparkContext.setJobGroup("", "")
    assert marker["rows"] == 2
    assert len(jobs) == 2  # the sessions and the marker; counting them takes no pass of its own
