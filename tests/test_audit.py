"""The shard audit against plain Python over the odd tables."""

from collections import Counter

from touchcredit.operators.audit import audit_shards, repeated_hits, unusable_hits
from touchcredit.schemas import EVENTS
from touchcredit.sources import read_events


def test_counts_and_quarantine_equal_plain_python(spark, data_root):
    events = read_events(spark, f"{data_root}/odd")
    rows = events.collect()

    def reason(r):
        found = [p["value"]["int_value"] for p in r["event_params"] or [] if p["key"] == "ga_session_id"]
        return "without_user" if r["user_pseudo_id"] is None else None if found and found[0] is not None else "without_session"

    copies, hits, reasons = Counter(map(repr, rows)), Counter(r["shard_date"] for r in rows), Counter((r["shard_date"], reason(r)) for r in rows)
    distinct = Counter(r["shard_date"] for r in {repr(r): r for r in rows}.values())
    found = {r["shard_date"]: r for r in audit_shards(events).collect()}
    assert len(copies) < len(rows) and set(found) == set(hits)
    days = sorted(hits)
    for before, day in zip([None, *days], days):
        r = found[day]
        assert (r["previous_shard_date"], r["hits"], r["repeated_hits"]) == (before, hits[day], hits[day] - distinct[day])
        assert (r["without_user"], r["without_session"]) == (reasons[day, "without_user"], reasons[day, "without_session"])

    held = unusable_hits(events).collect()
    assert Counter(repr(tuple(r)[:-1]) for r in held) == Counter(repr(tuple(r)) for r in rows if reason(r))
    assert all(r["reason"] == reason(r) for r in held)
    assert audit_shards(events.where("false")).count() == 0


def test_repeats_are_found_without_shuffling_whole_rows(spark):
    """Made-up hits that differ only in where a null or an empty value stands."""
    hit = {"event_name": "view", "shard_date": "20240101"}
    param = {"key": "k", "value": {"string_value": "x"}}
    rows = [
        hit, hit, {**hit, "event_params": []}, {**hit, "event_params": [None]}, {**hit, "event_params": [param]},
        {**hit, "event_params": [param, None]}, {**hit, "geo": {}}, {**hit, "geo": {"country": "x"}}, {**hit, "geo": {"city": "x"}},
        {**hit, "ecommerce": {"purchase_revenue": 0.0}}, {**hit, "ecommerce": {"purchase_revenue": -0.0}},
    ]
    found = repeated_hits(spark.createDataFrame(rows, EVENTS))
    assert [tuple(r) for r in found.collect()] == [("20240101", 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
