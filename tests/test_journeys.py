"""Sessions and journeys from small hand-built hits."""

import pytest

from touchcredit.operators import journeys as J
from touchcredit.operators.sessions import sessions
from touchcredit.schemas import EVENTS


def hit(user, sid, date, ts, name, medium, source, revenue, params_kind="int"):
    if sid is None:
        params = []
    elif params_kind == "string":
        params = [("ga_session_id", (str(sid), None, None))]
    else:
        params = [("page_title", ("t", None, None)), ("ga_session_id", (None, sid, None))]
    traffic = None if medium is None and source is None else ("camp", medium, source)
    ecommerce = (revenue, None, None)
    return (date, ts, name, params, 1, user, 0, None, None, traffic, ecommerce, date)


HITS = [
    hit("a", 1, "20240101", 10, "page_view", "", "", None),
    hit("a", 1, "20240101", 20, "page_view", "cpc", "ads", None),
    hit("a", 2, "20240102", 30, "purchase", " CPC ", "ads", 40.0),
    hit("a", 2, "20240102", 40, "purchase", " CPC ", "ads", 60.0),
    hit("a", 3, "20240103", 50, "purchase", "organic", "search", 25.0),
    hit("a", 4, "20240104", 60, "page_view", "podcast", "radio", None),
    hit("b", 1, "20240101", 10, "purchase", "email", "news", None),
    hit("b", 2, "20240102", 20, "purchase", None, None, None),
    hit("c", 1, "20240101", 10, "purchase", "referral", "blog", 99.0),
    hit("c", None, "20240102", 20, "page_view", "social", "feed", None),
    hit(None, 1, "20240101", 10, "purchase", "cpc", "ads", 5.0),
    hit("d", 7, "20240101", 10, "Purchase", "organic\t", "s", 3.0),
    hit("d", 8, "20240101", 11, "page_view", "newsletter > weekly", "s", None, "int"),
    hit("d", 9, "20240101", 12, "page_view", "email", "s", None, "string"),
]


@pytest.fixture()
def events(spark):
    return spark.createDataFrame(HITS + HITS[:3], EVENTS)


def test_sessions(events):
    rows = {(r["user_id"], r["ga_session_id"]): r for r in sessions(events).collect()}
    assert len(rows) == 9
    a1 = rows[("a", 1)]
    assert (a1["channel_medium"], a1["channel_source"], a1["session_start"]) == ("(none)", "(direct)", 10)
    assert rows[("a", 2)]["purchase_value"] == 60.0
    assert rows[("b", 2)]["purchase_value"] is None and rows[("b", 2)]["has_purchase"] == 1
    assert rows[("d", 7)]["has_purchase"] == 0 and rows[("d", 7)]["purchase_value"] == 0.0


def test_journeys(events):
    rows = {r["user_id"]: r for r in J.journeys(events).collect()}
    assert set(rows) == {"a", "b", "d"}
    a = rows["a"]
    assert a["channel_list"] == ["direct", "paid_search", "organic_search", "other"]
    assert a["journey_source_path"] == "(direct) > ads > search > radio"
    assert (a["has_conversion"], a["conversion_value"], a["journey_length"]) == (1, 85.0, 4)
    assert (a["first_visit_date"], a["last_visit_date"]) == ("20240101", "20240104")
    b = rows["b"]
    assert b["journey_path"] == "email > direct" and b["conversion_value"] == 0.0
    d = rows["d"]
    assert d["journey_length"] == 2
    assert d["channel_list"] == ["organic_search", "other", "other"]
    one = {r["user_id"]: r for r in J.journeys(events, min_touchpoints=1).collect()}
    assert one["c"]["journey_path"] == "referral" and one["c"]["conversion_value"] == 99.0


def test_touchpoints(events):
    rows = J.touchpoints(J.journeys(events)).filter("user_id = 'a'").orderBy("touchpoint_number").collect()
    assert [r["journey_id"] for r in rows] == ["a_0", "a_1", "a_2", "a_3"]
    assert all(r["conversion"] and r["conversion_value"] == 85.0 for r in rows)
