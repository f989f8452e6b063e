"""Shopping funnel and acquisition cohorts on hand-worked users."""

from touchcredit.operators.funnel import WEEK_MICROS, acquisition_cohorts, shopping_funnel
from touchcredit.schemas import SESSIONS

HITS = "user_pseudo_id string, ga_session_id long, event_name string, event_timestamp long"


def session(user, number, medium, start, revenue=None, date="20261001"):
    return (user, number, date, medium, "s", int(revenue is not None), revenue, start)


def test_steps_follow_each_other_across_sessions(spark):
    hits = [
        # a puts something in the cart before viewing (does not count), then again in a later session
        ("a", 1, "add_to_cart", 5), ("a", 1, "view_item", 10), ("a", 2, "add_to_cart", 20), ("a", 2, "purchase", 30),
        ("b", 1, "view_item", 10), ("b", 1, "add_to_cart", 10), ("b", 1, "begin_checkout", 11), ("b", 1, "purchase", 12),
        ("b", 1, "purchase", 12), ("c", 1, "purchase", 1), ("d", 9, "view_item", 4), ("d", 8, "view_item", 4),
    ]
    sessions = [session("a", 1, "cpc", 5), session("a", 2, "(none)", 20), session("b", 1, "email", 10), session("c", 1, "cpc", 1), session("d", 8, "social", 4), session("d", 9, "cpc", 4)]
    found = shopping_funnel(spark.createDataFrame(hits, HITS), spark.createDataFrame(sessions, SESSIONS)).collect()
    assert sorted(map(tuple, found)) == [
        (1, "view_item", "email", 1, 1), (1, "view_item", "paid_search", 1, 1), (1, "view_item", "social", 1, 0),
        (2, "add_to_cart", "direct", 1, 0), (2, "add_to_cart", "email", 1, 1),
        (3, "begin_checkout", "email", 1, 1), (4, "purchase", "email", 1, 0),
    ]


def test_weeks_count_from_the_first_session(spark):
    week = WEEK_MICROS
    sessions = [
        session("a", 1, "cpc", 0), session("a", 2, "email", week - 1, 5.0), session("a", 3, "email", 2 * week, 7.0),
        session("b", 1, " CPC ", week + 1), session("c", 1, "email", 2 * week, None, "20261102"),
    ]
    table = spark.createDataFrame(sessions, SESSIONS)
    assert sorted(map(tuple, acquisition_cohorts(table).collect())) == [
        ("202610", "paid_search", 0, 2, 2, 1, 5.0), ("202610", "paid_search", 2, 1, 1, 1, 7.0), ("202611", "email", 0, 1, 1, 0, 0.0),
    ]
    assert acquisition_cohorts(table.limit(0)).count() == 0
