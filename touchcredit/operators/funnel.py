"""Follow visitors from one step to the next, and cohorts of new visitors from week to week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.channels import map_channel

#: Steps of the shopping funnel: event names, in order.
SHOPPING_STEPS = ("view_item", "add_to_cart", "begin_checkout", "purchase")
WEEK_MICROS = 7 * 86_400_000_000


def shopping_funnel(hits: DataFrame, sessions: DataFrame, steps: tuple[str, ...] = SHOPPING_STEPS) -> DataFrame:
    """(step_number, step, channel, users, continued): who reached each step, on which session's channel.

    ``hits`` are identified hits. A user reaches a step at the earliest such hit that is no
    earlier than the step before, in any session; ties go to the least session id. Who
    misses a step reaches none after it. Each step is one aggregation by user, which starts
    before the shuffle, so a heavy user's hits never meet in one task.
    """
    wanted = hits.where(F.col("event_name").isin(*steps)).select(
        F.col("user_pseudo_id").alias("user_id"), "event_name", F.struct("event_timestamp", "ga_session_id").alias("hit")
    )
    reached, before = None, None
    for number, step in enumerate(steps, 1):
        found = wanted.where(F.col("event_name") == step)
        if before is not None:
            found = found.join(before, "user_id").where(F.col("hit.event_timestamp") >= F.col("since"))
        firsts = found.groupBy("user_id").agg(F.min("hit").alias("hit"))
        before = firsts.select("user_id", F.col("hit.event_timestamp").alias("since"))
        rows = firsts.select(F.lit(number).alias("step_number"), F.lit(step).alias("step"), "user_id", F.col("hit.ga_session_id").alias("ga_session_id"))
        reached = rows if reached is None else reached.unionByName(rows)
    last = F.max("step_number").over(Window.partitionBy("user_id"))
    channels = sessions.select("user_id", "ga_session_id", map_channel(F.col("channel_medium")).alias("channel"))
    return (
        reached.withColumn("last", last)
        .join(channels, ["user_id", "ga_session_id"])
        .groupBy("step_number", "step", "channel")
        .agg(F.count("*").alias("users"), F.count_if(F.col("last") > F.col("step_number")).alias("continued"))
    )


def acquisition_cohorts(sessions: DataFrame) -> DataFrame:
    """What the visitors whom a channel first brought in a month do in each week after.

    (cohort_month, channel, week, observed_users, active_users, buyers, revenue). Weeks
    count full spans of seven days from a user's first session. ``observed_users`` are those
    whose week had begun by the latest session of all, active or not. ``sessions`` is read
    three times, so pass a stored table. Sessions are summed by user and week, partly before
    the shuffle.
    """
    entry = F.struct("session_start", "ga_session_id", "event_date", "channel_medium")
    first = sessions.groupBy("user_id").agg(F.min(entry).alias("first")).select(
        "user_id",
        F.col("first.session_start").alias("since"),
        F.substring("first.event_date", 1, 6).alias("cohort_month"),
        map_channel(F.col("first.channel_medium")).alias("channel"),
    )
    week = F.floor((F.col("session_start") - F.col("since")) / F.lit(WEEK_MICROS)).cast("int")
    cohort = ["cohort_month", "channel", "week"]
    weekly = (
        sessions.join(first, "user_id")
        .groupBy("user_id", *cohort[:2], week.alias("week"))
        .agg(F.max("has_purchase").alias("bought"), F.sum("purchase_value").alias("revenue"))
        .groupBy(*cohort)
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(F.col("bought") == 1).alias("buyers"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        )
    )
    # Users by the last week that had begun for them; those of later weeks were observed in the earlier ones too.
    latest = sessions.agg(F.max("session_start").alias("latest"))
    begun = F.floor((F.col("latest") - F.col("since")) / F.lit(WEEK_MICROS)).cast("int")
    ended = first.join(F.broadcast(latest)).groupBy("cohort_month", "channel", begun.alias("begun")).agg(F.count("*").alias("users"))
    observed = (
        ended.select("cohort_month", "channel", "users", F.explode(F.sequence(F.lit(0), "begun")).alias("week"))
        .groupBy(*cohort)
        .agg(F.sum("users").alias("observed_users"))
    )
    return weekly.join(observed, cohort).select(*cohort, "observed_users", "active_users", "buyers", "revenue")
