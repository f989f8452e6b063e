"""Account for every purchase hit: what reaches the journeys' revenue, and where the rest is lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.constants import CONVERSION_EVENT, MIN_TOUCHPOINTS
from touchcredit.functions.events import session_id


def reconcile_revenue(events: DataFrame, sessions: DataFrame, min_touchpoints: int = MIN_TOUCHPOINTS) -> DataFrame:
    """(month, outcome, purchases, revenue) over all hits named like a purchase in any case.

    A hit has the first outcome that applies: ``repeated`` (a copy of another row; one of
    them goes on), ``misnamed`` (not exactly the conversion event), ``no_user``,
    ``no_session``, ``no_revenue``, ``outranked`` (its session counts another purchase),
    ``single_session`` (the user has too few sessions for a journey) or ``counted``, whose
    revenue is that of all journeys. ``sessions`` is read twice, so pass a stored table.
    """
    named = events.where(F.lower("event_name") == CONVERSION_EVENT)
    hits = named.groupBy(*named.columns).agg(F.count("*").alias("copies")).select(
        "event_date",
        "event_name",
        "copies",
        F.col("user_pseudo_id").alias("user_id"),
        session_id().alias("ga_session_id"),
        F.col("ecommerce.purchase_revenue").alias("revenue"),
        F.xxhash64("event_timestamp", "event_bundle_sequence_id").alias("spread"),
    )
    in_journeys = sessions.groupBy("user_id").agg((F.count("*") >= min_touchpoints).alias("in_journey"))
    values = sessions.select("user_id", "ga_session_id", "purchase_value").join(in_journeys, "user_id")
    # Only hits that may stand for their session are ranked in it; the others are dealt out by a hash.
    stands = F.coalesce((F.col("event_name") == CONVERSION_EVENT) & (F.col("revenue") == F.col("purchase_value")), F.lit(False))
    rank = F.row_number().over(
        Window.partitionBy("user_id", "ga_session_id", F.when(~F.col("stands"), F.col("spread"))).orderBy("event_date")
    )
    ranked = hits.join(values, ["user_id", "ga_session_id"], "left").withColumn("stands", stands).withColumn("rank", rank)
    outcome = (
        F.when(F.col("event_name") != CONVERSION_EVENT, "misnamed")
        .when(F.col("user_id").isNull(), "no_user")
        .when(F.col("ga_session_id").isNull(), "no_session")
        .when(F.col("revenue").isNull(), "no_revenue")
        .when(~F.col("stands") | (F.col("rank") > 1), "outranked")
        .when(~F.col("in_journey"), "single_session")
        .otherwise("counted")
    )
    shares = F.array(
        F.struct(outcome.alias("outcome"), F.lit(1).cast("long").alias("hits")),
        F.struct(F.lit("repeated").alias("outcome"), (F.col("copies") - 1).alias("hits")),
    )
    told = ranked.select(F.substring("event_date", 1, 6).alias("month"), "revenue", F.inline(shares)).where("hits > 0")
    return told.groupBy("month", "outcome").agg(
        F.sum("hits").alias("purchases"), F.coalesce(F.sum(F.col("hits") * F.col("revenue")), F.lit(0.0)).alias("revenue")
    )
