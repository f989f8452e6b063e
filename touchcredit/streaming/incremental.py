"""Applying one batch of new hits to stored sessions, journeys and rollups.

State lives in a folder on shared storage:

- ``sessions/batch_id=N``: what batch N's hits say about each session they
  touch. Every column of a session is a minimum or a maximum over its hits, so
  a session is the merge of its rows, whatever their order or number.
- ``journeys/batch_id=N``: the journeys of the users with hits in batch N,
  rebuilt from all their sessions. A user's journey is the row of the highest
  batch, so writing these rows inserts or replaces them and leaves all other
  users as they are.
- ``sessions_base/v=N`` and ``journeys_base/v=N``: every ``compact_every``
  batches, the whole table after batch N. Reading a table then needs this
  snapshot and the rows of the later batches only, so the cost of a batch does
  not grow with the number of batches before it.
- ``daily_delta/batch_id=N`` and ``last_click_delta/batch_id=N``: additive
  changes to the daily channel counts and to last-click credit. A session
  whose date or channel moves adds -1 to its old group and +1 to its new one;
  a journey whose closing channel or outcome changes moves its credit. The
  current rollup is the sum of all deltas.
- ``applied/batch_id=N``: written last, so a batch counts only once complete.

Every write for batch N depends only on the batches before N and on N's own
hits, and overwrites N's folders. Re-running a batch after a failure
therefore ends in the same state: nothing is lost or counted twice.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.constants import MIN_TOUCHPOINTS
from touchcredit.functions.channels import map_channel
from touchcredit.operators.journeys import journeys_from_sessions
from touchcredit.operators.sessions import aggregate_sessions, merge_sessions, session_hits
from touchcredit.schemas import JOURNEY_COLUMNS, JOURNEYS, SESSIONS
from touchcredit.sources.tables import is_missing_path

SESSION_KEY = ("user_id", "ga_session_id")
OUTPUTS = ("sessions", "journeys", "daily", "last_click")
COMPACT_EVERY = 16
# Stored journeys carry the batch that wrote them, as text of equal length: a number would
# be compiled into each batch's code.
VERSIONED_JOURNEYS = T.StructType([*JOURNEYS.fields, T.StructField("version", T.StringType())])
SCHEMAS = {"sessions": SESSIONS, "journeys": VERSIONED_JOURNEYS}
# A batch that touches at most this many sessions sends their keys to every task that reads
# the stored tables, so that only the rows it needs are shuffled.
BROADCAST_SESSIONS = 1_000_000
# Stored session rows for each task that rebuilds journeys. Below that, one task does a batch without any shuffle.
ROWS_PER_TASK = 500_000
# Sessions of a batch for each such task: what is rebuilt costs far more than stored rows that are only read.
SESSIONS_PER_TASK = 5_000


def _path(state_dir: str, table: str) -> str:
    return f"{state_dir}/{table}"


def applied_batches(spark: SparkSession, state_dir: str) -> list[dict]:
    """Markers of completed batches (one small row each), in batch order."""
    try:
        rows = spark.read.parquet(_path(state_dir, "applied")).collect()
    except AnalysisException as err:
        if is_missing_path(err):
            return []
        raise
    return sorted(({**r.asDict(), "rows": int(r["rows"])} for r in rows), key=lambda r: r["batch_id"])


def _stored(spark: SparkSession, state_dir: str, table: str, done: list[dict]) -> DataFrame | None:
    """Rows of the last snapshot of ``table`` and of the batches in ``done`` after it; None when there are none.

    The paths follow from the markers and the schema is declared, which spares
    a listing of the whole folder and a scan of file footers.
    """
    kept = [r for r in done if r[table]]
    base = kept[-1]["base"] if kept else None
    paths = [f"{_path(state_dir, table)}/batch_id={r['batch_id']}" for r in kept if base is None or r["batch_id"] > base]
    if base is not None:
        paths.append(f"{_path(state_dir, table)}_base/v={base}")
    return spark.read.schema(SCHEMAS[table]).parquet(*paths) if paths else None


def _latest(journeys: DataFrame, *columns: str) -> DataFrame:
    """The row of each user from the highest batch."""
    latest = journeys.groupBy("user_id").agg(F.max_by(F.struct(*columns), "version").alias("_r"))
    return latest.select("user_id", *[F.col(f"_r.{c}").alias(c) for c in columns])


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _few(rows: DataFrame, tasks: int) -> DataFrame:
    """``rows`` in one partition when one task is enough, which spares later steps their shuffles."""
    return rows.coalesce(1) if tasks <= 1 else rows


def _daily_delta(merged: DataFrame) -> DataFrame:
    """Changes to the daily channel counts from sessions before (sign -1) and after (sign 1) a batch."""
    return merged.groupBy("event_date", map_channel(F.col("channel_medium")).alias("channel")).agg(
        F.sum("sign").alias("sessions"),
        F.sum(F.col("has_purchase") * F.col("sign")).alias("purchasing_sessions"),
        F.sum(F.coalesce("purchase_value", F.lit(0.0)) * F.col("sign")).alias("revenue"),
    )


def _closing_channel() -> Column:
    """The channel that a journey's conversion is credited to; null without a conversion."""
    return F.when(F.col("has_conversion") == 1, F.try_element_at("channel_list", F.lit(-1)))


def apply_batch(spark: SparkSession, hits: DataFrame, state_dir: str, batch_id: int, **options) -> dict | None:
    """Folds one batch of raw hits into the stored state; see :func:`apply_sessions`."""
    return apply_sessions(spark, aggregate_sessions(session_hits(hits)), state_dir, batch_id, **options)


def apply_sessions(
    spark: SparkSession,
    changes: DataFrame,
    state_dir: str,
    batch_id: int,
    label: str | None = None,
    outputs: tuple[str, ...] = OUTPUTS,
    min_touchpoints: int = MIN_TOUCHPOINTS,
    done: list[dict] | None = None,
    compact_every: int = COMPACT_EVERY,
) -> dict | None:
    """Folds the sessions of one batch's hits into the stored state (idempotent per batch_id).

    ``done`` is the list of completed-batch markers when the caller keeps it;
    otherwise it is read from the state folder. Returns the new marker, or
    None when the batch was already applied.
    """
    if done is None:
        done = applied_batches(spark, state_dir)
    if any(r["batch_id"] == batch_id for r in done):
        return None
    before = [r for r in done if r["batch_id"] < batch_id]
    with_journeys = "journeys" in outputs or "last_click" in outputs

    sessions_path = f"{_path(state_dir, 'sessions')}/batch_id={batch_id}"
    written = Observation()
    _write(changes.observe(written, F.count(F.lit(1)).alias("n")), sessions_path)
    changes = spark.read.schema(SESSIONS).parquet(sessions_path)
    n = written.get["n"]
    marker = {
        "batch_id": batch_id, "label": label, "sessions": True, "journeys": with_journeys,
        "base": before[-1]["base"] if before else None, "rows": n + (before[-1]["rows"] if before else 0),
    }
    now = [*before, marker]
    tasks = max(math.ceil(marker["rows"] / ROWS_PER_TASK), math.ceil(n / SESSIONS_PER_TASK))

    def dealt(rows: DataFrame) -> DataFrame:
        """``rows`` dealt by user to the tasks of this batch, so that no later step shuffles them again."""
        return rows.coalesce(1) if tasks <= 1 else rows.repartition(tasks, "user_id")

    def touched(rows: DataFrame, *key: str) -> DataFrame:
        """The stored rows with a key of this batch."""
        keys = changes.select(*key)
        return rows.join(F.broadcast(keys) if n <= BROADCAST_SESSIONS else keys, list(key), "left_semi")

    if with_journeys:
        rebuilt = journeys_from_sessions(
            merge_sessions(dealt(touched(_stored(spark, state_dir, "sessions", now), "user_id"))), min_touchpoints
        )
        journeys_path = f"{_path(state_dir, 'journeys')}/batch_id={batch_id}"
        _write(rebuilt.withColumn("version", F.lit(f"{batch_id:019d}")), journeys_path)

    if "last_click" in outputs:
        credit = spark.read.schema(VERSIONED_JOURNEYS).parquet(journeys_path).select(
            _closing_channel().alias("channel"), F.lit(1.0).alias("conversions")
        )
        old = _stored(spark, state_dir, "journeys", before)
        if old is not None:
            closing = dealt(touched(old.select("user_id", "version", _closing_channel().alias("channel")), "user_id"))
            credit = credit.unionByName(_latest(closing, "channel").select("channel", F.lit(-1.0).alias("conversions")))
        _write(
            _few(credit.where("channel IS NOT NULL"), tasks).groupBy("channel").agg(F.sum("conversions").alias("conversions")),
            f"{_path(state_dir, 'last_click_delta')}/batch_id={batch_id}",
        )

    if "daily" in outputs:
        signed = changes.withColumn("sign", F.lit(1))
        old = _stored(spark, state_dir, "sessions", before)
        if old is not None:
            # Stored rows belong to the session before the batch and to the one after it.
            both = touched(old, *SESSION_KEY).withColumn("sign", F.explode(F.array(F.lit(-1), F.lit(1))))
            signed = merge_sessions(dealt(signed.unionByName(both)), "sign")
        _write(_daily_delta(_few(signed, tasks)), f"{_path(state_dir, 'daily_delta')}/batch_id={batch_id}")

    if compact_every and (batch_id + 1) % compact_every == 0:
        _write(merge_sessions(_stored(spark, state_dir, "sessions", now)), f"{_path(state_dir, 'sessions_base')}/v={batch_id}")
        stored = _stored(spark, state_dir, "journeys", now)
        if stored is None:
            latest = spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in VERSIONED_JOURNEYS])
        else:
            latest = _latest(stored, *JOURNEY_COLUMNS[1:], "version")
        _write(latest, f"{_path(state_dir, 'journeys_base')}/v={batch_id}")
        marker["base"] = batch_id

    row = spark.range(1).select(
        F.lit(label).cast("string").alias("label"),
        F.lit(True).alias("sessions"),
        F.lit(with_journeys).alias("journeys"),
        F.lit(marker["base"]).cast("long").alias("base"),
        F.lit(str(marker["rows"])).alias("rows"),
    )
    _write(row.coalesce(1), f"{_path(state_dir, 'applied')}/batch_id={batch_id}")
    return marker


def current_sessions(spark: SparkSession, state_dir: str) -> DataFrame:
    """Sessions after the last completed batch."""
    stored = _stored(spark, state_dir, "sessions", applied_batches(spark, state_dir))
    return spark.createDataFrame([], SESSIONS) if stored is None else merge_sessions(stored)


def current_journeys(spark: SparkSession, state_dir: str) -> DataFrame:
    """The journey table after the last completed batch."""
    stored = _stored(spark, state_dir, "journeys", applied_batches(spark, state_dir))
    return spark.createDataFrame([], JOURNEYS) if stored is None else _latest(stored, *JOURNEY_COLUMNS[1:])


def _deltas(spark: SparkSession, state_dir: str, table: str, schema: str) -> DataFrame:
    """Rows of a per-batch table of changes, up to the last completed batch."""
    done = applied_batches(spark, state_dir)
    if done:
        try:
            rows = spark.read.schema(f"{schema}, batch_id long").parquet(_path(state_dir, table))
            return rows.filter(F.col("batch_id") <= done[-1]["batch_id"])
        except AnalysisException as err:
            if not is_missing_path(err):
                raise
    return spark.createDataFrame([], schema)


def daily_channel_sessions(spark: SparkSession, state_dir: str) -> DataFrame:
    """(event_date, channel): sessions, purchasing sessions and revenue, from summed deltas."""
    schema = "event_date string, channel string, sessions long, purchasing_sessions long, revenue double"
    sums = _deltas(spark, state_dir, "daily_delta", schema).groupBy("event_date", "channel").agg(
        F.sum("sessions").alias("sessions"),
        F.sum("purchasing_sessions").alias("purchasing_sessions"),
        F.sum("revenue").alias("revenue"),
    )
    return sums.filter(F.col("sessions") > 0)


def last_click_shares(spark: SparkSession, state_dir: str) -> DataFrame:
    """Last-click credit per channel from summed deltas, with shares."""
    rows = _deltas(spark, state_dir, "last_click_delta", "channel string, conversions double")
    sums = rows.groupBy("channel").agg(F.sum("conversions").alias("conversions")).filter(F.col("conversions") > 0.5)
    return sums.withColumn("share", F.col("conversions") / F.sum("conversions").over(Window.partitionBy()))
