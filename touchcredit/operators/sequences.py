"""Journeys to fixed-length padded sequences, and the train/held-out split.

All of it is array expressions and small aggregations: no journey is
collected, and the only values that reach the driver are scalars such as
the sequence cap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.constants import (
    MAX_CHANNEL_ID,
    MAX_SEQUENCE_LENGTH,
    PAD_VALUE,
    SEQUENCE_PERCENTILE,
)
from touchcredit.functions.channels import channel_ids

# Hash buckets used to rank journeys within a label in parallel.
SPLIT_BUCKETS = 1024


def sequence_length_cap(
    journeys: DataFrame, percentile: float = SEQUENCE_PERCENTILE, cap: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """One row: the interpolated percentile of journey length and min(floor of it, cap).

    Spark's exact percentile keeps a count per distinct value, and journey
    lengths take few distinct values, so this stays small at any scale.
    """
    p = journeys.agg(F.percentile(F.col("journey_length").cast("double"), percentile).alias("p95"))
    return p.select("p95", F.least(F.floor("p95"), F.lit(cap)).cast("int").alias("max_len"))


def max_sequence_length(journeys: DataFrame, **kwargs) -> int:
    """The sequence cap as a Python int (an aggregate of one row)."""
    value = sequence_length_cap(journeys, **kwargs).first()["max_len"]
    if value is None:
        raise ValueError("no journeys: the sequence length is undefined")
    return int(value)


def encode_channels(journeys: DataFrame) -> DataFrame:
    """(user_id, channel_ids): fixed ids in list order; unknown names get the id of 'other'."""
    return journeys.select("user_id", channel_ids(F.col("channel_list")).alias("channel_ids"))


def step_features(channel_list: str = "channel_list", ids: dict[str, int] | None = None):
    """[id / 8, i / (n - 1)] per touch of the whole journey; position 1.0 when n = 1."""
    n = F.size(channel_list)
    encoded = channel_ids(F.col(channel_list), ids)
    return F.transform(
        encoded,
        lambda c, i: F.array(
            (c / F.lit(float(MAX_CHANNEL_ID))).cast("float"),
            F.when(n == 1, F.lit(1.0)).otherwise(i / (n - F.lit(1))).cast("float"),
        ),
    )


def _as_column(value):
    return value if isinstance(value, Column) else F.lit(value)


def kept_steps(max_len, channel_list: str = "channel_list"):
    """The last ``max_len`` steps' features, positions from the untruncated journey.

    ``max_len`` is an int or an integer column.
    """
    n = F.size(channel_list)
    cap = _as_column(max_len)
    start = F.greatest(n - cap + 1, F.lit(1))
    return F.slice(step_features(channel_list), start, cap)


def pad_right(steps, max_len):
    pad = F.array(F.lit(PAD_VALUE).cast("float"), F.lit(PAD_VALUE).cast("float"))
    return F.concat(steps, F.array_repeat(pad, _as_column(max_len) - F.size(steps)))


def sequence_features(journeys: DataFrame, max_len: int | None = None) -> DataFrame:
    """(user_id, features, label): last max_len touches, right-padded with [-1, -1].

    Without ``max_len`` the cap of :func:`sequence_length_cap` over the same
    journeys is used. It is a one-row table repeated beside every journey, so
    the cap and the features come from one plan over the journeys.
    """
    if max_len is not None:
        return journeys.select(
            "user_id",
            pad_right(kept_steps(max_len), max_len).alias("features"),
            F.col("has_conversion").cast("float").alias("label"),
        )
    cap = F.broadcast(sequence_length_cap(journeys).select(F.lit(1).alias("_k"), "max_len"))
    with_cap = journeys.withColumn("_k", F.lit(1)).join(cap, "_k")
    return with_cap.select(
        "user_id",
        pad_right(kept_steps(F.col("max_len")), F.col("max_len")).alias("features"),
        F.col("has_conversion").cast("float").alias("label"),
    )


def _split_hash(seed: int):
    return F.xxhash64(F.lit(seed), F.col("user_id"))


def stratified_split(
    journeys: DataFrame, test_fraction: float = 0.2, seed: int = 42, carry: tuple[str, ...] = ()
) -> DataFrame:
    """(user_id, label, split): held-out 'test' rows per label, the rest 'train'.

    Journeys are ranked within their label by a seeded hash of the user id,
    so the split depends only on seed and user id. Ranking runs per (label,
    hash bucket) in parallel; bucket offsets come from a per-bucket count
    table of at most 2 x SPLIT_BUCKETS rows. Per label the test count is
    floor(test_fraction x N) plus at most one, so the total is
    ceil(test_fraction x total). Columns named in ``carry`` ride along, so
    callers need no join back to the journeys.
    """
    rows = journeys.select(
        "user_id", F.col("has_conversion").cast("int").alias("label"), *carry
    ).withColumn(
        "_h", _split_hash(seed)
    )
    rows = rows.withColumn("_b", F.pmod(F.shiftrightunsigned("_h", 54), F.lit(SPLIT_BUCKETS)))
    buckets = rows.groupBy("label", "_b").agg(F.count(F.lit(1)).alias("_bn"))
    by_bucket = Window.partitionBy("label").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_offset", F.coalesce(F.sum("_bn").over(by_bucket), F.lit(0)))
    labels = buckets.groupBy("label").agg(F.sum("_bn").alias("_n"))
    labels = labels.withColumn("_exact", F.col("_n") * F.lit(test_fraction)).withColumn(
        "_floor", F.floor("_exact")
    )
    everything = Window.partitionBy()
    extra = F.ceil(F.sum("_exact").over(everything) - F.lit(1e-9)) - F.sum("_floor").over(everything)
    by_fraction = Window.orderBy(F.desc(F.col("_exact") - F.col("_floor")), F.col("label"))
    labels = labels.withColumn(
        "_quota", F.col("_floor") + F.when(F.row_number().over(by_fraction) <= extra, 1).otherwise(0)
    )
    bounds = buckets.join(labels.select("label", "_quota"), "label")
    local = Window.partitionBy("label", "_b").orderBy("_h", "user_id")
    ranked = rows.join(F.broadcast(bounds), ["label", "_b"]).withColumn(
        "_rank", F.row_number().over(local) + F.col("_offset")
    )
    return ranked.select(
        "user_id",
        "label",
        F.when(F.col("_rank") <= F.col("_quota"), F.lit("test")).otherwise(F.lit("train")).alias("split"),
        *carry,
    )


def training_set_summary(split: DataFrame, max_len: DataFrame) -> DataFrame:
    """Rows 'all', 'train', 'test': journeys, converting, rate and the sequence cap."""
    grouped = split.groupBy("split").agg(
        F.count(F.lit(1)).alias("journeys"), F.count_if(F.col("label") == 1).alias("converting")
    )
    overall = split.agg(
        F.lit("all").alias("split"),
        F.count(F.lit(1)).alias("journeys"),
        F.count_if(F.col("label") == 1).alias("converting"),
    )
    names = split.sparkSession.createDataFrame([("all",), ("train",), ("test",)], "split string")
    rows = names.join(overall.unionByName(grouped), "split", "left").select(
        "split",
        F.coalesce("journeys", F.lit(0)).alias("journeys"),
        F.coalesce("converting", F.lit(0)).alias("converting"),
    )
    rows = rows.withColumn("conversion_rate", F.try_divide(F.col("converting").cast("double"), F.col("journeys")))
    # The cap is a one-row table; a constant key repeats it on every row.
    cap = F.broadcast(max_len.select(F.lit(1).alias("_k"), "max_len"))
    return rows.withColumn("_k", F.lit(1)).join(cap, "_k", "left").drop("_k")


def class_weights(split: DataFrame) -> DataFrame:
    """Balanced weights N / (2 x N_label) on the train split; fails when a label is absent."""
    train = split.filter(F.col("split") == "train")
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    everything = Window.partitionBy()
    weight = F.sum("count").over(everything) / (F.lit(2.0) * F.col("count"))
    both = F.count_if(F.col("label").isin(0, 1)).over(everything) == 2
    missing = F.raise_error(F.lit("class weights need both labels in the training split")).cast("double")
    return counts.select(F.col("label").cast("int"), "count", F.when(both, weight).otherwise(missing).alias("weight")).orderBy("label")
