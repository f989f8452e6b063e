"""Saved journey exports: text files with a pipe-joined channel list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.constants import LIST_SEPARATOR
from touchcredit.schemas import JOURNEY_COLUMNS, JOURNEY_EXPORT
from touchcredit.sources.tables import TEXT_FILE, read_table

_PIPE = "\\|"


def read_journey_snapshots(spark: SparkSession, root: str, table: str = "journey_snapshots") -> DataFrame:
    """Saved journeys as stored (channel_list still pipe-joined), with declared column types."""
    return read_table(spark, root, table, JOURNEY_EXPORT)


def validate_snapshots(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits saved journeys into (usable journeys, quarantined rows with a reason).

    A row is usable when has_conversion is 0 or 1 and channel_list is neither
    null nor empty. Usable rows get channel_list split on '|' exactly
    (untrimmed, case kept) and a null conversion_value becomes 0.0; all other
    columns stay as stored. Repeated rows stay repeated.
    """
    reason = (
        F.when(F.col("has_conversion").isNull(), F.lit("has_conversion is null"))
        .when(~F.col("has_conversion").isin(0, 1), F.lit("has_conversion is not 0 or 1"))
        .when(F.col("channel_list").isNull(), F.lit("channel_list is null"))
        .when(F.col("channel_list") == "", F.lit("channel_list is empty"))
    )
    tagged = snapshots.withColumn("_reason", reason)
    usable = tagged.filter(F.col("_reason").isNull()).select(
        *[
            F.split("channel_list", _PIPE, -1).alias("channel_list")
            if c == "channel_list"
            else F.coalesce("conversion_value", F.lit(0.0)).alias("conversion_value")
            if c == "conversion_value"
            else F.col(c)
            for c in JOURNEY_COLUMNS
        ]
    )
    quarantined = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return usable, quarantined


def export_frame(journeys: DataFrame) -> DataFrame:
    """Journeys with channel_list joined by '|' for a text export."""
    return journeys.select(
        *[F.array_join("channel_list", LIST_SEPARATOR).alias(c) if c == "channel_list" else F.col(c) for c in JOURNEY_COLUMNS]
    )


def write_journey_export(journeys: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes journeys as header-row CSV with a pipe-joined channel list."""
    export_frame(journeys).write.mode(mode).options(**TEXT_FILE).csv(path)


def read_journey_export(spark: SparkSession, path: str) -> DataFrame:
    """Reads a CSV journey export back, splitting channel_list on '|'."""
    raw = spark.read.options(**TEXT_FILE).schema(JOURNEY_EXPORT).csv(path)
    return raw.withColumn("channel_list", F.split("channel_list", _PIPE, -1))


def write_journey_table(journeys: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes the journey table as Parquet."""
    journeys.write.mode(mode).parquet(path)
