"""Saved model results: the wide comparison and the sequence-model shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.constants import STATISTICAL_MODELS
from touchcredit.operators.compare import with_sequence_shares
from touchcredit.sources.tables import TEXT_FILE, read_optional_table, read_table


def read_model_shares(spark: SparkSession, root: str, table: str = "model_shares") -> DataFrame:
    """The saved comparison; every non-channel column is a model, cast to double."""
    df = read_table(spark, root, table)
    return df.select("channel", *[F.col(c).cast("double").alias(c) for c in df.columns if c != "channel"])


def read_sequence_shares(spark: SparkSession, root: str, table: str = "sequence_shares") -> DataFrame | None:
    """Saved sequence-model shares, or None when there are none."""
    df = read_optional_table(spark, root, table)
    if df is None:
        return None
    return df.select("channel", F.col("lstm_deep_learning").cast("double"))


def read_results(
    spark: SparkSession,
    root: str,
    compute_comparison=None,
    comparison_table: str = "model_shares",
    sequence_table: str = "sequence_shares",
) -> DataFrame:
    """The comparison for reporting, with sequence shares added by channel.

    When no saved comparison exists, ``compute_comparison()`` builds it (for
    example from journeys); missing sequence shares are treated as absent.
    """
    saved = read_optional_table(spark, root, comparison_table)
    if saved is None:
        if compute_comparison is None:
            raise FileNotFoundError(f"no saved comparison '{comparison_table}' under {root}")
        comparison = compute_comparison()
    else:
        comparison = saved.select(
            "channel", *[F.col(c).cast("double").alias(c) for c in saved.columns if c != "channel"]
        )
    return with_sequence_shares(comparison, read_sequence_shares(spark, root, sequence_table))


def comparison_schema(models: list[str] | tuple[str, ...] = STATISTICAL_MODELS) -> T.StructType:
    return T.StructType(
        [T.StructField("channel", T.StringType())] + [T.StructField(m, T.DoubleType()) for m in models]
    )


def write_comparison(comparison: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes a comparison as one header-row CSV file without an index column."""
    comparison.coalesce(1).write.mode(mode).options(**TEXT_FILE).csv(path)


def read_comparison(spark: SparkSession, path: str, models: list[str] | tuple[str, ...] = STATISTICAL_MODELS) -> DataFrame:
    """Reads a written comparison back with its declared double columns."""
    return spark.read.options(**TEXT_FILE).schema(comparison_schema(models)).csv(path)


MONTHLY_REVENUE = "month string, model string, channel string, purchases double, revenue double"


def write_monthly_revenue(report: DataFrame, path: str) -> None:
    """Stores the report by month; months that it does not hold stay as they are at ``path``."""
    by_month = report.repartition("month").write.partitionBy("month")
    by_month.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_monthly_revenue(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MONTHLY_REVENUE).parquet(path).select("month", "model", "channel", "purchases", "revenue")
