"""Scan of the raw event export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.schemas import EVENTS
from touchcredit.sources.tables import read_table


def read_events(spark: SparkSession, root: str, table: str = "site_events") -> DataFrame:
    """Every export shard of the event table under a data folder, as one nested DataFrame.

    The declared nested schema is applied instead of being inferred, so a
    shard with a drifted or partial layout reads its missing fields as null.
    Column pruning and predicate pushdown reach the Parquet scan, nested
    fields included, because nothing here is eager.
    """
    return read_table(spark, root, table, EVENTS)


def read_event_source(spark: SparkSession, path: str | None = None, fmt: str = "parquet", table: str | None = None, **options) -> DataFrame:
    """The event export from any Spark source: files of any format under ``path``
    (all shards, read with the declared schema) or a catalog ``table``.

    A catalog table is projected onto the declared columns, so extra columns
    are dropped and the result has the same layout as a file scan.
    """
    if table is not None:
        df = spark.table(table)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in EVENTS.fields])
    if path is None:
        raise ValueError("give a path or a table")
    return spark.read.schema(EVENTS).options(**options).format(fmt).load(path)
