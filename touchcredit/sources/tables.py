"""Where tables live.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of part files, optionally date-partitioned).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def is_missing_path(err: Exception) -> bool:
    """True when a read failed only because its path does not exist."""
    return isinstance(err, AnalysisException) and (
        "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)
    )


def read_optional_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The table, or None when its path does not exist."""
    try:
        return read_table(spark, root, name)
    except AnalysisException as err:
        if is_missing_path(err):
            return None
        raise


#: Header-row text files that give back what was written: outer white space, quotes,
#: backslashes and line breaks inside values included.
TEXT_FILE = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "escape": '"',
    "multiLine": True,
}
