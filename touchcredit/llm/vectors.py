"""Reading vector columns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, vector_col: str, id_col: str, *others: str) -> DataFrame:
    """Rows as (id, vector, others); those with a null, empty, zero or not wholly finite vector go."""
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    return df.select(F.col(id_col).alias("id"), vector.alias("vector"), *others).where(usable)


def matrix(column: pd.Series) -> np.ndarray:
    """A column of equally long vectors as one array of doubles."""
    return np.stack(column.to_numpy()).astype(np.float64)
