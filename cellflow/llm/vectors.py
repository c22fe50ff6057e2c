"""Choosing the vectors that a computation can use, and handing them to numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is as long as most are and has no null or non-finite component; those without a vector go."""
    sizes = rows.where(F.size(column) > 0).groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), "n").first()
    sound = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return rows.where((F.size(column) == (sizes["n"] if sizes else 0)) & sound)


def scaled(column: str, factor: int, shift: int = 0) -> Column:
    """The vector's components in whole steps of 1/`factor`, rounded down, plus `shift`; null for what is not finite."""
    # Spark may compute this before a filter that drops such vectors.
    return F.transform(column, lambda x: F.when(F.abs(x.cast("double")) < float("inf"), F.floor(x.cast("double") * factor) + F.lit(shift)))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
