"""Events of a stream, kept as a table while they arrive.

Late events can change earlier results. Events are therefore kept by date, and each micro-batch computes anew only the
dates that its events bear on. A micro-batch writes its own (date, batch) partitions and reads those of earlier ones, so
one that is repeated after a failure changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.functions.time import is_ntz, utc_date
from cellflow.sources.publish import exists, on_dates, publish_partitions


def _dated(events: DataFrame, batch_id: int) -> DataFrame:
    return events.withColumns({"date": utc_date(F.col("datetime"), is_ntz(events, "datetime")), "batch": F.lit(batch_id)})


def keep(events: DataFrame, path: str, batch_id: int) -> list[dt.date | None]:
    """Store a micro-batch's events by date; returns the dates."""
    dated = _dated(events, batch_id)
    publish_partitions(dated, path, ["date", "batch"], compression="zstd")
    if not exists(events.sparkSession, path):
        return []
    stored = events.sparkSession.read.schema(dated.schema).parquet(path).where(F.col("batch") == batch_id)
    return [row["date"] for row in stored.select("date").distinct().collect()]


def kept(spark: SparkSession, events: DataFrame, path: str, batch_id: int, dates: Iterable[dt.date | None]) -> DataFrame:
    """All events stored for the dates, up to this micro-batch."""
    stored = spark.read.schema(_dated(events, batch_id).schema).parquet(path)
    return on_dates(stored, [*dates]).where(F.col("batch") <= batch_id).drop("batch")
