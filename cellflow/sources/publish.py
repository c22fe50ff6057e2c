"""Publishing tables as Parquet folders and checking commit markers.

A table is written in full beside its place and then takes the place by rename. A reader thus finds the old table or
the new one, never a part of either, and a job that fails leaves the old table as it was. A file system can't exchange
two folders in one step; in the moment between the two renames ``read_back`` waits. A query that was planned on the
old files before they moved fails, and has to be planned anew.

The table that was replaced stays beside the new one as ``<path>.former-<id>``. Once the next one follows, it is removed
if this process wrote it; others are left to whoever wrote them.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SWAP_SECONDS = 2
_published: set[str] = set()
_former: dict[str, str] = {}


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None,
            sort_by: list | None = None, counted: Observation | None = None) -> None:
    """Write ``df`` to ``path`` as Parquet, replacing what was there once ``df`` is written.

    ``counted`` receives the number of written rows as ``rows``.
    """
    path = path.rstrip("/")
    staged = f"{path}.new-{uuid.uuid4().hex[:12]}"
    if sort_by:
        df = df.orderBy(*sort_by)
    if counted:  # above the sort, which reads its input twice
        df = df.observe(counted, F.count(F.lit(1)).alias("rows"))
    df.write.partitionBy(*partition_by or []).parquet(staged)
    _take_place(df.sparkSession, staged, path)


def _take_place(spark: SparkSession, staged: str, path: str) -> None:
    fs, target = _fs_path(spark, path)
    to = lambda name: _fs_path(spark, name)[1]
    if fs.exists(target):
        former = f"{path}.former-{uuid.uuid4().hex[:12]}"
        if not fs.rename(target, to(former)):
            raise OSError(f"cannot move the table at {path} aside")
        if path in _former:
            fs.delete(to(_former.pop(path)), True)
        if path in _published:
            _former[path] = former
    if not fs.rename(to(staged), target):
        raise OSError(f"cannot move the table written at {staged} to {path}")
    _published.add(path)


def publish_partitions(df: DataFrame, path: str, partition_by: list[str], compression: str = "snappy") -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for, keeping all others."""
    df.write.mode("overwrite").option("compression", compression).option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def publish_date(df: DataFrame, path: str, date: dt.date) -> None:
    """Replace the partition of ``date``, a column of ``df``, even when ``df`` has no rows for it."""
    df.drop("date").write.mode("overwrite").parquet(f"{path}/date={date.isoformat()}")


def on_dates(df: DataFrame, dates: list[dt.date | None]) -> DataFrame:
    """Rows of the given dates, as literals that let Spark skip the partitions of all others."""
    some = F.col("date").isin([date for date in dates if date is not None])
    return df.where(some | F.col("date").isNull() if None in dates else some)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path``; waits for one that is just taking its place."""
    until = time.monotonic() + SWAP_SECONDS
    while not exists(spark, path) and time.monotonic() < until:
        time.sleep(0.05)
    return spark.read.parquet(path)


def roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` at ``path`` and return the table read back from storage."""
    publish(df, path)
    return read_back(df.sparkSession, path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` exists and holds its ``_SUCCESS`` commit marker."""
    return exists(spark, folder) and exists(spark, f"{folder.rstrip('/')}/_SUCCESS")
