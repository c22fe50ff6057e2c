"""Checks on the three reference lists (subscribers, towers, registers) before a run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.sources.checked import REQUIRED_COLUMNS, checked
from cellflow.sources.publish import committed, exists
from cellflow.sources.tables import REFERENCE_TABLES


class ReferenceCheckFailed(RuntimeError):
    """A reference list is missing, uncommitted or empty."""


def _counts(named: dict[str, DataFrame], extra) -> DataFrame:
    parts = [extra(name, df) for name, df in named.items()]
    return reduce(DataFrame.unionByName, parts)


def reference_sizes(msisdns: DataFrame, towers: DataFrame, registers: DataFrame) -> DataFrame:
    """table_name, row_count (all rows) and distinct_keys (distinct non-NULL first key).

    Fails when a key column is missing or mistyped, or when any list is empty.
    """
    named = {"msisdns": msisdns, "towers": towers, "registers": registers}
    checked_named = {n: checked(df, n) for n, df in named.items()}

    def one(name, df):
        key = REQUIRED_COLUMNS[name][0][0]
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
        )

    out = _counts(checked_named, one)
    rows = out.collect()
    empty = [r.table_name for r in rows if r.row_count == 0]
    if empty:
        raise ReferenceCheckFailed(f"empty reference list(s): {', '.join(empty)}")
    return out.sparkSession.createDataFrame(rows, out.schema)


def reference_check(spark: SparkSession, ref_root: str) -> DataFrame:
    """One row per list: table_name, committed, row_count, ok.

    ``ref_root`` holds folders ``msisdns``, ``towers`` and ``registers``. committed means the
    folder exists with its ``_SUCCESS`` marker; row_count counts readable rows (0 when the
    folder is missing); ok is committed with at least one row.
    """
    rows = []
    for name in REFERENCE_TABLES:
        folder = f"{ref_root.rstrip('/')}/{name}"
        is_committed = committed(spark, folder)
        n = 0
        if exists(spark, folder):
            try:
                n = spark.read.parquet(folder).count()
            except Exception:
                n = 0
        rows.append((name, is_committed, n, bool(is_committed and n > 0)))
    return spark.createDataFrame(rows, "table_name string, committed boolean, row_count bigint, ok boolean")


def require_reference(spark: SparkSession, ref_root: str) -> DataFrame:
    """Run the reference check and raise if any list is not ok."""
    report = reference_check(spark, ref_root)
    bad = [r.table_name for r in report.collect() if not r.ok]
    if bad:
        raise ReferenceCheckFailed(f"reference list(s) not ready: {', '.join(bad)}")
    return report
