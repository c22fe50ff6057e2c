"""Distributed running sums in a global order.

A window over a whole table with no partitioning runs in a single task. Instead the rows are
range-partitioned on the order columns into chunks, the chunk assignment is fixed with a
reliable checkpoint (so every later pass sees the same chunks, even after executor loss),
running sums are taken within each chunk, and only one total per chunk passes through a
global window to give each chunk its offset. The offsets table has exactly one row per chunk,
so broadcasting it is bounded by the chunk count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellflow.sources.storage import shared_root


def default_chunks(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def exclusive_running_sum(df: DataFrame, order_cols: list[str], value: Column, out_col: str,
                          chunks: int | None = None) -> DataFrame:
    """``df`` plus ``out_col``: the sum of ``value`` over all rows strictly before each row.

    Rows are ordered by ``order_cols`` ascending with NULLs first; the order must be total
    (no two rows tie) for the result to be deterministic.
    """
    shared_root(df.sparkSession)
    n = chunks or default_chunks(df)
    chunked = (
        df.withColumn("_v", value)
        .repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order_cols])
        .withColumn("_chunk", F.spark_partition_id())
        .checkpoint()
    )
    totals = chunked.groupBy("_chunk").agg(F.sum("_v").alias("_ct"))
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(df.select(value.alias("_t")).schema["_t"].dataType)
    offsets = totals.select("_chunk", F.coalesce(F.sum("_ct").over(before), zero).alias("_off"))
    within = Window.partitionBy("_chunk").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        chunked.withColumn("_in", F.coalesce(F.sum("_v").over(within), zero))
        .join(F.broadcast(offsets), "_chunk")
        .withColumn(out_col, F.col("_in") + F.col("_off"))
        .drop("_v", "_chunk", "_in", "_off")
    )
