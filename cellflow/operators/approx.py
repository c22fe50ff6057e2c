"""Approximate aggregates for cheap monitoring at network scale.

Per tower-hour distinct counts use the DataSketches HLL sketch (``hll_sketch_agg``): it keeps
small sets as exact coupon lists, so the thousands of groups with a handful of subscribers are
counted without the register collisions of a dense sketch, and large groups get a bounded,
mergeable sketch. Daily counts use HyperLogLog++ (``approx_count_distinct``) and quantiles the
Greenwald-Khanna sketch (``percentile_approx``). All have bounded, mergeable buffers per group,
so partial aggregation works map-side and no group ever collects its values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.functions.money import cents, cents_to_amount
from cellflow.functions.time import utc_date, with_time_buckets

# Log2 of the number of HLL sketch buckets per tower-hour (relative error about 1.6%).
TOWER_HOUR_LG_K = 12
# Relative standard deviation of the daily HyperLogLog++ sketches.
DAILY_RSD = 0.01
QUANTILE_ACCURACY = 10000


def approx_distinct_msisdns_by_tower_hour(pings: DataFrame, lg_k: int = TOWER_HOUR_LG_K) -> DataFrame:
    """Exact ping count and approximate distinct subscribers per (date, hour, tower)."""
    return with_time_buckets(pings).groupBy("date", "hour", "cell_tower_id").agg(
        F.count(F.lit(1)).alias("ping_count"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("msisdn", lg_k)), F.lit(0)).cast("long").alias("approx_msisdns"),
    )


def approx_daily_unique_subscribers(pings: DataFrame, cashless: DataFrame, rsd: float = DAILY_RSD) -> DataFrame:
    """Approximate distinct subscribers per UTC date: active in either table, pinging, paying."""
    def part(df, src):
        return df.where(F.col("datetime").isNotNull() & F.col("msisdn").isNotNull()).select(
            utc_date(F.col("datetime")).alias("date"), "msisdn", F.lit(src).alias("_src")
        )

    both = part(pings, "p").unionByName(part(cashless, "c"))
    return both.groupBy("date").agg(
        F.approx_count_distinct("msisdn", rsd).alias("approx_active"),
        F.approx_count_distinct(F.when(F.col("_src") == "p", F.col("msisdn")), rsd).alias("approx_pinging"),
        F.approx_count_distinct(F.when(F.col("_src") == "c", F.col("msisdn")), rsd).alias("approx_paying"),
    )


def approx_amount_quantiles_by_day(cashless: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th, 90th and 99th percentiles of payment amounts per UTC date."""
    rows = cashless.where(F.col("datetime").isNotNull() & F.col("amount").isNotNull())
    q = rows.groupBy(utc_date(F.col("datetime")).alias("date")).agg(
        F.count(F.lit(1)).alias("amount_rows"),
        F.percentile_approx(cents(F.col("amount")), [0.10, 0.50, 0.90, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "date", "amount_rows",
        *[cents_to_amount(F.col("_q")[i]).alias(n) for i, n in enumerate(["p10", "p50", "p90", "p99"])],
    )
