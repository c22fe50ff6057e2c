"""Daily and network-wide tables built on the same UTC buckets as the hourly tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.functions.money import cents, cents_to_amount, rounded_mean_cents
from cellflow.functions.time import utc_date, with_time_buckets
from cellflow.operators.hourly import cashless_with_tower


def _with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("date", utc_date(F.col("datetime")))


def full_outer_on(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join on ``keys`` where NULL keys match each other; keys coalesced once.

    The right side's keys are renamed first, so both sides may come from the same scan.
    """
    rb = b.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in b.columns if c not in keys])
    cond = None
    for k in keys:
        e = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = e if cond is None else cond & e
    j = a.join(rb, cond, "full")
    others = [c for c in a.columns if c not in keys] + [c for c in b.columns if c not in keys]
    return j.select(*[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys], *others)


def pings_by_day_tower(pings: DataFrame) -> DataFrame:
    """Per (date, tower): pings, distinct subscribers over the day, and active hours."""
    return (
        with_time_buckets(pings)
        .groupBy("date", "cell_tower_id")
        .agg(
            F.count(F.lit(1)).alias("ping_count"),
            F.count_distinct("msisdn").alias("distinct_msisdns"),
            F.count_distinct("hour").alias("active_hours"),
        )
    )


def cashless_by_day_tower(cashless: DataFrame, registers: DataFrame) -> DataFrame:
    """Per (date, tower) through the register dictionary: count, total, mean, distinct registers and payers."""
    c = cents(F.col("amount"))
    return (
        _with_date(cashless_with_tower(cashless, registers))
        .groupBy("date", "cell_tower_id")
        .agg(
            F.count(F.lit(1)).alias("log_count"),
            F.sum(c).alias("_s"),
            F.count(c).alias("_n"),
            F.count_distinct("register_id").alias("distinct_registers"),
            F.count_distinct("msisdn").alias("distinct_msisdns"),
        )
        .select(
            "date", "cell_tower_id", "log_count",
            cents_to_amount(F.col("_s")).alias("total_amount"),
            cents_to_amount(rounded_mean_cents(F.col("_s"), F.col("_n"))).alias("avg_amount"),
            "distinct_registers", "distinct_msisdns",
        )
    )


def cashless_by_day_register(cashless: DataFrame) -> DataFrame:
    """Per (date, register): count, total, mean, min, max and distinct payers."""
    c = cents(F.col("amount"))
    return (
        _with_date(cashless)
        .groupBy("date", "register_id")
        .agg(
            F.count(F.lit(1)).alias("log_count"),
            F.sum(c).alias("_s"),
            F.count(c).alias("_n"),
            F.min(c).alias("_min"),
            F.max(c).alias("_max"),
            F.count_distinct("msisdn").alias("distinct_msisdns"),
        )
        .select(
            "date", "register_id", "log_count",
            cents_to_amount(F.col("_s")).alias("total_amount"),
            cents_to_amount(rounded_mean_cents(F.col("_s"), F.col("_n"))).alias("avg_amount"),
            cents_to_amount(F.col("_min")).alias("min_amount"),
            cents_to_amount(F.col("_max")).alias("max_amount"),
            "distinct_msisdns",
        )
    )


def network_hourly_totals(pings: DataFrame, cashless: DataFrame) -> DataFrame:
    """Per (date, hour): pings, pinging subscribers, payments, paying subscribers and spend."""
    p = with_time_buckets(pings).groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("ping_count"), F.count_distinct("msisdn").alias("pinging_msisdns")
    )
    c = with_time_buckets(cashless).groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("log_count"),
        F.count_distinct("msisdn").alias("paying_msisdns"),
        F.sum(cents(F.col("amount"))).alias("_s"),
    )
    j = full_outer_on(p, c, ["date", "hour"])
    return j.select(
        "date", "hour",
        F.coalesce("ping_count", F.lit(0)).cast("long").alias("ping_count"),
        F.coalesce("pinging_msisdns", F.lit(0)).cast("long").alias("pinging_msisdns"),
        F.coalesce("log_count", F.lit(0)).cast("long").alias("log_count"),
        F.coalesce("paying_msisdns", F.lit(0)).cast("long").alias("paying_msisdns"),
        cents_to_amount(F.col("_s")).alias("total_amount"),
    )
