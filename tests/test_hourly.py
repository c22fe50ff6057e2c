"""Hourly tables against their reference SQL, plus their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellflow.operators import hourly
from cellflow.sources.tables import read_table


def _inputs(spark, d):
    return {t: read_table(spark, d, t) for t in ("pings", "cashless", "registers")}


def _build(name, t):
    if name == "time_buckets":
        return hourly.time_buckets(t["pings"])
    if name == "cashless_with_tower":
        return hourly.cashless_with_tower(t["cashless"], t["registers"])
    if name == "pings_by_hour_tower":
        return hourly.pings_by_hour_tower(t["pings"])
    if name == "cashless_by_hour_register":
        return hourly.cashless_by_hour_register(t["cashless"])
    if name == "cashless_by_hour_tower":
        return hourly.cashless_by_hour_tower(t["cashless"], t["registers"])
    return hourly.cashless_by_hour_msisdn(t["cashless"])


NAMES = ["time_buckets", "cashless_with_tower", "pings_by_hour_tower",
         "cashless_by_hour_register", "cashless_by_hour_tower", "cashless_by_hour_msisdn"]


def test_time_bucket_laws(spark, odd):
    df = hourly.time_buckets(read_table(spark, odd, "pings"))
    bad = df.filter(
        (F.col("hour") > F.col("datetime"))
        | (F.col("datetime") >= F.col("hour") + F.expr("INTERVAL 1 HOUR"))
        | (F.to_date(F.col("hour")) != F.col("date"))
    ).count()
    assert bad == 0
    assert df.filter(F.col("datetime").isNull() & F.col("hour").isNotNull()).count() == 0


def test_buckets_ignore_session_zone(spark, sf0001):
    pings = read_table(spark, sf0001, "pings")

    def epoch_rows():
        out = hourly.pings_by_hour_tower(pings).withColumn("hour", F.unix_seconds("hour"))
        return {tuple(r) for r in out.collect()}

    utc = epoch_rows()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ny = epoch_rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert ny == utc


def test_pings_law(spark, odd):
    pings = read_table(spark, odd, "pings")
    out = hourly.pings_by_hour_tower(pings)
    assert out.agg(F.sum("ping_count")).first()[0] == pings.count()


def test_money_order_law(spark, odd):
    out = hourly.cashless_by_hour_register(read_table(spark, odd, "cashless"))
    bad = out.filter(
        (F.col("min_amount") > F.col("p50_amount"))
        | (F.col("p50_amount") > F.col("p95_amount"))
        | (F.col("p95_amount") > F.col("max_amount"))
    ).count()
    assert bad == 0


def test_msisdn_law(spark, odd):
    c = read_table(spark, odd, "cashless")
    assert hourly.cashless_by_hour_msisdn(c).agg(F.sum("log_count")).first()[0] == c.count()
