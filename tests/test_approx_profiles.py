"""Approximate monitoring within its allowance; traffic clusters and forecasts by their laws."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from cellflow.functions.time import utc_date
from cellflow.operators import approx, hourly
from cellflow.sources.tables import read_table


def test_approx_distinct_per_tower_hour(spark, sf001):
    pings = read_table(spark, sf001, "pings")
    got = approx.approx_distinct_msisdns_by_tower_hour(pings).alias("a")
    exact = hourly.pings_by_hour_tower(pings).alias("e")
    on = [F.col(f"a.{k}").eqNullSafe(F.col(f"e.{k}")) for k in ("date", "hour", "cell_tower_id")]
    rows = got.join(exact, on, "full").select("a.ping_count", "e.ping_count", "approx_msisdns", "distinct_msisdns").collect()
    assert len(rows) == exact.count()
    for a_n, e_n, est, e in rows:
        assert a_n == e_n
        assert (est == 0) if e == 0 else abs(est - e) <= 0.15 * e
    big = [(est, e) for _, _, est, e in rows if e >= 100]
    assert sum(abs(est - e) <= 0.05 * e for est, e in big) >= 0.9 * len(big)


def test_approx_daily_unique_subscribers(spark, sf001):
    pings, cashless = read_table(spark, sf001, "pings"), read_table(spark, sf001, "cashless")

    def day(df):
        return df.where(F.col("datetime").isNotNull() & F.col("msisdn").isNotNull()).select(
            utc_date(F.col("datetime")).alias("date"), "msisdn")

    p, c = day(pings), day(cashless)
    exact = {r.date: r for r in (
        p.unionByName(c).groupBy("date").agg(F.count_distinct("msisdn").alias("active"))
        .join(p.groupBy("date").agg(F.count_distinct("msisdn").alias("pinging")), "date", "full")
        .join(c.groupBy("date").agg(F.count_distinct("msisdn").alias("paying")), "date", "full")
    ).collect()}
    got = approx.approx_daily_unique_subscribers(pings, cashless).collect()
    assert {r.date for r in got} == set(exact)
    for r in got:
        e = exact[r.date]
        for est, want in ((r.approx_active, e.active), (r.approx_pinging, e.pinging or 0), (r.approx_paying, e.paying or 0)):
            assert abs(est - want) <= 0.05 * want


def test_approx_quantiles_rank_allowance(spark, sf001):
    cashless = read_table(spark, sf001, "cashless")
    got = approx.approx_amount_quantiles_by_day(cashless).collect()
    amounts = {}
    for r in cashless.where(F.col("datetime").isNotNull() & F.col("amount").isNotNull()).select(
            utc_date(F.col("datetime")).alias("date"), "amount").collect():
        amounts.setdefault(r.date, []).append(r.amount)
    for r in got:
        xs = sorted(amounts[r.date])
        n = len(xs)
        assert r.amount_rows == n
        assert r.p10 <= r.p50 <= r.p90 <= r.p99
        for q, v in ((0.10, r.p10), (0.50, r.p50), (0.90, r.p90), (0.99, r.p99)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(xs) if abs(x - v) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
