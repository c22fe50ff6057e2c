"""Rankings, profiles and per-subscriber views over pings and payments.

Top-k rankings are two-stage: candidates are first ranked within (group, hash bucket of the
ranked key) and only the best k per bucket go on to the final per-group ranking, so no task
ever holds all the keys of one group. Argmax-style picks use ``max`` over a struct instead of a
window, which aggregates map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellflow.functions.money import cents, cents_to_amount
from cellflow.functions.spread import spread
from cellflow.functions.time import utc_date, utc_hour_of_day, with_time_buckets
from cellflow.operators.hourly import cashless_with_tower

TOP_K_BUCKETS = 64


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int, spread_col: str,
                    rank_col: str = "rank", buckets: int = TOP_K_BUCKETS) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be a total order)."""
    bucket = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(buckets))
    first = Window.partitionBy(*group_cols, bucket).orderBy(*order)
    candidates = df.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def top_towers_per_hour(pings: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` towers with most pings in each UTC hour (ties: smaller tower id)."""
    counts = (
        with_time_buckets(pings.where(F.col("datetime").isNotNull() & F.col("cell_tower_id").isNotNull()))
        .groupBy("date", "hour", "cell_tower_id")
        .agg(F.count(F.lit(1)).alias("ping_count"))
    )
    ranked = top_k_per_group(counts, ["date", "hour"], [F.col("ping_count").desc(), F.col("cell_tower_id").asc()],
                             k, "cell_tower_id")
    return ranked.select("date", "hour", F.col("rank").cast("int").alias("rank"), "cell_tower_id", "ping_count")


def top_spenders_per_day(cashless: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` subscribers with highest net spend per UTC date (ties: smaller msisdn)."""
    rows = cashless.where(F.col("datetime").isNotNull() & F.col("msisdn").isNotNull() & F.col("amount").isNotNull())
    per = rows.groupBy(utc_date(F.col("datetime")).alias("date"), "msisdn").agg(
        F.sum(cents(F.col("amount"))).alias("_net"), F.count(F.lit(1)).alias("log_count")
    )
    ranked = top_k_per_group(per, ["date"], [F.col("_net").desc(), F.col("msisdn").asc()], k, "msisdn")
    return ranked.select("date", F.col("rank").cast("int").alias("rank"), "msisdn",
                         cents_to_amount(F.col("_net")).alias("net_amount"), "log_count")


def peak_hour_per_tower(pings: DataFrame) -> DataFrame:
    """Each tower's busiest UTC hour of day over the whole span (ties: smaller hour)."""
    rows = pings.where(F.col("cell_tower_id").isNotNull() & F.col("datetime").isNotNull())
    per = rows.groupBy("cell_tower_id", utc_hour_of_day(F.col("datetime")).alias("h")).agg(
        F.count(F.lit(1)).alias("n")
    )
    best = per.groupBy("cell_tower_id").agg(
        F.max(F.struct(F.col("n"), (-F.col("h")).alias("neg_h"))).alias("_best"),
        F.sum("n").alias("total_pings"),
    )
    return best.select(
        "cell_tower_id",
        (-F.col("_best.neg_h")).cast("int").alias("peak_hour"),
        F.col("_best.n").alias("peak_pings"),
        F.col("total_pings").cast("long").alias("total_pings"),
    )


def subscriber_home_tower(pings: DataFrame, night_start: int = 0, night_end: int = 6) -> DataFrame:
    """Each subscriber's most frequent tower between ``night_start`` and ``night_end`` UTC."""
    h = utc_hour_of_day(F.col("datetime"))
    rows = pings.where(
        F.col("msisdn").isNotNull() & F.col("cell_tower_id").isNotNull() & F.col("datetime").isNotNull()
        & (h >= night_start) & (h < night_end)
    )
    per = rows.groupBy("msisdn", "cell_tower_id").agg(F.count(F.lit(1)).alias("n"))
    best = per.groupBy("msisdn").agg(
        F.max(F.struct(F.col("n"), (-F.col("cell_tower_id")).alias("neg_t"))).alias("_best"),
        F.sum("n").alias("night_pings"),
        F.count(F.lit(1)).alias("night_towers"),
    )
    return best.select(
        "msisdn",
        (-F.col("_best.neg_t")).alias("home_tower"),
        F.col("_best.n").alias("home_pings"),
        F.col("night_pings").cast("long").alias("night_pings"),
        F.col("night_towers").cast("long").alias("night_towers"),
    )


def subscriber_daily_footprint(pings: DataFrame, cashless: DataFrame) -> DataFrame:
    """Per (msisdn, date): pings, distinct towers, payments and net spend."""
    def per_day(rows: DataFrame, column: str) -> DataFrame:
        known = rows.where(F.col("msisdn").isNotNull() & F.col("datetime").isNotNull())
        return spread(known.select("msisdn", utc_date(F.col("datetime")).alias("date"), column), "msisdn", "date").groupBy("msisdn", "date")

    p = per_day(pings, "cell_tower_id").agg(F.count(F.lit(1)).alias("ping_count"), F.count_distinct("cell_tower_id").alias("distinct_towers"))
    c = per_day(cashless, "amount").agg(F.count(F.lit(1)).alias("log_count"), F.sum(cents(F.col("amount"))).alias("_net"))
    j = p.join(c, ["msisdn", "date"], "full")
    return j.select(
        "msisdn", "date",
        F.coalesce("ping_count", F.lit(0)).cast("long").alias("ping_count"),
        F.coalesce("distinct_towers", F.lit(0)).cast("long").alias("distinct_towers"),
        F.coalesce("log_count", F.lit(0)).cast("long").alias("log_count"),
        cents_to_amount(F.col("_net")).alias("net_amount"),
    )


def tower_activity_vs_spend(pings: DataFrame, cashless: DataFrame, registers: DataFrame) -> DataFrame:
    """Per (date, hour, tower): presence beside spend, and pinging subscribers who also paid there."""
    g = ["date", "hour", "cell_tower_id"]
    none = F.lit(None).cast("long").alias("_cents")
    seen = with_time_buckets(pings).select(*g, "msisdn", F.lit(1).alias("_pings"), F.lit(0).alias("_logs"), none)
    paid = with_time_buckets(cashless_with_tower(cashless, registers)).select(
        *g, "msisdn", F.lit(0).alias("_pings"), F.lit(1).alias("_logs"), cents(F.col("amount")).alias("_cents"))
    # One row per subscriber tells whether they were seen, paid, or both.
    each = spread(seen.unionByName(paid), *g).groupBy(*g, "msisdn").agg(*[F.sum(c).alias(c) for c in ("_pings", "_logs", "_cents")])
    pinging = F.col("msisdn").isNotNull() & (F.col("_pings") > 0)
    return each.groupBy(*g).agg(
        F.sum("_pings").alias("ping_count"),
        F.count_if(pinging).alias("pinging_msisdns"),
        F.sum("_logs").alias("log_count"),
        cents_to_amount(F.sum("_cents")).alias("total_amount"),
        F.count_if(pinging & (F.col("_logs") > 0)).alias("paying_pingers"),
    )


def register_spend_anomalies(cashless: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Register-hours whose total exceeds the register's mean hourly total by ``sigmas`` deviations."""
    rows = cashless.where(F.col("register_id").isNotNull() & F.col("datetime").isNotNull() & F.col("amount").isNotNull())
    hourly = with_time_buckets(rows).groupBy("register_id", "date", "hour").agg(F.sum(cents(F.col("amount"))).alias("_c"))
    per_reg = Window.partitionBy("register_id")
    total = cents_to_amount(F.col("_c"))
    stats = hourly.withColumns({
        "total_amount": total,
        "mean_total": F.avg(total).over(per_reg),
        "sd_total": F.stddev_pop(total).over(per_reg),
    })
    return stats.where(
        (F.col("sd_total") > 0) & (F.col("total_amount") > F.col("mean_total") + F.lit(sigmas) * F.col("sd_total"))
    ).select("register_id", "date", "hour", "total_amount", "mean_total", "sd_total")


def _rank_at(n: Column, pct: int) -> Column:
    """max(1, ceil(pct/100 * n)) in integer arithmetic."""
    r = F.floor((n * pct + 99) / 100)
    return F.greatest(F.lit(1), r).cast("long")


def exact_percentiles(df: DataFrame, group_cols: list[str], value: Column, pcts: dict[str, int]) -> DataFrame:
    """Exact discrete percentiles per group: the value at rank max(1, ceil(p n)).

    The rows are first reduced to (group, value, multiplicity); a running count over each
    group's distinct values then locates every rank. Work per group is bounded by its number
    of distinct values, not its rows, so a hub group of any size is handled.
    """
    vals = df.select(*group_cols, value.alias("_v"))
    counts = vals.where(F.col("_v").isNotNull()).groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_k"))
    w = Window.partitionBy(*group_cols)
    run = Window.partitionBy(*group_cols).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    c = counts.withColumns({"_n": F.sum("_k").over(w), "_cum": F.sum("_k").over(run)})
    picks = []
    for name, pct in pcts.items():
        r = _rank_at(F.col("_n"), pct)
        hit = (F.col("_cum") - F.col("_k") < r) & (F.col("_cum") >= r)
        picks.append(F.max(F.when(hit, F.col("_v"))).alias(name))
    per_group = c.groupBy(*group_cols).agg(*picks)
    groups = vals.groupBy(*group_cols).agg(F.count("_v").alias("amount_rows"))
    j = groups.join(per_group, [groups[k].eqNullSafe(per_group[k]) for k in group_cols], "left")
    return j.select(*[groups[k] for k in group_cols], "amount_rows", *[per_group[n] for n in pcts])


def exact_percentiles_by_hour_tower(cashless: DataFrame, registers: DataFrame) -> DataFrame:
    """Exact median and 95th percentile of amount per (date, hour, tower)."""
    rows = with_time_buckets(cashless_with_tower(cashless, registers))
    out = exact_percentiles(rows, ["date", "hour", "cell_tower_id"], cents(F.col("amount")),
                            {"_p50": 50, "_p95": 95})
    return out.select("date", "hour", "cell_tower_id", "amount_rows",
                      cents_to_amount(F.col("_p50")).alias("p50_amount"),
                      cents_to_amount(F.col("_p95")).alias("p95_amount"))


def cumulative_spend_by_tower_day(cashless: DataFrame, registers: DataFrame) -> DataFrame:
    """Daily spend per tower with its running total over the span."""
    rows = cashless_with_tower(cashless, registers).where(
        F.col("cell_tower_id").isNotNull() & F.col("datetime").isNotNull()
    )
    daily = rows.groupBy("cell_tower_id", utc_date(F.col("datetime")).alias("date")).agg(
        F.coalesce(F.sum(cents(F.col("amount"))), F.lit(0)).alias("_d")
    )
    run = Window.partitionBy("cell_tower_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "cell_tower_id", "date",
        cents_to_amount(F.col("_d")).alias("daily_total"),
        cents_to_amount(F.sum("_d").over(run)).alias("running_total"),
    )
