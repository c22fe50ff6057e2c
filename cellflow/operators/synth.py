"""Reproducible synthetic pings and payments.

Each generator is one distributed job over ``spark.range``: every column is an expression of
the row id (hash-based draws), and subscribers, towers and registers are attached by joining
drawn indexes to dense indexes of the reference lists. Events fall on the run date in UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.functions.draws import md5_uniform
from cellflow.operators.sampling import dense_index, draw_ids, uniform_pick, weighted_pick

# Relative traffic by hour of day 0..23, peaking at 10:00 and 18:00.
HOUR_WEIGHTS = [
    0.30, 0.15, 0.08, 0.06, 0.07, 0.15,
    0.40, 0.90, 1.60, 2.20, 2.40, 2.30,
    2.00, 1.80, 1.80, 1.90, 2.10, 2.50,
    2.70, 2.40, 1.90, 1.40, 0.90, 0.55,
]

PING_SEEDS = {"hour": 41, "minute": 42, "second": 43, "msisdn": 44, "tower": 45}
CASHLESS_SEEDS = {"hour": 51, "minute": 52, "second": 53, "msisdn": 54, "register": 55,
                  "branch": 56, "low": 57, "high": 58}

# Payment amounts: a share of small payments uniform on [10, 500), the rest on [500, 5000).
SMALL_SHARE = 0.95
SMALL_RANGE = (10.0, 500.0)
LARGE_RANGE = (500.0, 5000.0)
DEFAULT_DATE = dt.date(2024, 3, 10)


class EmptyReferenceError(ValueError):
    """A reference list that a generator draws from has no rows."""


def hour_thresholds(weights: list[float] = HOUR_WEIGHTS) -> tuple[list[int], int]:
    """Integer running sums of the weights in hundredths, and their total."""
    cum, run = [], 0
    for w in weights:
        run += int(round(w * 100))
        cum.append(run)
    return cum, run


def sequential_ids(ids: Column, prefix: str) -> Column:
    """``prefix`` plus the id zero-padded to at least 12 digits (wider ids keep all digits)."""
    return F.format_string(f"{prefix}%012d", ids.cast("long"))


def weighted_hour(u: Column, weights: list[float] = HOUR_WEIGHTS) -> Column:
    """Hour of day by inverse CDF: the first hour whose running weight exceeds u * total."""
    cum, total = hour_thresholds(weights)
    x = u * F.lit(float(total))
    expr = None
    for h, c in enumerate(cum[:-1]):
        expr = F.when(x < F.lit(float(c)), F.lit(h)) if expr is None else expr.when(x < F.lit(float(c)), F.lit(h))
    return expr.otherwise(F.lit(len(weights) - 1))


def event_time(run_date: dt.date, ids: Column, seeds: tuple[int, int, int]) -> Column:
    """Midnight UTC of ``run_date`` plus a weighted hour and uniform minute and second."""
    midnight = int(dt.datetime(run_date.year, run_date.month, run_date.day, tzinfo=dt.timezone.utc).timestamp())
    h = weighted_hour(md5_uniform(seeds[0], ids))
    m = F.floor(md5_uniform(seeds[1], ids) * 60)
    s = F.floor(md5_uniform(seeds[2], ids) * 60)
    return F.timestamp_seconds(F.lit(midnight) + h * 3600 + m * 60 + s)


def mixture_amount(ids: Column, seeds: tuple[int, int, int]) -> Column:
    """A payment amount from the two-part mixture, rounded half up to the cent."""
    branch = md5_uniform(seeds[0], ids)
    low = F.lit(SMALL_RANGE[0]) + md5_uniform(seeds[1], ids) * (SMALL_RANGE[1] - SMALL_RANGE[0])
    high = F.lit(LARGE_RANGE[0]) + md5_uniform(seeds[2], ids) * (LARGE_RANGE[1] - LARGE_RANGE[0])
    x = F.when(branch < SMALL_SHARE, low).otherwise(high)
    return F.floor(x * 100 + 0.5) / 100


def indexed_list(dim: DataFrame, key: str, name: str) -> tuple[DataFrame, int]:
    """The list's dense index on ``key`` and its row count; fails if the list is empty."""
    idx = dense_index(dim.select(key), key)
    n = dim.count()
    if n == 0:
        raise EmptyReferenceError(f"{name} is empty")
    return idx, n


def generate_pings(spark: SparkSession, msisdns: DataFrame, towers: DataFrame,
                   run_date: dt.date = DEFAULT_DATE, n: int = 500_000, first: int = 0,
                   weighted_towers: bool = False,
                   msisdn_index: tuple[DataFrame, int] | None = None,
                   tower_index: tuple[DataFrame, int] | None = None) -> DataFrame:
    """One day of pings: ids ``first..first+n-1``; subscribers and towers drawn from the lists.

    ``msisdn_index`` and ``tower_index`` are the lists' ``indexed_list``, for a caller that
    draws from the same lists for several tables or days.
    """
    m_idx, n_m = msisdn_index or indexed_list(msisdns, "msisdn", "msisdns")
    ids = draw_ids(spark, n, first)
    base = ids.select(
        "id",
        sequential_ids(F.col("id"), "P-").alias("ping_id"),
        event_time(run_date, F.col("id"), (PING_SEEDS["hour"], PING_SEEDS["minute"], PING_SEEDS["second"])).alias("datetime"),
    )
    if weighted_towers:
        with_tower = weighted_pick(base, towers, "cell_tower_id", PING_SEEDS["tower"])
    else:
        t_idx, n_t = tower_index or indexed_list(towers, "cell_tower_id", "towers")
        with_tower = uniform_pick(base, t_idx, n_t, PING_SEEDS["tower"], "cell_tower_id")
    out = uniform_pick(with_tower, m_idx, n_m, PING_SEEDS["msisdn"], "msisdn")
    return out.select("ping_id", "datetime", "cell_tower_id", "msisdn")


def generate_cashless(spark: SparkSession, msisdns: DataFrame, registers: DataFrame,
                      run_date: dt.date = DEFAULT_DATE, n: int = 100_000, first: int = 0,
                      msisdn_index: tuple[DataFrame, int] | None = None,
                      register_index: tuple[DataFrame, int] | None = None) -> DataFrame:
    """One day of payments: ids ``first..first+n-1``; subscribers and registers drawn from the lists."""
    m_idx, n_m = msisdn_index or indexed_list(msisdns, "msisdn", "msisdns")
    r_idx, n_r = register_index or indexed_list(registers, "register_id", "registers")
    ids = draw_ids(spark, n, first)
    s = CASHLESS_SEEDS
    base = ids.select(
        "id",
        sequential_ids(F.col("id"), "L-").alias("log_id"),
        event_time(run_date, F.col("id"), (s["hour"], s["minute"], s["second"])).alias("datetime"),
        mixture_amount(F.col("id"), (s["branch"], s["low"], s["high"])).alias("amount"),
    )
    out = uniform_pick(base, m_idx, n_m, s["msisdn"], "msisdn")
    out = uniform_pick(out, r_idx, n_r, s["register"], "register_id")
    return out.select("log_id", "datetime", "register_id", "msisdn", "amount")
