"""The four hourly tables and the enrichment they share.

Each table is one grouped aggregate over ``(date, hour, key)`` with UTC buckets. NULL keys
and NULL hours form their own groups. Money is summed exactly in integer cents; the mean is
rounded half away from zero to the cent. Percentiles use Spark's bounded-memory
``percentile_approx`` sketch with accuracy 20,000, which is exact for groups of up to 10,000
amounts and otherwise within n/10,000 ranks.

Plans: rows are dealt out once, by the group keys, and everything else happens in the task that holds the
group. A hot key such as a hub tower is spread over its hours. Sorting happens only at the sink; tables that are
written sorted or by date deal their rows out ``in_order``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellflow.functions.money import cents, cents_to_amount, rounded_mean_cents
from cellflow.functions.spread import spread
from cellflow.functions.time import with_time_buckets

# Twice the largest group that must be exact: the sketch may halve what it keeps while it merges.
PERCENTILE_ACCURACY = 20_000

PINGS_BY_HOUR_TOWER_COLUMNS = ["date", "hour", "cell_tower_id", "ping_count", "distinct_msisdns"]
CASHLESS_BY_HOUR_REGISTER_COLUMNS = [
    "date", "hour", "register_id", "log_count", "total_amount", "avg_amount", "min_amount",
    "max_amount", "p50_amount", "p95_amount", "distinct_msisdns",
]
CASHLESS_BY_HOUR_TOWER_COLUMNS = [
    "date", "hour", "cell_tower_id", "log_count", "total_amount", "avg_amount", "min_amount",
    "max_amount", "p50_amount", "p95_amount", "distinct_registers", "distinct_msisdns",
]
CASHLESS_BY_HOUR_MSISDN_COLUMNS = [
    "date", "hour", "msisdn", "log_count", "total_amount", "avg_amount", "max_amount",
]

# Table name -> (builder input, group key); used by jobs that write all four tables.
HOURLY_TABLE_KEYS = {
    "pings_by_hour_tower": "cell_tower_id",
    "cashless_by_hour_register": "register_id",
    "cashless_by_hour_tower": "cell_tower_id",
    "cashless_by_hour_msisdn": "msisdn",
}


def time_buckets(df: DataFrame, ts_col: str = "datetime") -> DataFrame:
    """All input columns plus ``hour`` and ``date`` (UTC) of ``ts_col``."""
    return with_time_buckets(df, ts_col)


def register_towers(registers: DataFrame) -> DataFrame:
    """Distinct (register_id, cell_tower_id) pairs of the register dictionary."""
    return registers.select("register_id", "cell_tower_id").distinct()


def cashless_with_tower(cashless: DataFrame, registers: DataFrame) -> DataFrame:
    """Each payment with the tower of its register.

    Identical dictionary rows count once; a register under two towers yields one row per
    tower; payments with a NULL or unknown register keep one row with a NULL tower. The
    dictionary side is a deduplicated dimension: Spark broadcasts it when its size estimate is
    under the broadcast threshold and falls back to a sort-merge join otherwise.
    """
    pairs = register_towers(registers)
    return cashless.join(pairs, on="register_id", how="left").select(
        *cashless.columns, "cell_tower_id"
    )


def _money_measures(amount_cents: Column, with_min: bool = True, with_pct: bool = True, exact: bool = False) -> list:
    aggs = [
        F.sum(amount_cents).alias("_sum_c"),
        F.count(amount_cents).alias("_n_c"),
        F.max(amount_cents).alias("_max_c"),
    ]
    if with_min:
        aggs.append(F.min(amount_cents).alias("_min_c"))
    if with_pct and exact:
        aggs.append(F.array(*[F.expr(f"percentile_disc({p}) within group (order by _c)") for p in (0.5, 0.95)]).alias("_pct_c"))
    elif with_pct:
        aggs.append(
            F.percentile_approx(amount_cents, [0.5, 0.95], PERCENTILE_ACCURACY).alias("_pct_c")
        )
    return aggs


def _money_columns(with_min: bool = True, with_pct: bool = True) -> dict:
    cols = {
        "total_amount": cents_to_amount(F.col("_sum_c")),
        "avg_amount": cents_to_amount(rounded_mean_cents(F.col("_sum_c"), F.col("_n_c"))),
        "max_amount": cents_to_amount(F.col("_max_c")),
    }
    if with_min:
        cols["min_amount"] = cents_to_amount(F.col("_min_c"))
    if with_pct:
        cols["p50_amount"] = cents_to_amount(F.col("_pct_c")[0])
        cols["p95_amount"] = cents_to_amount(F.col("_pct_c")[1])
    return cols


def pings_by_hour_tower(pings: DataFrame, deal: Callable[..., DataFrame] = spread) -> DataFrame:
    """Ping count and exact distinct subscribers per (date, hour, cell_tower_id).

    Pings are dealt out before they are counted: a subscriber is seldom seen twice at a tower in one hour, so counting
    them first would hold a task's whole share of the file in memory and save little. A hub tower is spread over its hours.
    """
    rows = time_buckets(pings).select("date", "hour", "cell_tower_id", "msisdn")
    return (
        deal(rows, "date", "hour", "cell_tower_id")
        .groupBy("date", "hour", "cell_tower_id")
        .agg(
            F.count(F.lit(1)).alias("ping_count"),
            F.count_distinct("msisdn").alias("distinct_msisdns"),
        )
        .select(*PINGS_BY_HOUR_TOWER_COLUMNS)
    )


def _cashless_by_hour(df: DataFrame, key: str, distinct_cols: list[str], columns: list[str],
                      with_min: bool = True, with_pct: bool = True, exact: bool = False,
                     deal: Callable[..., DataFrame] = spread) -> DataFrame:
    keys = ["date", "hour", key]
    rows = deal(time_buckets(df).select(*keys, cents(F.col("amount")).alias("_c"), *distinct_cols), *keys)
    # In one aggregate with the money measures, a distinct count would build a percentile sketch per distinct value.
    # The first row of each value is marked instead, in the task that holds its group.
    names = {"register_id": "distinct_registers", "msisdn": "distinct_msisdns"}
    for c in distinct_cols:
        first = F.row_number().over(Window.partitionBy(*keys, c).orderBy(c)) == 1
        rows = rows.withColumn(names[c], F.when(first & F.col(c).isNotNull(), 1).otherwise(0))
    table = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("log_count"), *_money_measures(F.col("_c"), with_min, with_pct, exact),
                                    *[F.sum(names[c]).alias(names[c]) for c in distinct_cols])
    return table.withColumns(_money_columns(with_min, with_pct)).select(*columns)


def cashless_by_hour_register(cashless: DataFrame, exact: bool = False, deal: Callable[..., DataFrame] = spread) -> DataFrame:
    """Per (date, hour, register_id): count, money statistics, percentiles (``exact`` for groups of any size), distinct payers."""
    return _cashless_by_hour(cashless, "register_id", ["msisdn"], CASHLESS_BY_HOUR_REGISTER_COLUMNS, exact=exact, deal=deal)


def cashless_by_hour_tower(cashless: DataFrame, registers: DataFrame, deal: Callable[..., DataFrame] = spread) -> DataFrame:
    """Spend around each tower per hour, towers reached through the register dictionary."""
    return located_cashless_by_hour_tower(cashless_with_tower(cashless, registers), deal=deal)


def located_cashless_by_hour_tower(located: DataFrame, exact: bool = False, deal: Callable[..., DataFrame] = spread) -> DataFrame:
    """``cashless_by_hour_tower`` for payments whose tower is already known."""
    return _cashless_by_hour(located, "cell_tower_id", ["register_id", "msisdn"], CASHLESS_BY_HOUR_TOWER_COLUMNS, exact=exact,
                             deal=deal)


def cashless_by_hour_msisdn(cashless: DataFrame, deal: Callable[..., DataFrame] = spread) -> DataFrame:
    """Per (date, hour, msisdn): count and the sum, mean and maximum of amount."""
    return _cashless_by_hour(
        cashless, "msisdn", [], CASHLESS_BY_HOUR_MSISDN_COLUMNS, with_min=False, with_pct=False, deal=deal
    )
