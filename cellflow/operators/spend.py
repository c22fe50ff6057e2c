"""Reports on spend: subtotals that agree, and lasting changes of a register's level."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.functions.money import CENTS_PER_UNIT, cents, cents_to_amount
from cellflow.functions.time import utc_date
from cellflow.operators.hourly import register_towers
from cellflow.operators.quality import dedupe

#: Dates that each side of a shift has at least.
SHIFT_DATES = 3


def spend_subtotals(cashless: DataFrame, registers: DataFrame) -> DataFrame:
    """Payments, spend and subscribers by tower, by register and in total, from one pass over the payments.

    A payment whose register is under two towers counts under both of them, and once elsewhere.
    """
    first = F.row_number().over(Window.partitionBy("register_id").orderBy("cell_tower_id")) == 1
    places = register_towers(registers).where(F.col("register_id").isNotNull()).withColumn("_once", first)
    rows = (dedupe(cashless, "log_id").join(places, "register_id", "left")
            .select("cell_tower_id", "register_id", "msisdn", cents(F.col("amount")).alias("_c"), F.coalesce("_once", F.lit(True)).alias("_once"), F.lit(1).alias("_n")))
    # A row that counts nothing keeps the total of an empty table.
    rows = rows.unionByName(cashless.sparkSession.range(1).select(F.lit(0).alias("_n")), allowMissingColumns=True)
    once = lambda value: F.sum(F.when(F.col("_once"), value))
    by_tower = F.grouping("cell_tower_id") == 0
    level = F.when(by_tower, "tower").when(F.grouping("register_id") == 0, "register").otherwise("total")
    table = rows.groupingSets([["cell_tower_id"], ["register_id"], []], "cell_tower_id", "register_id").agg(
        level.alias("level"), F.when(by_tower, F.sum("_n")).otherwise(F.coalesce(once(F.col("_n")), F.lit(0))).alias("log_count"),
        cents_to_amount(F.when(by_tower, F.sum("_c")).otherwise(once(F.col("_c")))).alias("total_amount"), F.count_distinct("msisdn").alias("distinct_msisdns"))
    return table.where((F.col("log_count") > 0) | (F.col("level") == "total")).select(
        "level", "cell_tower_id", "register_id", "log_count", "total_amount", "distinct_msisdns")


def shifts(series: list[int], least: int = SHIFT_DATES) -> list[tuple[int, Fraction, Fraction]]:
    """Places at which the level of a series changes, with the means of the two parts.

    A stretch is split where the squared deviations from the parts' means are smallest, if that at least halves
    those from its own mean; both parts are then searched in the same way. All sums are exact.
    """
    sums, squares = [0, *accumulate(series)], [0, *accumulate(x * x for x in series)]
    around = lambda a, b: squares[b] - squares[a] - Fraction((sums[b] - sums[a]) ** 2, b - a)
    found, stretches = [], [(0, len(series))]
    while stretches:
        a, b = stretches.pop()
        whole = around(a, b) if b - a >= 2 * least else 0
        if not whole:
            continue
        left, at = min((around(a, at) + around(at, b), at) for at in range(a + least, b - least + 1))
        if 2 * left <= whole:
            found.append((at, Fraction(sums[at] - sums[a], at - a), Fraction(sums[b] - sums[at], b - at)))
            stretches += [(a, at), (at, b)]
    return sorted(found)


def register_spend_shifts(cashless: DataFrame) -> DataFrame:
    """Dates on which a register's level of daily spend changed for good.

    A register's series has one total per date, so it is small however many payments the register takes.
    """
    rows = dedupe(cashless, "log_id").where(F.col("register_id").isNotNull() & F.col("datetime").isNotNull() & F.col("amount").isNotNull())
    days = rows.groupBy("register_id", utc_date(F.col("datetime")).alias("date")).agg(F.sum(cents(F.col("amount"))).alias("c"))
    series = days.groupBy("register_id").agg(F.sort_array(F.collect_list(F.struct("date", "c"))).alias("days"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for register, own in zip(batch.column("register_id").to_pylist(), batch.column("days").to_pylist(), strict=True):
                first, totals = own[0]["date"], {day["date"]: day["c"] for day in own}
                dates = [first + dt.timedelta(k) for k in range((own[-1]["date"] - first).days + 1)]
                found += [(register, dates[at], float(before / CENTS_PER_UNIT), float(after / CENTS_PER_UNIT))
                          for at, before, after in shifts([totals.get(date, 0) for date in dates])]
            columns = zip(*found, strict=True) if found else ((),) * 4
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, (pa.int64(), pa.date32(), pa.float64(), pa.float64()), strict=True)],
                                             names=["register_id", "shift_date", "mean_before", "mean_after"])

    return series.mapInArrow(run, "register_id long, shift_date date, mean_before double, mean_after double")
