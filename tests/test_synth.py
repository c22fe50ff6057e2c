"""Generated pings and payments: complete rows, the daily shape, wide ids and failures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellflow.functions.time import utc_date, utc_hour_of_day
from cellflow.operators import synth
from cellflow.sources.tables import read_table

DAY = dt.date(2024, 3, 10)


def test_generated_pings_are_complete(spark, sf0001):
    msisdns, towers = read_table(spark, sf0001, "msisdns"), read_table(spark, sf0001, "towers")
    g = synth.generate_pings(spark, msisdns, towers, DAY, 20000)
    assert g.count() == 20000
    assert g.select("ping_id").distinct().count() == 20000
    assert g.where(F.col("datetime").isNull() | F.col("cell_tower_id").isNull() | F.col("msisdn").isNull()).count() == 0
    assert g.select(utc_date(F.col("datetime")).alias("d")).distinct().collect()[0].d == DAY
    assert g.select(utc_hour_of_day(F.col("datetime")).alias("h")).distinct().count() == 24
    assert g.join(msisdns, "msisdn", "left_anti").count() == 0
    assert g.join(towers, "cell_tower_id", "left_anti").count() == 0


def test_daily_shape_peaks_in_the_day(spark, sf0001):
    msisdns, towers = read_table(spark, sf0001, "msisdns"), read_table(spark, sf0001, "towers")
    g = synth.generate_pings(spark, msisdns, towers, DAY, 20000)
    by_hour = {r.h: r["count"] for r in g.groupBy(utc_hour_of_day(F.col("datetime")).alias("h")).count().collect()}
    assert by_hour[10] > 5 * by_hour[3]
    assert by_hour[18] > 5 * by_hour[3]


def test_ids_widen_past_twelve_digits(spark, sf0001):
    msisdns, towers = read_table(spark, sf0001, "msisdns"), read_table(spark, sf0001, "towers")
    g = synth.generate_pings(spark, msisdns, towers, DAY, 3, first=10**12 - 1)
    assert sorted(r.ping_id for r in g.collect()) == ["P-1000000000000", "P-1000000000001", "P-999999999999"]


def test_generated_payments(spark, sf0001):
    msisdns, registers = read_table(spark, sf0001, "msisdns"), read_table(spark, sf0001, "registers")
    g = synth.generate_cashless(spark, msisdns, registers, DAY, 10000)
    assert g.where(F.col("amount").isNull() | F.col("register_id").isNull() | F.col("msisdn").isNull()).count() == 0
    s = g.agg(F.min("amount"), F.max("amount"),
              F.count_if(F.abs(F.col("amount") * 100 - F.round(F.col("amount") * 100)) > 1e-6),
              F.avg((F.col("amount") >= 500).cast("double"))).first()
    assert 10 <= s[0] and s[1] < 5000
    assert s[2] == 0
    assert 0.03 < s[3] < 0.07


def test_generation_does_not_depend_on_partitioning(spark, sf0001):
    msisdns, registers = read_table(spark, sf0001, "msisdns"), read_table(spark, sf0001, "registers")
    a = synth.generate_cashless(spark, msisdns, registers, DAY, 3000)
    b = synth.generate_cashless(spark, msisdns.repartition(5), registers.repartition(3), DAY, 3000)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_empty_list_fails(spark, sf0001):
    msisdns, towers = read_table(spark, sf0001, "msisdns"), read_table(spark, sf0001, "towers")
    with pytest.raises(synth.EmptyReferenceError):
        synth.generate_pings(spark, msisdns.limit(0), towers, DAY, 10)
