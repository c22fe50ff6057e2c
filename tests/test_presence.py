"""Reach from sketches, shifts of spend, and the delivery job, against plain versions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cellflow.operators import location, presence, spend
from cellflow.operators.hourly import cashless_with_tower
from cellflow.plans import jobs, over_tables
from cellflow.sources.publish import publish, read_back
from cellflow.sources.tables import read_table

PINGS = "ping_id string, datetime timestamp, cell_tower_id bigint, msisdn bigint"
UTC = dt.timezone.utc


def test_rolling_reach_is_close_to_exact_counts(spark, sf0001):
    seen = defaultdict(set)
    for row in read_table(spark, sf0001, "pings").dropna().collect():
        seen[row.cell_tower_id, row.datetime.date()].add(row.msisdn)
    last = max(date for _, date in seen)
    exact = defaultdict(set)
    for (tower, date), own in seen.items():
        for k in range(7):
            if date + dt.timedelta(k) <= last:
                exact[tower, date + dt.timedelta(k)] |= own
    found = {(row.cell_tower_id, row.date): row.approx_msisdns for row in over_tables.rolling_tower_reach(spark, sf0001).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - len(own)) <= 0.05 * len(own) for key, own in exact.items())
    sketches = presence.daily_reach_sketches(read_table(spark, sf0001, "pings"))
    whole = {row.cell_tower_id: row.approx_msisdns for row in presence.tower_reach(sketches, dt.date(2024, 1, 1), last).collect()}
    assert all(n >= max(found.get((tower, last), 0) * 0.95, 1) for tower, n in whole.items())


def test_shifts_are_found_and_flat_series_have_none(spark):
    assert spend.shifts([5, 5, 5, 5, 5, 5, 5]) == [] == spend.shifts([1, 2, 3, 4, 5]) == spend.shifts([])
    assert [at for at, _, _ in spend.shifts([10] * 5 + [90] * 6 + [50] * 4)] == [5, 11]
    assert spend.shifts([1, -1] * 8) == []
    # Made-up payments: 3.00 a day, then 9.00 a day, with a day off and a repeated row.
    rows = [(f"L-{d}", dt.datetime(2024, 3, d, 12, tzinfo=UTC), 7, 1, 3.0 if d < 8 else 9.0) for d in range(1, 15) if d != 3]
    table = spark.createDataFrame(rows + rows[:2] + [("L-x", None, 7, 1, 1e6), ("L-y", rows[0][1], None, 1, 5.0)],
                                  "log_id string, datetime timestamp, register_id bigint, msisdn bigint, amount double")
    [row] = spend.register_spend_shifts(table).collect()
    assert (row.register_id, row.shift_date, row.mean_after) == (7, dt.date(2024, 3, 8), 9.0)
    assert row.mean_before == pytest.approx(18 / 7)
    assert spend.register_spend_shifts(table.limit(0)).count() == 0


def test_subtotals_of_an_empty_table(spark, sf0001):
    cashless, registers = read_table(spark, sf0001, "cashless"), read_table(spark, sf0001, "registers")
    assert [tuple(row) for row in spend.spend_subtotals(cashless.limit(0), registers).collect()] == [("total", None, None, 0, None, 0)]


def test_delivery_job_counts_what_it_writes(spark, sf0001, workdir):
    tables = [read_table(spark, sf0001, name) for name in ("pings", "cashless", "towers", "registers")]
    first = {row.table_name: row.row_count for row in jobs.delivered_events_etl(spark, *tables, workdir).collect()}
    assert len(first) == 8
    assert first == {name: spark.read.parquet(f"{workdir}/{name}").count() for name in first}
    for name, key in (("pings", "ping_id"), ("cashless", "log_id")):
        assert first[f"clean_{name}"] + first[f"quarantined_{name}"] == read_table(spark, sf0001, name).select(key).distinct().count()
    twice = [tables[0].union(tables[0]).orderBy(F.desc("ping_id")), tables[1].union(tables[1]), *tables[2:]]
    again = {row.table_name: row.row_count for row in jobs.delivered_events_etl(spark, *twice, workdir).collect()}
    assert again == first
    empty = jobs.delivered_events_etl(spark, tables[0].limit(0), tables[1].limit(0), *tables[2:], workdir)
    assert {row.row_count for row in empty.collect()} == {0}


def test_completed_dictionary_serves_the_hourly_jobs(spark, odd):
    registers = over_tables.complete_register_dictionary(spark, odd)
    cashless = read_table(spark, odd, "cashless")
    assert cashless_with_tower(cashless, registers).count() == cashless.count()


def test_last_ping_counts_up_to_the_allowed_age(spark):
    # Made-up pings and payments of one subscriber.
    at = lambda minute, second=0: dt.datetime(2024, 3, 5, 12, tzinfo=UTC) + dt.timedelta(minutes=minute, seconds=second)
    pings = spark.createDataFrame([("a", at(0), 5, 1), ("b", at(0), 4, 1), ("c", at(70), 9, 1), ("d", at(200), None, 1)], PINGS)
    paid = spark.createDataFrame([(0, at(60), 1), (1, at(60, 1), 1), (2, at(70), 1), (3, at(-1), 1), (4, None, 1), (5, at(1), None), (6, at(1), 2)],
                                 "id int, datetime timestamp, msisdn bigint")
    found = {row.id: row.handset_tower for row in location.with_last_seen(paid, pings).collect()}
    assert found == {0: 4, 1: None, 2: 9, 3: None, 4: None, 5: None, 6: None}


def test_silence_without_pings_and_with_one(spark):
    towers = spark.createDataFrame([(1, 1.0), (2, 1.0)], "cell_tower_id bigint, weight double")
    day = lambda d: dt.datetime(2024, 3, d, tzinfo=UTC)
    none = spark.createDataFrame([], PINGS)
    assert presence.tower_silent_spells(towers, none).count() == 0
    pings = spark.createDataFrame([("a", day(1), 9, 1), ("b", day(2), 1, 1), ("c", day(3), None, None)], PINGS)
    found = sorted((row.cell_tower_id, row.silence_start.day, row.silence_end.day, row.ongoing) for row in presence.tower_silent_spells(towers, pings).collect())
    assert found == [(1, 1, 2, False), (1, 2, 3, True), (2, 1, 3, True)]


def test_a_reader_never_sees_part_of_a_table(spark, workdir):
    path = f"{workdir}/t"
    publish(spark.range(1000), path)
    publish(read_back(spark, path).withColumn("id", F.col("id") + 1000), path)  # reads what it replaces
    with pytest.raises(Exception, match="made up"):
        publish(read_back(spark, path).withColumn("id", F.raise_error(F.lit("made up"))), path)
    assert read_back(spark, path).agg(F.min("id"), F.count("*")).first() == (1000, 1000)
