"""Jobs: reruns after a stop, per-date rebuilds, incremental folding and round trips."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from cellflow.operators import hourly
from cellflow.plans import jobs, over_tables
from cellflow.sources.tables import read_table

DAY = dt.date(2024, 3, 10)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _stage_reference(spark, root, ref_root):
    jobs.publish_reference(ref_root, *(read_table(spark, root, n) for n in ("msisdns", "towers", "registers")))


def test_rerun_after_a_stop_ends_as_a_clean_run(spark, sf0001, workdir):
    ref = os.path.join(workdir, "ref")
    _stage_reference(spark, sf0001, ref)
    clean, resumed = os.path.join(workdir, "clean"), os.path.join(workdir, "resumed")
    jobs.daily_mock_etl(spark, ref, clean, DAY, 3000, 1000)
    assert jobs.daily_mock_etl(spark, ref, resumed, DAY, 3000, 1000, stop_after="generate") is None
    jobs.daily_mock_etl(spark, ref, resumed, DAY, 3000, 1000, stop_after="cashless_by_hour_register")
    jobs.daily_mock_etl(spark, ref, resumed, DAY, 3000, 1000)
    for name in jobs.HOURLY_TABLES:
        assert _same(spark.read.parquet(f"{clean}/hourly/{name}"), spark.read.parquet(f"{resumed}/hourly/{name}")), name


def test_date_rebuild_keeps_other_dates(spark, sf0001, workdir):
    pings, cashless, registers = (read_table(spark, sf0001, n) for n in ("pings", "cashless", "registers"))
    out = os.path.join(workdir, "by-date")
    before = DAY - dt.timedelta(days=1)
    jobs.date_partitioned_processing(spark, pings, cashless, registers, out, before)
    jobs.date_partitioned_processing(spark, pings, cashless, registers, out, DAY)
    jobs.date_partitioned_processing(spark, pings, cashless, registers, out, DAY)
    written = spark.read.parquet(f"{out}/pings_by_hour_tower").select(*hourly.PINGS_BY_HOUR_TOWER_COLUMNS)
    want = hourly.pings_by_hour_tower(pings).where(F.col("date").isin(before, DAY))
    assert _same(written, want)


def test_incremental_refresh_equals_a_full_rebuild(spark, odd):
    got = over_tables.incremental_hourly_refresh(spark, odd)
    assert _same(got, hourly.pings_by_hour_tower(read_table(spark, odd, "pings")))


def test_folding_a_batch_twice_changes_nothing(spark, odd, workdir):
    pings = read_table(spark, odd, "pings")
    positioned = jobs.storage_position(pings)
    first = positioned.where(F.col("_pos") % 2 == 0).drop("_pos")
    second = positioned.where(F.col("_pos") % 2 == 1).drop("_pos")
    jobs.fold_ping_batch(spark, workdir, first, "a")
    jobs.fold_ping_batch(spark, workdir, second, "b")
    again = jobs.fold_ping_batch(spark, workdir, second, "b")
    assert _same(again, hourly.pings_by_hour_tower(pings))


def test_storage_position_numbers_every_row_once(spark, odd):
    pos = jobs.storage_position(read_table(spark, odd, "pings"))
    n = pos.count()
    assert pos.agg(F.min("_pos"), F.max("_pos"), F.count_distinct("_pos")).first() == (0, n - 1, n)


def test_parquet_roundtrip_replaces_the_old_table(spark, odd):
    assert _same(over_tables.parquet_roundtrip(spark, odd), read_table(spark, odd, "cashless"))


def test_backfill_writes_one_partition_per_date(spark, sf0001, workdir):
    lists = [read_table(spark, sf0001, n) for n in ("msisdns", "towers", "registers")]
    report = jobs.multi_day_backfill(spark, *lists, workdir, DAY, DAY + dt.timedelta(days=1), 2000, 500)
    pings = spark.read.parquet(f"{workdir}/pings")
    assert {r.date for r in pings.select("date").distinct().collect()} == {DAY, DAY + dt.timedelta(days=1)}
    assert pings.select("ping_id").distinct().count() == 4000
    assert report.count() > 0
