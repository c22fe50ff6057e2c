"""Results at the edges: large groups, tiny weights, empty days, times without a zone, writes that fail."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellflow.operators import hourly, quality, sampling
from cellflow.plans import jobs
from cellflow.sources import checked, publish
from cellflow.streaming import hourly as streams

DAY = dt.date(2024, 3, 10)
PINGS = "ping_id string, datetime timestamp, cell_tower_id bigint, msisdn bigint"
PAYMENTS = "log_id string, datetime timestamp, register_id bigint, msisdn bigint, amount double"


@pytest.mark.parametrize("n", [5001, 7500, 10_000])
@pytest.mark.parametrize("parts", [1, 8])
def test_percentiles_are_exact_up_to_ten_thousand_amounts(spark, n, parts):
    payments = spark.range(n).repartition(parts).select(
        F.col("id").cast("string").alias("log_id"), F.lit(dt.datetime(2024, 3, 10, 12)).alias("datetime"), F.lit(1).cast("long").alias("register_id"),
        F.lit(7).cast("long").alias("msisdn"), (F.pmod(F.col("id") * 7919, F.lit(n)) + 1).cast("double").alias("amount"))
    row = hourly.cashless_by_hour_register(payments).first()
    assert (row["p50_amount"], row["p95_amount"]) == (-(-n * 50 // 100), -(-n * 95 // 100))


def test_tiny_weights_give_touching_slices(spark):
    rows = spark.createDataFrame([(1, 4e-10), (2, 3e-10), (3, None)], "k long, weight double")
    bounds, total = sampling.weight_bounds(rows, "k")
    assert total == 7e-10
    assert [tuple(r)[2:] for r in bounds.orderBy("k").collect()] == [(0.0, 4e-10), (4e-10, 7e-10), (7e-10, 7e-10)]
    with pytest.raises(sampling.WeightError):
        sampling.weight_bounds(spark.createDataFrame([(1, 1e-40)], "k long, weight double"), "k")


def test_times_without_a_zone_are_utc_in_any_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql("select timestamp_ntz'2024-03-10 10:30:00' as datetime union all select timestamp_ntz'2024-03-10 02:15:00'")
        found = hourly.time_buckets(rows).select(F.unix_seconds("hour"), F.col("date").cast("string")).collect()
        midnight = int(dt.datetime(2024, 3, 10, tzinfo=dt.timezone.utc).timestamp())
        assert {tuple(r) for r in found} == {(midnight + 36_000, "2024-03-10"), (midnight + 7_200, "2024-03-10")}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_failed_overwrite_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    publish.publish(spark.range(5), path)
    with pytest.raises(Exception, match="made to fail"):
        publish.publish(spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), path)
    assert spark.read.parquet(path).count() == 5
    publish.publish(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3


def test_an_empty_day_replaces_its_partitions(spark, tmp_path):
    at = dt.datetime(2024, 3, 10, 12, tzinfo=dt.timezone.utc)
    pings = spark.createDataFrame([("P-1", at, 5, 7)], PINGS)
    payments = spark.createDataFrame([("L-1", at, 9, 7, 1.5)], PAYMENTS)
    registers = spark.createDataFrame([(9, 5)], "register_id long, cell_tower_id long")
    out = str(tmp_path)
    run = lambda p, c, day: {r["table_name"]: r["row_count"] for r in jobs.date_partitioned_processing(spark, p, c, registers, out, day).collect()}
    assert set(run(pings.limit(0), payments.limit(0), DAY - dt.timedelta(days=1)).values()) == {0}
    assert set(run(pings, payments, DAY).values()) == {1}
    assert set(run(pings.limit(0), payments, DAY).values()) == {0, 1}


def test_hour_profile_of_an_empty_table(spark):
    pings = spark.createDataFrame([("P-1", dt.datetime(2024, 3, 10, 12), 5, 7)], PINGS)
    assert quality.hour_of_day_profile(pings, spark.createDataFrame([], PAYMENTS)).count() == 48


def test_schema_report_accepts_int_keys_and_plain_timestamps(spark):
    tables = {"pings": spark.createDataFrame([], "ping_id string, DateTime timestamp_ntz, cell_tower_id int, msisdn smallint")}
    found = {(r[0], r[1]): r[2:] for r in checked.schema_report(tables)}
    assert found["pings", "datetime"] == ("timestamp_ntz", True) and found["pings", "cell_tower_id"] == ("int", True)
    assert found["pings", "msisdn"] == ("smallint", False) and found["towers", "cell_tower_id"] == (None, False)


def test_stream_tables_start_with_batches_of_missing_values(spark, tmp_path):
    at = dt.datetime(2024, 3, 10, 12)
    pings = lambda *who: spark.createDataFrame([(str(k), at, 5, m) for k, m in enumerate(who)], PINGS)
    for batch, rows in enumerate([pings(None, None), pings(7, 7, 8), pings(8, None)]):
        streams._fold_batch(streams.pings_spec(), str(tmp_path / "p"), rows, batch)
    assert tuple(streams.read_result(spark, str(tmp_path / "p"), ["ping_count", "distinct_msisdns"]).first()) == (7, 2)
    payments = lambda *much: spark.createDataFrame([(str(k), at, 9, 7, x) for k, x in enumerate(much)], PAYMENTS)
    for batch, rows in enumerate([payments(None), payments(1.0, 2.0, 4.0)]):
        streams._fold_batch(streams.cashless_register_spec(), str(tmp_path / "c"), rows, batch)
    found = streams.read_result(spark, str(tmp_path / "c"), ["log_count", "total_amount", "p50_amount", "distinct_msisdns"]).first()
    assert tuple(found) == (4, 7.0, 2.0, 1)
