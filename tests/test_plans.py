"""How often queries move their rows: each shuffle of all events costs time, disk and memory."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from cellflow.functions import spread
from cellflow.operators import analytics, distances, hourly, location, movement, presence
from cellflow.plans import jobs
from cellflow.sources.publish import publish_partitions
from cellflow.streaming import basic, hourly as live


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _pings(spark):
    return spark.createDataFrame([("a", None, 1, 7)], basic.PINGS_SCHEMA)


def _payments(spark):
    return spark.createDataFrame([("a", None, 5, 7, 1.0)], basic.CASHLESS_SCHEMA)


def _registers(spark):
    return spark.createDataFrame([(5, 1)], "register_id bigint, cell_tower_id bigint")


def test_neighbours_are_searched_in_many_tasks_without_a_broadcast(spark):
    towers = spark.createDataFrame([(1,), (2,)], "cell_tower_id bigint")
    sites = spark.createDataFrame([(1, 1.0, 2.0), (2, 1.0, 3.0)], "cell_tower_id bigint, latitude double, longitude double")
    joins = re.findall(r"(\w+Join) \[level#\d+, cell#\d+\]", _plan(distances.tower_neighbours(towers, sites)))
    assert joins and {*joins} == {"SortMergeJoin"}


def test_sessions_shuffle_pings_once_and_stays_once(spark):
    assert _plan(movement.subscriber_sessions(_pings(spark))).count("Exchange hashpartitioning") == 2


def test_peak_presence_shuffles_stays_once_more(spark):
    assert _plan(presence.tower_peak_presence(_pings(spark))).count("Exchange hashpartitioning") == 4


def test_pings_are_dealt_out_before_they_are_counted(spark):
    plan = _plan(hourly.pings_by_hour_tower(_pings(spark)))
    assert "HashAggregate" not in plan.split("REPARTITION_BY_NUM")[1]


def test_daily_footprint_deals_events_out_before_they_are_counted(spark):
    plan = _plan(analytics.subscriber_daily_footprint(_pings(spark), _payments(spark)))
    assert plan.count("Exchange hashpartitioning") == plan.count("REPARTITION_BY_NUM") == 2


def test_activity_and_spend_share_one_shuffle(spark):
    plan = _plan(analytics.tower_activity_vs_spend(_pings(spark), _payments(spark), _registers(spark)))
    assert plan.count("REPARTITION_BY_NUM") == 1 and len(re.findall(r"Exchange hashpartitioning\(date", plan)) == 1


def test_payments_and_pings_are_matched_in_one_shuffle(spark):
    plan = _plan(location.with_last_seen(_payments(spark), _pings(spark)))
    assert plan.count("Exchange hashpartitioning") == 1


def test_hourly_payments_are_shuffled_once(spark):
    assert _plan(hourly.cashless_by_hour_register(_payments(spark))).count("Exchange hashpartitioning") == 1


def test_written_hourly_tables_are_shuffled_once_and_not_again_to_be_sorted(spark):
    for name, table in jobs.build_hourly_tables(_pings(spark), _payments(spark), _registers(spark)).items():
        plan = _plan(table.orderBy(*jobs.sink_order(hourly.HOURLY_TABLE_KEYS[name])))
        assert plan.count("Exchange rangepartitioning") == plan.count("REPARTITION_BY_NUM") == 1


def test_more_events_are_dealt_to_more_tasks(spark):
    events = spark.range(spread.TASK_EVENTS * 20)
    held = spread.in_order(events)(events, "id").groupBy(F.spark_partition_id()).count().collect()
    assert len(held) == 20 and max(row["count"] for row in held) < 2 * spread.TASK_EVENTS


def test_a_folded_batch_is_dealt_out_before_it_is_sorted_by_date(spark, workdir, monkeypatch):
    written = []
    monkeypatch.setattr(jobs, "publish_partitions", lambda df, *args: written.append(_plan(df)) or publish_partitions(df, *args))
    jobs.fold_ping_batch(spark, workdir, _pings(spark), "first")
    assert len(written) == 2 and all("Exchange rangepartitioning" in plan for plan in written)


def test_a_streamed_hourly_table_is_written_by_few_tasks_per_date(spark, workdir):
    # Made-up pings at 400 towers on two dates.
    pings = spark.range(800).selectExpr("cast(id as string) ping_id", "timestamp_seconds(id % 2 * 86400) datetime", "id cell_tower_id", "id msisdn")
    live._fold_batch(live.pings_spec(), workdir, pings, 0)
    files = [name for _, _, names in os.walk(f"{workdir}/result") for name in names if name.endswith(".parquet")]
    assert len(files) <= spark.sparkContext.defaultParallelism + 2


def test_a_streamed_hourly_table_is_compressed_like_its_events(spark, workdir):
    live._fold_batch(live.cashless_register_spec(), workdir, _payments(spark), 0)
    files = [name for _, _, names in os.walk(workdir) for name in names if name.endswith(".parquet")]
    assert len(files) >= 2 and all(name.endswith(".zstd.parquet") for name in files)


def test_deduplication_keeps_no_second_store_of_ids(spark, workdir):
    # Made-up pings; the second file repeats one of the first.
    for ids in ("ab", "bc"):
        spark.createDataFrame([(k, None, 1, 7) for k in ids], basic.PINGS_SCHEMA).write.mode("append").parquet(f"{workdir}/landing")
        pings = basic.event_stream(spark, f"{workdir}/landing", basic.PINGS_SCHEMA)
        basic.start_dedupe(pings, f"{workdir}/sink", f"{workdir}/checkpoint").awaitTermination()
    assert sorted(row.ping_id for row in spark.read.parquet(f"{workdir}/sink").collect()) == ["a", "b", "c"]
    assert not os.path.exists(f"{workdir}/checkpoint/state")


def test_a_streamed_hourly_table_stores_each_event_once(spark, workdir):
    live._fold_batch(live.pings_spec(), workdir, _pings(spark), 0)
    assert os.listdir(f"{workdir}/state") == ["events"]


def test_an_event_is_delivered_clean_or_quarantined_but_not_both(spark, workdir, monkeypatch):
    computed = []
    monkeypatch.setattr(jobs, "_publish_counted", lambda df, path, sort_by=None: computed.append(_plan(df)) or df.write.parquet(path) or 0)
    jobs.delivered_events_etl(spark, _pings(spark), _payments(spark), spark.createDataFrame([(1,)], "cell_tower_id bigint"), _registers(spark), workdir)
    assert all("InMemoryTableScan" in plan for plan in computed[:4])
