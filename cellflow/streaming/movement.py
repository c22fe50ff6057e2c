"""Subscribers' stays and the places of payers, kept up to date while events arrive.

A late ping can split a stay, or correct where a payer was. Each micro-batch computes anew the dates that its events bear on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellflow.functions.time import SECONDS_PER_DAY, utc_date
from cellflow.operators.location import LAST_SEEN_SECONDS, payment_location_check
from cellflow.operators.movement import SESSION_GAP_SECONDS, joined_stays, stays_in_hours
from cellflow.sources.publish import exists, publish_partitions
from cellflow.streaming.events import keep, kept

STAYS = "msisdn bigint, cell_tower_id bigint, session_start timestamp, lasts_micros bigint, ping_count bigint, at_end boolean, date date"
CHECKED = ("log_id string, datetime timestamp, register_id bigint, msisdn bigint, last_seen timestamp, handset_tower bigint, "
           "at_register boolean, date date")


def _so_far(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; empty as long as no event has arrived."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def _started(events: DataFrame, fold, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = events.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def start_subscriber_sessions(pings: DataFrame, root: str, checkpoint: str, gap_seconds: int = SESSION_GAP_SECONDS,
                              available_now: bool = True) -> StreamingQuery:
    """Maintain the stays of each UTC hour under ``root``; ``read_sessions`` gives whole stays at any time."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        located = batch.select("msisdn", "datetime", "cell_tower_id").dropna()
        dates = keep(located, f"{root}/pings", batch_id)
        if dates:
            stays = stays_in_hours(kept(batch.sparkSession, located, f"{root}/pings", batch_id, dates).drop("date"), gap_seconds)
            publish_partitions(stays.withColumn("date", utc_date(F.col("session_start"))), f"{root}/stays", ["date"], compression="zstd")

    return _started(pings, fold, checkpoint, available_now)


def read_sessions(spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The stays so far, those that last past a full hour in one piece."""
    return joined_stays(_so_far(spark, f"{root}/stays", STAYS).drop("date"), gap_seconds)


def start_payment_location_check(cashless: DataFrame, pings: DataFrame, registers: DataFrame, root: str, checkpoint: str,
                                 within_seconds: int = LAST_SEEN_SECONDS, available_now: bool = True) -> StreamingQuery:
    """Maintain ``payment_location_check`` under ``root`` while payments and pings arrive, either of them first."""
    reach = range(-(-within_seconds // SECONDS_PER_DAY) + 1)
    shifted = lambda dates, sign: {date and date + sign * dt.timedelta(days=k) for date in dates for k in reach}

    def fold(batch: DataFrame, batch_id: int) -> None:
        paid = batch.where("log_id is not null").select("log_id", "datetime", "register_id", "msisdn")
        seen = batch.where("log_id is null").select("msisdn", "datetime", "cell_tower_id").dropna()
        paid_on = keep(paid, f"{root}/cashless", batch_id)
        dates = {*paid_on} | shifted(keep(seen, f"{root}/pings", batch_id), 1)
        if not dates:
            return
        spark = batch.sparkSession
        payments = kept(spark, paid, f"{root}/cashless", batch_id, dates)
        nearby = kept(spark, seen, f"{root}/pings", batch_id, shifted(dates, -1))
        checked = payment_location_check(payments, nearby, registers, within_seconds)
        publish_partitions(checked.withColumn("date", utc_date(F.col("datetime"))), f"{root}/checked", ["date"])

    both = (cashless.select("log_id", "datetime", "register_id", "msisdn")
            .unionByName(pings.select("datetime", "cell_tower_id", "msisdn"), allowMissingColumns=True))
    return _started(both, fold, checkpoint, available_now)


def read_payment_locations(spark: SparkSession, root: str) -> DataFrame:
    """The payments so far, with the tower that last saw each payer."""
    return _so_far(spark, f"{root}/checked", CHECKED).drop("date")
