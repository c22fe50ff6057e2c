"""Hourly tables maintained continuously from a stream of arriving event files.

Spark's streaming aggregation cannot count distinct values, and an exact result must count every late row. Events are
therefore kept by date, and after each micro-batch the result table is built anew for the dates that it touched, so it is
always queryable. Percentiles are exact for groups of any size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellflow.functions.spread import in_order
from cellflow.operators.hourly import (
    CASHLESS_BY_HOUR_REGISTER_COLUMNS,
    CASHLESS_BY_HOUR_TOWER_COLUMNS,
    PINGS_BY_HOUR_TOWER_COLUMNS,
    cashless_by_hour_register,
    cashless_with_tower,
    located_cashless_by_hour_tower,
    pings_by_hour_tower,
)
from cellflow.sources.publish import publish_partitions
from cellflow.streaming.events import keep, kept


@dataclass
class HourlyStreamSpec:
    """What one streaming hourly table keeps of its events, and how it is built from them.

    With ``registers``, payments get their tower when they arrive.
    """

    keeps: list[str]
    build: Callable[..., DataFrame]
    columns: list[str]
    registers: DataFrame | None = None


def _fold_batch(spec: HourlyStreamSpec, root: str, batch: DataFrame, batch_id: int) -> None:
    located = batch if spec.registers is None else cashless_with_tower(batch, spec.registers)
    events = located.select(*spec.keeps)
    dates = keep(events, f"{root}/state/events", batch_id)
    if dates:
        touched = kept(batch.sparkSession, events, f"{root}/state/events", batch_id, dates).drop("date")
        table = spec.build(touched, deal=in_order(touched)).select(*spec.columns)
        publish_partitions(table, f"{root}/result", ["date"], compression="zstd")  # written anew with each micro-batch


def start_hourly_stream(events: DataFrame, spec: HourlyStreamSpec, root: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start maintaining ``spec``'s table under ``root``/result from the streaming ``events``."""
    writer = (
        events.writeStream.foreachBatch(lambda df, bid: _fold_batch(spec, root, df, bid))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_result(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(f"{root}/result").select(*columns)


def pings_spec() -> HourlyStreamSpec:
    return HourlyStreamSpec(["datetime", "cell_tower_id", "msisdn"], pings_by_hour_tower, PINGS_BY_HOUR_TOWER_COLUMNS)


def cashless_register_spec() -> HourlyStreamSpec:
    return HourlyStreamSpec(["datetime", "register_id", "msisdn", "amount"], partial(cashless_by_hour_register, exact=True),
                            CASHLESS_BY_HOUR_REGISTER_COLUMNS)


def cashless_tower_spec(registers: DataFrame) -> HourlyStreamSpec:
    return HourlyStreamSpec(["datetime", "register_id", "msisdn", "amount", "cell_tower_id"],
                            partial(located_cashless_by_hour_tower, exact=True), CASHLESS_BY_HOUR_TOWER_COLUMNS,
                            registers=registers.select("register_id", "cell_tower_id"))
