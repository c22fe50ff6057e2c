"""Deduplication, running audits and watermarked hourly counts of event streams."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellflow.functions.time import utc_date
from cellflow.operators.quality import AUDITED_COLUMNS
from cellflow.sources.checked import REQUIRED_COLUMNS
from cellflow.sources.publish import exists, publish, publish_partitions

PINGS_SCHEMA = "ping_id string, datetime timestamp, cell_tower_id bigint, msisdn bigint"
CASHLESS_SCHEMA = "log_id string, datetime timestamp, register_id bigint, msisdn bigint, amount double"


def event_stream(spark: SparkSession, source: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving under ``source`` as a stream, oldest first.

    Each micro-batch takes every file that has arrived unless ``files_per_batch`` caps it; a
    cap trades larger per-batch work for more batches, each with a fixed commit overhead.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def start_dedupe(pings: DataFrame, sink: str, checkpoint: str, id_col: str = "ping_id",
                 available_now: bool = True) -> StreamingQuery:
    """Emit each id the first time it arrives; later copies are dropped however late.

    Copies may come at any time, so every id counts for ever. The sink itself tells which ids have been seen: its files are
    read again for each micro-batch, and no store of ids has to fit in memory. A micro-batch writes its own ``batch``
    partition, so one that is repeated after a failure emits nothing twice.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates([id_col])
        if exists(batch.sparkSession, sink):
            stored = batch.sparkSession.read.schema(batch.withColumn("batch", F.lit(batch_id)).schema).parquet(sink)
            seen = stored.where(F.col("batch") < batch_id).select(F.col(id_col).alias("_seen"))
            fresh = fresh.join(seen, F.col(id_col).eqNullSafe(F.col("_seen")), "left_anti")
        publish_partitions(fresh.withColumn("batch", F.lit(batch_id)), sink, ["batch"])

    return _trigger(pings.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint), available_now).start()


def _null_counts(df: DataFrame, name: str) -> DataFrame:
    cols = AUDITED_COLUMNS[name]
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return df.select(F.lit(name).alias("table_name"), F.when(any_null, 1).otherwise(0).alias("_null"))


def start_null_audit(pings: DataFrame, cashless: DataFrame, sink: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Running row and NULL-key counts of both event streams, kept in the table at ``sink``.

    A streaming aggregate in complete mode holds one row per table; each micro-batch replaces
    the sink with the full, small result, so a replayed batch writes the same table again.
    """
    both = _null_counts(pings, "pings").unionByName(_null_counts(cashless, "cashless"))
    agg = both.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("_null").cast("long").alias("null_rows")
    )
    w = (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, _bid: publish(df, sink)))
    return _trigger(w, available_now).start()


def start_watermarked_counts(pings: DataFrame, sink: str, checkpoint: str, lateness: str = "2 hours",
                             available_now: bool = True) -> StreamingQuery:
    """Hourly ping counts per tower, each hour final once the watermark passes its end.

    Rows later than ``lateness`` behind the newest event time are dropped; each finished hour
    is appended once to the Parquet sink.
    """
    agg = (
        pings.where(F.col("datetime").isNotNull())
        .withWatermark("datetime", lateness)
        .groupBy(F.window("datetime", "1 hour").alias("w"), "cell_tower_id")
        .agg(F.count(F.lit(1)).alias("ping_count"), F.approx_count_distinct("msisdn").alias("approx_msisdns"))
        .select(F.col("w.start").alias("hour"), utc_date(F.col("w.start")).alias("date"), "cell_tower_id",
                "ping_count", "approx_msisdns")
    )
    w = agg.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(w, available_now).start()


def required_columns(table: str) -> list[str]:
    return [c for c, _ in REQUIRED_COLUMNS[table]]
