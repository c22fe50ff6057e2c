"""Batch jobs that pass data between stages only through published Parquet tables.

Every write replaces its folder (or, for date-partitioned outputs, exactly the partitions it
holds rows for), and Spark's committer moves output into place only at job commit, so a job
stopped at any point can simply be run again with the same arguments: no cleanup is needed and
nothing is appended twice.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cellflow.functions.spread import in_order
from cellflow.functions.time import utc_date, with_time_buckets
from cellflow.operators import hourly, quality, synth
from cellflow.sources.checked import checked
from cellflow.sources.publish import on_dates, publish, publish_date, publish_partitions, read_back
from cellflow.sources.reference import require_reference

HOURLY_TABLES = ("pings_by_hour_tower", "cashless_by_hour_register", "cashless_by_hour_tower",
                 "cashless_by_hour_msisdn")
DAY_SECONDS = 86400


def sink_order(key: str) -> list:
    """Ascending (date, hour, key) with NULLs first: the order the hourly tables are written in."""
    return [F.col("date").asc_nulls_first(), F.col("hour").asc_nulls_first(), F.col(key).asc_nulls_first()]


def build_hourly_tables(pings: DataFrame, cashless: DataFrame, registers: DataFrame) -> dict[str, DataFrame]:
    """The four hourly tables over the given facts, by table name, ready to be written in key order."""
    paid = in_order(cashless)
    return {
        "pings_by_hour_tower": hourly.pings_by_hour_tower(pings, deal=in_order(pings)),
        "cashless_by_hour_register": hourly.cashless_by_hour_register(cashless, deal=paid),
        "cashless_by_hour_tower": hourly.cashless_by_hour_tower(cashless, registers, deal=paid),
        "cashless_by_hour_msisdn": hourly.cashless_by_hour_msisdn(cashless, deal=paid),
    }


def generate_mock_events(spark: SparkSession, msisdns: DataFrame, towers: DataFrame, registers: DataFrame,
                         pings_out: str, cashless_out: str, run_date: dt.date = synth.DEFAULT_DATE,
                         n_pings: int = 500_000, n_cashless: int = 100_000, first: int = 0,
                         show: bool = True) -> DataFrame:
    """Check the lists, write one day of pings and payments, and audit the written files.

    Returns table_name, row_count and null_rows counted from the written files; fails before
    writing if any list is empty, and after writing if any written row has a NULL key or time.
    """
    for name, df in (("msisdns", msisdns), ("towers", towers), ("registers", registers)):
        if df.isEmpty():
            raise synth.EmptyReferenceError(f"{name} is empty")
    m_index = synth.indexed_list(msisdns, "msisdn", "msisdns")
    pings = synth.generate_pings(spark, msisdns, towers, run_date, n_pings, first, msisdn_index=m_index)
    publish(pings, pings_out)
    cashless = synth.generate_cashless(spark, msisdns, registers, run_date, n_cashless, first, msisdn_index=m_index)
    publish(cashless, cashless_out)
    written_p, written_c = read_back(spark, pings_out), read_back(spark, cashless_out)
    report = quality.null_rows_audit(written_p, "pings", quality.AUDITED_COLUMNS["pings"]).unionByName(
        quality.null_rows_audit(written_c, "cashless", quality.AUDITED_COLUMNS["cashless"])
    )
    rows = report.collect()
    bad = [r.table_name for r in rows if r.null_rows]
    if bad:
        raise ValueError(f"written tables with NULL keys: {bad}")
    if show:
        written_p.show(5, truncate=False)
        written_c.show(5, truncate=False)
    return spark.createDataFrame(rows, report.schema)


def hourly_aggregates_job(spark: SparkSession, pings_path: str, cashless_path: str, registers: DataFrame,
                          out_dir: str, show: bool = True, stop_after: str | None = None) -> DataFrame | None:
    """Write the four hourly tables under ``out_dir`` and return their row counts, read back."""
    pings = checked(spark.read.parquet(pings_path), "pings")
    cashless = checked(spark.read.parquet(cashless_path), "cashless")
    tables = build_hourly_tables(pings, cashless, registers)
    for name, df in tables.items():
        publish(df, f"{out_dir}/{name}", sort_by=sink_order(hourly.HOURLY_TABLE_KEYS[name]))
        if stop_after == name:
            return None
    written = {name: read_back(spark, f"{out_dir}/{name}") for name in HOURLY_TABLES}
    if show:
        for name, df in written.items():
            quality.preview(df, ["date", "hour", hourly.HOURLY_TABLE_KEYS[name]]).show(truncate=False)
    return quality.row_counts(written)


def _publish_counted(df: DataFrame, path: str, sort_by: list | None = None) -> int:
    """Publish ``df`` and return its number of rows, counted while they are written."""
    written = Observation()
    publish(df, path, sort_by=sort_by, counted=written)
    return written.get.get("rows", 0)


def delivered_events_etl(spark: SparkSession, pings: DataFrame, cashless: DataFrame, towers: DataFrame,
                         registers: DataFrame, out_dir: str) -> DataFrame:
    """The daily run for delivered events: clean them, set bad ones aside, build the hourly tables.

    Copies of an event count once. Writes clean and quarantined pings and payments (the latter with their reason) and the
    four hourly tables of the clean ones under ``out_dir``, replacing those of an earlier run, and returns their row counts.
    """
    counts = {}
    split = {"pings": (quality.dedupe(pings, "ping_id"), lambda rows: quality.quarantine_pings(rows, towers)),
             "cashless": (quality.dedupe(cashless, "log_id"), lambda rows: quality.quarantine_cashless(rows, registers))}
    for name, (once, quarantine) in split.items():
        once = once.persist(StorageLevel.DISK_ONLY)  # both tables take the same copy of each event
        try:
            clean, bad = quarantine(once)
            counts[f"clean_{name}"] = _publish_counted(clean, f"{out_dir}/clean_{name}")
            counts[f"quarantined_{name}"] = _publish_counted(bad, f"{out_dir}/quarantined_{name}")
        finally:
            once.unpersist()
    clean = [read_back(spark, f"{out_dir}/clean_{name}") for name in split]
    for name, df in build_hourly_tables(*clean, registers).items():
        counts[name] = _publish_counted(df, f"{out_dir}/{name}", sort_by=sink_order(hourly.HOURLY_TABLE_KEYS[name]))
    return spark.createDataFrame([*counts.items()], "table_name string, row_count long")


def daily_mock_etl(spark: SparkSession, ref_root: str, out_root: str, run_date: dt.date = synth.DEFAULT_DATE,
                   n_pings: int = 200_000, n_cashless: int = 50_000, show: bool = False,
                   stop_after: str | None = None) -> DataFrame | None:
    """Reference check, one day of generated events, then the four hourly tables.

    ``ref_root`` holds committed folders msisdns, towers and registers. Outputs go to
    ``out_root``/pings, /cashless and /hourly/<table>. ``stop_after`` ends the run early after
    the named stage ('check', 'generate' or one of the hourly table names), as an operator does
    when a run must be paused; running again with the same arguments completes it.
    """
    require_reference(spark, ref_root)
    if stop_after == "check":
        return None
    msisdns = spark.read.parquet(f"{ref_root}/msisdns")
    towers = spark.read.parquet(f"{ref_root}/towers")
    registers = spark.read.parquet(f"{ref_root}/registers")
    generate_mock_events(spark, msisdns, towers, registers, f"{out_root}/pings", f"{out_root}/cashless",
                         run_date, n_pings, n_cashless, show=show)
    if stop_after == "generate":
        return None
    return hourly_aggregates_job(spark, f"{out_root}/pings", f"{out_root}/cashless", registers,
                                 f"{out_root}/hourly", show=show, stop_after=stop_after)


def publish_reference(ref_root: str, msisdns: DataFrame, towers: DataFrame, registers: DataFrame) -> None:
    """Write the three reference lists as committed folders under ``ref_root``."""
    publish(msisdns, f"{ref_root}/msisdns")
    publish(towers, f"{ref_root}/towers")
    publish(registers, f"{ref_root}/registers")


def on_date(df: DataFrame, run_date: dt.date) -> DataFrame:
    """Rows whose UTC datetime falls on ``run_date``, as a range on the column (pushed to the scan)."""
    start = dt.datetime(run_date.year, run_date.month, run_date.day, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    lo = F.timestamp_seconds(F.lit(int(start.timestamp())))
    hi = F.timestamp_seconds(F.lit(int(end.timestamp())))
    return df.where((F.col("datetime") >= lo) & (F.col("datetime") < hi))


def date_partitioned_processing(spark: SparkSession, pings: DataFrame, cashless: DataFrame, registers: DataFrame,
                                out_root: str, run_date: dt.date) -> DataFrame:
    """Rebuild the four hourly tables for ``run_date`` only, replacing that date's partition."""
    tables = build_hourly_tables(on_date(pings, run_date), on_date(cashless, run_date), registers)
    for name, df in tables.items():
        key = hourly.HOURLY_TABLE_KEYS[name]
        publish_date(df.sortWithinPartitions("hour", key), f"{out_root}/{name}", run_date)
    return partition_counts(spark, out_root, [run_date])


def partition_counts(spark: SparkSession, out_root: str, dates: list[dt.date] | None = None) -> DataFrame:
    """table_name, date, row_count of each date partition of the four hourly tables; 0 for an asked date without rows."""
    parts = []
    asked = None if dates is None else spark.createDataFrame([(date,) for date in dates], "date date")
    for name in HOURLY_TABLES:
        df = spark.read.parquet(f"{out_root}/{name}")
        if dates is not None:
            df = df.where(F.col("date").isin([F.lit(d) for d in dates]))
        counts = df.groupBy("date").agg(F.count(F.lit(1)).alias("row_count"))
        if asked is not None:
            counts = asked.join(counts, "date", "left").fillna(0, ["row_count"])
        parts.append(counts
                     .select(F.lit(name).alias("table_name"), "date", "row_count"))
    return reduce(DataFrame.unionByName, parts)


def first_number(run_date: dt.date, n: int) -> int:
    """First event number of ``run_date``: days since 1970-01-01 times the daily count, so ids never
    repeat across dates generated with the same daily count and every day gets its own draws."""
    return (run_date - dt.date(1970, 1, 1)).days * n


def multi_day_backfill(spark: SparkSession, msisdns: DataFrame, towers: DataFrame, registers: DataFrame,
                       out_root: str, first_date: dt.date, last_date: dt.date,
                       n_pings: int = 200_000, n_cashless: int = 50_000) -> DataFrame:
    """Generate and process every date in ``[first_date, last_date]``, one partition per date.

    All dates are generated in one job and written with dynamic partition overwrite, so rerunning
    a date (or a failed date alone) replaces only that date's partitions.
    """
    days = [first_date + dt.timedelta(days=i) for i in range((last_date - first_date).days + 1)]
    m_index = synth.indexed_list(msisdns, "msisdn", "msisdns")
    t_index = synth.indexed_list(towers, "cell_tower_id", "towers")
    r_index = synth.indexed_list(registers, "register_id", "registers")
    pings = reduce(DataFrame.unionByName, [
        synth.generate_pings(spark, msisdns, towers, d, n_pings, first_number(d, n_pings),
                             msisdn_index=m_index, tower_index=t_index)
        for d in days
    ])
    cashless = reduce(DataFrame.unionByName, [
        synth.generate_cashless(spark, msisdns, registers, d, n_cashless, first_number(d, n_cashless),
                                msisdn_index=m_index, register_index=r_index)
        for d in days
    ])
    publish_partitions(pings.withColumn("date", utc_date(F.col("datetime"))), f"{out_root}/pings", ["date"])
    publish_partitions(cashless.withColumn("date", utc_date(F.col("datetime"))), f"{out_root}/cashless", ["date"])
    wanted = [F.lit(d) for d in days]
    written_p = read_back(spark, f"{out_root}/pings").where(F.col("date").isin(wanted)).drop("date")
    written_c = read_back(spark, f"{out_root}/cashless").where(F.col("date").isin(wanted)).drop("date")
    for name, df in build_hourly_tables(written_p, written_c, registers).items():
        publish_partitions(df, f"{out_root}/hourly/{name}", ["date"])
    return partition_counts(spark, f"{out_root}/hourly", days)


def fold_ping_batch(spark: SparkSession, state_root: str, batch: DataFrame, batch_id: str) -> DataFrame:
    """Fold a batch of pings into the hourly tower table kept under ``state_root``.

    The facts are kept under ``state_root``/facts partitioned by (date, batch); the batch is
    written as its own partitions, so folding the same batch again replaces rather than adds.
    Only the dates the batch touches are recomputed from their facts (distinct counts cannot
    be added), and only those date partitions of ``state_root``/pings_by_hour_tower are
    rewritten; every other date stays as it was.
    """
    facts_path = f"{state_root}/facts"
    table_path = f"{state_root}/pings_by_hour_tower"
    staged = batch.select("ping_id", "datetime", "cell_tower_id", "msisdn").withColumns(
        {"date": utc_date(F.col("datetime")), "batch": F.lit(batch_id)}
    )
    # In order of time, so that each task sorts a bounded number of pings by date, and few tasks write to the same date.
    publish_partitions(in_order(batch)(staged, "datetime"), facts_path, ["date", "batch"])
    touched = read_back(spark, facts_path).where(F.col("batch") == batch_id).select("date").distinct().collect()
    facts = on_dates(read_back(spark, facts_path), [row["date"] for row in touched])
    refreshed = hourly.pings_by_hour_tower(facts.drop("date", "batch"), deal=in_order(facts))
    publish_partitions(refreshed, table_path, ["date"])
    return read_back(spark, table_path).select(*hourly.PINGS_BY_HOUR_TOWER_COLUMNS)


def storage_position(df: DataFrame) -> DataFrame:
    """``df`` (a direct Parquet scan) plus ``_pos``: the row's 0-based position in storage order.

    Storage order is files in name order, rows by position in their file. Each file's offset
    is the running row count of the files before it, one row per file.
    """
    from pyspark.sql import Window

    with_meta = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_ri"))
    per_file = with_meta.groupBy("_file").agg(F.count(F.lit(1)).alias("_fn"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_fn").over(before), F.lit(0)).alias("_foff"))
    return (with_meta.join(F.broadcast(offsets), "_file")
            .withColumn("_pos", F.col("_foff") + F.col("_ri")).drop("_file", "_ri", "_foff"))
