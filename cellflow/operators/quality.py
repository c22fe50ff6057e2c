"""Data-quality audits of the inputs and of the hourly outputs.

Audits are single-pass aggregates wherever possible. Foreign-key checks first reduce the fact
table to one row per key with its row count (a map-side combined aggregate, so a hub key is
not a hot spot), and only those distinct keys meet the referred list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.functions.money import cents, cents_to_amount
from cellflow.functions.time import utc_hour_of_day
from cellflow.operators import hourly

AUDITED_COLUMNS = {
    "pings": ["cell_tower_id", "msisdn", "datetime"],
    "cashless": ["register_id", "msisdn", "datetime"],
    "cashless_with_tower": ["cell_tower_id", "msisdn", "datetime"],
}


def null_rows_audit(df: DataFrame, name: str, cols: list[str]) -> DataFrame:
    """One row: table_name, row_count, null_rows (rows with a NULL among ``cols``, counted once)."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(any_null).alias("null_rows"),
    )


def null_audit(pings: DataFrame, cashless: DataFrame, registers: DataFrame) -> DataFrame:
    """Row and NULL-key counts of pings, cashless and the payments enriched with towers."""
    parts = [
        null_rows_audit(pings, "pings", AUDITED_COLUMNS["pings"]),
        null_rows_audit(cashless, "cashless", AUDITED_COLUMNS["cashless"]),
        null_rows_audit(hourly.cashless_with_tower(cashless, registers), "cashless_with_tower",
                        AUDITED_COLUMNS["cashless_with_tower"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def row_counts(named: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count for each named table, in the given order."""
    parts = [df.agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for n, df in named.items()]
    return reduce(DataFrame.unionByName, parts)


def preview(df: DataFrame, keys: list[str], n: int = 5) -> DataFrame:
    """First ``n`` rows in ascending key order, NULLs first (a top-k: one sort of n rows per task)."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


def dedupe(df: DataFrame, id_col: str) -> DataFrame:
    """One row per distinct ``id_col``; rows sharing an id are copies, so any one is kept."""
    return df.dropDuplicates([id_col])


def _known_keys(dim: DataFrame, key: str) -> DataFrame:
    """The list's keys, shuffled once more by key: Spark splits a hot key only where a shuffle feeds the join."""
    return dim.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct().repartition("_k").withColumn("_known", F.lit(True))


def _split_by_reason(df: DataFrame, dim: DataFrame, key: str, null_checks: list[tuple[str, str]],
                     unknown_reason: str) -> tuple[DataFrame, DataFrame]:
    flagged = df.join(_known_keys(dim, key), df[key] == F.col("_k"), "left")
    reason = F.lit(None).cast("string")
    conds = [(F.col(c).isNull(), r) for c, r in null_checks] + [(F.col("_known").isNull(), unknown_reason)]
    for cond, r in reversed(conds):
        reason = F.when(cond, F.lit(r)).otherwise(reason)
    tagged = flagged.withColumn("reason", reason).select(*df.columns, "reason")
    clean = tagged.where(F.col("reason").isNull()).select(*df.columns)
    quarantined = tagged.where(F.col("reason").isNotNull())
    return clean, quarantined


def quarantine_pings(pings: DataFrame, towers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reason). The first failing check names the reason."""
    return _split_by_reason(
        pings, towers, "cell_tower_id",
        [("datetime", "null_datetime"), ("cell_tower_id", "null_tower"), ("msisdn", "null_msisdn")],
        "unknown_tower",
    )


def quarantine_cashless(cashless: DataFrame, registers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reason); refunds and voids are not errors."""
    return _split_by_reason(
        cashless, registers, "register_id",
        [("datetime", "null_datetime"), ("register_id", "null_register"), ("msisdn", "null_msisdn"),
         ("amount", "null_amount")],
        "unknown_register",
    )


def orphan_keys(fact: DataFrame, table: str, key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """One row: table_name, column_name, row_count, null_rows, orphan_rows, distinct_orphans."""
    per_key = fact.groupBy(F.col(key).alias("_fk")).agg(F.count(F.lit(1)).alias("_n"))
    known = _known_keys(dim, dim_key)
    j = per_key.join(known, per_key["_fk"] == known["_k"], "left")
    orphan = F.col("_fk").isNotNull() & F.col("_known").isNull()
    return j.agg(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("column_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("_fk").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
        F.count_if(orphan).alias("distinct_orphans"),
    )


def orphan_keys_report(pings, cashless, registers, msisdns, towers) -> DataFrame:
    """Rows whose foreign key is NULL or missing from the list it refers to, per reference."""
    parts = [
        orphan_keys(pings, "pings", "cell_tower_id", towers, "cell_tower_id"),
        orphan_keys(pings, "pings", "msisdn", msisdns, "msisdn"),
        orphan_keys(cashless, "cashless", "register_id", registers, "register_id"),
        orphan_keys(cashless, "cashless", "msisdn", msisdns, "msisdn"),
        orphan_keys(registers, "registers", "cell_tower_id", towers, "cell_tower_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def register_tower_conflicts(registers: DataFrame) -> DataFrame:
    """Registers placed under two or more distinct towers, with those towers ascending."""
    return (
        registers.groupBy("register_id")
        .agg(
            F.count_distinct("cell_tower_id").alias("tower_count"),
            F.array_sort(F.collect_set("cell_tower_id")).alias("towers"),
            F.count(F.lit(1)).alias("row_count"),
        )
        .where(F.col("tower_count") >= 2)
        .select("register_id", "tower_count", "towers", "row_count")
    )


def dimension_repeats(df: DataFrame, name: str) -> DataFrame:
    """Rows, distinct keys, repeated whole rows and the most rows any key has, for one list."""
    key = df.columns[0]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(F.sum("_n").alias("_kn"), F.count(F.lit(1)).alias("_rows"))
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_kn"), F.lit(0)).cast("long").alias("row_count"),
        F.count(key).alias("distinct_keys"),
        (F.coalesce(F.sum("_kn"), F.lit(0)) - F.coalesce(F.sum("_rows"), F.lit(0))).cast("long").alias("repeated_rows"),
        F.coalesce(F.max(F.when(F.col(key).isNotNull(), F.col("_kn"))), F.lit(0)).cast("long").alias("max_rows_per_key"),
    )


def dimension_repeats_report(msisdns: DataFrame, towers: DataFrame, registers: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        dimension_repeats(msisdns, "msisdns"),
        dimension_repeats(towers, "towers"),
        dimension_repeats(registers, "registers"),
    ])


def amount_range_audit(cashless: DataFrame) -> DataFrame:
    """Counts of NULL, negative, zero, small, large and sub-cent amounts in one pass."""
    a = F.col("amount")
    return cashless.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(a.isNull()).alias("null_amount"),
        F.count_if(a < 0).alias("negative_amount"),
        F.count_if(a == 0).alias("zero_amount"),
        F.count_if((a > 0) & (a < 10)).alias("below_10"),
        F.count_if(a > 5000).alias("above_5000"),
        F.count_if(F.abs(a - F.round(a, 2)) > 1e-6).alias("not_whole_cents"),
    )


def amount_mixture_profile(cashless: DataFrame) -> DataFrame:
    """Count, exact mean, extremes and the shares of large and negative payments."""
    c = cents(F.col("amount"))
    n = F.count(c)
    return cashless.agg(
        n.alias("amount_rows"),
        (F.sum(c).cast("double") / n / 100.0).alias("mean_amount"),
        cents_to_amount(F.min(c)).alias("min_amount"),
        cents_to_amount(F.max(c)).alias("max_amount"),
        (F.count_if(c >= 50000) / n).alias("share_500_plus"),
        (F.count_if(c < 0) / n).alias("share_negative"),
    ).select(
        "amount_rows",
        *[F.when(F.col("amount_rows") > 0, F.col(x)).alias(x)
          for x in ("mean_amount", "min_amount", "max_amount", "share_500_plus", "share_negative")],
    )


def hour_of_day_profile(pings: DataFrame, cashless: DataFrame) -> DataFrame:
    """Rows and share per UTC hour of day (all 24 hours) for pings and for payments."""
    spark = pings.sparkSession
    # The 24 hours of a day: a fixed 24-row dimension so that empty hours still get a row.
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour_of_day"))

    def one(df, name):
        counts = (
            df.where(F.col("datetime").isNotNull())
            .groupBy(utc_hour_of_day(F.col("datetime")).alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        full = F.broadcast(hours).join(counts, "hour_of_day", "left").fillna(0, ["row_count"])
        total = F.sum("row_count").over(Window.partitionBy(F.lit(1)))
        return full.select(
            F.lit(name).alias("table_name"), "hour_of_day", "row_count",
            F.try_divide("row_count", total).alias("share"),
        )

    return one(pings, "pings").unionByName(one(cashless, "cashless"))


def late_rows(df: DataFrame, id_col: str, lateness_seconds: int = 3600, block_rows: int = 1 << 20) -> DataFrame:
    """Rows whose time is more than ``lateness_seconds`` behind the latest time stored before them.

    Storage order is files in name order, rows by position within their file (Parquet
    ``_metadata.row_index``). The running maximum is a two-level scan: each file is cut into
    fixed blocks of ``block_rows`` positions; a window runs within each block, and only one
    row per block (its maximum) passes through the global window that carries maxima across
    blocks. No task ever holds more than one block, whatever the table size.
    """
    t = F.unix_micros(F.col("datetime"))
    pos = df.select(
        id_col, "datetime", "_metadata.file_path", "_metadata.row_index"
    ).withColumn("_block", F.floor(F.col("row_index") / block_rows))
    blocks = pos.groupBy("file_path", "_block").agg(F.max(t).alias("_bmax"))
    order = Window.orderBy("file_path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("file_path", "_block", F.max("_bmax").over(order).alias("_carry"))
    within = Window.partitionBy("file_path", "_block").orderBy("row_index").rowsBetween(
        Window.unboundedPreceding, -1
    )
    m = pos.withColumn("_inmax", F.max(t).over(within)).join(carried, ["file_path", "_block"], "left")
    prior = F.greatest(F.col("_inmax"), F.col("_carry"))
    lag = F.floor((prior - t) / 1_000_000)
    return (
        m.where(F.col("datetime").isNotNull() & prior.isNotNull() & ((prior - t) > lateness_seconds * 1_000_000))
        .select(id_col, "datetime", lag.cast("long").alias("lag_seconds"))
    )


def _hourly_totals(df: DataFrame, prefix: str) -> DataFrame:
    return df.groupBy("date", "hour").agg(
        F.sum("log_count").alias(f"{prefix}_logs"),
        F.sum(cents(F.col("total_amount"))).alias(f"{prefix}_c"),
    )


def totals_reconciliation(by_register: DataFrame, by_tower: DataFrame, by_msisdn: DataFrame) -> DataFrame:
    """Per (date, hour): payment counts and totals of the three payment tables, and whether they agree."""
    r = _hourly_totals(by_register, "register")
    t = _hourly_totals(by_tower, "tower")
    m = _hourly_totals(by_msisdn, "msisdn")

    def on(a, b):
        return a["date"].eqNullSafe(b["date"]) & a["hour"].eqNullSafe(b["hour"])

    rt = r.join(t, on(r, t), "full").select(
        F.coalesce(r["date"], t["date"]).alias("date"),
        F.coalesce(r["hour"], t["hour"]).alias("hour"),
        "register_logs", "register_c", "tower_logs", "tower_c",
    )
    # NULL date and hour are a group of their own, so the keys are compared null-safely.
    j = rt.join(m, on(rt, m), "full").select(
        F.coalesce(rt["date"], m["date"]).alias("date"),
        F.coalesce(rt["hour"], m["hour"]).alias("hour"),
        "register_logs", "tower_logs", "msisdn_logs", "register_c", "tower_c", "msisdn_c",
    )
    balanced = (
        F.col("register_logs").eqNullSafe(F.col("tower_logs"))
        & F.col("tower_logs").eqNullSafe(F.col("msisdn_logs"))
        & F.col("register_c").eqNullSafe(F.col("tower_c"))
        & F.col("tower_c").eqNullSafe(F.col("msisdn_c"))
    )
    return j.select(
        "date", "hour",
        F.coalesce("register_logs", F.lit(0)).cast("long").alias("register_logs"),
        F.coalesce("tower_logs", F.lit(0)).cast("long").alias("tower_logs"),
        F.coalesce("msisdn_logs", F.lit(0)).cast("long").alias("msisdn_logs"),
        cents_to_amount(F.col("register_c")).alias("register_total"),
        cents_to_amount(F.col("tower_c")).alias("tower_total"),
        cents_to_amount(F.col("msisdn_c")).alias("msisdn_total"),
        balanced.alias("balanced"),
    )


def _bad_money_rows(df: DataFrame, has_pct: bool, has_min: bool, distinct_cols: list[str], count_col: str):
    def le(a, b):
        return F.coalesce(F.col(a) <= F.col(b), F.lit(True))

    conds = []
    if has_pct:
        conds += [~le("min_amount", "p50_amount"), ~le("p50_amount", "p95_amount"), ~le("p95_amount", "max_amount")]
    if has_min:
        conds += [~le("min_amount", "avg_amount")]
    conds += [~le("avg_amount", "max_amount")] if "avg_amount" in df.columns else []
    conds += [F.col(c) > F.col(count_col) for c in distinct_cols]
    return reduce(lambda a, b: a | b, conds)


def output_invariants(tables: dict[str, DataFrame], sources: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count, counted_rows, source_rows, bad_rows for each hourly table.

    ``sources`` maps each table name to a DataFrame whose row count is that table's
    source_rows.
    """
    parts = []
    for name, df in tables.items():
        count_col = "ping_count" if "ping_count" in df.columns else "log_count"
        distinct_cols = [c for c in ("distinct_msisdns", "distinct_registers") if c in df.columns]
        if name == "pings_by_hour_tower":
            bad = F.col("distinct_msisdns") > F.col("ping_count")
        else:
            bad = _bad_money_rows(df, "p50_amount" in df.columns, "min_amount" in df.columns, distinct_cols, count_col)
        stats = df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(count_col), F.lit(0)).cast("long").alias("counted_rows"),
            F.count_if(bad).alias("bad_rows"),
        )
        src = sources[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("source_rows"))
        parts += [stats, src]
    # Each table contributes a statistics row and a source row; merge them by table name.
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return merged.groupBy("table_name").agg(
        F.max("row_count").alias("row_count"),
        F.max("counted_rows").alias("counted_rows"),
        F.max("source_rows").alias("source_rows"),
        F.max("bad_rows").alias("bad_rows"),
    )
