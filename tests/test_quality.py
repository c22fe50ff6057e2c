"""Deduplication, quarantine splits, late rows in storage order, checked loads and list checks."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellflow.operators import quality
from cellflow.sources import checked, publish, reference
from cellflow.sources.tables import read_table, table_path


def test_dedupe_laws(spark, odd):
    pings = read_table(spark, odd, "pings")
    once = quality.dedupe(pings, "ping_id")
    assert once.count() == pings.select("ping_id").distinct().count()
    assert quality.dedupe(once, "ping_id").count() == once.count()


def test_quarantine_gives_back_the_input(spark, odd):
    pings, towers = read_table(spark, odd, "pings"), read_table(spark, odd, "towers")
    clean, bad = quality.quarantine_pings(pings, towers)
    back = clean.unionByName(bad.drop("reason"))
    assert back.exceptAll(pings).count() == 0 and pings.exceptAll(back).count() == 0
    assert clean.where(F.col("datetime").isNull() | F.col("msisdn").isNull()).count() == 0
    assert clean.join(towers, "cell_tower_id", "left_anti").count() == 0


def test_quarantine_keeps_refunds_clean(spark, odd):
    cashless, registers = read_table(spark, odd, "cashless"), read_table(spark, odd, "registers")
    clean, bad = quality.quarantine_cashless(cashless, registers)
    assert clean.count() + bad.count() == cashless.count()
    assert bad.where(F.col("amount") <= 0).where(F.col("reason") == "null_amount").count() == 0


def _late_by_brute_force(path, lateness=3600):
    out, latest = [], None
    for f in sorted(glob.glob(os.path.join(path, "*.parquet")) if os.path.isdir(path) else [path]):
        t = pq.read_table(f, columns=["ping_id", "datetime"]).to_pylist()
        for r in t:
            ts = r["datetime"]
            if ts is not None and latest is not None and (latest - ts).total_seconds() > lateness:
                out.append((r["ping_id"], int((latest - ts).total_seconds())))
            if ts is not None and (latest is None or ts > latest):
                latest = ts
    return sorted(out)


@pytest.mark.parametrize("which", ["odd", "sf0001"])
def test_late_rows_match_a_sequential_scan(spark, request, which):
    d = request.getfixturevalue(which)
    got = sorted((r.ping_id, r.lag_seconds) for r in quality.late_rows(read_table(spark, d, "pings"), "ping_id").collect())
    assert got == _late_by_brute_force(table_path(d, "pings"))


def test_late_rows_blocks_do_not_change_the_answer(spark, odd):
    pings = read_table(spark, odd, "pings")
    a = quality.late_rows(pings, "ping_id")
    b = quality.late_rows(pings, "ping_id", block_rows=7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_checked_load_fails_on_missing_or_mistyped(spark):
    t = dt.datetime(2024, 3, 10, 12, 0, 0)
    ok = spark.createDataFrame([("P-1", t, 5, 7)], "ping_id string, datetime timestamp, CELL_TOWER_ID bigint, msisdn bigint")
    out = checked.checked(ok, "pings")
    assert out.columns == ["ping_id", "datetime", "cell_tower_id", "msisdn"]
    assert dict(out.dtypes)["cell_tower_id"] == "bigint"
    for other in ("int", "smallint", "double"):
        with pytest.raises(checked.SchemaError):
            checked.checked(ok.withColumn("CELL_TOWER_ID", F.col("CELL_TOWER_ID").cast(other)), "pings")
    with pytest.raises(checked.SchemaError):
        checked.checked(ok.withColumn("datetime", F.col("datetime").cast("timestamp_ntz")), "pings")
    missing = ok.drop("msisdn")
    with pytest.raises(checked.SchemaError):
        checked.checked(missing, "pings")
    mistyped = spark.createDataFrame([("P-1", "noon", 5, 7)], "ping_id string, datetime string, cell_tower_id int, msisdn bigint")
    with pytest.raises(checked.SchemaError):
        checked.checked(mistyped, "pings")


def test_reference_check_needs_committed_non_empty_lists(spark, sf0001, workdir):
    ref = os.path.join(workdir, "ref")
    publish.publish(read_table(spark, sf0001, "msisdns"), f"{ref}/msisdns")
    publish.publish(read_table(spark, sf0001, "towers").limit(0), f"{ref}/towers")
    rows = {r.table_name: r for r in reference.reference_check(spark, ref).collect()}
    assert rows["msisdns"].ok and rows["msisdns"].committed
    assert rows["towers"].committed and not rows["towers"].ok and rows["towers"].row_count == 0
    assert not rows["registers"].committed and not rows["registers"].ok
    with pytest.raises(reference.ReferenceCheckFailed):
        reference.require_reference(spark, ref)
