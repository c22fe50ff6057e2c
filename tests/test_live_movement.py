"""Stays and payers' places over streams whose events arrive late, repeated and across midnight."""

from __future__ import annotations

import datetime as dt

from cellflow.operators import location, movement
from cellflow.streaming import basic
from cellflow.streaming import movement as live

at = lambda day, hour, minute=0: dt.datetime(2024, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def _rows(df, columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_late_pings_split_and_join_stays(spark, workdir):
    # Made-up pings: a stay over two midnights, first with a gap, and one that a late ping at another tower splits.
    stay = [("a", at(1, 23, 50), 1, 7), ("b", at(2, 0, 10), 1, 7), ("c", at(2, 0, 35), 2, 8), ("d", at(2, 0, 55), 2, 8), ("e", None, 1, 7)]
    late = [("f", at(2, 0, 45), 3, 8), ("g", at(1, 23, 25), 1, 7), ("g", at(1, 23, 25), 1, 7)]
    seen = []
    for batch in (stay, late, [("h", at(2, 0, 45), 2, 8)]):
        seen += batch
        spark.createDataFrame(batch, basic.PINGS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{workdir}/landing")
        pings = basic.event_stream(spark, f"{workdir}/landing", basic.PINGS_SCHEMA)
        live.start_subscriber_sessions(pings, f"{workdir}/table", f"{workdir}/checkpoint").awaitTermination()
        want = movement.subscriber_sessions(spark.createDataFrame(seen, basic.PINGS_SCHEMA))
        assert _rows(live.read_sessions(spark, f"{workdir}/table"), want.columns) == _rows(want, want.columns)


def test_a_late_ping_corrects_a_payment_of_the_next_day(spark, workdir):
    registers = spark.createDataFrame([(5, 1)], "register_id bigint, cell_tower_id bigint")
    # Made-up payments and pings of one subscriber around midnight.
    paid = [("p", at(2, 0, 20), 5, 7, 1.0), ("q", None, 5, 7, 1.0), ("r", at(2, 9), 5, None, 1.0)]
    batches = [(paid, []), ([], [("a", at(1, 23, 30), 2, 7)]), (paid[:1], [("b", at(1, 23, 40), 1, 7)])]
    payments, pings = [], []
    for more_paid, more_seen in batches:
        payments, pings = payments + more_paid, pings + more_seen
        for name, rows, schema in (("c", more_paid, basic.CASHLESS_SCHEMA), ("p", more_seen, basic.PINGS_SCHEMA)):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{workdir}/{name}")
        live.start_payment_location_check(
            basic.event_stream(spark, f"{workdir}/c", basic.CASHLESS_SCHEMA), basic.event_stream(spark, f"{workdir}/p", basic.PINGS_SCHEMA),
            registers, f"{workdir}/table", f"{workdir}/checkpoint").awaitTermination()
        want = location.payment_location_check(spark.createDataFrame(payments, basic.CASHLESS_SCHEMA), spark.createDataFrame(pings, basic.PINGS_SCHEMA), registers)
        assert _rows(live.read_payment_locations(spark, f"{workdir}/table"), want.columns) == _rows(want, want.columns)


def test_tables_before_the_first_event(spark, workdir):
    assert live.read_sessions(spark, workdir).count() == 0 == live.read_payment_locations(spark, workdir).count()
