"""How subscribers move between towers, how long they stay, and whether they come back.

A subscriber's pings are put in order hour by hour; what an hour needs from earlier ones comes from one
row per subscriber and hour. So a SIM that sends a large share of all pings is spread over its hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cellflow.functions.money import cents, cents_to_amount, rounded_mean_cents
from cellflow.functions.spread import spread
from cellflow.functions.time import hour_bucket, utc_date, utc_hour_of_day, with_time_buckets
from cellflow.operators.analytics import subscriber_home_tower
from cellflow.operators.hourly import cashless_with_tower

SESSION_GAP_SECONDS = 30 * 60
HOURS_PER_WEEK = 168


def _in_hour() -> WindowSpec:
    return Window.partitionBy("msisdn", "hour").orderBy("datetime", "cell_tower_id")


def _by_hour() -> WindowSpec:
    return Window.partitionBy("msisdn").orderBy("hour")


def _located(pings: DataFrame) -> DataFrame:
    return pings.where(F.col("msisdn").isNotNull() & F.col("datetime").isNotNull() & F.col("cell_tower_id").isNotNull())


def with_previous(pings: DataFrame) -> DataFrame:
    """Located pings with ``date``, ``hour`` and ``before``: the subscriber's ping (datetime, cell_tower_id) before it."""
    rows = with_time_buckets(_located(pings)).select("msisdn", "date", "hour", "datetime", "cell_tower_id")
    place = F.struct("datetime", "cell_tower_id")
    earlier = (rows.groupBy("msisdn", "hour").agg(F.max(place).alias("_last"))
               .select("msisdn", "hour", F.lag("_last").over(_by_hour()).alias("_earlier")))
    return (rows.join(earlier, ["msisdn", "hour"])
            .withColumn("before", F.coalesce(F.lag(place).over(_in_hour()), "_earlier")).drop("_earlier"))


def tower_handovers(pings: DataFrame) -> DataFrame:
    """Per hour of arrival and pair of towers: moves between consecutive pings, and the subscribers who made them."""
    moves = with_previous(pings).where(F.col("before.cell_tower_id") != F.col("cell_tower_id"))
    return moves.groupBy("date", "hour", F.col("before.cell_tower_id").alias("from_tower"), F.col("cell_tower_id").alias("to_tower")).agg(
        F.count(F.lit(1)).alias("handover_count"), F.count_distinct("msisdn").alias("distinct_msisdns"))


def _runs(rows: DataFrame, partition: list[str], goes_on: Column) -> DataFrame:
    """Each partition's runs at one tower: a row for which ``goes_on`` holds belongs to the run of the row before it."""
    window = Window.partitionBy(*partition).orderBy("session_start", "cell_tower_id")
    # The running sum's default frame takes repeated rows together, whichever of them started the run.
    numbered = (rows.withColumn("_before", F.lag(F.struct("cell_tower_id", "hour", "session_end")).over(window))
                .withColumn("_run", F.sum(F.when(goes_on, 0).otherwise(1)).over(window)))
    return numbered.groupBy(*partition, "cell_tower_id", "_run").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("ping_count").alias("ping_count"))


def _near(gap_seconds: int) -> Column:
    gap = F.unix_micros("session_start") - F.unix_micros("_before.session_end")
    return (F.col("_before.cell_tower_id") == F.col("cell_tower_id")) & (gap <= gap_seconds * 1_000_000)


def stays_in_hours(pings: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Stays cut at full hours; ``joined_stays`` makes them whole.

    ``at_end`` marks an hour's first and last stay: only these can go on from the hour before or into the next one.
    """
    rows = spread(with_time_buckets(_located(pings)).select("msisdn", "hour", "cell_tower_id", "datetime"), "msisdn", "hour").select(
        "msisdn", "hour", "cell_tower_id", F.col("datetime").alias("session_start"), F.col("datetime").alias("session_end"), F.lit(1).alias("ping_count"))
    stays = _runs(rows, ["msisdn", "hour"], _near(gap_seconds))
    hour = Window.partitionBy("msisdn", "hour")
    place = F.struct("session_start", "cell_tower_id")
    at_end = (place == F.min(place).over(hour)) | (place == F.max(place).over(hour))
    lasts = F.unix_micros("session_end") - F.unix_micros("session_start")
    return stays.select("msisdn", "cell_tower_id", "session_start", lasts.alias("lasts_micros"), "ping_count", at_end.alias("at_end"))


def joined_stays(stays: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Whole stays from those of each hour."""
    hour = hour_bucket(F.col("session_start"))
    # Stays inside an hour keep to themselves, so a SIM that sends a large share of all pings is spread over its hours.
    parts = spread(stays.withColumn("_inside", F.when(~F.col("at_end"), hour)).drop("at_end"), "msisdn", "_inside").withColumns(
        {"hour": hour, "session_end": F.timestamp_micros(F.unix_micros("session_start") + F.col("lasts_micros"))})
    whole = _runs(parts, ["msisdn", "_inside"], _near(gap_seconds) & (F.col("_before.hour") < F.col("hour")))
    return whole.select("msisdn", "cell_tower_id", "session_start", "session_end", "ping_count")


def subscriber_sessions(pings: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Runs of a subscriber's pings at one tower with no gap longer than ``gap_seconds``."""
    return joined_stays(stays_in_hours(pings, gap_seconds), gap_seconds)


def commuter_flows(pings: DataFrame) -> DataFrame:
    """Subscribers per pair of night-time home tower and working-hours tower (Monday to Friday, hours 9 to 16 UTC)."""
    rows = _located(pings).where((F.weekday(utc_date(F.col("datetime"))) < 5) & utc_hour_of_day(F.col("datetime")).between(9, 16))
    work = (rows.groupBy("msisdn", "cell_tower_id").agg(F.count(F.lit(1)).alias("n")).groupBy("msisdn")
            .agg(F.max(F.struct("n", -F.col("cell_tower_id"), "cell_tower_id")).alias("_best"))
            .select("msisdn", F.col("_best.cell_tower_id").alias("work_tower")))
    return (subscriber_home_tower(pings).join(work, "msisdn").groupBy("home_tower", "work_tower")
            .agg(F.count(F.lit(1)).alias("msisdn_count")))


def subscriber_retention(pings: DataFrame, cashless: DataFrame) -> DataFrame:
    """Of the subscribers first active on a date, how many and what share are active so many days later."""
    seen = pings.select("msisdn", "datetime").unionByName(cashless.select("msisdn", "datetime")).dropna()
    days = seen.select("msisdn", utc_date(F.col("datetime")).alias("date")).distinct()
    first = days.withColumn("first_date", F.min("date").over(Window.partitionBy("msisdn")))
    active = first.groupBy("first_date", F.date_diff("date", "first_date").alias("days_since")).agg(F.count(F.lit(1)).alias("active_msisdns"))
    cohort = F.max(F.when(F.col("days_since") == 0, F.col("active_msisdns"))).over(Window.partitionBy("first_date"))
    return active.withColumn("share", F.col("active_msisdns") / cohort)


def register_hour_of_week_profile(cashless: DataFrame) -> DataFrame:
    """Each register's payments in each of the 168 UTC hours of the week (0 is Monday from midnight), and their share."""
    rows = cashless.where(F.col("register_id").isNotNull() & F.col("datetime").isNotNull())
    hour = F.weekday(utc_date(F.col("datetime"))) * 24 + utc_hour_of_day(F.col("datetime"))
    counts = (rows.groupBy("register_id", hour.alias("h")).agg(F.count(F.lit(1)).alias("n")).groupBy("register_id")
              .agg(F.map_from_entries(F.collect_list(F.struct("h", "n"))).alias("_by_hour"), F.sum("n").alias("_all")))
    every = counts.withColumn("hour_of_week", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))))
    n = F.coalesce(F.try_element_at("_by_hour", F.col("hour_of_week")), F.lit(0))
    return every.select("register_id", "hour_of_week", n.alias("log_count"), (n / F.col("_all")).alias("share"))


def tower_spend_per_visitor(pings: DataFrame, cashless: DataFrame, registers: DataFrame) -> DataFrame:
    """Per tower and day: spend at the tower's registers divided by the subscribers seen there."""
    keys = [utc_date(F.col("datetime")).alias("date"), "cell_tower_id"]
    known = F.col("datetime").isNotNull() & F.col("cell_tower_id").isNotNull()
    visits = pings.where(known).groupBy(*keys).agg(F.count_distinct("msisdn").alias("visitors"))
    spend = cashless_with_tower(cashless, registers).where(known).groupBy(*keys).agg(F.sum(cents(F.col("amount"))).alias("_cents"))
    both = visits.join(spend, ["date", "cell_tower_id"], "full").fillna(0, ["visitors", "_cents"])
    return both.select("date", "cell_tower_id", "visitors", cents_to_amount(F.col("_cents")).alias("total_amount"),
                       cents_to_amount(rounded_mean_cents(F.col("_cents"), F.col("visitors"))).alias("spend_per_visitor"))
