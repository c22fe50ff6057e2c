"""When towers are silent, how full they get, and how many people they reach.

All of these first reduce pings to a few rows per tower and hour or day, so that a hub tower with a large share
of all pings is spread over tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.functions.spread import spread
from cellflow.functions.time import SECONDS_PER_HOUR, utc_date
from cellflow.operators.movement import subscriber_sessions

SILENCE_SECONDS = 12 * SECONDS_PER_HOUR
HOUR_MICROS = SECONDS_PER_HOUR * 1_000_000
REACH_DAYS = 7
#: A sketch of 2 ** 12 registers has a standard error of 1.6 %.
SKETCH_LG_K = 12


def tower_silent_spells(towers: DataFrame, pings: DataFrame, longest_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Spells of more than ``longest_seconds`` in which a listed tower saw no handset.

    The span of all pings bounds the first and last spell, so a tower without pings is silent for all of it.
    ``ongoing`` marks silence that lasts to the span's end.
    """
    timed = pings.where(F.col("datetime").isNotNull())
    # No two pings of one stretch are further apart than a spell may be.
    stretch = F.floor(F.unix_micros("datetime") / (min(longest_seconds, SECONDS_PER_HOUR) * 1_000_000))
    busy = (timed.where(F.col("cell_tower_id").isNotNull()).groupBy("cell_tower_id", stretch.alias("_stretch"))
            .agg(F.min("datetime").alias("first"), F.max("datetime").alias("last")).drop("_stretch").withColumn("seen", F.col("last")))
    listed = towers.select("cell_tower_id").dropna().distinct()
    span = timed.agg(F.min("datetime").alias("t0"), F.max("datetime").alias("t1")).where(F.col("t0").isNotNull())
    ends = (listed.crossJoin(F.broadcast(span)).select("cell_tower_id", F.explode(F.array("t0", "t1")).alias("first"), "t1")
            .withColumn("last", F.col("first")))
    rows = ends.unionByName(busy.join(listed, "cell_tower_id", "left_semi"), allowMissingColumns=True)
    tower = Window.partitionBy("cell_tower_id")
    spells = rows.select("cell_tower_id", F.lag("last").over(tower.orderBy("first", "last")).alias("silence_start"),
                         F.col("first").alias("silence_end"), F.max("t1").over(tower).alias("_t1"), F.max("seen").over(tower).alias("_seen"))
    silent = F.unix_micros("silence_end") - F.unix_micros("silence_start") > longest_seconds * 1_000_000
    ongoing = (F.col("silence_end") == F.col("_t1")) & ~F.col("_seen").eqNullSafe(F.col("_t1"))
    return spells.where(silent).select("cell_tower_id", "silence_start", "silence_end", ongoing.alias("ongoing"))


def tower_peak_presence(pings: DataFrame) -> DataFrame:
    """Per tower and UTC date: the most subscribers present at one moment, and the first such moment.

    A stay counts from its first to its last ping, both included. Stays are cut at full hours; each hour is then
    swept on its own over the moments at which somebody comes or has left.
    """
    stays = subscriber_sessions(pings).select("cell_tower_id", F.unix_micros("session_start").alias("start"), F.unix_micros("session_end").alias("end"))
    hours = F.sequence(F.floor(F.col("start") / HOUR_MICROS), F.floor(F.col("end") / HOUR_MICROS))
    # One row per stay and hour goes to the task of its tower and hour, and only there becomes two changes.
    parts = spread(stays.withColumn("hour", F.explode(hours)), "cell_tower_id", "hour")
    come = F.struct((2 * F.greatest("start", F.col("hour") * HOUR_MICROS)).alias("at"), F.lit(1).alias("change"))
    # One is still present at the stay's last moment, and gone right after it.
    gone = F.struct((2 * F.col("end") + 1).alias("at"), F.lit(-1).alias("change"))
    stays_on = F.col("end") >= (F.col("hour") + 1) * HOUR_MICROS
    changes = (parts.select("cell_tower_id", "hour", F.explode(F.when(stays_on, F.array(come)).otherwise(F.array(come, gone))).alias("e"))
               .groupBy("cell_tower_id", "hour", "e.at").agg(F.sum("e.change").alias("change")))
    present = F.sum("change").over(Window.partitionBy("cell_tower_id", "hour").orderBy("at"))
    peak = F.max(F.struct("present", (-F.col("at")).alias("order"), "at"))
    time = F.timestamp_micros(F.expr("at div 2"))
    return (changes.withColumn("present", present).groupBy("cell_tower_id", "hour").agg(peak.alias("peak")).select("cell_tower_id", "peak.*")
            .groupBy(utc_date(time).alias("date"), "cell_tower_id").agg(peak.alias("peak"))
            .select("date", "cell_tower_id", F.col("peak.present").alias("peak_msisdns"), F.timestamp_micros(F.expr("peak.at div 2")).alias("peak_time")))


def daily_reach_sketches(pings: DataFrame) -> DataFrame:
    """One sketch of the subscribers seen per tower and UTC date; sketches of any dates can be merged."""
    rows = pings.where(F.col("datetime").isNotNull() & F.col("cell_tower_id").isNotNull() & F.col("msisdn").isNotNull())
    return rows.groupBy("cell_tower_id", utc_date(F.col("datetime")).alias("date")).agg(F.hll_sketch_agg("msisdn", SKETCH_LG_K).alias("sketch"))


def tower_reach(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Approximate number of different subscribers that each tower saw from ``first`` to ``last``."""
    return (sketches.where(F.col("date").between(first, last)).groupBy("cell_tower_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_msisdns")))


def rolling_tower_reach(sketches: DataFrame, days: int = REACH_DAYS) -> DataFrame:
    """``tower_reach`` for the ``days`` dates up to each date, from the first to the last date of the sketches."""
    end = F.broadcast(sketches.agg(F.max("date").alias("_end")))
    serves = F.explode(F.sequence("date", F.least(F.date_add("date", days - 1), "_end")))
    return (sketches.crossJoin(end).select("cell_tower_id", serves.alias("date"), "sketch").groupBy("date", "cell_tower_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_msisdns")))
