"""Where payers were when they paid, and what that tells about the places of registers.

A payment is matched with the payer's latest ping at or before it. Pings and payments are cut into stretches of a few
times the allowed age of a ping; pings that a payment of the next stretch may need count in both. The match is then a
running maximum within (subscriber, stretch): no pairs of pings and payments are formed, all rows are shuffled once, and a
SIM that sends a large share of all pings is spread over its stretches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.functions.spread import spread
from cellflow.operators.hourly import register_towers
from cellflow.operators.quality import dedupe

LAST_SEEN_SECONDS = 3600
#: Length of a stretch in times the allowed age: one ping in so many counts twice.
AGES_PER_STRETCH = 6


def with_last_seen(payments: DataFrame, pings: DataFrame, within_seconds: int = LAST_SEEN_SECONDS) -> DataFrame:
    """``payments`` plus ``last_seen`` and ``handset_tower``: the payer's latest ping up to ``within_seconds`` before.

    Of several pings at that moment the smallest tower counts. Both are NULL without such a ping, and for
    payments without a subscriber or time.
    """
    micros = within_seconds * 1_000_000
    stretch_at = lambda time: F.floor(time / (AGES_PER_STRETCH * micros)).cast("long")
    time = F.unix_micros("datetime")
    stretch = stretch_at(time)
    seen = (pings.where(F.col("msisdn").isNotNull() & F.col("datetime").isNotNull() & F.col("cell_tower_id").isNotNull())
            .select("msisdn", "datetime", F.col("cell_tower_id").alias("_tower"), F.explode(F.sequence(stretch, stretch_at(time + micros))).alias("_stretch")))
    # Payments without a subscriber or time match nothing; a hash spreads them over tasks.
    located = F.col("msisdn").isNotNull() & F.col("datetime").isNotNull()
    rows = payments.select("msisdn", F.when(located, stretch).otherwise(F.xxhash64(*payments.columns)).alias("_stretch"), "datetime",
                           F.struct(*payments.columns).alias("_payment"))
    both = spread(seen.unionByName(rows, allowMissingColumns=True), "msisdn", "_stretch")
    place = F.when(F.col("_tower").isNotNull(), F.struct("datetime", (-F.col("_tower")).alias("order"), F.col("_tower").alias("cell_tower_id")))
    # The default frame takes in all rows of the same moment, so pings count in whatever order they stand.
    latest = F.max(place).over(Window.partitionBy("msisdn", "_stretch").orderBy("datetime"))
    age = F.unix_micros("datetime") - F.unix_micros("_latest.datetime")
    return (both.withColumn("_latest", latest).where(F.col("_payment").isNotNull())
            .withColumn("_latest", F.when(age <= micros, F.col("_latest")))
            .select("_payment.*", F.col("_latest.datetime").alias("last_seen"), F.col("_latest.cell_tower_id").alias("handset_tower")))


def payment_location_check(cashless: DataFrame, pings: DataFrame, registers: DataFrame,
                           within_seconds: int = LAST_SEEN_SECONDS) -> DataFrame:
    """Per payment: the tower that last saw the payer's handset, and whether the register stands there."""
    payments = dedupe(cashless, "log_id").select("log_id", "datetime", "register_id", "msisdn")
    listed = register_towers(registers).dropna()
    places = listed.select("register_id", F.col("cell_tower_id").alias("handset_tower"), F.lit(True).alias("_there"))
    known = listed.select("register_id", F.lit(False).alias("_elsewhere")).distinct()
    seen = with_last_seen(payments, pings, within_seconds)
    return (seen.join(places, ["register_id", "handset_tower"], "left").join(known, "register_id", "left")
            .select("log_id", "datetime", "register_id", "msisdn", "last_seen", "handset_tower",
                    F.when(F.col("handset_tower").isNotNull(), F.coalesce("_there", "_elsewhere")).alias("at_register")))


def complete_register_dictionary(registers: DataFrame, cashless: DataFrame, pings: DataFrame, towers: DataFrame) -> DataFrame:
    """One tower per register: the listed one, or that where most of its payers were.

    ``source`` tells how it was found: 'listed' (one known tower), 'chosen' (the listed tower with most votes),
    'inferred' (none listed, so the tower with most votes) or 'unresolved'. Each payment whose payer was seen at a known
    tower within the hour before is a vote for that tower.
    """
    known = towers.select("cell_tower_id").dropna().distinct()
    none = F.lit(0).cast("long")
    listed = register_towers(registers).dropna().join(known, "cell_tower_id", "left_semi").select(
        "register_id", "cell_tower_id", F.lit(1).cast("long").alias("listed"), none.alias("votes"))
    votes = (payment_location_check(cashless, pings, registers).select("register_id", F.col("handset_tower").alias("cell_tower_id"))
             .dropna().join(known, "cell_tower_id", "left_semi").groupBy("register_id", "cell_tower_id")
             .agg(none.alias("listed"), F.count(F.lit(1)).alias("votes")))
    every = (registers.select("register_id").unionByName(cashless.select("register_id")).dropna().distinct()
             .select("register_id", F.lit(None).cast("long").alias("cell_tower_id"), none.alias("listed"), none.alias("votes")))
    towers_of = (listed.unionByName(votes).unionByName(every).groupBy("register_id", "cell_tower_id")
                 .agg(F.sum("listed").alias("listed"), F.sum("votes").alias("votes")))
    choice = F.when(F.col("cell_tower_id").isNotNull(), F.struct("votes", (-F.col("cell_tower_id")).alias("order"), "cell_tower_id"))
    best = towers_of.groupBy("register_id").agg(F.sum("listed").alias("n"), F.max(F.when(F.col("listed") > 0, choice)).alias("of_listed"),
                                                F.max(choice).alias("of_all"))
    found = F.when(F.col("n") > 0, F.col("of_listed")).otherwise(F.col("of_all"))
    source = (F.when(F.col("n") == 1, "listed").when(F.col("n") > 1, "chosen")
              .when(F.col("of_all").isNotNull(), "inferred").otherwise("unresolved"))
    return best.select("register_id", found.cell_tower_id.alias("cell_tower_id"), source.alias("source"), F.coalesce(found.votes, none).alias("votes"))
