"""Distances between towers: how far subscribers travel, who travels impossibly fast, and which towers are near.

A tower is placed if its latitude is from -90 to 90 and its longitude from -180 to 180. Distances are great-circle
distances on a sphere of radius 6371 km, so the 180th meridian is no barrier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellflow.functions.spread import spread
from cellflow.operators.analytics import subscriber_home_tower
from cellflow.operators.movement import with_previous

EARTH_KM = 6371
SHORTEST_KM, FASTEST_KMH = 20, 1000
NEIGHBOURS = 6
#: The coarsest cells hold the whole sphere (of radius 1); each level halves their sides, down to about 100 m.
CELL_LEVELS = 19


def placed(sites: DataFrame) -> DataFrame:
    """The towers with a valid place, as (cell_tower_id, latitude, longitude)."""
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return sites.where(F.col("cell_tower_id").isNotNull() & valid).select("cell_tower_id", "latitude", "longitude")


def distance_km(a: Column, b: Column) -> Column:
    """Distance between two places, each a struct with ``latitude`` and ``longitude``."""
    north, south = F.radians(a.latitude), F.radians(b.latitude)
    across = F.sin((F.radians(b.longitude) - F.radians(a.longitude)) / 2)
    part = F.pow(F.sin((south - north) / 2), 2) + F.cos(north) * F.cos(south) * F.pow(across, 2)
    # Rounding may lead past 1; `least` alone would turn the NULL of an unknown place into 1.
    known = (a.latitude + b.latitude).isNotNull()
    return F.when(known, 2 * EARTH_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0)))))


def _with_place(rows: DataFrame, sites: DataFrame, tower: str, name: str) -> DataFrame:
    """``rows`` plus ``name``, the place of the tower in column ``tower`` (NULL if it has none)."""
    places = placed(sites).select(F.col("cell_tower_id").alias(tower), F.struct("latitude", "longitude").alias(name))
    return rows.join(places, tower, "left")


def subscriber_daily_distance(pings: DataFrame, sites: DataFrame) -> DataFrame:
    """Per subscriber and UTC date: distance travelled between towers, and the farthest distance from home.

    A move counts on the date of its arrival. Home is the tower of most night-time pings; ``from_home_km`` is NULL
    without one that is placed. Equal moves of a day are counted before places are looked up.
    """
    moves = (with_previous(pings.join(placed(sites).select("cell_tower_id"), "cell_tower_id", "left_semi"))
             .groupBy("msisdn", "date", "cell_tower_id", F.coalesce("before.cell_tower_id", "cell_tower_id").alias("from_tower"))
             .agg(F.count(F.lit(1)).alias("n")))
    home = subscriber_home_tower(pings).select("msisdn", "home_tower")
    rows = moves.join(home, "msisdn", "left")
    for tower, name in (("cell_tower_id", "here"), ("from_tower", "there"), ("home_tower", "home")):
        rows = _with_place(rows, sites, tower, name)
    leg = F.when(F.col("from_tower") == F.col("cell_tower_id"), 0.0).otherwise(distance_km(F.col("there"), F.col("here")))
    return rows.groupBy("msisdn", "date").agg(F.sum(F.col("n") * leg).alias("distance_km"),
                                              F.max(distance_km(F.col("home"), F.col("here"))).alias("from_home_km"))


def impossible_travel(pings: DataFrame, sites: DataFrame, shortest_km: float = SHORTEST_KM, fastest_kmh: float = FASTEST_KMH) -> DataFrame:
    """Moves of a handset over more than ``shortest_km`` that would need more than ``fastest_kmh``.

    They point to cloned SIMs and mistaken numbers. With no time between two pings any such distance is too far.
    """
    seen = pings.join(placed(sites).select("cell_tower_id"), "cell_tower_id", "left_semi").select("msisdn", "datetime", "cell_tower_id").distinct()
    moves = (with_previous(seen).where(F.col("before.cell_tower_id") != F.col("cell_tower_id"))
             .select("msisdn", F.col("before.datetime").alias("from_time"), F.col("before.cell_tower_id").alias("from_tower"),
                     F.col("datetime").alias("to_time"), F.col("cell_tower_id").alias("to_tower")))
    both = _with_place(_with_place(moves, sites, "from_tower", "there"), sites, "to_tower", "here")
    hours = (F.unix_micros("to_time") - F.unix_micros("from_time")) / 3.6e9
    far = both.withColumn("distance_km", distance_km(F.col("there"), F.col("here")))
    return (far.where(F.col("distance_km") > F.greatest(F.lit(float(shortest_km)), fastest_kmh * hours))
            .select("msisdn", "from_time", "from_tower", "to_time", "to_tower", "distance_km"))


def _cell(side: Column, *moved: Column) -> Column:
    """The cube of side ``side`` that holds a point of the unit sphere, moved by so many cubes."""
    return F.struct(*((F.floor((F.col(axis) + 1) / side) + move).alias(axis) for axis, move in zip("xyz", moved, strict=True)))


def tower_neighbours(towers: DataFrame, sites: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` nearest other towers of each placed tower, by distance in whole metres, ties to the smaller tower.

    Towers are searched in cubes laid over the globe. Each tower uses the smallest cube around it that holds ``count``
    others: these lie within its diagonal, so the nearest ones are in that cube or within two cubes of it. A cube serves
    only towers whose own next smaller cube is nearly empty, so however uneven the network, few pairs are formed.
    Of towers on one mast, only the first ``count + 1`` can be anybody's neighbours.

    Masts times levels and masts times cubes are far more rows than Spark's size estimates tell, so these joins are merged
    and spread over tasks; otherwise Spark would broadcast one side through the driver and search in a single task.
    """
    listed = placed(sites).join(towers.select("cell_tower_id"), "cell_tower_id", "left_semi").distinct()
    north, east = F.radians("latitude"), F.radians("longitude")
    masts = (listed.withColumn("_turn", F.row_number().over(Window.partitionBy("latitude", "longitude").orderBy("cell_tower_id")))
             .where(F.col("_turn") <= count + 1).groupBy("latitude", "longitude").agg(F.collect_list("cell_tower_id").alias("towers"))
             .withColumns({"x": F.cos(north) * F.cos(east), "y": F.cos(north) * F.sin(east), "z": F.sin(north)}))
    side = F.pow(F.lit(2.0), 2 - F.col("level"))
    still = [F.lit(0)] * 3
    every = (masts.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(CELL_LEVELS - 1))))
             .select("level", _cell(side, *still).alias("cell"), "latitude", "longitude", "x", "y", "z", "towers"))
    full = every.groupBy("level", "cell").agg(F.sum(F.size("towers")).alias("n")).where((F.col("n") > count) | (F.col("level") == 0))
    chosen = (every.join(full.hint("merge"), ["level", "cell"], "left_semi").groupBy("latitude", "longitude")
              .agg(F.max("level").alias("level"), F.first("x").alias("x"), F.first("y").alias("y"), F.first("z").alias("z")))
    for axis in "xyz":
        chosen = chosen.withColumn(f"_{axis}", F.explode(F.sequence(F.lit(-2), F.lit(2))))
    place = F.struct("latitude", "longitude")
    searched = chosen.select("level", _cell(side, F.col("_x"), F.col("_y"), F.col("_z")).alias("cell"), place.alias("here"))
    metres = F.round(distance_km(F.col("here"), F.col("there")) * 1000).cast("long")
    # The cube's diagonal along the ground; one metre more makes up for rounding.
    reach = F.ceil(2000 * EARTH_KM * F.asin(F.least(side * 3**0.5 / 2, F.lit(1.0)))) + 1
    held = spread(every.select("level", "cell", place.alias("there"), "towers"), "level", "cell")
    near = (spread(searched, "level", "cell").join(held.hint("merge"), ["level", "cell"])
            .select("here", "towers", metres.alias("distance_m"), reach.alias("_reach")).where(F.col("distance_m") <= F.col("_reach"))
            .select("here", "distance_m", F.explode("towers").alias("neighbour")))
    order = Window.partitionBy("here").orderBy("distance_m", "neighbour")
    nearest = near.withColumn("_turn", F.row_number().over(order)).where(F.col("_turn") <= count + 1)
    pairs = (listed.select("cell_tower_id", place.alias("here")).join(nearest, "here").where(F.col("cell_tower_id") != F.col("neighbour")))
    turn = F.row_number().over(Window.partitionBy("cell_tower_id").orderBy("distance_m", "neighbour"))
    return pairs.select("cell_tower_id", turn.alias("position"), "neighbour", "distance_m").where(F.col("position") <= count)
