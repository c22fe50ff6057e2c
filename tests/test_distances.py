"""Distances between towers on made-up networks, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from cellflow.operators import distances

SITES = "cell_tower_id bigint, latitude double, longitude double"
PINGS = "ping_id string, datetime timestamp, cell_tower_id bigint, msisdn bigint"


def km(a, b):
    (p, q), (r, s) = [map(math.radians, x) for x in (a, b)]
    return 2 * 6371 * math.asin(math.sqrt(min(1, math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))


def nearest(spark, sites):
    rows = [(tower, *place) for tower, place in sites.items()]
    towers = spark.createDataFrame([(tower,) for tower in sites], "cell_tower_id bigint")
    found = distances.tower_neighbours(towers, spark.createDataFrame(rows, SITES)).collect()
    return sorted((row.cell_tower_id, row.position, row.neighbour, row.distance_m) for row in found)


def brute(sites):
    return sorted((a, k, *reversed(pair)) for a, place in sites.items() for k, pair in enumerate(
        sorted((round(km(place, other) * 1000), b) for b, other in sites.items() if b != a)[:6], 1))


def test_neighbours_in_towns_on_masts_and_far_away(spark):
    rng = random.Random(3)
    sites = {k: (round(10 + rng.gauss(0, 0.05), 5), round(179.98 + rng.gauss(0, 0.05), 5)) for k in range(80)}
    sites = {k: (a, b - 360 if b >= 180 else b) for k, (a, b) in sites.items()}  # on both sides of the 180th meridian
    sites |= {100 + k: (-33.0, 18.0) for k in range(12)}  # one mast
    sites |= {200: (-89.9, 5.0), 201: (90.0, 0.0), 202: (89.99, -170.0), 203: (-34.0, -60.0)}  # alone
    assert nearest(spark, sites) == brute(sites)


def test_neighbours_of_few_or_unplaced_towers(spark):
    assert nearest(spark, {1: (0.0, 0.0), 2: (0.0, 180.0), 3: (None, None), 4: (95.0, 0.0)}) == [(1, 1, 2, 20015087), (2, 1, 1, 20015087)]
    assert nearest(spark, {1: (0.0, 0.0), 3: (None, 1.0)}) == []


def test_travel_across_the_meridian_and_without_time(spark):
    at = lambda day, hour: dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)
    sites = spark.createDataFrame([(1, 0.0, 179.9), (2, 0.0, -179.9), (3, 50.0, 10.0), (4, None, None)], SITES)
    # Made-up pings; tower 4 has no place, so its rows are as good as absent.
    rows = [("a", at(1, 1), 1, 7), ("b", at(1, 9), 2, 7), ("b", at(1, 9), 2, 7), ("c", at(1, 10), 4, 7), ("d", at(2, 9), 3, 7), ("e", at(2, 9), 1, 7),
            ("f", at(1, 3), 4, 8), ("g", at(3, 12), 3, 8), ("h", None, 1, 8), ("i", at(1, 1), 1, None)]
    pings = spark.createDataFrame(rows, PINGS)
    found = {(row.msisdn, row.date.day): (row.distance_km, row.from_home_km) for row in distances.subscriber_daily_distance(pings, sites).collect()}
    short, far, back = km((0, 179.9), (0, -179.9)), km((0, 179.9), (50, 10)), km((0, -179.9), (0, 179.9))
    assert found.keys() == {(7, 1), (7, 2), (8, 3)}
    assert found[7, 1] == pytest.approx((short, short))
    assert found[7, 2] == pytest.approx((back + far, far))
    assert found[8, 3] == (0, None)
    [row] = distances.impossible_travel(pings, sites).collect()
    assert (row.from_tower, row.to_tower, row.from_time) == (1, 3, row.to_time)
    assert distances.impossible_travel(pings.limit(0), sites).count() == 0
