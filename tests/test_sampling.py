"""Laws of dense indexes, uniform and weighted picks, and hash samples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellflow.functions.draws import md5_uniform
from cellflow.operators import sampling
from cellflow.sources.tables import read_table


def test_draw_check_value(spark):
    assert spark.range(1).select(md5_uniform(41, F.col("id"))).first()[0] == 0.7363087849059715


def test_dense_index_is_a_permutation_in_key_order(spark, odd):
    m = read_table(spark, odd, "msisdns")
    out = sorted(sampling.dense_index(m, "msisdn").collect(), key=lambda r: r.idx)
    assert [r.idx for r in out] == list(range(m.count()))
    keys = [r.msisdn for r in out]
    assert keys == sorted(keys)


def test_dense_index_does_not_depend_on_partitioning(spark, odd):
    m = read_table(spark, odd, "msisdns")
    one = sorted(tuple(r) for r in sampling.dense_index(m.coalesce(1), "msisdn").collect())
    seven = sorted(tuple(r) for r in sampling.dense_index(m.repartition(7), "msisdn").collect())
    assert one == seven


def test_dense_index_expands_a_hot_key_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(sampling, "PIECE_ROWS", 3)
    rows = [(1,)] * 10 + [(None,)] * 2 + [(5,)]
    df = spark.createDataFrame(rows, "k bigint")
    out = sorted(sampling.dense_index(df, "k").collect(), key=lambda r: r.idx)
    assert [r.idx for r in out] == list(range(13))
    assert [r.k for r in out] == [None] * 2 + [1] * 10 + [5]


def test_uniform_pick_repeats_act_as_weights(spark):
    dim = spark.createDataFrame([(7,), (7,), (7,), (9,)], "k bigint")
    idx = sampling.dense_index(dim, "k")
    picks = sampling.uniform_pick(sampling.draw_ids(spark, 4000), idx, 4, 44, "k")
    counts = {r.k: r["count"] for r in picks.groupBy("k").count().collect()}
    assert set(counts) == {7, 9}
    assert sum(counts.values()) == 4000
    assert 0.70 < counts[7] / 4000 < 0.80


def _towers(spark):
    # Made-up towers: a NULL weight and a zero weight give empty slices.
    return spark.createDataFrame(
        [(3, 0.5), (1, 1.25), (2, None), (4, 0.0), (5, 2.0)], "cell_tower_id bigint, weight double"
    )


def test_weight_bounds_tile_the_total(spark):
    bounds, total = sampling.weight_bounds(_towers(spark), "cell_tower_id")
    got = [(r.cell_tower_id, r.weight, r._w_lower, r._w_upper) for r in bounds.orderBy("cell_tower_id").collect()]
    assert total == 3.75
    assert got == [(1, 1.25, 0.0, 1.25), (2, None, 1.25, 1.25), (3, 0.5, 1.25, 1.75),
                   (4, 0.0, 1.75, 1.75), (5, 2.0, 1.75, 3.75)]


@pytest.mark.parametrize("weights", [[1.0, -0.5], [0.0, 0.0], [None, None]])
def test_weight_bounds_reject_bad_weights(spark, weights):
    df = spark.createDataFrame(list(enumerate(weights)), "cell_tower_id bigint, weight double")
    with pytest.raises(sampling.WeightError):
        sampling.weight_bounds(df, "cell_tower_id")


def test_weighted_join_matches_slices_and_misses(spark):
    bounds, total = sampling.weight_bounds(_towers(spark), "cell_tower_id")
    draws = spark.createDataFrame(
        [(0, None), (1, -0.1), (2, 3.75), (3, 0.0), (4, 1.25), (5, 3.7499), (6, 1.7499)], "id bigint, _rnd double"
    )
    got = {r.id: r.cell_tower_id for r in sampling.weighted_join(draws, bounds, ["cell_tower_id"], total).collect()}
    assert got == {0: None, 1: None, 2: None, 3: 1, 4: 3, 5: 5, 6: 3}


def test_weighted_join_rejects_clashing_columns(spark):
    bounds, total = sampling.weight_bounds(_towers(spark), "cell_tower_id")
    draws = spark.createDataFrame([(0, 1, 0.5)], "id bigint, cell_tower_id bigint, _rnd double")
    with pytest.raises(ValueError):
        sampling.weighted_join(draws, bounds, ["cell_tower_id"], total)


def test_weighted_sample_counts(spark, odd):
    towers = read_table(spark, odd, "towers")
    counts = sampling.weighted_sample_counts(towers, 20000)
    assert counts.agg(F.sum("draws")).first()[0] == 20000
    empty = towers.where(F.coalesce(F.col("weight"), F.lit(0.0)) == 0).select("cell_tower_id")
    assert counts.join(empty, "cell_tower_id").count() == 0


def test_hash_sample_laws(spark, odd):
    pings = read_table(spark, odd, "pings")
    assert sampling.hash_sample(pings, "ping_id", 1.0).count() == pings.count()
    small = sampling.hash_sample(pings, "ping_id", 0.2)
    large = sampling.hash_sample(pings, "ping_id", 0.5)
    assert small.exceptAll(large).count() == 0
    kept = small.groupBy("ping_id").count()
    whole = pings.groupBy("ping_id").count()
    assert kept.exceptAll(whole.join(kept.select("ping_id"), "ping_id")).count() == 0
