"""Sampling from reference lists: dense indexes, uniform picks, weight slices, weighted joins.

Draws come from the MD5 hash of a seed and the row id (see ``functions.draws``), so a sample
is the same however the data is partitioned and can be recomputed anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.functions.draws import md5_uniform, md5_uniform_text
from cellflow.functions.prefix import exclusive_running_sum

# Rows emitted per generator step when a key's repeats are expanded into indexes.
PIECE_ROWS = 1 << 20
# Decimal places that exact sums of weights may need, the fewest that fit all weights are taken.
WEIGHT_SCALES = (3, 9, 15, 21, 27)


class WeightError(ValueError):
    """Weights are negative, sum to zero, or have too many digits for an exact sum."""


def dense_index(dim: DataFrame, key: str, idx_col: str = "idx") -> DataFrame:
    """``key`` and ``idx`` with idx exactly 0..n-1 in ascending key order (NULLs first).

    n counts every row, repeats included; equal keys take consecutive indexes. Rows sharing a
    key are identical in the output, so the dimension is first reduced to one row per key
    with its multiplicity, the multiplicities are prefix-summed in key order, and each key is
    expanded back into its run of indexes in pieces of bounded size, so even a key that holds
    a third of all rows never lands whole in one task.
    """
    counts = dim.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    starts = exclusive_running_sum(counts, [key], F.col("_n"), "_start")
    pieces = starts.select(
        key, "_start", "_n",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / PIECE_ROWS).cast("long"))).alias("_p"),
    )
    pieces = pieces.repartition("_start", "_p")  # the pieces of a hot key go to different tasks
    lo = F.col("_start") + F.col("_p") * PIECE_ROWS
    hi = F.least(F.col("_start") + F.col("_n"), lo + PIECE_ROWS) - 1
    return pieces.select(key, F.explode(F.sequence(lo, hi)).alias(idx_col))


def draw_ids(spark, n: int, first: int = 0) -> DataFrame:
    """Row ids ``first .. first+n-1`` as column ``id``."""
    return spark.range(first, first + n)


def uniform_index(seed: int, n_rows: int, id_col: str = "id"):
    """Column: floor(u(seed, id) * n_rows), an index drawn uniformly in 0..n_rows-1."""
    return F.floor(md5_uniform(seed, F.col(id_col)) * F.lit(n_rows)).cast("long")


def uniform_pick(facts: DataFrame, indexed_dim: DataFrame, n_rows: int, seed: int, key: str,
                 idx_col: str = "idx", id_col: str = "id") -> DataFrame:
    """``facts`` plus ``key``: each row picks the dimension row at a uniform index.

    Repeated dimension rows act as weights. The draw depends only on (seed, id).
    """
    drawn = facts.withColumn("_pick", uniform_index(seed, n_rows, id_col))
    dim = indexed_dim.select(F.col(idx_col).alias("_pick"), F.col(key))
    return drawn.join(dim, "_pick", "left").drop("_pick")


def weight_bounds(df: DataFrame, key: str, weight_col: str = "weight") -> tuple[DataFrame, float]:
    """Rows with ``_w_lower`` (exclusive running weight) and ``_w_upper``, and the total weight.

    Rows are ordered by ``key``. A NULL weight counts as 0. Sums are exact decimals, so the
    upper bound of one row equals the lower bound of the next. Fails on a negative weight, on
    a zero total, and on weights with more digits than an exact decimal sum holds.
    """
    given = F.col(weight_col).cast("double")
    # A weight that is too large for a scale has no value there, so that scale changes it.
    changed = [F.count_if(given.isNotNull() & ~F.coalesce(given.try_cast(f"decimal(38,{scale})").cast("double") == given, F.lit(False))).alias(f"s{scale}")
               for scale in WEIGHT_SCALES]
    checks = df.agg(*changed).first()
    scale = next((scale for scale in WEIGHT_SCALES if not checks[f"s{scale}"]), None)
    if scale is None:
        raise WeightError(f"weights in {weight_col!r} span too many digits for an exact sum")
    w = F.coalesce(given.cast(f"decimal(38,{scale})"), F.lit(0).cast(f"decimal(38,{scale})"))
    stats = df.agg(F.count_if(F.col(weight_col) < 0).alias("neg"), F.sum(w).alias("total")).first()
    if stats["neg"]:
        raise WeightError(f"{stats['neg']} negative weight(s) in {weight_col!r}")
    if stats["total"] is None or stats["total"] == 0:
        raise WeightError(f"weights in {weight_col!r} sum to zero")
    with_lower = exclusive_running_sum(df, [key], w, "_lo_dec")
    out = with_lower.select(
        *df.columns,
        F.col("_lo_dec").cast("double").alias("_w_lower"),
        (F.col("_lo_dec") + w).cast("double").alias("_w_upper"),
    )
    return out, float(stats["total"])


def weighted_join(facts: DataFrame, ref_with_bounds: DataFrame, ref_cols: list[str], total: float,
                  rnd_col: str = "_rnd") -> DataFrame:
    """Each fact matched to the reference row whose ``[_w_lower, _w_upper)`` holds its draw.

    Drops ``rnd_col`` and appends ``ref_cols`` (NULL on a miss). A range condition alone
    plans as a nested-loop join, so both sides are binned on a grid of width total/rows:
    each slice is listed under every bin it touches (at most about twice the reference rows
    in total) and draws join on their bin with the inequalities kept as the join condition.
    """
    clash = [c for c in ref_cols if c in facts.columns and c != rnd_col]
    if clash:
        raise ValueError(f"reference columns already in the facts: {clash}")
    n_ref = max(ref_with_bounds.count(), 1)
    width = float(total) / n_ref
    ref = ref_with_bounds.where(F.col("_w_upper") > F.col("_w_lower")).select(
        *[F.col(c).alias(f"_r_{c}") for c in ref_cols],
        F.col("_w_lower").alias("_lo"), F.col("_w_upper").alias("_hi"),
        F.explode(F.sequence(
            F.floor(F.col("_w_lower") / width).cast("long"),
            F.floor(F.col("_w_upper") / width).cast("long"),
        )).alias("_bin"),
    )
    f = facts.withColumn("_bin", F.floor(F.col(rnd_col) / width).cast("long"))
    cond = (f["_bin"] == ref["_bin"]) & (f[rnd_col] >= ref["_lo"]) & (f[rnd_col] < ref["_hi"])
    j = f.join(ref, cond, "left")
    keep = [c for c in facts.columns if c != rnd_col]
    return j.select(*[f[c] for c in keep], *[F.col(f"_r_{c}").alias(c) for c in ref_cols])


def weighted_pick(facts: DataFrame, ref: DataFrame, key: str, seed: int, weight_col: str = "weight",
                  id_col: str = "id") -> DataFrame:
    """``facts`` plus ``key`` drawn from ``ref`` in proportion to ``weight_col``."""
    bounds, total = weight_bounds(ref.select(key, weight_col), key, weight_col)
    drawn = facts.withColumn("_rnd", md5_uniform(seed, F.col(id_col)) * F.lit(total))
    return weighted_join(drawn, bounds, [key], total)


def weighted_sample_counts(towers: DataFrame, n: int, seed: int = 61, key: str = "cell_tower_id",
                           weight_col: str = "weight") -> DataFrame:
    """Times each row was drawn in ``n`` weighted draws with replacement."""
    spark = towers.sparkSession
    picked = weighted_pick(draw_ids(spark, n), towers, key, seed, weight_col)
    return picked.groupBy(key).agg(F.count(F.lit(1)).alias("draws"))


def hash_sample(df: DataFrame, id_col: str, fraction: float, seed: int = 71) -> DataFrame:
    """Rows whose draw from (seed, id) is below ``fraction``; copies of an id go together."""
    return df.where(md5_uniform_text(seed, F.col(id_col)) < F.lit(float(fraction)))
