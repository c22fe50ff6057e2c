"""Approximate nearest neighbours by largest inner product, over kd-trees of low-dimensional projections.

Vectors get one more component that makes them equally long, so that the largest inner product is the
smallest distance. Stable (Gaussian) projections to eight dimensions keep distances in distribution: the
squared ratio of projected and true distance follows a chi-square law. Each block of vectors has a kd-tree
of its projections. A query visits the tree's leaves by projected distance and verifies their vectors
on the original components. It stops once, by that law, a vector that is nearer than the k-th found so far
would have been met already with the wished probability.

Equal vectors are one entry of the index, with their smallest ids. Queries and index are both dealt in
blocks, and each pair of blocks is one task. Vectors that are null, zero, of another length than most, or
that hold null or non-finite components take no part.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow.llm.batches import written

PROJECTED = 8
LEAF = 64
#: Chance with which a nearer vector must have been met before a search may stop.
CERTAINTY = 0.97
BLOCK_ROWS = 20_000
QUERY_ROWS = 2_000
#: Vectors kept beyond the k nearest until their exact products are known.
SPARE = 20


def chi_square(x: np.ndarray) -> np.ndarray:
    """Distribution function of the chi-square law with PROJECTED (an even number) degrees of freedom."""
    half = np.asarray(x) / 2
    return 1 - np.exp(-half) * sum(half ** k / math.factorial(k) for k in range(PROJECTED // 2))


def leaves_of(points: np.ndarray) -> list[np.ndarray]:
    """Leaves of a kd-tree: rows of the points, split at the median of the widest dimension."""
    open_nodes, leaves = [np.arange(len(points))], []
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        axis = np.ptp(points[rows], axis=0).argmax()
        half = len(rows) // 2
        rows = rows[np.argpartition(points[rows, axis], half)]
        open_nodes += [rows[:half], rows[half:]]
    return leaves


class ProjectedTree:
    """One block of the index: original vectors, their projections in the order of the leaves, and each leaf's box."""

    def __init__(self, vectors: np.ndarray, longest: float, seed: int = 11) -> None:
        self.longest = longest
        self.axes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, PROJECTED))
        rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        points = np.column_stack([vectors, rest]) @ self.axes
        leaves = leaves_of(points)
        self.order = np.concatenate(leaves)
        self.ends = np.cumsum([0, *map(len, leaves)])
        self.vectors = vectors[self.order].astype(np.float32)
        self.low = np.stack([points[rows].min(axis=0) for rows in leaves])
        self.high = np.stack([points[rows].max(axis=0) for rows in leaves])

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the block and inner products of the k nearest vectors found; the query is scaled to the longest length."""
        length = np.sqrt((query ** 2).sum())
        scaled = query * (self.longest / length)
        point = np.append(scaled, 0) @ self.axes
        gaps = (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(axis=1)
        visits = np.argsort(gaps, kind="stable")
        best, rows = np.zeros(0, np.float32), np.zeros(0, np.int64)
        rough, at, step = query.astype(np.float32), 0, 4
        while at < len(visits):
            if len(best) > k:
                distance = max(2 * self.longest * (self.longest - float(best[k - 1]) / length), 1e-12)
                if chi_square(gaps[visits[at]] / distance) >= CERTAINTY:
                    break
            new = np.concatenate([np.arange(self.ends[leaf], self.ends[leaf + 1]) for leaf in visits[at:at + step]])
            scores, rows = np.concatenate([best, self.vectors[new] @ rough]), np.concatenate([rows, new])
            if len(rows) > k + SPARE:
                top = np.argpartition(-scores, k + SPARE)[:k + SPARE]
                scores, rows = scores[top], rows[top]
            order = np.argsort(-scores, kind="stable")
            best, rows = scores[order], rows[order]
            at, step = at + step, 2 * step
        exact = (self.vectors[rows].astype(float) * query).sum(axis=1)  # single precision only chose among them
        top = np.argsort(-exact, kind="stable")[:k]
        return self.order[rows[top]], exact[top]


def _usable(vector: Column, length: int) -> Column:
    return ((F.size(vector) == length) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists(vector, lambda x: x != 0))


def nearest(vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """The k nearest other rows of each row for which `queries` holds: query_id, rank, the key and score."""
    spark = vectors.sparkSession
    vectors = vectors.select(F.col(key).cast("long").alias("id"), F.col(column).alias("vector"), queries.alias("asks")).where("id is not null")
    sizes = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    vectors = vectors.where(_usable(F.col("vector"), sizes["n"] if sizes else 0))
    # As text: equal vectors must have equal keys, and 0.0 equals -0.0.
    digest = F.xxhash64(F.transform("vector", lambda x: x + F.lit(0.0)))
    ranked = vectors.selectExpr("id", "vector").withColumn("digest", digest).selectExpr(
        "id", "vector", "digest", "row_number() over (partition by digest, vector order by id) as place").where(F.col("place") <= k + 1)
    entries = written(ranked.groupBy("digest", "vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    n, longest = entries.agg(F.count("*"), F.sqrt(F.max(norm))).first()
    asking = vectors.where("asks")
    blocks, query_blocks = max(1, math.ceil(n / BLOCK_ROWS)), max(1, math.ceil(asking.count() / QUERY_ROWS))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        tree = ProjectedTree(np.stack(rows["vector"].to_numpy()).astype(float), longest)
        return pd.DataFrame({"block": rows["block"].iloc[:1], "tree": [pickle.dumps((tree, [*map(list, rows["ids"])]))]})

    index = (entries.withColumn("block", F.pmod("digest", F.lit(blocks)).cast("int")).groupBy("block")
             .applyInPandas(build, "block int, tree binary"))
    packed = (asking.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")).groupBy("part")
              .agg(F.collect_list(F.struct("id", "vector")).alias("asking"))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed_tree, asking in zip(batch.column("tree"), batch.column("asking"), strict=True):
                tree, ids = pickle.loads(packed_tree.as_py())
                found = []
                for query in asking.as_py():
                    rows, scores = tree.search(np.array(query["vector"], float), k + 1)
                    near = [(-score, other) for row, score in zip(rows.tolist(), scores.tolist(), strict=True) for other in ids[row] if other != query["id"]]
                    found += [(query["id"], other, -score) for score, other in sorted(near)[:k]]
                columns = zip(*found, strict=True) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                                                 names=["query_id", "id", "score"])

    pairs = packed.join(index, "block").repartition(max(1, min(blocks * query_blocks, 10_000)))
    found = pairs.select("tree", "asking").mapInArrow(search, "query_id long, id long, score double")
    return (found.selectExpr("query_id", "row_number() over (partition by query_id order by score desc, id) as rank", f"id as {key}", "score")
            .where(F.col("rank") <= k))
