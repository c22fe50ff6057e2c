"""Hard negatives: rows of another label that are nearly as close to an anchor as a positive is.

Nearness is the inner product of integer vectors, so scores are exact. Rows are searched by Fagin's threshold
algorithm. Every block of rows has a list per dimension, sorted by that component. An anchor reads each list from the
end that its component's sign favours, scores every row that it meets for the first time on the whole vector, and keeps
the best of each window of scores. No row that it has not met can score more than the anchor does with the components
that it read last. Once this threshold is strictly below the k-th score of every window, or the window's floor, the search
ends; as long as it could be equal, a row with a smaller key might still follow.

The search runs twice over all pairs of an anchor block and a row block, each pair a task: first one open window for the
nearest rows of the anchor's own label, the positives, then a window below each positive's score for other labels.

Defined results: rows without a label, or whose vector is null, of another length than most, or holds a null, take
no part; of rows that are equal in key one counts, that with the smallest label and then vector; an anchor without positives has no row.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow.llm.batches import written
from cellflow.llm.vectors import matrix

BLOCK_ROWS = 8_000
ANCHOR_ROWS = 8_000
FIRST_DEPTH = 8
FOUND = pa.schema([("anchor_id", pa.int64()), ("window", pa.int64()), ("other_id", pa.int64()), ("score", pa.int64())])
#: Below this, sums of products are exact in doubles, which multiply far faster than integers.
EXACT = 1 << 53


class SortedLists:
    """A block of rows with a list of its rows for each dimension, by falling component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.whole = ids[order], labels[order], vectors[order]
        largest = int(np.abs(vectors).max(initial=0))
        self.kind = float if largest * largest * vectors.shape[1] < EXACT else object
        self.vectors = self.whole.astype(self.kind)
        rising = np.argsort(self.whole, axis=0, kind="stable").T
        self.lists = np.stack([rising[:, ::-1], rising])  # from the largest component, from the smallest

    def search(self, anchor: np.ndarray, allowed: np.ndarray, lows: list[float], highs: list[float], k: int) -> list[tuple[int, int, int]]:
        """The first k allowed rows of each window, low <= score <= high: window, row and score.

        Higher scores come first, ties by smaller id.
        """
        n, dimensions = self.whole.shape
        anchor, axes = anchor.astype(self.kind), np.arange(dimensions)
        lists = self.lists[(anchor < 0).astype(int), axes]
        met = ~allowed
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, step = 0, FIRST_DEPTH
        while True:
            new = np.zeros(n, bool)
            new[lists[:, depth:depth + step]] = True
            new = np.flatnonzero(new & ~met)
            met[new] = True
            own = (self.vectors[new] @ anchor).astype(np.int64)
            useful = own >= min(lows)
            rows, scores = np.concatenate([rows, new[useful]]), np.concatenate([scores, own[useful]])
            depth, step = min(depth + step, n), 2 * step
            order = np.lexsort((rows, -scores))  # rows are in order of their ids
            rows, scores = rows[order], scores[order]
            starts = np.searchsorted(-scores, [-high for high in highs], side="left")
            ends = np.searchsorted(-scores, [-low for low in lows], side="right")
            threshold = int((self.vectors[lists[:, depth - 1], axes] * anchor).sum())
            if met.all() or all(threshold < (scores[start + k - 1] if end - start >= k else low)
                                for start, end, low in zip(starts, ends, lows, strict=True)):
                break  # every row is met at the latest when the lists end
        return [(window, int(rows[at]), int(scores[at])) for window, (start, end) in enumerate(zip(starts, ends, strict=True)) for at in range(start, min(end, start + k))]


def _best(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The first k rows of each anchor's windows over all blocks: anchor_id, window, other_id, score and rank.

    `anchors` have id, label, vector and windows (window, low, high).
    """
    spread = lambda table, size: max(1, math.ceil(table.count() / size))
    blocks, parts = spread(rows, BLOCK_ROWS), spread(anchors, ANCHOR_ROWS)
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("block", deal(blocks)).withColumn("part", every(parts))
    right = (anchors.select("id", "label", "vector", "windows", deal(parts)).toDF("anchor", "anchor_label", "anchor_vector", "windows", "part")
             .withColumn("block", every(blocks)))

    def search(own: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and asking.num_rows:
            lists = SortedLists(own["id"].to_numpy(), own["label"].to_numpy(), matrix(own["vector"]))
            for anchor, label, vector, windows in zip(asking["anchor"].to_pylist(), asking["anchor_label"].to_pylist(), matrix(asking["anchor_vector"]),
                                                      asking["windows"].to_pylist(), strict=True):
                allowed = ((lists.labels == label) == same_label) & (lists.ids != anchor)
                best = lists.search(vector, allowed, [w["low"] for w in windows], [w["high"] for w in windows], k)
                found += [(anchor, windows[window]["window"], int(lists.ids[row]), score) for window, row, score in best]
        columns = zip(*found, strict=True) if found else ((),) * len(FOUND)
        return pa.Table.from_arrays([pa.array(values, field.type) for values, field in zip(columns, FOUND, strict=True)], schema=FOUND)

    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(
        search, "anchor_id long, window long, other_id long, score long")
    return found.selectExpr("*", "row_number() over (partition by anchor_id, window order by score desc, other_id) as rank").where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100,
         key: str = "vec_id", label: str = "label", column: str = "vector") -> DataFrame:
    """The hardest negatives of each anchor and positive, among scores from `least` to `most` percent of the positive's.

    `column` holds integer vectors of one length. Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    rows = (vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull())
            .select(F.col(key).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), F.col(column).alias("vector"),
                                                                   anchors.alias("asks")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    rows = written(rows, "labelled-vectors")
    asking = rows.where("asks").drop("asks")
    rows = rows.drop("asks")
    window = lambda name, low, high: F.struct(name.cast("long").alias("window"), low.cast("long").alias("low"), high.cast("long").alias("high"))
    widest = F.array(window(F.lit(0), F.lit(-(1 << 62)), F.lit(1 << 62)))
    near = written(_best(rows, asking.withColumn("windows", widest), positives, True)
                   .select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # least * positive <= 100 * negative <= most * positive, in whole numbers
    low, high = F.expr(f"-((-{least} * positive_score - pmod(-{least} * positive_score, 100)) div 100)"), F.expr(
        f"({most} * positive_score - pmod({most} * positive_score, 100)) div 100")
    windows = (near.withColumns({"low": low, "high": high}).where("low <= high").groupBy(F.col("anchor_id").alias("id"))
               .agg(F.collect_list(window(F.col("positive_id"), F.col("low"), F.col("high"))).alias("windows")))
    found = _best(rows, asking.join(windows, "id"), negatives, False)
    return (found.withColumnRenamed("window", "positive_id").join(near, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
