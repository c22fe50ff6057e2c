"""Near-duplicate documents by ProbMinHash over weighted word shingles.

The shingles of a document are its runs of five words, weighted by 1 + ln(how often they occur). Each
shingle is a Poisson process whose rate is its weight; its arrivals go to random registers, every register
keeps the shingle that came first, and a process ends once it is later than all registers. Two documents
then agree in a register with a chance equal to their probability Jaccard similarity.

Equal texts are put together first. Registers are hashed in bands, alone and by twos. Each text is compared with the most
central text that it shares most buckets with, and verified links are joined to classes. Buckets that still hold several
classes are then searched whole: pairs of blocks of their texts' shingles, each in one task. There a product of two
matrices gives what every two texts have in common, which bounds their similarity from above; pairs that can reach the
limit are verified until their classes are one. So a task returns fewer links than it has texts, and no link
between different classes is lost.

Words are as in `decontaminate`. Defined results: texts of fewer than five words have one shingle; texts
without words, null ones too, are equal to each other; a key that stands for several texts may join their classes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from cellflow.llm.batches import map_texts, texts_of, written
from cellflow.llm.decontaminate import words_of

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
REGISTERS = BANDS * ROWS
#: Texts of a bucket, and bytes of their shingles, that are compared with as many others at once.
BLOCK_TEXTS, BLOCK_BYTES = 500, 4 << 20
#: Shingles whose weights stand in one matrix.
COLUMNS = 4096


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of all texts, in order of the texts: number of the text, hash (44 bits), and weight."""
    lengths = np.array([*map(len, texts)], np.int64)
    words = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(texts)), np.uint64, int(lengths.sum()))
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), lengths)
    place = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rolled = np.zeros(len(words), np.uint64)
    for k in range(min(WORDS, len(words))):  # the shingle ends at its word
        rolled[k:] += _mix(words[:len(words) - k] + np.uint64(k)) * (place[k:] >= k)
    full = (place >= WORDS - 1) | (place == np.repeat(lengths, lengths) - 1) & (place < WORDS - 1)
    found, counts = np.unique(owner[full] << np.uint64(44) | _mix(rolled[full]) >> np.uint64(20), return_counts=True)
    return (found >> np.uint64(44)).astype(np.int64), found & np.uint64((1 << 44) - 1), 1 + np.log(counts)


def signatures(n: int, owner: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """ProbMinHash registers of n texts (rows): in each the hash of the shingle that arrived first."""
    first = np.full(n * REGISTERS, np.inf)
    kept = np.zeros(n * REGISTERS, np.uint64)
    seeds, time, turn = _mix(hashes), np.zeros(len(hashes)), 0
    while len(owner):
        turn += 1
        draw = _mix(seeds + np.uint64(turn * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((draw >> np.uint64(20)) + np.uint64(1)).astype(float) / (1 << 44)) / weights
        place = owner * REGISTERS + (draw & np.uint64(0xFFFFF)).astype(np.int64) % REGISTERS
        np.minimum.at(first, place, time)
        won = first[place] == time
        kept[place[won]] = hashes[won]
        going = time < first.reshape(n, REGISTERS).max(axis=1)[owner]
        owner, hashes, weights, seeds, time = (x[going] for x in (owner, hashes, weights, seeds, time))
    return kept.reshape(n, REGISTERS)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Probability Jaccard similarity of two weighted sets, given as sorted hashes and weights."""
    both, at_a, at_b = np.intersect1d(*(x[0] for x in (a, b)), assume_unique=True, return_indices=True)
    if not len(both):
        return 0.0
    x, y = a[1][at_a], b[1][at_b]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    # Each shared shingle: the others' weights relative to its own, by whichever document gives more.
    only_a, only_b = a[1].sum() - x.sum(), b[1].sum() - y.sum()
    more_a = np.cumsum(x[::-1])[::-1] + only_a
    more_b = np.cumsum(y) - y + only_b
    return float((1 / (more_a / x + more_b / y)).sum())


def classes(links: DataFrame) -> DataFrame:
    """The smallest member (`root`) of the linked class of each `node`, from links (a, b).

    Repeatedly links the neighbours of a node to the smallest of them, until every node is linked to its root only.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = written(links, "links"), None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        links = written(small.select("link.*").where("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _sets(hashes: pa.Array, weights: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(np.frombuffer(x, "<u8"), np.frombuffer(y, "<f8")) for x, y in zip(hashes.to_pylist(), weights.to_pylist(), strict=True)]


def _verified(pairs: DataFrame, shingled: DataFrame) -> DataFrame:
    """Those pairs (a, b) that are similar enough."""
    of = lambda name: shingled.select("node", "hashes", "weights").toDF(name, f"hashes_{name}", f"weights_{name}")

    def compare(part: pa.RecordBatch) -> dict[str, object]:
        sets = [_sets(part.column(f"hashes_{name}"), part.column(f"weights_{name}")) for name in "ab"]
        return {"a": part.column("a"), "b": part.column("b"), "alike": np.array([similarity(x, y) >= SIMILARITY for x, y in zip(*sets, strict=True)], bool)}

    kind = dict(pairs.dtypes)["a"]
    return map_texts(pairs.join(of("a"), "a").join(of("b"), "b"), "hashes_a", compare, f"a {kind}, b {kind}, alike boolean").where("alike").select("a", "b")


def links_of(sets: list[tuple[np.ndarray, np.ndarray]], roots: list[object], blocks: np.ndarray, crossing: bool) -> list[tuple[int, int]]:
    """Links between similar sets that join all their classes which can be joined; between two blocks only if `crossing`."""
    n = len(sets)
    total = np.array([weights.sum() for _, weights in sets])
    _, column, times = np.unique(np.concatenate([hashes for hashes, _ in sets]), return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
    row, weight = np.repeat(np.arange(n), [len(hashes) for hashes, _ in sets]), np.concatenate([weights for _, weights in sets])
    order = np.argsort(column, kind="stable")
    bounds = np.searchsorted(column[order], np.arange(0, column.max(initial=-1) + COLUMNS + 1, COLUMNS))
    common = np.zeros((n, n))
    for start, end in pairwise(bounds):
        own = order[start:end]
        part = np.zeros((n, COLUMNS))
        part[row[own], column[own] % COLUMNS] = weight[own]
        common += part @ (part > 0).T
    with np.errstate(invalid="ignore", divide="ignore"):
        u, v = 1 - common / total[:, None], 1 - common.T / total[None, :]
        most = np.where(common > 0, (1 - u) * (1 - v) / np.maximum(1 - u * v, 1e-300), 0)
    numbers = {root: k for k, root in enumerate(dict.fromkeys(roots))}
    parent, of = [*range(len(numbers))], np.array([numbers[root] for root in roots])

    def find_root(k: int) -> int:
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    open_pairs = np.triu((most >= SIMILARITY - 1e-9) & (of[:, None] != of[None, :]) & ((blocks[:, None] != blocks[None, :]) == crossing), 1)
    links = []
    for x, y in np.argwhere(open_pairs | open_pairs.T & ~np.tri(n, dtype=bool)).tolist():
        p, q = find_root(of[x]), find_root(of[y])
        if p != q and similarity(sets[x], sets[y]) >= SIMILARITY:
            parent[q] = p
            links.append((x, y))
    return links


def _runs(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.Table]:
    """Rows that follow each other and are equal in the named number columns."""
    held, last = [], None
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy() for name in names])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, end in pairwise([0, *cuts.tolist(), batch.num_rows] if batch.num_rows else []):
            if held and (keys[:, start] != last).any():
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[:, start]
    if held:
        yield pa.Table.from_batches(held)


def _across(members: DataFrame, roots: DataFrame, shingled: DataFrame) -> DataFrame:
    """Links (a, b) between similar nodes that share a bucket but no class, enough to join their classes."""
    kind = dict(members.dtypes)["node"]
    sizes = shingled.select("node", F.octet_length("hashes").alias("size")).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    members = members.select("node", "bucket").join(sizes, "node")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("size") / BLOCK_BYTES)).cast("int")
    mixed = members.groupBy("bucket").agg(blocks.alias("blocks"), F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most")
    dealt = (members.select("node", "bucket", "root").distinct().join(mixed.select("bucket", "blocks"), "bucket").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    task = ["bucket", "i", "j"]
    rows = (dealt.select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node", "root")
            .join(shingled, "node").repartition(*task).sortWithinPartitions(*task))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, task):
            node = table["node"].to_pylist()
            links = links_of(_sets(table["hashes"], table["weights"]), table["root"].to_pylist(), table["block"].to_numpy(), table["i"][0] != table["j"][0])
            if links:
                yield pa.RecordBatch.from_pydict({"a": [node[x] for x, _ in links], "b": [node[y] for _, y in links]})

    return rows.mapInArrow(run, f"a {kind}, b {kind}")


def find(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document: the key and `class_id`, the smallest key among its near-duplicates and itself."""
    kind = dict(docs.dtypes)[key]
    docs = docs.select(key, "text")

    def sign(part: pa.RecordBatch) -> dict[str, object]:
        words = [*map(words_of, texts_of(part))]
        kept = signatures(len(words), *shingles(words)).reshape(-1, BANDS, ROWS)
        band = np.zeros(kept.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for row in range(ROWS):
            band = _mix(band + kept[:, :, row])
        buckets = np.concatenate([band, _mix(band + np.uint64(3) * np.roll(band, 1, axis=1))], axis=1).astype(np.int64)
        return {key: part.column(key), "digest": pa.array([xxh3_128_digest(b" ".join(own)) for own in words], pa.binary()),
                "buckets": pa.ListArray.from_arrays(pa.array(np.arange(len(words) + 1, dtype=np.int32) * 2 * BANDS), pa.array(buckets.ravel()))}

    signed = written(map_texts(docs, "text", sign, f"{key} {kind}, digest binary, buckets array<long>"), "signatures")
    groups = written(signed.groupBy("digest").agg(F.min(key).alias("node"), F.first("buckets").alias("buckets")), "distinct-texts")
    members = groups.select("node", F.posexplode("buckets").alias("place", "bucket"))
    full = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = written(members.join(full, "bucket"), "buckets")

    def cut(part: pa.RecordBatch) -> dict[str, object]:
        words = [*map(words_of, texts_of(part))]
        owner, hashes, weights = shingles(words)
        ends = np.searchsorted(owner, np.arange(len(words) + 1))
        packed = lambda values: pa.array([values[start:end].tobytes() for start, end in pairwise(ends)], pa.binary())
        return {"node": part.column(key), "digest": pa.array([xxh3_128_digest(b" ".join(own)) for own in words], pa.binary()),
                "hashes": packed(hashes.astype("<u8")), "weights": packed(weights.astype("<f8"))}

    compared = docs.join(members.select(F.col("node").alias(key)).distinct(), key, "left_semi")
    shingled = written(map_texts(compared, "text", cut, f"node {kind}, digest binary, hashes binary, weights binary")
                       .dropDuplicates(["node", "digest"]).drop("digest"), "shingles")
    central = members.groupBy("node").agg(F.sum("n").alias("weight"))
    hubs = (members.join(central, "node").groupBy("bucket").agg(F.max(F.struct("weight", -F.col("node"), "node")).alias("hub"))
            .select("bucket", F.col("hub.node").alias("hub")))
    best = (members.join(hubs, "bucket").where("node <> hub").groupBy("node", "hub").agg(F.count("*").alias("shared"))
            .groupBy("node").agg(F.max(F.struct("shared", "hub")).alias("best")).select(F.col("node").alias("a"), F.col("best.hub").alias("b")))
    roots = classes(_verified(best, shingled))
    # Texts that share a bucket of two bands also share those of each band.
    single = members.where(F.col("place") < BANDS)
    roots = classes(roots.toDF("a", "b").union(_across(single, roots, shingled)))
    groups = groups.join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("class_id"))
    return signed.select(key, "digest").join(groups, "digest").select(key, "class_id")


def one_of_each(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents, with all their columns, that have the smallest key of their class; those without a key stay.

    Of rows that are equal in key, that with the smallest hash of its text stays.
    """
    first = find(docs.where(F.col(key).isNotNull()), key).where(F.col(key) == F.col("class_id")).select(key).distinct()
    ranked = docs.join(first, key, "left_semi").withColumn("_place", F.row_number().over(Window.partitionBy(key).orderBy(F.xxhash64("text"))))
    return ranked.where("_place = 1").drop("_place").unionByName(docs.where(F.col(key).isNull()))
