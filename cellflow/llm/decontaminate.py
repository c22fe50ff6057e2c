"""Find and remove passages of benchmark texts in training documents.

Words are runs of digits, letters a to z after lower-casing A to Z, and characters beyond ASCII. Each
benchmark item gives its windows of ten consecutive words; an item of fewer words is one window. The
windows' hashes are broadcast, documents are scanned in batches against them, and each hash hit is
verified word by word. Benchmarks beyond MAX_BROADCAST_BYTES are scanned in several blocks, one after
the other. At most BLOCKS_AT_ONCE of them are broadcast at the same time: then what was found is written, and
their memory is freed. Each distinct text is sent once, with the ids of all items that hold it.

Defined results: a null text has no words and no hits; items without words never occur; repeated items
count once by their id, and an item without an id marks words but is not listed. Documents keep columns of
their own whatever their names.
"""

from __future__ import annotations

from functools import cached_property
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.llm.batches import map_texts, texts_of, with_texts, written

WINDOW = 10
MAX_BROADCAST_BYTES = 4 << 20
BLOCKS_AT_ONCE = 16
HITS = "array<struct<start:int,end:int>>"
#: Each byte's lower-case form, or a space where it is in no word.
WORD_BYTES = bytes(b if chr(b).isalnum() or b >= 0x80 else 32 for b in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class WindowIndex:
    """The windows of some benchmark texts, given with their items' ids; each worker builds the index once."""

    def __init__(self, items: list[tuple[list[str], str]], window: int) -> None:
        self.items, self.window = items, window

    def __getstate__(self) -> dict[str, object]:
        return {"items": self.items, "window": self.window}

    @cached_property
    def _built(self) -> tuple[dict[bytes, int], dict[int, tuple[np.ndarray, dict[bytes, set]]]]:
        vocabulary: dict[bytes, int] = {}
        windows: dict[int, dict[bytes, set]] = {}
        for turn, (_, text) in enumerate(self.items):
            ids = np.array([vocabulary.setdefault(word, len(vocabulary) + 1) for word in words_of(text)], np.int64)
            size = min(self.window, len(ids))
            for start in range(len(ids) - size + 1 if size else 0):
                windows.setdefault(size, {}).setdefault(ids[start:start + size].tobytes(), set()).add(turn)
        hashed = {size: (np.unique(self._hash(np.frombuffer(b"".join(own), np.int64).reshape(-1, size).T)), own)
                  for size, own in windows.items()}
        return vocabulary, hashed

    @staticmethod
    def _hash(columns: np.ndarray) -> np.ndarray:
        """A hash of each window; columns holds the first words of all windows, then the second ones, and so on."""
        mixed = np.zeros(columns.shape[1], np.uint64)
        for ids in columns:
            mixed = (mixed ^ ids.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed

    def scan(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, list[set]]:
        """Starts and ends of hit windows, counted in words over all texts with one gap after each, and the benchmark texts found in each text."""
        vocabulary, hashed = self._built
        bounds = np.cumsum([len(words) + 1 for words in texts])
        words = chain.from_iterable(chain(words, (None,)) for words in texts)
        ids = np.fromiter(map(vocabulary.get, words, repeat(0)), np.int64, int(bounds[-1]))
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        found: list[set] = [set() for _ in texts]
        starts, ends = [], []
        for size, (hashes, windows) in hashed.items():
            at = np.flatnonzero(unknown[size:] == unknown[:-size]) if len(ids) >= size else np.zeros(0, np.int64)
            mixed = self._hash(np.stack([ids[at + k] for k in range(size)]))
            at = at[hashes[np.minimum(np.searchsorted(hashes, mixed), len(hashes) - 1)] == mixed]
            for start, text in zip(at.tolist(), np.searchsorted(bounds, at, side="right").tolist(), strict=True):
                if items := windows.get(ids[start:start + size].tobytes()):
                    found[text] |= items
                    starts.append(start)
                    ends.append(start + size)
        return np.array(starts, np.int64), np.array(ends, np.int64), found


def _merged(part: pa.RecordBatch, index: WindowIndex, names: list[str]) -> dict[str, object]:
    texts = [words_of(text) for text in texts_of(part)]
    starts, ends, found = index.scan(texts)
    first = np.cumsum([0, *(len(words) + 1 for words in texts)])
    change = np.zeros(first[-1] + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    for offset, before in zip(first.tolist(), part.column(names[1]).to_pylist()):
        for span in before:
            change[offset + span["start"]] += 1
            change[offset + span["end"]] -= 1
    edges = np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    owner = np.searchsorted(first, starts, side="right") - 1
    hits: list[list[dict[str, int]]] = [[] for _ in texts]
    for text, start, end in zip(owner.tolist(), (starts - first[owner]).tolist(), (ends - first[owner]).tolist(), strict=True):
        hits[text].append({"start": start, "end": end})
    items = [sorted({*old, *chain.from_iterable(index.items[turn][0] for turn in new)})
             for old, new in zip(part.column(names[2]).to_pylist(), found, strict=True)]
    return dict(zip(names, (pa.array([*map(len, texts)], pa.int64()),
                            pa.array(hits, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                            pa.array(items, pa.list_(pa.string()))), strict=True))


def _free_names(docs: DataFrame) -> list[str]:
    """Names for the number of words, the hits and the items that no column of the documents has."""
    taken, names = {name.lower() for name in docs.columns}, ["n_words", "hits", "items"]
    while taken & {*names}:
        names = [f"{name}_" for name in names]
    return names


def _scanned(docs: DataFrame, benchmark: DataFrame, item_key: str, window: int) -> DataFrame:
    """The documents with their columns, and those of `_free_names`."""
    texts = (benchmark.where("text is not null").groupBy("text").agg(F.collect_set(F.col(item_key).cast("string")).alias("ids"))
             .select("ids", "text"))
    size = F.octet_length("text") + F.octet_length(F.array_join("ids", ","))
    blocks = 1 + (texts.agg(F.sum(size)).first()[0] or 0) // MAX_BROADCAST_BYTES
    names = _free_names(docs)
    empty = (F.lit(0).cast("long"), F.array().cast(HITS), F.array().cast("array<string>"))
    found, sent = docs.select("*", *(value.alias(name) for value, name in zip(empty, names, strict=True))), []
    for block in range(blocks):
        if len(sent) == BLOCKS_AT_ONCE:
            found = written(found, "benchmark-scan")
            while sent:
                sent.pop().destroy()
        own = texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(WindowIndex([tuple(row) for row in own], window))
        sent.append(shared)

        def convert(part: pa.RecordBatch, shared=shared) -> dict[str, object]:
            return {name: part.column(name) for name in part.schema.names} | _merged(part, shared.value, names)

        found = map_texts(found, "text", convert, found.schema)
    return found


def scan(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", item_key: str = "item_id", window: int = WINDOW) -> DataFrame:
    """One row per document: the key, `n_words`, `hits` (spans of hit words, end exclusive) and `items` (ids as text)."""
    found = _scanned(docs.select(key, "text"), benchmark, item_key, window).drop("text")
    return found.toDF(key, "n_words", "hits", "items")


def without_hits(text: str, hits: list[tuple[int, int]]) -> str:
    """The text without its hit words and what stands between them; spans as `scan` gives them."""
    data = text.encode("utf-8", "surrogatepass")
    masked = data.translate(WORD_BYTES)
    places, at = [], 0
    for word in masked.split():
        at = masked.index(word, at)
        places.append((at, at + len(word)))
        at += len(word)
    kept, at = [], 0
    for start, end in hits:
        kept.append(data[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


def remove(docs: DataFrame, benchmark: DataFrame, item_key: str = "item_id", window: int = WINDOW) -> DataFrame:
    """The documents, with all their columns, without the passages of benchmark items; a null text stays null."""
    hits_name = _free_names(docs)[1]

    def convert(part: pa.RecordBatch) -> list[str | None]:
        return [without_hits(text, [(span["start"], span["end"]) for span in hits]) if hits else text
                for text, hits in zip(part.column("text").to_pylist(), part.column(hits_name).to_pylist(), strict=True)]

    return with_texts(docs, convert, _scanned(docs, benchmark, item_key, window))
