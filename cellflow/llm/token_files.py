"""Token ids in word-aligned files: one stream of ids in order of the document keys, packed by Simple-8b.

Every 64-bit word holds a selector in its top four bits and, in the other sixty, as many ids as fit at the
selector's width. An id of more than sixty bits escapes into two words: its low sixty bits, then the rest.
The stream is cut into blocks of BLOCK ids, and a block always starts a new word. So the blocks of a slice
are packed side by side, one word of each at a time, and any range of ids is decoded without what stands
before it.

A file holds the words, the first word of every block, the documents (key and number of ids, as an Arrow
stream) and a fixed footer that tells where each part begins. Documents are shuffled once into key order,
and each task writes its own files. The manifest lists them with the number of ids in all files before.

Defined results: a null text is empty and has only the end id; rows without a key come first; rows that
are equal in key are ordered by a hash of their texts; a table without rows gives no files. A stopped or
repeated task leaves at most a file that the manifest doesn't list.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from cellflow.llm.batches import slices, texts_of

BLOCK = 512
#: Ids after which a task goes on in a new file.
FILE_IDS = 1 << 26
#: Distinct words (about 200 bytes each) whose ids a Python process keeps before it drops the rare ones.
KNOWN_WORDS = 300_000
#: Ids of a word and their width in bits, by selector.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0])
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 60])
ESCAPE, REST = 0, 15
MAGIC = b"IDS8B001"
FOOTER = struct.Struct("<QQQQ8s")  # ids, words, bytes of the documents, ids of a block, MAGIC
#: Words that are decoded at once.
READ_WORDS = 1 << 18


class KnownIds:
    """The ids of strings that were encoded before, by the string's number. ``first`` has number 0 and always stays."""

    def __init__(self, first: str, ids: list[int]) -> None:
        self.numbers, self.ids, self.ends = {first: 0}, array("I", ids), array("q", [0, len(ids)])
        self.uses = np.zeros(1, np.int64)

    def find(self, strings: list[str]) -> np.ndarray:
        """The numbers of the strings, -1 for those that are not known."""
        return np.fromiter(map(self.numbers.get, strings, repeat(-1)), np.int64, len(strings))

    def add(self, strings: list[str], ids: Iterable[int], lengths: np.ndarray) -> None:
        self.numbers.update(zip(strings, range(len(self.numbers), len(self.numbers) + len(strings)), strict=True))
        self.ends.frombytes((len(self.ids) + np.cumsum(lengths)).astype(np.int64).tobytes())
        self.ids.extend(ids)

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered strings in one array, and how many each string has."""
        ends = np.frombuffer(self.ends, np.int64)
        lengths, after = np.diff(ends)[numbers], ends[1:][numbers]
        place = np.repeat(after - np.cumsum(lengths), lengths)
        place += np.arange(len(place))
        return np.frombuffer(self.ids, np.uint32)[place], lengths

    def count(self, numbers: np.ndarray) -> None:
        """Note that these strings were used."""
        uses = np.bincount(numbers, minlength=len(self.numbers))
        uses[:len(self.uses)] += self.uses
        self.uses = uses

    def make_room(self, limit: int) -> None:
        """With more than ``limit`` strings, keep those used repeatedly since room was made last, at most half of ``limit``."""
        if len(self.numbers) <= limit:
            return
        self.uses[0] = np.iinfo(np.int64).max
        often = np.flatnonzero(self.uses > 1)
        kept = np.sort(often[np.argsort(-self.uses[often], kind="stable")[:max(1, limit // 2)]])
        strings, (ids, lengths) = [*self.numbers], self.take(kept)
        self.numbers, self.ids, self.ends = {}, array("I"), array("q", [0])
        self.add([strings[number] for number in kept.tolist()], array("I", ids.tobytes()), lengths)
        self.uses = np.zeros(len(kept), np.int64)


class WordTokenizer:
    """Encodes whole texts with a tokenizer that never joins what white space parts, and keeps the ids of frequent words.

    New words are split by the tokenizer's own normalizer and pattern, and each new part goes to its model. This
    is done for words of Latin letters and ASCII signs, on which all Unicode versions agree. Other words, and all
    words of tokenizers with other steps, take the tokenizer's whole way, whose fixed cost is several times as high.
    """

    END = "\n"  # stands for the end of a text; no word is equal to it
    LATIN = "\u0250"  # first character after the Latin letters

    def __init__(self, path: str, end_id: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task on every core already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # a text that spells a special token doesn't get its id
        with open(path, encoding="utf-8") as file:
            first, *rest = (json.load(file)["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
        split = first.get("invert") and first["behavior"] == "Removed" and [part["type"] for part in rest] == ["ByteLevel"]
        self.split = regex.compile(first["pattern"]["Regex"] + "| ").findall if split else None
        self.normal = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        self.ascii = str.maketrans({chr(code): self.normal(chr(code)) for code in range(33, 127)})
        byte_names = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.bytes = str.maketrans({chr(code): byte_names.pre_tokenize_str(chr(code))[0][0] for code in range(33, 0x370)})  # with the accents that lower case may part
        self.words, self.parts = KnownIds(self.END, [end_id]), KnownIds(" ", [])

    def _latin(self, words: list[str]) -> list[str]:
        joined = "".join(words)
        if joined.isprintable() and max(joined, default="") < self.LATIN:
            return words
        return [word for word in words if word.isprintable() and max(word, default="") < self.LATIN]

    def _learn(self, words: list[str]) -> None:
        groups = [[word for word in words if word.isascii()], [word for word in words if not word.isascii()]]
        latin = [self._latin(group) if self.split else [] for group in groups]
        other = [] if sum(map(len, latin)) == len(words) else [*{*words}.difference(*latin)]
        coded = [found.ids for found in self.tokenizer.encode_batch_fast(other, add_special_tokens=False)]
        self.words.add(other, chain.from_iterable(coded), np.array([*map(len, coded)], np.int64))
        for own in filter(None, latin):
            joined = " ".join(own) + " "
            parts = self.split(joined.translate(self.ascii) if joined.isascii() else self.normal(joined))
            found = self.parts.find(parts)
            if (new := np.flatnonzero(found < 0)).size:
                distinct, tokenize = [*{parts[at] for at in new.tolist()}], self.tokenizer.model.tokenize
                coded, sizes = array("I"), []
                for part in distinct:
                    tokens = tokenize(part if part.isascii() else part.translate(self.bytes))  # bytes of ASCII signs have their own names
                    coded.extend([token.id for token in tokens])
                    sizes.append(len(tokens))
                self.parts.add(distinct, coded, np.array(sizes, np.int64))
                found[new] = self.parts.find([parts[at] for at in new.tolist()])
            self.parts.count(found)
            ids, lengths = self.parts.take(found)
            self.words.add(own, array("I", ids.tobytes()), np.diff(np.cumsum(lengths)[found == 0], prepend=0))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, the end id after each text, and the number of ids of each text."""
        self.words.make_room(KNOWN_WORDS)
        self.parts.make_room(KNOWN_WORDS // 2)
        words = "".join(text.replace("\n", " ").replace("\t", " ") + " \n " for text in texts).split(" ")[:-1]
        found = self.words.find(words)
        if (new := np.flatnonzero(found < 0)).size:
            unknown = [words[at] for at in new.tolist()]
            self._learn([*{*unknown}])
            found[new] = self.words.find(unknown)
        self.words.count(found)
        ids, lengths = self.words.take(found)
        return ids, np.diff(np.cumsum(lengths)[found == 0], prepend=0)


@lru_cache(maxsize=1)
def word_tokenizer(path: str, end_id: int) -> WordTokenizer:
    """The tokenizer of this Python process, which keeps the words that it knows from task to task."""
    return WordTokenizer(path, end_id)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words that hold the unsigned ids, and the number of words of each block of BLOCK ids."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ids = np.concatenate([ids.astype(np.uint64), np.zeros(COUNTS.max(), np.uint64)])
    place = np.arange(n, dtype=np.int32)
    room = np.minimum(place // BLOCK * BLOCK + BLOCK, n).astype(np.int32) - place
    best = np.full(n, ESCAPE, np.int8)
    for selector in range(REST - 1, ESCAPE, -1):  # from wide ids to narrow ones, which fit in greater numbers
        wide = np.where(ids[:n] >> np.uint64(WIDTHS[selector]) > 0, place, np.int32(n))
        fitting = np.minimum.accumulate(wide[::-1])[::-1] - place
        best[fitting >= np.minimum(room, COUNTS[selector])] = selector
    at, ends, made = np.arange(blocks) * BLOCK, np.minimum(np.arange(1, blocks + 1) * BLOCK, n), []
    while len(at):
        made.append(at)
        at = at + COUNTS[best[at]]
        going = at < ends
        at, ends = at[going], ends[going]
    start = np.sort(np.concatenate(made))
    chosen = best[start].astype(np.int64)
    words = chosen.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(chosen).tolist():
        own, count = np.flatnonzero(chosen == selector), int(COUNTS[selector])
        full = np.minimum(room[start[own]], count)  # what follows the block's end is another word's
        for k in range(count):
            value = ids[start[own] + k] & np.uint64((1 << 60) - 1)
            words[own] |= np.where(k < full, value, np.uint64(0)) << np.uint64(k * WIDTHS[selector])
    large = np.flatnonzero(chosen == ESCAPE)
    words = np.insert(words, large + 1, np.uint64(REST << 60) | ids[start[large]] >> np.uint64(60))
    return words, np.bincount(np.concatenate([start, start[large]]) // BLOCK, minlength=blocks)


def unpack(words: np.ndarray, sizes: np.ndarray, n: int) -> np.ndarray:
    """The n ids of whole blocks, given their words and the number of words of each block."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts, block = COUNTS[selectors], np.repeat(np.arange(len(sizes)), sizes)
    before = np.cumsum(counts) - counts
    within = before - before[(np.cumsum(sizes) - sizes)[block]] if len(words) else before
    ids = np.zeros(len(sizes) * BLOCK, np.uint64)
    for selector in np.unique(selectors).tolist():
        own = np.flatnonzero(selectors == selector)
        if selector == REST:
            ids[block[own] * BLOCK + within[own] - 1] |= words[own] << np.uint64(60)
            continue
        width = int(WIDTHS[selector])
        place = within[own, None] + np.arange(COUNTS[selector])
        values = words[own, None] >> (np.arange(COUNTS[selector]) * width).astype(np.uint64) & np.uint64((1 << width) - 1)
        full = place < BLOCK  # the last word of a block may have room to spare
        ids[(block[own, None] * BLOCK + place)[full]] = values[full]
    return ids[:n]


class _Writer:
    """One file that is being written."""

    def __init__(self, folder: str) -> None:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.ids"
        self.path, self.out = f"{folder}/{name}", system.open_output_stream(f"{root}/{name}")
        self.left, self.sizes, self.documents, self.n, self.words = np.zeros(0, np.uint64), [], [], 0, 0

    def add(self, keys: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.documents.append(pa.RecordBatch.from_arrays([keys, pa.array(lengths, pa.int64())], names=["key", "n"]))
        self.n += len(ids)
        ids = np.concatenate([self.left, ids])
        whole = len(ids) // BLOCK * BLOCK
        self._put(ids[:whole])
        self.left = ids[whole:]

    def _put(self, ids: np.ndarray) -> None:
        words, sizes = pack(ids)
        self.out.write(words.astype("<u8").tobytes())
        self.sizes.append(sizes)
        self.words += len(words)

    def close(self) -> None:
        self._put(self.left)
        starts = np.cumsum(np.concatenate([[0], *self.sizes]))
        self.out.write(starts.astype("<u8").tobytes())
        listed = pa.BufferOutputStream()
        with pa.ipc.new_stream(listed, self.documents[0].schema) as stream:
            for batch in self.documents:
                stream.write_batch(batch)
        listed = listed.getvalue()
        self.out.write(listed)
        self.out.write(FOOTER.pack(self.n, self.words, listed.size, BLOCK, MAGIC))
        self.out.close()


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id") -> DataFrame:
    """Encode the documents and write their ids in order of the key; returns the manifest (path, start, n_ids).

    `tokenizer` is the path of a tokenizer file that keeps words apart at white space; `end_id` follows every text.
    """
    tie = F.xxhash64("text")
    ordered = docs.select(key, "text").repartitionByRange(F.col(key), tie).sortWithinPartitions(F.col(key), tie)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, number, file = word_tokenizer(tokenizer, end_id), TaskContext.get().partitionId(), 0, None
        for batch in batches:
            for piece in slices(batch, "text"):
                file = file or _Writer(f"{folder}/files")
                file.add(piece.column(key), *coder.encode(texts_of(piece)))
                if file.n >= FILE_IDS:
                    file.close()
                    yield pa.RecordBatch.from_pydict({"part": [part], "number": [number], "path": [file.path], "n_ids": [file.n]})
                    number, file = number + 1, None
        if file:
            file.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "number": [number], "path": [file.path], "n_ids": [file.n]})

    listed = f"{folder}/manifest"
    ordered.mapInArrow(run, "part long, number long, path string, n_ids long").write.parquet(listed)
    # One row per file, so one task can add them up.
    before = F.sum("n_ids").over(Window.orderBy("part", "number")) - F.col("n_ids")
    return docs.sparkSession.read.parquet(listed).select("path", before.alias("start"), "n_ids")


class IdFile:
    """A file of ids that is read by range."""

    def __init__(self, path: str) -> None:
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        end = self.file.size() - FOOTER.size
        self.n, words, listed, block, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, max(end, 0)))
        if magic != MAGIC or block != BLOCK:
            raise ValueError(f"{path} is not a file of ids, or it is cut short")
        self.starts = np.frombuffer(self.file.read_at(end - listed - 8 * words, 8 * words), "<u8").astype(np.int64)
        self.documents = pa.ipc.open_stream(self.file.read_at(listed, end - listed)).read_all()

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from `start` up to `end`."""
        first, last = start // BLOCK, -(-end // BLOCK)
        low, high = self.starts[first], self.starts[last]
        words = np.frombuffer(self.file.read_at(int(8 * (high - low)), int(8 * low)), "<u8")
        return unpack(words, np.diff(self.starts[first:last + 1]), (last - first) * BLOCK)[start - first * BLOCK:end - first * BLOCK]


def read(spark: SparkSession, manifest: DataFrame, key_type: str = "long", key: str = "doc_id") -> DataFrame:
    """One row per document of the listed files: the key, `start` (ids of all documents before it) and `ids`.

    `ids` are little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((path, start) for batch in batches for path, start in zip(*(batch.column(c).to_pylist() for c in ("path", "start")), strict=True)):
            file = IdFile(path)
            keys, ends = file.documents.column("key").combine_chunks(), np.cumsum(file.documents.column("n").to_numpy())
            at = 0
            while at < len(ends):
                begin = int(ends[at - 1]) if at else 0
                last = max(at + 1, int(np.searchsorted(ends, begin + READ_WORDS, side="right")))
                ids = file.ids(begin, int(ends[last - 1])).astype("<u4")
                bounds = np.concatenate([[begin], ends[at:last]])
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - at, [None, pa.py_buffer((4 * (bounds - begin)).astype("<i8")), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([keys.slice(at, last - at), pa.array(start + bounds[:-1]), packed.cast(pa.binary())], names=[key, "start", "ids"])
                at = last

    return (manifest.select("path", "start").repartition(max(1, min(manifest.count(), 10_000)))
            .mapInArrow(run, f"{key} {key_type}, start long, ids binary"))
