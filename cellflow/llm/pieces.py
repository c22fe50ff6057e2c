"""Subword encoding with a SentencePiece BPE model by vectorised merge rounds.

A text is cut into segments that no merge can cross. The distinct segments of a batch lie in one flat
numpy array of symbols. Each round finds, per segment, the adjacent pair that ranks first, merges its
leftmost non-overlapping occurrences everywhere at once and closes the gaps; it ends when no pair is
left. Segments already encoded are kept in a bounded table.

Where a merged piece could take part in a pair that ranks before it, or as high, only its leftmost
occurrence is merged in a round, which keeps the result the same as merging one pair at a time.

Handles BPE models with byte fallback that leave text as it is but for the space mark. A null text is
empty: it has the begin and end ids only. Texts are encoded whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from cellflow.llm.batches import map_texts, texts_of

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max
KEPT_SEGMENTS = 150_000
KEPT_LENGTH = 40


def _segment_pattern(pieces: Iterable[str]) -> re.Pattern[str]:
    """Cuts a text before each run of heads: characters that no piece has after anything but heads.

    Spaces and line ends are heads in most models; no merge can cross such a cut.
    """
    before: dict[str, set[str]] = {}
    for piece in pieces:
        for left, right in pairwise(piece):
            before.setdefault(right, set()).add(left)
    heads = {SPACE, "\n"}
    while wrong := {head for head in heads if before.get(head, set()) - heads}:
        heads -= wrong
    run = re.escape("".join(sorted(heads)))
    return re.compile(f"[{run}]+[^{run}]*|[^{run}]+")


class PieceEncoder:
    """Encodes texts to ids as the model's own library does, with begin and end ids."""

    def __init__(self, model: bytes) -> None:
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        if library.normalize("ﬁ  a ") != f"{SPACE}ﬁ{SPACE * 2}a{SPACE}":
            raise ValueError("only models that leave text as it is are handled")
        size = library.get_piece_size()
        plain = {library.id_to_piece(i): i for i in range(size)
                 if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))}
        self.bytes_from = library.piece_to_id("<0x00>")
        self.begin, self.end = (np.uint32(i).tobytes() for i in (library.bos_id(), library.eos_id()))
        self.size = size
        self.char_ids = np.full(0x110000, -1, np.int32)
        for piece, i in plain.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
        scores = np.array([library.get_score(i) for i in range(size)])
        ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        pairs = np.array([(plain[piece[:k]] * size + plain[piece[k:]], i) for piece, i in plain.items()
                          for k in range(1, len(piece)) if piece[:k] in plain and piece[k:] in plain], np.int64)
        pairs = pairs[np.argsort(pairs[:, 0])]
        self.pair_keys, self.pair_to = np.append(pairs[:, 0], np.iinfo(np.int64).max), np.append(pairs[:, 1], 0).astype(np.int32)
        self.pair_ranks = np.append(ranks[pairs[:, 1]], NO_PAIR)
        self.one_at_a_time = np.zeros(size, bool)
        for side in (pairs[:, 0] // size, pairs[:, 0] % size):
            self.one_at_a_time[side[ranks[pairs[:, 1]] <= ranks[side]]] = True
        if any(SPACE in piece.lstrip(SPACE) for piece in plain):
            raise ValueError("only models whose pieces hold no space after a letter are handled")
        self.segments = _segment_pattern(plain).findall
        self.known: dict[str, bytes] = {}

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of each pair in the pair table; the last place means that it doesn't merge."""
        keys = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) * self.size + right)
        place = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[place] == keys, place, len(self.pair_keys) - 1)

    def merge(self, words: list[str]) -> list[bytes]:
        """Ids of each segment, packed as little-endian unsigned 32-bit integers."""
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.repeat(np.arange(len(words), dtype=np.int32), np.fromiter(map(len, words), np.int64, len(words)))
        symbols = self.char_ids[points]
        symbols = np.where(symbols < 0, -1 - points.astype(np.int32), symbols)  # unknown characters stay as they are
        place = np.full(len(symbols), len(self.pair_keys) - 1, np.int32)
        place[:-1] = self._pairs(symbols[:-1], symbols[1:])
        place[:-1][owner[:-1] != owner[1:]] = len(self.pair_keys) - 1
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(np.append(starts, len(owner)))
            ranks = self.pair_ranks[place]
            best = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            ended = best == NO_PAIR
            if ended.any():
                done.append((owner[ended], symbols[ended]))
                going = ~ended
                symbols, owner, place, ranks, best = (x[going] for x in (symbols, owner, place, ranks, best))
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == best)
            new_run = np.diff(at, prepend=-2) != 1
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
            pick = (np.arange(len(at)) - run_start) % 2 == 0
            pick &= ~self.one_at_a_time[self.pair_to[place[at]]] | (np.diff(owner[at], prepend=-1) != 0)
            at = at[pick]
            symbols[at] = self.pair_to[place[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, owner, place = symbols[keep], owner[keep], place[keep]
            at = at - np.arange(len(at))
            touched = np.zeros(len(symbols) + 1, bool)
            touched[at] = touched[at - 1] = True  # at 0 this marks the spare last place
            touched = touched[:-1]
            place[touched] = len(self.pair_keys) - 1
            touched[-1] = False
            touched[:-1] &= owner[:-1] == owner[1:]
            changed = np.flatnonzero(touched)
            place[changed] = self._pairs(symbols[changed], symbols[changed + 1])
        return self._pack(len(words), done)

    def _pack(self, n: int, done: list[tuple[np.ndarray, np.ndarray]]) -> list[bytes]:
        if not done:
            return [b""] * n
        owner, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        owner, symbols = owner[order], symbols[order]
        if len(unknown := np.flatnonzero(symbols < 0)):  # such a character becomes the ids of its UTF-8 bytes
            points = -1 - symbols[unknown]
            sizes = np.ones(len(symbols), np.int64)
            sizes[unknown] = more = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
            first = (np.cumsum(sizes) - sizes)[unknown]
            owner, symbols = np.repeat(owner, sizes), np.repeat(symbols, sizes)
            for k in range(4):
                own = more > k
                bits = points[own] >> 6 * (more[own] - 1 - k)
                lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[more[own]]
                symbols[first[own] + k] = self.bytes_from + (bits & 0x3F | 0x80 if k else bits | lead)
        packed = symbols.astype("<u4").tobytes()
        ends = np.searchsorted(owner, np.arange(n), side="right") * 4
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        cut = [self.segments(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        if len(self.known) > KEPT_SEGMENTS:
            self.known = {}
        new = list(set().union(*cut).difference(self.known))
        table = self.known
        table.update(zip(new, self.merge(new), strict=True))
        packed = [b"".join([self.begin, *map(table.__getitem__, words), self.end]) for words in cut]
        for word in new:
            if len(word) > KEPT_LENGTH:
                del table[word]
        return packed

    def decode(self, packed: bytes) -> str:
        """The text of packed ids."""
        return self.library.decode(np.frombuffer(packed, "<u4").tolist())


@cache
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode(docs: DataFrame, model_path: str, key: str = "doc_id") -> DataFrame:
    """One row per document: the key, `ids` (packed little-endian unsigned 32-bit token ids, the form in
    which training shards store them) and `decoded`, the text that these ids stand for."""
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def convert(part: pa.RecordBatch) -> dict[str, object]:
        encoder = _encoder(shared.value)
        packed = encoder.encode(texts_of(part))
        return {key: part.column(key), "ids": pa.array(packed, pa.binary()), "decoded": [*map(encoder.decode, packed)]}

    return map_texts(docs.select(key, "text"), "text", convert, f"{key} {dict(docs.dtypes)[key]}, ids binary, decoded string")
