"""A hidden Markov language model over words: trained by Baum-Welch, scored by the scaled forward recursion.

Words are runs of characters other than ASCII white space, with A to Z lower-cased; each text ends with an
end token. Frequent words are symbols of their own. All others share a symbol per word ending, and within
it a word has its share of the training count (half a count more for each, and for one unseen word). The
probability of a text is thus that of its symbols under the model times those shares.

Counting and training read all training texts. Each round of Baum-Welch computes expected counts per
partition and sums them in Spark; the first rounds run on a fixed share of the texts to find a starting point. Only words with
at least a fixed share of all tokens are broadcast, which bounds their number; the others are joined.

Defined results: a null text is empty and consists of the end token. Rows equal in key and text give one row.
With nothing to learn from, every word is unseen.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.llm.batches import map_texts, slices, texts_of, written

STATES = 8
ENDINGS = 2048
#: Words with at least this share of all tokens are symbols of their own (at most 20,000).
OWN_SHARE = 1 / 20_000
#: Words with at least this share are broadcast with their counts (at most 1,000,000).
LISTED_SHARE = 1 / 1_000_000
#: Long texts are cut into stretches of so many tokens, which run side by side.
STRETCH = 256
#: The first rounds read this share of the texts, or so many where that is more; the last ones read all.
START_SHARE, START_TEXTS, START_ROUNDS, FULL_ROUNDS = 1 / 20, 3_000, 15, 2
COUNTED_WORDS = 300_000
END = b""


@dataclass(frozen=True)
class Words:
    """What is known of the training tokens; `listed` gives the number of a frequent word."""

    tokens: int
    distinct: int
    listed: dict[bytes, int]
    counts: np.ndarray  # of listed words
    symbols: np.ndarray  # of listed words
    own: int  # symbols of single words; those of endings follow
    masses: np.ndarray  # of each symbol: its count, with half counts


@dataclass(frozen=True)
class Markov:
    start: np.ndarray
    moves: np.ndarray  # states x states
    emits: np.ndarray  # symbols x states


def tokens_of(text: str) -> list[bytes]:
    return [*text.encode("utf-8", "surrogatepass").lower().split(), END]


def _ending(word: bytes) -> int:
    return crc32(word[-3:]) % ENDINGS


def count_words(docs: DataFrame) -> DataFrame:
    """Each token of the texts with its count (word, c)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        flush = lambda: pa.RecordBatch.from_arrays([pa.array([*found], pa.binary()), pa.array([*found.values()], pa.int64())], names=["word", "c"])
        for batch in batches:
            for part in slices(batch, "text"):
                found.update(chain.from_iterable(map(tokens_of, texts_of(part))))
                if len(found) > COUNTED_WORDS:
                    yield flush()
                    found.clear()
        yield flush()

    return docs.select("text").mapInArrow(run, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def know_words(counts: DataFrame) -> Words:
    """Totals, frequent words and the mass of each ending, from the table of counts."""
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("c") >= max(1, total * LISTED_SHARE)).orderBy(F.desc("c"), "word").toArrow()
    n = frequent["c"].to_numpy()
    own = int((n >= max(1, total * OWN_SHARE)).sum())
    listed = frequent["word"].to_pylist()
    ending = (F.crc32(F.substring("word", -3, 3)) % ENDINGS).alias("ending")
    rest = counts.where(F.col("c") < max(1, total * OWN_SHARE)).groupBy(ending).agg(F.sum(F.col("c") + 0.5)).collect()
    masses = np.concatenate([n[:own] + 0.5, np.full(ENDINGS, 0.5)])
    for row in rest:
        masses[own + row[0]] += row[1]
    symbols = np.array([k if k < own else own + _ending(word) for k, word in enumerate(listed)], np.int32)
    return Words(total, distinct, {word: k for k, word in enumerate(listed)}, n, symbols, own, masses)


def _numbers(words: Words, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Number of each token among the listed words (-1: not listed), and its symbol."""
    flat = [*chain.from_iterable(texts)]
    known = np.fromiter(map(words.listed.get, flat, repeat(-1)), np.int32, len(flat))
    symbols = words.symbols[known] if words.listed else known.copy()
    rare = np.flatnonzero(known < 0)
    symbols[rare] = [words.own + crc32(flat[k][-3:]) % ENDINGS for k in rare.tolist()]
    return known, symbols


def _stretches(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[slice]]:
    """Texts laid end to end, cut into stretches that run side by side, the longest first.

    Returns each stretch's text, whether it is that text's first, the tokens' places ordered by step, and the slice
    of that order for each step.
    """
    pieces = -(-lengths // STRETCH)
    text = np.repeat(np.arange(len(lengths)), pieces)
    place = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
    start, size = (np.cumsum(lengths) - lengths)[text] + place, np.minimum(STRETCH, lengths[text] - place)
    longest = np.argsort(-size, kind="stable")
    start, size = start[longest], size[longest]
    active = np.searchsorted(-size, -np.arange(int(size[0])), side="left")  # stretches longer than each step
    ends = np.cumsum(active).tolist()
    tokens = np.concatenate([start[:n] + step for step, n in enumerate(active)])
    return text[longest], place[longest] == 0, tokens, [slice(a, b) for a, b in zip([0, *ends], ends)]


def expected_counts(model: Markov, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One E-step: expected starts, moves, and emissions (symbols x states); each stretch counts as a sequence."""
    _, first, tokens, steps = _stretches(lengths)
    symbols, k = symbols[tokens], len(model.start)
    emits = model.emits[symbols]
    forward = np.empty_like(emits)
    now = np.where(first[:, None], model.start, 1 / k)
    for step, at in enumerate(steps):
        now = (now[:at.stop - at.start] @ model.moves if step else now) * emits[at]
        total = now @ np.ones((k, 1))
        emits[at] /= total  # from here on only the scaled values are used
        forward[at] = now = now / total
    moves, later = np.zeros((k, k)), np.ones((0, k))
    for before, at in zip(steps[-2::-1], steps[:0:-1], strict=True):
        n = at.stop - at.start
        later = np.concatenate([later, np.ones((n - len(later), k))])
        seen = later * emits[at]
        forward[at] *= later
        moves += forward[before][:n].T @ seen
        later = seen @ model.moves.T
    later = np.concatenate([later, np.ones((len(first) - len(later), k))])
    forward[steps[0]] *= later
    found = np.stack([np.bincount(symbols, own, len(model.emits)) for own in forward.T], axis=1)
    return forward[steps[0]][first].sum(axis=0), moves * model.moves, found


def log_likelihood(model: Markov, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Exact log10 probability of each text's symbols; stretches run side by side as matrices and are then chained."""
    text, first, tokens, steps = _stretches(lengths)
    emits, k = model.emits[symbols[tokens]], len(model.start)
    # From the state before a stretch, or for a text's first one the state at its first token, to that at its end.
    chances = np.where(first[:, None, None], np.eye(k), model.moves)
    logs = np.zeros(len(text))
    for step, at in enumerate(steps):
        n = at.stop - at.start
        now = (chances[:n].reshape(-1, k) @ model.moves).reshape(n, k, k) if step else chances
        now = now * emits[at][:, None, :]
        if step % 8 == 7 or step + 1 == len(steps) or steps[step + 1].stop - steps[step + 1].start < n:
            total = now.reshape(n, -1).max(axis=1)
            logs[:n] += np.log10(total)
            now /= total[:, None, None]
        chances[:n] = now
    state, result = np.tile(model.start, (len(lengths), 1)), np.zeros(len(lengths))
    order = np.lexsort((np.arange(len(text)), text))  # the stable sort by length keeps a text's stretches in order
    place = np.arange(len(order)) - np.searchsorted(text[order], text[order])
    for turn in range(int(place.max()) + 1):
        own = order[place == turn]
        now = np.einsum("nk,nkj->nj", state[text[own]], chances[own])
        total = now.sum(axis=1)
        result[text[own]] += np.log10(total) + logs[own]
        state[text[own]] = now / total[:, None]
    return result


def _improved(words: Words, start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> Markov:
    """The M-step, with a little of the overall frequencies mixed in."""
    common = words.masses / words.masses.sum()
    emits = emits + 50 * common[:, None]
    start, moves = start + 0.1, moves + 0.1 + np.eye(len(start))
    return Markov(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def train(docs: DataFrame, words: Words, states: int = STATES, key: str = "doc_id") -> Markov:
    """Baum-Welch over all texts, from a starting point found on a share of them."""
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast(words)
    sums = [f"s{k}" for k in range(states)]
    random = np.random.default_rng(7)
    common = words.masses / words.masses.sum()
    emits = common[:, None] * random.uniform(0.2, 1.8, (len(common), states))
    model = Markov(np.full(states, 1 / states), np.full((states, states), 0.02 / (states - 1)) + np.eye(states) * (0.98 - 0.02 / (states - 1)),
                   emits / emits.sum(axis=0))

    def one_round(texts: DataFrame, model: Markov) -> Markov:
        given = spark.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start, moves, emits = np.zeros(states), np.zeros((states, states)), np.zeros(given.value.emits.shape)
            for batch in batches:
                for part in slices(batch, "text"):
                    tokens = [*map(tokens_of, texts_of(part))]
                    found = expected_counts(given.value, _numbers(known.value, tokens)[1], np.array([*map(len, tokens)]))
                    start, moves, emits = start + found[0], moves + found[1], emits + found[2]
            used = np.flatnonzero(emits.sum(axis=1))
            rows = np.concatenate([start[None], moves, emits[used]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.arange(-1 - states, 0), used])), *map(pa.array, rows.T)], names=["symbol", *sums])

        found = (texts.select("text").mapInArrow(run, "symbol long, " + ", ".join(f"{name} double" for name in sums))
                 .groupBy("symbol").agg(*(F.sum(name).alias(name) for name in sums)).toArrow())
        total = np.zeros((1 + states + len(words.masses), states))
        total[found["symbol"].to_numpy() + 1 + states] = np.stack([found[name].to_numpy() for name in sums], axis=1)
        given.unpersist()
        return _improved(words, total[0], total[1:1 + states], total[1 + states:])

    share = max(START_SHARE, START_TEXTS / max(1, docs.count()))
    # The key takes part, so that copies of one text are drawn one by one.
    sample = written(docs.where(F.pmod(F.xxhash64(key, "text"), F.lit(1_000_000)) < 1_000_000 * share).select("text"), "markov-sample")
    for _ in range(START_ROUNDS):
        model = one_round(sample, model)
    for _ in range(FULL_ROUNDS):
        model = one_round(docs, model)
    return model


def score(docs: DataFrame, counts: DataFrame, words: Words, model: Markov, key: str = "doc_id") -> DataFrame:
    """One row per document: the key, `n_tokens`, `n_known`, `train_tokens`, and the log10 probability of its text by
    word frequencies alone (`base_score`) and by the model (`score`)."""
    shared = docs.sparkSession.sparkContext.broadcast((words, model))
    kind = dict(docs.dtypes)[key]

    def convert(part: pa.RecordBatch) -> dict[str, object]:
        """A row of sums per text, marked by a word that no text holds, and a row per word that isn't listed."""
        words, model = shared.value
        tokens = [*map(tokens_of, texts_of(part))]
        lengths = np.array([*map(len, tokens)])
        known, symbols = _numbers(words, tokens)
        owner = np.repeat(np.arange(len(tokens)), lengths)
        listed = known >= 0
        logs = np.zeros(len(known))
        if words.listed:
            logs[listed] = np.log10(words.counts + 0.5)[known[listed]]
        within = np.where(symbols >= words.own, -np.log10(words.masses)[symbols], 0) + np.where(symbols >= words.own, logs, 0)
        base = np.bincount(owner, logs, len(tokens)) - lengths * math.log10(words.tokens + 0.5 * (words.distinct + 1))
        fitted = log_likelihood(model, symbols, lengths) + np.bincount(owner, within, len(tokens))
        flat = [*chain.from_iterable(tokens)]
        rare = Counter((int(owner[k]), flat[k]) for k in np.flatnonzero(~listed))
        row = np.array([*range(len(tokens)), *(text for text, _ in rare)], np.int64)
        more = len(rare)
        pad = lambda values: np.concatenate([values, np.zeros(more, values.dtype)])
        return {key: part.column(key).take(pa.array(row)), "text_hash": part.column("text_hash").take(pa.array(row)),
                "word": pa.array([*(b" %d" % h for h in part.column("text_hash").to_pylist()), *(word for _, word in rare)], pa.binary()),
                "n": np.array([0] * len(tokens) + [*rare.values()], np.int64),
                "rows": pad(np.ones(len(tokens), np.int64)), "n_tokens": pad(lengths.astype(np.int64)),
                "n_known": pad(np.bincount(owner, listed, len(tokens)).astype(np.int64)), "base": pad(base), "fitted": pad(fitted)}

    parts = map_texts(docs.select(key, F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text")), "text", convert,
                      f"{key} {kind}, text_hash long, word binary, n long, rows long, n_tokens long, n_known long, base double, fitted double")
    rare = counts.where(F.col("c") < max(1, words.tokens * LISTED_SHARE))
    logs = F.sum(F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + 0.5))
    rows = F.sum("rows")
    return (parts.join(rare, "word", "left").groupBy(key, "text_hash")
            .agg((F.sum("n_tokens") / rows).cast("long").alias("n_tokens"),
                 ((F.sum("n_known") + F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0))) / rows).cast("long").alias("n_known"),
                 F.lit(words.tokens).cast("long").alias("train_tokens"),
                 ((F.sum("base") + logs) / rows).alias("base_score"), ((F.sum("fitted") + logs) / rows).alias("score"))
            .drop("text_hash"))
