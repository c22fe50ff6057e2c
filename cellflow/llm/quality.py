"""Decide which documents are fit for training, from weak labels.

Several overlapping heuristics vote on a document: `UNFIT`, `FIT` or nothing. Expectation-maximisation
over the counts of vote patterns estimates how often each heuristic votes which way on fit and unfit
documents. The resulting posterior labels train a logistic scorer over
hashed features (word stems, and the measures behind the votes), and this scorer decides for every document.

The model is fitted on a hashed sample of at most about SAMPLE_DOCS documents; all documents are scored,
whole. Judgements by people (a `quality` and a `toxic` column), where there are any, join in as one more
voter and give the word stems that mark abuse.

Defined results: a null text is empty; a text without words is unfit with score 0. With too little to
learn from, the heuristics' own votes decide: any vote for `UNFIT` rejects.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.llm.batches import map_texts, slices, texts_of

SAMPLE_DOCS = 12_000
BUCKETS = 1 << 16
STEM_LENGTHS = (4, 6)
MAX_STEMS = 500
UNFIT, FIT, NO_VOTE = 1, 0, 2
#: Texts of fewer words say too little about shares of characters or words.
LEAST_WORDS = 20
#: Words among which repeated ones are counted; in longer runs any text repeats more.
STRETCH = 1000
#: Per measure: up to the first value a vote for FIT, from the second one a vote for UNFIT, in between none.
LIMITS = {
    "symbols": (0.02, 0.25),  # symbols per word
    "capitals": (0.10, 0.30),  # share of ASCII letters
    "digits": (0.05, 0.30),  # share of all bytes
    "repeats": (0.05, 0.20),  # words equal to the one before
    "sameness": (0.50, 0.80),  # words seen earlier in the same STRETCH, on average
    "lines": (0.25, 0.60),  # lines seen earlier
    "abuse": (0.0, 1.0),  # distinct stems that mark abuse
}
SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"-()?")
CAPITALS, SMALL, DIGITS = bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(48, 58))


@dataclass(frozen=True)
class QualityModel:
    stems: frozenset[int]  # hashes of the stems that mark abuse
    rates: dict[str, tuple[float, float]]  # how often each voter says UNFIT on fit and on unfit documents
    weights: np.ndarray | None  # of the hashed features, the last one is the constant


def _stems(words: set[bytes]) -> set[int]:
    """Hashes of the words' stems."""
    return set(map(crc32, {word[:n] for word in words for n in STEM_LENGTHS if len(word) >= n}))


def measures(text: str, abusive: frozenset[int]) -> tuple[dict[str, float], set[int]]:
    """The measures named in LIMITS, and the hashes of the document's word stems."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    count = lambda kind: len(data) - len(data.translate(None, kind))
    stems = _stems(set(data.lower().split()))
    found = {"abuse": float(len(stems & abusive))}
    if len(words) >= LEAST_WORDS:
        n, lines = len(words), data.split(b"\n")
        # The last stretch is as long as the others and overlaps the one before.
        stretches = [words[at:at + STRETCH] for at in (max(0, min(start, n - STRETCH)) for start in range(0, n, STRETCH))]
        capitals = count(CAPITALS)
        found |= {"symbols": count(SYMBOLS) / n, "capitals": capitals / (capitals + count(SMALL) + 1), "digits": count(DIGITS) / len(data),
                  "repeats": sum(map(bytes.__eq__, words, words[1:])) / n, "sameness": 1 - sum(len(set(own)) / len(own) for own in stretches) / len(stretches),
                  "lines": 1 - len(set(lines)) / len(lines)}
    return found, stems


def votes(found: dict[str, float]) -> tuple[int, ...]:
    """One vote per measure in the order of LIMITS."""
    return tuple(NO_VOTE if name not in found else UNFIT if found[name] >= unfit else FIT if found[name] <= fit else NO_VOTE
                 for name, (fit, unfit) in LIMITS.items())


def features(found: dict[str, float], stems: set[int]) -> np.ndarray:
    """Buckets of the features: stems, each measure's tenth, each vote, and the constant."""
    names = [b"%s=%d" % (name.encode(), min(20, int(value * 10))) for name, value in found.items()]
    names += [b"%s:%d" % (name.encode(), vote) for name, vote in zip(LIMITS, votes(found), strict=True)]
    return np.array([*{value % (BUCKETS - 1) for value in (*map(crc32, names), *stems)}, BUCKETS - 1], np.int32)


def estimate(patterns: dict[tuple[int, ...], int], rounds: int = 300, trust: float = 1.0) -> tuple[np.ndarray, dict[tuple[int, ...], float]]:
    """Expectation-maximisation over vote patterns and their counts; the last voter is people's judgement.

    Returns the probability of each vote (last axis) by voter and class, and each pattern's posterior of being unfit.
    A missing vote says nothing. It starts from people's judgement where there is one, else from the belief that
    any vote for UNFIT is more likely right than wrong. `trust` weighs the prior belief that a voter calls one fit
    document in a hundred unfit; without it, a defect that one voter alone sees would look like that voter's errors.
    """
    seen = np.array([*patterns])
    n = np.array([*patterns.values()], float)
    unfit = np.where((seen == UNFIT).any(axis=1), 0.9, 0.1)
    unfit = np.where(seen[:, -1] == NO_VOTE, unfit, np.where(seen[:, -1] == UNFIT, 0.95, 0.05))
    for _ in range(rounds):
        share = (n * unfit).sum() / n.sum()
        chance = np.zeros((seen.shape[1], 2, 3))
        for vote in (UNFIT, FIT):
            for kind, part in ((0, 1 - unfit), (1, unfit)):
                chance[:, kind, vote] = ((seen == vote) * (n * part)[:, None]).sum(axis=0) + 0.1
        chance[:, 0, FIT] += trust * n.sum()
        chance[:, 0, UNFIT] += trust * n.sum() / 100
        chance /= chance.sum(axis=2, keepdims=True)
        chance[:, :, NO_VOTE] = 1
        logs = np.log(chance)[np.arange(seen.shape[1])[:, None], :, seen.T].sum(axis=0)
        odds = logs[:, 1] - logs[:, 0] + np.log(max(share, 1e-6) / max(1 - share, 1e-6))
        unfit = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance, dict(zip(patterns, unfit.tolist(), strict=True))


def train_scorer(rows: list[np.ndarray], targets: np.ndarray, rounds: int = 150, rate: float = 0.5, decay: float = 1e-5) -> np.ndarray:
    """Logistic regression on binary features with probabilities as targets, by gradient steps scaled per weight."""
    owner = np.repeat(np.arange(len(rows), dtype=np.int32), [*map(len, rows)])
    used = np.concatenate(rows)
    shared = np.bincount(used, minlength=BUCKETS)[used] >= 3  # what fewer documents have tells nothing
    owner, used = owner[shared], used[shared]
    weights, past = np.zeros(BUCKETS), np.full(BUCKETS, 1e-4)
    for _ in range(rounds):
        given = 1 / (1 + np.exp(-np.clip(np.bincount(owner, weights[used], len(rows)), -30, 30)))
        step = np.bincount(used, (given - targets)[owner], BUCKETS) / len(rows) + decay * weights
        past += step ** 2
        weights -= rate * step / np.sqrt(past)
    return weights.astype(np.float32)


def abusive_stems(stems: list[np.ndarray], toxic: list[int | None]) -> frozenset[int]:
    """Stems found in at least one in a hundred abusive documents and almost never in others."""
    own, others = ([found for found, mark in zip(stems, toxic, strict=True) if mark is not None and (mark == 1) == kind] for kind in (True, False))
    if not own:
        return frozenset()
    marks, counts = np.unique(np.concatenate(own), return_counts=True)
    often = counts >= max(3, len(own) / 100)
    marks, rate = marks[often], counts[often] / len(own)
    elsewhere, counts = np.unique(np.concatenate([*others, marks]), return_counts=True)  # each mark once more
    rare = (counts[np.searchsorted(elsewhere, marks)] - 1) / max(1, len(others)) <= rate / 200
    order = np.lexsort((marks[rare], -rate[rare]))[:MAX_STEMS]
    return frozenset(marks[rare][order].tolist())


def fit(docs: DataFrame, judged: DataFrame | None = None, key: str = "doc_id", sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Fit on a sample of the documents; `judged` may hold (key, quality, toxic) for some of them."""
    docs = docs.select(key, "text")
    if judged is not None:
        judged = judged.groupBy(key).agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
        docs = docs.join(judged, key, "inner")
    else:
        docs = docs.withColumns({"quality": F.lit(None).cast("int"), "toxic": F.lit(None).cast("int")})
    share = sample_docs / max(1, docs.count())
    sample = docs.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < share * 1_000_000)

    def prepare(part: pa.RecordBatch) -> dict[str, object]:
        found = [measures(text, frozenset()) for text in texts_of(part)]
        names = [*LIMITS][:-1]
        return {"measures": pa.array([[values.get(name) for name in names] for values, _ in found], pa.list_(pa.float64())),
                "stems": pa.array([[*stems] for _, stems in found], pa.list_(pa.int64())),
                "quality": part.column("quality").cast(pa.int32()), "toxic": part.column("toxic").cast(pa.int32())}

    rows = map_texts(sample, "text", prepare, "measures array<double>, stems array<long>, quality int, toxic int").toArrow()
    if len(rows) < 50:
        return QualityModel(frozenset(), {}, None)
    judged_as = [*zip(rows["quality"].to_pylist(), rows["toxic"].to_pylist(), strict=True)]
    stems = [own.astype(np.uint32) for part in rows["stems"].chunks for own in np.split(part.flatten().to_numpy(), np.cumsum(part.value_lengths())[:-1])]
    abusive = abusive_stems(stems, [toxic for _, toxic in judged_as])
    listed = np.array([*abusive], np.uint32)
    found = [{name: value for name, value in zip(LIMITS, values) if value is not None} | {"abuse": float(np.isin(own, listed).sum())}
             for own, values in zip(stems, rows["measures"].to_pylist(), strict=True)]
    judgement = [NO_VOTE if quality is None and toxic is None else UNFIT if quality == 0 or toxic == 1 else FIT for quality, toxic in judged_as]
    patterns = [(*votes(values), vote) for values, vote in zip(found, judgement, strict=True)]
    chance, posterior = estimate(Counter(patterns))
    weights = train_scorer([features(values, set(own.tolist())) for values, own in zip(found, stems, strict=True)], np.array([posterior[p] for p in patterns]))
    rates = {name: (float(own[0, UNFIT]), float(own[1, UNFIT])) for name, own in zip([*LIMITS, "judgement"], chance, strict=True)}
    return QualityModel(abusive, rates, weights)


def _fitness(texts: list[str], model: QualityModel) -> np.ndarray:
    scores = np.zeros(len(texts))
    for row, text in enumerate(texts):
        if text.strip():
            found, stems = measures(text, model.stems)
            scores[row] = (UNFIT not in votes(found) if model.weights is None
                           else 1 / (1 + np.exp(np.clip(model.weights[features(found, stems)].sum(), -30, 30))))
    return scores


def score(docs: DataFrame, model: QualityModel, key: str = "doc_id") -> DataFrame:
    """One row per document: the key, `score` (probability of being fit) and `keep`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def convert(part: pa.RecordBatch) -> dict[str, object]:
        scores = _fitness(texts_of(part), shared.value)
        return {key: part.column(key), "score": scores, "keep": scores >= 0.5}

    return map_texts(docs.select(key, "text"), "text", convert, f"{key} {dict(docs.dtypes)[key]}, score double, keep boolean")


def only_fit(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents, with all their columns, that are fit for training."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(_fitness(texts_of(part), shared.value) >= 0.5))

    return docs.mapInArrow(run, docs.schema)
