"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language over labelled texts; the smoothed log-probabilities form one
small matrix (buckets x languages) that is broadcast. Prediction looks up the matrix rows of the
buckets that occur in a text and sums them in numpy, so its cost follows the length of the texts.

Defined results: a text that is null or has no letter gets `und` and score 0, as does every text
when nothing labelled was given. Equal posteriors go to the language first in text order. Long
texts are read whole. Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.llm.batches import map_texts, slices, texts_of

BUCKETS = 1 << 15
ORDERS = (1, 2, 3)
MAX_LANGUAGES = 500
#: Labelled texts per language that are enough to fit the n-gram frequencies.
TRAIN_TEXTS_PER_LANGUAGE = 20_000
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    prior: np.ndarray  # log-probability of each language
    weights: np.ndarray  # buckets x languages, float32 log-probabilities


@cache
def _folded_letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space where it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for point in range(0x110000):
        if (char := chr(point)).isalpha():
            lower = char.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of the texts, and for each the number of its text; both in text order per n."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _folded_letters()[points]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    keep = letters != 32
    keep[1:] |= letters[:-1] != 32  # one space after each word
    keep[np.cumsum(lengths) - 1] = True  # and one between texts, so that no n-gram spans two
    letters, owner = letters[keep].astype(np.uint64), owner[keep]
    buckets, owners, mixed = [], [], np.zeros(len(letters), np.uint64)
    for n in range(1, max(ORDERS) + 1):
        mixed = mixed[: len(letters) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + letters[n - 1:] + np.uint64(n)
        if n in ORDERS:
            within = owner[: len(mixed)] == owner[n - 1:]
            mask = within & (letters[: len(mixed)] != 32) if n == 1 else within
            buckets.append(((mixed[mask] * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(40)).astype(np.int64) % BUCKETS)
            owners.append(owner[: len(mixed)][mask])
    return np.concatenate(buckets), np.concatenate(owners)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    texts_seen: dict[str, int] = {}
    for batch in batches:
        for part in slices(batch, "text"):
            languages = part.column("lang").to_pylist()
            texts = texts_of(part)
            for language in sorted(set(languages)):
                own = [text for text, of in zip(texts, languages, strict=True) if of == language]
                found = np.bincount(ngram_buckets(own)[0], minlength=BUCKETS)
                counts[language] = counts.get(language, 0) + found
                texts_seen[language] = texts_seen.get(language, 0) + len(own)
    for language, found in counts.items():
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({
            "lang": [language] * (len(used) + 1), "bucket": np.append(used, -1),
            "n": np.append(found[used], texts_seen[language])})


def fit(labelled: DataFrame, texts_per_language: int = TRAIN_TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on rows (text, lang); of a language with more texts than the bound, a hashed share is taken."""
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()}
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages are labelled; the model is broadcast and must stay small")
    if not sizes:
        return LanguageModel((), np.zeros(0), np.zeros((BUCKETS, 0), np.float32))
    large = {language: texts_per_language / n for language, n in sizes.items() if n > texts_per_language}
    if large:
        share = F.coalesce(*(F.when(F.col("lang") == language, F.lit(part)) for language, part in large.items()), F.lit(1.0))
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    rows = (labelled.mapInArrow(_count_batches, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    languages = tuple(sorted(sizes))
    column = np.searchsorted(np.array(languages, object), np.array(rows["lang"].to_pylist(), object))
    bucket, n = rows["bucket"].to_numpy(), rows["n"].to_numpy()
    counts = np.full((BUCKETS, len(languages)), 0.5)
    counts[bucket[bucket >= 0], column[bucket >= 0]] += n[bucket >= 0]
    prior = np.array([sizes[language] for language in languages], float)
    return LanguageModel(languages, np.log(prior / prior.sum()),
                         np.log(counts / counts.sum(axis=0)).astype(np.float32))


def posteriors(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Probability of each language (columns) for each text (rows)."""
    buckets, owner = ngram_buckets(texts)
    total = np.stack([np.bincount(owner, model.weights[:, k][buckets], minlength=len(texts))
                      for k in range(len(model.languages))], axis=1) + model.prior
    total = np.exp(total - total.max(axis=1, keepdims=True))
    return total / total.sum(axis=1, keepdims=True)


def predict(docs: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """One row per document: the key, `lang_pred` and the posterior `score` of that language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def convert(part: pa.RecordBatch) -> dict[str, object]:
        fitted, texts = shared.value, texts_of(part)
        known = np.array([any(map(str.isalpha, text)) for text in texts]) & bool(fitted.languages)
        if not known.any():
            return {key: part.column(key), "lang_pred": [UNKNOWN] * len(texts), "score": np.zeros(len(texts))}
        chance = posteriors(fitted, texts)
        best = chance.argmax(axis=1)
        return {key: part.column(key),
                "lang_pred": [fitted.languages[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)],
                "score": np.where(known, chance.max(axis=1), 0.0)}

    kind = dict(docs.dtypes)[key]
    return map_texts(docs.select(key, "text"), "text", convert, f"{key} {kind}, lang_pred string, score double")
