"""Remove passages that repeat across documents, found by content-defined chunks of lines.

A chunk starts at a line and ends with the line that brings it to MIN_WORDS words; another ends at a line and starts as
late as that allows. Its bounds depend on its own content alone, so a passage has the same chunks wherever it stands, and
every line of a repeated passage of MIN_WORDS words or more is in one of them. Rolling hashes over the lines' hashes
give each chunk's digest. A chunk that occurs again points to the first occurrence, by document key and then by place.
Chunks that are shifted against the same document by the same number of lines are joined to runs, whose bytes are compared
before they are removed.

So a run of MIN_WORDS words or more goes if one earlier place holds all of it, and each line that goes is still found
there or where that place points to. Defined results: a null text stays null; a text that is a repeat as a whole
becomes empty; blank lines go with the line before them; documents without a key are left as they are; all other text,
shorter repeats such as licence lines included, stays as it is. A passage that follows itself within a text stays once.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cellflow.llm.batches import map_texts, texts_of, with_texts, written

MIN_WORDS = 40
BASE, MASK = 0x9E3779B97F4A7C15, (1 << 64) - 1
MATCHES, PLACES = "_matches", "_places"


def _lines(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").split(b"\n")


def chunks_of(lines: list[bytes]) -> list[tuple[int, int, int]]:
    """Digest, first line and end of each chunk; blank lines count for neither end."""
    filled = [(at, len(split)) for at, line in enumerate(lines) if (split := line.split())]
    sums, powers, before, total = [0], [1], [0], 0
    for line in lines:
        sums.append((sums[-1] * BASE + xxh3_64_intdigest(line) + 1) & MASK)
        powers.append(powers[-1] * BASE & MASK)
    for _, count in filled:
        before.append(total := total + count)
    words = lambda start, end: before[end] - before[start]
    spans, end = set(), 0
    for start in range(len(filled)):
        while end < len(filled) and words(start, end) < MIN_WORDS:
            end += 1
        if words(start, end) >= MIN_WORDS:
            spans.add((start, end))
    start = 0
    for end in range(1, len(filled) + 1):
        while words(start + 1, end) >= MIN_WORDS:
            start += 1
        if words(start, end) >= MIN_WORDS:
            spans.add((start, end))
    places = [(filled[start][0], filled[end - 1][0] + 1) for start, end in sorted(spans)]
    return [((sums[end] - sums[start] * powers[end - start]) & MASK, start, end) for start, end in places]


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans that overlap or touch as one."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs


def without(text: str, matches: list[dict[str, object]]) -> str:
    """The text without the lines from `start` on that equal a match's `body`."""
    lines, gone = _lines(text), set()
    for match in matches:
        body = match["body"].split(b"\n")
        if lines[match["start"]:match["start"] + len(body)] == body:  # not only their hashes are equal
            gone.update(range(match["start"], match["start"] + len(body)))
    if not gone:
        return text
    kept, follows = [], False
    for at, line in enumerate(lines):
        follows = at in gone or follows and not line.strip()
        if not follows:
            kept.append(line)
    return b"\n".join(kept).decode("utf-8", "surrogatepass")


def remove_repeats(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents, with all their columns, without the passages that an earlier document or line holds."""
    kind = dict(docs.dtypes)[key]
    keyed = docs.where(F.col(key).isNotNull())

    def cut(part: pa.RecordBatch) -> dict[str, object]:
        found = [(row, digest - (1 << 63), start, end) for row, text in enumerate(texts_of(part)) for digest, start, end in chunks_of(_lines(text))]
        rows, digests, starts, ends = zip(*found, strict=True) if found else ((),) * 4
        return {key: part.column(key).take(pa.array(rows, pa.int64())), "digest": pa.array(digests, pa.int64()),
                "start": pa.array(starts, pa.int32()), "end": pa.array(ends, pa.int32())}

    chunks = written(map_texts(keyed.select(key, "text"), "text", cut, f"{key} {kind}, digest long, start int, end int"), "line-chunks")
    first = (chunks.groupBy("digest").agg(F.min(F.struct(F.col(key).alias("first_key"), F.col("start").alias("first_start"))).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("digest", "first.*"))
    # Within a text, only what lies behind the first occurrence repeats it.
    later = (F.col(key) != F.col("first_key")) | (F.col("start") >= F.col("first_start") + F.col("end") - F.col("start"))
    hits = (chunks.join(first, "digest").where(later).groupBy(key, "first_key", (F.col("start") - F.col("first_start")).alias("shift"))
            .agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    def join_chunks(part: pa.RecordBatch) -> dict[str, object]:
        found = [(row, start, end) for row, spans in enumerate(part.column("spans").to_pylist()) for start, end in joined([(s["start"], s["end"]) for s in spans])]
        rows, starts, ends = zip(*found, strict=True) if found else ((),) * 3
        rows, starts, ends = pa.array(rows, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())
        shift = part.column("shift").take(rows)
        return {key: part.column(key).take(rows), "start": starts, "first_key": part.column("first_key").take(rows),
                "first_start": pa.compute.subtract(starts, shift), "first_end": pa.compute.subtract(ends, shift)}

    place = ["first_key", "first_start", "first_end"]
    runs = hits.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict(join_chunks(batch)) for batch in batches),
                           f"{key} {kind}, start int, first_key {kind}, first_start int, first_end int")
    runs = written(runs, "line-runs")
    wanted = (runs.select(*place).distinct().groupBy(F.col("first_key").alias(key)).agg(F.collect_list(F.struct("first_start", "first_end")).alias(PLACES)))

    def bodies(part: pa.RecordBatch) -> dict[str, object]:
        found = []
        for row, (text, places) in enumerate(zip(texts_of(part), part.column(PLACES).to_pylist(), strict=True)):
            lines = _lines(text)
            found += [(row, p["first_start"], p["first_end"], b"\n".join(lines[p["first_start"]:p["first_end"]])) for p in places]
        rows, starts, ends, texts = zip(*found, strict=True) if found else ((),) * 4
        return {"first_key": part.column(key).take(pa.array(rows, pa.int64())), "first_start": pa.array(starts, pa.int32()),
                "first_end": pa.array(ends, pa.int32()), "body": pa.array(texts, pa.binary())}

    # This join and the last one take the same rows and columns, so Spark shuffles the documents once.
    firsts = map_texts(keyed.join(wanted, key), "text", bodies, f"first_key {kind}, first_start int, first_end int, body binary")
    matches = runs.join(firsts, place).groupBy(key).agg(F.collect_list(F.struct("start", "body")).alias(MATCHES))

    def clean(part: pa.RecordBatch) -> list[str | None]:
        return [without(text, found) if text and found else text
                for text, found in zip(part.column("text").to_pylist(), part.column(MATCHES).to_pylist(), strict=True)]

    return with_texts(docs, clean, keyed.join(matches, key, "left")).unionByName(docs.where(F.col(key).isNull()))
