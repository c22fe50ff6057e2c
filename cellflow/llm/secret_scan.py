"""Search for secrets: one Aho-Corasick pass finds keywords, patterns run anchored at the hits only.

Kinds of spans:

- `assign`: a password, secret, token or API key that is given a value of six characters or more;
- `access`: a cloud access key id, `AKIA` and capitals or digits, 20 characters or more;
- `hex`: a run of 24 or more lower-case hexadecimal digits;
- `checked`: a code-hosting or package-registry token whose last six characters are the checksum
  (CRC-32 in base 62) of the thirty before them, so that a look-alike isn't reported.

Spans of one kind never overlap; those of different kinds may. Offsets count code points, the end is
exclusive. A null text is empty and has no spans. Texts are scanned whole.
"""

from __future__ import annotations

import re
import string
import zlib
from functools import cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from cellflow.llm.batches import map_texts, texts_of

KINDS = ("assign", "access", "hex", "checked")
PATTERNS = {
    "assign": re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A),
    "access": re.compile(r"(AKIA[A-Z0-9]+)"),
    "hex": re.compile(r"([0-9a-f]+)"),
    "checked": re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{36})(?![0-9A-Za-z])"),
}
LEAST = {"assign": 6, "access": 20, "hex": 24, "checked": 36}
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
SPANS = "array<struct<kind:string,start:int,end:int>>"


@cache
def _automaton() -> ahocorasick.Automaton:
    """Keywords with their kind; any four hexadecimal digits are a keyword of `hex`."""
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    for digits in product("0123456789abcdef", repeat=4):
        found.add_word("".join(digits), ("hex", 4))
    found.make_automaton()
    return found


def checksum62(body: str) -> str:
    """CRC-32 of an ASCII text as six digits in base 62."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, by start and then in the order of KINDS."""
    reached = dict.fromkeys(KINDS, 0)
    spans = []
    folded = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")  # ASCII letters only
    for last, (kind, length) in _automaton().iter(folded):
        start = last + 1 - length
        if start < reached[kind] or not (match := PATTERNS[kind].match(text, start)):
            continue
        reached[kind] = match.end()
        value = match[1]
        if len(value) >= LEAST[kind] and (kind != "checked" or checksum62(value[:30]) == value[30:]):
            spans.append((kind, start, match.end()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def scan(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document: the key and `spans`, an array of (kind, start, end)."""
    kind_of_key = dict(docs.dtypes)[key]
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def convert(part: pa.RecordBatch) -> dict[str, object]:
        found = [[dict(zip(("kind", "start", "end"), span, strict=True)) for span in find_secrets(text)]
                 for text in texts_of(part)]
        return {key: part.column(key), "spans": pa.array(found, spans)}

    return map_texts(docs.select(key, "text"), "text", convert, f"{key} {kind_of_key}, spans {SPANS}")
