"""Find credentials in whole texts.

An Aho-Corasick automaton walks each text once and reports where keywords begin; regular
expressions are only tried there. Tokens that carry a checksum are reported only if
it is right. Hexadecimal runs have no keyword and are searched for directly.

Defined results for odd rows: a null or empty text has no secrets; rows that repeat
a ``doc_id``, or lack one, are scanned each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.tables import documents

#: In the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "checked"]

MIN_VALUE, MIN_ACCESS = 6, 20
_HEX = re.compile("[0-9a-f]{24,}")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
#: Access tokens of code and package hosts: 30 random characters and their CRC-32 in base 62.
_CHECKED = re.compile("(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

#: Lower-cased keywords, and the kind each one begins.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "api_key": "assign", "apikey": "assign",
    "akia": "access",
    "ghp_": "checked", "gho_": "checked", "ghu_": "checked", "ghs_": "checked", "ghr_": "checked", "npm_": "checked",
}


def checksum(body: str) -> str:
    """The six characters that end a token with this random part."""
    value, out = crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = _DIGITS[digit] + out
    return out


@lru_cache(1)
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def _end(kind: str, text: str, start: int) -> tuple[int, bool]:
    """Where a match at ``start`` ends (``start`` if there is none), and whether it counts."""
    match = {"assign": _ASSIGN, "access": _ACCESS, "checked": _CHECKED}[kind].match(text, start)
    if not match:
        return start, False
    if kind == "assign":
        return match.end(), len(match[2]) >= MIN_VALUE
    if kind == "access":
        return match.end(), len(match[0]) >= MIN_ACCESS
    return match.end(), checksum(match[1]) == match[2]


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Spans ``(start, kind, end)`` in code points, ``kind`` as a position in ``KINDS``.
    The spans of one kind don't overlap; the leftmost goes first."""
    lowered = text.lower()
    if len(lowered) != len(text):  # a few letters have two code points in lower case
        lowered = "".join(c.lower() if c.isascii() else c for c in text)
    found = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    after = dict.fromkeys(KINDS, 0)
    for last, (length, kind) in _keywords().iter(lowered):
        start = last - length + 1
        if start >= after[kind]:
            end, counts = _end(kind, text, start)
            after[kind] = max(after[kind], end)
            if counts:
                found.append((start, KINDS.index(kind), end))
    return sorted(found)


def secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``(kind, start, end)`` by start, for each row."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(text or "")] for text in map(pa.StringScalar.as_py, batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, spans array<struct<kind string, start long, end long>>")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document how many secrets of each kind it holds, where they are, and a
    digest of the places found by pattern alone."""
    count = lambda kind: F.expr(f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS BIGINT)").alias(f"n_{kind}")
    places = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return secrets(documents(spark, base_dir)).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(F.expr(places.format("filter(spans, s -> s.kind <> 'checked')")), 256).alias("base_sha256"),
        F.expr(places.format("spans")).alias("spans"), count("checked"))
