"""Secrets in texts: fixed formats, and credentials whose parts only tell together.

Assigned passwords and tokens, access key ids and long hexadecimal strings
always count.  Weaker parts are common in harmless text: a login name, a random
looking string, the address of a service.  They count only where parts that
complement each other stand close together:

1. Patterns find the parts of each text and say which role they play.
2. An interval join links every part to parts of the other roles that lie within
   ``REACH`` characters of it in the same scope, which ends at a blank line.  All
   parts of a text are in its own row, so the join needs no shuffle; parts of one
   role don't overlap, so a binary search finds the nearest.
3. A secret needs an identifier or an endpoint, an identifier a secret, and an
   endpoint both.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlake.llm.shared import listed_spans

KINDS = ["assign", "access", "hex", "identifier", "secret", "endpoint"]
ASSIGN, ACCESS, HEX, IDENTIFIER, SECRET, ENDPOINT = range(len(KINDS))
REACH = 300

_ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?([A-Za-z0-9+/_.=-]+)", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]++")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+")
_SCOPE_END = re.compile(r"\n[ \t\r]*+\n")

# Names that introduce a login or a secret; their value is the part.
_LOGIN = re.compile(r"(?<![A-Za-z0-9])(?:user(?:_?name|_?id)?|login|account(?:_?id)?|client_?id|access_?key(?:_?id)?)"
                    r"[\"']?\x20*+[:=]\x20*+[\"']?([A-Za-z0-9@+/_.-]{3,}+)", re.A | re.I)
_NAMED = re.compile(r"(?<![A-Za-z0-9])(?:pwd|pass|passphrase|credentials?|auth|private_?key|access_?key|signature)"
                    r"[\"']?\x20*+[:=]\x20*+[\"']?([A-Za-z0-9+/_.=!#$%&*-]{6,}+)", re.A | re.I)
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}")
_ENDPOINT = re.compile(r"(?<![A-Za-z0-9])[a-z][a-z0-9+]{1,15}://[A-Za-z0-9._~:@%-]++", re.A)

_SPAN = "struct<start:int,kind:int,stop:int,base:boolean>"
Span = tuple[int, int, int]


def base_spans(text: str) -> list[Span]:
    """(start, kind, end) of the fixed formats, by start, then kind."""
    spans = [(m.start(), ASSIGN, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    spans += [(m.start(), ACCESS, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), HEX, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def _looks_random(value: str) -> bool:
    """Capitals, small letters and digits mixed, with few repeats: keys, not words or paths."""
    return (any(c.isdigit() for c in value) and any("a" <= c <= "z" for c in value) and any("A" <= c <= "Z" for c in value)
            and len(set(value)) * 2 > min(len(value), 40))


def weak_parts(text: str) -> list[Span]:
    """Parts of credentials that prove nothing alone, by start; parts of one kind don't overlap."""
    logins = [(m.start(1), IDENTIFIER, m.end(1)) for m in _LOGIN.finditer(text)] if "=" in text or ":" in text else []
    named = [(m.start(1), SECRET, m.end(1)) for m in _NAMED.finditer(text)] if "=" in text or ":" in text else []
    taken = {start for start, _, _ in logins + named}
    random = [(m.start(), SECRET, m.end()) for m in _RANDOM.finditer(text) if m.start() not in taken and _looks_random(m[0])]
    ends = [(m.start(), ENDPOINT, m.end()) for m in _ENDPOINT.finditer(text)] if "://" in text else []
    secrets: list[Span] = []
    for span in sorted(named + random):
        if not secrets or span[0] >= secrets[-1][2]:
            secrets.append(span)
    return sorted(logins + secrets + ends)


class _Role:
    """Where the parts of one role stand; finds the nearest to an interval by binary search."""

    def __init__(self, spans: list[Span]):
        self.starts = np.array([a for a, _, _ in spans], dtype=np.int64)
        self.stops = np.maximum.accumulate(np.array([b for _, _, b in spans], dtype=np.int64))

    def meets(self, low: int, high: int) -> bool:
        before = int(np.searchsorted(self.starts, high))
        return before > 0 and bool(self.stops[before - 1] > low)


def linked_parts(text: str, base: list[Span], weak: list[Span]) -> list[Span]:
    """The weak parts that stand with their complements."""
    free = _clear_of(weak, base)
    if not free:
        return []
    roles = {role: _Role([s for s in sorted(base + free) if s[1] in kinds])
             for role, kinds in ((IDENTIFIER, (ACCESS, IDENTIFIER)), (SECRET, (ASSIGN, SECRET)), (ENDPOINT, (ENDPOINT,)))}
    borders = np.array([0, *(m.end() for m in _SCOPE_END.finditer(text)), len(text)], dtype=np.int64)
    kept = []
    for start, kind, stop in free:
        scope = int(np.searchsorted(borders[:-1], start, side="right"))
        low, high = max(start - REACH, int(borders[scope - 1])), min(stop + REACH, int(borders[scope]))
        near = {role: places.meets(low, high) for role, places in roles.items() if role != kind}
        if near[SECRET] if kind == IDENTIFIER else any(near.values()) if kind == SECRET else all(near.values()):
            kept.append((start, kind, stop))
    return kept


def _clear_of(spans: list[Span], base: list[Span]) -> list[Span]:
    """Those of ``spans`` that touch no base span."""
    taken = _Role(base)
    return [s for s in spans if not taken.meets(s[0], s[2])]


def _secret_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind_of = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32()), ("base", pa.bool_())]))
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            rows = []
            for text in part.column("text"):
                text = text.as_py() or ""
                base = base_spans(text)
                found = sorted([(*s, True) for s in base] + [(*s, False) for s in linked_parts(text, base, weak_parts(text))])
                rows.append([{"start": a, "kind": k, "stop": b, "base": fixed} for a, k, b, fixed in found])
            yield pa.record_batch({"doc_id": part.column("doc_id"), "spans": pa.array(rows, kind_of)})


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): for each row its secrets, by start, then kind.

    ``docs`` needs doc_id and text; other columns are ignored.  A span is (start,
    kind, stop, base) in code points, the stop exclusive and the kind an index of
    ``KINDS``; base spans are the fixed formats.  Null and empty texts have no
    spans.  Every row is answered by itself, also repeated ones and rows without
    doc_id.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(_secret_batches, f"doc_id long, spans array<{_SPAN}>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{KINDS[k]}") for k in (ASSIGN, ACCESS, HEX)],
                        F.sha2(listed_spans(base, KINDS), 256).alias("base_sha256"),
                        listed_spans(F.col("spans"), KINDS).alias("spans"))
