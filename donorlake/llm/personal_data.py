"""Personal data in texts: fixed formats, and further spans by weak supervision.

Emails, IP addresses, card and phone numbers in their usual formats always
count.  Looser candidates (addresses written with "(at)", phone numbers without
a country code, identity numbers, named persons) are judged without any labels:

1. Three labelers vote on each candidate or abstain: its format, a gazetteer,
   and the words before it.
2. Votes and marks of all candidates are counted by pattern.  Expectation-
   maximisation over these counts estimates how reliable each labeler is (Dawid
   and Skene 1979) and how probable each pattern is personal data.
3. A logistic regression learns those probabilities from votes and marks
   together and decides which further spans are added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from donorlake.llm.shared import stored

KINDS = ["email", "ip", "card", "phone", "identity", "person"]
ADDED_FROM = 0.5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPELLED = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}"
                      r"(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]{1,63}){1,4}")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])")
_IDENTITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_PERSON = re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.? [A-Z][a-z]{1,20}(?: [A-Z][a-z]{1,20})?\b")

# Top-level domains, issuer digits and given names that support a candidate.
_ENDINGS = {"com", "org", "net", "edu", "gov", "io", "info", "uk", "de", "fr", "es", "eu", "us", "ca", "ch", "it"}
_ISSUERS = "3456"
_NAMES = {"Anna", "Carlos", "Charles", "David", "Elena", "Emma", "Hans", "Jean", "John", "Jose", "Laura", "Lucia", "Maria",
          "Marie", "Mary", "Michael", "Paul", "Peter", "Pierre", "Robert", "Sarah", "Sophie", "Thomas", "William"}
# Words that speak for or against personal data just before a candidate.
_FOR = re.compile(r"\b(?:call|phone|tel|mobile|fax|e-?mail|contact|write|card|visa|ssn|name|dear|signed|reach)\b", re.I)
_AGAINST = re.compile(r"\b(?:order|invoice|isbn|version|page|figure|table|chapter|section|part)\b", re.I)

_SPAN = "struct<start:int,kind:int,stop:int,base:boolean,votes:int,marks:int>"


def _luhn(digits: str) -> bool:
    turned = [int(d) for d in reversed(digits)]
    return sum(turned[::2]) % 10 == -sum(d * 2 - 9 * (d > 4) for d in turned[1::2]) % 10


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses; the part before each @ is walked once, so long runs stay cheap."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        free = found.end() if found else at + 1
        if found:
            yield start, free
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed formats, in order."""
    spans = [(a, 0, b) for a, b in _emails(text)] if "@" in text else []
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(x) < 4 and int(x or 0) < 256 for x in (part.lstrip("0") for part in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans)


def _looser(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Further candidates that touch neither a base span nor each other."""
    found = [(m.start(), kind, m.end()) for kind, pattern in ((0, _SPELLED), (3, _LOCAL_PHONE), (4, _IDENTITY), (5, _PERSON))
             if kind or "at)" in text or "at]" in text for m in pattern.finditer(text)]
    kept: list[tuple[int, int, int]] = []
    taken = iter([*base, (len(text) + 1, 0, len(text) + 1)])
    ahead, end = next(taken), 0
    for span in sorted(found):
        while ahead[2] <= span[0]:
            ahead = next(taken)
        if span[0] >= end and span[2] <= ahead[0]:
            kept.append(span)
            end = span[2]
    return kept


def _votes(text: str, start: int, kind: int, end: int, base: bool) -> int:
    """The three labelers' votes as base-3 digits: 0 against, 1 abstains, 2 for."""
    span, before = text[start:end], text[max(0, start - 40):start]
    digits = [c for c in span if c.isdigit()]
    shape = 2 if base or (kind == 4 and span[:3] not in ("000", "666") and span[0] != "9") or (kind == 5 and span.count(" ") > 1) \
        else 0 if digits and len(set(digits)) < 3 else 1
    if kind == 0:
        known = 2 if re.split(r"[.)\] ]", span)[-1].lower() in _ENDINGS else 0
    elif kind == 2:
        known = 2 if digits[0] in _ISSUERS else 0
    elif kind == 5:
        known = 2 if _NAMES & set(span.split(" ")) else 1
    else:
        known = 1
    cue = 2 if _FOR.search(before) else 0 if _AGAINST.search(before) else 1
    return shape * 9 + known * 3 + cue


def _marks(text: str, start: int, end: int) -> int:
    """Bits that only the final classifier sees: glued to a word before or after, short, many separators."""
    span = text[start:end]
    return (text[start - 1:start].isalnum() << 0 | text[end:end + 1].isalnum() << 1 | (len(span) < 12) << 2
            | (sum(not c.isalnum() for c in span) > 3) << 3)


def _span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["start", "kind", "stop", "base", "votes", "marks"]
    kind_of = pa.list_(pa.struct([(n, pa.bool_() if n == "base" else pa.int32()) for n in names]))
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            rows = []
            for text in part.column("text"):
                text = text.as_py() or ""
                base = base_spans(text)
                rows.append([dict(zip(names, (a, k, b, fixed, _votes(text, a, k, b, fixed), _marks(text, a, b))))
                             for fixed, spans in ((True, base), (False, _looser(text, base))) for a, k, b in spans])
            yield pa.record_batch({"doc_id": part.column("doc_id"), "found": pa.array(rows, kind_of)})


def candidate_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, found): base spans and looser candidates of each text with votes and marks."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(_span_batches, f"doc_id long, found array<{_SPAN}>")


def estimate(patterns: list[Row], rounds: int = 50) -> np.ndarray:
    """Probability that a pattern (kind, votes, marks, times) is personal data, by EM over its votes."""
    times = np.array([p.times for p in patterns], dtype=float)
    kinds = np.array([p.kind for p in patterns])
    votes = np.array([[p.votes // 9, p.votes // 3 % 3, p.votes % 3] for p in patterns])
    truth = np.clip((votes.mean(axis=1)) / 2, 0.05, 0.95)
    for _ in range(rounds):
        odds = np.zeros(len(patterns))
        for kind in np.unique(kinds):
            own = kinds == kind
            rate = ((times * truth)[own].sum() + 1) / (times[own].sum() + 2)
            odds[own] = np.log(rate / (1 - rate))
        for labeler in votes.T:
            for vote in range(3):
                said = labeler == vote
                yes = ((times * truth)[said].sum() + 1) / ((times * truth).sum() + 3)
                no = ((times * (1 - truth))[said].sum() + 1) / ((times * (1 - truth)).sum() + 3)
                odds[said] += np.log(yes / no)
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth


def classify(patterns: list[Row], truth: np.ndarray, steps: int = 30) -> np.ndarray:
    """Final probability of each pattern: logistic regression on kind, votes and marks (Newton steps)."""
    columns = [np.ones(len(patterns))]
    columns += [np.array([p.kind == k for p in patterns], float) for k in range(len(KINDS))]
    columns += [np.array([p.votes // 3 ** i % 3 == v for p in patterns], float) for i in range(3) for v in (0, 2)]
    columns += [np.array([p.marks >> b & 1 for p in patterns], float) for b in range(4)]
    x, times = np.stack(columns, axis=1), np.array([p.times for p in patterns], dtype=float)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (times * (truth - p)) - w
        w += np.linalg.solve((x * (times * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope)
    return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): for each row the base spans and the added ones, by start, then kind.

    A span is (start, kind, stop, base) in code points, the stop exclusive and
    the kind an index of ``KINDS``.  Null and empty texts have no spans.
    """
    found = stored(candidate_spans(docs), "spans")
    # Kinds, votes and marks have at most 6 * 27 * 16 patterns, however many texts there are.
    patterns = found.select(F.explode("found").alias("s")).groupBy("s.kind", "s.votes", "s.marks") \
        .agg(F.count("*").alias("times")).orderBy("kind", "votes", "marks").collect()
    sure = []
    if patterns:
        final = classify(patterns, estimate(patterns))
        sure = [(p.kind * 27 + p.votes) * 16 + p.marks for p, chance in zip(patterns, final) if chance >= ADDED_FROM]
    code = lambda s: (s["kind"] * 27 + s["votes"]) * 16 + s["marks"]
    kept = F.filter("found", lambda s: s["base"] | F.array_contains(F.array(*map(F.lit, [-1, *sure])), code(s)))
    return found.select("doc_id", F.sort_array(F.transform(
        kept, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["stop"].alias("stop"),
                                 s["base"].alias("base")))).alias("spans"))


def _listed(spans: Column) -> Column:
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["stop"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["base"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(4)]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
