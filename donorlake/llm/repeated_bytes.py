"""Removal of byte strings that occur more than once in a corpus.

Every 200-byte string that starts at two places or more marks its bytes, and
what is marked goes.  Suffixes are compared by a column-wise construction of
the Burrows-Wheeler order for many texts at once (Bauer, Cox and Rosone 2013;
aligned as by Durbin 2014): each round puts one more byte in front of every
text, which turns the order of their suffixes and their common prefixes into
the next ones with one stable sort.

A document has too many bytes for as many rounds, so texts enter as short
strings around anchors:

1. In each 200-byte string, the 64-byte run with the lowest hash is its anchor.
   Equal strings have equal anchors at equal places.
2. Strings whose anchor occurs once cannot repeat.  The others are cut out of
   the texts, neighbouring ones with one anchor together.
3. Texts with one anchor, aligned by it, go through at most 336 rounds.  The
   shuffle's files bring them in order, and a task holds one batch of groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlake.llm.minima import window_minima
from donorlake.llm.shared import stored
from donorlake.llm.words import byte_run_hashes, text_slices

LENGTH = 200
ANCHOR = 64
_REACH = LENGTH - ANCHOR  # an anchor starts at most so far into its string
_COLUMNS = _REACH + LENGTH
BATCH = 8_000
# Groups of more strings than this are dealt again by what their strings have around the anchor.
LARGE = 20_000
_STEP = 8
_CUT = {"doc_id": pa.int64(), "body": pa.int64(), "family": pa.int64(), "start": pa.int32(), "before": pa.int32(),
        "piece": pa.binary()}


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, _, data, offsets in text_slices(batch.column("text")):
        yield first, data, offsets


def _anchor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in _rows(batch):
            runs = byte_run_hashes(data, ANCHOR) | np.uint64(1)
            outside = np.zeros(len(data) + 1, dtype=np.int32)  # runs that would end in the next text
            np.add.at(outside, np.maximum(offsets[1:] - ANCHOR + 1, offsets[:-1]), 1)
            np.add.at(outside, offsets[1:], -1)
            runs[np.cumsum(outside)[:len(runs)] > 0] = 0
            at, left, right = window_minima(runs, _REACH + 1)
            row = np.searchsorted(offsets, at, side="right") - 1
            low, high = np.maximum(left, at - _REACH), np.minimum(at, right - _REACH)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(first + row)), "body": batch.column("body").take(pa.array(first + row)),
                "anchor": pa.array(runs[at].view(np.int64)),
                "place": pa.array(((at - offsets[row]) << 16) | (at - low) << 8 | (at - high))})


def _cutter(large: int) -> Callable:
    """Cuts the strings around each anchor in the list ``at``, with the family they belong to."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {k: [] for k in _CUT}
            for doc_id, body, text, anchors in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "body", "text", "at"))):
                data = text.encode()
                for a in anchors:
                    for family, far, near in _families(data, a["anchor"], a["place"], a["often"] > large):
                        at = a["place"] >> 16
                        for key, value in zip(out, (doc_id, body, family, at - far, far, data[at - far:at - near + LENGTH])):
                            out[key].append(value)
                if len(out["piece"]) >= 20_000:
                    yield _cut_batch(out)
                    out = {k: [] for k in out}
            yield _cut_batch(out)
    return cut


def _families(data: bytes, anchor: int, place: int, large: bool) -> Iterator[tuple[int, int, int]]:
    """(family, far, near): strings that start from far to near bytes before the anchor.

    In a large family they are parted by every ``_STEP`` starts and by the
    bytes that all strings of such a part have in common.
    """
    at, far, near = place >> 16, place >> 8 & 255, place & 255
    if not large:
        yield anchor, far, near
        return
    for edge in range(near // _STEP * _STEP, far + 1, _STEP):
        common = data[max(0, at - edge):at - edge - _STEP + 1 + LENGTH]
        digest = hashlib.blake2b(common, digest_size=8, key=bytes([edge])).digest()
        yield int.from_bytes(digest, "big", signed=True), min(edge + _STEP - 1, far), max(edge, near)


def _cut_batch(out: dict[str, list]) -> pa.RecordBatch:
    return pa.record_batch({k: pa.array(v, _CUT[k]) for k, v in out.items()})


def _least(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Least of values[first..last] for many ranges, from a table of power-of-two spans."""
    table = [values]
    while 2 ** len(table) <= len(values):
        half = 2 ** (len(table) - 1)
        table.append(np.concatenate([np.minimum(table[-1][:-half], table[-1][half:]), table[-1][-half:]]))
    level = np.frexp(last - first + 1)[1] - 1
    spans = np.stack(table)
    return np.minimum(spans[level, first], spans[level, last - (1 << level) + 1])


def repeated_starts(pieces: list[bytes], before: np.ndarray, families: np.ndarray) -> list[np.ndarray]:
    """Where in each piece a string of ``LENGTH`` bytes starts that its family has elsewhere too.

    ``before`` is the number of bytes ahead of a piece's anchor.  Pieces come
    sorted by family.
    """
    count, sizes = len(pieces), np.array([len(p) for p in pieces])
    signs = np.zeros((_COLUMNS, count), dtype=np.uint16)  # 0 is no byte
    rows = np.repeat(np.arange(count), sizes)
    inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    signs[inside + _REACH - before[rows], rows] = np.frombuffer(b"".join(pieces), dtype=np.uint8).astype(np.uint16) + 1
    family = np.unique(families, return_inverse=True)[1].astype(np.uint16)
    order, common = np.arange(count), np.zeros(count, dtype=np.int16)
    repeated = np.zeros((_REACH + 1, count), dtype=bool)
    for column in range(_COLUMNS - 1, -1, -1):
        sign = signs[column, order]
        moved = np.argsort(sign, kind="stable")
        moved = moved[np.argsort(family[order[moved]], kind="stable")]
        same = (sign[moved[1:]] == sign[moved[:-1]]) & (sign[moved[1:]] > 0) & (family[order[moved[1:]]] == family[order[moved[:-1]]])
        fresh = np.zeros(count, dtype=np.int16)
        pairs = np.flatnonzero(same)
        if len(pairs):
            fresh[pairs + 1] = 1 + _least(common, moved[pairs] + 1, moved[pairs + 1])
        order, common = order[moved], fresh
        if column <= _REACH:
            hit = np.flatnonzero(common >= LENGTH)
            repeated[column, order[hit]] = repeated[column, order[hit - 1]] = True
    columns, rows = np.nonzero(repeated)
    by_row = np.argsort(rows, kind="stable")
    starts = columns[by_row] - _REACH + before[rows[by_row]]
    return np.split(starts, np.searchsorted(rows[by_row], np.arange(1, count)))


def _mark_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated starts for each distinct piece; pieces arrive sorted by family."""
    def marked(rows: pa.Table) -> pa.RecordBatch:
        pieces, before = rows["piece"].to_pylist(), rows["before"].to_numpy()
        starts = repeated_starts(pieces, before, rows["family"].to_numpy())
        runs = []
        for piece, own, times in zip(pieces, starts, rows["times"].to_pylist()):
            own = np.arange(len(piece) - LENGTH + 1) if times > 1 else own
            cut = np.flatnonzero(np.diff(own) > 1)
            runs.append([{"first": int(a), "last": int(b)} for a, b in zip(
                own[np.concatenate([[0], cut + 1])], own[np.concatenate([cut, [-1]])])] if len(own) else [])
        return pa.record_batch({"family": rows["family"].combine_chunks(), "digest": rows["digest"].combine_chunks(),
                                "runs": pa.array(runs, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))})

    held: pa.Table | None = None
    for batch in batches:
        held = pa.table(batch) if held is None else pa.concat_tables([held, pa.table(batch)])
        if len(held) < BATCH:
            continue
        families = held["family"].to_numpy()
        full = int(np.searchsorted(families, families[-1]))  # the last family may go on
        for at in _family_cuts(families[:full]):
            yield marked(held.slice(*at))
        held = held.slice(full)
    if held is not None and len(held):
        for at in _family_cuts(held["family"].to_numpy()):
            yield marked(held.slice(*at))


def _family_cuts(families: np.ndarray) -> Iterator[tuple[int, int]]:
    """(offset, length) of batches of whole families."""
    first = 0
    while first < len(families):
        last = min(first + BATCH, len(families))
        if last < len(families):
            whole = int(np.searchsorted(families, families[last]))
            last = whole if whole > first else int(np.searchsorted(families, families[last], side="right"))
        yield first, last - first
        first = last


def _kept_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: dict[str, list] = {k: [] for k in ("kept", "n_bytes", "n_removed", "n_spans")}
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
            change = np.zeros(len(data) + 1, dtype=np.int32)
            for span in spans.as_py() or []:
                change[span["first"]] += 1
                change[span["last"] + LENGTH] -= 1
            gone = np.cumsum(change)[:-1] > 0
            for key, value in zip(out, (data[~gone].tobytes(), len(data), int(gone.sum()),
                                        int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))):
                out[key].append(value)
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "kept": pa.array(out.pop("kept"), pa.binary()),
                               **{k: pa.array(v, pa.int64()) for k, v in out.items()}})


def without_repeats(docs: DataFrame, large: int = LARGE) -> DataFrame:
    """Each row's doc_id, kept (the bytes that remain), n_bytes, n_removed and n_spans.

    Needs doc_id and text; null texts are empty.  Every copy of a repeated
    string goes, the first one too.  Rows that repeat an id are judged by their
    own texts.  Texts under ``LENGTH`` bytes stay whole.  Families of over
    ``large`` strings are parted further; the result does not depend on it.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")) \
        .withColumn("body", F.xxhash64("text"))
    anchors = stored(texts.where(F.octet_length("text") >= LENGTH)
                     .mapInArrow(_anchor_batches, "doc_id long, body long, anchor long, place long"), "anchors")
    often = anchors.groupBy("anchor").agg(F.count("*").alias("often")).where("often > 1")
    wanted = anchors.join(often, "anchor").groupBy("doc_id", "body") \
        .agg(F.collect_set(F.struct("anchor", "place", "often")).alias("at"))
    same = lambda x, y: F.col(f"{x}.doc_id").eqNullSafe(F.col(f"{y}.doc_id")) & (F.col(f"{x}.body") == F.col(f"{y}.body"))
    cuts = texts.alias("t").join(wanted.alias("w"), same("t", "w")).select("t.doc_id", "t.body", "text", "at") \
        .mapInArrow(_cutter(large), "doc_id long, body long, family long, start int, before int, piece binary")
    cuts = stored(cuts.withColumn("digest", F.xxhash64("piece", "before")), "pieces")
    pieces = cuts.groupBy("family", "digest", "before").agg(F.first("piece").alias("piece"), F.count("*").alias("times"))
    marks = pieces.repartition("family").sortWithinPartitions("family", "digest") \
        .mapInArrow(_mark_batches, "family long, digest long, runs array<struct<first:int,last:int>>")
    spans = cuts.select("doc_id", "body", "family", "digest", "start").join(marks, ["family", "digest"]) \
        .select("doc_id", "body", "start", F.explode("runs").alias("run")).groupBy("doc_id", "body") \
        .agg(F.collect_set(F.struct((F.col("start") + F.col("run.first")).alias("first"),
                                    (F.col("start") + F.col("run.last")).alias("last"))).alias("spans"))
    return texts.alias("t").join(stored(spans, "spans").alias("w"), same("t", "w"), "left").select("t.doc_id", "text", "spans") \
        .mapInArrow(_kept_batches, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without its repeated strings, as a digest."""
    return without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
