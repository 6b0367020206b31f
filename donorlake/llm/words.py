"""Words and shingles of whole Arrow text columns, hashed without a loop over words.

Words are runs of bytes other than blanks and the control characters 9 to 13.
A 64-bit polynomial over the bytes, read off running sums, identifies a word;
a second one over word hashes identifies a run of words.  Everything works on
slices of bounded size, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP = np.uint64(0xD6E8FEB86659FD93)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_MARK = _BLANK.copy()  # ASCII that is neither letter nor digit
_MARK[:48] = _MARK[58:65] = _MARK[91:97] = _MARK[123:128] = True


class Words(NamedTuple):
    """Words of the rows first..last of a batch; row numbers count from first."""

    first: int
    last: int
    data: np.ndarray    # bytes of the slice
    starts: np.ndarray  # byte offset of each word
    ends: np.ndarray
    bounds: np.ndarray  # row r owns words bounds[r] to bounds[r + 1]
    offsets: np.ndarray  # row r owns bytes offsets[r] to offsets[r + 1]

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    both = []
    for base in (_BASE, inverse):
        steps = np.full(length, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def text_slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row offsets); a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def split_words(column: pa.Array, lower: bool = True, marks: bool = True) -> Iterator[Words]:
    """Words of every text, slice by slice; without ``marks``, punctuation parts words as blanks do."""
    for first, last, data, offsets in text_slices(column):
        if lower:
            data = _LOWER[data]
        solid = ~(_BLANK if marks else _MARK)[data]
        row_start = np.zeros(len(data) + 1, dtype=bool)
        row_start[offsets] = True
        before = np.empty(len(data), dtype=bool)
        if len(data):
            before[0] = False
            before[1:] = solid[:-1]
        starts = np.flatnonzero(solid & (~before | row_start[:-1]))
        after = np.empty(len(data), dtype=bool)
        if len(data):
            after[-1] = False
            after[:-1] = solid[1:]
        ends = np.flatnonzero(solid & (~after | row_start[1:])) + 1
        yield Words(first, last, data, starts, ends, np.searchsorted(starts, offsets), offsets)


def word_hashes(words: Words, first_bytes: int | None = None) -> np.ndarray:
    """One 64-bit hash for each word, or for its ``first_bytes``; equal words have equal hashes."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    room = max(SLICE_BYTES, 1 << int(len(words.data)).bit_length())
    power, inverse = _powers(room)
    sums = np.zeros(len(words.data) + 1, dtype=np.uint64)
    np.cumsum((words.data.astype(np.uint64) + np.uint64(1)) * power[:len(words.data)], out=sums[1:])
    ends = words.ends if first_bytes is None else np.minimum(words.ends, words.starts + first_bytes)
    return mix((sums[ends] - sums[words.starts]) * inverse[words.starts])


def byte_run_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` successive bytes."""
    count = len(data) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    power, inverse = _powers(max(SLICE_BYTES, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    return mix((sums[length:] - sums[:count]) * inverse[:count])


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` successive words, whatever rows they are in."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - length + 1, dtype=np.uint64)
    for i in range(length):
        out = out * _STEP + hashes[i:i + len(out)]
    return mix(out)


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words with row bounds.

    A text of fewer words has its whole sequence as one shingle, and a text
    without words has none.
    """
    hashes, counts = word_hashes(words), words.counts()
    sizes = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(bounds[-1], dtype=np.uint64)
    runs = run_hashes(hashes, length)
    long_rows = np.flatnonzero(counts >= length)
    if len(long_rows):
        n = sizes[long_rows]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        out[np.repeat(bounds[long_rows], n) + within] = runs[np.repeat(words.bounds[long_rows], n) + within]
    for row in np.flatnonzero((counts > 0) & (counts < length)):
        own = hashes[words.bounds[row]:words.bounds[row + 1]]
        out[bounds[row]] = run_hashes(own, len(own))[0] + np.uint64(len(own))
    return out, bounds
