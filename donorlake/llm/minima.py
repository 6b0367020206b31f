"""Positions whose value is the least of some window, with the range they rule."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def _slide(values: np.ndarray, width: int, best: Callable) -> np.ndarray:
    """Best value of each window of ``width`` values, by doubling."""
    size = 1
    while size * 2 <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    return best(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def window_minima(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(at, left, right) of each value that is the least of a window of ``width``.

    Between ``left`` and ``right``, both included, nothing is smaller, and
    nothing before ``at`` is equal: these are the nodes of the Cartesian tree
    that span at least ``width`` values.  A zero ends every range and rules none.
    """
    none = np.zeros(0, dtype=np.int64)
    if len(values) < width:
        return none, none, none
    least = np.pad(_slide(values, width, np.minimum), width - 1)
    at = np.flatnonzero(values == _slide(least, width, np.maximum))
    found = values[at].tolist()
    before, after, open_ = [-1] * len(found), [len(found)] * len(found), []
    # Whatever bounds such a range is itself the least of a window, so the others need no look.
    for i, value in enumerate(found):
        while open_ and found[open_[-1]] > value:
            after[open_.pop()] = i
        if open_:
            before[i] = open_[-1]
        open_.append(i)
    edges = np.concatenate([at, [len(values), -1]])
    left, right = edges[np.array(before, dtype=np.int64)] + 1, edges[np.array(after, dtype=np.int64)] - 1
    wide = (right - left + 1 >= width) & (values[at] > 0)
    return at[wide], left[wide], right[wide]
