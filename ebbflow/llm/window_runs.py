"""Runs of neighbouring windows that share a seed: a small index of which windows may occur elsewhere.

The seed of a window is the lowest hash among the short strings in it. Equal
windows have equal seeds, wherever they are, so a window whose seed no other run
has cannot occur again. Neighbouring windows mostly share their seed, so there is
one row for many windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ebbflow.llm.arrays import RangeHash, inside, mix, sliding_max, sliding_min, spread


@dataclass
class Runs:
    """Of each run: row, first window (counted from the row's start), windows, seed, hash of its whole content, and
    whether its seed lies in it more than once, so that its windows may equal one another."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    seed: np.ndarray
    body: np.ndarray
    loops: np.ndarray


def window_runs(values: np.ndarray, offsets: np.ndarray, window: int, seed: int) -> Runs:
    """Runs of the windows of `window` values; row i holds values[offsets[i]:offsets[i + 1]]."""
    hashes = RangeHash(values)
    grams = hashes.windows(seed)
    lowest = sliding_min(grams, window - seed + 1) if len(values) >= window else np.empty(0, np.uint64)
    ok = inside(offsets, window, len(lowest))
    if not ok.any():
        none = np.empty(0, np.int64)
        return Runs(none, none, none, none.view(np.uint64), none.view(np.uint64), none.astype(bool))
    edge = np.ones(len(lowest), dtype=bool)
    edge[1:] = (lowest[1:] != lowest[:-1]) | (ok[1:] != ok[:-1])
    edge[offsets[(offsets > 0) & (offsets < len(edge))]] = True
    first = np.flatnonzero(edge)
    count = np.diff(np.append(first, len(lowest)))
    first, count = first[ok[first]], count[ok[first]]
    row = np.searchsorted(offsets, first, "right") - 1
    low, end = lowest[first], first + count + window - seed
    # Places that are the lowest of some window: few, and all places of a run's seed are among them.
    padded = np.concatenate((np.zeros(window - seed, np.uint64), lowest, np.zeros(window - seed, np.uint64)))
    places = np.flatnonzero(sliding_max(padded, window - seed + 1) == grams)
    begin = np.searchsorted(places, first)
    each, at = spread(begin, np.searchsorted(places, end) - begin)
    loops = np.bincount(each[grams[places[at]] == low[each]], minlength=len(first)) > 1
    body = mix(hashes(first, first + count + window - 1) + count.astype(np.uint64))
    return Runs(row, first - offsets[row], count, low, body, loops)
