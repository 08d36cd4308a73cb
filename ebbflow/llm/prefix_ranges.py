"""Keys by which similar sets always find each other: ranges of a prefix that ask for several shared shingles at once.

A set's shingles are ordered by their hashes. Two similar sets differ in few of them, so
if the first part of that order, the prefix, is cut into more ranges than they can
differ in, they agree on all of some range. A longer prefix puts more shingles into each
range, all of which must then be shared before two documents are compared. How long it
is follows the number of documents that would agree by chance.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

from ebbflow.llm.arrays import mix, running

#: Sets of similar size share a size class and are cut alike; each class reaches so many times as far as the one before.
CLASS_GROWTH = 1.25
#: How likely two unrelated documents are to share one shingle, at most.
CHANCE = 0.1


def shingles_needed(documents: int) -> float:
    """How many shared shingles a range should ask for, so that few of so many documents agree by chance."""
    return 1 + math.log(max(documents, 1)) / -math.log(CHANCE)


def size_classes(largest: int) -> np.ndarray:
    """First sizes of the size classes up to a size."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, int(bounds[-1] * CLASS_GROWTH)))
    return np.array(bounds)


@lru_cache(maxsize=4096)
def _parts(differ: int, least: int, needed: float) -> int:
    """Ranges to cut sets of at least `least` shingles into, so that hardly ever so many are empty that only `differ` are left."""
    parts = differ + 2
    for _ in range(40):
        empty = parts * math.exp(-min(needed, least / parts))
        parts = differ + 2 + int(empty + 2 * math.sqrt(empty))
    return parts


def range_keys(shingles: np.ndarray, needed: float, percent: int) -> np.ndarray:
    """Keys of the ranges of one ordered shingle set; similar sets have one in common.

    A set that leaves too many ranges empty is cut a second time (and so on) in another
    way: two sets that agree on empty ranges alone then both do so, and meet there.
    """
    size, keys = len(shingles), []
    bounds = size_classes(size * 100 // percent + 1)
    first = np.searchsorted(bounds, size, "right") - 1
    last = np.searchsorted(bounds, size * 100 // percent, "right") - 1
    for number in range(first, last + 1):
        largest = int(bounds[number + 1]) - 1
        differ = largest * (100 - percent) // percent
        if differ == 0:
            continue  # such sets are similar only if they are equal
        parts = _parts(differ, int(bounds[number]), needed)
        share = min(1.0, needed * parts / int(bounds[number]))
        turn = 0
        while True:
            spots = shingles if turn == 0 else np.sort(mix(shingles + np.uint64(turn)))
            prefix = spots[: np.searchsorted(spots, np.uint64(min(2**64 - 1, int(share * 2**64))), "right")]
            part = ((prefix >> np.uint64(32)).astype(np.float64) / (share * 2**32) * parts).astype(np.int64)
            edges = np.searchsorted(part, np.arange(parts + 1))
            full = np.flatnonzero(np.diff(edges))
            sums = running(mix(prefix))
            tag = np.uint64(((number * 64 + turn) << 32) + 1) + full.astype(np.uint64)
            keys.append(mix((sums[edges[full + 1]] - sums[edges[full]]) ^ mix(tag)))
            if len(full) > differ:
                break
            turn, share = turn + 1, 1.0
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)
