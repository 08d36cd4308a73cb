"""Removes byte strings that occur elsewhere, found with suffix arrays.

Texts that may share a string come to the same group (repeats.py). A group is cut
into shards; each is suffix-sorted by doubling, where only places still tied are
sorted again, and common prefixes of neighbours tell which strings it repeats. The
shards of a group are merged by looking the strings of each up in the others.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ebbflow.llm.arrays import RangeHash, Texts
from ebbflow.llm.repeats import MOST_TEXTS, Units, byte_units, remove_repeats
from ebbflow.sources.tables import read_input

WINDOW, SEED = 200, 64
SHARD_BYTES = 1 << 20
#: Common prefixes are worked out for so many places side by side, one after the other within each.
CHAIN = 512


def suffix_array(values: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of `values` (integers from 1) in sorted order."""
    size = len(values)
    # The first sort takes as many units at once as fit one number.
    bits = int(values.max()).bit_length()
    span = 63 // bits
    packed = np.zeros(size, np.int64)
    for ahead in range(span):
        packed <<= bits
        packed[: max(0, size - ahead)] |= values[ahead:]
    array = np.argsort(packed)
    ordered = packed[array]
    first = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    rank = np.empty(size, np.int64)
    rank[array] = np.maximum.accumulate(np.where(first, np.arange(size), 0))
    slots = np.flatnonzero(~(first & np.append(first[1:], True)))
    while len(slots):
        todo = array[slots]
        after = todo + span
        key = rank[todo] * (size + 1) + np.where(after < size, rank[np.minimum(after, size - 1)] + 1, 0)
        order = np.argsort(key)
        todo, key = todo[order], key[order]
        array[slots] = todo
        first = np.concatenate(([True], key[1:] != key[:-1]))
        rank[todo] = slots[np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))]
        slots = slots[~(first & np.append(first[1:], True))]
        span *= 2
    return array


def common_prefixes(values: np.ndarray, array: np.ndarray, most: int) -> np.ndarray:
    """For each slot of a suffix array, the length (up to `most`) that its suffix shares with the one before.

    A suffix shares at least one unit less with its neighbour than the suffix one place
    earlier in the text did; chains of places use this side by side.
    """
    size = len(values)
    before = np.full(size, -1, np.int64)
    before[array[1:]] = array[:-1]
    shared = np.zeros(size, np.int64)
    at = np.arange(0, size, CHAIN)
    end = np.minimum(at + CHAIN, size)
    length = np.zeros(len(at), np.int64)
    padded = np.append(values.astype(np.int64), [-1])
    while len(at):
        other = before[at]
        more = (other >= 0) & (length < most) & (at + length < size) & (other + length < size)
        more &= padded[np.minimum(at + length, size)] == padded[np.minimum(np.maximum(other, 0) + length, size)]
        shared[at[~more]] = length[~more]
        length = np.where(more, length + 1, np.maximum(length - 1, 0))
        at = at + ~more
        live = at < end
        if not live.all():
            at, end, length = at[live], end[live], length[live]
    return shared[array]


def _shard(values: np.ndarray, weights: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the number of its string of `window` units in this shard, and how often each string occurs.

    Places with weight 0 are too close to their piece's end to start a string.
    """
    _, codes = np.unique(values, return_inverse=True)
    array = suffix_array(codes + 1)
    string = np.cumsum(common_prefixes(codes, array, window) < window) - 1
    number = np.empty(len(values), np.int64)
    number[array] = string
    return number, np.bincount(number, weights, string[-1] + 1)


def by_suffixes(units: Units, copies: np.ndarray, window: int, shard_bytes: int = SHARD_BYTES) -> np.ndarray:
    """Whether a repeated window starts at each unit; see repeats.Compare."""
    lengths = np.diff(units.offsets)
    row = np.repeat(np.arange(len(lengths)), lengths)
    left = units.offsets[row + 1] - np.arange(len(row))
    weights = np.where(left >= window, copies[row], 0)
    out = np.zeros(len(row), dtype=bool)
    shards, start = [], 0
    while start < len(lengths):
        end = max(start + 1, int(np.searchsorted(units.offsets, units.offsets[start] + shard_bytes, "right")) - 1)
        a, b = units.offsets[start], units.offsets[end]
        if b > a:
            number, counts = _shard(units.values[a:b], weights[a:b], window)
            shards.append((a, b, number, counts))
        start = end
    hashes = RangeHash(units.values) if len(shards) > 1 else None
    keys = []
    for a, b, number, counts in shards if hashes else ():
        usable = np.flatnonzero(weights[a:b])
        strings, first = np.unique(number[usable], return_index=True)
        key = hashes(usable[first] + a, usable[first] + a + window)
        order = np.argsort(key)
        keys.append((key[order], strings[order]))
    for mine, (a, b, number, counts) in enumerate(shards):
        for other in range(len(keys)):
            if other != mine and len(keys[other][0]):
                place = np.minimum(np.searchsorted(keys[other][0], keys[mine][0]), len(keys[other][0]) - 1)
                counts[keys[mine][1][keys[other][0][place] == keys[mine][0]]] += 1
        out[a:b] = (counts[number] > 1) & (weights[a:b] > 0)
    return out


def _report(texts: Texts, units: Units, gone: np.ndarray) -> list:
    edge = gone.copy()
    edge[1:] &= ~gone[:-1]
    starts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    edge[starts] = gone[starts]
    bounds = list(zip(texts.offsets[:-1], texts.offsets[1:], strict=True))
    digests = [hashlib.sha256(texts.data[a:b][~gone[a:b]].tobytes()).hexdigest() for a, b in bounds]
    return [[int(b - a) for a, b in bounds], [int(gone[a:b].sum()) for a, b in bounds], [int(edge[a:b].sum()) for a, b in bounds], digests]


def without_repeats(docs: DataFrame, window: int = WINDOW, seed: int = SEED, most_texts: int = MOST_TEXTS) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 for every row of `docs`, over the UTF-8 bytes of `text`.

    A byte goes if a string of `window` bytes over it starts anywhere else too, in the
    same text or another; all strings are judged on the input. Null texts are empty.
    Repeated rows are copies of each other.
    """
    columns = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return remove_repeats(docs, byte_units, window, seed, by_suffixes, columns, _report, most_texts)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    return without_repeats(read_input(spark, folder, "documents"))
