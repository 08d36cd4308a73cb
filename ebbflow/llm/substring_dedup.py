"""Removes passages of words that occur elsewhere, found level by level at doubling lengths.

The first level is a short seed in every window. Where seeds are repeated, windows
of twice the length are compared, and those repeated alone are extended to twice
that again, up to the full length.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ebbflow.llm.arrays import RangeHash, Texts, mix
from ebbflow.llm.repeats import MOST_TEXTS, Units, remove_repeats, word_units
from ebbflow.sources.tables import read_input

WINDOW = 35


def _repeated(keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more, each as often as its weight says."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    group = np.cumsum(np.concatenate(([0], sorted_keys[1:] != sorted_keys[:-1])))
    out = np.empty(len(keys), dtype=bool)
    out[order] = np.bincount(group, weights[order])[group] > 1 if len(keys) else False
    return out


def double_up(units: Units, copies: np.ndarray, window: int) -> np.ndarray:
    """Whether a repeated window starts at each unit; see repeats.Compare."""
    lengths = np.diff(units.offsets)
    row = np.repeat(np.arange(len(lengths)), lengths)
    left = units.offsets[row + 1] - np.arange(len(row))
    alive = np.flatnonzero(left >= window)
    hashes, size = RangeHash(units.values), -(-window // 4)
    keys = hashes(alive, alive + size)
    while True:
        kept = _repeated(keys, copies[row[alive]])
        alive, keys = alive[kept], keys[kept]
        if size == window or not len(alive):
            break
        # The two halves overlap where the full length is not the double.
        longer = min(2 * size, window)
        keys = mix(keys + mix(hashes(alive + longer - size, alive + longer)))
        size = longer
    out = np.zeros(len(row), dtype=bool)
    out[alive] = True
    return out


def _report(texts: Texts, units: Units, gone: np.ndarray) -> list:
    data, n_words, removed, digests = texts.data.tobytes(), [], [], []
    for a, b in zip(units.offsets[:-1], units.offsets[1:], strict=True):
        left = np.flatnonzero(~gone[a:b]) + a
        n_words.append(int(b - a))
        removed.append(int(b - a - len(left)))
        words = [data[x:y] for x, y in zip(units.starts[left].tolist(), units.ends[left].tolist(), strict=True)]
        digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
    return [n_words, removed, digests]


def without_repeats(docs: DataFrame, window: int = WINDOW, most_texts: int = MOST_TEXTS) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256 for every row of `docs`.

    A word goes if a window of `window` words over it starts anywhere else too, in
    the same text or another; all windows are judged on the input. Null and empty
    texts have no words. Repeated rows are copies of each other.
    """
    columns = "n_words long, n_removed long, kept_sha256 string"
    return remove_repeats(docs, word_units, window, max(1, -(-window // 4)), double_up, columns, _report, most_texts)


def repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    return without_repeats(read_input(spark, folder, "documents"))
