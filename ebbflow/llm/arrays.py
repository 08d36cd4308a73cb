"""Vectorised views of text columns: bytes, words and window hashes as numpy arrays.

Words are maximal runs of anything but space and the control characters 9 to 13.
All hashes are 64-bit polynomials over a random byte table, the same in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Slices are so small that their arrays fit a processor's cache.
SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_TABLE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_TABLE = _TABLE.copy()
_LOWER_TABLE[65:91] = _TABLE[97:123]
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_NO_LETTER = np.array([x < 128 and not chr(x).isalpha() for x in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = np.asarray(values, dtype=np.uint64).copy()
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def running(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2, ... hashes, modulo 2 ** 64."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def powers(base: int, size: int) -> np.ndarray:
    return _powers(base, 1 << max(12, int(size - 1).bit_length()))[:size]


class RangeHash:
    """Hashes of any ranges of one array of values, each in constant time."""

    def __init__(self, values: np.ndarray):
        self.sums = running(values * powers(_BASE, len(values)))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * powers(_BASE_INVERSE, len(self.sums))[starts])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every run of `size` neighbouring values; empty if there are fewer."""
        count = len(self.sums) - size
        if count <= 0:
            return np.empty(0, np.uint64)
        return mix((self.sums[size:] - self.sums[:count]) * powers(_BASE_INVERSE, len(self.sums))[:count])


@dataclass
class Texts:
    """Some rows' texts as one byte array; row i holds bytes offsets[i]:offsets[i + 1]."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def byte_values(self) -> np.ndarray:
        return _TABLE[self.data]

    def words(self, lower: bool = False, letters_only: bool = False) -> Words:
        """Words in order; with letters_only, ASCII signs and digits part words as well."""
        gap = (_NO_LETTER if letters_only else _SPACE)[self.data]
        before = np.ones(len(gap) + 1, dtype=bool)
        before[1:] = gap
        before[self.offsets] = True
        after = np.ones(len(gap) + 1, dtype=bool)
        after[:-1] = gap
        after[self.offsets] = True
        starts = np.flatnonzero(~gap & before[:-1])
        ends = np.flatnonzero(~gap & after[1:]) + 1
        table = _LOWER_TABLE if lower else _TABLE
        ranges = RangeHash(table[self.data])
        return Words(starts, ends, np.searchsorted(starts, self.offsets), ranges(starts, ends), ranges)


@dataclass
class Words:
    """Words of some texts: byte ranges, hashes; row i holds words offsets[i]:offsets[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    ranges: RangeHash


def texts_of(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into row slices of bounded size (one longer text fills a slice); nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def inside(offsets: np.ndarray, size: int, count: int) -> np.ndarray:
    """Which of the `count` windows of `size` values lie within one row."""
    ok = np.ones(count, dtype=bool)
    for edge in offsets[1:-1]:
        ok[max(0, edge - size + 1) : edge] = False
    return ok


def row_sums(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of each row's values, as 64-bit integers."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[offsets[1:]] - sums[offsets[:-1]]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every key: does it occur twice or more; is an equal key before it."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, later


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """The row number of every value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    span = 1
    while span < size:
        step = min(span, size - span)
        values = pick(values[:-step], values[step:])
        span += step
    return values


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every `size` neighbouring values."""
    return _sliding(values, size, np.minimum)


def sliding_max(values: np.ndarray, size: int) -> np.ndarray:
    """The greatest of every `size` neighbouring values."""
    return _sliding(values, size, np.maximum)


def spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers starts[i], starts[i] + 1, ... (counts[i] of them) for every i, each with its i."""
    each = np.repeat(np.arange(len(starts)), counts)
    return each, starts[each] + np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)


def covered(starts: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of `total` positions lie in a window of `size` that begins at one of `starts`."""
    change = np.zeros(total + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, total), -1)
    return np.cumsum(change[:-1]) > 0


def signed(values: np.ndarray) -> pa.Array:
    """Hashes as 64-bit signed integers, the type that Spark has."""
    return pa.array(values.astype(np.uint64, copy=False).view(np.int64))


def map_texts(docs: DataFrame, schema: str, measure: Callable[[Texts], list], many: bool = False) -> DataFrame:
    """doc_id and, for each row's text, the columns of `schema` that `measure` returns for a slice of rows.

    With many, a row may give any number of rows: the first list then holds the row
    number, within the slice, that each result belongs to.
    """
    rows = docs.select("doc_id", "text")
    full = StructType([rows.schema["doc_id"], *StructType.fromDDL(schema)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column("text")):
                ids = batch.column("doc_id").slice(texts.first_row, len(texts))
                columns = [pa.array(x) for x in measure(texts)]
                if many:
                    ids = ids.take(columns.pop(0))
                yield pa.RecordBatch.from_arrays([ids, *columns], names=full.names)

    return rows.mapInArrow(run, full)
