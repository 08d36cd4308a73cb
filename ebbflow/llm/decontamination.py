"""Benchmark passages in documents, found by spaced seeds.

A seed hashes the words under a fixed mask and ignores those between, so that some
seed still matches where words of the passage were changed. Every hit puts a
passage beside a document at one offset; there the words are compared one by one.
The benchmark is the query set: it goes to the documents in blocks of bounded
size, and each block is compared with all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbflow.llm.arrays import RangeHash, Texts, covered, mix, rows_of, spread, texts_of
from ebbflow.sources.tables import read_input

#: A 1 is a word that counts. Any 5 right words in a row match the first mask, and wrong words can lie in the gaps of the others.
MASKS = ("11111", "1101011", "1110010111")
#: A document holds a passage if, of so many words in a row (or all, if it is shorter), this share agrees.
SPAN, SHARE = 13, 0.8
#: Characters of the benchmark that go to the tasks at once.
BLOCK_CHARS = 8_000_000
_TABLE_BITS = 20


@dataclass
class Passages:
    """Words of a block of passages, with its seeds in sorted order."""

    ids: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    seeds: np.ndarray
    places: np.ndarray
    known: np.ndarray


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    count = max(0, len(words) - len(mask) + 1)
    total = np.zeros(count, dtype=np.uint64)
    for at, bit in enumerate(mask):
        if bit == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[at : at + count]
    return mix(total + np.uint64(int("1" + mask, 2)))


@lru_cache(maxsize=64)
def _masks(length: int) -> tuple[str, ...]:
    """Masks that fit a passage; for a short one, also a mask for each way to change its words that the others would miss."""
    masks = [m for m in MASKS if len(m) <= length]
    if length >= SPAN:
        return tuple(masks)
    changes = next(n for n in range(length, -1, -1) if length - n >= SHARE * length)
    for wrong in combinations(range(length), changes):
        seen = any(all(m[i - at] == "0" for i in wrong if at <= i < at + len(m)) for m in masks for at in range(length - len(m) + 1))
        if not seen:
            masks.append("".join("0" if i in wrong else "1" for i in range(length)))
    return tuple(masks)


def passages(block: pa.Table) -> Passages:
    """Seeds of the passages of a block with item_id and text."""
    hashes, lengths = [np.empty(0, np.uint64)], []
    for texts in texts_of(block["text"]):
        words = texts.words(lower=True)
        hashes.append(words.hashes)
        lengths += np.diff(words.offsets).tolist()
    words, offsets = np.concatenate(hashes), np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
    seeds, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        for mask in _masks(end - start) if end > start else ():
            seeds.append(_seeds(words[start:end], mask))
            places.append(np.arange(start, start + len(seeds[-1])))
    seeds, places = np.concatenate(seeds), np.concatenate(places)
    order = np.argsort(seeds, kind="stable")
    known = np.zeros(1 << _TABLE_BITS, dtype=bool)
    known[seeds >> np.uint64(64 - _TABLE_BITS)] = True
    return Passages(np.array(block["item_id"].to_pylist(), dtype=object), offsets, words, seeds[order], places[order], known)


def _overlaps(texts: Texts, known: Passages) -> Iterator[tuple[int, int, int, int, int]]:
    """(row, passage, first word, words, equal words) of every passage that a row holds."""
    words = texts.words(lower=True)
    rows = rows_of(words.offsets)
    pairs = [np.empty((0, 3), np.int64)]
    shortest = np.unique(np.diff(known.offsets))
    for mask in dict.fromkeys(m for length in shortest[shortest > 0] for m in _masks(int(length))):
        seeds = _seeds(words.hashes, mask)
        at = np.flatnonzero(known.known[seeds >> np.uint64(64 - _TABLE_BITS)])
        low, high = (np.searchsorted(known.seeds, seeds[at], side) for side in ("left", "right"))
        count = high - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        each, seed = spread(low, count)
        place = known.places[seed]
        passage = np.searchsorted(known.offsets, place, "right") - 1
        # Where the passage's first word would lie.
        pairs.append(np.stack((rows[at[each]], passage, at[each] - (place - known.offsets[passage])), axis=1))
    for row, passage, start in np.unique(np.concatenate(pairs), axis=0).tolist():
        whole = known.words[known.offsets[passage] : known.offsets[passage + 1]]
        low, high = max(start, words.offsets[row]), min(start + len(whole), words.offsets[row + 1])
        equal = words.hashes[low:high] == whole[low - start : high - start]
        span = min(SPAN, len(whole))
        if len(equal) < span:
            continue
        sums = np.concatenate(([0], np.cumsum(equal)))
        good = np.flatnonzero(sums[span:] - sums[:-span] >= SHARE * span)
        if len(good):
            held = covered(good, span, len(equal))
            yield row, passage, int(low - words.offsets[row] + good[0]), int(held.sum()), int(equal[held].sum())


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[Passages]:
    items = benchmark.select("item_id", "text").where("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = max(1, -(-total // block_chars))
    for number in range(count):
        yield passages(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == number).toArrow())


def find_passages(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """doc_id, item_id, first_word, n_words, n_equal: a row for each document and benchmark passage that it holds.

    Of several places the one with the most equal words is told. Null and empty
    texts hold nothing and are held by none; repeated rows are reported once.
    """
    rows = docs.select("doc_id", "text")
    schema = StructType([rows.schema["doc_id"], benchmark.schema["item_id"], *StructType.fromDDL("first_word int, n_words int, n_equal int")])
    found = None
    for block in _blocks(benchmark, block_chars):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in texts_of(batch.column("text")):
                    hits = list(_overlaps(texts, shared.value))
                    row, item, *rest = zip(*hits, strict=True) if hits else [()] * 5
                    ids = batch.column("doc_id").take(pa.array([x + texts.first_row for x in row], pa.int64()))
                    items = pa.array([shared.value.ids[x] for x in item])
                    yield pa.RecordBatch.from_arrays([ids, items.cast(kind), *(pa.array(x, pa.int32()) for x in rest)], names=schema.names)

        kind = pa.int64() if schema["item_id"].dataType.typeName() == "long" else pa.string()
        part = rows.mapInArrow(run, schema)
        found = part if found is None else found.unionByName(part)
    best = F.max(F.struct("n_equal", "n_words", (-F.col("first_word")).alias("before"))).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).selectExpr("doc_id", "item_id", "-best.before as first_word", "best.n_words", "best.n_equal")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of `docs` that hold no benchmark passage, with all their columns."""
    for block in _blocks(benchmark, block_chars):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in texts_of(batch.column("text")):
                    clean = np.ones(len(texts), dtype=bool)
                    clean[[x[0] for x in _overlaps(texts, shared.value)]] = False
                    yield batch.slice(texts.first_row, len(texts)).filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage in every document."""
    return find_passages(read_input(spark, folder, "documents"), read_input(spark, folder, "benchmark"))
