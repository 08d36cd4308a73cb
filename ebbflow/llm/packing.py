"""Best-fit packing of documents into training sequences of a fixed number of words.

A sequence never holds two documents that are copies of each other, and only so
many pieces of one source. Open sequences are kept in the order of their free
room, each with bitmaps of its sources and duplicate clusters; a piece goes to the
tightest one that it fits and whose bitmaps allow it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbflow.llm.arrays import RangeHash, Texts, inside, mix, texts_of
from ebbflow.sources.tables import read_input

CAPACITY = 4096
#: Pieces of one source that a sequence may hold.
SOURCE_SLOTS = 4
#: Documents are packed in groups of about so many characters, each within one task.
GROUP_CHARS = 12_000_000
SHINGLE, SIGNATURES = 5, 8
#: Large odd factors put the shingles in a new order for each signature.
_FACTORS = np.random.default_rng(SHINGLE).integers(0, 2**63, SIGNATURES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FREE = np.uint64(2**64 - 1)


def _clusters(texts: Texts, words) -> np.ndarray:
    """Min-hashes of each row's word shingles: near copies share one almost surely (all but 3 in a million at a similarity of 0.8)."""
    shingles = RangeHash(words.hashes).windows(SHINGLE)
    shingles[~inside(words.offsets, SHINGLE, len(shingles))] = _FREE
    out = np.empty((SIGNATURES, len(texts)), np.uint64)
    for k in range(SIGNATURES):
        values = np.where(shingles == _FREE, _FREE, mix(shingles * _FACTORS[k]))
        # Rows that are too short for a shingle get the hash of all their words.
        values = np.concatenate((values, np.full(len(words.hashes) - len(values) + 1, _FREE)))
        out[k] = np.minimum.reduceat(values, words.offsets[:-1])
    short = np.diff(words.offsets) < SHINGLE
    out[:, short] = RangeHash(words.hashes)(words.offsets[:-1], words.offsets[1:])[short]
    return out


def _cut(texts: Texts, capacity: int) -> dict[str, np.ndarray | pa.Array]:
    """Rows cut into pieces of at most `capacity` words, each with its text."""
    words = texts.words()
    counts = np.diff(words.offsets)
    pieces = -(-counts // capacity)
    row = np.repeat(np.arange(len(texts)), pieces)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = words.offsets[row] + piece * capacity
    size = np.minimum(capacity, words.offsets[row + 1] - first)
    data = texts.data.tobytes()
    starts, ends = words.starts[first], words.ends[first + size - 1]
    parts = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    clusters = _clusters(texts, words)[:, row].T.reshape(-1).view(np.int64)
    offsets = np.arange(len(row) + 1, dtype=np.int32) * SIGNATURES
    return {
        "row": row,
        "piece": pa.array(piece.astype(np.int32)),
        "n_words": pa.array(size.astype(np.int32)),
        "clusters": pa.ListArray.from_arrays(pa.array(offsets), pa.array(clusters)),
        "text": pa.array(parts, pa.binary()).cast(pa.string()),
    }


def fit_best(sizes: list[int], sources: list[int], clusters: np.ndarray, capacity: int, slots: int) -> list[int]:
    """The sequence of each piece; `clusters` has a row of cluster keys for each piece."""
    _, numbers, counts = np.unique(clusters, return_inverse=True, return_counts=True)
    numbers = numbers.reshape(clusters.shape)
    shared = np.cumsum(counts > 1) - 1  # a key that one piece alone has needs no bit
    room: list[tuple[int, int]] = []
    copies: list[int] = []
    planes: list[list[int]] = []  # plane k: the sources with more than k pieces
    chosen = [0] * len(sizes)
    for at in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        mask = 0
        for number in numbers[at].tolist():
            if counts[number] > 1:
                mask |= 1 << int(shared[number])
        source = 1 << sources[at]
        place = bisect_left(room, (sizes[at], -1))
        while place < len(room) and (copies[room[place][1]] & mask or planes[room[place][1]][-1] & source):
            place += 1
        if place < len(room):
            free, sequence = room.pop(place)
        else:
            free, sequence = capacity, len(copies)
            copies.append(0)
            planes.append([0] * slots)
        copies[sequence] |= mask
        plane = next(k for k, x in enumerate(planes[sequence]) if not x & source)
        planes[sequence][plane] |= source
        if free > sizes[at]:
            insort(room, (free - sizes[at], sequence))
        chosen[at] = sequence
    return chosen


def pack(docs: DataFrame, capacity: int = CAPACITY, slots: int = SOURCE_SLOTS, group_chars: int = GROUP_CHARS) -> DataFrame:
    """pack_group, pack_id, doc_id, piece, n_words, text: a row for each piece of each document.

    (pack_group, pack_id) names a sequence. Longer documents are cut into pieces of
    `capacity` words; null texts and those without words have no piece. A null source
    counts as a source. Repeated rows are copies, so they go to different sequences.
    """
    rows = docs.select("doc_id", "source", "text")
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = max(1, -(-total // group_chars))
    kinds = [rows.schema["doc_id"], rows.schema["source"]]
    cut_schema = StructType([*kinds, *StructType.fromDDL("piece int, n_words int, clusters array<long>, text string, copy int")])
    schema = StructType([*StructType.fromDDL("pack_group long, pack_id int"), kinds[0], *StructType.fromDDL("piece int, n_words int, text string")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        for batch in batches:
            for texts in texts_of(batch.column("text")):
                pieces = _cut(texts, capacity)
                of = pa.array(pieces.pop("row") + texts.first_row)
                ids, copies = batch.column("doc_id").take(of), []
                for piece in zip(ids.to_pylist(), pieces["piece"].to_pylist(), pieces["text"].to_pylist(), strict=True):
                    key = hash(piece)
                    copies.append(seen[key])
                    seen[key] += 1
                yield pa.RecordBatch.from_arrays([ids, batch.column("source").take(of), *pieces.values(), pa.array(copies, pa.int32())], names=cut_schema.names)

    def fill(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("text", "ascending")])
        sources = group["source"].combine_chunks().dictionary_encode("encode").indices.to_pylist()
        clusters = group["clusters"].combine_chunks().flatten().to_numpy().reshape(-1, SIGNATURES)
        packs = fit_best(group["n_words"].to_pylist(), sources, clusters, capacity, slots)
        return pa.table([group["pack_group"], pa.array(packs, pa.int32()), *[group[c] for c in ("doc_id", "piece", "n_words", "text")]], names=schema.names)

    # Rows with one id, or none, differ in their text, and equal rows in their running number.
    key = F.xxhash64("doc_id", "piece", "text", "copy")
    pieces = rows.mapInArrow(cut, cut_schema).withColumn("pack_group", F.pmod(key, F.lit(groups))).drop("copy")
    return pieces.groupBy("pack_group").applyInArrow(fill, schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack(read_input(spark, folder, "documents"))
