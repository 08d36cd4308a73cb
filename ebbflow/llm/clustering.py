"""k-means clusters of embeddings, with the nearest centroid found by the threshold algorithm.

For each dimension the centroids are sorted by their value. From a vector's own
value the list is walked outward, nearest first, in all dimensions at once; each
centroid met is compared exactly. A centroid not met yet is at least as far away, in
every dimension, as the next one there. Once these frontier distances add up to more
than the best exact distance, no other centroid can win or tie.

All arithmetic is on integers, so results do not depend on how rows are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ebbflow.sources.tables import read_input

DIMENSIONS, CENTROIDS, ROUNDS, SEED = 64, 40, 5, 2
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Components beyond this are held at it, so that every squared distance fits 64 bits.
LARGEST = 1 << 27
#: Vectors walked at once.
BLOCK = 2048
_FAR = 1 << 30


class SortedCentroids:
    """Centroids, and for each dimension their values in order with the number of the centroid that has each."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        order = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.pad(np.take_along_axis(centroids, order, axis=0), ((1, 1), (0, 0)), constant_values=((-_FAR, _FAR), (0, 0)))
        self.numbers = np.pad(order, ((1, 1), (0, 0)))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid, the smaller one of equals, and its squared distance."""
        parts = [self._walk(vectors[at : at + BLOCK]) for at in range(0, len(vectors), BLOCK)]
        return tuple(np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.empty(0, np.int64),) * 2

    def _walk(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count, dims = len(self.centroids), np.arange(vectors.shape[1])
        cluster, best = np.full(len(vectors), count), np.full(len(vectors), np.iinfo(np.int64).max)
        above = np.stack([np.searchsorted(self.values[1:-1, d], vectors[:, d]) + 1 for d in dims], axis=1)
        below, rows, met = above - 1, np.arange(len(vectors)), np.zeros((len(vectors), count), dtype=bool)
        x = vectors
        while len(rows):
            down = x - self.values[below, dims] <= self.values[above, dims] - x
            new = np.zeros_like(met)
            new[np.arange(len(rows))[:, None], self.numbers[np.where(down, below, above), dims]] = True
            new &= ~met
            met |= new
            below, above = below - down, above + ~down
            for number in np.flatnonzero(new.any(axis=0)):
                some = np.flatnonzero(new[:, number])
                distance, at = np.square(x[some] - self.centroids[number]).sum(axis=1), rows[some]
                wins = (distance < best[at]) | ((distance == best[at]) & (number < cluster[at]))
                cluster[at[wins]], best[at[wins]] = number, distance[wins]
            frontier = np.square(np.minimum(x - self.values[below, dims], self.values[above, dims] - x)).sum(axis=1)
            open_rows = (frontier <= best[rows]) & ~met.all(axis=1)
            x, rows, met, below, above = (a[open_rows] for a in (x, rows, met, below, above))
        return cluster, best


def _usable(batch: pa.RecordBatch, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose embedding has the right length and only finite components, and these as integers."""
    lists = batch.column("embedding")
    rows = np.flatnonzero(lists.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == dimensions)
    values = lists.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    finite = np.isfinite(values).all(axis=1)
    return rows[finite], np.clip(np.floor(values[finite] * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _first_centroids(vectors: DataFrame, count: int, dimensions: int, seed: int) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, points = _usable(batch, dimensions)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(points.reshape(-1)), dimensions).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(rows)), lists], names=["vec_id", "point"])

    points = vectors.mapInArrow(run, StructType([vectors.schema["vec_id"], *StructType.fromDDL("point array<long>")]))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = points.orderBy(digest.asc_nulls_last(), "point").limit(count).select("point").collect()
    return np.array([r.point for r in chosen], dtype=np.int64).reshape(-1, dimensions)


def _totals(vectors: DataFrame, centroids: np.ndarray) -> dict[int, list[int]]:
    """For each cluster that has vectors: their number, the sum of their distances, and the sum of each component."""
    index = SortedCentroids(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), centroids.shape[1] + 2), dtype=object)
        for batch in batches:
            _, points = _usable(batch, centroids.shape[1])
            cluster, distance = index.nearest(points)
            for number in np.unique(cluster):
                mine = cluster == number
                # Halves of 32 bits each, whose sums stay exact.
                far = (int((distance[mine] >> 32).sum()) << 32) + int((distance[mine] & 0xFFFFFFFF).sum())
                totals[number] += np.array([int(mine.sum()), far, *points[mine].sum(axis=0).tolist()], dtype=object)
        used = [number for number in range(len(centroids)) if totals[number][0]]
        sums = pa.array([[Decimal(int(x)) for x in totals[number]] for number in used], pa.list_(pa.decimal128(38, 0)))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), sums], names=["cluster", "sums"])

    parts = vectors.mapInArrow(run, "cluster int, sums array<decimal(38,0)>")
    summed = parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("col").alias("total"))
    found: dict[int, list[int]] = {}
    for row in summed.orderBy("cluster", "pos").collect():
        found.setdefault(row.cluster, []).append(int(row.total))
    return found


def fit(vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = SEED) -> np.ndarray:
    """At most `count` centroids; only they and one row of sums for each are ever gathered on the driver.

    The first ones are the vectors whose ids have the smallest hashes. An empty
    cluster keeps its centroid.
    """
    rows = vectors.select("vec_id", "embedding")
    centroids = _first_centroids(rows, count, dimensions, seed)
    for _ in range(rounds if len(centroids) else 0):
        for number, (size, _, *sums) in _totals(rows, centroids).items():
            centroids[number] = [x // size for x in sums]
    return centroids


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, cluster and squared distance of every usable vector."""
    rows, index = vectors.select("vec_id", "embedding"), SortedCentroids(centroids)
    schema = StructType([rows.schema["vec_id"], *StructType.fromDDL("cluster int, distance long")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, points = _usable(batch, centroids.shape[1])
            cluster, distance = index.nearest(points)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(kept)), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=schema.names)

    return rows.mapInArrow(run, schema)


def cluster(vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = SEED) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256 for every usable vector.

    `vectors` has vec_id and embedding, an array of numbers. Rows whose embedding is
    null, has another length or holds a null or non-finite component are left out.
    Repeated rows each count. Rows without an id are clustered too, but are the last
    to be chosen as first centroids. Sums of distances beyond 64 bits are null.
    """
    centroids = fit(vectors, count, rounds, dimensions, seed)
    totals = _totals(vectors.select("vec_id", "embedding"), centroids) if len(centroids) else {}
    inertia = {number: sums[1] for number, sums in totals.items()}
    whole = sum(inertia.values())
    about = [
        (number, *(x if x < 1 << 63 else None for x in (own, whole)), hashlib.sha256(",".join(map(str, centroids[number].tolist())).encode()).hexdigest())
        for number, own in inertia.items()
    ]
    names = StructType([StructField(f.name, f.dataType) for f in StructType.fromDDL("cluster int, cluster_inertia long, inertia long, centroid_sha256 string")])
    # One row for each centroid, so its size is bounded.
    known = F.broadcast(vectors.sparkSession.createDataFrame(about, names))
    return assign(vectors, centroids).join(known, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding."""
    return cluster(read_input(spark, folder, "embeddings"))
