"""Similarity join on word n-grams: documents whose shingle sets have a high enough Jaccard similarity.

Candidates share part of a prefix, the first shingles of a set in an order by hash.
The prefix is as long as the estimated number of chance candidates asks for, and a
longer one requires more shared shingles. From a similarity of 90 % on, its ranges
(prefix_ranges.py) lose no pair. For lower ones, too many ranges would be needed.
Prefixes in many orders take their place there: similar sets all but surely (see MISS)
share one. Each document starts with short prefixes. Where one is common, and would
cost many comparisons, its documents go on to prefixes twice as long, all of which
must be shared. Both documents of a similar pair hold the common prefix, so both go on.

Documents that share a prefix form candidate clusters; within these the sets are
compared exactly. Large clusters are dealt out in blocks. Each block is compared
within itself and with a few representatives of its cluster, which links most near
copies; then blocks meet only where they hold sets that are still apart.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbflow.llm.arrays import RangeHash, Texts, inside, map_texts, mix, rows_of, running, signed, spread
from ebbflow.llm.prefix_ranges import range_keys, shingles_needed
from ebbflow.operators.components import connected_components
from ebbflow.session import scratch_dir
from ebbflow.sources.tables import read_input

SHINGLE = 3
#: Similarity in percent: 100 * shared >= PERCENT * all.
PERCENT = 90
#: From this similarity on, candidates are found by ranges of one prefix, which lose none.
RANGES_FROM = 90
#: Below it: how likely two sets that are only just similar are to share no prefix.
MISS = 1e-6
#: A prefix that more documents hold is common.
COMMON = 10
#: Sets that are smaller keep to short prefixes.
LARGE_SET = 64
BLOCK = 1024
#: About how many sets of a large cluster are compared with all of its blocks at first.
REPRESENTATIVES = 16
GROUP_SETS = 2000


def _shingles(texts: Texts, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, hashes): each row's distinct shingles in the order of their hashes."""
    words = texts.words(lower=True)
    ranges = RangeHash(words.hashes)
    grams = ranges.windows(words_each)
    ok = inside(words.offsets, words_each, len(grams))
    rows, grams = rows_of(words.offsets)[: len(grams)][ok], grams[ok]
    counts = np.diff(words.offsets)
    short = np.flatnonzero((counts > 0) & (counts < words_each))
    rows = np.concatenate((rows, short))
    grams = np.concatenate((grams, mix(ranges(words.offsets[short], words.offsets[short + 1]) + counts[short].astype(np.uint64))))
    order = np.lexsort((grams, rows))
    rows, grams = rows[order], grams[order]
    new = np.concatenate(([True], (rows[1:] != rows[:-1]) | (grams[1:] != grams[:-1])))[: len(rows)]
    rows, grams = rows[new], grams[new]
    return np.searchsorted(rows, np.arange(len(texts) + 1)), grams


def prefix_length(percent: int) -> int:
    """The longest prefix that two large sets, only just similar, share in every second order."""
    return max(1, int(math.log(0.5) / math.log(percent / 100)))


@lru_cache(maxsize=64)
def orders(length: int, least: int, percent: int = PERCENT) -> np.ndarray:
    """A factor for each order that is needed for prefixes of a length, for sets that hold `least` shingles or more together."""
    chances = []
    for union in range(least, least + 400):
        shared = -(-union * percent // 100)
        if shared < union:
            chances.append(math.prod((shared - i) / (union - i) for i in range(length)))
    count = math.ceil(math.log(MISS) / math.log1p(-min(chances)))
    return np.random.default_rng(length).integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def prefix_keys(shingles: np.ndarray, length: int, factors: np.ndarray) -> np.ndarray:
    """One key for the prefix in each order; a smaller set is its own prefix."""
    keys = []
    step = max(1, (1 << 18) // max(1, len(shingles)))
    for start in range(0, len(factors), step):
        spots = shingles * factors[start : start + step, None]
        if len(shingles) > length:
            spots = np.partition(spots, length - 1, axis=1)[:, :length]
        keys.append(mix(mix(spots).sum(axis=1, dtype=np.uint64)))
    return np.concatenate(keys)


def linked(offsets: np.ndarray, shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """For each set, the first set that it is linked with, through others or directly."""
    sizes = np.diff(offsets)
    _, codes = np.unique(shingles, return_inverse=True)
    held = np.zeros(len(codes) + 1, dtype=bool)
    first = np.arange(len(sizes))
    left = first.copy()
    while len(left):
        start, left = left[0], left[1:]
        reached = [start]
        each, at = spread(offsets[left], sizes[left])
        others = codes[at]
        while reached and len(left):
            one = reached.pop()
            own = codes[offsets[one] : offsets[one + 1]]
            held[own] = True
            shared = np.bincount(each, held[others], len(left)).astype(np.int64)
            held[own] = False
            hit = 100 * shared >= percent * (sizes[one] + sizes[left] - shared)
            if hit.any():
                first[left[hit]] = start
                reached += left[hit].tolist()
                stay = ~hit[each]
                left, others = left[~hit], others[stay]
                each = (np.cumsum(~hit) - 1)[each[stay]]
    return first


def shingle_sets(docs: DataFrame, words_each: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole set, and the keys of its short and long prefixes, or of its ranges as `short`."""
    needed = shingles_needed(docs.count()) if percent >= RANGES_FROM else 0
    length = prefix_length(percent)
    smallest = 100 // (100 - percent)  # smaller sets are similar only if they are equal

    def lists(offsets: np.ndarray, shingles: np.ndarray, length: int, least: int, union: int) -> pa.Array:
        factors = orders(length, union, percent)
        return listed(offsets, shingles, lambda own: prefix_keys(own, length, factors) if len(own) >= least else own[:0])

    def listed(offsets: np.ndarray, shingles: np.ndarray, keys_of: Callable[[np.ndarray], np.ndarray]) -> pa.Array:
        keys = [keys_of(shingles[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        ends = np.concatenate(([0], np.cumsum([len(x) for x in keys]))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), signed(np.concatenate([shingles[:0], *keys])))

    def measure(texts: Texts) -> list:
        offsets, shingles = _shingles(texts, words_each)
        sums = [running(mix(shingles + np.uint64(k))) for k in (1, 2)]
        if needed:
            short = listed(offsets, shingles, lambda own: range_keys(own, needed, percent) if len(own) else own)
            long = listed(offsets, shingles, lambda own: own[:0])
        else:
            short = lists(offsets, shingles, length, smallest - 1, smallest)
            long = lists(offsets, shingles, 2 * length, LARGE_SET * percent // 100, LARGE_SET)
        return [np.diff(offsets), *(signed(x[offsets[1:]] - x[offsets[:-1]]) for x in sums), short, long]

    return map_texts(docs, "n_shingles long, set_a long, set_b long, short array<long>, long array<long>", measure)


def _holders(nodes: DataFrame, keys: str) -> DataFrame:
    """For each prefix that several documents hold: doc_id, n_shingles, how many hold it, the first, and the first small one."""
    held = nodes.select("doc_id", "n_shingles", F.explode(keys).alias("key"))
    small = F.when(F.col("n_shingles") < LARGE_SET, F.col("doc_id"))
    shared = held.groupBy("key").agg(F.count("*").alias("holders"), F.min("doc_id").alias("first"), F.min(small).alias("first_small"))
    return held.join(shared.where("holders > 1"), "key").drop("key").distinct()


def _clusters(nodes: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id and cluster, for documents that share a prefix, or a range of one, with another."""
    if percent >= RANGES_FROM:
        keys = nodes.select("doc_id", F.explode("short").alias("key"))
        shared = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
        stars = keys.join(shared.select("key", "first"), "key").select("doc_id", "first").distinct()
        return connected_components(stars, "doc_id", "first").withColumnRenamed("component", "cluster")
    spark = nodes.sparkSession
    path = scratch_dir(spark, "short-prefixes")
    _holders(nodes, "short").write.parquet(path)
    short = spark.read.parquet(path)
    common = F.col("holders") > COMMON
    few = short.where(~common).select("doc_id", "first")
    small = short.where(common & (F.col("n_shingles") < LARGE_SET)).select("doc_id", F.col("first_small").alias("first"))
    longer = short.where(common & (F.col("n_shingles") >= LARGE_SET * percent // 100)).select("doc_id").distinct()
    many = _holders(nodes.join(longer, "doc_id"), "long").select("doc_id", "first")
    stars = few.unionByName(small).unionByName(many).distinct()
    return connected_components(stars, "doc_id", "first").withColumnRenamed("component", "cluster")


def _first_meetings(clusters: DataFrame, block: int) -> DataFrame:
    """doc_id, cluster, blocks and `meetings`: its own block, or all blocks of the cluster for representatives."""
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("sets")).withColumn("blocks", F.ceil(F.col("sets") / block).cast("int"))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("representative")), F.col("sets")) < REPRESENTATIVES
    own = F.array(F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    blocks = F.when(chosen, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(own)
    meetings = F.transform(blocks, lambda b: F.xxhash64("cluster", b))
    return clusters.join(sizes, "cluster").select("doc_id", "cluster", "blocks", meetings.alias("meetings"))


def _later_meetings(large: DataFrame, components: DataFrame, block: int) -> DataFrame:
    """doc_id and `meetings` for clusters in several components: every two sets meet, but for those that are both in the largest one."""
    labelled = large.select("doc_id", "cluster").join(components, "doc_id")
    sizes = labelled.groupBy("cluster", "component").agg(F.count("*").alias("sets"))
    main = sizes.groupBy("cluster").agg(F.max(F.struct("sets", "component")).alias("main"), F.sum("sets").alias("sets")).where("main.sets < sets")
    counts = main.select(
        "cluster",
        F.col("main.component").alias("largest"),
        F.ceil((F.col("sets") - F.col("main.sets")) / block).cast("int").alias("others"),
        F.ceil(F.col("main.sets") / block).cast("int").alias("mains"),
    )
    # The blocks of the largest component are numbered after the others.
    inside_main = F.col("component") == F.col("largest")
    spot = F.xxhash64("doc_id")
    own = F.when(inside_main, F.col("others") + F.pmod(spot, F.col("mains"))).otherwise(F.pmod(spot, F.col("others"))).cast("int")
    last = F.col("others") - 1 + F.when(inside_main, 0).otherwise(F.col("mains"))
    met = F.filter(F.sequence(F.lit(0), last), lambda b: b != F.col("own"))
    meetings = F.transform(met, lambda b: F.xxhash64("cluster", F.least("own", b), F.greatest("own", b)))
    return labelled.join(counts, "cluster").withColumn("own", own).select("doc_id", meetings.alias("meetings"))


def _compared(docs: DataFrame, met: DataFrame, words_each: int, percent: int) -> DataFrame:
    """doc_id and `first`, a linked document or itself, from exact comparisons of all sets that share a meeting."""
    chosen = docs.select("doc_id", "text").join(met, "doc_id").select(F.struct("doc_id", "meetings").alias("doc_id"), "text")

    def measure(texts: Texts) -> list:
        offsets, shingles = _shingles(texts, words_each)
        return [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), signed(shingles))]

    sets = map_texts(chosen, "shingles array<long>", measure).select("doc_id.*", "shingles")
    paired = sets.select("doc_id", F.explode("meetings").alias("meeting"), "shingles")
    groups = max(1, (met.agg(F.sum(F.size("meetings"))).first()[0] or 0) // GROUP_SETS)

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("meeting", "ascending"), ("doc_id", "ascending")]).combine_chunks()
        meeting, ids = group["meeting"].to_numpy(), group["doc_id"].to_numpy()
        lists = group["shingles"].combine_chunks()
        offsets = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
        shingles = lists.flatten().to_numpy()
        edges = np.concatenate(([0], np.flatnonzero(meeting[1:] != meeting[:-1]) + 1, [len(meeting)]))
        first = [linked(offsets[a : b + 1] - offsets[a], shingles[offsets[a] : offsets[b]], percent) + a for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return pa.table({"doc_id": ids, "first": ids[np.concatenate(first)]})

    parts = paired.withColumn("part", F.pmod("meeting", F.lit(groups)))
    return parts.groupBy("part").applyInArrow(compare, "doc_id long, first long")


def _links(docs: DataFrame, clusters: DataFrame, block: int, words_each: int, percent: int) -> DataFrame:
    """doc_id and `first`, a document of the same component, from exact comparisons within the clusters."""
    spark = docs.sparkSession
    met = _first_meetings(clusters, block)
    near = _compared(docs, met.select("doc_id", "meetings"), words_each, percent)
    large = met.where("blocks > 1").select("doc_id", "cluster")
    if large.isEmpty():
        return near
    path = scratch_dir(spark, "first-links")
    near.write.parquet(path)
    near = spark.read.parquet(path)
    components = connected_components(near.join(large, "doc_id", "left_semi"), "doc_id", "first")
    path = scratch_dir(spark, "later-meetings")
    _later_meetings(large, components, block).write.parquet(path)
    return near.unionByName(_compared(docs, spark.read.parquet(path), words_each, percent))


def similar_groups(docs: DataFrame, block: int = BLOCK, words_each: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id for every row of `docs`, whose doc_id is a number.

    component_id is the least doc_id that links lead to. Texts of fewer than `words_each`
    words are one shingle; null texts and those without words have none and no links.
    Rows without an id take no part in links and have a null component_id; rows with
    the same id are one document.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "shingle-sets")
    shingle_sets(docs, words_each, percent).write.parquet(path)
    sets = spark.read.parquet(path)
    usable = sets.where("doc_id is not null and n_shingles > 0")
    # Equal sets are one node, named by the least id; their prefixes are equal too.
    nodes = usable.groupBy("n_shingles", "set_a", "set_b").agg(F.min("doc_id").alias("doc_id"), F.first("short").alias("short"), F.first("long").alias("long"))
    near = _links(docs, _clusters(nodes, percent), block, words_each, percent)
    same = usable.join(nodes.select("n_shingles", "set_a", "set_b", F.col("doc_id").alias("first")), ["n_shingles", "set_a", "set_b"])
    links = near.unionByName(same.select("doc_id", "first")).where("doc_id <> first")
    both = links.unionByName(links.select(F.col("first").alias("doc_id"), "first")).distinct()
    components = connected_components(both, "doc_id", "first")
    joined = sets.select("doc_id", "n_shingles").join(components, "doc_id", "left")
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", own.alias("component_id"))


def keep_one(docs: DataFrame, words_each: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """The rows of `docs` without those that a similar document with a lower id stands for; all columns are kept.

    Rows without an id stay. Of rows with the same id and text, one stays.
    """
    groups = similar_groups(docs, words_each=words_each, percent=percent)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    copy = max(docs.columns, key=len) + "_copy"
    text = F.xxhash64("text")
    numbered = docs.join(others, "doc_id", "left_anti").withColumn(copy, F.row_number().over(Window.partitionBy("doc_id", text).orderBy(text)))
    return numbered.where(F.col("doc_id").isNull() | (F.col(copy) == 1)).select(*docs.columns)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of similar documents."""
    return similar_groups(read_input(spark, folder, "documents"))
