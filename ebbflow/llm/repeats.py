"""Text that occurs elsewhere: every window of a fixed number of units (bytes or words) that starts at two places or more.

1. Windows are gathered into runs with a common seed (window_runs.py). A seed that
   one run alone has ends the matter for most of the text.
2. If all runs of a seed hold the same text, they are repeated as a whole.
3. The other runs, one of each text, are cut from their documents and compared
   window by window, in groups that hold all texts of a seed. How they are compared
   is up to the caller.
4. A seed with very many different texts would make such a group too large. Its
   windows are counted as rows of their own, which Spark adds up in each task first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbflow.llm.arrays import RangeHash, Texts, map_texts, signed, spread, texts_of
from ebbflow.llm.window_runs import window_runs
from ebbflow.session import scratch_dir

#: Seeds with more different texts than this have their windows counted as rows.
MOST_TEXTS = 20_000
#: Runs for each comparison group; about a tenth of them need comparing.
GROUP_RUNS = 8_000


@dataclass
class Units:
    """The units of some rows: a value and a byte range for each; row i holds offsets[i]:offsets[i + 1]."""

    values: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def byte_units(texts: Texts) -> Units:
    at = np.arange(len(texts.data) + 1)
    return Units(texts.byte_values(), texts.offsets, at[:-1], at[1:])


def word_units(texts: Texts) -> Units:
    words = texts.words()
    return Units(words.hashes, words.offsets, words.starts, words.ends)


#: Gets the units of some pieces, how often each piece occurs, and the window; says of each piece's units whether a repeated window starts there.
Compare = Callable[[Units, np.ndarray, int], np.ndarray]


def _ranges(starts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """For each row, the first and the end of each stretch of places that are marked, one after the other."""
    edge = np.diff(np.concatenate(([False], starts, [False])).astype(np.int8))
    first, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    row = np.searchsorted(offsets, first, "right") - 1
    flat = np.stack((first - offsets[row], end - offsets[row]), axis=1).reshape(-1).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array((2 * np.searchsorted(row, np.arange(len(offsets)))).astype(np.int32)), pa.array(flat))


def repeated_starts(docs: DataFrame, units: Callable[[Texts], Units], window: int, seed: int, compare: Compare, most_texts: int = MOST_TEXTS) -> DataFrame:
    """doc_id and `found`, a list of (start, end) ranges of the repeated windows' first units, for documents that have any.

    `docs` has doc_id, which must tell rows with different texts apart, and text.
    """

    def index(texts: Texts) -> list:
        u = units(texts)
        r = window_runs(u.values, u.offsets, window, seed)
        return [r.row, r.start.astype(np.int32), r.count.astype(np.int32), signed(r.seed), signed(r.body), r.loops]

    runs = map_texts(docs, "start int, count int, seed long, body long, loops boolean", index, many=True)
    shared = runs.groupBy("seed").agg(F.count("*").alias("n"), F.max("loops").alias("any")).where("n > 1 or any").select("seed")
    path = scratch_dir(docs.sparkSession, "window-runs")
    runs.join(shared, "seed").write.parquet(path)
    runs = docs.sparkSession.read.parquet(path)
    groups = runs.count() // GROUP_RUNS + 1

    one = F.min(F.struct("doc_id", "start", "count")).alias("one")
    texts = runs.groupBy("seed", "body").agg(F.count("*").alias("copies"), F.max("loops").alias("loops"), one)
    kinds = texts.groupBy("seed").agg(F.count("*").alias("texts"), F.max("loops").alias("any")).where("texts > 1 or any")
    open_texts = texts.join(kinds.select("seed", "texts"), "seed")
    wanted = open_texts.select("one.*", "seed", "body", "copies", (F.col("texts") > most_texts).alias("hot"))
    fields = ["start", "count", "seed", "body", "copies", "hot"]
    per_doc = wanted.groupBy("doc_id").agg(F.collect_list(F.struct(*fields)).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            # Equal rows share an id; a task cuts one of them.
            ids = batch.column("doc_id").to_pylist()
            first = [i not in done and not done.add(i) for i in ids]
            if not all(first):
                batch = batch.filter(pa.array(first))
            lists = batch.column("wanted")
            for some in texts_of(batch.column("text")):
                u, data = units(some), some.data.tobytes()
                mine = lists.slice(some.first_row, len(some))
                each = np.repeat(np.arange(len(some)), mine.value_lengths().to_numpy(zero_copy_only=False))
                w = mine.flatten()
                first = u.offsets[each] + w.field("start").to_numpy()
                last = first + w.field("count").to_numpy() + window - 2
                pieces = [data[a:b] for a, b in zip(u.starts[first].tolist(), u.ends[last].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([*(w.field(f) for f in ("seed", "body", "copies", "hot")), pa.array(pieces, pa.binary())], names=["seed", "body", "copies", "hot", "text"])

    # All columns are read, so that a caller's own join with `docs` can use the same shuffled rows.
    pieces = docs.join(per_doc, "doc_id").select(*docs.columns, "wanted").mapInArrow(cut, "seed long, body long, copies long, hot boolean, text binary")

    def resolve(group: pa.Table) -> pa.Table:
        # Tasks that met equal rows sent the same text.
        keys = zip(group["seed"].to_pylist(), group["body"].to_pylist(), strict=True)
        group = group.take(pa.array(list({key: at for at, key in enumerate(keys)}.values())))
        found = []
        for some in texts_of(group["text"], slice_bytes=1 << 40):
            u = units(some)
            found.append(_ranges(compare(u, group["copies"].to_numpy(), window), u.offsets))
        return pa.table([group["seed"], group["body"], pa.chunked_array(found)], names=["seed", "body", "found"])

    # Seeds are hashes, so any bits of them deal the groups out evenly.
    grouped = pieces.where("not hot").withColumn("part", F.pmod("seed", F.lit(groups))).groupBy("part").applyInArrow(resolve, "seed long, body long, found array<int>")

    def windows(some: Texts) -> list:
        u = units(some)
        hashes = RangeHash(u.values).windows(window)
        each, at = spread(u.offsets[:-1], np.maximum(0, np.diff(u.offsets) - window + 1))
        return [each, (at - u.offsets[each]).astype(np.int32), signed(hashes[at])]

    hot = map_texts(pieces.where("hot").select(F.struct("seed", "body", "copies").alias("doc_id"), "text"), "at int, hash long", windows, many=True)
    twice = hot.groupBy("hash").agg(F.sum("doc_id.copies").alias("n")).where("n > 1").select("hash")
    places = F.flatten(F.collect_list(F.array(F.col("at"), F.col("at") + 1)))
    counted = hot.join(twice, "hash").groupBy("doc_id.seed", "doc_id.body").agg(places.alias("found"))

    # A text that several runs have is repeated as a whole; no entry in `known` means the same for a seed with one text.
    known = open_texts.select("seed", "body", (F.col("copies") > 1).alias("whole")).join(grouped.unionByName(counted), ["seed", "body"], "left")
    joined = runs.join(known, ["seed", "body"], "left")
    all_of_it = F.array(F.lit(0), F.col("count"))
    ranges = F.when(F.coalesce("whole", F.lit(True)), all_of_it).otherwise(F.coalesce("found", F.array().cast("array<int>")))
    placed = joined.select("doc_id", F.transform(ranges, lambda x: x + F.col("start")).alias("found"))
    # As a set, since equal rows have the same ranges.
    return placed.where(F.size("found") > 0).groupBy("doc_id").agg(F.flatten(F.collect_set("found")).alias("found"))


def remove_repeats(docs: DataFrame, units: Callable[[Texts], Units], window: int, seed: int, compare: Compare, schema: str, report: Callable, most_texts: int = MOST_TEXTS) -> DataFrame:
    """doc_id and the columns that `report` makes of each slice of rows: it gets the texts, their units and which of these are covered."""
    # Repeated ids with different texts are documents of their own.
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), F.col("doc_id").alias("own_id"), "text")
    found = repeated_starts(keyed, units, window, seed, compare, most_texts)
    marked = keyed.join(found, "doc_id", "left").select(F.col("own_id").alias("doc_id"), "text", "found")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in texts_of(batch.column("text")):
                u, lists = units(some), batch.column("found").slice(some.first_row, len(some))
                lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                flat = lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
                base = np.repeat(u.offsets[:-1], lengths // 2)
                change = np.zeros(len(u.values) + 1, dtype=np.int64)
                np.add.at(change, base + flat[:, 0], 1)
                np.add.at(change, base + flat[:, 1] + window - 1, -1)
                columns = report(some, u, np.cumsum(change[:-1]) > 0)
                ids = batch.column("doc_id").slice(some.first_row, len(some))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(x) for x in columns)], names=names)

    names = ["doc_id", *(x.strip().split(" ")[0] for x in schema.split(","))]
    return marked.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")
