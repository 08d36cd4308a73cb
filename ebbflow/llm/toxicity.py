"""Toxicity scores from confirmed toxic examples and unlabelled text.

Only toxic documents are confirmed; all other text counts as unlabelled and
holds some unseen toxic documents. The classifier minimises the non-negative
positive-unlabelled risk: with class prior p, the loss of calling unlabelled text
harmless is corrected by p times that of the toxic examples, and the corrected
part is never let fall below zero, which is where overfitting would begin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.arrays import Texts, map_texts, mix, rows_of, texts_of
from ebbflow.llm.labels import is_held_out, sample_ids
from ebbflow.operators.joins import join_checked
from ebbflow.sources.tables import read_input

BITS = 18
#: At most so many toxic and unlabelled documents are used to fit the weights; which words get one follows from all documents.
TOXIC_SAMPLE, UNLABELLED_SAMPLE = 4_000, 16_000
#: Besides whole words, their beginnings of so many bytes count: inflected forms share a stem.
STEMS = (4, 5, 6, 8)
#: The log-likelihood ratio from which a word or stem marks toxic text.
LEAST_GAIN = 30.0
THRESHOLD = 0.3


def _row_buckets(texts: Texts, used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, bucket of a word or stem) pairs, ordered by row; of the used buckets alone if given."""
    words = texts.words(lower=True, letters_only=True)
    rows = rows_of(words.offsets)
    found = [(rows, words.hashes >> np.uint64(64 - BITS))]
    for size in STEMS:
        long = np.flatnonzero(words.ends - words.starts > size)
        stems = words.ranges(words.starts[long], words.starts[long] + size)
        found.append((rows[long], mix(stems + np.uint64(size)) >> np.uint64(64 - BITS)))
    keys = []
    for of_row, buckets in found:
        if used is not None:
            chosen = np.flatnonzero(used[buckets])
            of_row, buckets = of_row[chosen], buckets[chosen]
        keys.append((of_row << BITS) | buckets.astype(np.int64))
    keys = np.unique(np.concatenate(keys))
    return keys >> BITS, keys & ((1 << BITS) - 1)


def _word_lists(texts: Texts, used: np.ndarray) -> list:
    """Each row's buckets, and at the end one that every row has."""
    rows, buckets = _row_buckets(texts, used)
    rows = np.concatenate((rows, np.arange(len(texts))))
    buckets = np.concatenate((buckets, np.full(len(texts), 1 << BITS)))
    order = np.argsort(rows, kind="stable")
    offsets = np.searchsorted(rows[order], np.arange(len(texts) + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(buckets[order].astype(np.int32)))]


class _Docs:
    """Word buckets of some documents, one after the other."""

    def __init__(self, docs: list[np.ndarray]):
        self.count = max(1, len(docs))
        self.words = np.concatenate([np.empty(0, np.int64), *docs]).astype(np.int64)
        self.rows = np.repeat(np.arange(len(docs)), [len(x) for x in docs])

    def margins(self, model: np.ndarray) -> np.ndarray:
        return model[-1] + np.bincount(self.rows, model[self.words], self.count)

    def gradient(self, slopes: np.ndarray, size: int) -> np.ndarray:
        return np.append(np.bincount(self.words, slopes[self.rows], size), slopes.sum()) / self.count


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def marked_buckets(counts: pa.Table, toxic: int, unlabelled: int) -> np.ndarray:
    """Buckets that toxic documents hold far more often than chance and unlabelled text allow (log-likelihood ratio)."""
    a, b = (counts[c].to_numpy().astype(float) for c in ("toxic", "unlabelled"))
    share = (a + b) / max(1, toxic + unlabelled)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = 2 * (np.where(a > 0, a * np.log(a / (share * toxic)), 0) + np.where(b > 0, b * np.log(b / (share * unlabelled)), 0))
    return np.sort(counts["bucket"].to_numpy()[(a * unlabelled > 2 * b * toxic) & (gain > LEAST_GAIN)]).astype(np.int64)


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], marked: np.ndarray, prior: float, steps: int = 300, rate: float = 0.1, decay: float = 1e-3) -> np.ndarray:
    """Weights for each bucket, the bias last; only the marked buckets, given in order, get one.

    Without toxic examples nothing can be learned: every score is then the prior.
    """
    prior = min(max(prior, 1e-3), 0.9)
    weights = np.zeros((1 << BITS) + 1)
    weights[-1] = np.log(prior / (1 - prior))
    if not toxic or not unlabelled:
        return weights
    p, u = _Docs(toxic), _Docs(unlabelled)
    for docs in (p, u):
        docs.words = np.searchsorted(marked, docs.words)
    model, first, second = np.append(np.zeros(len(marked)), weights[-1]), np.zeros(len(marked) + 1), np.zeros(len(marked) + 1)
    for step in range(1, steps + 1):
        zp, zu = p.margins(model), u.margins(model)
        sp, su = _sigmoid(zp), _sigmoid(zu)
        # Logistic loss: its slope is s - 1 for the label toxic, and s for the label harmless.
        harmless = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        corrected = u.gradient(su, len(marked)) - prior * p.gradient(sp, len(marked))
        slope = prior * p.gradient(sp - 1, len(marked)) + corrected if harmless >= 0 else -corrected
        slope[:-1] += decay * model[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        model -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    weights[marked], weights[-1] = model[:-1], model[-1]
    return weights


def with_unseen(weights: np.ndarray, marked: np.ndarray, toxic: list[np.ndarray], counts: pa.Table) -> np.ndarray:
    """`weights` with one for each marked bucket that no toxic document of the sample holds.

    It follows from how much more often toxic documents hold it, at the rate of the fitted ones.
    """
    table = {c: counts[c].to_numpy() for c in counts.column_names}
    ratios = np.zeros(len(weights))
    ratios[table["bucket"]] = np.log1p(table["toxic"] / (table["unlabelled"] - table["toxic"] + 1))
    seen = np.isin(marked, np.concatenate([marked[:0], *toxic]))
    total = ratios[marked[seen]].sum()
    if total > 0:
        weights[marked[~seen]] = ratios[marked[~seen]] * max(0.0, weights[marked[seen]].sum() / total)
    return weights


def word_counts(docs: DataFrame, toxic: DataFrame) -> pa.Table:
    """For each bucket, how many confirmed toxic documents and how many of all hold it, over every document outside the held-out part."""
    marked = toxic.select("doc_id").distinct().withColumn("confirmed", F.lit(True))
    known = join_checked(docs.select("doc_id", "text").where(~is_held_out()), marked, "doc_id", "left").select("text", F.coalesce("confirmed", F.lit(False)).alias("confirmed"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, (1 << BITS) + 1), dtype=np.int64)
        for batch in batches:
            confirmed = batch.column("confirmed").to_numpy(zero_copy_only=False)
            for texts in texts_of(batch.column("text")):
                own = confirmed[texts.first_row : texts.first_row + len(texts)]
                rows, buckets = _row_buckets(texts)
                counts[0] += np.bincount(buckets[own[rows]], minlength=counts.shape[1])
                counts[1] += np.bincount(buckets, minlength=counts.shape[1])
                counts[:, -1] += own.sum(), len(own)
        found = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, *counts[:, found])], names=["bucket", "toxic", "unlabelled"])

    parts = known.mapInArrow(count, "bucket long, toxic long, unlabelled long")
    return parts.groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("unlabelled").alias("unlabelled")).toArrow()


def train(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights fitted on bounded samples, for words that counts over all documents single out; `labels` has doc_id and toxic.

    Nothing is learned from the held-out part. Repeated rows count as often as they occur.
    """
    known = labels.select("doc_id", "toxic").where("toxic is not null")
    usable = known.where(~is_held_out())
    prior = usable.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    confirmed = known.where("toxic = 1").select("doc_id")
    counts = word_counts(docs, confirmed)
    # The last bucket is in every document.
    every = counts.filter(pc.equal(counts["bucket"], 1 << BITS)).to_pylist()
    counts = counts.filter(pc.less(counts["bucket"], 1 << BITS))
    marked = marked_buckets(counts, every[0]["toxic"], every[0]["unlabelled"]) if every else np.empty(0, np.int64)
    used = np.zeros(1 << BITS, dtype=bool)
    used[marked] = True
    toxic = sample_ids(confirmed, TOXIC_SAMPLE).withColumn("confirmed", F.lit(True))
    other = sample_ids(docs.select("doc_id"), UNLABELLED_SAMPLE).withColumn("confirmed", F.lit(False))
    # Both samples are bounded, so their ids can go to every task.
    chosen = docs.select("doc_id", "text").join(F.broadcast(toxic.unionByName(other)), "doc_id")
    chosen = chosen.select(F.struct("doc_id", "confirmed").alias("doc_id"), "text")
    few = map_texts(chosen, "words array<int>", lambda texts: _word_lists(texts, used)).select("doc_id.confirmed", "words")
    split = {True: [], False: []}
    for row in few.toArrow().to_pylist():
        split[row["confirmed"]].append(np.array(row["words"][:-1], dtype=np.int64))
    weights = fit(split[True], split[False], marked, prior)
    return with_unseen(weights, marked, split[True], counts)


def _scores(texts: Texts, model: np.ndarray) -> np.ndarray:
    rows, buckets = _row_buckets(texts, model != 0)
    return _sigmoid(model[-1] + np.bincount(rows, model[buckets], len(texts)))


def score(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """doc_id and score (0 to 1, higher: likelier toxic) for every row; null and empty texts score by the bias alone."""
    weights = docs.sparkSession.sparkContext.broadcast(model.astype(np.float32))
    return map_texts(docs, "score double", lambda texts: [_scores(texts, weights.value)])


def drop_toxic(docs: DataFrame, model: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` that score below the threshold, with all their columns."""
    weights = docs.sparkSession.sparkContext.broadcast(model.astype(np.float32))

    def run(batches):
        for batch in batches:
            for texts in texts_of(batch.column("text")):
                keep = _scores(texts, weights.value) < threshold
                yield batch.slice(texts.first_row, len(texts)).filter(pa.array(keep))

    return docs.mapInArrow(run, docs.schema)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and verdict."""
    docs = read_input(spark, folder, "documents")
    scored = score(docs, train(docs, read_input(spark, folder, "labels")))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted"))
