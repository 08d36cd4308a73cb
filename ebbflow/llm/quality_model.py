"""Quality scores by logistic regression on hashed word n-grams, trained with follow-the-regularised-leader updates.

Every word is seen twice: as written, and as its form, the run of its character
classes ("Word," and "Next," are alike; a word equal to the one before is a form
of its own). Single words, and pairs and triples of forms, are hashed into a
fixed number of buckets, so the model's size does not depend on the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.arrays import RangeHash, Texts, Words, inside, map_texts, mix, rows_of
from ebbflow.llm.labels import is_held_out, sample_ids
from ebbflow.sources.tables import read_input

BITS = 18
#: At most so many labelled documents are used for training.
SAMPLE = 6_000
EPOCHS = 3
THRESHOLD = 0.7
_CLASSES = np.arange(256)
for _low, _high, _code in ((48, 58, 48), (65, 91, 65), (97, 123, 97), (128, 256, 97)):
    _CLASSES[_low:_high] = _code
_REPEAT = np.uint64(0x5851F42D4C957F2D)


def _forms(texts: Texts, words: Words) -> np.ndarray:
    """A hash of each word's form."""
    classes = _CLASSES[texts.data].astype(np.uint64)
    runs = np.ones(len(classes), dtype=bool)
    runs[1:] = classes[1:] != classes[:-1]
    runs[words.starts] = True
    at = np.flatnonzero(runs)
    forms = RangeHash(mix(classes[at]))(np.searchsorted(at, words.starts), np.searchsorted(at, words.ends))
    same = words.hashes[1:] == words.hashes[:-1]
    same[words.offsets[(words.offsets > 0) & (words.offsets <= len(same))] - 1] = False
    forms[1:][same] = _REPEAT
    return forms


def _grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every n-gram."""
    words = texts.words(lower=True)
    forms, rows = RangeHash(_forms(texts, words)), rows_of(words.offsets)
    found = [(rows, words.hashes)]
    for size in (1, 2, 3):
        grams = forms.windows(size)
        ok = inside(words.offsets, size, len(grams))
        found.append((rows[: len(grams)][ok], mix(grams[ok] + np.uint64(size))))
    rows, grams = (np.concatenate(x) for x in zip(*found, strict=True))
    return rows, (grams >> np.uint64(64 - BITS)).astype(np.int64)


def _sparse(texts: Texts) -> list:
    """Each row's buckets and their shares of its n-grams."""
    rows, buckets = _grams(texts)
    keys, counts = np.unique((rows << BITS) | buckets, return_counts=True)
    rows = keys >> BITS
    shares = counts / np.maximum(1, np.bincount(rows, counts, len(texts)))[rows]
    offsets = pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32))
    return [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in ((keys & ((1 << BITS) - 1)).astype(np.int32), shares.astype(np.float32))]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


SCALE = 20.0


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], alpha: float = 0.3, beta: float = 1.0, l1: float = 0.05, l2: float = 0.01) -> np.ndarray:
    """Weights for each bucket, the bias last; examples are buckets, shares and the label."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        zi = z[at]
        return np.where(np.abs(zi) <= l1, 0, (np.sign(zi) * l1 - zi) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(EPOCHS):
        for buckets, shares, label in examples:
            at, x = np.append(buckets, len(z) - 1), np.append(shares * SCALE, 1.0)
            w = weights(at)
            slope = (_sigmoid(w @ x) - label) * x
            sigma = (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha
            z[at] += slope - sigma * w
            n[at] += slope**2
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit on a bounded sample of labelled documents outside the held-out part; `labels` has doc_id and quality."""
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    # The sample is bounded, so its ids can go to every task.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample_ids(known, SAMPLE)), "doc_id")
    sparse = map_texts(chosen.select(F.struct("doc_id", "quality").alias("doc_id"), "text"), "buckets array<int>, shares array<float>", _sparse)
    rows = sparse.select(F.xxhash64("doc_id.doc_id").alias("turn"), "doc_id.quality", "buckets", "shares").toArrow().sort_by("turn")
    columns = [rows[c].combine_chunks() if rows.num_rows else [] for c in ("buckets", "shares")]
    lists = zip(*columns, rows["quality"].to_pylist(), strict=True)
    return fit([(b.values.to_numpy(), s.values.to_numpy(), y) for b, s, y in lists])


def _scores(texts: Texts, model: np.ndarray) -> np.ndarray:
    rows, buckets = _grams(texts)
    total = np.bincount(rows, model[buckets], len(texts)) / np.maximum(1, np.bincount(rows, minlength=len(texts)))
    return _sigmoid(model[-1] + SCALE * total)


def score(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """doc_id and score (0 to 1, higher: better) for every row; null and empty texts score by the bias alone."""
    weights = docs.sparkSession.sparkContext.broadcast(model.astype(np.float32))
    return map_texts(docs, "score double", lambda texts: [_scores(texts, weights.value).astype(float)])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and verdict."""
    docs = read_input(spark, folder, "documents")
    scored = score(docs, train(docs, read_input(spark, folder, "labels")))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
