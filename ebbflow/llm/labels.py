"""Bounded, repeatable samples of labelled and unlabelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Rows kept for testing, a quarter of all; no classifier learns from them."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 4 == 2, F.lit(False))


def sample_ids(rows: DataFrame, size: int) -> DataFrame:
    """At most `size` distinct rows with a doc_id outside the held-out part, by the order of a hash of the id."""
    usable = rows.where(F.col("doc_id").isNotNull() & ~is_held_out())
    return usable.distinct().orderBy(F.xxhash64("doc_id"), *[c for c in rows.columns if c != "doc_id"]).limit(size)
