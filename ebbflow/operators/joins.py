"""Join helpers that broadcast a side only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of a side that may be shipped to every task.
BROADCAST_BYTES = 100_000_000


def row_bytes(df: DataFrame):
    """Estimated size of a row: the bytes of its texts, and 16 for any other column."""
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind in ("string", "binary")]
    return sum(texts, F.lit(16 * len(df.columns)))


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str] | str,
    how: str = "inner",
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join, broadcasting ``small`` only when its rows measure at most ``max_bytes``.

    Beyond the limit the join is left to a shuffle join (with adaptive skew handling).
    """
    size = small.agg(F.sum(row_bytes(small))).first()[0] or 0
    return big.join(F.broadcast(small) if size <= max_bytes else small, on, how)


def rows_of_keys(big: DataFrame, keys: DataFrame, on: str, count: int, most: int) -> DataFrame:
    """The rows of ``big`` whose key is in ``keys``, found without a shuffle of ``big``; some rows of other keys may come along.

    ``count`` is the number of rows in ``keys``. Up to ``most``, the keys themselves are
    broadcast, and no other rows come along. Beyond it, each key sets one of ``64 * most`` bits
    by its hash, and the words of 64 bits are broadcast: at most ``most`` rows for any number of keys.
    """
    if count <= most:
        return big.join(F.broadcast(keys.select(on).distinct()), on, "left_semi")
    key_hash = f"xxhash64(`{on}`)"
    place = [f"pmod({key_hash}, {most}) AS _word", f"shiftleft(1L, CAST(shiftrightunsigned({key_hash}, 58) AS int)) AS _bit"]
    words = keys.selectExpr(*place).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    placed = big.selectExpr("*", *place).join(F.broadcast(words), "_word")
    return placed.where("(_bits & _bit) != 0").select(*big.columns)
