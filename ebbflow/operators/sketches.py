"""Approximate and exact-by-refinement statistics that stay bounded per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rank accuracy of percentile_approx: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 100_000


def lower_quantile_exact(
    df: DataFrame, group: Sequence[str], value: str, q: float, out: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Exact value at rank ceil(q * n) per group, without holding a group in one task.

    A first pass brackets the answer with ``percentile_approx`` (rank error at most
    n / accuracy), a second pass counts the values below the bracket and keeps
    only the values inside it; ranking that band is cheap because the band holds
    about 2 n / accuracy values per group.
    """
    group = list(group)
    eps = 1.0 / accuracy
    lo_q = max(q - 2 * eps, 0.0)
    hi_q = min(q + 2 * eps, 1.0)
    bounds = df.groupBy(*group).agg(
        F.count(F.col(value)).alias("_n"),
        F.percentile_approx(value, F.array(F.lit(lo_q), F.lit(hi_q)), accuracy).alias("_b"),
    )
    bounds = bounds.select(
        *group,
        "_n",
        F.ceil(F.col("_n") * F.lit(q)).cast("long").alias("_rank"),
        F.col("_b")[0].alias("_lo"),
        F.col("_b")[1].alias("_hi"),
    )
    tagged = df.select(*group, value).where(F.col(value).isNotNull()).join(bounds, group)
    below = tagged.groupBy(*group).agg(F.sum(F.when(F.col(value) < F.col("_lo"), 1).otherwise(0)).alias("_below"))
    band = tagged.where((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi")))
    w = Window.partitionBy(*group).orderBy(value)
    band = band.withColumn("_r", F.row_number().over(w)).join(below, group)
    hit = band.where(F.col("_r") + F.col("_below") == F.greatest(F.col("_rank"), F.lit(1)))
    return hit.select(*group, F.col(value).alias(out))
