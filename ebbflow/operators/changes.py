"""Change-feed reductions: valid changes, versions, latest row per key, neighbours.

A change record is a full row image keyed by ``id`` and ordered by ``modified``.
Several images may share one (key, sequence); the canonical one is the image
whose twelve text columns, compared in writer order as code-point strings with
null lowest, are greatest (then the greatest ``created``).  Spark compares
strings by UTF-8 bytes, which is code-point order, and ``max`` over a struct
compares fields left to right with null lowest, so the rule is one ``max``.

Every reduction here is an aggregate with a map-side partial step, so a hot key
(one customer holding a large share of all rows) is pre-reduced in each task
before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbflow.model import KEY, PAYLOAD_COLUMNS, SEQUENCE, TEXT_COLUMNS
from ebbflow.operators.joins import join_checked
from ebbflow.session import ensure_checkpoint_dir

# Tie-break order among images sharing one key and sequence value.
TIEBREAK_COLUMNS = [*TEXT_COLUMNS, "created"]

# Rows of one key that a window by key may hold; a key with more has its history cut into time slices.
ROWS_PER_WINDOW = 100_000
# Width of those slices.
DEFAULT_SLICE_SECONDS = 60
# Slices that are looked through together (a day's), so that no task meets all slices of a key.
SLICES_PER_GROUP = 1440


def is_valid_change(key: str = KEY, sequence: str = SEQUENCE) -> Column:
    return F.col(key).isNotNull() & F.col(sequence).isNotNull()


def valid_changes(feed: DataFrame, keys: Sequence[str] = (KEY,), sequence: str = SEQUENCE) -> DataFrame:
    """Rows usable as changes: every key column and the sequence are set."""
    cond = F.col(sequence).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return feed.where(cond)


def invalid_changes(feed: DataFrame, keys: Sequence[str] = (KEY,), sequence: str = SEQUENCE) -> DataFrame:
    """Rows that can never be applied: a key column or the sequence is null."""
    cond = F.col(sequence).isNull()
    for k in keys:
        cond = cond | F.col(k).isNull()
    return feed.where(cond)


def _ranked(order: Sequence[str], carry: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order], *[F.col(c) for c in carry if c not in order])


def reduce_images(
    df: DataFrame,
    keys: Sequence[str] = (KEY,),
    sequence: str = SEQUENCE,
    order: Sequence[str] = TIEBREAK_COLUMNS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per (keys, sequence): the image greatest by ``order`` (null lowest).

    Grouping by key and sequence spreads a hot key over many groups, and the
    partial ``max`` collapses repeated rows before the shuffle.
    """
    cols = [c for c in df.columns if c not in (*keys, sequence)]
    carry = [c for c in (*order, *carry, *cols) if c not in (*keys, sequence)]
    carry = list(dict.fromkeys(carry))
    packed = _ranked(order, carry)
    out = df.groupBy(*keys, sequence).agg(F.max(packed).alias("_w"))
    picked = out.select(*keys, sequence, *[F.col(f"_w.{c}").alias(c) for c in carry])
    return picked.select(*[c for c in df.columns if c in picked.columns])


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = (KEY,),
    sequence: str = SEQUENCE,
    order: Sequence[str] = TIEBREAK_COLUMNS,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The row with the greatest sequence per key; ties go to the greatest ``order`` values.

    One aggregation with a partial step on each side of a single exchange: the
    result is independent of row order, batching and partitioning, and repeated
    rows or replays of one image count once.
    """
    columns = list(columns or df.columns)
    rest = [c for c in columns if c not in (*keys, sequence, *order)]
    packed = F.struct(F.col(sequence), *[F.col(c) for c in order], *[F.col(c) for c in rest])
    out = df.groupBy(*keys).agg(F.max(packed).alias("_w"))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_w.{c}").alias(c) for c in columns if c not in keys]).select(
        *columns
    )


def feed_versions(feed: DataFrame) -> DataFrame:
    """Valid feed changes reduced to one image per (id, modified), with the 15 payload columns."""
    return reduce_images(valid_changes(feed).select(*PAYLOAD_COLUMNS))


def known_images(feed: DataFrame, base: DataFrame) -> DataFrame:
    """The prior table's rows and the valid feed changes, repeats included: the 15 payload columns."""
    return base.select(*PAYLOAD_COLUMNS).unionByName(valid_changes(feed).select(*PAYLOAD_COLUMNS))


def versions(feed: DataFrame, base: DataFrame) -> DataFrame:
    """Every known version of each customer: the prior table's row plus valid feed changes.

    One image per (id, modified) by the tie-break rule.  Output: the 15 payload columns.
    """
    return reduce_images(known_images(feed, base))


def heavy_keys(df: DataFrame, keys: Sequence[str] = (KEY,), rows_per_window: int = ROWS_PER_WINDOW) -> DataFrame | None:
    """Keys with more rows than one window should hold, counted now; None if there are none."""
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    heavy = counts.where(F.col("_rows") > rows_per_window).select(*keys).checkpoint()
    return None if heavy.isEmpty() else heavy


def apart(images: DataFrame, rows_per_window: int, work: Callable[[DataFrame, DataFrame | None], DataFrame]) -> DataFrame:
    """``work(versions, heavy)`` for all customers' versions, done for ordinary and heavy ones apart.

    ``images`` are reduced to one for each id and modified here. Ordinary customers are dealt
    out by id before that, so that windows by id take the rows where they are: whole records
    are shuffled once. Only those of heavy customers are cut into slices.
    """
    heavy = heavy_keys(images, rows_per_window=rows_per_window)
    if heavy is None:
        return work(reduce_images(images.repartition(KEY)), None)
    # Few at most: each has more rows than a window should hold.
    few = F.broadcast(heavy)
    ordinary = reduce_images(images.join(few, KEY, "left_anti").repartition(KEY))
    large = reduce_images(images.join(few, KEY, "left_semi")).checkpoint()
    return work(ordinary, None).unionByName(work(large, heavy))


def _in_slices(df: DataFrame, keys: Sequence[str], time_col: str, heavy: DataFrame, slice_seconds: int) -> DataFrame:
    """``df`` with ``_slice``: the time slice of a row if its key is heavy, else null."""
    number = F.floor(F.unix_micros(F.col(time_col)) / F.lit(slice_seconds * 1_000_000))
    marked = join_checked(df, heavy.withColumn("_heavy", F.lit(True)), list(keys), "left")
    return marked.withColumn("_slice", F.when(F.col("_heavy"), number)).drop("_heavy")


def _beyond_slice(per_slice: DataFrame, keys: Sequence[str], value: str, later: bool = False) -> DataFrame:
    """For each (keys, _slice) as ``_outer`` the greatest value of earlier slices, or the least of later ones.

    Slices are compared within their group first and groups with each other then, so
    a window holds ``SLICES_PER_GROUP`` slices, or one row for each group.
    """
    pick, best = (F.min, F.least) if later else (F.max, F.greatest)
    others = (1, Window.unboundedFollowing) if later else (Window.unboundedPreceding, -1)
    grouped = per_slice.withColumn("_group", F.floor(F.col("_slice") / F.lit(SLICES_PER_GROUP)))
    near = pick(value).over(Window.partitionBy(*keys, "_group").orderBy("_slice").rowsBetween(*others))
    groups = grouped.groupBy(*keys, "_group").agg(pick(value).alias("_best"))
    far = pick("_best").over(Window.partitionBy(*keys).orderBy("_group").rowsBetween(*others))
    groups = groups.select(*keys, "_group", far.alias("_far"))
    both = grouped.withColumn("_near", near).join(groups, [*keys, "_group"])
    return both.select(*keys, "_slice", best("_near", "_far").alias("_outer"))


def with_neighbor(
    df: DataFrame,
    columns: Sequence[str],
    heavy: DataFrame | None,
    keys: Sequence[str] = (KEY,),
    sequence: str = SEQUENCE,
    direction: str = "previous",
    prefix: str = "prev_",
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Attach the previous (or next) row of the same key by sequence.

    ``df`` holds one row per (keys, sequence), and ``heavy`` the keys that
    :func:`heavy_keys` finds in it. Ordinary keys take one window each. The history of a
    heavy key is cut into time slices, each a window of its own; the first (or last) row
    of a slice finds the time of its neighbour among the slices' outermost times, and
    then fetches that row. The result is the same either way.

    Adds ``<prefix><sequence>`` and ``<prefix><column>`` for each of ``columns``.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    step, edge = (F.lag, F.max) if direction == "previous" else (F.lead, F.min)
    fields = [sequence, *[c for c in columns if c != sequence]]
    packed = F.struct(*[F.col(c) for c in fields])

    def named(neighbour: Column) -> list[Column]:
        return [*[F.col(c) for c in df.columns], *[neighbour.getField(c).alias(f"{prefix}{c}") for c in fields]]

    if heavy is None:
        found = df.withColumn("_nb", step(packed).over(Window.partitionBy(*keys).orderBy(sequence)))
        return found.select(*named(F.col("_nb")))
    sliced = _in_slices(df, keys, sequence, heavy, slice_seconds)
    times = sliced.where(F.col("_slice").isNotNull()).groupBy(*keys, "_slice").agg(edge(sequence).alias("_time"))
    outer = _beyond_slice(times, keys, "_time", later=direction == "next").where(F.col("_outer").isNotNull())
    rows = df.select(*keys, F.col(sequence).alias("_outer"), packed.alias("_far_row"))
    outer = outer.join(rows, [*keys, "_outer"]).drop("_outer")
    sliced = sliced.withColumn("_nb", step(packed).over(Window.partitionBy(*keys, "_slice").orderBy(sequence)))
    return sliced.join(outer, [*keys, "_slice"], "left").select(*named(F.coalesce("_nb", "_far_row")))


def state_as_of(vers: DataFrame, instant: str, inclusive: bool, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Each key's version with the greatest sequence at or before (or strictly before) an instant."""
    t = F.to_timestamp(F.lit(instant))
    cond = F.col(SEQUENCE) <= t if inclusive else F.col(SEQUENCE) < t
    return latest_per_key(vers.where(cond), keys=keys, order=())


def max_before(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    out: str,
    heavy: DataFrame | None,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
) -> DataFrame:
    """Per key, the greatest ``value_col`` over rows whose ``order_col`` is strictly smaller.

    ``df`` holds one row per (keys, order_col), and ``heavy`` its heavy keys, whose
    rows are cut into time slices as in :func:`with_neighbor`.
    """
    earlier = (Window.unboundedPreceding, -1)
    if heavy is None:
        return df.withColumn(out, F.max(value_col).over(Window.partitionBy(*keys).orderBy(order_col).rowsBetween(*earlier)))
    sliced = _in_slices(df, keys, order_col, heavy, slice_seconds)
    per_slice = sliced.where(F.col("_slice").isNotNull()).groupBy(*keys, "_slice").agg(F.max(value_col).alias("_best_in"))
    outer = _beyond_slice(per_slice, keys, "_best_in")
    inner = F.max(value_col).over(Window.partitionBy(*keys, "_slice").orderBy(order_col).rowsBetween(*earlier))
    joined = sliced.withColumn("_in", inner).join(outer, [*keys, "_slice"], "left")
    return joined.select(*[F.col(c) for c in df.columns], F.greatest("_in", "_outer").alias(out))
