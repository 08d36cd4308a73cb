"""What a series of loads changed: net changes per load, and counts as known at the time against counts as known now.

Both follow each key through its loads without building a table per load. Images
are first reduced to one per key and load (or month), so even a key with a third of
all rows leaves no more rows than there are loads for the windows by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbflow.model import KEY, PAYLOAD_COLUMNS, SEQUENCE, TEXT_COLUMNS
from ebbflow.operators.changes import ROWS_PER_WINDOW, heavy_keys


def _state() -> Column:
    """What makes a record newer, or different: its time, then its texts (null lowest)."""
    return F.struct(SEQUENCE, *TEXT_COLUMNS)


def net_changes(changes: DataFrame, base: DataFrame, load_col: str, rows_per_window: int = ROWS_PER_WINDOW) -> DataFrame:
    """load_col, op and the record for each key that a load leaves with another time or other texts.

    A new key gives one row with op ``insert``, a changed one ``update_before`` and
    ``update_after``. ``base`` is the table before the first load. Loads are applied
    in the order of ``load_col`` (not null). What is overtaken within a load, older
    changes and replays give nothing. Of records alike in time and texts the one
    that was there first stays, and the one with the latest ``created`` within a load.

    Records are dealt out by key once. Only those of a key with more than
    ``rows_per_window`` changes are first reduced where they are.
    """
    columns = [KEY, load_col, _state().alias("state"), "created"]
    first = base.withColumn(load_col, F.lit(None).cast(changes.schema[load_col].dataType)).select(*columns)
    records = changes.select(*columns).unionByName(first)
    heavy = heavy_keys(changes, rows_per_window=rows_per_window)
    if heavy is None:
        return _followed(records.repartition(KEY), load_col)
    few = F.broadcast(heavy)
    ordinary = records.join(few, KEY, "left_anti").repartition(KEY)
    return _followed(ordinary, load_col).unionByName(_followed(records.join(few, KEY, "left_semi"), load_col))


def _followed(records: DataFrame, load_col: str) -> DataFrame:
    """The net changes of some keys, given all their records; those from before the first load have none."""
    images = records.groupBy(KEY, load_col).agg(F.max(F.struct("state", "created")).alias("own"))
    # The running maximum takes the state alone; the load that brought it comes first among equals.
    ranked = images.withColumn("turn", F.row_number().over(Window.partitionBy(KEY).orderBy(load_col)))
    earlier = Window.partitionBy(KEY).orderBy(load_col).rowsBetween(Window.unboundedPreceding, -1)
    best = F.max(F.struct(F.col("own.state").alias("state"), (-F.col("turn")).alias("first"), F.col("own.created").alias("created")))
    after = ranked.withColumn("old", best.over(earlier)).where(F.col(load_col).isNotNull())
    won = after.where(F.col("old").isNull() | (F.col("own.state") > F.col("old.state")))

    def record(op: str, image: str) -> Column:
        return F.struct(F.lit(op).alias("op"), F.col(f"{image}.state").alias("state"), F.col(f"{image}.created").alias("created"))

    rows = F.when(F.col("old").isNull(), F.array(record("insert", "own"))).otherwise(F.array(record("update_before", "old"), record("update_after", "own")))
    out = won.select(load_col, KEY, F.explode(rows).alias("r"))
    picked = {c: F.col(f"r.state.{c}") for c in (SEQUENCE, *TEXT_COLUMNS)} | {KEY: F.col(KEY), "created": F.col("r.created")}
    return out.select(load_col, "r.op", *[picked[c].alias(c) for c in PAYLOAD_COLUMNS])


def restated_counts(images: DataFrame, known_col: str, group_col: str, instants: Sequence[str]) -> DataFrame:
    """How many keys each group had at each instant: as known then (reported) and as known now (restated).

    ``images`` holds records with the time when each became known; those with null
    there are not known to this day's reports, but count as restated. At an instant, a
    key has its greatest record modified before it; the reported state leaves out what
    became known later. ``added`` are keys that only the restated group holds, ``removed``
    those that only the reported one does. Returns ``at``, the number of the instant.
    """
    times = [F.to_timestamp(F.lit(t)) for t in instants]

    def first_after(name: str) -> Column:
        """The number of the first instant after a time; the number of all instants if there is none."""
        return sum((F.when(F.col(name) < t, 0).otherwise(1) for t in times), F.lit(0))

    placed = images.select(KEY, first_after(SEQUENCE).alias("from"), first_after(known_col).alias("known"), _state().alias("state"))
    placed = placed.where(F.col("from") < len(times)).withColumn("known", F.greatest("from", "known"))
    reduced = placed.groupBy(KEY, "from", "known").agg(F.max("state").alias("state"))
    nothing = F.when(F.lit(False), F.col("state"))
    kinds = [
        F.struct(F.col("from").alias("at"), F.col("state").alias("restated"), nothing.alias("reported")),
        F.struct(F.col("known").alias("at"), nothing.alias("restated"), F.col("state").alias("reported")),
    ]
    events = reduced.select(KEY, F.explode(F.array(*kinds)).alias("e")).select(KEY, "e.*").where(F.col("at") < len(times))
    events = events.groupBy(KEY, "at").agg(F.max("restated").alias("restated"), F.max("reported").alias("reported"))
    so_far = Window.partitionBy(KEY).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def group_of(kind: str) -> Column:
        """A struct around the group, so that a key with a null group differs from a missing key."""
        best = F.max(kind).over(so_far)
        return F.when(best.isNotNull(), F.struct(best[group_col].alias(group_col))).alias(kind)

    states = events.select(KEY, "at", group_of("restated"), group_of("reported"))
    pair = F.struct("restated", "reported")
    states = states.select("at", pair.alias("now"), F.lag(pair).over(Window.partitionBy(KEY).orderBy("at")).alias("old"))

    def counted(state: str, sign: int) -> list[Column]:
        differ = F.when(F.col(f"{state}.restated").eqNullSafe(F.col(f"{state}.reported")), 0).otherwise(sign)
        shares = {"restated": (0, sign, differ, 0), "reported": (sign, 0, 0, differ)}
        names = ("reported", "restated", "added", "removed")
        return [
            F.struct(F.col(f"{state}.{kind}").alias("group"), *[(x if isinstance(x, Column) else F.lit(x)).cast("long").alias(n) for x, n in zip(values, names, strict=True)])
            for kind, values in shares.items()
        ]

    # Each key counts only where it comes, changes or goes; sums over earlier instants give the counts.
    steps = states.select("at", F.explode(F.array(*counted("now", 1), *counted("old", -1))).alias("s")).where("s.group is not null")
    sums = [F.sum(c).alias(c) for c in ("reported", "restated", "added", "removed")]
    steps = steps.select("at", f"s.group.{group_col}", "s.reported", "s.restated", "s.added", "s.removed").groupBy("at", group_col).agg(*sums)
    every = steps.withColumn("at", F.explode(F.sequence("at", F.lit(len(times) - 1))))
    return every.groupBy("at", group_col).agg(*sums).where("reported > 0 or restated > 0")
