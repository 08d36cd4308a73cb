"""Apply changes to a current-state (type 1) table: insert, replace by newer, ignore older.

Semantics, per key, over the candidates {target row} + {changes}:

* the greatest sequence wins; a tie goes to the image whose twelve text
  columns (then ``created``) are greatest, null lowest;
* a change whose payload equals the target row's keeps the target row,
  lineage included, so replays and repeated batches change nothing;
* among files holding one winning image, the earliest arrival (then the
  smallest path) names the source, so the result does not depend on batching;
* keys without changes keep their row untouched.

Null keys or sequences can never be applied: callers split them off first with
:func:`ebbflow.operators.changes.invalid_changes` (or pass ``on_invalid``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbflow.model import KEY, LAND_PATH, LOAD_DATE, PAYLOAD_COLUMNS, SEQUENCE, SOURCE, STATE_COLUMNS
from ebbflow.operators.changes import TIEBREAK_COLUMNS, invalid_changes, valid_changes

# Largest number of changed keys shipped to every task to split the target without shuffling it.
BROADCAST_KEY_LIMIT = 2_000_000

_FAR_FUTURE = "9999-12-31 23:59:59"


class InvalidChangeError(ValueError):
    """Raised when a batch holds changes with a null key or sequence."""


def prepare_changes(
    changes: DataFrame,
    load_time: Column | None = None,
    source_col: str = LAND_PATH,
    arrival_col: str | None = None,
    keys: Sequence[str] = (KEY,),
    payload: Sequence[str] = PAYLOAD_COLUMNS,
    load_col: str | None = None,
) -> DataFrame:
    """Collapse repeated images and give each its lineage.

    ``load_col`` names a per-row load time (a stream's micro-batch time) to keep
    instead of ``load_time``.

    Grouping by the full payload keeps one row per distinct image; its source is
    the file that arrived first (unknown arrival last), then the smallest path.
    """
    load_time = F.current_timestamp() if load_time is None else load_time
    arrival = F.col(arrival_col) if arrival_col else F.lit(None).cast("timestamp")
    pick = F.struct(
        arrival.isNull().alias("late"),
        F.coalesce(arrival, F.to_timestamp(F.lit(_FAR_FUTURE))).alias("at"),
        F.col(source_col).alias("src"),
    )
    aggs = [F.min(pick).alias("_p")]
    if load_col:
        aggs.append(F.max(load_col).alias("_loaded"))
        load_time = F.col("_loaded")
    grouped = changes.groupBy(*payload).agg(*aggs)
    return grouped.select(*payload, F.col("_p.src").alias(SOURCE), load_time.alias(LOAD_DATE))


def merge_state(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str] = (KEY,),
    sequence: str = SEQUENCE,
    order: Sequence[str] = TIEBREAK_COLUMNS,
    columns: Sequence[str] = STATE_COLUMNS,
    flag_col: str | None = None,
    change_col: str | None = None,
) -> DataFrame:
    """Winner per key among target rows and prepared changes (both in ``columns``).

    With ``flag_col``, adds a boolean telling whether the target row was kept. With
    ``change_col``, adds ``inserted`` or ``replaced``, or null where it was kept.
    """
    # Written as text: a job with many small runs would else spend most of its time building column objects.
    names = [_quoted(c) for c in columns]
    ranked = [sequence, *order, "_is_target", *(c for c in columns if c not in (*keys, sequence, *order))]
    tagged = target.selectExpr(*names, "1 AS _is_target").union(changes.selectExpr(*names, "0 AS _is_target"))
    winner = F.expr(f"max(struct({', '.join(_quoted(c) for c in ranked)})) AS _w")
    picked = [name if c in keys else f"_w.{name} AS {name}" for c, name in zip(columns, names, strict=True)]
    flag = [f"_w._is_target = 1 AS {_quoted(flag_col)}"] if flag_col else []
    known = [F.expr("max(_is_target) AS _known")] if change_col else []
    if change_col:
        flag.append(f"CASE WHEN _w._is_target = 1 THEN NULL WHEN _known = 1 THEN 'replaced' ELSE 'inserted' END AS {_quoted(change_col)}")
    return tagged.groupBy(*keys).agg(winner, *known).selectExpr(*picked, *flag)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str] = (KEY,),
    sequence: str = SEQUENCE,
    load_time: Column | None = None,
    source_col: str = LAND_PATH,
    arrival_col: str | None = None,
    on_invalid: str = "error",
    broadcast_key_limit: int = BROADCAST_KEY_LIMIT,
    columns: Sequence[str] = STATE_COLUMNS,
    flag_col: str | None = None,
    load_col: str | None = None,
    order: Sequence[str] = TIEBREAK_COLUMNS,
    any_source: bool = False,
) -> DataFrame:
    """The target after applying ``changes``.

    Where several files hold the winning image, its source is the one that arrived
    first; with ``any_source`` it is any of them, which saves a shuffle by image.

    ``on_invalid`` is ``"error"`` (raise before anything is written when a change
    has a null key or sequence) or ``"skip"`` (ignore such rows; route them to a
    quarantine with :func:`invalid_changes`).

    When the changes touch few keys (counted, up to ``broadcast_key_limit``), the
    key set is broadcast and untouched target rows pass through without a
    shuffle; otherwise target and changes are aggregated together by key.
    """
    payload = [c for c in columns if c not in (SOURCE, LOAD_DATE)]
    if on_invalid == "error":
        if invalid_changes(changes, keys, sequence).limit(1).count() > 0:
            raise InvalidChangeError("changes hold rows with a null key or sequence")
    elif on_invalid != "skip":
        raise ValueError("on_invalid must be 'error' or 'skip'")
    good = valid_changes(changes, keys, sequence)
    if any_source:
        load_time = F.col(load_col) if load_col else F.current_timestamp() if load_time is None else load_time
        prepared = good.withColumns({SOURCE: F.col(source_col), LOAD_DATE: load_time})
    else:
        prepared = prepare_changes(good, load_time, source_col, arrival_col, keys, payload, load_col)
    if broadcast_key_limit > 0 and (key_set := good.select(*keys).distinct()).limit(broadcast_key_limit + 1).count() <= broadcast_key_limit:
        small = F.broadcast(key_set)
        touched = target.join(small, list(keys), "left_semi")
        untouched = target.join(small, list(keys), "left_anti")
        merged = merge_state(touched, prepared, keys, sequence, order, columns, flag_col)
        kept = untouched.select(*columns, *([F.lit(True).alias(flag_col)] if flag_col else []))
        return kept.unionByName(merged)
    return merge_state(target, prepared, keys, sequence, order, columns, flag_col)
