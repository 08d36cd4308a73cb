"""Withdraws faulty deliveries: their rows leave the full table, and customers get back the latest record that other files support."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.model import KEY, LAND_PATH, SEQUENCE, STATE_COLUMNS, TEXT_COLUMNS
from ebbflow.operators.changes import valid_changes
from ebbflow.operators.joins import join_checked
from ebbflow.plans.current_state import current_state
from ebbflow.session import ensure_utc, scratch_dir
from ebbflow.sources.tables import read_input, read_snapshot, write_snapshot

FAULTY_WEEK = ("2022-09-05 00:00:00", "2022-09-12 00:00:00")


def recall(full_path: str, current_path: str, withdrawn: DataFrame, base: DataFrame) -> DataFrame:
    """Take the rows of the ``withdrawn`` files (``land_path``) out of both tables; returns the customers that this changes.

    The full table holds every delivered row, the current-state table follows from it and
    ``base``. Only customers with a row in a withdrawn file are worked out anew; all
    others keep their row as it is. Each table gets a new snapshot, so a stop midway
    leaves whole tables, and repeating the recall ends in the same ones.
    """
    spark = withdrawn.sparkSession
    full, before = read_snapshot(spark, full_path), read_snapshot(spark, current_path)
    ids = valid_changes(join_checked(full, withdrawn, LAND_PATH, "left_semi")).select(KEY).distinct()
    # Written down, as the full table loses these rows next.
    write_snapshot(ids, f"{current_path}_recalled")
    ids = read_snapshot(spark, f"{current_path}_recalled")
    kept = join_checked(full, withdrawn, LAND_PATH, "left_anti")
    restored = current_state(join_checked(kept, ids, KEY, "left_semi"), join_checked(base, ids, KEY, "left_semi"))
    write_snapshot(join_checked(before, ids, KEY, "left_anti").select(*STATE_COLUMNS).unionByName(restored), current_path)
    write_snapshot(kept, full_path)

    after = join_checked(read_snapshot(spark, current_path), ids, KEY, "left_semi")
    state = F.struct(*TEXT_COLUMNS, SEQUENCE)
    old = join_checked(before, ids, KEY, "left_semi").select(KEY, state.alias("old"))
    both = old.join(after.select(KEY, state.alias("new")), KEY, "left").where(~F.col("old").eqNullSafe(F.col("new")))
    action = F.when(F.col("new").isNull(), "removed").otherwise("restored").alias("action")
    return both.select(KEY, action, F.col(f"old.{SEQUENCE}").alias("withdrawn_modified"), "new.*")


def delivery_recall_job(spark: SparkSession, folder: str, landed: tuple[str, str] = FAULTY_WEEK) -> DataFrame:
    """Build both tables from all deliveries, then withdraw the files that landed from the first time up to the second."""
    ensure_utc(spark)
    feed, base, files = (read_input(spark, folder, name) for name in ("feed_rows", "base_state", "landed_files"))
    root = scratch_dir(spark, "recall")
    write_snapshot(feed, f"{root}/customer_full")
    write_snapshot(current_state(feed, base), f"{root}/customer_current")
    first, end = (F.to_timestamp(F.lit(t)) for t in landed)
    withdrawn = files.where((F.col("landed_at") >= first) & (F.col("landed_at") < end)).select(LAND_PATH)
    return recall(f"{root}/customer_full", f"{root}/customer_current", withdrawn, base)
