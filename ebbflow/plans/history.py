"""History jobs over every known version of each customer (prior table plus feed)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.model import KEY, PAYLOAD_COLUMNS, SEQUENCE, TEXT_COLUMNS
from ebbflow.operators import history
from ebbflow.operators.changes import heavy_keys, known_images, state_as_of, valid_changes, versions, with_neighbor
from ebbflow.session import ensure_utc
from ebbflow.sources.tables import read_input

POINT_IN_TIME = "2022-07-01 00:00:00"
DIFF_FROM = "2022-07-01 00:00:00"
DIFF_TO = "2023-01-01 00:00:00"


def all_versions(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return versions(read_input(spark, folder, "feed_rows"), read_input(spark, folder, "base_state"))


def all_images(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return known_images(read_input(spark, folder, "feed_rows"), read_input(spark, folder, "base_state"))


def scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history: one row per distinct state of each customer with its validity interval."""
    return history.history_states(all_images(spark, folder))


def changed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the text columns each version changed against the version before it."""
    return history.changed_columns(all_images(spark, folder))


def noop_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Versions that changed nothing but the modification time."""
    return history.noop_versions(all_images(spark, folder))


def address_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between countries across consecutive versions, counted per (from, to)."""
    v = all_versions(spark, folder).select(KEY, SEQUENCE, "address_country")
    p = with_neighbor(v, ["address_country"], heavy_keys(v))
    moved = p.where(
        F.col("address_country").isNotNull()
        & F.col("prev_address_country").isNotNull()
        & (F.col("address_country") != F.col("prev_address_country"))
    )
    return moved.groupBy(
        F.col("prev_address_country").alias("from_country"), F.col("address_country").alias("to_country")
    ).agg(F.count(F.lit(1)).alias("moves"))


def point_in_time_state(spark: SparkSession, folder: str, instant: str = POINT_IN_TIME) -> DataFrame:
    """Each customer's state as of an instant (latest version at or before it)."""
    return state_as_of(all_versions(spark, folder), instant, inclusive=True)


def state_diff(spark: SparkSession, folder: str, t1: str = DIFF_FROM, t2: str = DIFF_TO) -> DataFrame:
    """Customers inserted or changed between two instants (states taken strictly before each)."""
    ensure_utc(spark)
    feed, base = read_input(spark, folder, "feed_rows"), read_input(spark, folder, "base_state")
    images = base.select(*PAYLOAD_COLUMNS).unionByName(valid_changes(feed).select(*PAYLOAD_COLUMNS))
    # The greatest image has the greatest time and, among equal times, the greatest texts.
    image = F.struct(SEQUENCE, F.struct(*TEXT_COLUMNS).alias("texts"), "created")
    earlier, later = (F.col(SEQUENCE) < F.to_timestamp(F.lit(t)) for t in (t1, t2))
    states = images.where(later).groupBy(KEY).agg(F.max(F.when(earlier, image)).alias("before"), F.max(image).alias("after"))
    change = (
        F.when(F.col("before").isNull(), "inserted")
        .when(~F.col("after.texts").eqNullSafe(F.col("before.texts")), "updated")
        .when(~F.col("after").eqNullSafe(F.col("before")), "touched")
    )
    return states.select(
        KEY,
        change.alias("change"),
        F.col(f"before.{SEQUENCE}").alias("modified_before"),
        F.col(f"after.{SEQUENCE}").alias("modified_after"),
    ).where(F.col("change").isNotNull())
