"""Synthetic change-feed jobs: customers, changes, the appended feed, and landing it at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.model import KEY, PAYLOAD_COLUMNS, SOURCE
from ebbflow.operators import synth
from ebbflow.plans import loads
from ebbflow.session import ensure_utc, scratch_dir
from ebbflow.sources.landing import read_landed, write_days
from ebbflow.sources.schemas import Dataset
from ebbflow.sources.tables import read_input

SCALE_CUSTOMERS = 10_000_000
SCALE_PER_DAY = 10_000
START_DAY = "2022-01-01"
SEED = 0

DEMO_CUSTOMERS = 100
DEMO_PER_DAY = 10
DEMO_ROWS = 118


def _vocab(spark: SparkSession, folder: str) -> synth.Vocabulary:
    ensure_utc(spark)
    return synth.Vocabulary(read_input(spark, folder, "word_lists"))


def _stages(spark, folder, n=SCALE_CUSTOMERS, per_day=SCALE_PER_DAY, seed=SEED):
    return synth.change_feed(spark, _vocab(spark, folder), n, per_day, START_DAY, seed)


def synth_customers(spark: SparkSession, folder: str, n: int = SCALE_CUSTOMERS, seed: int = SEED) -> DataFrame:
    """``n`` seeded customers with ids from 0 and twelve attributes drawn from the word lists."""
    return synth.customers(spark, n, seed, _vocab(spark, folder))


def change_address(spark: SparkSession, folder: str) -> DataFrame:
    """The address changes of the synthetic feed (first pick of each previous day)."""
    return _stages(spark, folder)["change_address"].select(*PAYLOAD_COLUMNS)


def change_contact(spark: SparkSession, folder: str) -> DataFrame:
    """The contact changes of the synthetic feed (second pick of each previous day)."""
    return _stages(spark, folder)["change_contact"].select(*PAYLOAD_COLUMNS)


def append_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of the synthetic feed: inserts, changes and rows of the appended union."""
    feed = _stages(spark, folder)["feed"]
    is_insert = F.col("created") == F.col("modified")
    return feed.groupBy(synth.DAY_COLUMN).agg(
        F.sum(is_insert.cast("long")).alias("inserts"),
        F.sum((~is_insert).cast("long")).alias("changes"),
        F.count(F.lit(1)).alias("rows"),
    )


def land_feed(
    spark: SparkSession, feed: DataFrame, lake_root: str, schema_root: str, dataset: Dataset | None = None
) -> tuple[str, object]:
    """Land a synthetic feed as daily JSON Lines files, then infer, retype and store its schema."""
    ds = dataset or Dataset(lake_root, "customer")
    write_days(feed.select(*PAYLOAD_COLUMNS), ds.path, "modified", file_prefix=ds.file_prefix())
    schema = loads.pin_schema(spark, ds.path, schema_root, ds.schema_file)
    return ds.path, schema


def synth_feed_at_scale(spark: SparkSession, folder: str, n: int = SCALE_CUSTOMERS) -> DataFrame:
    """Generate the large feed, land it by day, pin its schema and read it back under that schema."""
    work = scratch_dir(spark, "synth-feed")
    feed = _stages(spark, folder, n=n)["feed"]
    root, schema = land_feed(spark, feed, f"{work}/lake", f"{work}/schema")
    return read_landed(spark, root, schema, lineage=False).select(*PAYLOAD_COLUMNS)


def feed_generation_job(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """The demo feed: 100 customers over ten days, landed, pinned, re-read with _source and checked (118 rows)."""
    work = scratch_dir(spark, "feed-generation")
    feed = _stages(spark, folder, n=DEMO_CUSTOMERS, per_day=DEMO_PER_DAY, seed=seed)["feed"]
    root, schema = land_feed(spark, feed, f"{work}/lake", f"{work}/schema")
    df = read_landed(spark, root, schema).select(*PAYLOAD_COLUMNS, SOURCE).orderBy(KEY)
    loads.check_row_count(df, DEMO_ROWS)
    return df
