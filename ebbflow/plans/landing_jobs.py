"""Jobs that write the landing zone or publish datasets, and the schema round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.model import FEED_COLUMNS, SEQUENCE
from ebbflow.session import ensure_utc, scratch_dir
from ebbflow.sources import fs, publish
from ebbflow.sources.landing import ONLY_JSON, landed_days, relative_source, write_days
from ebbflow.sources.schemas import field_rows, from_document, load_schema, save_schema
from ebbflow.sources.tables import read_input

REPLACE_WEEK = ("2022-01-01", "2022-01-07")


def day_dir_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per bare day directory of a landing root."""
    lines = spark.read.options(**ONLY_JSON).text(landed_days(root)).select(F.col("_metadata.file_path").alias("_f"))
    rel = relative_source(fs.qualify(spark, root), F.col("_f"))
    return lines.groupBy(F.substring(rel, 1, 10).alias("day_dir")).agg(F.count(F.lit(1)).alias("rows"))


def landing_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write every feed row with a modification time into ``YYYY/MM/DD`` by its UTC day; count lines per day."""
    ensure_utc(spark)
    feed = read_input(spark, folder, "feed_rows")
    root = f"{scratch_dir(spark, 'landing-write')}/raw/crm/customer"
    write_days(feed.select(*FEED_COLUMNS), root, SEQUENCE)
    return day_dir_counts(spark, root)


def dataset_replace(spark: SparkSession, folder: str, week: tuple[str, str] = REPLACE_WEEK) -> DataFrame:
    """Publish the whole feed, then publish one week over it: only that week remains visible."""
    ensure_utc(spark)
    feed = read_input(spark, folder, "feed_rows").where(F.col(SEQUENCE).isNotNull()).select(*FEED_COLUMNS)
    dest = f"{scratch_dir(spark, 'publish')}/customer"
    for rows in (feed, feed.where(F.to_date(SEQUENCE).between(F.lit(week[0]), F.lit(week[1])))):
        staged = publish.staging_path(spark, dest)
        write_days(rows, staged, SEQUENCE)
        publish.publish(spark, staged)
    return day_dir_counts(spark, publish.published(spark, dest))


def schema_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Store every registry schema as a document, read each back whole, and list its fields."""
    registry = read_input(spark, folder, "schema_registry").select("schema_file", "schema_json").collect()
    root = scratch_dir(spark, "schemas")
    rows = []
    for schema_file, schema_json in registry:
        original = from_document(schema_json)
        save_schema(spark, original, root, schema_file)
        back = load_schema(spark, root, schema_file)
        if back != original:
            raise ValueError(f"schema {schema_file} changed in the round trip")
        rows.extend((schema_file, *r) for r in field_rows(back))
    return spark.createDataFrame(rows, "schema_file string, position int, name string, type string, nullable boolean")
