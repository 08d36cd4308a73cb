"""Batch loads of the landing zone: scans, lineage, full tables, schema pinning and run selections.

These jobs take the landing root of a dataset (the folder holding its
``YYYY/MM/DD`` directories) and the locations they write to.
"""

from __future__ import annotations

import logging
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ebbflow.model import KEY, LOAD_DATE, PAYLOAD_COLUMNS, SEQUENCE
from ebbflow.session import ensure_utc
from ebbflow.sources import fs
from ebbflow.sources.landing import ALL_DAYS, ONLY_JSON, landed_days, partition_for, read_landed, relative_source
from ebbflow.sources.schemas import Dataset, field_rows, load_schema, retype, save_schema
from ebbflow.sources.tables import read_snapshot, write_snapshot

log = logging.getLogger(__name__)

# Columns retyped after inference: the key is an integer, times are timestamps.
PIN_TYPES = {KEY: "bigint", "created": "timestamp", SEQUENCE: "timestamp"}


class RowCountError(AssertionError):
    """A load read a different number of rows than expected."""


def customer_schema() -> StructType:
    """The customer record: id bigint, twelve texts, created and modified timestamps (writer order)."""
    types = {KEY: LongType(), "created": TimestampType(), SEQUENCE: TimestampType()}
    return StructType([StructField(c, types.get(c, StringType()), True) for c in PAYLOAD_COLUMNS])


def json_scan_typed(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """Every line of every landed file under an explicit schema, timestamps parsed in the scan."""
    ensure_utc(spark)
    return read_landed(spark, root, schema or customer_schema(), ALL_DAYS, lineage=False)


def json_scan_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line under one schema inferred from all files (columns in name order)."""
    ensure_utc(spark)
    df = spark.read.options(mode="PERMISSIVE", **ONLY_JSON).json(landed_days(root))
    return df.select(*sorted(df.columns))


def partition_select(spark: SparkSession, root: str, partition: str | None = None, namespace: str = "crm") -> DataFrame:
    """Rows of the day directories a run-time glob selects: (relative file, id, modified)."""
    ensure_utc(spark)
    selected = partition_for(spark, namespace, partition)
    df = read_landed(spark, root, customer_schema(), selected)
    return df.select(relative_source(fs.qualify(spark, root)).alias("land_path"), KEY, SEQUENCE)


def dataset_read(spark: SparkSession, lake_root: str, schema_root: str, stage: str, namespace: str, name: str) -> DataFrame:
    """Read a dataset by name: both its folder and its pinned schema follow from it; no inference pass.

    A name without a pinned schema is an error.
    """
    ensure_utc(spark)
    dataset = Dataset(lake_root, name, namespace, stage)
    schema = load_schema(spark, schema_root, dataset.schema_file)
    return read_landed(spark, dataset.path, schema, ALL_DAYS, lineage=False)


def lineage_source(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Each scanned row's file URI, shown relative to the dataset root, with its id and modified."""
    ensure_utc(spark)
    df = read_landed(spark, root, schema)
    return df.select(relative_source(fs.qualify(spark, root)).alias("rel_source"), KEY, SEQUENCE)


def lineage_load_date(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """One load: every row carries the load's processing time; returns row, null and distinct counts."""
    ensure_utc(spark)
    df = read_landed(spark, root, schema)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(LOAD_DATE).isNull().cast("long")).alias("null_load_dates"),
        F.count_distinct(LOAD_DATE).alias("distinct_load_dates"),
    ).select(
        "rows",
        F.coalesce("null_load_dates", F.lit(0)).cast("long").alias("null_load_dates"),
        "distinct_load_dates",
    )


def full_load(
    spark: SparkSession,
    root: str,
    table_path: str,
    schema: StructType,
    partition: str | None = None,
    namespace: str = "crm",
) -> DataFrame:
    """Materialize the selected scan, with lineage, as the table's next snapshot; returns the table."""
    ensure_utc(spark)
    df = read_landed(spark, root, schema, partition_for(spark, namespace, partition))
    write_snapshot(df, table_path)
    return read_snapshot(spark, table_path)


def check_row_count(df: DataFrame, expected: int) -> DataFrame:
    """(actual, expected, passed) of a load; raises :class:`RowCountError` after logging a mismatch."""
    actual = df.count()
    passed = actual == expected
    result = df.sparkSession.createDataFrame(
        [(actual, expected, passed)], "actual bigint, expected bigint, passed boolean"
    )
    if not passed:
        log.error("row count check failed: actual=%s expected=%s", actual, expected)
        raise RowCountError(f"loaded {actual} rows, expected {expected}")
    return result


def infer_pinned_schema(spark: SparkSession, root: str, pin_types: dict[str, str] = PIN_TYPES) -> StructType:
    """Infer one schema from every landed line that is a JSON object, then retype key and times.

    Lines that are not JSON objects add nothing, and a key differing from another
    field only in letter case (``ID`` beside ``id``) adds nothing.
    """
    # A session of its own, so that other queries of the caller's keep their setting.
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    inferred = session.read.options(mode="DROPMALFORMED", **ONLY_JSON).json(landed_days(root)).schema
    names = [f.name for f in inferred.fields]
    lower_owner = {}
    for n in names:
        if n == n.lower() or n.lower() not in names:
            lower_owner.setdefault(n.lower(), n)
    keep = [f for f in inferred.fields if lower_owner.get(f.name.lower()) == f.name]
    schema = StructType(keep)
    empty = spark.createDataFrame([], schema)
    return retype(empty, {c: t for c, t in pin_types.items() if c in schema.fieldNames()}).schema


def pin_schema(spark: SparkSession, root: str, schema_root: str, relative_file: str) -> StructType:
    """Infer, retype and store a dataset's schema under its name, replacing an earlier document."""
    schema = infer_pinned_schema(spark, root)
    save_schema(spark, schema, schema_root, relative_file)
    return load_schema(spark, schema_root, relative_file)


def schema_fields(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame(field_rows(schema), "position int, name string, type string, nullable boolean")


def load_run_selections(spark: SparkSession, root: str, runs: DataFrame, schema: StructType) -> DataFrame:
    """Per requested load run: rows, valid rows, distinct ids and days its partition glob selects.

    Each run's selection is a path glob, so each scan lists and reads only its days.
    """
    ensure_utc(spark)
    requested = runs.select("run_id", "partition_glob", "mode").collect()
    parts = []
    for run_id, glob, mode in requested:
        days = sum(any(n.endswith(".json") for n in fs.list_names(spark, d)) for d in fs.glob(spark, landed_days(root, glob)))
        head = F.lit(run_id).cast("long").alias("run_id"), F.lit(glob).alias("partition_glob"), F.lit(mode).alias("mode")
        if not days:
            parts.append(
                spark.createDataFrame([(run_id, glob, mode, 0, 0, 0, days)], _RUN_SCHEMA)
            )
            continue
        df = read_landed(spark, root, schema, glob, lineage=False)
        valid = F.col(KEY).isNotNull() & F.col(SEQUENCE).isNotNull()
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum(valid.cast("long")).alias("valid_rows"),
                F.count_distinct(F.when(valid, F.col(KEY))).alias("distinct_ids"),
            ).select(
                *head,
                "rows",
                F.coalesce("valid_rows", F.lit(0)).cast("long").alias("valid_rows"),
                "distinct_ids",
                F.lit(days).cast("long").alias("days"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_RUN_SCHEMA = (
    "run_id bigint, partition_glob string, mode string, rows bigint, valid_rows bigint, distinct_ids bigint, days bigint"
)
