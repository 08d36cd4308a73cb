"""Checks each day's delivery before readers see it: good days are published, bad ones are held back, and all are logged.

All days that are due are judged and written in one pass, into a folder of their own:

* ``published``: valid lines of days that passed,
* ``quarantine``: bad lines of those days, with reasons,
* ``held``: all lines of days that failed.

Readers find a load through the log, whose next snapshot appears at once when
everything is in place. Rows of a run that was stopped are never in the log, so
repeating it is safe, and days in the log aren't loaded again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ebbflow.functions.text import parse_time_text
from ebbflow.model import KEY, LAND_PATH, PAYLOAD_COLUMNS, SEQUENCE, TEXT_COLUMNS
from ebbflow.operators.joins import join_checked
from ebbflow.operators.quality import judge_lines, judge_rows
from ebbflow.session import ensure_utc, scratch_dir
from ebbflow.sources.tables import create_table_if_absent, read_input, read_snapshot, write_snapshot

MOST_BAD_PERCENT = 1
PUBLISHED, QUARANTINE, HELD = "published", "quarantine", "held"
LOAD_DAY = "load_day"
LOG_COLUMNS = [LOAD_DAY, "files", "lines", "bad_lines", "published", "table_rows"]
LOG_SCHEMA = "load_day date, files bigint, lines bigint, bad_lines bigint, published boolean, table_rows bigint, run string"
RECORD_SCHEMA = ", ".join([f"{KEY} bigint", *(f"{c} string" for c in TEXT_COLUMNS), f"created timestamp, {SEQUENCE} timestamp"])
RAW_SCHEMA = RECORD_SCHEMA.replace("timestamp", "string")
ROW_SCHEMA = f"{RECORD_SCHEMA}, {LAND_PATH} string, reason string, body string, run string, outcome string, {LOAD_DAY} date"


def judged_lines(feed: DataFrame, stray: DataFrame) -> DataFrame:
    """Every landed line as a record with the ``reason`` why it is bad (null: valid); lines not parsed before keep their text in ``body``."""
    rows = judge_rows(feed).select(*PAYLOAD_COLUMNS, LAND_PATH, "reason", F.lit(None).cast("string").alias("body"))
    parsed = judge_lines(stray).withColumn("r", F.when(F.col("reason").isNull(), F.from_json("body", RAW_SCHEMA)))
    times = [parse_time_text(F.col(f"r.{c}")).alias(c) for c in ("created", SEQUENCE)]
    lines = parsed.select(*[F.col(f"r.{c}").alias(c) for c in (KEY, *TEXT_COLUMNS)], *times, LAND_PATH, "reason", "body")
    return rows.unionByName(lines)


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per finished load, with the rows of the published table after it."""
    create_table_if_absent(spark, f"{root}/log", spark.createDataFrame([], LOG_SCHEMA).schema)
    return read_snapshot(spark, f"{root}/log")


def read_lines(spark: SparkSession, root: str, outcome: str = PUBLISHED) -> DataFrame:
    """Lines of all finished loads with one outcome; only its directories are read."""
    runs = [r.run for r in read_log(spark, root).select("run").distinct().collect()]
    if not runs:
        return spark.createDataFrame([], ROW_SCHEMA).drop("run", "outcome")
    rows = spark.read.schema(ROW_SCHEMA).parquet(f"{root}/lines").where(F.col("run").isin(runs) & (F.col("outcome") == outcome))
    return rows.drop("run", "outcome", *(["reason", "body"] if outcome == PUBLISHED else []))


def load_audited(spark: SparkSession, lines: DataFrame, files: DataFrame, root: str, most_bad_percent: int = MOST_BAD_PERCENT) -> None:
    """Load each UTC day of ``landed_at`` in ``files`` that has no log entry yet.

    ``lines`` come from :func:`judged_lines`; those of files that aren't listed stay out. A day
    passes if at most ``most_bad_percent`` of its lines are bad, so also without any lines.
    """
    ensure_utc(spark)
    log = read_log(spark, root)
    due = files.select(LAND_PATH, F.to_date("landed_at").alias(LOAD_DAY)).join(log.select(LOAD_DAY), LOAD_DAY, "left_anti")
    landed = join_checked(lines, due, LAND_PATH)
    counted = landed.groupBy(LOAD_DAY).agg(F.count("*").alias("lines"), F.count("reason").alias("bad_lines"))
    days = due.groupBy(LOAD_DAY).agg(F.count("*").alias("files")).join(counted, LOAD_DAY, "left").fillna(0, ["lines", "bad_lines"])
    run = f"r{uuid.uuid4().hex[:12]}"
    # Written down, so that every line of a day meets the same verdict.
    passed = F.col("bad_lines") * 100 <= F.col("lines") * most_bad_percent
    days.withColumn("published", passed).write.parquet(f"{root}/verdicts/{run}")
    days = spark.read.parquet(f"{root}/verdicts/{run}")
    expected = days.agg(F.count("*").alias("days"), F.sum("lines").alias("lines"), F.sum("bad_lines").alias("bad_lines")).first()
    if not expected.days:
        return

    outcome = F.when(~F.col("published"), HELD).when(F.col("reason").isNull(), PUBLISHED).otherwise(QUARANTINE)
    routed = join_checked(landed, days.select(LOAD_DAY, "published"), LOAD_DAY).withColumn("outcome", outcome).drop("published")
    seen = Observation()
    routed = routed.observe(seen, F.count(F.lit(1)).alias("lines"), F.count("reason").alias("bad_lines"))
    # Small days share a task, and a day too large for one is cut up.
    routed.hint("rebalance", F.col("outcome"), F.col(LOAD_DAY)).write.partitionBy("outcome", LOAD_DAY).parquet(f"{root}/lines/run={run}")
    written = seen.get
    if (written["lines"], written["bad_lines"]) != (expected.lines, expected.bad_lines):
        raise RuntimeError(f"files changed while they were loaded: {expected.lines} lines were judged, {written['lines']} written")

    before = log.agg(F.coalesce(F.max("table_rows"), F.lit(0))).first()[0]
    added = F.when(F.col("published"), F.col("lines") - F.col("bad_lines")).otherwise(0)
    # One row a day, so a single window is small.
    total = F.sum(added).over(Window.orderBy(LOAD_DAY)) + F.lit(before)
    entries = days.withColumns({"table_rows": total, "run": F.lit(run)}).select(*log.columns)
    write_snapshot(log.unionByName(entries).coalesce(1), f"{root}/log")


def audited_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed day, checked, into a new published table; returns the log."""
    feed, stray, files = (read_input(spark, folder, name) for name in ("feed_rows", "stray_lines", "landed_files"))
    root = scratch_dir(spark, "audited-load")
    load_audited(spark, judged_lines(feed, stray), files, root)
    return read_log(spark, root).select(*LOG_COLUMNS)
