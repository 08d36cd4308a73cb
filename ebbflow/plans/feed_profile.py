"""Profiling jobs over the landed change feed and its file manifest.

Each function takes a session and the folder holding the input Parquet tables
(``feed_rows``, ``landed_files``, ``stray_lines``, ...) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbflow.functions import periods
from ebbflow.functions.jsonl import roundtrip
from ebbflow.model import FEED_COLUMNS, KEY, LAND_PATH, PAYLOAD_COLUMNS, SEQUENCE, TEXT_COLUMNS
from ebbflow.operators.changes import DEFAULT_SLICE_SECONDS, feed_versions, heavy_keys, max_before, valid_changes
from ebbflow.operators.joins import join_checked
from ebbflow.operators.sketches import QUANTILE_ACCURACY, lower_quantile_exact
from ebbflow.session import ensure_utc
from ebbflow.sources.tables import read_input

# Share of rows above which a key is reported as heavy (between the 0.5% and 2% bounds).
HEAVY_SHARE = 0.01
TOP_CHANGED = 20
MTIME_LAG_DAYS = 30
LATE_DELAY_HOURS = 24.0

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_input(spark, folder, "feed_rows")


def _files(spark: SparkSession, folder: str) -> DataFrame:
    ensure_utc(spark)
    return read_input(spark, folder, "landed_files")


def _seconds_between(later: str, earlier: str):
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(float(_MICROS_PER_SECOND))


def approx_distinct_ids_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers changed per landed day directory, counted exactly: a sketch may be one off, too much for a small day."""
    feed = _feed(spark, folder).where(F.col(KEY).isNotNull())
    ids = feed.select(periods.dir_of(F.col(LAND_PATH)).alias("day_dir"), KEY).distinct()
    return ids.groupBy("day_dir").agg(F.count(F.lit(1)).cast("double").alias("approx_ids"))


def approx_heavy_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Keys holding at least 1% of the feed's rows, with their row counts.

    Counting is an aggregate with a partial step in every task, so the hot key
    itself never gathers in one task; the total is one scalar.
    """
    feed = _feed(spark, folder).where(F.col(KEY).isNotNull()).select(KEY)
    total = feed.count()
    counts = feed.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(HEAVY_SHARE * total)).select(
        KEY, F.col("n").cast("double").alias("approx_rows")
    )


def skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of change: how concentrated the day's changes are on one key.

    Reports the day's valid change rows and distinct keys, the heaviest key
    (most rows, then smallest id) with its row count and share of the day, and
    the most distinct versions any one key has inside one time slice of the
    per-key history windows.  The last figure is the size of the largest window
    task the history jobs run, which is what the slice width must keep small.

    Everything is an aggregate with a partial step per task; the hot key is
    pre-counted before each shuffle and no group is ever ranked whole.
    """
    valid = valid_changes(_feed(spark, folder)).select(KEY, SEQUENCE, F.to_date(SEQUENCE).alias("day"))
    per_key = valid.groupBy("day", KEY).agg(F.count(F.lit(1)).alias("n"))
    days = per_key.groupBy("day").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.max(F.struct(F.col("n"), (-F.col(KEY)).alias("neg_id"))).alias("_top"),
    )
    micros = F.lit(DEFAULT_SLICE_SECONDS * _MICROS_PER_SECOND)
    per_slice = (
        valid.select(KEY, SEQUENCE, "day", F.floor(F.unix_micros(F.col(SEQUENCE)) / micros).alias("_slice"))
        .groupBy("day", KEY, "_slice")
        .agg(F.count_distinct(SEQUENCE).alias("v"))
        .groupBy("day")
        .agg(F.max("v").alias("largest_slice_versions"))
    )
    return days.join(per_slice, "day").select(
        "day",
        "rows",
        "keys",
        (-F.col("_top.neg_id")).alias("heaviest_id"),
        F.col("_top.n").alias("heaviest_rows"),
        (F.col("_top.n") / F.col("rows")).alias("heaviest_share"),
        "largest_slice_versions",
    )


def arrival_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of change: median and 95th percentile of the delay until its file arrived."""
    feed = _feed(spark, folder).where(F.col(SEQUENCE).isNotNull()).select(SEQUENCE, LAND_PATH)
    files = _files(spark, folder).select(LAND_PATH, "landed_at")
    lag = join_checked(feed, files, LAND_PATH).select(
        F.date_format(SEQUENCE, "yyyy-MM").alias("month"),
        _seconds_between("landed_at", SEQUENCE).alias("lag_s"),
    )
    q = F.percentile_approx("lag_s", F.array(F.lit(0.5), F.lit(0.95)), QUANTILE_ACCURACY)
    agg = lag.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select("month", "rows", F.col("q")[0].alias("p50_lag_s"), F.col("q")[1].alias("p95_lag_s"))


def versions_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers have 1, 2, ... distinct versions (distinct modified values) in the feed."""
    pairs = valid_changes(_feed(spark, folder)).select(KEY, SEQUENCE).distinct()
    per_id = pairs.groupBy(KEY).agg(F.count(F.lit(1)).alias("versions"))
    return per_id.groupBy("versions").agg(F.count(F.lit(1)).alias("ids"))


def writer_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per writer: files, files visible over a day late, lower median and maximum delay in hours."""
    files = _files(spark, folder)
    delay = (F.unix_micros(F.col("landed_at")) - F.unix_micros(periods.day_dir_end(F.col("day_dir")))) / F.lit(
        3600.0 * _MICROS_PER_SECOND
    )
    d = files.select("writer", delay.alias("delay_h"))
    stats = d.groupBy("writer").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.when(F.col("delay_h") > LATE_DELAY_HOURS, 1).otherwise(0)).cast("long").alias("late_files"),
        F.max("delay_h").alias("max_delay_h"),
    )
    median = lower_quantile_exact(d, ["writer"], "delay_h", 0.5, "median_delay_h")
    return stats.join(median, "writer").select("writer", "files", "late_files", "median_delay_h", "max_delay_h")


def daily_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed versions per UTC day of modification, split into inserts and updates."""
    v = feed_versions(_feed(spark, folder))
    agg = v.groupBy(F.to_date(SEQUENCE).alias("day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.sum(F.when(F.col("created") == F.col(SEQUENCE), 1).otherwise(0)).cast("long").alias("inserts"),
        F.count_distinct(KEY).alias("ids"),
    )
    return agg.select("day", "changes", "inserts", (F.col("changes") - F.col("inserts")).alias("updates"), "ids")


def _versions_per_id(feed: DataFrame) -> DataFrame:
    return feed_versions(feed).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(SEQUENCE).alias("first_modified"),
        F.max(SEQUENCE).alias("last_modified"),
    )


def versions_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: versions, first and last change time, files and rows carrying its changes."""
    feed = _feed(spark, folder)
    valid = valid_changes(feed)
    per_file = valid.groupBy(KEY, LAND_PATH).agg(F.count(F.lit(1)).alias("n"))
    files = per_file.groupBy(KEY).agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("rows"))
    return _versions_per_id(feed).join(files, KEY).select(
        KEY, "versions", "first_modified", "last_modified", "files", "rows"
    )


def top_changed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty customers with the most feed versions (ties to the smaller id), ranked."""
    per_id = _versions_per_id(_feed(spark, folder))
    top = per_id.orderBy(F.col("versions").desc(), F.col(KEY).asc()).limit(TOP_CHANGED)
    w = Window.orderBy(F.col("versions").desc(), F.col(KEY).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), KEY, "versions")


def exact_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows repeated verbatim in one file (all 16 columns equal), with their copy counts."""
    feed = _feed(spark, folder)
    counts = feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") >= 2)


def cross_file_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Record images delivered in two or more different files."""
    feed = _feed(spark, folder)
    placed = feed.select(*PAYLOAD_COLUMNS, LAND_PATH).distinct()
    agg = placed.groupBy(*PAYLOAD_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.min(LAND_PATH).alias("first_path"),
        F.max(LAND_PATH).alias("last_path"),
    )
    return agg.where(F.col("n_files") >= 2)


def sequence_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Keys with two or more different images at one sequence value."""
    valid = valid_changes(_feed(spark, folder))
    images = valid.select(KEY, SEQUENCE, *TEXT_COLUMNS, "created").distinct()
    ties = images.groupBy(KEY, SEQUENCE).agg(F.count(F.lit(1)).alias("images"))
    return ties.where(F.col("images") >= 2)


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that arrived after a newer change of the same key had already landed."""
    valid = valid_changes(_feed(spark, folder)).select(KEY, SEQUENCE, LAND_PATH)
    files = _files(spark, folder).select(LAND_PATH, F.col("landed_at").alias("arrived"))
    arrivals = join_checked(valid, files, LAND_PATH).distinct()
    newest = arrivals.groupBy(KEY, "arrived").agg(F.max(SEQUENCE).alias("_m"))
    before = max_before(newest, [KEY], "arrived", "_m", "newest_before", heavy_keys(newest)).select(KEY, "arrived", "newest_before")
    out = arrivals.join(before, [KEY, "arrived"]).where(F.col("newest_before") > F.col(SEQUENCE))
    return out.select(KEY, SEQUENCE, LAND_PATH, "arrived", "newest_before")


def stale_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Feed changes older than the key's row in the prior current-state table."""
    valid = valid_changes(_feed(spark, folder)).select(KEY, SEQUENCE, LAND_PATH).distinct()
    base = read_input(spark, folder, "base_state").select(KEY, F.col(SEQUENCE).alias("base_modified"))
    out = valid.join(base, KEY).where(F.col(SEQUENCE) < F.col("base_modified"))
    return out.select(KEY, SEQUENCE, LAND_PATH, "base_modified")


def created_after_modified(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose creation time is later than their modification time, repeats kept."""
    feed = _feed(spark, folder)
    return feed.where(F.col("created") > F.col(SEQUENCE)).select(KEY, "created", SEQUENCE, LAND_PATH)


def file_manifest_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Every file seen in the manifest or in landed lines, flagged unlisted, empty or stray-only."""
    feed_counts = _feed(spark, folder).groupBy(LAND_PATH).agg(F.count(F.lit(1)).alias("feed_lines"))
    stray = read_input(spark, folder, "stray_lines").where(F.col("body") != "")
    stray_counts = stray.groupBy(LAND_PATH).agg(F.count(F.lit(1)).alias("stray_lines"))
    listed = _files(spark, folder).select(LAND_PATH, F.lit(True).alias("listed"))
    allp = listed.join(feed_counts, LAND_PATH, "full_outer").join(stray_counts, LAND_PATH, "full_outer")
    out = allp.select(
        LAND_PATH,
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("feed_lines", F.lit(0)).cast("long").alias("feed_lines"),
        F.coalesce("stray_lines", F.lit(0)).cast("long").alias("stray_lines"),
    )
    status = (
        F.when(~F.col("listed"), "unlisted")
        .when((F.col("feed_lines") == 0) & (F.col("stray_lines") == 0), "empty")
        .when(F.col("feed_lines") == 0, "stray_only")
        .otherwise("ok")
    )
    return out.withColumn("status", status)


def old_mtime_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose modification time is over 30 days older than their arrival."""
    files = _files(spark, folder)
    diff = F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("file_mtime"))
    old = files.where(diff > F.lit(MTIME_LAG_DAYS * _MICROS_PER_DAY)).select(
        LAND_PATH, F.floor(diff / F.lit(_MICROS_PER_DAY)).cast("int").alias("lag_days")
    )
    counts = _feed(spark, folder).groupBy(LAND_PATH).agg(F.count(F.lit(1)).alias("feed_lines"))
    out = old.join(counts, LAND_PATH, "left")
    return out.select(LAND_PATH, "lag_days", F.coalesce("feed_lines", F.lit(0)).cast("long").alias("feed_lines"))


def period_format(spark: SparkSession, folder: str, namespace: str = "crm", dataset: str = "customer") -> DataFrame:
    """Each change's day rendered in the landing formats, with its landing path and file name."""
    feed = _feed(spark, folder).where(F.col(SEQUENCE).isNotNull())
    m = F.col(SEQUENCE)
    return feed.select(
        KEY,
        SEQUENCE,
        periods.day_iso(m).alias("day_iso"),
        periods.day_compact(m).alias("day_compact"),
        periods.day_dir(m).alias("day_dir"),
        periods.landing_file_name(namespace, dataset, m).alias("file_name"),
        periods.landing_file(namespace, dataset, m).alias("land_file"),
    )


def order_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """All feed rows in a total order by id, nulls first.

    The extra sort columns only matter among rows of one id (whose order is
    free): they let the range partitioner split a hot id over several tasks.
    """
    feed = _feed(spark, folder)
    return feed.orderBy(
        F.col(KEY).asc_nulls_first(), F.col(SEQUENCE).asc_nulls_first(), F.col(LAND_PATH).asc_nulls_first()
    )


def json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row encoded as one JSON line and decoded back under the table's schema."""
    return roundtrip(_feed(spark, folder).select(*FEED_COLUMNS))
