"""The landing zone: JSON Lines files under bare ``YYYY/MM/DD`` day directories.

Reads take a partition glob over the day directories (``*/*/*``,
``2022/01/0[1-7]``, ``2022/{01,02}/*`` ...) and only ``*.json`` files.  The date
never becomes a column; the selection happens in the path, so Spark only lists
and opens the selected days.  Reads under a pinned schema skip inference.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbflow.functions import periods
from ebbflow.functions.jsonl import JSON_WRITE_OPTIONS
from ebbflow.model import LOAD_DATE, SOURCE
from ebbflow.operators.joins import join_checked
from ebbflow.session import session_like
from ebbflow.sources import fs

ALL_DAYS = "*/*/*"
# Files a stream must still read even when their modification time is very old.
NEVER_TOO_OLD = "36500d"
# Reader option: within the selected day directories, other files than these are left alone.
ONLY_JSON = {"pathGlobFilter": "*.json"}
# Bytes of files a stream takes at once: a long backlog comes in batches of bounded size, however small its files are.
BYTES_PER_TRIGGER = 4 * 1024**3
# Tasks that look up a batch's files; Spark would else start one for each file.
LISTING = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "32"}
# Writer option: each task moves its own files into the folder, not Spark's driver all of them at the end. For folders
# that nobody reads before the write has ended.
MOVED_BY_TASKS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
# Setting that selects the landed days of a dataset at run time, per namespace.
PARTITION_SETTING = "pipeline.{namespace}.partition"
# Rows per output file when landing; a heavy day is spread over as many files and tasks as it needs.
ROWS_PER_FILE = 1_000_000


def partition_for(spark: SparkSession, namespace: str, partition: str | None = None) -> str:
    """The explicit selection wins, then the session setting, then every day."""
    if partition:
        return partition
    return spark.conf.get(PARTITION_SETTING.format(namespace=namespace), ALL_DAYS)


def landed_days(root: str, partition: str = ALL_DAYS) -> str:
    """Glob over the selected day directories; readers combine it with ``ONLY_JSON``."""
    return f"{root.rstrip('/')}/{partition}"


def with_lineage(df: DataFrame) -> DataFrame:
    """Add ``_source`` (URI of the row's file) and ``_load_date`` (one processing time per load)."""
    return df.withColumns({SOURCE: F.col("_metadata.file_path"), LOAD_DATE: F.current_timestamp()})


def relative_source(root_path: str, source: Column | None = None) -> Column:
    """A file URI with everything up to and including the dataset root removed."""
    source = F.col(SOURCE) if source is None else source
    marker = root_path.rstrip("/") + "/"
    return F.substring_index(source, marker, -1)


def read_landed(
    spark: SparkSession,
    root: str,
    schema: StructType,
    partition: str = ALL_DAYS,
    lineage: bool = True,
) -> DataFrame:
    """Batch scan of the selected days under a pinned schema; every line gives a row.

    Values that do not fit their type become null (permissive parse); empty lines
    give no row.  A selection matching no file gives an empty result.
    """
    pattern = landed_days(root, partition)
    if not fs.glob(spark, pattern):
        empty = spark.createDataFrame([], schema)
        if lineage:
            return empty.withColumns({SOURCE: F.lit(None).cast("string"), LOAD_DATE: F.current_timestamp()})
        return empty
    df = spark.read.schema(schema).options(mode="PERMISSIVE", **ONLY_JSON).json(pattern)
    return with_lineage(df) if lineage else df


def _stream_options(max_files_per_trigger: int | None) -> dict[str, str]:
    most = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {"maxBytesPerTrigger": str(BYTES_PER_TRIGGER)}
    return {"maxFileAge": NEVER_TOO_OLD, **most, **ONLY_JSON}


def name_stream(spark: SparkSession, root: str, schema: StructType, name: str, partition: str = ALL_DAYS) -> None:
    """Let later steps read the stream of landed files by a name (``spark.table(name)``); nothing is stored."""
    # The stream has the settings of a session of its own; the view hands it over to the caller's.
    shared = f"{name}_{uuid.uuid4().hex[:12]}"
    _json_stream(session_like(spark, LISTING), root, schema, partition, None).createGlobalTempView(shared)
    spark.table(f"global_temp.{shared}").createOrReplaceTempView(name)
    spark.catalog.dropGlobalTempView(shared)


def _json_stream(spark: SparkSession, root: str, schema: StructType, partition: str, max_files_per_trigger: int | None, lineage: bool = True) -> DataFrame:
    reader = spark.readStream.schema(schema).option("mode", "PERMISSIVE").options(**_stream_options(max_files_per_trigger))
    df = reader.json(landed_days(root, partition))
    return with_lineage(df) if lineage else df


def stream_landed(
    spark: SparkSession,
    root: str,
    schema: StructType,
    partition: str = ALL_DAYS,
    max_files_per_trigger: int | None = None,
    lineage: bool = True,
) -> DataFrame:
    """Incremental scan of newly landed files under a pinned schema.

    No file is skipped for its age: late files and files with old modification
    times are read.  Landed files are immutable; new data gets a new file name.
    A batch takes files of up to ``BYTES_PER_TRIGGER``, or the given number of files.
    """
    return _json_stream(session_like(spark, LISTING), root, schema, partition, max_files_per_trigger, lineage)


def stream_landed_lines(
    spark: SparkSession, root: str, partition: str = ALL_DAYS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Incremental raw lines of newly landed files (``value``, ``_source``)."""
    df = session_like(spark, LISTING).readStream.options(**_stream_options(max_files_per_trigger)).text(landed_days(root, partition))
    return df.select("value", F.col("_metadata.file_path").alias(SOURCE))


def write_days(
    df: DataFrame,
    root: str,
    time_col: str,
    columns: list[str] | None = None,
    file_prefix: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> list[str]:
    """Write rows as JSON Lines into bare ``root/YYYY/MM/DD`` directories by the UTC day of ``time_col``.

    Rows with a null time are not written.  Times keep six fraction digits.  Each
    day is cut into ``ceil(rows / rows_per_file)`` hash slices, so a heavy day is
    written by many tasks and files stay bounded.  The rows are written once by
    Spark into a staging folder below ``root``; then each new day directory is moved
    into place as a whole.  Files are moved one by one only into a day that has some
    already, or where ``file_prefix`` names them.  Returns the day directories written.
    """
    spark = df.sparkSession
    columns = columns or df.columns
    rows = df.where(F.col(time_col).isNotNull()).withColumn("_day", periods.day_compact(F.col(time_col)))
    per_day = rows.groupBy("_day").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file)).cast("int").alias("_files")
    )
    rows = join_checked(rows, per_day, "_day")
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.col("_files"))
    staging = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    (
        rows.repartition("_day", salt)
        .select(*columns, "_day")
        .write.options(**JSON_WRITE_OPTIONS)
        .partitionBy("_day")
        .json(staging)
    )
    days = []
    for name in fs.list_names(spark, staging):
        if not name.startswith("_day="):
            continue
        day = name[len("_day="):]
        day_dir = f"{day[0:4]}/{day[4:6]}/{day[6:8]}"
        target = f"{root.rstrip('/')}/{day_dir}"
        days.append(day_dir)
        if not file_prefix and not fs.exists(spark, target):
            fs.rename(spark, f"{staging}/{name}", target)
            continue
        parts = sorted(p for p in fs.list_names(spark, f"{staging}/{name}") if p.endswith(".json"))
        for i, part in enumerate(parts):
            number = f"_{i:05d}" if len(parts) > 1 else ""
            # Spark's own names never repeat.
            fs.rename(spark, f"{staging}/{name}/{part}", f"{target}/{file_prefix}_{day}{number}.json" if file_prefix else f"{target}/{part}")
    fs.delete(spark, staging)
    return sorted(days)


def stage_lines_at(df: DataFrame, root: str, path_col: str, text: str | Column) -> tuple[str, dict[str, str]]:
    """Write raw text lines into a new folder below ``root``, one file for each value of ``path_col``; returns the folder and the files by that value.

    All lines of one file are written by one task. A ``text`` worked out from other columns
    is so after rows are dealt out and sorted by file, as lines take far more room than columns.
    """
    spark = df.sparkSession
    staging = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    line = F.col(text) if isinstance(text, str) else text
    # Never null, so that the writer takes the rows in the order they have.
    placed = df.withColumn("_file", F.coalesce(F.col(path_col), F.lit("")))
    placed = placed.repartition("_file").sortWithinPartitions("_file")
    placed.select(line.alias("value"), "_file").write.options(**MOVED_BY_TASKS).partitionBy("_file").text(staging)
    staged: dict[str, str] = {}
    for part in fs.files_below(spark, staging):
        path = unquote(part.split("/")[-2].removeprefix("_file="))
        if path in staged:
            raise RuntimeError(f"more than one part file for {path}")
        staged[path] = part
    return staging, staged


def write_lines_at(df: DataFrame, root: str, path_col: str, text: str | Column, replace: bool = False) -> int:
    """Write raw text lines into the files named by ``path_col`` (relative to ``root``).

    Files are staged by :func:`stage_lines_at`, then each is moved into place; with
    ``replace``, that of an earlier file.  Returns the number of files written.
    """
    spark = df.sparkSession
    root = root.rstrip("/")
    staging, staged = stage_lines_at(df, root, path_col, text)
    fs.move_all(spark, ((part, f"{root}/{path}") for path, part in staged.items()), replace)
    fs.delete(spark, staging)
    return len(staged)
