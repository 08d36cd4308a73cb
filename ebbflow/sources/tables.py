"""Input tables and snapshot tables.

A snapshot table is a folder of numbered Parquet snapshots ``v<N>``.  A write
goes to a new snapshot and only becomes visible when Spark's ``_SUCCESS``
marker is there, so readers never see a half-written or empty table, and a job
may overwrite the table it is reading.  There is one writer per table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbflow.sources import fs

# Takes less room than Spark's default, in tables that are written anew as a whole.
COMPRESSION = "zstd"
_SNAPSHOT = re.compile(r"^v(\d+)$")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet input table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _versions(spark: SparkSession, path: str) -> list[int]:
    out = []
    for name in fs.list_names(spark, path):
        m = _SNAPSHOT.match(name)
        if m and fs.exists(spark, f"{path}/{name}/_SUCCESS"):
            out.append(int(m.group(1)))
    return sorted(out)


def _all_versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(m.group(1)) for n in fs.list_names(spark, path) if (m := _SNAPSHOT.match(n)))


def current_snapshot(spark: SparkSession, path: str) -> str | None:
    v = _versions(spark, path)
    return f"{path}/v{v[-1]}" if v else None


def table_exists(spark: SparkSession, path: str) -> bool:
    return current_snapshot(spark, path) is not None


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete snapshot of a table."""
    snap = current_snapshot(spark, path)
    if snap is None:
        raise FileNotFoundError(f"no table at {path}")
    return spark.read.parquet(snap)


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next snapshot of the table at ``path``; returns the snapshot folder.

    The number comes from the folder listing, so it keeps growing across restarts.
    """
    spark = df.sparkSession
    existing = _all_versions(spark, path)
    nxt = (existing[-1] + 1) if existing else 1
    target = f"{path}/v{nxt}"
    df.write.mode("errorifexists").parquet(target, compression=COMPRESSION)
    return target


def create_table_if_absent(spark: SparkSession, path: str, schema: StructType) -> bool:
    """Create an empty table with ``schema`` unless one exists; never empties an existing one."""
    if table_exists(spark, path):
        return False
    write_snapshot(spark.createDataFrame([], schema), path)
    return True


class SnapshotRun:
    """Tracks the snapshots one run writes and removes its own superseded ones.

    Only snapshots written through this object are ever deleted, and the newest
    ``keep`` of them stay, so a concurrent reader always finds a complete one.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 2):
        self.spark = spark
        self.path = path
        self.keep = keep
        self.written: list[str] = []

    def write(self, df: DataFrame) -> str:
        snap = write_snapshot(df, self.path)
        self.written.append(snap)
        while len(self.written) > self.keep:
            fs.delete(self.spark, self.written.pop(0))
        return snap
