"""Thin access to the Hadoop FileSystem of the session (local, HDFS or object stores alike).

Only metadata operations run here (list, exists, rename, read or write one small
text file); row data always moves through Spark readers and writers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

# File operations that wait for the file system at the same time.
AT_ONCE = 16


def for_each(operation: Callable, items: Iterable) -> None:
    """Carry out a file operation for each item, several at once; the first error is raised."""
    with ThreadPoolExecutor(AT_ONCE) as pool:
        for _ in pool.map(operation, items):
            pass


def _path(spark: SparkSession, p: str):
    # Named directly: looking the class up package by package takes far longer than the file operation.
    return JavaClass("org.apache.hadoop.fs.Path", spark.sparkContext._gateway._gateway_client)(p)


def filesystem(spark: SparkSession, p: str):
    return _path(spark, p).getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, p: str) -> bool:
    return bool(filesystem(spark, p).exists(_path(spark, p)))


def mkdirs(spark: SparkSession, p: str) -> None:
    filesystem(spark, p).mkdirs(_path(spark, p))


def list_names(spark: SparkSession, p: str) -> list[str]:
    """Names of the direct children of a folder (empty when it is missing)."""
    fs = filesystem(spark, p)
    if not fs.exists(_path(spark, p)):
        return []
    return [s.getPath().getName() for s in fs.listStatus(_path(spark, p))]


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Fully qualified paths matching a Hadoop glob (``*``, ``?``, ``[...]``, ``{a,b}``)."""
    fs = filesystem(spark, pattern)
    found = fs.globStatus(_path(spark, pattern))
    if found is None:
        return []
    return [s.getPath().toString() for s in found]


def files_below(spark: SparkSession, folder: str) -> list[str]:
    """Paths of all files that Spark wrote below a folder, listed in one go however many folders there are."""
    session = spark.newSession()
    # Listing many small folders here takes far less time than a task for each.
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", str(2**31 - 1))
    found = session.read.option("recursiveFileLookup", "true").text(folder).inputFiles()
    return [unquote(uri) for uri in found]


def move_all(spark: SparkSession, moves: Iterable[tuple[str, str]], replace: bool = False, times: dict[str, int] | None = None) -> None:
    """Move many files, each to a path of its own; with ``replace``, there may be a file already.

    ``times`` has the modification times to set, by new path. What all moves share is looked
    up once, so that a file takes little more than its own move.
    """
    moves = list(moves)
    if not moves:
        return
    fs = filesystem(spark, moves[0][0])
    new_path = JavaClass("org.apache.hadoop.fs.Path", spark.sparkContext._gateway._gateway_client)
    for folder in {dst.rpartition("/")[0] for _, dst in moves}:
        fs.mkdirs(new_path(folder))
    overwrite = _overwriting(spark, moves[0][1]) if replace else None

    def move(pair: tuple[str, str]) -> None:
        src, dst = new_path(pair[0]), new_path(pair[1])
        if overwrite:
            overwrite(src, dst)
        elif not fs.rename(src, dst):
            raise OSError(f"could not rename {pair[0]} to {pair[1]}")
        if times and pair[1] in times:
            fs.setTimes(dst, times[pair[1]], -1)

    for_each(move, moves)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs = filesystem(spark, src)
    parent = _path(spark, dst).getParent()
    if parent is not None:
        fs.mkdirs(parent)
    if not fs.rename(_path(spark, src), _path(spark, dst)):
        raise OSError(f"could not rename {src} to {dst}")


def _overwriting(spark: SparkSession, p: str) -> Callable:
    """The move, from one path object to another, that may replace a file on the file system of ``p``."""
    client = spark.sparkContext._gateway
    option = JavaClass("org.apache.hadoop.fs.Options$Rename", client._gateway_client)
    options = client.new_array(option, 1)
    options[0] = option.OVERWRITE
    uri = _path(spark, qualify(spark, p)).toUri()
    context = JavaClass("org.apache.hadoop.fs.FileContext", client._gateway_client).getFileContext(uri, spark._jsc.hadoopConfiguration())
    return lambda src, dst: context.rename(context.makeQualified(src), context.makeQualified(dst), options)


def replace(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file to a path that may hold one already; on file systems that can, readers see one or the other."""
    _overwriting(spark, dst)(_path(spark, src), _path(spark, dst))


def delete(spark: SparkSession, p: str) -> None:
    """Delete a path this library created itself in the same run."""
    filesystem(spark, p).delete(_path(spark, p), True)


def write_text(spark: SparkSession, p: str, text: str) -> None:
    """Write (or replace) one small text file, such as a schema document."""
    fs = filesystem(spark, p)
    parent = _path(spark, p).getParent()
    if parent is not None:
        fs.mkdirs(parent)
    out = fs.create(_path(spark, p), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, p: str) -> str:
    """Read one small text file."""
    source = filesystem(spark, p).open(_path(spark, p))
    try:
        return bytes(source.readAllBytes()).decode("utf-8")
    finally:
        source.close()


def qualify(spark: SparkSession, p: str) -> str:
    """The fully qualified URI of a path, as file sources report it."""
    fs = filesystem(spark, p)
    return fs.makeQualified(_path(spark, p)).toString()


def set_mtime(spark: SparkSession, p: str, epoch_millis: int) -> None:
    filesystem(spark, p).setTimes(_path(spark, p), int(epoch_millis), -1)
