"""Thin access to the Hadoop file system that backs the session, for existence checks and listings.

All table data moves through Spark readers and writers; this module only answers questions about paths and moves
files and folders. It removes nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one data file (not only markers)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return False
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Give a file or folder another path, whose parents are made if need be; False when there is nothing to move.

    Atomic where the store can rename, as HDFS can; object stores copy.
    """
    fs, jpath = _fs_and_path(spark, source)
    jtarget = _fs_and_path(spark, target)[1]
    if not fs.exists(jpath):
        return False
    if fs.exists(jtarget):
        raise FileExistsError(target)
    fs.mkdirs(jtarget.getParent())
    return bool(fs.rename(jpath, jtarget))


def qualified(spark: SparkSession, path: str) -> str:
    """A path as Spark's listings spell it, with its scheme."""
    fs, jpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(jpath))


def copy_all(spark: SparkSession, pairs: list[tuple[str, str]], at_once: int = 16) -> None:
    """Copy files, each to its own path. A copy appears under its name only when it is complete."""
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil

    def copy(pair: tuple[str, str]) -> None:
        folder, _, name = pair[1].rpartition("/")
        (source, path), (target, part) = _fs_and_path(spark, pair[0]), _fs_and_path(spark, f"{folder}/_copying-{name}")
        files.copy(source, path, target, part, False, True, spark.sparkContext._jsc.hadoopConfiguration())
        rename(spark, f"{folder}/_copying-{name}", pair[1])

    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(copy, pairs))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that fit a glob pattern."""
    fs, jpath = _fs_and_path(spark, pattern)
    return sorted(str(status.getPath()) for status in fs.globStatus(jpath) or [])


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path`` (empty when it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder with its parents, unless it is there already."""
    fs, jpath = _fs_and_path(spark, path)
    fs.mkdirs(jpath)


def move(spark: SparkSession, source: str, folder: str) -> bool:
    """Move a file into a folder, which is made if need be; False when the file is gone already."""
    fs, jpath = _fs_and_path(spark, source)
    target = _fs_and_path(spark, folder)[1]
    fs.mkdirs(target)
    return bool(fs.exists(jpath) and fs.rename(jpath, target))


def move_all(spark: SparkSession, sources: list[str], folder: str, at_once: int = 16) -> None:
    """Move files into a folder, several at a time."""
    with ThreadPoolExecutor(at_once) as pool:
        list(pool.map(lambda source: move(spark, source, folder), sources))


def set_times(spark: SparkSession, path: str, modified_ms: int) -> None:
    """Set a file's modification time (milliseconds since the epoch)."""
    fs, jpath = _fs_and_path(spark, path)
    fs.setTimes(jpath, int(modified_ms), -1)
