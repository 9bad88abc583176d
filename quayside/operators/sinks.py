"""Table writers: partition replacement, whole-table replacement, appends, per-batch logs, exports.

Tables are plain partitioned Parquet folders. Partitions of a batch are replaced by Spark's overwrite. A whole table
or snapshot day is written once, outside the live table, and then takes its place; what it replaces is moved aside and
kept. A re-run of the same batch lands in the same place, so every writer here is idempotent per batch.
"""

from __future__ import annotations

import re
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.operators import catalog
from quayside.sources import fs

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_folders(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """Stored values of a top-level partition column as text, each with its folder.

    Spark keeps null and empty text in one folder; both are found under the empty text.
    """
    folders = {}
    for name in fs.list_names(spark, path):
        key, found, value = name.partition("=")
        if found and key == column:
            folders["" if value == NULL_PARTITION else unquote(value)] = f"{path.rstrip('/')}/{name}"
    return folders


def partition_files(spark: SparkSession, path: str, column: str, values: list) -> dict[object, list[str]]:
    """The names of the files of those given top-level partitions that exist."""
    folders = partition_folders(spark, path, column)
    present = [value for value in values if str(value) in folders]
    with ThreadPoolExecutor(16) as pool:
        return dict(zip(present, pool.map(lambda value: fs.list_names(spark, folders[str(value)]), present)))


def balanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Bring the rows of each partition together, so that it gets few files; large partitions stay spread."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str] | str, together: bool = False) -> None:
    """Replace exactly the partitions present in ``df``; other partitions keep their files.

    ``together`` says that each partition's rows are in few tasks already, so that they needn't be moved again.

    Spark writes into its own staging area and swaps partition folders at job commit, after every task
    has finished reading, so ``df`` may read the partitions it replaces.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    ((df if together else balanced(df, cols)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*cols).parquet(path))


def clear_partitions(spark: SparkSession, path: str, column: str, values: list, data_schema: StructType,
                     sub_partitions: list[str] | None = None) -> None:
    """Leave the given top-level partitions with no rows (a dynamic overwrite cannot empty a partition).

    Spark overwrites each partition folder with an empty frame; with sub-partition columns the empty
    write keeps the folder depth consistent by writing no data file at all.
    """
    folders = partition_folders(spark, path, column)
    for value in values:
        folder = folders.get("" if value is None else str(value))
        if folder:
            writer = spark.createDataFrame([], data_schema).write.mode("overwrite")
            (writer.partitionBy(*sub_partitions) if sub_partitions else writer).parquet(folder)


def drop_partition(spark: SparkSession, path: str, column: str, value, data_schema: StructType,
                   table_name: str | None = None, sub_partitions: list[str] | None = None) -> None:
    """Remove one top-level partition: its catalog entries (when the table is named) and its rows
    (Spark overwrites the partition folder with no rows)."""
    if table_name:
        catalog.drop_partition(spark, table_name, column, value)
    clear_partitions(spark, path, column, [value], data_schema, sub_partitions)


def beside(path: str, kind: str) -> str:
    """A new place next to a table, for rows on their way in (``staged``) or out (``replaced``)."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/_{kind}-{name}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _write_new(df: DataFrame, folder: str, partition_by: list[str]) -> None:
    writer = balanced(df, partition_by).write
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(folder)


def _switch(spark: SparkSession, new: str, path: str, replaced: str) -> None:
    """Put a complete folder in the place of another, which comes back if that fails."""
    had = fs.rename(spark, path, replaced)
    try:
        if not fs.rename(spark, new, path):
            raise OSError(f"{new} could not be moved to {path}")
    except BaseException:
        if had:
            fs.rename(spark, replaced, path)
        raise
    spark.catalog.refreshByPath(path)


def restore(spark: SparkSession, path: str) -> None:
    """Bring back the last version of a table whose replacement was killed between its two moves."""
    if not fs.exists(spark, path):
        versions = fs.matching(spark, beside(path, "replaced").rpartition("/")[0] + "/*")
        if versions:
            fs.rename(spark, versions[-1], path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | str | None = None) -> None:
    """Replace a whole table. ``df`` may read what it replaces.

    The rows are written once, beside the table; then the folders change places. A source that fails midway changes
    nothing, and if the change itself fails, the old table comes back. The old version stays in ``_replaced-<table>``.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    new = beside(path, "staged")
    _write_new(df, new, cols)
    restore(df.sparkSession, path)
    _switch(df.sparkSession, new, path, beside(path, "replaced"))


def replace_named_table(df: DataFrame, name: str, folder: str) -> None:
    """Replace an unpartitioned catalog table, or create it: a new version below ``folder``, then its location in the catalog.

    Who reads the table by name sees the old or the new version, never a part of one. Old versions stay in ``folder``.
    """
    spark, version = df.sparkSession, f"{folder}/version-{uuid.uuid4().hex}"
    df.write.parquet(version)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.catalog.refreshTable(name)
    else:
        catalog.ensure_table(spark, name, version, df.schema, [])


def append(df: DataFrame, path: str, partition_by: list[str] | str | None = None) -> None:
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    writer = balanced(df, cols).write.mode("append")
    (writer.partitionBy(*cols) if cols else writer).parquet(path)


def partition_path(path: str, fixed: dict[str, object]) -> str:
    """The folder of one partition, given its leading columns and their values."""
    def escaped(value: object) -> str:
        return re.sub(r"""["#%'*/:=?\\\x7f{\[\]^\x00-\x1f]""", lambda sign: f"%{ord(sign[0]):02X}", str(value))

    return "/".join([path.rstrip("/"), *(f"{column}={escaped(value)}" for column, value in fixed.items())])


def replace_partition(df: DataFrame, path: str, fixed: dict[str, object], sub_partition: str | None = None) -> None:
    """Replace one partition (for example one snapshot day) whole, with all its sub-partitions.

    ``fixed`` names the partition's leading columns and values; they are encoded in the folder and dropped from the rows.
    They are written once, outside the table. Other partitions keep their files, and so does this one if anything fails.
    """
    new = beside(path, "staged")
    _write_new(df.drop(*fixed), new, [sub_partition] if sub_partition else [])
    _switch(df.sparkSession, new, partition_path(path, fixed), beside(path, "replaced"))


def write_batch_log(df: DataFrame, path: str, batch_id: str, fixed: dict[str, object] | None = None) -> None:
    """Write one batch's log rows so that a retried batch replaces its own rows, never doubles them.

    The rows land in ``<path>/<fixed partitions>/batch_id=<id>``; reading ``path`` returns every batch. A batch retried
    with other fixed values, such as a later day, stays where its first attempt was logged.
    """
    target = partition_path(path, {**(fixed or {}), "batch_id": batch_id})
    earlier = fs.matching(df.sparkSession, "/".join([path.rstrip("/"), *("*" for _ in fixed or {}), f"batch_id={batch_id}"]))
    df.drop(*(fixed or {}), "batch_id").write.mode("overwrite").parquet(earlier[0] if earlier else target)


def export_delimited(df: DataFrame, path: str, sep: str = "|", header: bool = True) -> None:
    """Replace ``path`` with exactly one delimited file; nulls are written as empty fields.

    Upstream stages stay parallel; only the final write runs in one task.
    """
    (df.repartition(1).write.mode("overwrite")
       .option("sep", sep)
       .option("header", str(bool(header)).lower())
       .option("nullValue", "")
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .csv(path))
