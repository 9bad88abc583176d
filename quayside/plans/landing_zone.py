"""Nightly load of a landing zone: one folder of extract files per feed.

New files lie in a feed's folder. A run first claims them by moving them to ``to_process``, so that files which arrive
meanwhile wait for the next run. It then loads everything it finds there, also what a broken run left behind, and moves
the loaded files to ``processed/<run day>``. Files that match no layout stay in ``to_process``; the log of rejected
files names them. If a load fails, its files stay there too.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import sinks
from quayside.plans.change_ingest import DEFAULT_RUN_TIME, IngestResult, empty_batch, ingest_extract_folder, ingest_lines, read_keyed
from quayside.sources import fs
from quayside.sources.lines import headers, read_first_lines, read_lines
from quayside.spec import DatasetSpec

log = logging.getLogger("quayside.landing")

CLAIMED, ARCHIVED = "to_process", "processed"
#: Files that are moved at the same time.
MOVERS = 16


def move_all(spark: SparkSession, paths: list[str], folder: str) -> list[str]:
    """Move files into a folder; those whose name is taken there stay. Returns the new paths of the moved ones."""
    def moved(path: str) -> str | None:
        target = f"{folder}/{path.rpartition('/')[2]}"
        try:
            return target if fs.rename(spark, path, target) else None
        except FileExistsError:
            log.warning("%s stays: %s exists", path, target)
            return None

    with ThreadPoolExecutor(MOVERS) as pool:
        return [target for target in pool.map(moved, paths) if target]


def load_waiting(spark: SparkSession, spec: DatasetSpec, folder: str, table: str, run_time: datetime = DEFAULT_RUN_TIME,
                 expected_version: int | None = None, glob: str = "*.csv") -> IngestResult | None:
    """Load the waiting files of a feed's folder and archive them; None when no file waits.

    Each file's way is kept in the log ``files`` beside the table's others: ``file_path`` before the run, ``outcome``
    (``loaded`` or ``rejected``), header width, data lines, accepted rows and ``final_path``.
    """
    folder, day = folder.rstrip("/"), f"{run_time:%Y%m%d}"
    new = move_all(spark, fs.matching(spark, f"{folder}/{glob}"), f"{folder}/{CLAIMED}")
    waiting = f"{folder}/{CLAIMED}/{glob}"
    if not fs.matching(spark, waiting):
        return None
    result = ingest_lines(spark, spec, read_lines(spark, waiting), table, run_time, expected_version, heads=read_first_lines(spark, waiting))
    loaded = [row.file_path for row in result.files.where("version > 0").select("file_path").collect()]
    claimed = spark.createDataFrame([(path.rpartition("/")[2],) for path in new], "claimed string")
    name = F.substring_index("file_path", "/", -1)
    place = F.when(F.col("claimed").isNotNull(), "").otherwise(f"{CLAIMED}/")
    ways = result.files.join(claimed, name == F.col("claimed"), "left").select(
        F.concat(F.lit(f"{folder}/"), place, name).alias("file_path"), F.when(F.col("version") > 0, "loaded").otherwise("rejected").alias("outcome"),
        "column_count", "data_lines", "accepted_rows",
        F.concat(F.lit(f"{folder}/"), F.when(F.col("version") > 0, f"{ARCHIVED}/{day}/").otherwise(f"{CLAIMED}/"), name).alias("final_path"))
    sinks.write_batch_log(ways, f"{table}_logs/files", f"{result.batch_id}-{day}")
    move_all(spark, loaded, f"{folder}/{ARCHIVED}/{day}")
    return result


def load_zone(spark: SparkSession, feeds: dict[str, DatasetSpec], zone: str, tables: str, run_time: datetime = DEFAULT_RUN_TIME,
              parallel: int = 3) -> dict[str, IngestResult | None]:
    """Load the waiting files of every feed, each from its folder below ``zone`` into its table below ``tables``.

    One failing feed doesn't hold up the others, but fails the run in the end.
    """
    failures: dict[str, Exception] = {}

    def load(name: str) -> IngestResult | None:
        try:
            return load_waiting(spark, feeds[name], f"{zone}/{name}", f"{tables}/{name}", run_time)
        except Exception as failure:
            log.exception("%s: load failed, its files wait for the next run", name)
            failures[name] = failure
            return None

    with ThreadPoolExecutor(parallel) as pool:
        results = dict(zip(feeds, pool.map(load, feeds)))
    if failures:
        raise RuntimeError(f"failed feeds: {', '.join(sorted(failures))}") from next(iter(failures.values()))
    return results


def load_archived(spark: SparkSession, feeds: dict[str, DatasetSpec], zone: str, tables: str, run_time: datetime = DEFAULT_RUN_TIME) -> None:
    """Build every feed's table anew from its archived files, which stay where they are."""
    for name, spec in feeds.items():
        if fs.matching(spark, f"{zone}/{name}/{ARCHIVED}/*/*.csv"):
            ingest_extract_folder(spark, spec, f"{zone}/{name}/{ARCHIVED}", f"{tables}/{name}", run_time)


def stored_rows(spark: SparkSession, feeds: dict[str, DatasetSpec], tables: str, amounts: dict[str, str]) -> DataFrame:
    """The stored rows of all feeds in one shape: partition and up to three key columns as text, and an amount where
    ``amounts`` names a column for it."""
    frames = []
    for name, spec in feeds.items():
        rows = read_keyed(spark, spec, empty_batch(spark, spec), f"{tables}/{name}")
        keys = [*spec.record_key, None, None][:3]
        frames.append(rows.select(
            F.lit(name).alias("dataset"), F.col(spec.partition_by).cast("string").alias("partition_value"),
            *[(F.col(key) if key else F.lit(None)).cast("string").alias(f"key_{at}") for at, key in enumerate(keys, 1)],
            (F.col(amounts[name]) if name in amounts else F.lit(None)).cast("decimal(17,2)").alias("amount"), "precombine_key", "fileName"))
    out = frames[0]
    for frame in frames[1:]:
        out = out.union(frame)
    return out


def file_ledger(spark: SparkSession, feeds: dict[str, DatasetSpec], zone: str, tables: str, run_day: str) -> DataFrame:
    """What became of every file of the zone: those of the run's day by its log, those archived earlier by their lines."""
    ledger = None
    for name in feeds:
        logged = spark.read.schema("file_path string, outcome string, column_count int, data_lines bigint, accepted_rows bigint, "
                                   "final_path string, batch_id string").parquet(f"{tables}/{name}_logs/files")
        ways = logged.where(F.col("batch_id").endswith(run_day)).drop("batch_id")
        if fs.matching(spark, f"{zone}/{name}/{ARCHIVED}/*/*.csv"):
            ways = ways.unionByName(_archived_before(spark, f"{zone}/{name}/{ARCHIVED}/", ways))
        ways = ways.select("file_path", F.lit(name).alias("dataset"), "outcome", F.col("column_count").alias("header_fields"), "data_lines", "accepted_rows", "final_path")
        ledger = ledger.union(ways) if ledger else ways
    return ledger


def _archived_before(spark: SparkSession, archive: str, ways: DataFrame) -> DataFrame:
    """The files of an archive that no run of ``ways`` has put there."""
    inside = F.substring_index(F.col("file_path"), f"/{ARCHIVED}/", -1)
    path = F.concat(F.lit(archive), inside)
    return headers(read_lines(spark, archive)).select(
        path.alias("file_path"), F.lit("archived").alias("outcome"), "column_count", "data_lines", F.lit(0).cast("bigint").alias("accepted_rows"),
        path.alias("final_path")).join(ways.select("final_path"), "final_path", "left_anti")
