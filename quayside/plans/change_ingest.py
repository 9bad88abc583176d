"""Change ingest: load one batch of change extracts into a keyed, partitioned table.

Steps, in order:

1. apply the dataset's steps (added key columns, derived partitions);
2. stop, writing nothing, when the batch is empty;
3. compute the load counters (one pass of aggregation; counters reach the driver);
4. drop rows with an all-null record key, a null partition value or a null ordering column;
5. add the lineage columns ``precombine_key``, ``fileName`` and ``date_ingested`` (one value per run);
6. log tombstones (idempotent per batch);
7. write by the spec's mode: latest-wins upsert into the touched partitions, partition replacement
   (with or without keeping the newest row per identity), or whole-table replacement;
8. log the duplicate-key rows after the main write; a failure there is only logged.

Each step reads only the columns it needs from the batch; nothing but the counts per key, partition and file is cached.
"""

from __future__ import annotations

import logging
from collections import Counter
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quayside.functions.columns import (
    DATE_INGESTED,
    FILE_NAME,
    LINEAGE_COLUMNS,
    PRECOMBINE_KEY,
    file_base_name,
    precombine_key,
    run_day_text,
    run_timestamp,
)
from quayside.operators import filters, merge, quality, sinks
from quayside.operators.files import glob_to_regex
from quayside.operators.schema import require_versions, union_versions, version_gate
from quayside.plans.hooks import apply_transforms
from quayside.session import fresh_dir
from quayside.sources.extracts import read_extracts
from quayside.sources.lines import data_lines, read_first_lines, read_lines, typed_lines
from quayside.sources.tables import read_table
from quayside.spec import OVERWRITE_DEDUP, OVERWRITE_PARTITIONS, OVERWRITE_TABLE, UPSERT, DatasetSpec

log = logging.getLogger("quayside.ingest")

DEFAULT_RUN_TIME = datetime(2024, 4, 1, tzinfo=timezone.utc)

ROWS_TOGETHER = 250_000  # rows of one partition that a merge leaves in one part, and so in one file


@dataclass
class IngestResult:
    dataset: str
    counters: dict[str, int]
    written: bool
    batch_id: str | None = None
    partitions: list = field(default_factory=list)
    files: DataFrame | None = None


@dataclass(frozen=True)
class Resolved:
    """A spec resolved against a batch's actual columns."""

    spec: DatasetSpec
    keys: list[str]
    partition: str | None
    ordering: list[str]
    file_column: str
    tombstone: str | None

    @property
    def identity(self) -> list[str]:
        return ([self.partition] if self.partition else []) + self.keys


def resolve(spec: DatasetSpec, df: DataFrame) -> Resolved:
    cols = df.columns
    return Resolved(
        spec=spec,
        keys=[spec.column(k, cols) for k in spec.record_key],
        partition=spec.column(spec.partition_by, cols) if spec.partition_by else None,
        ordering=([spec.column(spec.request_column, cols), spec.column(spec.sequence_column, cols)]
                  if spec.request_column else []),
        file_column=spec.column(spec.file_column, cols),
        tombstone=spec.column(spec.tombstone_column, cols) if spec.tombstone_column else None,
    )


def prepare(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """The batch after the dataset's steps: what the checks and counters see."""
    return apply_transforms(df, spec)


def accepted_rows(prepared: DataFrame, r: Resolved, run_time: datetime) -> DataFrame:
    """Filtered rows with the lineage columns first, in table order."""
    rows = filters.drop_null_keys(prepared, r.keys)
    rows = filters.drop_null_partition(rows, r.partition)
    if r.ordering:
        rows = filters.drop_null_ordering(rows, r.ordering)
        key = precombine_key(r.ordering[0], r.ordering[1])
    else:
        key = F.lit(None).cast("string")
    business = [c for c in prepared.columns if c != r.file_column]
    return rows.select(
        key.alias(PRECOMBINE_KEY),
        F.col(r.file_column).alias(FILE_NAME),
        run_timestamp(run_time).alias(DATE_INGESTED),
        *business,
    )


def table_schema(prepared: DataFrame, r: Resolved) -> StructType:
    """Schema of the keyed table a prepared batch writes into."""
    return accepted_rows(prepared.limit(0), r, DEFAULT_RUN_TIME).schema


def digest(column: str) -> tuple[Column, Column]:
    """Two aggregates that tell sets of names apart, whatever their order and size."""
    return F.bit_xor(F.xxhash64(column)), F.bit_xor(F.xxhash64(F.lit(1), column))


def identifier(digests: tuple[int | None, int | None]) -> str:
    return "".join(f"{(value or 0) & (1 << 64) - 1:016x}" for value in digests)


def batch_identifier(files: DataFrame, column: str) -> str:
    """A stable id for a batch: a digest of the set of files that were read.

    Re-running the same batch, whenever that is, gives the same id, so the per-batch logs are replaced, not doubled.
    """
    return identifier(tuple(files.select(column).distinct().agg(*digest(column)).first()))


@dataclass
class BatchShape:
    """Accepted rows per partition value, the number of files with such rows, and the id of all files read."""

    rows_per_partition: dict
    files: int
    batch_id: str


def batch_shape(groups: DataFrame) -> BatchShape:
    """The shape of a batch from its counts per partition value and file (see ``quality.key_profile``); the driver receives
    one row per partition value and one for all files."""
    one, other = digest("_file")
    rows = groups.where("_of <> 'key'").groupBy("_of", "_part").agg(
        F.sum("acc").alias("n"), F.count_if(F.col("acc") > 0).alias("files"), one.alias("one"), other.alias("other")).collect()
    files = next((row for row in rows if row._of == "file"), None)
    return BatchShape({row._part: row.n for row in rows if row._of == "partition" and row.n}, files.files if files else 0,
                      identifier((files.one, files.other) if files else (0, 0)))


def staged(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write rows once to the shared folder, so that the steps after it read columns instead of parsing text again."""
    folder = fresh_dir(spark, "staged", name)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def read_partitions(spark: SparkSession, table_path: str, schema: StructType, partition: str,
                    values: list) -> DataFrame | None:
    """Read only the given partitions of a table, listing only their folders (not the whole table)."""
    folders = sinks.partition_folders(spark, table_path, partition)
    paths = [folders[str(value)] for value in values if str(value) in folders]
    if not paths:
        return None
    stored = spark.read.schema(schema).option("basePath", table_path).parquet(*paths).select(*schema.fieldNames())
    # Empty text is stored like null; rows with a null partition never get into a keyed table.
    return stored.fillna("", [partition]) if "" in values else stored


def parts_per_partition(partition: str, sizes: dict) -> Column:
    """Into how many parts each partition is divided, given its rows: a power of two, one for most."""
    divided: dict[int, list] = {}
    for value, n in sizes.items():
        if n > ROWS_TOGETHER:
            divided.setdefault(1 << (-(-n // ROWS_TOGETHER) - 1).bit_length(), []).append(value)
    return F.coalesce(*[F.when(F.col(partition).isin(values), F.lit(parts)) for parts, values in divided.items()], F.lit(1))


def has_frequent_key(profile: DataFrame, keys: list[str]) -> bool:
    """True when a record key has more accepted rows than one task should get."""
    return not profile.where(~filters.all_null(keys) & (F.col("acc") > ROWS_TOGETHER)).isEmpty()


def write_upsert(spark: SparkSession, rows: DataFrame, r: Resolved, table_path: str, shape: BatchShape,
                 file_order: Column | None = None, files_in_order: bool = False, by_partition: bool = False) -> list:
    """Merge the batch into the partitions it touches and replace exactly those partitions.

    With ``by_partition`` rows are moved once, to the others of their partition, for both the merge and the write. All rows of
    an identity then meet in one task. Otherwise they are dealt out by identity first, at most one row of each from a task.
    """
    schema = rows.schema
    if r.partition is None:
        stored = read_table(spark, table_path, schema)
        sinks.replace_table(merge.upsert(rows, r.identity, stored, file_order, r.tombstone), table_path)
        return []
    touched = [p for p in shape.rows_per_partition if p is not None]
    if not touched:
        return []
    stored = read_partitions(spark, table_path, schema, r.partition, touched)
    if r.tombstone is None:
        parts = None
        if by_partition:
            sizes = Counter(shape.rows_per_partition)
            if stored is not None:
                sizes.update(dict(stored.groupBy(r.partition).count().collect()))
            parts = parts_per_partition(r.partition, sizes)
        sinks.overwrite_partitions(merge.upsert(rows, r.identity, stored, file_order, parts=parts), table_path, r.partition, by_partition)
        return touched
    if files_in_order:
        kept = merge.upsert_files_in_order(rows, r.identity, stored, file_order, r.tombstone)
    else:
        kept = merge.upsert(rows, r.identity, stored, file_order, r.tombstone)
    before = sinks.partition_files(spark, table_path, r.partition, touched)
    sinks.overwrite_partitions(kept, table_path, r.partition)
    after = sinks.partition_files(spark, table_path, r.partition, list(before))
    # A partition that got rows has new files; one that still has its old files has lost all its rows.
    emptied = [value for value, files in before.items() if files == after[value]]
    if emptied:
        data_schema = StructType([f for f in schema.fields if f.name != r.partition])
        sinks.clear_partitions(spark, table_path, r.partition, emptied, data_schema)
    return touched


def ingest_batch(
    spark: SparkSession,
    spec: DatasetSpec,
    batch: DataFrame,
    table_path: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    *,
    version: int | None = None,
    delete_log: str | None = None,
    duplicate_log: str | None = None,
    report_log: str | None = None,
    batch_id: str | None = None,
    file_order: Column | None = None,
    files_in_order: bool = False,
) -> IngestResult:
    """Run change ingest for one batch and return its load report.

    With ``files_in_order`` a batch of several files is applied file after file (in ``file_order``), as if
    each file were its own batch: deletes and older rows in later files for upserts with deletes, the last
    file per partition for partition replacement. Otherwise the batch acts as one file.
    """
    spec = spec.for_version(version if version is not None else spec.newest_version())
    prepared = prepare(batch, spec)
    r = resolve(spec, prepared)
    rows = accepted_rows(prepared, r, run_time)
    groups = quality.key_profile(prepared, r.keys, r.partition, r.ordering, r.file_column).persist(StorageLevel.MEMORY_AND_DISK)
    profile = groups.where("_of = 'key'")
    try:
        shape = batch_shape(groups)
        counters = quality.counters_from_profile(profile, r.keys, shape.files)
        if counters["rows_read"] == 0:
            log.info("%s: empty batch, nothing written", spec.name)
            return IngestResult(spec.name, counters, False)
        log.info("%s: load report %s", spec.name, counters)
        bid = batch_id or shape.batch_id

        if r.tombstone and delete_log:
            dels = filters.tombstones(rows, r.tombstone).drop(DATE_INGESTED)
            sinks.write_batch_log(dels, delete_log, bid, {DATE_INGESTED: run_day_text(run_time)})

        partitions: list = []
        merges = spec.mode == OVERWRITE_DEDUP or (spec.mode == UPSERT and r.tombstone is None)
        by_partition = merges and r.partition is not None and not has_frequent_key(profile, r.keys)
        if spec.mode == UPSERT:
            partitions = write_upsert(spark, rows, r, table_path, shape, file_order, files_in_order, by_partition)
        # (upserts without deletes give the same result either way: ties go to the later file)
        elif spec.mode in (OVERWRITE_DEDUP, OVERWRITE_PARTITIONS):
            if files_in_order:
                rows = last_file_per_partition(rows, r.partition, file_order)
            if spec.mode == OVERWRITE_DEDUP:
                parts = parts_per_partition(r.partition, shape.rows_per_partition) if by_partition else None
                rows = merge.dedup_batch(rows, r.identity, file_order, parts)
            if r.partition is None:
                sinks.replace_table(rows, table_path)
            else:
                sinks.overwrite_partitions(rows, table_path, r.partition, by_partition)
                partitions = [p for p in shape.rows_per_partition if p is not None]
        elif spec.mode == OVERWRITE_TABLE:
            sinks.replace_table(rows, table_path, r.partition)

        if duplicate_log:
            try:
                dups = quality.duplicate_rows_from_profile(prepared, profile, r.keys)
                sinks.write_batch_log(dups, duplicate_log, bid)
            except Exception:  # the duplicate log never fails a load that has been published
                log.exception("%s: writing the duplicate log failed", spec.name)
        if report_log:
            sinks.write_batch_log(quality.report_frame(spark, [(spec.name, counters)]), report_log, bid)
        return IngestResult(spec.name, counters, True, bid, partitions)
    finally:
        groups.unpersist()


def last_file_per_partition(rows: DataFrame, partition: str | None, file_order: Column | None) -> DataFrame:
    """Rows of the last file (in ``file_order``) holding each partition: what is left after applying the
    files one after another when each replaces the partitions it contains. The last file per partition is
    an aggregate (one row per partition); a semi join keeps its rows."""
    if partition is None:
        return rows
    order = (file_order if file_order is not None else F.col(FILE_NAME)).cast("string")
    tagged = rows.withColumn("_order", order)
    last = tagged.groupBy(partition).agg(F.max("_order").alias("_last")).withColumnRenamed(partition, "_p")
    cond = (tagged[partition] == last["_p"]) & (tagged["_order"] == last["_last"])
    return tagged.join(last, cond, "left_semi").drop("_order")


def keyed_table_schema(spec: DatasetSpec, batch: DataFrame) -> StructType:
    prepared = prepare(batch.limit(0), spec.for_version(spec.newest_version()))
    return table_schema(prepared, resolve(spec, prepared))


def read_keyed(spark: SparkSession, spec: DatasetSpec, batch: DataFrame, table_path: str) -> DataFrame:
    """Read back a keyed table that ``ingest_batch`` wrote from batches shaped like ``batch``."""
    return read_table(spark, table_path, keyed_table_schema(spec, batch))


__all__ = [
    "DEFAULT_RUN_TIME", "IngestResult", "ingest_batch", "read_keyed", "keyed_table_schema", "accepted_rows",
    "prepare", "resolve", "LINEAGE_COLUMNS",
]


def replay_archive(spark: SparkSession, spec: DatasetSpec, archive: str, include: str, table_path: str,
                   exclude: str | None = None, run_time: datetime = DEFAULT_RUN_TIME, **kwargs) -> IngestResult:
    """Load archived extract files again, chosen by include / exclude name globs, into ``table_path``.

    The archive is only read: the include glob prunes the listing, the exclude glob filters file names.
    """
    rows = read_extracts(spark, archive, spec.schema, recursive=True, file_column=spec.file_column, glob=include)
    if exclude:
        rows = rows.where(~F.regexp_like(file_base_name(spec.file_column), F.lit(glob_to_regex(exclude))))
    return ingest_batch(spark, spec, staged(spark, rows, spec.name), table_path, run_time, **kwargs)


def empty_batch(spark: SparkSession, spec: DatasetSpec) -> DataFrame:
    """A batch without rows, in the shape that extract files of a feed give."""
    return spark.createDataFrame([], StructType([*spec.schema.fields, StructField(spec.file_column, StringType())]))


def typed_batch(lines: DataFrame, gate: DataFrame, spec: DatasetSpec, numbers: list[int]) -> DataFrame:
    """Typed rows, with their file's name, of the files whose header has one of the given versions.

    Fields bind by position to the columns of the file's version; columns that it lacks are null.
    """
    plain = [number for number in numbers if not spec.version(number).missing]
    layouts = [(plain, spec.schema)] * bool(plain) + [([n], spec.version_schema(n)) for n in numbers if n not in plain]
    frames = [typed_lines(lines.join(gate.where(F.col("version").isin(group)).select("file_path"), "file_path", "left_semi"), schema, spec.null_marker)
              for group, schema in layouts]
    return union_versions(frames, spec.schema).select(*spec.schema.fieldNames(), file_base_name("file_path").alias(spec.file_column))


def ingest_lines(spark: SparkSession, spec: DatasetSpec, lines: DataFrame, table_path: str, run_time: datetime,
                 expected_version: int | None = None, logs: str | None = None, file_order: Column | None = None,
                 heads: DataFrame | None = None) -> IngestResult:
    """Change ingest of raw extract lines, gated by each file's header. ``heads`` gives the header lines, if they can be had
    without reading all lines.

    Given an expected version, a file of another one stops the run before anything is written. Otherwise files that
    match no version are listed in the rejected-files log with their header width, and the rest is loaded by the key,
    partition and write mode of their version: versions that agree in these form one batch, and batches follow each
    other from the oldest version on. The result's counters add up all batches, and its ``files`` tell of each file its
    header width, version (0 if rejected), data lines and accepted rows. A file without a line isn't seen.

    Data lines are parsed once, into typed rows that all further steps read. Only if the lines of rejected files are asked
    for are these counted in the text.
    """
    logs = logs or f"{table_path}_logs"
    gate = staged(spark, version_gate(lines if heads is None else heads, spec, expected_version), f"{spec.name}-files")
    if expected_version is not None:
        require_versions(gate)
    versions = {row.version for row in gate.select("version").distinct().collect()}
    present = sorted(versions - {0})
    groups: dict[tuple, list[int]] = {}
    for number in present or [spec.newest_version()]:
        own = spec.for_version(number)
        groups.setdefault((own.record_key, own.partition_by, own.mode), []).append(number)
    results, counted = [], []
    for numbers in groups.values():
        batch, own = staged(spark, typed_batch(lines, gate, spec, numbers), spec.name), spec.for_version(numbers[-1])
        results.append(ingest_batch(spark, spec, batch, table_path, run_time, version=numbers[-1], delete_log=f"{logs}/deletes",
                                    duplicate_log=f"{logs}/duplicates", report_log=f"{logs}/load_report", file_order=file_order))
        prepared = prepare(batch, own)
        accepted = accepted_rows(prepared, resolve(own, prepared), run_time).select(F.col(FILE_NAME).alias("name"), F.lit(0).alias("line"), F.lit(1).alias("row"))
        counted += [batch.select(F.col(own.file_column).alias("name"), F.lit(1).alias("line"), F.lit(0).alias("row")), accepted]
    rejected = gate.where("version = 0").select("file_path", "column_count")
    sinks.write_batch_log(rejected, f"{logs}/rejected_files", batch_identifier(gate, "file_path"))
    if 0 in versions:
        counted.append(data_lines(lines).join(rejected, "file_path", "left_semi").select(file_base_name("file_path").alias("name"), F.lit(1).alias("line"), F.lit(0).alias("row")))
    sums = reduce(DataFrame.union, counted).groupBy("name").agg(F.sum("line").alias("data_lines"), F.sum("row").alias("accepted_rows"))
    files = gate.join(sums, file_base_name("file_path") == F.col("name"), "left").select(
        "file_path", "column_count", "version", *[F.coalesce(name, F.lit(0).cast("bigint")).alias(name) for name in ("data_lines", "accepted_rows")])
    counters = {name: sum(result.counters[name] for result in results) for name in results[0].counters}
    return IngestResult(spec.name, counters, any(result.written for result in results), results[-1].batch_id,
                        sorted({value for result in results for value in result.partitions}), files)


def ingest_extract_folder(spark: SparkSession, spec: DatasetSpec, path: str, table_path: str,
                          run_time: datetime | None = None, expected_version: int | None = None,
                          logs: str | None = None) -> IngestResult:
    """Change ingest of a folder of extract files (pipe-delimited, one header line each); see ``ingest_lines``.

    Rows are stamped with ``run_time``, by default the present time. The files stay where they are; a folder whose files
    are to be archived once they are loaded is for ``plans.landing_zone.load_waiting``.
    """
    return ingest_lines(spark, spec, read_lines(spark, path), table_path, run_time or datetime.now(timezone.utc), expected_version, logs,
                        heads=read_first_lines(spark, path))
