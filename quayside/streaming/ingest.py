"""Structured Streaming ingest of extract files as they land.

The keyed table is the state: every micro-batch is merged into it with the same change-ingest step as
a batch load (``foreachBatch``), so no stateful operator or watermark is needed. Guarantees:

* each file is processed once: the checkpoint records the files of every committed micro-batch;
* a micro-batch replayed after a failure changes nothing: the merge is idempotent and the per-batch
  logs are keyed by the batch's files, so a replay replaces its own log rows and no other stream's;
* files are archived only after their micro-batch commits: by Spark (``cleanSource=archive``) while the stream
  goes on, and the last ones when it has ended;
* within a micro-batch, ties on the ordering key go to the later file (time in the name, then name),
  so grouping several files into one micro-batch gives the same table as applying them one by one.
  For feeds with deletes the files of a micro-batch are folded in arrival order per identity, because
  a delete followed by an older row in a later file must bring the row back.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from urllib.parse import urlparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.columns import file_name_time
from quayside.plans.change_ingest import DEFAULT_RUN_TIME, ingest_batch, ingest_lines
from quayside.sources import fs
from quayside.sources.extracts import extract_options, text_schema, type_extract_text
from quayside.sources.lines import number_lines
from quayside.spec import DatasetSpec

BatchWriter = Callable[[DataFrame, int], None]

MOST_BATCHES = 4  # micro-batches that a backlog of any length is divided into


def arrival_order(file_column: str = "fileName"):
    """Files in arrival order: the time in the name (names without one first), then the name, as one
    sortable text."""
    return F.concat(F.coalesce(file_name_time(file_column), F.lit("0" * 14)), F.lit("|"), F.col(file_column))


def files_per_batch(waiting: int, max_files: int | None) -> int | None:
    """How many files a micro-batch takes: ``max_files``, or an equal part of a longer backlog.

    Every micro-batch writes the partitions that it touches anew. With a fixed number of files each, a backlog twice as
    long would write twice the rows twice as often; with a fixed number of parts the work grows like the backlog.
    """
    return max(max_files, -(-waiting // MOST_BATCHES)) if max_files else None


def csv_extract_stream(spark: SparkSession, spec: DatasetSpec, landing: str, max_files: int | None = None,
                       archive: str | None = None, null_value: str = "", glob: str = "*.csv") -> DataFrame:
    """Landing CSV extracts as a stream of typed rows with their file name."""
    reader = (spark.readStream.schema(text_schema(spec.schema))
              .options(**extract_options("|", True, null_value)).option("pathGlobFilter", glob))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    return type_extract_text(reader.csv(landing), spec.schema, spec.file_column, null_value)


def line_stream(spark: SparkSession, landing: str, max_files: int | None = None, archive: str | None = None,
                glob: str = "*.csv") -> DataFrame:
    """Landing files as a stream of raw lines (numbered per micro-batch by ``number_lines``)."""
    reader = spark.readStream.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    return reader.text(landing).select("value", "_metadata")


def upsert_writer(spark: SparkSession, spec: DatasetSpec, table: str, run_time: datetime = DEFAULT_RUN_TIME,
                  logs: str | None = None) -> BatchWriter:
    """foreachBatch function merging each micro-batch of typed rows into ``table``."""
    logs = logs or f"{table}_logs"

    def write(batch: DataFrame, epoch_id: int) -> None:
        ingest_batch(spark, spec, batch, table, run_time,
                     delete_log=f"{logs}/deletes", duplicate_log=f"{logs}/duplicates",
                     report_log=f"{logs}/load_report", file_order=arrival_order(), files_in_order=True)

    return write


def versioned_lines_writer(spark: SparkSession, spec: DatasetSpec, table: str,
                           run_time: datetime = DEFAULT_RUN_TIME, logs: str | None = None) -> BatchWriter:
    """foreachBatch function for raw-line feeds: gate each file by its header, then merge."""
    logs = logs or f"{table}_logs"

    def write(batch: DataFrame, epoch_id: int) -> None:
        ingest_lines(spark, spec, number_lines(batch), table, run_time, logs=logs, file_order=arrival_order())

    return write


def parsed_once(writer: BatchWriter) -> BatchWriter:
    """Keep the typed rows of each micro-batch on the executors' disks while ``writer`` works on them.

    A load goes through its batch several times, for the counters, the merge and the duplicate log. Each time would
    otherwise parse the text files anew.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            writer(batch, epoch_id)
        finally:
            batch.unpersist()

    return write


def start(stream: DataFrame, writer: BatchWriter, checkpoint: str, available_now: bool = True,
          name: str | None = None) -> StreamingQuery:
    """Start the ingest query: every micro-batch goes through ``writer``; progress lives in ``checkpoint``."""
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def ingest_files(spark: SparkSession, spec: DatasetSpec, landing: str, table: str, checkpoint: str, *,
                 lines: bool = False, max_files: int | None = None, archive: str | None = None,
                 run_time: datetime | None = None, null_value: str = "",
                 wrap: Callable[[BatchWriter], BatchWriter] | None = None) -> None:
    """Ingest every file waiting in ``landing`` (available-now), resuming from ``checkpoint``.

    Feeds with deletes apply the files of a micro-batch one after another (a fold per identity), so
    grouping files never changes the result. A micro-batch holds ``max_files`` files, or more if a long backlog waits
    (see ``files_per_batch``). Rows are stamped with ``run_time``, by default the present time.
    Loaded files move below ``archive``, if given, with their folder's path. ``wrap`` decorates the batch writer
    (for metrics or instrumentation).
    """
    run_time = run_time or datetime.now(timezone.utc)
    waiting = fs.matching(spark, f"{landing}/*.csv")
    max_files = files_per_batch(len(waiting), max_files)
    if lines:
        stream = line_stream(spark, landing, max_files, archive)
        writer = versioned_lines_writer(spark, spec, table, run_time)
    else:
        stream = csv_extract_stream(spark, spec, landing, max_files, archive, null_value)
        writer = upsert_writer(spark, spec, table, run_time)
    if wrap:
        writer = wrap(writer)
    run_until_done(start(stream, writer if lines else parsed_once(writer), checkpoint))
    if archive and waiting:
        # Spark archives a micro-batch when the next one starts, so the last one's files are still there.
        left = set(waiting).intersection(fs.matching(spark, f"{landing}/*.csv"))
        fs.move_all(spark, sorted(left), archive + urlparse(waiting[0]).path.rpartition("/")[0])

