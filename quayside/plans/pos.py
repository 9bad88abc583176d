"""Point-of-sale jobs: loading the change extracts into the keyed day-partitioned table, and the
audits that plan and check those loads.

Every job takes a session and the folder holding the ``pos_changes`` extract table (one row per
extract line with its ``file_name``), runs on the whole table, and returns a DataFrame.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.datasets import feed
from quayside.functions.columns import file_name_time, precombine_key
from quayside.operators import catalog, filters
from quayside.operators.audits import (
    approx_keys_per_partition,
    change_summary,
    late_rows,
    partition_status,
    partition_touch,
    preview,
    quality_by_file,
)
from quayside.operators.files import archived_files
from quayside.plans.change_ingest import DEFAULT_RUN_TIME, ingest_batch, read_keyed
from quayside.plans.maintenance import mirror_table, rewrite_table
from quayside.session import fresh_dir
from quayside.sources.landing import read_source

FEED = "pos_changes"
SPLIT_TIME = "20240301000000"   # batches of the incremental examples: files named before / from this time
EARLY_RUN_TIME = datetime.fromisoformat("2024-03-01T00:00:00+00:00")


def pos_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, FEED)


def before_split(batch: DataFrame, split: str = SPLIT_TIME) -> DataFrame:
    return batch.where(file_name_time("file_name") < F.lit(split))


def from_split(batch: DataFrame, split: str = SPLIT_TIME) -> DataFrame:
    t = file_name_time("file_name")
    return batch.where(t.isNull() | (t >= F.lit(split)))


def load_pos(spark: SparkSession, batch: DataFrame, table: str, run_time: datetime = DEFAULT_RUN_TIME,
             logs: str | None = None):
    logs = logs or f"{table}_logs"
    return ingest_batch(spark, feed(FEED), batch, table, run_time,
                        duplicate_log=f"{logs}/duplicates", delete_log=f"{logs}/deletes",
                        report_log=f"{logs}/load_report")


def ingest_pos_upsert(spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Load every point-of-sale extract as one batch into an empty keyed table; return the table."""
    table = fresh_dir(spark, "pos", "table")
    batch = pos_batch(spark, source_dir)
    load_pos(spark, batch, table, run_time)
    return read_keyed(spark, feed(FEED), batch, table)



def ingest_pos_incremental_merge(spark: SparkSession, source_dir: str,
                                 run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Build the table from the files named before the split, then merge the later files into it.

    Only the days the later batch touches are rewritten; stored rows it does not beat keep their values,
    ``date_ingested`` included.
    """
    table = fresh_dir(spark, "pos", "table")
    batch = pos_batch(spark, source_dir)
    load_pos(spark, before_split(batch), table, EARLY_RUN_TIME)
    load_pos(spark, from_split(batch), table, run_time)
    return read_keyed(spark, feed(FEED), batch, table)


def ingest_rerun_same_batch(spark: SparkSession, source_dir: str,
                            run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Load the whole batch twice with the same run time, as after a stop before archiving.

    The second run changes nothing: the merge lets the incoming copy of each stored row win its tie
    with identical values, and the per-batch logs are replaced rather than appended.
    """
    table = fresh_dir(spark, "pos", "table")
    batch = pos_batch(spark, source_dir)
    load_pos(spark, batch, table, run_time)
    load_pos(spark, batch, table, run_time)
    return read_keyed(spark, feed(FEED), batch, table)


def duplicate_key_rows(spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Load the batch and return its duplicate-key log: every row of a record-key group (partition
    ignored, nulls equal) that holds more than one non-null request stamp."""
    table = fresh_dir(spark, "pos", "table")
    batch = pos_batch(spark, source_dir)
    load_pos(spark, batch, table, run_time)
    log_path = f"{table}_logs/duplicates"
    return spark.read.schema(batch.schema).parquet(log_path).select(*batch.columns)


def archive_replay_pos(spark: SparkSession, source_dir: str, include: str = "POSBW_PAITEM_*_202402*",
                       exclude: str | None = "*_FUL_*", archive_prefix: str = "store://landing-dev/pos/processed/",
                       run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Reload archived extracts chosen by include / exclude name globs into an empty keyed table.

    The archive is only read; the chosen file names restrict the extract rows with a semi join.
    """

    listing = read_source(spark, source_dir, "landing_files")
    chosen = archived_files(listing, archive_prefix, include, exclude).select(F.col("file_name").alias("_chosen"))
    batch = pos_batch(spark, source_dir)
    rows = batch.join(chosen, batch["file_name"] == chosen["_chosen"], "left_semi")
    table = fresh_dir(spark, "pos", "replay")
    load_pos(spark, rows, table, run_time)
    return read_keyed(spark, feed(FEED), batch, table)


def keyed_table_rewrite(spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Copy the keyed table to a new location, lineage columns first, same day partitioning."""

    table = fresh_dir(spark, "pos", "table")
    batch = pos_batch(spark, source_dir)
    load_pos(spark, batch, table, run_time)
    schema = read_keyed(spark, feed(FEED), batch, table).schema
    copy = fresh_dir(spark, "pos", "rewrite")
    rewrite_table(spark, table, copy, schema, "CALDAY")
    return read_keyed(spark, feed(FEED), batch, copy)


def table_mirror_prod_to_dev(spark: SparkSession, source_dir: str,
                             run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Replace a development copy of the keyed table with the production table, whole.

    The development copy starts as an older state of the table (the early files only) so that the
    mirror has something stale to remove.
    """

    batch = pos_batch(spark, source_dir)
    prod = fresh_dir(spark, "pos", "prod")
    dev = fresh_dir(spark, "pos", "dev")
    load_pos(spark, batch, prod, run_time)
    load_pos(spark, before_split(batch), dev, EARLY_RUN_TIME)
    schema = read_keyed(spark, feed(FEED), batch, prod).schema
    mirror_table(spark, prod, dev, schema, "CALDAY")
    return read_keyed(spark, feed(FEED), batch, dev)


def feed_quality_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract file: rows, all-null keys, null days, null ordering values, accepted rows, days, load type."""

    spec = feed(FEED)
    return quality_by_file(pos_batch(spark, source_dir), list(spec.record_key), spec.partition_by,
                           [spec.request_column, spec.sequence_column], spec.file_column)


def partition_touch_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per (file, day) pair, for write planning and partition registration."""

    return partition_touch(pos_batch(spark, source_dir), "file_name", "CALDAY")


def _filtered_with_key(spark: SparkSession, source_dir: str) -> DataFrame:

    spec = feed(FEED)
    rows = pos_batch(spark, source_dir)
    rows = filters.drop_null_keys(rows, list(spec.record_key))
    rows = filters.drop_null_partition(rows, spec.partition_by)
    rows = filters.drop_null_ordering(rows, [spec.request_column, spec.sequence_column])
    return rows.withColumn("precombine_key", precombine_key(spec.request_column, spec.sequence_column))


def late_row_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file: rows that arrive after a newer version of the same identity in an earlier file."""

    spec = feed(FEED)
    rows = _filtered_with_key(spark, source_dir)
    return late_rows(rows, [spec.partition_by, *spec.record_key], "file_name", "precombine_key", "CALDAY")


def upsert_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per touched day: identities the later batch inserts, updates or loses as late, and stored ones untouched."""

    spec = feed(FEED)
    rows = _filtered_with_key(spark, source_dir)
    t = file_name_time("file_name")
    early = t.isNotNull() & (t < F.lit(SPLIT_TIME))
    return change_summary(rows.where(early), rows.where(~early), [spec.partition_by, *spec.record_key],
                          "precombine_key", spec.partition_by)


def batch_partition_diff(spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Split the later batch's days into those the table already holds and new ones."""

    table = fresh_dir(spark, "pos", "table")
    batch = pos_batch(spark, source_dir)
    load_pos(spark, before_split(batch), table, EARLY_RUN_TIME)
    stored = read_keyed(spark, feed(FEED), batch, table)
    incoming = _filtered_with_key(spark, source_dir)
    t = file_name_time("file_name")
    incoming = incoming.where(~(t.isNotNull() & (t < F.lit(SPLIT_TIME))))
    status = partition_status(incoming, stored, "CALDAY")
    register_new_partitions(spark, status, table, stored.schema)
    return status


def register_new_partitions(spark: SparkSession, status: DataFrame, table: str, schema) -> list:
    """Register the batch's new days in the catalog entry of the table; existing days are left alone."""

    name = f"pos_changes_{uuid.uuid4().hex[:12]}"
    catalog.ensure_table(spark, name, table, schema, ["CALDAY"])
    spark.catalog.recoverPartitions(name)
    new = [r[0] for r in status.where("status = 'new'").collect()]
    catalog.register_partitions(spark, name, [{"CALDAY": v} for v in new])
    return new


def approx_distinct_keys_per_day(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sale-line keys per day (HyperLogLog++), with exact row counts."""

    spec = feed(FEED)
    rows = filters.drop_null_partition(filters.drop_null_keys(pos_batch(spark, source_dir), list(spec.record_key)),
                                       spec.partition_by)
    return approx_keys_per_partition(rows, list(spec.record_key), spec.partition_by, rsd)


def batch_preview(spark: SparkSession, source_dir: str, n: int = 2) -> DataFrame:
    """The first ``n`` rows of the batch in key order, then every other column, nulls first."""

    spec = feed(FEED)
    return preview(pos_batch(spark, source_dir), list(spec.record_key), n)


# ---------------------------------------------------------------------------------------------
# SQL statements of the results (DuckDB, source tables registered as views under their names).
# ---------------------------------------------------------------------------------------------
POS_KEY_SQL = "HPATXTIME, HPLANT, HPAWID, HPATNR, HMATERIAL, SALES_UNIT, HEANUPC, HSSINLFL, HITMRET"
POS_FILTER_SQL = (
    "NOT (HPATXTIME IS NULL AND HPLANT IS NULL AND HPAWID IS NULL AND HPATNR IS NULL AND HMATERIAL IS NULL "
    "AND SALES_UNIT IS NULL AND HEANUPC IS NULL AND HSSINLFL IS NULL AND HITMRET IS NULL) "
    "AND CALDAY IS NOT NULL AND DI_REQTSN IS NOT NULL AND DI_SEQ_NR IS NOT NULL"
)
POS_ROW_SQL = (
    "substr(DI_REQTSN, 1, 14) || printf('%010d', DI_SEQ_NR) AS precombine_key, file_name AS fileName, "
    "{run} AS date_ingested, * EXCLUDE (file_name)"
)

LATEST_POS_ROWS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY CALDAY, {POS_KEY_SQL}
                               ORDER BY precombine_key DESC, fileName DESC) AS rn
  FROM (SELECT {POS_ROW_SQL.format(run="TIMESTAMP '2024-04-01 00:00:00'")} FROM pos_changes WHERE {POS_FILTER_SQL})
) WHERE rn = 1
"""

POS_FILE_TIME_SQL = "regexp_extract(file_name, '_(\\d{14})(_|\\.|$)', 1)"

INCREMENTAL_POS_MERGE_SQL = f"""
WITH early AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY CALDAY, {POS_KEY_SQL} ORDER BY precombine_key DESC, fileName DESC) AS rn
    FROM (SELECT {POS_ROW_SQL.format(run="TIMESTAMP '2024-03-01 00:00:00'")} FROM pos_changes
          WHERE {POS_FILTER_SQL} AND {POS_FILE_TIME_SQL} <> '' AND {POS_FILE_TIME_SQL} < '20240301000000')
  ) WHERE rn = 1
), late AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY CALDAY, {POS_KEY_SQL} ORDER BY precombine_key DESC, fileName DESC) AS rn
    FROM (SELECT {POS_ROW_SQL.format(run="TIMESTAMP '2024-04-01 00:00:00'")} FROM pos_changes
          WHERE {POS_FILTER_SQL} AND NOT ({POS_FILE_TIME_SQL} <> '' AND {POS_FILE_TIME_SQL} < '20240301000000'))
  ) WHERE rn = 1
), both_sides AS (
  SELECT *, 0 AS incoming FROM early UNION ALL SELECT *, 1 AS incoming FROM late
)
SELECT * EXCLUDE (rn, incoming) FROM (
  SELECT *, row_number() OVER (PARTITION BY CALDAY, {POS_KEY_SQL}
                               ORDER BY precombine_key DESC, incoming DESC) AS rn
  FROM both_sides
) WHERE rn = 1
"""

DUPLICATE_POS_ROWS_SQL = f"""
WITH g AS (
  SELECT {POS_KEY_SQL}, count(DI_REQTSN) AS stamps FROM pos_changes GROUP BY ALL
)
SELECT p.* FROM pos_changes p SEMI JOIN g
  ON p.HPATXTIME IS NOT DISTINCT FROM g.HPATXTIME AND p.HPLANT IS NOT DISTINCT FROM g.HPLANT
 AND p.HPAWID IS NOT DISTINCT FROM g.HPAWID AND p.HPATNR IS NOT DISTINCT FROM g.HPATNR
 AND p.HMATERIAL IS NOT DISTINCT FROM g.HMATERIAL AND p.SALES_UNIT IS NOT DISTINCT FROM g.SALES_UNIT
 AND p.HEANUPC IS NOT DISTINCT FROM g.HEANUPC AND p.HSSINLFL IS NOT DISTINCT FROM g.HSSINLFL
 AND p.HITMRET IS NOT DISTINCT FROM g.HITMRET AND g.stamps > 1
"""

FEED_QUALITY_SQL = """
SELECT file_name,
       count(*) AS rows,
       count(*) FILTER (WHERE HPATXTIME IS NULL AND HPLANT IS NULL AND HPAWID IS NULL AND HPATNR IS NULL
                          AND HMATERIAL IS NULL AND SALES_UNIT IS NULL AND HEANUPC IS NULL AND HSSINLFL IS NULL
                          AND HITMRET IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE CALDAY IS NULL) AS null_partition_rows,
       count(*) FILTER (WHERE DI_REQTSN IS NULL OR DI_SEQ_NR IS NULL) AS null_ordering_rows,
       count(*) FILTER (WHERE NOT (HPATXTIME IS NULL AND HPLANT IS NULL AND HPAWID IS NULL AND HPATNR IS NULL
                          AND HMATERIAL IS NULL AND SALES_UNIT IS NULL AND HEANUPC IS NULL AND HSSINLFL IS NULL
                          AND HITMRET IS NULL) AND CALDAY IS NOT NULL AND DI_REQTSN IS NOT NULL
                          AND DI_SEQ_NR IS NOT NULL) AS accepted_rows,
       count(DISTINCT CALDAY) AS days,
       CASE WHEN len(string_split(file_name, '_')) >= 3 THEN string_split(file_name, '_')[3] END AS load_type
FROM pos_changes GROUP BY file_name
"""

PARTITION_TOUCH_SQL = """
SELECT file_name, CALDAY AS calday, count(*) AS rows FROM pos_changes WHERE CALDAY IS NOT NULL GROUP BY ALL
"""

LATE_POS_ROWS_SQL = f"""
WITH r AS (
  SELECT *, substr(DI_REQTSN, 1, 14) || printf('%010d', DI_SEQ_NR) AS pk, {POS_FILE_TIME_SQL} AS ft
  FROM pos_changes WHERE {POS_FILTER_SQL}
), f AS (
  SELECT CALDAY, {POS_KEY_SQL}, ft, file_name, max(pk) AS mpk FROM r GROUP BY ALL
), p AS (
  SELECT *, max(mpk) OVER (PARTITION BY CALDAY, {POS_KEY_SQL} ORDER BY ft, file_name
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM f
)
SELECT r.file_name, count(*) AS late_rows, min(r.CALDAY) AS oldest_day
FROM r JOIN p ON r.file_name = p.file_name AND r.CALDAY = p.CALDAY
 AND r.HPATXTIME IS NOT DISTINCT FROM p.HPATXTIME AND r.HPLANT IS NOT DISTINCT FROM p.HPLANT
 AND r.HPAWID IS NOT DISTINCT FROM p.HPAWID AND r.HPATNR IS NOT DISTINCT FROM p.HPATNR
 AND r.HMATERIAL IS NOT DISTINCT FROM p.HMATERIAL AND r.SALES_UNIT IS NOT DISTINCT FROM p.SALES_UNIT
 AND r.HEANUPC IS NOT DISTINCT FROM p.HEANUPC AND r.HSSINLFL IS NOT DISTINCT FROM p.HSSINLFL
 AND r.HITMRET IS NOT DISTINCT FROM p.HITMRET
WHERE r.pk < p.prior
GROUP BY r.file_name
"""

UPSERT_CHANGE_SUMMARY_SQL = f"""
WITH r AS (
  SELECT *, substr(DI_REQTSN, 1, 14) || printf('%010d', DI_SEQ_NR) AS pk,
         ({POS_FILE_TIME_SQL} <> '' AND {POS_FILE_TIME_SQL} < '20240301000000') AS early
  FROM pos_changes WHERE {POS_FILTER_SQL}
), s AS (
  SELECT CALDAY, {POS_KEY_SQL}, max(pk) AS spk FROM r WHERE early GROUP BY ALL
), b AS (
  SELECT CALDAY, {POS_KEY_SQL}, max(pk) AS bpk FROM r WHERE NOT early GROUP BY ALL
), j AS (
  SELECT coalesce(b.CALDAY, s.CALDAY) AS calday, b.bpk, s.spk
  FROM b FULL OUTER JOIN s ON b.CALDAY = s.CALDAY
   AND b.HPATXTIME IS NOT DISTINCT FROM s.HPATXTIME AND b.HPLANT IS NOT DISTINCT FROM s.HPLANT
   AND b.HPAWID IS NOT DISTINCT FROM s.HPAWID AND b.HPATNR IS NOT DISTINCT FROM s.HPATNR
   AND b.HMATERIAL IS NOT DISTINCT FROM s.HMATERIAL AND b.SALES_UNIT IS NOT DISTINCT FROM s.SALES_UNIT
   AND b.HEANUPC IS NOT DISTINCT FROM s.HEANUPC AND b.HSSINLFL IS NOT DISTINCT FROM s.HSSINLFL
   AND b.HITMRET IS NOT DISTINCT FROM s.HITMRET
)
SELECT calday,
       count(*) FILTER (WHERE bpk IS NOT NULL AND spk IS NULL) AS inserted,
       count(*) FILTER (WHERE bpk IS NOT NULL AND spk IS NOT NULL AND bpk >= spk) AS updated,
       count(*) FILTER (WHERE bpk IS NOT NULL AND spk IS NOT NULL AND bpk < spk) AS ignored_late,
       count(*) FILTER (WHERE bpk IS NULL) AS untouched
FROM j WHERE calday IN (SELECT CALDAY FROM b)
GROUP BY calday
"""

BATCH_PARTITION_DIFF_SQL = f"""
WITH r AS (
  SELECT CALDAY, ({POS_FILE_TIME_SQL} <> '' AND {POS_FILE_TIME_SQL} < '20240301000000') AS early
  FROM pos_changes WHERE {POS_FILTER_SQL}
)
SELECT DISTINCT CALDAY AS calday,
       CASE WHEN CALDAY IN (SELECT CALDAY FROM r WHERE early) THEN 'existing' ELSE 'new' END AS status
FROM r WHERE NOT early
"""

BATCH_PREVIEW_SQL = """
SELECT * FROM pos_changes
ORDER BY HPATXTIME NULLS FIRST, HPLANT NULLS FIRST, HPAWID NULLS FIRST, HPATNR NULLS FIRST,
         HMATERIAL NULLS FIRST, SALES_UNIT NULLS FIRST, HEANUPC NULLS FIRST, HSSINLFL NULLS FIRST,
         HITMRET NULLS FIRST, DI_REQTSN NULLS FIRST, DI_SEQ_NR NULLS FIRST, CALDAY NULLS FIRST,
         HPAPSTP NULLS FIRST, HCRMSHCRD NULLS FIRST, HCRMEMBER NULLS FIRST, HCRMSHID NULLS FIRST,
         HPASALHR NULLS FIRST, HSSPFL NULLS FIRST, HPANCSWYN NULLS FIRST, HTXRET NULLS FIRST,
         LOC_CURRCY NULLS FIRST, BASE_UOM NULLS FIRST, HPASQYBU NULLS FIRST, HPASQYSU NULLS FIRST,
         HPALITCNT NULLS FIRST, HPASATLC NULLS FIRST, HPACIDELC NULLS FIRST, HPATIDILC NULLS FIRST,
         HPAITTALC NULLS FIRST, file_name NULLS FIRST
LIMIT 2
"""

ARCHIVE_REPLAY_SQL = f"""
WITH chosen AS (
  SELECT regexp_extract(path, '([^/]*)$', 1) AS name FROM landing_files
  WHERE starts_with(path, 'store://landing-dev/pos/processed/')
    AND regexp_full_match(regexp_extract(path, '([^/]*)$', 1), 'POSBW_PAITEM_.*_202402.*')
    AND NOT regexp_full_match(regexp_extract(path, '([^/]*)$', 1), '.*_FUL_.*')
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY CALDAY, {POS_KEY_SQL} ORDER BY precombine_key DESC, fileName DESC) AS rn
  FROM (SELECT {POS_ROW_SQL.format(run="TIMESTAMP '2024-04-01 00:00:00'")} FROM pos_changes
        WHERE {POS_FILTER_SQL} AND file_name IN (SELECT name FROM chosen))
) WHERE rn = 1
"""
