"""Change-ingest jobs for the target-group, cost-of-sales, claim-item and picking-session feeds, and the
entry point that loads every declared feed and reports per dataset.

Each feed is a spec in ``quayside/datasets/feeds.json``; the jobs only choose the source table, the
target location and the run time.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quayside.datasets import feed, feeds
from quayside.functions.columns import DATE_INGESTED, file_name_time
from quayside.operators import quality, sinks
from quayside.plans.change_ingest import (
    DEFAULT_RUN_TIME,
    accepted_rows,
    ingest_batch,
    keyed_table_schema,
    prepare,
    read_keyed,
    resolve,
)
from quayside.plans.availability import HEADERS_SQL, _typed_select, load_availability
from quayside.session import fresh_dir
from quayside.streaming.ingest import arrival_order
from quayside.sources.landing import read_source
from quayside.sources.tables import read_table

log = logging.getLogger("quayside.feeds")


def load_feed(spark: SparkSession, name: str, batch: DataFrame, table: str,
              run_time: datetime = DEFAULT_RUN_TIME, batch_id: str | None = None):
    return ingest_batch(spark, feed(name), batch, table, run_time,
                        delete_log=f"{table}_logs/deletes", duplicate_log=f"{table}_logs/duplicates",
                        report_log=f"{table}_logs/load_report", batch_id=batch_id)


def _load_and_read(spark: SparkSession, source_dir: str, name: str, run_time: datetime) -> DataFrame:
    table = fresh_dir(spark, name, "table")
    batch = read_source(spark, source_dir, name)
    load_feed(spark, name, batch, table, run_time)
    return read_keyed(spark, feed(name), batch, table)


def ingest_target_group_deletes(spark: SparkSession, source_dir: str,
                                run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Newest version per member wins; a winning tombstone deletes it; tombstones go to the delete log."""
    return _load_and_read(spark, source_dir, "target_group_changes", run_time)


def ingest_cos_partition_overwrite(spark: SparkSession, source_dir: str,
                                   run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Replace the cost-of-sales days present in the batch; the payment-flag key is added as 0."""
    return _load_and_read(spark, source_dir, "cos_changes", run_time)


def ingest_claim_items_by_year(spark: SparkSession, source_dir: str,
                               run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Claim items keyed per year partition taken from each row's extract day."""
    return _load_and_read(spark, source_dir, "claim_items", run_time)


def ingest_picking_dedup_overwrite(spark: SparkSession, source_dir: str,
                                   run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Newest row per picking-session key, replacing the start days the batch touches."""
    return _load_and_read(spark, source_dir, "picking_sessions", run_time)


def delete_log_schema(spark: SparkSession, source_dir: str) -> StructType:
    spec = feed("target_group_changes")
    schema = keyed_table_schema(spec, read_source(spark, source_dir, "target_group_changes"))
    fields = [f for f in schema.fields if f.name != DATE_INGESTED]
    return StructType(fields + [StructField(DATE_INGESTED, StringType()), StructField("batch_id", StringType())])


def delete_log_rows(spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Load the target-group batch and return its delete log: every filtered tombstone row, stamped
    with the ingest day, whether or not it won the merge."""
    name = "target_group_changes"
    table = fresh_dir(spark, name, "table")
    batch = read_source(spark, source_dir, name)
    load_feed(spark, name, batch, table, run_time)
    schema = delete_log_schema(spark, source_dir)
    logged = spark.read.schema(schema).parquet(f"{table}_logs/deletes")
    order = ["precombine_key", "fileName", DATE_INGESTED] + [
        c for c in schema.fieldNames() if c not in ("precombine_key", "fileName", DATE_INGESTED, "batch_id")]
    return logged.select(*order)


def cos_overwrite_file_by_file(spark: SparkSession, source_dir: str,
                               run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Apply cost-of-sales files in arrival order, each replacing the days it contains.

    Applying files one after another leaves, for every day, exactly the rows of the last file (by the
    time in its name, then name) that contains the day; ``ingest_batch`` with ``files_in_order`` computes
    that final state in one pass (the last file per day is an aggregate, a semi join keeps its rows)
    followed by one partition replacement. No per-file loop runs on the driver.
    """
    name = "cos_changes"
    batch = read_source(spark, source_dir, name)
    table = fresh_dir(spark, name, "table")
    ingest_batch(spark, feed(name), batch, table, run_time, file_order=arrival_order(), files_in_order=True)
    return read_keyed(spark, feed(name), batch, table)


# The feeds loaded by the all-feeds entry point, in run order, with how each batch is sourced.
ALL_FEEDS = ("pos_changes", "availability_lines", "target_group_changes", "cos_changes", "claim_items",
             "picking_sessions")


def ingest_all_feeds_report(spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME,
                            parallel: int = 3, tables: str | None = None) -> DataFrame:
    """Run change ingest for every declared feed and return one load-report row per dataset.

    Each feed is loaded into a table of its name below ``tables``, by default a new folder.

    Feeds are independent, so up to ``parallel`` of them run at once (Spark schedules the concurrent
    jobs on the same executors). A failing dataset raises, failing the whole run.
    """
    from concurrent.futures import ThreadPoolExecutor


    missing = [n for n in ALL_FEEDS if n not in feeds()]
    if missing:
        raise KeyError(f"no spec for {missing}")

    root = tables or fresh_dir(spark, "feeds")

    def run(name: str):
        table = f"{root}/{name}"
        if name == "availability_lines":
            result = load_availability(spark, read_source(spark, source_dir, name), table, run_time)
        else:
            result = load_feed(spark, name, read_source(spark, source_dir, name), table, run_time)
        log.info("%s: %s", name, result.counters)
        return name, result.counters

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        reports = list(pool.map(run, ALL_FEEDS))
    return quality.report_frame(spark, reports)


# ---------------------------------------------------------------------------------------------
# SQL statements of the results (DuckDB, source tables registered as views under their names).
# ---------------------------------------------------------------------------------------------
def _not_all_null(cols: list[str]) -> str:
    return "NOT (" + " AND ".join(f"{c} IS NULL" for c in cols) + ")"


def latest_sql(source: str, keys: list[str], partition: str, tombstone: str | None = None,
               dedup: bool = True, keep_deletes: bool = False) -> str:
    rows = (f"SELECT substr(DI_REQTSN, 1, 14) || printf('%010d', DI_SEQ_NR) AS precombine_key, "
            f"file_name AS fileName, TIMESTAMP '2024-04-01 00:00:00' AS date_ingested, * EXCLUDE (file_name) "
            f"FROM ({source}) WHERE {_not_all_null(keys)} AND {partition} IS NOT NULL "
            f"AND DI_REQTSN IS NOT NULL AND DI_SEQ_NR IS NOT NULL")
    if not dedup:
        return rows
    ident = ", ".join([partition, *keys])
    where = "rn = 1" + (f" AND {tombstone} IS DISTINCT FROM 'true'" if tombstone and not keep_deletes else "")
    tie = f", coalesce({tombstone} = 'true', false) DESC" if tombstone else ""
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {ident} "
            f"ORDER BY precombine_key DESC, fileName DESC{tie}) AS rn FROM ({rows})) WHERE {where}")


TG_KEYS = ["HVALIDTO", "HCRMPTGGD", "FISCPER3"]
COS_SOURCE = "SELECT *, CAST(0 AS INTEGER) AS HPYEQFLG FROM cos_changes"
CLAIMS_SOURCE = ("SELECT *, CASE WHEN regexp_full_match(CAST(DI_EXTR_DATE AS VARCHAR), '[0-9]{8}') "
                 "THEN substr(CAST(DI_EXTR_DATE AS VARCHAR), 1, 4) END AS DI_EXTR_YYYY FROM claim_items")

LATEST_TARGET_GROUP_SQL = latest_sql("SELECT * FROM target_group_changes", TG_KEYS, "HVALIDFRM",
                                      tombstone="_hoodie_is_deleted")
COS_ROWS_SQL = latest_sql(COS_SOURCE, ["HPLANT", "HMATERIAL", "CALDAY", "SALES_UNIT", "HOPENPER", "HSTORNO",
                                        "HPYEQFLG"], "CALDAY", dedup=False)
LATEST_CLAIM_ITEMS_SQL = latest_sql(CLAIMS_SOURCE, ["MANDT", "DCRC_ID", "DCRC_POSNR"], "DI_EXTR_YYYY")
LATEST_PICKING_SQL = latest_sql("SELECT * FROM picking_sessions", ["ID", "order_id", "picker_user_uid"],
                                 "start_time_date")

DELETE_LOG_SQL = f"""
SELECT precombine_key, fileName, '2024-04-01' AS date_ingested, * EXCLUDE (precombine_key, fileName, date_ingested)
FROM ({latest_sql("SELECT * FROM target_group_changes", TG_KEYS, "HVALIDFRM", dedup=False)})
WHERE _hoodie_is_deleted = 'true'
"""

COS_FILE_BY_FILE_SQL = f"""
WITH r AS ({COS_ROWS_SQL}),
f AS (SELECT CALDAY, arg_max(fileName, struct_pack(t := coalesce(regexp_extract(fileName, '_(\\d{{14}})(_|\\.|$)', 1), ''),
                                                  n := fileName)) AS last_file
      FROM r GROUP BY CALDAY)
SELECT r.* FROM r JOIN f ON r.CALDAY = f.CALDAY AND r.fileName = f.last_file
"""


def _report_sql(name: str, source: str, keys: list[str], partition: str) -> str:
    nk = " AND ".join(f"{k} IS NULL" for k in keys)
    key_list = ", ".join(keys)
    return f"""
SELECT '{name}' AS dataset,
  CAST(count(*) AS BIGINT) AS rows_read,
  CAST(count(*) FILTER (WHERE NOT ({nk})) AS BIGINT) AS key_rows,
  CAST(count(*) FILTER (WHERE {nk}) AS BIGINT) AS null_key_rows,
  CAST(count(*) FILTER (WHERE {partition} IS NULL) AS BIGINT) AS null_partition_rows,
  CAST(count(*) FILTER (WHERE stamps > 1) AS BIGINT) AS duplicate_key_rows,
  CAST(count(*) FILTER (WHERE NOT ({nk}) AND {partition} IS NOT NULL) AS BIGINT) AS rows_remaining,
  CAST(count(*) FILTER (WHERE NOT ({nk}) AND {partition} IS NOT NULL AND DI_REQTSN IS NOT NULL
                          AND DI_SEQ_NR IS NOT NULL) AS BIGINT) AS rows_accepted,
  CAST(count(DISTINCT file_name) FILTER (WHERE NOT ({nk}) AND {partition} IS NOT NULL AND DI_REQTSN IS NOT NULL
                          AND DI_SEQ_NR IS NOT NULL) AS BIGINT) AS files_read
FROM (SELECT *, count(DI_REQTSN) OVER (PARTITION BY {key_list}) AS stamps FROM ({source}))
"""


def _all_feeds_report_sql() -> str:

    availability = f"""
SELECT regexp_extract(file_path, '([^/]*)$', 1) AS file_name, * EXCLUDE (file_path) FROM (
  SELECT file_path, {_typed_select()}
  FROM (SELECT file_path, string_split(line, '|') AS f FROM availability_lines
        WHERE line_number > 1 AND file_path IN (
          SELECT file_path FROM ({HEADERS_SQL}) WHERE len(string_split(header, '|')) IN (29, 31, 33))))
"""
    pos_keys = ["HPATXTIME", "HPLANT", "HPAWID", "HPATNR", "HMATERIAL", "SALES_UNIT", "HEANUPC", "HSSINLFL", "HITMRET"]
    parts = [
        _report_sql("pos_changes", "SELECT * FROM pos_changes", pos_keys, "CALDAY"),
        _report_sql("availability_lines", availability, ["HPLANT", "HMATERIAL"], "CALDAY"),
        _report_sql("target_group_changes", "SELECT * FROM target_group_changes", TG_KEYS, "HVALIDFRM"),
        _report_sql("cos_changes", COS_SOURCE, ["HPLANT", "HMATERIAL", "CALDAY", "SALES_UNIT", "HOPENPER",
                                                "HSTORNO", "HPYEQFLG"], "CALDAY"),
        _report_sql("claim_items", CLAIMS_SOURCE, ["MANDT", "DCRC_ID", "DCRC_POSNR"], "DI_EXTR_YYYY"),
        _report_sql("picking_sessions", "SELECT * FROM picking_sessions", ["ID", "order_id", "picker_user_uid"],
                    "start_time_date"),
    ]
    return "\nUNION ALL\n".join(parts)


ALL_FEEDS_REPORT_SQL = _all_feeds_report_sql()
