"""Daily snapshots: copy a whole table (a keyed table, a catalog table or a folder of delimited extracts)
into one dated partition, optionally sub-partitioned, replacing that day if it exists.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.datasets import feed
from quayside.functions.columns import snapshot_day, upper_names
from quayside.operators import catalog, sinks
from quayside.operators.schema import by_header_names
from quayside.plans.availability import HEADERS_SQL
from quayside.plans.change_ingest import DEFAULT_RUN_TIME, read_keyed
from quayside.plans.feeds import LATEST_CLAIM_ITEMS_SQL, load_feed
from quayside.plans.master_data import master_load
from quayside.session import fresh_dir
from quayside.sources.landing import read_source
from quayside.sources.tables import read_catalog_table, read_table

DAY_COLUMN = "CALDAY"
DEFAULT_DAY = "20240331"


def snapshot_frame(source: DataFrame, day: str, sub_partition: str | None = None,
                   day_column: str = DAY_COLUMN, keep_names: bool = False) -> DataFrame:
    """Upper-case the names, unless they are to be kept; stamp the day (replacing a same-named column in place), sub-partition last.

    An unknown sub-partition column fails here, before anything is written.
    """
    df = source if keep_names else upper_names(source)
    sub = sub_partition if keep_names or not sub_partition else sub_partition.upper()
    if sub and sub not in df.columns:
        raise ValueError(f"sub-partition column {sub_partition!r} is not in the source")
    if day_column in df.columns:
        df = df.withColumn(day_column, F.lit(day).cast("string"))
    else:
        df = df.select(*df.columns, F.lit(day).cast("string").alias(day_column))
    if sub:
        df = df.select(*[c for c in df.columns if c != sub], sub)
    return df


def daily_snapshot(spark: SparkSession, source: DataFrame, target: str, day: str | None = None,
                   sub_partition: str | None = None, previous_day: bool = False,
                   table_name: str | None = None, day_column: str = DAY_COLUMN, keep_names: bool = False) -> StructType:
    """Replace the snapshot day in ``target`` with the whole of ``source``; other days stay as they are.

    Returns the snapshot table's schema. With a catalog name, the day and its sub-partitions are
    registered.
    """
    day = snapshot_day(day, previous_day)
    frame = snapshot_frame(source, day, sub_partition, day_column, keep_names)
    sub = sub_partition if keep_names or not sub_partition else sub_partition.upper()
    sinks.replace_partition(frame, target, {day_column: day}, sub)
    if table_name:
        parts = [day_column] + ([sub] if sub else [])
        catalog.ensure_table(spark, table_name, target, frame.schema, parts)
        if sub:
            subs = [r[0] for r in frame.select(sub).distinct().collect()]
            specs = [{day_column: day, sub: s} for s in subs]
        else:
            specs = [{day_column: day}]
        catalog.register_partitions(spark, table_name, specs)
    return frame.schema


def nightly_master_refresh(spark: SparkSession, source: str, master: str, snapshot: str, folder: str, target: StructType,
                           day: str) -> DataFrame:
    """Load a master table from its source and copy it into the day's partition of a snapshot, all catalog tables by name.

    Master and snapshot live below ``folder`` and are created if need be. A load that fails leaves both as they were.
    """
    if master_load(spark, read_catalog_table(spark, source), f"{folder}/master", target, table_name=master):
        daily_snapshot(spark, read_catalog_table(spark, master), f"{folder}/snapshot", day, table_name=snapshot, keep_names=True)
        spark.catalog.refreshTable(snapshot)
    return read_catalog_table(spark, snapshot)


def _catalog_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def daily_snapshot_segments(spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY,
                            sub_partition: str = "region") -> DataFrame:
    """Snapshot the member-segments table into one day, sub-partitioned by region."""
    source = read_source(spark, source_dir, "member_segments")
    target = fresh_dir(spark, "segments", "snapshot")
    schema = daily_snapshot(spark, source, target, day, sub_partition, table_name=_catalog_name("segments_snapshot"))
    return read_table(spark, target, schema)


def daily_snapshot_rerun_same_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three snapshot runs into one target: an early partial day, a later day, then the first day
    again in full. The re-run replaces that day whole; the other day keeps its files."""
    source = read_source(spark, source_dir, "member_segments")
    target = fresh_dir(spark, "segments", "snapshot")
    name = _catalog_name("segments_snapshot")
    daily_snapshot(spark, source.where(F.col("interval_ending") <= 20240317), target, "20240330", "region",
                   table_name=name)
    daily_snapshot(spark, source, target, "20240331", "region", table_name=name)
    schema = daily_snapshot(spark, source, target, "20240330", "region", table_name=name)
    return read_table(spark, target, schema)


def daily_snapshot_claims_current(spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY,
                                  run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Snapshot the current rows of the keyed claim-items table, sub-partitioned by extract year."""
    name = "claim_items"
    table = fresh_dir(spark, name, "table")
    batch = read_source(spark, source_dir, name)
    load_feed(spark, name, batch, table, run_time)
    current = read_keyed(spark, feed(name), batch, table)
    target = fresh_dir(spark, name, "snapshot")
    schema = daily_snapshot(spark, current, target, day, "DI_EXTR_YYYY", table_name=_catalog_name("claims_snapshot"))
    return read_table(spark, target, schema)


def daily_snapshot_csv_folder(spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Snapshot a folder of delimited availability extracts, read by each file's own header, as text."""
    lines = read_source(spark, source_dir, "availability_lines")
    names = feed("availability_lines").schema.fieldNames()
    rows = by_header_names(lines, names, empty_as="").select(*names)
    target = fresh_dir(spark, "availability", "snapshot")
    schema = daily_snapshot(spark, rows, target, day, None, table_name=_catalog_name("availability_snapshot"))
    return read_table(spark, target, schema)


# ---------------------------------------------------------------------------------------------
# SQL statements of the results (DuckDB, source tables registered as views under their names).
# ---------------------------------------------------------------------------------------------
SEGMENTS_SNAPSHOT_SQL = """
SELECT hcrmember AS HCRMEMBER, engage_macro_segment AS ENGAGE_MACRO_SEGMENT,
       engage_micro_segment AS ENGAGE_MICRO_SEGMENT, ls_segment AS LS_SEGMENT, interval_ending AS INTERVAL_ENDING,
       '20240331' AS CALDAY, region AS REGION
FROM member_segments
"""

SEGMENTS_SNAPSHOT_RERUN_SQL = """
SELECT hcrmember AS HCRMEMBER, engage_macro_segment AS ENGAGE_MACRO_SEGMENT,
       engage_micro_segment AS ENGAGE_MICRO_SEGMENT, ls_segment AS LS_SEGMENT, interval_ending AS INTERVAL_ENDING,
       d.day AS CALDAY, region AS REGION
FROM member_segments, (VALUES ('20240330'), ('20240331')) d(day)
"""


def _claims_snapshot_sql() -> str:
    cols = feed("claim_items").schema.fieldNames()
    body = ", ".join(f"{c} AS {c.upper()}" for c in cols)
    return f"""
SELECT precombine_key AS PRECOMBINE_KEY, fileName AS FILENAME, date_ingested AS DATE_INGESTED, {body},
       '20240331' AS CALDAY, DI_EXTR_YYYY
FROM ({LATEST_CLAIM_ITEMS_SQL})
"""


CLAIMS_SNAPSHOT_SQL = _claims_snapshot_sql()


def _csv_folder_snapshot_sql() -> str:
    names = feed("availability_lines").schema.fieldNames()
    cols = []
    for n in names:
        if n == DAY_COLUMN:
            cols.append(f"'20240331' AS {n}")
            continue
        pos = f"list_position(hf, '{n}')"
        field = f"f[{pos}]"
        cols.append(f"CASE WHEN {pos} > 0 THEN (CASE WHEN len({field}) >= 2 AND starts_with({field}, '\"') "
                    f"AND ends_with({field}, '\"') THEN {field}[2:len({field}) - 1] ELSE {field} END) END AS {n}")
    return f"""
WITH h AS (SELECT file_path, string_split(header, '|') AS hf FROM ({HEADERS_SQL})),
d AS (SELECT file_path, string_split(line, '|') AS f FROM availability_lines WHERE line_number > 1)
SELECT {', '.join(cols)} FROM d JOIN h USING (file_path)
"""


CSV_FOLDER_SNAPSHOT_SQL = _csv_folder_snapshot_sql()
