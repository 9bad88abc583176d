"""What happened to stored rows: changes for a follower, a faulty file's withdrawal, and periods from weekly copies."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.datasets import feed
from quayside.functions.columns import DATE_INGESTED, FILE_NAME, PRECOMBINE_KEY, file_name_time
from quayside.operators import merge, sinks
from quayside.plans.change_ingest import DEFAULT_RUN_TIME, accepted_rows, keyed_table_schema, prepare, read_keyed, resolve
from quayside.plans.feeds import latest_sql, load_feed, TG_KEYS
from quayside.plans.pos import LATEST_POS_ROWS_SQL, load_pos, pos_batch
from quayside.session import fresh_dir
from quayside.sources.landing import read_source
from quayside.spec import DatasetSpec

TARGET_GROUPS = "target_group_changes"


def changes(rows: DataFrame, stored: DataFrame, identity: list[str], tombstone: str | None = None) -> DataFrame:
    """What merging accepted rows into a keyed table does to it: one row per identity that changes.

    ``change`` is insert, update or delete and ``old_precombine_key`` the stored row's; the other columns are the winning
    row's. Older rows than the stored one change nothing, nor do deletes of what isn't there.
    """
    winners = merge.merge_winners(rows, identity, None, None, tombstone).drop(merge.INCOMING)
    old = stored.select(*[F.col(name).alias(f"_{at}") for at, name in enumerate(identity)], F.col(PRECOMBINE_KEY).alias("old_precombine_key"), F.lit(True).alias("_old"))
    same = reduce(lambda a, b: a & b, [winners[name].eqNullSafe(old[f"_{at}"]) for at, name in enumerate(identity)])
    gone = merge.is_tombstone(tombstone) if tombstone else F.lit(False)
    change = F.when(F.col("_old").isNull(), F.when(~gone, "insert")).when(F.col(PRECOMBINE_KEY) >= F.col("old_precombine_key"), F.when(gone, "delete").otherwise("update"))
    return winners.join(old, same, "left").select(change.alias("change"), "old_precombine_key", *winners.columns).where("change is not null")


def target_group_change_feed(spark: SparkSession, source_dir: str, since: str = "20240301000000") -> DataFrame:
    """What the target-group files from ``since`` on (the time in their names) change in the table of all earlier ones."""
    spec, batch, table = feed(TARGET_GROUPS), read_source(spark, source_dir, TARGET_GROUPS), fresh_dir(spark, TARGET_GROUPS, "table")
    earlier = F.coalesce(file_name_time("file_name") < since, F.lit(False))
    load_feed(spark, TARGET_GROUPS, batch.where(earlier), table)
    later = prepare(batch.where(~earlier), spec)
    own = resolve(spec, later)
    return changes(accepted_rows(later, own, DEFAULT_RUN_TIME), read_keyed(spark, spec, batch, table), own.identity, own.tombstone).drop(DATE_INGESTED)


def withdraw_file(spark: SparkSession, spec: DatasetSpec, history: DataFrame, table: str, file_name: str, run_time: datetime = DEFAULT_RUN_TIME) -> list:
    """Bring a keyed table to the state that it would have without one of its files; returns the partitions rewritten.

    ``history`` holds the rows of all files ever loaded. Only partitions with a stored row of the faulty file are built
    anew, from the other files' rows; all others keep their files. Withdrawing a file again changes nothing.
    """
    hit = read_keyed(spark, spec, history, table).where(F.col(FILE_NAME) == file_name)
    touched = [row[0] for row in hit.select(spec.partition_by).distinct().collect()]
    if not touched:
        return []
    others = prepare(history.where((F.col(spec.file_column) != file_name) & F.col(spec.partition_by).isin(touched)), spec)
    own = resolve(spec, others)
    rows = accepted_rows(others, own, run_time)
    left = {row[0] for row in rows.select(own.partition).distinct().collect()}
    sinks.overwrite_partitions(merge.upsert(rows, own.identity, tombstone=own.tombstone), table, own.partition)
    plain = StructType([field for field in keyed_table_schema(spec, history).fields if field.name != own.partition])
    sinks.clear_partitions(spark, table, own.partition, [value for value in touched if value not in left], plain)
    return touched


def withdraw_faulty_extract(spark: SparkSession, source_dir: str, file_name: str | None = None, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The point-of-sale table after one of its files, by default the latest, has been withdrawn."""
    batch, table = pos_batch(spark, source_dir), fresh_dir(spark, "pos", "withdrawn")
    load_pos(spark, batch, table, run_time)
    latest = F.max(F.struct(file_name_time("file_name").alias("time"), "file_name"))
    withdraw_file(spark, feed("pos_changes"), batch, table, file_name or batch.agg(latest.alias("latest")).first().latest.file_name, run_time)
    return read_keyed(spark, feed("pos_changes"), batch, table)


def segment_periods(copies: DataFrame, key: str, segment: str, week: str) -> DataFrame:
    """Weekly copies as periods: one row per key, segment and longest run of the key's successive weeks that hold it.

    Weeks without a row of the key end no period. A null segment is one of its own; repeated rows count once.
    """
    weeks = copies.select(key, segment, week).distinct()
    own = Window.partitionBy(key).orderBy(week)
    placed = weeks.select("*", F.dense_rank().over(own).alias("place"), F.max(week).over(Window.partitionBy(key)).alias("last"))
    run = F.col("place") - F.row_number().over(Window.partitionBy(key, segment).orderBy(week))
    return placed.withColumn("run", run).groupBy(key, segment, "run").agg(
        F.min(week).alias("valid_from"), F.max(week).alias("valid_to"), F.count(F.lit(1)).alias("weeks"),
        (F.max(week) == F.max("last")).alias("is_current")).drop("run")


def member_segment_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each member entered and left an engagement segment."""
    return segment_periods(read_source(spark, source_dir, "member_segments"), "hcrmember", "engage_macro_segment", "interval_ending")


# ---------------------------------------------------------------------------------------------
# SQL statements of the results (DuckDB, source tables registered as views under their names).
# ---------------------------------------------------------------------------------------------
_TIME = r"coalesce(regexp_extract(file_name, '_(\d{14})(_|\.|$)', 1), '')"
_SAME = " AND ".join(f"w.{name} IS NOT DISTINCT FROM s.{name}" for name in ["HVALIDFRM", *TG_KEYS])

TARGET_GROUP_CHANGES_SQL = f"""
SELECT CASE WHEN w._hoodie_is_deleted = 'true' THEN 'delete' WHEN s.fileName IS NULL THEN 'insert' ELSE 'update' END AS change,
       s.precombine_key AS old_precombine_key, w.* EXCLUDE (date_ingested)
FROM ({latest_sql(f"SELECT * FROM target_group_changes WHERE {_TIME} >= '20240301000000'", TG_KEYS, "HVALIDFRM", tombstone="_hoodie_is_deleted", keep_deletes=True)}) w
LEFT JOIN ({latest_sql(f"SELECT * FROM target_group_changes WHERE {_TIME} < '20240301000000'", TG_KEYS, "HVALIDFRM", tombstone="_hoodie_is_deleted")}) s
  ON {_SAME}
WHERE CASE WHEN s.fileName IS NULL THEN w._hoodie_is_deleted IS DISTINCT FROM 'true' ELSE w.precombine_key >= s.precombine_key END
"""

WITHDRAWN_POS_SQL = LATEST_POS_ROWS_SQL.replace(
    "FROM pos_changes", f"FROM (SELECT * FROM pos_changes WHERE file_name <> (SELECT max(({_TIME}, file_name))[2] FROM pos_changes))")

SEGMENT_PERIODS_SQL = """
WITH weeks AS (SELECT DISTINCT hcrmember, engage_macro_segment, interval_ending FROM member_segments),
placed AS (SELECT *, dense_rank() OVER (PARTITION BY hcrmember ORDER BY interval_ending)
                     - row_number() OVER (PARTITION BY hcrmember, engage_macro_segment ORDER BY interval_ending) AS run,
                  max(interval_ending) OVER (PARTITION BY hcrmember) AS last FROM weeks)
SELECT hcrmember, engage_macro_segment, min(interval_ending) AS valid_from, max(interval_ending) AS valid_to, count(*) AS weeks,
       max(interval_ending) = max(last) AS is_current
FROM placed GROUP BY hcrmember, engage_macro_segment, run
"""
