"""Landing-zone jobs over object listings (path, modification time, size): file lineage attributes,
incremental batches since a mark, the newest file per feed, the backlog a development zone has, and the
plan of files to copy into it.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.columns import extract_day, file_base_name
from quayside.operators import files
from quayside.sources.landing import read_source

PROD = "store://landing-prod/"
DEV = "store://landing-dev/"


def listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "landing_files")


def list_files(spark: SparkSession, path: str, glob: str = "*.csv", recursive: bool = True) -> DataFrame:
    """A listing of real files (path, modification_time, size) without reading their content."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", str(recursive).lower()).load(path)
            .select("path", F.col("modificationTime").alias("modification_time"), F.col("length").alias("size")))


def extract_file_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bucket, folder, file name, load type, extract day and archive-free path of every extract file."""
    return files.file_attributes(listing(spark, source_dir))


def new_files_since_mark(spark: SparkSession, source_dir: str, prefix: str = PROD + "pos/",
                         mark: datetime | None = datetime(2024, 3, 1, tzinfo=timezone.utc)) -> DataFrame:
    """The next incremental batch: extract files under ``prefix`` modified after the stored mark."""
    return files.files_since(listing(spark, source_dir), prefix, mark)


def newest_file_per_feed(spark: SparkSession, source_dir: str, prefix: str = PROD) -> DataFrame:
    """Per feed folder: the newest extract file (greatest time, then path), by aggregation."""
    prod = files.csv_files(listing(spark, source_dir), prefix).withColumn("feed", files.feed_of(prefix))
    newest = prod.groupBy("feed").agg(F.max(F.struct("modification_time", "path")).alias("_n"))
    return newest.select("feed", F.col("_n.path").alias("path"), F.col("_n.modification_time").alias("modification_time"))


def extract_backlog_status(spark: SparkSession, source_dir: str, prod: str = PROD, dev: str = DEV) -> DataFrame:
    """Per feed: production extracts, how many the development zone still lacks, when the oldest of
    those arrived, and zero-byte extracts."""
    all_files = listing(spark, source_dir)
    prod_files = files.csv_files(all_files, prod).select(
        "path", "modification_time", "size", files.feed_of(prod).alias("feed"),
        F.expr(f"substring(path, {len(prod) + 1})").alias("_key"))
    dev_keys = all_files.where(F.col("path").startswith(dev)).select(files.zone_key(dev).alias("_dkey")).distinct()
    flagged = prod_files.join(dev_keys, prod_files["_key"] == dev_keys["_dkey"], "left")
    waiting = F.col("_dkey").isNull()
    return flagged.groupBy("feed").agg(
        F.count(F.lit(1)).alias("prod_files"),
        F.count_if(waiting).alias("waiting_files"),
        F.min(F.when(waiting, F.col("modification_time"))).alias("oldest_waiting"),
        F.count_if(F.col("size") == 0).alias("zero_byte_files"),
    )


def backfill_plan(listing_df: DataFrame, as_of: date, days_ago: int, source_prefix: str = PROD,
                  destination_prefix: str = DEV) -> DataFrame:
    """(source, destination) pairs for recent extracts the destination zone lacks.

    Sources are delta or full extracts; archived copies in the destination count as present. A file
    whose name fits no known layout is skipped.
    """
    src = listing_df.where(F.col("path").startswith(source_prefix)
                           & (F.col("path").contains("DLT") | F.col("path").contains("FUL")))
    dst = listing_df.where(F.col("path").startswith(destination_prefix))
    missing = files.missing_files(src, dst, source_prefix, destination_prefix)
    day = extract_day(file_base_name("path"))
    start = as_of.toordinal() - days_ago
    lo = date.fromordinal(start).strftime("%Y%m%d")
    hi = as_of.strftime("%Y%m%d")
    return missing.select(
        F.col("path").alias("source_path"),
        F.concat(F.lit(destination_prefix), F.col("_key")).alias("destination_path"),
        day.alias("extract_day"),
    ).where(F.col("extract_day").isNotNull() & F.col("extract_day").between(lo, hi))


def backfill_copy_plan(spark: SparkSession, source_dir: str, as_of: date = date(2024, 3, 31),
                       days_ago: int = 7) -> DataFrame:
    """Recent extracts (as_of minus N days to as_of) missing from the development landing zone."""
    return backfill_plan(listing(spark, source_dir), as_of, days_ago)


# ---------------------------------------------------------------------------------------------
# SQL statements of the results (DuckDB, source tables registered as views under their names).
# ---------------------------------------------------------------------------------------------
_NAME = "regexp_extract(path, '([^/]*)$', 1)"
_DAY = (f"coalesce(nullif(regexp_extract({_NAME}, '_DLT_([0-9]{{8}})', 1), ''), "
        f"nullif(regexp_extract({_NAME}, '_FUL_([0-9]{{8}})_[0-9]{{14}}', 1), ''), "
        f"nullif(regexp_extract({_NAME}, '_FUL_[^_]+_([0-9]{{8}})_[0-9]{{14}}', 1), ''))")

FILE_ATTRIBUTES_SQL = f"""
SELECT path,
       nullif(regexp_extract(path, '^[a-zA-Z][a-zA-Z0-9+.-]*://([^/]*)', 1), '') AS bucket,
       regexp_extract(path, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*/(.*)/[^/]*$', 1) AS folder,
       {_NAME} AS file_name,
       CASE WHEN len(string_split({_NAME}, '_')) >= 3 THEN string_split({_NAME}, '_')[3] END AS load_type,
       {_DAY} AS extract_day,
       regexp_replace(path, 'processed/(.*/)?', '') AS unarchived_path
FROM landing_files WHERE ends_with(path, '.csv')
"""

NEW_FILES_SQL = """
SELECT path, modification_time, size FROM landing_files
WHERE starts_with(path, 'store://landing-prod/pos/') AND ends_with(path, '.csv')
  AND modification_time > TIMESTAMPTZ '2024-03-01 00:00:00+00'
"""

NEWEST_FILE_SQL = """
SELECT feed, arg_max(path, struct_pack(t := modification_time, p := path)) AS path, max(modification_time) AS modification_time
FROM (SELECT *, regexp_extract(path, '^store://landing-prod/([^/]+)/', 1) AS feed FROM landing_files
      WHERE starts_with(path, 'store://landing-prod/') AND ends_with(path, '.csv'))
GROUP BY feed
"""

BACKLOG_SQL = """
WITH p AS (SELECT *, regexp_extract(path, '^store://landing-prod/([^/]+)/', 1) AS feed,
                  substr(path, length('store://landing-prod/') + 1) AS k
           FROM landing_files WHERE starts_with(path, 'store://landing-prod/') AND ends_with(path, '.csv')),
d AS (SELECT DISTINCT regexp_replace(substr(path, length('store://landing-dev/') + 1), 'processed/(.*/)?', '') AS k
      FROM landing_files WHERE starts_with(path, 'store://landing-dev/'))
SELECT feed, count(*) AS prod_files,
       count(*) FILTER (WHERE k NOT IN (SELECT k FROM d)) AS waiting_files,
       min(modification_time) FILTER (WHERE k NOT IN (SELECT k FROM d)) AS oldest_waiting,
       count(*) FILTER (WHERE size = 0) AS zero_byte_files
FROM p GROUP BY feed
"""

BACKFILL_SQL = f"""
WITH s AS (SELECT path, regexp_replace(substr(path, length('store://landing-prod/') + 1), 'processed/(.*/)?', '') AS k
           FROM landing_files WHERE starts_with(path, 'store://landing-prod/') AND (contains(path, 'DLT') OR contains(path, 'FUL'))),
d AS (SELECT DISTINCT regexp_replace(substr(path, length('store://landing-dev/') + 1), 'processed/(.*/)?', '') AS k
      FROM landing_files WHERE starts_with(path, 'store://landing-dev/'))
SELECT * FROM (
  SELECT path AS source_path, 'store://landing-dev/' || k AS destination_path,
         CASE WHEN ends_with({_NAME}, '.csv') THEN {_DAY} END AS extract_day
  FROM s WHERE k NOT IN (SELECT k FROM d)
) WHERE extract_day IS NOT NULL AND extract_day BETWEEN '20240324' AND '20240331'
"""
