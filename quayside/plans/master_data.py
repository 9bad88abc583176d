"""Master-data loads: cast a delivered source to its typed target, clean strings, and replace or append;
optionally only when new files arrived. Also partition reloads and the fixed-schema full load.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from quayside.functions.casting import cast_selected, cast_to_schema, choice_struct
from quayside.functions.columns import clean_strings, dotted_date_to_long, move_last, run_timestamp
from quayside.operators import catalog, files, sinks
from quayside.plans.change_ingest import DEFAULT_RUN_TIME
from quayside.session import fresh_dir
from quayside.sources.extracts import read_extracts, typed_from_text
from quayside.sources.landing import read_source
from quayside.sources.tables import read_table

log = logging.getLogger("quayside.master")

# Typed target of the article master.
ARTICLE_TARGET = StructType([
    StructField("hmaterial", StringType()), StructField("material_desc", StringType()),
    StructField("long_text", StringType()), StructField("brand", StringType()),
    StructField("merch_category", StringType()), StructField("base_uom", StringType()),
    StructField("net_weight", DecimalType(13, 3)), StructField("gross_weight", DecimalType(13, 3)),
    StructField("retail_price", DecimalType(17, 2)), StructField("created_on", LongType()),
    StructField("pack_size", IntegerType()),
])
QUANTITY_TYPE = DecimalType(10, 3)


def master_load(spark: SparkSession, source: DataFrame, target_path: str, target: StructType,
                partition_by: list[str] | None = None, append: bool = False, clean: bool = True,
                table_name: str | None = None) -> bool:
    """Cast ``source`` to the target types, clean strings, then replace the target or append to it.

    An empty source leaves the target unchanged (returns False), and so does one that fails midway: it is
    read in full before anything is replaced. With a catalog name, the partitions written are registered; an
    unpartitioned table is replaced by name, each version in a folder of its own below ``target_path``.
    """
    if source.isEmpty():
        log.info("empty source: target %s left unchanged", target_path)
        return False
    typed = cast_to_schema(source, target).select(*target.fieldNames())
    if clean:
        typed = clean_strings(typed)
    if append:
        sinks.append(typed, target_path, partition_by)
    elif table_name and not partition_by:
        sinks.replace_named_table(typed, table_name, target_path)
    else:
        sinks.replace_table(typed, target_path, partition_by)
    if table_name and partition_by:
        catalog.ensure_table(spark, table_name, target_path, target, partition_by)
        values = typed.select(*partition_by).distinct().collect()
        catalog.register_partitions(spark, table_name, [r.asDict() for r in values])
    return True


def master_load_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the article master into its typed target, cleaning strings and replacing the whole table."""
    target = fresh_dir(spark, "article", "target")
    master_load(spark, read_source(spark, source_dir, "article_master_src"), target, ARTICLE_TARGET)
    return read_table(spark, target, ARTICLE_TARGET)


def master_load_segments_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append member segments to their typed target partitioned by week end, registering each new
    partition in the catalog; returns the catalog table."""
    source = read_source(spark, source_dir, "member_segments")
    target_schema = source.schema
    target = fresh_dir(spark, "segments", "target")
    name = f"member_segments_{uuid.uuid4().hex[:12]}"
    master_load(spark, source, target, target_schema, ["interval_ending"], append=True, table_name=name)
    return spark.table(name).select(*target_schema.fieldNames())


@dataclass
class FileMark:
    """The file checkpoint of a guarded load: the newest file seen when the last load succeeded."""

    modification_time: datetime | None
    path: str | None = None

    @property
    def file_name(self) -> str | None:
        return self.path.rsplit("/", 1)[-1] if self.path else None


CHECKPOINT_SCHEMA = StructType([
    StructField("process_time", TimestampType()), StructField("last_file_name", StringType()),
    StructField("last_modification_time", TimestampType()), StructField("last_file_path", StringType()),
])


def read_mark(spark: SparkSession, state_path: str) -> FileMark | None:
    row = read_table(spark, state_path, CHECKPOINT_SCHEMA).orderBy(F.col("process_time").desc()).limit(1).collect()
    if not row:
        return None
    return FileMark(row[0]["last_modification_time"], row[0]["last_file_path"])


def write_mark(spark: SparkSession, state_path: str, mark: FileMark, run_time: datetime) -> None:
    row = [(run_time, mark.file_name, mark.modification_time, mark.path)]
    sinks.replace_table(spark.createDataFrame(row, CHECKPOINT_SCHEMA), state_path)


def new_file_check(listing: DataFrame, folder: str, mark: datetime | None) -> dict:
    """Count .csv files in ``folder`` newer than ``mark`` and find the newest candidate overall."""
    candidates = files.csv_files(listing, folder)
    newer = F.col("modification_time") > F.lit(mark).cast("timestamp") if mark is not None else F.lit(True)
    row = candidates.agg(
        F.count_if(newer).alias("new_files"),
        F.max(F.struct("modification_time", "path")).alias("newest"),
    ).first()
    newest = row["newest"]
    return {
        "new_files": int(row["new_files"] or 0),
        "newest_time": newest["modification_time"] if newest else None,
        "newest_path": newest["path"] if newest else None,
    }


GUARD_SCHEMA = "new_files bigint, loaded boolean, new_mark timestamp, last_file_path string"


def master_load_if_new(spark: SparkSession, listing: DataFrame, folder: str, state_path: str,
                       load, mark: datetime | None = None, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Run ``load()`` only when new files arrived since the stored mark; advance the mark afterwards.

    The mark is the newest file over all candidates, stored only after the load succeeded; with no new
    file, target and mark stay as they are.
    """
    if mark is None:
        stored = read_mark(spark, state_path)
        mark = stored.modification_time if stored else None
    check = new_file_check(listing, folder, mark)
    loaded = check["new_files"] > 0
    if loaded:
        load()
        write_mark(spark, state_path, FileMark(check["newest_time"], check["newest_path"]), run_time)
        row = (check["new_files"], True, check["newest_time"], check["newest_path"])
    else:
        row = (0, False, mark, None)
    return spark.createDataFrame([row], GUARD_SCHEMA)


def master_load_if_new_files(spark: SparkSession, source_dir: str, folder: str = "store://landing-prod/article/",
                             mark: datetime | None = datetime(2024, 3, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Reload the article master only when new article extracts arrived after the stored mark."""
    listing = read_source(spark, source_dir, "landing_files")
    target = fresh_dir(spark, "article", "target")
    state = fresh_dir(spark, "article", "checkpoint")

    def load():
        master_load(spark, read_source(spark, source_dir, "article_master_src"), target, ARTICLE_TARGET)

    return master_load_if_new(spark, listing, folder, state, load, mark)


def partition_reload(spark: SparkSession, source: DataFrame, target_path: str, partition_by: str,
                     types: dict | None = None, table_name: str | None = None) -> None:
    """Cast all, some or none of the columns, then replace only the partitions present in the batch.

    Strings are not cleaned. Other partitions keep their files.
    """
    typed = cast_selected(source, types or {})
    sinks.overwrite_partitions(typed, target_path, partition_by)
    if table_name:
        catalog.ensure_table(spark, table_name, target_path, typed.schema, [partition_by])
        values = [r[0] for r in typed.select(partition_by).distinct().collect()]
        catalog.register_partitions(spark, table_name, [{partition_by: v} for v in values])


def partition_reload_quantities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload daily quantities with both quantity texts cast to decimal(10,3), day by day."""
    source = read_source(spark, source_dir, "daily_quantities")
    target = fresh_dir(spark, "quantities", "target")
    name = f"daily_quantities_{uuid.uuid4().hex[:12]}"
    partition_reload(spark, source, target, "calday", {"hsvtqtybu": QUANTITY_TYPE, "hsvtqtyou": QUANTITY_TYPE},
                     table_name=name)
    schema = StructType([StructField("hplant", StringType()), StructField("hmaterial", StringType()),
                         StructField("hsvtqtybu", QUANTITY_TYPE), StructField("hsvtqtyou", QUANTITY_TYPE),
                         StructField("calday", LongType())])
    return read_table(spark, target, schema)


def article_csv_full_load(spark: SparkSession, source_dir: str, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Full load against a fixed typed schema with an ingest stamp; strings are kept exactly."""
    source = read_source(spark, source_dir, "article_master_src")
    typed = typed_from_text(source, ARTICLE_TARGET).withColumn("date_ingested", run_timestamp(run_time))
    target = fresh_dir(spark, "article", "full")
    sinks.replace_table(typed, target)
    return read_table(spark, target, typed.schema)


def csv_to_parquet(spark: SparkSession, path: str, schema: StructType, target: str,
                   run_time: datetime = DEFAULT_RUN_TIME, sep: str = "|") -> bool:
    """Full load of delimited files against a fixed typed schema, stamped with one ingest time per run,
    replacing the target; strings are kept exactly. An empty read leaves the target unchanged."""
    rows = read_extracts(spark, path, schema, sep=sep, recursive=True).drop("file_name")
    if rows.isEmpty():
        return False
    sinks.replace_table(rows.withColumn("date_ingested", run_timestamp(run_time)), target)
    return True


def choice_struct_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """net_weight as a struct of a decimal(13,3) reading and the original text, so no value is lost."""
    source = read_source(spark, source_dir, "article_master_src")
    return source.select("hmaterial", choice_struct("net_weight", [DecimalType(13, 3), StringType()])
                         .alias("net_weight_choice"))


def dotted_date_to_long_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """created_on from dotted or plain date text to a yyyyMMdd number, moved to the last column."""
    source = read_source(spark, source_dir, "article_master_src")
    return move_last(source.withColumn("created_on", dotted_date_to_long("created_on")), "created_on")


# ---------------------------------------------------------------------------------------------
# SQL statements of the results (DuckDB, source tables registered as views under their names).
# ---------------------------------------------------------------------------------------------
def _num(col: str, sql_type: str, strip_blanks: bool = True, commas: bool = False, integer: bool = False) -> str:
    e = f"trim({col}, ' ')" if strip_blanks else col
    if commas:
        e = f"replace({e}, ',', '')"
    pattern = "[+-]?[0-9]+" if integer else "[+-]?[0-9]+([.][0-9]+)?"
    return f"CASE WHEN regexp_full_match({e}, '{pattern}') THEN TRY_CAST({e} AS {sql_type}) END"


def _clean(col: str) -> str:
    return f"trim(nullif({col}, ''), ' ')"


ARTICLE_MASTER_SQL = f"""
SELECT {_clean('hmaterial')} AS hmaterial, {_clean('material_desc')} AS material_desc,
       {_clean('long_text')} AS long_text, {_clean('brand')} AS brand, {_clean('merch_category')} AS merch_category,
       {_clean('base_uom')} AS base_uom,
       {_num('net_weight', 'DECIMAL(13,3)')} AS net_weight, {_num('gross_weight', 'DECIMAL(13,3)')} AS gross_weight,
       {_num('retail_price', 'DECIMAL(17,2)')} AS retail_price, {_num('created_on', 'BIGINT', integer=True)} AS created_on,
       {_num('pack_size', 'INTEGER', integer=True)} AS pack_size
FROM article_master_src
"""

SEGMENTS_APPEND_SQL = f"""
SELECT {_clean('hcrmember')} AS hcrmember, engage_macro_segment, engage_micro_segment, ls_segment,
       {_clean('region')} AS region, interval_ending
FROM member_segments
"""

QUANTITIES_RELOAD_SQL = f"""
SELECT hplant, hmaterial, {_num('hsvtqtybu', 'DECIMAL(10,3)')} AS hsvtqtybu,
       {_num('hsvtqtyou', 'DECIMAL(10,3)')} AS hsvtqtyou, calday
FROM daily_quantities
"""

ARTICLE_FULL_LOAD_SQL = f"""
SELECT nullif(hmaterial, '') AS hmaterial, nullif(material_desc, '') AS material_desc,
       nullif(long_text, '') AS long_text, nullif(brand, '') AS brand, nullif(merch_category, '') AS merch_category,
       nullif(base_uom, '') AS base_uom,
       {_num('net_weight', 'DECIMAL(13,3)', strip_blanks=False, commas=True)} AS net_weight,
       {_num('gross_weight', 'DECIMAL(13,3)', strip_blanks=False, commas=True)} AS gross_weight,
       {_num('retail_price', 'DECIMAL(17,2)', strip_blanks=False, commas=True)} AS retail_price,
       {_num('created_on', 'BIGINT', strip_blanks=False, integer=True)} AS created_on,
       {_num('pack_size', 'INTEGER', strip_blanks=False, integer=True)} AS pack_size,
       TIMESTAMP '2024-04-01 00:00:00' AS date_ingested
FROM article_master_src
"""

CHOICE_STRUCT_SQL = f"""
SELECT hmaterial, struct_pack("decimal" := d, "string" := CASE WHEN net_weight IS NOT NULL AND d IS NULL
                                                             THEN net_weight END) AS net_weight_choice
FROM (SELECT hmaterial, net_weight, {_num('net_weight', 'DECIMAL(13,3)')} AS d FROM article_master_src)
"""

DOTTED_DATE_SQL = """
SELECT hmaterial, material_desc, long_text, brand, merch_category, base_uom, net_weight, gross_weight,
       retail_price, pack_size,
       CASE WHEN regexp_full_match(trim(replace(created_on, '.', ''), ' '), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(replace(created_on, '.', ''), ' ') AS BIGINT) END AS created_on
FROM article_master_src
"""

IF_NEW_FILES_SQL = """
WITH c AS (SELECT * FROM landing_files WHERE starts_with(path, 'store://landing-prod/article/') AND ends_with(path, '.csv')),
n AS (SELECT count(*) AS k FROM c WHERE modification_time > TIMESTAMPTZ '2024-03-01 00:00:00+00'),
m AS (SELECT arg_max(path, struct_pack(t := modification_time, p := path)) AS p, max(modification_time) AS t FROM c)
SELECT CAST(n.k AS BIGINT) AS new_files, n.k > 0 AS loaded,
       CASE WHEN n.k > 0 THEN m.t ELSE TIMESTAMPTZ '2024-03-01 00:00:00+00' END AS new_mark,
       CASE WHEN n.k > 0 THEN m.p END AS last_file_path
FROM n, m
"""
