"""Exports: the newest partition of a table as exactly one delimited file, with names conformed to the
export target and an optional per-target preparation (recodes, renames).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from quayside.functions.columns import conform_to, recode_map, recode_sentinel, upper_names
from quayside.operators import sinks
from quayside.session import fresh_dir
from quayside.sources.landing import read_source
from quayside.sources.tables import read_newest_partition

# Lifestyle code (1-9) to the nine-way and the five-way lifestyle segments; anything else gives 99.
LIFESTYLE_K9 = {1: 9, 2: 8, 3: 5, 4: 3, 5: 4, 6: 1, 7: 7, 8: 2, 9: 6}
LIFESTYLE_M5 = {1: 5, 2: 5, 3: 4, 4: 2, 5: 4, 6: 1, 7: 4, 8: 2, 9: 3}
UNKNOWN_SEGMENT = 99
UNASSIGNED_SEGMENT, UNASSIGNED_EXPORT = 0, 98


def engagement_preparation(df: DataFrame) -> DataFrame:
    """Member engagement export: the member column becomes BUSPARTNER, unassigned segments (0) become 98."""
    return df.withColumnsRenamed({"HCRMEMBER": "BUSPARTNER"}).withColumns({
        "ENGAGE_MACRO_SEGMENT": recode_sentinel("ENGAGE_MACRO_SEGMENT", UNASSIGNED_SEGMENT, UNASSIGNED_EXPORT),
        "ENGAGE_MICRO_SEGMENT": recode_sentinel("ENGAGE_MICRO_SEGMENT", UNASSIGNED_SEGMENT, UNASSIGNED_EXPORT),
    })


def lifestyle_preparation(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "LIFESTYLE_K9_SEGMENT": recode_map("LS_SEGMENT", LIFESTYLE_K9, UNKNOWN_SEGMENT),
        "LIFESTYLE_M5_SEGMENT": recode_map("LS_SEGMENT", LIFESTYLE_M5, UNKNOWN_SEGMENT),
    })


# Export preparations by export target; targets not listed pass through unchanged.
PREPARATIONS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "member_engagement_segments": engagement_preparation,
    "member_lifestyle_segments": lifestyle_preparation,
}


def export_latest(table: DataFrame, partition: str, target_columns: list[str], path: str,
                  target_name: str | None = None, header: bool = True, sep: str = "|") -> DataFrame:
    """Write the newest partition of ``table`` as one delimited file at ``path``; returns the exported rows.

    Names are upper-cased, the target's preparation applied, and the target's columns kept in order;
    a target column the source lacks fails the export.
    """
    newest = read_newest_partition(table, partition)
    prepared = PREPARATIONS.get(target_name, lambda d: d)(upper_names(newest))
    rows = conform_to(prepared, target_columns)
    sinks.export_delimited(rows, path, sep, header)
    return rows


def read_export(spark: SparkSession, path: str, schema: StructType, header: bool = True, sep: str = "|") -> DataFrame:
    return spark.read.schema(schema).option("sep", sep).option("header", str(header).lower()).csv(path)


ENGAGEMENT_SCHEMA = StructType([StructField("BUSPARTNER", StringType()),
                                StructField("ENGAGE_MACRO_SEGMENT", IntegerType()),
                                StructField("ENGAGE_MICRO_SEGMENT", IntegerType())])
SEGMENTS_SCHEMA = StructType([StructField("HCRMEMBER", StringType()), StructField("ENGAGE_MACRO_SEGMENT", IntegerType()),
                              StructField("ENGAGE_MICRO_SEGMENT", IntegerType()), StructField("LS_SEGMENT", IntegerType()),
                              StructField("REGION", StringType()), StructField("INTERVAL_ENDING", LongType())])


def segment_export_latest(spark: SparkSession, source_dir: str, header: bool = True) -> DataFrame:
    """Export the newest week of engagement segments as one '|' file and return the file read back."""
    path = fresh_dir(spark, "export", "engagement")
    export_latest(read_source(spark, source_dir, "member_segments"), "interval_ending",
                  ENGAGEMENT_SCHEMA.fieldNames(), path, "member_engagement_segments", header)
    return read_export(spark, path, ENGAGEMENT_SCHEMA, header)


def generic_latest_export(spark: SparkSession, source_dir: str, header: bool = True) -> DataFrame:
    """Default export of the newest week: upper-cased names in target order, values unchanged."""
    path = fresh_dir(spark, "export", "segments")
    export_latest(read_source(spark, source_dir, "member_segments"), "interval_ending",
                  SEGMENTS_SCHEMA.fieldNames(), path, None, header)
    return read_export(spark, path, SEGMENTS_SCHEMA, header)


def lifestyle_segment_recode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each member's lifestyle code mapped to the nine-way and five-way segments (99 when unknown)."""
    df = read_source(spark, source_dir, "member_segments")
    return df.select(
        "hcrmember", "interval_ending", "ls_segment",
        recode_map("ls_segment", LIFESTYLE_K9, UNKNOWN_SEGMENT).alias("LIFESTYLE_K9_SEGMENT"),
        recode_map("ls_segment", LIFESTYLE_M5, UNKNOWN_SEGMENT).alias("LIFESTYLE_M5_SEGMENT"),
    )


# ---------------------------------------------------------------------------------------------
# SQL statements of the results (DuckDB, source tables registered as views under their names).
# ---------------------------------------------------------------------------------------------
ENGAGEMENT_EXPORT_SQL = """
SELECT hcrmember AS BUSPARTNER,
       CASE WHEN engage_macro_segment = 0 THEN 98 ELSE engage_macro_segment END AS ENGAGE_MACRO_SEGMENT,
       CASE WHEN engage_micro_segment = 0 THEN 98 ELSE engage_micro_segment END AS ENGAGE_MICRO_SEGMENT
FROM member_segments WHERE interval_ending = (SELECT max(interval_ending) FROM member_segments)
"""

SEGMENTS_EXPORT_SQL = """
SELECT hcrmember AS HCRMEMBER, engage_macro_segment AS ENGAGE_MACRO_SEGMENT, engage_micro_segment AS ENGAGE_MICRO_SEGMENT,
       ls_segment AS LS_SEGMENT, region AS REGION, interval_ending AS INTERVAL_ENDING
FROM member_segments WHERE interval_ending = (SELECT max(interval_ending) FROM member_segments)
"""

LIFESTYLE_RECODE_SQL = """
SELECT hcrmember, interval_ending, ls_segment,
       CAST(coalesce(CASE ls_segment WHEN 1 THEN 9 WHEN 2 THEN 8 WHEN 3 THEN 5 WHEN 4 THEN 3 WHEN 5 THEN 4
                     WHEN 6 THEN 1 WHEN 7 THEN 7 WHEN 8 THEN 2 WHEN 9 THEN 6 END, 99) AS INTEGER) AS LIFESTYLE_K9_SEGMENT,
       CAST(coalesce(CASE ls_segment WHEN 1 THEN 5 WHEN 2 THEN 5 WHEN 3 THEN 4 WHEN 4 THEN 2 WHEN 5 THEN 4
                     WHEN 6 THEN 1 WHEN 7 THEN 4 WHEN 8 THEN 2 WHEN 9 THEN 3 END, 99) AS INTEGER) AS LIFESTYLE_M5_SEGMENT
FROM member_segments
"""
