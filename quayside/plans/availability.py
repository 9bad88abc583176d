"""Daily-availability jobs. The feed arrives as raw extract lines (file path, line number, text):
each file's header decides its schema version, and data lines bind to the typed columns by position.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType

from quayside.datasets import feed
from quayside.operators import schema as schema_ops
from quayside.plans.change_ingest import DEFAULT_RUN_TIME, IngestResult, empty_batch, ingest_lines, read_keyed
from quayside.session import fresh_dir
from quayside.sources.landing import read_source
from quayside.sources.lines import typed_lines

FEED = "availability_lines"


def availability_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, FEED)


def typed_extract_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data lines bound by position to the widest typed schema, with file and line lineage."""
    spec = feed(FEED)
    return typed_lines(availability_lines(spark, source_dir), spec.schema).select(
        "file_path", "line_number", *spec.schema.fieldNames())


def untyped_extract_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data lines as (position, header name, text) rows, by each file's own header."""
    return schema_ops.untyped_by_header(availability_lines(spark, source_dir))


def header_probe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file: header width, tombstone column position and number of data lines."""
    return schema_ops.header_probe(availability_lines(spark, source_dir))


def schema_version_gate(spark: SparkSession, source_dir: str, expected: int = 3) -> DataFrame:
    """Per file: header width, matched schema version and whether it is the expected one."""
    return schema_ops.version_gate(availability_lines(spark, source_dir), feed(FEED), expected)


def availability_malformed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data lines whose field count differs from their file's header."""
    return schema_ops.malformed_lines(availability_lines(spark, source_dir))


def unparsable_field_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file and typed column: non-empty fields that load as null, with the least example."""
    return schema_ops.unparsable_fields(availability_lines(spark, source_dir), feed(FEED).schema)


def load_availability(spark: SparkSession, lines: DataFrame, table: str, run_time: datetime = DEFAULT_RUN_TIME) -> IngestResult:
    return ingest_lines(spark, feed(FEED), lines, table, run_time)


def ingest_availability_versioned(spark: SparkSession, source_dir: str,
                                  run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Gate each file by its header width, then load the accepted files into the keyed table."""
    table = fresh_dir(spark, "availability", "table")
    load_availability(spark, availability_lines(spark, source_dir), table, run_time)
    return read_keyed(spark, feed(FEED), empty_batch(spark, feed(FEED)), table)


def availability_rejected_files(spark: SparkSession, source_dir: str,
                                run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Run the versioned load and return the files whose header width matches no declared version, with that width, so
    operators can chase the sender."""
    table = fresh_dir(spark, "availability", "table")
    load_availability(spark, availability_lines(spark, source_dir), table, run_time)
    return spark.read.schema("file_path string, column_count int").parquet(f"{table}_logs/rejected_files").drop("batch_id")


# ---------------------------------------------------------------------------------------------
# SQL statements of the results (DuckDB), built from the feed's column list so they state the same positional binding.
# ---------------------------------------------------------------------------------------------
def _duck_field(i: int) -> str:
    f = f"f[{i}]"
    return (f"nullif(CASE WHEN len({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
            f"THEN {f}[2:len({f}) - 1] ELSE {f} END, '')")


def _duck_typed(expr: str, dtype) -> str:
    if isinstance(dtype, StringType):
        return expr
    if isinstance(dtype, (IntegerType, LongType)):
        t = "INTEGER" if isinstance(dtype, IntegerType) else "BIGINT"
        return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {t}) END"
    if isinstance(dtype, DecimalType):
        e = f"replace({expr}, ',', '')"
        return (f"CASE WHEN regexp_full_match({e}, '[+-]?[0-9]+([.][0-9]+)?') "
                f"THEN TRY_CAST({e} AS DECIMAL({dtype.precision},{dtype.scale})) END")
    raise TypeError(dtype)


def _typed_select() -> str:
    spec = feed(FEED)
    return ", ".join(f"{_duck_typed(_duck_field(i + 1), f.dataType)} AS {f.name}"
                     for i, f in enumerate(spec.schema.fields))


TYPED_LINES_SQL = f"""
SELECT file_path, line_number, {_typed_select()}
FROM (SELECT file_path, line_number, string_split(line, '|') AS f FROM availability_lines WHERE line_number > 1)
"""

HEADERS_SQL = """
SELECT file_path, max(line) FILTER (WHERE line_number = 1) AS header,
       count(*) FILTER (WHERE line_number > 1) AS data_lines
FROM availability_lines GROUP BY file_path
"""

HEADER_PROBE_SQL = f"""
SELECT file_path, CAST(len(string_split(header, '|')) AS INTEGER) AS column_count,
       CAST(nullif(list_position(string_split(header, '|'), '_hoodie_is_deleted'), 0) AS INTEGER) AS tombstone_position,
       data_lines
FROM ({HEADERS_SQL})
"""

VERSION_GATE_SQL = f"""
SELECT file_path, column_count,
       CAST(CASE column_count WHEN 29 THEN 1 WHEN 31 THEN 2 WHEN 33 THEN 3 ELSE 0 END AS INTEGER) AS version,
       3 AS expected,
       (CASE column_count WHEN 29 THEN 1 WHEN 31 THEN 2 WHEN 33 THEN 3 ELSE 0 END) = 3 AS passed
FROM (SELECT file_path, CAST(len(string_split(header, '|')) AS INTEGER) AS column_count FROM ({HEADERS_SQL}))
"""

MALFORMED_LINES_SQL = f"""
SELECT l.file_path, l.line_number, CAST(len(string_split(h.header, '|')) AS INTEGER) AS header_fields,
       CAST(len(string_split(l.line, '|')) AS INTEGER) AS line_fields
FROM availability_lines l JOIN ({HEADERS_SQL}) h USING (file_path)
WHERE l.line_number > 1 AND len(string_split(l.line, '|')) <> len(string_split(h.header, '|'))
"""


def _unparsable_sql() -> str:
    spec = feed(FEED)
    parts = []
    for i, f in enumerate(spec.schema.fields):
        if isinstance(f.dataType, StringType):
            continue
        raw = _duck_field(i + 1)
        parts.append(f"SELECT file_path, '{f.name}' AS column_name, {raw} AS t, "
                     f"{_duck_typed(raw, f.dataType)} AS v FROM lines")
    union = "\nUNION ALL ".join(parts)
    return f"""
WITH lines AS (SELECT file_path, string_split(line, '|') AS f FROM availability_lines WHERE line_number > 1),
u AS ({union})
SELECT file_path, column_name, count(*) AS bad_fields, min(t) AS example
FROM u WHERE t IS NOT NULL AND v IS NULL GROUP BY ALL
"""


UNPARSABLE_FIELDS_SQL = _unparsable_sql()

UNTYPED_LINES_SQL = f"""
WITH h AS (SELECT file_path, string_split(header, '|') AS hf FROM ({HEADERS_SQL})),
d AS (SELECT file_path, line_number, string_split(line, '|') AS f FROM availability_lines WHERE line_number > 1),
x AS (SELECT d.file_path, d.line_number, d.f, h.hf, unnest(generate_series(1, len(h.hf))) AS position
      FROM d JOIN h USING (file_path))
SELECT file_path, line_number, CAST(position AS INTEGER) AS position, hf[position] AS column_name,
       nullif(CASE WHEN len(f[position]) >= 2 AND starts_with(f[position], '"') AND ends_with(f[position], '"')
                   THEN f[position][2:len(f[position]) - 1] ELSE f[position] END, '') AS value
FROM x
"""


def _versioned_ingest_sql() -> str:
    spec = feed(FEED)
    names = ", ".join(spec.schema.fieldNames())
    return f"""
WITH gate AS (
  SELECT file_path FROM ({HEADERS_SQL}) WHERE len(string_split(header, '|')) IN (29, 31, 33)
), typed AS (
  SELECT file_path, {_typed_select()}
  FROM (SELECT file_path, string_split(line, '|') AS f FROM availability_lines
        WHERE line_number > 1 AND file_path IN (SELECT file_path FROM gate))
), rows AS (
  SELECT substr(DI_REQTSN, 1, 14) || printf('%010d', DI_SEQ_NR) AS precombine_key,
         regexp_extract(file_path, '([^/]*)$', 1) AS fileName,
         TIMESTAMP '2024-04-01 00:00:00' AS date_ingested, {names}
  FROM typed
  WHERE NOT (HPLANT IS NULL AND HMATERIAL IS NULL) AND CALDAY IS NOT NULL
    AND DI_REQTSN IS NOT NULL AND DI_SEQ_NR IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY CALDAY, HPLANT, HMATERIAL
                               ORDER BY precombine_key DESC, fileName DESC) AS rn
  FROM rows
) WHERE rn = 1
"""


VERSIONED_AVAILABILITY_SQL = _versioned_ingest_sql()

REJECTED_FILES_SQL = f"""
SELECT file_path, CAST(len(string_split(header, '|')) AS INTEGER) AS column_count
FROM ({HEADERS_SQL}) WHERE len(string_split(header, '|')) NOT IN (29, 31, 33)
"""
