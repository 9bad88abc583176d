"""Raw extract lines: one row per physical line of a delimited file, with its file and line number.

Line 1 of each file is its header. Everything here is column expressions plus a per-file header table
built by aggregation (one small row per file), joined back to the lines; AQE broadcasts the header table
when its measured size allows and otherwise splits hot files in a sort-merge join.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.casting import parse_extract_field
from quayside.functions.columns import file_base_name

# A field after its '|': quoted from end to end, with doubled quotes inside, or else everything up to the next '|'. The
# quantifiers never give back what they took, so that a field of any length is read in one pass and without recursion.
FIELD = r'\|("[^"]*+(?:""[^"]*+)*+"(?=\||$)|[^|]*+)'
HEADER = "header"


def read_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Lines of the text files under ``path`` as (file_path, line_number, line).

    The header (first line of a file) gets line number 1. Text splits carry no line numbers, so data
    lines get an increasing surrogate (> 1) that keeps each file's order but is not the physical number.
    """
    text = spark.read.option("recursiveFileLookup", str(recursive).lower()).text(path)
    return number_lines(text)


def first_line(uri: str) -> str | None:
    """The first line of a text file, of which little more is read; None when it has none. ``uri`` is escaped as in Spark's
    file metadata; its scheme is one that pyarrow can open."""
    store, path = pyarrow.fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/%?&=+$,;@!*'()~"))
    with store.open_input_stream(path) as stream:
        line = io.TextIOWrapper(stream, "utf-8-sig", errors="replace").readline()
    return line.removesuffix("\n") if line else None


def read_first_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """The header lines that ``read_lines`` gives for ``path``, without reading the lines after them.

    Spark lists the files and deals them out; each task opens its files and stops at the first line's end.
    """
    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(uri, line) for uri in batch.column(0).to_pylist() if (line := first_line(uri)) is not None]
            yield pa.record_batch([pa.array([uri for uri, _ in found], pa.string()), pa.array([1] * len(found), pa.int64()),
                                   pa.array([line for _, line in found], pa.string())], ["file_path", "line_number", "line"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower()).load(path)
    return files.select("_metadata.file_path").mapInArrow(heads, "file_path string, line_number bigint, line string")


def number_lines(text: DataFrame) -> DataFrame:
    """(file_path, line_number, line) from a text read (batch or one micro-batch) of whole files.

    The header is the first line of the split that starts at byte 0 of its file; later lines that equal it are data.
    """
    raw = text.select(F.col("_metadata.file_path").alias("file_path"),
                      F.col("_metadata.file_block_start").alias("_start"),
                      F.monotonically_increasing_id().alias("_id"),
                      F.col("value").alias("line"))
    first = raw.where(F.col("_start") == 0).groupBy("file_path").agg(F.min("_id").alias("_header"))
    return raw.join(first, "file_path", "left").select(
        "file_path",
        F.when(F.col("_id") == F.col("_header"), F.lit(1).cast("bigint")).otherwise(F.col("_id") + F.lit(2)).alias("line_number"),
        "line",
    )


def raw_fields(line: Column | str) -> Column:
    """The fields of a line as they stand in it. As for a CSV parser, a '|' inside a quoted field does not separate, and
    a quote within an unquoted field is an ordinary character."""
    return F.regexp_extract_all(F.concat(F.lit("|"), F.col(line) if isinstance(line, str) else line), F.lit(FIELD), 1)


def field_count(line: Column | str) -> Column:
    """Number of fields of a line."""
    return F.size(raw_fields(line)).cast("int")


def split_fields(line: Column | str) -> Column:
    """The fields of a line as an array of text, wrapping double quotes removed (doubled quotes inside
    a quoted field become one)."""
    return F.transform(raw_fields(line), lambda f: F.when(
        (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
        F.replace(F.substring(f, F.lit(2), F.length(f) - F.lit(2)), F.lit('""'), F.lit('"')),
    ).otherwise(f))


def header_lines(lines: DataFrame) -> DataFrame:
    """One row per file: its header line, header fields and field count, read from line 1 only (the
    filter on the line number reaches the scan, so data lines are not read)."""
    agg = lines.where(F.col("line_number") == 1).groupBy("file_path").agg(F.max("line").alias(HEADER))
    return agg.select(
        "file_path", HEADER,
        split_fields(HEADER).alias("header_fields"),
        field_count(HEADER).alias("column_count"),
    )


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header line, header fields, field count and number of data lines."""
    agg = lines.groupBy("file_path").agg(
        F.max(F.when(F.col("line_number") == 1, F.col("line"))).alias(HEADER),
        F.count_if(F.col("line_number") > 1).alias("data_lines"),
    )
    return agg.select(
        "file_path", HEADER,
        split_fields(HEADER).alias("header_fields"),
        field_count(HEADER).alias("column_count"),
        "data_lines",
    )


def data_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_number") > 1)


def positional_text(lines: DataFrame, names: list[str], null_marker: str = "") -> DataFrame:
    """Bind each line's fields by position to ``names`` as text; missing trailing fields are null, extra fields are
    dropped, and fields that equal the marker (by default empty ones) are null."""
    kept = [c for c in lines.columns if c != "line"]
    return lines.select(*kept, split_fields("line").alias("_f")).select(
        *kept, *[F.nullif(F.get("_f", F.lit(at)), F.lit(null_marker)).alias(name) for at, name in enumerate(names)])


def typed_lines(lines: DataFrame, schema: StructType, null_marker: str = "") -> DataFrame:
    """Data lines bound by position to a typed schema, with strict extract typing rules."""
    text = positional_text(data_lines(lines), schema.fieldNames(), null_marker)
    keep = [c for c in text.columns if c not in schema.fieldNames()]
    return text.select(*keep, *[parse_extract_field(f.name, f.dataType, null_marker == "").alias(f.name) for f in schema.fields])
