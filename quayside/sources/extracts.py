"""Readers for delimited extract files as they land.

* ``read_extracts``: positional, typed read of pipe-delimited files with a header line. Header names
  are ignored; fields bind by position to the spec's schema; short rows are padded with nulls and extra
  fields dropped; an empty or unparsable field is null. The file name is kept as lineage.
* ``read_extracts_untyped``: header names and every value as text.
* ``typed_from_text``: the same typing rules applied to text columns already in a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quayside.functions.casting import parse_extract_field


def text_schema(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def extract_options(sep: str = "|", header: bool = True, null_value: str = "") -> dict[str, str]:
    """CSV options of the extract layout: positional, quoted with '"', empty field (or a marker) for null."""
    return {
        "sep": sep, "header": str(header).lower(), "enforceSchema": "true", "mode": "PERMISSIVE",
        "quote": '"', "escape": '"', "nullValue": null_value,
    }


def type_extract_text(raw: DataFrame, schema: StructType, file_column: str = "file_name",
                      null_value: str = "") -> DataFrame:
    """Type text columns read from extract files and keep the file name as lineage."""
    empty_is_null = null_value == ""
    return raw.select(
        *[parse_extract_field(f.name, f.dataType, empty_is_null).alias(f.name) for f in schema.fields],
        F.col("_metadata.file_name").alias(file_column),
    )


def read_extracts(spark: SparkSession, path: str, schema: StructType, sep: str = "|", header: bool = True,
                  recursive: bool = False, file_column: str = "file_name", glob: str | None = None,
                  null_value: str = "") -> DataFrame:
    """Typed positional read of extract files with the file name as lineage.

    Fields are first read as text (the CSV parser handles quoting), then typed with the strict extract
    rules, so a bad field only nulls itself.
    """
    reader = (spark.read.schema(text_schema(schema)).options(**extract_options(sep, header, null_value))
              .option("recursiveFileLookup", str(recursive).lower()))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return type_extract_text(reader.csv(path), schema, file_column, null_value)


def read_extracts_untyped(spark: SparkSession, path: str, sep: str = "|", recursive: bool = False) -> DataFrame:
    """Header names and text values (the first file's header names the columns)."""
    return (spark.read.option("sep", sep).option("header", "true").option("quote", '"').option("escape", '"')
            .option("recursiveFileLookup", str(recursive).lower()).csv(path))


def typed_from_text(df: DataFrame, schema: StructType, keep: list[str] | None = None) -> DataFrame:
    """Type text columns with the extract rules (as if each value had been a field of a file)."""
    keep = keep or []
    return df.select(*keep, *[parse_extract_field(F.col(f.name).cast("string"), f.dataType).alias(f.name)
                              for f in schema.fields])
