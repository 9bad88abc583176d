"""Schema operators for extract files: header probing, version gating, malformed and unparsable fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from quayside.sources.lines import data_lines, field_count, header_lines, headers, positional_text, split_fields
from quayside.functions.casting import parse_extract_field
from quayside.spec import DatasetSpec


def header_probe(lines: DataFrame, tombstone: str = "_hoodie_is_deleted") -> DataFrame:
    """Per file: header field count, 1-based position of the tombstone column (null when absent) and
    the number of data lines (a header-only file has 0 and loads as an empty batch)."""
    h = headers(lines)
    pos = F.array_position(F.col("header_fields"), F.lit(tombstone))
    return h.select(
        "file_path",
        F.col("column_count").cast("int").alias("column_count"),
        F.when(pos > 0, pos).cast("int").alias("tombstone_position"),
        F.col("data_lines").cast("bigint").alias("data_lines"),
    )


def version_of(column_count: Column, spec: DatasetSpec, expected: int | None = None) -> Column:
    """The lowest version whose column count matches (the expected one when several share it), else 0."""
    matches = sorted(spec.versions, key=lambda v: v.number)
    expr = F.lit(0)
    for v in reversed(matches):
        expr = F.when(column_count == F.lit(v.column_count), F.lit(v.number)).otherwise(expr)
    if expected is not None:
        exp = spec.version(expected)
        if exp is not None:
            expr = F.when(column_count == F.lit(exp.column_count), F.lit(exp.number)).otherwise(expr)
    return expr.cast("int")


def version_gate(lines: DataFrame, spec: DatasetSpec, expected: int | None = None) -> DataFrame:
    """Per file: header width, matched version (0 = none), the expected version and whether they agree. Only
    header lines are looked at, so those of ``read_first_lines`` will do."""
    expected = expected if expected is not None else spec.newest_version()
    version = version_of(F.col("column_count"), spec, expected)
    return header_lines(lines).select(
        "file_path",
        F.col("column_count").cast("int").alias("column_count"),
        version.alias("version"),
        F.lit(expected).cast("int").alias("expected"),
        (version == F.lit(expected)).alias("passed"),
    )


def require_versions(gate: DataFrame) -> None:
    """Stop before any data is read when a file fails the version check."""
    failed = gate.where(~F.col("passed")).groupBy("column_count").agg(F.count("*").alias("files"), F.min("file_path").alias("first")).collect()
    if failed:
        widths = "; ".join(f"{row.files} with {row.column_count} columns, first {row.first}" for row in failed)
        raise ValueError(f"schema version check failed for {sum(row.files for row in failed)} file(s): {widths}")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their file's header."""
    h = header_lines(lines).select("file_path", F.col("column_count").alias("header_fields"))
    d = data_lines(lines).select("file_path", "line_number", field_count("line").alias("line_fields"))
    return d.join(h, "file_path").where(F.col("line_fields") != F.col("header_fields")).select(
        "file_path", "line_number", F.col("header_fields").cast("int"), F.col("line_fields").cast("int"))


def unparsable_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Per (file, typed column): non-empty fields whose typed value is null, and the least such text."""
    text = positional_text(data_lines(lines), schema.fieldNames())
    typed = [f for f in schema.fields if not isinstance(f.dataType, StringType)]
    bad = [
        F.struct(F.lit(f.name).alias("column_name"),
                 F.when(F.col(f.name).isNotNull() & (F.col(f.name) != "")
                        & parse_extract_field(f.name, f.dataType).isNull(), F.col(f.name)).alias("text"))
        for f in typed
    ]
    exploded = text.select("file_path", F.explode(F.array(*bad)).alias("b")).where(F.col("b.text").isNotNull())
    return exploded.groupBy("file_path", F.col("b.column_name").alias("column_name")).agg(
        F.count(F.lit(1)).alias("bad_fields"), F.min("b.text").alias("example"))


def untyped_by_header(lines: DataFrame) -> DataFrame:
    """One row per data line and header position: the header name and the line's text at that position
    (unquoted; null when empty or when the line is shorter). Fields beyond the header are dropped."""
    h = header_lines(lines).select("file_path", "header_fields")
    d = data_lines(lines).select("file_path", "line_number", split_fields("line").alias("_fields"))
    j = d.join(h, "file_path")
    exploded = j.select("file_path", "line_number", "_fields",
                        F.posexplode("header_fields").alias("_pos", "column_name"))
    value = F.try_element_at(F.col("_fields"), (F.col("_pos") + 1).cast("int"))
    return exploded.select(
        "file_path", "line_number", (F.col("_pos") + 1).cast("int").alias("position"), "column_name",
        F.nullif(value, F.lit("")).alias("value"))


def by_header_names(lines: DataFrame, names: list[str], empty_as: str | None = "") -> DataFrame:
    """Data lines with one text column per name, taken from the position its own file's header gives
    that name; a name absent from the header, or a short line, gives null. Empty fields become
    ``empty_as``."""
    h = header_lines(lines).select("file_path", "header_fields")
    d = data_lines(lines).select("file_path", "line_number", split_fields("line").alias("_fields"))
    j = d.join(h, "file_path")
    cols = []
    for n in names:
        pos = F.array_position(F.col("header_fields"), F.lit(n)).cast("int")
        value = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos))
        if empty_as is None:
            value = F.nullif(value, F.lit(""))
        cols.append(value.alias(n))
    return j.select("file_path", "line_number", *cols)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Give a frame read with an older, narrower layout the widest schema: missing columns are null."""
    present = set(df.columns)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in present
                       else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields],
                     *[c for c in df.columns if c not in schema.fieldNames()])


def union_versions(frames: list[DataFrame], schema: StructType) -> DataFrame:
    """Union batches of several layouts by name under the widest schema."""
    out = None
    for df in frames:
        aligned = align_to_schema(df, schema)
        out = aligned if out is None else out.unionByName(aligned, allowMissingColumns=True)
    return out
