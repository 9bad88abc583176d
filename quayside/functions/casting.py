"""Strict text-to-type conversion as column expressions.

Two dialects exist because the feeds arrive two ways:

* extract files read by position (``extract`` rules): commas are digit grouping and are dropped, a
  field with surrounding blanks is not a number, and numbers may not use exponents;
* master data cast to a target table (``target`` rules): blanks around a number are ignored, and a comma
  makes the text invalid.

In both, decimals round half-up to the type's scale and a value too large for the type is null.
Every rule is a regular-expression check in front of ``try_cast``, so all work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INTEGER_TEXT = r"^[+-]?\d+$"
DECIMAL_TEXT = r"^[+-]?\d+(\.\d+)?$"
FLOAT_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
INTEGRAL_TYPES = (ByteType, ShortType, IntegerType, LongType)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _checked_cast(text: Column, dtype: DataType, pattern: str) -> Column:
    return F.when(F.regexp_like(text, F.lit(pattern)), text.try_cast(dtype))


def parse_extract_field(text: Column | str, dtype: DataType, empty_is_null: bool = True) -> Column:
    """Type one positional extract field (already unquoted). By default an empty field is null; files
    that mark nulls explicitly keep empty text as an empty string."""
    text = _col(text)
    if isinstance(dtype, StringType):
        return F.nullif(text, F.lit("")) if empty_is_null else text
    text = F.nullif(text, F.lit(""))
    if isinstance(dtype, INTEGRAL_TYPES):
        return _checked_cast(text, dtype, INTEGER_TEXT)
    if isinstance(dtype, DecimalType):
        return _checked_cast(F.regexp_replace(text, ",", ""), dtype, DECIMAL_TEXT)
    if isinstance(dtype, (DoubleType, FloatType)):
        return _checked_cast(text, dtype, FLOAT_TEXT)
    return text.try_cast(dtype)


def parse_target_value(text: Column | str, dtype: DataType) -> Column:
    """Cast a master-data text to a target type; blanks around a number are ignored."""
    text = _col(text)
    if isinstance(dtype, StringType):
        return text.cast("string")
    trimmed = F.trim(text.cast("string"))
    if isinstance(dtype, INTEGRAL_TYPES):
        return _checked_cast(trimmed, dtype, INTEGER_TEXT)
    if isinstance(dtype, DecimalType):
        return _checked_cast(trimmed, dtype, DECIMAL_TEXT)
    if isinstance(dtype, (DoubleType, FloatType)):
        return _checked_cast(trimmed, dtype, FLOAT_TEXT)
    return trimmed.try_cast(dtype)


def cast_value(c: Column | str, source_type: DataType, target_type: DataType) -> Column:
    """Cast a column to a target type: strict text rules from strings, ``try_cast`` otherwise."""
    c = _col(c)
    if source_type == target_type:
        return c
    if isinstance(source_type, StringType):
        return parse_target_value(c, target_type)
    return c.try_cast(target_type)


def cast_to_schema(df, target: StructType, skip: tuple[str, ...] = ()):
    """Cast every column the target lists (except ``skip``) to the target's type, in one select.

    Columns the target does not list keep their values; a target column the source lacks is an error.
    Bad values become null rather than failing the load.
    """
    by_name = {f.name: f for f in df.schema.fields}
    lowered = {f.name.lower(): f for f in df.schema.fields}
    out = []
    for f in target.fields:
        src = by_name.get(f.name) or lowered.get(f.name.lower())
        if src is None:
            raise ValueError(f"target column {f.name!r} is missing from the source")
        if f.name in skip:
            out.append(F.col(src.name).alias(f.name))
        else:
            out.append(cast_value(src.name, src.dataType, f.dataType).alias(f.name))
    listed = {f.name.lower() for f in target.fields}
    extra = [F.col(c) for c in df.columns if c.lower() not in listed]
    return df.select(*out, *extra)


def cast_selected(df, types: dict[str, DataType]):
    """Cast only the named columns; the others keep their values and order."""
    return df.select(*[
        cast_value(c, df.schema[c].dataType, types[c]).alias(c) if c in types else F.col(c)
        for c in df.columns
    ])


def choice_struct(c: Column | str, candidates: list[DataType]) -> Column:
    """Resolve a mixed column into a struct with one field per candidate type.

    A value fills the first candidate that can hold it; the other fields stay null. A null input gives
    all-null fields. ``string`` as a candidate takes any text the typed candidates reject, so no value
    is lost.
    """
    c = _col(c)
    fields = []
    taken = F.lit(False)
    for dtype in candidates:
        name = dtype.typeName() if not isinstance(dtype, DecimalType) else "decimal"
        if isinstance(dtype, StringType):
            value = F.when(c.isNotNull() & ~taken, c.cast("string"))
        else:
            parsed = parse_target_value(c, dtype)
            value = F.when(~taken, parsed)
            taken = taken | parsed.isNotNull()
        fields.append(value.alias(name))
    return F.struct(*fields)
