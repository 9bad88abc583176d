"""Dataset steps run between the read and the checks, named in a spec's ``transforms``.

Each step is a DataFrame -> DataFrame function; a spec lists them by name with parameters, so a new
feed picks its steps in configuration.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.columns import day_partition, dotted_date_to_long, move_last, year_partition
from quayside.spec import DatasetSpec, Transform


def default_column(df: DataFrame, column: str, type: str = "int", value=0) -> DataFrame:
    """Add a key column missing from the files with a default, and turn its nulls into the default."""
    default = F.lit(value).cast(type)
    if column in df.columns:
        return df.withColumn(column, F.coalesce(F.col(column).cast(type), default))
    return df.withColumn(column, default)


def year_from_day(df: DataFrame, source: str, target: str) -> DataFrame:
    """Derive a yyyy partition from a yyyyMMdd number; short or null days give null."""
    return df.withColumn(target, year_partition(source))


def dotted_date(df: DataFrame, column: str) -> DataFrame:
    """Remove dots from a date text, read it as a number, move the column last."""
    return move_last(df.withColumn(column, dotted_date_to_long(column)), column)


def day_text(df: DataFrame, column: str) -> DataFrame:
    """Turn a timestamp column into a yyyy-MM-dd partition text, in place."""
    return df.withColumn(column, day_partition(column))


REGISTRY: dict[str, Callable[..., DataFrame]] = {
    "default_column": default_column,
    "year_from_day": year_from_day,
    "dotted_date": dotted_date,
    "day_text": day_text,
}


def apply_transforms(df: DataFrame, spec: DatasetSpec,
                     extra: dict[str, Callable[..., DataFrame]] | None = None) -> DataFrame:
    registry = {**REGISTRY, **(extra or {})}
    for t in spec.transforms:
        if t.name not in registry:
            raise KeyError(f"{spec.name}: unknown dataset step {t.name!r}")
        df = registry[t.name](df, **dict(t.params))
    return df


def transform(name: str, **params) -> Transform:
    return Transform(name, tuple(sorted(params.items())))
