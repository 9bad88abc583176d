"""Row filters applied by change ingest before the merge."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])


def any_null(cols: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop a row only when every record-key column is null; partly null keys stay."""
    return df.where(~all_null(keys))


def drop_null_partition(df: DataFrame, partition: str | None) -> DataFrame:
    if not partition:
        return df
    return df.where(F.col(partition).isNotNull())


def drop_null_ordering(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop a row when either ordering column (request stamp, sequence) is null."""
    return df.where(~any_null(cols))


def tombstones(df: DataFrame, flag: str, marker: str = "true") -> DataFrame:
    """Rows flagged exactly (case-sensitive) as deletes."""
    return df.where(F.col(flag) == F.lit(marker))
