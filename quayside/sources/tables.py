"""Readers for stored tables: keyed tables by path, catalog tables, and a table's newest partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.sinks import restore
from quayside.sources import fs


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned Parquet table with an explicit schema, columns in schema order.

    An explicit schema keeps partition values typed as declared (``"0010"`` stays text) and skips
    inference. A table that does not exist yet reads as empty; one whose replacement was killed is brought back first.
    """
    restore(spark, path)
    if not fs.has_data(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def newest_partition_value(df: DataFrame, column: str):
    """The greatest value of a partition column, compared in its own type (numbers as numbers)."""
    return df.agg(F.max(column).alias("m")).first()["m"]


def read_newest_partition(df: DataFrame, column: str) -> DataFrame:
    """Rows of the newest partition only: the maximum is found first, then the read is pruned to it.

    The maximum comes from the partition column alone (metadata-sized work); the second read filters
    on a literal, which Spark turns into a partition filter at the scan.
    """
    newest = newest_partition_value(df, column)
    if newest is None:
        return df.limit(0)
    return df.where(F.col(column) == F.lit(newest))


def newest_catalog_partition(spark: SparkSession, name: str, column: str, numeric: bool = True):
    """The greatest value of a partition column from the catalog's partition list (no data is read),
    compared as numbers when ``numeric`` (so ``yyyyMMdd`` values order correctly), else as text."""
    values = []
    for spec in spark.sql(f"SHOW PARTITIONS {name}").collect():
        for part in spec[0].split("/"):
            key, _, value = part.partition("=")
            if key == column and value != "__HIVE_DEFAULT_PARTITION__":
                values.append(int(value) if numeric else value)
    return max(values) if values else None
