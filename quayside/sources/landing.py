"""Access to a folder of source tables (one Parquet dataset per feed or listing).

Jobs take the folder as an argument; each table is read lazily so filters and column pruning reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
