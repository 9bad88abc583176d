"""Table maintenance jobs: rewriting a keyed table to a new location and mirroring a table into
another environment's copy.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from quayside.functions.columns import lineage_first
from quayside.operators import sinks
from quayside.sources.tables import read_table


def rewrite_table(spark: SparkSession, source: str, target: str, schema: StructType, partition_by: str) -> None:
    """Copy a keyed table to ``target`` with the lineage columns first and the same partitioning.

    Every row is copied once and unchanged; a re-run replaces the copy; the source is only read.
    """
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("the rewrite target must differ from the source")
    sinks.replace_table(lineage_first(read_table(spark, source, schema)), target, partition_by)


def mirror_table(spark: SparkSession, source: str, target: str, schema: StructType, partition_by: str | None) -> None:
    """Replace ``target`` whole with the rows of ``source``, keeping the source's partitioning.

    Partitions the source lacks disappear from the target. The source is only read.
    """
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("the mirror target must differ from the source")
    sinks.replace_table(read_table(spark, source, schema), target, partition_by)
