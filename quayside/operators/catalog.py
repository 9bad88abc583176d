"""Catalog registration for tables stored as partitioned Parquet folders.

A table keeps living at its path; the catalog entry (an external table) makes it queryable by name and
records its partitions. Registering a partition that exists already is not an error.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def _quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(value) -> str:
    if value is None or value == "":  # both are stored as the default partition
        return "null"
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_table(spark: SparkSession, name: str, path: str, schema: StructType, partition_by: list[str]) -> None:
    """Create an external Parquet table at ``path`` unless the name is taken already."""
    cols = ", ".join(f"{_quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(_quote_ident(c) for c in partition_by)
    ddl = f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet"
    if partition_by:
        ddl += f" PARTITIONED BY ({parts})"
    spark.sql(ddl + f" LOCATION '{path}'")


def register_partitions(spark: SparkSession, name: str, specs: list[dict], batch_size: int = 100) -> int:
    """Add partitions (dicts of column -> value) to a catalog table; existing ones are skipped."""
    added = 0
    for i in range(0, len(specs), batch_size):
        chunk = specs[i:i + batch_size]
        clauses = " ".join(
            "PARTITION (" + ", ".join(f"{_quote_ident(k)} = {_literal(v)}" for k, v in spec.items()) + ")"
            for spec in chunk)
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {clauses}")
        added += len(chunk)
    return added


def partition_values(spark: SparkSession, name: str) -> list[str]:
    return [r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]


def drop_partition(spark: SparkSession, name: str, column: str, value) -> list[str]:
    """Drop every catalog partition whose top-level column equals ``value`` (full specs, as listed by
    SHOW PARTITIONS, since a partial spec is not accepted everywhere). Returns the dropped specs."""
    def stored(text: str) -> str | None:
        return None if text == "__HIVE_DEFAULT_PARTITION__" else unquote(text)

    wanted, dropped = None if value is None or value == "" else str(value), []
    for spec in partition_values(spark, name):
        parts = [(key, stored(text)) for key, _, text in (part.partition("=") for part in spec.split("/"))]
        if parts[0] != (column, wanted):
            continue
        clause = ", ".join(f"{_quote_ident(key)} = {_literal(text)}" for key, text in parts)
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({clause})")
        dropped.append(spec)
    return dropped
