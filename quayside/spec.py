"""Declarative dataset specs for change ingest.

A spec says how a feed's extract files are typed, which columns identify a record, how the keyed table
is partitioned and how a batch is written. Specs are immutable; per-version overrides (key, partition,
write mode) let a feed change its identity between schema versions. ``load_specs`` reads them from JSON,
so a new feed is configuration, not code.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, replace
from pathlib import Path

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Type names a spec may use for its columns.
_SIMPLE_TYPES = {
    "string": StringType(), "int": IntegerType(), "integer": IntegerType(), "bigint": LongType(),
    "long": LongType(), "double": DoubleType(), "timestamp": TimestampType(), "date": DateType(),
    "boolean": BooleanType(),
}
_DECIMAL = re.compile(r"^decimal\(\s*(\d+)\s*,\s*(\d+)\s*\)$")


def parse_type(text: str) -> DataType:
    t = text.strip().lower()
    if t in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[t]
    m = _DECIMAL.match(t)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    raise ValueError(f"unsupported column type {text!r}")

UPSERT = "upsert"                          # latest-wins merge into the stored partitions
OVERWRITE_PARTITIONS = "overwrite_partitions"  # replace the partitions present in the batch, rows as they come
OVERWRITE_DEDUP = "overwrite_dedup"        # keep the newest row per identity, then replace partitions
OVERWRITE_TABLE = "overwrite_table"        # replace the whole table
WRITE_MODES = (UPSERT, OVERWRITE_PARTITIONS, OVERWRITE_DEDUP, OVERWRITE_TABLE)


@dataclass(frozen=True)
class SchemaVersion:
    """One layout of a feed's files, recognised by its header width.

    A narrower layout lacks the last columns of the schema, unless ``missing`` names those that it lacks.
    """

    number: int
    column_count: int
    record_key: tuple[str, ...] | None = None
    partition_by: str | None = None
    mode: str | None = None
    missing: tuple[str, ...] = ()


@dataclass(frozen=True)
class Transform:
    """A named dataset step applied between the read and the checks (see ``plans.hooks``)."""

    name: str
    params: tuple[tuple[str, object], ...] = ()

    def param(self, key: str, default=None):
        return dict(self.params).get(key, default)


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    schema: StructType
    record_key: tuple[str, ...]
    partition_by: str | None
    mode: str = UPSERT
    versions: tuple[SchemaVersion, ...] = ()
    request_column: str | None = "DI_REQTSN"   # None for feeds without ordering columns
    sequence_column: str | None = "DI_SEQ_NR"
    file_column: str = "file_name"
    tombstone_column: str | None = None
    transforms: tuple[Transform, ...] = ()
    null_marker: str = ""                      # what stands for null in a file; empty text is kept if it is something else

    def __post_init__(self):
        if self.mode not in WRITE_MODES:
            raise ValueError(f"{self.name}: unknown write mode {self.mode!r}")
        if (self.request_column is None) != (self.sequence_column is None):
            raise ValueError(f"{self.name}: give both ordering columns or neither")
        if self.request_column is None and self.mode != OVERWRITE_TABLE:
            raise ValueError(f"{self.name}: only whole-table replacement works without ordering columns")
        for v in self.versions:
            if v.column_count > len(self.schema.fields):
                raise ValueError(f"{self.name}: version {v.number} is wider than the schema")

    # -- resolution -------------------------------------------------------------------------
    def column(self, name: str, columns: list[str] | None = None) -> str:
        """Resolve a declared column name against the schema (or given columns), ignoring case."""
        pool = columns if columns is not None else self.schema.fieldNames()
        if name in pool:
            return name
        lowered = {c.lower(): c for c in pool}
        if name.lower() in lowered:
            return lowered[name.lower()]
        raise KeyError(f"{self.name}: column {name!r} not found")

    def version(self, number: int | None) -> SchemaVersion | None:
        if number is None or not self.versions:
            return None
        for v in self.versions:
            if v.number == number:
                return v
        raise KeyError(f"{self.name}: no schema version {number}")

    def newest_version(self) -> int | None:
        return max((v.number for v in self.versions), default=None)

    def for_version(self, number: int | None) -> "DatasetSpec":
        """The spec with a version's key, partition and mode overrides applied."""
        v = self.version(number)
        if v is None:
            return self
        return replace(
            self,
            record_key=v.record_key or self.record_key,
            partition_by=v.partition_by or self.partition_by,
            mode=v.mode or self.mode,
        )

    def version_schema(self, number: int | None) -> StructType:
        """The file columns of a version, in file order."""
        v = self.version(number)
        if v is None:
            return self.schema
        return StructType([f for f in self.schema.fields if f.name not in v.missing][: v.column_count])


# -- JSON loading -----------------------------------------------------------------------------
def _field(entry) -> StructField:
    if isinstance(entry, str):
        name, type_text = entry.split(None, 1)
    else:
        name, type_text = entry["name"], entry["type"]
    dtype: DataType = parse_type(type_text)
    return StructField(name, dtype, True)


def spec_from_dict(d: dict) -> DatasetSpec:
    schema = StructType([_field(e) for e in d["columns"]])
    versions = tuple(
        SchemaVersion(
            number=int(v["number"]),
            column_count=int(v["columns"]),
            record_key=tuple(v["record_key"]) if v.get("record_key") else None,
            partition_by=v.get("partition_by"),
            mode=v.get("mode"),
            missing=tuple(v.get("missing", [])),
        )
        for v in d.get("versions", [])
    )
    transforms = tuple(
        Transform(t["name"], tuple(sorted((k, v) for k, v in t.items() if k != "name")))
        for t in d.get("transforms", [])
    )
    return DatasetSpec(
        name=d["name"],
        schema=schema,
        record_key=tuple(d["record_key"]),
        partition_by=d.get("partition_by"),
        mode=d.get("mode", UPSERT),
        versions=versions,
        request_column=d["request_column"] if "request_column" in d else "DI_REQTSN",
        sequence_column=d["sequence_column"] if "sequence_column" in d else "DI_SEQ_NR",
        file_column=d.get("file_column", "file_name"),
        tombstone_column=d.get("tombstone_column"),
        transforms=transforms,
        null_marker=d.get("null_marker", ""),
    )


def load_specs(path: str | Path) -> dict[str, DatasetSpec]:
    """Load every spec of a JSON file (a list of spec objects), keyed by name."""
    data = json.loads(Path(path).read_text())
    specs = [spec_from_dict(d) for d in data]
    return {s.name: s for s in specs}
