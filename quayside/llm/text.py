"""Shared helpers for operators that work on one text column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Rows handled at once inside a task; results leave in batches of this size, so memory follows a few texts.
ROWS = 256

ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "binary": pa.binary(),
         "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64()),
         "array<struct<kind:string,start:long,end:long>>":
             pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))}


def with_text_columns(docs: DataFrame, columns: dict[str, str], start: Callable[[], Callable[[list[str]], list[list]]],
                      text: str = "text") -> DataFrame:
    """Append columns that are computed from each row's text.

    ``start`` runs once per task and returns the function that turns a list of texts into one list per new
    column. A null text counts as an empty one. An input column that bears the name of a new one is replaced.
    """
    taken = {name.lower() for name in columns}
    kept = [field for field in docs.schema.fields if field.name.lower() not in taken]
    names = [field.name for field in kept]
    added = StructType.fromDDL(", ".join(f"`{name}` {kind.replace('long', 'bigint')}" for name, kind in columns.items()))
    types = [ARROW[kind] for kind in columns.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                made = compute([value or "" for value in part.column(text).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in names), *map(pa.array, made, types)], names=[*names, *columns])

    return docs.mapInArrow(run, StructType([*kept, *added.fields]))


def share_of(doc_id: str, parts: int):
    """The part, from 0 to ``parts`` - 1, that a row falls into by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % parts
