"""Packing of documents into sequences of fixed size by exact complements.

Documents become token ids and are cut only where one is longer than a sequence. How many pieces have which length is
all that the plan needs, and there are no more lengths than places in a sequence, so the plan stays small for any
number of documents. It opens a sequence with the longest piece left and looks for one, two or three lengths that fill
the gap exactly; where there are none, it adds the longest piece that fits and looks again. Each pattern found is used
as often as its lengths last.
"""

from __future__ import annotations

import os
import re
import struct
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer

from quayside.llm.bpe import SPACE
from quayside.llm.text import ROWS

#: Tokens of a sequence, and the id that ends each document.
SIZE, END = 2048, 0
#: White space to Python, but not to Unicode.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: Runs of characters whose ids a task keeps; the store starts afresh when it is full. Longer runs are not kept.
STORE, KEPT_CHARS = 1_000_000, 64
#: Pieces of one length that are numbered together, about.
NUMBERED = 100_000


class StoredEncoder(dict):
    """The tokenizers library behind a store: a run of characters between white space is encoded when first met.

    Once the store is full, new runs are encoded each time; after as many of them again it starts afresh.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.runs, self.missed = re.compile(f"[^{SPACE}]+"), 0

    def __missing__(self, run: str) -> bytes:
        ids = self.library.encode(run, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        self.missed += 1
        if self.missed > 2 * STORE:
            self.clear()
            self.missed = 0
        if len(self) < STORE and len(run) <= KEPT_CHARS:
            self[run] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        runs = self.runs.findall(text) if any(map(text.__contains__, SEPARATORS)) else text.split()
        return b"".join(map(self.__getitem__, runs))


@lru_cache(maxsize=2)
def encoder(definition: str) -> StoredEncoder:
    """One encoder per worker and vocabulary; tasks that follow find its store filled."""
    return StoredEncoder(definition)


def cut_documents(docs: DataFrame, definition: str, size: int = SIZE, end: int = END, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """The pieces of all documents: key, ``piece`` (from 0), ``start`` (ids before it), ``length`` and ``token_ids``.

    ``definition`` is the content of the vocabulary's JSON file, whose tokens must not hold white space. Every document
    ends with the id ``end``, also a null or empty one, which has no other. Only documents of more than ``size`` ids
    have several pieces. Repeated rows are cut each; other columns are left out. No row moves between tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, last = encoder(definition), end.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part, rows = batch.slice(at, ROWS), []
                for place, value in enumerate(part.column(1).to_pylist()):
                    ids = own.encode(value or "") + last
                    rows += [(place, piece, start // 4, len(ids[start:start + 4 * size]) // 4, ids[start:start + 4 * size])
                             for piece, start in enumerate(range(0, len(ids), 4 * size))]
                places, *made = map(list, zip(*rows))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(places)), *map(pa.array, made, types)], names=names)

    names, types = [key, "piece", "start", "length", "token_ids"], [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    schema = StructType([docs.schema[key]]).add("piece", "integer").add("start", "long").add("length", "long").add("token_ids", "binary")
    return docs.select(key, text).mapInArrow(run, schema)


class Lengths:
    """How many pieces there are of each length, with an index of the sums of two lengths."""

    def __init__(self, counts: dict[int, int], size: int):
        self.left = np.zeros(size + 1, np.int64)
        for length, count in counts.items():
            self.left[length] = count
        here = (self.left > 0).astype(np.int64)
        self.sums = np.rint(np.convolve(here, here))[:size + 1].astype(np.int64)

    def take(self, need: Counter, times: int) -> None:
        for length, count in need.items():
            self.left[length] -= count * times
            if self.left[length] == 0:
                here = self.left > 0
                self.sums[length:] -= 2 * here[:len(self.sums) - length]
                if 2 * length < len(self.sums):
                    self.sums[2 * length] -= 1

    def filling(self, gap: int, used: Counter) -> tuple[int, ...]:
        """One, two or three lengths that add up to the gap, the longest first; none if there are none."""
        def free(*lengths: int) -> bool:
            wanted = used + Counter(lengths)
            return all(self.left[x] >= wanted[x] for x in lengths)

        if free(gap):
            return (gap,)
        if self.sums[gap]:
            half = np.arange(gap - 1, (gap - 1) // 2, -1)
            for longer in half[(self.left[half] > 0) & (self.left[gap - half] > 0)].tolist():
                if free(longer, gap - longer):
                    return longer, gap - longer
        firsts = np.arange(gap - 2, (gap - 1) // 3, -1)
        for first in firsts[(self.left[firsts] > 0) & (self.sums[gap - firsts] > 0)].tolist():
            rest = gap - first
            half = np.arange(min(first, rest - 1), (rest - 1) // 2, -1)
            for second in half[(self.left[half] > 0) & (self.left[rest - half] > 0)].tolist():
                if free(first, second, rest - second):
                    return first, second, rest - second
        return ()

    def longest(self, gap: int, used: Counter) -> int:
        """The longest length that fits into the gap and is left; 0 if there is none."""
        return next((x for x in np.flatnonzero(self.left[:gap + 1])[::-1].tolist() if self.left[x] > used[x]), 0)


def plan_sequences(counts: dict[int, int], size: int = SIZE) -> list[tuple[Counter, int]]:
    """Patterns of lengths that fill sequences, each with the number of sequences that use it."""
    lengths, plan = Lengths(counts, size), []
    while opening := lengths.longest(size, Counter()):
        need, gap = Counter([opening]), size - opening
        while gap:
            added = lengths.filling(gap, need) or (lengths.longest(gap, need),)
            if added == (0,):
                break
            need.update(added)
            gap -= sum(added)
        times = min(int(lengths.left[length]) // count for length, count in need.items())
        lengths.take(need, times)
        plan.append((need, times))
    return plan


def slots(plan: list[tuple[Counter, int]]) -> np.ndarray:
    """Where the pieces of each length go, one column per length and pattern, in order of length and number.

    The rows are: the length and the number of its first piece there as one integer, the first sequence, the pieces of
    this length in each sequence, and the place of the first of them.
    """
    columns, numbered, sequence = [], Counter(), 0
    for need, times in plan:
        offset = 0
        for length, count in need.items():
            columns.append(((length << 44) + numbered[length], sequence, count, offset))
            numbered[length] += count * times
            offset += length * count
        sequence += times
    return np.array(sorted(columns), np.int64).reshape(-1, 4).T


def pack(pieces: DataFrame, size: int = SIZE, keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Append ``sequence_id`` and ``offset`` to pieces: every sequence is filled without gaps from place 0 on.

    ``length`` must lie between 1 and ``size``; ``keys`` tell pieces apart, and equal ones get places of their own. The
    pieces are read several times, so write them first where they are costly to make. Columns of the new names are
    replaced. The driver gets one count per length. The pieces of a frequent length are numbered in many groups.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counts = {row.length: row.count_ for row in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("count_")).collect()}
    placed, groups = slots(plan_sequences(counts, size)), max(1, max(counts.values(), default=0) // NUMBERED)
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    first = grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n")).select(
        "length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    inside = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*keys)) - 1
    numbered = grouped.withColumn("_inside", inside).join(first, ["length", "_group"]).select(
        *pieces.columns, (F.col("_first") + F.col("_inside")).alias("_number"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("_number").to_numpy()
            at = np.searchsorted(placed[0], (length << 44) + number, side="right") - 1
            number = (length << 44) + number - placed[0][at]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), pa.array(placed[1][at] + number // placed[2][at]),
                 pa.array(placed[3][at] + number % placed[2][at] * length)], names=[*names, "sequence_id", "offset"])

    names = pieces.columns
    return numbered.mapInArrow(run, StructType([*pieces.schema.fields]).add("sequence_id", LongType()).add("offset", LongType()))
