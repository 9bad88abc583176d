"""Latest-wins merge of a change batch into a keyed, partitioned table.

Merge rules:

1. Identity is (partition value, record key); null key parts are equal to each other.
2. The row with the greatest ``precombine_key`` wins; on a tie an incoming row beats the stored one,
   and among incoming rows the later file (``file_order``) wins. Remaining ties go to a tombstone, then to the
   greatest hash of the row, so a re-run picks the same row.
3. The winner replaces the whole stored row.
4. A winning tombstone removes the identity; tombstones are not retained, so an older row arriving
   later brings the identity back.

The merge is one window over (stored rows of the touched partitions) UNION (batch rows), dealt out by
identity. Spark plans ``row_number() = 1`` with a partial ``WindowGroupLimit`` before that shuffle, so each
task forwards at most one row per identity: a hot identity cannot pile up in one task. Only winners are
then shuffled again, by partition, for the write. Where no identity is that frequent, ``parts`` deals the rows out
by partition from the start, and the winners can be written where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import FILE_NAME, PRECOMBINE_KEY

INCOMING = "_incoming"
FILE_ORDER = "_file_order"
PART = "_part"
TIE = "_tie"
HELPER_COLUMNS = (INCOMING, FILE_ORDER)
LINEAGE = (PRECOMBINE_KEY, FILE_NAME, "date_ingested")


def newest_per_identity(df: DataFrame, identity: list[str], order: list[Column]) -> DataFrame:
    """Keep one row per identity: the first in ``order``."""
    w = Window.partitionBy(*identity).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def with_merge_helpers(df: DataFrame, incoming: bool, file_order: Column | None) -> DataFrame:
    """Add the ordering helpers of the merge: the incoming flag and the file order."""
    if incoming:
        order = file_order if file_order is not None else F.col(FILE_NAME)
        return df.select(*df.columns, F.lit(1).alias(INCOMING), order.cast("string").alias(FILE_ORDER))
    return df.select(*df.columns, F.lit(0).alias(INCOMING), F.lit(None).cast("string").alias(FILE_ORDER))


def row_hash(columns: list[str]) -> Column:
    business = [c for c in columns if c not in LINEAGE and c not in HELPER_COLUMNS]
    return F.xxhash64(*business) if business else F.lit(0)


def merge_order(columns: list[str], tombstone: str | None = None, tie: Column | None = None) -> list[Column]:
    return [
        F.col(PRECOMBINE_KEY).desc_nulls_last(),
        F.col(INCOMING).desc(),
        F.col(FILE_ORDER).desc_nulls_last(),
        *([is_tombstone(tombstone).desc()] if tombstone else []),
        (row_hash(columns) if tie is None else tie).desc(),
    ]


def is_tombstone(flag: str, marker: str = "true") -> Column:
    return F.col(flag).eqNullSafe(F.lit(marker))


def merge_winners(batch: DataFrame, identity: list[str], stored: DataFrame | None = None, file_order: Column | None = None,
                  tombstone: str | None = None, parts: Column | None = None) -> DataFrame:
    """Winner per identity over batch and stored rows, tombstones included, with an ``_incoming`` flag.

    ``parts`` tells into how many parts the rows of a partition (the identity's first column) are dealt out. All rows of an
    identity then meet in one task, and those of a partition stay together.
    """
    rows = with_merge_helpers(batch, True, file_order)
    if stored is not None:
        rows = rows.unionByName(with_merge_helpers(stored.select(*batch.columns), False, None))
    tie = None
    if parts is not None:
        part = F.pmod(F.xxhash64(*identity), parts)
        rows = rows.select("*", part.alias(PART), row_hash(batch.columns).alias(TIE)).repartition(identity[0], PART)
        # The sort starts with the key, which tells more rows apart than their partition.
        identity, tie = [*identity[1:], identity[0], PART], F.col(TIE)
    winners = newest_per_identity(rows, identity, merge_order(batch.columns, tombstone, tie))
    return winners.drop(FILE_ORDER, PART, TIE)


def upsert(batch: DataFrame, identity: list[str], stored: DataFrame | None = None, file_order: Column | None = None,
           tombstone: str | None = None, parts: Column | None = None) -> DataFrame:
    """The merged rows of the touched identities: batch winners applied over the stored rows."""
    winners = merge_winners(batch, identity, stored, file_order, tombstone, parts)
    if tombstone:
        winners = winners.where(~is_tombstone(tombstone))
    return winners.drop(INCOMING)


def upsert_files_in_order(batch: DataFrame, identity: list[str], stored: DataFrame | None, file_order: Column | None,
                          tombstone: str) -> DataFrame:
    """The merged rows after applying the batch's files one after another, deletes included."""
    rows = with_merge_helpers(batch, True, file_order)
    if stored is not None:
        rows = rows.unionByName(with_merge_helpers(stored.select(*batch.columns), False, None))
    return apply_files_in_order(rows, identity, tombstone, batch.columns)


def dedup_batch(batch: DataFrame, identity: list[str], file_order: Column | None = None, parts: Column | None = None) -> DataFrame:
    """The newest row per identity inside one batch (no stored side)."""
    return upsert(batch, identity, None, file_order, None, parts)


def apply_files_in_order(rows: DataFrame, identity: list[str], tombstone: str, columns: list[str]) -> DataFrame:
    """The state after applying the files of a batch one after another, for feeds with deletes.

    ``rows`` holds stored rows (``_incoming`` = 0) and batch rows (``_incoming`` = 1, with ``_file_order``). Per identity
    and file the newest row wins. A file's winner applies when nothing is stored or its ordering key is at least the stored
    one, and an applied tombstone removes the row, so an older row in a later file can bring it back.

    No file needs to be applied for that. A row or tombstone that no later file matches or exceeds is sure to apply, and
    between two of these nothing lasts. The first row among them is therefore what remains: as their keys fall from file
    to file, it is the one with the greatest key. Both windows spill, so an identity may occur in any number of files.
    """
    per_file = newest_per_identity(rows, [*identity, INCOMING, FILE_ORDER], merge_order(columns, tombstone))
    later = (Window.partitionBy(*identity).orderBy(F.col(INCOMING).desc(), F.col(FILE_ORDER).desc_nulls_last())
             .rowsBetween(Window.unboundedPreceding, -1))
    newest_later = F.max(PRECOMBINE_KEY).over(later)
    deleted = is_tombstone(tombstone) & (F.col(INCOMING) == 1)
    lasting = per_file.withColumn("_later", newest_later).where(
        ~deleted & (F.col("_later").isNull() | (F.col(PRECOMBINE_KEY) > F.col("_later"))))
    return newest_per_identity(lasting, identity, [F.col(PRECOMBINE_KEY).desc()]).select(*columns)
