"""Batch quality checks: key statistics, the load report and duplicate-key rows.

Everything here is aggregation with map-side combine. Rows are never gathered per key: a key that
holds a third of the batch only costs one partial-aggregate entry per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.filters import all_null, any_null

REPORT_COLUMNS = (
    "rows_read", "key_rows", "null_key_rows", "null_partition_rows", "duplicate_key_rows",
    "rows_remaining", "rows_accepted", "files_read",
)

MOST_BITS = 1 << 26  # 8 MB of marks for repeated keys


def key_profile(df: DataFrame, keys: list[str], partition: str | None, ordering: list[str], file_column: str | None = None) -> DataFrame:
    """Per record-key group (nulls equal, partition ignored): rows, non-null request stamps, rows with a
    null partition, rows left after the key and partition filters, and accepted rows.

    One shuffle of the batch by key (with map-side combine) serves both the load counters and the
    duplicate-key log. Given ``file_column``, the same pass also counts per partition value and per file: ``_of`` tells
    whether a row is about a ``key``, a ``partition`` (``_part``) or a ``file`` (``_file``).
    """
    request = ordering[0] if ordering else None
    null_key = all_null(keys)
    null_part = F.col(partition).isNull() if partition else F.lit(False)
    remaining = ~null_key & ~null_part
    accepted = (remaining & ~any_null(ordering)) if ordering else remaining
    flagged = df.select(
        *keys,
        (F.col(request) if request else F.lit(1)).alias("_stamp"),
        null_part.alias("_np"),
        remaining.alias("_rem"),
        accepted.alias("_acc"),
        *([(F.col(partition) if partition else F.lit(None).cast("string")).alias("_part"), F.col(file_column).alias("_file")] if file_column else []),
    )
    counts = [
        F.count(F.lit(1)).alias("n"),
        F.count(F.col("_stamp")).alias("stamps"),
        F.count_if("_np").alias("np"),
        F.count_if("_rem").alias("rem"),
        F.count_if("_acc").alias("acc"),
    ]
    if file_column is None:
        return flagged.groupBy(*keys).agg(*counts)
    # Not by grouping sets: Spark would not find their cached result again in the duplicate log's join, but count anew.
    each = flagged.withColumn("_of", F.explode(F.array(F.lit("key"), F.lit("partition"), F.lit("file"))))
    groups = {"key": keys, "partition": ["_part"], "file": ["_file"]}
    return each.groupBy("_of", *[F.when(F.col("_of") == of, F.col(c)).alias(c) for of, columns in groups.items() for c in columns]).agg(*counts)


def counters_from_profile(profile: DataFrame, keys: list[str], files_read: int) -> dict[str, int]:
    """The load counters from a key profile (one small aggregation; counters reach the driver).

    rows_read: all rows; key_rows: at least one non-null key column; null_key_rows: the rest;
    null_partition_rows: null partition value; duplicate_key_rows: rows of key groups with more than one
    non-null request stamp; rows_remaining: after dropping all-null keys and null partitions;
    rows_accepted: of those, rows with both ordering columns; files_read: distinct files among accepted rows.
    """
    row = profile.agg(
        F.sum("n").alias("rows_read"),
        F.sum(F.when(~all_null(keys), F.col("n"))).alias("key_rows"),
        F.sum(F.when(all_null(keys), F.col("n"))).alias("null_key_rows"),
        F.sum("np").alias("null_partition_rows"),
        F.sum(F.when(F.col("stamps") > 1, F.col("n"))).alias("duplicate_key_rows"),
        F.sum("rem").alias("rows_remaining"),
        F.sum("acc").alias("rows_accepted"),
    ).first()
    counters = {k: int(row[k] or 0) for k in REPORT_COLUMNS if k != "files_read"}
    counters["files_read"] = int(files_read or 0)
    return {k: counters[k] for k in REPORT_COLUMNS}


def rows_with_marked_keys(df: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``df`` whose key is in ``groups``, and a few others: a filter before an exact join.

    Each key of ``groups`` marks one bit, chosen by its hash. With sixteen bits a key few other rows pass. The bits take at
    most 8 MB; if there are so many keys that these fill up, more rows pass.
    """
    bits = min(max(16 * groups.count(), 1 << 15), MOST_BITS)
    place = F.pmod(F.xxhash64(*keys), F.lit(bits))
    marks = (groups.select(F.bitmap_bucket_number(place).alias("_bucket"), F.bitmap_bit_position(place).alias("_bit"))
             .groupBy("_bucket").agg(F.bitmap_construct_agg("_bit").alias("_marks")))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_marks", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (F.bitmap_bucket_number(place) == F.col("_bucket")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    # A semi join, since Spark would move the exact join below an inner one.
    return df.join(F.broadcast(marks), marked, "left_semi")


def duplicate_rows_from_profile(df: DataFrame, profile: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose key group holds more than one non-null request stamp (null-safe semi join).

    Most rows have a key of their own. They are left out before the join, which then moves little more than its result.
    """
    aliases = [f"_g{i}" for i in range(len(keys))]
    repeated = profile.where(F.col("stamps") > 1)
    df = rows_with_marked_keys(df, repeated, keys)
    groups = repeated.select(*[F.col(k).alias(a) for k, a in zip(keys, aliases)])
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(groups[a]) for k, a in zip(keys, aliases)])
    return df.join(groups, cond, "left_semi")


REPORT_SCHEMA = "dataset string, " + ", ".join(f"{c} bigint" for c in REPORT_COLUMNS)


def report_frame(spark, reports: list[tuple[str, dict[str, int]]]) -> DataFrame:
    """Load reports (dataset name, counters) as a DataFrame, one row per dataset."""
    rows = [(name, *[int(c[k]) for k in REPORT_COLUMNS]) for name, c in reports]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
