"""Batch audits used to plan and check loads: per-file quality, partition touch maps, late rows,
merge change summaries, partition status and distinct-key estimates.

All are aggregations or windows over aggregated rows; none gathers a key's rows into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import file_name_time, load_type
from quayside.operators.filters import all_null, any_null


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str], right_names: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[r]) for c, r in zip(cols, right_names)])


def quality_by_file(df: DataFrame, keys: list[str], partition: str, ordering: list[str], file_column: str) -> DataFrame:
    null_key = all_null(keys)
    null_part = F.col(partition).isNull()
    null_order = any_null(ordering)
    return df.groupBy(file_column).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(null_key).alias("null_key_rows"),
        F.count_if(null_part).alias("null_partition_rows"),
        F.count_if(null_order).alias("null_ordering_rows"),
        F.count_if(~null_key & ~null_part & ~null_order).alias("accepted_rows"),
        F.count_distinct(F.col(partition)).alias("days"),
    ).select(
        F.col(file_column).alias("file_name"), "rows", "null_key_rows", "null_partition_rows",
        "null_ordering_rows", "accepted_rows", "days", load_type(file_column).alias("load_type"),
    )


def partition_touch(df: DataFrame, file_column: str, partition: str) -> DataFrame:
    return (df.where(F.col(partition).isNotNull())
              .groupBy(file_column, partition).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.col(file_column).alias("file_name"), F.col(partition).alias(partition.lower()), "rows"))


def late_rows(rows: DataFrame, identity: list[str], file_column: str, order_key: str, partition: str) -> DataFrame:
    """Per file, rows whose identity already had a greater ordering key in an earlier file.

    Files are ordered by the time in their name, then by name. The per-(identity, file) maxima are
    aggregated first, so the window over an identity holds one row per file, however hot the key.
    """
    ftime = file_name_time(file_column)
    per_file = rows.groupBy(*identity, file_column).agg(F.max(order_key).alias("_max"))
    w = (Window.partitionBy(*identity).orderBy(ftime.asc_nulls_first(), F.col(file_column))
         .rowsBetween(Window.unboundedPreceding, -1))
    prior = per_file.select(*identity, file_column, F.max("_max").over(w).alias("_prior")) \
                    .where(F.col("_prior").isNotNull())
    names = [f"_p{i}" for i in range(len(identity))]
    prior = prior.select(*[F.col(c).alias(n) for c, n in zip(identity, names)],
                         F.col(file_column).alias("_pfile"), "_prior")
    cond = _null_safe_on(rows, prior, identity, names) & (rows[file_column] == prior["_pfile"])
    joined = rows.join(prior, cond, "inner").where(F.col(order_key) < F.col("_prior"))
    return joined.groupBy(file_column).agg(
        F.count(F.lit(1)).alias("late_rows"), F.min(partition).alias("oldest_day")
    ).select(F.col(file_column).alias("file_name"), "late_rows", "oldest_day")


def change_summary(stored: DataFrame, batch: DataFrame, identity: list[str], order_key: str,
                   partition: str) -> DataFrame:
    """Classify batch winners against stored rows, per partition of the batch.

    Stored and batch rows are unioned and reduced per identity in one aggregation (no join): the
    greatest stored key and the greatest batch key decide insert, update or late.
    """
    both = (stored.select(*identity, F.col(order_key).alias("_s"), F.lit(None).cast("string").alias("_b"))
            .unionByName(batch.select(*identity, F.lit(None).cast("string").alias("_s"), F.col(order_key).alias("_b"))))
    per_identity = both.groupBy(*identity).agg(F.max("_s").alias("_s"), F.max("_b").alias("_b"))
    summary = per_identity.groupBy(partition).agg(
        F.count_if(F.col("_b").isNotNull() & F.col("_s").isNull()).alias("inserted"),
        F.count_if(F.col("_b").isNotNull() & F.col("_s").isNotNull() & (F.col("_b") >= F.col("_s"))).alias("updated"),
        F.count_if(F.col("_b").isNotNull() & F.col("_s").isNotNull() & (F.col("_b") < F.col("_s"))).alias("ignored_late"),
        F.count_if(F.col("_b").isNull()).alias("untouched"),
        F.count(F.col("_b")).alias("_winners"),
    )
    return summary.where(F.col("_winners") > 0).select(
        F.col(partition).alias(partition.lower()), *[F.col(c).cast("bigint").alias(c) for c in
                                                     ("inserted", "updated", "ignored_late", "untouched")])


def partition_status(batch: DataFrame, stored: DataFrame, partition: str) -> DataFrame:
    """Each distinct partition of the batch, 'existing' when the stored table holds it, else 'new'."""
    incoming = batch.select(F.col(partition).alias("_p")).distinct()
    present = stored.select(F.col(partition).alias("_s")).distinct()
    return incoming.join(present, incoming["_p"] == present["_s"], "left").select(
        F.col("_p").alias(partition.lower()),
        F.when(F.col("_s").isNotNull(), F.lit("existing")).otherwise(F.lit("new")).alias("status"),
    )


def approx_keys_per_partition(rows: DataFrame, keys: list[str], partition: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per partition; a key is the struct of its columns with a
    flag for each null part, since hashing passes over nulls."""
    return rows.groupBy(partition).agg(
        F.approx_count_distinct(F.struct(*keys, *(F.col(key).isNull() for key in keys)), rsd).cast("double").alias("approx_keys"),
        F.count(F.lit(1)).alias("rows"),
    ).select(F.col(partition).alias(partition.lower()), "approx_keys", "rows")


def preview(df: DataFrame, keys: list[str], n: int) -> DataFrame:
    """First ``n`` rows sorted by the key columns, then every other column, ascending, nulls first.

    Spark plans this as a per-task top-n followed by a merge of those small lists.
    """
    rest = [c for c in df.columns if c not in keys]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in [*keys, *rest]]).limit(n)
