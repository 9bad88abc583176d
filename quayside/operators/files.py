"""Operators over object listings (path, modification time, size): lineage attributes, new files since
a mark, newest file per feed, files missing from another zone, and archive selection by name patterns.

Listings are tables like any other; every operator here is a DataFrame transformation.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import (
    bucket_of,
    extract_day,
    file_base_name,
    folder_of,
    load_type,
    unarchived_path,
)


def glob_to_regex(pattern: str) -> str:
    """A whole-string regex for a glob where '*' is any text and '?' one character."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def csv_files(listing: DataFrame, prefix: str = "") -> DataFrame:
    cond = F.col("path").endswith(".csv")
    if prefix:
        cond = cond & F.col("path").startswith(prefix)
    return listing.where(cond)


def file_attributes(listing: DataFrame) -> DataFrame:
    """Bucket, folder, file name, load type, extract day and archive-free path of each .csv object."""
    files = csv_files(listing)
    name = file_base_name("path")
    return files.select(
        "path",
        bucket_of("path").alias("bucket"),
        folder_of("path").alias("folder"),
        name.alias("file_name"),
        load_type(name).alias("load_type"),
        extract_day(name).alias("extract_day"),
        unarchived_path("path").alias("unarchived_path"),
    )


def files_since(listing: DataFrame, prefix: str, mark: datetime | None) -> DataFrame:
    """.csv objects under ``prefix`` modified strictly after ``mark`` (all of them when mark is None).

    For marks m1 < m2 the result for m1 is the result for m2 plus the files in (m1, m2].
    """
    files = csv_files(listing, prefix)
    if mark is not None:
        files = files.where(F.col("modification_time") > F.lit(mark).cast("timestamp"))
    return files.select("path", "modification_time", "size")


def newest_file(files: DataFrame, group: list[str] | None = None) -> DataFrame:
    """The newest file (greatest time, then greatest path) overall or per group; one row per group."""
    group = group or []
    order = [F.col("modification_time").desc(), F.col("path").desc()]
    if not group:
        return files.orderBy(*order).limit(1)
    w = Window.partitionBy(*group).orderBy(*order)
    return files.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def feed_of(prefix: str):
    """The folder right after ``prefix`` (the feed name)."""
    return F.regexp_extract(F.col("path"), "^" + re.escape(prefix) + r"([^/]+)/", 1)


def zone_key(prefix: str):
    """A path's key inside its zone: the text after ``prefix`` with any archive part removed."""
    return unarchived_path(F.expr(f"substring(path, {len(prefix) + 1})"))


def missing_files(source: DataFrame, destination: DataFrame, source_prefix: str, destination_prefix: str) -> DataFrame:
    """Source files whose zone key matches no destination key (an anti join on the key)."""
    src = source.withColumn("_key", zone_key(source_prefix))
    dst = destination.select(zone_key(destination_prefix).alias("_dkey")).distinct()
    return src.join(dst, src["_key"] == dst["_dkey"], "left_anti")


def archived_files(listing: DataFrame, archive_prefix: str, include: str, exclude: str | None = None) -> DataFrame:
    """Archived objects whose name matches ``include`` and not ``exclude`` (case-sensitive globs)."""
    name = file_base_name("path")
    cond = F.col("path").startswith(archive_prefix) & F.regexp_like(name, F.lit(glob_to_regex(include)))
    if exclude:
        cond = cond & ~F.regexp_like(name, F.lit(glob_to_regex(exclude)))
    return listing.where(cond).select("path", name.alias("file_name"), "modification_time", "size")
