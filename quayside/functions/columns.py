"""Column expressions shared by the jobs. All are built-in Spark functions (JVM-side, codegen)."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

UTC = timezone.utc

# Lineage columns stored first in every keyed table, in this order.
PRECOMBINE_KEY = "precombine_key"
FILE_NAME = "fileName"
DATE_INGESTED = "date_ingested"
LINEAGE_COLUMNS = (PRECOMBINE_KEY, FILE_NAME, DATE_INGESTED)

# File-name layouts that carry an extract day, tried in this order:
#   <sys>_<feed>_DLT_<yyyyMMddHHmmss>...                 (delta: day from the request time)
#   <sys>_<feed>_FUL_<yyyyMMdd>_<yyyyMMddHHmmss>...      (full extract)
#   <sys>_<feed>_FUL_<range>_<yyyyMMdd>_<yyyyMMddHHmmss>... (full extract with a range token)
EXTRACT_DAY_PATTERNS = (
    r"_DLT_(\d{8})",
    r"_FUL_(\d{8})_\d{14}",
    r"_FUL_[^_]+_(\d{8})_\d{14}",
)


def precombine_key(request: Column | str, sequence: Column | str) -> Column:
    """Ordering key: first 14 characters of the request stamp, then the sequence zero-padded to 10.

    Compared as text. Callers drop rows with a null part first (``format_string`` renders null as text).
    """
    request = F.col(request) if isinstance(request, str) else request
    sequence = F.col(sequence) if isinstance(sequence, str) else sequence
    return F.concat(F.substring(request, 1, 14), F.format_string("%010d", sequence))


def run_timestamp(run_time: datetime) -> Column:
    """A run's ingest time as one literal, so every output of the run carries the same value."""
    if run_time.tzinfo is None:
        run_time = run_time.replace(tzinfo=UTC)
    return F.lit(run_time).cast("timestamp")


def run_day_text(run_time: datetime, fmt: str = "%Y-%m-%d") -> str:
    if run_time.tzinfo is None:
        run_time = run_time.replace(tzinfo=UTC)
    return run_time.astimezone(UTC).strftime(fmt)


def file_base_name(path: Column | str) -> Column:
    """Text after the last '/'."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_name_time(name: Column | str) -> Column:
    """The 14-digit request time embedded in an extract file name, as text (null when absent)."""
    name = F.col(name) if isinstance(name, str) else name
    return F.nullif(F.regexp_extract(name, r"_(\d{14})(?:_|\.|$)", 1), F.lit(""))


def load_type(name: Column | str) -> Column:
    """Third '_'-separated token of a file name (DLT, FUL, ...); null when there are fewer tokens."""
    name = F.col(name) if isinstance(name, str) else name
    tokens = F.split(name, "_")
    return F.when(F.size(tokens) >= 3, F.element_at(tokens, 3))


def extract_day(name: Column | str) -> Column:
    """Extract day (yyyyMMdd text) from the first matching file-name layout, else null."""
    name = F.col(name) if isinstance(name, str) else name
    name = F.when(name.endswith(".csv"), name)
    return F.coalesce(*[F.nullif(F.regexp_extract(name, p, 1), F.lit("")) for p in EXTRACT_DAY_PATTERNS])


def unarchived_path(path: Column | str) -> Column:
    """Path with the archive part ('processed/' through the last '/') removed; a path with
    'processed/' but no folder after it only loses 'processed/'."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_replace(path, r"processed/(.*/)?", "")


def bucket_of(path: Column | str) -> Column:
    path = F.col(path) if isinstance(path, str) else path
    return F.nullif(F.regexp_extract(path, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/]*)", 1), F.lit(""))


def folder_of(path: Column | str) -> Column:
    """Text after the bucket's '/' up to the last '/', without it."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*/(.*)/[^/]*$", 1)


def year_partition(day_number: Column | str) -> Column:
    """yyyy text from a yyyyMMdd number; null unless the number has exactly eight digits."""
    day_number = F.col(day_number) if isinstance(day_number, str) else day_number
    text = day_number.cast("string")
    return F.when(F.regexp_like(text, F.lit(r"^\d{8}$")), F.substring(text, 1, 4))


def day_partition(ts: Column | str) -> Column:
    """Timestamp to a yyyy-MM-dd partition string."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "yyyy-MM-dd")


def dotted_date_to_long(text: Column | str) -> Column:
    """Remove every '.', then read an optional sign and digits (blanks around ignored) as bigint."""
    text = F.col(text) if isinstance(text, str) else text
    stripped = F.trim(F.regexp_replace(text, r"\.", ""))
    return F.when(F.regexp_like(stripped, F.lit(r"^[+-]?\d+$")), stripped.try_cast("bigint"))


def snapshot_day(day: str | None = None, previous_day: bool = False, today: datetime | None = None) -> str:
    """The snapshot day as yyyyMMdd text: a given day wins, else today (UTC), or yesterday when asked."""
    if day:
        datetime.strptime(day, "%Y%m%d")
        return day
    now = today or datetime.now(UTC)
    if previous_day:
        now = now - timedelta(days=1)
    return now.strftime("%Y%m%d")


def clean_strings(df: DataFrame) -> DataFrame:
    """In every string column an empty string becomes null, then blanks are trimmed from both ends.

    The order matters: a value of spaces only ends as an empty string, not null. Tabs stay.
    One ``select`` keeps the plan flat however wide the table is.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            cols.append(F.trim(F.nullif(F.col(f.name), F.lit(""))).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def recode_sentinel(c: Column | str, value=0, replacement=98) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(value), F.lit(replacement)).otherwise(c)


def recode_map(c: Column | str, mapping: dict, default=99) -> Column:
    """Map codes through a literal table; unknown codes and null give the default."""
    c = F.col(c) if isinstance(c, str) else c
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), F.lit(default))


def upper_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.upper() for c in df.columns])


def conform_to(df: DataFrame, target_columns: list[str], renames: dict[str, str] | None = None) -> DataFrame:
    """Upper-case names, apply renames, keep the target's columns in target order.

    A target column the source lacks fails with a clear error.
    """
    out = upper_names(df)
    if renames:
        out = out.withColumnsRenamed({k.upper(): v for k, v in renames.items()})
    missing = [c for c in target_columns if c not in out.columns]
    if missing:
        raise ValueError(f"target columns missing from the source: {missing}")
    return out.select(*target_columns)


def move_last(df: DataFrame, column: str) -> DataFrame:
    return df.select(*[c for c in df.columns if c != column], column)


def lineage_first(df: DataFrame) -> DataFrame:
    return df.select(*LINEAGE_COLUMNS, *[c for c in df.columns if c not in LINEAGE_COLUMNS])


def record_key(*keys: str) -> Column:
    """A composite record identity (null parts allowed, compared null-safe by grouping)."""
    return F.struct(*[F.col(k) for k in keys])


def record_key_text(*keys: str) -> Column:
    """A printable form of the composite record identity."""
    return F.to_json(record_key(*keys))


def place_column(df: DataFrame, column: str, position: int | None = None, after: str | None = None) -> DataFrame:
    """Move ``column`` to a 0-based position, or right after another column."""
    rest = [c for c in df.columns if c != column]
    if after is not None:
        idx = rest.index(after) + 1
    elif position is not None:
        idx = max(0, min(position, len(rest)))
    else:
        idx = len(rest)
    return df.select(*rest[:idx], column, *rest[idx:])


def sequence_and_keys_first(df: DataFrame, sequence: list[str], keys: list[str]) -> DataFrame:
    """Ordering columns, then key columns, then the rest in their order."""
    first = [c for c in [*sequence, *keys] if c in df.columns]
    return df.select(*first, *[c for c in df.columns if c not in first])
