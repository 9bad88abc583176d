"""A feed on trial in a development environment: load what production received lately, then compare the tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.datasets import feed
from quayside.functions.columns import PRECOMBINE_KEY, file_base_name
from quayside.plans.change_ingest import DEFAULT_RUN_TIME, IngestResult, accepted_rows, prepare, resolve
from quayside.plans.landing import BACKFILL_SQL, DEV, PROD, backfill_plan, list_files, listing
from quayside.plans.landing_zone import load_waiting
from quayside.plans.pos import FEED, LATEST_POS_ROWS_SQL, pos_batch
from quayside.sources import fs
from quayside.spec import DatasetSpec


def run_trial(spark: SparkSession, spec: DatasetSpec, production: str, development: str, table: str, as_of: date, days_ago: int = 7,
              run_time: datetime = DEFAULT_RUN_TIME) -> IngestResult | None:
    """One run of a feed on trial: copy the recent production extracts that its development folder lacks, then load every
    waiting file there and archive it.

    Production files are only read. Files archived by an earlier run count as present and are not loaded again; a failed
    load leaves all files waiting.
    """
    production, development = (f"{fs.qualified(spark, folder)}/" for folder in (production, development))
    files = list_files(spark, production)
    if fs.exists(spark, development):
        files = files.union(list_files(spark, development))
    lacking = backfill_plan(files, as_of, days_ago, production, development).select("source_path", "destination_path").collect()
    fs.copy_all(spark, lacking)
    return load_waiting(spark, spec, development, table, run_time)


def dev_trial_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, the rows of the production and the trial table, and how far they differ.

    A keyed table's row bears the greatest ordering key of its identity, so both tables follow from one aggregation of
    the extracts that each environment received; neither is written for the comparison.
    """
    paths, name = listing(spark, source_dir), file_base_name("path").alias("file_name")
    received = paths.groupBy(name).agg(F.max(F.col("path").startswith(f"{PROD}pos/")).alias("in_prod"),
                                       F.max(F.col("path").startswith(f"{DEV}pos/")).alias("in_dev")).where("in_prod or in_dev")
    batch = prepare(pos_batch(spark, source_dir), feed(FEED))
    own = resolve(feed(FEED), batch)
    rows = accepted_rows(batch, own, DEFAULT_RUN_TIME).join(received, F.col("fileName") == F.col("file_name"))
    tables = rows.groupBy(*own.identity).agg(*(F.max(F.when(F.col(f"in_{side}"), F.col(PRECOMBINE_KEY))).alias(side) for side in ("prod", "dev")))
    prod, dev = F.col("prod").isNotNull(), F.col("dev").isNotNull()
    return tables.groupBy("CALDAY").agg(
        F.count_if(prod).alias("prod_rows"), F.count_if(dev).alias("dev_rows"), F.count_if(prod & ~dev).alias("missing_rows"),
        F.count_if(dev & ~prod).alias("extra_rows"), F.count_if(F.col("prod") != F.col("dev")).alias("different_rows"))


# ---------------------------------------------------------------------------------------------
# SQL statements of the results (DuckDB, source tables registered as views under their names).
# ---------------------------------------------------------------------------------------------
TRIAL_ROWS_SQL = LATEST_POS_ROWS_SQL.replace("FROM pos_changes", f"""FROM (SELECT * FROM pos_changes WHERE file_name IN (
    SELECT regexp_extract(path, '([^/]*)$', 1) FROM (
      SELECT path FROM landing_files UNION ALL SELECT destination_path FROM ({BACKFILL_SQL})
    ) WHERE regexp_full_match(path, 'store://landing-dev/pos/[^/]*[.]csv')))""")


def _received(zone: str) -> str:
    rows = LATEST_POS_ROWS_SQL.replace("FROM pos_changes", f"""FROM (SELECT * FROM pos_changes WHERE file_name IN (
        SELECT regexp_extract(path, '([^/]*)$', 1) FROM landing_files WHERE starts_with(path, 'store://landing-{zone}/pos/')))""")
    return f"SELECT CALDAY, hash({', '.join(feed(FEED).record_key)}) AS k, precombine_key AS p FROM ({rows})"


TRIAL_RECONCILE_SQL = f"""
SELECT coalesce(a.CALDAY, b.CALDAY) AS CALDAY, count(a.p) AS prod_rows, count(b.p) AS dev_rows,
       count(a.p) FILTER (b.p IS NULL) AS missing_rows, count(b.p) FILTER (a.p IS NULL) AS extra_rows,
       count(*) FILTER (a.p <> b.p) AS different_rows
FROM ({_received('prod')}) a FULL JOIN ({_received('dev')}) b ON a.CALDAY = b.CALDAY AND a.k = b.k
GROUP BY 1
"""
