"""Command line: ``python -m quayside <job> SOURCE_DIR [--show N]``.

Runs one job of ``quayside.plans`` on a folder of source tables and prints its result, or, with
``ingest-folder SOURCE_DIR --feed NAME --table PATH``, loads a folder of extract files of a declared feed
into its keyed table and prints the load report. Loads are stamped with the present time. A failing job exits with a
non-zero status. The session comes from the environment (``spark-submit`` settings or a local session); ``spark.checkpoint.dir`` must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import importlib
import logging
import sys
from datetime import datetime, timezone
from inspect import signature

JOBS = {
    "ingest-all": ("quayside.plans.feeds", "ingest_all_feeds_report"),
    "ingest-pos": ("quayside.plans.pos", "ingest_pos_upsert"),
    "ingest-availability": ("quayside.plans.availability", "ingest_availability_versioned"),
    "ingest-target-group": ("quayside.plans.feeds", "ingest_target_group_deletes"),
    "ingest-cos": ("quayside.plans.feeds", "ingest_cos_partition_overwrite"),
    "ingest-claims": ("quayside.plans.feeds", "ingest_claim_items_by_year"),
    "ingest-picking": ("quayside.plans.feeds", "ingest_picking_dedup_overwrite"),
    "master-articles": ("quayside.plans.master_data", "master_load_articles"),
    "reload-quantities": ("quayside.plans.master_data", "partition_reload_quantities"),
    "snapshot-segments": ("quayside.plans.snapshot", "daily_snapshot_segments"),
    "export-segments": ("quayside.plans.export", "segment_export_latest"),
    "backfill-plan": ("quayside.plans.landing", "backfill_copy_plan"),
    "backlog": ("quayside.plans.landing", "extract_backlog_status"),
}


def _ingest_folder(spark, args):
    from quayside.datasets import examples, feeds
    from quayside.operators.quality import report_frame
    from quayside.plans.change_ingest import ingest_extract_folder

    if not args.feed or not args.table:
        raise SystemExit("ingest-folder needs --feed and --table")
    specs = {**feeds(), **examples()}
    result = ingest_extract_folder(spark, specs[args.feed], args.source_dir, args.table,
                                   expected_version=args.expected_version)
    return report_frame(spark, [(result.dataset, result.counters)])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quayside")
    parser.add_argument("job", choices=sorted([*JOBS, "ingest-folder"]))
    parser.add_argument("source_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    parser.add_argument("--feed", help="declared feed of the extract files (ingest-folder)")
    parser.add_argument("--table", help="keyed table path (ingest-folder), or the folder for all tables (ingest-all)")
    parser.add_argument("--expected-version", type=int, default=None, help="stop before loading when a file has another version")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"quayside-{args.job}").config("spark.sql.session.timeZone", "UTC")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    try:
        if args.job == "ingest-folder":
            result = _ingest_folder(spark, args)
        else:
            module, name = JOBS[args.job]
            job = getattr(importlib.import_module(module), name)
            given = {"run_time": datetime.now(timezone.utc), "tables": args.table}
            result = job(spark, args.source_dir, **{key: value for key, value in given.items() if key in signature(job).parameters})
        result.show(args.show, truncate=False)
    except Exception:
        logging.getLogger("quayside").exception("job %s failed", args.job)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
