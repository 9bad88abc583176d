"""Every job with a SQL statement of its result returns exactly that result (as a multiset of rows),
on the smallest scale and on the tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from quayside.plans import availability, export, feeds, history, landing, master_data, pos, snapshot
from tests.support import compare, compare_keyed, duck

POS_ID = ["CALDAY", "HPATXTIME", "HPLANT", "HPAWID", "HPATNR", "HMATERIAL", "SALES_UNIT", "HEANUPC", "HSSINLFL", "HITMRET"]
KEYED = {
    pos.ingest_pos_upsert: POS_ID, pos.ingest_pos_incremental_merge: POS_ID, pos.ingest_rerun_same_batch: POS_ID,
    pos.archive_replay_pos: POS_ID, pos.keyed_table_rewrite: POS_ID, pos.table_mirror_prod_to_dev: POS_ID,
    availability.ingest_availability_versioned: ["CALDAY", "HPLANT", "HMATERIAL"],
    feeds.ingest_target_group_deletes: ["HVALIDFRM", "HVALIDTO", "HCRMPTGGD", "FISCPER3"],
    feeds.ingest_claim_items_by_year: ["DI_EXTR_YYYY", "MANDT", "DCRC_ID", "DCRC_POSNR"],
    feeds.ingest_picking_dedup_overwrite: ["start_time_date", "ID", "order_id", "picker_user_uid"],
    history.withdraw_faulty_extract: POS_ID,
    history.target_group_change_feed: ["HVALIDFRM", "HVALIDTO", "HCRMPTGGD", "FISCPER3"],
    snapshot.daily_snapshot_claims_current: ["DI_EXTR_YYYY", "MANDT", "DCRC_ID", "DCRC_POSNR"],
}

JOBS = [
    (pos.ingest_pos_upsert, pos.LATEST_POS_ROWS_SQL),
    (pos.ingest_pos_incremental_merge, pos.INCREMENTAL_POS_MERGE_SQL),
    (pos.ingest_rerun_same_batch, pos.LATEST_POS_ROWS_SQL),
    (pos.archive_replay_pos, pos.ARCHIVE_REPLAY_SQL),
    (pos.keyed_table_rewrite, pos.LATEST_POS_ROWS_SQL),
    (pos.table_mirror_prod_to_dev, pos.LATEST_POS_ROWS_SQL),
    (pos.duplicate_key_rows, pos.DUPLICATE_POS_ROWS_SQL),
    (pos.feed_quality_by_file, pos.FEED_QUALITY_SQL),
    (pos.partition_touch_map, pos.PARTITION_TOUCH_SQL),
    (pos.late_row_audit, pos.LATE_POS_ROWS_SQL),
    (pos.upsert_change_summary, pos.UPSERT_CHANGE_SUMMARY_SQL),
    (pos.batch_partition_diff, pos.BATCH_PARTITION_DIFF_SQL),
    (pos.batch_preview, pos.BATCH_PREVIEW_SQL),
    (availability.typed_extract_read, availability.TYPED_LINES_SQL),
    (availability.untyped_extract_read, availability.UNTYPED_LINES_SQL),
    (availability.header_probe, availability.HEADER_PROBE_SQL),
    (availability.schema_version_gate, availability.VERSION_GATE_SQL),
    (availability.availability_malformed_lines, availability.MALFORMED_LINES_SQL),
    (availability.unparsable_field_report, availability.UNPARSABLE_FIELDS_SQL),
    (availability.ingest_availability_versioned, availability.VERSIONED_AVAILABILITY_SQL),
    (availability.availability_rejected_files, availability.REJECTED_FILES_SQL),
    (feeds.ingest_target_group_deletes, feeds.LATEST_TARGET_GROUP_SQL),
    (feeds.ingest_cos_partition_overwrite, feeds.COS_ROWS_SQL),
    (feeds.ingest_claim_items_by_year, feeds.LATEST_CLAIM_ITEMS_SQL),
    (feeds.ingest_picking_dedup_overwrite, feeds.LATEST_PICKING_SQL),
    (feeds.delete_log_rows, feeds.DELETE_LOG_SQL),
    (feeds.cos_overwrite_file_by_file, feeds.COS_FILE_BY_FILE_SQL),
    (feeds.ingest_all_feeds_report, feeds.ALL_FEEDS_REPORT_SQL),
    (master_data.master_load_articles, master_data.ARTICLE_MASTER_SQL),
    (master_data.master_load_segments_append, master_data.SEGMENTS_APPEND_SQL),
    (master_data.master_load_if_new_files, master_data.IF_NEW_FILES_SQL),
    (master_data.partition_reload_quantities, master_data.QUANTITIES_RELOAD_SQL),
    (master_data.article_csv_full_load, master_data.ARTICLE_FULL_LOAD_SQL),
    (master_data.choice_struct_column, master_data.CHOICE_STRUCT_SQL),
    (master_data.dotted_date_to_long_query, master_data.DOTTED_DATE_SQL),
    (snapshot.daily_snapshot_segments, snapshot.SEGMENTS_SNAPSHOT_SQL),
    (snapshot.daily_snapshot_rerun_same_day, snapshot.SEGMENTS_SNAPSHOT_RERUN_SQL),
    (snapshot.daily_snapshot_claims_current, snapshot.CLAIMS_SNAPSHOT_SQL),
    (snapshot.daily_snapshot_csv_folder, snapshot.CSV_FOLDER_SNAPSHOT_SQL),
    (export.segment_export_latest, export.ENGAGEMENT_EXPORT_SQL),
    (export.generic_latest_export, export.SEGMENTS_EXPORT_SQL),
    (export.lifestyle_segment_recode, export.LIFESTYLE_RECODE_SQL),
    (landing.extract_file_attributes, landing.FILE_ATTRIBUTES_SQL),
    (landing.new_files_since_mark, landing.NEW_FILES_SQL),
    (landing.newest_file_per_feed, landing.NEWEST_FILE_SQL),
    (landing.extract_backlog_status, landing.BACKLOG_SQL),
    (landing.backfill_copy_plan, landing.BACKFILL_SQL),
    (history.target_group_change_feed, history.TARGET_GROUP_CHANGES_SQL),
    (history.withdraw_faulty_extract, history.WITHDRAWN_POS_SQL),
    (history.member_segment_history, history.SEGMENT_PERIODS_SQL),
]

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    roots = {}
    for scale in SCALES:
        path = os.path.join(data_root, scale)
        if not os.path.isdir(path):
            path = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
        roots[scale] = (path, duck(path))
    return roots


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, connections, scale, job, sql):
    path, con = connections[scale]
    if not os.path.isdir(path):
        pytest.skip(f"no {scale} tables")
    result = job(spark, path)
    if job in KEYED:
        problems = compare_keyed(result, con, sql, KEYED[job])
    else:
        problems = compare(result, con, sql)
    assert not problems, problems
