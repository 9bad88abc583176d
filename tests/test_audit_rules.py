"""Audits, probes and listings on small made-up tables, with expected rows worked out by hand."""
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from quayside.datasets import feed
from quayside.plans import availability, landing, pos
from quayside.plans.change_ingest import ingest_lines
from quayside.sources.lines import split_fields
from quayside.sources.tables import read_table
from quayside.spec import DatasetSpec, SchemaVersion

OLD, NEW, LAST = "BW_POS_DLT_20240201000000_0.csv", "BW_POS_DLT_20240302000000_0.csv", "BW_POS_FUL_20240303_20240303000000_0.csv"


def sale(file_name, day=20240101, till="T1", order=5, sequence=1, store="S1"):
    return {"file_name": file_name, "CALDAY": day, "HPAWID": till, "HPLANT": store, "DI_SEQ_NR": sequence,
            "DI_REQTSN": order and f"202401010000{order:02d}123456789"}


SALES = [
    sale(OLD), sale(OLD, till="T2", order=9), sale(OLD, till="T3"), sale(OLD, day=None), sale(OLD, till=None, store=None), sale(OLD, order=None),
    sale(NEW, order=6), sale(NEW, till="T2", order=8), sale(NEW, till="T2", order=8), sale(NEW, till="T4"), sale(NEW, day=20240105),
    sale(LAST, order=4), sale(LAST, day=20240105, order=7),
]


@pytest.fixture(scope="module")
def folder(spark):
    from quayside.session import fresh_dir

    root = fresh_dir(spark, "tests")
    schema = feed("pos_changes").schema
    names = [*schema.fieldNames(), "file_name"]
    columns = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields), "file_name string"])
    spark.createDataFrame([tuple(row.get(name) for name in names) for row in SALES], columns).write.parquet(f"{root}/pos_changes.parquet")

    header = "|".join(f"C{at}" for at in range(28)) + "|_hoodie_is_deleted"
    good = "202401|1|P1|M|20240101" + "|" * 24
    lines = [("f/a.csv", 1, header), ("f/a.csv", 2, good), ("f/a.csv", 3, good[:-1]), ("f/a.csv", 4, good.replace("|P1|", '|"P|1"|')),
             ("f/a.csv", 5, good.replace("|M|", '|TV 55" wide|')), ("f/a.csv", 6, "202401|x|P1|M|2024-01-01" + "|" * 7 + "|5.0-|1,5" + "|" * 15),
             ("f/a.csv", 7, "202401|b|P1|M|" + "|" * 24), ("f/b.csv", 1, "A|B")]
    spark.createDataFrame(lines, "file_path string, line_number bigint, line string").write.parquet(f"{root}/availability_lines.parquet")

    files = [("store://landing-prod/pos/a_DLT_1.csv", 1, 10), ("store://landing-prod/pos/b_DLT_1.csv", 2, 0), ("store://landing-prod/pos/c_DLT_1.csv", 2, 5),
             ("store://landing-prod/pos/z.txt", 9, 5), ("store://landing-prod/cos/d.csv", 3, 5), ("store://landing-dev/pos/processed/20240101/a_DLT_1.csv", 4, 1),
             ("store://landing-dev/cos/d.csv", 4, 1)]
    listed = [(path, datetime(2024, 1, day, tzinfo=timezone.utc), size) for path, day, size in files]
    spark.createDataFrame(listed, "path string, modification_time timestamp, size bigint").write.parquet(f"{root}/landing_files.parquet")
    return root


def found(df):
    return {tuple(row) for row in df.collect()}


def test_files_are_profiled(spark, folder):
    assert found(pos.feed_quality_by_file(spark, folder)) == {
        (OLD, 6, 1, 1, 1, 3, 1, "DLT"), (NEW, 5, 0, 0, 0, 5, 2, "DLT"), (LAST, 2, 0, 0, 0, 2, 2, "FUL")}
    assert found(pos.partition_touch_map(spark, folder)) == {
        (OLD, 20240101, 5), (NEW, 20240101, 4), (NEW, 20240105, 1), (LAST, 20240101, 1), (LAST, 20240105, 1)}


def test_late_rows_and_changes_of_a_batch(spark, folder):
    assert found(pos.late_row_audit(spark, folder)) == {(NEW, 2, 20240101), (LAST, 1, 20240101)}
    assert found(pos.upsert_change_summary(spark, folder)) == {(20240101, 1, 1, 1, 1), (20240105, 1, 0, 0, 0)}
    assert found(pos.batch_partition_diff(spark, folder)) == {(20240101, "existing"), (20240105, "new")}


def test_preview_sorts_nulls_first(spark, folder):
    first = pos.batch_preview(spark, folder, n=3).select("HPLANT", "HPAWID", "DI_REQTSN", "CALDAY").collect()
    assert [tuple(row) for row in first] == [(None, None, "20240101000005123456789", 20240101), ("S1", "T1", None, 20240101),
                                             ("S1", "T1", "20240101000004123456789", 20240101)]


def test_estimated_keys_tell_null_parts_apart(spark):
    from quayside.operators.audits import approx_keys_per_partition

    rows = spark.createDataFrame([(1, "a", None), (1, None, "a"), (1, "a", None), (1, None, None)], "day int, p string, q string")
    assert found(approx_keys_per_partition(rows, ["p", "q"], "day")) == {(1, 3.0, 4)}


def test_headers_and_lines(spark, folder):
    assert found(availability.header_probe(spark, folder)) == {("f/a.csv", 29, 29, 6), ("f/b.csv", 2, None, 0)}
    assert found(availability.availability_malformed_lines(spark, folder)) == {("f/a.csv", 3, 29, 28)}
    assert found(availability.unparsable_field_report(spark, folder)) == {
        ("f/a.csv", "DI_SEQ_NR", 2, "b"), ("f/a.csv", "CALDAY", 1, "2024-01-01"), ("f/a.csv", "HSQTYBU", 1, "5.0-")}


def test_listings(spark, folder):
    def day(number):
        return datetime(2024, 1, number)

    assert found(landing.newest_file_per_feed(spark, folder)) == {
        ("pos", "store://landing-prod/pos/c_DLT_1.csv", day(2)), ("cos", "store://landing-prod/cos/d.csv", day(3))}
    assert found(landing.extract_backlog_status(spark, folder)) == {("pos", 3, 2, day(2), 1), ("cos", 1, 0, None, 0)}


@pytest.mark.parametrize("line", ['TV|55" screen|x', '"a|b"|c', '"say ""hi"""|x|', "||", "a", 'x|"q"', 'a"b|c"d|e'])
def test_lines_split_as_the_csv_parser_splits_them(spark, line):
    count = len(spark.createDataFrame([(line,)], "line string").select(split_fields("line")).first()[0])
    parsed = F.from_csv("line", F.lit(", ".join(f"c{at} string" for at in range(count))), {"sep": "|", "quote": '"', "escape": '"'})
    row = spark.createDataFrame([(line,)], "line string").select(split_fields("line").alias("own"), parsed.alias("parsed")).first()
    assert [field or None for field in row.own] == list(row.parsed)


COSTS = DatasetSpec("costs", feed("valued_cos_lines").schema, ("HPLANT", "HMATERIAL", "HPYEQFLG"), "CALDAY", versions=(
    SchemaVersion(1, 13, record_key=("HPLANT",), missing=("HPYEQFLG",)), SchemaVersion(2, 14)))


def cost_lines(spark, *files):
    rows = [(f"store://x/{name}", at + 1, line) for name, *lines in files for at, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_number bigint, line string")


def test_each_schema_version_is_loaded_with_its_own_key(spark, workdir):
    head1, head2 = "|".join("h" * 13), "|".join("h" * 14)
    stamp = "20240101000000123456789"
    lines = cost_lines(
        spark, ("one.csv", head1, f"{stamp}|1|P1|A|1|EA|area", f"{stamp}|2|P1|B|1|EA|area"),
        ("two.csv", head2, f"{stamp}|3|P2|A|1|EA|1|area", f"{stamp}|4|P2|A|1|EA|2|area", f"{stamp}|5|P2|B|1|EA|1|area"), ("odd.csv", "a|b", "c|d"))
    run_time = datetime(2024, 4, 1, tzinfo=timezone.utc)
    result = ingest_lines(spark, COSTS, lines, f"{workdir}/costs", run_time)
    assert result.written and result.counters["rows_accepted"] == 5
    stored = spark.read.parquet(f"{workdir}/costs").select("HPLANT", "HMATERIAL", "HPYEQFLG", "HCO_AREA")
    assert found(stored) == {("P1", "B", None, "area"), ("P2", "A", 1, "area"), ("P2", "A", 2, "area"), ("P2", "B", 1, "area")}
    rejected = read_table(spark, f"{workdir}/costs_logs/rejected_files", spark.createDataFrame([], "file_path string, column_count int").schema)
    assert found(rejected) == {("store://x/odd.csv", 2)}
    with pytest.raises(ValueError, match="schema version check failed for 2 file"):
        ingest_lines(spark, COSTS, lines, f"{workdir}/none", run_time, expected_version=2)
    assert read_table(spark, f"{workdir}/none", stored.schema).count() == 0
