"""Sinks and jobs: exports write one file, snapshots replace one day whole, reloads leave other
partitions alone, master loads skip empty sources, guarded loads advance their mark only after a load."""

import os
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType

from quayside.operators import files as file_ops
from quayside.plans import export, landing, master_data, snapshot
from quayside.sources.extracts import read_extracts
from quayside.sources.lines import read_lines
from quayside.sources.tables import read_table

def ts(day):
    return datetime(2024, 3, day, tzinfo=timezone.utc)


SEG = "hcrmember string, engage_macro_segment int, engage_micro_segment int, ls_segment int, region string, interval_ending bigint"


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def data_files(path):
    return sorted(n for n in os.listdir(local(path)) if not n.startswith(("_", ".")))


def segments(spark):
    return spark.createDataFrame([("m1", 0, 3, 1, "north", 20240107), ("m2", 5, 0, 10, "south", 20240114),
                                  ("m2", 5, 0, 10, "south", 20240114), ("m3", None, 2, None, "north", 20240114)], SEG)


def test_export_writes_one_file_of_the_newest_partition(spark, workdir):
    path = f"{workdir}/export"
    cols = export.ENGAGEMENT_SCHEMA.fieldNames()
    export.export_latest(segments(spark), "interval_ending", cols, path, "member_engagement_segments")
    export.export_latest(segments(spark), "interval_ending", cols, path, "member_engagement_segments")
    assert len([n for n in data_files(path) if n.endswith(".csv")]) == 1
    got = sorted(tuple(r) for r in export.read_export(spark, path, export.ENGAGEMENT_SCHEMA).collect())
    assert got == [("m2", 5, 98), ("m2", 5, 98), ("m3", None, 2)]
    with open(os.path.join(local(path), data_files(path)[0])) as fh:
        assert fh.readline().strip() == "BUSPARTNER|ENGAGE_MACRO_SEGMENT|ENGAGE_MICRO_SEGMENT"


def test_export_missing_target_column_fails(spark, workdir):
    with pytest.raises(ValueError):
        export.export_latest(segments(spark), "interval_ending", ["HCRMEMBER", "NOPE"], f"{workdir}/x")


def test_snapshot_replaces_the_day_whole(spark, workdir):
    target = f"{workdir}/snap"
    src = segments(spark)
    snapshot.daily_snapshot(spark, src, target, "20240330", "region")
    snapshot.daily_snapshot(spark, src.where("region = 'south'"), target, "20240331", "region")
    schema = snapshot.daily_snapshot(spark, src.where("region = 'south'"), target, "20240330", "region")
    df = read_table(spark, target, schema)
    assert df.columns[-2:] == ["CALDAY", "REGION"]
    assert {(r.CALDAY, r.REGION) for r in df.collect()} == {("20240330", "south"), ("20240331", "south")}
    assert df.count() == 4


def test_snapshot_rejects_unknown_sub_partition_before_writing(spark, workdir):
    target = f"{workdir}/snap"
    with pytest.raises(ValueError):
        snapshot.daily_snapshot(spark, segments(spark), target, "20240330", "no_such_column")
    assert not os.path.exists(local(target))


def test_partition_reload_keeps_other_partitions(spark, workdir):
    target = f"{workdir}/q"
    schema = "hplant string, hsvtqtybu string, calday bigint"
    first = spark.createDataFrame([("p", "1.5", 1), ("p", "2", 2)], schema)
    master_data.partition_reload(spark, first, target, "calday", {"hsvtqtybu": DecimalType(10, 3)})
    day2 = data_files(f"{target}/calday=2")
    second = spark.createDataFrame([("p", " 3.25 ", 1), ("p", "12345678.1", 1), ("p", None, None)], schema)
    master_data.partition_reload(spark, second, target, "calday", {"hsvtqtybu": DecimalType(10, 3)})
    assert data_files(f"{target}/calday=2") == day2
    out = StructType([StructField("hplant", StringType()), StructField("hsvtqtybu", DecimalType(10, 3)),
                      StructField("calday", LongType())])
    got = Counter(tuple(r) for r in read_table(spark, target, out).collect())
    assert got == Counter([("p", Decimal("3.250"), 1), ("p", None, 1), ("p", None, None), ("p", Decimal("2.000"), 2)])


def test_master_load_empty_source_leaves_target(spark, workdir):
    target = f"{workdir}/articles"
    src = spark.createDataFrame([("a", " x ")], "hmaterial string, brand string")
    schema = StructType([StructField("hmaterial", StringType()), StructField("brand", StringType())])
    assert master_data.master_load(spark, src, target, schema)
    assert not master_data.master_load(spark, src.limit(0), target, schema)
    assert [tuple(r) for r in read_table(spark, target, schema).collect()] == [("a", "x")]


def test_guarded_load_advances_mark_only_after_loading(spark, workdir):
    listing = spark.createDataFrame([("s://b/f/A_DLT_1.csv", ts(2), 0), ("s://b/f/B_DLT_2.csv", ts(5), 10),
                                     ("s://b/f/notes.txt", ts(9), 1)], "path string, modification_time timestamp, size bigint")
    calls = []
    state = f"{workdir}/mark"
    out = master_data.master_load_if_new(spark, listing, "s://b/f/", state, lambda: calls.append(1), None).first()
    assert (out.new_files, out.loaded, out.last_file_path) == (2, True, "s://b/f/B_DLT_2.csv")
    again = master_data.master_load_if_new(spark, listing, "s://b/f/", state, lambda: calls.append(1)).first()
    assert (again.new_files, again.loaded) == (0, False) and len(calls) == 1
    assert master_data.read_mark(spark, state).path == "s://b/f/B_DLT_2.csv"


def test_new_files_law(spark):
    listing = spark.createDataFrame([(f"s://b/f/X_DLT_{d}.csv", ts(d), d) for d in range(1, 10)],
                                    "path string, modification_time timestamp, size bigint")

    def after(m):
        return {r.path for r in file_ops.files_since(listing, "s://b/f/", m).collect()}

    m1, m2 = ts(3), ts(6)
    between = {r.path for r in listing.where((F.col("modification_time") > m1) & (F.col("modification_time") <= m2)).collect()}
    assert after(m1) == after(m2) | between
    assert len(after(None)) == 9


def test_backfill_plan_skips_present_and_unknown(spark):
    ts = datetime(2024, 3, 30, tzinfo=timezone.utc)
    listing = spark.createDataFrame([
        ("store://landing-prod/pos/P_I_DLT_20240330010000_0.csv", ts, 1),
        ("store://landing-prod/pos/P_I_DLT_20240329010000_0.csv", ts, 1),
        ("store://landing-prod/pos/P_I_DLT_20240301010000_0.csv", ts, 1),
        ("store://landing-prod/pos/FUL_notes.txt", ts, 1),
        ("store://landing-dev/pos/processed/20240329/P_I_DLT_20240329010000_0.csv", ts, 1),
    ], "path string, modification_time timestamp, size bigint")
    got = [tuple(r) for r in landing.backfill_plan(listing, date(2024, 3, 31), 7).collect()]
    assert got == [("store://landing-prod/pos/P_I_DLT_20240330010000_0.csv",
                    "store://landing-dev/pos/P_I_DLT_20240330010000_0.csv", "20240330")]


def test_read_extract_files_and_lines(spark, workdir):
    root = local(workdir)
    os.makedirs(f"{root}/in/sub", exist_ok=True)
    with open(f"{root}/in/A_B_DLT_20240101000000_0.csv", "w") as fh:
        fh.write("x|y|z\na|1|1.005\nb|2\n")
    with open(f"{root}/in/sub/A_B_DLT_20240102000000_0.csv", "w") as fh:
        fh.write('x|y\n""|bad|1,5\n')
    schema = StructType([StructField("a", StringType()), StructField("b", IntegerType()),
                         StructField("c", DecimalType(17, 2))])
    got = sorted((tuple(r) for r in read_extracts(spark, f"{workdir}/in", schema, recursive=True).collect()),
                 key=str)
    assert got == sorted([("a", 1, Decimal("1.01"), "A_B_DLT_20240101000000_0.csv"),
                          ("b", 2, None, "A_B_DLT_20240101000000_0.csv"),
                          (None, None, Decimal("15.00"), "A_B_DLT_20240102000000_0.csv")], key=str)
    lines = read_lines(spark, f"{workdir}/in")
    headers = {r.line for r in lines.where("line_number = 1").collect()}
    assert headers == {"x|y|z", "x|y"}
    assert lines.where("line_number > 1").count() == 3


def test_drop_partition_removes_rows_and_catalog_entries(spark, workdir):
    import uuid

    from quayside.operators import catalog, sinks

    target = f"{workdir}/snap"
    src = segments(spark)
    name = f"snap_{uuid.uuid4().hex[:8]}"
    snapshot.daily_snapshot(spark, src, target, "20240330", "region", table_name=name)
    schema = snapshot.daily_snapshot(spark, src, target, "20240331", "region", table_name=name)
    assert len(catalog.partition_values(spark, name)) == 4
    data_schema = StructType([f for f in schema.fields if f.name not in ("CALDAY", "REGION")] +
                             [StructField("REGION", StringType())])
    sinks.drop_partition(spark, target, "CALDAY", "20240330", data_schema, name, ["REGION"])
    assert sorted(catalog.partition_values(spark, name)) == ["CALDAY=20240331/REGION=north", "CALDAY=20240331/REGION=south"]
    assert {r.CALDAY for r in read_table(spark, target, schema).collect()} == {"20240331"}


def test_place_column_and_record_key(spark):
    from quayside.functions.columns import place_column, record_key_text

    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert place_column(df, "c", position=0).columns == ["c", "a", "b"]
    assert place_column(df, "a", after="b").columns == ["b", "a", "c"]
    assert df.select(record_key_text("a", "c")).first()[0] == '{"a":1,"c":3}'


def test_csv_to_parquet_and_archive_replay_from_files(spark, workdir):
    from quayside.plans.change_ingest import read_keyed, replay_archive
    from quayside.spec import DatasetSpec

    root = local(workdir)
    os.makedirs(f"{root}/archive/processed/20240101", exist_ok=True)
    # invented extracts: two archived deltas and one full extract that the exclude pattern skips
    files = {"S_F_DLT_20240101000000_0.csv": ["20240101000000000000001|1|k1|5", "20240101000000000000001|2|k2|6"],
             "S_F_DLT_20240102000000_0.csv": ["20240102000000000000001|1|k1|7"],
             "S_F_FUL_20240102_20240102000000_0.csv": ["20240103000000000000001|1|k1|9"]}
    for name, lines in files.items():
        with open(f"{root}/archive/processed/20240101/{name}", "w") as fh:
            fh.write("DI_REQTSN|DI_SEQ_NR|k|qty\n" + "\n".join(lines) + "\n")
    schema = StructType([StructField("DI_REQTSN", StringType()), StructField("DI_SEQ_NR", IntegerType()),
                         StructField("k", StringType()), StructField("qty", IntegerType())])
    spec = DatasetSpec(name="t", schema=schema, record_key=("k",), partition_by=None)
    table = f"{workdir}/replayed"
    replay_archive(spark, spec, f"{workdir}/archive", "S_F_*", table, exclude="*_FUL_*")
    probe = spark.createDataFrame([], "DI_REQTSN string, DI_SEQ_NR int, k string, qty int, file_name string")
    assert {(r.k, r.qty) for r in read_keyed(spark, spec, probe, table).collect()} == {("k1", 7), ("k2", 6)}

    full = f"{workdir}/full"
    assert master_data.csv_to_parquet(spark, f"{workdir}/archive", schema, full)
    got = spark.read.parquet(full)
    assert got.count() == 4 and got.select("date_ingested").distinct().count() == 1


def test_version_gate_stops_before_reading_data(spark):
    from quayside.datasets import feed
    from quayside.operators.schema import require_versions, version_gate

    header29 = "|".join(feed("availability_lines").schema.fieldNames()[:29])
    lines = spark.createDataFrame([("a.csv", 1, header29), ("a.csv", 2, "x"), ("b.csv", 1, "a|b|c")],
                                  "file_path string, line_number bigint, line string")
    gate = version_gate(lines, feed("availability_lines"), expected=1)
    assert {(r.file_path, r.version, r.passed) for r in gate.collect()} == {("a.csv", 1, True), ("b.csv", 0, False)}
    with pytest.raises(ValueError):
        require_versions(gate)


def test_failed_guarded_load_keeps_the_mark(spark, workdir):
    listing = spark.createDataFrame([("s://b/f/A_DLT_1.csv", ts(2), 5)], "path string, modification_time timestamp, size bigint")
    state = f"{workdir}/mark"

    def failing_load():
        raise RuntimeError("load failed")

    with pytest.raises(RuntimeError):
        master_data.master_load_if_new(spark, listing, "s://b/f/", state, failing_load, None)
    assert master_data.read_mark(spark, state) is None


def test_text_partition_values_keep_leading_zeros(spark, workdir):
    from quayside.operators import sinks

    target = f"{workdir}/plants"
    df = spark.createDataFrame([("0010", 1), ("10", 2)], "plant string, n int")
    sinks.overwrite_partitions(df, target, "plant")
    schema = StructType([StructField("n", IntegerType()), StructField("plant", StringType())])
    assert sorted(r.plant for r in read_table(spark, target, schema).collect()) == ["0010", "10"]


def test_doubled_quotes_inside_quoted_fields(spark, workdir):
    root = local(workdir)
    os.makedirs(f"{root}/q", exist_ok=True)
    with open(f"{root}/q/A_B_DLT_20240101000000_0.csv", "w") as fh:
        fh.write('a|b\n"say ""hi"""|"x|y"\n')
    schema = StructType([StructField("a", StringType()), StructField("b", StringType())])
    got = [tuple(r) for r in read_extracts(spark, f"{workdir}/q", schema).select("a", "b").collect()]
    assert got == [('say "hi"', "x|y")]


def test_newest_partition_from_catalog(spark, workdir):
    import uuid

    from quayside.sources.tables import newest_catalog_partition

    target = f"{workdir}/seg"
    name = f"seg_{uuid.uuid4().hex[:8]}"
    schema = StructType([StructField("hcrmember", StringType()), StructField("interval_ending", LongType())])
    src = spark.createDataFrame([("a", 20240107), ("b", 20240114), ("c", 9)], "hcrmember string, interval_ending bigint")
    master_data.master_load(spark, src, target, schema, ["interval_ending"], append=True, table_name=name)
    assert newest_catalog_partition(spark, name, "interval_ending") == 20240114


def test_extract_folder_ingest_gates_each_file(spark, workdir):
    from quayside.datasets import feed
    from quayside.plans.change_ingest import ingest_extract_folder, read_keyed

    spec = feed("target_group_changes")
    names = spec.schema.fieldNames()
    root = local(workdir)
    os.makedirs(f"{root}/tg", exist_ok=True)
    # invented target-group extracts: a version 1 file (13 columns), a version 2 file (14) and a bad one
    def line(width, **values):
        return "|".join(values.get(n, "") for n in names[:width])

    common = dict(DI_SEQ_NR="1", HVALIDFRM="20240101", HVALIDTO="99991231", HCRMKTGGP="G1", HBPARTNER="BP1")
    v1 = "|".join(names[:13]) + "\n" + line(13, DI_REQTSN="20240101010000000000001", HCRMPTGGD="M1",
                                              HCMKCMETG="1.5", **common) + "\n"
    v2 = "|".join(names) + "\n" + line(14, DI_REQTSN="20240102010000000000001", HCRMPTGGD="M2",
                                         HCMKCMETG="2.5", FISCPER3="F03", **common) + "\n"
    bad = "|".join(names[:12]) + "\n" + "x|1\n"
    for name, text in [("CRM_TG_DLT_20240101010000_0.csv", v1), ("CRM_TG_DLT_20240102010000_0.csv", v2),
                       ("CRM_TG_DLT_20240103010000_0.csv", bad)]:
        with open(f"{root}/tg/{name}", "w") as fh:
            fh.write(text)
    table = f"{workdir}/tg_table"
    result = ingest_extract_folder(spark, spec, f"{workdir}/tg", table)
    assert result.counters["rows_read"] == 2 and result.counters["files_read"] == 2
    probe = spark.createDataFrame([], ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
                                  + ", file_name string")
    got = {(r.HCRMPTGGD, r.FISCPER3) for r in read_keyed(spark, spec, probe, table).collect()}
    assert got == {("M1", None), ("M2", "F03")}
    rejected = spark.read.parquet(f"{table}_logs/rejected_files").collect()
    assert [(r.file_path.rsplit("/", 1)[-1], r.column_count) for r in rejected] == [("CRM_TG_DLT_20240103010000_0.csv", 12)]
    with pytest.raises(ValueError):
        ingest_extract_folder(spark, spec, f"{workdir}/tg", f"{workdir}/strict", expected_version=2)
