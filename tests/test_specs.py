"""Feed specs load from JSON, resolve keys ignoring case, and drive a load end to end."""

from datetime import datetime
from decimal import Decimal

from quayside.datasets import examples, feeds
from quayside.plans.change_ingest import ingest_batch, read_keyed


def test_specs_load():
    specs = {**feeds(), **examples()}
    assert {"pos_changes", "availability_lines", "target_group_changes", "cos_changes", "claim_items",
            "picking_sessions", "document_headers", "web_orders"} <= set(specs)
    av = specs["availability_lines"]
    assert [v.column_count for v in av.versions] == [29, 31, 33]
    assert len(av.version_schema(1)) == 29
    assert specs["picking_sessions"].column("id") == "ID"


def test_wide_decimal_feed_loads(spark, workdir):
    spec = examples()["web_orders"]
    # invented order lines
    rows = [("20240105010000000000001", 1, "o1", 1, "A", Decimal("1.123456789012345678901234"), datetime(2024, 1, 5, 1), 20240105, "W_O_DLT_20240105010000_0.csv"),
            ("20240105020000000000001", 1, "o1", 1, "A", Decimal("3.5"), datetime(2024, 1, 5, 2), 20240105, "W_O_DLT_20240105020000_0.csv")]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields) + ", file_name string"
    batch = spark.createDataFrame(rows, ddl)
    table = f"{workdir}/orders"
    result = ingest_batch(spark, spec, batch, table)
    assert result.counters["duplicate_key_rows"] == 2
    got = read_keyed(spark, spec, batch, table).collect()
    assert len(got) == 1 and got[0]["quantity"] == Decimal("3.5")


def test_full_extract_without_ordering_replaces_table(spark, workdir):
    spec = examples()["article_master_full"]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields) + ", file_name string"
    # invented article rows; the repeated article number stays (whole-table replacement keeps every row)
    first = spark.createDataFrame([("A1", "x", None, None, None, "EA", None, None, None, 20240101, 1, "M_A_FUL_1.csv"),
                                   ("A1", "y", None, None, None, "EA", None, None, None, 20240102, 2, "M_A_FUL_1.csv")], ddl)
    second = spark.createDataFrame([("B2", "z", None, None, None, "EA", None, None, None, 20240103, 3, "M_A_FUL_2.csv")], ddl)
    table = f"{workdir}/articles"
    r1 = ingest_batch(spark, spec, first, table, duplicate_log=f"{workdir}/dups")
    assert r1.counters["duplicate_key_rows"] == 2 and r1.counters["rows_accepted"] == 2
    ingest_batch(spark, spec, second, table)
    got = read_keyed(spark, spec, second, table).collect()
    assert [(r.hmaterial, r.precombine_key) for r in got] == [("B2", None)]


def test_version_overrides_key_partition_and_mode():
    from quayside.spec import spec_from_dict

    spec = spec_from_dict({
        "name": "sales", "columns": ["DI_REQTSN string", "DI_SEQ_NR int", "A string", "B string", "DAY bigint"],
        "record_key": ["A"], "partition_by": "DAY", "mode": "upsert",
        "versions": [{"number": 1, "columns": 4}, {"number": 2, "columns": 5, "record_key": ["A", "B"],
                                                    "mode": "overwrite_partitions"}]})
    assert spec.for_version(1).record_key == ("A",) and spec.for_version(1).mode == "upsert"
    v2 = spec.for_version(2)
    assert v2.record_key == ("A", "B") and v2.mode == "overwrite_partitions" and v2.partition_by == "DAY"
    assert [f.name for f in spec.version_schema(1)] == ["DI_REQTSN", "DI_SEQ_NR", "A", "B"]


def test_dataset_steps(spark):
    from datetime import datetime as dt

    from quayside.plans.hooks import apply_transforms, transform
    from quayside.spec import DatasetSpec
    from pyspark.sql.types import StringType, StructField, StructType

    spec = DatasetSpec(name="x", schema=StructType([StructField("a", StringType())]), record_key=("a",),
                       partition_by=None, transforms=(transform("day_text", column="ts"),
                                                      transform("dotted_date", column="d"),
                                                      transform("default_column", column="k", type="int", value=0)))
    df = spark.createDataFrame([("x", dt(2024, 3, 5, 23, 0), "2024.03.05", None)], "a string, ts timestamp, d string, k int")
    row = apply_transforms(df, spec).first()
    assert (row.ts, row.k, row.d) == ("2024-03-05", 0, 20240305)
    assert apply_transforms(df, spec).columns[-1] == "d"


def test_command_line_folder_load_and_failure(spark, workdir):
    import os

    from quayside.__main__ import main

    root = workdir[len("file:"):] if workdir.startswith("file:") else workdir
    os.makedirs(f"{root}/in", exist_ok=True)
    names = ["DI_REQTSN", "DI_SEQ_NR", "BUKRS", "BELNR", "GJAHR", "BUDAT", "BKTXT"]
    with open(f"{root}/in/FI_BKPF_DLT_20240101010000_0.csv", "w") as fh:
        # invented document-header extract
        fh.write("|".join(names) + "\n20240101010000000000001|1|C1|D1|2024|20240101|hello\n")
    assert main(["ingest-folder", f"{workdir}/in", "--feed", "document_headers", "--table", f"{workdir}/t"]) == 0
    assert spark.read.parquet(f"{workdir}/t").count() == 1
    assert main(["ingest-folder", f"{workdir}/in", "--feed", "no_such_feed", "--table", f"{workdir}/u"]) == 1
