"""The merge rules on a small keyed table: latest wins, late rows and late deletes are ignored,
incoming rows win ties, null key parts match, deletes can empty a partition, untouched partitions keep
their files, and re-runs change nothing."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from quayside.operators import merge, quality
from quayside.plans import change_ingest
from quayside.plans.change_ingest import ingest_batch, read_keyed
from quayside.sources import fs
from quayside.spec import DatasetSpec, SchemaVersion

SCHEMA = StructType([
    StructField("DI_REQTSN", StringType()), StructField("DI_SEQ_NR", IntegerType()),
    StructField("plant", StringType()), StructField("article", StringType()), StructField("day", LongType()),
    StructField("qty", IntegerType()), StructField("deleted", StringType()),
])
SPEC = DatasetSpec(name="stock", schema=SCHEMA, record_key=("plant", "article"), partition_by="day",
                   tombstone_column="deleted", versions=(SchemaVersion(1, 7),))
PLAIN = DatasetSpec(name="sales", schema=StructType([f for f in SCHEMA if f.name != "deleted"]), record_key=("plant", "article"),
                    partition_by="day", versions=(SchemaVersion(1, 6),))
ROW = "DI_REQTSN string, DI_SEQ_NR int, plant string, article string, day bigint, qty int, deleted string, file_name string"


def stamp(order):
    return None if order is None else f"202401010000{order:02d}123456789"


def rows(spark, items, file_name):
    data = [(stamp(o), 1 if seq else None, p, a, d, q, t, file_name) for (p, a, d, o, q, t, seq) in items]
    return spark.createDataFrame(data, ROW)


STORED = [  # plant, article, day, order, qty, tombstone, has sequence
    ("P1", "A", 1, 5, 10, None, True), ("P1", "B", 1, 5, 20, None, True), ("P1", "C", 1, 5, 30, None, True),
    ("P1", None, 1, 5, 40, None, True), ("P1", "E", 1, 5, 45, None, True), ("P2", "A", 2, 5, 50, None, True),
    ("P3", "A", 3, 5, 60, None, True),
]
INCOMING = [
    ("P1", "A", 1, 9, 11, None, True), ("P1", "A", 1, 10, 12, None, True), ("P1", "B", 1, 4, 21, None, True),
    ("P1", "C", 1, 5, 31, None, True), ("P1", None, 1, 6, 41, None, True), ("P1", "E", 1, 4, 0, "true", True),
    ("P2", "A", 2, 6, 0, "true", True), ("P1", "A", 4, 1, 13, None, True), (None, None, 1, 7, 70, None, True),
    ("P4", "A", None, 7, 80, None, True), ("P5", "A", 1, 7, 90, None, False),
]
EXPECTED = {("P1", "A", 1, 12), ("P1", "B", 1, 20), ("P1", "C", 1, 31), ("P1", None, 1, 41), ("P1", "E", 1, 45),
            ("P3", "A", 3, 60), ("P1", "A", 4, 13)}


def table_state(spark, table, batch):
    df = read_keyed(spark, SPEC, batch, table)
    return {tuple(r) for r in df.select("plant", "article", "day", "qty").collect()}


def files_of(spark, path):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fsys = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fsys.listFiles(p, True)
    out = set()
    while it.hasNext():
        st = it.next()
        out.add((str(st.getPath()), st.getModificationTime()))
    return out


def test_merge_golden_cases(spark, workdir):
    table = f"{workdir}/stock"
    stored, incoming = rows(spark, STORED, "F_S_DLT_20240101000000_1.csv"), rows(spark, INCOMING, "F_S_DLT_20240102000000_2.csv")
    ingest_batch(spark, SPEC, stored, table, delete_log=f"{workdir}/dels")
    day3 = files_of(spark, f"{table}/day=3")
    result = ingest_batch(spark, SPEC, incoming, table, delete_log=f"{workdir}/dels", duplicate_log=f"{workdir}/dups",
                          report_log=f"{workdir}/report")
    assert table_state(spark, table, incoming) == EXPECTED
    logged = spark.read.parquet(f"{workdir}/report").first()
    assert (logged.dataset, logged.rows_read, logged.rows_accepted) == ("stock", 11, 8)
    assert result.counters["rows_read"] == 11
    assert result.counters["duplicate_key_rows"] == 3
    assert result.counters["rows_remaining"] == 9
    assert result.counters["rows_accepted"] == 8
    assert result.counters["null_key_rows"] == 1 and result.counters["null_partition_rows"] == 1
    assert files_of(spark, f"{table}/day=3") == day3, "untouched partition rewritten"
    assert spark.read.parquet(table).where("day = 2").count() == 0
    assert spark.read.parquet(f"{workdir}/dels").count() == 2
    assert spark.read.parquet(f"{workdir}/dups").count() == 3


def test_rerun_changes_nothing(spark, workdir):
    table = f"{workdir}/stock"
    stored, incoming = rows(spark, STORED, "F_S_DLT_20240101000000_1.csv"), rows(spark, INCOMING, "F_S_DLT_20240102000000_2.csv")
    ingest_batch(spark, SPEC, stored, table)
    for _ in range(2):
        ingest_batch(spark, SPEC, incoming, table, delete_log=f"{workdir}/dels", duplicate_log=f"{workdir}/dups")
        assert table_state(spark, table, incoming) == EXPECTED
    assert spark.read.parquet(f"{workdir}/dels").count() == 2, "a re-run must not log its tombstones twice"
    assert spark.read.parquet(f"{workdir}/dups").count() == 3


def test_deleted_key_comes_back_with_an_older_row(spark, workdir):
    table = f"{workdir}/stock"
    ingest_batch(spark, SPEC, rows(spark, [("P1", "A", 1, 5, 10, None, True)], "a_b_DLT_20240101000000_1.csv"), table)
    ingest_batch(spark, SPEC, rows(spark, [("P1", "A", 1, 7, 0, "true", True)], "a_b_DLT_20240102000000_1.csv"), table)
    batch = rows(spark, [("P1", "A", 1, 6, 16, None, True)], "a_b_DLT_20240103000000_1.csv")
    assert table_state(spark, table, batch) == set()
    ingest_batch(spark, SPEC, batch, table)
    assert table_state(spark, table, batch) == {("P1", "A", 1, 16)}


def test_batch_order_does_not_matter_without_ties(spark, workdir):
    a = rows(spark, [("P1", "A", 1, 3, 1, None, True), ("P2", "B", 2, 8, 2, None, True)], "x_y_DLT_20240101000000_1.csv")
    b = rows(spark, [("P1", "A", 1, 6, 3, None, True), ("P2", "B", 2, 4, 4, None, True)], "x_y_DLT_20240102000000_1.csv")
    ingest_batch(spark, SPEC, a, f"{workdir}/ab")
    ingest_batch(spark, SPEC, b, f"{workdir}/ab")
    ingest_batch(spark, SPEC, b, f"{workdir}/ba")
    ingest_batch(spark, SPEC, a, f"{workdir}/ba")
    assert table_state(spark, f"{workdir}/ab", a) == table_state(spark, f"{workdir}/ba", a) == {
        ("P1", "A", 1, 3), ("P2", "B", 2, 2)}


def test_empty_batch_writes_nothing(spark, workdir):
    table = f"{workdir}/stock"
    result = ingest_batch(spark, SPEC, spark.createDataFrame([], ROW), table)
    assert not result.written
    assert not fs.exists(spark, table)


def test_failing_batch_leaves_table_unchanged(spark, workdir):
    table = f"{workdir}/stock"
    stored = rows(spark, STORED, "F_S_DLT_20240101000000_1.csv")
    ingest_batch(spark, SPEC, stored, table)
    before = table_state(spark, table, stored)
    broken = rows(spark, INCOMING, "F_S_DLT_20240102000000_2.csv").withColumn(
        "qty", F.when(F.col("qty") == 12, F.raise_error(F.lit("broken extract"))).otherwise(F.col("qty")))
    try:
        ingest_batch(spark, SPEC, broken, table)
        raise AssertionError("the batch should have failed")
    except Exception as exc:
        assert "broken extract" in str(exc)
    assert table_state(spark, table, stored) == before


def test_winners_are_picked_on_both_sides_of_the_shuffle_by_identity(spark):
    from quayside.operators.merge import upsert

    batch = spark.range(100).selectExpr("cast(id as string) precombine_key", "'f' fileName", "id % 3 day", "id k").repartition(3)
    plan = upsert(batch, ["day", "k"])._jdf.queryExecution().executedPlan().toString()
    limits = [line for line in plan.splitlines() if "WindowGroupLimit" in line or "Exchange" in line]
    assert ["Final" in limits[0], "Exchange hashpartitioning(day" in limits[1], "Partial" in limits[2]] == [True] * 3


def test_an_identity_with_a_third_of_the_batch_loads_right(spark, workdir):
    data = [("P1", "A", 1, seq, seq, None, True) for seq in range(100)] + [("P1", f"B{at}", 1, 1, at, None, True) for at in range(200)]
    batch = rows(spark, data, "F_S_DLT_20240101000000_1.csv")
    ingest_batch(spark, SPEC, batch, f"{workdir}/stock")
    state = table_state(spark, f"{workdir}/stock", batch)
    assert len(state) == 201 and ("P1", "A", 1, 99) in state


def test_a_retry_on_a_later_day_leaves_the_logs_alone(spark, workdir):
    from datetime import datetime, timezone

    incoming = rows(spark, INCOMING, "F_S_DLT_20240102000000_2.csv")
    logged = []
    for day in (1, 2):
        ingest_batch(spark, SPEC, incoming, f"{workdir}/stock", datetime(2024, 4, day, tzinfo=timezone.utc),
                     delete_log=f"{workdir}/dels", duplicate_log=f"{workdir}/dups")
        logged.append([sorted(map(str, spark.read.parquet(f"{workdir}/{name}").drop("date_ingested").collect())) for name in ("dels", "dups")])
    assert logged[0] == logged[1] and logged[0][0]
    assert {str(row[0]) for row in spark.read.parquet(f"{workdir}/dels").select("date_ingested").collect()} == {"2024-04-01"}


def test_only_touched_partitions_are_listed_and_read(spark, workdir):
    from quayside.plans.change_ingest import read_partitions

    table = f"{workdir}/stock"
    stored = rows(spark, STORED, "F_S_DLT_20240101000000_1.csv")
    ingest_batch(spark, SPEC, stored, table)
    schema = read_keyed(spark, SPEC, stored, table).schema
    df = read_partitions(spark, table, schema, "day", [2, 7])
    files = df.inputFiles()
    assert files and all("/day=2/" in f for f in files)
    assert read_partitions(spark, table, schema, "day", [7]) is None


def test_deletes_can_empty_the_whole_table(spark, workdir):
    table = f"{workdir}/table"
    batch = rows(spark, STORED[:6], "F_S_DLT_20240101000000_0.csv")
    ingest_batch(spark, SPEC, batch, table)
    gone = rows(spark, [(*row[:3], 9, 0, "true", True) for row in STORED[:6]], "F_S_DLT_20240102000000_0.csv")
    ingest_batch(spark, SPEC, gone, table)
    assert table_state(spark, table, batch) == set()


def many_sales(spark, n=4000):
    """Rows of four days, of which every tenth key comes twice; one key part is null for some."""
    once = spark.range(n).select(
        F.lit(stamp(5)).alias("DI_REQTSN"), F.lit(1).alias("DI_SEQ_NR"), F.when(F.col("id") % 7 > 0, F.concat(F.lit("P"), F.col("id") % 7)).alias("plant"),
        F.concat(F.lit("A"), "id").alias("article"), (F.col("id") % 4).alias("day"), F.col("id").cast("int").alias("qty"), F.lit("F_1.csv").alias("file_name"))
    again = once.where("qty % 10 = 0").withColumn("DI_REQTSN", F.lit(stamp(6))).withColumn("qty", -F.col("qty"))
    return once.union(again)


def test_rows_move_once_for_merge_and_write(spark):
    rows_in = change_ingest.accepted_rows(many_sales(spark), change_ingest.resolve(PLAIN, many_sales(spark)), change_ingest.DEFAULT_RUN_TIME)
    merged = merge.upsert(rows_in, ["day", "plant", "article"], parts=F.lit(1))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(day") == plan.count("Exchange") == 1
    assert merged.select("day", F.spark_partition_id().alias("task")).distinct().count() == 4


@pytest.mark.parametrize("together", [1, 300, 250_000])
def test_merge_is_the_same_however_rows_are_dealt_out(spark, workdir, monkeypatch, together):
    monkeypatch.setattr(change_ingest, "ROWS_TOGETHER", together)
    batch, table = many_sales(spark), f"{workdir}/sales"
    for _ in range(2):
        ingest_batch(spark, PLAIN, batch, table, duplicate_log=f"{workdir}/dups")
        found = read_keyed(spark, PLAIN, batch, table).select("article", "day", "qty").collect()
        assert sorted(map(tuple, found)) == sorted((f"A{i}", i % 4, -i if i % 10 == 0 else i) for i in range(4000))
        logged = spark.read.parquet(f"{workdir}/dups").groupBy("article").count().collect()
        assert sorted(map(tuple, logged)) == sorted((f"A{i}", 2) for i in range(0, 4000, 10))


def test_most_rows_with_a_key_of_their_own_stay_out_of_the_duplicate_join(spark):
    batch, keys = many_sales(spark), ["plant", "article"]
    repeated = quality.key_profile(batch, keys, "day", ["DI_REQTSN", "DI_SEQ_NR"]).where("stamps > 1")
    passed = quality.rows_with_marked_keys(batch, repeated, keys)
    assert passed.where("abs(qty) % 10 = 0").count() == 800
    assert passed.count() < 1300


def test_a_load_goes_through_its_batch_three_times(spark, workdir):
    """For all counts, for the merge and for the duplicate log."""
    read, sales = spark.sparkContext.accumulator(0), many_sales(spark)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    ingest_batch(spark, PLAIN, sales.mapInArrow(counted, sales.schema), f"{workdir}/sales", duplicate_log=f"{workdir}/dups", report_log=f"{workdir}/report")
    assert read.value == 3 * 4400


def test_shape_of_a_batch_with_odd_rows(spark):
    odd = rows(spark, INCOMING + INCOMING[:2], "F_1.csv").union(rows(spark, [(None, None, 9, 7, 1, None, True)], "F_2.csv")).union(rows(spark, STORED[:1], None))

    def shape(batch):
        groups = quality.key_profile(batch, ["plant", "article"], "day", ["DI_REQTSN", "DI_SEQ_NR"], "file_name")
        keys = groups.where("_of = 'key'").drop("_of", "_part", "_file")
        assert keys.exceptAll(quality.key_profile(batch, ["plant", "article"], "day", ["DI_REQTSN", "DI_SEQ_NR"])).isEmpty()
        return change_ingest.batch_shape(groups)

    found = shape(odd)
    assert found.rows_per_partition == {1: 9, 2: 1, 4: 1}  # without rows that lack a key, a day or a sequence number
    assert found.files == 2
    assert found.batch_id == change_ingest.batch_identifier(odd, "file_name") == shape(odd.union(odd)).batch_id
    assert shape(odd.limit(0)) == change_ingest.BatchShape({}, 0, "0" * 32)
