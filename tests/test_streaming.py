"""File-stream ingest: each file once, in arrival order, equal to applying the files one by one."""

import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from quayside.plans.change_ingest import ingest_batch, read_keyed
from quayside.spec import DatasetSpec, SchemaVersion
from quayside.streaming.ingest import ingest_files

SCHEMA = StructType([
    StructField("DI_REQTSN", StringType()), StructField("DI_SEQ_NR", IntegerType()),
    StructField("plant", StringType()), StructField("article", StringType()), StructField("day", LongType()),
    StructField("qty", IntegerType()), StructField("deleted", StringType()),
])
UPSERT = DatasetSpec(name="stock", schema=SCHEMA, record_key=("plant", "article"), partition_by="day",
                     versions=(SchemaVersion(1, 7),))
DELETES = DatasetSpec(name="stock", schema=SCHEMA, record_key=("plant", "article"), partition_by="day",
                      tombstone_column="deleted", versions=(SchemaVersion(1, 7),))
ROW = "DI_REQTSN string, DI_SEQ_NR int, plant string, article string, day bigint, qty int, deleted string, file_name string"

# Invented extracts: (file name, [(order, plant, article, day, qty, deleted)]) in arrival order.
FILES = [
    ("ST_STOCK_DLT_20240101010000_0000000.csv", [(5, "P1", "A", 1, 10, ""), (5, "P1", "B", 1, 20, ""),
                                                  (3, "P2", "A", 2, 30, "")]),
    ("ST_STOCK_DLT_20240102010000_0000001.csv", [(7, "P1", "A", 1, 0, "true"), (5, "P1", "B", 1, 21, ""),
                                                  (2, "P2", "A", 2, 31, "")]),
    ("ST_STOCK_DLT_20240103010000_0000002.csv", [(6, "P1", "A", 1, 16, ""), (9, "P3", None, 3, 40, "")]),
]


def stamp(order):
    return f"202401010000{order:02d}000000001"


def land(landing, files, start=0):
    os.makedirs(landing, exist_ok=True)
    for i, (name, items) in enumerate(files):
        path = os.path.join(landing, name)
        with open(path, "w") as fh:
            fh.write("DI_REQTSN|DI_SEQ_NR|plant|article|day|qty|deleted\n")
            for order, plant, article, day, qty, deleted in items:
                fh.write(f"{stamp(order)}|1|{plant or ''}|{article or ''}|{day}|{qty}|{deleted}\n")
        t = time.time() - 1000 + start + i
        os.utime(path, (t, t))


def as_rows(spark, files):
    data = [(stamp(o), 1, p, a, d, q, t or None, name) for name, items in files for (o, p, a, d, q, t) in items]
    return spark.createDataFrame(data, ROW)


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def state(spark, spec, table, batch):
    return {tuple(r) for r in read_keyed(spark, spec, batch, table).select("plant", "article", "day", "qty").collect()}


def simulate(files, deletes):
    """Apply files one at a time: a winner replaces the stored row when its key is at least as new."""
    table = {}
    for _, items in files:
        winners = {}
        for order, plant, article, day, qty, deleted in items:
            ident = (day, plant, article)
            if ident not in winners or order >= winners[ident][0]:
                winners[ident] = (order, qty, deleted)
        for ident, (order, qty, deleted) in winners.items():
            if ident in table and order < table[ident][0]:
                continue
            if deleted == "true" and deleted and deletes:
                table.pop(ident, None)
            else:
                table[ident] = (order, qty)
    return {(p, a, d, q) for (d, p, a), (o, q) in table.items()}


def test_stream_equals_per_file_application(spark, workdir):
    root = local(workdir)
    land(f"{root}/landing", FILES)
    table = f"{workdir}/table"
    ingest_files(spark, UPSERT, f"{workdir}/landing", table, f"{workdir}/checkpoint", max_files=2)
    assert state(spark, UPSERT, table, as_rows(spark, FILES)) == simulate(FILES, deletes=False)


def test_stream_with_deletes_applies_files_in_order(spark, workdir):
    root = local(workdir)
    land(f"{root}/landing", FILES)
    table = f"{workdir}/table"
    ingest_files(spark, DELETES, f"{workdir}/landing", table, f"{workdir}/checkpoint")
    expected = simulate(FILES, deletes=True)
    assert ("P1", "A", 1, 16) in expected  # the deleted member came back with an older row
    assert state(spark, DELETES, table, as_rows(spark, FILES)) == expected
    batch = as_rows(spark, FILES)
    one_shot = f"{workdir}/one_shot"
    ingest_batch(spark, DELETES, batch, one_shot)
    assert state(spark, DELETES, one_shot, batch) != expected, "a single batch would keep the delete"


def test_restart_resumes_and_processes_each_file_once(spark, workdir):
    root = local(workdir)
    land(f"{root}/landing", FILES[:2])
    table, checkpoint = f"{workdir}/table", f"{workdir}/checkpoint"
    ingest_files(spark, UPSERT, f"{workdir}/landing", table, checkpoint, max_files=1)
    land(f"{root}/landing", FILES[2:], start=10)
    ingest_files(spark, UPSERT, f"{workdir}/landing", table, checkpoint, max_files=1)
    assert state(spark, UPSERT, table, as_rows(spark, FILES)) == simulate(FILES, deletes=False)
    batches = [n for n in os.listdir(f"{root}/table_logs/duplicates") if n.startswith("batch_id=")]
    assert len(batches) == 3, batches


def test_partition_replacement_stream_keeps_the_last_file_per_day(spark, workdir):
    from dataclasses import replace

    spec = replace(UPSERT, mode="overwrite_partitions")
    files = [
        ("ST_STOCK_DLT_20240101010000_0000000.csv", [(5, "P1", "A", 1, 10, ""), (5, "P1", "B", 1, 20, ""),
                                                      (3, "P2", "A", 2, 30, "")]),
        ("ST_STOCK_DLT_20240102010000_0000001.csv", [(1, "P9", "Z", 1, 99, "")]),
    ]
    root = local(workdir)
    land(f"{root}/landing", files)
    table = f"{workdir}/table"
    ingest_files(spark, spec, f"{workdir}/landing", table, f"{workdir}/checkpoint")
    got = state(spark, spec, table, as_rows(spark, files))
    assert got == {("P9", "Z", 1, 99), ("P2", "A", 2, 30)}


def test_a_longer_backlog_needs_no_more_micro_batches(spark, workdir):
    # Made-up extracts: ten files that all touch the same day.
    files = [(f"ST_STOCK_DLT_202401{day:02d}010000_{day:07d}.csv", [(day, "P1", "A", 1, day, ""), (day, f"P{day}", "B", 1, day, "")])
             for day in range(1, 11)]
    root = local(workdir)
    land(f"{root}/landing", files)
    table, batches = f"{workdir}/table", []

    def counted(writer):
        return lambda batch, epoch_id: (batches.append(batch.select("file_name").distinct().count()), writer(batch, epoch_id))

    ingest_files(spark, UPSERT, f"{workdir}/landing", table, f"{workdir}/checkpoint", max_files=1, archive=f"{workdir}/archive", wrap=counted)
    assert batches == [3, 3, 3, 1]
    assert state(spark, UPSERT, table, as_rows(spark, files)) == simulate(files, deletes=False)
    assert not [name for name in os.listdir(f"{root}/landing") if name.endswith(".csv")]


def test_text_of_a_micro_batch_is_parsed_once(spark, workdir):
    land(f"{local(workdir)}/landing", FILES)
    kept, plans = spark.sparkContext._jsc.getPersistentRDDs, []
    before = len(kept())

    def planned(writer):
        def write(batch, epoch_id):
            plans.append(batch.groupBy("plant").count()._jdf.queryExecution().sparkPlan().toString())
            writer(batch, epoch_id)

        return write

    def failing(writer):
        return lambda batch, epoch_id: batch.select(F.raise_error(F.lit("stopped"))).collect()

    ingest_files(spark, UPSERT, f"{workdir}/landing", f"{workdir}/table", f"{workdir}/checkpoint", wrap=planned)
    assert len(plans) == 1 and "InMemoryTableScan" in plans[0]
    assert len(kept()) == before
    with pytest.raises(Exception, match="stopped"):
        ingest_files(spark, UPSERT, f"{workdir}/landing", f"{workdir}/other", f"{workdir}/other_checkpoint", wrap=failing)
    assert len(kept()) == before
