"""Replacing data never loses it: sources that fail midway, publishing that breaks off, odd partition values."""
import pytest
from pyspark.sql import functions as F

from quayside.operators import catalog, sinks
from quayside.plans.change_ingest import ingest_batch, read_keyed
from quayside.plans.master_data import master_load, partition_reload
from quayside.plans.snapshot import daily_snapshot
from quayside.sources import fs
from quayside.sources.tables import read_table
from quayside.spec import DatasetSpec


def failing(df):
    return df.withColumn("v", F.when(F.col("id") == 90, F.raise_error(F.lit("broken source"))).otherwise(F.col("id")))


def test_a_source_that_fails_midway_changes_nothing(spark, workdir):
    old, source = spark.range(5).withColumn("v", F.col("id")), spark.range(100)
    sinks.replace_table(old, f"{workdir}/table")
    daily_snapshot(spark, old, f"{workdir}/days", "20240331")
    for replace in (lambda df: sinks.replace_table(df, f"{workdir}/table"), lambda df: daily_snapshot(spark, df, f"{workdir}/days", "20240331")):
        with pytest.raises(Exception, match="broken source"):
            replace(failing(source))
    assert read_table(spark, f"{workdir}/table", old.schema).count() == 5
    assert spark.read.parquet(f"{workdir}/days").count() == 5


def refuse(monkeypatch, number):
    """Let the given move fail, as when the storage goes away, and all others work."""
    moves, rename = [], fs.rename

    def moved(spark, source, target):
        moves.append(source)
        if len(moves) == number:
            raise OSError("storage went away")
        return rename(spark, source, target)

    monkeypatch.setattr(fs, "rename", moved)


@pytest.mark.parametrize("number", [1, 2])
def test_old_rows_stay_when_publishing_breaks_off(spark, workdir, monkeypatch, number):
    name = f"days_{workdir.rsplit('/', 1)[-1][:8]}{number}"
    old = spark.range(5).withColumn("area", F.col("id") % 2)
    sinks.replace_table(old, f"{workdir}/table", "area")
    for day in ("20240330", "20240331"):
        daily_snapshot(spark, old, f"{workdir}/days", day, "area", table_name=name)
    for replace in (lambda: sinks.replace_table(spark.range(7), f"{workdir}/table"),
                    lambda: daily_snapshot(spark, spark.range(7).withColumn("area", F.lit(0)), f"{workdir}/days", "20240331", "area", table_name=name)):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="storage went away"):
            refuse(patch, number)
            replace()
    assert spark.read.parquet(f"{workdir}/table").count() == 5
    for days in (spark.read.parquet(f"{workdir}/days"), spark.table(name)):
        assert {(str(row.CALDAY), row["count"]) for row in days.groupBy("CALDAY").count().collect()} == {("20240330", 5), ("20240331", 5)}
    daily_snapshot(spark, spark.range(7).withColumn("area", F.lit(0)), f"{workdir}/days", "20240331", "area", table_name=name)
    assert spark.read.parquet(f"{workdir}/days").count() == 12


def test_a_table_killed_between_its_moves_comes_back(spark, workdir):
    path, rows = f"{workdir}/table", spark.range(5)
    sinks.replace_table(rows, path)
    fs.rename(spark, path, sinks.beside(path, "replaced"))
    assert read_table(spark, path, rows.schema).count() == 5
    sinks.replace_table(read_table(spark, path, rows.schema).where("id < 3"), path)
    assert read_table(spark, path, rows.schema).count() == spark.read.parquet(path).count() == 3


def test_readers_by_name_see_whole_versions_of_a_master(spark, workdir, monkeypatch):
    name = f"master_{workdir.rsplit('/', 1)[-1][:8]}"
    schema = spark.range(1).schema
    assert master_load(spark, spark.range(5), workdir, schema, table_name=name)
    before = spark.table(name)
    with pytest.raises(Exception, match="broken source"):
        master_load(spark, failing(spark.range(100)).select(F.col("v").alias("id")), workdir, schema, table_name=name)
    assert spark.table(name).count() == 5
    assert master_load(spark, spark.table(name).where("id > 1"), workdir, schema, table_name=name)
    assert spark.table(name).count() == 3 and before.count() == 5


def test_partitions_are_dropped_whatever_their_value(spark, workdir):
    name = f"areas_{workdir.rsplit('/', 1)[-1][:8]}"
    rows = spark.createDataFrame([(1, "a b/c"), (2, None), (3, "x=y%")], "id bigint, area string")
    partition_reload(spark, rows, workdir, "area", table_name=name)
    for value, left in (("a b/c", 2), (None, 1), ("x=y%", 0)):
        sinks.drop_partition(spark, workdir, "area", value, spark.range(1).schema, name)
        spark.catalog.refreshTable(name)
        assert len(catalog.partition_values(spark, name)) == spark.table(name).count() == left


def spec(schema, partition):
    return DatasetSpec("feed", schema, ("k",), partition)


def test_keys_of_an_empty_text_partition_survive_the_next_load(spark, workdir):
    columns = "DI_REQTSN string, DI_SEQ_NR int, k string, region string, file_name string"
    loads = [spark.createDataFrame([("20240101000000123456789", 1, key, "", f"{key}.csv")], columns) for key in "ab"]
    for partition, table in (("region", f"{workdir}/regions"), (None, f"{workdir}/whole")):
        for batch in loads:
            ingest_batch(spark, spec(batch.schema, partition), batch, table)
        stored = read_keyed(spark, spec(loads[0].schema, partition), loads[0], table)
        assert {row.k for row in stored.collect()} == {"a", "b"}


def test_partitions_without_a_value_are_registered_and_days_get_one_file(spark, workdir):
    rows = spark.range(2000).select("id", F.when(F.col("id") % 21 > 0, F.col("id") % 21).alias("calday")).repartition(16)
    name = f"reloaded_{workdir.rsplit('/', 1)[-1][:8]}"
    partition_reload(spark, rows, f"{workdir}/days", "calday", table_name=name)
    assert spark.table(name).count() == spark.read.parquet(f"{workdir}/days").count() == 2000
    assert len(spark.read.parquet(f"{workdir}/days").inputFiles()) <= 30
