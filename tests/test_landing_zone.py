"""Waiting files are claimed, loaded and archived; failures leave them waiting. All file contents are made up."""
import pytest
from pyspark.sql import functions as F

from quayside.plans.change_ingest import ingest_batch, ingest_extract_folder, read_keyed, empty_batch
from quayside.plans.landing_zone import file_ledger, load_waiting, load_zone
from quayside.sources import fs
from quayside.sources.lines import positional_text, read_first_lines, read_lines, split_fields
from quayside.spec import spec_from_dict

CARDS = spec_from_dict({"name": "cards", "columns": ["DI_REQTSN string", "DI_SEQ_NR int", "card string", "day bigint", "gone string"],
                        "record_key": ["card"], "partition_by": "day", "tombstone_column": "gone",
                        "versions": [{"number": 1, "columns": 4}, {"number": 2, "columns": 5}]})
STAMP = "20240101000000123456789"


def land(spark, path, *lines):
    """A file with exactly these lines."""
    folder = f"{path.rpartition('/')[0]}/_made/{path.rpartition('/')[2]}"
    spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(folder)
    [part] = fs.matching(spark, f"{folder}/part-*")
    fs.rename(spark, part, path)


def names(spark, folder):
    return [path.rpartition("/")[2] for path in fs.matching(spark, f"{folder}/*.csv")]


def test_files_are_claimed_loaded_and_archived(spark, workdir):
    zone, table = f"{workdir}/zone/cards", f"{workdir}/tables/cards"
    land(spark, f"{zone}/a.csv", "r|s|card|day", f"{STAMP}|1|x|20240101", f"{STAMP}|1|y|20240101", "|||")
    land(spark, f"{zone}/to_process/left.csv", "r|s|card|day|gone", f"{STAMP}|2|x|20240101|true", f"{STAMP}|1|z|20240102|")
    land(spark, f"{zone}/odd.csv", "r|s|card", f"{STAMP}|1|w")
    land(spark, f"{zone}/bare.csv", "r|s|card|day")
    result = load_waiting(spark, CARDS, zone, table)
    assert result.counters["rows_accepted"] == 4
    assert {row.card for row in read_keyed(spark, CARDS, empty_batch(spark, CARDS), table).collect()} == {"y", "z"}
    assert names(spark, zone) == [] and names(spark, f"{zone}/to_process") == ["odd.csv"]
    assert names(spark, f"{zone}/processed/20240401") == ["a.csv", "bare.csv", "left.csv"]
    land(spark, f"{zone}/processed/20240101/old.csv", "r|s|card|day", "x")
    ledger = {row.file_path.removeprefix(zone): row[2:6] for row in file_ledger(spark, {"cards": CARDS}, f"{workdir}/zone", f"{workdir}/tables", "20240401").collect()}
    assert ledger == {"/a.csv": ("loaded", 4, 3, 2), "/to_process/left.csv": ("loaded", 5, 2, 2), "/odd.csv": ("rejected", 3, 1, 0),
                      "/bare.csv": ("loaded", 4, 0, 0), "/processed/20240101/old.csv": ("archived", 4, 1, 0)}


def test_a_failing_feed_leaves_its_files_for_the_next_run(spark, workdir, monkeypatch):
    feeds, zone, tables = {"good": CARDS, "bad": CARDS, "idle": CARDS}, f"{workdir}/zone", f"{workdir}/tables"
    for name in ("good", "bad"):
        land(spark, f"{zone}/{name}/a.csv", "r|s|card|day", f"{STAMP}|1|x|20240101")

    def failing(session, spec, batch, table, *args, **kwargs):
        if table.endswith("/bad"):
            raise OSError("storage went away")
        return ingest_batch(session, spec, batch, table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="failed feeds: bad"):
        patch.setattr("quayside.plans.change_ingest.ingest_batch", failing)
        load_zone(spark, feeds, zone, tables)
    assert names(spark, f"{zone}/good/processed/20240401") == names(spark, f"{zone}/bad/to_process") == ["a.csv"]
    land(spark, f"{zone}/bad/b.csv", "r|s|card|day", f"{STAMP}|1|y|20240101")
    results = load_zone(spark, feeds, zone, tables)
    assert results["good"] is results["idle"] is None and results["bad"].counters["rows_accepted"] == 2
    assert names(spark, f"{zone}/bad/processed/20240401") == ["a.csv", "b.csv"]


def test_batches_without_accepted_rows_keep_their_own_reports(spark, workdir):
    for name in ("a", "b"):
        land(spark, f"{workdir}/{name}/{name}.csv", "r|s|card|day", "|||")
        ingest_extract_folder(spark, CARDS, f"{workdir}/{name}/{name}.csv", f"{workdir}/table")
    assert spark.read.parquet(f"{workdir}/table_logs/load_report").count() == 2


def test_data_lines_that_equal_the_header_stay(spark, workdir):
    land(spark, f"{workdir}/a.csv", "a|b", "1|2", "a|b", "a|b")
    lines = read_lines(spark, f"{workdir}/a.csv").orderBy("line_number").collect()
    assert [row.line for row in lines] == ["a|b", "1|2", "a|b", "a|b"] and [row.line_number == 1 for row in lines] == [True, False, False, False]


def test_typed_and_untyped_reads_split_alike(spark):
    quotes = '"' + '""' * 20_000 + '"'
    texts = ['"abc|d|e', '"a|b"x|c', '"a|b"|c', f"{quotes}|end", 'a"b|"', '""|x']
    lines = spark.createDataFrame([(text,) for text in texts], "line string")
    rows = lines.select(split_fields("line").alias("f")).collect()
    assert [len(row.f) for row in rows] == [3, 3, 2, 2, 2, 2] and rows[3].f[0] == '"' * 20_000
    typed = positional_text(lines, ["a", "b", "c"]).collect()
    assert [list(row) for row in typed] == [[*(value or None for value in row.f), None, None][:3] for row in rows]
    assert lines.select(F.size(split_fields("line"))).distinct().count() == 2


def test_first_lines_are_the_headers_of_a_read_of_all_lines(spark, workdir):
    land(spark, f"{workdir}/in/a b%41.csv", "a|b", "1|2", "a|b")
    land(spark, f"{workdir}/in/deep/ü.csv", "\ufeffü|b\r", "1|2")
    land(spark, f"{workdir}/in/blank.csv", "", "1|2")
    land(spark, f"{workdir}/in/long.csv", "x|" * 100_000, "1|2")
    heads = {tuple(row) for row in read_first_lines(spark, f"{workdir}/in").collect()}
    assert heads == {tuple(row) for row in read_lines(spark, f"{workdir}/in").where("line_number = 1").collect()} and len(heads) == 4


def test_gating_a_folder_reads_no_data_lines(spark, workdir, monkeypatch):
    land(spark, f"{workdir}/in/a.csv", "r|s|card", f"{STAMP}|1|w")

    def unread(*args):
        raise AssertionError("data lines were read")

    monkeypatch.setattr("quayside.plans.change_ingest.typed_lines", unread)
    with pytest.raises(ValueError, match="1 with 3 columns"):
        ingest_extract_folder(spark, CARDS, f"{workdir}/in", f"{workdir}/table", expected_version=2)
