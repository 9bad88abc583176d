"""Golden cases for the column functions and the strict typing rules."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType

from quayside.functions import casting, columns
from quayside.operators.files import glob_to_regex
from quayside.sources.lines import field_count, positional_text, split_fields, typed_lines


def one(spark, expr, data, schema="v string"):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr.alias("r")).collect()]


def test_precombine_key_pads_sequence(spark):
    rows = spark.createDataFrame([("20240101120000123", 5), ("20240101120000999", -5), ("2024", 12345678901)],
                                 "r string, s bigint")
    got = [r[0] for r in rows.select(columns.precombine_key("r", "s")).collect()]
    assert got == ["202401011200000000000005", "20240101120000-000000005", "202412345678901"]


def test_clean_strings_blanks_before_trim(spark):
    df = spark.createDataFrame([("",), ("  ",), (" a ",), ("\ta",), (None,)], "v string")
    assert [r[0] for r in columns.clean_strings(df).collect()] == [None, "", "a", "\ta", None]


def test_target_cast_rounds_half_up_and_nulls_overflow(spark):
    got = one(spark, casting.parse_target_value(F.col("v"), DecimalType(10, 3)),
              [("1.2345",), ("12345678.1",), (" 3.5 ",), ("1,5",), ("abc",), ("",), (None,), ("-0.0005",)])
    assert got == [Decimal("1.235"), None, Decimal("3.500"), None, None, None, None, Decimal("-0.001")]


def test_extract_field_rules(spark):
    dec = one(spark, casting.parse_extract_field(F.col("v"), DecimalType(17, 2)),
              [("1.005",), ("1,5",), ("5.0-",), ("1e3",), (" 2",), ("",), ("3,889.5",)])
    assert dec == [Decimal("1.01"), Decimal("15.00"), None, None, None, None, Decimal("3889.50")]
    ints = one(spark, casting.parse_extract_field(F.col("v"), IntegerType()),
               [("+10",), ("-3",), (" 9",), ("1.0",), ("99999999999",)])
    assert ints == [10, -3, None, None, None]


def test_typed_positional_read_golden(spark):
    # header names need not match the schema; fields bind by position
    lines = ["x|y|z", "a|1|1.005", "b|2", "c|3|3.0|extra", "d|bad|4.0", "|5|", '""|6|1,5', "e|7|5.0-"]
    df = spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(lines)],
                               "file_path string, line_number bigint, line string")
    schema = StructType([StructField("a", StringType()), StructField("b", IntegerType()),
                         StructField("c", DecimalType(17, 2))])
    got = [tuple(r) for r in typed_lines(df, schema).orderBy("line_number").select("a", "b", "c").collect()]
    assert got == [("a", 1, Decimal("1.01")), ("b", 2, None), ("c", 3, Decimal("3.00")), ("d", None, Decimal("4.00")),
                   (None, 5, None), (None, 6, Decimal("15.00")), ("e", 7, None)]


def test_quote_aware_fields(spark):
    df = spark.createDataFrame([('a|"b|c"|d',), ("a||",), ('"x"',)], "line string")
    got = df.select(field_count("line"), split_fields("line")).collect()
    assert [tuple(r) for r in got] == [(3, ["a", "b|c", "d"]), (3, ["a", "", ""]), (1, ["x"])]


def test_year_partition_needs_eight_digits(spark):
    got = one(spark, columns.year_partition("v"), [(20211210,), (2021,), (202401,), (None,)], "v bigint")
    assert got == ["2021", None, None, None]


@pytest.mark.parametrize("name,day", [
    ("SRC_FEED_DLT_20240105013000_0000001.csv", "20240105"),
    ("SRC_FEED_FUL_20240101_20240105013000_0000001.csv", "20240101"),
    ("SRC_FEED_FUL_A1toA9_20240102_20240105013000_0000001.csv", "20240102"),
    ("MANUAL_UPLOAD_00_v2.csv", None),
    ("SRC_FEED_DLT_20240105013000.txt", None),
])
def test_extract_day_layouts(spark, name, day):
    assert one(spark, columns.extract_day("v"), [(name,)]) == [day]


def test_lineage_parts(spark):
    df = spark.createDataFrame([("store://landing-dev/pos/processed/20240121/A_B_DLT_1.csv",),
                                ("store://b/x.csv",), ("store://b/f/processed/y.csv",)], "p string")
    got = df.select(columns.bucket_of("p"), columns.folder_of("p"), columns.file_base_name("p"),
                    columns.load_type(columns.file_base_name("p")), columns.unarchived_path("p")).collect()
    assert [tuple(r) for r in got] == [
        ("landing-dev", "pos/processed/20240121", "A_B_DLT_1.csv", "DLT", "store://landing-dev/pos/A_B_DLT_1.csv"),
        ("b", "", "x.csv", None, "store://b/x.csv"),
        ("b", "f/processed", "y.csv", None, "store://b/f/y.csv"),
    ]


def test_dotted_date(spark):
    got = one(spark, columns.dotted_date_to_long("v"), [("2023.11.05",), ("20181017",), ("00000000",), ("",),
                                                        (None,), ("2023-11-05",)])
    assert got == [20231105, 20181017, 0, None, None, None]


def test_recode_map_default(spark):
    got = one(spark, columns.recode_map("v", {1: 9, 2: 8}, 99), [(1,), (2,), (3,), (None,)], "v int")
    assert got == [9, 8, 99, 99]


def test_choice_struct(spark):
    got = one(spark, casting.choice_struct("v", [DecimalType(13, 3), StringType()]),
              [("1.5",), ("n/a",), ("",), (None,), ("8,372",)])
    assert [tuple(r) for r in got] == [(Decimal("1.500"), None), (None, "n/a"), (None, ""), (None, None),
                                       (None, "8,372")]


def test_glob_to_regex():
    import re
    rx = re.compile(glob_to_regex("POSBW_*_2024?2*"))
    assert rx.match("POSBW_PAITEM_DLT_20240218.csv") and not rx.match("XPOSBW_A_20240218")


def test_snapshot_day():
    from datetime import datetime, timezone
    now = datetime(2024, 3, 31, 5, tzinfo=timezone.utc)
    assert columns.snapshot_day("20240101", True, now) == "20240101"
    assert columns.snapshot_day(None, False, now) == "20240331"
    assert columns.snapshot_day(None, True, now) == "20240330"


def test_positional_text_pads_and_drops(spark):
    df = spark.createDataFrame([("a|b|c|d",), ("a",)], "line string")
    got = positional_text(df, ["x", "y", "z"]).collect()
    assert [tuple(r) for r in got] == [("a", "b", "c"), ("a", None, None)]


def test_cast_to_schema_types(spark):
    df = spark.createDataFrame([(" 12 ", "x")], "n string, s string")
    target = StructType([StructField("n", LongType()), StructField("s", StringType())])
    assert tuple(casting.cast_to_schema(df, target).first()) == (12, "x")


def test_positional_text_and_split_agree_on_quotes(spark):
    df = spark.createDataFrame([('"say ""hi"""|"a|b"|c\\\\d|',)], "line string")
    by_position = tuple(positional_text(df, ["x", "y", "z", "w"]).first())
    by_split = df.select(split_fields("line")).first()[0]
    assert by_position == ('say "hi"', "a|b", "c\\\\d", None)
    assert by_split == ['say "hi"', "a|b", "c\\\\d", ""]


def test_ordering_and_key_columns_come_first(spark):
    from quayside.functions.columns import sequence_and_keys_first

    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, k int, s int, b int")
    assert sequence_and_keys_first(df, ["s"], ["k", "absent"]).columns == ["s", "k", "a", "b"]


def test_real_files_are_listed_with_their_attributes(spark, workdir):
    from quayside.plans.landing import list_files

    spark.range(3).coalesce(1).write.csv(f"{workdir}/landing/day=1")
    rows = list_files(spark, f"{workdir}/landing").collect()
    assert len(rows) == 1 and rows[0].path.endswith(".csv") and rows[0].size == 6 and rows[0].modification_time
