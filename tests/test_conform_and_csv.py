"""Reshaping helpers and plain CSV reads."""

import os

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerflow.operators.conform import LoadSpec, conform, pad_to_schema, rename_by_map, rename_positional
from ledgerflow.sources import csv as csvio


def test_rename_by_map_swaps_and_ignores_absent(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a bigint, b bigint, c bigint")
    out = rename_by_map(df, {"a": "b", "b": "a", "zz": "y"})
    assert out.columns == ["b", "a", "c"]
    assert tuple(out.first()) == (1, 2, 3)


def test_rename_positional_checks_count(spark):
    df = spark.createDataFrame([(1, 2)], "a bigint, b bigint")
    assert rename_positional(df, ["x", "y"]).columns == ["x", "y"]
    with pytest.raises(ValueError):
        rename_positional(df, ["x"])


def test_pad_to_schema_adds_typed_nulls(spark):
    df = spark.createDataFrame([("1", "k")], "id string, keep string")
    target = StructType([StructField("id", LongType()), StructField("pad", LongType()),
                         StructField("keep", StringType())])
    out = pad_to_schema(df, target)
    assert [(f.name, f.dataType) for f in out.schema.fields] == [(f.name, f.dataType) for f in target.fields]
    assert tuple(out.first()) == (1, None, "k")


def test_conform_builds_one_projection(spark):
    spec = LoadSpec(name="t", mapping={"a": "x", "t": "when"},
                    target=StructType([StructField("x", LongType()), StructField("when", StringType()),
                                       StructField("copy", StringType()), StructField("label", StringType()),
                                       StructField("gap", StringType())]),
                    copies={"copy": "b"}, time_text=("t",), constants={"label": "L"})
    df = spark.sql("SELECT 5L AS a, 'bee' AS b, TIMESTAMP_NTZ '2024-01-02 03:04:05.678' AS t")
    row = conform(df, spec).first()
    assert tuple(row) == (5, "2024-01-02 03:04:05", "bee", "L", None)


def write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_read_strings_keeps_blanks_and_header_names(spark, scratch):
    # Made-up sample file: CRLF endings, no final newline, blanks in names and values.
    path = write(os.path.join(scratch, "p.csv"),
                 "customer name,food ,day\r\nAlice,apple ,Monday\r\n Bob,pear,Tuesday")
    df = csvio.read_csv_strings(spark, path)
    assert df.columns == ["customer name", "food ", "day"]
    assert [tuple(r) for r in df.collect()] == [("Alice", "apple ", "Monday"), (" Bob", "pear", "Tuesday")]


def test_read_typed_infers_and_uses_given_schema(spark, scratch):
    path = write(os.path.join(scratch, "t.csv"), "id,budget,days\n1,10,Monday\n2,12.5,3\n")
    inferred = csvio.read_csv_typed(spark, path)
    assert [f.dataType.simpleString() for f in inferred.schema.fields] == ["int", "double", "string"]
    given = csvio.read_csv_typed(spark, path, StructType([StructField("id", LongType()),
                                                          StructField("budget", StringType()),
                                                          StructField("days", StringType())]))
    assert [tuple(r) for r in given.collect()] == [(1, "10", "Monday"), (2, "12.5", "3")]


def test_to_number_and_half_open_window(spark):
    import datetime as dt
    from decimal import Decimal

    from pyspark.sql import functions as F

    from ledgerflow.functions.columns import to_number
    from ledgerflow.operators.loads import in_window

    df = spark.createDataFrame([("12.50",), (" 7",), ("abc",), (None,)], "t string")
    assert [r[0] for r in df.select(to_number("t")).collect()] == [Decimal("12.50"), Decimal("7.00"), None, None]
    start, end = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    times = spark.createDataFrame([(start,), (end,), (None,)], "t timestamp_ntz")
    assert in_window(times, "t", start, end).count() == 2
    assert in_window(times, "t", start, end, closed="left").select(F.col("t")).collect()[0][0] == start
    assert in_window(times, "t", start, end, closed="left").count() == 1


def test_phone_forms_are_one_number(spark):
    from ledgerflow.functions.columns import phone_normal_form
    from ledgerflow.operators.audits import holder_phone_duplicates

    # Made-up phone numbers in the local, international and spaced forms.
    rows = [(1, "+234 803 123 4567"), (2, "08031234567"), (3, "0803 123 4567"), (4, "0803-999-0000"),
            (5, None), (6, " - "), (7, "2348039990000")]
    df = spark.createDataFrame(rows, "id bigint, phone string")
    forms = dict(df.select("id", phone_normal_form("phone")).collect())
    assert forms[1] == forms[2] == forms[3] == "08031234567"
    assert forms[5] is None and forms[6] == ""
    got = sorted((r.phone, r.holders, r.holder_ids) for r in holder_phone_duplicates(df).collect())
    assert got == [("08031234567", 3, [1, 2, 3]), ("08039990000", 2, [4, 7])]
