"""Column helpers and small operators on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ledgerlake.functions import columns as C
from ledgerlake.operators import aggregates as G
from ledgerlake.operators import joins as J
from ledgerlake.operators import reshape as R


def one_col(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_first_match_and_keys(spark):
    rows = [(1, "a"), (5, None), (None, "b")]
    expr = C.first_match([(F.col("n") > 3, "big"), (F.col("n") > 0, "small")], "none")
    assert one_col(spark, rows, "n int, s string", expr) == ["small", "big", "none"]
    assert one_col(spark, rows, "n int, s string", C.composite_key("n", "s", sep="-")) == ["1-a", None, None]
    assert one_col(spark, [("1070001",), (None,)], "s string", C.code_slice("s", 1, 3)) == ["107", None]
    assert one_col(spark, [("AB PIS",), (None,)], "s string", C.has_text("s", "PIS")) == [True, None]


def test_dates(spark):
    got = one_col(spark, [("dep_0322",), ("AT13_DEP_1222",)], "s string", C.period_from_label("s"))
    assert got == [dt.date(2022, 3, 1), dt.date(2022, 12, 1)]
    got = one_col(spark, [("2023-01-31",), ("1/31/2023",), ("31/1/2023",), ("x",)], "s string", C.parse_date_any("s"))
    assert got == [dt.date(2023, 1, 31), dt.date(2023, 1, 31), dt.date(2023, 1, 31), None]
    got = one_col(spark, [(dt.date(2022, 1, 31),)], "d date", C.month_key("d"))
    assert got == [dt.date(2022, 1, 1)]
    ts = dt.datetime(2022, 7, 31, 23, 30, tzinfo=dt.timezone.utc)
    assert one_col(spark, [(ts,)], "t timestamp", C.utc_date("t")) == [dt.date(2022, 7, 31)]


def test_strict_date_parse_fails_on_junk(spark):
    df = spark.createDataFrame([("12/15/2022 00:00:00",), ("junk",)], "s string")
    with pytest.raises(Exception):
        df.select(C.parse_date("s", "M/d/yyyy H:mm:ss")).collect()


def test_lookup_forced_broadcast_and_parent_scalar(spark):
    df = spark.createDataFrame([("A", "1"), ("B", "2"), (None, "3")], "k string, id string")
    dim = spark.createDataFrame([("A", 10), ("A", 11)], "k string, v int")
    got = sorted(tuple(r) for r in J.lookup(df, dim, ["k"], max_rows=10).select("id", "v").collect())
    assert got == [("1", 10), ("1", 11), ("2", None), ("3", None)]
    detail = spark.createDataFrame([("A", 3), ("A", 7), ("B", None)], "k string, life int")
    got = sorted(tuple(r) for r in J.parent_scalar(df, detail, ["k"], "life", "main_life").select("id", "main_life")
                 .collect())
    assert got == [("1", 7), ("2", None), ("3", None)]


def test_conform_project_filters(spark):
    df = spark.createDataFrame([("1", "x"), ("y", None)], "a string, b string")
    schema = StructType([StructField("a", IntegerType())])
    assert [r.a for r in R.conform_types(df, schema, strict=False).collect()] == [1, None]
    with pytest.raises(Exception):
        R.conform_types(df, schema).collect()
    out = R.project(df, ["a"], {"c": F.lit(1)})
    assert out.columns == ["a", "c"]
    assert R.require_values(df, ["b"]).count() == 1
    assert R.filter_value(df, "b", "x").count() == 1 and R.filter_value(df, "b", "x", keep=False).count() == 1
    assert R.rename_columns(df, {"a": "z", "missing": "q"}).columns == ["z", "b"]
    assert R.stamp_run(df, "at", dt.date(2023, 7, 3)).first().at == dt.date(2023, 7, 3)


def test_load_counts_and_totals(spark):
    a = spark.range(3)
    b = spark.range(5)
    got = {r.stage: r.row_count for r in G.load_counts(spark, [("before", a), ("after", b)]).collect()}
    assert got == {"before": 3, "after": 5}
    rows = [("ADN", dt.date(2023, 1, 1), None), ("ADN", dt.date(2023, 1, 1), None), (None, dt.date(2023, 1, 1), 5.0),
            ("BRP", dt.date(2023, 1, 1), 2.0)]
    df = spark.createDataFrame(rows, "c string, p date, v double")
    got = {r.company: r.total for r in G.period_totals(df, "c", "p", "v").collect()}
    assert got == {"ADN": None, "BRP": 2.0}
    schema = StructType([StructField("v", StringType())])
    vals = sorted(G.distinct_values(spark.createDataFrame([("a",), (None,), ("a",), (None,)], schema), "v")
                  .collect(), key=str)
    assert len(vals) == 2


def test_reference_numbers_are_digits_or_a_star(spark):
    good = spark.createDataFrame([(None,), ("*",), ("0012",), ("7",)], "v string")
    assert [r[0] for r in good.select(C.as_reference_number("v")).collect()] == [0, 0, 12, 7]
    for bad in ("-5", "12.7", " 12", " * ", "12\n", "", "x"):
        with pytest.raises(Exception, match="not a number"):
            spark.createDataFrame([(bad,)], "v string").select(C.as_reference_number("v")).collect()
