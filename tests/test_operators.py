"""Operator laws on small hand-built rows, including NULL keys and repeats."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerlake.operators.joins import match_on_keys, new_rows, parent_exists
from ledgerlake.operators.reshape import month_columns, normalize_headers, normalize_name, unpivot_months
from ledgerlake.operators.windows import forward_fill, keep_first
from ledgerlake.plans.projects import settlement_links


def test_keep_first_null_group_and_order(spark):
    rows = [(1, "A", "x"), (2, "A", "y"), (3, None, "z"), (4, None, "w"), (0, "B", None)]
    df = spark.createDataFrame(rows, "line_id long, reference string, text string")
    got = sorted(tuple(r) for r in keep_first(df, ["reference"], "line_id").collect())
    assert got == [(0, "B", None), (1, "A", "x"), (3, None, "z")]


def brute_fill(rows):
    out, last = {}, {}
    for f, pos, v in sorted(rows, key=lambda r: (r[0], r[1])):
        if v is not None:
            last[f] = v
        out[(f, pos)] = last.get(f)
    return out


def test_forward_fill_does_not_depend_on_block_size(spark):
    rnd = random.Random(7)
    rows = []
    for f in ("a", "b", "c"):
        for pos in rnd.sample(range(1, 400), 150):
            rows.append((f, pos, f"{f}{pos}" if rnd.random() < 0.1 else None))
    df = spark.createDataFrame(rows, "file string, pos long, v string")
    want = brute_fill(rows)
    for block in (1, 7, 64, 1 << 16):
        got = {(r.file, r.pos): r.filled for r in forward_fill(df, "v", "file", "pos", "filled", block).collect()}
        assert got == want, block


def test_settlement_links_example(spark):
    header = "Receiver\tShrt txt receivers\tSettl.%\tCategory"
    pre = ["p1", "p2", "", "----"]
    file1 = pre + [header, "FXA ADN 1070001-0\tx", "WBS HA-1.01\ty", "", "CTR 42\tz", "FXA ADN 1070002-0\tw"]
    file2 = pre + [header, "FXA BRP 1120003-0"]
    rows = [("f1", i + 1, t) for i, t in enumerate(file1)] + [("f2", i + 1, t) for i, t in enumerate(file2)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {(r.cocd, r.wbs, r.auc, r.shrt_txt_receivers) for r in settlement_links(lines).collect()}
    assert got == {("ADN", None, "1070001", "x"), ("ADN", "HA-1.01", "1070002", "w"), ("BRP", None, "1120003", None)}


def test_left_join_with_null_keys_matches_plain_join(spark):
    left = spark.createDataFrame([(1, "A"), (2, None), (3, "B"), (4, "A")], "id int, k string")
    right = spark.createDataFrame([("A", 10), ("A", 11), (None, 99)], "k string, v int")
    got = sorted(tuple(r) for r in match_on_keys(left, right, ["k"]).select("id", "k", "v").collect())
    assert got == [(1, "A", 10), (1, "A", 11), (2, None, None), (3, "B", None), (4, "A", 10), (4, "A", 11)]


def test_new_rows_null_safe_and_plain(spark):
    target = spark.createDataFrame([("ADN", None), ("BRP", "P1")], "c string, p string")
    source = spark.createDataFrame([("ADN", None), ("ADN", None), ("BRP", "P2"), ("BRP", "P1")], "c string, p string")
    safe = sorted(tuple(r) for r in new_rows(source, target, ["c", "p"], null_safe=True).collect())
    assert safe == [("BRP", "P2")]
    plain = sorted((tuple(r) for r in new_rows(source, target, ["c", "p"]).collect()), key=str)
    assert plain == sorted([("ADN", None), ("ADN", None), ("BRP", "P2")], key=str)


def test_parent_exists_never_multiplies(spark):
    df = spark.createDataFrame([("X", "1", "1"), ("X", "2", "0")], "c string, a string, s string")
    parents = spark.createDataFrame([("X", "2", "0"), ("X", "2", "0")], "c string, a string, s string")
    got = sorted(tuple(r) for r in parent_exists(df, parents, ["c", "a"], "m").collect())
    assert got == [("X", "1", "1", False), ("X", "2", "0", True)]


def test_header_normalization():
    assert normalize_name("Críticos", "AUX1_") == "AUX1_CRTICOS"
    assert normalize_name("Curr.bk.val.", "AT1_") == "AT1_CURRBKVAL"
    assert normalize_name("Shrt txt receivers", "AT15_") == "AT15_SHRT_TXT_RECEIVERS"


def test_repeated_headers_are_numbered(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int").toDF("Val", "val", "Other")
    assert normalize_headers(df, "P_").columns == ["P_VAL", "P_VAL1", "P_OTHER"]


def test_unpivot_keeps_missing_months(spark):
    df = spark.createDataFrame([("A", None, 2.0), ("B", None, None)], "id string, dep_0123 double, dep_0223 double")
    months = month_columns(df)
    assert months == [("dep_0123", dt.date(2023, 1, 1)), ("dep_0223", dt.date(2023, 2, 1))]
    out = unpivot_months(df, ["id"], months, "period", "value")
    assert out.count() == 4
    assert out.agg(F.sum("value")).first()[0] == 2.0
