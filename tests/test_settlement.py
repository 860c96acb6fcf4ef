"""Settling project costs, capitalization backlog, book value forecast and invoice trace on hand-written rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from ledgerlake.plans import assets as A
from ledgerlake.plans import payables as P

POSTINGS = ("document_no string, line_item int, company_code string, object string, cost_element string, posting_date date, period int, "
            "fiscal_year int, value_in_obj_crcy decimal(18,2), extracted_at timestamp, currency string")


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def postings(spark, rows):
    """(element, amount) rows, or (element, amount, cost element, posting date)."""
    full = [(str(i), 1, "ADN", r[0], r[2] if len(r) > 2 else "5", r[3] if len(r) > 3 else day("2023-05-02"), 5, 2023, Decimal(r[1]), None, "BRL")
            for i, r in enumerate(rows)]
    return spark.createDataFrame([*full, full[0]], POSTINGS)


def report(spark, files):
    head = ["Overview", "", "", "---", "Receiver\tText\tSettl.%\tCategory"]
    return spark.createDataFrame(
        [(name, i, line) for name, lines in files.items() for i, line in enumerate([*head, *lines], 1)], "file_name string, line_no int, line string")


def forecast(spark, book, plan, first="2023-07-01"):
    register = spark.createDataFrame(
        [("ADN", *key, *(None,) * 4, value, *(None,) * 3) for key, value in book],
        "company_code string, asset string, subnumber string, asset_class int, asset_description string, capitalized_on string, "
        "current_apc decimal(18,2), current_book_value decimal(18,2), inventory_number string, type_name string, depreciation_key string")
    wide = spark.createDataFrame([("ADN", *key, *months) for key, months in plan],
                                 "company_code string, asset string, subnumber string, dep_0823 decimal(18,2), dep_0623 decimal(18,2), dep_0723 decimal(18,2)")
    return {r.asset: tuple(r)[3:] for r in A.book_value_forecast(register, wide, day(first)).collect()}


def test_book_values_run_down_month_by_month(spark):
    d = Decimal
    book = [(("001", "0"), d(10)), (("1", "000"), d(2)), (("1", "000"), d(2)), (("2", "0"), d(5)), (("3", "0"), d(0)), (("4", "0"), None), (("5", "0"), d(1))]
    plan = [(("1", "0"), (d(-5), d(-100), d(-7))), (("2", "0"), (d(9), d(0), d(-5))), (("2", "0"), (d(9), d(0), d(-5))), (("3", "0"), (d(-1), None, None)),
            (("4", "0"), (d(-1), None, None)), (("6", "0"), (None, d(-1), None))]
    assert forecast(spark, book, plan) == {
        "1": (12, -12, 0, day("2023-08-01")), "2": (5, 4, 9, day("2023-07-01")), "3": (0, -1, -1, None), "4": (None, -1, None, None),
        "5": (1, 0, 1, None), "6": (None, 0, None, None)}
    assert forecast(spark, book, plan, "2024-01-01")["1"] == (12, 0, 12, None)


def test_invoices_are_traced_by_company_and_exact_reference(spark):
    head = "company_code string, reference string, vendor string"
    cockpit = spark.createDataFrame([("A", "1", "v"), ("A", "only", None), ("A", "  ", "v"), (None, "1", "v")], head)
    dated = f"{head}, document_date date"
    queue = spark.createDataFrame([("A", "1", "w", day("2023-02-01")), ("A", "1 ", "v", day("2023-01-01")), ("A", "", "v", None)], dated)
    ledgers = spark.createDataFrame([("A", "1", "v", day("2023-03-01"), "MAT"), ("A", "1", None, day("2023-03-01"), "MAT"), ("B", "1", "v", day("2023-03-01"), "VEND"),
                                     ("A", None, "v", None, "SERV")], f"{dated}, ledger string")
    moves = spark.createDataFrame([("A", "1", "x", day("2022-12-31"))] * 2 + [("A", "1", "y", day("2023-01-05")), ("A", " ", "x", None)],
                                  "company_code string, bill_of_lading string, supplier string, document_date date")
    assert {tuple(r)[:2]: tuple(r)[2:] for r in P.invoice_trace(cockpit, queue, ledgers, moves).collect()} == {
        ("A", "1"): (1, 1, 2, 0, 0, 2, 2, day("2022-12-31")), ("A", "1 "): (0, 1, 0, 0, 0, 0, 1, day("2023-01-01")),
        ("A", "only"): (1, 0, 0, 0, 0, 0, 0, None), ("B", "1"): (0, 0, 0, 0, 1, 0, 1, day("2023-03-01"))}
