"""Stream restarts on made-up extract files: nothing lost, nothing repeated."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from ledgerlake.plans.projects import POSTING_COLUMNS
from ledgerlake.streaming import posting_stream
from ledgerlake.streaming.posting_stream import run_posting_stream
from ledgerlake.streaming.workflow_stream import run_workflow_stream

UTC = dt.timezone.utc
WORKFLOW = ("document_id long, company_code string, reference string, document_date date, posting_date date, "
            "vendor string, vendor_name string, purchasing_document string, days_to_due int, "
            "exception_reason string, dp_document_type string, gross_amount decimal(18,2)")
POSTINGS = ("document_no string, line_item int, company_code string, object string, cost_element string, "
            "document_date date, posting_date date, time_of_entry string, period int, fiscal_year int, "
            "value_in_obj_crcy decimal(18,2), currency string, purchasing_document string, "
            "offsetting_account string, posting_text string, extracted_at timestamp")


def scratch(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="ledgerlake-stream-"), name)


def doc(i, reason):
    return (i, "ADN", f"NF{i}", dt.date(2023, 6, 1), dt.date(2023, 6, 2), "1", "V", None, 3, reason, "ZBR_MAT", None)


def test_workflow_stream_restart_appends_each_row_once(spark):
    landing, bronze, ckpt = scratch("landing"), scratch("bronze"), scratch("ckpt")
    schema = spark.createDataFrame([], WORKFLOW).schema
    spark.createDataFrame([doc(1, "Brazil - Brazil - SES not approved"), doc(2, None)], WORKFLOW) \
        .coalesce(1).write.mode("append").parquet(landing)
    first = run_workflow_stream(spark, landing, schema, bronze, ckpt, max_files_per_batch=1)
    assert first.count() == 2
    spark.createDataFrame([doc(3, "Brazil - ")], WORKFLOW).coalesce(1).write.mode("append").parquet(landing)
    out = run_workflow_stream(spark, landing, schema, bronze, ckpt, max_files_per_batch=1)
    again = run_workflow_stream(spark, landing, schema, bronze, ckpt, max_files_per_batch=1)
    got = sorted((r.document_id, r.exception_reason) for r in again.collect())
    assert got == [(1, "SES not approved"), (2, None), (3, "")]
    assert out.count() == 3


def posting(doc_no, period, year, extract_month, cost_element="4000"):
    ts = dt.datetime(2023, extract_month, 3, tzinfo=UTC)
    return (doc_no, 1, "ADN", "W.01", cost_element, dt.date(2023, 1, 1), dt.date(2023, 1, 1), "10:00:00",
            period, year, None, "BRL", None, None, None, ts)


def test_posting_stream_loads_each_period_from_its_first_extract(spark):
    landing, history, ckpt = scratch("landing"), scratch("history"), scratch("ckpt")
    months = {
        1: [posting("a", 1, 2023, 1), posting("b", 1, 2023, 1), posting("x", 1, 2023, 1, "193100")],
        2: [posting("c", 1, 2023, 2), posting("d", 2, 2023, 2)],
        3: [posting("e", 2, 2023, 3), posting("f", 3, 2023, 3), posting("g", None, None, 3)],
    }
    base = time.time() - 10_000
    for m, rows in months.items():
        folder = os.path.join(landing, f"2023-{m:02d}")
        spark.createDataFrame(rows, POSTINGS).coalesce(1).write.parquet(folder)
        for root, _, names in os.walk(folder):
            for n in names:
                os.utime(os.path.join(root, n), (base + m * 100, base + m * 100))
    schema = spark.createDataFrame([], POSTINGS).schema
    out = run_posting_stream(spark, f"{landing}/*/*.parquet", schema, history, ckpt)
    got = sorted(r.document_no for r in out.collect())
    assert got == ["a", "b", "d", "f", "g"]
    again = run_posting_stream(spark, f"{landing}/*/*.parquet", schema, history, ckpt)
    assert sorted(r.document_no for r in again.collect()) == got


def test_a_month_in_several_files_and_batches_loads_every_row_once(spark):
    landing, history, ckpt = scratch("landing"), scratch("history"), scratch("ckpt")
    schema = spark.createDataFrame([], POSTINGS).schema

    def land(month, rows, files):
        spark.createDataFrame(rows, POSTINGS).repartition(files).write.mode("append").parquet(os.path.join(landing, f"2023-{month:02d}"))

    def run():
        out = run_posting_stream(spark, f"{landing}/*/*.parquet", schema, history, ckpt, max_files_per_batch=1)
        return sorted(r.document_no for r in out.collect())

    land(1, [posting(f"a{i}", 1, 2023, 1) for i in range(10)], 4)
    assert run() == [f"a{i}" for i in range(10)]
    land(1, [posting("late file", 1, 2023, 1)], 1)  # the rest of the month, after a restart
    land(2, [posting("ignored", 1, 2023, 2), posting("b", 2, 2023, 2)], 2)
    expected = sorted([*(f"a{i}" for i in range(10)), "b", "late file"])
    assert run() == expected and run() == expected


def test_posting_stream_hands_on_only_the_columns_of_the_history(spark, monkeypatch):
    landing, history, ckpt = scratch("landing"), scratch("history"), scratch("ckpt")
    spark.createDataFrame([posting("a", 1, 2023, 1)], POSTINGS).write.parquet(landing)
    seen, append = [], posting_stream.append_batch

    def watched(batch, *rest):
        seen.append(batch.columns)
        append(batch, *rest)

    monkeypatch.setattr(posting_stream, "append_batch", watched)
    out = run_posting_stream(spark, landing, spark.createDataFrame([], POSTINGS).schema, history, ckpt)
    assert seen == [POSTING_COLUMNS] and out.count() == 1
