"""Plan checks: the physical plans are the ones wanted at scale.

* no Cartesian product or nested-loop join;
* no Python evaluation in any library job;
* no exchange into a single partition, except the few distinct period labels
  and extract dates;
* comparisons within the asset register read and shuffle their tables once;
* filters reach the Parquet scan and only needed columns are read.
"""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from ledgerlake.jobs import assets, payables, projects

JOBS = {
    **{n: getattr(payables, n) for n in (
        "ingest_material_items", "ingest_service_items", "ingest_workflow_queue", "ingest_freight_moves",
        "ingest_cockpit_queue", "ingest_vendor_items", "ingest_vendor_lists", "invoice_workflow_report",
        "materials_report", "services_report", "freight_report", "cockpit_report", "vendor_items_report",
        "overdue_by_owner", "exception_backlog_by_company", "vendor_exposure_by_aging", "approx_aging_quantiles",
        "approx_distinct_vendors", "first_rows", "duplicate_workflow_invoices",
        "missing_invoice_candidates", "payables_backlog_trend", "invoice_trace")},
    **{n: getattr(assets, n) for n in (
        "ingest_asset_register", "ingest_asset_detail", "depreciation_long", "class_dimension", "account_dimension",
        "cost_centre_dimension", "negative_cost_flag", "zero_cost_flag", "fully_depreciated_flag",
        "class_excluded_flag", "inventory_number_flag", "no_depreciation_reason", "capitalization_year",
        "orphan_sub_asset_flag", "not_depreciating_flag", "location_flag", "cost_centre_mismatch_flag",
        "outlives_parent_flag", "wrong_class_flag", "audit_exception_counts", "asset_register_reconciliation",
        "asset_audit_report", "depreciation_report", "depreciation_by_class_month", "book_value_forecast")},
    **{n: getattr(projects, n) for n in (
        "clean_postings", "with_period_key", "distinct_values", "settlement_links", "wbs_activity_rollup",
        "normalize_headers", "auc_capitalization_backlog", "settle_project_costs")},
}
SINGLE_PARTITION_ALLOWED = {"loaded_periods", "payables_backlog_trend"}


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="extended")
    return buf.getvalue().split("== Physical Plan ==")[-1]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, sf_tiny, name):
    text = plan(JOBS[name](spark, sf_tiny))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                "MapInPandas", "FlatMapGroupsInPandas"):
        assert bad not in text, f"{name}: {bad}"
    if name not in SINGLE_PARTITION_ALLOWED:
        assert "SinglePartition" not in text, name


@pytest.mark.parametrize(("name", "scans", "shuffles"), [
    ("cost_centre_mismatch_flag", 2, 2), ("asset_register_reconciliation", 3, 2), ("asset_audit_report", 5, 6)])
def test_scans_and_shuffles_without_broadcasts(spark, sf_tiny, name, scans, shuffles):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        text = plan(JOBS[name](spark, sf_tiny))
    finally:
        for key in settings:
            spark.conf.unset(key)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("FileScan") <= scans and text.count("Exchange hashpartitioning") <= shuffles


def test_material_scan_is_pushed_and_pruned(spark, sf_tiny):
    text = plan(payables.materials_report(spark, sf_tiny))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "ledger" in line]
    assert scans
    for line in scans:
        assert "EqualTo(ledger,MAT)" in line
        read = line.split("ReadSchema: ")[1]
        for unused in ("amount", "currency", "extracted_at", "net_due_date", "sent_sheet"):
            assert unused not in read


def test_posting_scans_read_only_needed_columns(spark, sf_tiny):
    text = plan(projects.wbs_activity_rollup(spark, sf_tiny))
    for line in text.splitlines():
        if "FileScan parquet" in line and "posting_date" in line:
            read = line.split("ReadSchema: ")[1]
            assert "value_in_obj_crcy" not in read and "posting_text" not in read


@pytest.mark.parametrize("name", ["materials_report", "freight_report", "cost_centre_mismatch_flag",
                                  "wbs_activity_rollup", "settlement_links", "outlives_parent_flag"])
def test_results_do_not_depend_on_partition_count(spark, sf_small, name):
    job = JOBS[name]
    results = []
    for n in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            df = job(spark, sf_small)
            results.append(sorted(map(str, df.select(F.to_json(F.struct(*df.columns))).collect())))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
