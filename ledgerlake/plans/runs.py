"""Scheduled runs: each writes its tables in dependency order and reports counts.

Reports always read the bronze tables the same run has just written (read
back from storage), so a report never mixes two runs and a restarted run
replaces every table it writes.  Histories are append-only and merged with
insert-only semantics, so a rerun adds nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlake.config import AssetRules, PayablesRules, ProjectRules
from ledgerlake.plans import assets as A
from ledgerlake.plans import histories as H
from ledgerlake.plans import payables as P
from ledgerlake.plans import projects as J
from ledgerlake.sources.extracts import Extracts
from ledgerlake.sources.tables import Warehouse

COUNT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


def counts_frame(wh: Warehouse, counts: list[tuple[str, int]]) -> DataFrame:
    """The per-table row counts of a run as a small table."""
    return wh.spark.createDataFrame(counts, COUNT_SCHEMA)


def daily_payables_run(x: Extracts, wh: Warehouse, as_of: dt.date, rules: PayablesRules) -> DataFrame:
    """Seven bronze loads, then the six gold reports, for one report date."""
    line_items = x.table("ap_line_items")
    counts: list[tuple[str, int]] = []

    def write(step: str, df: DataFrame, layer: str, table: str) -> DataFrame:
        written = wh.replace(df, layer, table)
        counts.append((step, written.count()))
        return written

    materials = write("ingest_material_items", P.ingest_material_items(line_items), "bronze", "materials_items")
    services = write("ingest_service_items", P.ingest_service_items(line_items), "bronze", "service_items")
    workflow = write("ingest_workflow_queue", P.ingest_workflow_queue(x.table("ap_workflow"), rules),
                     "bronze", "workflow_queue")
    freight = write("ingest_freight_moves", P.ingest_freight_moves(x.table("ap_freight_moves")),
                    "bronze", "freight_moves")
    cockpit = write("ingest_cockpit_queue", P.ingest_cockpit_queue(x.table("ap_cockpit")),
                    "bronze", "cockpit_queue")
    vendor_items = write("ingest_vendor_items", P.ingest_vendor_items(line_items), "bronze", "vendor_items")
    service_list, carrier_list = P.ingest_vendor_lists(x.table("ap_vendor_lists"), rules)
    service_list = wh.replace(service_list, "bronze", "critical_service_vendors")
    carrier_list = wh.replace(carrier_list, "bronze", "carriers")
    counts.append(("ingest_vendor_lists", service_list.count() + carrier_list.count()))

    write("invoice_workflow_report", P.invoice_workflow_report(workflow, rules), "gold", "workflow_report")
    write("materials_report", P.materials_report(materials, workflow, as_of, rules), "gold", "materials_report")
    write("services_report", P.services_report(services, service_list, as_of, rules), "gold",
          "services_report")
    write("freight_report", P.freight_report(freight, workflow, as_of, rules), "gold", "freight_report")
    write("cockpit_report", P.cockpit_report(cockpit, as_of, rules), "gold", "cockpit_report")
    write("vendor_items_report", P.vendor_items_report(vendor_items, carrier_list, rules), "gold",
          "vendor_items_report")
    return counts_frame(wh, counts)


def monthly_assets_run(x: Extracts, wh: Warehouse, rules: AssetRules) -> DataFrame:
    """Asset loads, dimensions, audit and depreciation reports, then the totals merge.

    The totals history must already be seeded.  Every step but the last is a
    full refresh; the merge is insert-only, so a rerun after a stop at any
    step produces the same tables and adds no company-month twice.
    """
    counts: list[tuple[str, int]] = []

    def write(step: str, df: DataFrame, layer: str, table: str) -> DataFrame:
        written = wh.replace(df, layer, table)
        counts.append((step, written.count()))
        return written

    register = write("ingest_asset_register", A.ingest_asset_register(x.table("fa_register")),
                     "bronze", "asset_register")
    detail = write("ingest_asset_detail", A.ingest_asset_detail(x.table("fa_detail")), "bronze", "asset_detail")
    long = write("depreciation_long", A.depreciation_long(x.table("fa_depreciation")),
                 "bronze", "depreciation_long")
    classes = x.table("fa_classes")
    class_dim = write("class_dimension", A.class_dimension(classes), "silver", "class_dimension")
    write("account_dimension", A.account_dimension(classes), "silver", "account_dimension")
    write("asset_audit_report", A.asset_audit_report(register, detail, classes, rules), "gold", "asset_audit_report")
    write("depreciation_report", A.depreciation_report(long, class_dim, rules), "gold",
          "depreciation_report")
    H.append_depreciation_totals(wh, A.depreciation_totals(long))
    counts.append(("append_depreciation_totals", H.depreciation_history(wh).count()))
    return counts_frame(wh, counts)


def monthly_projects_run(x: Extracts, wh: Warehouse, register: DataFrame, rules: ProjectRules) -> DataFrame:
    """Clean postings, extend both histories, parse settlement lines, write the projects report.

    Both histories must already be seeded.  ``register`` is the asset
    register giving AUC book values.
    """
    counts: list[tuple[str, int]] = []
    cleaned = wh.replace(J.clean_postings(x.table("pj_postings"), rules), "bronze", "project_postings")
    counts.append(("clean_postings", cleaned.count()))
    feed = cleaned.where(F.col("extracted_at") >= F.lit(rules.feed_start))
    H.append_posting_periods(wh, feed)
    history = H.posting_history(wh)
    counts.append(("append_posting_periods", history.count()))
    links = wh.replace(J.settlement_links(x.table("pj_settlement_lines")), "silver", "settlement_links")
    counts.append(("settlement_links", links.count()))
    structure = x.table("pj_structure")
    H.append_project_links(wh, J.new_link_candidates(links, structure, rules))
    link_rows = H.link_history(wh)
    counts.append(("append_project_links", link_rows.count()))
    report = wh.replace(J.projects_report(link_rows, structure, register, history, rules.as_of, rules),
                        "gold", "projects_report")
    counts.append(("projects_report", report.count()))
    return counts_frame(wh, counts)
