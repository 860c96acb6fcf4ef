"""Runnable payables jobs: ``job(spark, folder, ...)`` over a landing folder.

Each job reads the extracts it needs from ``folder`` and returns its result
with a fixed column list.  The loads return the bronze rows; the reports
return the report columns a dashboard reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from ledgerlake.config import PayablesRules
from ledgerlake.operators.reshape import union_extracts
from ledgerlake.plans import payables as P
from ledgerlake.plans import runs, snapshots
from ledgerlake.sources.extracts import Extracts
from ledgerlake.sources.files import read_workbooks
from ledgerlake.sources.specs import read_extract
from ledgerlake.sources.tables import Warehouse

DEFAULT = PayablesRules()
AS_OF = DEFAULT.as_of


def _x(spark: SparkSession, folder: str) -> Extracts:
    return Extracts(spark, folder)


def ingest_material_items(spark: SparkSession, folder: str) -> DataFrame:
    """Materials bronze rows: the first line of each invoice reference."""
    return P.ingest_material_items(_x(spark, folder).table("ap_line_items"))


def ingest_service_items(spark: SparkSession, folder: str) -> DataFrame:
    """Services bronze rows, unchanged."""
    return P.ingest_service_items(_x(spark, folder).table("ap_line_items"))


def ingest_workflow_queue(spark: SparkSession, folder: str, rules: PayablesRules = DEFAULT) -> DataFrame:
    """Workflow bronze rows with the country prefix removed from reasons."""
    return P.ingest_workflow_queue(_x(spark, folder).table("ap_workflow"), rules)


def ingest_freight_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Freight bronze rows with integer supplier and purchase order."""
    return P.ingest_freight_moves(_x(spark, folder).table("ap_freight_moves"))


def ingest_cockpit_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Cockpit bronze rows, transfer date as raw text."""
    return P.ingest_cockpit_queue(_x(spark, folder).table("ap_cockpit"))


def ingest_vendor_items(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor-item bronze rows, unchanged."""
    return P.ingest_vendor_items(_x(spark, folder).table("ap_line_items"))


def ingest_vendor_lists(spark: SparkSession, folder: str, rules: PayablesRules = DEFAULT) -> DataFrame:
    """Both vendor lists (critical services, carriers) as one set of rows."""
    return union_extracts(P.ingest_vendor_lists(_x(spark, folder).table("ap_vendor_lists"), rules))


def invoice_workflow_report(spark: SparkSession, folder: str, rules: PayablesRules = DEFAULT) -> DataFrame:
    """Workflow report: due bucket and exception label per queued invoice."""
    vim = P.ingest_workflow_queue(_x(spark, folder).table("ap_workflow"), rules)
    return P.invoice_workflow_report(vim, rules).select(
        "document_id", "exception_reason", "days_to_due", "aging_vim", "excecao"
    )


MATERIALS_COLUMNS = ["line_id", "company_code", "reference", "vendor", "purchasing_document", "texto_padrao",
                     "updated", "responsavel", "sla", "aging", "casos_gl", "status_vim", "excecao", "aging_vim"]


def _materials(spark: SparkSession, folder: str, as_of: dt.date, rules: PayablesRules) -> DataFrame:
    x = _x(spark, folder)
    items = P.ingest_material_items(x.table("ap_line_items"))
    vim = P.ingest_workflow_queue(x.table("ap_workflow"), rules)
    return P.materials_report(items, vim, as_of, rules)


def materials_report(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                     rules: PayablesRules = DEFAULT) -> DataFrame:
    """Materials report: late material invoices, their owner and why they are blocked."""
    return _materials(spark, folder, as_of, rules).select(*MATERIALS_COLUMNS)


def services_report(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                    rules: PayablesRules = DEFAULT) -> DataFrame:
    """Services report with days since posting, owner and urgency-aware aging."""
    x = _x(spark, folder)
    items = P.ingest_service_items(x.table("ap_line_items"))
    services, _ = P.ingest_vendor_lists(x.table("ap_vendor_lists"), rules)
    return P.services_report(items, services, as_of, rules).select(
        "line_id", "company_code", "vendor", "posting_date", "hoje", "dias", "responsavel", "aging"
    )


def freight_report(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                   rules: PayablesRules = DEFAULT) -> DataFrame:
    """Freight report: recent freight matched to freight workflow documents."""
    x = _x(spark, folder)
    moves = P.ingest_freight_moves(x.table("ap_freight_moves"))
    vim = P.ingest_workflow_queue(x.table("ap_workflow"), rules)
    return P.freight_report(moves, vim, as_of, rules)


def cockpit_report(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                   rules: PayablesRules = DEFAULT) -> DataFrame:
    """Cockpit report: age since transfer and its bucket."""
    cockpit = P.ingest_cockpit_queue(_x(spark, folder).table("ap_cockpit"))
    return P.cockpit_report(cockpit, as_of, rules).select("cockpit_id", "date_transferred", "dias_aging", "aging")


def vendor_items_report(spark: SparkSession, folder: str, rules: PayablesRules = DEFAULT) -> DataFrame:
    """Vendor items report: freight or invoice by the carrier list."""
    x = _x(spark, folder)
    items = P.ingest_vendor_items(x.table("ap_line_items"))
    _, carriers = P.ingest_vendor_lists(x.table("ap_vendor_lists"), rules)
    return P.vendor_items_report(items, carriers, rules).select(
        "line_id", "vendor", "document_type", "net_due_date", "tipo"
    )


def overdue_by_owner(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                     rules: PayablesRules = DEFAULT) -> DataFrame:
    """Dashboard: material invoices per owner and workflow due bucket."""
    return P.overdue_by_owner(_materials(spark, folder, as_of, rules))


def exception_backlog_by_company(spark: SparkSession, folder: str, rules: PayablesRules = DEFAULT) -> DataFrame:
    """Dashboard: workflow documents, amount and oldest date per company and exception."""
    return P.exception_backlog_by_company(_x(spark, folder).table("ap_workflow"), rules)


def vendor_exposure_by_aging(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                             rules: PayablesRules = DEFAULT) -> DataFrame:
    """Dashboard: open vendor items and amounts per vendor and due bucket."""
    return P.vendor_exposure_by_aging(_x(spark, folder).table("ap_line_items"), as_of, rules)


def approx_aging_quantiles(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Dashboard: approximate median and p90 invoice age per company."""
    return P.approx_aging_quantiles(_x(spark, folder).table("ap_workflow"), as_of)


def approx_distinct_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard: approximate distinct vendors per company and ledger."""
    return P.approx_distinct_vendors(_x(spark, folder).table("ap_line_items"))


def first_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Preview: the first five line items in extract order."""
    return P.preview_line_items(_x(spark, folder).table("ap_line_items"))


def daily_payables_run(spark: SparkSession, folder: str, as_of: dt.date = AS_OF,
                       rules: PayablesRules = DEFAULT, warehouse: Warehouse | None = None) -> DataFrame:
    """Daily entry point: all payables loads and the six reports, with row counts."""
    wh = warehouse or Warehouse.for_session(spark)
    return runs.daily_payables_run(_x(spark, folder), wh, as_of, rules)


def duplicate_workflow_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Workflow documents that repeat one invoice under another document id."""
    return P.duplicate_workflow_invoices(_x(spark, folder).table("ap_workflow"))


def missing_invoice_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Workflow documents that may be invoices reported as not received, under another spelling or date."""
    x = _x(spark, folder)
    return P.missing_invoice_candidates(P.ingest_material_items(x.table("ap_line_items")), x.table("ap_workflow"))


def payables_backlog_trend(spark: SparkSession, folder: str, rules: PayablesRules = DEFAULT) -> DataFrame:
    """Backlog of both queues per owner and aging bucket on every extract day, and its change."""
    x = _x(spark, folder)
    return snapshots.backlog_trend(x.table("ap_snapshot_items"), x.table("ap_snapshot_workflow"), rules)


def workflow_status_history(spark: SparkSession, folder: str, rules: PayablesRules = DEFAULT,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Since when and until when each workflow document had which reason.

    Adds the extracts of ``folder`` that the history in ``warehouse`` lacks;
    without a warehouse a new history begins.
    """
    wh = warehouse
    if wh is None:
        wh = Warehouse.for_session(spark)
        snapshots.start_status_history(wh)
    return snapshots.load_status_snapshots(wh, _x(spark, folder).table("ap_snapshot_workflow"), rules)


def ingest_material_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Materials bronze rows from raw delimited extract files, first line per reference in file order."""
    return P.ingest_material_files(read_extract(spark, path, P.MATERIALS_EXTRACT, position="position"))


def ingest_freight_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Freight bronze rows from raw delimited extract files."""
    return read_extract(spark, path, P.FREIGHT_EXTRACT)


def ingest_service_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Services bronze rows from raw delimited extract files."""
    return read_extract(spark, path, P.SERVICES_EXTRACT)


def ingest_workflow_extract_files(spark: SparkSession, path: str, rules: PayablesRules = DEFAULT) -> DataFrame:
    """Workflow bronze rows from raw delimited extract files, country prefix removed."""
    return P.ingest_workflow_queue(read_extract(spark, path, P.WORKFLOW_EXTRACT), rules)


def ingest_cockpit_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Cockpit bronze rows from raw delimited extract files."""
    return read_extract(spark, path, P.COCKPIT_EXTRACT)


def ingest_vendor_item_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Vendor-item bronze rows from raw delimited extract files."""
    return read_extract(spark, path, P.VENDOR_ITEMS_EXTRACT)


VENDOR_LIST_SCHEMA = StructType([StructField("vendor", StringType()), StructField("flag", StringType())])


def ingest_vendor_workbooks(spark: SparkSession, path: str, warehouse: Warehouse,
                            rules: PayablesRules = DEFAULT) -> DataFrame:
    """Both vendor lists from their workbooks into two bronze tables; returns both."""
    lists = read_workbooks(spark, path, VENDOR_LIST_SCHEMA, source_column="list_name")
    services, carriers = P.ingest_vendor_lists(lists, rules)
    return union_extracts((warehouse.replace(services, "bronze", "critical_service_vendors"),
                           warehouse.replace(carriers, "bronze", "carriers")))


def invoice_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice with its number of rows in the cockpit, the workflow queue, each ledger and the freight movements."""
    return P.invoice_trace(*(_x(spark, folder).table(t) for t in ("ap_cockpit", "ap_workflow", "ap_line_items", "ap_freight_moves")))
