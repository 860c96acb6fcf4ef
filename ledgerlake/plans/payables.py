"""Daily accounts-payable plans: bronze loads, six work-queue reports, dashboards.

Inputs are the stacked ledger line items (materials ``MAT``, services
``SERV`` and vendor items ``VEND``), the invoice workflow queue, freight goods
movements, the capture cockpit queue and two hand-kept vendor lists.  Every
function maps DataFrames to a DataFrame; writing is done by the runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.config import PayablesRules
from ledgerlake.functions import payables_rules as R
from ledgerlake.functions.columns import age_days, as_reference_number, composite_key, parse_date_prefix, strip_text
from ledgerlake.operators.aggregates import distinct_rows
from ledgerlake.operators.joins import lookup, match_on_keys, match_where
from ledgerlake.operators.reshape import filter_recent, first_rows, union_extracts
from ledgerlake.operators.windows import keep_first
from ledgerlake.sources.specs import ExtractSpec, Field

DEFAULT = PayablesRules()

MATERIAL_ITEM_COLUMNS = ["line_id", "company_code", "document_type", "document_date", "posting_date",
                         "vendor", "vendor_name", "reference", "item_text"]
SERVICE_ITEM_COLUMNS = ["line_id", "company_code", "vendor", "posting_date", "value_date", "item_text",
                        "sent_sheet"]
WORKFLOW_COLUMNS = ["document_id", "company_code", "reference", "document_date", "posting_date",
                    "purchasing_document", "days_to_due", "exception_reason", "dp_document_type",
                    "vendor_name"]
FREIGHT_COLUMNS = ["material_doc", "doc_item", "company_code", "bill_of_lading", "document_date",
                   "posting_date", "supplier", "purchase_order"]
COCKPIT_COLUMNS = ["cockpit_id", "company_code", "reference", "vendor", "queue_status", "date_transferred"]
VENDOR_ITEM_COLUMNS = ["line_id", "company_code", "vendor", "document_type", "net_due_date", "amount"]
VENDOR_LIST_COLUMNS = ["vendor", "list_name", "flag"]


# ---------------------------------------------------------------- bronze loads

def ingest_material_items(line_items: DataFrame) -> DataFrame:
    """Materials lines, one per invoice reference: the first line in extract order.

    Company, vendor and date are not part of the key; all NULL references
    form one group.  The extract order is the explicit ``line_id``.
    """
    mat = line_items.where(F.col("ledger") == "MAT").select(*MATERIAL_ITEM_COLUMNS)
    return keep_first(mat, ["reference"], "line_id")


def ingest_service_items(line_items: DataFrame) -> DataFrame:
    """Services lines, unchanged."""
    return line_items.where(F.col("ledger") == "SERV").select(*SERVICE_ITEM_COLUMNS)


def ingest_workflow_queue(workflow: DataFrame, rules: PayablesRules = DEFAULT) -> DataFrame:
    """Workflow queue with every country prefix removed from the exception reason."""
    return workflow.select(*WORKFLOW_COLUMNS).withColumn(
        "exception_reason", strip_text("exception_reason", rules.country_prefix)
    )


def ingest_freight_moves(moves: DataFrame) -> DataFrame:
    """Freight movements; supplier and purchase order become integers.

    Missing values and the ``*`` placeholder become 0; any other non-digit
    text fails the load.
    """
    return moves.select(*FREIGHT_COLUMNS).withColumns({
        "supplier": as_reference_number("supplier", "supplier"),
        "purchase_order": as_reference_number("purchase_order", "purchase order"),
    })


def ingest_cockpit_queue(cockpit: DataFrame) -> DataFrame:
    """Cockpit queue; the transfer date stays raw text for the report to parse."""
    return cockpit.select(*COCKPIT_COLUMNS)


def ingest_vendor_items(line_items: DataFrame) -> DataFrame:
    """Vendor lines, unchanged (the report filters them)."""
    return line_items.where(F.col("ledger") == "VEND").select(*VENDOR_ITEM_COLUMNS)


def ingest_vendor_lists(lists: DataFrame, rules: PayablesRules = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """The critical-services list and the carrier list, flags kept exactly."""
    base = lists.select(*VENDOR_LIST_COLUMNS)
    return (
        base.where(F.col("list_name") == rules.services_list),
        base.where(F.col("list_name") == rules.carriers_list),
    )


# ---------------------------------------------------------------- gold reports

def invoice_workflow_report(workflow: DataFrame, rules: PayablesRules = DEFAULT) -> DataFrame:
    """Every queued invoice with its due bucket and exception label."""
    return workflow.withColumns({
        "aging_vim": R.due_bucket("days_to_due", rules),
        "excecao": R.exception_label("exception_reason", rules),
    })


def materials_report(items: DataFrame, workflow: DataFrame, as_of: dt.date = DEFAULT.as_of,
                     rules: PayablesRules = DEFAULT) -> DataFrame:
    """Deduplicated material invoices matched to the workflow queue.

    Match on company, reference and document date; several workflow
    documents give several rows, none gives the "not received" status.
    """
    vim = workflow.select("company_code", "reference", "document_date", "document_id",
                          "purchasing_document", "exception_reason", "days_to_due")
    matched = match_on_keys(items, vim, ["company_code", "reference", "document_date"])
    return matched.select(
        "line_id", "company_code", "document_type", "document_date", "posting_date", "vendor",
        "vendor_name", "reference", "purchasing_document",
        R.standard_reason("item_text", rules).alias("texto_padrao"),
        F.lit(as_of).alias("updated"),
        R.material_owner("company_code", "vendor", rules).alias("responsavel"),
        age_days("posting_date", as_of).alias("sla"),
        R.material_aging("document_date", as_of, rules).alias("aging"),
        R.ledger_case("item_text").alias("casos_gl"),
        R.receipt_status("document_id", "NF não recebida").alias("status_vim"),
        R.exception_label("exception_reason", rules).alias("excecao"),
        R.due_bucket("days_to_due", rules).alias("aging_vim"),
    )


def services_report(items: DataFrame, services_list: DataFrame, as_of: dt.date = DEFAULT.as_of,
                    rules: PayablesRules = DEFAULT) -> DataFrame:
    """Service lines with days since posting, owner and urgency-aware aging."""
    urgency = services_list.where(F.col("list_name") == rules.services_list).select(
        "vendor", F.col("flag").alias("__flag")
    )
    matched = lookup(items, urgency, ["vendor"])
    return matched.select(
        *items.columns,
        F.lit(as_of).alias("hoje"),
        age_days("posting_date", as_of).alias("dias"),
        R.service_owner("company_code", rules).alias("responsavel"),
        R.service_aging("__flag", "posting_date", as_of, rules).alias("aging"),
    )


def freight_report(moves: DataFrame, workflow: DataFrame, as_of: dt.date = DEFAULT.as_of,
                   rules: PayablesRules = DEFAULT) -> DataFrame:
    """Recent freight with a bill of lading, matched to freight workflow documents.

    Moves posted 60 or more days before the report date (or undated) are
    left out; exact repeats of a move appear once.
    """
    recent = filter_recent(moves.where(F.col("bill_of_lading").isNotNull()), "posting_date",
                           rules.freight_window_days, as_of)
    freight_docs = workflow.select("company_code", "reference", "document_id", "vendor_name",
                                   "dp_document_type")
    matched = match_where(
        recent, freight_docs, ["company_code", ("bill_of_lading", "reference")],
        F.col("dp_document_type") == rules.freight_document_type,
    )
    return distinct_rows(matched.select(
        composite_key("company_code", "bill_of_lading").alias("ref_key"),
        *FREIGHT_COLUMNS,
        age_days("posting_date", as_of).alias("sla"),
        R.freight_aging("document_date", as_of, rules).alias("aging"),
        R.receipt_status("document_id", "Não encontrado").alias("doc_id"),
        F.col("vendor_name").alias("transportadora"),
    ))


def cockpit_report(cockpit: DataFrame, as_of: dt.date = DEFAULT.as_of,
                   rules: PayablesRules = DEFAULT) -> DataFrame:
    """Captured documents aged from the transfer date (strict ``MM/dd/yyyy`` prefix)."""
    transferred = parse_date_prefix("date_transferred", "MM/dd/yyyy")
    return cockpit.withColumn("dias_aging", F.datediff(F.lit(as_of), transferred)).withColumn(
        "aging", R.cockpit_aging("dias_aging", rules)
    )


def reportable_vendor_items(items: DataFrame, rules: PayablesRules = DEFAULT) -> DataFrame:
    """Vendor lines without intercompany vendors, missing vendors or missing document types."""
    prefix = F.substring(F.col("vendor"), 1, len(rules.intercompany_vendor_prefix))
    return items.where(
        F.col("vendor").isNotNull()
        & (prefix != rules.intercompany_vendor_prefix)
        & F.col("document_type").isNotNull()
    )


def vendor_items_report(items: DataFrame, carriers: DataFrame, rules: PayablesRules = DEFAULT) -> DataFrame:
    """Vendor lines marked FRETE when the vendor is on the carrier list, else NOTA.

    A carrier listed twice gives two identical rows, as the list holds it.
    """
    carrier_rows = carriers.where(F.col("list_name") == rules.carriers_list).select(
        "vendor", F.lit(True).alias("__carrier")
    )
    matched = lookup(reportable_vendor_items(items, rules), carrier_rows, ["vendor"])
    return matched.select(*items.columns, R.vendor_item_type("__carrier").alias("tipo"))


# ---------------------------------------------------------------- dashboards

def overdue_by_owner(materials: DataFrame) -> DataFrame:
    """Material report rows and distinct invoices per owner and workflow due bucket."""
    return materials.groupBy("responsavel", "aging_vim").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("reference").alias("invoices"),
    )


def exception_backlog_by_company(workflow: DataFrame, rules: PayablesRules = DEFAULT) -> DataFrame:
    """Open workflow documents per company and exception label.

    The report is a row-for-row labelling of the queue, so the labels are
    computed on the queue itself and no join back by document id is needed.
    """
    with_amount = workflow.select(
        "company_code", "document_date", "gross_amount",
        R.exception_label(strip_text("exception_reason", rules.country_prefix), rules).alias("excecao"),
    )
    return with_amount.groupBy("company_code", "excecao").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("gross_amount").alias("gross_amount"),
        F.min("document_date").alias("oldest_document_date"),
    )


def vendor_exposure_by_aging(line_items: DataFrame, as_of: dt.date = DEFAULT.as_of,
                             rules: PayablesRules = DEFAULT) -> DataFrame:
    """Open vendor items and amounts per vendor and due bucket of the net due date.

    Each reportable line counts once (the carrier lookup cannot multiply it
    here), with its amount from the line itself.
    """
    lines = reportable_vendor_items(ingest_vendor_items(line_items), rules)
    days = F.datediff(F.col("net_due_date"), F.lit(as_of))
    return lines.select("vendor", "amount", R.due_bucket(days, rules).alias("due_bucket")).groupBy(
        "vendor", "due_bucket"
    ).agg(F.count(F.lit(1)).alias("items"), F.sum("amount").alias("amount"))


def approx_aging_quantiles(workflow: DataFrame, as_of: dt.date = DEFAULT.as_of,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of invoice age per company.

    ``percentile_approx`` keeps a bounded sketch per group, merged across
    partitions; its rank error is at most ``1/accuracy`` of the group size.
    """
    ages = workflow.where(F.col("document_date").isNotNull()).select(
        "company_code", age_days("document_date", as_of).alias("age")
    )
    q = F.percentile_approx("age", [0.5, 0.9], accuracy)
    return ages.groupBy("company_code").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "company_code", "n", F.col("__q")[0].cast("int").alias("p50"), F.col("__q")[1].cast("int").alias("p90")
    )


def approx_distinct_vendors(line_items: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct vendors per company and ledger."""
    return line_items.groupBy("company_code", "ledger").agg(
        F.approx_count_distinct("vendor", rsd).alias("vendors")
    )


def preview_line_items(line_items: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` line items in extract order."""
    cols = ["line_id", "ledger", "company_code", "document_no", "reference"]
    return first_rows(line_items.select(*cols), "line_id", n)


def duplicate_workflow_invoices(workflow: DataFrame) -> DataFrame:
    """Workflow documents that repeat one invoice under another document id.

    An invoice is (company, reference with blanks trimmed and upper-cased,
    vendor, gross amount); documents without a company, reference (blank
    counts as none) or vendor are not comparable and are left out.  One row per document of an invoice
    held by two or more documents, with the group size and the lowest
    document id of the group (the one to keep).  Groups are counted with a
    map-side-combined aggregate and joined back, so a large group never
    lands in one task as raw rows.
    """
    keyed = workflow.select(
        "document_id", "company_code", F.upper(F.trim(F.col("reference"))).alias("invoice_reference"),
        "vendor", "gross_amount", "document_date",
    ).where(F.col("company_code").isNotNull() & (F.col("invoice_reference") != "") & F.col("vendor").isNotNull())
    key = ["company_code", "invoice_reference", "vendor", "gross_amount"]
    groups = keyed.groupBy(*key).agg(
        F.count(F.lit(1)).alias("documents"), F.min("document_id").alias("first_document_id")
    ).where(F.col("documents") > 1)
    return keyed.join(groups, key).select(
        "document_id", *key, "document_date", "documents", "first_document_id",
        (F.col("document_id") != F.col("first_document_id")).alias("is_repeat"),
    )


def missing_invoice_candidates(items: DataFrame, workflow: DataFrame) -> DataFrame:
    """Workflow documents that may be the invoices reported as not received.

    An invoice counts as not received when no document has its company,
    reference and date as written.  It is often there all the same: a document
    of its company is a candidate if both references are equal without blanks
    at their ends and in upper case, whatever its date.  Missing and blank
    references and missing companies never match, and they leave before the
    join, so that they neither pair up nor gather in one task.
    """
    written = F.upper(F.trim(F.col("reference")))
    usable = F.col("company_code").isNotNull() & (F.col("invoice_reference") != "")
    documents = workflow.select("company_code", "reference", "document_date", "document_id", "vendor",
                                written.alias("invoice_reference")).where(usable)
    invoices = items.select("line_id", "company_code", "reference", "document_date", "vendor",
                            written.alias("invoice_reference")).where(usable)
    missing = match_on_keys(invoices, documents, ["company_code", "reference", "document_date"], how="left_anti")
    queued = documents.select("company_code", "invoice_reference", "document_id", F.col("reference").alias("queue_reference"),
                              F.col("document_date").alias("__date"), F.col("vendor").alias("__vendor"))
    return match_on_keys(missing, queued, ["company_code", "invoice_reference"], how="inner").select(
        "line_id", "document_id", "company_code", "reference", "queue_reference",
        F.datediff("__date", "document_date").alias("date_gap"),
        F.coalesce(F.col("vendor") == F.col("__vendor"), F.lit(False)).alias("same_vendor"))


def invoice_trace(cockpit: DataFrame, workflow: DataFrame, line_items: DataFrame, moves: DataFrame) -> DataFrame:
    """Where every invoice has been seen: capture cockpit, workflow queue, ledgers, freight movements.

    An invoice is a company with a reference, compared as exact text; a freight
    movement names it as its bill of lading.  Rows without a company or with a
    blank reference belong to no invoice.  Exact repeats of a movement count
    once.  More than one vendor hints at several invoices under one number.

    The extracts are stacked as narrow rows and counted together, so a number
    that many rows share is reduced before the shuffle.
    """
    def seen(extract: DataFrame, where: Column, vendor: str | None = "vendor", date: str | None = "document_date") -> DataFrame:
        return extract.where("company_code is not null and trim(reference) != ''").select(
            "company_code", "reference", where.alias("seen_in"),
            (F.col(vendor) if vendor else F.lit(None).cast("string")).alias("vendor"),
            (F.col(date) if date else F.lit(None).cast("date")).alias("document_date"))

    freight = distinct_rows(moves.withColumnRenamed("bill_of_lading", "reference").where("trim(reference) != ''"))
    rows = union_extracts((
        seen(cockpit, F.lit("cockpit"), date=None), seen(workflow, F.lit("workflow")),
        seen(line_items, F.col("ledger")), seen(freight, F.lit("freight"), vendor=None)))
    places = {"cockpit": "cockpit", "workflow": "workflow", "materials": "MAT", "services": "SERV", "vendor_items": "VEND", "freight": "freight"}
    return rows.groupBy("company_code", "reference").agg(
        *(F.count_if(F.col("seen_in") == place).alias(name) for name, place in places.items()),
        F.countDistinct("vendor").alias("vendors"), F.min("document_date").alias("first_date"))


# ---------------------------------------------------------------- raw extracts

# Raw materials line-item extract: display headers, month-first date-times.
MATERIALS_EXTRACT = ExtractSpec(
    prefix="AP1_",
    fields=(
        Field("COMPANY_CODE", "company_code"),
        Field("DOCUMENT_TYPE", "document_type"),
        Field("DOCUMENT_DATE", "document_date", "date"),
        Field("POSTING_DATE", "posting_date", "date"),
        Field("VENDOR", "vendor"),
        Field("NAME_1", "vendor_name"),
        Field("REFERENCE", "reference"),
        Field("TEXT", "item_text"),
    ),
)

# Raw freight-movement extract: supplier and purchase order as integers, '*' and blanks as 0.
FREIGHT_EXTRACT = ExtractSpec(
    prefix="AP3_",
    fields=(
        Field("MATERIAL_DOC", "material_doc"),
        Field("DOC_ITEM", "doc_item", "int"),
        Field("COMPANY_CODE", "company_code"),
        Field("BILL_OF_LADING", "bill_of_lading"),
        Field("DOCUMENT_DATE", "document_date", "date"),
        Field("POSTING_DATE", "posting_date", "date"),
        Field("SUPPLIER", "supplier", "long0"),
        Field("PURCHASE_ORDER", "purchase_order", "long0"),
    ),
)


def ingest_material_files(extract: DataFrame) -> DataFrame:
    """Materials bronze rows from a raw extract read with positions: first line per reference.

    Extract order is (file name, position in file).
    """
    ordered = extract.withColumn("__order", F.struct("file_name", "position"))
    return keep_first(ordered, ["reference"], "__order").drop("__order")

# Raw services line-item extract.
SERVICES_EXTRACT = ExtractSpec(
    prefix="AP2_",
    fields=(
        Field("COMPANY_CODE", "company_code"),
        Field("VENDOR", "vendor"),
        Field("POSTING_DATE", "posting_date", "date"),
        Field("VALUE_DATE", "value_date", "date"),
        Field("TEXT", "item_text"),
        Field("SENT_SHEET", "sent_sheet"),
    ),
)

# Raw invoice workflow extract; the country prefix is removed by the load.
WORKFLOW_EXTRACT = ExtractSpec(
    prefix="AP4_",
    fields=(
        Field("DOCUMENT_ID", "document_id", "long"),
        Field("COMPANY_CODE", "company_code"),
        Field("REFERENCE", "reference"),
        Field("DOCUMENT_DATE", "document_date", "date"),
        Field("POSTING_DATE", "posting_date", "date"),
        Field("PURCHASING_DOCUMENT", "purchasing_document"),
        Field("DAYS_TO_DUE", "days_to_due", "int"),
        Field("EXCEPTION_REASON", "exception_reason"),
        Field("DP_DOCUMENT_TYPE", "dp_document_type"),
        Field("VENDOR_NAME", "vendor_name"),
    ),
)

# Raw capture-cockpit extract; the transfer date stays text.
COCKPIT_EXTRACT = ExtractSpec(
    prefix="AP5_",
    fields=(
        Field("COCKPIT_ID", "cockpit_id", "long"),
        Field("COMPANY_CODE", "company_code"),
        Field("REFERENCE", "reference"),
        Field("VENDOR", "vendor"),
        Field("QUEUE_STATUS", "queue_status"),
        Field("DATE_TRANSFERED", "date_transferred"),
    ),
)

# Raw vendor line-item extract.
VENDOR_ITEMS_EXTRACT = ExtractSpec(
    prefix="AP6_",
    fields=(
        Field("LINE_ID", "line_id", "long"),
        Field("COMPANY_CODE", "company_code"),
        Field("VENDOR", "vendor"),
        Field("DOCUMENT_TYPE", "document_type"),
        Field("NET_DUE_DATE", "net_due_date", "date"),
        Field("AMOUNT", "amount", "money"),
    ),
)
