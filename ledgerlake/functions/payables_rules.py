"""Business rules of the daily accounts-payable reports.

Each rule is a pure ``Column`` function.  Branches are evaluated in order and
the first match wins; "else" includes NULL inputs.  Labels are exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.config import PayablesRules
from ledgerlake.functions.columns import ColumnOrName, age_days, code_length, col, lookup_label

DEFAULT = PayablesRules()


def due_bucket(days_to_due: ColumnOrName, rules: PayablesRules = DEFAULT) -> Column:
    """Workflow due bucket: <= 0 overdue, 1..10 attention, else (NULL too) not yet due."""
    d = col(days_to_due)
    return (
        F.when(d <= 0, "Vencido")
        .when((d >= 1) & (d <= rules.workflow_attention_days), "Atenção")
        .otherwise("A Vencer")
    )


def exception_label(reason: ColumnOrName, rules: PayablesRules = DEFAULT) -> Column:
    """Exact workflow exception reason -> Portuguese label, else ``Outros``."""
    return lookup_label(reason, rules.exception_labels(), "Outros")


def standard_reason(text: ColumnOrName, rules: PayablesRules = DEFAULT) -> Column:
    """Allowed item texts pass through unchanged; anything else is ``Outros``."""
    t = col(text)
    return F.when(t.isin(*rules.allowed_texts), t).otherwise("Outros")


def company_owner(company: ColumnOrName, rules: PayablesRules = DEFAULT) -> Column:
    """Owner of a company's queue, NULL for companies without one."""
    return lookup_label(company, rules.owner_map())


def material_owner(company: ColumnOrName, vendor: ColumnOrName, rules: PayablesRules = DEFAULT) -> Column:
    """Company owner; else a short (or missing) vendor number is CE/IC; else ERROR."""
    v = col(vendor)
    short = v.isNull() | (code_length(v) < rules.local_vendor_max_length)
    return F.coalesce(company_owner(company, rules), F.when(short, "CE/IC").otherwise("ERROR"))


def service_owner(company: ColumnOrName, rules: PayablesRules = DEFAULT) -> Column:
    """Company owner, else ERROR."""
    return F.coalesce(company_owner(company, rules), F.lit("ERROR"))


def material_aging(document_date: ColumnOrName, as_of: dt.date | Column, rules: PayablesRules = DEFAULT) -> Column:
    """Age <= 20 not yet due; 21..25 attention; else (NULL too) critical."""
    age = age_days(document_date, as_of)
    return (
        F.when(age <= rules.material_due_days, "A Vencer")
        .when(age <= rules.material_attention_days, "Atencao")
        .otherwise("Critico")
    )


def ledger_case(text: ColumnOrName) -> Column:
    """Texts mentioning GL (case-sensitive) are GL cases."""
    return F.when(col(text).contains("GL"), "GL_CASE").otherwise("NO_CASE_GL")


def receipt_status(document_id: ColumnOrName, missing_label: str) -> Column:
    """The matched document id as text, or a label when nothing matched."""
    return F.coalesce(col(document_id).cast("string"), F.lit(missing_label))


def service_aging(flag: ColumnOrName, posting_date: ColumnOrName, as_of: dt.date,
                  rules: PayablesRules = DEFAULT) -> Column:
    """Urgent vendor first; else age <= 24 attention; else (NULL too) critical."""
    age = age_days(posting_date, as_of)
    return (
        F.when(col(flag) == rules.urgent_flag, "Urgente")
        .when(age <= rules.service_attention_days, "Atencao")
        .otherwise("Critico")
    )


def freight_aging(document_date: ColumnOrName, as_of: dt.date, rules: PayablesRules = DEFAULT) -> Column:
    """Newer freight is more critical: age < 5 CRITICO, else (NULL too) ATENÇÃO."""
    age = age_days(document_date, as_of)
    return F.when(age < rules.freight_critical_days, "CRITICO").otherwise("ATENÇÃO")


def cockpit_aging(days: ColumnOrName, rules: PayablesRules = DEFAULT) -> Column:
    """Negative age not yet due; 1..5 attention; else, day 0 and NULL included, critical."""
    d = col(days)
    return (
        F.when(d < 0, "A Vencer")
        .when((d >= 1) & (d <= rules.cockpit_attention_days), "Atenção")
        .otherwise("Critico")
    )


def vendor_item_type(on_carrier_list: ColumnOrName) -> Column:
    """Vendors on the carrier list are freight; everything else an invoice."""
    return F.when(col(on_carrier_list), "FRETE").otherwise("NOTA")
