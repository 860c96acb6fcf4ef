"""Frozen rule configuration.

Thresholds, code lists, owner assignments and label dictionaries live here so
that a finance team can change them without touching a plan.  Defaults are the
rules the reports have always used, including their odd edges (an invoice due
in exactly 0 days is overdue, a cockpit document transferred today is
critical, day 91 still counts as "0 to 90 days").
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from ledgerlake.functions import dictionaries as D

REPORT_DATE = dt.date(2023, 7, 3)
LOAD_TIME = dt.datetime(2023, 7, 3, 0, 0, 0, tzinfo=dt.timezone.utc)
MONTHLY_FEED_START = dt.datetime(2022, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class PayablesRules:
    """Rules of the daily accounts-payable reports."""

    as_of: dt.date = REPORT_DATE
    organization: str = D.DEFAULT_ORGANIZATION
    country_prefix: str = "Brazil - "
    owners: tuple[tuple[str, str], ...] = D.PAYABLES_OWNERS
    local_vendor_max_length: int = 7
    material_due_days: int = 20
    material_attention_days: int = 25
    service_attention_days: int = 24
    freight_window_days: int = 60
    freight_critical_days: int = 5
    cockpit_attention_days: int = 5
    workflow_attention_days: int = 10
    intercompany_vendor_prefix: str = "309"
    freight_document_type: str = "ZBR_FREIGT"
    urgent_flag: str = "URGENTE"
    services_list: str = "critical_services"
    carriers_list: str = "carriers"
    allowed_texts: tuple[str, ...] = D.ALLOWED_TEXTS

    def owner_map(self) -> dict[str, str]:
        return dict(self.owners)

    def exception_labels(self) -> dict[str, str]:
        return D.exception_labels(self.organization)


@dataclass(frozen=True)
class AssetRules:
    """Rules of the monthly fixed-asset audit."""

    at: dt.datetime = LOAD_TIME
    main_subnumber: str = "0"
    no_depreciation_key: str = "0000"
    stop_locations: tuple[str, ...] = ("71C", "MP370", "911B")
    location_companies: tuple[str, ...] = ("BRP", "ADN", "PAM")
    negative_cost_words: tuple[str, ...] = ("PIS", "COFINS", "ARO", "MINA")
    first_fill_company: str = "BRP"
    first_fill_class: int = 521
    excluded_classes: tuple[int, ...] = (101, 107, 112, 122, 160, 607)
    excluded_company_class: tuple[str, int] = ("ADN", 110)
    no_inventory_classes: tuple[int, ...] = (356, 601, 603, 704, 705, 160)
    no_depreciation_reasons: tuple[tuple[int, str], ...] = D.NO_DEPRECIATION_REASONS
    life_exempt_company: str = "BRP"
    life_exempt_classes: tuple[int, ...] = (313, 525)
    capitalization_format: str = "dd/MM/yyyy"
    class_prefix_length: int = 3


@dataclass(frozen=True)
class ProjectRules:
    """Rules of the monthly capital-projects report and its histories."""

    as_of: dt.date = REPORT_DATE
    at: dt.datetime = LOAD_TIME
    feed_start: dt.datetime = MONTHLY_FEED_START
    excluded_cost_element: str = "193100"
    auc_prefixes: tuple[str, ...] = ("107", "112", "122")
    auc_marker: str = "107"
    currency: str = "BRL"
    project_companies: tuple[tuple[tuple[str, ...], str], ...] = D.PROJECT_COMPANIES
    default_project_company: str = "PAM"
    inactivity_ranges: tuple[tuple[int, int, str], ...] = D.INACTIVITY_RANGES
    inactivity_default: str = "more 360 days"
    wbs_object_type: str = "WBS"
    project_object_type: str = "PD"
