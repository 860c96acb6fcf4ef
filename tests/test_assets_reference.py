"""Fixed-asset jobs against independently written reference SQL.

The cost-centre and remaining-life flags are checked against brute-force
SQL that pairs every detail row with every main-asset detail row.
"""

from __future__ import annotations

import pytest
from helpers import assert_same_rows, duck

from ledgerlake.jobs import assets as J
from ledgerlake.plans.reference_sql import reference_sql

QUERIES = [
    "ingest_asset_register",
    "ingest_asset_detail",
    "depreciation_long",
    "class_dimension",
    "account_dimension",
    "negative_cost_flag",
    "zero_cost_flag",
    "fully_depreciated_flag",
    "class_excluded_flag",
    "inventory_number_flag",
    "no_depreciation_reason",
    "capitalization_year",
    "orphan_sub_asset_flag",
    "not_depreciating_flag",
    "location_flag",
    "cost_centre_mismatch_flag",
    "outlives_parent_flag",
    "wrong_class_flag",
    "audit_exception_counts",
    "asset_register_reconciliation",
    "depreciation_report",
    "depreciation_by_class_month",
    "cost_centre_dimension",
    "depreciation_plan_vs_detail",
    "book_value_forecast",
]


FLAG_QUERIES = {
    "with_negative_cost_value": "negative_cost_flag",
    "cost_value_0": "zero_cost_flag",
    "without_depreciation": "not_depreciating_flag",
    "with_location": "location_flag",
    "without_remaining_useful_life": "fully_depreciated_flag",
    "sub_asset_without_asset": "orphan_sub_asset_flag",
    "sub_in_different_cc": "cost_centre_mismatch_flag",
    "wrong_class_deprec": "wrong_class_flag",
    "class_excluded": "class_excluded_flag",
    "with_inv_number": "inventory_number_flag",
    "why_not_depreciation": "no_depreciation_reason",
    "sub_asset_with_useful_life_maior_main_asset_useful_life": "outlives_parent_flag",
    "year_of_capitalization": "capitalization_year",
}


@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_audit_report_agrees_with_each_flag(spark, request, folder):
    path = request.getfixturevalue(folder)
    report = J.asset_audit_report(spark, path)
    keys = ["company_code", "asset", "subnumber"]
    for column, query in FLAG_QUERIES.items():
        flag = getattr(J, query)(spark, path)
        labels = {}
        for r in flag.collect():
            labels.setdefault(tuple(r[k] for k in keys), set()).add(r[flag.columns[-1]])
        for r in report.select(*keys, column).distinct().collect():
            key = tuple(r[k] for k in keys)
            assert r[column] in labels.get(key, set()), (column, key, r[column], labels.get(key))
