"""Dashboards and runs: approximate answers within their stated error, run counts."""

from __future__ import annotations

import bisect

from helpers import duck

from ledgerlake.jobs import payables as J
from ledgerlake.sources.tables import Warehouse


def test_aging_quantiles_within_rank_error(spark, sf_small):
    con = duck(sf_small)
    ages = {}
    for company, age in con.execute(
        "SELECT company_code, DATE '2023-07-03' - document_date FROM ap_workflow WHERE document_date IS NOT NULL"
    ).fetchall():
        ages.setdefault(company, []).append(age)
    got = {r.company_code: r for r in J.approx_aging_quantiles(spark, sf_small).collect()}
    assert set(got) == set(ages)
    for company, values in ages.items():
        values.sort()
        n = len(values)
        row = got[company]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            below = bisect.bisect_left(values, v)
            at_or_below = bisect.bisect_right(values, v)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_distinct_vendors_within_five_percent(spark, sf_small):
    exact = {
        (c, ledger): n for c, ledger, n in duck(sf_small).execute(
            "SELECT company_code, ledger, count(DISTINCT vendor) FROM ap_line_items GROUP BY 1, 2"
        ).fetchall()
    }
    got = {(r.company_code, r.ledger): r.vendors for r in J.approx_distinct_vendors(spark, sf_small).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_daily_run_counts_match_each_query(spark, sf_small):
    wh = Warehouse.for_session(spark)
    counts = {r.table_name: r.row_count for r in J.daily_payables_run(spark, sf_small, warehouse=wh).collect()}
    assert len(counts) == 13
    for name, n in counts.items():
        assert getattr(J, name)(spark, sf_small).count() == n, name
    # A rerun into the same warehouse replaces every table: same counts, nothing doubled.
    again = {r.table_name: r.row_count for r in J.daily_payables_run(spark, sf_small, warehouse=wh).collect()}
    assert again == counts
