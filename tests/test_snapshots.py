"""The history of workflow reasons, the backlog trend and missing invoices on hand-written rows (all made up)."""

from __future__ import annotations

import datetime as dt
import tempfile

from ledgerlake.plans import payables as P
from ledgerlake.plans import snapshots as S
from ledgerlake.sources.tables import Warehouse

DAY = [dt.date(2023, 6, d) for d in (22, 23, 26, 27)]  # a weekend lies in between
WORKFLOW = "extract_date date, document_id long, exception_reason string"


def history(spark) -> Warehouse:
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="ledgerlake-wh-"))
    S.start_status_history(wh)
    return wh


def runs(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0], r[2]))


def test_runs_close_reopen_and_treat_missing_reasons_as_equal(spark):
    rows = [
        *((d, 1, r) for d, r in zip(DAY, ["Brazil - A", "A", "B", "A"], strict=True)),
        *((d, 2, None) for d in DAY),
        (DAY[0], 3, "A"), (DAY[2], 3, "A"), (DAY[2], 3, "A"),
    ]
    wh = history(spark)
    assert runs(S.load_status_snapshots(wh, spark.createDataFrame(rows, WORKFLOW))) == [
        (1, "A", DAY[0], DAY[2], 2), (1, "B", DAY[2], DAY[3], 1), (1, "A", DAY[3], None, 1),
        (2, None, DAY[0], None, 4),
        (3, "A", DAY[0], DAY[1], 1), (3, "A", DAY[2], DAY[3], 1),
    ]


def test_adding_an_extract_again_changes_nothing(spark):
    extract = spark.createDataFrame([(DAY[0], 1, "A"), (DAY[0], 2, "B")], WORKFLOW)
    wh = history(spark)
    assert S.extend_status_history(wh, extract, DAY[0])
    first = runs(S.status_history(wh))
    assert not S.extend_status_history(wh, extract, DAY[0])
    assert runs(S.status_history(wh)) == first


def test_a_stopped_load_leaves_the_history_and_can_run_again(spark):
    wh = history(spark)
    S.extend_status_history(wh, spark.createDataFrame([(DAY[0], 1, "A"), (DAY[0], 2, "B")], WORKFLOW), DAY[0])
    first = runs(S.status_history(wh))
    # A stopped run that wrote its runs but never recorded its load.
    made = spark.createDataFrame([(7, "X", DAY[1], None, 1), (8, "X", DAY[0], DAY[1], 1)], S.StructType(S.RUN_FIELDS))
    wh.overwrite_partition(made, *S.CURRENT_RUNS, values={"slot": 0})
    wh.overwrite_partition(made, *S.CLOSED_RUNS, values={"load": 2})
    assert runs(S.status_history(wh)) == first
    S.extend_status_history(wh, spark.createDataFrame([(DAY[1], 1, "A")], WORKFLOW), DAY[1])
    assert runs(S.status_history(wh)) == [(1, "A", DAY[0], None, 2), (2, "B", DAY[0], DAY[1], 1)]


def test_empty_history_and_empty_snapshots(spark):
    assert runs(S.load_status_snapshots(history(spark), spark.createDataFrame([], WORKFLOW))) == []


def test_backlog_has_a_row_for_every_day_and_counts_references_once(spark):
    items = spark.createDataFrame(
        [(DAY[0], 1, "ADN", "1000001", "NF1", DAY[0]), (DAY[0], 2, "BRP", "1000001", "NF1", DAY[0]), (DAY[0], 3, "ADN", None, None, DAY[0]),
         (DAY[0], 4, "BRP", None, None, DAY[0]), (DAY[2], 1, "ADN", "1000001", "NF1", DAY[0])],
        "extract_date date, line_id long, company_code string, vendor string, reference string, document_date date")
    workflow = spark.createDataFrame(
        [(DAY[1], 9, "ADN", "1000001", 0), (DAY[1], 9, "ADN", "1000001", 0)],
        "extract_date date, document_id long, company_code string, vendor string, days_to_due int")
    got = sorted(tuple(r) for r in S.backlog_trend(items, workflow).drop("responsavel").collect())
    assert got == sorted([
        (DAY[0], "materials", "A Vencer", 2, None), (DAY[1], "materials", "A Vencer", 0, -2), (DAY[2], "materials", "A Vencer", 1, 1),
        (DAY[0], "workflow", "Vencido", 0, None), (DAY[1], "workflow", "Vencido", 1, 1), (DAY[2], "workflow", "Vencido", 0, -1),
    ], key=str)


def test_missing_invoices_match_other_spellings_and_dates_only(spark):
    schema = "{} long, company_code string, reference string, document_date date, vendor string"
    items = spark.createDataFrame([
        (1, "ADN", "nf-1 ", DAY[0], "1"),   # another spelling
        (2, "ADN", "NF-2", DAY[0], None),   # another date, no vendor
        (3, "ADN", "NF-3", DAY[0], "1"),    # received as written
        (4, "ADN", "  ", DAY[0], "1"), (5, "ADN", None, DAY[0], "1"), (6, None, "NF-6", DAY[0], "1"),
        (7, "ADN", "NF 7", DAY[0], "1"),    # a blank inside is another reference
    ], schema.format("line_id"))
    queue = spark.createDataFrame([
        (11, "ADN", " NF-1", DAY[0], "1"), (12, "ADN", "NF-2", DAY[1], None), (13, "ADN", "NF-3", DAY[0], "1"), (14, "ADN", "NF-3", DAY[1], "1"),
        (15, "ADN", "", DAY[0], "1"), (16, "ADN", " ", DAY[1], "1"), (17, None, "NF-6", DAY[0], "1"), (18, "ADN", "NF7", DAY[0], "1"),
        (19, "BRP", "NF-1", DAY[0], "1"),
    ], schema.format("document_id"))
    assert sorted(tuple(r) for r in P.missing_invoice_candidates(items, queue).collect()) == [
        (1, 11, "ADN", "nf-1 ", " NF-1", 0, True), (2, 12, "ADN", "NF-2", "NF-2", 1, False)]
