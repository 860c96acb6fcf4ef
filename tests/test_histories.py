"""Insert-only merge laws on hand-built histories (all rows made up)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal


from ledgerlake.jobs import assets as asset_jobs
from ledgerlake.jobs import projects as project_jobs
from ledgerlake.plans import histories as H
from ledgerlake.sources.tables import Warehouse

UTC = dt.timezone.utc
POSTING = ("document_no string, line_item int, company_code string, object string, cost_element string, "
           "posting_date date, period int, fiscal_year int, value_in_obj_crcy decimal(18,2), "
           "extracted_at timestamp, aux_timestamp timestamp")


def wh(spark) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="ledgerlake-wh-"))


def posting(doc, item, company, period, year):
    ts = dt.datetime(2023, 1, 1, tzinfo=UTC)
    return (doc, item, company, "WBS-1", "4000", dt.date(2022, 1, 1), period, year, None, ts, ts)


def test_posting_merge_by_period_ignores_company(spark):
    w = wh(spark)
    H.seed_posting_history(w, spark.createDataFrame([posting("1", 1, "ADN", 1, 2022)], POSTING))
    feed = spark.createDataFrame([posting("2", 1, "BRP", 1, 2022), posting("3", 1, "BRP", 2, 2022),
                                  posting("3", 1, "BRP", 2, 2022)], POSTING)
    H.append_posting_periods(w, feed)
    rows = sorted(tuple(r)[:3] for r in H.posting_history(w).collect())
    assert rows == [("1", 1, "ADN"), ("3", 1, "BRP"), ("3", 1, "BRP")]
    H.append_posting_periods(w, feed)
    assert H.posting_history(w).count() == 3


def test_repair_rewrites_only_one_period(spark):
    w = wh(spark)
    H.seed_posting_history(w, spark.createDataFrame([posting("1", 1, "ADN", 1, 2022), posting("2", 2, "ADN", 6, 2023)],
                                                    POSTING))
    feed = spark.createDataFrame([posting("2", 1, "ADN", 6, 2023), posting("2", 2, "ADN", 6, 2023)], POSTING)
    H.repair_posting_period(w, feed, 6, 2023)
    rows = sorted((r.document_no, r.line_item, r.period) for r in H.posting_history(w).collect())
    assert rows == [("1", 1, 1), ("2", 1, 6), ("2", 2, 6)]


def test_totals_compare_by_month(spark):
    w = wh(spark)
    schema = "ax2_empresa string, ax2_periodo date, ax2_valor decimal(28,2)"
    H.seed_depreciation_history(w, spark.createDataFrame([("ADN", dt.date(2022, 1, 31), Decimal("5.00"))], schema))
    feed = spark.createDataFrame([("ADN", dt.date(2022, 1, 1), None), ("ADN", dt.date(2022, 2, 1), None)], schema)
    H.append_depreciation_totals(w, feed)
    H.append_depreciation_totals(w, feed)
    rows = sorted((r.ax2_empresa, r.ax2_periodo) for r in H.depreciation_history(w).collect())
    assert rows == [("ADN", dt.date(2022, 1, 31)), ("ADN", dt.date(2022, 2, 1))]


def test_link_merge_is_null_safe(spark):
    w = wh(spark)
    schema = "cocd string, project string, wbs string, auc string"
    H.seed_project_history(w, spark.createDataFrame([("ADN", "P", "P.01", "1070001")], schema))
    source = spark.createDataFrame([("ADN", None, "X.01", "1120001"), ("ADN", "P", "P.01", "1070001")], schema)
    H.append_project_links(w, source)
    H.append_project_links(w, source)
    rows = sorted((r.wbs, r.project) for r in H.link_history(w).collect())
    assert rows == [("P.01", "P"), ("X.01", None)]


def test_rerun_after_half_written_period_rewrites_it(spark):
    w = wh(spark)
    H.seed_posting_history(w, spark.createDataFrame([posting("1", 1, "ADN", 1, 2022)], POSTING))
    feed = spark.createDataFrame([posting("2", 1, "BRP", 2, 2022), posting("2", 2, "BRP", 2, 2022),
                                  posting("3", 1, "BRP", 3, 2022)], POSTING)
    # A failed run that committed part of period 2 but never recorded it as loaded.
    partial = spark.createDataFrame([posting("2", 1, "BRP", 2, 2022)], POSTING)
    w.overwrite_partitions(partial, *H.POSTING_HISTORY, partition_by=H.POSTING_PARTITIONS)
    H.append_posting_periods(w, feed)
    rows = sorted((r.document_no, r.line_item, r.period) for r in H.posting_history(w).collect())
    assert rows == [("1", 1, 1), ("2", 1, 2), ("2", 2, 2), ("3", 1, 3)]
    H.append_posting_periods(w, feed)
    assert H.posting_history(w).count() == 4


def test_empty_seed_then_merge(spark):
    w = wh(spark)
    H.seed_posting_history(w, spark.createDataFrame([], POSTING))
    assert H.posting_history(w).count() == 0
    H.append_posting_periods(w, spark.createDataFrame([posting("9", 1, "ADN", 4, 2023)], POSTING))
    assert [r.document_no for r in H.posting_history(w).collect()] == ["9"]


def test_seed_files_load(spark):
    d = tempfile.mkdtemp(prefix="ledgerlake-seed-")
    with open(os.path.join(d, "totals.csv"), "w", encoding="utf-8") as fh:
        fh.write("ax2_empresa;ax2_valor;ax2_periodo\nADN;-1.234,56;31/01/2022\nBRP;0,50;28/02/2022\n")
    links_dir = os.path.join(d, "links")
    os.makedirs(links_dir)
    with open(os.path.join(links_dir, "links.csv"), "w", encoding="utf-8") as fh:
        fh.write("Project;WBS;Nº AUC\nHA-0000001;HA-0000001.01;1070001\nPM-2;PM-2.01;1070002\n")
    w = wh(spark)
    totals = asset_jobs.seed_depreciation_history_from_file(spark, os.path.join(d, "totals.csv"), w)
    assert sorted((r.ax2_empresa, str(r.ax2_valor), r.ax2_periodo) for r in totals.collect()) == [
        ("ADN", "-1234.56", dt.date(2022, 1, 31)), ("BRP", "0.50", dt.date(2022, 2, 28))]
    links = project_jobs.seed_project_history_from_file(spark, links_dir, w)
    assert sorted(tuple(r) for r in links.collect()) == [
        ("ADN", "HA-0000001", "HA-0000001.01", "1070001"), ("PAM", "PM-2", "PM-2.01", "1070002")]


def test_merging_only_a_new_month_keeps_every_earlier_row(spark):
    w = wh(spark)
    H.seed_posting_history(w, spark.createDataFrame([posting(str(i), 1, "ADN", 1 + i % 6, 2022) for i in range(40)], POSTING))
    folder = tempfile.mkdtemp(prefix="ledgerlake-landing-")
    raw = ("document_no string, line_item int, company_code string, object string, cost_element string, document_date date, "
           "posting_date date, time_of_entry string, period int, fiscal_year int, value_in_obj_crcy decimal(18,2), currency string, "
           "purchasing_document string, offsetting_account string, posting_text string, extracted_at timestamp")
    day = dt.date(2023, 7, 1)
    rows = [("new", i, "ADN", "W", "4000", day, day, "10:00:00", 7, 2023, None, "BRL", None, None, None,
             dt.datetime(2023, 7, 3, tzinfo=UTC)) for i in range(3)]
    spark.createDataFrame(rows, raw).write.parquet(f"{folder}/pj_postings.parquet")
    counts = {r.stage: r.row_count for r in project_jobs.load_counts(spark, folder, w).collect()}
    assert counts == {"before": 40, "source": 3, "after": 43}
    assert project_jobs.append_posting_periods(spark, folder, w).count() == 43
    assert {r.periodo: r.rows for r in project_jobs.rows_per_period(w).collect()}["2023-7"] == 3
    assert [r.periodo for r in project_jobs.loaded_periods(w).orderBy("ord").collect()] == [*(f"2022-{i}" for i in range(1, 7)), "2023-7"]


def test_link_merge_after_a_stop_half_way_inserts_all_repeats_once(spark):
    w = wh(spark)
    schema = "cocd string, project string, wbs string, auc string"
    H.seed_project_history(w, spark.createDataFrame([("ADN", "P", "P.01", "1070001")], schema))
    link = ("ADN", None, "X.01", "1120001")
    # A stopped run that committed one of two repeats but never recorded its load.
    w.overwrite_partition(spark.createDataFrame([link], schema), *H.LINK_HISTORY, values={"load": 1})
    assert H.link_history(w).count() == 1
    source = spark.createDataFrame([link, link], schema)
    for _ in range(2):
        H.append_project_links(w, source)
        assert sorted(r.wbs for r in H.link_history(w).collect()) == ["P.01", "X.01", "X.01"]


def test_repair_without_feed_rows_empties_the_period(spark):
    w = wh(spark)
    H.seed_posting_history(w, spark.createDataFrame([posting("1", 1, "ADN", 1, 2022), posting("2", 2, "ADN", 6, 2023)], POSTING))
    H.repair_posting_period(w, spark.createDataFrame([], POSTING), 6, 2023)
    assert [r.document_no for r in H.posting_history(w).collect()] == ["1"]
