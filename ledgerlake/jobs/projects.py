"""Runnable capital-project jobs: ``job(spark, folder, ...)`` over a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.config import ProjectRules
from ledgerlake.operators.aggregates import distinct_values as domain
from ledgerlake.operators.aggregates import rows_per_period as period_rows
from ledgerlake.operators.reshape import empty_as_missing
from ledgerlake.plans import histories as H
from ledgerlake.plans.assets import auc_without_settlement as unsettled
from ledgerlake.plans import projects as J
from ledgerlake.plans import runs
from ledgerlake.plans import settlement as S
from ledgerlake.sources.extracts import Extracts
from ledgerlake.sources.files import read_report_lines
from ledgerlake.sources.specs import read_extract
from ledgerlake.sources.tables import Warehouse

DEFAULT = ProjectRules()


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return Extracts(spark, folder).table(name)


def clean_postings(spark: SparkSession, folder: str, rules: ProjectRules = DEFAULT) -> DataFrame:
    """Cleaned project cost postings, stamped with the load time."""
    return J.clean_postings(_t(spark, folder, "pj_postings"), rules)


def seed_posting_history(spark: SparkSession, folder: str, rules: ProjectRules = DEFAULT,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """First load of the posting history (postings delivered before the monthly feed)."""
    wh = warehouse or Warehouse.for_session(spark)
    return H.seed_posting_history(wh, J.seed_postings(_t(spark, folder, "pj_postings"), rules))


def append_posting_periods(spark: SparkSession, folder: str, warehouse: Warehouse,
                           rules: ProjectRules = DEFAULT) -> DataFrame:
    """Merge the monthly feed into a seeded posting history by period; returns the history."""
    H.append_posting_periods(warehouse, J.monthly_feed(_t(spark, folder, "pj_postings"), rules))
    return H.posting_history(warehouse)


def load_counts(spark: SparkSession, folder: str, warehouse: Warehouse, rules: ProjectRules = DEFAULT) -> DataFrame:
    """Merge the monthly feed into a seeded posting history; returns row counts before, source, after."""
    feed = J.monthly_feed(_t(spark, folder, "pj_postings"), rules)
    n_source = feed.count()
    new_periods = H.append_posting_periods(warehouse, feed)
    n_after, n_new = H.count_with_periods(warehouse, new_periods)
    return spark.createDataFrame([("before", n_after - n_new), ("source", n_source), ("after", n_after)], "stage string, row_count long")


def rows_per_period(warehouse: Warehouse) -> DataFrame:
    """Rows of an existing posting history per fiscal year and period label."""
    return period_rows(H.posting_history(warehouse))


def loaded_periods(warehouse: Warehouse) -> DataFrame:
    """Year-period labels that an existing posting history has loaded, in text order."""
    return J.loaded_periods(H.loaded_period_keys(warehouse))


def with_period_key(spark: SparkSession, folder: str) -> DataFrame:
    """Postings with the period key of the history merge."""
    return J.with_key_period(_t(spark, folder, "pj_postings"))


def distinct_values(spark: SparkSession, folder: str, column: str = "cost_element") -> DataFrame:
    """Domain of one posting column, NULL included."""
    return domain(_t(spark, folder, "pj_postings"), column)


def settlement_links(spark: SparkSession, folder: str) -> DataFrame:
    """AUC links parsed from the settlement-rule report lines."""
    return J.settlement_links(_t(spark, folder, "pj_settlement_lines"))


def wbs_activity_rollup(spark: SparkSession, folder: str, rules: ProjectRules = DEFAULT) -> DataFrame:
    """Own and subtree posting activity of every WBS element."""
    return J.wbs_activity_rollup(_t(spark, folder, "pj_structure"), _t(spark, folder, "pj_postings"), rules)


def append_project_links(spark: SparkSession, folder: str, warehouse: Warehouse,
                         rules: ProjectRules = DEFAULT) -> DataFrame:
    """Merge this month's AUC links into a seeded link history; returns the history."""
    links = J.settlement_links(_t(spark, folder, "pj_settlement_lines"))
    H.append_project_links(warehouse, J.new_link_candidates(links, _t(spark, folder, "pj_structure"), rules))
    return H.link_history(warehouse)


def projects_report(spark: SparkSession, folder: str, warehouse: Warehouse,
                    rules: ProjectRules = DEFAULT) -> DataFrame:
    """Projects report over a warehouse holding the link and posting histories."""
    return J.projects_report(H.link_history(warehouse), _t(spark, folder, "pj_structure"),
                             _t(spark, folder, "fa_register"), H.posting_history(warehouse), rules.as_of, rules)


def monthly_projects_run(spark: SparkSession, folder: str, warehouse: Warehouse,
                         rules: ProjectRules = DEFAULT) -> DataFrame:
    """Monthly entry point over a warehouse whose histories are seeded."""
    return runs.monthly_projects_run(Extracts(spark, folder), warehouse, _t(spark, folder, "fa_register"), rules)


def normalize_headers(spark: SparkSession, folder: str, prefix: str = "AT15_") -> DataFrame:
    """Column names the settlement-report headers normalize to, one row per raw header."""
    return J.header_names(_t(spark, folder, "pj_settlement_lines"), prefix)


def seed_project_history_from_file(spark: SparkSession, path: str, warehouse: Warehouse,
                                   rules: ProjectRules = DEFAULT) -> DataFrame:
    """First load of the link history from the historical links file (run once, never monthly)."""
    return H.seed_project_history(warehouse, J.project_links_seed(H.read_project_seed(spark, path), rules))


def ignored_late_postings(spark: SparkSession, folder: str, rules: ProjectRules = DEFAULT) -> DataFrame:
    """Control total of the feed postings left out because their period was already loaded."""
    postings = _t(spark, folder, "pj_postings")
    return J.ignored_late_postings(J.seed_postings(postings, rules), J.monthly_feed(postings, rules))


def auc_without_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Assets under construction that no settlement rule points to."""
    links = J.settlement_links(_t(spark, folder, "pj_settlement_lines"))
    return unsettled(_t(spark, folder, "fa_register"), links)


def ingest_project_structure(spark: SparkSession, projects_path: str, wbs_path: str, warehouse: Warehouse) -> DataFrame:
    """Project definitions and WBS elements from raw extract files into two bronze tables; returns both."""
    columns = ["object_type", "company_code", "project_definition", "wbs_element", "name", "status", "start_date", "finish_date"]
    projects = empty_as_missing(read_extract(spark, projects_path, J.PROJECTS_EXTRACT)).withColumns(
        {"object_type": F.lit("PD"), "wbs_element": F.lit(None).cast("string")})
    wbs = empty_as_missing(read_extract(spark, wbs_path, J.WBS_EXTRACT)).withColumn("object_type", F.lit("WBS"))
    return (warehouse.replace(projects.select(*columns), "bronze", "project_definitions")
            .union(warehouse.replace(wbs.select(*columns), "bronze", "wbs_elements")))


def ingest_posting_extracts(spark: SparkSession, path: str, warehouse: Warehouse, rules: ProjectRules = DEFAULT) -> DataFrame:
    """Monthly project cost postings from raw extract files into the cleaned bronze table."""
    raw = empty_as_missing(read_extract(spark, path, J.POSTINGS_EXTRACT))
    return warehouse.replace(J.clean_postings(raw, rules, raw.columns), "bronze", "project_postings")


def seed_posting_history_from_file(spark: SparkSession, path: str, warehouse: Warehouse, rules: ProjectRules = DEFAULT) -> DataFrame:
    """First load of the posting history from its seed file (run once, never monthly).

    The seed rows keep their document date, purchasing document and offsetting
    account; monthly rows don't have them.
    """
    raw = empty_as_missing(read_extract(spark, path, J.SEED_POSTINGS_EXTRACT))
    history = H.seed_posting_history(warehouse, J.seed_file_postings(raw, rules), ["document_date", *J.SEED_NUMBERS])
    return history.select("document_no", "line_item", "company_code", "object", "cost_element", "document_date", "posting_date",
                          "period", "fiscal_year", "value_in_obj_crcy", *J.SEED_NUMBERS, "extracted_at", "aux_timestamp")


def ingest_settlement_files(spark: SparkSession, path: str, warehouse: Warehouse) -> DataFrame:
    """Asset-under-construction links straight from settlement report files into the silver table."""
    lines = read_report_lines(spark, path).withColumnRenamed("position", "line_no")
    return warehouse.replace(J.settlement_links(lines), "silver", "settlement_links")


def project_spend_curve(spark: SparkSession, folder: str, rules: ProjectRules = DEFAULT) -> DataFrame:
    """Monthly and cumulative cost of every project and currency, without gaps."""
    return J.project_spend_curve(_t(spark, folder, "pj_postings"), rules)


def auc_cost_reconciliation(spark: SparkSession, folder: str, rules: ProjectRules = DEFAULT) -> DataFrame:
    """Assets under construction against the project costs behind them, per group that settlement rules tie together."""
    links = J.settlement_links(_t(spark, folder, "pj_settlement_lines"))
    return J.auc_cost_reconciliation(links, _t(spark, folder, "pj_postings"), _t(spark, folder, "fa_register"),
                                     Warehouse.for_session(spark), rules)


def settle_project_costs(spark: SparkSession, folder: str, rules: ProjectRules = DEFAULT,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Cost of every WBS element settled on the receivers of its rule; returns settled and unsettled rows.

    The settled shares and the costs without a valid rule replace a gold table each.
    """
    wh = warehouse or Warehouse.for_session(spark)
    costs = wh.replace(S.element_costs(_t(spark, folder, "pj_postings"), rules), "silver", "element_costs")
    by_element, parts = S.element_rules(_t(spark, folder, "pj_settlement_lines"))
    return (wh.replace(S.settled_shares(costs, by_element, parts), "gold", "settled_costs")
            .union(wh.replace(S.unsettled_costs(costs, by_element), "gold", "unsettled_costs")))


def auc_capitalization_backlog(spark: SparkSession, folder: str, rules: ProjectRules = DEFAULT) -> DataFrame:
    """Assets under construction: are their projects finished, when was cost last posted, what value waits?"""
    return S.auc_capitalization_backlog(*(_t(spark, folder, t) for t in ("pj_settlement_lines", "pj_structure", "pj_postings", "fa_register")),
                                        rules)
