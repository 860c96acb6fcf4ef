"""Monthly capital-project plans: postings, settlement links, projects report.

Inputs are the project cost postings (the largest table; one WBS element
may hold a large share of it), the project/WBS master, the settlement-rule
report lines that link WBS elements to assets under construction (AUC), and
the asset register for AUC book values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DecimalType, IntegerType, StringType, StructField, StructType, TimestampType,
)

from ledgerlake.config import ProjectRules
from ledgerlake.functions import project_rules as R
from ledgerlake.functions.columns import as_quoted_integer, composite_key, normalized_header
from ledgerlake.operators.aggregates import period_label
from ledgerlake.operators.groups import connected_groups
from ledgerlake.operators.joins import broadcast_if_small, join_latest_activity, match_on_keys
from ledgerlake.operators.reshape import filter_prefix, filter_value, require_values, split_tagged_records, stamp_run
from ledgerlake.operators.windows import forward_fill
from ledgerlake.sources.specs import ExtractSpec, Field
from ledgerlake.sources.tables import Warehouse

DEFAULT = ProjectRules()

POSTING_COLUMNS = ["document_no", "line_item", "company_code", "object", "cost_element", "posting_date",
                   "period", "fiscal_year", "value_in_obj_crcy", "extracted_at"]
HISTORY_COLUMNS = POSTING_COLUMNS + ["aux_timestamp"]
HISTORY_SCHEMA = StructType([
    StructField("document_no", StringType()), StructField("line_item", IntegerType()),
    StructField("company_code", StringType()), StructField("object", StringType()),
    StructField("cost_element", StringType()), StructField("posting_date", DateType()),
    StructField("period", IntegerType()), StructField("fiscal_year", IntegerType()),
    StructField("value_in_obj_crcy", DecimalType(18, 2)), StructField("extracted_at", TimestampType()),
    StructField("aux_timestamp", TimestampType()),
])
LINK_COLUMNS = ["cocd", "project", "wbs", "auc"]
HEADER_LINE = 5


# ---------------------------------------------------------------- postings

def _zero_filled(postings: DataFrame, columns: list[str] = POSTING_COLUMNS) -> DataFrame:
    return postings.select(*columns).withColumns({
        "period": F.coalesce(F.col("period"), F.lit(0)),
        "fiscal_year": F.coalesce(F.col("fiscal_year"), F.lit(0)),
        "cost_element": F.coalesce(F.col("cost_element"), F.lit("0")),
    })


def clean_postings(postings: DataFrame, rules: ProjectRules = DEFAULT, columns: list[str] = POSTING_COLUMNS) -> DataFrame:
    """Monthly feed: zero-filled period, year and cost element, excluded element dropped, stamped."""
    cleaned = filter_value(_zero_filled(postings, columns), "cost_element", rules.excluded_cost_element, keep=False)
    return stamp_run(cleaned, "aux_timestamp", rules.at)


def monthly_feed(postings: DataFrame, rules: ProjectRules = DEFAULT) -> DataFrame:
    """Cleaned postings of the extracts delivered since the monthly feed started."""
    return clean_postings(postings.where(F.col("extracted_at") >= F.lit(rules.feed_start)), rules)


def seed_postings(postings: DataFrame, rules: ProjectRules = DEFAULT) -> DataFrame:
    """First load: postings delivered before the monthly feed, with a known period and year.

    The excluded cost element is kept; its exclusion applies to monthly
    feeds only.
    """
    before = postings.where(F.col("extracted_at") < F.lit(rules.feed_start))
    known = require_values(before, ["period", "fiscal_year"])
    return stamp_run(_zero_filled(known), "aux_timestamp", rules.at)


def with_key_period(postings: DataFrame) -> DataFrame:
    """Postings with the ``period-year`` key of the history merge."""
    return postings.select(
        "document_no", "line_item", "period", "fiscal_year",
        F.concat(F.col("period").cast("string"), F.lit("-"), F.col("fiscal_year").cast("string"))
        .alias("key_period"),
    )


def loaded_periods(history: DataFrame) -> DataFrame:
    """Distinct ``year-period`` labels in plain text order, numbered from 1.

    The numbering window runs over the distinct labels only (at most a few
    dozen per fiscal year), never over posting rows.
    """
    labels = history.select(period_label("fiscal_year", "period").alias("periodo")).distinct()
    return labels.select("periodo", F.row_number().over(Window.orderBy("periodo")).alias("ord"))


# ---------------------------------------------------------------- settlement links

def settlement_records(lines: DataFrame) -> DataFrame:
    """Data lines of the settlement reports, split into receiver fields.

    Lines 1-4 are a preamble and line 5 the header; later empty lines are
    ignored.
    """
    data = lines.where((F.col("line_no") > HEADER_LINE) & (F.col("line") != ""))
    fields = F.split(F.col("line"), "\t")
    return data.select(
        "file_name", "line_no",
        F.get(fields, 0).alias("receiver"),
        F.get(fields, 1).alias("shrt_txt_receivers"),
        F.get(fields, 2).alias("percent"),
    )


def rule_lines(lines: DataFrame) -> DataFrame:
    """Data lines with the WBS element of the nearest WBS line at or above them (``wbs``) and their ``__tag``.

    The carry never crosses files; lines before any WBS line get NULL.
    """
    tagged = split_tagged_records(settlement_records(lines), "receiver", "__tag")
    return forward_fill(tagged, "__element", "file_name", "line_no", "wbs")


def settlement_links(lines: DataFrame) -> DataFrame:
    """Asset-under-construction links: the WBS of the nearest WBS line above each FXA line."""
    return rule_lines(lines).where(F.col("__tag") == "FXA").select(
        "file_name", "line_no", F.col("__cocd").alias("cocd"), "wbs", F.col("__auc").alias("auc"),
        "shrt_txt_receivers",
    )


def project_links_seed(seed_rows: DataFrame, rules: ProjectRules = DEFAULT) -> DataFrame:
    """Seed links (project, wbs, auc) with the company derived from the project code."""
    return seed_rows.select(R.project_company("project", rules).alias("cocd"), "project", "wbs", "auc")


def _wbs_rows(structure: DataFrame, rules: ProjectRules) -> DataFrame:
    return structure.where(F.col("object_type") == rules.wbs_object_type)


def new_link_candidates(links: DataFrame, structure: DataFrame, rules: ProjectRules = DEFAULT) -> DataFrame:
    """Monthly link source: AUC links (prefixes 107, 112, 122) with the project of their WBS."""
    auc_links = filter_prefix(links, "auc", list(rules.auc_prefixes))
    wbs = _wbs_rows(structure, rules).select("company_code", "wbs_element", F.col("project_definition").alias("project"))
    matched = match_on_keys(auc_links.select("cocd", "wbs", "auc"), wbs,
                            [("cocd", "company_code"), ("wbs", "wbs_element")])
    return matched.select(*LINK_COLUMNS)


# ---------------------------------------------------------------- report

def projects_report(links: DataFrame, structure: DataFrame, register: DataFrame, history: DataFrame,
                    as_of: dt.date = DEFAULT.as_of, rules: ProjectRules = DEFAULT) -> DataFrame:
    """Each project link with descriptions, dates, WBS status, AUC value and activity labels.

    Left joins keep every link; repeated master or register rows fan out.
    The last posting is looked up only through a matched WBS row.
    """
    pd = structure.where(F.col("object_type") == rules.project_object_type).select(
        "company_code", "project_definition", F.col("name").alias("project_description"),
        "start_date", F.col("finish_date").alias("end_date"),
    )
    wbs = _wbs_rows(structure, rules).select(
        "company_code", "wbs_element", F.col("name").alias("pep_description"), "status",
        F.lit(True).alias("__wbs_matched"),
    )
    values = register.select("company_code", "asset", F.col("current_book_value").alias("valor"))

    rows = match_on_keys(links.select(*LINK_COLUMNS), pd,
                         [("cocd", "company_code"), ("project", "project_definition")])
    rows = match_on_keys(rows, wbs, [("cocd", "company_code"), ("wbs", "wbs_element")])
    rows = rows.withColumn(
        "__object_key", F.when(F.col("__wbs_matched"), composite_key("cocd", "wbs", sep="-"))
    )
    postings = history.select(composite_key("company_code", "object", sep="-").alias("__object_key"), "posting_date")
    rows = join_latest_activity(rows, postings, ["__object_key"], "posting_date", "last_date")
    rows = match_on_keys(rows, values, [("cocd", "company_code"), ("auc", "asset")])
    return rows.select(
        *LINK_COLUMNS, "project_description", "pep_description",
        R.last_activity_label("last_date").alias("last_input_date"),
        "valor", "status", "start_date", "end_date",
        R.has_auc("auc", rules).alias("with_withou_auc"),
        R.closing_status("end_date", as_of).alias("wbs_closing_status"),
        R.inactivity_bucket("last_date", as_of, rules).alias("range_days_of_last_input"),
        F.year("start_date").alias("year_of_cap"),
    )


def project_inactivity_summary(report: DataFrame) -> DataFrame:
    """Project links per inactivity range and AUC presence, with values and expired counts."""
    return report.groupBy("range_days_of_last_input", "with_withou_auc").agg(
        F.count(F.lit(1)).alias("links"),
        F.count(F.when(F.col("wbs_closing_status") == "Expired", F.lit(1))).alias("expired"),
        F.sum("valor").alias("valor"),
    )


def wbs_activity_rollup(structure: DataFrame, postings: DataFrame, rules: ProjectRules = DEFAULT) -> DataFrame:
    """Own and subtree posting activity of every WBS element.

    Postings are first reduced to one row per (company, element); each
    element then contributes to itself and to every ancestor code (its
    prefixes cut at a '.'), so the subtree totals are one more aggregate -
    no element is ever paired with its descendants.
    """
    wbs = _wbs_rows(structure, rules).select("wbs_element", "company_code")
    own = postings.groupBy("company_code", F.col("object").alias("wbs_element")).agg(
        F.max("posting_date").alias("__last"),
        F.count(F.lit(1)).alias("__postings"),
    ).join(wbs, ["company_code", "wbs_element"], "left_semi")
    parts = F.split(F.col("wbs_element"), r"\.")
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts)),
                           lambda i: F.array_join(F.slice(parts, 1, i), "."))
    exploded = own.select("company_code", "wbs_element", F.explode(prefixes).alias("__ancestor"),
                          "__last", "__postings")
    rolled = exploded.groupBy("company_code", F.col("__ancestor").alias("wbs_element")).agg(
        F.max(F.when(F.col("__ancestor") == F.col("wbs_element"), F.col("__last"))).alias("own_last_posting"),
        F.max("__last").alias("subtree_last_posting"),
        F.sum("__postings").alias("subtree_postings"),
    )
    return wbs.join(rolled, ["company_code", "wbs_element"], "left").select(
        "wbs_element", "company_code", "own_last_posting", "subtree_last_posting",
        F.coalesce(F.col("subtree_postings"), F.lit(0)).cast("bigint").alias("subtree_postings"),
    )


def header_names(lines: DataFrame, prefix: str) -> DataFrame:
    """Raw header fields of every settlement file and the column names they normalize to."""
    headers = lines.where(F.col("line_no") == HEADER_LINE).select(
        F.explode(F.split(F.col("line"), "\t")).alias("raw_name")
    ).distinct()
    return headers.select("raw_name", normalized_header("raw_name", prefix).alias("normalized"))


def ignored_late_postings(history_keys: DataFrame, feed: DataFrame, max_broadcast_keys: int = 1_000_000) -> DataFrame:
    """Feed postings the insert-only merge leaves out, per fiscal period.

    A feed row whose (period, fiscal_year) the history already holds is late
    and is not loaded; this is the control total of what was left out: rows,
    amount and the extract window they arrived in.  The loaded periods are
    broadcast (after a count within the bound), so the feed is not shuffled
    by period before the aggregate.
    """
    loaded = broadcast_if_small(history_keys.select("period", "fiscal_year").distinct(), max_broadcast_keys)
    late = feed.join(loaded, ["period", "fiscal_year"], "left_semi")
    return late.groupBy("fiscal_year", "period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("value_in_obj_crcy").alias("amount"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
    )


def project_spend_curve(postings: DataFrame, rules: ProjectRules = DEFAULT) -> DataFrame:
    """Monthly and cumulative cost of every project and currency, months without postings included.

    Exact repeats of a posting count once.  A posting without a posting date has
    no month and is left out.
    """
    rows = clean_postings(postings, rules, [*POSTING_COLUMNS, "currency"]).distinct().where("posting_date is not null")
    key = ["company_code", "project", "currency"]
    months = rows.groupBy(
        "company_code", F.substring_index("object", ".", 1).alias("project"), "currency", F.trunc("posting_date", "month").alias("month")
    ).agg(F.count("*").alias("postings"), F.sum("value_in_obj_crcy").alias("spend"))
    calendar = months.groupBy(*key).agg(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month")).alias("months")).select(
        *key, F.explode("months").alias("month"), F.lit(0).cast("long").alias("postings"), F.lit(0).alias("spend"))
    money = "decimal(28,2)"
    filled = months.union(calendar).groupBy(*key, "month").agg(
        F.sum("postings").alias("postings"), F.coalesce(F.sum("spend"), F.lit(0)).cast(money).alias("spend"))
    so_far = Window.partitionBy(*key).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return filled.withColumn("cumulative", F.sum("spend").over(so_far).cast(money))


def auc_cost_reconciliation(links: DataFrame, postings: DataFrame, register: DataFrame, wh: Warehouse,
                            rules: ProjectRules = DEFAULT) -> DataFrame:
    """Costs posted on WBS elements against the value of the assets that they settle on.

    Settlement rules tie elements and assets under construction many to many, so
    only the totals of a whole group compare.  Costs in another currency are
    counted, not added.  Exact repeats of a posting or register row count once,
    a missing asset value is 0, and all subnumbers of an asset count.
    Both tables are reduced to the members' rows before repeats are taken out.
    """
    tied = filter_prefix(links, "auc", list(rules.auc_prefixes))
    groups = connected_groups(tied.withColumnRenamed("cocd", "company_code"), "company_code", "wbs", "auc", "auc_group", wh)
    key, money = ["company_code", "auc_group"], "decimal(28,2)"

    elements = groups.select(*key, F.col("wbs").alias("object")).distinct()
    columns = ["company_code", "object"]
    costs = clean_postings(postings, rules, [*POSTING_COLUMNS, "currency"]).join(elements, columns, "left_semi").distinct()
    own = F.col("currency") == rules.currency
    costs = costs.groupBy(*columns).agg(
        F.sum(F.when(own, F.col("value_in_obj_crcy"))).alias("posted"), F.count(F.when(~own, F.lit(1))).alias("other_currency"))
    costs = elements.join(costs, columns, "left").groupBy(*key).agg(
        F.count("*").alias("wbs_elements"), F.coalesce(F.sum("posted"), F.lit(0)).cast(money).alias("posted"),
        F.coalesce(F.sum("other_currency"), F.lit(0)).alias("other_currency"))

    assets = groups.select(*key, F.col("auc").alias("asset")).distinct()
    columns = ["company_code", "asset"]
    values = register.join(assets, columns, "left_semi").distinct().groupBy(*columns).agg(
        F.coalesce(F.sum("current_apc"), F.lit(0)).alias("asset_value"))
    values = assets.join(values, columns, "left").groupBy(*key).agg(
        F.count("*").alias("assets"), F.coalesce(F.sum("asset_value"), F.lit(0)).cast(money).alias("asset_value"),
        F.count(F.when(F.col("asset_value").isNull(), F.lit(1))).alias("missing_assets"))
    return costs.join(values, key).select(
        *key, "wbs_elements", "assets", "posted", "other_currency", "asset_value", "missing_assets",
        (F.col("posted") - F.col("asset_value")).cast(money).alias("difference"))


# ---------------------------------------------------------------- raw extracts

MASTER_FIELDS = (
    Field("COMPANY_CODE", "company_code"),
    Field("PROJECT_DEFINITION", "project_definition"),
    Field("NAME", "name"),
    Field("STATUS", "status"),
    Field("START_DATE", "start_date", "date"),
    Field("FINISH_DATE", "finish_date", "date"),
)
PROJECTS_EXTRACT = ExtractSpec(prefix="AT9_", fields=MASTER_FIELDS)
WBS_EXTRACT = ExtractSpec(prefix="AT8_", fields=(*MASTER_FIELDS, Field("WBS_ELEMENT", "wbs_element")))
POSTINGS_EXTRACT = ExtractSpec(
    prefix="AT10_",
    fields=(
        Field("DOCUMENT_NUMBER", "document_no"),
        Field("LINE_ITEM", "line_item", "int"),
        Field("COMPANY_CODE", "company_code"),
        Field("OBJECT", "object"),
        Field("COST_ELEMENT", "cost_element"),
        Field("DOCUMENT_DATE", "document_date", "date"),
        Field("POSTING_DATE", "posting_date", "date"),
        Field("TIME_OF_ENTRY", "time_of_entry"),
        Field("PERIOD", "period", "int"),
        Field("FISCAL_YEAR", "fiscal_year", "int"),
        Field("VALUE_IN_OBJ_CRCY", "value_in_obj_crcy", "money"),
        Field("PURCHASING_DOCUMENT", "purchasing_document"),
        Field("EXTRACTED_AT", "extracted_at", "timestamp"),
    ),
)

SEED_POSTINGS_EXTRACT = ExtractSpec(
    prefix="AT10_",
    sep=";",
    date_format="d/M/yyyy",
    timestamp_format="d/M/yyyy H:mm:ss[.SSSSSS]",
    fields=(
        *(f for f in POSTINGS_EXTRACT.fields if f.name != "time_of_entry"),
        Field("OFFSETTING_ACCOUNT", "offsetting_account"),
    ),
)
SEED_NUMBERS = ["purchasing_document", "offsetting_account"]


def seed_file_postings(raw: DataFrame, rules: ProjectRules = DEFAULT) -> DataFrame:
    """First load of the posting history from its seed file.

    As ``seed_postings``, with the document date and two numbers more.  Those are
    integers, 0 where missing; ``-1`` is written ``'-1`` in the file, and any other
    text fails the load.
    """
    numbers = {c: as_quoted_integer(c, c.replace("_", " ")) for c in SEED_NUMBERS}
    known = require_values(raw, ["period", "fiscal_year"])
    return stamp_run(_zero_filled(known.withColumns(numbers), [*POSTING_COLUMNS, "document_date", *SEED_NUMBERS]), "aux_timestamp", rules.at)
