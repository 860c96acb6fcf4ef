"""Monthly fixed-asset plans: loads, audit flags, audit report, depreciation.

Inputs are the asset register (one row per company, asset and subnumber;
subnumber ``0`` is the main asset), the asset detail extract (location, cost
centre, useful life), the planned monthly depreciation (wide, one column per
month) and the asset-class catalogue.

The flags that compare an asset with its main asset never pair detail rows:
each side is reduced per key to a few aggregates (distinct cost centres,
minimum and maximum remaining life) and the labels that the pairwise
comparison would produce are derived from those.  A key with millions of
detail rows therefore costs no more than one with two.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.config import AssetRules
from ledgerlake.functions import asset_rules as R
from ledgerlake.functions.columns import as_identifier, composite_key, is_blank
from ledgerlake.operators.aggregates import period_totals
from ledgerlake.operators.joins import lookup, match_on_keys, match_on_prefix, parent_attributes, parent_exists
from ledgerlake.operators.reshape import month_columns, rename_columns, unpivot_months
from ledgerlake.sources.specs import ExtractSpec, Field

DEFAULT = AssetRules()
KEY = ["company_code", "asset", "subnumber"]

REGISTER_COLUMNS = ["company_code", "asset", "subnumber", "asset_class", "asset_description", "capitalized_on",
                    "current_apc", "current_book_value", "inventory_number", "type_name", "depreciation_key"]
DETAIL_COLUMNS = ["cocd", "asset", "sno", "cost_ctr", "location", "plnt", "depstart", "eul", "arul",
                  "cumacquisval", "cumacquisval1", "depfys", "depfys1", "bkval_fys", "bkval_fys1"]
LONG_COLUMNS = ["company_code", "cost_center", "asset", "subnumber", "asset_description",
                "depreciation_calculation_start_date", "period", "depreciation"]
HISTORY_COLUMNS = ["ax2_empresa", "ax2_periodo", "ax2_valor"]


# ---------------------------------------------------------------- bronze loads

def ingest_asset_register(register: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Register rows with canonical asset and subnumber ids (missing ids become 0)."""
    return register.select(*REGISTER_COLUMNS, *extra).withColumns({
        "asset": as_identifier("asset", "0"),
        "subnumber": as_identifier("subnumber", "0"),
    })


def ingest_asset_detail(detail: DataFrame) -> DataFrame:
    """Detail rows with canonical ids, the repeated-header columns named apart, blanks as NULL.

    All extract columns are kept; the second column of each repeated money
    header (``*_1``) is renamed ``*1``.
    """
    renamed = rename_columns(detail, {c: c[:-2] + "1" for c in detail.columns if c.endswith("_1")})
    return renamed.withColumns({
        "asset": as_identifier("asset"),
        "sno": as_identifier("sno"),
        "location": F.when(~is_blank("location"), F.col("location")),
        "plnt": F.when(~is_blank("plnt"), F.col("plnt")),
    })


def depreciation_long(wide: DataFrame) -> DataFrame:
    """One row per asset row and month column; the months come from the column names."""
    months = month_columns(wide)
    if not months:
        raise ValueError("no dep_MMYY month columns in the depreciation extract")
    ids = ["company_code", "cost_center", "asset", "subnumber", "asset_description",
           "depreciation_calculation_start_date"]
    canonical = wide.withColumns({
        "asset": as_identifier("asset", "0"),
        "subnumber": as_identifier("subnumber", "0"),
    })
    return unpivot_months(canonical, ids, months, "period", "depreciation").select(*LONG_COLUMNS)


# ---------------------------------------------------------------- dimensions

def class_dimension(classes: DataFrame) -> DataFrame:
    """Asset classes with names and their depreciation account."""
    return classes.select(
        F.col("class_code").cast("string").alias("classe"),
        F.col("class_name").alias("classe_denominacao"),
        F.col("class_description").alias("classe_descricao"),
        F.col("depreciation_account").cast("string").alias("conta"),
        F.col("account_description").alias("conta_descricao"),
    ).distinct()


def account_dimension(classes: DataFrame) -> DataFrame:
    """Depreciation accounts with reporting group and description."""
    return classes.select(
        F.col("depreciation_account").cast("string").alias("conta"),
        "hfm_group",
        F.col("account_description").alias("description"),
    ).distinct()


def cost_centre_dimension(depreciation: DataFrame, detail: DataFrame) -> DataFrame:
    """Cost centres per company, from the depreciation plan and the asset detail.

    One row per (cocd, cost_center): the number of distinct assets planned
    on it, the number of distinct assets the detail places on it, and where
    the centre was seen.
    """
    planned = depreciation.select(
        F.col("company_code").alias("cocd"), F.col("cost_center"),
        composite_key("asset", "subnumber", sep="-").alias("__asset"), F.lit(True).alias("__planned"),
        F.lit(False).alias("__placed"),
    )
    placed = detail.select(
        "cocd", F.col("cost_ctr").alias("cost_center"),
        composite_key("asset", "sno", sep="-").alias("__asset"), F.lit(False).alias("__planned"),
        F.lit(True).alias("__placed"),
    )
    both = planned.unionByName(placed).where(F.col("cost_center").isNotNull())
    return both.groupBy("cocd", "cost_center").agg(
        F.countDistinct(F.when(F.col("__planned"), F.col("__asset"))).alias("planned_assets"),
        F.countDistinct(F.when(F.col("__placed"), F.col("__asset"))).alias("placed_assets"),
    ).withColumn(
        "seen_in",
        F.when((F.col("planned_assets") > 0) & (F.col("placed_assets") > 0), "both")
        .when(F.col("planned_assets") > 0, "depreciation")
        .otherwise("detail"),
    )


# ---------------------------------------------------------------- audit flags

def register_keys(register: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct register rows over the key (repeats of a key are exact copies)."""
    return register.select(*KEY, *(extra or [])).distinct()


def _detail_on_key(detail: DataFrame, cols: list[str]) -> DataFrame:
    return detail.select(
        F.col("cocd").alias("company_code"), "asset", F.col("sno").alias("subnumber"), *cols
    )


def negative_cost_flag(register: DataFrame, rules: AssetRules = DEFAULT) -> DataFrame:
    return register.select(*KEY, R.negative_cost("current_apc", "asset_description", rules)
                       .alias("with_negative_cost_value")).distinct()


def zero_cost_flag(register: DataFrame, rules: AssetRules = DEFAULT) -> DataFrame:
    return register.select(*KEY, R.zero_cost("current_apc", "company_code", "asset_class", rules)
                       .alias("cost_value_0")).distinct()


def fully_depreciated_flag(register: DataFrame) -> DataFrame:
    return register.select(*KEY, R.fully_depreciated("current_book_value")
                       .alias("without_remaining_useful_life")).distinct()


def class_excluded_flag(register: DataFrame, rules: AssetRules = DEFAULT) -> DataFrame:
    return register.select(*KEY, R.class_excluded("asset_class", "company_code", rules)
                       .alias("class_excluded")).distinct()


def inventory_number_flag(register: DataFrame, rules: AssetRules = DEFAULT) -> DataFrame:
    return register.select(*KEY, R.has_inventory_number("asset_class", "inventory_number", rules)
                       .alias("with_inv_number")).distinct()


def no_depreciation_reason(register: DataFrame, rules: AssetRules = DEFAULT) -> DataFrame:
    return register.select(*KEY, R.no_depreciation_reason("asset_class", rules)
                       .alias("why_not_depreciation")).distinct()


def capitalization_year(register: DataFrame, rules: AssetRules = DEFAULT) -> DataFrame:
    return register.select(*KEY, R.capitalization_year("capitalized_on", rules)
                       .alias("year_of_capitalization")).distinct()


def orphan_sub_asset_flag(register: DataFrame, rules: AssetRules = DEFAULT) -> DataFrame:
    keys = register_keys(register)
    mains = register.where(F.col("subnumber") == rules.main_subnumber)
    marked = parent_exists(keys, mains, ["company_code", "asset"], "__has_main")
    return marked.select(*KEY, R.orphan_sub_asset("__has_main").alias("sub_asset_without_asset"))


def not_depreciating_flag(register: DataFrame, detail: DataFrame, rules: AssetRules = DEFAULT) -> DataFrame:
    keys = register_keys(register, ["depreciation_key"])
    matched = match_on_keys(keys, _detail_on_key(detail, ["location"]), KEY)
    return matched.select(*KEY, R.not_depreciating("depreciation_key", "location", rules)
                          .alias("without_depreciation")).distinct()


def location_flag(register: DataFrame, detail: DataFrame, rules: AssetRules = DEFAULT) -> DataFrame:
    keys = register_keys(register)
    det = _detail_on_key(detail, ["location", "plnt"]).withColumn("__matched", F.lit(True))
    matched = match_on_keys(keys, det, KEY)
    return matched.select(*KEY, R.has_location("company_code", "location", "plnt", "__matched", rules)
                          .alias("with_location")).distinct()


def _labels(*conds_and_labels: tuple[Column, str]) -> Column:
    """Array of the labels whose condition holds (used to emit one row per label)."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(label)) for cond, label in conds_and_labels]),
        lambda x: x.isNotNull(),
    )


def cost_centre_mismatch_flag(register: DataFrame, detail: DataFrame, rules: AssetRules = DEFAULT) -> DataFrame:
    """Labels of comparing each detail row of a key with each detail row of its main asset.

    With the distinct cost centres of both sides (NULL is a value): 'No'
    occurs when the sets share a value, and 'Yes' when some pair differs,
    i.e. when the sets share nothing or either holds more than one value.

    Each table is read once.  Repeats go first, which leaves an asset one row for
    each subnumber and cost centre; all further steps keep the rows of an asset
    where they are.
    """
    listed = register.select(*KEY, F.lit(None).cast("string").alias("cost_ctr"), F.lit(True).alias("__listed"))
    placed = _detail_on_key(detail, ["cost_ctr"]).withColumn("__listed", F.lit(False))
    main, own = F.col("subnumber") == rules.main_subnumber, ~F.col("__listed")
    asset, centre = Window.partitionBy("company_code", "asset"), Window.partitionBy("company_code", "asset", "cost_ctr")
    marked = listed.union(placed).distinct().select(
        *KEY, "__listed", F.max(F.col("__listed") & main).over(asset).alias("__has_main"),
        F.count(F.when(own & main, F.lit(1))).over(asset).alias("__n_main"), F.max(own & main).over(centre).alias("__shared"))
    stats = marked.groupBy(*KEY).agg(
        F.max("__listed").alias("__listed"), F.max("__has_main").alias("__has_main"), F.max("__n_main").alias("__n_main"),
        F.count(F.when(own, F.lit(1))).alias("__n_own"), F.count(F.when(own & F.col("__shared"), F.lit(1))).alias("__n_common"),
    ).where("__listed")
    comparable = F.col("__has_main") & (F.col("__n_own") > 0) & (F.col("__n_main") > 0)
    labels = F.when(~comparable, F.array(F.lit("Yes"))).otherwise(_labels(
        (F.col("__n_common") > 0, "No"),
        ((F.col("__n_common") == 0) | (F.col("__n_own") > 1) | (F.col("__n_main") > 1), "Yes"),
    ))
    return stats.select(*KEY, F.explode(labels).alias("sub_in_different_cc"))


def outlives_parent_flag(register: DataFrame, detail: DataFrame, rules: AssetRules = DEFAULT) -> DataFrame:
    """Labels of comparing each detail row's remaining life with each of the main asset's.

    A pair "outlives" when both lives are known and the sub-asset's is
    larger; every other pair is 'No'.  From the minimum, maximum and
    NULL-presence of each side the set of pair outcomes follows exactly.
    """
    keys = register_keys(register, ["asset_class"])

    def side(df: DataFrame, by: list[str], p: str) -> DataFrame:
        return df.groupBy(*by).agg(
            F.count(F.lit(1)).alias(f"{p}_rows"),
            F.min("arul").alias(f"{p}_min"),
            F.max("arul").alias(f"{p}_max"),
            F.max(F.col("arul").isNull().cast("int")).alias(f"{p}_nulls"),
        )

    own = side(_detail_on_key(detail, ["arul"]), KEY, "__own")
    main = side(detail.where(F.col("sno") == rules.main_subnumber)
                .select(F.col("cocd").alias("company_code"), "asset", "arul"), ["company_code", "asset"], "__main")
    stats = keys.join(own, KEY, "left").join(main, ["company_code", "asset"], "left")
    exempt = F.col("asset_class").isin(*rules.life_exempt_classes) & (F.col("company_code") == rules.life_exempt_company)
    greater = F.when(exempt, F.lit("NA")).otherwise(F.lit("Yes"))
    comparable = (F.col("subnumber") != rules.main_subnumber) & F.col("__own_rows").isNotNull() & \
        F.col("__main_rows").isNotNull()
    some_greater = F.coalesce(F.col("__own_max") > F.col("__main_min"), F.lit(False))
    some_not_greater = (
        (F.col("__own_nulls") == 1) | (F.col("__main_nulls") == 1)
        | F.coalesce(F.col("__own_min") <= F.col("__main_max"), F.lit(False))
    )
    labels = F.when(~comparable, F.array(F.lit("No"))).otherwise(
        F.filter(F.array(F.when(some_greater, greater), F.when(some_not_greater, F.lit("No"))),
                 lambda x: x.isNotNull())
    )
    return stats.select(*KEY, F.explode(labels).alias("sub_asset_with_useful_life_maior_main_asset_useful_life"))


def species_classes(classes: DataFrame) -> DataFrame:
    """(type_name, class_code) for every species a class lists."""
    return classes.select(F.explode("type_names").alias("type_name"), F.col("class_code").alias("__catalogue_class"))


def wrong_class_flag(register: DataFrame, classes: DataFrame) -> DataFrame:
    keys = register_keys(register, ["asset_class", "type_name"])
    matched = lookup(keys, species_classes(classes), ["type_name"])
    return matched.select(*KEY, R.wrong_class("asset_class", "__catalogue_class", "type_name")
                          .alias("wrong_class_deprec")).distinct()


def audit_exception_counts(register: DataFrame, rules: AssetRules = DEFAULT) -> DataFrame:
    """Per company: register keys, and the keys each single-row flag marks as an exception."""
    keys = register_keys(register, ["current_apc", "asset_description", "asset_class", "inventory_number"])
    mains = register.where(F.col("subnumber") == rules.main_subnumber)
    keys = parent_exists(keys, mains, ["company_code", "asset"], "__has_main")

    def n(cond: Column, name: str) -> Column:
        return F.count(F.when(cond, F.lit(1))).alias(name)

    return keys.groupBy("company_code").agg(
        F.count(F.lit(1)).alias("assets"),
        n(R.negative_cost("current_apc", "asset_description", rules) == "YES", "negative_cost"),
        n(R.zero_cost("current_apc", "company_code", "asset_class", rules) == "Yes", "zero_cost"),
        n(R.orphan_sub_asset("__has_main") == "Yes", "orphan_subs"),
        n(R.class_excluded("asset_class", "company_code", rules) == "EXCLUIR", "excluded"),
        n(R.has_inventory_number("asset_class", "inventory_number", rules) == "No", "no_inventory"),
    )


def asset_register_reconciliation(register: DataFrame, detail: DataFrame, depreciation: DataFrame) -> DataFrame:
    """Per company: register keys, keys missing detail or depreciation, detail keys unknown to the register."""
    extracts = {"__register": register.select(*KEY), "__detail": _detail_on_key(detail, []), "__plan": depreciation.select(*KEY)}
    marked = reduce(DataFrame.union, (df.select(*KEY, *(F.lit(name == mark).alias(mark) for mark in extracts)) for name, df in extracts.items()))
    keys = marked.groupBy(*KEY).agg(*(F.max(mark).alias(mark) for mark in extracts))
    listed, placed, planned = map(F.col, extracts)

    def n(cond: Column, name: str) -> Column:
        return F.count(F.when(cond, F.lit(1))).alias(name)

    return keys.groupBy("company_code").agg(
        n(listed, "register_keys"), n(listed & ~placed, "missing_detail"), n(listed & ~planned, "missing_depreciation"),
        n(placed & ~listed, "detail_orphans"))


def depreciation_plan_vs_detail(depreciation: DataFrame, detail: DataFrame, year: int = 2023) -> DataFrame:
    """Planned depreciation of a year against the fiscal-year depreciation of the asset detail.

    One row per company, asset and subnumber that either extract has.  Exact
    repeats of a plan row count once.  Detail rows that contradict each other are
    counted in ``detail_values`` and leave ``booked`` empty.
    """
    months = [c for c in depreciation.columns if re.fullmatch(rf"dep_\d\d{year % 100:02d}", c)]
    known = F.filter(F.array(*months), lambda amount: amount.isNotNull())
    total = F.aggregate(known, F.lit(0).cast("decimal(28,2)"), lambda a, b: (a + b).cast("decimal(28,2)"))
    plan = depreciation.distinct().select(
        "company_code", as_identifier("asset", "0").alias("asset"), as_identifier("subnumber", "0").alias("subnumber"),
        F.when(F.size(known) > 0, total).alias("planned"), F.lit(None).cast("decimal(18,2)").alias("booked"))
    booked = detail.select(
        F.col("cocd").alias("company_code"), as_identifier("asset", "0").alias("asset"), as_identifier("sno", "0").alias("subnumber"),
        F.lit(None).cast("decimal(28,2)").alias("planned"), F.col("depfys").cast("decimal(18,2)").alias("booked"))
    both = plan.union(booked).groupBy(*KEY).agg(
        F.sum("planned").cast("decimal(28,2)").alias("planned"), F.count_distinct("booked").alias("detail_values"),
        F.when(F.min("booked") == F.max("booked"), F.min("booked")).alias("booked"))
    return both.withColumn("difference", (F.col("planned") - F.col("booked")).cast("decimal(28,2)"))


# ---------------------------------------------------------------- audit report

def asset_audit_report(register: DataFrame, detail: DataFrame, classes: DataFrame,
                       rules: AssetRules = DEFAULT) -> DataFrame:
    """Monthly asset audit over bronze register and detail rows.

    One row per register row and matching detail row (a key with two detail
    rows gives two rows), however many catalogue classes list its species.  Columns:
    the run stamp, the register columns, the consolidated key, the detail
    columns, the species, the twelve flags and the capitalization year.

    ``detail`` is the bronze detail (canonical ids).  The main-asset
    comparisons use the main asset's cost centres (the row is "different"
    unless its own centre, NULL included, is among them) and the main
    asset's largest remaining life.
    """
    own = detail.select(
        F.col("cocd").alias("company_code"), "asset", F.col("sno").alias("subnumber"),
        "cost_ctr", "location", "plnt", "room", "depstart", "use_pct", "per", "eul", "elp", "arul", "arulp",
        F.lit(True).alias("__matched"),
    )
    # A narrow row for each asset says all that is compared with its main asset: is it listed, and the centres and
    # longest remaining life of its detail.  An asset has no more centres than its company.
    key = ["company_code", "asset"]
    centre = F.coalesce(F.concat(F.lit("="), "cost_ctr"), F.lit("none"))  # a missing centre is one of its own
    listed_mains = register.where(F.col("subnumber") == rules.main_subnumber).select(
        *key, F.lit(True).alias("listed"), F.lit(None).cast("string").alias("centre"), F.lit(None).cast("long").alias("life"))
    placed_mains = detail.where(F.col("sno") == rules.main_subnumber).select(
        F.col("cocd"), "asset", F.lit(False), centre, F.col("arul").cast("long"))
    mains = listed_mains.union(placed_mains).groupBy(*key).agg(
        F.max("listed").alias("__has_main"), F.count("centre").alias("__main_rows"), F.collect_set("centre").alias("__centres"),
        F.max("life").alias("__main_arul"))
    rows = match_on_keys(match_on_keys(register, own, KEY), mains, key).withColumns({
        "__has_main": F.coalesce("__has_main", F.lit(False)),
        "__main_rows": F.when(F.col("__main_rows") > 0, F.col("__main_rows")),
        "__in_main": F.when(F.array_contains("__centres", centre), F.lit(True)),
    })
    listed = species_classes(classes).groupBy("type_name").agg(F.collect_set("__catalogue_class").alias("__listed"))
    rows = lookup(rows, listed, ["type_name"]).withColumn(
        "__catalogue_class", F.when(F.array_contains("__listed", F.col("asset_class")), F.col("asset_class"))
        .otherwise(F.array_min("__listed")))

    cc_flag = R.cost_centre_mismatch("__has_main", "__matched", F.col("__main_rows").isNotNull(), "__in_main")
    return rows.select(
        F.lit(rules.at).alias("audited_at"),
        *REGISTER_COLUMNS,
        composite_key("company_code", "asset", "subnumber").alias("consolidated_key"),
        F.col("cost_ctr").alias("cost_centre"),
        "location",
        F.col("plnt").alias("plant"),
        F.col("depstart").alias("depreciation_start"),
        "use_pct", "per", "eul", "elp", "arul", "arulp",
        F.col("type_name").alias("species"),
        R.negative_cost("current_apc", "asset_description", rules).alias("with_negative_cost_value"),
        R.zero_cost("current_apc", "company_code", "asset_class", rules).alias("cost_value_0"),
        R.not_depreciating("depreciation_key", "location", rules).alias("without_depreciation"),
        R.has_location("company_code", "location", "plnt", "__matched", rules).alias("with_location"),
        R.fully_depreciated("current_book_value").alias("without_remaining_useful_life"),
        R.orphan_sub_asset("__has_main").alias("sub_asset_without_asset"),
        cc_flag.alias("sub_in_different_cc"),
        R.wrong_class("asset_class", "__catalogue_class", "type_name").alias("wrong_class_deprec"),
        R.class_excluded("asset_class", "company_code", rules).alias("class_excluded"),
        R.has_inventory_number("asset_class", "inventory_number", rules).alias("with_inv_number"),
        R.no_depreciation_reason("asset_class", rules).alias("why_not_depreciation"),
        R.outlives_parent("subnumber", "arul", "__main_arul", "asset_class", "company_code", rules)
        .alias("sub_asset_with_useful_life_maior_main_asset_useful_life"),
        R.capitalization_year("capitalized_on", rules).alias("year_of_capitalization"),
    )


# ---------------------------------------------------------------- depreciation

def depreciation_report(long: DataFrame, class_dim: DataFrame, rules: AssetRules = DEFAULT) -> DataFrame:
    """Each asset-month with the class taken from the asset number prefix."""
    dim = class_dim.select(
        F.col("classe").alias("__classe"),
        F.col("classe_descricao").alias("class_descr"),
        "conta",
        F.col("conta_descricao").alias("conta_descr"),
    )
    return match_on_prefix(long, dim, "asset", rules.class_prefix_length, "__classe", "at13_class")


def depreciation_by_class_month(report: DataFrame) -> DataFrame:
    """Planned depreciation and depreciating assets per class and month."""
    asset_key = F.when(F.col("depreciation").isNotNull(), F.struct(*KEY))
    return report.groupBy("at13_class", "class_descr", "period").agg(
        F.sum("depreciation").alias("depreciation"),
        F.countDistinct(asset_key).alias("assets"),
    )


def depreciation_totals(long: DataFrame) -> DataFrame:
    """Company-month totals in the history's layout (exact decimal sums)."""
    return period_totals(long, "company_code", "period", "depreciation", tuple(HISTORY_COLUMNS))


def auc_without_settlement(register: DataFrame, links: DataFrame, auc_classes: tuple[int, ...] = (107, 112, 122)) -> DataFrame:
    """Assets under construction that no settlement rule points to.

    Register keys of the AUC classes with no settlement link of the same
    company and asset number: their costs have nowhere to settle.
    """
    aucs = register.where(F.col("asset_class").isin(*auc_classes)).select(
        *KEY, "asset_class", "current_book_value"
    ).distinct()
    linked = links.select(F.col("cocd").alias("company_code"), F.col("auc").alias("asset")).distinct()
    return aucs.join(linked, ["company_code", "asset"], "left_anti")


def book_value_forecast(register: DataFrame, wide: DataFrame, first_month: dt.date) -> DataFrame:
    """Book value of every asset at the end of the depreciation plan, and the month in which the plan uses it up.

    The plan counts from ``first_month``, the first month not yet in the book
    values.  Amounts keep their signs: negative ones lower the value.  Exact
    repeats of an input row count once.  An asset without a book value has no
    forecast, and one that starts at 0 or less is never used up.

    Book values and month columns are stacked and grouped by asset together, so
    the tables meet in one shuffle and the plan never becomes a row per month.
    """
    months = sorted((day, name) for name, day in month_columns(wide) if day >= first_month)
    money = "decimal(28,2)"
    values = ingest_asset_register(register.distinct()).select(*KEY, "current_book_value")
    plans = wide.distinct().withColumns({c: as_identifier(c, "0") for c in ("asset", "subnumber")}).select(*KEY, *(c for _, c in months))
    totals = values.unionByName(plans, allowMissingColumns=True).groupBy(*KEY).agg(
        F.sum("current_book_value").cast(money).alias("book_value"),
        F.array(*(F.struct(F.lit(day).alias("month"), F.coalesce(F.sum(c), F.lit(0)).cast(money).alias("amount")) for day, c in months))
        .cast(f"array<struct<month: date, amount: {money}>>").alias("plan"))

    def after_month(state: Column, step: Column) -> Column:
        value = (state["value"] + step["amount"]).cast(money)
        return F.struct(value.alias("value"), F.coalesce(state["used_up"], F.when(value <= 0, step["month"])).alias("used_up"))

    start = F.struct(F.coalesce("book_value", F.lit(0)).cast(money).alias("value"), F.lit(None).cast("date").alias("used_up"))
    ends = totals.withColumn("end", F.aggregate("plan", start, after_month))
    planned = (F.col("end.value") - F.coalesce("book_value", F.lit(0))).cast(money)
    return ends.select(
        *KEY, "book_value", planned.alias("planned"),
        F.when(F.col("book_value").isNotNull(), F.col("end.value")).alias("closing_value"),
        F.when(F.col("book_value") > 0, F.col("end.used_up")).alias("exhausted_on"))


# ---------------------------------------------------------------- raw extracts

# Raw asset register extract: ids canonical (missing as 0), money as decimal.
REGISTER_EXTRACT = ExtractSpec(
    prefix="AT1_",
    fields=(
        Field("COMPANY_CODE", "company_code"),
        Field("ASSET", "asset", "id0"),
        Field("SUBNUMBER", "subnumber", "id0"),
        Field("ASSET_CLASS", "asset_class", "int"),
        Field("ASSET_DESCRIPTION", "asset_description"),
        Field("CAPITALIZED_ON", "capitalized_on"),
        Field("CURRENT_APC", "current_apc", "money"),
        Field("CURRBKVAL", "current_book_value", "money"),
        Field("INVENTORY_NUMBER", "inventory_number"),
        Field("TYPE_NAME", "type_name"),
        Field("DEPRECIATION_KEY", "depreciation_key"),
    ),
)

# The register as four deliveries: the register itself, then three extracts that add to it.
# Ids stay as written, because the deliveries are matched by their exact text.
REGISTER_KEY = (Field("COMPANY_CODE", "company_code"), Field("ASSET", "asset"), Field("SUBNUMBER", "subnumber"))
BASE_EXTRACT = ExtractSpec(
    prefix="AT1_",
    fields=(
        *REGISTER_KEY,
        Field("ASSET_CLASS", "asset_class", "int"),
        Field("ASSET_DESCRIPTION", "asset_description"),
        Field("CAPITALIZED_ON", "capitalized_on"),
        Field("CURRENT_APC", "current_apc", "money"),
        Field("CURRBKVAL", "current_book_value", "money"),
    ),
)
INVENTORY_EXTRACT = ExtractSpec(prefix="AT2_", fields=(*REGISTER_KEY, Field("INVENTORY_NUMBER", "inventory_number"), Field("TYPE_NAME", "type_name")))
KEYS_EXTRACT = ExtractSpec(prefix="AT3_", fields=(*REGISTER_KEY, Field("DEPRECIATION_KEY", "depreciation_key")))
CONSTRUCTION_EXTRACT = ExtractSpec(prefix="AT4_", fields=(*REGISTER_KEY, Field("CURRBKVAL", "auc_value", "money")))


def assemble_register(base: DataFrame, inventory: DataFrame, keys: DataFrame, construction: DataFrame) -> DataFrame:
    """Register rows from their four deliveries, with canonical ids and the value of assets under construction.

    Every base row gives one row, repeats included.  The others are looked up by
    company, asset and subnumber as written; a missing line gives NULLs.  A
    delivery that holds a key more than once is reduced to its first line in
    column order, so that no lookup adds a row.
    """
    rows = base
    for extract in (inventory, keys, construction):
        names = [c for c in extract.columns if c not in KEY]
        found = extract.groupBy(*KEY).agg(F.min(F.struct(*names)).alias("__found"))
        rows = match_on_keys(rows, found, KEY).select(*rows.columns, "__found.*")
    return ingest_asset_register(rows, extra=("auc_value",))


def ingest_species_catalogue(rows: DataFrame) -> DataFrame:
    """The class of each asset species, as the catalogue workbook has it; empty species are NULL."""
    return rows.select(F.nullif(F.col("ESPECIE"), F.lit("")).alias("especie"), F.col("CLASSE").alias("classe"))


# Raw asset detail extract: each money value stands in two valuation columns.
DETAIL_EXTRACT = ExtractSpec(
    prefix="AT5_",
    date_format="dd.MM.yyyy",
    fields=(
        Field("COCD", "cocd"),
        Field("ASSET", "asset", "id"),
        Field("SNO", "sno", "id"),
        Field("COST_CTR", "cost_ctr"),
        Field("LOCATION", "location"),
        Field("PLNT", "plnt"),
        Field("ROOM", "room"),
        Field("DEPSTART", "depstart", "date"),
        Field("USE", "use_pct", "long"),
        Field("PER", "per", "long"),
        Field("EUL", "eul", "long"),
        Field("ELP", "elp", "long"),
        Field("ARUL", "arul", "long"),
        Field("ARULP", "arulp", "long"),
        Field("CUMACQUISVAL_1", "cumacquisval", "money"),
        Field("CUMACQUISVAL_2", "cumacquisval1", "money"),
        Field("DEPFYS_1", "depfys", "money"),
        Field("DEPFYS_2", "depfys1", "money"),
        Field("BKVAL_FYS_1", "bkval_fys", "money"),
        Field("BKVAL_FYS_2", "bkval_fys1", "money"),
    ),
)

# Raw planned-depreciation extract: id columns; the month columns (DEP_MMYY)
# are found in the header and added per file layout.
DEPRECIATION_EXTRACT = ExtractSpec(
    prefix="AT13_",
    date_format="dd.MM.yyyy",
    fields=(
        Field("COMPANY_CODE", "company_code"),
        Field("COST_CENTER", "cost_center"),
        Field("ASSET", "asset"),
        Field("SUBNUMBER", "subnumber"),
        Field("ASSET_DESCRIPTION", "asset_description"),
        Field("DEPRECIATION_CALCULATION_START_DATE", "depreciation_calculation_start_date", "date"),
    ),
)


def depreciation_extract_spec(normalized: list[str]) -> ExtractSpec:
    """The depreciation spec for one file layout: its id fields plus every DEP_MMYY month column."""
    prefix = DEPRECIATION_EXTRACT.prefix
    months = [n[len(prefix):] for n in normalized if re.fullmatch(prefix + r"DEP_\d{4}", n)]
    return replace(DEPRECIATION_EXTRACT, fields=DEPRECIATION_EXTRACT.fields + tuple(
        Field(m, m.lower(), "money") for m in months
    ))
