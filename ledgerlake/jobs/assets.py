"""Runnable fixed-asset jobs: ``job(spark, folder, ...)`` over a landing folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerlake.config import AssetRules
from ledgerlake.plans import assets as A
from ledgerlake.plans import histories as H
from ledgerlake.plans import runs
from ledgerlake.sources.extracts import Extracts
from ledgerlake.operators.reshape import empty_as_missing, normalized_names
from ledgerlake.sources.files import read_workbooks
from ledgerlake.sources.specs import header_names, read_extract
from ledgerlake.sources.tables import Warehouse

DEFAULT = AssetRules()


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return Extracts(spark, folder).table(name)


def ingest_asset_register(spark: SparkSession, folder: str) -> DataFrame:
    """Register bronze rows with canonical ids."""
    return A.ingest_asset_register(_t(spark, folder, "fa_register"))


def ingest_asset_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Detail bronze rows with canonical ids and named-apart money columns."""
    return A.ingest_asset_detail(_t(spark, folder, "fa_detail")).select(*A.DETAIL_COLUMNS)


def depreciation_long(spark: SparkSession, folder: str) -> DataFrame:
    """Planned depreciation, one row per asset row and month."""
    return A.depreciation_long(_t(spark, folder, "fa_depreciation"))


def class_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Asset-class dimension."""
    return A.class_dimension(_t(spark, folder, "fa_classes"))


def account_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Depreciation-account dimension."""
    return A.account_dimension(_t(spark, folder, "fa_classes"))


def cost_centre_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Cost-centre dimension from the depreciation plan and the asset detail."""
    return A.cost_centre_dimension(_t(spark, folder, "fa_depreciation"), _t(spark, folder, "fa_detail"))


def negative_cost_flag(spark: SparkSession, folder: str, rules: AssetRules = DEFAULT) -> DataFrame:
    """Audit flag: negative cost, and whether it is expected."""
    return A.negative_cost_flag(_t(spark, folder, "fa_register"), rules)


def zero_cost_flag(spark: SparkSession, folder: str, rules: AssetRules = DEFAULT) -> DataFrame:
    """Audit flag: zero cost."""
    return A.zero_cost_flag(_t(spark, folder, "fa_register"), rules)


def fully_depreciated_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Audit flag: zero book value."""
    return A.fully_depreciated_flag(_t(spark, folder, "fa_register"))


def class_excluded_flag(spark: SparkSession, folder: str, rules: AssetRules = DEFAULT) -> DataFrame:
    """Audit flag: class left out of the analysis."""
    return A.class_excluded_flag(_t(spark, folder, "fa_register"), rules)


def inventory_number_flag(spark: SparkSession, folder: str, rules: AssetRules = DEFAULT) -> DataFrame:
    """Audit flag: inventory number present where the class needs one."""
    return A.inventory_number_flag(_t(spark, folder, "fa_register"), rules)


def no_depreciation_reason(spark: SparkSession, folder: str, rules: AssetRules = DEFAULT) -> DataFrame:
    """Audit label: why the class does not depreciate."""
    return A.no_depreciation_reason(_t(spark, folder, "fa_register"), rules)


def capitalization_year(spark: SparkSession, folder: str, rules: AssetRules = DEFAULT) -> DataFrame:
    """Audit column: capitalization year."""
    return A.capitalization_year(_t(spark, folder, "fa_register"), rules)


def orphan_sub_asset_flag(spark: SparkSession, folder: str, rules: AssetRules = DEFAULT) -> DataFrame:
    """Audit flag: sub-asset without its main asset."""
    return A.orphan_sub_asset_flag(_t(spark, folder, "fa_register"), rules)


def not_depreciating_flag(spark: SparkSession, folder: str, rules: AssetRules = DEFAULT) -> DataFrame:
    """Audit flag: key 0000 or a location that stops depreciation."""
    return A.not_depreciating_flag(_t(spark, folder, "fa_register"), _t(spark, folder, "fa_detail"), rules)


def location_flag(spark: SparkSession, folder: str, rules: AssetRules = DEFAULT) -> DataFrame:
    """Audit flag: location (main companies) or plant (others) present."""
    return A.location_flag(_t(spark, folder, "fa_register"), _t(spark, folder, "fa_detail"), rules)


def cost_centre_mismatch_flag(spark: SparkSession, folder: str, rules: AssetRules = DEFAULT) -> DataFrame:
    """Audit flag: sub-asset in another cost centre than its main asset."""
    return A.cost_centre_mismatch_flag(_t(spark, folder, "fa_register"), _t(spark, folder, "fa_detail"), rules)


def outlives_parent_flag(spark: SparkSession, folder: str, rules: AssetRules = DEFAULT) -> DataFrame:
    """Audit flag: sub-asset with more remaining life than its main asset."""
    return A.outlives_parent_flag(_t(spark, folder, "fa_register"), _t(spark, folder, "fa_detail"), rules)


def wrong_class_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Audit flag: class differs from the class of the asset's species."""
    return A.wrong_class_flag(_t(spark, folder, "fa_register"), _t(spark, folder, "fa_classes"))


def audit_exception_counts(spark: SparkSession, folder: str, rules: AssetRules = DEFAULT) -> DataFrame:
    """Dashboard: exception counts of the single-row audit flags per company."""
    return A.audit_exception_counts(_t(spark, folder, "fa_register"), rules)


def asset_register_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per company: register keys missing detail or depreciation, and unknown detail keys."""
    return A.asset_register_reconciliation(
        _t(spark, folder, "fa_register"), _t(spark, folder, "fa_detail"), _t(spark, folder, "fa_depreciation")
    )


def asset_audit_report(spark: SparkSession, folder: str, rules: AssetRules = DEFAULT) -> DataFrame:
    """Monthly asset audit over the bronze register and detail."""
    register = A.ingest_asset_register(_t(spark, folder, "fa_register"))
    detail = A.ingest_asset_detail(_t(spark, folder, "fa_detail"))
    return A.asset_audit_report(register, detail, _t(spark, folder, "fa_classes"), rules)


def depreciation_report(spark: SparkSession, folder: str, rules: AssetRules = DEFAULT) -> DataFrame:
    """Each asset-month with its class and depreciation account."""
    long = A.depreciation_long(_t(spark, folder, "fa_depreciation"))
    dim = A.class_dimension(_t(spark, folder, "fa_classes"))
    return A.depreciation_report(long, dim, rules).select(
        "company_code", "asset", "subnumber", "period", "depreciation", "at13_class", "class_descr", "conta",
        "conta_descr",
    )


def depreciation_by_class_month(spark: SparkSession, folder: str, rules: AssetRules = DEFAULT) -> DataFrame:
    """Dashboard: planned depreciation and depreciating assets per class and month."""
    long = A.depreciation_long(_t(spark, folder, "fa_depreciation"))
    dim = A.class_dimension(_t(spark, folder, "fa_classes"))
    return A.depreciation_by_class_month(A.depreciation_report(long, dim, rules))


def monthly_assets_run(spark: SparkSession, folder: str, warehouse: Warehouse,
                       rules: AssetRules = DEFAULT) -> DataFrame:
    """Monthly entry point over a warehouse whose totals history is seeded."""
    return runs.monthly_assets_run(Extracts(spark, folder), warehouse, rules)


def append_depreciation_totals(spark: SparkSession, folder: str, warehouse: Warehouse) -> DataFrame:
    """Merge this month's company-month totals into a seeded history; returns the history."""
    long = A.depreciation_long(_t(spark, folder, "fa_depreciation"))
    H.append_depreciation_totals(warehouse, A.depreciation_totals(long))
    return H.depreciation_history(warehouse)


def seed_depreciation_history_from_file(spark: SparkSession, path: str, warehouse: Warehouse) -> DataFrame:
    """First load of the totals history from the historical totals file (run once, never monthly)."""
    return H.seed_depreciation_history(warehouse, H.read_depreciation_seed(spark, path))


def ingest_asset_register_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Register bronze rows from raw delimited extract files."""
    return A.ingest_asset_register(read_extract(spark, path, A.REGISTER_EXTRACT))


def ingest_asset_detail_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Detail bronze rows from raw delimited extract files (repeated money headers numbered)."""
    return A.ingest_asset_detail(read_extract(spark, path, A.DETAIL_EXTRACT)).select(*A.DETAIL_COLUMNS)


def depreciation_long_extract_files(spark: SparkSession, path: str) -> DataFrame:
    """Planned depreciation, one row per asset row and month, from raw wide extract files."""
    names = normalized_names(header_names(spark, path, A.DEPRECIATION_EXTRACT.sep), A.DEPRECIATION_EXTRACT.prefix)
    return A.depreciation_long(read_extract(spark, path, A.depreciation_extract_spec(names)))


def depreciation_plan_vs_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Planned 2023 depreciation of every asset against the fiscal-year depreciation in the detail."""
    return A.depreciation_plan_vs_detail(_t(spark, folder, "fa_depreciation"), _t(spark, folder, "fa_detail"))


def book_value_forecast(spark: SparkSession, folder: str, first_month: dt.date = dt.date(2023, 7, 1)) -> DataFrame:
    """Book value of every asset at the end of the depreciation plan, and the month that uses it up."""
    return A.book_value_forecast(_t(spark, folder, "fa_register"), _t(spark, folder, "fa_depreciation"), first_month)


def ingest_register_extracts(spark: SparkSession, base_path: str, inventory_path: str, keys_path: str, construction_path: str,
                             warehouse: Warehouse) -> DataFrame:
    """The asset register as it is delivered, in four raw extracts.

    Each extract replaces a bronze table of its own; the result joins inventory
    numbers, depreciation keys and construction values to the register.
    """
    deliveries = [
        (base_path, A.BASE_EXTRACT, "asset_register_base"),
        (inventory_path, A.INVENTORY_EXTRACT, "asset_inventory_numbers"),
        (keys_path, A.KEYS_EXTRACT, "asset_depreciation_keys"),
        (construction_path, A.CONSTRUCTION_EXTRACT, "asset_construction_values"),
    ]
    return A.assemble_register(*(warehouse.replace(empty_as_missing(read_extract(spark, path, spec)), "bronze", table)
                                 for path, spec, table in deliveries))


CATALOGUE_SCHEMA = StructType([StructField("ESPECIE", StringType()), StructField("CLASSE", LongType())])


def ingest_species_catalogue(spark: SparkSession, path: str, warehouse: Warehouse) -> DataFrame:
    """The class of each asset species, from the catalogue workbook into its bronze table."""
    return warehouse.replace(A.ingest_species_catalogue(read_workbooks(spark, path, CATALOGUE_SCHEMA)), "bronze", "species_catalogue")
