"""Business rules of the monthly fixed-asset audit.

Each rule is a pure ``Column`` function over columns the audit plan has
already joined together (register, detail, main-asset detail, catalogue).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.config import AssetRules
from ledgerlake.functions.columns import ColumnOrName, col, has_any_text, is_blank, lookup_label, parse_date_prefix

DEFAULT = AssetRules()


def negative_cost(apc: ColumnOrName, description: ColumnOrName, rules: AssetRules = DEFAULT) -> Column:
    """Negative cost is expected (NA) for tax-credit, retirement or mine assets."""
    a = col(apc)
    return (
        F.when(a >= 0, "No")
        .when((a < 0) & has_any_text(description, rules.negative_cost_words), "NA")
        .when(a < 0, "YES")
        .otherwise("ERROR")
    )


def zero_cost(apc: ColumnOrName, company: ColumnOrName, asset_class: ColumnOrName,
              rules: AssetRules = DEFAULT) -> Column:
    """Zero cost, except the first-fill class of one company (NA)."""
    zero = col(apc) == 0
    first_fill = (col(company) == rules.first_fill_company) & (col(asset_class) == rules.first_fill_class)
    return F.when(zero & first_fill, "NA").when(zero, "Yes").otherwise("No")


def not_depreciating(depreciation_key: ColumnOrName, location: ColumnOrName,
                     rules: AssetRules = DEFAULT) -> Column:
    """Key 0000 never depreciates; some locations stop depreciation (CMD)."""
    return (
        F.when(col(depreciation_key) == rules.no_depreciation_key, "Yes")
        .when(col(location).isin(*rules.stop_locations), "CMD")
        .otherwise("No")
    )


def has_location(company: ColumnOrName, location: ColumnOrName, plant: ColumnOrName,
                 matched: ColumnOrName, rules: AssetRules = DEFAULT) -> Column:
    """Main companies need a location, others a plant; no detail row counts as Yes."""
    c = col(company)
    return (
        F.when(c.isNull(), "ERROR")
        .when(~F.coalesce(col(matched), F.lit(False)), "Yes")
        .when(c.isin(*rules.location_companies), F.when(is_blank(location), "No").otherwise("Yes"))
        .otherwise(F.when(is_blank(plant), "No").otherwise("Yes"))
    )


def fully_depreciated(book_value: ColumnOrName) -> Column:
    return F.when(col(book_value) == 0, "Yes").otherwise("No")


def orphan_sub_asset(has_main: ColumnOrName) -> Column:
    """Yes when the register has no main asset for the key."""
    return F.when(F.coalesce(col(has_main), F.lit(False)), "No").otherwise("Yes")


def cost_centre_mismatch(has_main: ColumnOrName, own_matched: ColumnOrName, main_matched: ColumnOrName,
                         same_centre: ColumnOrName) -> Column:
    """Orphans and keys without detail on either side are Yes; a shared cost centre is No.

    ``same_centre`` says whether the asset's cost centre equals (NULL-safely)
    a cost centre of its main asset.
    """
    return (
        F.when(~F.coalesce(col(has_main), F.lit(False)), "Yes")
        .when(~F.coalesce(col(own_matched), F.lit(False)) | ~F.coalesce(col(main_matched), F.lit(False)), "Yes")
        .when(F.coalesce(col(same_centre), F.lit(False)), "No")
        .otherwise("Yes")
    )


def wrong_class(asset_class: ColumnOrName, catalogue_class: ColumnOrName, type_name: ColumnOrName) -> Column:
    """Class versus the class its species belongs to in the catalogue."""
    return (
        F.when(col(catalogue_class) == col(asset_class), "No")
        .when(col(catalogue_class) != col(asset_class), "Yes")
        .when(col(type_name).isNull(), "No, to be confirmed")
        .otherwise("Yes")
    )


def class_excluded(asset_class: ColumnOrName, company: ColumnOrName, rules: AssetRules = DEFAULT) -> Column:
    """Classes left out of the analysis are labelled EXCLUIR, not removed."""
    company_code, special_class = rules.excluded_company_class
    cls = col(asset_class)
    return (
        F.when(cls.isin(*rules.excluded_classes), "EXCLUIR")
        .when((cls == special_class) & (col(company) == company_code), "EXCLUIR")
        .otherwise("MANTER")
    )


def has_inventory_number(asset_class: ColumnOrName, number: ColumnOrName, rules: AssetRules = DEFAULT) -> Column:
    return (
        F.when(col(asset_class).isin(*rules.no_inventory_classes), "NA")
        .when(col(number).isNull(), "No")
        .otherwise("Yes")
    )


def no_depreciation_reason(asset_class: ColumnOrName, rules: AssetRules = DEFAULT) -> Column:
    return lookup_label(asset_class, dict(rules.no_depreciation_reasons), "NA")


def outlives_parent(subnumber: ColumnOrName, life: ColumnOrName, main_life: ColumnOrName,
                    asset_class: ColumnOrName, company: ColumnOrName, rules: AssetRules = DEFAULT) -> Column:
    """A sub-asset with more remaining life than its main asset is Yes (NA when exempt)."""
    exempt = col(asset_class).isin(*rules.life_exempt_classes) & (col(company) == rules.life_exempt_company)
    return (
        F.when(col(subnumber) == rules.main_subnumber, "No")
        .when(col(life) > col(main_life), F.when(exempt, "NA").otherwise("Yes"))
        .otherwise("No")
    )


def capitalization_year(capitalized_on: ColumnOrName, rules: AssetRules = DEFAULT) -> Column:
    """Year of the day-first capitalization text; NULL when it does not parse."""
    return F.year(parse_date_prefix(capitalized_on, rules.capitalization_format))
