"""Business rules of the monthly capital-projects report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.config import ProjectRules
from ledgerlake.functions.columns import ColumnOrName, age_days, col, has_any_text

DEFAULT = ProjectRules()


def project_company(project: ColumnOrName, rules: ProjectRules = DEFAULT) -> Column:
    """Company from fragments of the project code; first match wins, else PAM."""
    expr = None
    for fragments, company in rules.project_companies:
        cond = has_any_text(project, fragments)
        expr = F.when(cond, company) if expr is None else expr.when(cond, company)
    return expr.otherwise(rules.default_project_company)


def has_auc(auc: ColumnOrName, rules: ProjectRules = DEFAULT) -> Column:
    """An asset under construction number containing 107 anywhere counts."""
    return F.when(col(auc).contains(rules.auc_marker), "With AUC").otherwise("Without AUC")


def closing_status(finish: ColumnOrName, as_of: dt.date) -> Column:
    """Finishing on or before the report date is expired; NULL is on time."""
    return F.when(col(finish) <= F.lit(as_of), "Expired").otherwise("On time")


def inactivity_bucket(last_date: ColumnOrName, as_of: dt.date, rules: ProjectRules = DEFAULT) -> Column:
    """Days since the last posting, in ranges; future dates and NULL fall to the last range."""
    age = age_days(last_date, as_of)
    expr = None
    for low, high, label in rules.inactivity_ranges:
        cond = (age >= low) & (age <= high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(rules.inactivity_default)


def last_activity_label(last_date: ColumnOrName) -> Column:
    """Last posting date as yyyy-MM-dd text, or a marker when there is none."""
    return F.coalesce(F.date_format(col(last_date), "yyyy-MM-dd"), F.lit("Não Existe"))
