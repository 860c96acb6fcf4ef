"""Insert-only histories: posting periods, depreciation totals, project links.

A history is seeded once (overwrite) and then only grows.  Each monthly
merge appends the source rows whose key the history lacks, so a rerun adds
nothing and a loaded key stays frozen even if the source later changes.

The posting history is partitioned by (fiscal_year, period): the merge key
is exactly the partition key, so a half-written period can be rebuilt by
overwriting that one partition, and readers of one period prune the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ledgerlake.operators.joins import match_on_keys, new_rows
from ledgerlake.plans.assets import HISTORY_COLUMNS as TOTALS_COLUMNS
from ledgerlake.plans.projects import HISTORY_COLUMNS as POSTING_COLUMNS
from ledgerlake.plans.projects import HISTORY_SCHEMA as POSTING_SCHEMA
from ledgerlake.plans.projects import LINK_COLUMNS
from ledgerlake.sources.files import read_locale_csv, read_strict_csv
from ledgerlake.sources.tables import Warehouse

POSTING_HISTORY = ("silver", "posting_history")
TOTALS_HISTORY = ("silver", "depreciation_totals")
LINK_HISTORY = ("silver", "project_links")
LINK_LOADS = ("silver", "project_links_loads")
LINK_SCHEMA = StructType([*(StructField(c, StringType()) for c in LINK_COLUMNS), StructField("load", IntegerType())])
LOADED_PERIODS = ("silver", "posting_history_periods")
POSTING_PARTITIONS = ["fiscal_year", "period"]

# Distinct merge keys small enough to ship to every executor: periods and
# company-months are bounded by the calendar and the number of companies.
MAX_BROADCAST_KEYS = 1_000_000


# ---------------------------------------------------------------- postings

PERIOD_KEY = ["period", "fiscal_year"]


def seed_posting_history(wh: Warehouse, seed_rows: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Overwrite the posting history with its first load, and record its periods.

    ``extra`` columns are stored with the first load; ``posting_history`` leaves them out.
    """
    rows = seed_rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in POSTING_SCHEMA.fields], *extra)
    history = wh.replace(rows, *POSTING_HISTORY, partition_by=POSTING_PARTITIONS)
    wh.replace(history.select(*PERIOD_KEY).distinct(), *LOADED_PERIODS)
    return history


def posting_history(wh: Warehouse) -> DataFrame:
    return wh.read(*POSTING_HISTORY, schema=POSTING_SCHEMA).select(*POSTING_COLUMNS)


def loaded_period_keys(wh: Warehouse) -> DataFrame:
    """The (period, fiscal_year) pairs whose load has completed."""
    return wh.read(*LOADED_PERIODS).select(*PERIOD_KEY)


def append_posting_periods(wh: Warehouse, feed: DataFrame) -> DataFrame:
    """Load every feed row of a (period, fiscal_year) the history does not hold yet; returns the new periods.

    Company is not part of the key; late rows of a loaded period are ignored.
    The loaded periods come from a small control table that is written only
    after the period's rows are committed, and new periods are written by
    replacing their partitions.  A run that fails half-way through writing a
    period therefore leaves it unrecorded, and the rerun rewrites it whole
    instead of skipping it.  The distinct loaded periods are broadcast, so
    the feed is never shuffled by period (a month may hold a large share of
    all rows).
    """
    rows = feed.select(*POSTING_COLUMNS)
    loaded = loaded_period_keys(wh)
    new = new_rows(rows, loaded, PERIOD_KEY, max_broadcast_rows=MAX_BROADCAST_KEYS)
    new_periods = new_rows(rows.select(*PERIOD_KEY).distinct(), loaded, PERIOD_KEY,
                           max_broadcast_rows=MAX_BROADCAST_KEYS)
    recorded = wh.replace(new_periods, "silver", "posting_periods_pending")
    wh.overwrite_partitions(new, *POSTING_HISTORY, partition_by=POSTING_PARTITIONS)
    wh.append(recorded, *LOADED_PERIODS)
    return recorded


def count_with_periods(wh: Warehouse, periods: DataFrame) -> tuple[int, int]:
    """Rows of the posting history, and those of ``periods``, in one pass over its partition columns."""
    marked = match_on_keys(posting_history(wh).select(*PERIOD_KEY), periods.select(*PERIOD_KEY, F.lit(1).alias("__chosen")), PERIOD_KEY)
    return tuple(marked.agg(F.count("*"), F.count("__chosen")).first())


def repair_posting_period(wh: Warehouse, feed: DataFrame, period: int, fiscal_year: int) -> None:
    """Rebuild one half-written period from the feed; other periods stay untouched.

    A period that the feed lacks is left empty.
    """
    rows = feed.select(*POSTING_COLUMNS).where(
        (F.col("period") == period) & (F.col("fiscal_year") == fiscal_year)
    )
    wh.overwrite_partition(rows.drop(*POSTING_PARTITIONS), *POSTING_HISTORY,
                           values={"fiscal_year": fiscal_year, "period": period})


# ---------------------------------------------------------------- depreciation totals

def _totals(df: DataFrame) -> DataFrame:
    """Totals in the history's exact types, whatever file or aggregate they came from."""
    return df.select(
        F.col("ax2_empresa").cast("string").alias("ax2_empresa"),
        F.col("ax2_periodo").cast("date").alias("ax2_periodo"),
        F.col("ax2_valor").cast("decimal(28,2)").alias("ax2_valor"),
    )


def seed_depreciation_history(wh: Warehouse, totals: DataFrame) -> DataFrame:
    """Overwrite the company-month totals history with its first load."""
    return wh.replace(_totals(totals), *TOTALS_HISTORY)


def depreciation_history(wh: Warehouse) -> DataFrame:
    return wh.read(*TOTALS_HISTORY).select(*TOTALS_COLUMNS)


def append_depreciation_totals(wh: Warehouse, totals: DataFrame) -> None:
    """Append the totals of every (company, month) the history does not hold.

    Months compare by month and year, whatever day the history stored.
    """
    month = F.trunc("ax2_periodo", "month").alias("__month")
    source = _totals(totals).select(*TOTALS_COLUMNS, month)
    target = wh.read(*TOTALS_HISTORY).select("ax2_empresa", month)
    inserted = new_rows(source, target, ["ax2_empresa", "__month"], max_broadcast_rows=MAX_BROADCAST_KEYS)
    wh.append(inserted.select(*TOTALS_COLUMNS), *TOTALS_HISTORY)


# ---------------------------------------------------------------- project links

def seed_project_history(wh: Warehouse, links: DataFrame) -> DataFrame:
    """Overwrite the project-link history with its first load."""
    rows = links.select(*[F.col(c).cast("string").alias(c) for c in LINK_COLUMNS], F.lit(0).alias("load"))
    wh.replace(rows, *LINK_HISTORY, partition_by=["load"])
    wh.replace(wh.spark.createDataFrame([(0,)], "load int"), *LINK_LOADS)
    return link_history(wh)


def _last_link_load(wh: Warehouse) -> int:
    return wh.read(*LINK_LOADS).agg(F.max("load")).first()[0]


def link_history(wh: Warehouse) -> DataFrame:
    """The links of all completed loads."""
    return wh.read(*LINK_HISTORY, schema=LINK_SCHEMA).where(F.col("load") <= _last_link_load(wh)).select(*LINK_COLUMNS)


def append_project_links(wh: Warehouse, candidates: DataFrame) -> None:
    """Append (company, project, WBS, AUC) links the history lacks, NULL equal to NULL.

    Null-safe matching means a link without a project is inserted once, not
    on every run.  Source repeats of a new link all go in.

    Each merge is a load with a folder of its own and counts only once it is
    recorded, so a run that stops half-way leaves nothing behind: the rerun
    replaces its folder.
    """
    load = _last_link_load(wh) + 1
    rows = new_rows(candidates.select(*LINK_COLUMNS), link_history(wh), LINK_COLUMNS, null_safe=True)
    wh.overwrite_partition(rows, *LINK_HISTORY, values={"load": load})
    wh.append(wh.spark.createDataFrame([(load,)], "load int"), *LINK_LOADS)


# ---------------------------------------------------------------- seed files

DEPRECIATION_SEED_COLUMNS = ["ax2_empresa", "ax2_valor", "ax2_periodo"]
PROJECT_SEED_HEADERS = ("Project", "WBS", "Nº AUC")


def read_depreciation_seed(spark: SparkSession, path: str) -> DataFrame:
    """Historical company-month totals: semicolon file, decimal comma, day-first dates."""
    return read_locale_csv(spark, path, DEPRECIATION_SEED_COLUMNS, number_cols=["ax2_valor"],
                           date_cols=["ax2_periodo"]).select(*TOTALS_COLUMNS)


def read_project_seed(spark: SparkSession, path: str) -> DataFrame:
    """Historical project links: strict semicolon file with Project, WBS and AUC number columns."""
    schema = StructType([StructField(h, StringType()) for h in PROJECT_SEED_HEADERS])
    raw = read_strict_csv(spark, path, schema)
    return raw.select(F.col("Project").alias("project"), F.col("WBS").alias("wbs"),
                      F.col("Nº AUC").alias("auc"))
