"""Plans over daily extracts of the payables queues.

The bronze tables of the queues are replaced every day.  These plans keep what
that loses: since when a workflow document has had its exception reason, and
how the backlog moves from one extract to the next.

The history of reasons is stored as validity intervals and extended by one
extract at a time.  Only the runs that are still open are compared with a new
extract, so a day's load costs as much as the queue is long, however old the
history is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from ledgerlake.config import PayablesRules
from ledgerlake.functions import payables_rules as R
from ledgerlake.functions.columns import strip_text
from ledgerlake.operators.windows import keep_first
from ledgerlake.sources.tables import Warehouse

DEFAULT = PayablesRules()

# ---------------------------------------------------------------- exception reasons over time

CLOSED_RUNS = ("silver", "workflow_status_closed")
CURRENT_RUNS = ("silver", "workflow_status_current")
STATUS_LOADS = ("silver", "workflow_status_loads")
RUN_FIELDS = [
    StructField("document_id", LongType()), StructField("exception_reason", StringType()),
    StructField("valid_from", DateType()), StructField("valid_to", DateType()), StructField("extracts", LongType()),
]
RUN_COLUMNS = [f.name for f in RUN_FIELDS]
CLOSED_SCHEMA = StructType([*RUN_FIELDS, StructField("load", IntegerType())])
CURRENT_SCHEMA = StructType([*RUN_FIELDS, StructField("slot", IntegerType())])


def start_status_history(wh: Warehouse) -> None:
    """An empty history of workflow reasons, before its first extract."""
    wh.replace(wh.spark.createDataFrame([], "load int, extract_date date"), *STATUS_LOADS)


def _last_load(wh: Warehouse) -> tuple[int, dt.date | None]:
    last = wh.read(*STATUS_LOADS).agg(F.max(F.struct("load", "extract_date")).alias("last")).first()["last"]
    return (last["load"], last["extract_date"]) if last else (0, None)


def _current_runs(wh: Warehouse, load: int) -> DataFrame:
    """The runs that the extract of one load met: those it left open, and those it closed."""
    if not load:
        return wh.spark.createDataFrame([], StructType(RUN_FIELDS))
    return wh.read(*CURRENT_RUNS, schema=CURRENT_SCHEMA).where(F.col("slot") == load % 2).select(*RUN_COLUMNS)


def status_history(wh: Warehouse) -> DataFrame:
    """All runs: closed ones, then those that reach the latest extract (no ``valid_to``)."""
    load, _ = _last_load(wh)
    if not load:
        return _current_runs(wh, 0)
    closed = wh.read(*CLOSED_RUNS, schema=CLOSED_SCHEMA).where(F.col("load") <= load).select(*RUN_COLUMNS)
    return closed.union(_current_runs(wh, load).where("valid_to is null"))


def extend_status_history(wh: Warehouse, extract: DataFrame, day: dt.date, rules: PayablesRules = DEFAULT) -> bool:
    """Add the workflow queue as extracted on ``day``; returns whether anything was added.

    A document that keeps its cleaned reason (NULL equals NULL) prolongs its
    run.  A run whose document is gone or has another reason ends on ``day``,
    and every other document of the extract begins a run.  Exact repeats count
    once.  An extract that is not newer than the latest one is left out, so
    adding one again changes nothing.

    Open runs lie in two slots that take turns: an extract reads the one and
    replaces the other.  It counts only once its load is recorded, so a stopped
    load leaves the history as it was and can simply run again.
    """
    load, latest = _last_load(wh)
    if latest is not None and day <= latest:
        return False
    load += 1
    reason = strip_text("exception_reason", rules.country_prefix)
    seen = extract.select("document_id", reason.alias("exception_reason")).distinct().select(
        "*", F.lit(day).alias("valid_from"), F.lit(1).cast("long").alias("extracts"), F.lit(True).alias("__seen"))
    before = _current_runs(wh, load - 1).where("valid_to is null").select(
        "document_id", "exception_reason", "valid_from", "extracts", F.lit(False).alias("__seen"))
    runs = before.unionByName(seen).groupBy("document_id", "exception_reason").agg(
        F.min("valid_from").alias("valid_from"), F.sum("extracts").alias("extracts"), F.max("__seen").alias("__seen"))
    runs = runs.withColumn("valid_to", F.when(~F.col("__seen"), F.lit(day))).select(*RUN_COLUMNS)
    wh.overwrite_partition(runs, *CURRENT_RUNS, values={"slot": load % 2})
    wh.overwrite_partition(_current_runs(wh, load).where("valid_to is not null"), *CLOSED_RUNS, values={"load": load})
    wh.append(wh.spark.createDataFrame([(load, day)], "load int, extract_date date"), *STATUS_LOADS)
    return True


def load_status_snapshots(wh: Warehouse, snapshots: DataFrame, rules: PayablesRules = DEFAULT) -> DataFrame:
    """Add every extract of ``snapshots`` that the history lacks, oldest first; returns the history.

    The loop runs over extract dates, at most one for each day.
    """
    days = [r[0] for r in snapshots.select("extract_date").where("extract_date is not null").distinct().collect()]
    for day in sorted(days):
        extend_status_history(wh, snapshots.where(F.col("extract_date") == day), day, rules)
    return status_history(wh)


# ---------------------------------------------------------------- backlog

def backlog_trend(items: DataFrame, workflow: DataFrame, rules: PayablesRules = DEFAULT) -> DataFrame:
    """Backlog of both payables queues per owner and aging bucket, on every extract day.

    Within an extract the materials lines count once per invoice reference (the
    first line stands for it; missing references are one) and workflow
    documents once each.  Every day of either table has a row for each owner
    and bucket that occurs on any day, with 0 documents where there are none.
    ``change`` compares with the extract before, NULL on the first.

    Each owner and bucket keeps its days in one small map, so the grid needs
    neither a cross join nor a window.
    """
    materials = keep_first(
        items.select("extract_date", "reference", "line_id", "company_code", "vendor", "document_date"),
        ["extract_date", "reference"], "line_id",
    ).select("extract_date", F.lit("materials").alias("queue"), R.material_owner("company_code", "vendor", rules).alias("responsavel"),
             R.material_aging("document_date", F.col("extract_date"), rules).alias("bucket"))
    documents = workflow.select("extract_date", "document_id", "company_code", "vendor", "days_to_due").distinct().select(
        "extract_date", F.lit("workflow").alias("queue"), R.material_owner("company_code", "vendor", rules).alias("responsavel"),
        R.due_bucket("days_to_due", rules).alias("bucket"))
    key = ["queue", "responsavel", "bucket"]
    counts = materials.union(documents).groupBy("extract_date", *key).agg(F.count("*").alias("n"))
    by_day = counts.groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct("extract_date", "n"))).alias("by_day"))

    days = items.select("extract_date").union(workflow.select("extract_date")).distinct()
    calendar = days.agg(F.sort_array(F.collect_list("extract_date")).alias("days")).scalar()

    def on(day: Column) -> Column:
        return F.coalesce(F.try_element_at("by_day", day), F.lit(0).cast("long"))

    grid = by_day.withColumn("days", calendar).select("*", F.posexplode("days").alias("at", "extract_date"))
    before = F.get("days", F.col("at") - 1)
    return grid.select("extract_date", *key, on(F.col("extract_date")).alias("documents"),
                       F.when(F.col("at") > 0, on(F.col("extract_date")) - on(before)).alias("change"))
