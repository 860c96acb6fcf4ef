"""Monthly posting extracts as a stream into the insert-only posting history.

A (period, fiscal_year) pair is loaded from the first extract month that brings
it; rows of later extract months are late and ignored.  What counts is the
extract month of a row, not the micro-batch, so a month may come in any number of
files and batches.

Batch ``n`` first writes which month each of its pairs is loaded from, then its
rows, each to a folder of its own, and looks at the pairs of earlier batches
only.  A batch replayed after a failure therefore rewrites the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.config import ProjectRules
from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.operators.reshape import extract_month
from ledgerlake.plans.projects import POSTING_COLUMNS, clean_postings

DEFAULT = ProjectRules()
PAIR = ["period", "fiscal_year"]
PAIR_SCHEMA = "period int, fiscal_year int, first_month date, batch_id long"
# Pairs are bounded by the calendar; beyond this they are joined by a shuffle.
MAX_BROADCAST_PAIRS = 1_000_000


def _pairs(spark: SparkSession, history_path: str) -> DataFrame:
    """The extract month that each pair is loaded from, by batch."""
    try:
        return spark.read.schema(PAIR_SCHEMA).parquet(f"{history_path}/pairs")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).select(F.from_json(F.lit("{}"), PAIR_SCHEMA).alias("pair")).select("pair.*")


def append_batch(batch: DataFrame, batch_id: int, history_path: str, rules: ProjectRules = DEFAULT) -> None:
    """Insert the batch's rows that belong to the first extract month of their pair."""
    spark = batch.sparkSession
    rows = clean_postings(batch, rules).select(*POSTING_COLUMNS).withColumn("__month", extract_month("extracted_at"))
    earlier = (_pairs(spark, history_path).where(F.col("batch_id") < batch_id)
               .groupBy(*PAIR).agg(F.min("first_month").alias("__known")))
    (
        rows.groupBy(*PAIR).agg(F.min("__month").cast("date").alias("__new")).join(earlier, PAIR, "left")
        .select(*PAIR, F.coalesce("__known", "__new").alias("first_month"))
        .write.mode("overwrite").parquet(f"{history_path}/pairs/batch_id={batch_id}")
    )
    own = _pairs(spark, history_path).where(F.col("batch_id") == batch_id).select(*PAIR, "first_month")
    (
        rows.join(broadcast_if_small(own, MAX_BROADCAST_PAIRS), PAIR)
        .where(F.col("__month").cast("date") == F.col("first_month")).select(*POSTING_COLUMNS)
        .write.mode("overwrite").parquet(f"{history_path}/rows/batch_id={batch_id}")
    )


def start_posting_stream(spark: SparkSession, landing: str, schema: StructType, history_path: str,
                         checkpoint: str, rules: ProjectRules = DEFAULT, max_files_per_batch: int = 8):
    """Start the stream over extract files whose months landed in order (oldest first)."""
    # A batch reads its files whole however few columns it uses, so the others are left out before.
    source = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_batch).parquet(landing)
              .select(*POSTING_COLUMNS))
    return (
        source.writeStream.foreachBatch(lambda df, batch_id: append_batch(df, batch_id, history_path, rules))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_posting_stream(spark: SparkSession, landing: str, schema: StructType, history_path: str,
                       checkpoint: str, rules: ProjectRules = DEFAULT, max_files_per_batch: int = 8) -> DataFrame:
    """Process every extract landed so far, then return the history."""
    query = start_posting_stream(spark, landing, schema, history_path, checkpoint, rules, max_files_per_batch)
    query.awaitTermination()
    return spark.read.parquet(f"{history_path}/rows").select(*POSTING_COLUMNS)
