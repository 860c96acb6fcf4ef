"""Continuous ingest of workflow-queue extracts.

Extract files land in a folder; a file-source stream cleans each new file
exactly as the batch load does and appends the rows to the bronze workflow
table through the Parquet file sink.  The sink commits every micro-batch in
its own metadata log together with the checkpoint, so a job stopped and
restarted at any point neither loses nor repeats rows, and readers of the
table only ever see committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.config import PayablesRules
from ledgerlake.plans.payables import ingest_workflow_queue

DEFAULT = PayablesRules()


def start_workflow_stream(spark: SparkSession, landing: str, schema: StructType, bronze_path: str,
                          checkpoint: str, rules: PayablesRules = DEFAULT, max_files_per_batch: int | None = None,
                          available_now: bool = True):
    """Start the stream; returns the running ``StreamingQuery``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    cleaned = ingest_workflow_queue(reader.parquet(landing), rules)
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(bronze_path)


def run_workflow_stream(spark: SparkSession, landing: str, schema: StructType, bronze_path: str,
                        checkpoint: str, rules: PayablesRules = DEFAULT,
                        max_files_per_batch: int | None = None) -> DataFrame:
    """Process every file landed so far, then return the bronze table."""
    query = start_workflow_stream(spark, landing, schema, bronze_path, checkpoint, rules, max_files_per_batch)
    query.awaitTermination()
    return spark.read.parquet(bronze_path)
