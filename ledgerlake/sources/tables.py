"""Table storage: bronze, silver and gold Parquet tables under one root.

Reports are full refreshes (``replace``); histories only grow
(``insert_missing``), and a half-written period is rebuilt with
``overwrite_partitions``.  Tables live under a shared folder so that every
executor sees them; by default that is the session's ``spark.checkpoint.dir``,
the shared folder a cluster names for durable intermediate data.  Writing a
table and reading it back also cuts the lineage between pipeline steps, so a
lost executor only recomputes the current step.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlake.operators.joins import KeyPairs, new_rows

LAYERS = ("bronze", "silver", "gold")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables: the session's checkpoint directory.

    A local session without one gets a fresh temporary folder, set as its
    checkpoint directory; a cluster session without one is an error, because
    a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder to store tables")
    root = tempfile.mkdtemp(prefix="ledgerlake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


class Warehouse:
    """Parquet tables addressed by (layer, name) under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession, name: str | None = None) -> Warehouse:
        """A warehouse under the shared folder; a fresh one unless ``name`` is given."""
        return cls(spark, f"{shared_root(spark)}/ledgerlake/{name or uuid.uuid4().hex}")

    def path(self, layer: str, name: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{name}"

    def read(self, layer: str, name: str, schema: StructType | None = None) -> DataFrame:
        """A table by layer and name; with ``schema`` an empty partitioned table reads as empty."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(layer, name))

    def register_view(self, layer: str, name: str, view: str | None = None) -> DataFrame:
        """Name a table for SQL users."""
        df = self.read(layer, name)
        df.createOrReplaceTempView(view or name)
        return df

    @staticmethod
    def _writer(df: DataFrame, mode: str, partition_by: Sequence[str] | None):
        if not partition_by:
            return df.write.mode(mode)
        # Rebalance by the partition columns: adaptive execution splits a hot
        # partition value over several tasks and merges small ones, so each
        # table partition gets a few well-sized files instead of one file per
        # task and value.
        balanced = df.hint("rebalance", *partition_by)
        return balanced.write.mode(mode).partitionBy(*partition_by)

    def replace(self, df: DataFrame, layer: str, name: str,
                partition_by: Sequence[str] | None = None) -> DataFrame:
        """Full refresh of data and schema; returns the table as written.

        A rerun after a failure simply replaces the table again.
        """
        self._writer(df, "overwrite", partition_by).parquet(self.path(layer, name))
        return self.read(layer, name, schema=df.schema).select(*df.columns)

    def append(self, df: DataFrame, layer: str, name: str,
               partition_by: Sequence[str] | None = None) -> None:
        self._writer(df, "append", partition_by).parquet(self.path(layer, name))

    def insert_missing(
        self,
        source: DataFrame,
        layer: str,
        name: str,
        keys: KeyPairs,
        null_safe: bool = False,
        partition_by: Sequence[str] | None = None,
        max_broadcast_keys: int = 0,
    ) -> None:
        """Insert-only merge: append the source rows whose key the table lacks.

        Existing rows are never updated or deleted, and every unmatched source
        row goes in, duplicates included.  Rerunning with the same source
        inserts nothing.
        """
        target = self.read(layer, name, schema=source.schema).select(*source.columns)
        inserted = new_rows(source, target, keys, null_safe=null_safe, max_broadcast_rows=max_broadcast_keys)
        self.append(inserted, layer, name, partition_by)

    def overwrite_partition(self, df: DataFrame, layer: str, name: str, values: Mapping[str, object]) -> None:
        """Replace one partition by the rows of ``df``, which lacks the partition columns.

        ``values`` names the partition, outermost column first.  No rows leave it empty.
        """
        folder = "/".join(f"{column}={value}" for column, value in values.items())
        df.write.mode("overwrite").parquet(f"{self.path(layer, name)}/{folder}")

    def overwrite_partitions(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str]) -> None:
        """Replace exactly the partitions present in ``df``; others are untouched."""
        (
            self._writer(df, "overwrite", partition_by)
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.path(layer, name))
        )

