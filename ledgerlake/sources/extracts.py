"""Landing folder of extracts.

A landing folder holds one Parquet extract per source system report, named
``<table>.parquet``: the payables queues (``ap_*``), the fixed-asset extracts
(``fa_*``) and the project extracts (``pj_*``).  Reads are lazy, so filters
and column selections of the plans reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Extracts:
    """Lazy readers for the extracts of one landing folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
