"""Runnable file jobs over a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.sources import files as S


def list_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory of the landing folder: path, size and modification time of each delivered file."""
    return S.list_landing_files(spark, folder)
