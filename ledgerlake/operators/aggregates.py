"""Aggregation operators.

All of them are plain ``groupBy``/``agg`` plans, so Spark runs a partial
aggregate before the shuffle: a key that holds a large share of the rows
(one hot WBS element, one busy month) is collapsed on the map side and never
lands in one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def period_totals(df: DataFrame, company: str, period: str, amount: str,
                  names: tuple[str, str, str] = ("company", "period", "total")) -> DataFrame:
    """Exact decimal total per non-NULL company and period.

    A group whose amounts are all NULL keeps a NULL total.
    """
    c, p, t = names
    return (
        df.where(F.col(company).isNotNull())
        .groupBy(F.col(company).alias(c), F.col(period).alias(p))
        .agg(F.sum(amount).alias(t))
    )


def latest_activity(df: DataFrame, keys: Sequence[str | Column], date_col: str, name: str) -> DataFrame:
    """Latest date per key."""
    return df.groupBy(*keys).agg(F.max(date_col).alias(name))


def load_counts(spark: SparkSession, stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row count of each stage of a load, as a (stage, row_count) table.

    Each count is a distributed aggregate; only the few totals reach the
    driver.
    """
    rows = [(name, int(df.count())) for name, df in stages]
    schema = StructType([StructField("stage", StringType()), StructField("row_count", LongType())])
    return spark.createDataFrame(rows, schema)


def period_label(year: str, period: str) -> Column:
    """``year-period`` label without zero padding; NULL if a part is NULL."""
    return F.concat(F.col(year).cast("string"), F.lit("-"), F.col(period).cast("string"))


def rows_per_period(df: DataFrame, year: str = "fiscal_year", period: str = "period") -> DataFrame:
    """Row count per ``year-period`` label; repeats count."""
    return df.groupBy(period_label(year, period).alias("periodo")).agg(F.count(F.lit(1)).alias("rows"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct."""
    return df.distinct()


def distinct_values(df: DataFrame, column: str, name: str = "value") -> DataFrame:
    """Domain of one column as exact text; NULL appears once if present."""
    return df.select(F.col(column).cast("string").alias(name)).distinct()
