"""Order-dependent operators.

Extracts carry meaning in their line order: a WBS line applies to the asset
lines below it, and the first line of an invoice is the one to keep.  Spark
rows have no order, so both operators take an explicit position column.

Neither operator puts a whole group into one task:

* ``keep_first`` is an aggregate (minimum of a struct led by the position), so
  a reference shared by millions of lines - or the NULL reference - is reduced
  on the map side before the shuffle;
* ``forward_fill`` fills within fixed-size blocks of positions and then joins
  each block's carry-in from a small per-block summary, so a very long file
  is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Lines per fill block: one window partition holds at most this many rows.
DEFAULT_BLOCK_ROWS = 1 << 16


def keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep, for each key, the row with the smallest ``order`` value.

    All rows with a NULL key form one group, so exactly one of them survives.
    ``order`` should be unique (ties are broken by the remaining columns).
    """
    others = [c for c in df.columns if c not in keys and c != order]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("__first")
    agg = df.groupBy(*keys).agg(first)
    return agg.select(*[F.col(c) if c in keys else F.col("__first").getField(c).alias(c) for c in df.columns])


def forward_fill(
    df: DataFrame,
    value: str,
    partition: str,
    order: str,
    out: str,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Carry the last non-NULL ``value`` down within each ``partition``.

    Rows before the first non-NULL value stay NULL, and nothing is carried
    across partitions.  ``order`` must be a non-negative integer position.
    """
    block = F.floor(F.col(order) / F.lit(block_rows)).cast("long")
    staged = df.withColumn("__block", block)

    within = Window.partitionBy(partition, "__block").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = staged.withColumn("__fill", F.last(value, ignorenulls=True).over(within))

    # One row per block (blocks without a value included): the block's last
    # value, then the value carried into it from the nearest earlier block.
    last_pair = F.max(F.when(F.col(value).isNotNull(), F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    last_in_block = staged.groupBy(partition, "__block").agg(last_pair.getField("v").alias("__last"))
    before = Window.partitionBy(partition).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_block.select(
        partition, "__block", F.last("__last", ignorenulls=True).over(before).alias("__carry")
    )
    joined = filled.join(carry, [partition, "__block"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__fill"), F.col("__carry"))).drop(
        "__block", "__fill", "__carry"
    )
