"""Join operators.

All business joins are left outer equi-joins: unmatched rows of the left side
survive and duplicate right-side keys multiply rows, exactly as a report
expects.  Two scale concerns are handled here:

* a dimension is joined as a plain join: Spark broadcasts it when its size
  (planner statistics, or the measured size under adaptive execution) is
  below the broadcast threshold and shuffles both sides otherwise.  Where a
  broadcast must be forced - distinct merge keys that a skewed source must
  not be shuffled by - ``broadcast_if_small`` first counts the rows against a
  bound and falls back to a shuffle join beyond it;
* a hot key on the left side of a left join (NULL keys included) is split
  across tasks by adaptive execution's skew-join handling; for a left side
  that is a plain scan with many NULL keys, ``split_null_keys`` lets those
  rows bypass the join altogether.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.aggregates import latest_activity

# Largest dimension (in rows) that is shipped to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000

KeyPairs = Sequence[str | tuple[str, str]]


def _pairs(keys: KeyPairs) -> list[tuple[str, str]]:
    return [(k, k) if isinstance(k, str) else (k[0], k[1]) for k in keys]


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The count is one cheap job over a dimension; a dimension that grew past
    the bound is joined by shuffle instead of exhausting executor memory.
    """
    if max_rows <= 0:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _null_columns(df: DataFrame, exclude: set[str]) -> list[Column]:
    return [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields if f.name not in exclude]


def match_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: KeyPairs,
    how: str = "left",
    null_safe: bool = False,
    split_null_keys: bool = False,
) -> DataFrame:
    """Join ``left`` to ``right`` on pairs of (left column, right column).

    The right key columns are dropped from the result; every other right
    column must not clash with a left column.  With ``null_safe`` NULL keys
    equal each other.  With ``split_null_keys`` (left joins that are not
    null-safe), left rows with a NULL key part are unioned back unmatched
    instead of being shuffled; the left plan is then evaluated twice.
    """
    pairs = _pairs(keys)
    renamed = {rk: f"__key{i}" for i, (_, rk) in enumerate(pairs)}
    r = right.withColumnsRenamed(renamed)
    conds = [
        (left[lk].eqNullSafe(r[renamed[rk]]) if null_safe else left[lk] == r[renamed[rk]])
        for lk, rk in pairs
    ]
    cond = reduce(lambda a, b: a & b, conds)
    if how != "left" or null_safe or not split_null_keys:
        return left.join(r, cond, how).drop(*renamed.values())
    any_null = reduce(lambda a, b: a | b, [F.col(lk).isNull() for lk, _ in pairs])
    keyed = left.where(~any_null)
    joined = keyed.join(r, cond, "left").drop(*renamed.values())
    unkeyed = left.where(any_null).select("*", *_null_columns(r, set(renamed.values())))
    return joined.unionByName(unkeyed)


def match_where(left: DataFrame, right: DataFrame, keys: KeyPairs, predicate: Column) -> DataFrame:
    """Left join to the right rows that satisfy ``predicate`` (the ON-clause filter)."""
    return match_on_keys(left, right.where(predicate), keys)


def lookup(
    df: DataFrame,
    dim: DataFrame,
    keys: KeyPairs,
    how: str = "left",
    max_rows: int = 0,
) -> DataFrame:
    """Enrich ``df`` from a dimension.

    By default Spark picks the strategy from the dimension's size; with
    ``max_rows`` the dimension is forced to broadcast after a count within
    that bound.
    """
    return match_on_keys(df, broadcast_if_small(dim, max_rows), keys, how=how)


def match_on_prefix(
    df: DataFrame,
    dim: DataFrame,
    column: str,
    length: int,
    dim_key: str,
    prefix_name: str,
    max_rows: int = 0,
) -> DataFrame:
    """Left join on the first ``length`` characters of ``column``."""
    with_prefix = df.withColumn(prefix_name, F.substring(F.col(column).cast("string"), 1, length))
    return lookup(with_prefix, dim, [(prefix_name, dim_key)], max_rows=max_rows)


def parent_exists(
    df: DataFrame,
    parents: DataFrame,
    keys: Sequence[str],
    marker: str,
) -> DataFrame:
    """Add boolean ``marker``: does a row with the same ``keys`` exist in ``parents``?

    ``parents`` is reduced to its distinct keys first, so the test never
    multiplies rows.
    """
    distinct_parents = parents.select(*keys).distinct().withColumn(marker, F.lit(True))
    joined = match_on_keys(df, distinct_parents, list(keys))
    return joined.withColumn(marker, F.coalesce(F.col(marker), F.lit(False)))


def new_rows(
    source: DataFrame,
    target: DataFrame,
    keys: KeyPairs,
    null_safe: bool = False,
    max_broadcast_rows: int = 0,
) -> DataFrame:
    """Source rows whose key does not occur in ``target`` (insert-only merge).

    The target is reduced to distinct keys.  With ``max_broadcast_rows`` the
    distinct keys are broadcast when their count is within that bound, so a
    source concentrated on a few keys (months, periods) is never shuffled by
    those keys.
    """
    pairs = _pairs(keys)
    target_keys = target.select(*[F.col(rk) for _, rk in pairs]).distinct()
    if max_broadcast_rows:
        target_keys = broadcast_if_small(target_keys, max_broadcast_rows)
    renamed = {rk: f"__key{i}" for i, (_, rk) in enumerate(pairs)}
    t = target_keys.withColumnsRenamed(renamed)
    conds = [
        (source[lk].eqNullSafe(t[renamed[rk]]) if null_safe else source[lk] == t[renamed[rk]])
        for lk, rk in pairs
    ]
    return source.join(t, reduce(lambda a, b: a & b, conds), "left_anti")


def parent_attributes(df: DataFrame, parent_rows: DataFrame, keys: KeyPairs,
                      aggregates: dict[str, Column]) -> DataFrame:
    """Attach aggregates of each row's parent rows (e.g. the main asset's detail rows).

    The parent rows are reduced to one row per parent key first, so a parent
    with many rows neither multiplies the child rows nor lands in one task.
    """
    right_keys = [rk for _, rk in _pairs(keys)]
    summary = parent_rows.groupBy(*right_keys).agg(*[agg.alias(name) for name, agg in aggregates.items()])
    return match_on_keys(df, summary, keys)


def parent_scalar(df: DataFrame, parent_rows: DataFrame, keys: KeyPairs, value: str, name: str,
                  pick: str = "max") -> DataFrame:
    """One value of the parent rows per key (``max`` or ``min``; deterministic, unlike FIRST)."""
    agg = F.max(value) if pick == "max" else F.min(value)
    return parent_attributes(df, parent_rows, keys, {name: agg})


def join_latest_activity(df: DataFrame, activity: DataFrame, keys: KeyPairs, date_col: str,
                         name: str) -> DataFrame:
    """Attach the latest ``date_col`` of the activity rows with the same key.

    The activity (postings) is aggregated before the join, with map-side
    combine, so one very active key costs one row after the partial
    aggregate.
    """
    right_keys = [rk for _, rk in _pairs(keys)]
    return match_on_keys(df, latest_activity(activity, right_keys, date_col, name), keys)
