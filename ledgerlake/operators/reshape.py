"""Projection, filter and reshaping operators."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from ledgerlake.functions.columns import code_slice, utc_date


def normalize_name(raw: str, prefix: str) -> str:
    """Header -> column name: upper case, prefix, spaces to ``_``, other symbols deleted."""
    return prefix + re.sub(r"[^A-Za-z0-9_]", "", raw.upper().replace(" ", "_"))


def normalized_names(raw: Sequence[str], prefix: str) -> list[str]:
    """``normalize_name`` for a header row; repeated results are numbered ``X``, ``X1``, ``X2``."""
    seen: dict[str, int] = {}
    names = []
    for c in raw:
        n = normalize_name(c, prefix)
        k = seen.get(n, 0)
        seen[n] = k + 1
        names.append(n if k == 0 else f"{n}{k}")
    if len(set(names)) != len(names):
        raise ValueError(f"header normalization produced clashing names: {names}")
    return names


def normalize_headers(df: DataFrame, prefix: str) -> DataFrame:
    """Rename every column with ``normalize_name``; repeats are numbered ``X``, ``X1``."""
    return df.toDF(*normalized_names(df.columns, prefix))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns present in ``mapping``; absent names are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def project(df: DataFrame, columns: Sequence[str | Column], extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Column subset plus derived columns."""
    out = df.select(*columns)
    return out.withColumns(dict(extra)) if extra else out


def conform_types(df: DataFrame, schema: StructType, strict: bool = True) -> DataFrame:
    """Give each column of ``schema`` its type; unknown columns become text.

    With ``strict`` a value that does not convert fails the job; otherwise it
    becomes NULL.
    """
    wanted: dict[str, DataType] = {f.name: f.dataType for f in schema.fields}
    cols = []
    for c in df.columns:
        t = wanted.get(c, StringType())
        expr = F.col(c).cast(t) if strict else F.col(c).try_cast(t)
        cols.append(expr.alias(c))
    return df.select(*cols)


def stamp_run(df: DataFrame, name: str, at: dt.datetime | dt.date | None = None) -> DataFrame:
    """Add the load time (or report date); defaults to now."""
    if at is None:
        value = F.current_timestamp()
    else:
        value = F.lit(at)
    return df.withColumn(name, value)


def require_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``cols``."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def filter_value(df: DataFrame, column: str, value: object, keep: bool = True) -> DataFrame:
    """Keep rows equal to ``value``, or drop them (NULLs are kept when dropping)."""
    if keep:
        return df.where(F.col(column) == F.lit(value))
    return df.where(~F.col(column).eqNullSafe(F.lit(value)))


def filter_prefix(df: DataFrame, column: str, prefixes: Sequence[str], keep: bool = True,
                  length: int | None = None) -> DataFrame:
    """Keep (or drop) rows whose text starts with one of ``prefixes``; NULL is dropped either way."""
    n = length or len(prefixes[0])
    head = code_slice(column, 1, n)
    cond = head.isin(*prefixes)
    return df.where(cond if keep else ~cond)


def filter_recent(df: DataFrame, column: str, days: int, as_of: dt.date) -> DataFrame:
    """Keep rows aged less than ``days`` (future dates too); NULL dates are dropped.

    Written as a plain date comparison so the filter reaches the Parquet scan.
    """
    return df.where(F.col(column) > F.lit(as_of - dt.timedelta(days=days)))


def month_columns(df: DataFrame, pattern: str = r"^dep_(\d\d)(\d\d)$") -> list[tuple[str, dt.date]]:
    """Find ``<name>_MMYY`` month columns by name, in column order."""
    found = []
    for c in df.columns:
        m = re.match(pattern, c, flags=re.IGNORECASE)
        if m:
            month, year = int(m.group(1)), 2000 + int(m.group(2))
            found.append((c, dt.date(year, month, 1)))
    return found


def unpivot_months(df: DataFrame, ids: Sequence[str], months: Sequence[tuple[str, dt.date]],
                   period: str = "period", value: str = "value") -> DataFrame:
    """One row per input row and month column; missing amounts stay as NULL rows."""
    cells = F.array(*[
        F.struct(F.lit(day).alias(period), F.col(c).alias(value)) for c, day in months
    ])
    return df.select(*ids, F.inline(cells))


def split_tagged_records(df: DataFrame, column: str, tag: str = "tag") -> DataFrame:
    """Split settlement receivers: characters 1-3 are the tag.

    ``FXA`` lines give the company (5-7) and asset (9-15); ``WBS`` lines give
    the element (5 onward).  Other tags give NULL.
    """
    t = F.substring(F.col(column), 1, 3)
    return df.withColumns({
        tag: t,
        "__cocd": F.when(t == "FXA", F.substring(F.col(column), 5, 3)),
        "__auc": F.when(t == "FXA", F.substring(F.col(column), 9, 7)),
        "__element": F.when(t == "WBS", F.substring(F.col(column), 5, 1 << 30)),
    })


def with_period_key(df: DataFrame, period: str = "period", year: str = "fiscal_year",
                    name: str = "key_period") -> DataFrame:
    """Add ``period-year`` text (no padding); NULL if either part is NULL."""
    return df.withColumn(name, F.concat(F.col(period).cast("string"), F.lit("-"), F.col(year).cast("string")))


def union_extracts(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack extracts by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def first_rows(df: DataFrame, order: str | Sequence[str], n: int = 5) -> DataFrame:
    """First ``n`` rows in extract order (a top-n, not a full sort)."""
    cols = [order] if isinstance(order, str) else list(order)
    return df.orderBy(*cols).limit(n)


def extract_month(c: str) -> Column:
    """Calendar month (first day, UTC) of an extract timestamp."""
    return F.trunc(utc_date(c), "month")


def empty_as_missing(df: DataFrame) -> DataFrame:
    """Empty text becomes NULL: a raw extract has no other way to write a missing value."""
    return df.select(*(F.nullif(c, F.lit("")).alias(c) if t == "string" else c for c, t in df.dtypes))
