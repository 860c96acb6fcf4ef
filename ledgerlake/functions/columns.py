"""Scalar column helpers shared by the loads and reports.

Every helper returns a native Spark ``Column`` so it stays inside whole-stage
code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text made only of digits, optionally with the ".0" a float export leaves.
_NUMERIC_ID = r"^[0-9]+(\.0)?$"


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def composite_key(*cols: ColumnOrName, sep: str = "") -> Column:
    """Concatenate key parts; NULL if any part is NULL (unlike concat_ws)."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i and sep:
            parts.append(F.lit(sep))
        parts.append(col(c).cast("string"))
    return F.concat(*parts)


def code_slice(c: ColumnOrName, start: int, length: int | None = None) -> Column:
    """1-based slice of the text form of a code (prefix when start is 1)."""
    text = col(c).cast("string")
    if length is None:
        return F.substring(text, start, 1 << 30)
    return F.substring(text, start, length)


def has_text(c: ColumnOrName, needle: str) -> Column:
    """Case-sensitive substring test; NULL text gives NULL."""
    return col(c).contains(needle)


def has_any_text(c: ColumnOrName, needles: Iterable[str]) -> Column:
    """True when the text contains any of the needles."""
    return reduce(lambda a, b: a | b, [col(c).contains(n) for n in needles])


def code_length(c: ColumnOrName) -> Column:
    return F.length(col(c).cast("string"))


def strip_text(c: ColumnOrName, literal: str) -> Column:
    """Remove every occurrence of ``literal`` (not only a leading one)."""
    return F.replace(col(c), F.lit(literal), F.lit(""))


def as_text(c: ColumnOrName) -> Column:
    """Force text; a missing value stays NULL."""
    return col(c).cast("string")


def as_integer(
    c: ColumnOrName,
    default: int | None = 0,
    tokens: dict[str, int] | None = None,
    what: str = "value",
) -> Column:
    """Integer from extract text.

    NULL gives ``default``; a cell equal to one of ``tokens`` gives its value
    (``*`` is the extract's placeholder for "none"); digits, optionally signed
    and with a decimal part, are truncated to an integer.  Any other text fails
    the job instead of producing a row.
    """
    tokens = {"*": 0} if tokens is None else tokens
    text = F.trim(col(c).cast("string"))
    expr = F.when(col(c).isNull(), F.lit(default).cast("bigint"))
    for token, value in tokens.items():
        expr = expr.when(text == token, F.lit(value).cast("bigint"))
    expr = expr.when(
        text.rlike(r"^-?[0-9]+$"), text.cast("bigint")
    ).when(
        text.rlike(r"^-?[0-9]+\.[0-9]*$"), text.cast("decimal(38,6)").cast("bigint")
    )
    return expr.otherwise(
        F.raise_error(F.concat(F.lit(f"not an integer {what}: "), text))
    ).cast("bigint")


def as_reference_number(c: ColumnOrName, what: str = "number") -> Column:
    """Integer from text that is digits alone; NULL and a cell that is exactly ``*`` give 0.

    Any other text, blanks and signs included, fails the job.
    """
    text = col(c).cast("string")
    return (F.when(text.isNull() | (text == "*"), F.lit(0).cast("bigint"))
            .when(text.rlike(r"\A[0-9]+\z"), text.cast("bigint"))
            .otherwise(F.raise_error(F.concat(F.lit(f"not a {what}: "), text)).cast("bigint")))


def as_quoted_integer(c: ColumnOrName, what: str = "number") -> Column:
    """Integer from text of a seed file, where ``-1`` is kept from being a formula by an apostrophe (``'-1``).

    NULL gives 0; any other text that is no integer fails the job.
    """
    text = col(c).cast("string")
    return (F.when(text.isNull(), F.lit(0).cast("bigint"))
            .when(text == "'-1", F.lit(-1).cast("bigint"))
            .when(text.rlike(r"\A-?[0-9]+\z"), text.cast("bigint"))
            .otherwise(F.raise_error(F.concat(F.lit(f"not a {what}: "), text)).cast("bigint")))


def as_identifier(c: ColumnOrName, default: str | None = None) -> Column:
    """Canonical id text.

    Digit text loses its leading zeros and a trailing ``.0`` (``0001070001.0``
    becomes ``1070001``; ``000`` becomes ``0``); other text is unchanged; NULL
    becomes ``default``.
    """
    text = col(c).cast("string")
    canonical = F.when(
        text.rlike(_NUMERIC_ID),
        F.regexp_extract(text, r"^0*([0-9]+?)(\.0)?$", 1),
    ).otherwise(text)
    if default is None:
        return canonical
    return F.coalesce(canonical, F.lit(default))


def parse_date(c: ColumnOrName, fmt: str) -> Column:
    """Strict date parse: malformed text fails the job."""
    return F.to_date(col(c), fmt)


def parse_date_any(c: ColumnOrName, formats: Sequence[str] = ("yyyy-MM-dd", "M/d/yyyy", "d/M/yyyy")) -> Column:
    """Date with no stated format: first format that parses wins, else NULL."""
    text = col(c).cast("string")
    return F.coalesce(*[F.try_to_date(text, f) for f in formats])


def parse_date_prefix(c: ColumnOrName, fmt: str) -> Column:
    """Parse the first ``len(fmt)`` characters; NULL when they do not parse."""
    return F.try_to_date(F.substring(col(c).cast("string"), 1, len(fmt)), fmt)


def period_from_label(c: ColumnOrName) -> Column:
    """``..._MMYY`` column label -> first day of that month."""
    return F.to_date(F.concat(F.lit("01"), F.substring_index(col(c), "_", -1)), "ddMMyy")


def age_days(c: ColumnOrName, as_of: dt.date | Column) -> Column:
    """Signed calendar days from the date up to the report date."""
    ref = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.datediff(ref, col(c))


def year_of(c: ColumnOrName) -> Column:
    return F.year(col(c))


def month_key(c: ColumnOrName) -> Column:
    """First day of the month, used to compare dates by month."""
    return F.trunc(col(c), "month")


def utc_date(c: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / F.lit(86_400_000_000)).cast("int"))


def first_match(rules: Sequence[tuple[Column, object]], default: object = None) -> Column:
    """Ordered CASE: the first condition that is true wins; NULL falls through."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return d if expr is None else expr.otherwise(d)


def lookup_label(c: ColumnOrName, mapping: dict, default: object = None) -> Column:
    """Exact dictionary lookup with a default for unknown and NULL keys."""
    items = []
    for k, v in mapping.items():
        items += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*items), col(c))
    if default is None:
        return found
    return F.coalesce(found, F.lit(default))


def is_blank(c: ColumnOrName) -> Column:
    """NULL, empty, or only blanks."""
    return col(c).isNull() | (F.trim(col(c)) == "")


def normalized_header(raw: ColumnOrName, prefix: str) -> Column:
    """Raw report header -> column name.

    Upper case, prefix, spaces to ``_``, then every character outside
    ``[A-Za-z0-9_]`` deleted (accented letters are deleted, not folded).
    """
    spaced = F.replace(F.upper(col(raw)), F.lit(" "), F.lit("_"))
    return F.concat(F.lit(prefix), F.regexp_replace(spaced, r"[^A-Za-z0-9_]", ""))
