"""Scalar and aggregate column helpers.

Everything here is a composition of built-in expressions, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text layout of a time: yyyy-MM-dd HH:mm:ss with a valid clock reading.
_TIME_LAYOUT = r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ts(text: Column | str) -> Column:
    """Text `yyyy-MM-dd HH:mm:ss` to a zoneless timestamp; anything else is NULL.

    The exact layout is checked first; the cast then rejects impossible dates
    such as 30 February. Other layouts and free text give NULL instead of an
    error, and the result does not depend on the session time zone.
    """
    c = _col(text)
    return F.when(c.rlike(_TIME_LAYOUT), c.try_cast("timestamp_ntz"))


def ntz_literal(value: datetime) -> Column:
    """A zoneless timestamp literal, independent of the Python and session time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def typed_time(df, column: str, alias: str | None = None) -> Column:
    """Parsed form of a text time column of `df`, named after it by default."""
    return parse_ts(df[column]).alias(alias or column)


def flag(cond: Column) -> Column:
    """1 when `cond` holds, else 0 (an unknown condition counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def any_flag(cond: Column) -> Column:
    """Aggregate: 1 if any row of the group meets `cond`, else 0."""
    return F.max(flag(cond))


def count_when(cond: Column) -> Column:
    """Aggregate: number of rows meeting `cond`, as bigint."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from `start` to `end` (zoneless timestamps), as bigint."""
    diff = _col(end) - _col(start)
    return (F.extract(F.lit("DAY"), diff).cast("bigint") * 86400
            + F.extract(F.lit("HOUR"), diff).cast("bigint") * 3600
            + F.extract(F.lit("MINUTE"), diff).cast("bigint") * 60
            + F.floor(F.extract(F.lit("SECOND"), diff)).cast("bigint"))
