"""Small helpers shared by the column functions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value) -> Column:
    """A column name, Column or Python literal as a Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def as_date(value) -> Column:
    """A date from a Column, a ``datetime.date`` or a ``yyyy-MM-dd`` string literal."""
    if isinstance(value, Column):
        return F.to_date(value)
    if isinstance(value, _dt.datetime):
        return F.lit(value.date())
    if isinstance(value, _dt.date):
        return F.lit(value)
    return F.lit(_dt.date.fromisoformat(str(value)))


def to_pydate(value) -> _dt.date:
    """A Python date from a date, datetime or ISO string."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def quote(name: str) -> str:
    """Backtick-quote a column name that may hold spaces, dots or parentheses."""
    return "`" + name.replace("`", "``") + "`"


def fail(message: str, value: Column | None = None) -> Column:
    """An expression that stops the job with ``message`` (and the offending text)."""
    if value is None:
        return F.raise_error(F.lit(message))
    return F.raise_error(F.concat(F.lit(message + ": "), F.coalesce(value.cast("string"), F.lit("NULL"))))
