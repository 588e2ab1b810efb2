"""Calendar rules and date parsing for reporting periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dossier.functions.common import as_column, as_date, fail

# Month-first export formats: one or two digits for month, day and hour.
US_DATE = "M/d/yyyy"
US_DATETIME = "M/d/yyyy H:mm:ss"


def reporting_window(as_of) -> Column:
    """The half-month reporting window of a run date, as ``struct(from_date, to_date)``.

    ``to_date`` is the 15th when the run day is after the 15th, else the last day
    of the previous month; ``from_date`` is the first day of the quarter holding
    ``to_date`` (a run on 2021-01-02 covers 2020-10-01 to 2020-12-31).
    """
    d = as_date(as_of)
    to_date = F.when(F.dayofmonth(d) > 15, F.make_date(F.year(d), F.month(d), F.lit(15))
                     ).otherwise(F.date_sub(F.trunc(d, "month"), 1))
    return F.struct(F.trunc(to_date, "quarter").alias("from_date"), to_date.alias("to_date"))


def age_days(c, as_of) -> Column:
    """Calendar days from the date of ``c`` to ``as_of``, ignoring the time of day."""
    return F.datediff(as_date(as_of), F.to_date(as_column(c)))


def _ntz(text: Column, fmt: str) -> Column:
    return F.to_timestamp_ntz(text, F.lit(fmt))


def is_datetime_text(c, fmt: str) -> Column:
    """True when the text parses with ``fmt`` as a real calendar date-time."""
    return F.try_to_timestamp(as_column(c), F.lit(fmt)).isNotNull()


def parse_timestamp(c, fmt: str = US_DATETIME, what: str = "date") -> Column:
    """Month-first text to ``timestamp_ntz``; NULL stays NULL, other bad text stops the job."""
    col = as_column(c)
    return (F.when(col.isNull(), F.lit(None).cast("timestamp_ntz"))
            .when(is_datetime_text(col, fmt), _ntz(col, fmt))
            .otherwise(fail(f"unparseable {what}", col).cast("timestamp_ntz")))


def parse_date(c, fmt: str = US_DATE, what: str = "date") -> Column:
    """Month-first text to a date; NULL stays NULL, other bad text stops the job."""
    col = as_column(c)
    return (F.when(col.isNull(), F.lit(None).cast("date"))
            .when(F.try_to_date(col, fmt).isNotNull(), F.try_to_date(col, fmt))
            .otherwise(fail(f"unparseable {what}", col).cast("date")))


def lenient_timestamp(c) -> Column:
    """ISO date-time text to ``timestamp_ntz``; text that is not a valid date-time is NULL."""
    return as_column(c).try_cast("timestamp_ntz")


def time_of_day(c) -> Column:
    """``HH:mm:ss`` of a timestamp, with ``.`` and six fraction digits when the fraction is non-zero."""
    ts = as_column(c)
    return F.when(F.date_format(ts, "SSSSSS") == "000000", F.date_format(ts, "HH:mm:ss")
                  ).otherwise(F.date_format(ts, "HH:mm:ss.SSSSSS"))


# Output date styles of the reports.
DATE_STYLES = {
    "us": "MM/dd/yyyy",
    "iso": "yyyy-MM-dd",
    "long": "dd-MMMM-yyyy",
    "long_time": "dd-MMMM-yyyy HH:mm:ss",
    "compact": "yyyyMMdd",
    "iso_time": "yyyy-MM-dd HH:mm:ss",
}


def format_date(c, style: str = "iso") -> Column:
    """Format a date or timestamp in one of :data:`DATE_STYLES` (or a pattern)."""
    return F.date_format(as_column(c), DATE_STYLES.get(style, style))


def is_weekday(as_of, weekday: int) -> Column:
    """True when ``as_of`` falls on ``weekday`` (Monday is 0, Wednesday 2)."""
    return F.weekday(as_date(as_of)) == weekday


def route_by_weekday(as_of, default, alternate, weekday: int = 2) -> Column:
    """``alternate`` on the given weekday (Wednesday by default), else ``default``."""
    return F.when(is_weekday(as_of, weekday), as_column(alternate)).otherwise(as_column(default))


def days_between(start, end) -> Column:
    """Every date from ``start`` to ``end`` inclusive, as an array."""
    return F.sequence(as_date(start), as_date(end), F.expr("INTERVAL 1 DAY"))


def coerce_date_columns(df, exclude=()):
    """Parse every text column whose lower-cased name contains 'date' (ISO date-times); bad text becomes NULL.

    The rule is by name only, so it also catches a column like 'Updated By'
    ("up-date-d"); pass such columns in ``exclude`` to keep their text.
    """
    types = dict(df.dtypes)
    changes = {c: lenient_timestamp(F.col(f"`{c}`")) for c in df.columns
               if "date" in c.lower() and c not in exclude and types[c] == "string"}
    return df.withColumns(changes) if changes else df
