"""Number parsing for exported text: strict amounts that stop a report on bad
input, and lenient parsers that turn bad input into NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dossier.functions.common import as_column, fail

MONEY = "decimal(38,6)"
REPORT_MONEY = "decimal(38,2)"

# The patterns end in \z, since $ would let a final line break pass.
# A plain decimal number: optional sign, digits with at most one point.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A whole number with an optional sign.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A decimal number that may carry an exponent (``1e3``).
SCIENTIFIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_thousands(c) -> Column:
    """Remove every thousands comma."""
    return F.regexp_replace(as_column(c), ",", "")


def is_amount_text(c) -> Column:
    """True when the text is a plain decimal once commas are removed (NULL stays NULL)."""
    return strip_thousands(c).rlike(DECIMAL_TEXT)


def parse_amount(c, what: str = "amount", dtype: str = MONEY) -> Column:
    """Commas removed, then an exact decimal; non-numeric text stops the job."""
    col = as_column(c)
    text = strip_thousands(col)
    return (F.when(col.isNull(), F.lit(None).cast(dtype))
            .when(text.rlike(DECIMAL_TEXT), text.cast(dtype))
            .otherwise(fail(f"not a number in {what}", col).cast(dtype)))


def parse_integer(c, what: str = "integer") -> Column:
    """Commas removed, then a whole number; other text stops the job."""
    col = as_column(c)
    text = strip_thousands(col)
    return (F.when(col.isNull(), F.lit(None).cast("bigint"))
            .when(text.rlike(INTEGER_TEXT), text.cast("bigint"))
            .otherwise(fail(f"not an integer in {what}", col).cast("bigint")))


def round_money(c, scale: int = 2) -> Column:
    """Round half up to ``scale`` places as a decimal (2.675 gives 2.68)."""
    return F.round(as_column(c).cast(MONEY), scale).cast(f"decimal(38,{scale})")


def _lenient_text(c) -> Column:
    return F.regexp_replace(as_column(c).cast("string"), "[ ,]", "")


def lenient_number(c) -> Column:
    """Spaces and commas removed, then an exact number (``1e3`` is 1000); anything else is NULL."""
    text = _lenient_text(c)
    return F.when(text.rlike(SCIENTIFIC_TEXT), text.try_cast(MONEY))


def lenient_int(c, missing: int = -1) -> Column:
    """NULL gives ``missing``; otherwise the lenient number truncated toward zero, or NULL."""
    col = as_column(c)
    text = _lenient_text(col)
    # The digits before the point are the whole part, unless an exponent moves the point.
    digits = F.regexp_extract(text, "^[+-]?[0-9]*", 0)
    whole = (F.when(~text.rlike(DECIMAL_TEXT), text.try_cast("decimal(38,18)").try_cast("bigint"))
             .when(digits.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(digits.try_cast("bigint")))
    return (F.when(col.isNull(), F.lit(missing).cast("bigint"))
            .when(text.rlike(SCIENTIFIC_TEXT), whole))


def plain_text(c) -> Column:
    """A decimal as text without trailing fraction zeros ('1234.5', '-0.07', '1000')."""
    return F.regexp_replace(as_column(c).cast("string"), r"\.0*$|(\.[0-9]*[1-9])0+$", "$1")
