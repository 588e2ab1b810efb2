"""Report layout: fixed column orders, renames, blank-row and missing-value
handling, column-wise functions, placeholders and report sorts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


NO_DATA_HEADING = "No Data Available"


def select_layout(df: DataFrame, columns: list[str] | None = None, drop: tuple[str, ...] = ()) -> DataFrame:
    """Keep ``columns`` in that order (a missing one is an error), or drop helper columns."""
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"layout columns missing from the input: {missing}")
        df = df.select(*[F.col(f"`{c}`") for c in columns])
    return df.drop(*drop) if drop else df


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None, names: list[str] | None = None) -> DataFrame:
    """Rename by name (unknown names are ignored) or give every column a new name by position."""
    if names is not None:
        return df.toDF(*names)
    return df.withColumnsRenamed({k: v for k, v in (mapping or {}).items() if k in df.columns})


def drop_blank_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows whose selected columns are all NULL (position columns are never part of the test)."""
    return df.dropna(how="all", subset=columns)


def fill_sentinels(df: DataFrame, values: dict[str, object], timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Replace missing values per column: text (timestamps first become text, keeping the time) or numbers."""
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c not in values:
            out.append(F.col(c))
            continue
        v = values[c]
        if types[c].startswith("timestamp") or types[c] == "date":
            out.append(F.coalesce(F.date_format(c, timestamp_format), F.lit(str(v))).alias(c))
        elif isinstance(v, str):
            out.append(F.coalesce(F.col(c).cast("string"), F.lit(v)).alias(c))
        else:
            out.append(F.coalesce(F.col(c), F.lit(v)).alias(c))
    return df.select(*out)


def map_columns(df: DataFrame, columns: list[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply one Column function (built-in expressions or a pandas UDF) to several columns."""
    return df.withColumns({c: fn(F.col(c)) for c in columns})


def cell_types(df: DataFrame, as_text: tuple[str, ...] = (), as_number: tuple[str, ...] = ()) -> DataFrame:
    """Force columns to text (leading zeros kept) or to numbers where the text is numeric (else kept NULL)."""
    changes = {c: F.col(c).cast("string") for c in as_text}
    changes.update({c: F.col(c).try_cast("double") for c in as_number})
    return df.withColumns(changes)


def sort_report(df: DataFrame, keys: list[str], ascending: list[bool], tie_breakers: tuple[str, ...] = (),
                within: str | None = None) -> DataFrame:
    """Sort on several keys with mixed directions; NULLs last either way; ties by ``tie_breakers``.

    With ``within`` the sort is per partition (after partitioning on that key),
    which avoids a global range shuffle when each key is written separately.
    """
    order = [F.col(k).asc_nulls_last() if a else F.col(k).desc_nulls_last() for k, a in zip(keys, ascending)]
    order += [F.col(t).asc() for t in tie_breakers]
    if within:
        return df.repartition(within).sortWithinPartitions(F.col(within), *order)
    return df.orderBy(*order)


def append_pages(*pages: DataFrame) -> DataFrame:
    """Append result pages in order, keeping duplicates (rows of a repeated page count twice)."""
    out = pages[0]
    for p in pages[1:]:
        out = out.unionByName(p)
    return out


def is_placeholder_needed(df: DataFrame) -> bool:
    """True when a sheet would be empty and should hold only the 'No Data Available' heading."""
    return df.isEmpty()


def or_placeholder(df: DataFrame) -> DataFrame:
    """The sheet, or a one-heading empty sheet when there are no rows."""
    if df.isEmpty():
        return df.sparkSession.createDataFrame([], f"`{NO_DATA_HEADING}` string")
    return df
