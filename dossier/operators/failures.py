"""Failure isolation: one bad file or recipient is reported and skipped as a
whole while the rest continue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def isolate_failures(df: DataFrame, key: str, error_col: str = "_error") -> tuple[DataFrame, DataFrame]:
    """Split rows into those of keys without any error and a status table per key.

    The status table has one row per key: ``status`` 'ok' or 'failed', the
    first error text (binary order) and the row count. Errors are rolled up by
    a plain aggregate, and good rows are the anti-join of the failed keys.
    """
    status = df.groupBy(key).agg(F.min(error_col).alias("error"), F.count(F.lit(1)).alias("rows"))
    status = status.select(key, F.when(F.col("error").isNull(), "ok").otherwise("failed").alias("status"),
                           "error", "rows")
    failed = status.filter(F.col("status") == "failed").select(key)
    good = df.join(failed, key, "left_anti").drop(error_col)
    return good, status
