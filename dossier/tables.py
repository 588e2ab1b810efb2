"""Loading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def table_schema(spark: SparkSession, base_dir: str, name: str):
    """The schema of a stored table, for streaming reads that need one up front."""
    return read_table(spark, base_dir, name).schema
