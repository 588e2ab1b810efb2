"""Publishing a report by window: a new run replaces what was published
under its window start, even when it is empty; other windows stay.

Publishing never deletes. Every attempt at a run appends its rows under a name
of its own and then records itself in a runs table. Readers see, per window
start, only the last recorded attempt of the latest run, so a repeated or
broken-off run shows no row twice and an empty one shows no rows. Older runs
remain for audit.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_window(df: DataFrame, out_dir: str, from_date: _dt.date, run_id: str, key: str = "from_date") -> None:
    """Append a run's rows for window ``from_date`` and record the run (row count included).

    ``run_id`` must sort in run order (for example the run's timestamp).
    """
    spark = df.sparkSession
    schema = f"{key} date, run_id string, number long, attempt string, data_rows long"
    spark.createDataFrame([], schema).write.mode("append").parquet(f"{out_dir}/runs")  # so that it can be read
    same = (F.col(key) == F.lit(from_date)) & (F.col("run_id") == run_id)
    number, attempt = spark.read.schema(schema).parquet(f"{out_dir}/runs").filter(same).count() + 1, uuid.uuid4().hex
    rows = df.drop(key).select(F.lit(from_date).alias(key), F.lit(attempt).alias("attempt"), "*")
    rows.write.mode("append").partitionBy(key).parquet(f"{out_dir}/rows")
    written = spark.read.parquet(f"{out_dir}/rows").filter((F.col(key) == F.lit(from_date))
                                                           & (F.col("attempt") == attempt)).count()
    spark.createDataFrame([(from_date, run_id, number, attempt, written)], schema) \
        .write.mode("append").parquet(f"{out_dir}/runs")


def read_published(spark: SparkSession, out_dir: str, key: str = "from_date") -> DataFrame:
    """The published rows: per window start, those of its latest run's last recorded attempt."""
    latest = (spark.read.parquet(f"{out_dir}/runs").groupBy(key)
              .agg(F.max(F.struct("run_id", "number", "attempt"))["attempt"].alias("attempt")))
    rows = spark.read.parquet(f"{out_dir}/rows").withColumn(key, F.col(key).cast("date"))
    return rows.join(F.broadcast(latest), [key, "attempt"], "left_semi").drop("attempt")
