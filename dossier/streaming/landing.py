"""Landing conversions run as files arrive, each file converted once across
runs and restarts.

Landed rows stream in (a file's rows arrive together). Each micro-batch is
converted with the batch jobs, minus files already recorded as converted.
Its lines and status rows are appended with the batch id and an attempt
stamp; a replayed batch appends a new attempt and readers keep only the
latest attempt of each batch, so retries never duplicate output and nothing
is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions.text import replace_extension
from dossier.plans.landing import INBOUND, csv_lines, file_status, header_rows
from dossier.plans.treasury import TREASURY, cash_flow_lines
from dossier.session import scratch_path
from dossier.sources.landing import list_landing
from dossier.streaming.common import run_batches, table_stream
from dossier.tables import read_table

STATUS_SCHEMA = ("file_name string, status string, error string, csv_file string, lines bigint, "
                 "batch_id long, attempt long")
LINES_SCHEMA = "csv_file string, line_no bigint, cells array<string>, batch_id long, attempt long"
ARCHIVE_SCHEMA = "file_name string, source string, target string, batch_id long, attempt long"


def latest_attempts(df: DataFrame) -> DataFrame:
    """Rows of the latest attempt of each batch (each attempt's write is atomic)."""
    last = df.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return df.join(last, ["batch_id", "attempt"], "left_semi")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return latest_attempts(spark.read.schema(schema).parquet(path))


def _converted_before(spark: SparkSession, status_dir: str, batch_id: int) -> DataFrame:
    done = _read(spark, status_dir, STATUS_SCHEMA)
    return done.filter((F.col("batch_id") < batch_id) & (F.col("status") == "converted")).select("file_name")


def _init_table(spark: SparkSession, path: str, schema: str) -> None:
    spark.createDataFrame([], schema).write.mode("append").parquet(path)


def _write(df: DataFrame, path: str, batch_id: int, attempt: int) -> None:
    df.select("*", F.lit(batch_id).cast("long").alias("batch_id"), F.lit(attempt).cast("long").alias("attempt")) \
        .write.mode("append").parquet(path)


def _attempt() -> int:
    import time

    return time.time_ns()


def incremental_landing(spark: SparkSession, rows: DataFrame, formats: DataFrame, work: str,
                        checkpoint: str, folder: str = INBOUND) -> DataFrame:
    """Convert workbooks of ``folder`` as their rows arrive; returns the CSV lines so far."""
    lines_dir, status_dir = f"{work}/lines", f"{work}/status"
    _init_table(spark, status_dir, STATUS_SCHEMA)
    _init_table(spark, lines_dir, LINES_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = _attempt()
        fresh = batch.join(_converted_before(spark, status_dir, batch_id), "file_name", "left_anti")
        lookup = header_rows(list_landing(fresh, folder, ".xlsx"), formats)
        _write(csv_lines(fresh, lookup, folder), lines_dir, batch_id, attempt)
        _write(file_status(fresh, lookup, folder), status_dir, batch_id, attempt)

    run_batches(rows, handle, checkpoint)
    return _read(spark, lines_dir, LINES_SCHEMA).select("csv_file", "line_no", "cells")


def incremental_cash_flow(spark: SparkSession, rows: DataFrame, work: str, checkpoint: str,
                          folder: str = TREASURY, archive: str = f"{TREASURY}/archive") -> DataFrame:
    """Convert treasury workbooks as they arrive and plan their archive moves; returns the lines so far."""
    lines_dir, status_dir, archive_dir = f"{work}/lines", f"{work}/status", f"{work}/archive"
    _init_table(spark, status_dir, STATUS_SCHEMA)
    _init_table(spark, lines_dir, LINES_SCHEMA)
    _init_table(spark, archive_dir, ARCHIVE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = _attempt()
        fresh = batch.join(_converted_before(spark, status_dir, batch_id), "file_name", "left_anti")
        listed = list_landing(fresh, folder, ".xlsx").select("file_name")
        _write(cash_flow_lines(fresh, folder), lines_dir, batch_id, attempt)
        written = spark.read.schema(LINES_SCHEMA).parquet(lines_dir).filter(
            (F.col("batch_id") == batch_id) & (F.col("attempt") == attempt)).select("csv_file").distinct()
        named = listed.withColumn("csv_file", replace_extension(F.col("file_name"), ".csv"))
        outcome = named.join(written.withColumn("_ok", F.lit(True)), "csv_file", "left")
        ok = F.col("_ok").isNotNull()
        status = outcome.select("file_name", F.when(ok, "converted").otherwise("failed").alias("status"),
                                F.when(~ok, "not convertible").alias("error"),
                                F.when(ok, F.col("csv_file")).alias("csv_file"), F.lit(None).cast("bigint").alias("lines"))
        _write(status, status_dir, batch_id, attempt)
        moves = outcome.filter(ok).select("file_name", F.concat(F.lit(folder + "/"), "file_name").alias("source"),
                                          F.concat(F.lit(archive + "/"), "file_name").alias("target"))
        _write(moves, archive_dir, batch_id, attempt)

    run_batches(rows, handle, checkpoint)
    return _read(spark, lines_dir, LINES_SCHEMA).select("csv_file", "line_no", "cells")


def landing_ingest_incremental_job(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the landed rows through the workbook conversion into a fresh folder."""
    work = work_dir or scratch_path(spark, "landing-ingest")
    rows = table_stream(spark, base_dir, "landed_rows")
    return incremental_landing(spark, rows, read_table(spark, base_dir, "file_formats"), work, f"{work}/checkpoint")


def cash_flow_incremental_ingest_job(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the landed rows through the cash-flow conversion into a fresh folder."""
    work = work_dir or scratch_path(spark, "cash-flow-ingest")
    rows = table_stream(spark, base_dir, "landed_rows")
    return incremental_cash_flow(spark, rows, work, f"{work}/checkpoint")
