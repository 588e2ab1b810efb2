"""A folder of workbook files converted to CSV as they land, each file once.

Every micro-batch decodes its new workbooks on the executors and stores their
rows, writes one CSV file per workbook, and records each workbook's outcome
last. A batch that breaks off has no outcomes yet: the restarted job runs it
again into new folders, and readers follow the latest recorded attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions.text import scrub_controls
from dossier.plans.landing import header_rows
from dossier.sinks.csv import write_csv_lines
from dossier.sources.files import any_case, decode_workbooks, empty_files, workbook_files
from dossier.sources.records import file_name, scan_records
from dossier.streaming.common import run_batches
from dossier.streaming.landing import STATUS_SCHEMA, _attempt, _init_table, _read, _write

FILES = "path string, modificationTime timestamp, length long, content binary"
EMPTY_FILES = -1    # the number under which zero-byte files are recorded; no batch holds them


def workbook_stream(spark: SparkSession, folder: str, ext: str = ".xlsx", max_files: int | None = None) -> DataFrame:
    """The workbooks of a folder as binary files, new ones as they land. Files should be moved in whole."""
    reader = spark.readStream.format("binaryFile").schema(FILES).option("pathGlobFilter", any_case(ext))
    return (reader.option("maxFilesPerTrigger", str(max_files)) if max_files else reader).load(folder)


def csv_lines(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Lines of the workbooks that can be converted: from the header row down, control characters scrubbed."""
    failed = rows.filter("error is not null").select("file_name").distinct()
    good = lookup.filter("status != 'bad entry'").join(failed, "file_name", "left_anti").select("file_name", "header_row")
    return (rows.join(good, "file_name").filter("row_no >= header_row")
            .select(F.concat("file_name", F.lit(".csv")).alias("csv_file"), (F.col("row_no") - F.col("header_row") + 1)
                    .alias("line_no"), F.transform("cells", scrub_controls).alias("cells")))


def outcomes(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per workbook: converted, or failed with the reason, its CSV file and how many lines that has."""
    read = (rows.join(lookup.select("file_name", "header_row"), "file_name").groupBy("file_name")
            .agg(F.min("error").alias("broken"), F.count("row_no").alias("rows"),
                 F.count_if(F.col("row_no") >= F.col("header_row")).alias("lines")))
    error = (F.when(F.col("status") == "bad entry", "bad format entry").when(F.col("broken").isNotNull(), F.col("broken"))
             .when(F.coalesce("rows", F.lit(0)) == 0, "unreadable workbook"))
    found = lookup.join(read, "file_name", "left").withColumn("error", error)
    ok = F.col("error").isNull()
    return found.select("file_name", F.when(ok, "converted").otherwise("failed").alias("status"), "error",
                        F.when(ok, F.concat("file_name", F.lit(".csv"))).alias("csv_file"),
                        F.when(ok, F.col("lines")).otherwise(0).cast("bigint").alias("lines"))


def convert_folder(spark: SparkSession, folder: str, formats: DataFrame, work: str, max_files: int | None = None) -> None:
    """Convert the workbooks that have landed in ``folder`` since the last run; ``work`` keeps all state and output."""
    status_dir = f"{work}/status"
    _init_table(spark, status_dir, STATUS_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        attempt = _attempt()
        place = f"batch_id={batch_id}/attempt={attempt}"
        files = workbook_files(batch)
        decode_workbooks(files).write.parquet(f"{work}/rows/{place}")
        rows = spark.read.parquet(f"{work}/rows/{place}")
        lookup = header_rows(files.select("file_name"), formats)
        write_csv_lines(csv_lines(rows, lookup), f"{work}/csv/{place}")
        _write(outcomes(rows, lookup), status_dir, batch_id, attempt)

    run_batches(workbook_stream(spark, folder, max_files=max_files), handle, f"{work}/checkpoint")
    empty = spark.createDataFrame([(name,) for name in empty_files(spark, folder)], "file_name string")
    _write(empty.selectExpr("file_name", "'failed' status", "'unreadable workbook' error", "string(null) csv_file",
                            "0L lines"), status_dir, EMPTY_FILES, _attempt())


def folder_status(spark: SparkSession, work: str) -> DataFrame:
    """The outcome of every workbook that has landed so far."""
    return _read(spark, f"{work}/status", STATUS_SCHEMA).select("file_name", "status", "error", "csv_file", "lines")


def converted_records(spark: SparkSession, work: str) -> DataFrame:
    """``(file_name, line_no, cells)``: all records of the CSV files that hold any text, read back from them."""
    done = (_read(spark, f"{work}/status", STATUS_SCHEMA).filter("status = 'converted'")
            .select("file_name", "csv_file", "batch_id", "attempt"))
    if done.isEmpty():
        return spark.createDataFrame([], "file_name string, line_no bigint, cells array<string>")
    number = r"/batch_id=([0-9]+)/attempt=([0-9]+)/"
    last = F.array_max(F.transform("cells", lambda c, i: F.when(c.isNotNull(), i + 1)))
    records = scan_records(spark, f"{work}/csv").select(
        file_name("path").alias("csv_file"), F.regexp_extract("path", number, 1).cast("bigint").alias("batch_id"),
        F.regexp_extract("path", number, 2).cast("bigint").alias("attempt"), F.col("record_no").alias("line_no"),
        F.slice("cells", F.lit(1), last).alias("cells")).filter("cells is not null")
    return records.join(done, ["csv_file", "batch_id", "attempt"]).select("file_name", "line_no", "cells")
