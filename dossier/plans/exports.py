"""Checks on the long exports before the reports run: pivot keys that repeat
a measure, amounts that will not parse, and fitted column widths."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions.common import fail, to_pydate
from dossier.functions.numbers import is_amount_text
from dossier.operators.position import join_null_safe
from dossier.plans.calendar import fiscal_friday_gates, month_close_gate_days
from dossier.plans.ledger import strip_trailers
from dossier.session import scratch_path
from dossier.sinks.archive import FileArchive
from dossier.sources.records import file_name, scan_records
from dossier.tables import read_table

RECON_POSITION = ("source_file", "row_no")
LEDGER_POSITION = ("source_file", "row_no", "index")
ARCHIVE_AS_OF = "2025-12-05"
VALUE_COLUMNS = ("measure_names", "measure_values")


def archive_schedule(recon: DataFrame, ledger: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per export file, the gated report days that read it; after the last one the file can be archived.

    Each export shrinks to its distinct files and periods before it meets the calendar.
    """
    def runs(export: DataFrame, label: str, periods: DataFrame, gates: DataFrame) -> DataFrame:
        days = periods.distinct().join(F.broadcast(gates), "period").select("source_file", "run_day")
        per_file = days.groupBy("source_file").agg(F.count_distinct("run_day").alias("runs"),
                                                   F.max("run_day").alias("archive_on"))
        return (export.select("source_file").distinct().join(per_file, "source_file", "left")
                .select(F.lit(label).alias("export"), "source_file",
                        F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"), "archive_on"))

    months = month_close_gate_days(calendar).withColumnRenamed("month_id", "period")
    years = fiscal_friday_gates(calendar).select("run_day", F.col("fiscal_year").cast("string").alias("period"))
    return runs(recon, "recon", recon.select("source_file", F.col("period_name").alias("period")), months).unionByName(
        runs(ledger, "ledger", strip_trailers(ledger).select("source_file", F.col("fiscal_year").alias("period")), years))


def export_archive_schedule_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each reconciliation and ledger export file can be archived."""
    return archive_schedule(*[read_table(spark, base_dir, t) for t in ("recon_export", "ledger_export", "fiscal_calendar")])


def archive_exports(recon: DataFrame, ledger: DataFrame, calendar: DataFrame, as_of, path: str) -> dict[str, FileArchive]:
    """Archive, below ``path``, the export files that no report after ``as_of`` reads; running it again changes nothing."""
    schedule = archive_schedule(recon, ledger, calendar).filter(F.col("archive_on") <= F.lit(to_pydate(as_of)))
    archives = {}
    for label, table in (("recon", recon), ("ledger", ledger)):
        archives[label] = FileArchive(table, f"{path}/{label}")
        archives[label].move(schedule.filter(F.col("export") == label).select("source_file"))
    return archives


def export_archive_job(spark: SparkSession, base_dir: str, as_of=ARCHIVE_AS_OF, path: str | None = None) -> DataFrame:
    """Where every export file is after the archive run of ``as_of``, with its rows as read back from there."""
    tables = [read_table(spark, base_dir, t) for t in ("recon_export", "ledger_export", "fiscal_calendar")]
    places = []
    for label, archive in archive_exports(*tables, as_of, path or scratch_path(spark, "export-archive")).items():
        for place, rows in (("archive", archive.archived()), ("live", archive.live())):
            places.append(rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(label).alias("export"), "source_file", F.lit(place).alias("place"), "rows"))
    return reduce(DataFrame.unionByName, places)


def downloaded_export(spark: SparkSession, folder: str, columns: list[str], label: str) -> DataFrame:
    """Read one export's CSV files: every record below the heading, with its place in its file.

    ``cells`` holds the fields in the order of ``columns``, as text. A heading
    that names other columns, or a record with too few or too many fields, stops
    the job, so no value ever ends up in the wrong column.
    """
    heading = F.col("record_no") == 1
    checked = (F.when(heading & (F.col("cells") != F.array(*[F.lit(c) for c in columns])),
                      fail(f"unexpected columns in the {label} export", F.col("path")).cast("array<string>"))
               .when(F.size("cells") != len(columns), fail(
                   f"a record of the {label} export has too few or too many fields",
                   F.concat_ws(", record ", "path", F.col("record_no") - 1)).cast("array<string>"))
               .otherwise(F.col("cells")))
    # The check has to see the headings too, so they are dropped after it.
    records = scan_records(spark, folder).withColumn("cells", checked).filter(~heading | (F.size("cells") < 0))
    return records.select(F.lit(label).alias("export"), file_name("path").alias("source_file"),
                          (F.col("record_no") - 1).alias("row_no"), "cells")


def pivot_conflicts(export: DataFrame, label: str, position=RECON_POSITION) -> DataFrame:
    """Rows whose pivot key and measure name occur more than once (NULLs equal).

    Copies are first counted by a 64-bit hash of the key, so the shuffle over
    the whole export moves 8 bytes per row instead of every key column. Only
    rows whose hash repeats are counted again on their real key (hash
    collisions can only add suspects, which the exact count removes), and
    that exact step runs on the suspects alone. Their hashes are stored first:
    only then is it known that they are few, so that they can be sent to the
    rows instead of shuffling every row to them.
    """
    keys = [c for c in export.columns if c not in position and c != "measure_values"]
    hashed = export.withColumn("_h", F.xxhash64(*keys))
    path = scratch_path(export.sparkSession, "repeated-keys")
    hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_h").write.parquet(path)
    suspects = export.sparkSession.read.parquet(path)
    candidates = hashed.join(suspects, "_h", "left_semi")
    counted = candidates.groupBy("_h", *keys).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    hits = join_null_safe(candidates, counted, ["_h", *keys], "inner")
    return hits.select(F.lit(label).alias("export"), "source_file", "row_no", "measure_names", "copies")


def amount_problems(export: DataFrame, label: str) -> DataFrame:
    """Rows whose measure value is not a plain decimal once commas are removed."""
    bad = export.filter(F.col("measure_values").isNotNull() & ~is_amount_text("measure_values"))
    return bad.select(F.lit(label).alias("export"), "source_file", "row_no", "measure_names",
                      F.col("measure_values").alias("value"))


def column_widths(export: DataFrame, pad: int = 2, by: str = "source_file", skip=RECON_POSITION) -> DataFrame:
    """Per file and column, the longest value or heading in characters, plus ``pad``."""
    cols = [c for c in export.columns if c not in skip]
    longest = export.groupBy(by).agg(*[F.max(F.char_length(F.col(c))).alias(c) for c in cols])
    long_form = longest.unpivot([by], cols, "column_name", "_longest")
    width = F.greatest(F.coalesce(F.col("_longest"), F.lit(0)), F.char_length("column_name")) + pad
    return long_form.select(by, "column_name", width.cast("int").alias("width"))


# ------------------------------------------------------ jobs over the tables

def export_pivot_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that would make the reconciliation or ledger pivot fail."""
    recon = read_table(spark, base_dir, "recon_export")
    ledger = strip_trailers(read_table(spark, base_dir, "ledger_export"))
    return pivot_conflicts(recon, "recon", RECON_POSITION).unionByName(
        pivot_conflicts(ledger, "ledger", LEDGER_POSITION))


def export_amount_validation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export amounts the reports could not type."""
    return amount_problems(read_table(spark, base_dir, "recon_export"), "recon").unionByName(
        amount_problems(read_table(spark, base_dir, "ledger_export"), "ledger"))


def export_column_widths_job(spark: SparkSession, base_dir: str, pad: int = 2) -> DataFrame:
    """Fitted column widths per reconciliation export file."""
    return column_widths(read_table(spark, base_dir, "recon_export"), pad)


# ------------------------------------------------------ reference SQL (DuckDB)

EXPORT_AMOUNT_VALIDATION_SQL = r"""
SELECT 'recon' AS export, source_file, row_no, measure_names, measure_values AS value FROM recon_export
WHERE measure_values IS NOT NULL AND NOT regexp_full_match(replace(measure_values, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
UNION ALL
SELECT 'ledger', source_file, row_no, measure_names, measure_values FROM ledger_export
WHERE measure_values IS NOT NULL AND NOT regexp_full_match(replace(measure_values, ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
"""


def ledger_column_widths_job(spark: SparkSession, base_dir: str, pad: int = 2) -> DataFrame:
    """Fitted column widths per ledger export file (trailer rows included, as the file holds them)."""
    return column_widths(read_table(spark, base_dir, "ledger_export"), pad, skip=LEDGER_POSITION)


def _widths_sql(table: str, skip: str) -> str:
    return f"""
WITH u AS (UNPIVOT (SELECT source_file, coalesce(COLUMNS(* EXCLUDE (source_file, {skip})), '') FROM {table})
           ON COLUMNS(* EXCLUDE (source_file)) INTO NAME column_name VALUE v)
SELECT source_file, column_name, CAST(greatest(max(length(v)), max(length(column_name))) + 2 AS INTEGER) AS width
FROM u GROUP BY source_file, column_name
"""


EXPORT_COLUMN_WIDTHS_SQL = _widths_sql("recon_export", "row_no")
LEDGER_COLUMN_WIDTHS_SQL = _widths_sql("ledger_export", 'row_no, "index"')

EXPORT_ARCHIVE_SCHEDULE_SQL = """
WITH m AS (SELECT run_day, min(month_id) AS period
           FROM (SELECT month_close_day + 1 AS run_day, month_id FROM fiscal_calendar WHERE load_month_flag = 'Y')
           WHERE run_day IN (SELECT cal_day FROM fiscal_calendar) GROUP BY run_day),
y AS (SELECT cal_day AS run_day, CAST(fiscal_year AS VARCHAR) AS period FROM fiscal_calendar
      WHERE day_name = 'Friday' AND fiscal_week_of_month = 1),
l AS (SELECT source_file, fiscal_year FROM ledger_export
      QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY row_no DESC) > 3),
r AS (SELECT 'recon' AS export, source_file, run_day FROM recon_export JOIN m ON period = period_name
      UNION SELECT 'ledger', source_file, run_day FROM l JOIN y ON period = fiscal_year),
f AS (SELECT 'recon' AS export, source_file FROM recon_export UNION SELECT 'ledger', source_file FROM ledger_export)
SELECT export, source_file, count(run_day) AS runs, max(run_day) AS archive_on
FROM f LEFT JOIN r USING (export, source_file) GROUP BY ALL
"""
