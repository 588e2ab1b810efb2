"""Landing-folder ingest: list waiting workbooks, find each one's header row
from the file-format control list, convert rows from the header down to CSV
lines, report per-file outcomes, reconcile the processed-files ledger and plan
the archive moves.

Workbook rows arrive already decoded in the landed-rows table (one row per
sheet row, ``cells`` as text). A sheet holds at most 1,048,576 rows, so a
per-file window is bounded by that limit however large the folder grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions.text import file_key, replace_extension, scrub_controls
from dossier.operators.html import html_list
from dossier.operators.position import number_by_position
from dossier.sources.landing import files_in, list_landing, processed_names
from dossier.tables import read_table

INBOUND = "planning/inbound"
ARCHIVE = "planning/inbound/archive"
SUMMARY_HEADER = "Following Files have been Processed and Archived Successfully: "
SUMMARY_EMPTY = "No Files have been Processed or Archived."


def header_rows(files: DataFrame, formats: DataFrame) -> DataFrame:
    """Each listed workbook's header row from the format list (key match ignoring case).

    The entry with the smallest ``line_no`` wins; its header row must be ASCII
    digits with a value of at least 1, otherwise the entry is bad. Without an
    entry the header is row 1. The format list is a small control table.
    """
    entries = (formats.groupBy(F.lower("file_key").alias("_key"))
               .agg(F.min_by(F.struct("line_no", "header_row"), "line_no").alias("_e")))
    keyed = files.select("file_name", file_key(F.col("file_name")).alias("file_key"))
    joined = keyed.join(F.broadcast(entries), F.lower(keyed["file_key"]) == entries["_key"], "left")
    raw = F.col("_e.header_row")
    valid = raw.rlike(r"^[0-9]+\z") & (raw.try_cast("int") >= 1)
    header = F.when(F.col("_e").isNull(), F.lit(1)).when(valid, raw.try_cast("int"))
    status = (F.when(F.col("_e").isNull(), "default").when(valid, "matched").otherwise("bad entry"))
    return joined.select("file_name", "file_key", F.col("_e.line_no").alias("matched_line"),
                         header.cast("int").alias("header_row"), status.alias("status"))


def csv_lines(landed: DataFrame, lookup: DataFrame, folder: str = INBOUND) -> DataFrame:
    """CSV lines of every convertible workbook: rows from the header down, control characters scrubbed."""
    good = lookup.filter(F.col("status") != "bad entry").select("file_name", "header_row")
    rows = files_in(landed, folder).filter(F.col("row_no").isNotNull()).select("file_name", "row_no", "cells")
    # One lookup row per file: it grows with the folder, so adaptive execution
    # picks the join from its measured size (no broadcast hint).
    kept = (rows.join(good, "file_name", "inner")
            .filter(F.col("row_no") >= F.col("header_row")).select("file_name", "row_no", "cells"))
    # Distributed numbering: a file's rows may spread over many tasks.
    numbered = number_by_position(kept, "file_name", "row_no", "line_no")
    return numbered.select(replace_extension(F.col("file_name"), ".csv").alias("csv_file"),
                           F.col("line_no").cast("bigint").alias("line_no"),
                           F.transform("cells", lambda c: scrub_controls(c)).alias("cells"))


def file_status(landed: DataFrame, lookup: DataFrame, folder: str = INBOUND) -> DataFrame:
    """Per workbook: converted, or failed with the reason, and its CSV line count.

    Lines are counted from the row positions, so no line is numbered or built.
    """
    rows = files_in(landed, folder).select("file_name", "row_no")
    counts = (rows.join(lookup.select("file_name", "header_row"), "file_name").groupBy("file_name")
              .agg(F.count("row_no").alias("_rows"), F.count_if(F.col("row_no") >= F.col("header_row")).alias("_lines")))
    error = (F.when(F.col("status") == "bad entry", "bad format entry")
             .when(F.coalesce("_rows", F.lit(0)) == 0, "unreadable workbook"))
    joined = lookup.join(counts, "file_name", "left").withColumn("error", error)
    ok = F.col("error").isNull()
    return joined.select("file_name", F.when(ok, "converted").otherwise("failed").alias("status"), "error",
                         F.when(ok, replace_extension(F.col("file_name"), ".csv")).alias("csv_file"),
                         F.when(ok, F.col("_lines")).otherwise(F.lit(0)).cast("bigint").alias("lines"))


def processed_files(log: DataFrame, landed: DataFrame, folder: str = INBOUND) -> DataFrame:
    """Ledger entries whose CSV is still landed (exact name), in ledger order with repeats."""
    csvs = list_landing(landed, folder, ".csv").select(F.col("file_name").alias("name"))
    return processed_names(log).join(csvs, "name", "left_semi").select("line_no", "name")


def archive_plan(log: DataFrame, landed: DataFrame, folder: str = INBOUND, archive: str = ARCHIVE) -> DataFrame:
    """Two planned moves per processed CSV (the CSV and its sibling workbook) with their status.

    'missing' when the file is not landed, 'duplicate' when a smaller ledger
    line already planned the same source, else 'move'. The first planner of a
    source comes from an aggregate, so repeated names never meet in one task.
    """
    done = processed_files(log, landed, folder)
    planned = done.select("line_no", F.explode(F.array(
        F.struct(F.lit("csv").alias("kind"), F.col("name").alias("file")),
        F.struct(F.lit("workbook").alias("kind"), F.replace(F.col("name"), F.lit(".csv"), F.lit(".xlsx"))
                 .alias("file")))).alias("_m")).select("line_no", "_m.kind", "_m.file")
    present = files_in(landed, folder).select(F.col("file_name").alias("file")).distinct() \
        .withColumn("_landed", F.lit(True))
    first = planned.groupBy("file").agg(F.min("line_no").alias("_first"))
    joined = planned.join(present, "file", "left").join(first, "file", "inner")
    status = (F.when(F.col("_landed").isNull(), "missing")
              .when(F.col("line_no") > F.col("_first"), "duplicate").otherwise("move"))
    return joined.select("line_no", "kind", F.concat(F.lit(folder + "/"), "file").alias("source"),
                         F.concat(F.lit(archive + "/"), "file").alias("target"), status.alias("status"))


def run_summary(status: DataFrame, done: DataFrame) -> DataFrame:
    """One row: files found, CSVs generated, archived names in ledger order and the mail text.

    Both inputs are folded into one global aggregate; the archived list is the
    mail body and holds one entry per processed ledger line.
    """
    rows = status.select(F.lit(1).alias("_found"), (F.col("status") == "converted").cast("int").alias("_conv"),
                         F.lit(None).cast("bigint").alias("line_no"), F.lit(None).cast("string").alias("name"))
    rows = rows.unionByName(done.select(F.lit(0).alias("_found"), F.lit(0).alias("_conv"), "line_no", "name"))
    archived = F.transform(F.array_sort(F.collect_list(F.when(F.col("line_no").isNotNull(),
                                                              F.struct("line_no", "name")))), lambda s: s["name"])
    agg = rows.agg(F.sum("_found").cast("bigint").alias("files_found"),
                   F.sum("_conv").cast("bigint").alias("csv_generated"), archived.alias("archived"))
    message = F.when(F.size("archived") > 0,
                     F.concat(F.lit(SUMMARY_HEADER + "\n"), F.array_join("archived", "\n"))).otherwise(SUMMARY_EMPTY)
    return agg.select(F.coalesce("files_found", F.lit(0)).cast("bigint").alias("files_found"),
                      F.coalesce("csv_generated", F.lit(0)).cast("bigint").alias("csv_generated"),
                      "archived", message.alias("message"))


def folder_file_lists(landed: DataFrame) -> DataFrame:
    """Per folder, its distinct file names as a numbered HTML list."""
    files = landed.filter(~F.col("is_dir")).select("folder", "file_name")
    return html_list(files, ["folder"], "file_name", ordered=True, distinct=True)


# ------------------------------------------------------ jobs over the tables

def _landed(spark, base_dir):
    return read_table(spark, base_dir, "landed_rows")


def _lookup(spark, base_dir):
    landed = _landed(spark, base_dir)
    files = list_landing(landed, INBOUND, ".xlsx")
    return landed, header_rows(files, read_table(spark, base_dir, "file_formats"))


def landing_listing_job(spark: SparkSession, base_dir: str, folder: str = INBOUND, ext: str = ".xlsx") -> DataFrame:
    """Workbooks waiting in a landing folder."""
    return list_landing(_landed(spark, base_dir), folder, ext)


def header_row_lookup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each waiting workbook's header row."""
    return _lookup(spark, base_dir)[1]


def landed_csv_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV lines of every convertible workbook."""
    landed, lookup = _lookup(spark, base_dir)
    return csv_lines(landed, lookup)


def ingest_file_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-workbook outcome of a conversion run."""
    landed, lookup = _lookup(spark, base_dir)
    return file_status(landed, lookup)


def processed_names_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The processed-files ledger, quotes removed."""
    return processed_names(read_table(spark, base_dir, "processed_log"))


def processed_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger entries whose CSV is still landed."""
    return processed_files(read_table(spark, base_dir, "processed_log"), _landed(spark, base_dir))


def archive_plan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Planned archive moves with their status."""
    return archive_plan(read_table(spark, base_dir, "processed_log"), _landed(spark, base_dir))


def ingest_run_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-row summary and mail text of a landing run."""
    landed, lookup = _lookup(spark, base_dir)
    status = file_status(landed, lookup)
    return run_summary(status, processed_files(read_table(spark, base_dir, "processed_log"), landed))


def landing_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A landing conversion run; returns the per-file outcomes."""
    return ingest_file_status_job(spark, base_dir)


def landing_archive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A landing archive run; returns the planned moves."""
    return archive_plan_job(spark, base_dir)


def processed_file_lists_html_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landing folder's file names as an HTML list."""
    return folder_file_lists(_landed(spark, base_dir))


# ------------------------------------------------------ reference SQL (DuckDB)

LANDING_LISTING_SQL = """
SELECT folder, file_name, max(file_size) AS file_size, max(modified_at) AS modified_at FROM landed_rows
WHERE folder = '{folder}' AND NOT is_dir AND lower(file_name) LIKE '%{ext}' AND NOT starts_with(file_name, '~$')
GROUP BY folder, file_name
"""

HEADER_ROW_LOOKUP_SQL = """
WITH f AS (SELECT DISTINCT file_name FROM landed_rows WHERE folder = 'planning/inbound' AND NOT is_dir
           AND lower(file_name) LIKE '%.xlsx' AND NOT starts_with(file_name, '~$')),
k AS (SELECT file_name, array_to_string(string_split(split_part(file_name, '.', 1), '_')[1:4], '_') AS file_key FROM f),
e AS (SELECT lower(file_key) AS lk, arg_min(line_no, line_no) AS line_no, arg_min(header_row, line_no) AS header_row
      FROM file_formats GROUP BY 1)
SELECT k.file_name, k.file_key, e.line_no AS matched_line,
       CAST(CASE WHEN e.lk IS NULL THEN 1
            WHEN regexp_full_match(e.header_row, '[0-9]+') AND TRY_CAST(e.header_row AS INTEGER) >= 1
            THEN CAST(e.header_row AS INTEGER) END AS INTEGER) AS header_row,
       CASE WHEN e.lk IS NULL THEN 'default'
            WHEN regexp_full_match(e.header_row, '[0-9]+') AND TRY_CAST(e.header_row AS INTEGER) >= 1 THEN 'matched'
            ELSE 'bad entry' END AS status
FROM k LEFT JOIN e ON lower(k.file_key) = e.lk
"""

PROCESSED_NAMES_SQL = """SELECT line_no, replace(line, '"', '') AS name FROM processed_log"""

PROCESSED_FILES_SQL = """
SELECT line_no, replace(line, '"', '') AS name FROM processed_log
WHERE replace(line, '"', '') IN (SELECT file_name FROM landed_rows WHERE folder = 'planning/inbound' AND NOT is_dir
                                 AND lower(file_name) LIKE '%.csv' AND NOT starts_with(file_name, '~$'))
"""

ARCHIVE_PLAN_SQL = f"""
WITH p AS ({PROCESSED_FILES_SQL}),
m AS (SELECT line_no, 'csv' AS kind, name AS file FROM p
      UNION ALL SELECT line_no, 'workbook', replace(name, '.csv', '.xlsx') FROM p),
l AS (SELECT DISTINCT file_name FROM landed_rows WHERE folder = 'planning/inbound' AND NOT is_dir)
SELECT line_no, kind, 'planning/inbound/' || file AS source, 'planning/inbound/archive/' || file AS target,
       CASE WHEN file NOT IN (SELECT file_name FROM l) THEN 'missing'
            WHEN line_no > min(line_no) OVER (PARTITION BY file) THEN 'duplicate' ELSE 'move' END AS status
FROM m
"""

PROCESSED_FILE_LISTS_HTML_SQL = """
WITH f AS (SELECT DISTINCT folder, file_name FROM landed_rows WHERE NOT is_dir)
SELECT folder, count(*) AS files,
       '<ol>' || string_agg('<li>' || replace(replace(replace(replace(file_name, '&', '&amp;'), '<', '&lt;'),
                                              '>', '&gt;'), '"', '&quot;') || '</li>', '' ORDER BY file_name)
       || '</ol>' AS html
FROM f GROUP BY folder
"""
