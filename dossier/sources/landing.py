"""Landing folders as a table of landed rows: listing waiting workbooks,
finding finished report files, and reading the processed-files ledger.

The landed-rows table holds one row per workbook row (plus one row for each
file without rows and each sub-folder), so listings are aggregates over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTBOX = "reports/outbox"


def files_in(landed: DataFrame, folder: str) -> DataFrame:
    """Non-folder entries directly in ``folder`` (no sub-folders)."""
    return landed.filter((F.col("folder") == folder) & ~F.col("is_dir"))


def is_listed_name(name: Column, ext: str) -> Column:
    """The extension matches in any case and the name is not an editor lock file (``~$``)."""
    return F.lower(name).endswith(ext.lower()) & ~name.startswith("~$")


def list_landing(landed: DataFrame, folder: str = "planning/inbound", ext: str = ".xlsx") -> DataFrame:
    """One row per waiting file: ``(folder, file_name, file_size, modified_at)``; zero-byte files count."""
    files = files_in(landed, folder).filter(is_listed_name(F.col("file_name"), ext))
    return files.groupBy("folder", "file_name").agg(F.max("file_size").alias("file_size"),
                                                     F.max("modified_at").alias("modified_at"))


def outbox_files(landed: DataFrame, folder: str = OUTBOX) -> DataFrame:
    """Distinct names of the finished files in the outbox."""
    return files_in(landed, folder).select("file_name").distinct()


def file_found(landed: DataFrame, name: str, folder: str = OUTBOX) -> DataFrame:
    """One row with ``found``: whether a file of exactly that name is in the folder.

    A global aggregate over the pushed-down filter, so it always yields one row.
    """
    hits = files_in(landed, folder).filter(F.col("file_name") == name)
    return hits.agg((F.count(F.lit(1)) > 0).alias("found"))


def processed_names(log: DataFrame) -> DataFrame:
    """The processed-files ledger: each line with every double quote removed, nothing else changed."""
    return log.select("line_no", F.replace(F.col("line"), F.lit('"'), F.lit("")).alias("name"))
