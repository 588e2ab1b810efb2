"""Timecard burst, subscriptions, notices and the compliance extract."""

from collections import Counter

import pytest
from dossier.plans import timecards as T
from tests.conftest import duck_rows, rows_of


def test_manager_sheet(spark, sf001, compare):
    compare(T.timecard_manager_sheet_job(spark, sf001), sf001, T.TIMECARD_MANAGER_SHEET_SQL)


def test_manager_sheet_many_slices(spark, sf001, compare):
    # More shuffle partitions than rows per manager: positions must still run 1..n.
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "37")
    try:
        compare(T.timecard_manager_sheet_job(spark, sf001), sf001, T.TIMECARD_MANAGER_SHEET_SQL)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_labels_manifest_coverage(spark, sf001, odd_dir, compare):
    for d in (sf001, odd_dir):
        compare(T.timecard_period_labels_job(spark, d), d, T.TIMECARD_PERIOD_LABELS_SQL)
        compare(T.timecard_page_manifest_job(spark, d), d, T.TIMECARD_PAGE_MANIFEST_SQL)
        compare(T.timecard_recipient_coverage_job(spark, d), d, T.TIMECARD_RECIPIENT_COVERAGE_SQL)


def test_burst_and_delivery(spark, sf001):
    burst = {r["recipient"]: r for r in T.timecard_burst_job(spark, sf001).collect()}
    assert burst["Nadia Fairholm"]["status"] == "no data" and burst["Nadia Fairholm"]["pages"] == 0
    assert burst["Nadia Fairholm"]["workbook_file"] is None
    kai = burst["Kai Núñez"]
    assert kai["stem"] == "KaiNúñez" and kai["workbook_file"] == "KaiNúñez_Timecard Detail.xlsx"
    assert burst["Rafa O'Brien"]["stem"] == "RafaOBrien"
    cov = {r["recipient"]: r["data_rows"] for r in T.timecard_recipient_coverage_job(spark, sf001).collect()}
    assert all(burst[k]["rows"] == v for k, v in cov.items())
    dl = {r["recipient"]: r for r in T.timecard_burst_delivery_job(spark, sf001).collect()}
    assert dl["Kai Núñez"]["released"] is False
    assert dl["Kai Núñez"]["missing"] == ["KaiNúñez_Timecard Summary.pdf"]
    assert dl["Kai Núñez"]["attachments"] == ["KaiNúñez_Timecard Detail.xlsx"]
    assert dl["Lena Moreau"]["released"] is True and dl["Lena Moreau"]["missing"] == []
    assert dl["Nadia Fairholm"]["missing"] == ["NadiaFairholm_Timecard Summary.pdf",
                                               "NadiaFairholm_Timecard Detail.xlsx"]
    assert dl["Kai Núñez"]["subject"] == "Timecard Report (Kai Núñez)"


def test_stem_collisions(spark):
    # Made-up names for the test.
    names = spark.createDataFrame([("Ann Lee",), ("Ann-Lee",), ("ann lee",), ("Bo",), (None,), ("Ann Lee",)],
                                  "name string")
    got = [tuple(r) for r in T.stem_collisions(names).collect()]
    assert got == [("AnnLee", ["Ann Lee", "Ann-Lee"])]


def _strip_position(df):
    return Counter(tuple(r)[1:] for r in rows_of(df).elements())
