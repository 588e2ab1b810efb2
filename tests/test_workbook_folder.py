"""Workbook files converted as they land; all files are made up for these tests."""

import zipfile

import pytest
from dossier.streaming.common import run_to_table, table_stream


@pytest.fixture
def formats(spark):
    return spark.createDataFrame([(1, "PLAN_1", "2"), (2, "odd_1", "first")], "line_no int, file_key string, header_row string")


def test_a_stream_reads_no_table_whose_name_only_begins_alike(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "rows.parquet"))
    spark.range(5).write.parquet(str(tmp_path / "rows_old.parquet"))
    run_to_table(table_stream(spark, str(tmp_path), "rows"), str(tmp_path / "out"), str(tmp_path / "state"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
