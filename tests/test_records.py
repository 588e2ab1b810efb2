"""Delimited files split over many tasks; all texts are made up for these tests."""

import csv
import os
import random

import pytest

from dossier.plans.exports import downloaded_export
from dossier.sources.records import scan_records


@pytest.fixture
def small_splits(spark):
    """Parts of about 200 bytes, so that every file is read by many tasks."""
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for key, value in kept.items():
        spark.conf.set(key, value)


def test_records_are_whole_wherever_a_file_is_split(spark, tmp_path, small_splits):
    random.seed(1)
    pieces = ["a", "é", '"', ",", "\n", "\r\n", "\r", " ", "\\", "日本", "", "0012", '""', "x" * 60]
    files = {}
    for name, ending in (("a.csv", "\n"), ("b c.csv", "\r\n"), ("one.csv", "\n")):
        rows = [["".join(random.choices(pieces, k=random.randint(0, 6))) for _ in range(3)]
                for _ in range(1 if name == "one.csv" else 150)]
        rows += [["long", "line\n" * 200, "end"], ["", "", ""], ["", "", ""]]
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=ending).writerows(rows)
        files[name] = rows
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    found = scan_records(spark, str(tmp_path)).collect()
    for name, rows in files.items():
        ours = sorted((r.record_no, r.cells) for r in found if os.path.basename(r.path) == name.replace(" ", "%20"))
        assert ours == [(i, [c or None for c in row]) for i, row in enumerate(rows, 1)]


def test_a_field_that_never_ends_stops_the_job(spark, tmp_path):
    (tmp_path / "bad.csv").write_text('a,b\n1,"2\n3,4\n')
    with pytest.raises(Exception, match="unexpected end|never ends"):
        scan_records(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(("text", "problem"), [
    ("a,b\n1,2\n3\n", "too few or too many fields"), ("a,b\n1,2,3\n", "too few or too many fields"),
    ("b,a\n1,2\n", "unexpected columns")])
def test_shifted_records_stop_the_import(spark, tmp_path, text, problem):
    (tmp_path / "x.csv").write_text(text)
    with pytest.raises(Exception, match=problem):
        downloaded_export(spark, str(tmp_path), ["a", "b"], "test").collect()


def test_import_keeps_places_and_names(spark, tmp_path):
    (tmp_path / "x 1.csv").write_text('a,b\n"1\n2",\n,\n,\n')
    found = downloaded_export(spark, str(tmp_path), ["a", "b"], "test").orderBy("row_no").collect()
    assert [tuple(r) for r in found] == [("test", "x 1.csv", 1, ["1\n2", None]), ("test", "x 1.csv", 2, [None, None]),
                                         ("test", "x 1.csv", 3, [None, None])]
