"""Archives, organisation totals, faults and reviews on small rows made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

from dossier.functions.numbers import lenient_int, lenient_number
from dossier.plans import  hierarchy
from dossier.sinks import archive as sink
from dossier.sinks.archive import FileArchive
from tests.conftest import rows_of


def test_totals_below_count_everybody_once_also_in_circles(spark):
    random.seed(4)
    people = range(1, 121)
    boss = {n: random.choice([None, 999, n, *people]) if n % 3 else max(1, n - 3) for n in people}
    boss |= {5: 7, 7: 11, 11: 5, 20: 20}
    below = {n: set() for n in people}
    for one in people:
        at, seen = boss[one], set()
        while at in below and at not in seen:
            seen.add(at)
            below[at].add(one)
            at = boss[at]
    employees = spark.createDataFrame(list(boss.items()), "employee_num long, supervisor_num long")
    values = employees.select("employee_num", F.lit("x").alias("by"), F.col("employee_num").alias("n"))
    found = {r.employee_num: r.n for r in hierarchy.totals_below(employees, values, "by", ["n"]).collect()}
    assert {n: found.get(n, 0) for n in people} == {n: sum(b - {n}) for n, b in below.items()}


def test_an_archive_loses_nothing_and_can_run_again(spark, tmp_path, monkeypatch):
    table = spark.createDataFrame([(f"f{i % 5}", i, None if i % 3 else "x") for i in range(50)] + [("f1", 1, None)],
                                  "source_file string, row_no int, v string")
    archive, files = FileArchive(table, str(tmp_path / "a")), table.select("source_file").distinct()
    one = files.filter("source_file = 'f1'")
    with monkeypatch.context() as stopped:
        stopped.setattr(sink, "time", None)  # the move breaks off just before it is recorded
        with pytest.raises(AttributeError):
            archive.move(one)
    with monkeypatch.context() as damaged:
        damaged.setattr(sink, "file_digests", lambda rows: rows.select(F.uuid()))
        with pytest.raises(RuntimeError, match="nothing was archived"):
            archive.move(one)
    assert rows_of(archive.live()) == rows_of(table) and archive.archived().isEmpty()
    assert archive.move(files.filter("source_file in ('f1', 'f2')")) and archive.move(files.filter("source_file in ('f2', 'f3')"))
    assert not archive.move(files.filter("source_file in ('f1', 'f2', 'f3', 'absent')"))
    assert rows_of(archive.live()) == rows_of(table.filter("source_file in ('f0', 'f4')"))
    assert rows_of(archive.live()) + rows_of(archive.archived()) == rows_of(table)


def test_exponents_keep_every_digit(spark):
    texts = ["9007199254740993e0", "1e3", "-12.9e0", "9.9999999e0", "1e400", "1.5E-1", "(5)", None]
    row = spark.createDataFrame([(t,) for t in texts], "t string").select(lenient_int("t"), lenient_number("t")).collect()
    assert [r[0] for r in row] == [9007199254740993, 1000, -12, 9, None, 0, None, -1]
    assert [None if r[1] is None else str(r[1].normalize()) for r in row][:3] == ["9007199254740993", "1E+3", "-12.9"]
