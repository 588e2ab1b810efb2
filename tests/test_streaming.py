"""Incremental jobs: rows arrive in several batches with a stop and restart in
between; the final tables must equal the batch jobs over the whole input."""

import os
import tempfile

from pyspark.sql import functions as F

from dossier.plans import access as A
from dossier.plans import expense as E
from dossier.streaming import expense_pages as EP
from dossier.streaming import memberships as M
from dossier.streaming.common import folder_stream
from dossier.tables import read_table
from tests.conftest import rows_of


def _stage(df, folder, part):
    df.write.mode("overwrite").parquet(os.path.join(folder, f"part={part}"))


def _stream(spark, folder, schema):
    return folder_stream(spark, folder, schema, max_files=1)


def test_membership_stream_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-members-")
    src = os.path.join(work, "in")
    members = read_table(spark, sf001, "group_members")
    employees, roster = read_table(spark, sf001, "employees"), read_table(spark, sf001, "group_roster")
    first, second = members.randomSplit([0.5, 0.5], seed=7)
    _stage(first, src, 1)
    args = (A.DEFAULT_AS_OF, f"{work}/out", f"{work}/ck")
    M.run_review_stream(spark, _stream(spark, src, members.schema), employees, roster, *args)
    _stage(second, src, 2)
    got = M.run_review_stream(spark, _stream(spark, src, members.schema), employees, roster, *args)
    M.run_review_stream(spark, _stream(spark, src, members.schema), employees, roster, *args)
    assert rows_of(got.select(*A.access_review_job(spark, sf001).columns)) == rows_of(A.access_review_job(spark, sf001))


def test_expense_stream_holds_pages_until_schema(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-pages-")
    src = os.path.join(work, "in")
    pages = read_table(spark, sf001, "expense_pages")
    _stage(pages.filter(F.col("page_no") >= 6), src, 1)
    EP.run_line_stream(spark, _stream(spark, src, pages.schema), f"{work}/out", f"{work}/ck")
    early = spark.read.parquet(f"{work}/out").count()
    assert early == 0
    _stage(pages.filter(F.col("page_no") < 3), src, 2)
    _stage(pages.filter(F.col("page_no").between(3, 5)), src, 3)
    got = EP.run_line_stream(spark, _stream(spark, src, pages.schema), f"{work}/out", f"{work}/ck")
    want = E.expense_rowset_lines_job(spark, sf001)
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    from dossier.streaming.common import run_to_table, table_stream
    from dossier.tables import read_table

    members = read_table(spark, sf0001, "group_members")
    members.repartition(3).write.parquet(str(tmp_path / "group_members.parquet"))
    run_to_table(table_stream(spark, str(tmp_path), "group_members"), str(tmp_path / "out"), str(tmp_path / "state"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == members.count() > 0
