"""Calendar gates, reconciliation and ledger reports, and export checks
against reference SQL and small hand-built tables."""

import pytest
from dossier.operators.position import drop_trailer
from dossier.plans import calendar as C
from dossier.plans import exports as X


def test_gates(spark, sf001, compare):
    compare(C.month_close_gate_job(spark, sf001), sf001, C.MONTH_CLOSE_GATE_SQL)
    compare(C.fiscal_friday_gate_job(spark, sf001), sf001, C.FISCAL_FRIDAY_GATE_SQL)


def test_run_schedule(spark, sf001, compare):
    compare(C.daily_run_schedule_job(spark, sf001), sf001,
            C.DAILY_RUN_SCHEDULE_SQL.format(start=C.SPAN_START, end=C.SPAN_END))


def test_amount_validation(spark, sf001, odd_dir, compare):
    compare(X.export_amount_validation_job(spark, sf001), sf001, X.EXPORT_AMOUNT_VALIDATION_SQL)
    compare(X.export_amount_validation_job(spark, odd_dir), odd_dir, X.EXPORT_AMOUNT_VALIDATION_SQL)


def test_trailer_edge_cases(spark):
    df = spark.createDataFrame([("a", i) for i in range(1, 6)] + [("b", 1), ("b", 2)],
                               "source_file string, row_no long")
    got = sorted(tuple(r) for r in drop_trailer(df, 3).collect())
    assert got == [("a", 1), ("a", 2)]


def test_conflicts_and_widths(spark):
    # Made-up export rows for the test.
    df = spark.createDataFrame([
        ("f1", 1, None, "Balance Amount", "1"), ("f1", 2, None, "Balance Amount", "2"),
        ("f1", 3, "x", "Balance Amount", "3"), ("f2", 1, "héllo", "Rejects", None),
    ], "source_file string, row_no long, dim string, measure_names string, measure_values string")
    got = sorted(tuple(r) for r in X.pivot_conflicts(df, "recon").collect())
    assert got == [("recon", "f1", 1, "Balance Amount", 2), ("recon", "f1", 2, "Balance Amount", 2)]
    widths = {(r[0], r[1]): r[2] for r in X.column_widths(df, 2).collect()}
    assert widths[("f2", "dim")] == 7 and widths[("f1", "dim")] == 5
    assert widths[("f2", "measure_values")] == len("measure_values") + 2


def test_column_widths(spark, sf001, odd_dir, compare):
    for d in (sf001, odd_dir):
        compare(X.export_column_widths_job(spark, d), d, X.EXPORT_COLUMN_WIDTHS_SQL)
        compare(X.ledger_column_widths_job(spark, d), d, X.LEDGER_COLUMN_WIDTHS_SQL)


def test_pivot_conflicts_are_found_without_shuffling_every_row(spark):
    rows = [("f", i, f"key {i % 19}", "Rejects", "1") for i in range(20)]
    found = X.pivot_conflicts(spark.createDataFrame(
        rows, "source_file string, row_no long, account string, measure_names string, measure_values string"), "recon")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "SortMergeJoin" in line and "LeftSemi" in line]
    assert {(r.row_no, r.copies) for r in found.collect()} == {(0, 2), (19, 2)}
