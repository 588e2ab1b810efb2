"""Calendar gates that decide whether a report runs on a day, and for what
period, plus the daily run schedule built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions.common import as_date
from dossier.functions.dates import is_weekday, reporting_window
from dossier.tables import read_table

SPAN_START, SPAN_END = "2024-01-01", "2025-12-31"


def day_range(spark: SparkSession, start, end, name: str = "run_day") -> DataFrame:
    """One row per day from ``start`` to ``end`` (bounded by the span, not by the data)."""
    return spark.range(1).select(F.explode(F.sequence(as_date(start), as_date(end))).alias(name))


def month_close_gates(calendar: DataFrame) -> DataFrame:
    """``(run_day, month_id)``: the day after a load-flagged month's close day opens that month.

    NULL flags and close days never match; when several months open on one day
    the smallest id wins.
    """
    opened = (calendar.filter((F.col("load_month_flag") == "Y") & F.col("month_close_day").isNotNull())
              .select(F.date_add("month_close_day", 1).alias("run_day"), "month_id"))
    return opened.groupBy("run_day").agg(F.min("month_id").alias("month_id"))


def month_close_gate_days(calendar: DataFrame) -> DataFrame:
    """Gates of :func:`month_close_gates` on days that are in the calendar."""
    days = calendar.select(F.col("cal_day").alias("run_day"))
    return month_close_gates(calendar).join(days, "run_day", "left_semi").select("run_day", "month_id")


def month_close_gate(calendar: DataFrame, as_of) -> DataFrame:
    """The month opened on ``as_of``: zero rows (the report does not run) or one."""
    return month_close_gates(calendar).filter(F.col("run_day") == as_of_date(as_of)).select("month_id")


def fiscal_friday_gates(calendar: DataFrame, day_name: str = "Friday", week: int = 1) -> DataFrame:
    """``(run_day, fiscal_year)`` for the Friday of fiscal week one of each month."""
    return (calendar.filter((F.col("day_name") == day_name) & (F.col("fiscal_week_of_month") == week))
            .select(F.col("cal_day").alias("run_day"), F.col("fiscal_year").cast("int").alias("fiscal_year")))


def fiscal_friday_gate(calendar: DataFrame, as_of) -> DataFrame:
    """The fiscal year reported on ``as_of``: zero rows or one."""
    return fiscal_friday_gates(calendar).filter(F.col("run_day") == as_of_date(as_of)).select("fiscal_year")


def as_of_date(as_of):
    return as_date(as_of)


def run_schedule(spark: SparkSession, calendar: DataFrame, start, end) -> DataFrame:
    """For every day: the expense window, the reconciliation month and ledger year
    if their gates open, and which subscription list applies."""
    days = day_range(spark, start, end)
    window = reporting_window(F.col("run_day"))
    months = F.broadcast(month_close_gates(calendar))
    years = F.broadcast(fiscal_friday_gates(calendar))
    return (days.join(months, "run_day", "left").join(years, "run_day", "left")
            .select("run_day", window["from_date"].alias("expense_from"), window["to_date"].alias("expense_to"),
                    F.col("month_id").alias("recon_month"), F.col("fiscal_year").alias("ledger_fiscal_year"),
                    F.when(is_weekday(F.col("run_day"), 2), "alternate").otherwise("default")
                    .alias("subscription_list")))


# ------------------------------------------------------ jobs over the tables

def month_close_gate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every calendar day whose reconciliation gate opens, with the month."""
    return month_close_gate_days(read_table(spark, base_dir, "fiscal_calendar"))


def fiscal_friday_gate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every day the ledger detail report runs, with its fiscal year."""
    return fiscal_friday_gates(read_table(spark, base_dir, "fiscal_calendar"))


def daily_run_schedule_job(spark: SparkSession, base_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Which reports run on each day of the span, and for what period."""
    return run_schedule(spark, read_table(spark, base_dir, "fiscal_calendar"), start, end)


# ------------------------------------------------------ reference SQL (DuckDB)

MONTH_CLOSE_GATE_SQL = """
SELECT c.cal_day AS run_day, min(g.month_id) AS month_id
FROM fiscal_calendar c JOIN fiscal_calendar g
  ON g.load_month_flag = 'Y' AND g.month_close_day + 1 = c.cal_day
GROUP BY c.cal_day
"""

FISCAL_FRIDAY_GATE_SQL = """
SELECT cal_day AS run_day, fiscal_year FROM fiscal_calendar
WHERE day_name = 'Friday' AND fiscal_week_of_month = 1
"""

DAILY_RUN_SCHEDULE_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS run_day FROM range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
), w AS (
  SELECT run_day,
         CASE WHEN day(run_day) > 15 THEN make_date(year(run_day), month(run_day), 15)
              ELSE CAST(date_trunc('month', run_day) - INTERVAL 1 DAY AS DATE) END AS expense_to
  FROM days
), m AS (
  SELECT CAST(month_close_day + 1 AS DATE) AS run_day, min(month_id) AS month_id
  FROM fiscal_calendar WHERE load_month_flag = 'Y' AND month_close_day IS NOT NULL GROUP BY 1
), f AS (
  SELECT cal_day AS run_day, fiscal_year FROM fiscal_calendar
  WHERE day_name = 'Friday' AND fiscal_week_of_month = 1
)
SELECT w.run_day, CAST(date_trunc('quarter', w.expense_to) AS DATE) AS expense_from, w.expense_to,
       m.month_id AS recon_month, f.fiscal_year AS ledger_fiscal_year,
       CASE WHEN isodow(w.run_day) = 3 THEN 'alternate' ELSE 'default' END AS subscription_list
FROM w LEFT JOIN m USING (run_day) LEFT JOIN f USING (run_day)
"""
