"""Expense reporting: stored result pages to typed lines, the half-month
detail and summary sheets, and the publish-by-window history.

The summary sums approved amounts over fourteen report keys. Keys are text
(timestamps as ``yyyy-MM-dd HH:mm:ss``) and a missing key becomes ``-`` so no
line is lost; amounts are exact decimals rounded half up at the end.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions.common import as_date, to_pydate
from dossier.functions.dates import reporting_window
from dossier.functions.numbers import round_money
from dossier.sources.rowset import bind_rows, heading_positions, repeated_pages
from dossier.tables import read_table

# The expense query's headings in report order, with our column names and types.
# 'Line Item Id' is sent by the service but hidden from the report.
HIDDEN_HEADINGS = ("Line Item Id",)
EXPENSE_LAYOUT = [
    ("ER Number", "er_number", "text"),
    ("Business Unit", "business_unit", "text"),
    ("Division Name", "division_name", "text"),
    ("Employee Department", "employee_department", "text"),
    ("Manager Name", "manager_name", "text"),
    ("FA Name", "fa_name", "text"),
    ("Employee Name", "employee_name", "text"),
    ("Employee Title", "employee_title", "text"),
    ("Employee Country", "employee_country", "text"),
    ("Employee Number", "employee_number", "text"),
    ("Submit Date", "submit_date", "timestamp"),
    ("Total Authorized Amount", "total_authorized_amount", "text"),
    ("Total Authorized Currency", "total_authorized_currency", "text"),
    ("Exported Date", "exported_date", "timestamp"),
    ("Approved Amount (USD)", "approved_amount_usd", "decimal"),
]
SUMMARY_KEYS = [name for _, name, _ in EXPENSE_LAYOUT if name != "approved_amount_usd"]
TIMESTAMP_KEYS = [name for _, name, kind in EXPENSE_LAYOUT if kind == "timestamp"]
REPORT_STEM = "Expense_Report_Details"
NO_DATA_HEADING = "No Data Available"


# ---------------------------------------------------------------- lines

def expense_lines(pages: DataFrame) -> DataFrame:
    """Every Row of every stored page as a typed expense line (repeated pages count twice)."""
    return bind_rows(pages, EXPENSE_LAYOUT, HIDDEN_HEADINGS)


def in_window(lines: DataFrame, from_date, to_date) -> DataFrame:
    """Lines whose submit date's calendar day lies in ``[from_date, to_date]``."""
    day = F.to_date("submit_date")
    return lines.filter(day.between(as_date(from_date), as_date(to_date)))


def window_of(as_of) -> tuple[_dt.date, _dt.date]:
    """The reporting window of a run date as Python dates (same rule as :func:`reporting_window`)."""
    d = to_pydate(as_of)
    if d.day > 15:
        to_date = d.replace(day=15)
    else:
        to_date = d.replace(day=1) - _dt.timedelta(days=1)
    q_month = 3 * ((to_date.month - 1) // 3) + 1
    return to_date.replace(month=q_month, day=1), to_date


def detail_sheet(lines: DataFrame, as_of) -> DataFrame:
    """The detail sheet: the window's lines, amounts rounded to cents."""
    from_date, to_date = window_of(as_of)
    cols = ["page_id", "row_in_page"] + [n for _, n, _ in EXPENSE_LAYOUT if n != "approved_amount_usd"]
    return (in_window(lines, from_date, to_date)
            .select(*cols, round_money("approved_amount_usd").alias("approved_amount_usd")))


def _key_text(lines: DataFrame) -> list:
    out = []
    for k in SUMMARY_KEYS:
        v = F.date_format(k, "yyyy-MM-dd HH:mm:ss") if k in TIMESTAMP_KEYS else F.col(k)
        out.append(F.coalesce(v, F.lit("-")).alias(k))
    return out


def summarize(lines: DataFrame) -> DataFrame:
    """Sum approved amounts over the fourteen text keys (NULL amounts skipped, 0 if none)."""
    keyed = lines.select(*_key_text(lines), "approved_amount_usd")
    return (keyed.groupBy(*SUMMARY_KEYS)
            .agg(F.coalesce(F.sum("approved_amount_usd"), F.lit(0)).alias("_total"))
            .select(*SUMMARY_KEYS, round_money("_total").alias("approved_amount_usd")))


def summary_sheet(lines: DataFrame, from_date, to_date) -> DataFrame:
    """The summary sheet for lines submitted in ``[from_date, to_date]``."""
    return summarize(in_window(lines, from_date, to_date))


def expense_report(lines: DataFrame, as_of) -> DataFrame:
    """The run's summary sheet, each row carrying its window."""
    from_date, to_date = window_of(as_of)
    return summary_sheet(lines, from_date, to_date).select(
        F.lit(from_date).alias("from_date"), F.lit(to_date).alias("to_date"), "*")


def report_name(as_of) -> str:
    """'Expense_Report_Details_<from> to <to>' for a run date."""
    from_date, to_date = window_of(as_of)
    return f"{REPORT_STEM}_{from_date.isoformat()} to {to_date.isoformat()}"


# ------------------------------------------------------ many windows at once

def run_windows(spark: SparkSession, run_dates: list) -> DataFrame:
    """``(as_of, from_date, to_date)`` for a list of run dates (a small, bounded table)."""
    rows = [(to_pydate(d),) for d in run_dates]
    runs = spark.createDataFrame(rows, "as_of date")
    w = reporting_window(F.col("as_of"))
    return runs.select("as_of", w["from_date"].alias("from_date"), w["to_date"].alias("to_date"))


def _window_ends_covering(day) -> F.Column:
    """Every possible window end (a 15th or a month end) in the day's quarter, on or after it.

    A window always starts on its quarter's first day, so a line submitted on
    ``day`` counts in exactly the windows ending at one of these dates.
    """
    q = F.trunc(day, "quarter")
    ends = []
    for k in range(3):
        m = F.add_months(q, k)
        ends += [F.date_add(m, 14), F.last_day(m)]
    return F.filter(F.array(*ends), lambda e: e >= day)


def window_summaries(lines: DataFrame, windows: DataFrame) -> DataFrame:
    """Summary rows for many windows in one pass.

    Lines are summed once per key (a key fixes the submit day), then each
    group is copied to the at most six window ends of its quarter that follow
    its day and joined to the windows on that end. ``windows`` holds
    ``to_date`` plus any tag columns and must follow the reporting-window rule
    (``from_date`` is the quarter start of ``to_date``); it is bounded by the
    number of run dates, so it is broadcast.
    """
    dated = lines.filter(F.col("submit_date").isNotNull())
    keyed = dated.select(*_key_text(dated), F.to_date("submit_date").alias("_day"), "approved_amount_usd")
    groups = (keyed.groupBy(*SUMMARY_KEYS, "_day")
              .agg(F.coalesce(F.sum("approved_amount_usd"), F.lit(0)).alias("_total")))
    spread = groups.select(*SUMMARY_KEYS, "_total", F.explode(_window_ends_covering(F.col("_day"))).alias("to_date"))
    tags = [c for c in windows.columns if c != "to_date"]
    joined = spread.join(F.broadcast(windows), "to_date", "inner")
    return joined.select(*tags, "to_date", *SUMMARY_KEYS, round_money("_total").alias("approved_amount_usd"))


def backfill_run_dates(start, end) -> list[_dt.date]:
    """The 1st and 16th of every month from ``start`` to ``end``."""
    start, end = to_pydate(start), to_pydate(end)
    out = []
    y, m = start.year, start.month
    while True:
        for day in (1, 16):
            d = _dt.date(y, m, day)
            if start <= d <= end:
                out.append(d)
        if (y, m) >= (end.year, end.month):
            break
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def daily_run_dates(start, end) -> list[_dt.date]:
    """Every day from ``start`` to ``end``."""
    start, end = to_pydate(start), to_pydate(end)
    return [start + _dt.timedelta(days=i) for i in range((end - start).days + 1)]


def window_backfill(lines: DataFrame, spark: SparkSession, run_dates: list) -> DataFrame:
    """The summary of every run date side by side, tagged with the run date; overlapping windows count a line each time."""
    windows = run_windows(spark, run_dates).select("as_of", "from_date", "to_date")
    out = window_summaries(lines, windows)
    return out.select("as_of", "from_date", "to_date", *SUMMARY_KEYS, "approved_amount_usd")


def published_windows(spark: SparkSession, run_dates: list) -> DataFrame:
    """For each ``from_date``, the window of the last run publishing under it."""
    runs = run_windows(spark, run_dates)
    return runs.groupBy("from_date").agg(F.max_by("to_date", "as_of").alias("to_date"))


def window_publish(lines: DataFrame, spark: SparkSession, run_dates: list) -> DataFrame:
    """What stays published after runs in date order, each replacing its ``from_date``'s report.

    The last run under a ``from_date`` decides its contents; an empty last run
    leaves that ``from_date`` with no rows.
    """
    out = window_summaries(lines, published_windows(spark, run_dates))
    return out.select("from_date", "to_date", *SUMMARY_KEYS, "approved_amount_usd")


def amount_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and tail percentiles of line amounts per business unit.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``1/accuracy`` of the group), merged across tasks before the shuffle.
    """
    amt = F.col("approved_amount_usd").cast("double")
    q = F.percentile_approx(amt, [0.25, 0.5, 0.9, 0.99], accuracy)
    agg = lines.groupBy("business_unit").agg(F.count(amt).alias("n_lines"), q.alias("_q"))
    return agg.select("business_unit", "n_lines", *[F.col("_q")[i].cast("double").alias(n)
                                                     for i, n in enumerate(["p25", "p50", "p90", "p99"])])


# ------------------------------------------------------ jobs over the tables

def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return expense_lines(read_table(spark, base_dir, "expense_pages"))


DEFAULT_AS_OF = "2025-05-20"
SPAN_START, SPAN_END = "2024-01-01", "2025-12-31"


def rowset_headings_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each query's visible headings with the Column index they bind to."""
    return heading_positions(read_table(spark, base_dir, "expense_pages"), HIDDEN_HEADINGS)


def expense_rowset_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored pages as typed expense lines."""
    return _lines(spark, base_dir)


def expense_detail_sheet_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The detail sheet of a run date's window."""
    return detail_sheet(_lines(spark, base_dir), as_of)


def expense_summary_job(spark: SparkSession, base_dir: str, from_date="2025-04-01",
                        to_date="2025-05-15") -> DataFrame:
    """The summary sheet for a date range."""
    return summary_sheet(_lines(spark, base_dir), from_date, to_date)


def expense_report_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The daily expense run's summary sheet with its window."""
    return expense_report(_lines(spark, base_dir), as_of)


def expense_window_backfill_job(spark: SparkSession, base_dir: str, start="2024-01-01",
                                end="2025-12-16") -> DataFrame:
    """Summaries of every 1st and 16th of the span, side by side for audit."""
    return window_backfill(_lines(spark, base_dir), spark, backfill_run_dates(start, end))


def expense_window_publish_job(spark: SparkSession, base_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Published summaries after a daily run on every day of the span."""
    return window_publish(_lines(spark, base_dir), spark, daily_run_dates(start, end))


def expense_repeated_pages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages repeating an earlier page of their query (their rows would count twice)."""
    return repeated_pages(read_table(spark, base_dir, "expense_pages"))


def expense_amount_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate amount percentiles per business unit."""
    return amount_quantiles(_lines(spark, base_dir))
