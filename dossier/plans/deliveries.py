"""Delivery of the reports: styled workbooks for every report, rendered in
parallel, and the day's outbox with one row per message (reports, digests,
notices and failure notices). Nothing is sent; a mail gateway reads the rows."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions.common import to_pydate
from dossier.functions.text import letters_only
from dossier.operators.position import number_rows
from dossier.plans import access, calendar, counterparty, expense, faults, landing, ledger, notices, reconciliation
from dossier.plans import subscriptions, timecards
from dossier.session import scratch_path
from dossier.sinks.archive import stamped_name
from dossier.sinks.outbox import build_outbox
from dossier.sinks.workbooks import SheetLayout, kinds_of, render, save_files, sheet_rows, workbook_markers
from dossier.sources.files import decode_workbooks, summarize_sheets
from dossier.tables import read_table

SENDER = "reports@example.com"
OPERATORS = "report-operators@example.com"
EXPENSE_USERS = "expense-report-users@example.com"
COMPLIANCE_USERS = "compliance-users@example.com"
RECON_USERS = "reconciliation-users@example.com"
LEDGER_USERS = "ledger-report-users@example.com"
LEDGER_SHEET = "Ledger_Detail_Report"


def recon_file(month: Column) -> Column:
    """The month-close workbook's name."""
    return F.concat(F.lit("Reconciliation_Detail_Report_"), month.cast("string"), F.lit(".xlsx"))


def ledger_file(year: Column, run_day: Column) -> Column:
    """The ledger workbook's name; the run day keeps a year's workbooks apart."""
    return F.concat(F.lit("Ledger_Detail_Report_FY"), year.cast("string"), F.lit("_"),
                    F.date_format(run_day, "yyyyMMdd"), F.lit(".xlsx"))


def workbook_names(cal: DataFrame, run_time: str = "06:00:00") -> DataFrame:
    """File and archive names of the gated workbooks for every day on which they are made."""
    months = calendar.month_close_gate_days(cal).select(
        F.lit("reconciliation").alias("report"), "run_day", F.col("month_id").alias("period"),
        recon_file(F.col("month_id")).alias("workbook"))
    years = calendar.fiscal_friday_gates(cal).select(
        F.lit("ledger").alias("report"), "run_day", F.col("fiscal_year").cast("string").alias("period"),
        ledger_file(F.col("fiscal_year"), F.col("run_day")).alias("workbook"))
    stamp = F.concat(F.col("run_day").cast("string"), F.lit("_" + run_time.replace(":", "_")))
    return months.unionByName(years).withColumn("archive_name", stamped_name(F.col("workbook"), stamp))


def _ordered(df: DataFrame, keys: list[str]) -> DataFrame:
    return number_rows(df, keys, name="_position")


def timecard_workbooks(cards: DataFrame) -> DataFrame:
    """One detail workbook per manager, its sheet named by the period label."""
    sheet = timecards.manager_sheet(cards)
    labels = timecards.period_labels(cards).select("recipient", "sheet_name")
    layout = SheetLayout("Timecards", timecards.SHEET_LAYOUT, kinds=kinds_of(sheet, timecards.SHEET_LAYOUT))
    file_name = F.concat(letters_only(F.col("recipient")), F.lit(timecards.WORKBOOK_SUFFIX))
    rows = sheet_rows(sheet.join(labels, "recipient", "left"), layout, 1, F.col("recipient"), file_name,
                      F.col("position"), F.col("sheet_name"))
    return render(rows, {1: layout}).withColumn("report", F.lit("timecard_burst"))


def counterparty_workbook(spark: SparkSession, extract: DataFrame, as_of) -> DataFrame:
    """The dated compliance workbook: three sheets, dates as dd-MMMM-yyyy, empty sheets as placeholders."""
    name = counterparty.WORKBOOK_TEMPLATE.format(stamp=to_pydate(as_of).strftime("%Y%m%d"))
    sheets = [counterparty.companies_sheet(extract), counterparty.contracts_sheet(extract),
              counterparty.parties_sheet(extract)]
    cols = [counterparty.COMPANY_COLUMNS, counterparty.CONTRACT_COLUMNS, counterparty.PARTY_COLUMNS]
    layouts = {i + 1: SheetLayout(counterparty.SHEETS[i], c, kinds=kinds_of(s, c))
               for i, (s, c) in enumerate(zip(sheets, cols))}
    key, file_name = F.lit(name), F.lit(name)
    parts = [sheet_rows(s, layouts[i + 1], i + 1, key, file_name, F.col("position")) for i, s in enumerate(sheets)]
    parts.append(workbook_markers(spark.range(1), key, file_name))
    rows = reduce(DataFrame.unionByName, parts)
    return render(rows, layouts).withColumn("report", F.lit("counterparty_report"))


def expense_workbook(spark: SparkSession, lines: DataFrame, as_of) -> DataFrame:
    """The window's workbook: 'Detail Report' and 'Summary Report' sheets, dates as yyyy-mm-dd."""
    name = expense.report_name(as_of) + ".xlsx"
    detail = expense.detail_sheet(lines, as_of)
    from_date, to_date = expense.window_of(as_of)
    summary = expense.summary_sheet(lines, from_date, to_date)
    d_cols = [c for c in detail.columns if c not in ("page_id", "row_in_page")]
    layouts = {1: SheetLayout("Detail Report", d_cols, kinds=kinds_of(detail, d_cols)),
               2: SheetLayout("Summary Report", summary.columns, kinds=kinds_of(summary, summary.columns))}
    key, file_name = F.lit(name), F.lit(name)
    rows = reduce(DataFrame.unionByName, [
        sheet_rows(_ordered(detail, ["page_id", "row_in_page"]), layouts[1], 1, key, file_name, F.col("_position")),
        sheet_rows(_ordered(summary, expense.SUMMARY_KEYS), layouts[2], 2, key, file_name, F.col("_position")),
        workbook_markers(spark.range(1), key, file_name)])
    return render(rows, layouts, date_format="yyyy-mm-dd", datetime_format="yyyy-mm-dd") \
        .withColumn("report", F.lit("expense_report"))


def reconciliation_workbook(export: DataFrame, cal: DataFrame, as_of) -> DataFrame:
    """The gated month's workbook (sheet named by the month); none when the gate is closed."""
    report = reconciliation.reconciliation_report(export, cal, as_of)
    cols = reconciliation.RECON_LAYOUT
    layout = SheetLayout("Reconciliation", cols, reconciliation.RECON_HEADINGS, kinds_of(report, cols))
    month = F.col("period_name").cast("string")
    rows = sheet_rows(_ordered(report, cols), layout, 1, month,
                      recon_file(month), F.col("_position"), month)
    return render(rows, {1: layout}, datetime_format="dd-mmmm-yyyy").withColumn("report", F.lit("reconciliation_report"))


def reconciliation_workbook_rows(spark: SparkSession, export: DataFrame, cal: DataFrame, as_of) -> DataFrame:
    """The month-close workbook as its readers see it: written, then read back row by row."""
    path = scratch_path(spark, "reconciliation-workbook")
    save_files(reconciliation_workbook(export, cal, as_of), path)
    dates = [i for i, c in enumerate(reconciliation.RECON_LAYOUT) if c in ("end_date", "actual_end_date")]
    heading = F.col("row_no") == 1
    shown = F.transform("cells", lambda c, i: F.when(~heading & i.isin(dates), F.date_format(
        c.try_cast("timestamp_ntz"), "dd-MMMM-yyyy")).when(c != "", c))
    rows = decode_workbooks(spark.read.parquet(path).filter("error is null")).select(heading.alias("heading"), shown.alias("cells"))
    # Every part of a split workbook repeats the heading.
    return rows.filter("heading").distinct().unionByName(rows.filter("NOT heading"))


def ledger_workbook(export: DataFrame, cal: DataFrame, as_of) -> DataFrame:
    """The gated fiscal year's workbook; none when the gate is closed."""
    report = ledger.ledger_detail_with_year(export, cal, as_of)
    cols = ledger.LEDGER_LAYOUT
    layout = SheetLayout(LEDGER_SHEET, cols, kinds=kinds_of(report, cols))
    name = ledger_file(F.col("fiscal_year"), F.lit(to_pydate(as_of)))
    rows = sheet_rows(_ordered(report, ["fiscal_year", *ledger._DIMS]), layout, 1, name, name, F.col("_position"))
    return render(rows, {1: layout}).withColumn("report", F.lit("ledger_detail_report"))


def delivered_sheets(spark: SparkSession, base_dir: str, as_of) -> DataFrame:
    """Every sheet of the day's expense, counterparty, ledger and timecard workbooks, as read back from the files.

    ``recipient`` tells the timecard workbooks apart. A sheet that was split for
    its length counts once. A report that fails has no workbook and no rows here.
    """
    found = []
    for report, rendered in workbook_renderers(spark, base_dir, as_of).items():
        if report == "reconciliation_report":
            continue
        path = scratch_path(spark, f"{report}-sheets")
        try:
            save_files(rendered(), path)
        except (PySparkException, Py4JJavaError):
            continue
        recipient = F.col("key") if report == "timecard_burst" else F.lit(None).cast("string")
        sheets = summarize_sheets(spark.read.parquet(path).filter("error is null"))
        found.append(sheets.groupBy("key", "sheet").agg(
            F.min_by("sheet_no", "part").alias("sheet_no"), F.min_by("headings", "part").alias("headings"),
            F.sum("data_rows").alias("data_rows"))
            .select(F.lit(report).alias("report"), recipient.alias("recipient"), "sheet_no", "headings", "data_rows"))
    nothing = spark.createDataFrame(
        [], "report string, recipient string, sheet_no int, headings array<string>, data_rows bigint")
    return reduce(DataFrame.unionByName, found, nothing)


def workbook_renderers(spark: SparkSession, base_dir: str, as_of=None) -> dict[str, Callable[[], DataFrame]]:
    """Per report, a function that renders its workbooks, so that one report can fail without the others."""
    def t(name):
        return read_table(spark, base_dir, name)

    cal = t("fiscal_calendar")
    return {
        "timecard_burst": lambda: timecard_workbooks(t("timecards")),
        "counterparty_report": lambda: counterparty_workbook(
            spark, t("counterparty_contracts"), as_of or counterparty.DEFAULT_AS_OF),
        "expense_report": lambda: expense_workbook(
            spark, expense.expense_lines(t("expense_pages")), as_of or expense.DEFAULT_AS_OF),
        "reconciliation_report": lambda: reconciliation_workbook(
            t("recon_export"), cal, as_of or reconciliation.DEFAULT_AS_OF),
        "ledger_detail_report": lambda: ledger_workbook(t("ledger_export"), cal, as_of or ledger.DEFAULT_AS_OF),
    }


def report_workbooks(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Every report's workbooks for one run, rendered in parallel (metadata and content)."""
    out = reduce(DataFrame.unionByName, [render() for render in workbook_renderers(spark, base_dir, as_of).values()])
    return out.select("report", "key", "part", "file_name", "sheets", "data_rows", "size_bytes", "sha256", "content", "error")


# ------------------------------------------------------------------ outbox

def _lit_list(values):
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def daily_outbox(spark: SparkSession, base_dir: str, as_of) -> DataFrame:
    """Every message of one day's runs, as outbox rows.

    Reports whose gate is closed send nothing; a missing file or an
    incomplete delivery becomes a failure notice to the operators, one per fault; a group
    without administrators keeps its digest, marked undeliverable.
    """
    def t(name):
        return read_table(spark, base_dir, name)

    landed, cal = t("landed_rows"), t("fiscal_calendar")
    msgs = []

    exp = notices.expense_notice(landed, as_of)
    found = F.col("found")
    msgs.append(build_outbox(
        exp, "expense_report", F.when(found, "report").otherwise("failure"), SENDER,
        F.when(found, EXPENSE_USERS).otherwise(OPERATORS), F.col("subject"),
        F.when(found, F.concat(F.lit("The expense report for "), F.col("from_date").cast("string"), F.lit(" to "),
                               F.col("to_date").cast("string"), F.lit(" is available.")))
        .otherwise(F.concat(F.lit("File Not Found: "), F.col("expected_file"))),
        F.when(found, F.array(F.col("expected_file"))).otherwise(F.array().cast("array<string>"))))

    cp = notices.counterparty_notice(landed, as_of)
    msgs.append(build_outbox(
        cp, "counterparty_report", F.when(found, "report").otherwise("failure"), SENDER,
        F.when(found, COMPLIANCE_USERS).otherwise(OPERATORS),
        F.when(found, F.lit("New Company Report")).otherwise(F.lit("Action Required: Report Generation Failed - "
                                                                   "New Company Report")),
        F.when(found, F.lit("The new company report is available.")).otherwise(F.col("reason")),
        F.when(found, F.array(F.col("expected_file"))).otherwise(F.array().cast("array<string>"))))

    review = access.access_review(t("group_members"), t("employees"), t("group_roster"), as_of)
    digests = access.digest_messages(review)
    msgs.append(build_outbox(digests, "access_review",
                             F.when(F.col("deliverable"), "digest").otherwise("undeliverable"), SENDER,
                             F.col("recipients"), F.col("subject"), F.col("body_html")))

    # A report without rows makes no workbook, so there is nothing to attach.
    month = calendar.month_close_gate(cal, as_of)
    periods = t("recon_export").select(F.col("period_name").alias("month_id"))
    month = month.join(periods, "month_id", "left_semi")
    msgs.append(build_outbox(month, "reconciliation_report", "report", SENDER, RECON_USERS,
                             F.concat(F.lit("Reconciliation Detail Report - "), F.col("month_id")),
                             F.concat(F.lit("The reconciliation detail for "), F.col("month_id"), F.lit(" is attached.")),
                             F.array(recon_file(F.col("month_id")))))

    year = calendar.fiscal_friday_gate(cal, as_of)
    years = ledger.strip_trailers(t("ledger_export")).select(F.col("fiscal_year").cast("int").alias("fiscal_year"))
    year = year.join(years, "fiscal_year", "left_semi")
    ledger_name = ledger_file(F.col("fiscal_year"), F.lit(to_pydate(as_of)))
    msgs.append(build_outbox(year, "ledger_detail_report", "report", SENDER, LEDGER_USERS,
                             F.concat(F.lit("Ledger Detail Report - FY"), F.col("fiscal_year").cast("string")),
                             F.lit("The ledger detail report is attached."), F.array(ledger_name)))

    addresses = timecards.recipient_addresses(t("timecards"), t("recipient_list")).withColumnRenamed("status", "_reach")
    delivery = timecards.delivery(t("timecards"), landed).join(addresses, "recipient", "left")
    reachable = F.coalesce(F.col("_reach") == "ok", F.lit(False))
    sent = F.col("released") & reachable
    msgs.append(build_outbox(
        delivery, "timecard_burst", F.when(sent, "report").otherwise("failure"), SENDER,
        F.when(sent, F.col("to_addr")).otherwise(OPERATORS), F.col("subject"),
        F.when(sent, F.coalesce("message", F.lit("Your team's timecard summary and detail are attached.")))
        .when(~F.col("released"), F.concat(F.lit("Missing files: "), F.array_join("missing", ", ")))
        .otherwise(F.concat(F.lit("No address for "), F.col("recipient"))),
        F.when(sent, F.col("attachments")).otherwise(F.array().cast("array<string>")), cc=F.when(sent, F.col("cc_addr"))))

    subs = subscriptions.subscriptions(subscriptions.image_requests(spark), landed, as_of)
    requests = subscriptions.image_requests(spark).groupBy("view").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_ord", "file_name"))), lambda s: s["file_name"])
        .alias("_images"))
    subs = subs.join(requests, "view", "left")
    sent = F.col("status") == "sent"
    msgs.append(build_outbox(
        subs, "dashboard_subscriptions", F.when(sent, "report").otherwise("failure"), SENDER,
        F.when(sent, F.col("to")).otherwise(OPERATORS), F.col("subject"),
        F.when(sent, F.lit("Today's dashboard images are attached."))
        .otherwise(F.concat(F.lit("File not found: "), F.array_join("missing", ", "))),
        F.when(sent, F.col("_images")).otherwise(F.array().cast("array<string>"))))

    lookup = landing.header_rows(landing.list_landing(landed, landing.INBOUND, ".xlsx"), t("file_formats"))
    summary = landing.run_summary(landing.file_status(landed, lookup),
                                  landing.processed_files(t("processed_log"), landed))
    msgs.append(build_outbox(summary, "landing_ingest", "summary", SENDER, OPERATORS, "File conversion summary",
                             F.concat(F.lit("Files found: "), F.col("files_found").cast("string"),
                                      F.lit("\nFiles converted: "), F.col("csv_generated").cast("string"))))
    lists = notices.landing_messages(landed, t("file_formats"), t("processed_log"))
    msgs.append(build_outbox(lists, "landing_ingest", "summary", SENDER, OPERATORS,
                             F.concat(F.lit("Files of the "), F.col("run"), F.lit(" - part "), F.col("part_no")),
                             F.col("body_html")))
    # What didn't go out is reported fault by fault, so that no fault hides another.
    sent = reduce(DataFrame.unionByName, msgs).filter("kind != 'failure'")
    found = faults.faults_of(spark, base_dir, as_of)
    return _dated(sent.unionByName(build_outbox(
        found, F.col("job"), "failure", SENDER, OPERATORS,
        F.concat(F.lit("Action Required: "), "problem", F.lit(" - "), "item"),
        F.concat(F.initcap("problem"), F.lit(": "), "item"))), as_of)


def preparer_messages(digests: DataFrame, as_of) -> DataFrame:
    """One message per preparer with open reconciliations; without a name it can't be delivered."""
    return _dated(build_outbox(
        digests, "open_reconciliations", F.when(F.col("preparer").isNull(), "undeliverable").otherwise("digest"), SENDER,
        F.col("preparer"), F.concat(F.lit("Open reconciliations: "), F.col("open_rows")), F.col("body_html")), as_of)


def _dated(messages: DataFrame, as_of) -> DataFrame:
    """The same message on another day is another message."""
    return messages.withColumn("message_id", F.sha2(F.concat_ws("|", F.lit(str(as_of)), "message_id"), 256))


def workbook_notices(failed: DataFrame, as_of) -> DataFrame:
    """One message to the operators per workbook of ``failed(report, file_name, error)``."""
    subject = F.concat(F.lit("Action Required: Report Generation Failed - "), "file_name")
    return _dated(build_outbox(failed, F.col("report"), "failure", SENDER, OPERATORS, subject, F.col("error")), as_of)


def failure_notices(spark: SparkSession, failures: dict[str, str], as_of) -> DataFrame:
    """One message to the operators per failed step of a day's run, given as step and reason."""
    failed = spark.createDataFrame(list(failures.items()), "step string, reason string")
    subject = F.concat(F.lit("Action Required: Report Generation Failed - "), "step")
    return _dated(build_outbox(failed, F.col("step"), "failure", SENDER, OPERATORS, subject, F.col("reason")), as_of)


# ------------------------------------------------------ jobs over the tables

DEFAULT_AS_OF = "2025-12-05"


def reconciliation_workbook_name_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The names of the month-close and ledger workbooks."""
    return workbook_names(read_table(spark, base_dir, "fiscal_calendar"))


def reconciliation_workbook_job(spark: SparkSession, base_dir: str, as_of=reconciliation.DEFAULT_AS_OF) -> DataFrame:
    """The rows of the month-close workbook made on ``as_of``."""
    return reconciliation_workbook_rows(spark, read_table(spark, base_dir, "recon_export"),
                                        read_table(spark, base_dir, "fiscal_calendar"), as_of)


def report_workbook_sheets_job(spark: SparkSession, base_dir: str, as_of=ledger.DEFAULT_AS_OF) -> DataFrame:
    """The sheets that readers find in the workbooks of ``as_of``."""
    return delivered_sheets(spark, base_dir, as_of)


def report_workbook_render_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every report's workbooks, rendered in parallel."""
    return report_workbooks(spark, base_dir)


def daily_outbox_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All messages of one day's runs."""
    return daily_outbox(spark, base_dir, as_of)


def delivery_archive_plan(spark: SparkSession, base_dir: str, as_of) -> DataFrame:
    """Archive moves for the files the day's deliveries release, stamped with the run date.

    Released timecard pairs and the images of complete subscription views move
    from the outbox to its archive folder with ``_<yyyy-MM-dd>`` before the
    extension, so a later run never overwrites them.
    """
    from dossier.sources.landing import OUTBOX

    landed = read_table(spark, base_dir, "landed_rows")
    stamp = to_pydate(as_of).isoformat()
    cards = (timecards.delivery(read_table(spark, base_dir, "timecards"), landed)
             .filter("released").select(F.lit("timecard_burst").alias("report"),
                                         F.explode("attachments").alias("file_name")))
    requests = subscriptions.image_requests(spark)
    complete = subscriptions.subscriptions(requests, landed, as_of).filter("complete").select("view")
    images = requests.join(complete, "view", "left_semi").select(F.lit("dashboard_subscriptions").alias("report"),
                                                                  "file_name")
    files = cards.unionByName(images)
    return files.select("report", "file_name", F.concat(F.lit(OUTBOX + "/"), "file_name").alias("source"),
                        F.concat(F.lit(OUTBOX + "/archive/"), stamped_name(F.col("file_name"), stamp)).alias("target"))


def delivery_archive_plan_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Archive moves of the files released on ``as_of``."""
    return delivery_archive_plan(spark, base_dir, as_of)
