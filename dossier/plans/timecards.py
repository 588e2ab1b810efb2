"""Weekly timecard burst: each manager's sorted sheet, its period label, the
page order of the manager's PDF pack, a failure record for managers without
data, and delivery only when both of a manager's files exist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.functions.dates import US_DATE
from dossier.functions.text import letters_only
from dossier.operators.position import drop_trailer, first_in_order, number_rows
from dossier.sources.landing import outbox_files
from dossier.tables import read_table

# Managers who always get a message, with or without data.
EXTRA_RECIPIENTS = ["Nadia Fairholm"]
# Dashboards of each manager's PDF pack, in pack order.
PACK_DASHBOARDS = ["Timecard Summary", "Timecard Trend", "Timecard Compliance"]
TRAILER_ROWS = 1
WORKBOOK_SUFFIX = "_Timecard Detail.xlsx"
PACK_SUFFIX = "_Timecard Summary.pdf"
SUBJECT_TEMPLATE = ("Timecard Report (", ")")
# The 18-column sheet layout (source names renamed: name, adj_time_card_date).
SHEET_LAYOUT = [
    "itlt_l1", "itlt_l2", "itlt_l3", "supervisor_name", "employee_num", "full_name", "email_addr", "month_id",
    "time_card_dt", "adj_time_card_dt", "task_category", "task_sub_category", "tasks", "time_card_cd",
    "chg_dept", "home_dept", "project", "hours",
]
RENAMES = {"name": "full_name", "adj_time_card_date": "adj_time_card_dt"}


def data_rows(timecards: DataFrame) -> DataFrame:
    """Export rows without each file's trailer row, with the recipient (``itlt_l2``)."""
    return drop_trailer(timecards, TRAILER_ROWS).withColumn("recipient", F.col("itlt_l2"))


def manager_sheet(timecards: DataFrame) -> DataFrame:
    """Each manager's sheet rows, numbered in reading order.

    Order: task category descending, then level-2, level-3 and full name
    ascending (binary, NULLs last), ties by file and row. Numbering is
    distributed (see :func:`number_rows`), so the largest manager's rows are
    sorted by many tasks.
    """
    rows = data_rows(timecards).filter(F.col("recipient").isNotNull()).withColumnsRenamed(RENAMES)
    rows = rows.select("recipient", "source_file", "row_no", *SHEET_LAYOUT)
    order = ["-task_category", "itlt_l2", "itlt_l3", "full_name", "source_file"]  # ties: one person, four weeks
    numbered = number_rows(rows, order, by=["recipient"], ties=["row_no"])
    return numbered.select("recipient", F.col("position").cast("int"), "source_file", "row_no", *SHEET_LAYOUT)


def recipient_addresses(timecards: DataFrame, recipients: DataFrame) -> DataFrame:
    """Each manager's addresses and mail text; 'no address' marks those who can't be reached.

    Managers come from the data and from the control table ``recipients``, whose
    first line for a name counts as a whole.
    """
    listed = (recipients.groupBy(F.col("name").alias("recipient"))
              .agg(F.min_by(F.struct("to_addr", "cc_addr", "message"), "line_no").alias("_r")))
    found = data_rows(timecards).select("recipient").filter("recipient IS NOT NULL").distinct()
    to = F.col("_r.to_addr")
    return found.join(listed, "recipient", "full").select(
        "recipient", to.alias("to_addr"), F.col("_r.cc_addr").alias("cc_addr"), F.col("_r.message").alias("message"),
        F.when(F.trim(to) != "", "ok").otherwise("no address").alias("status"))


def hours_summary(timecards: DataFrame) -> DataFrame:
    """Hours per manager, week, sub-manager and task category, with those adjusted on a later day."""
    rows = data_rows(timecards).filter("recipient IS NOT NULL")
    week = F.try_to_date(F.regexp_extract("week_ending_label", r"[0-9]{2}/[0-9]{2}/[0-9]{4}", 0), "MM/dd/yyyy")
    late = F.try_to_date("adj_time_card_date", US_DATE) > F.try_to_date("time_card_dt", US_DATE)
    hours = F.coalesce("hours", F.lit(0.0))
    return (rows.withColumn("week_ending", week).groupBy("recipient", "week_ending", "itlt_l3", "task_category")
            .agg(F.sum(hours).alias("hours"), F.sum(F.when(late, hours).otherwise(0.0)).alias("late_hours"),
                 F.count_distinct("employee_num").alias("employees")))


def period_labels(timecards: DataFrame) -> DataFrame:
    """The label of each manager's first data row, which names the sheet."""
    rows = data_rows(timecards).filter(F.col("recipient").isNotNull())
    first = first_in_order(rows, ["recipient"], "week_ending_label", ["source_file", "row_no"], "period_label")
    return first.select("recipient", "period_label",
                        F.replace(F.col("period_label"), F.lit("Week Ending - "), F.lit("Week Ending-"))
                        .alias("sheet_name"))


def page_manifest(timecards: DataFrame, dashboards=PACK_DASHBOARDS) -> DataFrame:
    """Pack pages: the first dashboard, one page per sub-manager by first appearance, then the rest.

    Sub-managers are reduced to one row each before ordering, and the
    distinct (manager, sub-manager) pairs are ranked by distributed numbering,
    so a manager with very many sub-managers is still ranked by many tasks.
    """
    rows = data_rows(timecards).filter(F.col("recipient").isNotNull())
    recipients = rows.select("recipient").distinct()
    subs = (rows.filter(F.col("itlt_l3").isNotNull())
            .groupBy("recipient", "itlt_l3").agg(F.min(F.struct("source_file", "row_no")).alias("_seen_at")))
    ranked = number_rows(subs, ["_seen_at", "itlt_l3"], by=["recipient"], name="_k")
    n_subs = subs.groupBy("recipient").agg(F.count(F.lit(1)).alias("_n"))
    sub_pages = ranked.select("recipient", (F.col("_k") + 1).alias("page_no"),
                              F.lit("sub_manager").alias("section"), F.col("itlt_l3").alias("item"))
    listed = F.posexplode(F.array(*[F.lit(d) for d in dashboards]))
    dash = (recipients.select("recipient", listed.alias("_i", "item"))
            .join(n_subs, "recipient", "left")
            .select("recipient",
                    F.when(F.col("_i") == 0, F.lit(1))
                    .otherwise(F.coalesce(F.col("_n"), F.lit(0)) + F.col("_i") + 1).alias("page_no"),
                    F.lit("dashboard").alias("section"), "item"))
    out = dash.unionByName(sub_pages)
    return out.select("recipient", F.col("page_no").cast("int"), "section", "item")


def recipient_coverage(timecards: DataFrame, extra=EXTRA_RECIPIENTS) -> DataFrame:
    """Data rows per recipient, including listed recipients without data ('no data')."""
    spark = timecards.sparkSession
    counts = (data_rows(timecards).filter(F.col("recipient").isNotNull())
              .groupBy("recipient").agg(F.count(F.lit(1)).alias("data_rows")))
    listed = spark.createDataFrame([(r, 0) for r in extra], "recipient string, data_rows bigint")
    merged = counts.unionByName(listed).groupBy("recipient").agg(F.sum("data_rows").alias("data_rows"))
    return merged.select("recipient", F.col("data_rows").cast("bigint"),
                         F.when(F.col("data_rows") > 0, "ok").otherwise("no data").alias("status"))


def burst(timecards: DataFrame, extra=EXTRA_RECIPIENTS, dashboards=PACK_DASHBOARDS) -> DataFrame:
    """One row per recipient: file names, sheet name and page count, or a failure record.

    One aggregate over the data rows gives each recipient's row count, first
    label and number of sub-managers (the pack has one page per dashboard
    plus one per sub-manager), so the export is read once for all three.
    """
    spark = timecards.sparkSession
    rows = data_rows(timecards).filter(F.col("recipient").isNotNull())
    stats = rows.groupBy("recipient").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.min(F.struct("source_file", "row_no", F.col("week_ending_label").alias("_v")))["_v"].alias("_label"),
        F.count_distinct("itlt_l3").alias("_subs"))
    listed = spark.createDataFrame([(r,) for r in extra], "recipient string").join(stats, "recipient", "left_anti")
    everyone = stats.unionByName(listed, allowMissingColumns=True)
    ok = F.coalesce(F.col("data_rows"), F.lit(0)) > 0
    stem = letters_only(F.col("recipient"))
    return everyone.select(
        "recipient", stem.alias("stem"), F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("rows"),
        F.when(ok, "ok").otherwise("no data").alias("status"),
        F.replace(F.col("_label"), F.lit("Week Ending - "), F.lit("Week Ending-")).alias("sheet_name"),
        F.when(ok, F.concat(stem, F.lit(WORKBOOK_SUFFIX))).alias("workbook_file"),
        F.when(ok, F.concat(stem, F.lit(PACK_SUFFIX))).alias("pack_file"),
        F.when(ok, F.col("_subs") + len(dashboards)).otherwise(F.lit(0)).cast("int").alias("pages"))


def expected_files(recipients: DataFrame) -> DataFrame:
    """The two files each recipient's message needs, in attachment order."""
    stem = letters_only(F.col("recipient"))
    files = F.array(F.concat(stem, F.lit(PACK_SUFFIX)), F.concat(stem, F.lit(WORKBOOK_SUFFIX)))
    return recipients.select("recipient", F.posexplode(files).alias("_ord", "file_name"))


def delivery(timecards: DataFrame, landed: DataFrame, extra=EXTRA_RECIPIENTS) -> DataFrame:
    """Release a manager's message only when both files exist; otherwise name what is missing."""
    from dossier.operators.delivery import check_complete

    recipients = recipient_coverage(timecards, extra).select("recipient")
    checked = check_complete(expected_files(recipients), outbox_files(landed), "recipient")
    return checked.select("recipient", F.col("complete").alias("released"), "missing", "attachments",
                          F.concat(F.lit(SUBJECT_TEMPLATE[0]), F.col("recipient"), F.lit(SUBJECT_TEMPLATE[1]))
                          .alias("subject"))


def stem_collisions(names: DataFrame, name_col: str = "name") -> DataFrame:
    """Stems (letters only) shared by two or more distinct names, with the names in binary order."""
    stems = names.select(F.col(name_col).alias("name")).filter(F.col("name").isNotNull()).distinct() \
        .withColumn("stem", letters_only(F.col("name")))
    grouped = stems.groupBy("stem").agg(F.array_sort(F.collect_list("name")).alias("names"))
    return grouped.filter(F.size("names") >= 2)


# ------------------------------------------------------ jobs over the tables

def timecard_manager_sheet_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every manager's sheet rows in reading order."""
    return manager_sheet(read_table(spark, base_dir, "timecards"))


def timecard_recipients_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The addresses of every timecard message."""
    return recipient_addresses(read_table(spark, base_dir, "timecards"), read_table(spark, base_dir, "recipient_list"))


def timecard_hours_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weekly hours behind each manager's summary pages."""
    return hours_summary(read_table(spark, base_dir, "timecards"))


def timecard_period_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sheet name of each manager's timecard workbook."""
    return period_labels(read_table(spark, base_dir, "timecards"))


def timecard_page_manifest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The page order of each manager's PDF pack."""
    return page_manifest(read_table(spark, base_dir, "timecards"))


def timecard_recipient_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data rows per recipient, flagging recipients without data."""
    return recipient_coverage(read_table(spark, base_dir, "timecards"))


def timecard_burst_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weekly burst: files, sheet name and pages per manager."""
    return burst(read_table(spark, base_dir, "timecards"))


def timecard_burst_delivery_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which managers' messages can be released."""
    return delivery(read_table(spark, base_dir, "timecards"), read_table(spark, base_dir, "landed_rows"))


def file_stem_collisions_job(spark: SparkSession, base_dir: str, views=None) -> DataFrame:
    """Recipient and view names whose file stems collide."""
    from dossier.plans.subscriptions import DEFAULT_VIEWS

    managers = read_table(spark, base_dir, "timecards").select(F.col("itlt_l2").alias("name"))
    listed = spark.createDataFrame([(v,) for v in (views or DEFAULT_VIEWS)], "name string")
    return stem_collisions(managers.unionByName(listed))


# ------------------------------------------------------ reference SQL (DuckDB)

_DATA_ROWS = """
SELECT * FROM timecards QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY row_no DESC) > 1
"""

TIMECARD_MANAGER_SHEET_SQL = f"""
WITH d AS ({_DATA_ROWS})
SELECT itlt_l2 AS recipient,
       CAST(row_number() OVER (PARTITION BY itlt_l2 ORDER BY task_category DESC NULLS LAST,
            itlt_l2 ASC NULLS LAST, itlt_l3 ASC NULLS LAST, name ASC NULLS LAST, source_file, row_no) AS INTEGER)
           AS position,
       source_file, row_no, itlt_l1, itlt_l2, itlt_l3, supervisor_name, employee_num, name AS full_name,
       email_addr, month_id, time_card_dt, adj_time_card_date AS adj_time_card_dt, task_category,
       task_sub_category, tasks, time_card_cd, chg_dept, home_dept, project, hours
FROM d WHERE itlt_l2 IS NOT NULL
"""

TIMECARD_PERIOD_LABELS_SQL = f"""
WITH d AS ({_DATA_ROWS})
SELECT itlt_l2 AS recipient, arg_min(week_ending_label, (source_file, row_no)) AS period_label,
       replace(arg_min(week_ending_label, (source_file, row_no)), 'Week Ending - ', 'Week Ending-') AS sheet_name
FROM d WHERE itlt_l2 IS NOT NULL GROUP BY itlt_l2
"""

TIMECARD_RECIPIENT_COVERAGE_SQL = f"""
WITH d AS ({_DATA_ROWS}),
c AS (SELECT itlt_l2 AS recipient, count(*) AS n FROM d WHERE itlt_l2 IS NOT NULL GROUP BY 1
      UNION ALL SELECT '{EXTRA_RECIPIENTS[0]}', 0)
SELECT recipient, sum(n)::BIGINT AS data_rows, CASE WHEN sum(n) > 0 THEN 'ok' ELSE 'no data' END AS status
FROM c GROUP BY recipient
"""

TIMECARD_PAGE_MANIFEST_SQL = f"""
WITH d AS ({_DATA_ROWS}),
r AS (SELECT DISTINCT itlt_l2 AS recipient FROM d WHERE itlt_l2 IS NOT NULL),
s AS (SELECT itlt_l2 AS recipient, itlt_l3 AS item, min((source_file, row_no)) AS f
      FROM d WHERE itlt_l2 IS NOT NULL AND itlt_l3 IS NOT NULL GROUP BY 1, 2),
pages AS (
  SELECT recipient, 0 AS sec, 0 AS k, 'dashboard' AS section, '{PACK_DASHBOARDS[0]}' AS item FROM r
  UNION ALL SELECT recipient, 1, row_number() OVER (PARTITION BY recipient ORDER BY f), 'sub_manager', item FROM s
  UNION ALL SELECT recipient, 2, 1, 'dashboard', '{PACK_DASHBOARDS[1]}' FROM r
  UNION ALL SELECT recipient, 2, 2, 'dashboard', '{PACK_DASHBOARDS[2]}' FROM r)
SELECT recipient, CAST(row_number() OVER (PARTITION BY recipient ORDER BY sec, k) AS INTEGER) AS page_no, section, item
FROM pages
"""

TIMECARD_RECIPIENTS_SQL = """
WITH d AS (SELECT * FROM timecards QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY row_no DESC) > 1),
n AS (SELECT itlt_l2 AS recipient FROM d WHERE itlt_l2 IS NOT NULL UNION SELECT name FROM recipient_list),
r AS (SELECT * FROM recipient_list QUALIFY row_number() OVER (PARTITION BY name ORDER BY line_no) = 1)
SELECT recipient, to_addr, cc_addr, message,
       CASE WHEN trim(coalesce(to_addr, '')) = '' THEN 'no address' ELSE 'ok' END AS status
FROM n LEFT JOIN r ON r.name = n.recipient
"""

TIMECARD_HOURS_SUMMARY_SQL = r"""
WITH d AS (SELECT * FROM timecards QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY row_no DESC) > 1)
SELECT itlt_l2 AS recipient,
       CAST(try_strptime(regexp_extract(week_ending_label, '\d{2}/\d{2}/\d{4}'), '%m/%d/%Y') AS DATE) AS week_ending,
       itlt_l3, task_category, sum(coalesce(hours, 0)) AS hours,
       sum(CASE WHEN try_strptime(adj_time_card_date, '%m/%d/%Y') > try_strptime(time_card_dt, '%m/%d/%Y')
                THEN coalesce(hours, 0) ELSE 0 END) AS late_hours, count(DISTINCT employee_num) AS employees
FROM d WHERE itlt_l2 IS NOT NULL GROUP BY ALL
"""
