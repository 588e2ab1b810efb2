"""Privileged-access review: aged memberships of watched groups, with the
member's and manager's names, the group's administrators and an escalation
text by age; one digest per group; and the day-by-day history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dossier.functions.common import as_date
from dossier.functions.dates import age_days
from dossier.functions.text import concat_text, full_name
from dossier.operators.html import html_table
from dossier.operators.position import number_rows
from dossier.tables import read_table

# The privileged groups under review (exact text; case and spaces matter).
WATCHED_GROUPS = [
    "etl-platform.edw-administrator",
    "BI_FINANCE_SITE_ADMIN",
    "REPORTING_EDW_ADMIN",
    "BI_REVENUE_REPORTING_ADMIN",
    "PLANNING_CUBE_IT_ADMIN",
]
# Escalation texts for memberships 1, 2, 3 and more than 3 days old.
ESCALATION_TEXTS = [
    "Please ensure they have been removed within the next 24 hours.",
    "Please take action and remove them ASAP.",
    "This is the last call to remove them from the group.",
    "Remove them immediately and have justification prepared.",
]
DIGEST_SUBJECT = "Action Required: Remove Member(s) from "
DEFAULT_AS_OF = "2025-12-31"
SPAN_START, SPAN_END = "2024-01-01", "2025-12-31"


def escalation(days) -> Column:
    """The escalation text for an age in days; NULL below one day."""
    d = days if isinstance(days, Column) else F.col(days)
    return (F.when(d == 1, ESCALATION_TEXTS[0]).when(d == 2, ESCALATION_TEXTS[1])
            .when(d == 3, ESCALATION_TEXTS[2]).when(d > 3, ESCALATION_TEXTS[3]))


def _watched_filter(members: DataFrame, groups) -> DataFrame:
    """The as-of-independent part of the review filter (pushed into the scan)."""
    return members.filter(F.col("group_name").isin(list(groups)) & (F.col("is_member") == "true")
                          & (F.col("employee_type") != "Account"))


def watched_memberships(members: DataFrame, as_of, groups=WATCHED_GROUPS, min_days: int = 1) -> DataFrame:
    """Active, non-service memberships of watched groups at least ``min_days`` calendar days old."""
    days = age_days("created_at", as_of).cast("int")
    return (_watched_filter(members, groups)
            .select("group_name", "employee_num", "created_at", days.alias("days"))
            .filter(F.col("days") >= min_days))


def with_manager(rows: DataFrame, employees: DataFrame) -> DataFrame:
    """Attach the member's and supervisor's names (inner joins: rows without either drop out).

    Executives supervise many employees, so the supervisor key is skewed;
    adaptive execution splits hot join partitions.
    """
    emp = employees.select("employee_num", full_name("first_name", "last_name").alias("member"), "supervisor_num")
    sup = employees.select(F.col("employee_num").alias("supervisor_num"),
                           full_name("first_name", "last_name").alias("manager"))
    return rows.join(emp, "employee_num", "inner").join(sup, "supervisor_num", "inner")


def member_managers(members: DataFrame, employees: DataFrame, as_of) -> DataFrame:
    """Watched memberships with member and manager names."""
    out = with_manager(watched_memberships(members, as_of), employees)
    return out.select("group_name", "employee_num", "member", "manager", "days")


def group_admin_lists(roster: DataFrame) -> DataFrame:
    """Per roster group, its administrators' addresses joined by ``;`` in binary order (NULL if none)."""
    addr = concat_text(F.col("user_id"), "@", F.col("email_domain"))
    admins = F.array_sort(F.collect_list(F.when(F.col("is_admin") == "true", addr)))
    return roster.groupBy("group_name").agg(
        F.when(F.size(admins) > 0, F.array_join(admins, ";")).alias("group_admin"))


def access_review(members: DataFrame, employees: DataFrame, roster: DataFrame, as_of) -> DataFrame:
    """The daily review: one row per aged watched membership with its group's administrators."""
    rows = member_managers(members, employees, as_of)
    admins = group_admin_lists(roster)
    return (rows.join(admins, "group_name", "left")
            .select("group_name", "group_admin", "member", "manager", "days", escalation("days").alias("action")))


def unreviewed_memberships(members: DataFrame, employees: DataFrame, roster: DataFrame, as_of) -> DataFrame:
    """Watched memberships that reach no administrator, and the first reason why.

    Together with the review's rows that have administrators they are all watched memberships.
    """
    emp = employees.select("employee_num", "supervisor_num", F.lit(True).alias("_known"))
    sup = employees.select(F.col("employee_num").alias("supervisor_num"), F.lit(True).alias("_supervised"))
    rows = (watched_memberships(members, as_of).join(emp, "employee_num", "left").join(sup, "supervisor_num", "left")
            .join(group_admin_lists(roster), "group_name", "left"))
    reason = (F.when(F.col("_known").isNull(), "unknown employee").when(F.col("_supervised").isNull(), "no supervisor")
              .when(F.col("group_admin").isNull(), "no administrator"))
    return rows.select("group_name", "employee_num", "days", reason.alias("reason")).filter("reason IS NOT NULL")


def review_digests(review: DataFrame, by: tuple[str, ...] = ("group_name",)) -> DataFrame:
    """One digest per group with flagged members, addressed to its administrators.

    A group without administrators keeps its row, marked undeliverable, and
    the other groups still get theirs. ``by`` may cut groups further.
    """
    table = html_table(
        review, list(by),
        [("Member", F.col("member")), ("Manager", F.col("manager")), ("Days", F.col("days")),
         ("Action", F.col("action"))],
        order=[-F.col("days"), F.col("member")], name="body_html")
    stats = review.groupBy(*by).agg(
        F.max("group_admin").alias("recipients"), F.count(F.lit(1)).alias("members"),
        F.max("days").alias("max_days"))
    return (stats.join(table, list(by))
            .select(*by, "recipients", F.col("recipients").isNotNull().alias("deliverable"),
                    "members", F.col("max_days").cast("int").alias("max_days"),
                    F.concat(F.lit(DIGEST_SUBJECT), F.col("group_name")).alias("subject"), "body_html"))


def digest_messages(review: DataFrame, page_size: int = 5000) -> DataFrame:
    """The digests with at most ``page_size`` members a message, so that no message grows with its group.

    Members are listed through all messages of a group in the digest's order;
    later messages say in their subject which part they are.
    """
    numbered = number_rows(review, ["-days", "member"], by=["group_name"])
    part = (F.floor((F.col("position") - 1) / page_size) + 1).cast("int")
    digests = review_digests(numbered.withColumn("part_no", part), ("group_name", "part_no"))
    return digests.withColumn("subject", F.when(F.col("part_no") == 1, F.col("subject")).otherwise(
        F.concat("subject", F.lit(" - part "), "part_no")))


def daily_counts(members: DataFrame, employees: DataFrame, start, end, groups=WATCHED_GROUPS) -> DataFrame:
    """Flagged memberships per day, group and tier (1, 2, 3, or 4 for older) over ``[start, end]``.

    A membership created on day ``c`` is in tier ``k`` on day ``c + k`` for
    k = 1..3, and in tier 4 on every day from ``c + 4`` on. Tiers 1-3 are three
    copies per membership; tier 4 is a running count over a per-group day
    calendar of at most ``end - start + 1`` days, so nothing grows with the
    number of days times the number of memberships.
    """
    start_d, end_d = as_date(start), as_date(end)
    base = with_manager(_watched_filter(members, groups).filter(F.col("created_at").isNotNull()), employees)
    base = base.select("group_name", "employee_num", F.to_date("created_at").alias("_c"))

    early = (base.select("group_name", "employee_num", "_c",
                         F.explode(F.array(F.lit(1), F.lit(2), F.lit(3))).alias("tier"))
             .withColumn("as_of", F.date_add("_c", F.col("tier")))
             .filter(F.col("as_of").between(start_d, end_d))
             .groupBy("as_of", "group_name", "tier")
             .agg(F.count(F.lit(1)).alias("members"), F.countDistinct("employee_num").alias("distinct_employees")))

    # Tier 4: first day each row / each employee counts, clamped into the span.
    start4 = F.greatest(F.date_add("_c", 4), start_d)
    row_starts = (base.select("group_name", start4.alias("day")).filter(F.col("day") <= end_d)
                  .groupBy("group_name", "day").agg(F.count(F.lit(1)).alias("_rows")))
    emp_starts = (base.groupBy("group_name", "employee_num").agg(F.min("_c").alias("_c"))
                  .select("group_name", start4.alias("day")).filter(F.col("day") <= end_d)
                  .groupBy("group_name", "day").agg(F.count(F.lit(1)).alias("_emps")))
    first_day = row_starts.groupBy("group_name").agg(F.min("day").alias("_first"))
    calendar = first_day.select("group_name", F.explode(F.sequence("_first", end_d)).alias("day"))
    running = Window.partitionBy("group_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    late = (calendar.join(row_starts, ["group_name", "day"], "left")
            .join(emp_starts, ["group_name", "day"], "left")
            .select(F.col("day").alias("as_of"), "group_name", F.lit(4).alias("tier"),
                    F.sum(F.coalesce("_rows", F.lit(0))).over(running).alias("members"),
                    F.sum(F.coalesce("_emps", F.lit(0))).over(running).alias("distinct_employees")))
    out = early.unionByName(late)
    return out.select("as_of", "group_name", F.col("tier").cast("int"), F.col("members").cast("bigint"),
                      F.col("distinct_employees").cast("bigint"))


# ------------------------------------------------------ jobs over the tables

def _tables(spark, base_dir):
    return (read_table(spark, base_dir, "group_members"), read_table(spark, base_dir, "employees"),
            read_table(spark, base_dir, "group_roster"))


def watched_memberships_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Watched memberships at least a day old."""
    return watched_memberships(read_table(spark, base_dir, "group_members"), as_of)


def member_managers_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Watched memberships with member and manager names."""
    members, employees, _ = _tables(spark, base_dir)
    return member_managers(members, employees, as_of)


def group_admin_lists_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Administrator address lists per roster group."""
    return group_admin_lists(read_table(spark, base_dir, "group_roster"))


def unreviewed_memberships_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The watched memberships that nobody is asked about on ``as_of``."""
    return unreviewed_memberships(*[read_table(spark, base_dir, t) for t in ("group_members", "employees", "group_roster")],
                                  as_of)


def access_review_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The daily privileged-access review."""
    return access_review(*_tables(spark, base_dir), as_of)


def access_review_digests_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One escalation digest per flagged group."""
    return review_digests(access_review(*_tables(spark, base_dir), as_of))


def access_review_daily_counts_job(spark: SparkSession, base_dir: str, start=SPAN_START, end=SPAN_END) -> DataFrame:
    """Flagged memberships per day, group and tier across the span."""
    members, employees, _ = _tables(spark, base_dir)
    return daily_counts(members, employees, start, end)


# ------------------------------------------------------ reference SQL (DuckDB)

_GROUP_LIST = ", ".join("'" + g + "'" for g in WATCHED_GROUPS)

MEMBER_MANAGERS_SQL = f"""
SELECT m.group_name, m.employee_num,
       coalesce(e.first_name, '') || ' ' || coalesce(e.last_name, '') AS member,
       coalesce(s.first_name, '') || ' ' || coalesce(s.last_name, '') AS manager,
       CAST(DATE '{{as_of}}' - CAST(m.created_at AS DATE) AS INTEGER) AS days
FROM group_members m
JOIN employees e ON e.employee_num = m.employee_num
JOIN employees s ON s.employee_num = e.supervisor_num
WHERE m.group_name IN ({_GROUP_LIST}) AND m.is_member = 'true' AND m.employee_type <> 'Account'
  AND DATE '{{as_of}}' - CAST(m.created_at AS DATE) >= 1
"""

WATCHED_MEMBERSHIPS_SQL = f"""
SELECT group_name, employee_num, created_at,
       CAST(DATE '{{as_of}}' - CAST(created_at AS DATE) AS INTEGER) AS days
FROM group_members
WHERE group_name IN ({_GROUP_LIST}) AND is_member = 'true' AND employee_type <> 'Account'
  AND DATE '{{as_of}}' - CAST(created_at AS DATE) >= 1
"""

GROUP_ADMIN_LISTS_SQL = """
SELECT group_name,
       string_agg(coalesce(user_id, '') || '@' || coalesce(email_domain, ''), ';'
                  ORDER BY coalesce(user_id, '') || '@' || coalesce(email_domain, ''))
           FILTER (WHERE is_admin = 'true') AS group_admin
FROM group_roster GROUP BY group_name
"""

ACCESS_REVIEW_SQL = f"""
WITH mm AS ({MEMBER_MANAGERS_SQL}), ga AS ({GROUP_ADMIN_LISTS_SQL})
SELECT mm.group_name, ga.group_admin, mm.member, mm.manager, mm.days,
       CASE WHEN mm.days = 1 THEN '{ESCALATION_TEXTS[0]}' WHEN mm.days = 2 THEN '{ESCALATION_TEXTS[1]}'
            WHEN mm.days = 3 THEN '{ESCALATION_TEXTS[2]}' WHEN mm.days > 3 THEN '{ESCALATION_TEXTS[3]}' END AS action
FROM mm LEFT JOIN ga ON ga.group_name = mm.group_name
"""

ACCESS_REVIEW_DAILY_COUNTS_SQL = f"""
WITH base AS (
  SELECT m.group_name, m.employee_num, CAST(m.created_at AS DATE) AS c
  FROM group_members m
  JOIN employees e ON e.employee_num = m.employee_num
  JOIN employees s ON s.employee_num = e.supervisor_num
  WHERE m.group_name IN ({_GROUP_LIST}) AND m.is_member = 'true' AND m.employee_type <> 'Account'
    AND m.created_at IS NOT NULL
), days AS (
  SELECT CAST(d AS DATE) AS as_of FROM range(DATE '{{start}}', DATE '{{end}}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT as_of, group_name, CAST(least(as_of - c, 4) AS INTEGER) AS tier,
       count(*) AS members, count(DISTINCT employee_num) AS distinct_employees
FROM base JOIN days ON as_of - c >= 1
GROUP BY ALL
"""

ACCESS_REVIEW_DIGEST_COUNTS_SQL = f"""
WITH r AS ({ACCESS_REVIEW_SQL})
SELECT group_name, max(group_admin) AS recipients, max(group_admin) IS NOT NULL AS deliverable,
       count(*) AS members, max(days) AS max_days,
       '{DIGEST_SUBJECT}' || group_name AS subject
FROM r GROUP BY group_name
"""

UNREVIEWED_MEMBERSHIPS_SQL = """
WITH w AS (SELECT group_name, employee_num, days FROM (__WATCHED__)),
a AS (SELECT group_name FROM group_roster WHERE is_admin = 'true'),
r AS (SELECT w.*, CASE
    WHEN w.employee_num IS NULL OR w.employee_num NOT IN (SELECT employee_num FROM employees) THEN 'unknown employee'
    WHEN NOT EXISTS (SELECT 1 FROM employees e JOIN employees s ON e.supervisor_num = s.employee_num
                     WHERE e.employee_num = w.employee_num) THEN 'no supervisor'
    WHEN w.group_name NOT IN (SELECT group_name FROM a) THEN 'no administrator' END AS reason FROM w)
SELECT * FROM r WHERE reason IS NOT NULL
""".replace("__WATCHED__", WATCHED_MEMBERSHIPS_SQL)
