"""Management chains: follow each employee's supervisor links to the top.

Pointer doubling: every employee keeps a jump ``(target, links)``; each round
an unfinished employee takes its target's jump, doubling the links covered,
so a chain of length L resolves in about log2(L) rounds of one join each.
A round that finishes nobody proves the remaining chains loop forever
(a chain that ends always has a member finishing in the next round), so no
round count has to be guessed. Each round's state is checkpointed to the
shared checkpoint folder, which keeps lineage short and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.operators.components import connected_components
from dossier.plans.timecards import data_rows
from dossier.session import checkpoint_root
from dossier.tables import read_table

OPEN, ROOT, DANGLING, CYCLE = "open", "root", "dangling", "cycle"


def initial_jumps(employees: DataFrame) -> DataFrame:
    """First jump of each employee: its supervisor (one link), or itself when the chain stops there."""
    emp = employees.select("employee_num", "supervisor_num")
    known = emp.select(F.col("employee_num").alias("_sup"), F.lit(True).alias("_known"))
    joined = emp.join(known, emp["supervisor_num"] == known["_sup"], "left")
    status = (F.when(F.col("supervisor_num").isNull(), ROOT)
              .when(F.col("_known").isNull(), DANGLING).otherwise(OPEN))
    is_open = status == OPEN
    return joined.select("employee_num",
                         F.when(is_open, F.col("supervisor_num")).otherwise(F.col("employee_num")).alias("target"),
                         F.when(is_open, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("links"),
                         status.alias("status"))


def _double(state: DataFrame) -> DataFrame:
    """One round: every open employee adopts its target's jump."""
    hop = state.select(F.col("employee_num").alias("_t"), F.col("target").alias("_t2"),
                       F.col("links").alias("_l2"), F.col("status").alias("_s2"))
    open_ = state.filter(F.col("status") == OPEN)
    moved = open_.join(hop, open_["target"] == hop["_t"], "inner").select(
        "employee_num", F.col("_t2").alias("target"), (F.col("links") + F.col("_l2")).alias("links"),
        F.col("_s2").alias("status"))
    return state.filter(F.col("status") != OPEN).unionByName(moved)


def management_chains(employees: DataFrame) -> DataFrame:
    """Per employee: the top of its chain, the links followed and how the chain ends.

    ``ends`` is 'root' (top has no supervisor), 'dangling' (top names a
    supervisor with no row) or 'cycle' (top and depth NULL).
    """
    checkpoint_root(employees.sparkSession)
    state = initial_jumps(employees).checkpoint(eager=True)
    open_count = state.filter(F.col("status") == OPEN).count()
    while open_count:
        state = _double(state).checkpoint(eager=True)
        now_open = state.filter(F.col("status") == OPEN).count()
        if now_open == open_count:
            break
        open_count = now_open
    cyclic = F.col("status") == OPEN
    return state.select("employee_num", F.when(~cyclic, F.col("target")).alias("top_num"),
                        F.when(~cyclic, F.col("links")).cast("int").alias("depth"),
                        F.when(cyclic, CYCLE).otherwise(F.col("status")).alias("ends"))


def circle_members(employees: DataFrame) -> DataFrame:
    """``(employee_num, circle)``: the employees who are their own supervisor over one or more links.

    Jumps along the links of looping chains are doubled until they reach no
    fewer people than before: those reached then are the circles themselves.
    """
    looping = management_chains(employees).filter(F.col("ends") == CYCLE).select("employee_num")
    links = employees.join(looping, "employee_num", "left_semi").select("employee_num", "supervisor_num").checkpoint()
    jumps, reached = links.withColumnRenamed("supervisor_num", "target"), -1
    while True:
        count = jumps.select("target").distinct().count()
        if count == reached or not count:
            break
        reached = count
        hop = jumps.select(F.col("employee_num").alias("target"), F.col("target").alias("_next"))
        jumps = jumps.join(hop, "target").select("employee_num", F.col("_next").alias("target")).checkpoint()
    members = jumps.select(F.col("target").alias("employee_num")).distinct()
    inner = links.join(members, "employee_num", "left_semi")
    circles = connected_components(inner.select(F.col("employee_num").alias("a"), F.col("supervisor_num").alias("b")))
    return members.join(circles, members["employee_num"] == circles["node"], "left").select(
        "employee_num", F.coalesce("component", "employee_num").alias("circle"))


def totals_below(employees: DataFrame, values: DataFrame, by: str, sums: list[str]) -> DataFrame:
    """Per employee and ``by``, the ``sums`` over everybody below them, directly or not; each person counts once.

    ``values`` has one row per ``employee_num`` and ``by``. Totals travel up the
    links in doubling steps: after each round they cover twice as many levels, so
    deep chains take few rounds and no pair of manager and member is ever
    listed. Everybody in a circle has the same people below, apart from themselves.
    """
    circles = circle_members(employees)
    inside = circles.select("employee_num", "circle")
    up = employees.join(inside, "employee_num", "left_anti").select("employee_num", F.col("supervisor_num").alias("_up"))
    up = up.filter("_up IS NOT NULL").checkpoint()

    def added(parts: DataFrame) -> DataFrame:
        return parts.groupBy("employee_num", by).agg(*[F.sum(c).alias(c) for c in sums])

    totals = values.select("employee_num", by, *sums).checkpoint()  # with the employee's own values
    while not up.isEmpty():
        higher = totals.join(up, "employee_num").select(F.col("_up").alias("employee_num"), by, *sums)
        totals = added(totals.unionByName(higher)).checkpoint()
        hop = up.select(F.col("employee_num").alias("_up"), F.col("_up").alias("_next"))
        up = up.join(hop, "_up").select("employee_num", F.col("_next").alias("_up")).checkpoint()
    whole = (totals.join(inside, "employee_num").groupBy("circle", by).agg(*[F.sum(c).alias(c) for c in sums])
             .join(inside, "circle").select("employee_num", by, *sums))
    own = values.select("employee_num", by, *[(-F.col(c)).alias(c) for c in sums])
    return added(totals.join(inside, "employee_num", "left_anti").unionByName(whole).unionByName(own))


def organisation_hours(employees: DataFrame, timecards: DataFrame) -> DataFrame:
    """Per manager and week: the people below, how many of them booked nothing, and the hours booked."""
    week = F.try_to_date(F.regexp_extract("week_ending_label", r"[0-9]{2}/[0-9]{2}/[0-9]{4}", 0), "MM/dd/yyyy")
    rows = data_rows(timecards).select("employee_num", week.alias("week_ending"), "hours").filter("week_ending IS NOT NULL")
    weeks = [r[0] for r in rows.select("week_ending").distinct().collect()]  # one per week of the calendar
    booked = (rows.join(employees.select("employee_num"), "employee_num").groupBy("employee_num", "week_ending")
              .agg(F.sum(F.coalesce("hours", F.lit(0.0))).alias("hours")).withColumn("present", F.lit(1).cast("bigint")))
    below = totals_below(employees, booked, "week_ending", ["hours", "present"])
    everyone = employees.select("employee_num", F.lit(0).alias("_all"), F.lit(1).cast("bigint").alias("people"))
    people = totals_below(employees, everyone, "_all", ["people"]).select("employee_num", "people")
    managers = (employees.filter("employee_num <> supervisor_num").select(F.col("supervisor_num").alias("employee_num"))
                .distinct().join(employees.select("employee_num"), "employee_num", "left_semi").join(people, "employee_num"))
    each = managers.withColumn("week_ending", F.explode(F.array(*[F.lit(w) for w in weeks]).cast("array<date>")))
    return each.join(below, ["employee_num", "week_ending"], "left").select(
        F.col("employee_num").alias("manager_num"), "week_ending", "people",
        (F.col("people") - F.coalesce("present", F.lit(0))).alias("missing"), F.coalesce("hours", F.lit(0.0)).alias("hours"))


def organisation_hours_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weekly hours of every manager's whole organisation."""
    return organisation_hours(read_table(spark, base_dir, "employees"), read_table(spark, base_dir, "timecards"))


def employee_management_chain_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every employee's chain to the top."""
    return management_chains(read_table(spark, base_dir, "employees"))


# ------------------------------------------------------ reference SQL (DuckDB)

EMPLOYEE_MANAGEMENT_CHAIN_SQL = """
WITH RECURSIVE walk(start, cur, depth, path) AS (
  SELECT employee_num, employee_num, 0, [employee_num] FROM employees
  UNION ALL
  SELECT w.start, e.supervisor_num, w.depth + 1, list_append(w.path, e.supervisor_num)
  FROM walk w JOIN employees e ON e.employee_num = w.cur
  WHERE e.supervisor_num IS NOT NULL AND NOT list_contains(w.path, e.supervisor_num)
    AND e.supervisor_num IN (SELECT employee_num FROM employees)
), last AS (
  SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY start
)
SELECT l.start AS employee_num,
       CASE WHEN e.supervisor_num IS NULL OR e.supervisor_num NOT IN (SELECT employee_num FROM employees)
            THEN l.cur END AS top_num,
       CAST(CASE WHEN e.supervisor_num IS NULL OR e.supervisor_num NOT IN (SELECT employee_num FROM employees)
            THEN l.depth END AS INTEGER) AS depth,
       CASE WHEN e.supervisor_num IS NULL THEN 'root'
            WHEN e.supervisor_num NOT IN (SELECT employee_num FROM employees) THEN 'dangling'
            ELSE 'cycle' END AS ends
FROM last l JOIN employees e ON e.employee_num = l.cur
"""

ORGANISATION_HOURS_SQL = """
WITH RECURSIVE below(top, num) AS (
  SELECT s.employee_num, e.employee_num FROM employees e JOIN employees s ON e.supervisor_num = s.employee_num
  UNION SELECT b.top, e.employee_num FROM below b JOIN employees e ON e.supervisor_num = b.num),
org AS (SELECT * FROM below WHERE top <> num),
t AS (SELECT employee_num, coalesce(hours, 0) AS hours,
        try_strptime(nullif(regexp_extract(week_ending_label, '[0-9]{2}/[0-9]{2}/[0-9]{4}'), ''), '%m/%d/%Y')::DATE AS week
      FROM timecards QUALIFY row_no < max(row_no) OVER (PARTITION BY source_file)),
m AS (SELECT top, count(*) AS people FROM org GROUP BY top),
h AS (SELECT top, week, sum(hours) AS hours, count(DISTINCT num) AS present
      FROM org JOIN t ON t.employee_num = org.num WHERE week IS NOT NULL GROUP BY ALL)
SELECT m.top, w.week, people, people - coalesce(present, 0), coalesce(hours, 0)
FROM m CROSS JOIN (SELECT DISTINCT week FROM t WHERE week IS NOT NULL) w LEFT JOIN h ON h.top = m.top AND h.week = w.week
"""
