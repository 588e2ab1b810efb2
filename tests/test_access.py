"""Access review against reference SQL, plus hand-built edge cases."""

import datetime as dt
import re

from dossier.plans import access as A

AS_OF = A.DEFAULT_AS_OF


def test_watched_memberships(spark, sf001, compare):
    compare(A.watched_memberships_job(spark, sf001), sf001, A.WATCHED_MEMBERSHIPS_SQL.format(as_of=AS_OF))


def test_member_managers(spark, sf001, compare):
    compare(A.member_managers_job(spark, sf001), sf001, A.MEMBER_MANAGERS_SQL.format(as_of=AS_OF))


def test_group_admin_lists(spark, sf001, compare):
    compare(A.group_admin_lists_job(spark, sf001), sf001, A.GROUP_ADMIN_LISTS_SQL)


def test_access_review(spark, sf001, odd_dir, compare):
    compare(A.access_review_job(spark, sf001), sf001, A.ACCESS_REVIEW_SQL.format(as_of=AS_OF))
    compare(A.access_review_job(spark, odd_dir), odd_dir, A.ACCESS_REVIEW_SQL.format(as_of=AS_OF))


def test_daily_counts(spark, sf001, compare):
    got = A.access_review_daily_counts_job(spark, sf001)
    compare(got, sf001, A.ACCESS_REVIEW_DAILY_COUNTS_SQL.format(start=A.SPAN_START, end=A.SPAN_END))


def test_digest_counts(spark, sf001, compare):
    got = A.access_review_digests_job(spark, sf001).drop("body_html")
    compare(got, sf001, A.ACCESS_REVIEW_DIGEST_COUNTS_SQL.format(as_of=AS_OF))


def test_edge_cases(spark):
    # Made-up members, employees and roster for the test.
    members = spark.createDataFrame([
        ("REPORTING_EDW_ADMIN", 1, dt.datetime(2024, 1, 30, 23, 59), "true", "Employee"),   # 1 day
        ("REPORTING_EDW_ADMIN", 1, dt.datetime(2024, 1, 30, 23, 59), "true", "Employee"),   # repeat kept
        ("REPORTING_EDW_ADMIN", 2, dt.datetime(2024, 1, 31, 0, 1), "true", "Employee"),     # 0 days
        ("REPORTING_EDW_ADMIN", 3, dt.datetime(2024, 1, 20), "true", None),                 # NULL type drops
        ("REPORTING_EDW_ADMIN ", 1, dt.datetime(2024, 1, 20), "true", "Employee"),          # trailing space
        ("PLANNING_CUBE_IT_ADMIN", 4, dt.datetime(2024, 1, 1), "true", "Contractor"),       # no supervisor row
        ("PLANNING_CUBE_IT_ADMIN", 1, dt.datetime(2024, 1, 1), "TRUE", "Employee"),         # flag case
        ("BI_FINANCE_SITE_ADMIN", 1, dt.datetime(2024, 1, 27), "true", "Employee"),         # 4 days
    ], "group_name string, employee_num long, created_at timestamp_ntz, is_member string, employee_type string")
    employees = spark.createDataFrame([
        (1, "Ann", None, 10), (2, "Bo", "Li", 10), (3, "Cy", "Ng", 10), (4, "Di", "Ek", 99), (10, None, "Boss", None),
    ], "employee_num long, first_name string, last_name string, supervisor_num long")
    roster = spark.createDataFrame([
        ("REPORTING_EDW_ADMIN", "zed", "example.com", "true"),
        ("REPORTING_EDW_ADMIN", "amy", " example.com", "true"),
        ("REPORTING_EDW_ADMIN", "bob", "example.com", "TRUE"),
        ("BI_FINANCE_SITE_ADMIN", "cat", "example.com", "false"),
    ], "group_name string, user_id string, email_domain string, is_admin string")
    review = A.access_review(members, employees, roster, "2024-01-31")
    got = sorted(tuple(r) for r in review.collect())
    assert got == sorted([
        ("REPORTING_EDW_ADMIN", "amy@ example.com;zed@example.com", "Ann ", " Boss", 1, A.ESCALATION_TEXTS[0]),
        ("REPORTING_EDW_ADMIN", "amy@ example.com;zed@example.com", "Ann ", " Boss", 1, A.ESCALATION_TEXTS[0]),
        ("BI_FINANCE_SITE_ADMIN", None, "Ann ", " Boss", 4, A.ESCALATION_TEXTS[3]),
    ])
    digests = {r["group_name"]: r for r in A.review_digests(review).collect()}
    assert digests["BI_FINANCE_SITE_ADMIN"]["deliverable"] is False
    assert digests["REPORTING_EDW_ADMIN"]["members"] == 2
    assert digests["REPORTING_EDW_ADMIN"]["body_html"].count("<tr>") == 3


def test_digest_html_escapes_and_orders(spark):
    # Made-up review rows for the test.
    review = spark.createDataFrame([
        ("G", "a@example.com", "Zoe <Z>", "M & N", 2, "act"),
        ("G", "a@example.com", "Al", None, 5, "act"),
        ("G", "a@example.com", "Bea", "M", 5, "act"),
    ], "group_name string, group_admin string, member string, manager string, days int, action string")
    body = A.review_digests(review).collect()[0]["body_html"]
    assert body.index("Al") < body.index("Bea") < body.index("Zoe")
    assert "Zoe &lt;Z&gt;" in body and "M &amp; N" in body and "<td></td>" in body


def test_long_digests_are_cut_into_messages(spark):
    # Made-up review rows for the test.
    rows = [("G", "a@example.com", f"member {i:02}", None, i // 3, "act") for i in range(25)] + [
        ("H", None, "alone", "M", 1, "act")]
    review = spark.createDataFrame(
        rows, "group_name string, group_admin string, member string, manager string, days int, action string")
    found = {(r.group_name, r.part_no): r for r in A.digest_messages(review, page_size=10).collect()}
    assert {k: (r.members, r.deliverable) for k, r in found.items()} == {
        ("G", 1): (10, True), ("G", 2): (10, True), ("G", 3): (5, True), ("H", 1): (1, False)}
    assert found["G", 3].subject == found["G", 1].subject + " - part 3"
    whole = {r.group_name: r for r in A.review_digests(review).collect()}
    shown = [re.findall("member [0-9]+", found["G", i].body_html) for i in (1, 2, 3)]
    assert sum(shown, []) == re.findall("member [0-9]+", whole["G"].body_html)
    assert found["H", 1].body_html == whole["H"].body_html and found["G", 1].subject == whole["G"].subject
