"""Expense pages to lines, windows, summaries and publishing, checked against
a plain-Python reading of the same pages."""

import datetime as dt
import decimal
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import duckdb
import pytest

from dossier.functions.dates import reporting_window
from dossier.plans import expense as E
from tests.conftest import rows_of

NS = "{urn:schemas-microsoft-com:xml-analysis:rowset}"
D = decimal.Decimal


def _ts(text):
    if text is None:
        return None
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return None


def brute_lines(base):
    """Every Row of every page, bound and typed in plain Python."""
    con = duckdb.connect()
    pages = con.execute(f"SELECT page_id, query_id, page_no, schema_xml, rowset FROM '{base}/expense_pages.parquet'"
                        ).fetchall()
    headings = {}
    for pid, q, pno, sx, _ in sorted(pages, key=lambda p: p[2]):
        if sx is not None and q not in headings:
            root = ET.fromstring(sx)
            hs = [v for el in root.iter() for k, v in el.attrib.items() if k.endswith("columnHeading")]
            headings[q] = [h for h in hs if h not in E.HIDDEN_HEADINGS]
    out = []
    for pid, q, pno, _, rs in pages:
        if q not in headings:
            continue
        for i, row in enumerate(ET.fromstring(rs).findall(f"{NS}Row"), 1):
            cells = {c.tag.replace(NS, ""): c.text for c in row}
            rec = {"page_id": pid, "query_id": q, "page_no": pno, "row_in_page": i}
            for heading, name, kind in E.EXPENSE_LAYOUT:
                idx = headings[q].index(heading) if heading in headings[q] else -1
                v = cells.get(f"Column{idx}") or None
                rec[name] = _ts(v) if kind == "timestamp" else (D(v.replace(",", "")) if kind == "decimal" and v else v)
            out.append(rec)
    return out


def window_py(d):
    to = d.replace(day=15) if d.day > 15 else d.replace(day=1) - dt.timedelta(days=1)
    return to.replace(month=3 * ((to.month - 1) // 3) + 1, day=1), to


def summary_py(lines, lo, hi):
    groups = defaultdict(lambda: D(0))
    for r in lines:
        if r["submit_date"] is None or not (lo <= r["submit_date"].date() <= hi):
            continue
        key = tuple("-" if r[k] is None else (r[k].strftime("%Y-%m-%d %H:%M:%S") if isinstance(r[k], dt.datetime)
                                             else r[k]) for k in E.SUMMARY_KEYS)
        groups[key] += r["approved_amount_usd"] or 0
    return {k: v.quantize(D("0.01"), rounding=decimal.ROUND_HALF_UP) for k, v in groups.items()}


@pytest.fixture(scope="module")
def lines001(sf001):
    return brute_lines(sf001)


def test_lines_match_python_parse(spark, sf001, lines001):
    got = rows_of(E.expense_rowset_lines_job(spark, sf001))
    cols = ["page_id", "query_id", "page_no", "row_in_page"] + [n for _, n, _ in E.EXPENSE_LAYOUT]
    expect = Counter(tuple(rows_of_value(r[c]) for c in cols) for r in lines001)
    assert got == expect


def rows_of_value(v):
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, D):
        return v.normalize()
    return v


def test_summary_and_report(spark, sf001, lines001):
    lo, hi = window_py(dt.date.fromisoformat(E.DEFAULT_AS_OF))
    expect = summary_py(lines001, lo, hi)
    got = {tuple(r[k] for k in E.SUMMARY_KEYS): r["approved_amount_usd"]
           for r in E.expense_report_job(spark, sf001).collect()}
    assert got == expect
    detail = E.expense_detail_sheet_job(spark, sf001).collect()
    assert sum(r["approved_amount_usd"] or 0 for r in detail) >= 0
    assert len(detail) == sum(1 for r in lines001 if r["submit_date"] and lo <= r["submit_date"].date() <= hi)


def test_backfill_and_publish(spark, sf001, lines001):
    runs = E.backfill_run_dates("2024-01-01", "2025-12-16")
    assert len(runs) == 48
    expect = Counter()
    for d in runs:
        lo, hi = window_py(d)
        for k, v in summary_py(lines001, lo, hi).items():
            expect[(d.isoformat(), lo.isoformat(), hi.isoformat()) + k + (v.normalize(),)] += 1
    assert rows_of(E.expense_window_backfill_job(spark, sf001)) == expect
    published = {}
    for d in E.daily_run_dates("2024-01-01", "2025-12-31"):
        lo, hi = window_py(d)
        published[lo] = (hi, summary_py(lines001, lo, hi))
    expect = Counter()
    for lo, (hi, rows) in published.items():
        for k, v in rows.items():
            expect[(lo.isoformat(), hi.isoformat()) + k + (v.normalize(),)] += 1
    assert rows_of(E.expense_window_publish_job(spark, sf001)) == expect


@pytest.mark.parametrize("day,lo,hi", [
    ("2021-01-02", "2020-10-01", "2020-12-31"), ("2021-01-15", "2020-10-01", "2020-12-31"),
    ("2021-01-16", "2021-01-01", "2021-01-15"), ("2021-02-10", "2021-01-01", "2021-01-31"),
    ("2021-04-01", "2021-01-01", "2021-03-31"), ("2024-03-01", "2024-01-01", "2024-02-29"),
])
def test_reporting_window(spark, day, lo, hi):
    from pyspark.sql import functions as F

    r = spark.range(1).select(reporting_window(F.lit(dt.date.fromisoformat(day))).alias("w")).collect()[0]["w"]
    assert (r["from_date"].isoformat(), r["to_date"].isoformat()) == (lo, hi)
    assert tuple(x.isoformat() for x in E.window_of(day)) == (lo, hi)


def test_repeated_pages_and_quantiles(spark, sf001, lines001):
    rep = E.expense_repeated_pages_job(spark, sf001).collect()
    con = duckdb.connect()
    pages = con.execute(f"SELECT page_id, query_id, page_no, rowset FROM '{sf001}/expense_pages.parquet'").fetchall()
    expect = set()
    for pid, q, pno, rs in pages:
        if "<Row>" not in rs and "<Row " not in rs:
            continue
        earlier = [p[2] for p in pages if p[1] == q and p[2] < pno and p[3] == rs]
        if earlier:
            expect.add((pid, q, pno, min(earlier)))
    assert {tuple(r) for r in rep} == expect
    q = {r["business_unit"]: r for r in E.expense_amount_quantiles_job(spark, sf001).collect()}
    by_bu = defaultdict(list)
    for r in lines001:
        if r["approved_amount_usd"] is not None:
            by_bu[r["business_unit"]].append(float(r["approved_amount_usd"]))
    for bu, vals in by_bu.items():
        vals.sort()
        n = len(vals)
        assert q[bu]["n_lines"] == n
        for name, p in [("p25", 0.25), ("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == q[bu][name]]
            assert ranks and min(abs(r - p * n) for r in ranks) <= max(1, 0.01 * n) + 1


def test_rowset_edge_cases(spark):
    # Made-up pages for the test: reordered headings, absent and empty cells, entities, spaces.
    schema = ('<s xmlns:rs="urn:x"><e rs:columnHeading="Business Unit"/><e rs:columnHeading="Line Item Id"/>'
              '<e rs:columnHeading="ER Number"/><e rs:columnHeading="Approved Amount (USD)"/>'
              '<e rs:columnHeading="Submit Date"/></s>')
    rowset = ('<rowset xmlns="urn:schemas-microsoft-com:xml-analysis:rowset">'
              '<Row><Column0> R&amp;D </Column0><Column1>ER1</Column1><Column2>1,234.50</Column2>'
              '<Column3>0000-00-00T00:00:00</Column3></Row>'
              '<Row><Column0></Column0><Column2>2.675</Column2><Column3>2024-02-01T10:00:00</Column3></Row></rowset>')
    pages = spark.createDataFrame(
        [(1, "q", 0, dt.datetime(2024, 1, 1), False, schema, rowset),
         (2, "q", 1, dt.datetime(2024, 1, 1), True, None, '<rowset xmlns="urn:schemas-microsoft-com:xml-analysis:rowset"/>')],
        "page_id long, query_id string, page_no int, fetched_at timestamp_ntz, finished boolean, schema_xml string, "
        "rowset string")
    got = sorted(E.expense_lines(pages).collect(), key=lambda r: r["row_in_page"])
    assert len(got) == 2
    assert got[0]["business_unit"] == " R&D " and got[0]["er_number"] == "ER1"
    assert got[0]["approved_amount_usd"] == D("1234.5") and got[0]["submit_date"] is None
    assert got[1]["business_unit"] is None and got[1]["er_number"] is None
    summary = E.summarize(E.expense_lines(pages)).collect()
    assert {r["approved_amount_usd"] for r in summary} == {D("1234.50"), D("2.68")}
    assert {r["er_number"] for r in summary} == {"ER1", "-"}
    bad = pages.withColumn("rowset", pages["rowset"].substr(1, 0)).limit(0).unionByName(pages.limit(1).selectExpr(
        "page_id", "query_id", "page_no", "fetched_at", "finished", "schema_xml",
        "replace(rowset, '2.675', 'n/a') as rowset"))
    with pytest.raises(Exception):
        E.expense_lines(bad).collect()
