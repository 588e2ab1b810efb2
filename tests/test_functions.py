"""Column functions against plain-Python versions over generated and awkward inputs."""

import datetime as dt
import decimal
import re
import urllib.parse

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dossier.functions.dates import reporting_window, time_of_day
from dossier.functions.numbers import lenient_int, lenient_number, parse_amount, round_money
from dossier.functions.text import (file_key, first_token, letters_only, pad_code, percent_encode, scrub_controls,
                                    space_before_signs)
from dossier.plans.expense import window_of

AWKWARD = ["", " ", "1, 234.50", "1e3", "(5)", "-", "-12.9", "0.9999999", "1,200", "abc", "+7", ".5", "5.",
           "1E-2", "nan", "1d", "Infinity", "a_b_c_d_e.v2.xlsx", "a_b.xlsx", "no_dot", "AB - cash", "AB",
           "a\tb\r\nc\\nd\\te", "Núñez, José 2", "A%2C%20B", "R&D a*b~c/é", "A+B-C", "+X", "42", "1234567",
           "Rafa O'Brien", "Zoë", "日本語", "x" * 300]


def _py_lenient(s):
    if s is None:
        return None
    t = s.replace(" ", "").replace(",", "")
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return decimal.Decimal(t).quantize(decimal.Decimal("0.000001"))
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return decimal.Decimal(repr(float(t))).quantize(decimal.Decimal("0.000001"))
    return None


def _py_int(s):
    if s is None:
        return -1
    t = s.replace(" ", "").replace(",", "")
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return int(float(t))
    return None


def _py_key(name):
    return "_".join(name.split(".")[0].split("_")[:4])


def _check(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select("s", lenient_number("s").alias("num"), lenient_int("s").alias("int"),
                    file_key("s").alias("key"), letters_only("s").alias("letters"),
                    scrub_controls("s").alias("scrub"), pad_code("s").alias("pad"),
                    first_token("s").alias("tok"), percent_encode("s").alias("enc"),
                    space_before_signs("s").alias("signs")).collect()
    for r in got:
        s = r["s"]
        assert r["num"] == _py_lenient(s), s
        assert r["int"] == _py_int(s), s
        if s is None:
            continue
        assert r["key"] == _py_key(s), s
        assert r["letters"] == "".join(ch for ch in s if ch.isalpha()), s
        assert r["scrub"] == re.sub(r"[\t\r\n]|\\[tnr]", " ", s), s
        assert r["pad"] == (s.rjust(5, "0") if len(s) < 5 else s), s
        assert r["tok"] == s.split("-", 1)[0], s
        assert r["enc"] == urllib.parse.quote(s, safe=""), s
        assert r["signs"] == s.replace("+", " +").replace("-", " -"), s


def test_awkward_values(spark):
    _check(spark, AWKWARD + [None])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZ09 .,_-+eE\t\n\\()é日%*~/")), max_size=12), min_size=20,
                max_size=60))
def test_generated_values(spark, values):
    _check(spark, values)


def test_strict_amount_and_rounding(spark):
    df = spark.createDataFrame([("1,234.50",), ("2.675",), ("-0.005",), (None,)], "s string")
    got = [r[0] for r in df.select(round_money(parse_amount("s"))).collect()]
    assert got == [decimal.Decimal("1234.50"), decimal.Decimal("2.68"), decimal.Decimal("-0.01"), None]
    bad = spark.createDataFrame([("abc",)], "s string")
    try:
        bad.select(parse_amount("s")).collect()
        raise AssertionError("bad amount did not stop the job")
    except Exception as exc:
        assert "not a number" in str(exc)


def test_reporting_window_every_day(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(0, 365 * 6, 3)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select("d", reporting_window(F.col("d")).alias("w")).collect()
    for r in got:
        assert (r["w"]["from_date"], r["w"]["to_date"]) == window_of(r["d"])


def test_time_of_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5),), (dt.datetime(2024, 1, 2, 3, 4, 5, 250000),)],
                               "t timestamp_ntz")
    assert [r[0] for r in df.select(time_of_day("t")).collect()] == ["03:04:05", "03:04:05.250000"]


def test_view_link_and_date_columns(spark):
    from dossier.functions.dates import coerce_date_columns
    from dossier.functions.text import view_link

    df = spark.createDataFrame([("R&D a*b~c/é", "x, y z")], "v string, p string")
    url = df.select(view_link("https://dash.example.com/views", F.col("v"), {"Region": F.col("p")})).collect()[0][0]
    assert url == "https://dash.example.com/views/R%26D%20a%2Ab~c%2F%C3%A9?Region=x%2C%20y%20z"
    light = df.select(view_link("https://d.example.com", F.col("p"), encoding="light", text="Open")).collect()[0][0]
    assert light == '<a href="https://d.example.com/x%20y%20z">Open</a>'
    dates = spark.createDataFrame([("2024-01-02T03:04:05", "0000-00-00T00:00:00", "x", "y")],
                                  "`Submit Date` string, `Exported Date` string, `Updated By` string, Name string")
    got = coerce_date_columns(dates).collect()[0]
    assert got[0] == dt.datetime(2024, 1, 2, 3, 4, 5) and got[1] is None and got[2] is None and got[3] == "y"
    assert coerce_date_columns(dates, exclude=("Updated By",)).collect()[0][2] == "x"


def test_numbers_are_exact_and_end_with_the_text(spark):
    from dossier.functions.numbers import is_amount_text

    texts = ["9007199254740993", "-0.9999999", ".5", "12.5\n", "1e3"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string").orderBy("i")
    got = df.select(lenient_int("s").alias("whole"), is_amount_text("s").alias("amount")).collect()
    assert [r["whole"] for r in got] == [9007199254740993, 0, 0, None, 1000]
    assert [r["amount"] for r in got] == [True, True, True, False, False]
