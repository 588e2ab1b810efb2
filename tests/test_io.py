"""Sources and sinks: round trips through real files in a fresh folder, and
hand-written workbook XML so a mistake shared by the encoder and decoder
cannot hide."""

import datetime as dt
import decimal
import io
import os
import tempfile
import zipfile

import pytest
from dossier.operators.layout import fill_sentinels, rename_columns, select_layout
from dossier.sinks.publish import publish_window, read_published
from dossier.sources.xlsx import read_rows


def _fresh():
    return tempfile.mkdtemp(prefix="dossier-io-")


def _hand_workbook(date1904=False) -> bytes:
    ns = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    files = {
        "xl/workbook.xml": f'<workbook xmlns="{ns}" xmlns:r="{rel}"><workbookPr date1904="{int(date1904)}"/>'
                           f'<sheets><sheet name="Other" sheetId="2" r:id="rId7"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                                      'relationships"><Relationship Id="rId7" Target="worksheets/data.xml" '
                                      'Type="x"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{ns}"><si><t>Flow</t></si><si><r><t>A+</t></r><r><t>B</t></r></si></sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{ns}"><numFmts><numFmt numFmtId="170" formatCode="yyyy-mm-dd hh:mm"/>'
                         f'</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/></cellXfs>'
                         f'</styleSheet>',
        "xl/worksheets/data.xml": f'<worksheet xmlns="{ns}"><sheetData>'
                                  '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>x</t></is></c></row>'
                                  '<row r="3"><c r="B3" t="s"><v>1</v></c><c r="C3" s="1"><v>45356</v></c>'
                                  '<c r="D3" s="2"><v>45356.5</v></c><c r="E3" t="b"><v>1</v></c>'
                                  '<c r="F3" t="str"><f>A1</f><v>Flow</v></c></row></sheetData></worksheet>',
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for k, v in files.items():
            zf.writestr(k, v)
    return buf.getvalue()


def test_hand_written_workbook():
    got = list(read_rows(_hand_workbook()))
    assert got == [(1, ["Flow", None, "x"]), (3, [None, "A+B", "2024-03-05", "2024-03-05 12:00:00", "TRUE", "Flow"])]
    assert list(read_rows(_hand_workbook(True)))[1][1][2] == "2028-03-06"


def test_publish_replaces_window(spark):
    out = os.path.join(_fresh(), "pub")
    rows = spark.createDataFrame([("x", 1)], "k string, v int")
    publish_window(rows, out, dt.date(2024, 1, 1), "2024-01-16")
    publish_window(rows.union(rows), out, dt.date(2024, 4, 1), "2024-04-16")
    publish_window(spark.createDataFrame([("y", 2)], "k string, v int"), out, dt.date(2024, 1, 1), "2024-02-01")
    got = sorted((str(r["from_date"]), r["k"]) for r in read_published(spark, out).collect())
    assert got == [("2024-01-01", "y"), ("2024-04-01", "x"), ("2024-04-01", "x")]
    publish_window(rows.limit(0), out, dt.date(2024, 1, 1), "2024-02-16")
    got = sorted((str(r["from_date"]), r["k"]) for r in read_published(spark, out).collect())
    assert got == [("2024-04-01", "x"), ("2024-04-01", "x")]


def test_layout_helpers(spark):
    df = spark.createDataFrame([(None, None, 1)], "a string, t timestamp_ntz, n int")
    with pytest.raises(ValueError):
        select_layout(df, ["a", "missing"])
    filled = fill_sentinels(df, {"a": "-", "t": "-"}).collect()[0]
    assert (filled["a"], filled["t"], filled["n"]) == ("-", "-", 1)
    assert rename_columns(df, names=["x", "y", "z"]).columns == ["x", "y", "z"]
    assert rename_columns(df, {"a": "b", "nope": "c"}).columns == ["b", "t", "n"]


def test_publishing_a_run_again_shows_its_rows_once(spark, tmp_path):
    rows = spark.createDataFrame([("x", 1), ("y", 2)], "k string, v int")
    for _ in range(2):
        publish_window(rows, str(tmp_path), dt.date(2024, 1, 1), "2024-01-16")
    # A run that broke off before it was recorded.
    (rows.selectExpr("date'2024-01-01' from_date", "'unrecorded' attempt", "*").write.mode("append")
     .partitionBy("from_date").parquet(f"{tmp_path}/rows"))
    assert sorted(r["k"] for r in read_published(spark, str(tmp_path)).collect()) == ["x", "y"]
