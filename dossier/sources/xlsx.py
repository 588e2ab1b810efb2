"""A small Office Open XML workbook decoder used inside Spark tasks.

Reads the first (or a named) sheet: shared, inline and rich-text strings,
sparse cells placed by their reference, cached formula values, booleans and
date-styled numbers (1900 and 1904 epochs). Values come back as text, as a
landing table holds them.
"""

from __future__ import annotations

import datetime as _dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections import Counter
from xml.parsers import expat

_M = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_R = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PR = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48))
_ROW_TAGS = re.compile(rb"<(row|sheetData)[\s/>]")
_CHUNK_BYTES = 1 << 20


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_M}t"))


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.iter(f"{_M}numFmt")}
    dated = set()
    xfs = root.find(f"{_M}cellXfs")
    for i, xf in enumerate(xfs if xfs is not None else []):
        fmt = int(xf.get("numFmtId", "0"))
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", custom.get(fmt, "")).lower()
        if fmt in _DATE_FORMAT_IDS or (fmt in custom and re.search(r"[dmyhs]", code)):
            dated.add(i)
    return dated


def _sheet_path(zf: zipfile.ZipFile, sheet: str | int) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = list(wb.iter(f"{_M}sheet"))
    chosen = sheets[sheet] if isinstance(sheet, int) else next(s for s in sheets if s.get("name") == sheet)
    rid = chosen.get(f"{_R}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.iter(f"{_PR}Relationship") if r.get("Id") == rid)
    return target.lstrip("/") if target.startswith("/") else "xl/" + target


def sheet_names(content: bytes) -> list[str]:
    """The workbook's sheet names in order."""
    workbook = ET.fromstring(zipfile.ZipFile(io.BytesIO(content)).read("xl/workbook.xml"))
    return [sheet.get("name") for sheet in workbook.iter(f"{_M}sheet")]


def _elements(zf: zipfile.ZipFile, path: str, tag: str):
    """The elements of one kind, one at a time; each is forgotten once the next is asked for."""
    parents = []
    for event, element in ET.iterparse(zf.open(path), events=("start", "end")):
        if event == "start":
            parents.append(element)
            continue
        parents.pop()
        if element.tag == tag:
            yield element
            parents[-1].clear()


def read_rows(content: bytes, sheet: str | int = 0):
    """Yield ``(row_no, cells)`` for every row of the sheet; ``cells`` is a list of text or None."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    names = set(zf.namelist())
    shared = []
    if "xl/sharedStrings.xml" in names:
        shared = [_text(si) for si in _elements(zf, "xl/sharedStrings.xml", f"{_M}si")]
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = wb.find(f"{_M}workbookPr")
    epoch = _dt.datetime(1904, 1, 1) if pr is not None and pr.get("date1904") in ("1", "true") \
        else _dt.datetime(1899, 12, 30)
    dated = _date_styles(zf)
    for row in _elements(zf, _sheet_path(zf, sheet), f"{_M}row"):
        cells = {}
        for c in row.iter(f"{_M}c"):
            kind, style = c.get("t"), int(c.get("s", "0"))
            v = c.find(f"{_M}v")
            if kind == "inlineStr":
                value = _text(c.find(f"{_M}is"))
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind == "b":
                value = "TRUE" if v.text == "1" else "FALSE"
            elif kind in ("str", "e"):
                value = v.text
            elif style in dated:
                stamp = epoch + _dt.timedelta(days=float(v.text))
                value = stamp.strftime("%Y-%m-%d %H:%M:%S") if stamp.time() != _dt.time() or "." in v.text \
                    else stamp.strftime("%Y-%m-%d")
            else:
                value = v.text
            cells[_col_index(c.get("r"))] = value
        row_no = int(row.get("r"))
        width = max(cells) + 1 if cells else 0
        yield row_no, ([cells.get(i) for i in range(width)] if cells else None)


def count_rows(content: bytes, sheet: str | int = 0) -> int:
    """The number of rows of the sheet, as :func:`read_rows` finds them, without decoding a cell.

    The document is still parsed to its end, so a broken one is noticed. Row tags
    are counted in its text; where that could mislead, the rows are read.
    """
    zf, found, unusual, rest = zipfile.ZipFile(io.BytesIO(content)), Counter(), [], b""
    parser = expat.ParserCreate()
    parser.CommentHandler = parser.StartCdataSectionHandler = parser.StartDoctypeDeclHandler = (
        lambda *_: unusual.append(True))
    with zf.open(_sheet_path(zf, sheet)) as xml:
        while chunk := xml.read(_CHUNK_BYTES):
            parser.Parse(chunk)
            text = rest + chunk
            last = max(text.rfind(b"<"), 0)  # this tag may go on in the next chunk
            found.update(_ROW_TAGS.findall(text, 0, last))
            rest = text[last:]
    parser.Parse(b"", True)
    # Tags with a prefix, or in another encoding, do not show.
    if unusual or not found[b"sheetData"]:
        return sum(1 for _ in read_rows(content, sheet))
    return found[b"row"]
