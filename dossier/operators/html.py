"""HTML tables and lists for digest mail, rendered per group with Spark
string functions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dossier.functions.text import html_escape

TABLE_OPEN = '<table border="1" cellpadding="4" style="border-collapse: collapse">'


def html_cell(c: Column, attributes: str = "", blank: str = "") -> Column:
    """One escaped ``<td>`` cell; NULL and empty text show as ``blank``."""
    text = html_escape(c.cast("string"))
    return F.concat(F.lit(f"<td{attributes}>"), F.when(text != "", text).otherwise(blank), F.lit("</td>"))


def heading_row(headings: list[str], attributes: dict[str, str] | None = None) -> str:
    """The ``<tr>`` of ``<th>`` headings (escaped)."""
    import html

    extra = attributes or {}
    return "<tr>" + "".join(f"<th{extra.get(h, '')}>{html.escape(h, quote=True)}</th>" for h in headings) + "</tr>"


def html_table(df: DataFrame, by: list[str], columns: list[tuple[str, Column]], order: list[Column],
               name: str = "html", attributes: dict[str, str] | None = None, table_open: str = TABLE_OPEN,
               blank: str = "") -> DataFrame:
    """One HTML table per group: a heading row, then one row per input row in ``order`` (NULLs last).

    ``attributes`` gives a heading's column its cell attributes, such as
    ``{"Amount": ' align="right"'}``. Each row is rendered where it lives; the
    group only gathers finished ``<tr>`` strings, sorted by ``order``.
    """
    extra = attributes or {}
    cells = [html_cell(c, extra.get(h, ""), blank) for h, c in columns]
    keys = [k.alias(f"_k{i}{part}") for i, o in enumerate(order) for part, k in (("n", o.isNull()), ("v", o))]
    sort_key = F.struct(*keys, F.concat(F.lit("<tr>"), *cells, F.lit("</tr>")).alias("_tr"))
    rows = F.transform(F.array_sort(F.collect_list(sort_key)), lambda s: s["_tr"])
    body = F.concat(F.lit(table_open + heading_row([h for h, _ in columns], extra)), F.array_join(rows, ""), F.lit("</table>"))
    return df.groupBy(*by).agg(body.alias(name))


def html_list(df: DataFrame, by: list[str], item: str, ordered: bool = True, distinct: bool = False,
              name: str = "html") -> DataFrame:
    """One list per group: ``<ol>``/``<ul>`` with an escaped ``<li>`` per item in binary order."""
    tag = "ol" if ordered else "ul"
    gather = F.collect_set if distinct else F.collect_list
    items = F.array_sort(gather(F.col(item)))
    lis = F.transform(items, lambda x: F.concat(F.lit("<li>"), html_escape(x), F.lit("</li>")))
    body = F.concat(F.lit(f"<{tag}>"), F.array_join(lis, ""), F.lit(f"</{tag}>"))
    return df.groupBy(*by).agg(F.size(items).cast("bigint").alias("files"), body.alias(name))


def numbered_list(df: DataFrame, by: list[str], item: str, number: str, name: str = "html") -> DataFrame:
    """One ``<ol>`` per group in the order of ``number``, starting at the group's smallest number."""
    items = F.transform(F.array_sort(F.collect_list(F.struct(number, item))),
                        lambda s: F.concat(F.lit("<li>"), html_escape(s[item]), F.lit("</li>")))
    first = F.min(number)
    body = F.concat(F.lit('<ol start="'), first.cast("string"), F.lit('">'), F.array_join(items, ""), F.lit("</ol>"))
    return df.groupBy(*by).agg(first.alias("first_number"), F.count(F.lit(1)).alias("files"), body.alias(name))
