"""Text functions: names, keys, cleaning, encoding and templates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dossier.functions.common import as_column


def concat_text(*parts) -> Column:
    """Concatenate columns and literals, a NULL part counting as empty text."""
    cols = []
    for p in parts:
        if isinstance(p, Column):
            cols.append(F.coalesce(p.cast("string"), F.lit("")))
        else:
            cols.append(F.lit(str(p)))
    return F.concat(*cols)


def full_name(first, last) -> Column:
    """``first`` + space + ``last``; a NULL part is empty, text otherwise untouched."""
    return concat_text(as_column(first), " ", as_column(last))


def file_key(name, parts: int = 4) -> Column:
    """Text before the first ``.``, then its first ``parts`` ``_``-separated parts."""
    stem = F.substring_index(as_column(name), ".", 1)
    return F.substring_index(stem, "_", parts)


def first_token(c, sep: str = "-") -> Column:
    """Text before the first ``sep``, untrimmed ('AB - cash' gives 'AB ')."""
    return F.substring_index(as_column(c), sep, 1)


# Tab, CR and LF characters, and the two-character escapes backslash-t/n/r.
CONTROL_PATTERN = r"[\t\r\n]|\\[tnr]"


def scrub_controls(c) -> Column:
    """Each control character or backslash escape becomes one space (CR LF gives two)."""
    return F.regexp_replace(as_column(c), CONTROL_PATTERN, " ")


def space_before_signs(c) -> Column:
    """A space before every ``+`` and ``-`` ('A+B-C' gives 'A +B -C')."""
    return F.replace(F.replace(as_column(c), F.lit("+"), F.lit(" +")), F.lit("-"), F.lit(" -"))


def replace_literals(c, pairs) -> Column:
    """Apply literal replacements in order."""
    out = as_column(c)
    for old, new in pairs:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def pad_code(c, width: int = 5) -> Column:
    """Left-pad a code shorter than ``width`` with zeros; longer or NULL values are unchanged."""
    col = as_column(c)
    return F.when(F.length(col) < width, F.lpad(col, width, "0")).otherwise(col)


def letters_only(c) -> Column:
    """Keep only Unicode letters, in order ('Rafa O'Brien' gives 'RafaOBrien')."""
    return F.regexp_replace(as_column(c), r"[^\p{L}]", "")


def percent_encode(c) -> Column:
    """Full percent-encoding, with space as ``%20`` and ``~`` left as is."""
    enc = F.url_encode(as_column(c))
    return F.replace(F.replace(F.replace(enc, F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A")),
                     F.lit("%7E"), F.lit("~"))


def light_encode(c) -> Column:
    """The light link style: commas removed and spaces turned into ``%20``."""
    return F.replace(F.replace(as_column(c), F.lit(","), F.lit("")), F.lit(" "), F.lit("%20"))


def html_escape(c) -> Column:
    """Escape ``&``, ``<``, ``>`` and ``"`` for HTML text."""
    out = F.replace(as_column(c).cast("string"), F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    return F.replace(out, F.lit('"'), F.lit("&quot;"))


def replace_extension(name, new_ext: str) -> Column:
    """Replace the last extension, in any case, with ``new_ext`` (``a.v1.XLSX`` gives ``a.v1.csv``)."""
    return F.regexp_replace(as_column(name), r"\.[^./]*$", new_ext)


def render_template(template: str, **values) -> Column:
    """Fill ``{name}`` fields of a subject, body or file-name template from columns or literals."""
    import re

    pieces = []
    pos = 0
    for m in re.finditer(r"\{(\w+)\}", template):
        if m.start() > pos:
            pieces.append(template[pos:m.start()])
        pieces.append(as_column(values[m.group(1)]) if not isinstance(values[m.group(1)], str)
                      else F.lit(values[m.group(1)]))
        pos = m.end()
    if pos < len(template):
        pieces.append(template[pos:])
    cols = [F.lit(p) if isinstance(p, str) else F.coalesce(p.cast("string"), F.lit("")) for p in pieces]
    return F.concat(*cols) if cols else F.lit("")


def snake_case(heading: str) -> str:
    """A report heading as a column name ('Approved Amount (USD)' gives 'approved_amount_usd')."""
    import re

    return re.sub(r"[^0-9a-z]+", "_", heading.lower()).strip("_")


def view_link(base: str, view, params: dict | None = None, text=None, encoding: str = "percent") -> Column:
    """A filtered dashboard-view URL ``<base>/<view>?k=v&...``, optionally as an HTML anchor.

    ``encoding='percent'`` fully percent-encodes values; ``'light'`` only drops
    commas and turns spaces into ``%20``.
    """
    enc = percent_encode if encoding == "percent" else light_encode
    parts = [F.lit(base.rstrip("/") + "/"), enc(as_column(view))]
    for i, (key, value) in enumerate((params or {}).items()):
        parts += [F.lit(("?" if i == 0 else "&") + key + "="), enc(as_column(value) if not isinstance(value, str)
                                                                   else F.lit(value))]
    url = F.concat(*parts)
    if text is None:
        return url
    label = as_column(text) if not isinstance(text, str) else F.lit(text)
    return F.concat(F.lit('<a href="'), html_escape(url), F.lit('">'), html_escape(label), F.lit("</a>"))
