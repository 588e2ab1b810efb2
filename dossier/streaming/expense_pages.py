"""Expense result pages parsed as they arrive, once each, surviving restarts.

A page can arrive before its query's schema page. Pages are keyed by query
and a salt taken from the page id, so a query with very many pages spreads
over ``salts`` state groups (and tasks). A schema page's headings (not its
XML) are copied to every salt of its query. Each group's state keeps the
visible headings once they are seen (a few hundred bytes) and holds pages
that arrived too early until they are. Pairing is all the Python does; XML
parsing and typing run JVM-side after the stateful step.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from dossier.plans.expense import EXPENSE_LAYOUT, HIDDEN_HEADINGS
from dossier.session import scratch_path
from dossier.sources.rowset import typed_rows, visible_headings
from dossier.streaming.common import run_to_table, table_stream

PAIRED_SCHEMA = "page_id long, query_id string, page_no int, rowset string, headings array<string>"
STATE_SCHEMA = "head_page int, headings array<string>, pending_ids array<long>, pending_nos array<int>, " \
               "pending_rowsets array<string>"
META = ["page_id", "query_id", "page_no"]


def _pair(key, chunks, state):
    """Attach the query's headings to its pages; hold pages until the schema page is seen."""
    if state.exists:
        head_page, headings, p_ids, p_nos, p_rows = state.get
        headings = list(headings) if headings is not None else None
        pending = pd.DataFrame({"page_id": list(p_ids or []), "page_no": list(p_nos or []),
                                "rowset": list(p_rows or [])})
    else:
        head_page, headings = None, None
        pending = pd.DataFrame({"page_id": [], "page_no": [], "rowset": []})
    out = []
    for pdf in chunks:
        schema_pages = pdf[pdf["headings"].notna()]
        if len(schema_pages):
            first = schema_pages.sort_values("page_no").iloc[0]
            if head_page is None or int(first["page_no"]) < head_page:
                head_page, headings = int(first["page_no"]), list(first["headings"])
        pages = pdf.loc[~pdf["_copy"].astype(bool), ["page_id", "page_no", "rowset"]]
        if headings is None:
            pending = pd.concat([pending, pages], ignore_index=True)
            continue
        if len(pending):
            pages = pd.concat([pending, pages], ignore_index=True)
            pending = pending.iloc[0:0]
        out.append(pages)
    state.update((head_page, headings, [int(x) for x in pending["page_id"]], [int(x) for x in pending["page_no"]],
                  list(pending["rowset"])))
    if out and headings is not None:
        done = pd.concat(out, ignore_index=True)
        done.insert(1, "query_id", key[0])
        done["headings"] = [headings] * len(done)
        yield done[["page_id", "query_id", "page_no", "rowset", "headings"]]


def paired_pages(pages: DataFrame, salts: int = 16) -> DataFrame:
    """Pages with their query's visible headings, each page emitted once.

    A page goes to state group ``(query_id, hash(page_id) mod salts)``; a
    schema page also sends a headings-only copy (no XML) to each other salt
    of its query.
    """
    own = F.pmod(F.xxhash64("page_id"), F.lit(salts)).cast("int")
    headings = F.when(F.col("schema_xml").isNotNull(), visible_headings(F.col("schema_xml"), HIDDEN_HEADINGS))
    targets = F.when(F.col("schema_xml").isNotNull(), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(own))
    spread = (pages.select(*META, "rowset", headings.alias("headings"), own.alias("_own"),
                           F.explode(targets).alias("_salt"))
              .select(*META, F.when(F.col("_salt") == F.col("_own"), F.col("rowset")).alias("rowset"), "headings",
                      "_salt", (F.col("_salt") != F.col("_own")).alias("_copy")))
    return spread.groupBy("query_id", "_salt").applyInPandasWithState(
        _pair, PAIRED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def line_stream(pages: DataFrame) -> DataFrame:
    """The streaming expense lines: same rows as the batch parse of all pages."""
    return typed_rows(paired_pages(pages), EXPENSE_LAYOUT, META)


def run_line_stream(spark: SparkSession, pages: DataFrame, sink_dir: str, checkpoint: str) -> DataFrame:
    """Process the available pages and return the lines table so far."""
    run_to_table(line_stream(pages), sink_dir, checkpoint)
    return spark.read.parquet(sink_dir)


def expense_pages_stream_job(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the stored pages into a fresh lines table below the checkpoint folder."""
    work = work_dir or scratch_path(spark, "expense-lines")
    return run_line_stream(spark, table_stream(spark, base_dir, "expense_pages"), f"{work}/lines",
                           f"{work}/checkpoint")
