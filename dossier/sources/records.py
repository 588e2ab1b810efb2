"""Delimited files of any size, read by many tasks.

A line break inside a quoted field does not end a record, so where a file is
split no task can tell by itself whether it starts inside a field. Each task
therefore reports, for its part of a file, whether the number of quotes is odd,
and how many records end there for either answer. From these few numbers every
part learns where it starts and how many records come before it.
"""

from __future__ import annotations

import csv
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PART = "path string, block bigint"
_QUOTE, _LINE_BREAK = ord('"'), "\n"


def _quotes(values: pa.Array) -> np.ndarray:
    """The number of quotes in each line."""
    values = values.cast(pa.large_string())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)[:offsets[-1]]
    return np.diff(np.searchsorted(np.flatnonzero(data == _QUOTE), offsets))


class _Marks:
    """Follows the lines of one part of a file: quotes and ended records so far, for a start outside or inside a field."""

    def __init__(self, path: str, block: int):
        self.path, self.block = path, block
        self.odd, self.lines, self.ends = 0, 0, [0, 0]

    def add(self, values: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
        """``(odd before, odd after, [records ended before, for either start], position)`` of each line."""
        after = (self.odd + np.cumsum(_quotes(values))) % 2
        before = np.append(self.odd, after[:-1])
        ended = [self.ends[start] + np.cumsum(after == start) for start in (0, 1)]
        earlier = [np.append(self.ends[start], ended[start][:-1]) for start in (0, 1)]
        at = self.lines + np.arange(len(values))
        self.odd, self.lines, self.ends = int(after[-1]), self.lines + len(values), [int(e[-1]) for e in ended]
        return before, after, earlier, at


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Marks, pa.RecordBatch, bool]]:
    """Each run of lines from one part of a file, with that part's marks and whether it has just begun."""
    marks = None
    for batch in batches:
        blocks, paths = batch["block"].to_numpy(), batch["path"]
        changes = np.flatnonzero((blocks[1:] != blocks[:-1])
                                 | np.asarray(pa.compute.not_equal(paths[1:], paths[:-1]))) + 1 if len(blocks) else []
        for a, b in zip([0, *changes], [*changes, len(blocks)], strict=True):
            if b > a:
                path, block = paths[int(a)].as_py(), int(blocks[a])
                new = marks is None or (marks.path, marks.block) != (path, block)
                marks = _Marks(path, block) if new else marks
                yield marks, batch.slice(a, b - a), new


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: list[_Marks] = []
    for marks, lines, new in _parts(batches):
        found += [marks] if new else []
        marks.add(lines["value"])
    yield pa.RecordBatch.from_pydict(
        {"path": pa.array([m.path for m in found], pa.string()), "block": pa.array([m.block for m in found], pa.int64()),
         "odd": pa.array([m.odd for m in found], pa.int32()), "ends_out": pa.array([m.ends[0] for m in found], pa.int64()),
         "ends_in": pa.array([m.ends[1] for m in found], pa.int64())})


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for marks, lines, _ in _parts(batches):
        before, after, (ends_out, ends_in), at = marks.add(lines["value"])
        yield pa.RecordBatch.from_arrays(
            [lines["path"], lines["block"], lines["value"], pa.array(at), pa.array(before.astype(np.int32)),
             pa.array(after.astype(np.int32)), pa.array(ends_out), pa.array(ends_in)],
            ["path", "block", "value", "at", "odd_before", "odd_after", "ends_out", "ends_in"])


def record_texts(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """``(path, record_no, value)``: every record of the files as one text, numbered from 1 in each file.

    Whole lines stay in the task that reads them, as the few numbers about each
    part are sent to all tasks; only records with line breaks are put together
    from their lines.
    """
    lines = (spark.read.option("lineSep", _LINE_BREAK).option("encoding", encoding).text(path)
             .select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block")))
    parts = lines.mapInArrow(_summarize, f"{_PART}, odd int, ends_out bigint, ends_in bigint")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("inside", F.coalesce(F.sum("odd").over(earlier) % 2, F.lit(0)))
    ended = F.when(F.col("inside") == 0, F.col("ends_out")).otherwise(F.col("ends_in"))
    starts = starts.select("path", "block", "inside", F.coalesce(F.sum(ended).over(earlier), F.lit(0)).alias("records_before"))
    marked = lines.mapInArrow(_mark, f"{_PART}, value string, at bigint, odd_before int, odd_after int, "
                                     "ends_out bigint, ends_in bigint").join(F.broadcast(starts), ["path", "block"])
    whole = (F.col("odd_before") == F.col("inside")) & (F.col("odd_after") == F.col("inside"))
    record_no = F.col("records_before") + ended + 1
    pieces = (marked.filter(~whole).groupBy("path", record_no.alias("record_no"))
              .agg(F.array_sort(F.collect_list(F.struct("block", "at", "value"))).alias("lines"))
              .select("path", "record_no", F.array_join(F.transform("lines", lambda x: x["value"]), _LINE_BREAK)
                      .alias("value")))
    return marked.filter(whole).select("path", record_no.alias("record_no"), "value").unionByName(pieces)


def _fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    for batch in batches:
        texts = [t.removesuffix("\r") for t in batch["value"].to_pylist()]
        rows = list(csv.reader(texts, strict=True))
        if len(rows) != len(texts):
            raise ValueError(f"a quoted field of {batch['path'][-1]} never ends")
        yield pa.RecordBatch.from_arrays(
            [batch["path"], batch["record_no"], pa.array([[c or None for c in row] for row in rows], pa.list_(pa.string()))],
            ["path", "record_no", "cells"])


def scan_records(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """``(path, record_no, cells)``: the fields of every record, as text; empty fields are NULL.

    Quoted fields may hold commas, line breaks and doubled quotes and come back
    unchanged. A record may have any number of fields; a blank line has none.
    Text that breaks the quoting rules stops the job.
    """
    return record_texts(spark, path, encoding).mapInArrow(_fields, "path string, record_no bigint, cells array<string>")


def file_name(path: str) -> Column:
    """A file's name from its path as Spark reports it.

    Files written one folder each (``.../csv_file=<name>/part-...``) are named by their folder.
    """
    def plain(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    parts = F.split(path, "/")
    folder = F.regexp_extract(F.element_at(parts, -2), "^[a-z_]+=(.*)$", 1)
    return F.when(folder != "", plain(plain(folder))).otherwise(plain(F.element_at(parts, -1)))
