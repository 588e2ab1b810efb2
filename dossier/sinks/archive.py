"""Archive moves as a table of ``(source, target)``: finished files keep
their name or get a timestamp before the extension, and a CSV brings its
sibling workbook."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stamped_name(name: Column, stamp: Column | str | None) -> Column:
    """``a.png`` with stamp ``2024-01-02_03-04-05`` gives ``a_2024-01-02_03-04-05.png``."""
    if stamp is None:
        return name
    s = stamp if isinstance(stamp, Column) else F.lit(stamp)
    has_ext = name.rlike(r"\.[^./]+$")
    return F.when(has_ext, F.concat(F.regexp_extract(name, r"^(.*)(\.[^./]+)$", 1), F.lit("_"), s,
                                    F.regexp_extract(name, r"^(.*)(\.[^./]+)$", 2))
                  ).otherwise(F.concat(name, F.lit("_"), s))


def archive_plan(files: DataFrame, folder: str, archive: str, stamp: str | None = None,
                 siblings: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """Planned moves for ``files`` (a ``file_name`` column), plus sibling files by extension swap."""
    names = [F.col("file_name")] + [F.replace(F.col("file_name"), F.lit(a), F.lit(b)) for a, b in siblings]
    moved = files.select(F.explode(F.array_distinct(F.array(*names))).alias("file_name"))
    return moved.select("file_name", F.concat(F.lit(folder + "/"), "file_name").alias("source"),
                        F.concat(F.lit(archive + "/"), stamped_name(F.col("file_name"), stamp)).alias("target"))


def file_digests(rows: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per file its row count and an order-free digest of all its rows."""
    digest = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    return rows.groupBy(F.col(file_col).alias("source_file")).agg(F.count(F.lit(1)).alias("rows"), digest.alias("digest"))


class FileArchive:
    """A table whose old files move out of the live data into an archive, a whole file at a time.

    Each move writes the archived rows and the remaining live rows to new
    folders below ``path``, compares both with what was live before, and only then
    records itself. Readers follow the recorded moves, so a move that broke off
    leaves nothing behind but unread folders. Older live folders can be expired.
    """

    def __init__(self, table: DataFrame, path: str):
        self.table, self.path, self.spark = table, path, table.sparkSession
        self.spark.createDataFrame([], "move string, at long").write.mode("append").parquet(f"{path}/moves")

    def _moves(self) -> list[str]:
        return [r.move for r in self.spark.read.parquet(f"{self.path}/moves").orderBy("at").collect()]

    def live(self) -> DataFrame:
        """The rows that no move has archived."""
        moves = self._moves()
        return self.spark.read.parquet(f"{self.path}/live/{moves[-1]}") if moves else self.table

    def archived(self) -> DataFrame:
        """The rows of all archived files."""
        paths = [f"{self.path}/archive/{move}" for move in self._moves()]
        return self.spark.read.parquet(*paths) if paths else self.table.limit(0)

    def move(self, files: DataFrame) -> bool:
        """Archive the listed ``files(source_file)`` that are still live; False if there are none."""
        live = self.live()
        due = live.select("source_file").distinct().join(files, "source_file", "left_semi")
        if due.isEmpty():
            return False
        move = uuid.uuid4().hex
        live.join(due, "source_file", "left_semi").select(*live.columns).write.parquet(f"{self.path}/archive/{move}")
        live.join(due, "source_file", "left_anti").select(*live.columns).write.parquet(f"{self.path}/live/{move}")
        stored = self.spark.read.parquet(f"{self.path}/archive/{move}").unionByName(
            self.spark.read.parquet(f"{self.path}/live/{move}"))
        before, after = file_digests(live), file_digests(stored)
        if not before.exceptAll(after).isEmpty() or not after.exceptAll(before).isEmpty():
            raise RuntimeError(f"the rows written to {self.path} differ from the live ones; nothing was archived")
        (self.spark.createDataFrame([(move, time.time_ns())], "move string, at long")
         .write.mode("append").parquet(f"{self.path}/moves"))
        return True
