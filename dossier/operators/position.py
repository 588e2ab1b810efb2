"""Row position: trailer rows, numbering rows in a reading order, and the
first row of a group, all without putting a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dossier.session import checkpoint_root

SLICE_ROWS = 50_000   # positions of one group that a task numbers
TIES = 64             # groups over which rows with equal sort keys are dealt


def trailer_rows(df: DataFrame, n: int, file_col: str = "source_file", pos_col: str = "row_no") -> DataFrame:
    """The ``n`` rows with the highest position in each file, as ``(file, position)``.

    ``row_number() <= n`` lets Spark apply a group limit before the shuffle, so
    each task sends at most ``n`` rows per file however large a file is.
    """
    w = Window.partitionBy(file_col).orderBy(F.col(pos_col).desc())
    return (df.select(file_col, pos_col)
            .withColumn("_from_end", F.row_number().over(w))
            .filter(F.col("_from_end") <= n)
            .select(file_col, pos_col))


def drop_trailer(df: DataFrame, n: int, file_col: str = "source_file", pos_col: str = "row_no",
                 whole: DataFrame | None = None) -> DataFrame:
    """Drop the last ``n`` rows of each file by position, whatever they hold.

    A file with ``n`` rows or fewer loses all of them. The trailer set is small
    (``n`` positions per file) and is broadcast, so the rows themselves stay where
    they are read. If ``df`` is already filtered, ``whole`` names the unfiltered
    files that have the last rows.
    """
    if n <= 0:
        return df
    trailer = trailer_rows(df if whole is None else whole, n, file_col, pos_col)
    return df.join(F.broadcast(trailer), [file_col, pos_col], "left_anti")


def join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL; the right side's key columns are dropped.

    Both sides get one struct key holding all key columns: struct equality
    treats NULL fields as equal, so the join is exact and null-safe with a
    single join key. (A long chain of ``<=>`` conditions makes the optimiser's
    constraint inference grow very large on wide keys.)
    """
    keys = list(keys)
    key = F.struct(*[F.col(c) for c in keys]).alias("_nk")
    lk = left.select("*", key)
    rk = right.select(key, *[F.col(c) for c in right.columns if c not in keys])
    return lk.join(rk, "_nk", how).drop("_nk")


def number_by_position(df: DataFrame, by: str, pos: str, name: str = "position") -> DataFrame:
    """Number the rows of each ``by`` group from 1 in the order of ``pos``, a whole number, as column ``name``.

    Positions are cut into slices, so a large group spreads over many tasks: one
    small count per slice says how many rows come before it. Nothing runs or is
    stored ahead of the query itself.
    """
    sliced = df.withColumn("_slice", F.floor(F.col(pos) / SLICE_ROWS))
    before = Window.partitionBy(by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = sliced.groupBy(by, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(by, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(by, "_slice").orderBy(pos)
    joined = join_null_safe(sliced, offsets, [by, "_slice"])
    return joined.select(*df.columns, (F.col("_before") + F.row_number().over(within)).alias(name))


def number_rows(df: DataFrame, order: list[str], by: list[str] | None = None, name: str = "position",
                ties: list[str] | None = None) -> DataFrame:
    """Number rows from 1 within each ``by`` group in ``order``, as column ``name``.

    ``order`` names columns, with a leading ``-`` for descending; NULLs come
    last either way, and tied rows in any order. A window partitioned by the
    group would give a hot group (one manager, one file) to a single task.
    Instead the sort keys alone are counted, range-partitioned and stored; running
    sums over those counts tell where each key's rows begin. Then the whole
    rows are shuffled once, by key, and numbered from there. Rows with equal
    keys are dealt over ``TIES`` such groups by a hash of the whole row. Where only
    few rows are ever tied, ``ties`` can order them by further columns, which
    then need not be stored.
    """
    by, names = list(by or []), [c.removeprefix("-") for c in order]
    clash = sorted(set(df.columns) & {"_hash", "_key", "_slice", "_seq", "_n", "_start", "_before", "_nk"})
    if clash:
        raise ValueError(f"number_rows uses these column names itself; rename them first: {clash}")
    checkpoint_root(df.sparkSession)
    tagged = df.withColumn("_hash", F.xxhash64(*df.columns))
    tagged = tagged.withColumn("_key", F.struct(*dict.fromkeys([*by, *names]), (F.lit(0) if ties else F.pmod("_hash", F.lit(TIES))).alias("_tie")))
    sort = [F.col(f"_key.{c}").asc_nulls_last() for c in by]
    sort += [F.col(f"_key.{n}").desc_nulls_last() if c[0] == "-" else F.col(f"_key.{n}").asc_nulls_last()
             for c, n in zip(order, names, strict=True)] + [F.col("_key._tie")]
    keys = (tagged.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).repartitionByRange(*sort).sortWithinPartitions(*sort)
            .select("_key", "_n", *[F.col(f"_key.{c}").alias(c) for c in by], F.spark_partition_id().alias("_slice"),
                    F.monotonically_increasing_id().alias("_seq")).checkpoint())
    earlier = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = keys.groupBy("_slice", *by).agg(F.sum("_n").alias("_n"))
    slices = slices.select("_slice", *by, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*by, "_slice").orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1)
    starts = keys.withColumn("_start", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    starts = join_null_safe(starts, slices, ["_slice", *by]).select("_key", (F.col("_start") + F.col("_before")).alias("_start"))
    place = F.col("_start") + F.row_number().over(Window.partitionBy("_key").orderBy(*(ties or ["_hash"])))
    return tagged.join(starts, "_key").select(*df.columns, place.alias(name))


def first_in_order(df: DataFrame, by: list[str], value: str, order: list[str], name: str | None = None) -> DataFrame:
    """Per group, ``value`` of the row that comes first in ``order`` (binary order, NULLs last).

    A plain aggregate: the partial ``min`` runs before the shuffle, so a hot
    group costs one row per task.
    """
    key = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    return df.groupBy(*by).agg(F.min(key)["_v"].alias(name or value))
