"""Exact nearest vectors by integer inner product, by branch and bound.

Candidates lie column by column, so a query adds up a few dimensions of all of
them at once. After each step the part still to come is bounded by the lengths
of what is left of both vectors, and candidates that can no longer reach the
best ones are dropped from the columns.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dossier.session import scratch_path

BLOCK_ROWS = 32_768      # candidates that one task holds at a time
STEP = 8                 # dimensions added between two looks at the bounds


class Columns:
    """One block of candidates in vertical layout."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.columns = ids[order], np.ascontiguousarray(rows[order].T)
        self.rest = self.lengths_left(self.columns)

    @staticmethod
    def lengths_left(columns: np.ndarray) -> np.ndarray:
        """Per step, the length of what remains of each vector from there on."""
        squares = np.add.reduceat(columns.astype(float) ** 2, np.arange(0, len(columns), STEP), axis=0)
        return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1])

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` highest inner products, ties to the smaller id; the query's own id is left out."""
        left = self.lengths_left(query[:, None])[:, 0]
        alive = np.flatnonzero(self.ids != query_id)
        sums = np.zeros(len(alive), self.columns.dtype)
        for step in range(len(left)):
            part = slice(step * STEP, (step + 1) * STEP)
            block = self.columns[part] if len(alive) == len(self.ids) else self.columns[part][:, alive]
            sums = sums + query[part] @ block
            if step + 1 < len(left) and len(alive) > k:
                reach = left[step + 1] * self.rest[step + 1][alive] * (1 + 1e-9) + 1
                least = np.partition(sums - reach, -k)[-k]
                keep = sums + reach >= least
                if keep.mean() < 0.7:
                    alive, sums = alive[keep], sums[keep]
        order = np.lexsort((self.ids[alive], -sums))[:k]
        return self.ids[alive][order], sums[order]


def search(width: int, k: int):
    """Per block of candidates, each query's best ones; rows come sorted by block, candidates before queries."""
    def matrix(rows: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(rows), width), np.int64)
        for row, values in zip(out, rows, strict=True):
            row[:len(values)] = values
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ids, rows, columns = None, [], [], None
        for batch in batches:
            found: list[tuple[int, np.ndarray, np.ndarray]] = []
            for block, asks, one, values in zip(batch["block"].to_pylist(), batch["asks"].to_pylist(),
                                                batch["vec_id"].to_pylist(), batch["vector"], strict=True):
                if block != current:
                    current, ids, rows, columns = block, [], [], None
                values = values.values.to_numpy()
                if not asks:
                    ids.append(one)
                    rows.append(values)
                elif ids:
                    if columns is None:
                        table = matrix(rows)
                        # Floating-point sums are exact while they stay below 2^53, and much faster.
                        exact = width * float(np.abs(table).max()) ** 2 < 2**50
                        columns, rows = Columns(np.array(ids), table.astype(float) if exact else table), []
                    query = matrix([values])[0]
                    fits = columns.columns.dtype == np.int64 or \
                        width * float(np.abs(query).max()) * float(np.abs(columns.columns).max()) < 2**52
                    if not fits:
                        columns = Columns(columns.ids, columns.columns.T.astype(np.int64))
                    found.append((one, *columns.best(one, query.astype(columns.columns.dtype), k)))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found])),
                     pa.array(np.concatenate([i for _, i, _ in found])),
                     pa.array(np.concatenate([s for _, _, s in found]).astype(np.int64))],
                    ["query_id", "vec_id", "score"])
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest inner products among ``vectors``.

    Both tables have ``vec_id`` and ``vector`` (whole numbers); null vectors and
    ids take no part, and an id that repeats counts once, with its largest
    vector. Ties go to the smaller id. Shorter vectors count as continued by
    zeros. Every block of candidates meets every query.
    """
    spark = vectors.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = scratch_path(spark, "search-vectors")
        (df.filter("vec_id is not null and vector is not null").groupBy("vec_id").agg(F.max("vector").alias("vector"))
         .write.parquet(path))
        return spark.read.parquet(path)

    vectors, queries = stored(vectors), stored(queries)
    rows, width = vectors.union(queries).agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = -(-rows // BLOCK_ROWS) or 1
    candidates = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"),
                                F.lit(False).alias("asks"), "vec_id", "vector")
    asked = queries.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"),
                           F.lit(True).alias("asks"), "vec_id", "vector")
    found = (candidates.union(asked).repartition("block").sortWithinPartitions("block", "asks")
             .mapInArrow(search(max(width or 1, 1), k), "query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 nearest rows of the ``embeddings`` table to every 50th of them, on components in steps of 1/256."""
    table = spark.read.parquet(os.path.join(base_dir, "embeddings.parquet"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table.filter(sound).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"))
