"""Near-duplicate vectors by cross-polytope hashing, confirmed by their cosine.

Each vector is turned by pseudo-random rotations (sign flips and fast Hadamard
transforms) and hashed to the axis it lies nearest to; three such axes make a
bucket. Besides its own bucket a vector enters, per table, the next likely
ones, where its second nearest axis replaces the nearest. Vectors that share a
bucket are compared in blocks. A pair that shares several buckets counts in the
first of them only, so links are counted without ever listing all pairs of a
group.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.operators.components import connected_components
from dossier.session import scratch_path

AXES = 3             # hashes per bucket
TABLES = 12
PROBES = AXES + 1
BLOCK = 1024         # bucket members that one task compares at a time
SMALL = 24           # jobs of up to this many vectors are compared many at a time
PAIRS = 50_000       # pairs whose buckets are looked up together


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row, scaled to keep lengths."""
    n, step = x.shape[1], 1
    while step < n:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], 2).reshape(len(x), n)
        step *= 2
    return x / np.sqrt(n)


def bucket_keys(vectors: np.ndarray, seed: int = 11) -> np.ndarray:
    """``[row, table, probe]``: the buckets of each vector; keys rise with the table and differ between tables."""
    size = max(2, 1 << (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, :vectors.shape[1]] = vectors
    random, rows = np.random.default_rng(seed), np.arange(len(vectors))
    keys = np.zeros((len(vectors), TABLES, PROBES), np.int64)
    for table in range(TABLES):
        keys[:, table] = table
        for axis in range(AXES):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * random.choice([-1.0, 1.0], size))
            length = np.abs(turned)
            near = length.argmax(1)
            best = near * 2 + (turned[rows, near] > 0)
            length[rows, near] = -1
            near = length.argmax(1)
            second = near * 2 + (turned[rows, near] > 0)
            keys[:, table] = keys[:, table] * (2 * size) + best[:, None]
            keys[:, table, axis + 1] += second - best
    return keys


def to_matrix(column: pa.Array) -> np.ndarray:
    """Rows of numbers as unit vectors in double precision; shorter rows end in zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(column), int(lengths.max(initial=1))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    scale = np.abs(matrix).max(1, keepdims=True)  # keeps the squares of very large or small numbers finite
    matrix /= np.where(scale > 0, scale, 1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def hash_vectors(width: int):
    """``(class, keys)`` of each vector; all are hashed at the table's full ``width``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = to_matrix(batch["embedding"])
                keys = bucket_keys(np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))))
                yield pa.RecordBatch.from_arrays(
                    [batch["class"], pa.array(list(keys.reshape(len(keys), -1)), pa.list_(pa.int64()))],
                    ["class", "keys"])
    return run


def met_before(bucket: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether two vectors with bucket keys ``a`` and ``b`` share an earlier bucket than ``bucket``, pair by pair."""
    earlier = np.zeros(len(bucket), bool)
    open_ = np.arange(len(bucket))
    for table in range(TABLES):
        shared = np.full(len(open_), np.iinfo(np.int64).max)
        for i in range(PROBES):
            for j in range(PROBES):
                key = a[open_, table, i]
                shared = np.where(key == b[open_, table, j], np.minimum(shared, key), shared)
        earlier[open_] = shared < bucket[open_]
        open_ = open_[shared > bucket[open_]]
        if not len(open_):
            break
    return earlier


def close_pairs(jobs: np.ndarray, unit: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of rows of the same job whose cosine is ``least`` or more; rows come sorted by job.

    Jobs of a few rows are compared all at once, each row with the next, the next but one and so on.
    """
    starts = np.flatnonzero(np.append(True, jobs[1:] != jobs[:-1]))
    ends = np.append(starts[1:], len(jobs))
    large = ends - starts > SMALL
    small, found = np.repeat(~large, ends - starts), []
    for step in range(1, min(SMALL, len(jobs))):
        a = np.flatnonzero((jobs[step:] == jobs[:-step]) & small[step:])
        found.append(np.stack([a, a + step])[:, np.einsum("ij,ij->i", unit[a], unit[a + step]) >= least])
    for start, end in zip(starts[large], ends[large], strict=True):
        rows = unit[start:end]
        found.append(start + np.stack(np.nonzero(np.triu(rows @ rows.T >= least, 1))))
    pairs = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
    return pairs[0], pairs[1]


def compare(least: float):
    """``(class, hub, links)``: per job, each linked class, the smallest class it is tied to, and its linked vectors."""
    def links(rows: pa.Table) -> pa.RecordBatch:
        jobs, bucket, block, ids, copies = (rows[c].to_numpy() for c in ("job", "bucket", "block", "class", "copies"))
        a, b = close_pairs(jobs, to_matrix(rows["embedding"].combine_chunks()), least)
        # With two blocks in a job, pairs inside a block belong to other jobs.
        starts = np.flatnonzero(np.append(True, jobs[1:] != jobs[:-1]))
        mixed = np.minimum.reduceat(block, starts) != np.maximum.reduceat(block, starts)
        mixed = np.repeat(mixed, np.diff(np.append(starts, len(jobs))))
        keep = ~mixed[a] | (block[a] != block[b])
        a, b = a[keep], b[keep]
        keys = rows["keys"].combine_chunks().flatten().to_numpy().reshape(len(ids), TABLES, PROBES)
        first = np.concatenate([np.zeros(0, bool), *[
            ~met_before(bucket[a[n:n + PAIRS]], keys[a[n:n + PAIRS]], keys[b[n:n + PAIRS]]) for n in range(0, len(a), PAIRS)]])
        a, b = a[first], b[first]
        hub, before = ids.copy(), None
        while before is None or (hub != before).any():
            before = hub.copy()
            lower = np.minimum(hub[a], hub[b])
            np.minimum.at(hub, a, lower)
            np.minimum.at(hub, b, lower)
        counts = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        linked = counts > 0
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(hub[linked]),
                                           pa.array(counts[linked].astype(np.int64))], ["class", "hub", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []   # rows of the last job, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            jobs = batch["job"].to_numpy()
            last = int(np.flatnonzero(np.append(True, jobs[1:] != jobs[:-1]))[-1])
            if held and held[0]["job"][0].as_py() != jobs[0]:
                yield links(pa.Table.from_batches(held))
                held = []
            if last:
                yield links(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield links(pa.Table.from_batches(held))
    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` per vector of ``vectors(vec_id, embedding)``.

    Two vectors are linked if they share a bucket and their cosine is ``least``
    or more; ``component_id`` is the smallest id reachable by links. Null and
    zero vectors and those with a null or non-finite number link with nothing.
    Rows that repeat a ``vec_id`` count as one vector. Shorter vectors count as
    continued by zeros.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "vector-classes")
    one = vectors.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.max("embedding").alias("embedding"))
    sound = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull())
    print_of = F.struct(F.xxhash64("embedding").alias("p"), F.xxhash64(F.lit(1), "embedding").alias("q"))
    one.withColumn("print", F.when(sound, print_of)).write.parquet(path)
    stored = spark.read.parquet(path)
    usable = stored.filter("print is not null")
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    same = usable.groupBy("print").agg(F.min("vec_id").alias("class"), F.count("*").alias("copies"))
    classes = usable.join(same.select("class", "copies"), F.col("vec_id") == F.col("class")).select(
        "class", "copies", "embedding")

    hashed = classes.select("class", "embedding").mapInArrow(
        hash_vectors(width), "class bigint, keys array<bigint>").checkpoint()
    buckets = hashed.select("class", F.explode(F.array_distinct("keys")).alias("bucket"))
    crowded = (buckets.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
               .select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    members = (buckets.join(crowded, "bucket").join(hashed, "class").join(classes, "class")
               .withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumn("job", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))))
    found = (members.select("job", "bucket", "block", "class", "copies", "keys", "embedding")
             .repartition("job").sortWithinPartitions("job", "class")
             .mapInArrow(compare(least), "class bigint, hub bigint, links bigint").checkpoint())
    components = connected_components(found.select(F.col("class").alias("a"), F.col("hub").alias("b")))
    of_class = (same.join(found.groupBy("class").agg(F.sum("links").alias("links")), "class", "left")
                .join(components.withColumnRenamed("node", "class"), "class", "left")
                .select("print", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "class").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return (stored.select("vec_id", "print").join(of_class, "print", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    component.alias("component_id"),
                    F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")))


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table at a cosine of 0.9."""
    return near_duplicate_vectors(spark.read.parquet(os.path.join(base_dir, "embeddings.parquet")))
