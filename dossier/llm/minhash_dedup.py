"""Near-duplicate documents by MinHash, confirmed on their full shingle sets.

1. Each text becomes its set of word shingles; texts with equal sets are one
   class from here on.
2. One permutation hashes the set into bins; the smallest hash of each bin is
   the signature, and empty bins borrow from a randomly chosen full one. Bands
   of bins are bucket keys.
3. In each bucket every class is linked to the bucket's first class only, so a
   bucket of any size costs one candidate link per member.
4. Classes joined by candidate links are compared on their full sets. A group
   too large for one task is cut into blocks, and each pair of blocks is
   compared by itself, so no link between two classes is lost.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.operators.components import connected_components
from dossier.llm.words import find_words, hash_words, mix, text_chunks
from dossier.session import scratch_path

SHINGLE = 5
BINS = 128
BAND = 5             # at a similarity of 0.8 one band agrees with a chance of 0.33, any of 25 of 0.9999
BLOCK_HASHES = 1_000_000
# Odd multipliers without linear relations, one per position.
_ODD = [int(m) | 1 for m in mix(np.arange(1, 65, dtype=np.uint64))]


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its word shingles; a shorter text is one shingle, an empty one has none."""
    for start, end, data, offsets in text_chunks(column):
        begins, ends, first = find_words(data, offsets)
        words = hash_words(data, begins, ends)
        total = np.zeros(max(len(words) - size + 1, 0), np.uint64)
        for i in range(size):
            total += words[i:i + len(total)] * np.uint64(_ODD[i])
        total = mix(total)
        for row in range(end - start):
            a, b = first[row], first[row + 1]
            if b - a >= size:
                yield np.unique(total[a:b - size + 1])
            elif b > a:
                short = sum(int(w) * _ODD[i + size] for i, w in enumerate(words[a:b])) + int(b - a)
                yield mix(np.array([short % 2**64], np.uint64))
            else:
                yield total[:0]


def _donors() -> np.ndarray:
    """For each bin and attempt, the bin that an empty one borrows from."""
    seeds = np.arange(BINS * 64, dtype=np.uint64) + np.uint64(1)
    return (mix(seeds * np.uint64(_ODD[1])) % np.uint64(BINS)).astype(np.int64).reshape(64, BINS)


DONORS = _donors()


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """Bucket keys of one non-empty, sorted set: one per band of its densified one-permutation signature."""
    bins = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    signature, full = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    signature[bins[first]], full[bins[first]] = hashes[first], True
    empty = np.flatnonzero(~full)
    for donors in DONORS:
        if not len(empty):
            break
        lent = donors[empty]
        signature[empty[full[lent]]] = signature[lent[full[lent]]]
        empty = empty[~full[lent]]
    signature[empty] = hashes[0]
    bands = signature[:BINS // BAND * BAND].reshape(-1, BAND)
    return mix((bands * np.array(_ODD[:BAND], np.uint64)).sum(1) + np.arange(len(bands), dtype=np.uint64))


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle count, set fingerprint and bucket keys of each document."""
    for batch in batches:
        rows = [(len(s), int(mix(s ^ np.uint64(_ODD[2])).sum()), band_keys(s).view(np.int64)) if len(s) else (0, 0, None)
                for s in shingle_sets(batch["text"])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array([n for n, _, _ in rows], pa.int64()),
             pa.array(np.array([f for _, f, _ in rows], np.uint64).view(np.int64)),
             pa.array([keys for _, _, keys in rows], pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "fingerprint", "bands"])


def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace texts by their shingle sets."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch["component"], batch["blocks"], batch["class"],
             pa.array([s.tobytes() for s in shingle_sets(batch["text"])], pa.binary())],
            ["component", "blocks", "class", "hashes"])


def links_within(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[list[int], list[int]]:
    """Links that join every two sets connected by similarity of ``percent`` or more, at most one per set.

    A search from set to set: each one reached is compared only with the sets
    not reached yet, all of them at once, through a table of shingle numbers.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.append(0, np.cumsum(sizes))
    marked = np.zeros(codes.max() + 1, np.int32)
    open_sets, open_codes = np.arange(len(sets)), codes
    left, right = [], []
    waiting: list[int] = []
    while len(open_sets):
        if waiting:
            one = waiting.pop()
        else:
            one, open_codes = int(open_sets[0]), open_codes[sizes[open_sets[0]]:]
            open_sets = open_sets[1:]
            if not len(open_sets):
                break
        own = codes[starts[one]:starts[one + 1]]
        marked[own] = 1
        begins = np.append(0, np.cumsum(sizes[open_sets])[:-1])
        shared = np.add.reduceat(marked[open_codes], begins)
        marked[own] = 0
        near = 100 * shared >= percent * (sizes[open_sets] + len(own) - shared)
        if near.any():
            found = open_sets[near]
            left += [int(ids[one])] * len(found)
            right += ids[found].tolist()
            # The most similar set comes next: it is likely to reach the rest at once.
            waiting += found[np.argsort(shared[near] / sizes[found])].tolist()
            open_codes = open_codes[np.repeat(~near, sizes[open_sets])]
            open_sets = open_sets[~near]
    return left, right


def confirm(percent: int):
    """Links of each group of candidate sets; the groups arrive as runs of rows with one ``job``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        job, ids, sets = None, [], []

        def links():
            a, b = links_within(np.array(ids), sets, percent) if len(ids) > 1 else ([], [])
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            for key, one, hashes in zip(*(batch[c].to_pylist() for c in ("job", "class", "hashes")), strict=True):
                if key != job:
                    if len(ids) > 1:
                        yield links()
                    job, ids, sets = key, [], []
                ids.append(one)
                sets.append(np.frombuffer(hashes, np.uint64))
        yield links()
    return run


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` per document, linked from a similarity of ``percent`` / 100 on.

    ``component_id`` is the smallest id reachable by links, and ``kept`` marks
    the document that has it. Null and empty texts link with nothing. Rows that
    repeat a ``doc_id`` count as one document with that id and come back once
    each; a null id stays by itself.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    path = scratch_path(spark, "shingle-bands")
    texts.mapInArrow(describe, "doc_id bigint, n_shingles bigint, fingerprint bigint, bands array<bigint>"
                     ).write.parquet(path)
    sets = spark.read.parquet(path)
    known = sets.filter("n_shingles > 0 and doc_id is not null")
    classes = known.groupBy("fingerprint", "n_shingles").agg(F.min("doc_id").alias("class"))
    members = known.join(classes, ["fingerprint", "n_shingles"])
    buckets = members.filter("doc_id = class").select("class", F.explode("bands").alias("band")).checkpoint()
    hubs = buckets.groupBy("band").agg(F.min("class").alias("hub"), F.max("class").alias("last")).filter("hub < last")
    candidates = buckets.join(hubs, "band").select(F.col("class").alias("a"), F.col("hub").alias("b"))
    groups = connected_components(candidates).withColumnRenamed("node", "class")

    # Only texts with a candidate partner are shingled again, to compare their full sets.
    blocks = (groups.join(known.select(F.col("doc_id").alias("class"), "n_shingles"), "class").groupBy("component")
              .agg(F.ceil(F.sum("n_shingles") / F.lit(BLOCK_HASHES)).cast("int").alias("blocks")))
    together = (texts.withColumnRenamed("doc_id", "class").join(groups.join(blocks, "component"), "class")
                .dropDuplicates(["class"]).select("component", "blocks", "class", "text")
                .mapInArrow(spell_out, "component bigint, blocks int, class bigint, hashes binary"))
    block = F.pmod(F.xxhash64("class"), "blocks").cast("int")
    jobs = (together.withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(F.struct("component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
                    .alias("pair"), "class", "hashes")
            .withColumn("job", F.xxhash64("pair")).drop("pair"))
    confirmed = (jobs.repartition("job").sortWithinPartitions("job", "class")
                 .mapInArrow(confirm(percent), "a bigint, b bigint"))
    links = confirmed.union(members.filter("doc_id <> class").select("doc_id", "class"))
    components = connected_components(links)
    result = sets.select("doc_id", "n_shingles").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table at a shingle similarity of 0.85."""
    return near_duplicates(spark.read.parquet(os.path.join(base_dir, "documents.parquet")))
