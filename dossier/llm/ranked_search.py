"""Ranked word search: the documents that match a text best.

Every task walks through its documents a block at a time and keeps each
query's best ones so far. Within a block, a query's short posting lists are
added up first. Their sums then stand beside the long lists as one more list with
a known highest score. Lists that together cannot reach the best documents so
far bring in no candidates of their own; they are only looked up for
candidates that could still get there, and skipped for all others.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dossier.llm.words import NON_ALPHANUMERIC, find_words, hash_words, text_chunks
from dossier.session import scratch_path

BEST = 10
BLOCK_BYTES = 16_000_000     # text whose postings a task holds at a time
SHORT_SHARE = 32             # lists with at most one in this many of a block's documents are short
PASS_TERMS = 1_000_000       # query terms searched in one pass over the documents; more take more passes


def term_counts(column: pa.Array, vocabulary: np.ndarray):
    """Per slice of texts: ``(terms of each text, text, word of the vocabulary, occurrences)``, the last three by pair."""
    for start, end, data, offsets in text_chunks(column):
        begins, ends, first = find_words(data, offsets, NON_ALPHANUMERIC)
        hashes = hash_words(data, begins, ends)
        at = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
        known = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
        owner = np.repeat(np.arange(end - start), np.diff(first))
        pairs, counts = np.unique(owner[known] * max(len(vocabulary), 1) + at[known], return_counts=True)
        yield np.diff(first), *np.divmod(pairs, max(len(vocabulary), 1)), counts


class Block:
    """The postings of some documents, by word, with each list's highest score."""

    def __init__(self, ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, scores: np.ndarray, vocabulary: int):
        order = np.lexsort((docs, terms))
        self.ids, self.docs, self.scores = ids, docs[order], scores[order]
        self.begins = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        filled = np.flatnonzero(np.diff(self.begins))
        self.highest = np.zeros(vocabulary)
        if len(filled):
            self.highest[filled] = np.maximum.reduceat(self.scores, self.begins[filled])

    def best(self, terms: np.ndarray, repeats: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, scores)`` of all documents that can be among the best, those below ``least`` left out."""
        begins, ends = self.begins[terms], self.begins[terms + 1]
        long = (ends - begins) * SHORT_SHARE > len(self.ids)
        sums = np.zeros(len(self.ids))
        for a, b, times in zip(begins[~long], ends[~long], repeats[~long], strict=True):
            sums[self.docs[a:b]] += self.scores[a:b] * times
        # The sums of the short lists and the long lists, the one with the lowest top first; None stands for the sums.
        lists: list[tuple[float, tuple | None]] = [(float(sums.max(initial=0)), None)]
        lists += [(float(self.highest[t] * n), (a, b, n)) for t, n, a, b in
                  zip(terms[long], repeats[long], begins[long], ends[long], strict=True)]
        lists.sort(key=lambda pair: pair[0])
        reach = np.cumsum([top for top, _ in lists])
        leading = int(np.searchsorted(reach, least))  # the lists before it cannot reach the best together
        found = sums if any(one is None for _, one in lists[leading:]) else np.zeros(len(self.ids))
        for _, one in lists[leading:]:
            if one:
                a, b, times = one
                found[self.docs[a:b]] += self.scores[a:b] * times
        docs = np.flatnonzero(found)
        for place in range(leading - 1, -1, -1):
            if len(docs) > BEST:
                least = max(least, float(np.partition(found[docs], -BEST)[-BEST]))
            docs = docs[found[docs] + reach[place] >= least]
            if lists[place][1] is None:
                found[docs] += sums[docs]
                continue
            a, b, times = lists[place][1]
            at = np.minimum(np.searchsorted(self.docs[a:b], docs) + a, b - 1)
            there = self.docs[at] == docs
            found[docs[there]] += self.scores[at[there]] * times
        docs = docs[found[docs] >= least]
        return self.ids[docs], found[docs]


def search(vocabulary: np.ndarray, weights: np.ndarray, queries: list[tuple], texts: int, words: int):
    """``(item, doc_id, score)``: per task, each query's best documents among those it reads."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0)) for _ in queries]
        held: list[tuple] = []

        def finish() -> None:
            ids, docs, terms, scores = map(np.concatenate, zip(*held, strict=True))
            held.clear()
            block = Block(ids, docs, terms, scores, len(vocabulary))
            for number, (_, query, repeats) in enumerate(queries):
                old_ids, old = best[number]
                new_ids, new = block.best(query, repeats, old[-1] if len(old) == BEST else 1.0)
                if len(new_ids):
                    all_ids, found = np.append(old_ids, new_ids), np.append(old, new)
                    order = np.lexsort((all_ids, -found))[:BEST]
                    best[number] = all_ids[order], found[order]

        size = rows = 0
        for batch in batches:
            ids, row = batch["doc_id"].to_numpy(), 0
            for lengths, docs, terms, counts in term_counts(batch["text"], vocabulary):
                length = 25 + 75 * lengths * texts // max(words, 1)
                scores = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[docs]))
                held.append((ids[row:row + len(lengths)], docs + rows, terms, scores.astype(float)))
                row, rows, size = row + len(lengths), rows + len(lengths), size + 8 * int(lengths.sum())
                if size > BLOCK_BYTES:
                    finish()
                    size = rows = 0
        if held:
            finish()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array([q[0] for q in queries], np.int64), [len(i) for i, _ in best])),
             pa.array(np.concatenate([np.zeros(0, np.int64), *[i for i, _ in best]])),
             pa.array(np.concatenate([np.zeros(0), *[s for _, s in best]]).astype(np.int64))], ["item_id", "doc_id", "score"])
    return run


def query_terms(items: DataFrame) -> DataFrame:
    """``(item_id, terms, repeats)``: each item's different words as hashes."""
    def run(batches):
        for batch in batches:
            found = []
            for _, _, data, offsets in text_chunks(batch["text"]):
                begins, ends, first = find_words(data, offsets, NON_ALPHANUMERIC)
                hashes = hash_words(data, begins, ends)
                found += [np.unique(hashes[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"], pa.array([t.view(np.int64) for t, _ in found], pa.list_(pa.int64())),
                 pa.array([n for _, n in found], pa.list_(pa.int64()))], ["item_id", "terms", "repeats"])
    return (items.filter("item_id is not null").groupBy(F.col("item_id").cast("bigint").alias("item_id"))
            .agg(F.max("text").alias("text"))
            .mapInArrow(run, "item_id bigint, terms array<bigint>, repeats array<bigint>"))


def search_pass(docs: DataFrame, items: pa.Table) -> DataFrame:
    """The best documents of one bounded set of items, as found by each task."""
    queries = [(i, t.values.to_numpy().view(np.uint64), n.values.to_numpy())
               for i, t, n in zip(items["item_id"].to_pylist(), items["terms"], items["repeats"], strict=True) if len(t)]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *[t for _, t, _ in queries]]))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, words, seen = 0, 0, np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for lengths, _, terms, _ in term_counts(batch["text"], vocabulary):
                texts, words = texts + int((lengths > 0).sum()), words + int(lengths.sum())
                seen += np.bincount(terms, minlength=len(seen))
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append([-2, -1], some)), pa.array(np.append([texts, words], seen[some]))],
                                         ["term", "n"])

    counts = dict(docs.select("text").mapInArrow(frequencies, "term bigint, n bigint").groupBy("term").agg(F.sum("n"))
                  .toArrow().to_pandas().itertuples(index=False, name=None))
    texts, words = int(counts.pop(-2, 0)), int(counts.pop(-1, 0))
    weights = np.zeros(len(vocabulary), np.int64)
    for term, n in counts.items():
        weights[int(term)] = np.floor(1000 * np.log((2 * texts + 2) / (2 * n + 1)))
    numbered = [(item, np.searchsorted(vocabulary, terms), repeats) for item, terms, repeats in queries]
    return (docs.filter("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .mapInArrow(search(vocabulary, weights, numbered, texts, words), "item_id bigint, doc_id bigint, score bigint"))


def rank_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the 10 documents that match each item's text best.

    Words are runs of digits, letters and non-ASCII characters, A-Z in lower
    case. Rare words weigh more, and repeats in a document count less and less,
    the more so the longer it is. Equal scores go to the smaller id. Texts
    without a word of the item are not listed; null texts have no words.
    Documents without an id count in the frequencies but are not listed, and
    each row is a document of its own. Items without an id are left out; rows
    that repeat an item's id count as one item, with the greatest text. Words
    are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "search-items")
    query_terms(items).write.parquet(path)
    stored = spark.read.parquet(path)
    passes = -(-int(stored.agg(F.sum(F.size("terms"))).first()[0] or 0) // PASS_TERMS) or 1
    found = None
    for number in range(passes):
        part = search_pass(docs, stored.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toArrow())
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= BEST)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents of the ``documents`` table that match each item of the ``benchmark`` table best."""
    return rank_documents(spark.read.parquet(os.path.join(base_dir, "documents.parquet")),
                          spark.read.parquet(os.path.join(base_dir, "benchmark.parquet")))
