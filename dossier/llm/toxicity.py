"""Toxicity scores from the nearest labelled examples.

Texts are compared by exact TF-IDF cosine over all words of the examples; the
more a word tells the labels apart, the more it weighs. The examples lie in an
inverted index cut into blocks. Each common word keeps its highest weight per
block, so examples are skipped once they cannot be nearer. Neighbours vote with their similarity, and the votes are
calibrated on the examples themselves, each scored without its own vote.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.llm.examples import held_out, labelled_examples
from dossier.llm.words import NON_ALPHANUMERIC, find_words, hash_words, text_chunks
from dossier.session import scratch_path

MAX_EXAMPLES = 10_000
NEIGHBOURS = 15
BLOCK = 64
COMMON = 512          # words with a column of weights instead of a list
RESULT = "struct<score: double, neighbours: array<bigint>>"


def word_counts(column: pa.Array):
    """Per text its distinct word hashes, sorted, and how often each occurs."""
    for start, end, data, offsets in text_chunks(column):
        begins, ends, first = find_words(data, offsets, NON_ALPHANUMERIC)
        hashes = hash_words(data, begins, ends)
        for row in range(end - start):
            yield np.unique(hashes[first[row]:first[row + 1]], return_counts=True)


def example_words(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of all words, and how far each one's presence depends on the label, by the Chernoff bound."""
    n, positives = examples.agg(F.count("*"), F.sum("label")).first()
    evidence = F.lit(0.0)
    if 0 < (positives or 0) < n:
        base, share = positives / n, F.col("both") / F.col("present")
        evidence = F.col("present") * (F.when(share > 0, share * F.ln(share / base)).otherwise(0)
                                       + F.when(share < 1, (1 - share) * F.ln((1 - share) / (1 - base))).otherwise(0))
    found = (examples.select("label", F.explode("words").alias("word"))
             .groupBy("word").agg(F.count("*").alias("present"), F.sum("label").alias("both"))
             .select("word", evidence.alias("evidence")).toArrow())
    if not len(found):
        return np.zeros(0, np.uint64), np.zeros(0)
    words = found["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], found["evidence"].to_numpy()[order]


def ranges(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions from each begin up to its end, one range after the other, and the ranges' lengths."""
    lengths = ends - begins
    return np.repeat(begins - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum()), lengths


@dataclass
class ExampleIndex:
    """Labelled examples by word.

    Rare words list their examples. The words that most examples hold would make
    long lists; they have a column of weights each, with the highest one per block of examples.
    """

    terms: np.ndarray      # sorted word hashes
    idf: np.ndarray        # times 1 + the word's evidence for a label
    ids: np.ndarray        # example documents
    labels: np.ndarray
    begin: np.ndarray      # per term, and the end: where its postings begin; common words have none
    example: np.ndarray    # postings: example number
    weight: np.ndarray     # postings: normalised TF-IDF weight
    column: np.ndarray     # per term: its column among the common words, or -1
    common: np.ndarray     # [column, example]: weights
    highest: np.ndarray    # [block, column]

    def vector(self, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexed terms of a text and their weights, of length 1."""
        if not len(self.terms) or not len(hashes):
            return np.zeros(0, np.int64), np.zeros(0)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[at] == hashes
        terms, weights = at[known], (1 + np.log(counts[known])) * self.idf[at[known]]
        return terms, weights / max(float(np.linalg.norm(weights)), 1e-300)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The examples with the highest cosine above 0, ties to the earlier one, and their cosines."""
        blocks = len(self.highest)
        postings, lengths = ranges(self.begin[terms], self.begin[terms + 1])
        cosines = np.bincount(self.example[postings], np.repeat(weights, lengths) * self.weight[postings],
                              blocks * BLOCK).astype(np.float32)
        columns = self.column[terms]
        weights, columns, rare = weights[columns >= 0].astype(np.float32), columns[columns >= 0], cosines.copy()
        # The highest cosine that any example of a block can reach.
        reach = cosines.reshape(blocks, BLOCK).max(axis=1, initial=0) + self.highest[:, columns] @ weights + 1e-5
        order, least, done = np.argsort(-reach, kind="stable"), 0.0, np.zeros(0, np.int64)
        for now in (order[:2], order[2:]):  # the most likely blocks first, so that others can be skipped
            now = now[reach[now] >= least]
            found = (now[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            if 4 * len(now) < blocks:
                cosines[found] += weights @ self.common[columns[:, None], found]
                done = np.append(done, found)
            else:  # adding whole columns is faster than picking many blocks from them
                cosines[done] = rare[done]
                cosines += weights @ self.common[columns]
                done = np.arange(len(cosines))
            if skip >= 0:
                cosines[skip] = 0
            if len(done):
                least = np.partition(cosines[done], -NEIGHBOURS)[-NEIGHBOURS]
        found = done[cosines[done] >= max(least - 1e-6, 1e-9)]
        scores = cosines[found].astype(float)
        best = np.lexsort((found, -scores.round(6)))[:NEIGHBOURS]
        return found[best], scores[best]

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        """The neighbours' labels weighted by 1 / distance."""
        weights = 1 / (1.05 - np.minimum(cosines, 1))
        return float(weights @ self.labels[found] / weights.sum())


@dataclass
class ToxicityModel:
    """The examples, sent to each executor once, and what their votes are worth."""

    examples: Broadcast    # an ExampleIndex
    votes: np.ndarray      # rising votes ...
    share: np.ndarray      # ... and the share of label 1 there
    unmatched: float       # share of label 1 among examples without any indexed word

    def score(self, hashes: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray]:
        """The calibrated score of a text and its nearest examples' ids."""
        index = self.examples.value
        found, cosines = index.nearest(*index.vector(hashes, counts))
        if not len(found):
            return self.unmatched, found
        vote = index.vote(found, cosines)
        return 0.98 * float(np.interp(vote, self.votes, self.share)) + 0.02 * vote, index.ids[found]


def rising_shares(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of labels on votes: pool neighbours until the shares rise."""
    if not len(votes):
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    pools: list[list[float]] = []
    for vote, label in sorted(zip(votes.tolist(), labels.tolist(), strict=True)):
        pools.append([vote, label, 1])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return (np.array([p[0] / p[2] for p in pools]),
            np.array([(p[1] + 0.5) / (p[2] + 1) for p in pools]))


def build_index(ids: np.ndarray, labels: np.ndarray, words: list[np.ndarray], counts: list[np.ndarray],
                terms: np.ndarray, idf: np.ndarray) -> ExampleIndex:
    """Weigh and post the examples (in ascending id)."""
    none, blocks = np.zeros(0, np.int64), -(-len(ids) // BLOCK)
    index = ExampleIndex(terms, idf, ids, labels, np.zeros(len(terms) + 1, np.int32), none, np.zeros(0),
                         np.full(len(terms), -1, np.int16), np.zeros((0, blocks * BLOCK), np.float32),
                         np.zeros((blocks, 0), np.float32))
    vectors = [index.vector(w, c) for w, c in zip(words, counts, strict=True)]
    if vectors and len(terms):
        term = np.concatenate([t for t, _ in vectors])
        weight = np.concatenate([w for _, w in vectors]).astype(np.float32)
        example = np.repeat(np.arange(len(ids), dtype=np.int32), [len(t) for t, _ in vectors])
        often = np.sort(np.argsort(-np.bincount(term, minlength=len(terms)), kind="stable")[:COMMON])
        index.column[often] = np.arange(len(often))
        column = index.column[term]
        index.common = np.zeros((len(often), blocks * BLOCK), np.float32)
        index.common[column[column >= 0], example[column >= 0]] = weight[column >= 0]
        index.highest = np.ascontiguousarray(index.common.reshape(len(often), blocks, BLOCK).max(axis=2).T)
        term, example, weight = term[column < 0], example[column < 0], weight[column < 0]
        order = np.argsort(term, kind="stable")
        index.example, index.weight = example[order], weight[order]
        index.begin = np.append(0, np.cumsum(np.bincount(term, minlength=len(terms)))).astype(np.int32)
    return index


def calibrate(shared: Broadcast, examples: DataFrame) -> ToxicityModel:
    """Let every example be judged by the others, on the executors, and learn what the votes are worth."""
    def judge(batches):
        index = shared.value
        for batch in batches:
            votes = []
            for one, words, counts in zip(batch["doc_id"].to_pylist(), batch["words"], batch["counts"], strict=True):
                vector = index.vector(words.values.to_numpy().view(np.uint64), counts.values.to_numpy())
                found, cosines = index.nearest(*vector, skip=int(np.searchsorted(index.ids, one)))
                votes.append(index.vote(found, cosines) if len(found) else None)
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(votes, pa.float64())], ["label", "vote"])

    judged = examples.select("doc_id", "label", "words", "counts").mapInArrow(judge, "label int, vote double").toPandas()
    known = judged["vote"].notna()
    votes, share = rising_shares(judged["vote"][known].to_numpy(), judged["label"][known].to_numpy())
    return ToxicityModel(shared, votes, share, float((judged["label"][~known].sum() + 0.1) / ((~known).sum() + 1)))


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_examples: int = MAX_EXAMPLES) -> ToxicityModel:
    """Learn from at most ``max_examples`` labelled documents; word frequencies come from all documents."""
    def lists(batch, found):
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["label"], pa.array([w.view(np.int64) for w, _ in found], pa.list_(pa.int64())),
             pa.array([c for _, c in found], pa.list_(pa.int64()))], ["doc_id", "label", "words", "counts"])

    def count(batches):
        for batch in batches:
            yield lists(batch, list(word_counts(batch["text"])))

    spark, schema = docs.sparkSession, "doc_id bigint, label int, words array<bigint>, counts array<bigint>"
    path = scratch_path(spark, "example-words")
    # Copies of one text are one example, or a text copied often would make all its words tell.
    (labelled_examples(docs, labels, label, max_examples).mapInArrow(count, schema)
     .groupBy("words", "counts").agg(F.min(F.struct("doc_id", "label")).alias("first"))
     .select("first.*", "words", "counts").write.parquet(path))
    examples = spark.read.parquet(path)
    terms, evidence = example_words(examples)

    table = examples.select("doc_id", "label", "words", "counts").toArrow().sort_by("doc_id")
    marks = table["label"].to_numpy().astype(float)
    words = [w.values.to_numpy().view(np.uint64) for w in table["words"]]
    counts = [c.values.to_numpy() for c in table["counts"]]

    def frequencies(batches):
        texts, seen = 0, np.zeros(len(terms), np.int64)
        for batch in batches:
            for hashes, _ in word_counts(batch["text"]):
                texts += 1
                if len(terms) and len(hashes):
                    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                    seen[at[terms[at] == hashes]] += 1
        some = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, some)), pa.array(np.append(texts, seen[some]))],
                                         ["term", "texts"])

    totals = (docs.select("text").mapInArrow(frequencies, "term bigint, texts bigint")
              .groupBy("term").agg(F.sum("texts").alias("texts")).toArrow())
    texts = np.zeros(len(terms) + 1)
    texts[totals["term"].to_numpy() + 1] = totals["texts"].to_numpy()
    idf = np.log((texts[0] + 2) / (texts[1:] + 1)) * (1 + evidence)
    index = build_index(table["doc_id"].to_numpy(), marks, words, counts, terms, idf)
    return calibrate(spark.sparkContext.broadcast(index), examples)


def scorer(model: ToxicityModel):
    """A column function: text to ``(score, neighbours)``."""
    @F.arrow_udf(RESULT)
    def score(texts: pa.Array) -> pa.Array:
        found = [model.score(*pair) for pair in word_counts(texts)]
        return pa.StructArray.from_arrays(
            [pa.array([s for s, _ in found], pa.float64()), pa.array([n for _, n in found], pa.list_(pa.int64()))],
            ["score", "neighbours"])
    return score.asNondeterministic()  # else a filter on the score would compute it again


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text: str | Column = "text") -> DataFrame:
    """``docs`` with a column ``toxicity``: score from 0 to 1 and the ids of the examples that speak for it.

    Null and empty texts, and texts without any word of the examples, get the share of
    toxic examples among such texts. A column named ``toxicity`` is replaced.
    """
    return docs.withColumn("toxicity", scorer(model)(text))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score per document of the ``documents`` table, learnt from the ``labels`` table.

    ``held_out`` marks the documents whose labels were not learnt from;
    ``neighbours`` lists the labelled examples that voted.
    """
    docs = spark.read.parquet(os.path.join(base_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(base_dir, "labels.parquet"))
    scored = toxicity_scores(docs.select("doc_id", "text"), fit(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity.score").alias("score"),
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.neighbours")
