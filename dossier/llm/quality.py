"""Text quality scores from supervised subword embeddings.

Every word and every three-byte piece of a word is hashed to a learned vector;
a document is the average of its vectors, and a softmax layer turns that into a
probability. Words that repeat the word before them carry a vector of their
own. After training, each vector is reduced to its share of the softmax
margin, so scoring needs one table lookup per piece.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.llm.examples import held_out, labelled_examples
from dossier.llm.words import WHITESPACE, find_words, hash_words, text_chunks

MAX_EXAMPLES = 6_000
BUCKET_BITS = 17
REPEATED = 1 << BUCKET_BITS          # the vector of a word that repeats the one before it
EMPTY = REPEATED + 1                 # the vector of a text without words
DIMENSIONS = 8
EPOCHS = 12
BATCH = 32
LEARNING_RATE = 0.5
_SPACES = np.arange(256, dtype=np.uint8)
_SPACES[list(WHITESPACE)] = 32


def features(column: pa.Array):
    """Per slice of texts: ``(feature numbers, text number of each)``, both for the whole slice."""
    shift = np.uint32(32 - BUCKET_BITS)
    for start, end, data, offsets in text_chunks(column):
        begins, ends, first = find_words(data, offsets)
        hashes = hash_words(data, begins, ends, lower=False)
        owner = np.repeat(np.arange(end - start), np.diff(first))
        again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])) + 1
        letters = _SPACES[data].astype(np.uint32)
        pieces = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
        text_of = np.repeat(np.arange(end - start), np.diff(offsets))
        whole = np.flatnonzero((letters[1:-1] != 32) & (text_of[:-2] == text_of[2:])) if len(data) > 2 else again[:0]
        bare = np.flatnonzero(np.diff(first) == 0)
        yield (np.concatenate([(hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64),
                               np.full(len(again), REPEATED),
                               ((pieces[whole] * np.uint32(2654435761)) >> shift).astype(np.int64),
                               np.full(len(bare), EMPTY)]),
               np.concatenate([owner, owner[again], text_of[whole], bare]), end - start)


def train(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 7) -> np.ndarray:
    """Each feature's share of the margin between the two classes, and last the constant share.

    ``examples`` holds each text's feature numbers and their weights (summing to
    1). Plain stochastic gradient descent on the log loss of the softmax.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (EMPTY + 1, DIMENSIONS)) / DIMENSIONS
    output, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    steps = EPOCHS * -(-len(labels) // BATCH)
    step = 0
    for _ in range(EPOCHS if len(labels) else 0):
        order = random.permutation(len(labels))
        for at in range(0, len(order), BATCH):
            rate = LEARNING_RATE * (1 - step / steps)
            step += 1
            for one in order[at:at + BATCH]:
                which, weight = examples[one]
                hidden = weight @ vectors[which]
                margin = hidden @ output + bias
                chance = np.exp(margin - margin.max())
                error = chance / chance.sum()
                error[int(labels[one])] -= 1
                back = output @ error
                output -= rate * np.outer(hidden, error)
                bias -= rate * 0.1 * error
                # Averages over many pieces move each vector little, so vectors learn at a higher rate.
                vectors[which] -= (rate * 50) * weight[:, None] * back
    return np.append(vectors @ (output[:, 1] - output[:, 0]), bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", max_examples: int = MAX_EXAMPLES) -> np.ndarray:
    """Train on at most ``max_examples`` labelled documents; their features are counted on the executors."""
    def count(batches):
        for batch in batches:
            rows = []
            for found, owner, n in features(batch["text"]):
                order = np.argsort(owner, kind="stable")
                parts = np.split(found[order], np.searchsorted(owner[order], np.arange(1, n)))
                rows += [np.unique(part, return_counts=True) for part in parts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["label"], pa.array([a.astype(np.int32) for a, _ in rows], pa.list_(pa.int32())),
                 pa.array([(c / c.sum()).astype(np.float32) for _, c in rows], pa.list_(pa.float32()))],
                ["doc_id", "label", "features", "weights"])

    table = (labelled_examples(docs, labels, label, max_examples)
             .mapInArrow(count, "doc_id bigint, label int, features array<int>, weights array<float>")
             .toArrow().sort_by("doc_id"))
    examples = [(a.values.to_numpy(), w.values.to_numpy())
                for a, w in zip(table["features"], table["weights"], strict=True)]
    return train(examples, table["label"].to_numpy())


def scorer(shares: np.ndarray):
    """A column function: text to the probability of good quality."""
    table, constant = shares[:-1].astype(np.float32), shares[-1]

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for found, owner, n in features(texts):
            margin = np.bincount(owner, table[found], n) / np.bincount(owner, minlength=n) + constant
            scores.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
        return pa.array(np.concatenate(scores))
    return score.asNondeterministic()  # else a filter on the score would compute it again


def quality_scores(docs: DataFrame, shares: np.ndarray, text: str | Column = "text") -> DataFrame:
    """``docs`` with a column ``quality``: the probability that a text is good, from 0 to 1.

    Null and empty texts share one learned score. A column named ``quality`` is replaced.
    """
    return docs.withColumn("quality", scorer(shares)(text))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score per document of the ``documents`` table, learnt from the ``labels`` table.

    ``predicted`` keeps documents from 0.3 on, which favours keeping a text in
    doubt. ``held_out`` marks the documents whose labels were not learnt from.
    """
    docs = spark.read.parquet(os.path.join(base_dir, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(base_dir, "labels.parquet"))
    scored = quality_scores(docs.select("doc_id", "text"), fit(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= 0.3).cast("int").alias("predicted"))
