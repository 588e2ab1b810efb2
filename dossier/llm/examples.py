"""Labelled example texts to learn from: a bounded, repeatable sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fold that no model learns from: crc32 of its id as text, modulo 5, is 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(False))


def labelled_examples(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``limit`` labelled documents outside the held-out fold.

    The sample is drawn by a hash of the id, from the labels alone, so only its
    ids are joined with the texts. A document labelled several times counts
    once, with its highest label; rows without id or label teach nothing.
    """
    usable = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out())
    sample = (usable.groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
              .orderBy(F.xxhash64("doc_id", F.lit(17)), "doc_id").limit(limit))
    return (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .dropDuplicates(["doc_id"]))
