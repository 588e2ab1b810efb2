"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads what the one before it wrote. Toxic documents go, then lines
that repeat, then near-duplicate documents; the rest is mixed by source and
packed. ``run`` applies all stages to the ``documents`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.llm import line_dedup, minhash_dedup, mixing, packing, toxicity
from dossier.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5, learnt from the labels of the documents at hand."""
    index = toxicity.fit(docs, spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))
    return toxicity.toxicity_scores(docs, index).filter("toxicity.score < 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; those that held nothing else go."""
    return (line_dedup.remove_repeated_lines(docs)
            .filter((F.col("removed_lines") == 0) | (F.trim("text") != "")).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a shingle similarity of 0.8 or more, and one row of each document."""
    copies = minhash_dedup.near_duplicates(docs, percent=80).filter("not kept").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    return (kept.filter("doc_id is not null").dropDuplicates(["doc_id", "text"])
            .union(kept.filter("doc_id is null")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that large sources lose some of their lead."""
    return mixing.mix_sources(docs, mixing.target_weights(docs)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents and the sequences that hold them."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``, each written and read again."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
