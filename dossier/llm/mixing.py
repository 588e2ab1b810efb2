"""Mixing sources to target weights by repeating documents a Poisson number of times.

A source's documents are repeated so often on average that its share of all
text meets its weight. How often one document comes is read off the Poisson
distribution at a number that its id fixes, so runs repeat and no task needs to
know of another.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.session import scratch_path

TEMPERATURE = 0.7        # targets are volumes to this power: large sources lose some of their lead
BROADCAST_SOURCES = 50_000
SALTS = 64


def target_weights(docs: DataFrame, temperature: float = TEMPERATURE) -> DataFrame:
    """``(source, weight)`` with weights in proportion to each source's characters to the power ``temperature``."""
    return docs.groupBy("source").agg(F.pow(F.sum(F.length(F.coalesce("text", F.lit("")))) + F.lit(1.0),
                                            F.lit(temperature)).alias("weight"))


def hashed_uniform(*keys: str | Column) -> Column:
    """A number from 0 to 1 that the keys fix."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 11) + 0.5) / float(1 << 53)


def poisson_steps(mean: Column) -> Column:
    """The chances of at most 0, 1, 2, ... events, until the next step is below one in 10^9."""
    last = F.ceil(mean + 8 * F.sqrt(mean) + 12).cast("int")
    start = F.struct(F.exp(-mean).alias("term"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("steps"))

    def step(s: Column, k: Column) -> Column:
        term = s["term"] * mean / k
        return F.struct(term.alias("term"), (s["sum"] + term).alias("sum"),
                        F.concat(s["steps"], F.array(s["sum"] + term)).alias("steps"))
    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda s: s["steps"])


def mix_sources(docs: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = 5) -> DataFrame:
    """``docs`` repeated so that the sources' shares of all characters meet ``weights``, in random order.

    ``weights(source, weight)`` names each source once; documents of sources
    without a positive weight are left out. The result holds ``epochs`` times
    the characters of the weighted sources, on average. ``copy`` counts a
    document's repetitions from 1 and replaces a column of that name. A null
    source is a source like others, null and empty texts count as one character,
    and rows that repeat a ``doc_id`` are repeated equally often.
    """
    spark = docs.sparkSession
    volume = docs.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit(""))) + F.lit(1)).alias("volume"))
    wanted = (weights.filter("weight > 0").select(F.struct("source").alias("_key"), "weight")
              .join(volume.select(F.struct("source").alias("_key"), "volume"), "_key"))
    path = scratch_path(spark, "source-rates")
    wanted.write.parquet(path)
    wanted = spark.read.parquet(path)
    sources, weight, total = wanted.agg(F.count("*"), F.sum("weight"), F.sum("volume")).first()
    mean = F.col("weight") / F.lit(weight or 1.0) * F.lit(epochs * (total or 0)) / F.col("volume")
    rates = wanted.select("_key", poisson_steps(mean).alias("_steps"))

    keyed = docs.drop("copy").withColumn("_key", F.struct("source"))
    if sources <= BROADCAST_SOURCES:
        rated = keyed.join(F.broadcast(rates), "_key")
    else:  # salted, so that the texts of one large source are spread over tasks
        salted = rates.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        rated = keyed.withColumn("_salt", F.pmod(F.hash("doc_id"), F.lit(SALTS))).join(salted, ["_key", "_salt"])
    draw = hashed_uniform("doc_id", F.lit(seed))
    times = rated.withColumn("_draw", draw).withColumn(
        "_times", F.size(F.filter("_steps", lambda s: s < F.col("_draw"))))
    copies = times.filter("_times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    place = F.xxhash64("doc_id", "copy", F.lit(seed + 1))
    return (copies.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place", "doc_id", "copy")
            .select(*[c for c in docs.columns if c != "copy"], "copy"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """One epoch of the ``documents`` table with its sources evened out."""
    docs = spark.read.parquet(os.path.join(base_dir, "documents.parquet"))
    return mix_sources(docs, target_weights(docs))
