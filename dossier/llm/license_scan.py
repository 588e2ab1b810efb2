"""Finding licence notices in whole texts by their rare words.

Each notice is known by its rarest words, judged by how many documents of the
corpus hold them, and by where in the notice those words stand. A rare word in
a text therefore says where the notice would begin; places that enough of the
notice's rare words agree on are compared with the notice itself. Everything
runs as column expressions inside one scan per pass, without a shuffle of texts.
"""

from __future__ import annotations

import os
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A notice's words and the key phrase that must stand in it word for word.

    ``share`` of its words must stand where the notice has them. The places of
    ``named`` notices, which only name a licence, are reported.
    """

    label: str
    words: str
    key: str
    share: float = 0.75
    named: bool = False


# Phrases that name a licence; all of their words must stand together.
NAMED = [
    Notice("mit", "under the mit license", "under the mit license", 1.0, True),
    Notice("apache-2", "apache license version 2", "apache license version 2", 1.0, True),
    Notice("cc-by-nc", "cc by nc", "cc by nc", 1.0, True),
]
# Opening words of widely used notices, which may differ in some words.
NOTICES = [
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           "hereby granted free of charge"),
    Notice("apache-2", "you may not use this file except in compliance with the license", "in compliance with the license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "source and binary forms"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("gpl", "it under the terms of the gnu general public license as published by the free software foundation",
           "gnu general public license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("all-rights-reserved", "all rights reserved", "all rights reserved", 1.0),
]
RARE_WORDS = 3       # of each notice, its rarest words form the index


def words_of(text: str | Column = "text") -> Column:
    """A text's words with A-Z in lower case; empty strings stand where it begins or ends with a separator."""
    text = F.col(text) if isinstance(text, str) else text
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.split(lower, SEPARATORS)


def word_frequencies(texts: DataFrame, notices: list[Notice]) -> dict[str, int]:
    """In how many documents each notice word stands, over all ``texts(words)``; as many rows as notices have words."""
    known = sorted({w for n in notices for w in n.words.split()})
    held = texts.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, known)))).alias("word"))
    return dict.fromkeys(known, 0) | {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}


def _places(notice: Notice, frequency: dict[str, int], hits: Column, words: Column) -> Column:
    """Where ``notice`` begins in ``words``: ``array<struct<start, share>>``, from its rare words among ``hits``."""
    template = notice.words.split()
    rare = sorted(set(template), key=lambda w: (frequency[w], w))[:1 if notice.share == 1 else RARE_WORDS]
    positions = [(w, i) for i, w in enumerate(template) if w in rare]
    # A notice whose words must all stand begins wherever its rarest word says so; others need two rare words to agree.

    def vote(word: str, position: int) -> Column:
        return F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["at"] - position)
    votes = F.flatten(F.array(*[vote(w, i) for w, i in positions]))
    needed = 1 if notice.share == 1 else 2
    starts = F.filter(F.array_distinct(votes), lambda s: (s >= 0) & (F.size(F.filter(votes, lambda v: v == s)) >= needed))
    key = notice.key.split()
    offset = next(i for i in range(len(template)) if template[i:i + len(key)] == key)
    expected = F.array(*map(F.lit, template))

    def judge(start: Column) -> Column:
        here = F.slice(words, start + 1, len(template))
        agree = F.size(F.filter(F.zip_with(here, expected, lambda a, b: F.coalesce(a == b, F.lit(False))), lambda x: x))
        verified = F.slice(words, start + 1 + offset, len(key)) == F.array(*map(F.lit, key))
        return F.struct(start.alias("start"), F.when(verified, agree / len(template)).otherwise(0.0).alias("share"))
    return F.filter(F.transform(starts, judge), lambda p: p["share"] >= notice.share)


def scan_licenses(docs: DataFrame, notices: list[Notice] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with a column ``licenses`` holding what each whole text says about its licence.

    Its fields: ``n_words``; ``named`` (first words of all places that name a
    licence, ascending); ``named_labels`` and ``labels`` (distinct, sorted,
    joined by commas); ``score`` (how much of the best notice stands there, 0 to
    1). Null and empty texts have no words, no places and score 0. A column
    named ``licenses`` is replaced.
    """
    notices = notices or [*NAMED, *NOTICES]
    frequency = word_frequencies(docs.select(words_of(text).alias("words")), notices)
    rare = sorted({w for n in notices
                   for w in sorted(set(n.words.split()), key=lambda w: (frequency[w], w))[:1 if n.share == 1 else RARE_WORDS]})
    anchors = F.array(*map(F.lit, rare))
    words = F.col("_words")
    hits = F.when(F.arrays_overlap(words, anchors), F.filter(
        F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
        lambda h: h["word"].isin(rare)))
    hits = F.coalesce(hits, F.array().cast("array<struct<word: string, at: int>>"))
    found = docs.withColumn("_words", words_of(text)).withColumn("_hits", hits)

    def labelled(notice: Notice) -> Column:
        return F.transform(_places(notice, frequency, F.col("_hits"), words), lambda p: F.struct(
            F.lit(notice.label).alias("label"), F.lit(notice.named).alias("named"),
            p["start"].cast("int").alias("start"), p["share"].alias("share")))
    none = F.array().cast("array<struct<label: string, named: boolean, start: int, share: double>>")
    places = F.when(F.size("_hits") == 0, none).otherwise(F.flatten(F.array(*map(labelled, notices))))
    found = found.withColumn("_places", places)
    lead = F.when(F.get(words, F.lit(0)) == "", 1).otherwise(0)
    trail = F.when((F.size(words) > 1) & (F.element_at(words, -1) == ""), 1).otherwise(0)
    named = F.filter("_places", lambda p: p["named"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return found.withColumn("licenses", F.struct(
        (F.size(words) - lead - trail).cast("bigint").alias("n_words"),
        F.array_sort(F.transform(named, lambda p: (p["start"] - lead).cast("bigint"))).alias("named"),
        labels(named).alias("named_labels"), labels(F.col("_places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("_places", lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )).drop("_words", "_hits", "_places")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that each document of the ``documents`` table names or quotes."""
    docs = spark.read.parquet(os.path.join(base_dir, "documents.parquet")).select("doc_id", "text")
    found = scan_licenses(docs)
    named = F.col("licenses.named")
    return found.select(
        "doc_id", "licenses.n_words", F.size(named).cast("bigint").alias("n_base"), F.array_min(named).alias("first_word"),
        F.array_max(named).alias("last_word"), F.col("licenses.named_labels").alias("base_labels"), "licenses.labels",
        "licenses.score")
