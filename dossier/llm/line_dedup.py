"""Removing lines that repeat an earlier line, also with up to one word in ten changed.

Equal lines are found by their hash. For the others, every line is keyed by the
smallest hashes of its runs of three words. A changed word spoils three runs at
most, so with one key more than its edits can spoil, a line shares a key with
every line that near to it. Runs that many lines hold, such as those of a quoted
passage, are used last, so that lines with nothing else in common rarely share a
key. Lines that share a key are compared: first each with
the earliest of its key, which settles most members of a large group in one row
each, then the rest with all earlier ones. Most lines that share a run are not
alike otherwise, so 64 bits about each line's words rule them out before any text
is fetched; only the others are compared in full, by word edit distance.
All of it is column expressions.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dossier.session import scratch_path

WORDS_PER_EDIT = 10  # two lines may differ in one word for every so many words of the shorter one
RUN = 3              # neighbouring words hashed together
SAMPLE = 10_000      # about so many documents are searched for common runs, which changes the speed but no result
COMMON = 4           # a run found more often there is common
SLOTS = 1 << 22      # bits that tell common runs from others
LETTERS = 0xF0000    # code points from U+10000 on, which stand for words


def tidy(line: str) -> Column:
    """The line without white space around it, and with spaces for tabs."""
    return F.trim(F.replace(line, F.lit("\t"), F.lit(" ")), F.lit(" \r\f\v\u00a0\u3000"))


def lines_of(docs: DataFrame) -> DataFrame:
    """``(at, line, words, hash)`` of every line that is not blank; ``at`` is its document and number, in reading order."""
    lines = docs.filter("doc_id is not null").select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.select(F.struct("doc_id", "line_no").alias("at"), tidy("line").alias("line"))
    return (lines.withColumn("words",
                             F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1)
            .filter(F.col("line") != "").withColumn("hash", F.xxhash64("line")))


def edits(words: Column) -> Column:
    """How many words may differ between a line of so many words and a longer one."""
    return F.floor(words / WORDS_PER_EDIT).cast("int")


def hashed_runs(words: Column) -> Column:
    """The hash of every run of neighbouring words."""
    return F.transform(F.sequence(F.lit(0), F.size(words) - RUN),
                       lambda i: F.xxhash64(*[F.get(words, i + n) for n in range(RUN)]))


def slot(run: str | Column) -> Column:
    """Which number of :func:`common_runs` holds the bit of a run."""
    return F.shiftrightunsigned(run, 6).bitwiseAND(F.lit(SLOTS // 64 - 1)).cast("int")


def common_runs(docs: DataFrame) -> Column:
    """An array of ``SLOTS`` bits, 64 to a number: those of runs that a sample of ``docs`` repeats often are set."""
    sample = docs.sample(min(1.0, SAMPLE / max(docs.count(), 1)), seed=1)
    runs = (lines_of(sample).filter(F.col("words") >= WORDS_PER_EDIT).dropDuplicates(["hash"])
            .withColumn("split", F.split("line", " ")).select(F.explode(hashed_runs(F.col("split"))).alias("run")))
    slots = (runs.groupBy("run").count().filter(F.col("count") > COMMON)
             .groupBy(slot("run").alias("slot")).agg(F.bit_or(F.expr("shiftleft(1L, int(run & 63))")).alias("bits")))
    numbers = [0] * (SLOTS // 64)
    for row in slots.collect():
        numbers[row.slot] = row.bits
    return F.from_json(F.lit(str(numbers)), "array<bigint>")


def with_run_keys(lines: DataFrame, common: Column) -> DataFrame:
    """The ``lines`` that may differ in a word or more, with ``keys`` and ``parity``.

    ``keys`` are the smallest hashes of runs of words, one more than the edits can spoil; ``common`` runs count as larger
    than all others. ``parity`` has a bit for each of 64 kinds of words, set if their number is odd.
    """
    # The split words are a column of their own, as a lambda would split the line again for each run.
    split = lines.filter(F.col("words") >= WORDS_PER_EDIT).withColumn("split", F.split("line", " "))
    # The highest bit makes a number negative, and so smaller than those of common runs.
    high = F.lit(-1 << 63)
    ranked = F.transform(hashed_runs(F.col("split")), lambda run: F.when(
        F.getbit(F.get(common, slot(run)), run.bitwiseAND(F.lit(63)).cast("int")) == 0, run.bitwiseOR(high))
        .otherwise(run.bitwiseAND(F.bitwise_not(high))))
    keys = F.array_distinct(F.slice(F.sort_array(ranked), F.lit(1), edits(F.col("words")) * RUN + 1))
    parity = F.aggregate("split", F.lit(0).cast("bigint"), lambda bits, word: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), F.hash(word).bitwiseAND(F.lit(63)))))
    return split.withColumn("keys", keys).withColumn("parity", parity).drop("split", "line")


def may_be_near(words: Column, parity: Column, other_words: Column, other_parity: Column) -> Column:
    """False only for lines further apart than allowed: an edit adds or removes one word or one of each."""
    allowed = edits(F.least(words, other_words))
    return ((F.abs(words - other_words) <= allowed)
            & (F.bit_count(parity.bitwiseXOR(other_parity)) <= 2 * allowed))


def lettered(line: str) -> Column:
    """The line with one character for each word, drawn by the word's hash, so that character edits are word edits."""
    codes = F.transform(F.split(line, " "), lambda word: F.hex(F.pmod(F.xxhash64(word), F.lit(LETTERS)) + 0x10000))
    return F.decode(F.unhex(F.concat(F.lit("000"), F.array_join(codes, "000"))), "UTF-32")


def near_pairs(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """``at`` of those ``pairs(at, other)`` whose lines are within the allowed edits of each other."""
    spark = docs.sparkSession
    path = scratch_path(spark, "line-pairs")
    pairs.distinct().write.parquet(path)
    pairs = spark.read.parquet(path)

    wanted = (pairs.select("at").union(pairs.select("other")).groupBy("at.doc_id")
              .agg(F.collect_set("at.line_no").alias("wanted")))
    path = scratch_path(spark, "paired-lines")
    (docs.select("doc_id", "text").join(wanted, "doc_id")
     .select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"), "wanted")
     .filter(F.array_contains("wanted", F.col("line_no")))
     .select(F.struct("doc_id", "line_no").alias("at"), tidy("line").alias("line"))
     .select("at", lettered("line").alias("letters")).dropDuplicates(["at"]).write.parquet(path))
    letters = spark.read.parquet(path)

    other = letters.select(F.col("at").alias("other"), F.col("letters").alias("other_letters"))
    allowed = edits(F.least(F.char_length("letters"), F.char_length("other_letters")))
    path = scratch_path(spark, "near-lines")
    (pairs.join(letters, "at").join(other, "other")
     .filter(F.call_function("levenshtein", "letters", "other_letters", allowed) >= 0)
     .select("at").distinct().write.parquet(path))
    return spark.read.parquet(path)


def similar_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``at`` of those ``lines(at, words, keys, parity)`` that an earlier one of them nearly equals."""
    spark = docs.sparkSession
    # Each line is shuffled once for every key, so its columns stay flat until then: a struct takes more room.
    group = Window.partitionBy("key").orderBy("doc_id", "line_no")
    columns = ["doc_id", "line_no", "words", "parity"]
    path = scratch_path(spark, "shared-runs")
    # A plain explode would also filter by the size of the keys, and make them again for that.
    (lines.select("at.doc_id", "at.line_no", "words", "parity", F.explode_outer("keys").alias("key"))
     .select("key", *columns, *[F.first(c).over(group).alias(f"first_{c}") for c in columns])
     .filter("struct(first_doc_id, first_line_no) < struct(doc_id, line_no)")
     .select("key", F.struct("doc_id", "line_no").alias("at"), "words", "parity", F.when(
         may_be_near(F.col("words"), F.col("parity"), F.col("first_words"), F.col("first_parity")),
         F.struct(F.col("first_doc_id").alias("doc_id"), F.col("first_line_no").alias("line_no"))).alias("first"))
     .write.parquet(path))
    later = spark.read.parquet(path)

    settled = near_pairs(docs, later.filter("first is not null").select("at", F.col("first").alias("other")))
    rest = later.join(settled, "at", "left_anti")
    earlier = later.select("key", F.col("at").alias("other"), F.col("words").alias("other_words"),
                           F.col("parity").alias("other_parity"))
    near = may_be_near(F.col("words"), F.col("parity"), F.col("other_words"), F.col("other_parity"))
    return settled.union(near_pairs(docs, rest.join(earlier, "key").filter((F.col("other") < F.col("at")) & near)
                                    .select("at", "other")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, lines)``: the numbers, from 0, of each document's lines that repeat an earlier line."""
    spark = docs.sparkSession
    path = scratch_path(spark, "copied-lines")
    (lines_of(docs).groupBy("hash").agg(F.min("at").alias("first"), F.count("*").alias("n"))
     .filter("n > 1").select("hash", "first").write.parquet(path))
    copied = spark.read.parquet(path)
    copies = lines_of(docs).select("hash", "at").join(copied, "hash").filter("at <> first").select("at")
    # Of equal lines only the first is compared with others.
    keyed = with_run_keys(lines_of(docs), common_runs(docs))
    single = keyed.join(copied, "hash", "left").filter("first is null or at = first")
    path = scratch_path(spark, "repeated-lines")
    (copies.union(similar_lines(docs, single)).groupBy("at.doc_id").agg(F.collect_set("at.line_no").alias("lines"))
     .write.parquet(path))
    return spark.read.parquet(path)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, and with ``removed_lines``, how many each lost.

    Earlier means a smaller ``doc_id``, then a smaller line number. Lines match
    if they are equal apart from white space around them or differ in at most one
    word for every ten of the shorter line, replaced, added or left out. A line
    also goes if the one it repeats goes itself. Blank lines always stay, and so do
    null and empty texts and documents without an id. Rows that repeat a
    ``doc_id`` lose the same lines. A column named ``removed_lines`` is replaced.
    """
    found = repeated_lines(docs).select("doc_id", F.col("lines").alias("_lines"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_lines", i))
    return (docs.drop("removed_lines").join(found, "doc_id", "left")
            .withColumn("text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .withColumn("removed_lines", F.coalesce(F.size("_lines"), F.lit(0)))
            .select(*[c for c in docs.columns if c != "removed_lines"], "removed_lines"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table's texts without repeated lines."""
    docs = spark.read.parquet(os.path.join(base_dir, "documents.parquet"))
    return remove_repeated_lines(docs.select("doc_id", "text"))
