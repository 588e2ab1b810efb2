"""Quality rules as weak votes instead of a list of tests that a text must all pass.

Each rule looks at one measure of a text (symbols per word, repeated lines and
so on) and votes good or bad, or abstains in the range where the measure says
little. How far each rule can be trusted is estimated without labels: given the
votes of all documents, expectation-maximisation alternates between each
document's chance of being good and each rule's accuracy on good and on bad
texts. A text stays if its chance of being good is at least one half.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dossier.llm.words import WHITESPACE, find_words, hash_words, mix, text_chunks

SYMBOLS = b"#*$%&|<>"
MARKS = b".,;:!?"
LEAST_WORDS = 50
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_upper", "n_letters", "n_marks", "n_different_words", "n_lettered_words"]
# Rule: what is measured, the range that speaks for a text, and the wider range outside of which it speaks against it.
RULES = {
    "word length": ("word_chars / n_words", (3.5, 8.0), (2.5, 12.0)),
    "symbols": ("n_symbols / n_words", (0.0, 0.02), (0.0, 0.1)),
    "repeated lines": ("n_dup_lines / n_lines", (0.0, 0.1), (0.0, 0.3)),
    "repeated words": ("n_repeat_words / n_words", (0.0, 0.15), (0.0, 0.4)),
    "capitals": ("n_upper / greatest(n_letters, 1)", (0.0, 0.12), (0.0, 0.4)),
    "letters": ("n_letters / word_chars", (0.85, 1.0), (0.7, 1.0)),
    "words with letters": ("n_lettered_words / n_words", (0.9, 1.0), (0.75, 1.0)),
    "punctuation": ("n_marks / n_words", (0.01, 0.4), (0.0, 0.7)),
    "vocabulary": ("n_different_words / sqrt(n_words)", (4.0, 1e9), (2.5, 1e9)),
}
FIRST_GUESS = 0.8     # accuracy of a rule that no document has put to the test ...
GUESS_WEIGHT = 5.0    # ... which counts as much as this many documents
STEPS = 200


def _among(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_SPACE, _SYMBOL, _MARK = _among(WHITESPACE), _among(SYMBOLS), _among(MARKS)
_UPPER = _among(range(65, 91))
_LETTER = _among([*range(65, 91), *range(97, 123), *range(0xC2, 0x100)])  # first bytes of other alphabets' characters
_CONTINUES = _among(range(0x80, 0xC0))


def _alike(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions sorted so that equal hashes of one text follow each other, and which equal the one before them."""
    keys = mix(hashes + mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    return order, np.append(False, keys[order][1:] == keys[order][:-1])[:len(keys)]


def measure(column: pa.Array) -> np.ndarray:
    """``[text, measure]`` in the order of ``MEASURES``; nulls count as empty texts."""
    parts = [np.zeros((0, len(MEASURES)), np.int64)]
    for start, end, data, offsets in text_chunks(column):
        texts = end - start

        def count(flags):
            return np.diff(np.append(0, np.cumsum(flags))[offsets])

        begins, ends, first = find_words(data, offsets)
        owner = np.repeat(np.arange(texts), np.diff(first))
        hashes = hash_words(data, begins, ends, lower=False)
        order, again = _alike(owner, hashes)
        repeated_words = np.bincount(owner[order[again]], minlength=texts)

        # Runs of three words in one text, and the words that lie in a run found twice or more.
        whole = np.flatnonzero(owner[:-2] == owner[2:])
        runs = mix(mix(hashes[whole] * np.uint64(3) + hashes[whole + 1]) + hashes[whole + 2])
        order, again = _alike(owner[whole], runs)
        shared = order[again | np.append(again[1:], False)[:len(again)]]
        inside = np.zeros(len(hashes), bool)
        for step in range(3):
            inside[whole[shared] + step] = True

        from_, to, _ = find_words(data, offsets, b"\n")
        letters, filled = np.append(0, np.cumsum(_LETTER[data])), np.append(0, np.cumsum(~_SPACE[data]))
        lettered = np.bincount(owner[letters[ends] > letters[begins]], minlength=texts)
        filled = filled[to] > filled[from_]
        from_, to = from_[filled], to[filled]
        line_of = np.searchsorted(offsets, from_, "right") - 1
        order, again = _alike(line_of, hash_words(data, from_, to, lower=False))

        parts.append(np.stack([
            np.diff(first), count(~_SPACE[data] & ~_CONTINUES[data]), count(_SYMBOL[data]),
            np.bincount(line_of[order[again]], minlength=texts), np.bincount(owner[inside], minlength=texts),
            np.bincount(line_of, minlength=texts), count(_UPPER[data]), count(_LETTER[data]), count(_MARK[data]),
            np.diff(first) - repeated_words, lettered], axis=1))
    return np.concatenate(parts)


def measured(text: str) -> Column:
    """A struct of all measures of a text column."""
    @F.arrow_udf("struct<" + ", ".join(f"{m}: bigint" for m in MEASURES) + ">")
    def counts(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(column) for column in measure(texts).T], MEASURES)
    return counts.asNondeterministic()(text)  # else each use of a measure would compute all of them again


@dataclass
class RuleModel:
    """What the votes of a corpus say about its rules."""

    share: float              # documents that are good
    on_good: dict[str, float]  # how often a rule that votes is right about good texts ...
    on_bad: dict[str, float]   # ... and about bad ones

    def chance(self, votes: Column) -> Column:
        """The probability that a text with these votes is good."""
        total = F.lit(float(np.log(self.share / (1 - self.share))))
        for name in RULES:
            good, bad = self.on_good[name], self.on_bad[name]
            vote = votes[name]
            total = total + F.when(vote > 0, float(np.log(good / (1 - bad)))).when(
                vote < 0, float(np.log((1 - good) / bad))).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def votes(measures: str) -> Column:
    """Each rule's vote on a struct of measures: 1 good, -1 bad, 0 abstains. A text without words gets none."""
    def vote(name):
        text, (low, high), (least, most) = RULES[name]
        value = F.expr(text.replace("n_", f"{measures}.n_").replace("word_chars", f"{measures}.word_chars"))
        return (F.when(F.col(f"{measures}.n_words") == 0, 0).when((value < least) | (value > most), -1)
                .when(value.between(low, high), 1).otherwise(0)).alias(name)
    return F.struct(*[vote(name) for name in RULES])


def base_failed(measures: str) -> Column:
    """Fewer than 50 words, or more than half of them in runs of three that occur twice."""
    n_words, repeated = F.col(f"{measures}.n_words"), F.col(f"{measures}.n_repeat_words")
    return (n_words < LEAST_WORDS) | (100 * repeated > 50 * n_words)


def estimate(patterns: np.ndarray, counts: np.ndarray) -> RuleModel:
    """Expectation-maximisation over vote patterns (``[pattern, rule]``) and how many documents show each.

    A rule may say little about bad texts, but it never approves of them more
    often than of good ones, so no rule changes sides.
    """
    yes, no = patterns > 0, patterns < 0
    chance = np.where(no.any(axis=1), 0.1, 0.9)  # at first, all rules must pass
    for _ in range(STEPS):
        is_good, is_bad = chance * counts, (1 - chance) * counts
        guess = FIRST_GUESS * GUESS_WEIGHT
        good = ((is_good @ yes + guess) / (is_good @ (yes | no) + GUESS_WEIGHT)).clip(0.5, 0.999)
        bad = ((is_bad @ no + guess) / (is_bad @ (yes | no) + GUESS_WEIGHT)).clip(1 - good, 0.999)
        share = (is_good.sum() + 1) / (counts.sum() + 2)
        margin = (np.log(share / (1 - share)) + yes @ np.log(good / (1 - bad)) + no @ np.log((1 - good) / bad))
        before, chance = chance, 1 / (1 + np.exp(-margin.clip(-500, 500)))
        if np.abs(chance - before).max(initial=0) < 1e-9:
            break
    return RuleModel(float(share), dict(zip(RULES, good.tolist(), strict=True)),
                     dict(zip(RULES, bad.tolist(), strict=True)))


def fit(docs: DataFrame, text: str = "text") -> RuleModel:
    """Estimate the rules from the votes on all documents that pass the base tests, as the others are never kept.

    At most 3 ^ 9 different patterns reach the driver.
    """
    found = (docs.select(measured(text).alias("measures")).filter(~base_failed("measures"))
             .select(votes("measures").alias("votes"))
             .groupBy("votes").agg(F.count("*").alias("n")).select("votes.*", "n").toPandas())
    return estimate(found[list(RULES)].to_numpy(int), found["n"].to_numpy(float))


def judge_documents(docs: DataFrame, model: RuleModel, text: str = "text") -> DataFrame:
    """``docs`` with a column ``rules``: the measures, the votes, the chance of being good, and the verdict.

    Texts that fail the base tests are never kept. Null and empty texts have no words and fail. Repeated rows are judged
    alike. A column named ``rules`` is replaced.
    """
    part = F.col("rules")
    return (docs.withColumn("rules", measured(text))
            .withColumn("rules", part.withField("votes", votes("rules")).withField("base_failed", base_failed("rules")))
            .withColumn("rules", part.withField("chance", model.chance(part["votes"])))
            .withColumn("rules", part.withField("kept", ~part["base_failed"] & (part["chance"] >= 0.5))))


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures, votes and verdict per document of the ``documents`` table."""
    docs = spark.read.parquet(os.path.join(base_dir, "documents.parquet")).select("doc_id", "text")
    judged = judge_documents(docs, fit(docs))
    return judged.select("doc_id", *[f"rules.{m}" for m in MEASURES[:5]], "rules.base_failed", "rules.kept",
                         "rules.chance", "rules.votes")
