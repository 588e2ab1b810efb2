"""Near-duplicate documents, lines and vectors against plain all-pairs versions."""

import random

import numpy as np
import pytest

from dossier.operators.components import connected_components
from dossier.llm.embedding_dedup import near_duplicate_vectors
from dossier.llm import line_dedup
from dossier.llm.line_dedup import remove_repeated_lines
from dossier.llm.minhash_dedup import near_duplicates

DOCS = "doc_id long, text string, hashes int, class string"


def closure(ids, linked):
    """The smallest id reachable from each id."""
    lowest = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if a != b and linked(a, b):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)}


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicate_documents_match_all_pairs(spark):
    rng = random.Random(3)
    texts = {}
    for base in range(6):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([7, 60, 300]))]
        for copy in range(5):
            changed = list(words)
            for _ in range(copy):
                changed[rng.randrange(len(changed))] = f"x{rng.randrange(5000)}"
            texts[base * 10 + copy] = " ".join(changed)
    texts |= {70: "Two  Words", 71: "two words\n", 72: "", 73: None, 74: None, 75: "a " * 20_000, 76: "a " * 30_000}

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    want = closure(list(texts), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    found = near_duplicates(spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in texts}


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeated_lines])
def test_empty_tables_and_repeated_ids(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0
    assert operator(spark.createDataFrame([(1, "a b c d e f", 0, ""), (1, "a b c d e f", 0, ""), (None, None, 0, "")],
                                          DOCS)).count() == 3


def test_repeated_lines_go_and_the_earliest_stays(spark):
    long = "zero one two three four five six seven eight nine ten"
    texts = [
        (1, f"{long}\nshort line\n  a b c  "),
        (2, f"a b c\nshort line\n{long.replace('four', '4')}\nstays here alone"),
        (3, f"{long} eleven\n{long.replace('one ', '')}\ntwo one three four five six seven eight nine ten"),
        (4, "a b d\n"), (5, ""), (6, None), (None, "a b c")]
    found = remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in found} == {
        1: (texts[0][1], 0), 2: ("stays here alone", 3),
        3: ("two one three four five six seven eight nine ten", 2), 4: ("a b d\n", 0), 5: ("", 0), 6: (None, 0),
        None: ("a b c", 0)}


def test_short_lines_and_lines_without_spaces_go_too(spark):
    texts = [(1, "Wh the.\n\nWh the.\n \t\r\n \t\r\nWh the."), (2, "日本語の長い行です\na\tb\tc"), (3, "日本語の長い行です\na b c\nnew")]
    found = remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: "Wh the.\n\n \t\r\n \t\r", 2: texts[1][1], 3: "new"}


def test_lines_with_a_tenth_of_their_words_changed_match_all_pairs(spark):
    rng = random.Random(8)
    lines = []
    for size in [10, 19, 20, 34, 71, 120]:
        base = [f"w{rng.randrange(300)}" for _ in range(size)]
        for changes in [0, 1, size // 10, size // 10, size // 10 + 1, size // 5]:
            changed = list(base)
            for _ in range(changes):
                at = rng.randrange(len(changed))
                changed[at:at + 1] = rng.choice([[], ["new"], [changed[at], "more"]])
            lines.append(changed)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    want = {i for i, b in enumerate(lines) if any(distance(a, b) <= min(len(a), len(b)) // 10 for a in lines[:i])}
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(lines)], "doc_id long, text string")
    assert {r.doc_id for r in remove_repeated_lines(docs).filter("removed_lines > 0").collect()} == want


def test_texts_of_lines_that_only_share_a_phrase_are_not_fetched(spark, monkeypatch):
    rng = random.Random(4)
    lines = [" ".join(["under", "the", "terms"] + [f"w{rng.randrange(10**6)}" for _ in range(9)]) for _ in range(60)]
    lines.append(lines[7].replace("terms", "rules"))
    compared = []
    near_pairs = line_dedup.near_pairs

    def counted(*args):
        compared.append(next(a for a in args if "other" in a.columns).distinct().count())
        return near_pairs(*args)

    monkeypatch.setattr(line_dedup, "near_pairs", counted)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert [r.doc_id for r in remove_repeated_lines(docs).filter("removed_lines > 0").collect()] == [60]
    assert sum(compared) <= 3


def test_lines_that_quote_one_passage_share_no_key(spark, monkeypatch):
    rng = random.Random(6)
    passage = [f"quoted{i}" for i in range(15)]
    lines = [" ".join([f"w{rng.randrange(10**6)}" for _ in range(20)] + passage + [f"w{rng.randrange(10**6)}" for _ in range(5)])
             for _ in range(50)]
    lines.append(lines[7].replace("quoted3 ", "changed "))
    groups = []
    similar_lines = line_dedup.similar_lines

    def watched(docs, keyed):
        held = keyed.selectExpr("at.doc_id", "explode(keys) key").groupBy("key").agg({"doc_id": "collect_set"})
        groups.extend(sorted(r[1]) for r in held.collect() if len(r[1]) > 1)
        return similar_lines(docs, keyed)

    monkeypatch.setattr(line_dedup, "similar_lines", watched)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert [r.doc_id for r in remove_repeated_lines(docs).filter("removed_lines > 0").collect()] == [50]
    assert groups and all(g == [7, 50] for g in groups)


def test_near_duplicate_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 16))
    rows = np.concatenate([base, base[:10] + 0.15 * rng.normal(size=(10, 16)), base[:5] * 3, base[:5]])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    cosine = unit @ unit.T
    ids = list(range(len(rows)))
    want = closure(ids, lambda a, b: cosine[a, b] >= 0.9)
    odd = [(100, None), (101, [0.0] * 16), (102, [float("nan")] * 16), (103, [1.0, None]), (104, [float("inf")] * 16)]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in zip(ids, rows)] + odd, "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(table).collect()}
    links = (cosine >= 0.9).sum(1) - 1
    assert found == {i: (links[i], want[i], want[i] == i) for i in ids} | {i: (0, i, True) for i, _ in odd}
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_vectors_tied_only_through_a_later_one(spark):
    # 2 and 3 are both near 9, but not near each other; the other vectors stand apart.
    angles = {2: 0.0, 9: 0.4, 3: 0.8, 5: 3.0}
    rows = [(i, [float(np.cos(t)), float(np.sin(t))]) for i, t in angles.items()]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {2: (1, 2), 9: (2, 2), 3: (1, 2), 5: (0, 5)}


@pytest.mark.parametrize("width", [64, 300])
def test_near_vectors_are_found(spark, width):
    rng = np.random.default_rng(9)
    base = rng.standard_normal((300, width))
    near = base / np.linalg.norm(base, axis=1, keepdims=True) + rng.standard_normal((300, width)) * 0.4 / np.sqrt(width)
    rows = np.vstack([base / np.linalg.norm(base, axis=1, keepdims=True), near])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    want = (np.triu(unit @ unit.T >= 0.9, 1)).sum()
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    assert near_duplicate_vectors(table).agg({"n_links": "sum"}).first()[0] / 2 >= 0.9 * want > 100
