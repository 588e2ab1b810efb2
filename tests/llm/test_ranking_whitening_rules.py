"""Ranked search, whitening and quality rules on small rows made up for these tests."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from dossier.llm import quality_rules, ranked_search, whitening

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(WORD.findall("".join(c.lower() if c.isascii() else c for c in text or "")))


def ranked_plainly(docs, items):
    counts = {i: terms(t) for i, t in docs}
    n, words = sum(1 for c in counts.values() if c), sum(sum(c.values()) for c in counts.values())
    present = Counter(t for c in counts.values() for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            length = 25 + 75 * sum(c.values()) * n // max(words, 1)
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * present[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t, times in terms(text).items() if c[t])
            scores += [(-score, doc)] if score > 0 else []
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    return found


def test_ranking_matches_scoring_every_document(spark):
    rng = np.random.default_rng(3)
    names = np.array([f"w{i}" for i in range(300)] + ["Été", "日本"])
    docs = [(i, " ".join(names[np.minimum(rng.zipf(1.3, rng.integers(1, 80)) - 1, 301)])) for i in range(900)]
    docs += [(900, docs[7][1]), (901, docs[7][1]), (902, None), (903, ""), (904, "w1 " * 30_000), (905, "?!")]
    items = [(i, " ".join(names[rng.integers(0, 302, 12)]) + " w0 w0 W1") for i in range(40)]
    items += [(50, None), (51, ""), (52, "nowhere"), (53, docs[7][1])]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, rank int, terms string")
    found = ranked_search.rank_documents(table.repartition(3), spark.createDataFrame(
        [*items, (None, "w0"), (53, "")], "item_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == ranked_plainly(docs, items)


def test_ranking_skips_without_losing_a_document():
    # Many blocks in a row, so that later ones start from a high bar.
    rng = np.random.default_rng(5)
    scores = (rng.integers(1, 100, (4000, 30)) * (rng.random((4000, 30)) < np.linspace(0.003, 0.7, 30))).astype(float)
    query, repeats, best = np.arange(0, 30, 2), np.arange(1, 16), [(0.0, 0)] * 0
    for start in range(0, 4000, 500):
        docs, words = np.nonzero(scores[start:start + 500])
        block = ranked_search.Block(np.arange(start, start + 500), docs, words, scores[docs + start, words], 30)
        least = -best[-1][0] if len(best) == 10 else 1.0
        ids, found = block.best(query, repeats, least)
        best = sorted([*best, *zip((-found).tolist(), ids.tolist(), strict=True)])[:10]
    sums = scores[:, query] @ repeats
    assert best == sorted(zip((-sums).tolist(), range(4000), strict=True))[:10]


def test_ranking_takes_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("values", [
    np.linspace(1, 50, 50), 10.0 ** -np.linspace(0, 8, 40), np.array([3.0, 3, 3, 2, 1, 1]), np.array([5.0]), np.zeros(3),
    np.array([1, 1 + 1e-9, 1 - 1e-9, 0.5])])
def test_components_match_a_plain_eigendecomposition(values):
    q, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = (q * values) @ q.T
    found, vectors = whitening.leading_components((matrix + matrix.T) / 2, 8)
    size = max(values.max(), 1e-300)
    assert np.abs(found - np.sort(values)[::-1][:8]).max() < 1e-13 * size or not size > 1e-300
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * max(size, 1)
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-13


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(2)
    rows = rng.standard_normal((500, 12)) @ rng.standard_normal((12, 12))
    bad = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, [])]
    table = spark.createDataFrame([(i, r.tolist(), 0.5) for i, r in enumerate(rows)] + [(*b, 0.5) for b in bad]
                                  + [(499, rows[499].tolist(), 0.5), (600, [0.5, 0.25], 0.5)],
                                  "vec_id long, embedding array<double>, whitened double")
    vectors = whitening.usable_vectors(table)
    model = whitening.fit(vectors)
    found = whitening.whiten(vectors, model).toPandas()
    short = np.append([0.5, 0.25], np.zeros(10))
    whole = np.floor(np.vstack([rows, rows[499:], short]) * 1024).astype(np.int64) + 100_000
    away = len(whole) * whole - whole.sum(0)
    assert sorted(found[found.component == 1].deviation) == sorted((away**2).sum(1))
    white = found.groupby("component").whitened.apply(np.array)
    assert np.abs(np.cov(np.array(white.tolist()), bias=True) - np.eye(8)).max() < 1e-9
    assert whitening.identity_error(vectors, model) < 1e-9 and model.count == 502
    variances = np.linalg.eigvalsh(np.cov(whole.T, bias=True))[::-1]
    assert np.allclose(model.explained, variances[:8] / variances.sum(), rtol=1e-9)


def test_whitening_leaves_out_components_without_variance(spark):
    table = spark.createDataFrame([(i, [float(i), 2.0 * i, 7.0]) for i in range(5)], "vec_id long, embedding array<float>")
    vectors = whitening.usable_vectors(table)
    assert whitening.whiten(vectors, whitening.fit(vectors)).count() == 5
    for few in (vectors.limit(0), vectors.limit(1)):
        assert whitening.whiten(few, whitening.fit(few)).count() == 0


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(inside))


def test_measures_match_counting_word_by_word(spark):
    rng = np.random.default_rng(4)
    pieces = np.array(["a", "b", "Ab", "é", "日本", "#", "x|y", "\n", "\n", " ", "\t", "\x0b", " ", "🙂"])
    texts = [None, "", " \n\t", "one", "a b c a b c", "x\n x\nx\n\nx", "a\r\na\na\r", "é é é é", "long words " * 20_000]
    texts += ["".join(w + s for w, s in zip(pieces[rng.integers(0, 14, n)], rng.choice(["", " "], n), strict=True))
              for n in rng.integers(1, 120, 200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = quality_rules.judge_documents(docs, quality_rules.fit(docs)).select("doc_id", "text", "rules.*").collect()
    assert {r.doc_id: tuple(r[2:7]) for r in found} == {i: plain_measures(t) for i, t in enumerate(texts)}
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in found)
    assert not any(r.kept and r.base_failed for r in found)


def test_votes_of_good_rules_count_more():
    rng = np.random.default_rng(6)
    good = rng.random(20_000) < 0.8
    right = np.linspace(0.95, 0.55, len(quality_rules.RULES))
    votes = np.where((rng.random((len(good), len(right))) < right) == good[:, None], 1, -1)
    votes[rng.random(votes.shape) < 0.2] = 0
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = quality_rules.estimate(patterns, counts.astype(float))
    assert abs(model.share - 0.8) < 0.05
    assert np.abs(np.array(list(model.on_good.values())) - right).max() < 0.05


def test_rules_keep_good_texts_and_drop_bad_ones(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    judged = quality_rules.document_rules(spark, folder).filter("not base_failed")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    share = dict(judged.join(labels, "doc_id").groupBy("quality").agg({"kept": "count_if"}).collect())
    total = dict(judged.join(labels, "doc_id").groupBy("quality").count().collect())
    assert share[1] >= 0.99 * total[1] and share[0] <= 0.1 * total[0]


def test_rules_take_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, rules string")
    assert quality_rules.judge_documents(docs, quality_rules.fit(docs)).count() == 0
