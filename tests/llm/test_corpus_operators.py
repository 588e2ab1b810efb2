"""Search, licence scan, mixing, packing, token files and classifiers on small made-up rows."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dossier.llm import quality, toxicity
from dossier.llm.license_scan import scan_licenses
from dossier.llm.mixing import mix_sources
from dossier.llm.packing import default_tokenizer, pack, pack_documents, room_sizes
from dossier.llm.token_files import pack_segment, read_token_files, unpack_segment, write_token_files
from dossier.llm.tokens import TextEncoder
from dossier.llm.vector_search import nearest_vectors

TEXTS = [(3, "It's DON'T! 3²½ naïve, Ärger; 日本語 🙂"), (1, None), (2, ""), (7, "word " * 9000), (5, "<|endoftext|>x <|ENDOFTEXT|> É×a"),
         (5, "twice"), (None, "no id"), (9, " \n\t")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in TEXTS], "doc_id long, text string, part string, start int")


def ids_of(text, end):
    return [*Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids, end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_search_matches_sorting_all_products(spark):
    rng = np.random.default_rng(1)
    rows = rng.integers(-3, 4, (300, 20))
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + [(999, None)], "vec_id long, vector array<long>")
    found = {tuple(r) for r in nearest_vectors(table, table.filter("vec_id % 50 = 0"), 5).collect()}
    want = set()
    for q in range(0, 300, 50):
        order = sorted((-int(rows[q] @ r), i) for i, r in enumerate(rows) if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(order, 1)}
    assert found == want
    assert nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_licenses_are_found_where_they_stand(spark):
    rows = [(1, "Released under the MIT License. under the mit license"), (2, "Apache License, Version 2.0; CC BY-NC 4.0"),
            (3, "under the mitt license"), (4, None), (5, ""), (6, "...under THE mit-license"),
            (7, "Permission is granted hereby; all rights reserved")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.licenses.n_words, r.licenses.named, r.licenses.labels) for r in found} == {
        1: (9, [1, 5], "mit"), 2: (10, [0, 5], "apache-2,cc-by-nc"), 3: (4, [], ""), 4: (0, [], ""), 5: (0, [], ""),
        6: (4, [0], "mit"), 7: (7, [], "all-rights-reserved")}


def test_mixing_meets_the_weights(spark):
    rows = [(i, "x" * 20, "big" if i % 10 else None, 1) for i in range(20_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0), ("absent", 1.0)], "source string, weight double")
    counts = {r.source: r["count"] for r in mix_sources(table, weights).groupBy("source").count().collect()}
    assert abs(counts["big"] / 10_000 - 1) < 0.05 and abs(counts[None] / 10_000 - 1) < 0.05
    assert mix_sources(table.limit(0), weights).count() == 0


def test_words_encode_as_the_tokenizer_does():
    column = pa.array([t for _, t in TEXTS])
    found = [ids[a:b].tolist() for ids, at in TextEncoder(default_tokenizer()).encode(column)
             for a, b in zip(at[:-1], at[1:])]
    assert found == [ids_of(t, 0)[:-1] for _, t in TEXTS]


def test_letters_with_accents_encode_as_the_tokenizer_does():
    letters = [chr(c) for c in range(0xC0, 0x250)]
    texts = [*letters, *(f"a{c}b" for c in letters), *(f"{c}koda, {c}." for c in letters), "Škoda Łódź ČAPEK İstanbul"]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    found = [ids[a:b].tolist() for ids, at in TextEncoder(default_tokenizer()).encode(pa.array(texts))
             for a, b in zip(at[:-1], at[1:])]
    assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_smaller_slices_give_the_same_ids():
    texts = pa.array(["one two", None, "Three, four!", ""] * 50)
    coder = TextEncoder(default_tokenizer())
    (whole,), small = list(coder.encode(texts)), list(coder.encode(texts, 100))
    assert len(small) > 1
    assert np.concatenate([ids for ids, _ in small]).tolist() == whole[0].tolist()


def test_packing_keeps_every_id_once(docs):
    rows = pack_documents(docs, default_tokenizer()).collect()
    whole = [t for i, t in TEXTS if i == 7][0]
    pieces = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == 7)
    ids = ids_of(whole, 2)
    assert [p[0] for p in pieces] == [0, *np.cumsum([p[1] for p in pieces])[:-1]] and sum(p[1] for p in pieces) == len(ids)
    assert all(c == crc(ids[s:s + n]) for s, n, c in pieces)
    assert sum(r.length for r in rows) == sum(len(ids_of(t, 2)) for _, t in TEXTS)


def test_sequences_are_full_and_gapless():
    lengths = [int(n) for n in np.random.default_rng(2).integers(1, 9000, 500)]
    filled = {}
    for _, _, n, sequence, offset in sorted(pack(lengths), key=lambda p: (p[3], p[4])):
        assert offset == filled.get(sequence, 0)
        filled[sequence] = offset + n
    assert all(n == 4096 or n & (n - 1) == 0 for n in filled.values()) and sum(filled.values()) == sum(lengths)


def test_documents_go_to_the_cheapest_sequence_with_room():
    lengths = [int(n) for n in np.random.default_rng(3).integers(1, 3000, 400)]
    room = room_sizes(sum(lengths), 4096)
    cost = [0.0] * len(room)
    for _, start, n, sequence, _ in pack(lengths):
        fits = [s for s, left in enumerate(room) if left >= n]
        assert sequence == min(fits, key=lambda s: cost[s]) or n == room[sequence] == max(room)
        room[sequence] -= n
        cost[sequence] += n + n * n / 8192
    # A document is cut only where no sequence had room for all of it.
    room = room_sizes(sum(lengths), 4096)
    for document, start, n, sequence, _ in pack(lengths):
        assert n == lengths[document] - start or max(room) < lengths[document] - start
        room[sequence] -= n


def test_token_files_come_back(spark, docs, tmp_path):
    write_token_files(docs, str(tmp_path / "ids"), default_tokenizer())
    found = sorted(read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, 1, 2, 3, 5, 5, 7, 9]
    assert sorted(zlib.crc32(r.ids) for r in found) == sorted(crc(ids_of(t, 1)) for _, t in TEXTS)
    assert [r.start for r in found] == [0, *np.cumsum([len(r.ids) // 4 for r in found])[:-1]]


def test_damaged_blocks_are_noticed():
    ids = np.random.default_rng(4).zipf(1.3, 5000).clip(0, 40_000).astype(np.uint32)
    symbols, frequencies, blocks = pack_segment(ids)
    assert (unpack_segment(symbols, frequencies, blocks) == ids).all()
    blocks[0]["crc32"] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        unpack_segment(symbols, frequencies, blocks)


@pytest.mark.parametrize(("query", "label", "least"), [
    (toxicity.document_toxicity, "toxic", 0.85), (quality.document_quality, "quality", 0.98)])
def test_classifiers_rank_held_out_documents(spark, data_root, query, label, least):
    folder = os.path.join(data_root, "sf0.1")
    found = query(spark, folder).filter("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    ranks, positive = found["score"].rank(), found[label] == 1
    area = (ranks[positive].mean() - (positive.sum() + 1) / 2) / (~positive).sum()
    assert area >= least and found["score"].between(0, 1).all()


def test_words_of_few_toxic_examples_count(spark):
    # Texts and labels are made up for this test.
    texts = [(i, f"text number n{i} is {'vile' if i % 5 == 0 else 'kind'}", int(i % 5 == 0)) for i in range(30)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    index = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    new = spark.createDataFrame([(1, "how vile"), (2, "how kind")], "doc_id long, text string")
    vile, kind = (r.toxicity for r in toxicity.toxicity_scores(new, index).orderBy("doc_id").collect())
    assert vile.neighbours and kind.neighbours and vile.score > 0.5 > kind.score


def test_nearest_examples_match_plain_cosines():
    # Word numbers stand for words; 0 to 9 are in most examples, and examples 7 and 8 are copies.
    rng = np.random.default_rng(8)
    words = [np.unique(np.append(rng.integers(0, 10, 6), rng.zipf(1.2, 40).clip(10, 5000))).astype(np.uint64)
             for _ in range(700)]
    words[8] = words[7]
    words[9] = np.zeros(0, np.uint64)
    counts = [rng.integers(1, 5, len(w)) for w in words]
    counts[8] = counts[7]
    terms = np.unique(np.concatenate(words))
    idf = rng.uniform(0.1, 8, len(terms))
    index = toxicity.build_index(np.arange(700), np.zeros(700), words, counts, terms, idf)
    dense = np.zeros((700, len(terms)))
    for row, w, c in zip(dense, words, counts, strict=True):
        row[np.searchsorted(terms, w)] = (1 + np.log(c)) * idf[np.searchsorted(terms, w)]
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-300)
    cosines = dense @ dense.T
    for one in range(700):
        cosines[one, one] = 0
        found, near = index.nearest(*index.vector(words[one], counts[one]), skip=one)
        best = np.sort(cosines[one])[::-1][:toxicity.NEIGHBOURS]
        assert np.abs(near - best[best > 0]).max(initial=0) < 1e-5 and np.abs(near - cosines[one, found]).max(initial=0) < 1e-5


@pytest.mark.parametrize("query", [toxicity.document_toxicity, quality.document_quality])
def test_classifiers_take_tables_without_rows_or_labels(spark, tmp_path, docs, query):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert all(0 <= r.score <= 1 for r in query(spark, str(tmp_path)).collect())
