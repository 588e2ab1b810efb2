"""Stages of the corpus pipeline on small made-up rows."""

import corpus_pipeline


def test_documents_with_a_similarity_above_four_fifths_are_copies(spark):
    words = [f"w{i}" for i in range(104)]
    # Two changed words leave 90 of 110 shingles in common, three leave 85 of 115.
    two = [*words[:30], "x", *words[31:60], "y", *words[61:]]
    three = [*words[:20], "p", *words[21:50], "q", *words[51:80], "r", *words[81:]]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate([words, two, three])], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [0, 2]


def test_repeated_rows_of_a_document_leave_one(spark):
    rows = [(1, "one text"), (1, "one text"), (2, "one text"), (3, None), (3, None), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(found, key=str) == [(1, "one text"), (3, None), (None, "no id"), (None, "no id")]
