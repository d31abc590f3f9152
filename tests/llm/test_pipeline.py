"""The document pipeline on rows whose fate is known. Texts and secrets are made up for the test."""

from __future__ import annotations

import os

import corpus_pipeline
from rentwise.llm import byte_bpe


def test_each_stage_does_its_part(spark, scratch):
    english = lambda n: " ".join(f"the thing number{n}x{i} and that is with {i * n} words" for i in range(30))
    german = " ".join(f"das ist nicht der Weg für die Straße{i} und auch" for i in range(30))
    passage = " ".join(f"question{i}" for i in range(20))
    secret = "token = 4f9a8b7c6d5e4f3a2b1c0d9e"
    rows = [(1, english(1), "en"), (2, english(1) + " more", "en"), (3, german, "de"), (4, passage + " the end", "en"), (5, english(5) + " " + secret, "en"), (6, "12345 ...", None), (7, None, None)]
    documents = spark.createDataFrame([(i, text, lang, "src", len(text or "")) for i, text, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert sorted(got) == [1, 3, 5]
    codec = byte_bpe.TreeCodec(byte_bpe.read_ranks())
    assert codec.decode(got[1].token_ids).decode() == english(1)
    assert secret.split()[-1] not in codec.decode(got[5].token_ids).decode()


def test_tables_without_labels(spark, scratch):
    """Without labels every text with a letter stays; an empty table gives an empty result."""
    spark.createDataFrame([(1, "what is asked here")], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    documents = spark.createDataFrame([(1, "some words", None, "src", 10), (2, "12", None, "src", 2)], "doc_id long, text string, lang string, source string, n_chars long")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, documents, scratch).collect()] == [1]
    documents.limit(0).write.parquet(os.path.join(scratch, "documents.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
