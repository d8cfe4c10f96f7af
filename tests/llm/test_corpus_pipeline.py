"""The corpus pipeline keeps clean documents and drops or cuts the others."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_on_the_smallest_tables(spark, sf0001):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), sf0001).columns == docs.columns, name
    tokens = corpus_pipeline.run(spark, sf0001)
    assert tokens.where("exact").count() == tokens.count()
    assert 0.5 * docs.count() < tokens.count() < docs.count()


def test_keeps_one_of_copies_with_an_added_footer(spark):
    body = [f"w{i}" for i in range(104)]  # 100 shingles of five words; a footer of 22 words leaves 82 % in common
    rows = [(1, " ".join(body)), (2, " ".join(body + [f"f{i}" for i in range(22)])), (3, " ".join(body + [f"g{i}" for i in range(30)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()} == {1, 3}


def test_cutting_passages_keeps_rows_with_null_and_repeated_ids(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    rows = [(None, "no id", "a", 5), (None, passage, "b", 0), (1, passage, "c", 0), (2, "same id", "d", 7), (2, "same id", "e", 7), (2, "same id", "f", 7), (3, f"new {passage}", "g", 0), (4, passage, "h", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, n_chars int")
    got = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert got.schema["doc_id"].dataType == docs.schema["doc_id"].dataType
    want = [(d, "new " if s == "g" else t, s) for d, t, s, _ in rows if s != "h"]
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[2]) == [(d, t, s, len(t)) for d, t, s in want]


def test_copies_and_leaks_with_null_and_repeated_ids(spark, tmp_path):
    copy, item = (" ".join(f"{name}{chr(97 + i)}" for i in range(25)) for name in ("copy", "item"))
    rows = [(None, copy, "a"), (None, copy, "b"), (1, copy, "c"), (1, "another text", "d"), (2, f"some {item} words", "e"), (2, "clean", "f"), (None, item, "g"), (3, None, "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(r.source for r in corpus_pipeline.keep_one_of_near_copies(spark, docs.where("source < 'e'"), "").collect()) == ["a", "d"]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(r.source for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()) == ["a", "b", "c", "d", "f", "h"]


def test_toxic_documents_go_and_columns_stay(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("toxicity", F.lit("mine")).withColumn("toxic_spans", F.col("doc_id"))
    kept = corpus_pipeline.drop_toxic(spark, docs, sf001)
    toxic = spark.read.parquet(f"{sf001}/labels.parquet").where("toxic = 1").select("doc_id")
    assert kept.columns == docs.columns and kept.where("toxicity = 'mine' AND toxic_spans = doc_id").count() == kept.count()
    assert kept.join(toxic, "doc_id").count() < 0.2 * toxic.count() and kept.count() > 0.8 * (docs.count() - toxic.count())


def test_tokens_keep_other_columns(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.createDataFrame([(1, "some text", 9, "x"), (None, None, 0, "y")], "doc_id long, text string, n_chars int, origin string")
    tokens = corpus_pipeline.to_tokens(spark, docs, "")
    assert tokens.columns == ["doc_id", "origin", "ids", "n_tokens", "exact"]
    assert sorted((r.origin, r.n_tokens, r.exact) for r in tokens.collect()) == [("x", 2, True), ("y", 0, True)]
