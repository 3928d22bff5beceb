"""Language identification: held-out accuracy on the documents table, and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedload.llm import language, queries


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = queries.document_languages(spark, folder)
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score string"
    rows = [(1, "the cat and the dog", "en", "x"), (2, "le chat et le chien", "fr", "x"), (3, None, "fr", None), (4, "le chien", None, None), (5, "12 34 !?", "en", None)]
    docs = spark.createDataFrame(rows, schema)
    model = language.train(docs)
    assert model.languages == ["en", "fr"]
    extra = [(6, "", None, None), (7, "The dog " * 50_000, None, None), (7, "The dog " * 50_000, None, None)]
    found = language.identify(docs.union(spark.createDataFrame(extra, schema)), model).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found) == [(1, "en"), (2, "fr"), (3, "und"), (4, "fr"), (5, "und"), (6, "und"), (7, "en"), (7, "en")]
    assert all(0 <= r.score <= 1 for r in found)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language.train(docs) is None
    assert [(r.lang_pred, r.score) for r in language.identify(docs, None).collect()] == [("und", 0.0)]
    assert language.identify(docs.limit(0), None).collect() == []
