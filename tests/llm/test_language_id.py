"""Language identification on held-out documents, and on texts made up for odd cases."""

import numpy as np
from pyspark.sql import functions as F

from starforge.llm.language_id import (UNKNOWN, fit_temperature, keep_identified, predict_languages,
                                       predicted_languages, train_language_model)


def test_held_out_documents_are_recognised(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    out = predicted_languages(spark, folder)
    assert out.count() == docs.count()
    rows = out.join(docs, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'").collect()
    assert len(rows) > 200
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_clashing_columns(spark):
    labelled = spark.createDataFrame([("der die das und", "de"), ("the and of with", "en"), (None, "fr"), ("x", None)] * 20,
                                     "text string, lang string")
    model = train_language_model(labelled)
    rows = [(1, None, "a", 0.5), (2, "", "b", 0.5), (3, "12 ... !", "c", 0.5), (4, "the of " * 50_000, "d", 0.5),
            (5, "é", "e", 0.5)]
    out = {r.doc_id: r for r in predict_languages(
        spark.createDataFrame(rows, "doc_id long, text string, bucket string, score double"), model).collect()}
    assert all(out[i].lang_pred == UNKNOWN and out[i].score == 0 for i in (1, 2, 3))
    assert out[4].lang_pred == "en" and out[5].lang_pred in ("de", "en") and out[4].bucket == "d"


def test_nothing_to_learn_from(spark):
    model = train_language_model(spark.createDataFrame([], "text string, lang string"))
    docs = spark.createDataFrame([(1, "words")], "doc_id long, text string")
    assert predict_languages(docs, model).first().lang_pred == UNKNOWN


def test_the_filter_keeps_clean_documents(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = docs.limit(1).withColumns({"doc_id": F.lit(10**9), "text": F.lit("12345 ... 678")})
    kept = keep_identified(spark, docs.unionByName(odd), folder)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert 10**9 not in ids and len(ids) >= 0.99 * docs.count()


def test_the_filter_keeps_everything_without_labels_and_columns_of_its_names(spark):
    rows = [(i, text, lang, 7, "mine") for i, (text, lang) in enumerate(
        [("der die das und", "de"), ("the and of with", "en")] * 30 + [("123 456", None)])]
    schema = "doc_id long, text string, lang string, score int, lang_pred string"
    docs = spark.createDataFrame(rows, schema)
    kept = keep_identified(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(60)) and {(r.score, r.lang_pred) for r in kept} == {(7, "mine")}
    assert keep_identified(spark, docs.withColumn("lang", F.lit(None).cast("string")), "").count() == len(rows)


def test_temperature_softens_overconfident_scores():
    scores = np.array([[9.0, 0.0], [9.0, 0.0], [9.0, 0.0], [9.0, 0.0]])
    assert fit_temperature(scores, np.array([0, 0, 0, 1])) > 5
    assert fit_temperature(scores[:0], np.array([], int)) == 1.0
