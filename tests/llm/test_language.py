import os

from pyspark.sql import functions as F

from tidegraph.llm import language
from tidegraph.llm.queries import document_languages
from tidegraph.llm.text import read_text_table


def test_held_out_accuracy(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    found = document_languages(spark, data).join(read_text_table(spark, data, "documents").select("doc_id", "lang"), "doc_id")
    held_out = found.where("held_out and lang is not null")
    right = held_out.where("lang = lang_pred").count() / held_out.count()
    assert right > 0.95, right


def test_odd_texts_and_unseen_words(spark):
    train = spark.createDataFrame([("the thing that", "en"), ("der die das", "de"), (None, "fr"), ("no label", None)], "text string, lang string")
    model = language.fit(train)
    assert model.languages == ("de", "en")
    rows = [(1, "The thing"), (2, None), (3, ""), (4, "123 \u00bd \u00b2 \u2460 !?"), (5, "thath"), (6, "\u4e16\u754c"), (1, "die"), (8, "the " * 50_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang_pred string")
    got = sorted(map(tuple, language.identify(docs, model).select("doc_id", "lang_pred").collect()))
    assert got[:6] == [(1, "de"), (1, "en"), (2, "und"), (3, "und"), (4, "und"), (5, "en")] and got[-1] == (8, "en")
    scores = [r["score"] for r in language.identify(docs, model).collect()]
    assert all(0 <= s <= 1 for s in scores)


def test_no_labels(spark):
    model = language.fit(spark.createDataFrame([], "text string, lang string"))
    docs = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert language.identify(docs, model).where(F.col("lang_pred") == "und").count() == 1
