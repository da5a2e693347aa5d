"""Language identification: held-out accuracy on the tables, codewords and odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from crossline.llm.languages import codewords, fit_from_features, fit_languages, identify_languages, ngram_shares
from crossline.llm.queries import document_languages


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    found = document_languages(spark, sf001).join(labels, "doc_id").where("held_out and lang is not null")
    right, count = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.98 and count > 150


@pytest.mark.parametrize("count", [2, 4, 7, 8, 30])
def test_codewords_differ_enough_to_correct_errors(count):
    code = codewords(count)
    apart = [(code[i] != code[j]).sum() for i in range(count) for j in range(i)]
    assert min(apart) >= (1 if count == 2 else 2 ** (count - 2) if count <= 7 else code.shape[1] // 4)


def test_decoding_corrects_wrong_bits():
    rng = np.random.default_rng(1)
    labels = np.repeat(np.arange(6), 30)
    features = np.eye(6)[labels] + rng.normal(0, 0.05, (180, 6))
    model = fit_from_features(list("abcdef"), features, labels)
    assert (model.predict(features)[0] == labels).all()
    for bit in range(0, model.code.shape[1], 6):
        model.coefficients[:, bit] *= -1
    assert (model.predict(features)[0] == labels).all()


def test_a_long_text_counts_as_a_whole():
    text = "abc déf " * 400_000
    assert np.allclose(ngram_shares(text), ngram_shares(text[:8000]), atol=1e-3)


SCHEMA = "text string, lang string, found string, lang_pred string"


def test_odd_rows(spark):
    learn = [("the house and the garden " * 3, "en", None, None), ("das Haus und der Garten " * 3, "de", None, None)] * 5
    model = fit_languages(spark.createDataFrame(learn + [(None, "fr", None, None), ("le jardin", None, None, None)], SCHEMA))
    assert model.languages == ["de", "en"]
    rows = [(None, None, "x", "old"), ("", "en", "x", "old"), ("123 !?\n", "en", "x", "old"), ("the garden", None, "x", "old"),
            ("the garden", None, "x", "old"), ("und der Garten", "en", "y", "old")]
    got = identify_languages(spark.createDataFrame(rows, SCHEMA), model)
    assert got.columns == ["text", "lang", "found", "lang_pred", "lang_score", "lang_ambiguous"]
    assert [row.lang_pred for row in got.collect()] == ["und", "und", "und", "en", "en", "de"]
    assert [row.lang_score > 0.5 for row in got.collect()] == [False] * 3 + [True] * 3


@pytest.mark.parametrize("languages", [[], ["en"]])
def test_fewer_than_two_languages(spark, languages):
    rows = [("some text", lang, None, None) for lang in languages]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert identify_languages(docs, fit_languages(docs)).count() == len(rows)
    other = spark.createDataFrame([("a b", None, None, None)], SCHEMA)
    assert identify_languages(other, fit_languages(docs)).first().lang_pred == (languages or ["und"])[0]
