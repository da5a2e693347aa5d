"""Quality and toxicity classifiers on labelled text they have not seen."""

import random

from pyspark.sql import functions as F

from crossline.llm import quality, queries, toxicity
from crossline.llm.corpus import read_table


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = read_table(spark, folder, "labels").where("quality is not null")
    scored = queries.quality_scores(spark, folder).where("held_out").join(labels, "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0]
    assert right >= 0.95


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 6), (None, "text", 7)], "doc_id long, text string, quality_score int")
    none = spark.createDataFrame([], "doc_id long, label int")
    model = quality.fit_quality(docs, none)
    scores = [r.quality_score for r in quality.score_quality(docs, model).collect()]
    assert scores == [0.5, 0.5, 0.5]


def test_quality_is_learned_from_whole_texts(spark):
    """The telling words stand far behind the start of each text; an id with both labels is no error."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdehilnorst", k=6)) for _ in range(400)]
    texts = [" ".join(draw.choices(words[:100], k=3000) + draw.choices(words[100 + 150 * (i % 2):250 + 150 * (i % 2)], k=400))
             for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.where("doc_id < 60").selectExpr("doc_id", "int(doc_id % 2) label")
    model = quality.fit_quality(docs, labels.union(spark.createDataFrame([(0, 1)], labels.schema)))
    scores = quality.score_quality(docs.where("doc_id >= 60"), model).collect()
    assert all((r.quality_score > 0.5) == (r.doc_id % 2 == 1) for r in scores)


def toxic_corpus(spark):
    """Made-up texts for the test; every fourth one holds one or four words that others never hold."""
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdehilnorst", k=6)) for _ in range(300)]
    rude = [f"rude{letter}" for letter in "klmnop"]
    rows = []
    for i in range(800):
        used = (i % 4 == 0) * (4 if i % 8 == 0 else 1)
        text = draw.choices(words, k=40) + [word.upper() for word in draw.sample(rude, used)]
        draw.shuffle(text)
        rows.append((i, " ".join(text), int(used > 0), int(used > 1)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, threat int")


def right(rows, column, label):
    return sum((row[column] >= 0.5) == (row[label] == 1) for row in rows) / len(rows)


def test_toxicity_of_unseen_documents(spark):
    corpus = toxic_corpus(spark)
    chain = toxicity.fit_chain(corpus, corpus.where("doc_id < 600").select("doc_id", "toxic"))
    assert [link.category for link in chain] == ["severe", "toxic"]
    found = toxicity.score_toxicity(corpus, chain).join(corpus, "doc_id").where("doc_id >= 600").collect()
    assert right(found, "p_toxic", "toxic") >= 0.97
    assert right(found, "p_severe", "threat") >= 0.95


def test_toxicity_categories_from_labels(spark):
    corpus = toxic_corpus(spark)
    chain = toxicity.fit_chain(corpus, corpus.where("doc_id < 600").select("doc_id", "toxic", "threat"))
    assert [link.category for link in chain] == ["threat", "toxic"]
    assert chain[1].earlier[0] >= 0 and len(chain[1].earlier) == 1
    found = toxicity.score_toxicity(corpus, chain).join(corpus, "doc_id").where("doc_id >= 600").collect()
    assert right(found, "p_threat", "threat") >= 0.95


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (None, "rude")], "doc_id long, text string")
    chain = toxicity.fit_chain(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.p_toxic < 0.01 for r in toxicity.score_toxicity(docs, chain).collect())
