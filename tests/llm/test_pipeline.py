"""The corpus cleaning run on a small table folder."""

import corpus_pipeline
from crossline.llm.corpus import read_table


def test_stages_keep_columns_and_shrink_the_corpus(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = read_table(spark, folder, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    assert 0 < docs.count() < before


def test_empty_documents(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.001", "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_root}/sf0.001")
    assert docs.count() == 0
