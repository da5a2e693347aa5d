"""A corpus cleaning run: each stage works on what the one before it kept.

Every stage takes ``(spark, docs, tables_dir)`` and returns the documents to go
on with, with their columns; the last one returns tokens instead of texts.  The
labels and the benchmark come from ``tables_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossline.llm import bpe, decontamination, lines, quality, queries, simhash
from crossline.llm.corpus import Scratch, read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text compresses like bad text."""
    labels = queries.learnable_quality(spark, tables_dir)
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.where(F.col("quality_score") >= queries.GOOD_SCORE).select(*docs.columns)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut line runs that an earlier document, or the same one, already holds.

    A document made of such lines stays with an empty text.
    """
    cut = lines.remove_repeated_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near-duplicates; rows without an id stay."""
    groups = simhash.near_duplicates(docs, shingle_words=3)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.remove_contaminated(docs, queries.benchmark_items(spark, tables_dir))


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return bpe.encode_and_decode(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", unrepeated_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", uncontaminated),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored before the next one reads it."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = scratch.save(stage(spark, docs, tables_dir))
    return STAGES[-1][1](spark, docs, tables_dir)
