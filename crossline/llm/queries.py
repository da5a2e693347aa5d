"""The corpus operators applied to a folder of tables, with production settings.

Each function takes ``(spark, tables_dir)``, runs one operator over a whole
table and returns its full result; compact digests stand in for long outputs.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossline.llm import (attribution, bpe, decontamination, embeddings, languages, lines, phrases, pseudonyms, quality, secrets, simhash,
                           toxicity)
from crossline.llm.corpus import read_table

#: Documents are good from this score on.
GOOD_SCORE = 0.7
#: Setting that holds the key of the pseudonyms; runs that share it replace a value alike.
PSEUDONYM_KEY = "spark.crossline.pseudonymKey"


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as counts and digests."""
    tokens = bpe.encode_and_decode(read_table(spark, tables_dir, "documents"))
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def held_out(doc_id: str) -> Column:
    """Whether a document's labels are kept apart for measuring classifiers."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def learnable_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality labels that aren't held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id"))
    return labels.select("doc_id", F.col("quality").alias("label"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels.

    Labels of the remaining quarter, told by a checksum of the id, are never
    read and serve to measure the score.
    """
    docs = read_table(spark, tables_dir, "documents")
    model = quality.fit_quality(docs, learnable_quality(spark, tables_dir))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= GOOD_SCORE).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the fixed
    patterns' spans and all spans as text."""
    docs = read_table(spark, tables_dir, "documents")
    ratio = secrets.fit_ratio(secrets.random_strings(), secrets.code_identifiers(), secrets.identifier_pairs(docs))
    found = secrets.find_secrets(docs, ratio)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s.kind != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, attributed from whole encodings."""
    return attribution.tokens_by_section(read_table(spark, tables_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced.

    Without a key in the session's settings a random one serves this run alone.
    """
    key = spark.conf.get(PSEUDONYM_KEY, None) or token_hex(32)
    return pseudonyms.pseudonymise(read_table(spark, tables_dir, "documents"), key)


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, whatever its label."""
    return embeddings.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the later copies of line runs that repeat in the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    return lines.remove_repeated_lines(docs.select("doc_id", "text"))


def benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark table as questions and answers."""
    return decontamination.last_sentence_as_answer(read_table(spark, tables_dir, "benchmark"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in training documents, with score and overlaps."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), benchmark_items(spark, tables_dir))


def toxicity_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each toxicity category for every document, and the verdict."""
    docs = read_table(spark, tables_dir, "documents")
    chain = toxicity.fit_chain(docs, read_table(spark, tables_dir, "labels").select("doc_id", "toxic"))
    return toxicity.score_toxicity(docs, chain).withColumn("toxic", F.col("p_toxic") >= 0.5)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language, counted in all documents."""
    found = phrases.collocations(read_table(spark, tables_dir, "documents"))
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the texts of three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = languages.fit_languages(docs.where(~held_out("doc_id")).select("text", "lang"))
    found = languages.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                        F.col("lang_ambiguous").alias("ambiguous"))
