"""Corpus jobs: one function (spark, folder) -> DataFrame for each operator.

``folder`` holds documents.parquet (doc_id, text, lang, source, n_chars),
embeddings.parquet (vec_id, embedding, label) and conversations.parquet
(conv_id, turn, role, text). Every job reads its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawlytics.llm import (
    byte_tokens,
    exact_search,
    hard_negatives,
    jaccard_join,
    language,
    licenses,
    mixing,
    piece_tokens,
    prefix_forest,
    token_alignment,
    url_filter,
)
from pawlytics.llm import personal_data as personal_data_spans


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    return piece_tokens.count_document_tokens(spark.read.parquet(f"{folder}/documents.parquet"))


def byte_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document to byte-level ids and back, with digests of both."""
    return byte_tokens.round_trip_digests(spark.read.parquet(f"{folder}/documents.parquet"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighing 5, 2 and 1 in turn, takes from every document."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    mixed = mixing.mix(documents, mixing.word_count(F.col("text")), F.array("source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    return language.identify_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan(spark.read.parquet(f"{folder}/documents.parquet"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and the places of all spans."""
    return personal_data_spans.digest(personal_data_spans.find(spark.read.parquet(f"{folder}/documents.parquet")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least four fifths of their five-word shingles."""
    return jaccard_join.near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    return prefix_forest.search_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))


def top_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding, exactly, on whole-number components."""
    return exact_search.search_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common their links are."""
    return token_alignment.align_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def hard_negative_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, where every seventh one's label is wrong by one."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(table.withColumn("label", label), "anchor_id % 100 = 0")


#: Rules for the hosts of ``pages``.
PAGE_RULES = [
    url_filter.Rule("com", "/", url_filter.ALLOW),
    url_filter.Rule("example.com", "/en/", url_filter.BLOCK),
    url_filter.Rule("www.example.com", "/en/", url_filter.ALLOW),
    url_filter.Rule("net", "/es/", url_filter.BLOCK),
    url_filter.Rule("net", "/fr/", url_filter.BLOCK),
]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, by rule or by what its host's labelled pages suggest."""
    return url_filter.judge(spark.read.parquet(f"{folder}/pages.parquet"), PAGE_RULES)
