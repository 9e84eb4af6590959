"""Prepares a corpus of documents for language-model training, stage by stage.

Each stage takes (spark, docs, folder) and returns what it keeps; ``run``
applies all of them to the documents in a folder. Stages but the last return
the columns that they get.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawlytics.llm import byte_tokens, jaccard_join, language, mixing, personal_data
from pawlytics.operators.lineage import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
USED = ("doc_id", "text", "lang", "source")


def passes_others_on(stage: Stage) -> Stage:
    """``stage`` with all columns that no stage uses put in one, so that their names cannot clash with its own."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        others = [c for c in docs.columns if c not in USED]
        if not others:
            return stage(spark, docs, folder)
        used = [c for c in docs.columns if c in USED]
        kept = stage(spark, docs.select(*used, F.struct(*[docs[c] for c in others]).alias("other_columns")), folder)
        return kept.select([F.col("other_columns")[c].alias(c) if c in others else F.col(c) for c in docs.columns])

    return run_stage


@passes_others_on
def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a language, and fills in the language where none is given.

    Texts that are null, empty or without letters have none. Repeated rows are all kept.
    """
    found = docs.withColumn("_found", language.identify(language.train(docs), F.col("text"))["lang_pred"])
    found = found.where(F.col("_found") != language.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "_found")).select(docs.columns)


@passes_others_on
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, repeated rows included.

    Rows without words, such as null and empty texts, and rows without an id are kept.
    """
    return jaccard_join.keep_one_of_each(docs)


@passes_others_on
def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts by its kind. Null and empty texts stay as they are."""
    return personal_data.redact(docs)


@passes_others_on
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draws documents to the sources' target weights; a document drawn several times is repeated.

    Documents without words, such as null and empty texts, are never drawn. A missing source is a source of its own.
    """
    docs = docs.withColumn("_document", F.struct(*docs.columns))
    mixed = mixing.mix(docs, mixing.word_count(F.col("text")), F.array("source"), keep=["_document"]).where("taken > 0")
    copies = F.explode(F.sequence(F.lit(1), F.expr("int(taken div size)"))).alias("_copy")
    return mixed.select("_document", copies).select("_document.*")


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text: doc_id, lang, source, n_tokens, ids, and whether they decode to the same text."""
    return byte_tokens.encode_rows(docs.select("doc_id", "lang", "source", "text"))


STAGES = [
    ("identify languages", identify_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("redact personal data", redact_personal_data),
    ("mix sources", mix_sources),
    ("encode texts", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents.parquet`` in ``folder``, each written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
