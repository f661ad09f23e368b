"""Prepares the `documents` table for training: language, copies, near copies, source mix, tokens.

Each stage takes (spark, docs, data_dir), with the columns of `documents`, and
returns what the next one works on. `run` writes every stage's result once and
reads it back, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm import exact_copies, language, mixing, near_copies, piece_codec
from txwatch.storage import written


def with_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a language: those without text or letters go. Learns from the documents' own `lang`."""
    model = language.learn(docs)
    others = F.struct(*(F.col(c) for c in docs.columns if c != "text"), F.lit(0))
    found = language.with_language(docs.select("text", others.alias("others")), model, keep_text=True)
    known = found.filter(F.col("lang_pred") != language.UNDETERMINED)
    return known.select(*(F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.distinct_documents(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_copies.without_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixing.mixed(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with the text read back from them."""
    coded = piece_codec.encoded(docs.select("doc_id", "lang", "source", "text"))
    return coded.withColumnRenamed("decoded", "text")


STAGES = [
    ("language", with_known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the `documents` table of a folder; returns the tokens of the final mix."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
