"""Corpus jobs: each applies one operator to the whole `documents` table of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.llm import chosen_paths, exact_copies, language, language_model, mixing, near_copies, piece_codec, quality, secrets, sharding


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes, contiguous in doc_id."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.contiguous_shards(rows, ["doc_id", "text_crc32"], "size", 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for its group of equal texts."""
    return exact_copies.copy_groups(documents(spark, data_dir)).withColumnRenamed("digest", "text_sha256")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document when sources are mixed 5 : 2 : 1 with at most 3 repeats."""
    return mixing.copies_taken(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every text and the text decoded from them, as digests."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return piece_codec.encoded(docs).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every text: counts of each kind, and their places."""
    found = secrets.with_secrets(documents(spark, data_dir).select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] != "checked")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(places(base), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
        count("checked").alias("n_checked"),
    )


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every text, learned from the documents that aren't held out (CRC-32 of the id, modulo 4)."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.learn(docs.filter("not held_out"))
    return language.with_language(docs.drop("lang"), model)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every text, learned from the labels that aren't held out (CRC-32 of the id, modulo 5)."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    docs = documents(spark, data_dir).select("doc_id", "text", held_out.alias("held_out"))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = quality.learn(docs.filter("not held_out"), labels)
    scored = quality.with_quality(docs, model)
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def join_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near copies: word 5-grams, Jaccard similarity 0.8 or more."""
    return near_copies.near_copy_classes(documents(spark, data_dir))


def connect_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its component of near copies: word 3-grams, Jaccard similarity 0.85 or more."""
    return chosen_paths.near_copy_components(documents(spark, data_dir))


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every text under a bigram model of those not held out (CRC-32 of the id, modulo 7)."""

    def held_out(doc_id: Column) -> Column:
        return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))

    docs = documents(spark, data_dir).select("doc_id", "text", (~held_out(F.col("doc_id"))).alias("train"))
    scored = language_model.text_scores(docs)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), *scored.columns[1:])
