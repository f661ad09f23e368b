"""Exact duplicates by content, combined in stages that no hot group can overload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _keyed(docs: DataFrame) -> DataFrame:
    """Add the text's length `chars`, its `content` without white space, and two hashes of that."""
    length = F.char_length(F.coalesce("text", F.lit("")))
    keyed = docs.withColumn("chars", length).withColumn("content", without_white_space(F.col("text")))
    return keyed.withColumn("digest", F.sha2("content", 256)).withColumn("check", F.xxhash64("content"))


def _groups(keyed: DataFrame, salts: int) -> DataFrame:
    """One row for each group of equal contents: `digest`, `check`, `keep_id` and `group_size`."""
    # Longer texts, then smaller ids, rank higher; one number keeps the aggregate on fixed-width buffers.
    steps = F.lit(str(2**64)).cast("decimal(20,0)")
    place = F.coalesce("doc_id", F.lit(2**63 - 1)).cast("decimal(19,0)")
    rank = (F.col("chars").cast("decimal(10,0)") * steps - place).cast("decimal(38,0)")
    group = ["digest", "check", "content"]
    by_salt = (
        keyed.select(*group, "doc_id", rank.alias("rank"), (F.spark_partition_id() % salts).alias("salt"))
        .groupBy(*group, "salt")
        .agg(F.max_by("doc_id", "rank").alias("keep_id"), F.max("rank").alias("rank"), F.count("*").alias("n"))
    )
    groups = by_salt.groupBy(*group).agg(F.max_by("keep_id", "rank").alias("keep_id"), F.sum("n").alias("group_size"))
    return groups.drop("content")


def copy_groups(docs: DataFrame, salts: int = 64) -> DataFrame:
    """One row for each document: `doc_id`, `keep_id`, `group_size`, `kept` and `digest`.

    Two texts are equal when they are identical without ASCII white space; a
    null text counts as empty. Of equal texts the one with the most code points
    stays, then the smallest doc_id (null last); of repeated rows one stays.
    `digest` is the SHA-256 of the text without white space.

    Each task first combines its own equal texts, so a group of any size leaves
    it as one row. These rows meet by digest and salt, and the winners of the
    salts meet by digest. All three steps compare the full content next to the
    digest. Documents then find their group by the digest and a second hash,
    without moving their texts.
    """
    keyed = _keyed(docs.select("doc_id", "text"))
    grouped = keyed.drop("text", "content").join(_groups(keyed, salts), ["digest", "check"])
    # Repeated rows share id and text; one of them stays.
    turn = F.row_number().over(Window.partitionBy("doc_id", "digest").orderBy(F.desc("chars")))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (turn == 1)
    return grouped.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest")


def distinct_documents(docs: DataFrame, salts: int = 64) -> DataFrame:
    """The documents that stay, one of each group of `copy_groups`, with all columns of `docs`.

    Rows meet their group by digest and id together, so the copies of a large
    group spread over all tasks, and texts move once.
    """
    keyed = _keyed(docs.select("doc_id", "text", F.struct("*").alias("row")))
    stays = _groups(keyed, salts).select("digest", "check", _id_key("keep_id").alias("id"))
    match = ["digest", "check", "id"]
    kept = keyed.select("digest", "check", _id_key("doc_id").alias("id"), "chars", "row").join(stays, match, "left_semi")
    turn = F.row_number().over(Window.partitionBy(*match).orderBy(F.desc("chars")))  # repeated rows share all three
    return kept.withColumn("turn", turn).filter("turn = 1").select("row.*")


def _id_key(name: str) -> Column:
    """An id as text, which a null id has too, so that null ids match each other."""
    return F.coalesce(F.col(name).cast("string"), F.lit("null"))
