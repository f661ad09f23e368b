"""Give transfers with a malformed or missing sender id back to their account, and score them again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.functions import money, scoring

WHITE_SPACE = " \t\n\x0b\x0c\r"


def plain_id(user_id: Column) -> Column:
    """The id without outer white space and in lower case (ASCII only)."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.trim(user_id, F.lit(WHITE_SPACE)), upper, upper.lower())


def with_true_sender(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Replace `send_id` by the account that sent the transfer; the id as written goes to `written_send_id`.

    The record's `key` names the account. Without a readable key it is the
    account with exactly the written id, or else the least `user_id` that differs
    from it only in case and outer white space, or else the written id itself.
    """
    key = F.try_validate_utf8(F.col("key").cast("string"))
    named = transfers.withColumn("_key", F.when(F.length(key) > 0, key))
    # Each id is looked up once, however many transfers carry it.
    lost = named.filter("_key IS NULL AND send_id IS NOT NULL").select(F.col("send_id").alias("_id")).distinct()
    known = accounts.select("user_id").distinct()
    wrong = lost.join(known, F.col("_id") == F.col("user_id"), "left_anti")
    alike = known.groupBy(plain_id(F.col("user_id")).alias("_plain")).agg(F.min("user_id").alias("_account"))
    mended = wrong.join(alike, plain_id(F.col("_id")) == F.col("_plain")).select("_id", "_account")
    # Only transfers without a key look for their id; all others are spread by their place, not by a busy sender's id.
    place = F.when(F.col("_key").isNull() & F.col("send_id").isNotNull(), F.lit(-1)).otherwise(F.col("offset"))
    searching = named.withColumn("_place", place.cast("long"))
    mended = mended.withColumn("_none", F.lit(-1).cast("long"))
    found = searching.join(mended, (F.col("_place") == F.col("_none")) & (F.col("send_id") == F.col("_id")), "left")
    return found.withColumn("written_send_id", F.col("send_id")).withColumn(
        "send_id", F.coalesce("_key", "_account", "send_id")).select(*transfers.columns, "written_send_id")


def _usual(transfers: DataFrame, sender: str, name: str) -> DataFrame:
    """Average sent amount `name` of each `sender`, whose id goes to `_<name>`."""
    average = money.total(F.col("amount")) / F.count("*")
    return transfers.groupBy(F.col(sender).alias(f"_{name}")).agg(average.alias(name))


def repaired_scores(transfers: DataFrame) -> DataFrame:
    """Transfers of `with_true_sender` whose id was wrong, scored by the written id and by the true account."""
    wrong = transfers.filter(~F.col("written_send_id").eqNullSafe(F.col("send_id")))
    before, after = _usual(transfers, "written_send_id", "before"), _usual(transfers, "send_id", "after")
    scored = wrong.join(before, F.col("written_send_id").eqNullSafe(F.col("_before")), "left")
    scored = scored.join(after, F.col("send_id") == F.col("_after"), "left")
    amount = F.col("amount")
    return scored.select(
        "partition", "offset", "tx_id", F.col("written_send_id").alias("send_id"), F.col("send_id").alias("account_id"), "amount",
        scoring.anomaly_score(amount, F.col("before")).alias("anomaly_score"),
        scoring.severity(amount, F.col("before")).alias("severity"),
        scoring.anomaly_score(amount, F.col("after")).alias("repaired_score"),
        scoring.severity(amount, F.col("after")).alias("repaired_severity"),
    )
