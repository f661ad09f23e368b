"""Group suspicious transfers that share accounts into cases, so that an investigator opens one instead of many alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.functions import money
from txwatch.storage import written


def connected_accounts(pairs: DataFrame) -> DataFrame:
    """`account` and `root`, the least account that the pairs `a`, `b` link it to.

    Every round, accounts take the least root among their partners, and then that
    account's own root, so chains shorten by half. It ends when no root changes.
    """
    both = written(pairs.union(pairs.select("b", "a")).distinct(), "pairs")
    roots = both.groupBy(F.col("a").alias("account")).agg(F.min("b").alias("root"))
    roots = written(roots.select("account", F.least("account", "root").alias("root")), "roots")
    while True:
        of_partner = both.join(roots, F.col("b") == F.col("account")).groupBy("a").agg(F.min("root").alias("_near"))
        nearer = roots.join(of_partner, F.col("account") == F.col("a")).select(
            "account", F.col("root").alias("_old"), F.least("root", "_near").alias("_via"))
        own = roots.select(F.col("account").alias("_via"), "root")
        found = written(nearer.join(own, "_via").select("account", "root", (F.col("root") < F.col("_old")).alias("_moved")), "roots")
        roots = found.select("account", "root")
        if found.filter("_moved").isEmpty():
            return roots


def transfer_cases(transfers: DataFrame) -> DataFrame:
    """Add to each transfer its `case_id` and the case's `case_transfers`, `case_accounts` and `case_amount`.

    Transfers with an account in common, as sender or receiver, are in one case,
    named by its least account. A NULL id links nothing; a transfer without any id
    is a case of its own, with a NULL `case_id`.
    """
    one = F.coalesce("send_id", "receive_id")
    pairs = transfers.select(one.alias("a"), F.coalesce("receive_id", "send_id").alias("b")).filter("a IS NOT NULL")
    roots = connected_accounts(pairs)
    accounts = roots.groupBy(F.col("root").alias("case_id")).agg(F.count("*").alias("case_accounts"))
    placed = transfers.withColumn("_one", one).join(roots, F.col("_one") == F.col("account"), "left")
    placed = written(placed.withColumnRenamed("root", "case_id").drop("_one", "account"), "placed")
    sums = placed.filter("case_id IS NOT NULL").groupBy("case_id").agg(
        F.count("*").alias("case_transfers"), money.total(F.col("amount")).alias("case_amount")
    ).join(accounts, "case_id")
    return placed.join(sums, "case_id", "left").select(
        *transfers.columns, "case_id", F.coalesce("case_transfers", F.lit(1)).alias("case_transfers"),
        F.coalesce("case_accounts", F.lit(0)).alias("case_accounts"), F.coalesce("case_amount", "amount").alias("case_amount"),
    )
