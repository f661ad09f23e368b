"""Plant outliers of known size among real transfers, to measure how many of them the score catches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwatch.functions import money
from txwatch.operators import metrics, scoring
from txwatch.storage import written

# Random places are counted in so many groups; only these counts are sorted in one task and broadcast.
GROUP_BITS = 16


def in_random_order(rows: DataFrame, seed: int, by: list[str], first: int | None = None) -> DataFrame:
    """Add `place`, from 0 without gaps, in an order drawn from `seed` and the columns `by`; keep the `first` places only.

    The top bits of a hash deal the rows into groups. The sizes of the groups
    before it tell where a group begins, so each is sorted by itself, and groups
    beyond the first places are dropped before any shuffle.
    """
    dealt = rows.withColumn("_hash", F.xxhash64(F.lit(seed), *by))
    dealt = dealt.withColumn("_group", F.shiftrightunsigned("_hash", 64 - GROUP_BITS))
    sizes = dealt.groupBy("_group").count()
    earlier = Window.orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    if first is not None:
        starts = starts.filter(F.col("_start") < first)
    inner = F.row_number().over(Window.partitionBy("_group").orderBy("_hash", *by))
    placed = dealt.join(F.broadcast(starts), "_group").withColumn("place", F.col("_start") + inner - 1)
    if first is not None:
        placed = placed.filter(F.col("place") < first)
    return placed.select(*rows.columns, "place")


def _share(seed: int, use: str) -> Column:
    """A number from 0 to 1 drawn for each transfer and use."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(use), "partition", "offset"), F.lit(2**53)) / F.lit(float(2**53))


def planted_transfers(transfers: DataFrame, rate: float, seed: int, least: float = 5, most: float = 20) -> DataFrame:
    """Made-up outliers, `rate` times as many as the transfers (rounded down, 1 at least).

    Each copies sender and time of another transfer and pays a random account
    `least` to `most` times the sender's `usual_amount`. The same seed gives
    the same rows.
    """
    wanted = max(int(transfers.count() * rate), 1)
    copied = in_random_order(
        transfers.filter("send_id IS NOT NULL").select("partition", "offset", "send_id", "event_time"),
        seed, ["partition", "offset"], wanted)
    ids = transfers.select(F.explode(F.array("send_id", "receive_id")).alias("receive_id"))
    ids = written(ids.filter("receive_id IS NOT NULL").distinct(), "account_ids")
    usual = transfers.groupBy("send_id").agg((money.total(F.col("amount")) / F.count("*")).alias("usual_amount"))
    drawn = copied.drop("place").join(usual, "send_id")
    drawn = drawn.withColumn("place", F.floor(_share(seed, "receiver") * ids.count()))
    factor = F.lit(float(least)) + _share(seed, "factor") * float(most - least)
    amount = F.greatest(F.round(F.col("usual_amount") * factor, 2), F.lit(0.01))
    return drawn.join(in_random_order(ids, seed, ["receive_id"]), "place").select(
        "partition", "offset", "send_id", "receive_id", "event_time", "usual_amount", amount.alias("amount"))


def scored_together(transfers: DataFrame, planted: DataFrame) -> DataFrame:
    """The sent legs of real and planted transfers, scored against averages that include both; `planted` tells them apart."""
    columns = ["partition", "offset", "send_id", "receive_id", "event_time", "amount"]
    real = transfers.select(*columns, F.lit(None).cast("double").alias("usual_amount"), F.lit(False).alias("planted"))
    both = real.unionByName(planted.withColumn("planted", F.lit(True)))
    legs = both.select("*", F.col("send_id").alias("user_id"), F.lit("sent").alias("direction"), F.col("receive_id").alias("counterparty"))
    return scoring.score_against(legs, metrics.lifetime_metrics(legs, F.lit(None).cast("timestamp")))


def caught_by_severity(scored: DataFrame) -> DataFrame:
    """Number of `planted` and of `real` sent legs in each severity band."""
    return scored.groupBy("severity").agg(
        F.count_if(F.col("planted")).alias("planted"), F.count_if(~F.col("planted")).alias("real"))
