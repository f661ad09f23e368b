"""Follow the money from suspicious transfers: which accounts it could have reached, when and from whom.

An account that money reached passes it on with every later transfer, so this is a
search for the earliest arrival along transfers in order of time, from many
transfers at once. Every round follows the transfers of the accounts reached, or
reached earlier than known, in the round before; only those between the new
time of arrival and the old one are new. It ends when no arrival improves.

Transfers join on the account and the day, so a busy account's are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch import config
from txwatch.functions import money, scoring
from txwatch.functions.timebuckets import bucket_index
from txwatch.storage import written

ORIGIN = ["partition", "offset", "tx_id"]
WEEK_SECONDS = 7 * config.DAY


def high_transfers(transfers: DataFrame, high: float = config.HIGH_SCORE) -> DataFrame:
    """Transfers of `high` times the sender's average amount or more, with the `anomaly_score` of their sent leg."""
    average = (money.total(F.col("amount")) / F.count("*")).alias("_usual")
    usual = transfers.groupBy(F.col("send_id").alias("_sender")).agg(average)
    scored = transfers.join(usual, F.col("send_id").eqNullSafe(F.col("_sender")))
    is_high = scoring.severity(F.col("amount"), F.col("_usual"), high) == scoring.HIGH
    score = scoring.anomaly_score(F.col("amount"), F.col("_usual")).alias("anomaly_score")
    return scored.filter(is_high).select(*transfers.columns, score)


def traced(transfers: DataFrame, origins: DataFrame, horizon_seconds: int = WEEK_SECONDS) -> DataFrame:
    """One row per origin and account its money could have reached within the horizon.

    `origins` are some of the `transfers`, each with its own `partition` and
    `offset`. Returns these and `tx_id` of the origin, `user_id`, `reached_at` (the
    earliest time) and `from_user` (the sender that brought it then, the least id
    of several). Money moves on only after it arrived, in transfers of any amount.
    Those without a sender or receiver are ignored.
    """
    named = "send_id IS NOT NULL AND receive_id IS NOT NULL"
    day = bucket_index(F.col("event_time"), config.DAY)
    moves = written(transfers.filter(named).select(
        F.col("send_id").alias("user_id"), day.alias("day"), "event_time", "receive_id").distinct(), "moves")
    end = F.timestamp_micros(F.unix_micros("event_time") + horizon_seconds * 1_000_000)
    arrival = F.struct(F.col("event_time").alias("reached_at"), F.col("send_id").alias("from_user"))
    reached = origins.filter(named).select(
        *ORIGIN, F.col("receive_id").alias("user_id"), end.alias("end"), arrival.alias("best"), end.alias("until"))
    reached = written(reached, "reached")
    while True:
        # `until` is set where the last round brought the money earlier: what left the account from then on is known.
        news = reached.filter("until IS NOT NULL")
        if news.isEmpty():
            return reached.select(*ORIGIN, "user_id", "best.reached_at", "best.from_user")
        days = F.sequence(bucket_index(F.col("best.reached_at"), config.DAY), bucket_index(F.col("until"), config.DAY))
        passed = news.withColumn("day", F.explode(days)).join(moves, ["user_id", "day"])
        passed = passed.filter("event_time > best.reached_at AND event_time <= until")
        arrival = F.min(F.struct(F.col("event_time").alias("reached_at"), F.col("user_id").alias("from_user")))
        passed = passed.groupBy(*ORIGIN, F.col("receive_id").alias("user_id"), "end").agg(arrival.alias("new"))
        both = reached.select(*ORIGIN, "user_id", "end", F.col("best").alias("old")).unionByName(passed, allowMissingColumns=True)
        both = both.groupBy(*ORIGIN, "user_id", "end").agg(F.min("old").alias("old"), F.min("new").alias("new"))
        earlier = F.col("old").isNull() | (F.col("new.reached_at") < F.col("old.reached_at"))
        until = F.when(earlier, F.coalesce("old.reached_at", "end"))
        reached = written(both.select(*ORIGIN, "user_id", "end", F.least("old", "new").alias("best"), until.alias("until")), "reached")
