"""Monitoring views over stored recent legs, lifetime and window outputs, as of a moment.

Every view takes `as_of` explicitly and ignores legs ingested after it; every
order is total (ties broken by tx_id and direction for legs, user_id for
users), so results do not depend on partitioning. Top-k views use
orderBy + limit, which Spark plans as a TakeOrderedAndProject: each task
keeps its own k best rows, so no full sort or single-task gather of the input
happens. The user list of the last active users is at most `n` rows, a size
fixed by the parameter, so it is broadcast into semi joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwatch import config
from txwatch.functions import scoring
from txwatch.functions.timebuckets import bucket_index
from txwatch.operators.metrics import flatten_window
from txwatch.operators.scoring import enrich_lifetime


def leg_order() -> list[Column]:
    """Newest legs first; ties by tx_id (NULL first), direction, user, counterparty and amount."""
    ties = [F.col(c).asc_nulls_first() for c in ("tx_id", "direction", "user_id", "counterparty", "amount")]
    return [F.col("ingested_at").desc(), *ties]


def _ts(value: dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def loaded_as_of(recent: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recent legs ingested at or before as_of."""
    return recent.filter(F.col("ingested_at") <= _ts(as_of))


def trailing_activity(recent: DataFrame, as_of: dt.datetime,
                      horizon_seconds: float = config.TRAILING_HORIZON_SECONDS) -> DataFrame:
    """Recent legs with as_of - horizon <= ingested_at <= as_of."""
    lo = _ts(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(float(horizon_seconds)))
    return recent.filter(F.col("ingested_at").between(lo, _ts(as_of)))


def _top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    return df.orderBy(*order).limit(n)


def activity_fallback(recent: DataFrame, as_of: dt.datetime,
                      horizon_seconds: float = config.TRAILING_HORIZON_SECONDS,
                      n: int = config.FALLBACK_LEGS) -> DataFrame:
    """The live slice, or the n newest loaded legs when the slice is empty.

    Decided without a driver round trip: the fallback rows are anti-joined
    to a one-row probe of the slice, so they vanish whenever it has rows.
    """
    live = trailing_activity(recent, as_of, horizon_seconds)
    newest = _top_n(loaded_as_of(recent, as_of), leg_order(), n)
    probe = live.select(F.lit(1).alias("_any")).limit(1)
    fallback = newest.withColumn("_any", F.lit(1)).join(F.broadcast(probe), "_any", "left_anti").drop("_any")
    return live.unionByName(fallback)


def activity_kpis(slice_: DataFrame) -> DataFrame:
    """One row: legs, distinct users, total and largest amount, and sent-leg count and volume."""
    sent = F.col("direction") == "sent"
    return slice_.agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_distinct("user_id").alias("active_users"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.coalesce(F.max("amount"), F.lit(0.0)).alias("max_amount"),
        F.count(F.when(sent, 1)).alias("transfer_count"),
        F.coalesce(F.sum(F.when(sent, F.col("amount"))), F.lit(0.0)).alias("transfer_volume"),
    ).select(
        F.col("legs").cast("long"), F.col("active_users").cast("long"), "total_amount", "max_amount",
        F.col("transfer_count").cast("long"), "transfer_volume",
    )


def bucket_timeline(df: DataFrame, time_col: str, bucket_seconds: int) -> DataFrame:
    """Leg count and volume per epoch-aligned bucket, from the first to the last bucket, zeros included.

    Legs are aggregated per bucket first (partial, then final). Each bucket
    row then fills the empty buckets up to the next non-empty one with
    zeros, through `lead` and `explode(sequence)`. That window orders the
    aggregated buckets in one partition: their number is the span of time
    divided by the bucket, not the number of legs.
    """
    per_bucket = (
        df.select(bucket_index(F.col(time_col), bucket_seconds).alias("b"), "amount")
        .groupBy("b")
        .agg(F.count(F.lit(1)).alias("tx_count"), F.sum("amount").alias("volume"))
    )
    with_next = per_bucket.withColumn("_next", F.lead("b").over(Window.orderBy("b")))
    filled = with_next.select(
        "tx_count", "volume", "b",
        F.explode(F.sequence(F.col("b"), F.coalesce(F.col("_next") - 1, F.col("b")))).alias("k"),
    )
    is_own = F.col("k") == F.col("b")
    return filled.select(
        F.timestamp_seconds(F.col("k") * bucket_seconds).alias("bucket_start"),
        F.when(is_own, F.col("tx_count")).otherwise(F.lit(0)).cast("long").alias("tx_count"),
        F.when(is_own, F.col("volume")).otherwise(F.lit(0.0)).alias("volume"),
    )


def activity_timeline(slice_: DataFrame, bucket_seconds: int = config.TIMELINE_BUCKET_SECONDS) -> DataFrame:
    """Leg count and volume per ingestion-time bucket across the slice."""
    return bucket_timeline(slice_, "ingested_at", bucket_seconds)


def volume_by_direction(slice_: DataFrame) -> DataFrame:
    """Total amount per direction present in the slice, largest first."""
    return slice_.groupBy("direction").agg(F.sum("amount").alias("volume")).orderBy(F.col("volume").desc(), "direction")


def last_active_users(recent: DataFrame, as_of: dt.datetime, n: int = config.ACTIVE_USERS) -> DataFrame:
    """The n users with the latest ingested_at at or before as_of, newest first."""
    per_user = (
        loaded_as_of(recent, as_of)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max("ingested_at").alias("last_seen"))
    )
    top = _top_n(per_user, [F.col("last_seen").desc(), F.col("user_id").asc()], n)
    return _positions(top, [F.col("last_seen").desc(), F.col("user_id").asc()]).select("position", "user_id", "last_seen")


def _positions(top: DataFrame, order: list[Column], within: list[str] | None = None) -> DataFrame:
    """Number rows 1..k in `order`; `top` is already limited, so the window sorts at most k rows."""
    w = Window.partitionBy(*(within or [])).orderBy(*order)
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def active_user_legs(recent: DataFrame, as_of: dt.datetime, n: int = config.ACTIVE_USERS,
                     newest: DataFrame | None = None) -> DataFrame:
    """All loaded legs of the last active users, of any age.

    `newest`, if given, holds the latest of the legs, enough to tell those users.
    """
    users = last_active_users(recent if newest is None else newest, as_of, n).select("user_id")
    return loaded_as_of(recent, as_of).join(F.broadcast(users), "user_id", "left_semi")


def active_user_windows(windowed: DataFrame, recent: DataFrame, as_of: dt.datetime,
                        n: int = config.ACTIVE_USERS) -> DataFrame:
    """Stored window rows (flattened) of the last active users."""
    users = last_active_users(recent, as_of, n).select("user_id")
    return flatten_window(windowed).join(F.broadcast(users), "user_id", "left_semi")


def top_users_by_volume(slice_: DataFrame, k: int = config.TOP_USERS) -> DataFrame:
    """The k users moving the most money in the slice, both directions added."""
    per_user = slice_.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.sum("amount").alias("volume"))
    order = [F.col("volume").desc(), F.col("user_id").asc()]
    return _positions(_top_n(per_user, order, k), order).select("position", "user_id", "volume")


def activity_feed(slice_: DataFrame, n: int = config.FEED_LEGS) -> DataFrame:
    """The n newest legs of the slice, unscored."""
    top = _top_n(slice_, leg_order(), n)
    return _positions(top, leg_order()).select(
        "position", "ingested_at", "event_time", "user_id", "direction", "counterparty", "amount", "tx_id"
    )


def scored_feed(recent: DataFrame, snapshot: DataFrame, as_of: dt.datetime,
                n: int = config.SCORED_FEED_LEGS, users: int = config.ACTIVE_USERS,
                high: float = config.HIGH_SCORE, elevated: float = config.ELEVATED_SCORE,
                newest: DataFrame | None = None) -> DataFrame:
    """The n newest legs of the last active users, scored against stored lifetime averages."""
    legs = active_user_legs(recent, as_of, users, newest)
    top = _top_n(legs, leg_order(), n)
    enriched = enrich_lifetime(top, snapshot)
    score = scoring.anomaly_score(F.col("amount"), F.col("lifetime_avg_amount"))
    scored = enriched.withColumn("anomaly_score", score).withColumn(
        "severity", scoring.severity(F.col("amount"), F.col("lifetime_avg_amount"), high, elevated)
    )
    return _positions(scored, leg_order()).select(
        "position", "user_id", "direction", "counterparty", "amount", "event_time", "tx_id",
        "ingested_at", "lifetime_avg_amount", "anomaly_score", "severity",
    )


def window_panel(user_windows: DataFrame, n: int = config.PANEL_ROWS) -> DataFrame:
    """Per window_name, the n newest stored rows, numbered from 1.

    `row_number() <= n` per name is planned as a WindowGroupLimit, which
    trims each name to n rows on the map side before the shuffle.
    """
    order = [F.col("processed_at").desc_nulls_last(), F.col("window_end").desc_nulls_last(),
             F.col("user_id").asc_nulls_first(), F.col("direction").asc_nulls_first()]
    w = Window.partitionBy("window_name").orderBy(*order)
    ranked = user_windows.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= n)
    return ranked.select(
        "window_name", "position", "user_id", "direction", "window_start", "window_end", "avg_amount",
        "tx_count", "total_amount", "distinct_counterparties", "processed_at",
    )
