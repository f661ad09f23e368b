"""Views over the whole leg history: hourly timeline, daily figures and late legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txwatch import config
from txwatch.functions.money import total
from txwatch.functions.timebuckets import bucket_index
from txwatch.operators.views import bucket_timeline


def hourly_activity_timeline(legs: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Leg count and volume per event-time bucket over the whole history, empty buckets as zero."""
    return bucket_timeline(legs, "event_time", bucket_seconds)


def _day() -> F.Column:
    return F.to_date(F.col("event_time")).alias("day")


def daily_kpis(legs: DataFrame) -> DataFrame:
    """Per UTC day: legs, distinct users, total and largest amount, sent-leg count and volume."""
    sent = F.col("direction") == "sent"
    return legs.groupBy(_day()).agg(
        F.count(F.lit(1)).alias("legs"),
        F.count_distinct("user_id").alias("active_users"),
        F.sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
        F.count(F.when(sent, 1)).alias("transfer_count"),
        F.coalesce(F.sum(F.when(sent, F.col("amount"))), F.lit(0.0)).alias("transfer_volume"),
    ).select("day", F.col("legs").cast("long"), F.col("active_users").cast("long"), "total_amount",
             "max_amount", F.col("transfer_count").cast("long"), "transfer_volume")


def direction_totals_by_day(legs: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per UTC day, sent and received leg counts and totals, and whether they balance."""
    sent = F.col("direction") == "sent"
    recv = F.col("direction") == "received"
    per_day = legs.groupBy(_day()).agg(
        F.count(F.when(sent, 1)).alias("sent_legs"),
        F.count(F.when(recv, 1)).alias("received_legs"),
        total(F.when(sent, F.col("amount"))).alias("sent_total"),
        total(F.when(recv, F.col("amount"))).alias("received_total"),
    )
    return per_day.select(
        "day", F.col("sent_legs").cast("long"), F.col("received_legs").cast("long"), "sent_total", "received_total",
        ((F.col("sent_legs") == F.col("received_legs"))
         & (F.abs(F.col("sent_total") - F.col("received_total")) < tolerance)).alias("balanced"),
    )


def daily_top_users(legs: DataFrame, k: int = config.TOP_USERS) -> DataFrame:
    """Per UTC day, the k users moving the most money, both directions added.

    Users are aggregated per day first; `row_number() <= k` per day then
    runs as a WindowGroupLimit that keeps k rows per day before the shuffle.
    """
    per_user = legs.filter(F.col("user_id").isNotNull()).groupBy(_day(), "user_id").agg(
        F.sum("amount").alias("volume")
    )
    w = Window.partitionBy("day").orderBy(F.col("volume").desc(), F.col("user_id").asc())
    return (
        per_user.withColumn("position", F.row_number().over(w).cast("int"))
        .filter(F.col("position") <= k)
        .select("day", "position", "user_id", "volume")
    )


# Arrivals of so many seconds are put in order by one task.
ARRIVAL_CHUNK_SECONDS = 10


def late_event_report(legs: DataFrame, spec: config.WindowSpec,
                      delay_seconds: int = config.WATERMARK_DELAY_SECONDS) -> DataFrame:
    """Legs that reach the monitor after a watermark has closed some of their windows.

    Legs are replayed in record order (kafka_ts): the watermark a leg meets is
    the latest event_time seen among earlier records minus the delay (a
    running max, computed with the same skew-safe two-phase scheme as the
    ledger: per-chunk maxima, then a running max within each chunk). A leg
    is late for `spec` when its first window (the earliest one holding its
    event_time) ended at or before that watermark; `closed_windows` counts
    how many of its windows were already closed and so miss it.
    """
    rows = legs.withColumn("_chunk", bucket_index(F.col("kafka_ts"), ARRIVAL_CHUNK_SECONDS))
    order = [F.col("kafka_ts").asc(), F.col("tx_id").asc_nulls_first(), F.col("direction").asc()]
    chunk_max = rows.groupBy("_chunk").agg(F.max("event_time").alias("_cmax"))
    prev_chunks = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    # One row per time chunk of the whole stream: a bounded series (span / chunk), not per leg.
    offsets = chunk_max.select("_chunk", F.max("_cmax").over(prev_chunks).alias("_prev_max"))
    within = Window.partitionBy("_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    seen = (
        rows.withColumn("_local_max", F.max("event_time").over(within))
        .join(offsets, "_chunk")
        .withColumn("max_seen", F.greatest("_local_max", "_prev_max"))
    )
    wm = F.col("max_seen") - F.make_interval(secs=F.lit(delay_seconds))
    slide = spec.slide_seconds
    idx = bucket_index(F.col("event_time"), slide)
    # Window k (start = k*slide) ends at k*slide + size; the leg is in windows idx-n+1 .. idx.
    first_end = F.timestamp_seconds((idx - spec.panes + 1) * slide + spec.size_seconds)
    wm_idx = bucket_index(wm, slide)
    closed = F.greatest(F.lit(0), F.least(F.lit(spec.panes), wm_idx - (idx - spec.panes + 1) - F.lit(spec.size_seconds // slide) + 1))
    return (
        seen.withColumn("watermark", wm)
        .filter(F.col("watermark").isNotNull() & (first_end <= F.col("watermark")))
        .select(
            "user_id", "direction", "counterparty", "amount", "event_time", "tx_id", "kafka_ts",
            "watermark", F.lit(spec.name).alias("window_name"), closed.cast("int").alias("closed_windows"),
        )
    )
