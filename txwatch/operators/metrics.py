"""Lifetime metrics per (user_id, direction) and readers of stored metric rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwatch import schemas
from txwatch.functions.money import added, total

LIFETIME_COLUMNS = [f.name for f in schemas.LIFETIME.fields]
KEYS = ["user_id", "direction"]


SKETCH_LG_K = 12


def distinct_counterparties(counterparty: Column, exact: bool) -> Column:
    """Distinct non-NULL counterparties: exact, or estimated with a bounded-size sketch.

    The estimate uses an Apache DataSketches HLL sketch (lgK = 12): it keeps
    exact hash lists while a group is small and switches to 4096 registers
    (about 1.6% relative standard error) only for large groups, so its
    state never exceeds a few KB per group. Spark's HyperLogLog++
    (`approx_count_distinct`) at 5% undercounts small groups whenever two
    values share one of its 512 registers, which breaks a 15%-or-1 error
    bound on a fraction of a percent of window rows.
    """
    if exact:
        return F.count_distinct(counterparty)
    return F.hll_sketch_estimate(F.hll_sketch_agg(counterparty, SKETCH_LG_K))


def lifetime_metrics(legs: DataFrame, as_of: dt.datetime | Column, exact: bool = True) -> DataFrame:
    """All-time average, count, total and distinct counterparties per (user_id, direction).

    A NULL user_id forms its own group per direction. The aggregate is
    partial-then-final, so a hot account costs one partial row per task.
    """
    stamp = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    return (
        legs.groupBy(*KEYS)
        .agg(
            F.count(F.lit(1)).alias("lifetime_tx_count"),
            total(F.col("amount")).alias("lifetime_total_amount"),
            distinct_counterparties(F.col("counterparty"), exact).cast("long").alias("lifetime_distinct_counterparties"),
        )
        .select(
            *KEYS,
            (F.col("lifetime_total_amount") / F.col("lifetime_tx_count")).alias("lifetime_avg_amount"),
            "lifetime_tx_count", "lifetime_total_amount", "lifetime_distinct_counterparties",
            stamp.alias("processed_at"),
        )
    )


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the `window` struct by trailing window_start and window_end; no-op without it."""
    if "window" not in df.columns:
        return df
    rest = [c for c in df.columns if c != "window"]
    return df.select(
        *rest,
        F.col("window").getField("start").alias("window_start"),
        F.col("window").getField("end").alias("window_end"),
    )


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per key under `order`; NULL keys form their own group.

    Spark plans `row_number() == 1` as a WindowGroupLimit, which keeps one
    row per key on the map side before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_lifetime_snapshot(updates: DataFrame) -> DataFrame:
    """The newest lifetime row per (user_id, direction): latest processed_at, then batch_id."""
    return latest_per_key(
        updates, KEYS, [F.col("processed_at").desc_nulls_last(), F.col("batch_id").desc_nulls_last()]
    ).select(*[f.name for f in schemas.LIFETIME_UPDATES.fields])


def current_window_metrics(windowed: DataFrame) -> DataFrame:
    """Per (window_name, user_id, direction), the stored row with the latest window_end."""
    flat = flatten_window(windowed).filter(F.col("window_end").isNotNull())
    latest = latest_per_key(
        flat,
        ["window_name", *KEYS],
        [F.col("window_end").desc(), F.col("processed_at").desc_nulls_last()],
    )
    return latest.select(
        "window_name", "user_id", "direction", "window_start", "window_end", "avg_amount",
        "tx_count", "total_amount", "distinct_counterparties", "processed_at",
    )


def with_counterparties(stored: DataFrame, legs: DataFrame) -> DataFrame:
    """Add `counterparties`, a sketch of each row's counterparties so far, taken from the `legs` it stands for.

    Needed once for a table stored without sketches; `merge_lifetime` keeps them up to date.
    """
    sketches = legs.groupBy(*(F.col(k).alias(f"_{k}") for k in KEYS))
    sketches = sketches.agg(F.hll_sketch_agg("counterparty", SKETCH_LG_K).alias("counterparties"))
    return stored.join(sketches, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEYS], "left").drop(*(f"_{k}" for k in KEYS))


def merge_lifetime(stored: DataFrame, new_legs: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """Update stored lifetime rows with newly arrived legs, without rescanning history.

    `stored` has a sketch of each row's `counterparties` (see `with_counterparties`);
    new ones are merged into it, and give the distinct count. Counts and totals
    add exactly. Keys without new legs keep their stored row.
    """
    stamp = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    delta = new_legs.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("_n"), total(F.col("amount")).alias("_t"),
        F.hll_sketch_agg("counterparty", SKETCH_LG_K).alias("_new"),
    ).select(*[F.col(k).alias(f"_new_{k}") for k in KEYS], "_n", "_t", "_new")
    cur = stored.select(*[F.col(k).alias(f"_old_{k}") for k in KEYS], "lifetime_tx_count", "lifetime_total_amount",
                        "lifetime_distinct_counterparties", "processed_at", "counterparties")
    cond = [F.col(f"_old_{k}").eqNullSafe(F.col(f"_new_{k}")) for k in KEYS]
    touched = F.col("_n").isNotNull()
    n = F.coalesce("lifetime_tx_count", F.lit(0)) + F.coalesce("_n", F.lit(0))
    t = added(F.coalesce("lifetime_total_amount", F.lit(0.0)), F.coalesce("_t", F.lit(0.0)))
    both = F.coalesce(F.hll_union("counterparties", "_new"), "_new", "counterparties")
    merged = cur.join(delta, cond, "full_outer").withColumn("_both", both)
    distinct = F.when(touched, F.hll_sketch_estimate("_both")).otherwise(F.col("lifetime_distinct_counterparties"))
    return merged.select(
        *(F.when(touched, F.col(f"_new_{k}")).otherwise(F.col(f"_old_{k}")).alias(k) for k in KEYS),
        (t / n).alias("lifetime_avg_amount"),
        n.cast("long").alias("lifetime_tx_count"),
        t.alias("lifetime_total_amount"),
        distinct.cast("long").alias("lifetime_distinct_counterparties"),
        F.when(touched, stamp).otherwise(F.col("processed_at")).alias("processed_at"),
        F.col("_both").alias("counterparties"),
    )
