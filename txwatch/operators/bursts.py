"""Find hours in which a user moves far more than usual in total, so that a large sum split into small transfers shows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwatch import config
from txwatch.functions import money
from txwatch.functions.timebuckets import bucket_index, bucket_start

KEYS = ["user_id", "direction"]
# Totals of a user below this fit the product with a number of windows.
LARGEST_TOTAL = 1e17


def activity_bursts(legs: DataFrame, spec: config.WindowSpec = config.WINDOW_SPECS["3_hours"], high: int = 5,
                    tasks: int | None = None) -> DataFrame:
    """Bursts of each user and direction: `burst_start`, `burst_end`, and what their legs add up to.

    A sliding window is high if its total is `high` times the average window's
    (of those with a leg) or more. High windows that overlap or touch make one
    burst. Every leg in its time counts once; `peak_score` is the score of its
    highest window. Legs without a user are ignored.

    Windows are never listed: totals change only where a slide with legs enters
    or leaves, and stay the same for all windows in between. Legs are added up
    by slide before any user's rows meet, so a user costs at most one moved row
    per slide of time, from which its changes follow where the rows have met.
    Totals are exact decimals; those of a user too large for one are scaled down first.
    Users are dealt to so many `tasks`, or to as many as Spark finds fit for the slides.
    """
    n = spec.panes
    pane = bucket_index(F.col("event_time"), spec.slide_seconds)
    added = legs.filter("user_id IS NOT NULL").groupBy(*KEYS, pane.alias("pane")).agg(
        F.count("amount").alias("count"), F.sum(money.money(F.col("amount"))).alias("sum"),
        money.total(F.col("amount")).alias("total"), F.max("amount").alias("largest"),
    )
    slides = added.repartition(tasks, *KEYS) if tasks else added.repartition(*KEYS)

    def change(place: Column, sign: int) -> Column:
        return F.struct(place.alias("pos"), F.lit(sign).alias("sign"))

    # Window i covers the slides i to i + n - 1; the third row stands for the slide itself.
    changes = F.array(change(F.col("pane") - n + 1, 1), change(F.col("pane") + 1, -1), change(F.col("pane"), 0))
    placed = slides.select("*", F.inline(changes))

    def own(name: str) -> Column:
        return F.when(F.col("sign") == 0, F.col(name))

    points = placed.groupBy(*KEYS, "pos").agg(
        F.sum(F.col("count") * F.col("sign")).alias("legs"),
        F.sum(F.col("sum") * F.col("sign")).alias("exact"),
        F.sum(F.col("total") * F.col("sign")).alias("rough"),
        F.coalesce(F.max(own("count")), F.lit(0)).alias("own_legs"), F.coalesce(F.max(own("total")), F.lit(0.0)).alias("own_total"),
        F.max(own("sum")).alias("own_exact"), F.max(own("largest")).alias("own_largest"),
    )

    user = Window.partitionBy(*KEYS)
    in_order = user.orderBy("pos")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    scale = F.sum("own_total").over(user) / LARGEST_TOTAL
    levels = points.withColumn("scale", F.when(scale > 1, scale)).withColumns({
        "exact": F.coalesce(money.money(F.col("rough") / F.col("scale")), "exact"),
        "own_exact": F.coalesce(money.money(F.col("own_total") / F.col("scale")), "own_exact"),
        "next": F.lead("pos").over(in_order),
    })
    levels = levels.withColumns({
        "held": F.sum("legs").over(so_far), "total": money.money(F.sum("exact").over(so_far)),
        "all": money.money(F.sum("own_exact").over(user)) * F.lit(n).cast("decimal(9,0)"),
    })
    levels = levels.withColumn("windows", F.sum(F.when(F.col("held") > 0, F.col("next") - F.col("pos"))).over(user))
    weighed = F.col("total") * F.col("windows").cast("decimal(9,0)")
    is_high = (F.col("held") > 0) & (weighed >= F.col("all") * F.lit(high).cast("decimal(9,0)"))
    score = F.try_divide(weighed.cast("double"), F.col("all").cast("double"))
    levels = levels.withColumn("high", is_high).withColumn("score", F.when(F.col("high"), score))

    last = F.max(F.when(F.col("high"), F.col("next") - 1)).over(before)  # the latest high window before this place
    begins = F.col("high") & (F.col("last").isNull() | (F.col("pos") > F.col("last") + n))
    numbered = levels.withColumn("last", last).withColumn("burst", F.sum(begins.cast("int")).over(so_far))
    inside = F.col("high") | (F.col("pos") < F.col("last") + n)
    found = numbered.filter(inside).groupBy(*KEYS, "burst").agg(
        F.min(F.when(F.col("high"), F.col("pos"))).alias("first"), F.max(F.when(F.col("high"), F.col("next") - 1)).alias("final"),
        F.sum("own_legs").alias("tx_count"), money.total(F.col("own_total")).alias("total_amount"),
        F.max("own_largest").alias("largest_amount"), F.max("score").alias("peak_score"),
    )
    return found.select(
        *KEYS, bucket_start(F.col("first"), spec.slide_seconds).alias("burst_start"),
        bucket_start(F.col("final") + n, spec.slide_seconds).alias("burst_end"),
        "tx_count", "total_amount", "largest_amount", "peak_score",
    )
