"""Batch sliding-window metrics without copying each leg into every window.

A `window(t, size, slide)` aggregate copies every leg into size/slide
windows (180 for 3 hours by 1 minute) before it shuffles. Here each leg is
reduced once to its slide-sized pane; a window's figures are then sums of
the panes it covers, which a prefix sum over pane-boundary deltas gives:

* count and total: a pane adds its figures at the first window that covers
  it and removes them after the last one;
* exact distinct counterparties: the panes where a counterparty occurs
  are merged into runs of overlapping coverage, and each run adds 1 at its
  first window and removes it after its last, so a counterparty counts once
  per window however often it occurs.

Rows are moved once, before anything is added up: the legs of a user and direction
meet in one task. Sorted by counterparty and pane, lag/lead mark where the runs of a
counterparty begin and end; then they are summed per pane and become deltas. A running sum
per (user, direction) yields the figures at every change point; the rows between
change points are produced by `sequence` + `explode`, locally, with no
further shuffle. The input is read once, and a hot account costs at most two
rows per pane of the time axis in the final running sum, however many legs it
holds. Results equal `window()`'s exactly for counts and distinct
counts; totals are double sums.

A few panes make very many windows, so the number of tasks
follows from the windows to list, not from the bytes read (see `tasks_for`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwatch import config, schemas
from txwatch.functions.timebuckets import bucket_index

SLIDING_COLUMNS = [f.name for f in schemas.SLIDING.fields]
KEYS = ["user_id", "direction"]
# What windows need of a leg.
LEG_COLUMNS = [*KEYS, "counterparty", "amount", "event_time"]


WINDOWS_PER_TASK = 4_000_000
MOST_TASKS = 2_000


def tasks_for(rows: int, windows: int) -> int:
    """Tasks that list the windows of so many legs or panes, each of which lies in up to `windows` of them."""
    return min(MOST_TASKS, 1 + rows * windows // WINDOWS_PER_TASK)


def window_storage(spec: config.WindowSpec, *times: str) -> dict[str, str]:
    """Parquet options that keep a table of windows small; `times` are its columns of window starts and ends.

    Windows that overlap follow each other one slide apart, so their starts are stored as differences. In order of
    user (see `pane_metrics`) nearly all of these are the same and take no room. Amounts seldom return once the
    window has moved on, so a dictionary of them would only be a second copy.
    """
    plain = ["avg_amount", "total_amount", *(times if spec.panes > 1 else ())]
    return {"compression": "zstd", "parquet.writer.version": "v2"} | {f"parquet.enable.dictionary#{name}": "false" for name in plain}


def sliding_metrics(legs: DataFrame, spec: config.WindowSpec, tasks: int | None = None, by_user: bool = False) -> DataFrame:
    """Per (user_id, direction, window) holding a leg: avg, count, total, exact distinct counterparties."""
    return pane_metrics(single_panes(legs), spec, tasks=tasks, by_user=by_user)


def single_panes(legs: DataFrame) -> DataFrame:
    """Legs in the form of panes that hold one leg each."""
    return legs.select(*KEYS, "counterparty", "event_time", F.lit(1).cast("long").alias("tx_count"), F.col("amount").alias("total_amount"))


def closed_runs(legs: DataFrame, spec: config.WindowSpec, closed_at: dt.datetime) -> DataFrame:
    """Windows of `sliding_metrics` that end by `closed_at`, in runs: one row for all neighbours with the same legs.

    A run's first window is given in full, and its last one by `last_start`.
    """
    newest = bucket_index(F.lit(closed_at).cast("timestamp") - F.expr(f"interval '{spec.size}'"), spec.slide_seconds)
    start = F.col("pos") * spec.slide_seconds
    return window_runs(single_panes(legs), spec, last=newest).select(
        F.lit(spec.name).alias("window_name"), *KEYS, F.timestamp_seconds(start).alias("window_start"),
        F.timestamp_seconds(start + spec.size_seconds).alias("window_end"),
        F.timestamp_seconds(F.col("until") * spec.slide_seconds).alias("last_start"),
        F.col("tx_count").cast("long").alias("tx_count"), "total_amount",
    )


def window_runs(rows: DataFrame, spec: config.WindowSpec, after: int | None = None, last: int | Column | None = None,
                tasks: int | None = None) -> DataFrame:
    """Per user and direction, runs of windows `pos` to `until` that hold the same legs, with their figures.

    `rows` are legs that may be added up already, by user, direction, counterparty and pane. Windows are numbered
    by their start; with `after` and `last` given, only those after the one and up to the other return.
    """
    n = spec.panes
    panes = rows.select(*KEYS, "counterparty", "tx_count", "total_amount", bucket_index(F.col("event_time"), spec.slide_seconds).alias("pane"))
    together = panes.repartition(tasks, *KEYS) if tasks else panes.repartition(*KEYS)

    # Per counterparty, panes whose window coverage overlaps or touches (gap <= n) form one run: the
    # counterparty counts once in every window from (first - n + 1) to (last). lag/lead mark the run ends;
    # legs of one pane have no gap between them, so only the first and last leg of a run are marked.
    by_cp = Window.partitionBy(*KEYS, "counterparty").orderBy("pane")
    known = F.col("counterparty").isNotNull()
    prev_gap = F.col("pane") - F.lag("pane").over(by_cp)
    next_gap = F.lead("pane").over(by_cp) - F.col("pane")
    marked = together.select(
        *KEYS, "pane", "tx_count", "total_amount",
        F.when(known & (prev_gap.isNull() | (prev_gap > n)), 1).otherwise(0).cast("long").alias("run_start"),
        F.when(known & (next_gap.isNull() | (next_gap > n)), 1).otherwise(0).cast("long").alias("run_end"),
    )

    # One row per pane of a user.
    added = marked.groupBy(*KEYS, "pane").agg(
        F.sum("tx_count").alias("cnt"), F.sum("total_amount").alias("amt"),
        F.sum("run_start").alias("run_start"), F.sum("run_end").alias("run_end"))

    # Each pane adds its figures at the first window covering it and removes them after the last;
    # run starts and ends do the same for the distinct count.
    deltas = added.select(
        *KEYS,
        F.inline(F.array(
            F.struct((F.col("pane") - n + 1).alias("pos"), F.col("cnt").alias("d_cnt"),
                     F.col("amt").alias("d_amt"), F.col("run_start").alias("d_cp")),
            F.struct((F.col("pane") + 1).alias("pos"), (-F.col("cnt")).alias("d_cnt"),
                     (-F.col("amt")).alias("d_amt"), (-F.col("run_end")).alias("d_cp")),
        )),
    )

    # Of two deltas at one place, the second has both in its sums, and the first ends before it begins.
    by_key = Window.partitionBy(*KEYS).orderBy("pos")
    running = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = deltas.select(
        *KEYS, "pos",
        (F.lead("pos").over(by_key) - 1).alias("until"),
        F.sum("d_cnt").over(running).alias("tx_count"),
        F.sum("d_amt").over(running).alias("total_amount"),
        F.sum("d_cp").over(running).alias("distinct_counterparties"),
    ).filter(F.col("tx_count") > 0)
    if after is not None:
        levels = levels.withColumn("pos", F.greatest("pos", F.lit(after + 1)))
    if last is not None:
        levels = levels.withColumn("until", F.least("until", F.lit(last)))

    return levels.filter("pos <= until")


def pane_metrics(rows: DataFrame, spec: config.WindowSpec, after: int | None = None, last: int | None = None,
                 tasks: int | None = None, by_user: bool = False) -> DataFrame:
    """The figures of `sliding_metrics` from the rows that `window_runs` takes.

    Windows are listed by so many `tasks`, or by as many as Spark finds fit for the panes. In order of time,
    neighbouring rows share their window starts, which columnar files then store once. With `by_user`, all windows of
    a user follow each other instead: files written with `window_storage` are smallest in this order.
    """
    slide = spec.slide_seconds
    runs = window_runs(rows, spec, after, last, tasks)
    windows = runs.sortWithinPartitions(*([*KEYS, "pos"] if by_user else ["pos"])).select(
        *KEYS, "tx_count", "total_amount", "distinct_counterparties",
        F.explode(F.sequence("pos", "until")).alias("w"),
    )
    return windows.select(
        *KEYS,
        F.timestamp_seconds(F.col("w") * slide).alias("window_start"),
        F.timestamp_seconds(F.col("w") * slide + spec.size_seconds).alias("window_end"),
        (F.col("total_amount") / F.col("tx_count")).alias("avg_amount"),
        F.col("tx_count").cast("long").alias("tx_count"),
        "total_amount",
        F.col("distinct_counterparties").cast("long").alias("distinct_counterparties"),
        F.lit(spec.name).alias("window_name"),
    )


def sliding_metrics_by_window(legs: DataFrame, spec: config.WindowSpec, exact: bool = True) -> DataFrame:
    """The same figures through Spark's `window()`; the form a stream uses."""
    from txwatch.operators.metrics import distinct_counterparties

    agg = legs.groupBy(*KEYS, F.window("event_time", spec.size, spec.slide).alias("window")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.sum("amount").alias("total_amount"),
        distinct_counterparties(F.col("counterparty"), exact).cast("long").alias("distinct_counterparties"),
    )
    return agg.select(
        *KEYS,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        (F.col("total_amount") / F.col("tx_count")).alias("avg_amount"),
        "tx_count", "total_amount", "distinct_counterparties",
        F.lit(spec.name).alias("window_name"),
    )


def closed_windows(windows: DataFrame, closed_at: dt.datetime) -> DataFrame:
    """Window rows whose end is at or before `closed_at` (what a watermark would have emitted)."""
    return windows.filter(F.col("window_end") <= F.lit(closed_at).cast("timestamp"))
