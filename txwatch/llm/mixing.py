"""Mixing of sources to target weights by repeating and dropping whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Rates of so many sources at most are sent to every task; more are joined by shuffle.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], most_repeats: int) -> DataFrame:
    """One row for each source: `source`, `source_size`, `target` and `rate` (target by size).

    `sizes` has the columns `source` and `size`. Sources in code-point order,
    null last, take `weights` in turn, again and again. Targets share the total
    size by weight, but stop at `most_repeats` times the source's size; what is
    over goes to the others by weight until none is above its limit. In closed
    form: target = min(limit, level * weight), with the one level at which the
    targets sum to the total. A source of size 0 has target and rate 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, weights))
    totals = (
        totals.withColumn("weight", F.element_at(turn, (F.row_number().over(by_name) - 1) % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * most_repeats)
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    # A source is full if the targets at the level that fills it sum to the total at most.
    up_to = Window.orderBy("full_at").rangeBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy()
    totals = totals.withColumn("total", F.sum("source_size").over(everything)).withColumn(
        "full",
        F.sum("limit").over(up_to) + F.col("full_at") * (F.sum("weight").over(everything) - F.sum("weight").over(up_to))
        <= F.col("total"),
    )
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    taken = F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0))
    target = F.when(F.col("full"), F.col("limit").cast("double")).otherwise(
        (F.col("total") - taken) * F.col("weight") / open_weight
    )
    return totals.withColumn("target", target).select(
        "source",
        "source_size",
        "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
    )


def _with_copies(docs: DataFrame, weights: Sequence[int], most_repeats: int, seed: int) -> DataFrame:
    """Replace `text` by `size`, and add `source_size`, `target` and `copies`."""
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(2**52)) / F.lit(float(2**52))
    sized = docs.withColumns({"size": word_count(F.col("text")), "draw": draw}).drop("text")
    rates = source_targets(sized.select("source", "size"), weights, most_repeats).withColumnRenamed("source", "of")
    if docs.select("source").distinct().count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    whole = F.floor("rate")
    copies = whole + (F.col("draw") < F.col("rate") - whole).cast("long")
    return sized.join(rates, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", copies).drop("of", "draw", "rate")


def copies_taken(
    docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most_repeats: int = 3, seed: int = 17
) -> DataFrame:
    """One row for each document: `doc_id`, `source`, `size`, `source_size`, `target` and `copies`.

    A document is taken floor(rate) times, and once more with a chance equal to
    the rate's fraction. The chance is drawn from a hash of seed, id and text,
    so a rerun takes the same documents; repeated rows share one draw. Null or
    empty texts have size 0 and follow their source's rate.
    """
    return _with_copies(docs.select("doc_id", "text", "source"), weights, most_repeats, seed)


def mixed(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most_repeats: int = 3, seed: int = 17) -> DataFrame:
    """The mix itself: each document as often as `copies_taken` says, with all columns of `docs`."""
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    taken = _with_copies(rows, weights, most_repeats, seed).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
