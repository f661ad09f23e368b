"""Contiguous shards of near-equal byte size, from global prefix sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwatch.storage import written


def contiguous_shards(rows: DataFrame, order_by: list[str], size: str, shards: int) -> DataFrame:
    """Add `shard` (0 to shards-1) and `slot` (0, 1, ... within the shard) to `rows`.

    Rows are put in one global order and cut where the running sum of `size`
    passes equal shares of the total; a row belongs to the share that holds its
    middle, so a shard misses its target by at most one row at either end. No
    task sees more than its own range: ranges are sorted apart, and only the
    totals of each range are summed across them.

    Null order keys come first, rows that tie on them are split at will, a null
    size counts as 0. An empty table gives an empty table, and with a total
    size of 0 every row goes to shard 0.
    """
    tie, place, part = "_tie", "_place", "_part"
    ordered = (
        rows.withColumn(tie, F.monotonically_increasing_id())
        .repartitionByRange(*order_by, tie)
        .sortWithinPartitions(*order_by, tie)
        .withColumn(part, F.spark_partition_id())
        .withColumn(place, F.monotonically_increasing_id())
        .drop(tie)
    )
    ordered = written(ordered, "sharding_order")
    amount = F.coalesce(F.col(size), F.lit(0)).cast("long")

    # One row for each range of the order.
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ordered.groupBy(part)
        .agg(F.sum(amount).alias("_bytes"), F.count("*").alias("_rows"))
        .select(
            part,
            _or_zero(F.sum("_bytes").over(earlier)).alias("_bytes_before"),
            _or_zero(F.sum("_rows").over(earlier)).alias("_rows_before"),
            F.sum("_bytes").over(Window.partitionBy()).alias("_total"),
        )
    )
    within = Window.partitionBy(part).orderBy(place)
    start = F.col("_bytes_before") + F.sum(amount).over(within) - amount
    placed = (
        ordered.join(F.broadcast(starts), part)
        .withColumn("_middle", 2 * start + amount)
        .withColumn("_row", F.col("_rows_before") + F.row_number().over(within) - 1)
        .withColumn("shard", F.expr(f"cast(coalesce(least(_middle * {shards} div nullif(2 * _total, 0), {shards - 1}), 0) as int)"))
    )
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))  # one row for each shard
    return placed.join(F.broadcast(first), "shard").select(
        *rows.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot")
    )


def _or_zero(column: Column) -> Column:
    return F.coalesce(column, F.lit(0))
