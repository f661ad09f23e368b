"""Window tables stay small on disk however many windows a leg lies in."""

import os

from pyspark.sql import functions as F

from txwatch import config
from txwatch.operators import sliding
from txwatch.plans.common import write_and_read
from txwatch.storage import new_run_dir


def _windows(spark, spec=config.window_spec("3_hours"), by_user=False):
    """Windows of made-up legs of 60 users over 100 days; with 3 hours, each leg lies in 180."""
    minute = F.pmod(F.xxhash64("id"), F.lit(100 * 24 * 60))
    legs = spark.range(3_000).select(
        F.format_string("user_%d", F.col("id") % 60).alias("user_id"), F.lit("sent").alias("direction"),
        F.format_string("user_%d", F.col("id") % 7).alias("counterparty"), (F.col("id") % 500 + 0.25).alias("amount"),
        F.timestamp_seconds(1_770_000_000 + 60 * minute).alias("event_time"),
    )
    return sliding.sliding_metrics(legs.coalesce(1), spec, by_user=by_user).coalesce(1)


def _size(folder: str) -> int:
    return sum(entry.stat().st_size for entry in os.scandir(folder.removeprefix("file:")))


def test_stored_windows_take_few_bytes_each(spark):
    folder = new_run_dir(spark, "window_storage")
    _windows(spark).write.parquet(folder)
    assert _size(folder) < 8 * spark.read.parquet(folder).count()


def test_window_tables_store_times_as_differences(spark):
    folder = new_run_dir(spark, "window_storage")
    table = write_and_read(_windows(spark), folder, options=sliding.window_storage(config.window_spec("3_hours"), "window_start", "window_end"))
    assert _size(folder) < table.count()
    assert table.exceptAll(_windows(spark)).isEmpty()


def test_window_times_take_no_room_in_order_of_user(spark):
    spec, folder = config.window_spec("3_weeks"), new_run_dir(spark, "window_storage")
    times, table = ["window_start", "window_end"], _windows(spark, spec, by_user=True)
    stored = write_and_read(table.select("user_id", *times), folder, options=sliding.window_storage(spec, *times))
    assert _size(folder) < stored.count() / 2
