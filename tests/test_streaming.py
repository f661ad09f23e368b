"""Stream semantics: late data under a watermark, restarts, and agreement with batch."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import utc
from txwatch import config
from txwatch.operators import ingest
from txwatch.sources import topic
from txwatch.storage import new_run_dir
from txwatch.streaming import monitor


def _write_batch(folder, index, rows):
    """One landing file of topic records; its modification time fixes its batch order."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "key": pa.array([None] * len(rows), pa.binary()),
        "value": pa.array([v.encode() for v, _ in rows], pa.binary()),
        "topic": pa.array(["transfers"] * len(rows)),
        "partition": pa.array([0] * len(rows), pa.int32()),
        "offset": pa.array([index * 100 + i for i in range(len(rows))], pa.int64()),
        "timestamp": pa.array([t for _, t in rows], pa.timestamp("us", tz="UTC")),
    })
    path = f"{folder}/batch-{index:03d}.parquet"
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + index * 10, 1_700_000_000 + index * 10))


def _local(path):
    return path.removeprefix("file:")


@pytest.fixture(scope="module")
def monitor_run(spark, data_root):
    from txwatch.plans.streams import run_monitor

    root = new_run_dir(spark, "monitor_test")
    source = topic.archive_path(f"{data_root}/sf0.001")
    paths = run_monitor(spark, source, root, specs=("3_months",))
    return root, source, paths


def test_monitor_outputs_equal_batch(spark, data_root, monitor_run):
    from txwatch.plans import common
    from txwatch.operators import metrics, sliding

    _, _, paths = monitor_run
    recent = monitor.read_recent(spark, paths).drop("ingested_at")
    expected = ingest.recent_legs(common.legs(spark, f"{data_root}/sf0.001")).drop("ingested_at")
    assert recent.count() == expected.count()
    assert recent.exceptAll(expected).count() == 0 and expected.exceptAll(recent).count() == 0

    lifetime = monitor.read_lifetime(spark, paths)
    exact = metrics.lifetime_metrics(common.legs(spark, f"{data_root}/sf0.001"), utc("2026-01-01T00:00:00"))
    joined = lifetime.alias("s").join(exact.alias("b"), [F.col("s.user_id").eqNullSafe(F.col("b.user_id")),
                                                          F.col("s.direction") == F.col("b.direction")])
    assert joined.count() == exact.count() == lifetime.count()
    off = joined.filter(
        (F.col("s.lifetime_tx_count") != F.col("b.lifetime_tx_count"))
        | (F.abs(F.col("s.lifetime_distinct_counterparties") - F.col("b.lifetime_distinct_counterparties"))
           > F.greatest(F.lit(1.0), 0.15 * F.col("b.lifetime_distinct_counterparties"))))
    assert off.count() == 0

    legs = common.legs(spark, f"{data_root}/sf0.001")
    latest = legs.agg(F.max("event_time")).first()[0]
    import datetime as dt
    closed = sliding.closed_windows(sliding.sliding_metrics(legs, config.window_spec("3_months")),
                                    latest - dt.timedelta(minutes=10))
    streamed = monitor.read_windowed(spark, paths, "3_months")
    assert streamed.count() == closed.count()
    s = streamed.select("user_id", "direction", F.col("window.start").alias("window_start"), "tx_count",
                        F.col("distinct_counterparties").alias("estimate"))
    assert s.drop("estimate").exceptAll(closed.select("user_id", "direction", "window_start", "tx_count")).count() == 0
    both = s.join(closed, [s["user_id"].eqNullSafe(closed["user_id"]), s["direction"] == closed["direction"],
                           s["window_start"] == closed["window_start"]])
    exact = closed["distinct_counterparties"]
    assert both.filter(F.abs(F.col("estimate") - exact) > F.greatest(F.lit(1.0), 0.15 * exact)).count() == 0


def test_restart_without_new_input_adds_nothing(spark, monitor_run):
    from txwatch.plans.streams import run_monitor

    root, source, paths = monitor_run
    before = (monitor.read_recent(spark, paths).count(), monitor.read_windowed(spark, paths, "3_months").count())
    run_monitor(spark, source, root, specs=("3_months",))
    after = (monitor.read_recent(spark, paths).count(), monitor.read_windowed(spark, paths, "3_months").count())
    assert before == after
