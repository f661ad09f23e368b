"""Snapshot tables under replays, and the dashboard over the outputs of a monitor that ran twice."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import types as T

from tests.conftest import message, records, utc
from txwatch import config, schemas
from txwatch.plans import dashboard, streams
from txwatch.storage import new_run_dir
from txwatch.streaming import monitor

VALUE = T.StructType([T.StructField("n", T.LongType())])


def _numbers(rows):
    return sorted(r.n for r in rows.collect())


def test_dashboard_over_monitor_outputs(spark):
    root = new_run_dir(spark, "dashboard_test")
    paths = monitor.MonitorPaths(f"{root}/monitor")
    # Made-up transfers; the later batch moves the watermark past windows of every length.
    for day in ("2026-01-05", "2026-06-20", "2026-06-21"):
        sent = [message("ann", "bob", 5.0, f"{day}T10:00:00Z", f"{day}-{i}") for i in range(3)]
        records(spark, sent, [utc(f"{day}T10:00:0{i}") for i in range(3)]).coalesce(1).write.mode("append").parquet(f"{root}/topic")
        stream = spark.readStream.schema(schemas.RAW_RECORD).parquet(f"{root}/topic")
        monitor.await_all(monitor.start_monitor(stream, paths, monitor.Trigger(available_now=True)))

    lifetime = monitor.read_lifetime(spark, paths).collect()
    assert {(r.user_id, r.direction): r.lifetime_tx_count for r in lifetime} == {("ann", "sent"): 9, ("bob", "received"): 9}
    as_of = monitor.read_recent(spark, paths).agg({"ingested_at": "max"}).first()[0]
    counts = {r.view: r.rows for r in dashboard.refresh_from_outputs(spark, paths, as_of, f"{root}/views").collect()}
    assert counts["scored_feed"] == 18
    panel = spark.read.parquet(f"{root}/views/window_panel")
    assert {r.window_name for r in panel.select("window_name").distinct().collect()} == set(config.WINDOW_SPECS)


def test_live_dashboard_scores_against_its_own_figures(spark, tmp_path):
    # Made-up transfers: one of them twenty times the usual amount.
    sent = [message("ann", f"shop{i}", 5.0 if i else 100.0, f"2026-06-21T10:00:{i:02d}Z", f"t{i}") for i in range(20)]
    times = [utc(f"2026-06-21T10:01:{i:02d}") for i in range(20)]
    records(spark, sent, times).write.parquet(f"{tmp_path}/transfer_messages.parquet")
    feed = dashboard.live_dashboard(spark, str(tmp_path)).orderBy("position").collect()
    # Of the 21 accounts, the 20 seen last take part.
    assert [r.position for r in feed] == list(range(1, 40)) and feed[0].ingested_at == times[-1]
    usual = (100 + 19 * 5) / 20
    ann = {r.tx_id: r for r in feed if r.user_id == "ann"}
    assert ann["t0"].lifetime_avg_amount == usual and ann["t0"].severity == "high" and ann["t1"].severity == "normal"
    early = dashboard.live_dashboard(spark, str(tmp_path), times[4]).collect()
    assert len(early) == 10 and {r.lifetime_avg_amount for r in early if r.user_id == "ann"} == {usual}


def test_stored_legs_without_an_ingestion_time_take_their_event_time(spark, tmp_path):
    paths = monitor.MonitorPaths(str(tmp_path))
    row = ("ann", "sent", "bob", 5.0, utc("2026-06-21T10:00:00"), "t1", None, None, None, None)
    spark.createDataFrame([row], schemas.RECENT).write.parquet(f"{paths.recent}/day=1")
    assert monitor.read_recent(spark, paths).first().ingested_at == row[4]


def test_leg_tables_are_stored_compactly(spark, tmp_path):
    """Made-up transfers through the monitor; its tables of legs use a compact format."""
    sent = [message("ann", "shop", 5.0, f"2026-06-21T10:{i:02d}:00Z", f"t{i}") for i in range(20)]
    records(spark, sent).write.parquet(f"{tmp_path}/topic")
    paths = streams.run_monitor(spark, f"{tmp_path}/topic", f"{tmp_path}/monitor", specs=("3_months",))
    for table in (paths.legs, paths.recent, paths.panes("3_months")):
        files = [f for f in glob.glob(f"{table}/**/part-*.parquet", recursive=True) if pq.ParquetFile(f).metadata.num_rows]
        assert files and all(pq.ParquetFile(f).metadata.row_group(0).column(0).compression == "ZSTD" for f in files)
