"""Streaming jobs over the topic archive in a data folder.

Each job reads transfer_messages as a stream (a file stream over the stored
archive; a live deployment passes a Kafka stream to the same operators),
runs with an available-now trigger so it stops once the archive is read,
and returns what its sinks hold at the end. Outputs and checkpoints go to a
fresh folder under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txwatch import schemas
from txwatch.operators import ingest, metrics
from txwatch.sources import publish, tables, topic
from txwatch.storage import new_run_dir
from txwatch.streaming import live, monitor, sinks


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic.file_stream(spark, topic.archive_path(data_dir))


def run_monitor(spark: SparkSession, source_path: str, root: str, specs: tuple[str, ...] | None = None,
                trigger: monitor.Trigger | None = None) -> monitor.MonitorPaths:
    """Run the monitor over the records under `source_path` with outputs and checkpoints under `root`.

    With the default available-now trigger it processes what is there and
    stops; calling it again with the same `root` resumes from the checkpoints.
    """
    paths = monitor.MonitorPaths(root) if specs is None else monitor.MonitorPaths(root, specs)
    records = topic.file_stream(spark, source_path)
    queries = monitor.start_monitor(records, paths, trigger or monitor.Trigger(available_now=True))
    monitor.await_all(queries)
    return paths


def monitoring_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole monitor over the archive; returns the recent-legs table (side outputs alongside)."""
    paths = run_monitor(spark, topic.archive_path(data_dir), new_run_dir(spark, "monitor"))
    return monitor.read_recent(spark, paths)


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor once over the whole archive and stop; returns the lifetime snapshot."""
    paths = run_monitor(spark, topic.archive_path(data_dir), new_run_dir(spark, "backfill"))
    return monitor.read_lifetime(spark, paths)


def _one_window_table(spark: SparkSession, data_dir: str, spec: str) -> DataFrame:
    monitor.use_rocksdb_state(spark)
    paths = monitor.MonitorPaths(new_run_dir(spark, f"windowed_{spec}"), (spec,))
    once = monitor.Trigger(available_now=True)
    monitor.await_all([monitor.pane_output(monitor.valid_legs(_records(spark, data_dir)), paths).start(paths, once)])
    monitor.await_all([monitor.window_output(spark, spec, paths).start(paths, once)])
    return monitor.read_windowed(spark, paths, spec)


def stream_window_metrics_3_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_window_table(spark, data_dir, "3_hours")


def stream_window_metrics_7_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_window_table(spark, data_dir, "7_days")


def stream_window_metrics_3_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_window_table(spark, data_dir, "3_weeks")


def stream_window_metrics_3_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_window_table(spark, data_dir, "3_months")


def stream_lifetime_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time metrics kept as complete snapshots; returns the newest complete one."""
    monitor.use_rocksdb_state(spark)
    paths = monitor.MonitorPaths(new_run_dir(spark, "lifetime"), ())
    legs = monitor.valid_legs(_records(spark, data_dir))
    monitor.await_all([monitor.lifetime_output(legs, paths).start(paths, monitor.Trigger(available_now=True))])
    return monitor.read_lifetime(spark, paths)


def stream_recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid leg appended with its batch clock; returns the table."""
    paths = monitor.MonitorPaths(new_run_dir(spark, "recent"), ())
    legs = monitor.valid_legs(_records(spark, data_dir))
    monitor.await_all([monitor.recent_output(legs, paths).start(paths, monitor.Trigger(available_now=True))])
    return monitor.read_recent(spark, paths)


def stream_validated_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean table of valid transfers plus a quarantine table; returns the clean table."""
    root = new_run_dir(spark, "validated")
    clean, quarantine = f"{root}/clean", f"{root}/quarantine"
    q = (
        _records(spark, data_dir).writeStream.queryName("validated")
        .foreachBatch(live.split_batch(clean, quarantine))
        .option("checkpointLocation", f"{root}/checkpoints/validated")
        .trigger(availableNow=True).start()
    )
    monitor.await_all([q])
    return sinks.read_batches(spark, clean, schemas.PARSED).drop("batch_id")


def stream_deduplicated_transfers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean table of valid transfers without resent messages; the same `root` resumes an earlier run."""
    root = root or new_run_dir(spark, "deduplicated")
    monitor.use_rocksdb_state(spark)
    kept = live.without_resent(_records(spark, data_dir))
    q = (
        kept.writeStream.queryName("deduplicated").outputMode("append").format("parquet")
        .option("path", f"{root}/clean").option("checkpointLocation", f"{root}/checkpoints/clean")
        .trigger(availableNow=True).start()
    )
    monitor.await_all([q])
    return spark.read.schema(kept.schema).parquet(f"{root}/clean")


def stream_trailing_kpis(spark: SparkSession, data_dir: str, bucket_seconds: int = 10) -> DataFrame:
    """Headline figures per ingestion bucket, updated after each batch; returns the current rows."""
    root = new_run_dir(spark, "trailing_kpis")
    table = f"{root}/kpis"
    monitor.use_rocksdb_state(spark)
    state = live.trailing_kpis_state(_records(spark, data_dir), bucket_seconds)
    q = (
        state.writeStream.queryName("trailing_kpis").outputMode("update")
        .foreachBatch(sinks.batch_writer(table))
        .option("checkpointLocation", f"{root}/checkpoints/kpis")
        .trigger(availableNow=True).start()
    )
    monitor.await_all([q])
    return live.trailing_kpis(sinks.read_latest_rows(spark, table, live.USER_KPIS, ["bucket_start", "user_id"]))


def stream_running_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current balance per account, updated after each batch with the changed accounts."""
    root = new_run_dir(spark, "balances")
    table = f"{root}/balances"
    accounts = tables.accounts(spark, data_dir)
    monitor.use_rocksdb_state(spark)
    state = live.balance_state(_records(spark, data_dir))
    q = (
        state.writeStream.queryName("balances").outputMode("update")
        .foreachBatch(sinks.batch_writer(table, lambda df, _: live.balances_with_opening(df, accounts)))
        .option("checkpointLocation", f"{root}/checkpoints/balances")
        .trigger(availableNow=True).start()
    )
    monitor.await_all([q])
    return sinks.read_latest_rows(spark, table, live.BALANCES, ["user_id"])


def stream_unfunded_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for sent legs exceeding the sender's balance as they arrive; returns the alerts table."""
    root = new_run_dir(spark, "unfunded_alerts")
    monitor.use_rocksdb_state(spark)
    alerts = live.unfunded_alerts(_records(spark, data_dir), tables.accounts(spark, data_dir))
    q = (
        alerts.writeStream.queryName("unfunded_alerts").outputMode("append").format("parquet")
        .option("path", f"{root}/alerts").option("checkpointLocation", f"{root}/checkpoints/alerts")
        .trigger(availableNow=True).start()
    )
    monitor.await_all([q])
    return spark.read.schema(live.ALERTS).parquet(f"{root}/alerts")


def stream_scored_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs scored on arrival against the stored current lifetime table; returns the alerts table."""
    root = new_run_dir(spark, "scored_legs")
    snapshot = metrics.latest_lifetime_snapshot(tables.lifetime_snapshots(spark, data_dir))
    scored = live.scored_legs(_records(spark, data_dir), snapshot)
    q = (
        scored.writeStream.queryName("scored_legs").outputMode("append").format("parquet")
        .option("path", f"{root}/scored").option("checkpointLocation", f"{root}/checkpoints/scored")
        .trigger(availableNow=True).start()
    )
    monitor.await_all([q])
    return spark.read.parquet(f"{root}/scored").select(*live.SCORED_COLUMNS)


def publish_transfer_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the valid transfers as topic messages, write them to a folder and return (tx_id, value)."""
    folder = f"{new_run_dir(spark, 'publish')}/messages"
    encoded = publish.encode_messages(ingest.valid_transfers(tables.transfer_messages(spark, data_dir)))
    publish.write_messages(encoded, folder=folder)
    return spark.read.parquet(folder).select("tx_id", "value")
