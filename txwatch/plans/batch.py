"""Batch jobs over the stored tables, one per monitoring query.

Each job takes (spark, data_dir), where data_dir holds the tables
transfer_messages, accounts, lifetime_snapshots and window_metrics as
Parquet, and returns a DataFrame. Jobs whose purpose is to produce a table
write it under a fresh folder of the shared checkpoint folder and return
what they wrote.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch import config
from txwatch.operators import (
    backtest, bursts, cases, history, ingest, ledger, metrics, monitor_tables, scoring, senders, settlement, sliding, tracing,
)
from txwatch.plans.common import (
    latest_event_time, latest_record_time, legs, messages, stored_legs, transfers, write_and_read, written,
)
from txwatch.sources import tables
from txwatch.storage import new_run_dir


# Ingest and data quality.

def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record decoded into the ten fields, record time and event time."""
    return ingest.parse_messages(messages(spark, data_dir))


def valid_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed transfers with an event time and a finite positive amount."""
    return transfers(spark, data_dir)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every invalid record with its first failing reason, written to its own table."""
    rejected = ingest.rejected_messages(messages(spark, data_dir))
    return write_and_read(rejected, f"{new_run_dir(spark, 'quarantine')}/rejected_messages")


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts per validation outcome."""
    return ingest.message_quality_report(messages(spark, data_dir))


def transfer_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sent and received legs of every valid transfer."""
    return legs(spark, data_dir)


def recent_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs as the dashboard reads them, stamped with the record time."""
    return ingest.recent_legs(legs(spark, data_dir))


def self_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.self_transfers(transfers(spark, data_dir))


def duplicate_tx_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.duplicate_tx_ids(transfers(spark, data_dir))


def unknown_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.unknown_accounts(legs(spark, data_dir), tables.accounts(spark, data_dir))


# Metrics.

def lifetime_metrics(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Exact all-time metrics per user and direction, stamped with as_of (default: newest record time)."""
    as_of = as_of or latest_record_time(spark, data_dir)
    return metrics.lifetime_metrics(legs(spark, data_dir), as_of, exact=True)


def lifetime_metrics_approx(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """All-time metrics with the estimated distinct-counterparty count the monitor uses."""
    as_of = as_of or latest_record_time(spark, data_dir)
    return metrics.lifetime_metrics(legs(spark, data_dir), as_of, exact=False)


def sliding_metrics(spark: SparkSession, data_dir: str, spec: str) -> DataFrame:
    """Every window of `spec` holding a leg, with exact figures."""
    most_legs = 2 * messages(spark, data_dir).count()
    window = config.window_spec(spec)
    return sliding.sliding_metrics(legs(spark, data_dir), window, sliding.tasks_for(most_legs, window.panes))


def sliding_metrics_3_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return sliding_metrics(spark, data_dir, "3_hours")


def sliding_metrics_7_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return sliding_metrics(spark, data_dir, "7_days")


def sliding_metrics_3_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sliding_metrics(spark, data_dir, "3_weeks")


def sliding_metrics_3_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return sliding_metrics(spark, data_dir, "3_months")


def window_metrics_all_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all four window tables in one job: one table per window name, read back as one result.

    The legs are written once and each spec reads that table, so the topic
    is parsed once for all four.
    """
    out = new_run_dir(spark, "window_backfill")
    all_legs = written(legs(spark, data_dir).select(*sliding.LEG_COLUMNS), "legs")
    found = all_legs.count()
    result = None
    for name, spec in config.WINDOW_SPECS.items():
        windows = sliding.sliding_metrics(all_legs, spec, sliding.tasks_for(found, spec.panes), by_user=True)
        table = write_and_read(windows, f"{out}/{name}", options=sliding.window_storage(spec, "window_start", "window_end"))
        result = table if result is None else result.unionByName(table)
    return result


def closed_window_metrics(spark: SparkSession, data_dir: str, spec: str = "7_days",
                          closed_at: dt.datetime | None = None) -> DataFrame:
    """Windows of `spec` a 10-minute watermark would have closed (default: latest event time - 10 min)."""
    all_legs = written(legs(spark, data_dir).select(*sliding.LEG_COLUMNS), "legs")
    if closed_at is None:
        latest = latest_event_time(all_legs)
        if latest is None:
            closed_at = dt.datetime(1970, 1, 1)
        else:
            closed_at = latest - dt.timedelta(seconds=config.WATERMARK_DELAY_SECONDS)
    window = config.window_spec(spec)
    windows = sliding.sliding_metrics(all_legs, window, sliding.tasks_for(all_legs.count(), window.panes))
    return sliding.closed_windows(windows, closed_at)


def flatten_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored window rows with plain window_start and window_end columns."""
    return metrics.flatten_window(tables.window_metrics(spark, data_dir))


def latest_lifetime_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored lifetime updates into the current table, written and read back."""
    current = metrics.latest_lifetime_snapshot(tables.lifetime_snapshots(spark, data_dir))
    return write_and_read(current, f"{new_run_dir(spark, 'lifetime_current')}/lifetime_current")


def current_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored window row per window name, user and direction."""
    return metrics.current_window_metrics(tables.window_metrics(spark, data_dir))


def incremental_lifetime_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold legs that arrived after the stored lifetime table into it.

    The stored table is the newest row per key of lifetime_snapshots, which has no
    sketches of counterparties yet; they are made once from the legs that had
    arrived by its newest processed_at. Later legs are the new ones. A table that
    keeps the column `counterparties` of `merge_lifetime` needs new legs only.
    """
    snap = metrics.latest_lifetime_snapshot(tables.lifetime_snapshots(spark, data_dir)).drop("batch_id")
    cutoff = F.lit(snap.agg(F.max("processed_at")).first()[0] or dt.datetime(1970, 1, 1)).cast("timestamp")
    stored = metrics.with_counterparties(snap, legs(spark, data_dir, F.col("timestamp") <= cutoff))
    new = legs(spark, data_dir, F.col("timestamp") > cutoff)
    return metrics.merge_lifetime(stored, new, latest_record_time(spark, data_dir)).drop("counterparties")


# Scoring.

def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leg scored against its own user's lifetime average in that direction."""
    all_legs = stored_legs(spark, data_dir)
    lifetime = metrics.lifetime_metrics(all_legs, dt.datetime(1970, 1, 1), exact=True)
    return scoring.anomaly_scores(all_legs, lifetime)


def elevated_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: legs at least twice their user's usual amount, from raw records to bands."""
    return scoring.elevated_legs(anomaly_scores(spark, data_dir))


def high_band_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.high_band_users(anomaly_scores(spark, data_dir))


def trace_high_transfers(spark: SparkSession, data_dir: str, horizon_seconds: int = tracing.WEEK_SECONDS) -> DataFrame:
    """Accounts that the money of each transfer scored high could have reached, when and from whom."""
    needed = ["partition", "offset", "tx_id", "send_id", "receive_id", "amount", "event_time"]
    valid = written(transfers(spark, data_dir).select(*needed), "transfers")
    return tracing.traced(valid, tracing.high_transfers(valid), horizon_seconds)


def high_transfer_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers scored high, grouped into cases by the accounts they share."""
    high = tracing.high_transfers(written(transfers(spark, data_dir), "transfers")).select(
        "partition", "offset", "tx_id", "send_id", "receive_id", "amount", "event_time", "anomaly_score")
    return cases.transfer_cases(written(high, "high_transfers"))


def activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times in which a user moved at least 5 times the usual total of 3 hours, however small the single transfers."""
    most_legs = 2 * messages(spark, data_dir).count()
    window = config.window_spec("3_hours")
    return bursts.activity_bursts(legs(spark, data_dir), window, tasks=sliding.tasks_for(most_legs, window.panes))


def repaired_sender_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers with a wrong sender id, scored again as their true account's; writes all transfers with true senders."""
    keyed = ingest.valid_transfers(messages(spark, data_dir), "key")
    repaired = senders.with_true_sender(keyed, tables.accounts(spark, data_dir)).drop("key")
    return senders.repaired_scores(written(repaired, "transfers_by_true_sender"))


def planted_fraud_backtest(spark: SparkSession, data_dir: str, rate: float = 0.0005, seed: int = 1) -> DataFrame:
    """Outliers planted among the real transfers, with their scores; writes how many of both each severity band holds."""
    real = written(transfers(spark, data_dir), "transfers")
    scored = written(backtest.scored_together(real, backtest.planted_transfers(real, rate, seed)), "scored_with_planted")
    written(backtest.caught_by_severity(scored), "caught_by_severity")
    return scored.filter("planted").select(
        "partition", "offset", "send_id", "receive_id", "event_time", "usual_amount", "amount",
        "lifetime_avg_amount", "anomaly_score", "severity")


def peak_hour_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.peak_hour_flag(transfers(spark, data_dir))


def peak_hour_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.peak_hour_volume(transfers(spark, data_dir))


def window_baseline_scores(spark: SparkSession, data_dir: str, window_name: str = "7_days") -> DataFrame:
    """Every leg scored against its user's average in the last stored window that closed before it."""
    return monitor_tables.window_baseline_scores(
        stored_legs(spark, data_dir), tables.window_metrics(spark, data_dir), window_name
    )


# Upkeep of the monitor's stored tables.

def reconcile_window_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored windows checked against those of the topic archive; writes each one that differs."""
    all_legs = stored_legs(spark, data_dir)
    latest = latest_event_time(all_legs) or dt.datetime(1970, 1, 1)
    closed_at = latest - dt.timedelta(seconds=config.WATERMARK_DELAY_SECONDS)
    expected = reduce(DataFrame.unionByName, (
        sliding.closed_runs(all_legs, spec, closed_at) for spec in config.WINDOW_SPECS.values()
    ))
    found = all_legs.count()
    tasks = sum(sliding.tasks_for(found, spec.panes) for spec in config.WINDOW_SPECS.values())
    folder = f"{new_run_dir(spark, 'reconcile')}/differences"
    return monitor_tables.reconciled(expected, tables.window_metrics(spark, data_dir), folder, tasks)


def compact_monitor_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored window and lifetime rows rewritten by day without repeats; returns rows found and kept."""
    out = new_run_dir(spark, "compacted")
    windows = monitor_tables.compacted(
        tables.window_metrics(spark, data_dir), F.concat(F.lit("windowed/"), "window_name"), f"{out}/windowed"
    )
    lifetime = monitor_tables.compacted(tables.lifetime_snapshots(spark, data_dir), F.lit("lifetime"), f"{out}/lifetime")
    return windows.unionByName(lifetime)


# Ledger.

def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances before and after every leg; the legs are written once, as the prefix sum reads them twice."""
    return ledger.running_balance(stored_legs(spark, data_dir), tables.accounts(spark, data_dir))


def insufficient_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.insufficient_funds(running_balance(spark, data_dir))


def closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's closing balance, written to a balances table and read back."""
    balances = ledger.closing_balances(legs(spark, data_dir), tables.accounts(spark, data_dir))
    return write_and_read(balances, f"{new_run_dir(spark, 'balances')}/closing_balances")


def ledger_conservation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money moves only between accounts; transfers are written once and feed both sides of the check."""
    valid = written(transfers(spark, data_dir), "transfers")
    closing = ledger.closing_balances(ingest.transfer_legs(valid), tables.accounts(spark, data_dir))
    return ledger.ledger_conservation_check(closing, valid)


def unfunded_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.unfunded_by_user(insufficient_funds(spark, data_dir))


def settle_with_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlement.settle_with_rejections(transfers(spark, data_dir), tables.accounts(spark, data_dir))


def settlement_rounds_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds the settlement takes until no decision changes, to follow its cost as data grows."""
    rounds = settlement.settlement_rounds(transfers(spark, data_dir), tables.accounts(spark, data_dir), count_entries=False)
    return rounds.drop("entries")


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    all_legs = stored_legs(spark, data_dir)
    lifetime = metrics.lifetime_metrics(all_legs, dt.datetime(1970, 1, 1), exact=True)
    scored = scoring.anomaly_scores(all_legs, lifetime)
    balances = ledger.running_balance(all_legs, tables.accounts(spark, data_dir))
    return ledger.user_risk_profile(all_legs, scored, balances)


# History.

def hourly_activity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.hourly_activity_timeline(legs(spark, data_dir))


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.daily_kpis(legs(spark, data_dir))


def direction_totals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.direction_totals_by_day(legs(spark, data_dir))


def daily_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.daily_top_users(legs(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str, spec: str = "3_hours") -> DataFrame:
    """Legs that reach the monitor after the watermark closed some of their `spec` windows."""
    return history.late_event_report(stored_legs(spark, data_dir), config.window_spec(spec))
