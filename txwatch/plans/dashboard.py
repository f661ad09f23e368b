"""Dashboard jobs: the monitoring views over recent legs and stored outputs, as of a moment.

`as_of` defaults to the time of the newest topic record, the moment the
stored outputs describe.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch import config, job
from txwatch.operators import metrics, views
from txwatch.operators.scoring import enrich_lifetime as enrich
from txwatch.plans import common
from txwatch.plans.common import latest_record_time, stored_recent
from txwatch.sources import tables, topic
from txwatch.storage import new_run_dir
from txwatch.streaming import monitor


def _as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime | None) -> dt.datetime:
    return as_of or latest_record_time(spark, data_dir)


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.latest_lifetime_snapshot(tables.lifetime_snapshots(spark, data_dir)).drop("batch_id")


def _newest_users(spark: SparkSession, data_dir: str, as_of: dt.datetime) -> DataFrame:
    """The latest legs, enough to tell the last active users."""
    return common.newest_legs(spark, data_dir, as_of, F.count_distinct("user_id"), config.ACTIVE_USERS)


def the_slice(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    as_of = _as_of(spark, data_dir, as_of)
    newest = common.newest_legs(spark, data_dir, as_of, F.count(F.lit(1)), config.FALLBACK_LEGS)
    return views.activity_fallback(newest, as_of)


def trailing_activity(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Legs of the last moments; only their records are read and parsed, and nothing is stored."""
    as_of = _as_of(spark, data_dir, as_of)
    start = as_of - dt.timedelta(seconds=config.TRAILING_HORIZON_SECONDS)
    return views.trailing_activity(common.recent(spark, data_dir, F.col("timestamp").between(start, as_of)), as_of)


def activity_fallback(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return the_slice(spark, data_dir, as_of)


def activity_kpis(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return views.activity_kpis(the_slice(spark, data_dir, as_of))


def activity_timeline(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return views.activity_timeline(the_slice(spark, data_dir, as_of))


def volume_by_direction(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return views.volume_by_direction(the_slice(spark, data_dir, as_of))


def top_users_by_volume(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return views.top_users_by_volume(the_slice(spark, data_dir, as_of))


def activity_feed(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return views.activity_feed(the_slice(spark, data_dir, as_of))


def last_active_users(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    as_of = _as_of(spark, data_dir, as_of)
    return views.last_active_users(_newest_users(spark, data_dir, as_of), as_of)


def active_user_legs(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    as_of = _as_of(spark, data_dir, as_of)
    newest = _newest_users(spark, data_dir, as_of)
    return views.active_user_legs(common.recent(spark, data_dir), as_of, newest=newest)


def active_user_windows(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    as_of = _as_of(spark, data_dir, as_of)
    return views.active_user_windows(tables.window_metrics(spark, data_dir), _newest_users(spark, data_dir, as_of), as_of)


def window_panel(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return views.window_panel(active_user_windows(spark, data_dir, as_of))


def enrich_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent legs with the stored current lifetime metrics of their user and direction."""
    return enrich(common.recent(spark, data_dir), _snapshot(spark, data_dir))


def scored_feed(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The newest legs of the last active users, scored; older records are neither read nor parsed."""
    as_of = _as_of(spark, data_dir, as_of)
    users = [r.user_id for r in views.last_active_users(_newest_users(spark, data_dir, as_of), as_of).collect()]
    own = F.count_if(F.col("user_id").isin(users))
    newest = common.newest_legs(spark, data_dir, as_of, own, config.SCORED_FEED_LEGS)
    return views.scored_feed(newest, _snapshot(spark, data_dir), as_of)


def dashboard_views(recent_df: DataFrame, snapshot: DataFrame, windowed: DataFrame,
                    as_of: dt.datetime) -> dict[str, DataFrame]:
    """Every view of one dashboard refresh, by name."""
    slice_ = views.activity_fallback(recent_df, as_of)
    users_windows = views.active_user_windows(windowed, recent_df, as_of)
    return {
        "activity_kpis": views.activity_kpis(slice_),
        "activity_timeline": views.activity_timeline(slice_),
        "volume_by_direction": views.volume_by_direction(slice_),
        "top_users_by_volume": views.top_users_by_volume(slice_),
        "activity_feed": views.activity_feed(slice_),
        "last_active_users": views.last_active_users(recent_df, as_of),
        "scored_feed": views.scored_feed(recent_df, snapshot, as_of),
        "window_panel": views.window_panel(users_windows),
    }


def refresh_from_outputs(spark: SparkSession, paths: monitor.MonitorPaths, as_of: dt.datetime, out_dir: str) -> DataFrame:
    """One refresh from a monitor's own outputs; writes each view and returns (view, rows).

    Takes the newest lifetime snapshot and the window tables of all the
    monitor's window specs.
    """
    windowed = reduce(DataFrame.unionByName, (monitor.read_windowed(spark, paths, name) for name in paths.specs))
    named = dashboard_views(monitor.read_recent(spark, paths), monitor.read_lifetime(spark, paths), windowed, as_of)
    return write_views(spark, named, out_dir)


def write_views(spark: SparkSession, named: dict[str, DataFrame], out_dir: str) -> DataFrame:
    counts = None
    for name, df in named.items():
        path = f"{out_dir}/{name}"
        df.write.parquet(path)
        c = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def dashboard_refresh(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Rebuild every dashboard view from the stored tables as of a moment; returns rows per view."""
    as_of = _as_of(spark, data_dir, as_of)
    named = dashboard_views(stored_recent(spark, data_dir), _snapshot(spark, data_dir),
                            tables.window_metrics(spark, data_dir), as_of)
    return write_views(spark, named, new_run_dir(spark, "dashboard"))


def live_dashboard(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Run the monitor to the end of the topic, rebuild every view from what it stored, and return the scored feed.

    Legs are stamped with the time of their record, and `as_of` is by default the
    latest one stored. They are scored against the monitor's own lifetime figures.
    """
    root = new_run_dir(spark, "live_dashboard")
    paths = job.run(spark, job.Settings(f"{root}/monitor", topic.archive_path(data_dir), until_end=True, record_time=True))
    as_of = as_of or monitor.read_recent(spark, paths).agg(F.max("ingested_at")).first()[0] or dt.datetime(1970, 1, 1)
    refresh_from_outputs(spark, paths, as_of, f"{root}/views")
    return spark.read.parquet(f"{root}/views/scored_feed")
