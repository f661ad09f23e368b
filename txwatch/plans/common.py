"""Shared steps of the jobs: the leg pipeline and the default 'now'."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch import config
from txwatch.operators import ingest
from txwatch.sources import tables
from txwatch.storage import plain_times, written


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.transfer_messages(spark, data_dir)


def transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.valid_transfers(messages(spark, data_dir))


def legs(spark: SparkSession, data_dir: str, arrived: Column | None = None) -> DataFrame:
    """Legs of all records, or of those whose `timestamp` meets `arrived`; others are skipped by the scan, unparsed."""
    if arrived is None:
        return ingest.transfer_legs(transfers(spark, data_dir))
    return ingest.transfer_legs(ingest.valid_transfers(messages(spark, data_dir).filter(arrived)))


def recent(spark: SparkSession, data_dir: str, arrived: Column | None = None) -> DataFrame:
    """Batch recent legs: ingested_at is the record time."""
    return ingest.recent_legs(legs(spark, data_dir, arrived))


def stored_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legs table, written once for jobs that read it more than once."""
    return written(legs(spark, data_dir), "legs")


def stored_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recent-legs table as the monitor stores it, written once for the dashboard views."""
    return written(recent(spark, data_dir), "recent_legs")


def latest_record_time(spark: SparkSession, data_dir: str) -> dt.datetime:
    """The time of the newest topic record: the default 'now' of batch views (one scalar)."""
    row = messages(spark, data_dir).agg(F.max("timestamp").alias("t")).first()
    return row["t"] if row and row["t"] is not None else dt.datetime(1970, 1, 1)


def newest_legs(spark: SparkSession, data_dir: str, as_of: dt.datetime, measure: Column, least: int) -> DataFrame:
    """Recent legs from a time on up to `as_of`, back far enough for the aggregate `measure` to reach `least`.

    Record times alone, without any parsing, tell when the newest records
    arrived. Eight times as many follow until they suffice or all were taken.
    At least the trailing horizon is covered, and nothing is stored.
    """
    times = messages(spark, data_dir).filter(F.col("timestamp") <= as_of).select("timestamp")
    horizon = as_of - dt.timedelta(seconds=config.TRAILING_HORIZON_SECONDS)
    wanted = 8 * least
    while True:
        newest = times.orderBy(F.desc("timestamp")).limit(wanted)
        start, records = newest.agg(F.min("timestamp"), F.count("*")).first()
        found = recent(spark, data_dir, F.col("timestamp").between(min(start or horizon, horizon), as_of))
        if records < wanted or found.agg(measure).first()[0] >= least:
            return found
        wanted *= 8


def latest_event_time(legs_df: DataFrame) -> dt.datetime | None:
    row = legs_df.agg(F.max("event_time").alias("t")).first()
    return row["t"] if row else None


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None, options: dict[str, str] | None = None) -> DataFrame:
    """Write `df` as Parquet at `path`, with the writer's `options`, and return it read back with the same schema."""
    writer = df.write.mode("errorifexists").options(**options or {})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with plain_times(df.sparkSession):
        writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
