"""The monitor's streaming queries.

One leg stream feeds six queries: four sliding-window tables (closed windows
appended once under a watermark), the lifetime snapshot (complete state,
rewritten after each non-empty batch) and the recent-legs table. Each query
has its own checkpoint, so each resumes its offsets and state on restart and
commits on its own. Windows are added up from stored panes when they close, and
keep no other state (see `panes`). The lifetime state lives in RocksDB, off the
JVM heap.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txwatch import config, schemas
from txwatch.operators import ingest
from txwatch.operators.metrics import distinct_counterparties
from txwatch.sources import latest
from txwatch.storage import COMPRESSION, plain_times
from txwatch.streaming import panes, sinks

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed remotely).

    Not tracking the total row count avoids a read before every write.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def valid_legs(records: DataFrame) -> DataFrame:
    """Legs of the valid transfers among topic records (batch or stream)."""
    return ingest.transfer_legs(ingest.valid_transfers(records))


def windowed_metrics(pane_rows: DataFrame, spec: config.WindowSpec, delay: str = config.WATERMARK_DELAY) -> DataFrame:
    """Per (user_id, direction, window): figures of the panes, emitted once the watermark closes the window.

    For sinks that take a stream: Spark keeps a row of state for each open window
    and user. The monitor's own tables need none (see `panes.window_writer`).
    """
    agg = (
        pane_rows.withWatermark("event_time", delay)
        .groupBy("user_id", "direction", F.window("event_time", spec.size, spec.slide).alias("window"))
        .agg(
            F.sum("tx_count").alias("tx_count"),
            F.sum("total_amount").alias("total_amount"),
            distinct_counterparties(F.col("counterparty"), exact=False).alias("distinct_counterparties"),
        )
    )
    return agg.select(
        "user_id", "direction", "window", (F.col("total_amount") / F.col("tx_count")).alias("avg_amount"),
        "tx_count", "total_amount", "distinct_counterparties",
        F.lit(spec.name).alias("window_name"), F.current_timestamp().alias("processed_at"),
    )


def lifetime_state(legs: DataFrame) -> DataFrame:
    """All-time figures per (user_id, direction); no watermark, so late legs always count."""
    agg = legs.groupBy("user_id", "direction").agg(
        F.avg("amount").alias("lifetime_avg_amount"),
        F.count(F.lit(1)).alias("lifetime_tx_count"),
        F.sum("amount").alias("lifetime_total_amount"),
        distinct_counterparties(F.col("counterparty"), exact=False).alias("lifetime_distinct_counterparties"),
    )
    return agg.withColumn("processed_at", F.current_timestamp())


@dataclass
class Trigger:
    """How queries fire: every `interval`, or once over everything available (`available_now`)."""

    interval: str = config.TRIGGER_INTERVAL
    available_now: bool = False

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


# Lifetime snapshots that stay readable while newer ones arrive.
SNAPSHOTS_KEPT = 10


@dataclass
class MonitorPaths:
    """Output tables and checkpoints of a monitor under one root folder."""

    root: str
    specs: tuple[str, ...] = field(default_factory=lambda: tuple(config.WINDOW_SPECS))

    def windowed(self, name: str) -> str:
        return f"{self.root}/output/windowed/{name}"

    @property
    def lifetime(self) -> str:
        return f"{self.root}/output/lifetime"

    @property
    def recent(self) -> str:
        return f"{self.root}/output/recent_transactions"

    @property
    def legs(self) -> str:
        return f"{self.root}/output/valid_legs"

    def panes(self, name: str) -> str:
        """The panes that windows of spec `name` are added up from: one table for all specs."""
        return f"{self.root}/output/panes"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


@dataclass(frozen=True)
class Output:
    """One query of the monitor: its rows and the table or function that takes them."""

    name: str
    rows: DataFrame
    table: str | None = None
    write: Callable[[DataFrame, int], None] | None = None
    mode: str = "append"

    def start(self, paths: MonitorPaths, trigger: Trigger) -> StreamingQuery:
        writer = self.rows.writeStream.queryName(self.name).outputMode(self.mode)
        writer = writer.option("checkpointLocation", paths.checkpoint(self.name))
        if self.write:
            return trigger.apply(writer.foreachBatch(self.write)).start()
        writer = writer.format("parquet").option("path", self.table).option("compression", COMPRESSION)
        with plain_times(self.rows.sparkSession):  # a query keeps the settings it starts with
            return trigger.apply(writer).start()


def leg_output(records: DataFrame, paths: MonitorPaths) -> Output:
    """Valid legs, parsed once for all other outputs."""
    return Output("valid_legs", valid_legs(records), paths.legs)


def pane_output(legs: DataFrame, paths: MonitorPaths) -> Output:
    """Legs as panes, for the windows of every spec."""
    return Output("panes", legs, write=panes.pane_writer({name: paths.panes(name) for name in paths.specs}))


def window_output(spark: SparkSession, spec: str, paths: MonitorPaths, delay: str = config.WATERMARK_DELAY,
                  files_per_batch: int | None = None) -> Output:
    """Closed windows of one spec."""
    rows = panes.pane_stream(spark, paths.panes(spec), files_per_batch)
    write = panes.window_writer(paths.panes(spec), paths.windowed(spec), config.window_spec(spec), delay)
    return Output(f"windowed_{spec}", rows, write=write)


def lifetime_output(legs: DataFrame, paths: MonitorPaths) -> Output:
    """Snapshots of the all-time figures."""
    return Output("lifetime", lifetime_state(legs), write=sinks.batch_writer(paths.lifetime, keep=SNAPSHOTS_KEPT), mode="complete")


def recent_output(legs: DataFrame, paths: MonitorPaths, ingested_at: Column | None = None) -> Output:
    """Every leg, stamped with its micro-batch's clock or with `ingested_at`."""
    rows = ingest.recent_legs(legs, F.current_timestamp() if ingested_at is None else ingested_at)
    return Output("recent_transactions", rows, paths.recent)


def leg_stream(spark: SparkSession, paths: MonitorPaths, files_per_batch: int | None = None) -> DataFrame:
    """The legs table as a stream; it reads only batches its writer has committed."""
    reader = spark.readStream.schema(schemas.LEG)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(paths.legs)


def start_monitor(records: DataFrame, paths: MonitorPaths, trigger: Trigger | None = None,
                  delay: str = config.WATERMARK_DELAY, ingested_at: Column | None = None) -> list[StreamingQuery]:
    """Start the monitor over one stream of topic records.

    One query parses the records and appends valid legs to a legs table; a second
    stores them as panes; the others read these two tables. With an available-now
    trigger each of the first two ends before the next ones start.
    """
    trigger = trigger or Trigger()
    spark = records.sparkSession
    use_rocksdb_state(spark)
    # The consumers need the folder to exist when they start.
    spark.createDataFrame([], schemas.LEG).write.mode("append").parquet(paths.legs)
    queries = [leg_output(records, paths).start(paths, trigger)]
    if trigger.available_now:
        await_all(queries)
    legs = leg_stream(spark, paths)
    if paths.specs:
        queries.append(pane_output(legs, paths).start(paths, trigger))
    if trigger.available_now:
        await_all(queries)
    outputs = [window_output(spark, name, paths, delay) for name in paths.specs]
    outputs += [lifetime_output(legs, paths), recent_output(legs, paths, ingested_at)]
    return queries + [output.start(paths, trigger) for output in outputs]


def await_all(queries: list[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Wait until every query ends; if any fails, stop the others and raise its error."""
    pending = list(queries)
    while pending:
        for q in list(pending):
            if not q.isActive:
                err = q.exception()
                if err is not None:
                    for other in queries:
                        if other.isActive:
                            other.stop()
                    raise err
                pending.remove(q)
        if pending:
            pending[0].awaitTermination(poll_seconds)


def read_windowed(spark: SparkSession, paths: MonitorPaths, name: str) -> DataFrame:
    return sinks.read_if_there(spark, f"{paths.windowed(name)}/{sinks.PUBLISHED}*", schemas.WINDOWED)


def read_lifetime(spark: SparkSession, paths: MonitorPaths) -> DataFrame:
    return sinks.read_latest_snapshot(spark, paths.lifetime, schemas.LIFETIME)


def read_recent(spark: SparkSession, paths: MonitorPaths) -> DataFrame:
    """Stored recent legs; those without an ingestion time take their event time."""
    legs = latest.read_latest_output(spark, paths.recent, schemas.RECENT)
    return legs.withColumn("ingested_at", F.coalesce("ingested_at", "event_time"))
