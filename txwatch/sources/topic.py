"""The transfer topic as a stream: Kafka when configured, else a folder of record files.

Both deliver the same columns (key, value, topic, partition, offset,
timestamp), so everything downstream is the same. The Kafka source starts
from the earliest offset and tolerates lost offsets, as the monitor always
has; `max_offsets_per_trigger` bounds each micro-batch. A file source reads
Parquet files of topic records (an archive or a landing folder) with the
declared schema; `max_files_per_trigger` bounds each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txwatch import schemas

RECORD_COLUMNS = [f.name for f in schemas.RAW_RECORD.fields]


def kafka_options(bootstrap_servers: str, topic: str, max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options of the Kafka source for the transfer topic."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Topic records from Kafka (needs the spark-sql-kafka connector on the classpath)."""
    reader = spark.readStream.format("kafka")
    for k, v in kafka_options(bootstrap_servers, topic, max_offsets_per_trigger).items():
        reader = reader.option(k, v)
    return reader.load().select(*RECORD_COLUMNS)


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records from Parquet files under `path` (a folder or a glob)."""
    reader = spark.readStream.schema(schemas.RAW_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).select(*RECORD_COLUMNS)


def archive_path(data_dir: str, name: str = "transfer_messages") -> str:
    """A stream path for a stored table, whether it is one Parquet file or a folder of parts.

    A file stream needs a folder or a glob; the glob form covers both layouts.
    """
    return f"{data_dir.rstrip('/')}/{name}.parquet*"
