"""Encode transfers as topic messages, to replay a table into the monitor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def iso_utc(ts: Column) -> Column:
    """ISO-8601 UTC text of a timestamp; a fraction of a second is written only when present,
    so that parsing the text gives back the same instant."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    fraction = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return F.when(F.unix_micros(ts) % 1_000_000 == 0, whole).otherwise(fraction)


def encode_messages(transfers: DataFrame) -> DataFrame:
    """(tx_id, key, value): ten-field JSON per transfer, amount to 2 places, ISO UTC date.

    A NULL tx_id gets a fresh random UUID, and the written id is returned.
    Dates are written in UTC with a trailing Z (the session time zone must be UTC).
    Rounding is half up (Spark's `round`). The key is the sender id, so
    records of an account keep their order within a topic partition.
    """
    with_id = transfers.withColumn("tx_id", F.coalesce(F.col("tx_id"), F.expr("uuid()")))
    body = F.struct(
        *[F.col(f) for f in ("msg_entity", "app_type", "send_entity", "receive_entity", "send_id", "receive_id")],
        F.round(F.col("amount"), 2).alias("amount"),
        iso_utc(F.col("event_time")).alias("date"),
        F.col("tx_type"), F.col("tx_id"),
    )
    return with_id.select(
        "tx_id",
        F.col("send_id").cast("binary").alias("key"),
        F.to_json(body).cast("binary").alias("value"),
    )


def write_messages(messages: DataFrame, folder: str | None = None, kafka: dict[str, str] | None = None) -> None:
    """Send encoded messages to Kafka (options incl. bootstrap servers and topic) or write them to a folder."""
    if kafka:
        writer = messages.select("key", "value").write.format("kafka")
        for k, v in kafka.items():
            writer = writer.option(k, v)
        writer.save()
    elif folder:
        messages.write.parquet(folder)
    else:
        raise ValueError("give a folder or Kafka options")

