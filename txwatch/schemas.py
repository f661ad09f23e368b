"""Declared schemas of every table the monitor reads or writes.

Reading with a declared schema makes an empty or missing output read as an
empty typed DataFrame and keeps plans stable across inputs.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, TS = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# A record of the transfer topic, as a Kafka source delivers it.
RAW_RECORD = _schema(
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S),
    ("partition", I), ("offset", L), ("timestamp", TS),
)

MESSAGE_FIELDS = (
    "msg_entity", "app_type", "send_entity", "receive_entity", "send_id",
    "receive_id", "amount", "date", "tx_type", "tx_id",
)

# The ten fields of a transfer message; amount is a number, the rest text.
MESSAGE = _schema(*[(f, D if f == "amount" else S) for f in MESSAGE_FIELDS])

PARSED = _schema(
    ("partition", I), ("offset", L),
    *[(f, D if f == "amount" else S) for f in MESSAGE_FIELDS],
    ("kafka_ts", TS), ("event_time", TS),
)

REJECTED = _schema(
    ("partition", I), ("offset", L), ("timestamp", TS), ("value", T.BinaryType()), ("reason", S),
)

LEG_FIELDS = (
    "user_id", "direction", "counterparty", "amount", "event_time", "tx_id",
    "send_entity", "receive_entity", "tx_type",
)

LEG = _schema(
    ("user_id", S), ("direction", S), ("counterparty", S), ("amount", D), ("event_time", TS),
    ("tx_id", S), ("send_entity", S), ("receive_entity", S), ("tx_type", S), ("kafka_ts", TS),
)

RECENT = _schema(
    ("user_id", S), ("direction", S), ("counterparty", S), ("amount", D), ("event_time", TS),
    ("tx_id", S), ("send_entity", S), ("receive_entity", S), ("tx_type", S), ("ingested_at", TS),
)

WINDOW_STRUCT = _schema(("start", TS), ("end", TS))

WINDOWED = _schema(
    ("user_id", S), ("direction", S), ("window", WINDOW_STRUCT), ("avg_amount", D),
    ("tx_count", L), ("total_amount", D), ("distinct_counterparties", L),
    ("window_name", S), ("processed_at", TS),
)

FLAT_WINDOWED = _schema(
    ("user_id", S), ("direction", S), ("avg_amount", D), ("tx_count", L), ("total_amount", D),
    ("distinct_counterparties", L), ("window_name", S), ("processed_at", TS),
    ("window_start", TS), ("window_end", TS),
)

SLIDING = _schema(
    ("user_id", S), ("direction", S), ("window_start", TS), ("window_end", TS),
    ("avg_amount", D), ("tx_count", L), ("total_amount", D), ("distinct_counterparties", L),
    ("window_name", S),
)

# Legs of one user, direction, counterparty and pane, as the monitor passes them to its windows.
PANE = _schema(
    ("user_id", S), ("direction", S), ("counterparty", S), ("event_time", TS), ("tx_count", L), ("total_amount", D),
    ("batch_id", L),
)

LIFETIME = _schema(
    ("user_id", S), ("direction", S), ("lifetime_avg_amount", D), ("lifetime_tx_count", L),
    ("lifetime_total_amount", D), ("lifetime_distinct_counterparties", L), ("processed_at", TS),
)

LIFETIME_UPDATES = _schema(*[(f.name, f.dataType) for f in LIFETIME.fields], ("batch_id", L))

ACCOUNTS = _schema(("user_id", S), ("bank", S), ("opening_balance", D))

# Tables as they are stored, by name.
TABLES: dict[str, T.StructType] = {
    "transfer_messages": RAW_RECORD,
    "accounts": ACCOUNTS,
    "lifetime_snapshots": LIFETIME_UPDATES,
    "window_metrics": WINDOWED,
}
