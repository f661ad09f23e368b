import datetime as dt
import json
import os

import pytest
from pyspark.sql import SparkSession

from txwatch import schemas


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("txwatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def message(send_id, receive_id, amount, when: str, tx_id, **extra) -> str:
    """A transfer message in the topic's JSON layout (values made up for the tests)."""
    body = {
        "msg_entity": "north_branch", "app_type": "mobile_app", "send_entity": "north_branch", "receive_entity": "bank_y",
        "send_id": send_id, "receive_id": receive_id, "amount": amount, "date": when,
        "tx_type": "transfer", "tx_id": tx_id,
    }
    body.update(extra)
    return json.dumps(body)


def records(spark, values, times=None):
    """Topic records (partition 0, offsets 0..n-1) holding the given JSON texts."""
    rows = []
    for i, v in enumerate(values):
        ts = times[i] if times else utc("2026-05-21T10:00:00")
        rows.append((None, None if v is None else v.encode("utf-8"), "transfers", 0, i, ts))
    return spark.createDataFrame(rows, schemas.RAW_RECORD)


# Ten made-up transfers on one morning, with ingested_at equal to event time.
TEN = [
    ("t01", "10:00:00", "buyer_1", "seller_a1", 10.00),
    ("t02", "10:00:30", "buyer_1", "seller_a1", 10.00),
    ("t03", "10:01:00", "buyer_1", "seller_b1", 10.00),
    ("t04", "10:02:00", "buyer_1", "seller_b1", 10.00),
    ("t05", "10:03:00", "buyer_1", "buyer_2", 10.00),
    ("t06", "10:04:00", "buyer_2", "seller_a1", 10.00),
    ("t07", "10:04:50", "buyer_2", "seller_a1", 10.00),
    ("t08", "10:04:52", "buyer_2", "seller_b1", 40.00),
    ("t09", "10:04:55", "buyer_1", "seller_a2", 250.00),
    ("t10", "10:04:55", "buyer_3", "buyer_3", 5.00),
]


@pytest.fixture(scope="session")
def ten_records(spark):
    values = [message(s, r, a, f"2026-05-21T{t}Z", tx) for tx, t, s, r, a in TEN]
    times = [utc(f"2026-05-21T{t}") for _, t, _, _, _ in TEN]
    return records(spark, values, times)


@pytest.fixture(scope="session")
def ten_accounts(spark):
    users = ["buyer_1", "buyer_2", "buyer_3", "seller_a1", "seller_a2", "seller_b1"]
    return spark.createDataFrame([(u, "north_branch", 100.0) for u in users], schemas.ACCOUNTS)
