"""Properties checked against brute force on small made-up inputs and the odd-rows table."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import records, utc
from txwatch import config
from txwatch.operators import ingest, sliding
from txwatch.sources import publish, tables


def _random_transfers(n, seed):
    """Made-up transfers among a few accounts, with repeats, NULL parties and self-transfers."""
    rng = random.Random(seed)
    users = ["acc_1", "acc_2", "acc_3", "acc_4", None]
    base = utc("2026-03-01T00:00:00")
    values, times = [], []
    for i in range(n):
        s, r = rng.choice(users), rng.choice(users)
        when = base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 40))
        amount = round(rng.uniform(1, 300), 2)
        body = {"send_id": s, "receive_id": r, "amount": amount, "date": when.strftime("%Y-%m-%dT%H:%M:%SZ"),
                "tx_id": None if i % 17 == 0 else f"t{i % 150:03d}"}
        values.append(json.dumps(body))
        times.append(when + dt.timedelta(seconds=rng.randrange(0, 3600)))
    return values, times


@pytest.mark.parametrize("spec", list(config.WINDOW_SPECS))
def test_sliding_equals_window_function(spark, spec):
    values, times = _random_transfers(300, seed=7)
    legs = ingest.transfer_legs(ingest.valid_transfers(records(spark, values, times))).cache()
    s = config.window_spec(spec)
    a = sliding.sliding_metrics(legs, s)
    b = sliding.sliding_metrics_by_window(legs, s, exact=True)
    cols = ["user_id", "direction", "window_start", "window_end", "tx_count", "distinct_counterparties"]
    assert a.count() == b.count()
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0
    diff = a.alias("a").join(b.alias("b"), [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in cols]).filter(
        F.abs(F.col("a.total_amount") - F.col("b.total_amount")) > 1e-6)
    assert diff.count() == 0
    assert a.agg(F.sum("tx_count")).first()[0] == legs.count() * s.panes


def test_publish_then_parse_round_trip(spark, data_root):
    transfers = ingest.valid_transfers(tables.transfer_messages(spark, f"{data_root}/odd")).cache()
    encoded = publish.encode_messages(transfers)
    replay = encoded.select(F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"),
                            F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                            F.current_timestamp().alias("timestamp"))
    parsed = ingest.valid_transfers(replay)
    fields = ["msg_entity", "app_type", "send_entity", "receive_entity", "send_id", "receive_id", "tx_type"]
    original = transfers.filter(F.col("tx_id").isNotNull()).select(
        *fields, "tx_id", F.round("amount", 2).alias("amount"), "event_time")
    again = parsed.join(original.select("tx_id").distinct(), "tx_id", "left_semi").select(
        *fields, "tx_id", "amount", "event_time")
    assert again.count() == original.count()
    assert original.exceptAll(again).count() == 0
    assert parsed.count() == transfers.count()
    assert encoded.filter(F.col("tx_id").isNull()).count() == 0
