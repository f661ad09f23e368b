"""Amounts are added and compared exactly, whatever the order of the rows. All transfers here are made up."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import message, records, utc
from txwatch import schemas
from txwatch.functions import money
from txwatch.operators import ingest


def transfers(spark, rows):
    values = [message(s, r, a, f"2026-05-21T10:00:{i:02d}Z", f"t{i}") for i, (s, r, a) in enumerate(rows)]
    return ingest.valid_transfers(records(spark, values))


def accounts(spark, **opening):
    return spark.createDataFrame([(u, "north_branch", b) for u, b in opening.items()], schemas.ACCOUNTS)


def test_totals_do_not_depend_on_order(spark):
    amounts = [0.1] * 30_000 + [1e9 + 0.01] * 50 + [0.07] * 10_000
    for seed in range(2):
        rows = spark.createDataFrame([(a,) for a in amounts], "amount double").orderBy(F.rand(seed))
        assert rows.agg(money.total(F.col("amount"))).first()[0] == 50_000_003_700.5


def test_amounts_too_large_for_a_decimal_still_count(spark):
    rows = spark.createDataFrame([(1e300,), (2.5,), (None,)], "amount double")
    assert rows.agg(money.total(F.col("amount"))).first()[0] == 1e300
    assert rows.filter("amount is null").agg(money.total(F.col("amount"))).first()[0] == 0
    assert rows.filter(money.is_at_least(F.col("amount"), F.lit(1e299), 2)).count() == 1


def test_numbers_in_text_fields_keep_their_spelling(spark):
    body = '{"send_id": %s, "receive_id": "%s", "amount": 5.0, "memo": "%s", "date": "2026-05-21", "tx_id": 7}'
    cases = [("1.50", "2.50"), ("1e3", "1e3"), ("0.10", "x"), ("-0.0", ""), ("42", "42"), ("1.5e-7", "1.5e-7"), ("-2.50", "-"), ("12345678901234567890.10", "y")]
    memo = r'\"send_id\": 1.5 \\' + r"é\"" * 5_000
    values = [body % (number, text, memo) for number, text in cases]
    rows = ingest.parse_messages(records(spark, values)).orderBy("offset").collect()
    assert [(r.send_id, r.receive_id) for r in rows] == cases
    assert {(r.amount, r.tx_id, r.event_time) for r in rows} == {(5.0, "7", utc("2026-05-21"))}
