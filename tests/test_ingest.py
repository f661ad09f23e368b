import math

from pyspark.sql import functions as F

from tests.conftest import message, records, utc
from txwatch.operators import ingest


def _decode(spark, values):
    rows = ingest.decode_records(records(spark, values)).orderBy("offset").collect()
    return rows


def test_malformed_messages_are_classified(spark):
    good = message("acc_1", "acc_2", 12.5, "2026-05-21T10:00:00Z", "x1")
    # Deliberately broken and odd messages, made up for this test.
    cases = [
        good,
        '{"send_id": "acc_1", "amount": 3',            # truncated
        "",                                             # empty
        '[{"send_id": "acc_1"}]',                       # top-level array
        None,                                           # tombstone
        message("acc_1", "acc_2", 0, "2026-05-21T10:00:00Z", "x2"),
        message("acc_1", "acc_2", -4.0, "2026-05-21T10:00:00Z", "x3"),
        message("acc_1", "acc_2", "12.5", "2026-05-21T10:00:00Z", "x4"),
        message("acc_1", "acc_2", 7, "2026-05-21T10:00:00Z", "x5"),
        message("acc_1", "acc_2", "Infinity", "2026-05-21T10:00:00Z", "x6"),
        message("acc_1", "acc_2", 5.0, "junk", "x7"),
        message("acc_1", "acc_2", 5.0, "21/05/2026 10:00:00", "x8"),
        message("acc_1", "acc_2", 5.0, "2026-05-21T16:05:01+02:00", "x9"),
        message("acc_1", "acc_2", 5.0, "2026-05-21", "x10"),
        message(42, None, 5.0, "2026-05-21T10:00:00.250Z", "x11", memo="loyer 日本"),
        message("acc_1", "acc_2", 5.0, "2026-02-30T10:00:00Z", "x12"),
        message("acc_1", "acc_2", 5.0, "2026-05-21T10:00:00", "x13"),
        '{"send_id":"acc_1","receive_id":"acc_2","amount":NaN,"date":"2026-05-21T10:00:00Z"}',
    ]
    rows = _decode(spark, cases)
    outcome = [r["outcome"] for r in rows]
    assert outcome == [
        "valid", "unparseable", "unparseable", "unparseable", "unparseable",
        "bad_amount", "bad_amount", "bad_amount", "valid", "bad_amount",
        "bad_time", "bad_time", "valid", "valid", "valid", "bad_time", "bad_time", "bad_amount",
    ]
    assert all(r["send_id"] is None for r in rows[1:5])
    assert rows[7]["amount"] is None and rows[8]["amount"] == 7.0
    assert math.isinf(rows[9]["amount"]) and math.isnan(rows[17]["amount"])
    assert rows[12]["event_time"] == utc("2026-05-21T14:05:01")
    assert rows[13]["event_time"] == utc("2026-05-21T00:00:00")
    assert rows[14]["send_id"] == "42" and rows[14]["receive_id"] is None
    assert rows[14]["event_time"] == utc("2026-05-21T10:00:00.250")


def test_every_record_is_valid_or_rejected_once(spark, data_root):
    from txwatch.sources import tables

    msgs = tables.transfer_messages(spark, f"{data_root}/sf0.001")
    valid = ingest.valid_transfers(msgs).count()
    rejected = ingest.rejected_messages(msgs).count()
    report = {r["outcome"]: r["records"] for r in ingest.message_quality_report(msgs).collect()}
    assert set(report) == {"valid", "unparseable", "bad_time", "bad_amount"}
    assert valid + rejected == msgs.count() == sum(report.values())
    assert report["valid"] == valid


def test_legs_are_two_per_transfer_and_balance(spark, data_root):
    from txwatch.plans import common

    transfers = common.transfers(spark, f"{data_root}/sf0.001")
    legs = ingest.transfer_legs(transfers)
    assert legs.count() == 2 * transfers.count()
    totals = {r["direction"]: r["t"] for r in legs.groupBy("direction").agg(F.sum("amount").alias("t")).collect()}
    assert abs(totals["sent"] - totals["received"]) < 1e-6


def test_self_transfer_and_null_ids(spark):
    values = [
        message("acc_3", "acc_3", 5.0, "2026-05-21T10:00:00Z", "s1"),
        message("acc_3", "ACC_3", 5.0, "2026-05-21T10:00:00Z", "s2"),
        message(None, "acc_4", 5.0, "2026-05-21T10:00:00Z", "s3"),
    ]
    transfers = ingest.valid_transfers(records(spark, values))
    selfs = ingest.self_transfers(transfers).collect()
    assert [(r["tx_id"], r["user_id"]) for r in selfs] == [("s1", "acc_3")]
    legs = ingest.transfer_legs(transfers).filter(F.col("tx_id") == "s3").collect()
    sent = [r for r in legs if r["direction"] == "sent"][0]
    assert sent["user_id"] is None and sent["counterparty"] == "acc_4"


def test_duplicate_tx_ids(spark):
    a = message("acc_1", "acc_2", 5.0, "2026-05-21T10:00:00Z", "d1")
    b = message("acc_1", "acc_2", 6.0, "2026-05-21T10:00:00Z", "d2")
    c = message("acc_1", "acc_2", 7.0, "2026-05-21T10:00:00Z", "d2")
    times = [utc("2026-05-21T10:00:00"), utc("2026-05-21T10:00:05"), utc("2026-05-21T11:00:00"),
             utc("2026-05-21T12:00:00")]
    transfers = ingest.valid_transfers(records(spark, [a, a, b, c], times))
    rows = {r["tx_id"]: r for r in ingest.duplicate_tx_ids(transfers).collect()}
    assert rows["d1"]["copies"] == 2 and rows["d1"]["identical"] is True
    assert rows["d2"]["copies"] == 2 and rows["d2"]["identical"] is False
    assert rows["d2"]["first_seen"] == times[2] and rows["d2"]["last_seen"] == times[3]


def test_estimated_distinct_counterparties_stay_within_bounds(spark, data_root):
    from txwatch.operators import metrics
    from txwatch.plans import common

    legs = common.legs(spark, f"{data_root}/sf0.01")
    exact = metrics.lifetime_metrics(legs, utc("2026-05-01T00:00:00"), exact=True)
    approx = metrics.lifetime_metrics(legs, utc("2026-05-01T00:00:00"), exact=False)
    keys = [exact["user_id"].eqNullSafe(approx["user_id"]), exact["direction"] == approx["direction"]]
    joined = exact.join(approx, keys)
    assert joined.count() == exact.count() == approx.count()
    e, a = exact["lifetime_distinct_counterparties"], approx["lifetime_distinct_counterparties"]
    assert joined.filter(F.abs(e - a) > F.greatest(F.lit(1.0), 0.15 * e)).count() == 0
    assert joined.filter(exact["lifetime_tx_count"] != approx["lifetime_tx_count"]).count() == 0
