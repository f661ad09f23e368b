"""Ten transfers whose metrics, bands, views and balances are worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import message, records, utc
from txwatch import config, schemas
from txwatch.operators import ingest, metrics, sliding, views

AS_OF = utc("2026-05-21T10:05:00")


@pytest.fixture(scope="module")
def legs(ten_records):
    return ingest.transfer_legs(ingest.valid_transfers(ten_records)).cache()


@pytest.fixture(scope="module")
def recent(legs):
    return ingest.recent_legs(legs).cache()


def test_lifetime_metrics(legs):
    rows = metrics.lifetime_metrics(legs, AS_OF).collect()
    got = {(r["user_id"], r["direction"]): (r["lifetime_avg_amount"], r["lifetime_tx_count"],
                                            r["lifetime_total_amount"], r["lifetime_distinct_counterparties"])
           for r in rows}
    assert got == {
        ("buyer_1", "sent"): (50.0, 6, 300.0, 4),
        ("buyer_2", "received"): (10.0, 1, 10.0, 1),
        ("buyer_2", "sent"): (20.0, 3, 60.0, 2),
        ("buyer_3", "received"): (5.0, 1, 5.0, 1),
        ("buyer_3", "sent"): (5.0, 1, 5.0, 1),
        ("seller_a1", "received"): (10.0, 4, 40.0, 2),
        ("seller_a2", "received"): (250.0, 1, 250.0, 1),
        ("seller_b1", "received"): (20.0, 3, 60.0, 2),
    }
    assert {r["processed_at"] for r in rows} == {AS_OF}


def test_slice_kpis_timeline_and_direction(recent):
    slice_ = views.activity_fallback(recent, AS_OF)
    assert sorted({r["tx_id"] for r in slice_.collect()}) == ["t07", "t08", "t09", "t10"]
    assert slice_.count() == 8
    k = views.activity_kpis(slice_).first()
    assert (k["legs"], k["active_users"], k["total_amount"], k["max_amount"], k["transfer_count"],
            k["transfer_volume"]) == (8, 6, 610.0, 250.0, 4, 305.0)
    tl = views.activity_timeline(slice_).orderBy("bucket_start").collect()
    assert [r["bucket_start"] for r in tl] == [utc(f"2026-05-21T10:04:{s}") for s in range(50, 56)]
    assert [r["tx_count"] for r in tl] == [2, 0, 2, 0, 0, 4]
    assert [r["volume"] for r in tl] == [20.0, 0.0, 80.0, 0.0, 0.0, 510.0]
    assert {r["direction"]: r["volume"] for r in views.volume_by_direction(slice_).collect()} == {
        "sent": 305.0, "received": 305.0}


def test_empty_slice_kpis_and_fallback(recent):
    empty = views.trailing_activity(recent, utc("2026-05-21T09:00:00"))
    k = views.activity_kpis(empty).first()
    assert (k["legs"], k["active_users"], k["total_amount"], k["max_amount"]) == (0, 0, 0.0, 0.0)
    assert views.activity_timeline(empty).count() == 0
    later = utc("2026-05-21T11:00:00")
    assert views.activity_fallback(recent, later).count() == 20
    assert views.activity_fallback(recent, later, n=3).count() == 3


def test_users_feed_and_top(recent):
    users = views.last_active_users(recent, AS_OF).orderBy("position").collect()
    assert [r["user_id"] for r in users] == ["buyer_1", "buyer_3", "seller_a2", "buyer_2", "seller_b1", "seller_a1"]
    top = views.top_users_by_volume(views.activity_fallback(recent, AS_OF)).orderBy("position").collect()
    assert [(r["user_id"], r["volume"]) for r in top] == [
        ("buyer_1", 250.0), ("seller_a2", 250.0), ("buyer_2", 50.0), ("seller_b1", 40.0),
        ("buyer_3", 10.0), ("seller_a1", 10.0)]
    feed = views.activity_feed(views.activity_fallback(recent, AS_OF)).orderBy("position").collect()
    assert [(r["tx_id"], r["direction"]) for r in feed[:3]] == [
        ("t09", "received"), ("t09", "sent"), ("t10", "received")]
    assert views.active_user_legs(recent, AS_OF, n=1).count() == 6


def test_scored_feed_against_stored_lifetime(spark, legs, recent):
    snapshot = metrics.lifetime_metrics(legs, AS_OF)
    feed = views.scored_feed(recent, snapshot, AS_OF, n=5).orderBy("position").collect()
    assert [r["position"] for r in feed] == [1, 2, 3, 4, 5]
    assert feed[1]["tx_id"] == "t09" and feed[1]["severity"] == "high"


def test_three_hour_windows_of_one_user(legs):
    rows = sliding.sliding_metrics(legs, config.window_spec("3_hours")).filter(
        (F.col("user_id") == "buyer_1") & (F.col("direction") == "sent")).collect()
    assert len(rows) == 184
    assert min(r["window_start"] for r in rows) == utc("2026-05-21T07:01:00")
    assert max(r["window_start"] for r in rows) == utc("2026-05-21T10:04:00")
    assert sum(r["tx_count"] for r in rows) == 1080


def test_peak_hours(spark):
    from txwatch.functions.peak import in_hour_ranges

    df = spark.createDataFrame([(h,) for h in [8, 9, 11, 12, 17, 20, 21, 22, 1, 2]], "h int")
    got = [r[0] for r in df.select(in_hour_ranges(F.col("h"), [(9, 12), (17, 20)])).collect()]
    assert got == [False, True, True, False, True, False, False, False, False, False]
    wrap = [r[0] for r in df.select(in_hour_ranges(F.col("h"), [(22, 2)])).collect()]
    assert wrap == [False, False, False, False, False, False, False, True, True, False]
    assert [r[0] for r in df.select(in_hour_ranges(F.col("h"), [(5, 5)])).collect()] == [False] * 10


def test_window_panel_and_current_rows(spark):
    w = lambda s, e: (dt.datetime.fromisoformat(s), dt.datetime.fromisoformat(e))
    rows = [
        ("u1", "sent", w("2026-05-01T00:00:00", "2026-05-02T00:00:00"), 1.0, 1, 1.0, 1, "3_months", utc("2026-05-02T00:10:00")),
        ("u1", "sent", w("2026-05-02T00:00:00", "2026-05-03T00:00:00"), 2.0, 1, 2.0, 1, "3_months", utc("2026-05-03T00:10:00")),
        ("u1", "sent", w("2026-05-02T00:00:00", "2026-05-03T00:00:00"), 2.0, 1, 2.0, 1, "3_months", utc("2026-05-03T00:10:00")),
        ("u1", "sent", None, 9.0, 1, 9.0, 1, "3_months", utc("2026-05-04T00:10:00")),
    ]
    from txwatch import schemas

    stored = spark.createDataFrame(rows, schemas.WINDOWED)
    flat = metrics.flatten_window(stored)
    assert flat.columns[-2:] == ["window_start", "window_end"] and flat.count() == 4
    cur = metrics.current_window_metrics(stored).collect()
    assert len(cur) == 1 and cur[0]["total_amount"] == 2.0
    panel = views.window_panel(flat, n=3).orderBy("position").collect()
    assert [r["total_amount"] for r in panel] == [9.0, 2.0, 2.0]


def test_date_with_a_line_break_is_no_date(spark):
    parsed = ingest.parse_messages(records(spark, [message("a", "b", 1.0, "2026-05-21T10:00:00Z\n", "n1")]))
    assert parsed.first()["event_time"] is None
