"""Outliers planted among real transfers."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from txwatch.operators import backtest
from txwatch.plans import common


@pytest.fixture(scope="module")
def transfers(spark, data_root):
    return common.transfers(spark, f"{data_root}/sf0.001").cache()


def test_random_order_has_no_gaps_and_keeps_the_first_places(spark):
    rows = spark.range(3_000).withColumnRenamed("id", "n").repartition(7)
    places = {r.n: r.place for r in backtest.in_random_order(rows, 3, ["n"]).collect()}
    assert sorted(places.values()) == list(range(3_000))
    first = {r.n: r.place for r in backtest.in_random_order(rows.repartition(2), 3, ["n"], 500).collect()}
    assert first == {n: p for n, p in places.items() if p < 500}
    assert 1_300 < sum(first) / len(first) < 1_700  # the mean of a fair draw lies within 5 standard errors


def test_planted_transfers_copy_others_and_repeat_by_seed(transfers):
    real = {(r.partition, r.offset): r for r in transfers.collect()}
    sent = defaultdict(list)
    for r in real.values():
        sent[r.send_id].append(r.amount)
    ids = {i for r in real.values() for i in (r.send_id, r.receive_id)} - {None}
    planted = backtest.planted_transfers(transfers, 0.1, 5)
    rows = planted.collect()
    assert len(rows) == len({(r.partition, r.offset) for r in rows}) == int(len(real) * 0.1)
    for r in rows:
        origin = real[r.partition, r.offset]
        assert (r.send_id, r.event_time) == (origin.send_id, origin.event_time) and r.send_id is not None
        assert r.receive_id in ids and r.usual_amount == pytest.approx(sum(sent[r.send_id]) / len(sent[r.send_id]))
        assert 5 * r.usual_amount - 0.01 <= r.amount <= 20 * r.usual_amount + 0.01
    assert len({r.receive_id for r in rows}) > len(rows) / 3
    assert sorted(rows) == sorted(backtest.planted_transfers(transfers.repartition(3), 0.1, 5).collect())
    assert sorted(rows) != sorted(backtest.planted_transfers(transfers, 0.1, 6).collect())
    assert backtest.planted_transfers(transfers, 0, 5).count() == 1
    assert backtest.planted_transfers(transfers.filter("send_id IS NULL"), 0.5, 5).count() == 0


def test_real_and_planted_are_scored_together(transfers):
    planted = backtest.planted_transfers(transfers, 0.1, 5).cache()
    scored = backtest.scored_together(transfers, planted).cache()
    sent = defaultdict(list)
    for r in [*transfers.collect(), *planted.collect()]:
        sent[r.send_id].append(r.amount)
    bands = Counter()
    for r in scored.collect():
        average = sum(sent[r.send_id]) / len(sent[r.send_id])
        assert r.anomaly_score == pytest.approx(r.amount / average)
        bands[r.severity, r.planted] += 1
    found = {(r.severity, p): n for r in backtest.caught_by_severity(scored).collect() for p, n in ((True, r.planted), (False, r.real)) if n}
    assert found == dict(bands) and scored.filter(F.col("planted")).count() == planted.count()
