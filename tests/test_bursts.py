"""Bursts of made-up legs against a plain walk over every window."""

import datetime as dt
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from tests.conftest import utc
from txwatch import config
from txwatch.operators import bursts

SCHEMA = "user_id string, direction string, event_time timestamp, amount double"
SPEC = config.WindowSpec("short", 600, 60)
START = utc("2026-05-21T00:00:00")


def plain_bursts(rows, high):
    users = defaultdict(list)
    for user, direction, time, amount in rows:
        if user is not None:
            users[user, direction].append(((time - START).total_seconds(), amount))
    for (user, direction), own in users.items():
        totals = defaultdict(Fraction)
        for second, amount in own:
            for i in range(SPEC.panes):
                totals[int(second // 60) - i] += Fraction(str(amount))
        average = sum(totals.values()) / len(totals)
        spans = []
        for i in sorted(i for i, t in totals.items() if t >= high * average):
            if spans and i <= spans[-1][1]:
                spans[-1][1] = i + SPEC.panes
            else:
                spans.append([i, i + SPEC.panes])
        for a, b in spans:
            held = [x for s, x in own if a * 60 <= s < b * 60]
            peak = max(t for i, t in totals.items() if a <= i <= b - SPEC.panes)
            yield (user, direction, START + dt.timedelta(minutes=a), START + dt.timedelta(minutes=b), len(held),
                   pytest.approx(sum(held)), max(held), pytest.approx(float(peak / average)))


def found_bursts(spark, rows, high):
    out = bursts.activity_bursts(spark.createDataFrame(rows, SCHEMA), SPEC, high).collect()
    return sorted(tuple(r) for r in out)


@pytest.mark.parametrize("high", [1, 2, 3])
def test_bursts_equal_a_walk_over_every_window(spark, high):
    pick = random.Random(high)
    amounts = [0.1, 0.2, 0.3, 1.0, 2.5, 40.0]
    rows = [
        (pick.choice(["a", "b", "é", None]), pick.choice(["sent", "received"]),
         START + dt.timedelta(seconds=pick.randrange(4 * 3600), microseconds=pick.choice([0, 999_999])), pick.choice(amounts))
        for _ in range(200)
    ]
    rows += rows[:5] + [("one", "sent", START, 3.0)]
    # Two lone legs, the second exactly twice the average window; and windows that just touch.
    rows += [("exact", "sent", START + dt.timedelta(hours=h), x) for h, x in enumerate([0.1, 0.1, 0.4, 0.2, 0.2])]
    rows += [("touch", "sent", START + dt.timedelta(minutes=m), x) for m, x in [(0, 9.0), (19, 9.0), (40, 9.0)] + [(60 * k, 0.1) for k in range(2, 12)]]
    expected = sorted(plain_bursts(rows, high), key=lambda r: r[:3])
    assert expected and found_bursts(spark, rows, high) == expected


def test_split_transfers_make_the_same_burst(spark):
    usual = [("a", "sent", START + dt.timedelta(hours=h), 10.0) for h in range(20)]
    at = START + dt.timedelta(hours=30)
    whole, = found_bursts(spark, [*usual, ("a", "sent", at, 300.0)], 5)
    split, = found_bursts(spark, [*usual, *[("a", "sent", at, 0.3)] * 1000], 5)
    assert (whole[4], split[4], whole[6], split[6]) == (1, 1000, 300.0, 0.3)
    assert whole[:4] + whole[5:6] + whole[7:] == split[:4] + split[5:6] + split[7:]


def test_amounts_too_large_for_a_decimal(spark):
    usual = [("a", "sent", START + dt.timedelta(hours=h), 10.0) for h in range(20)]
    out, = found_bursts(spark, [*usual, ("a", "sent", START + dt.timedelta(hours=5, minutes=30), 1e300)], 5)
    assert out[4:7] == (1, 1e300, 1e300) and out[7] == pytest.approx(21)
    assert found_bursts(spark, [], 5) == []
