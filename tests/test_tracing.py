"""Money followed through made-up transfers, against a plain search."""

import datetime as dt
import random

from tests.conftest import message, records, utc
from txwatch.operators import ingest, tracing

START = utc("2026-05-01T00:00:00")


def made_up_transfers(spark, seed, size=160, hours=60):
    """Few accounts and whole hours, so that loops, ties and repeats are common."""
    pick = random.Random(seed)
    users = [None, *"abcdefgh", *"aaaa"]
    rows = []
    for i in range(size):
        when = START + dt.timedelta(hours=pick.randrange(hours))
        amount = pick.choice([1.0, 2.0, 3.0] * 3 + [80.0])
        rows.append(message(pick.choice(users), pick.choice(users), amount, f"{when:%Y-%m-%dT%H:%M:%SZ}", f"t{i % 100}"))
    return ingest.valid_transfers(records(spark, rows))


def searched(moves, origin, horizon):
    """Earliest arrivals by going through the transfers in order of time."""
    end = origin.event_time + horizon
    reached = {origin.receive_id: (origin.event_time, origin.send_id)}
    for m in sorted(moves, key=lambda m: m.event_time):
        if m.event_time <= end and m.send_id in reached and reached[m.send_id][0] < m.event_time:
            arrival = (m.event_time, m.send_id)
            reached[m.receive_id] = min(arrival, reached.get(m.receive_id, arrival))
    return {(origin.partition, origin.offset, origin.tx_id, user, *arrival) for user, arrival in reached.items()}


def test_traces_equal_a_plain_search(spark):
    for seed, hours in ((1, 4), (2, 36)):
        transfers = made_up_transfers(spark, seed).cache()
        origins = tracing.high_transfers(transfers).cache()
        moves = [t for t in transfers.collect() if t.send_id is not None and t.receive_id is not None]
        known = [o for o in origins.collect() if o.send_id is not None and o.receive_id is not None]
        wanted = set().union(*(searched(moves, o, dt.timedelta(hours=hours)) for o in known))
        out = tracing.traced(transfers, origins, hours * 3600).collect()
        assert len(known) > 5 and len(out) == len(wanted) and {tuple(r) for r in out} == wanted


def test_nothing_to_trace(spark):
    transfers = made_up_transfers(spark, 4)
    assert tracing.traced(transfers, transfers.limit(0)).count() == 0
