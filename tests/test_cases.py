"""Cases of made-up transfers against a plain union of sets."""

import random

import pytest

from txwatch.operators import cases

SCHEMA = "offset long, send_id string, receive_id string, amount double"


def plain_cases(rows):
    groups = []
    for _, *ids, _ in rows:
        own = {i for i in ids if i is not None}
        touching = [g for g in groups if g & own]
        groups = [g for g in groups if not g & own] + ([own.union(*touching)] if own else [])
    for offset, send, receive, amount in rows:
        group = next((g for g in groups if {send, receive} & g), set())
        members = [r for r in rows if {r[1], r[2]} & group] if group else [(offset, send, receive, amount)]
        yield offset, (min(group) if group else None, len(members), len(group), pytest.approx(sum(m[3] for m in members)))


def test_cases_equal_a_plain_union(spark):
    pick = random.Random(6)
    ids = [f"u{i}" for i in range(60)] + [None] * 6
    rows = [(i, pick.choice(ids), pick.choice(ids), pick.choice([0.1, 2.0])) for i in range(45)]
    rows += [(100 + i, f"chain{i:02d}", f"chain{i + 1:02d}", 1.0) for i in range(30)] + [(200, None, None, 5.0), (201, "é", "é", 1.0)]
    out = cases.transfer_cases(spark.createDataFrame(pick.sample(rows, len(rows)), SCHEMA)).collect()
    found = {r.offset: (r.case_id, r.case_transfers, r.case_accounts, r.case_amount) for r in out}
    assert len(out) == len(rows) and found == dict(plain_cases(rows))


def test_no_transfers_no_cases(spark):
    assert cases.transfer_cases(spark.createDataFrame([], SCHEMA)).count() == 0
