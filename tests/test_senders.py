"""True senders of made-up transfers with wrong ids, and their scores."""

import pytest

from txwatch import schemas
from txwatch.operators import ingest, senders
from tests.conftest import message, utc

# Key of the record, sender as written, the account that it stands for.
SENDERS = [
    (b"acc_1", "acc_1", "acc_1"),
    (b"acc_1", " ACC_1 ", "acc_1"),
    (b"acc_2", None, "acc_2"),
    (b"acc_2", "acc_1", "acc_2"),
    (None, "acc_1", "acc_1"),
    (None, "\tAcc_1\n", "acc_1"),
    (b"", "ACC_2", "acc_2"),
    (b"\xff\xfe", "Acc_3", "ACC_3"),  # two accounts differ in case only; the least is taken
    (None, "acc_3", "acc_3"),
    (None, "Stranger", "Stranger"),
    (None, "É 1", "É 1"),  # only ASCII letters lose their case
    (None, None, None),
]
AMOUNTS = [10.0, 60.0, 5.0, 1.5, 10.0, 30.0, 2.0, 8.0, 9.0, 1.0, 1.0, 7.0]


@pytest.fixture(scope="module")
def repaired(spark):
    rows = [
        (key, message(sent, "acc_9", amount, "2026-05-21T10:00:00Z", f"t{i}").encode(), "transfers", 0, i, utc("2026-05-21T10:00:00"))
        for i, ((key, sent, _), amount) in enumerate(zip(SENDERS, AMOUNTS, strict=True))
    ]
    users = ["acc_1", "acc_1", "acc_2", "ACC_3", "acc_3", "é 1"]
    accounts = spark.createDataFrame([(u, "north_branch", 1.0) for u in users], schemas.ACCOUNTS)
    keyed = ingest.valid_transfers(spark.createDataFrame(rows, schemas.RAW_RECORD), "key")
    return senders.with_true_sender(keyed, accounts).cache()


def test_every_transfer_finds_its_account(repaired):
    found = {r.offset: (r.written_send_id, r.send_id) for r in repaired.collect()}
    assert found == {i: (sent, account) for i, (_, sent, account) in enumerate(SENDERS)} and repaired.count() == len(SENDERS)


def test_scores_before_and_after(repaired):
    def average(own):
        return sum(own) / len(own)

    out = {r.offset: r for r in senders.repaired_scores(repaired).collect()}
    assert set(out) == {i for i, (_, sent, account) in enumerate(SENDERS) if sent != account}
    for i, r in out.items():
        _, sent, account = SENDERS[i]
        assert (r.send_id, r.account_id) == (sent, account)
        before = AMOUNTS[i] / average([a for a, s in zip(AMOUNTS, SENDERS) if s[1] == sent])
        after = AMOUNTS[i] / average([a for a, s in zip(AMOUNTS, SENDERS) if s[2] == account])
        assert (r.anomaly_score, r.repaired_score) == (pytest.approx(before), pytest.approx(after))
        assert r.repaired_severity == ("high" if after >= 5 else "elevated" if after >= 2 else "normal")
    assert out[1].severity == "normal" and out[1].repaired_severity == "elevated"
