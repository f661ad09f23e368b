"""Messages that are not one JSON object, or spell values in other ways than the format allows."""

import pytest

from tests.conftest import records
from txwatch.operators import ingest

# All texts below are made up for this test, many of them broken on purpose.
WHOLE = '"send_id": "u1", "receive_id": "u2", "date": "2026-05-21T10:00:00Z", "tx_id": "t1"'
GOOD = f'{{{WHOLE}, "amount": 5}}'
WRONG_TYPE = f'{{{WHOLE}, "amount": {{"x": 1}}}}'
SINGLE_QUOTES = GOOD.replace('"', "'")


@pytest.mark.parametrize(
    ("text", "outcome", "tx_id"),
    [
        (GOOD, "valid", "t1"),
        (f"  {GOOD} \n", "valid", "t1"),
        (f'{{"extra": [{{"a": 1}}, {{"b": 2}}], {GOOD[1:]}', "valid", "t1"),
        (WRONG_TYPE, "bad_amount", "t1"),
        *(
            (bad, "unparseable", None)
            for text in (GOOD, WRONG_TYPE)
            for bad in (
                f"{text} trailing",
                f"{text}{text}",
                f"{text}}}",
                f"{text}}} trailing",
                f'{text}, "more": {{}}',
                f"[{text}]",
                text[:-1],
                text.replace('"', "'"),
                text.replace('"tx_id"', "'tx_id'"),
            )
        ),
        ("", "unparseable", None),
        (None, "unparseable", None),
        ("5", "unparseable", None),
        ("null", "unparseable", None),
        ("{}", "bad_time", None),
    ],
)
def test_only_one_whole_object_is_a_message(spark, text, outcome, tx_id):
    row = ingest.decode_records(records(spark, [text])).first()
    assert (row.outcome, row.tx_id) == (outcome, tx_id)


def test_amounts_in_text(spark):
    texts = ["Infinity", "-Infinity", "+Infinity", "-INF", "INF", "7"]
    rows = ingest.parse_messages(records(spark, [f'{{"amount": "{t}"}}' for t in texts])).orderBy("offset").collect()
    assert [r.amount for r in rows] == [float("inf"), float("-inf"), None, None, None, None]


def test_report_lists_every_outcome(spark):
    report = ingest.message_quality_report(records(spark, [GOOD, GOOD, "x"]))
    assert {r.outcome: r.records for r in report.collect()} == {"valid": 2, "unparseable": 1, "bad_time": 0, "bad_amount": 0}
