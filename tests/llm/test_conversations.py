import hashlib
import itertools
import random
import re
from collections import defaultdict

from txwatch.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
GRAMMAR = re.compile(r"(s?(ua)+)?")


def made_up_turns():
    """Short made-up chats with nulls, blanks, repeats, unknown roles and cut-off texts."""
    pick = random.Random(3)
    texts = ["Hello.", "Why?", "cut off", "", " \t", None, "Yes!", "Done. \n"]
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", None]
    rows = []
    for conv in range(80):
        for turn in range(pick.randint(1, 5)):
            place = None if pick.random() < 0.05 else turn + (turn > 2)
            rows.append((conv if conv else None, place, pick.choice(roles), pick.choice(texts), "x"))
    return rows + rows[40:44]


def in_order(rows):
    """Role and text of each turn, in the documented order."""

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    filled = [(t, " " if r is None else r, " " if x is None else x) for _, t, r, x, _ in rows]
    return sorted(filled, key=lambda t: (t[0] is not None, t[0] or 0, t[1], digest(t[2])))


def faults(turns):
    seen, found = set(), []
    for _, role, text in turns:
        shown = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append(fault)
    return found


def every_repair(turns, found):
    """All ways to edit a conversation with up to two insertions in each gap, as (cost, edits, repaired turns)."""
    ways = []
    for _, role, text in turns:
        ways.append([(4, "D", [])])
        fault = found[len(ways) - 1]
        if fault in ("", "truncated"):
            more = 3 * (fault == "truncated")
            ways[-1] += [(more, "K", [(role, text)]), *((3 + more, "R", [(r, text)]) for r in ("user", "assistant"))]
    one = [[("user", "")], [("assistant", "")]]
    gap = [(0, "", []), *((3, "I", x) for x in one), *((6, "II", a + b) for a in one for b in one)]
    steps = [gap, *itertools.chain.from_iterable((w, gap) for w in ways)]
    for chosen in itertools.product(*steps):
        yield sum(c for c, _, _ in chosen), "".join(e for _, e, _ in chosen), [t for _, _, ts in chosen for t in ts]


def test_repairs_equal_brute_force(spark):
    rows = made_up_turns()
    own = defaultdict(list)
    for row in rows:
        own[row[0]].append(row)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = conversations.audits(table).cache()
    reports = {r.conv_id: r for r in found.collect()}
    assert set(reports) == set(own)
    repaired = defaultdict(list)
    for r in conversations.repaired_turns(table, found).orderBy("place").collect():
        assert r.place == len(repaired[r.conv_id]) + 1
        repaired[r.conv_id].append((r.role, r.text))
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.repaired_digests(table, found).collect()}
    for conv, turns in own.items():
        turns = in_order(turns)
        marks, report = faults(turns), reports[conv]
        assert [report.blank, report.duplicate, report.truncated] == [marks.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = zip(turns, turns[1:])
        assert report.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairs)
        places = {t[0] for t in turns} - {None}
        assert report.gaps == (max(places) - min(places) + 1 - len(places) if places else 0)
        if len(turns) <= 3:
            right = [r for r in every_repair(turns, marks) if GRAMMAR.fullmatch("".join(role[:1] or "-" for role, _ in r[2]))]
            cost, audit, text = min(right, key=lambda r: r[:2])
            assert (report.cost, report.audit, repaired[conv]) == (cost, audit, text)
        joined = "\n".join(f"{role}:{text}" for role, text in repaired[conv])
        assert digests[conv] == hashlib.sha256(joined.encode()).hexdigest()


def test_long_conversations_and_empty_tables(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"Turn {i}.", "x") for i in range(30_000)]
    table = spark.createDataFrame(rows, SCHEMA)
    report = conversations.audits(table).first()
    assert (report.cost, report.audit) == (6, "I" + "K" * 30_000 + "I")
    assert conversations.repaired_turns(table, conversations.audits(table)).count() == 30_002
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.audits(none).count() == 0
    assert conversations.repaired_digests(none, conversations.audits(none)).count() == 0
