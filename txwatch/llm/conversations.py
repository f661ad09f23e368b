"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or has an optional system turn followed by
pairs of a user and an assistant turn. Four edits lead there: keep a turn (K),
give it the role user or assistant (R), delete it (D), or insert an empty turn
(I). Their costs are in COSTS; the cheapest edits are taken, and among equally
cheap ones the first in alphabetical order.

Only a turn's role and fault matter to the edits, so a conversation is a short
word, its signature, with one letter for each turn. Signatures with the same
ending share the repair of that ending: sorted by their reversed letters, they
form a depth-first walk over an automaton whose nodes are the distinct endings,
and each node is solved once, for every state of the grammar. Only the nodes of
the current signature are in memory.

A null role or text counts as one space. Turns are ordered by `turn` (null
first), role and a digest of the text, so repeated rows stay side by side. Null
ids form one conversation. An empty table gives an empty result. Other columns
of the input are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from txwatch.storage import written

WHITE_SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_OFF_COST = 3  # for each turn left in that ends without . ! or ?

# States of the grammar, and the one that each role leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The role that a turn gets in each state if it is inserted or changed.
GIVEN = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
FINAL = (START, ASSISTANT)

# Letters of a signature: the first letter of the role, x for any other role; in upper case if the text is cut off.
GONE = "-"  # a blank or repeated turn, which must go

REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint"
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]


class Ending(NamedTuple):
    """The cheapest repair of the last turns of a conversation, from each state of the grammar."""

    costs: tuple[int, ...]
    first_edits: str  # one edit for each state; a space where nothing is left to do


def _ending(options: list[tuple[int, str]]) -> Ending:
    """Complete the best edits of each state by insertions before the next turn."""
    for _ in range(2):  # a third insertion in a row would lead back to a state seen before
        for state, role in GIVEN.items():
            cost = options[AFTER[state, role[0]]][0] + COSTS[INSERT]
            options[state] = min(options[state], (cost, INSERT))
    return Ending(tuple(cost for cost, _ in options), "".join(edit for _, edit in options))


def no_turns() -> Ending:
    never = 1_000_000
    return _ending([(0 if state in FINAL else never, " ") for state in GIVEN])


def with_turn_before(letter: str, rest: Ending) -> Ending:
    """The ending that begins one turn earlier, with a turn of this letter."""
    options = []
    for state, role in GIVEN.items():
        ways = [(COSTS[DELETE] + rest.costs[state], DELETE)]
        if letter != GONE:
            cut_off = CUT_OFF_COST if letter.isupper() else 0
            ways.append((COSTS[REROLE] + cut_off + rest.costs[AFTER[state, role[0]]], REROLE))
            if (state, letter.lower()) in AFTER:
                ways.append((COSTS[KEEP] + cut_off + rest.costs[AFTER[state, letter.lower()]], KEEP))
        options.append(min(ways))
    return _ending(options)


class Endings:
    """Walks over signatures sorted by their reversed letters, solving each distinct ending once."""

    def __init__(self) -> None:
        self.signature, self.path = "", [no_turns()]
        self.repair = (0, "")

    def cheapest(self, signature: str) -> tuple[int, str]:
        """Cost and edits of the cheapest repair."""
        if signature == self.signature:
            return self.repair
        shared, most = 0, min(len(signature), len(self.signature))
        while shared < most and signature[-shared - 1] == self.signature[-shared - 1]:
            shared += 1
        del self.path[shared + 1 :]
        for letter in reversed(signature[: len(signature) - shared]):
            self.path.append(with_turn_before(letter, self.path[-1]))
        self.signature, self.repair = signature, (self.path[-1].costs[START], self._edits(signature))
        return self.repair

    def _edits(self, signature: str) -> str:
        edits, state, left = [], START, len(signature)
        while (edit := self.path[left].first_edits[state]) != " ":
            edits.append(edit)
            if edit == KEEP:
                state = AFTER[state, signature[-left].lower()]
            elif edit != DELETE:
                state = AFTER[state, GIVEN[state][0]]
            left -= edit != INSERT
        return "".join(edits)


def _mapped(rows: DataFrame, run: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Pass the rows of each partition to `run` one by one; only one Arrow batch of them is in memory at a time."""
    columns = to_arrow_schema(T.StructType.fromDDL(schema))

    def over(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        held: list[tuple] = []
        size = 0

        def batch() -> pa.RecordBatch:
            values = zip(*held, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, columns.types, strict=True)], columns.names)

        for row in run(stream):
            held.append(row)
            size += sum(len(x) for x in row if isinstance(x, str))
            if len(held) >= 5_000 or size > 4_000_000:
                yield batch()
                held, size = [], 0
        if held:
            yield batch()

    return rows.mapInArrow(over, schema)


def _turns(rows: DataFrame) -> DataFrame:
    """Turns with their text's digest, and the columns they are ordered by."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return rows.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"))


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """All rows of a conversation in one task, sorted; a task reads them one by one."""
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", *first, "turn", "role", "digest")]
    return rows.repartition("conv_id").sortWithinPartitions(*order)


def _letter(role: Column, text: Column) -> Column:
    shown = F.btrim(text, F.lit(WHITE_SPACE))
    initial = F.left(role, F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return F.when(shown == "", GONE).when(F.right(shown, F.lit(1)).isin(".", "!", "?"), letter).otherwise(F.upper(letter))


def _signatures(turns: Iterator[tuple[Any, Any, str, str, str]]) -> Iterator[tuple]:
    """One row for each conversation: its id, the faults of its turns, and its signature."""

    def report() -> tuple:
        span = last - least + 1 - distinct if distinct else 0
        return (own, span, blank, repeated, sum(map(str.isupper, letters)), illegal, "".join(letters))

    own, letters = None, []
    for conv_id, turn, role, digest, letter in turns:
        if not letters or conv_id != own:
            if letters:
                yield report()
            own, letters, seen, before = conv_id, [], set(), None
            distinct = blank = repeated = illegal = 0
            least = last = None
        if turn is not None and turn != last:
            least, last, distinct = turn if least is None else least, turn, distinct + 1
        illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        if letter == GONE:
            blank += 1
        else:
            same = hashlib.blake2b(f"{digest}{role}".encode(), digest_size=16).digest()
            if same in seen:
                repeated, letter = repeated + 1, GONE
            seen.add(same)
        letters.append(letter)
    if letters:
        yield report()


def audits(turns: DataFrame) -> DataFrame:
    """One row for each conversation of `conv_id`, `turn`, `role` and `text`: its faults and the edits that repair it.

    `gaps` counts the turn numbers missing between the least and the greatest.
    Each turn counts for one fault at most: `blank`, `duplicate` (its role and
    text were there before) or `truncated` (its text doesn't end with . ! or ?).
    `illegal` counts neighbours whose roles may not follow each other. `cost`
    and `audit` are the cheapest repair, one letter for each edit.

    A task keeps the letters and the texts' 16-byte digests of one conversation at a time.
    """
    marked = _turns(turns).select("conv_id", "turn", "role", "digest", _letter(F.col("role"), F.col("text")).alias("letter"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    found = _mapped(_in_order(marked), _signatures, f"conv_id {id_type}, {REPORT}, signature string")
    found = written(found, "signatures")

    def repairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        endings = Endings()
        for *report, signature in rows:
            yield (*report, *endings.cheapest(signature))

    # A frequent signature may spread over several tasks, as ids also decide where a row goes.
    end = F.reverse("signature").alias("end")
    walk = found.select("*", end).repartitionByRange("end", "conv_id").sortWithinPartitions("end").drop("end")
    return _mapped(walk, repairs, f"conv_id {id_type}, {REPORT}, cost bigint, audit string")


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple[Any, str | None, str]]:
    """Conversation, role and text of each repaired turn; a row without a role begins each conversation.

    `rows` has the edits of a conversation before its turns.
    """
    edits, state = iter(""), START

    def given() -> str:
        nonlocal state
        role = GIVEN[state]
        state = AFTER[state, role[0]]
        return role

    own = None
    for conv_id, audit, role, text in rows:
        if audit is not None:
            yield from ((own, given(), "") for _ in edits)  # only insertions are left
            own, edits, state = conv_id, iter(audit), START
            yield own, None, ""
            continue
        while (edit := next(edits)) == INSERT:
            yield own, given(), ""
        if edit == KEEP:
            state = AFTER[state, role[0]]
            yield own, role, text
        elif edit == REROLE:
            yield own, given(), text
    yield from ((own, given(), "") for _ in edits)


def _with_edits(turns: DataFrame, found: DataFrame) -> DataFrame:
    no_text = F.lit(None).cast("string")
    heads = found.select(
        "conv_id", F.lit(0).alias("kind"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
        no_text.alias("role"), no_text.alias("digest"), "audit", no_text.alias("text"),
    )
    own = _turns(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "digest", no_text.alias("audit"), "text")
    return _in_order(heads.union(own), "kind").select("conv_id", "audit", "role", "text")


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The repaired conversations, one row for each turn: `conv_id`, `place` (from 1), `role` and `text`.

    `found` is what `audits` returns for the same turns.
    """

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        place = 0
        for conv_id, role, text in _repaired(rows):
            place = 0 if role is None else place + 1
            if place:
                yield conv_id, place, role, text

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return _mapped(_with_edits(turns, found), run, f"conv_id {id_type}, place bigint, role string, text string")


def repaired_digests(turns: DataFrame, found: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation (`role:text`, one turn after the other, joined by line feeds)."""

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        own = digest = None
        for conv_id, role, text in _repaired(rows):
            if role is None:
                if digest:
                    yield own, digest.hexdigest()
                own, digest, between = conv_id, hashlib.sha256(), ""
            else:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        if digest:
            yield own, digest.hexdigest()

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return _mapped(_with_edits(turns, found), run, f"conv_id {id_type}, repaired_sha256 string")
