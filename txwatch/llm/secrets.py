"""Secrets in texts: keyword automaton, anchored patterns at its hits, checksums of tokens that carry one."""

from __future__ import annotations

import functools
import itertools
import re
import string
import zlib
from collections.abc import Callable
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from txwatch.llm.arrow_batches import map_texts

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def checksum_holds(token: str) -> bool:
    """True if the last six characters are the CRC-32 of the random part before them, in base 62."""
    body, given = token[token.index("_") + 1 : -6], token[-6:]
    value = 0
    for c in given:
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(body.encode())


class Kind(NamedTuple):
    """A kind of secret: where it may begin, its pattern from there, and what a match must satisfy."""

    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern[str]
    holds: Callable[[re.Match[str]], bool]


# In the order in which kinds that begin at one place are listed.
KINDS = (
    Kind(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        lambda m: len(m[1]) >= 6,
    ),
    Kind("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    # Any run of hex digits begins with four of them.
    Kind(
        "hex",
        tuple(map("".join, itertools.product("0123456789abcdef", repeat=4))),
        re.compile(r"[0-9a-f]+"),
        lambda m: len(m[0]) >= 24,
    ),
    # Access tokens of code hosts and package registries: prefix, 30 random characters, 6 of checksum.
    Kind(
        "checked",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        re.compile(r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
        lambda m: checksum_holds(m[0]),
    ),
)


@functools.lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for k, kind in enumerate(KINDS):
        for word in kind.keywords:
            found.add_word(word, (k, len(word) - 1))
    found.make_automaton()
    return found


def _lower(text: str) -> str:
    """Lower case with unchanged positions."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each secret, by start and then in the order of KINDS.

    Matches of a kind are the leftmost that don't overlap, as if its pattern
    ran over the whole text; those that are too short or whose checksum fails
    are dropped afterwards. Positions count code points, ends are exclusive.
    """
    out, free = [], [0] * len(KINDS)
    for last, (k, back) in _automaton().iter(_lower(text)):
        start = last - back
        if start >= free[k] and (m := KINDS[k].pattern.match(text, start)):
            free[k] = m.end()
            if KINDS[k].holds(m):
                out.append((start, k, m.end()))
    return [(start, end, KINDS[k].name) for start, k, end in sorted(out)]


def with_secrets(docs: DataFrame) -> DataFrame:
    """Replace `text` by `secrets`: an array of start, end and kind. Null and empty texts have none."""

    def add(texts: pa.Array) -> dict[str, pa.Array]:
        found = [[{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(t)] for t in texts.to_pylist()]
        item = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
        return {"secrets": pa.array(found, pa.list_(item))}

    return map_texts(docs, add, "secrets array<struct<start: bigint, end: bigint, kind: string>>")
