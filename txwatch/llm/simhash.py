"""SimHash fingerprints of texts and the search for near ones, in DataFrame functions only.

A fingerprint has 128 bits, held as 32 hexadecimal digits.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.storage import written

BITS = 128
DIGITS = BITS // 4
# Two 32-bit counters share a long. A word counts its length squared, up to LONGEST squared, so the votes of a text
# are at most LONGEST times its length; in texts for which even that is too much, words count their length alone.
LANES = 0x0000000100000001
LONGEST = 12
# Bits between near copies: of 91 pairs of texts with a Jaccard similarity of 0.8 or more (word 5-grams), 90 had 12 at most.
RADIUS = 12
# Fingerprints with one key that are compared as one array.
ARRAY_ROWS = 1_000
# So many rows at most are sent to every task; more are joined by shuffle.
BROADCAST_ROWS = 1_000_000


def fingerprints(texts: DataFrame, text: str, keys: list[str]) -> DataFrame:
    """One row of `keys` and `fingerprint` for each distinct `keys`, over all its texts.

    Every word votes with its hash, once for each time it occurs: a set bit
    votes for, a clear bit against. The vote weighs the square of the word's
    length, as short words say little about a text. A bit of the fingerprint is
    set if the votes for it prevail. Null and texts without words have all bits
    clear.
    """
    word = F.explode(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"))
    length = F.least(F.char_length("word"), F.lit(LONGEST)).cast("long")
    huge = (F.char_length(text) > 2**32 // LONGEST).alias("huge")
    weight = F.when(F.col("huge"), length).otherwise(length * length)
    votes = texts.select(*keys, huge, word.alias("word")).select(
        *keys, weight.alias("weight"), *(F.xxhash64(F.lit(i), "word").alias(f"h{i}") for i in range(2))
    )
    sums = {
        f"s{i}_{k}": F.sum(F.shiftrightunsigned(f"h{i}", k).bitwiseAND(F.lit(LANES)) * F.col("weight"))
        for i in range(2)
        for k in range(32)
    }
    counted = votes.groupBy(*keys).agg(F.sum("weight").alias("total"), *(v.alias(k) for k, v in sums.items()))

    def half(i: int) -> Column:
        bits = []
        for k in range(32):
            both = F.col(f"s{i}_{k}")
            for votes_for, place in ((both.bitwiseAND(F.lit(2**32 - 1)), k), (F.shiftrightunsigned(both, 32), k + 32)):
                bits.append(F.shiftleft((votes_for * 2 > F.col("total")).cast("long"), place))
        return F.lpad(F.hex(reduce(Column.bitwiseOR, bits)), DIGITS // 2, "0")

    return counted.select(*keys, F.lower(F.concat(half(0), half(1))).alias("fingerprint"))


def _longs(fingerprint: Column) -> list[Column]:
    """The two halves of a fingerprint as longs."""

    def part(i: int) -> Column:
        # Eight digits at a time, as conv() is unsigned and a long is not.
        return F.conv(F.substring(fingerprint, 8 * i + 1, 8), 16, 10).cast("long")

    return [F.shiftleft(part(i), 32).bitwiseOR(part(i + 1)) for i in (0, 2)]


def _distance(a: list[Column], b: list[Column]) -> Column:
    return reduce(Column.__add__, (F.bit_count(x.bitwiseXOR(y)) for x, y in zip(a, b, strict=True)))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, 0 to 1."""
    return 1 - _distance(_longs(a), _longs(b)) / BITS


def number_of_blocks(fingerprints: int, radius: int) -> int:
    """Blocks that cost the least keys and comparisons for each search: the more fingerprints, the wider the blocks."""

    def cost(blocks: int) -> float:
        width = BITS / blocks
        keys = blocks * sum(math.comb(math.ceil(width), k) for k in range(radius // blocks + 1))
        return keys * (1 + fingerprints / 2**width)

    return min(range(2, radius + 2), key=cost)


def _with_keys(rows: DataFrame, blocks: int, flips: int) -> DataFrame:
    """A row for every block of the fingerprint (longs `a` and `b`) and every way to flip up to `flips` bits of it.

    Adds `block` and `key`, which is the same for fingerprints that agree on the block.
    """
    ends = [BITS * i // blocks for i in range(blocks + 1)]
    spans = F.array(*(F.struct(F.lit(i).alias("block"), F.lit(x).alias("at"), F.lit(y).alias("end")) for i, (x, y) in enumerate(zip(ends, ends[1:]))))
    rows = rows.select("*", F.inline(spans)).withColumns({"start": F.col("at"), "x": F.col("a"), "y": F.col("b")})
    for _ in range(flips):
        # A place past the end of the block stands for no flip.
        rows = rows.withColumn("place", F.explode(F.sequence(F.least("at", "end"), "end")))
        for name, low in (("x", 64), ("y", 0)):
            here = (F.col("place") < F.col("end")) & F.col("place").between(low, low + 63)
            flipped = F.col(name).bitwiseXOR(F.expr(f"shiftleft(1L, place - {low})"))
            rows = rows.withColumn(name, F.when(here, flipped).otherwise(F.col(name)))
        rows = rows.withColumn("at", F.col("place") + 1).drop("place")

    def bits(name: str, low: int) -> Column:
        """The block's part of one long."""
        start, end = (f"greatest(0, least(64, {c} - {low}))" for c in ("start", "end"))
        return F.expr(f"if({end} > {start}, shiftrightunsigned({name}, {start}) & shiftrightunsigned(-1L, 64 - {end} + {start}), 0L)")

    return rows.withColumn("key", F.xxhash64("block", bits("x", 64), bits("y", 0))).drop("start", "at", "end", "x", "y")


def _few(rows: DataFrame) -> DataFrame:
    """Marked for broadcast if its size, counted now, allows it."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def near_documents(prints: DataFrame, searched: Column, radius: int = RADIUS) -> DataFrame:
    """What is near the `searched` documents of `doc_id` and `fingerprint`, one row for each of their fingerprints.

    Returns `fingerprint`, `near_count` (documents within `radius` bits, the own
    ones included) and `near_id`, their least doc_id. Null fingerprints aren't searched.

    Fingerprints are cut into blocks. Two that differ in `radius` bits at most
    differ in few bits of some block, at most its share, rounded down. There is a
    table for each block, in which a fingerprint stands under its bits there; a
    search looks under all keys within that share. A pair counts in the first
    block where it meets. Equal fingerprints are one entry, and frequent keys are
    searched as arrays of bounded length, so that no row stands for a pair.
    """
    own = prints.filter("fingerprint is not null").groupBy("fingerprint")
    own = own.agg(F.count("*").alias("copies"), F.min("doc_id").alias("id"), F.max(searched.cast("int")).alias("asks"))
    a, b = _longs(F.col("fingerprint"))
    own = written(own.select("fingerprint", a.alias("a"), b.alias("b"), "copies", "id", "asks"), "fingerprints")
    blocks = number_of_blocks(own.count(), radius)
    share = radius // blocks
    asked = _with_keys(own.filter("asks = 1").select("a", "b"), blocks, share)
    keys = asked.select("key").distinct()
    found = written(_with_keys(own.select("a", "b", "copies", "id"), blocks, 0).join(keys, "key", "left_semi"), "entries")
    often = found.groupBy("key").count().filter(F.col("count") > ARRAY_ROWS)
    often = _few(written(often.select("key", F.ceil(F.col("count") / ARRAY_ROWS).cast("int").alias("arrays")), "frequent_keys"))
    arrays = F.coalesce("arrays", F.lit(1))
    seat = F.pmod(F.xxhash64("a", "b"), arrays).cast("int")
    packed = found.join(often, "key", "left").groupBy("key", seat.alias("seat"))
    packed = packed.agg(F.collect_list(F.struct("a", "b", "copies", "id")).alias("entries"))
    asked = asked.join(often, "key", "left").withColumn("seat", F.explode(F.sequence(F.lit(0), arrays - 1)))

    ends = [BITS * i // blocks for i in range(blocks + 1)]

    def mask(start: int, end: int) -> Column:
        """The bits of a block in one long."""
        start, end = max(0, min(64, start)), max(0, min(64, end))
        bits = (1 << end) - (1 << start)
        return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")

    def is_near(entry: Column) -> Column:
        apart = [F.col(c).bitwiseXOR(entry[c]) for c in ("a", "b")]
        met = F.lit(False)
        for i in range(blocks - 1):
            inside = [x.bitwiseAND(mask(ends[i] - low, ends[i + 1] - low)) for x, low in zip(apart, (64, 0), strict=True)]
            met = met | ((F.col("block") > i) & (F.bit_count(inside[0]) + F.bit_count(inside[1]) <= share))
        return (F.bit_count(apart[0]) + F.bit_count(apart[1]) <= radius) & ~met

    near = asked.join(packed, ["key", "seat"]).select("a", "b", F.filter("entries", is_near).alias("near")).filter(F.size("near") > 0)
    counted = near.groupBy("a", "b").agg(
        F.sum(F.aggregate("near", F.lit(0).cast("long"), lambda n, x: n + x["copies"])).alias("near_count"),
        F.min(F.array_min(F.col("near.id"))).alias("near_id"),
    )
    return own.join(counted, ["a", "b"]).select("fingerprint", "near_count", "near_id")


def with_near(prints: DataFrame, searched: Column, radius: int = RADIUS) -> DataFrame:
    """Add `near_count` and `near_id` of `near_documents` to the rows that are `searched`; the others have null.

    Columns of these names in `prints` are replaced.
    """
    found = _few(written(near_documents(prints, searched, radius).withColumnRenamed("fingerprint", "_near_to"), "near"))
    prints = prints.drop("near_count", "near_id")
    return prints.join(found, F.when(searched, F.col("fingerprint")) == F.col("_near_to"), "left").drop("_near_to")
