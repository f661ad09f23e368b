"""Near copies: documents whose sets of word n-grams have a Jaccard similarity from a threshold on."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.llm.arrow_batches import map_texts
from txwatch.storage import written

MIX = np.uint64(0x9E3779B97F4A7C15)
# Members of a bucket that one task compares with as many others, by number and by bytes of n-grams.
BLOCK_ROWS, BLOCK_BYTES = 2_048, 8_000_000
# So many document keys at most are sent to every task; more are joined by shuffle.
BROADCAST_ROWS = 1_000_000


class Banding(NamedTuple):
    """MinHash bands of `rows` hashes each."""

    bands: int
    rows: int


def choose_banding(threshold: float, recall: float, rows: int = 5) -> Banding:
    """The fewest bands of `rows` hashes that find a pair at the threshold with a chance of `recall` at least."""
    return Banding(int(np.ceil(np.log(1 - recall) / np.log(1 - threshold**rows))), rows)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and where each text's words begin (one place more than texts)."""
    split = pc.ascii_split_whitespace(texts)
    coded = pc.dictionary_encode(pc.list_flatten(split))
    names = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(names, categorize=False) if len(names) else np.empty(0, "uint64")
    which = coded.indices.to_numpy()
    word = (names != "")[which] if len(names) else np.empty(0, bool)
    places = split.offsets.to_numpy() - split.offsets[0].as_py()
    return hashes[which][word], np.concatenate([[0], np.cumsum(word)])[places]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of each text; a shorter text has one n-gram of all its words."""
    words, starts = word_hashes(texts)
    grams = np.zeros(max(len(words) - n + 1, 0), "uint64")
    for k in range(n):
        grams = _mixed(grams + words[k : k + len(grams)])
    sets = []
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        if b - a >= n:
            sets.append(np.unique(grams[a : b - n + 1]))
        else:
            short = np.full(min(b - a, 1), b - a, "uint64")
            for w in words[a:b]:
                short = _mixed(short + w)
            sets.append(short)
    return sets


def _band_keys(grams: np.ndarray, banding: Banding, seeds: np.ndarray) -> np.ndarray:
    """One key for each band, from the least hashes of the set."""
    least = np.full(len(seeds), np.iinfo("uint64").max)
    for k in range(0, len(grams), 2_048):
        np.minimum(least, (_mixed(grams[k : k + 2_048])[:, None] * seeds).min(axis=0), out=least)
    keys = np.arange(banding.bands, dtype="uint64")
    for row in least.reshape(banding.bands, banding.rows).T:
        keys = _mixed(keys + row)
    return keys.view("int64")


def _name(grams: np.ndarray) -> str:
    return hashlib.blake2b(grams.tobytes(), digest_size=16).hexdigest()


def _signatures(docs: DataFrame, n: int, banding: Banding) -> DataFrame:
    """Replace `text` by `grams` (a digest of its n-gram set), `size` of the set and `keys` of its bands."""
    odd = np.random.default_rng(5).integers(0, 2**63, banding.bands * banding.rows, "uint64") * np.uint64(2) + np.uint64(1)

    def add(texts: pa.Array) -> dict[str, pa.Array]:
        sets = ngram_sets(texts, n)
        keys = [_band_keys(s, banding, odd) if len(s) else np.empty(0, "int64") for s in sets]
        return {
            "grams": pa.array(map(_name, sets), pa.string()),
            "size": pa.array(map(len, sets), pa.int64()),
            "keys": pa.array(keys, pa.list_(pa.int64())),
        }

    return map_texts(docs, add, "grams string, size bigint, keys array<bigint>")


def _compare(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of the sets of one bucket (or of two blocks of it): their number and one link towards the group's first set."""
    sets = [np.frombuffer(x, "uint64") for x in rows.ngrams]
    sizes = np.array(list(map(len, sets)))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, gram, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[gram] > 1
    owner, (_, gram) = owner[shared], np.unique(gram[shared], return_inverse=True)
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    common = np.zeros((len(sets), len(sets)), "float32")
    width = max(1, 4_000_000 // len(sets))
    for low in range(0, int(gram[-1]) + 1 if len(gram) else 0, width):
        a, b = np.searchsorted(gram, [low, low + width])
        held = np.zeros((len(sets), min(width, int(gram[b - 1]) - low + 1)), "float32")
        held[owner[a:b], gram[a:b] - low] = 1
        common += held @ held.T
    linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-3
    # A pair counts in the first bucket that holds both, and between two blocks, not again within each.
    here = rows.bucket.iloc[0]
    earlier = [{k for k in keys if k < here} for keys in rows.buckets]
    side = rows.block.to_numpy()
    if rows.low_block.iloc[0] != rows.high_block.iloc[0]:
        linked &= side[:, None] != side
    np.fill_diagonal(linked, False)
    for i, j in zip(*np.nonzero(np.triu(linked)), strict=True):
        if earlier[i] and not earlier[i].isdisjoint(earlier[j]):
            linked[i, j] = linked[j, i] = False
    names, root = rows.grams.to_numpy(), np.arange(len(sets))
    while True:  # the least place among those linked, until none changes
        least = np.minimum(root, np.where(linked, root, len(sets)).min(axis=1))
        least = least[least]
        if (least == root).all():
            break
        root = least
    out = pd.DataFrame({"grams": names, "links": linked.sum(axis=1), "to": names[root]})
    return out[out.links > 0]


def _components(links: DataFrame) -> DataFrame:
    """`node` and `root`, the least node of its component, for links `a`, `b` (large-star and small-star steps)."""

    def towards_least(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        return edges.join(least, "a"), least

    before = None
    while True:
        both = links.union(links.select("b", "a"))
        joined, _ = towards_least(both)
        large = joined.filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        joined, least = towards_least(large)
        small = joined.filter("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = written(small.union(least).distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _few(rows: DataFrame) -> DataFrame:
    """Marked for broadcast if its size, counted now, allows it."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _classes(docs: DataFrame, n: int, threshold: float, recall: float) -> DataFrame:
    """`doc_id`, `text_hash`, `class_key`, `class_id`, `members` of the class, `copies` and `links` of each document."""
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    signed = written(_signatures(keyed, n, choose_banding(threshold, recall)), "signatures")
    # From here on, equal sets count as one, named by its digest.
    sets = signed.groupBy("grams").agg(
        F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("keys").alias("keys")
    )
    entries = sets.select("grams", "size", F.explode("keys").alias("bucket"))
    name = F.xxhash64("grams")
    buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("rows"), F.sum("size").alias("total"), F.bit_xor(name).alias("x"), F.sum(name.cast("decimal(38,0)")).alias("y"))
        .filter("rows > 1")
        # Buckets with the same members need one comparison.
        .groupBy("rows", "total", "x", "y")
        .agg(F.min("bucket").alias("bucket"))
    )
    blocks = F.greatest(F.ceil(F.col("rows") / BLOCK_ROWS), F.ceil(F.col("total") * 8 / BLOCK_BYTES)).cast("int")
    members = written(entries.join(buckets.select("bucket", blocks.alias("blocks")), "bucket").drop("size"), "buckets")
    places = members.groupBy("grams").agg(F.collect_list("bucket").alias("buckets"))  # one for each band at most

    wanted = _few(sets.join(places, "grams", "left_semi").select("doc_id").distinct())

    def add(texts: pa.Array) -> dict[str, pa.Array]:
        found = ngram_sets(texts, n)
        return {"grams": pa.array(map(_name, found), pa.string()), "ngrams": pa.array([s.tobytes() for s in found], pa.binary())}

    same = F.col("doc_id").eqNullSafe(F.col("wanted"))
    texts = docs.select("doc_id", "text").join(wanted.withColumnRenamed("doc_id", "wanted"), same, "left_semi")
    full = map_texts(texts.select("text"), add, "grams string, ngrams binary").dropDuplicates(["grams"])

    block = F.pmod(F.xxhash64("grams", F.lit(1)), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    seated = (
        members.withColumn("block", block)
        .withColumn("other", other)
        .withColumns({"low_block": F.least("block", "other"), "high_block": F.greatest("block", "other")})
        .drop("blocks", "other")
    )
    compared = (
        seated.join(full.join(places, "grams"), "grams")
        .groupBy("bucket", "low_block", "high_block")
        .applyInPandas(lambda rows: _compare(rows, threshold), "grams string, links bigint, to string")
    )
    compared = written(compared, "links")
    links = compared.groupBy("grams").agg(F.sum("links").alias("links"))
    roots = _components(compared.filter("grams <> to").select(F.col("grams").alias("a"), F.col("to").alias("b")))

    sized = signed.groupBy("grams").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    sized = sized.join(links, "grams", "left").join(roots.withColumnRenamed("node", "grams"), "grams", "left")
    sized = sized.withColumn("class_key", F.coalesce("root", "grams"))
    whole = sized.groupBy("class_key").agg(F.min("doc_id").alias("class_id"), F.sum("copies").alias("members"))
    named = sized.join(whole, "class_key").select(
        "grams", "class_key", "class_id", "members", "copies", F.coalesce("links", F.lit(0)).alias("links")
    )
    return signed.select("doc_id", "text_hash", "grams").join(named, "grams")


def near_copy_classes(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """One row for each document: `doc_id`, `class_id`, `copies`, `links` and `class_key`.

    Two texts are linked if their sets of n-grams of words (runs without ASCII
    white space) have a Jaccard similarity of `threshold` or more. `links`
    counts the different sets that a document's own is linked to, `copies` the
    documents with the same set, itself included. `class_id` is the least
    doc_id that links and copies lead to. Where ids are null or repeated,
    classes may share it; `class_key`, a digest of n-grams, always tells them
    apart. Texts of fewer than `n` words have one n-gram; null, empty and blank
    texts are copies of each other.

    Sets meet in buckets of equal MinHash bands, of which there are as many as
    `recall` needs at the threshold; their full sets are then compared. A
    bucket of any size is compared in blocks, and only counts and one link for
    each member leave a comparison, never all pairs.
    """
    return _classes(docs, n, threshold, recall).select("doc_id", "class_id", "copies", "links", "class_key")


def without_near_copies(docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """One document of each class of `near_copy_classes` (the least doc_id), with all columns of `docs`."""
    classes = written(_classes(docs, n, threshold, recall), "classes")
    some = classes.filter("members > 1")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    alone = rows.join(_few(some.select("doc_id", "text_hash").distinct()), same, "left_anti")
    stay = some.filter(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("class_key", "doc_id")
    stay = stay.agg(F.min("text_hash").alias("text_hash")).drop("class_key")
    kept = rows.join(_few(stay), same, "left_semi").dropDuplicates(["id", "hash"])
    return alone.union(kept).select("row.*")
