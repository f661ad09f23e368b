"""Near copies among texts, found along chosen paths of minwise tokens.

A text stands for the set of its word shingles. Trees send sets from node to
child: a node selects one or two of the sets' minwise tokens, and sets that
agree on a selected token go to the same child. As many tokens are selected on
average as keep two similar sets together in one child of each node. Nodes of
few sets are leaves and compared exhaustively; others branch again. What is
still large after the last level is a crowd of alike texts, which is compared as
a whole as well, in blocks: see `_across_blocks`. Links are always confirmed on
full sets.

Every text gets a component: a text, its links, their links and so on.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwatch.llm import near_copies
from txwatch.llm.arrow_batches import map_texts
from txwatch.storage import written

# Minwise tokens kept for each set, of which nodes select.
TOKENS = 64
# All nodes branch this often; those with more than LEAF_SETS sets go on to the last level.
LEAST_LEVELS, LAST_LEVEL = 4, 6
LEAF_SETS = 200
# Sets compared at once, by number and by bytes of their shingles.
BLOCK_SETS, BLOCK_BYTES = 1_000, 8_000_000
# So many sets at most, those with the most copies, are sent to every task.
FREQUENT_SETS = 5_000
# So many document ids at most are sent to every task; more are joined by shuffle.
BROADCAST_IDS = 1_000_000


def number_of_trees(percent: int, recall: float, levels: int = LAST_LEVEL) -> int:
    """Trees that bring two sets with a similarity of `percent` into one leaf with a chance of `recall` at least."""
    alike, together = percent / 100, 1.0
    for _ in range(levels):
        together = 1 - (1 - alike * together) * (1 - (1 / alike - 1) * alike * together)
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def _minwise(grams: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    least = np.full(len(seeds), np.iinfo("uint64").max)
    for k in range(0, len(grams), 2_048):
        mixed = grams[k : k + 2_048] ^ (grams[k : k + 2_048] >> np.uint64(29))
        np.minimum(least, (mixed[:, None] * seeds).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype("uint32").view("int32")


def _name(grams: np.ndarray) -> str:
    return hashlib.blake2b(grams.tobytes(), digest_size=16).hexdigest()


def _sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    return near_copies.ngram_sets(pc.ascii_lower(texts), n)


def named_sets(docs: DataFrame, n: int) -> DataFrame:
    """Replace `text` by the `name` (a digest), `size` and minwise `tokens` of its set of `n`-word shingles.

    Letters A-Z count as lower case. A text of fewer words has one shingle of all
    of them; texts without words have none, and no tokens.
    """
    seeds = np.random.default_rng(12).integers(0, 2**63, TOKENS, "uint64") * np.uint64(2) + np.uint64(1)

    def add(texts: pa.Array) -> dict[str, pa.Array]:
        sets = _sets(texts, n)
        tokens = [_minwise(s, seeds) if len(s) else None for s in sets]
        return {
            "name": pa.array(map(_name, sets), pa.string()),
            "size": pa.array(map(len, sets), pa.int64()),
            "tokens": pa.array(tokens, pa.list_(pa.int32())),
        }

    return map_texts(docs, add, "name string, size bigint, tokens array<int>")


def full_sets(docs: DataFrame, ids: DataFrame, n: int) -> DataFrame:
    """`name` and `shingles` (64-bit hashes) of the sets of those documents whose id is in `ids`, each set once."""

    def add(texts: pa.Array) -> dict[str, pa.Array]:
        sets = _sets(texts, n)
        return {"name": pa.array(map(_name, sets), pa.string()), "shingles": pa.array([s.tobytes() for s in sets], pa.binary())}

    wanted = written(ids.select(F.col("doc_id").alias("wanted")).distinct(), "wanted")
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi").select("text")
    return map_texts(texts, add, "name string, shingles binary").dropDuplicates(["name"])


def _branched(entries: DataFrame, percent: int) -> DataFrame:
    """Move each set of `entries` from its `node` to the node's children."""

    def child(turn: int) -> Column:
        token = F.get("tokens", F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(TOKENS)).cast("int"))
        return F.xxhash64("node", F.lit(turn), token)

    two = F.pmod(F.xxhash64("node"), F.lit(10_000)) < 10_000 * (100 / percent - 1)
    children = F.when(two, F.array(child(1), child(2))).otherwise(F.array(child(1)))
    return entries.withColumn("node", F.explode(children))


def _leaves(sets: DataFrame, percent: int, recall: float) -> DataFrame:
    """`node`, `name` and `size` of sets that meet in the leaves of all trees; leaves with the same sets count once."""
    entries = sets.withColumn("node", F.explode(F.array(*(F.lit(t).cast("long") for t in range(number_of_trees(percent, recall))))))
    leaves = None
    for level in range(1, LAST_LEVEL + 1):
        entries = _branched(entries, percent)
        if level < LEAST_LEVELS:
            continue
        entries = written(entries.select("node", "name", "size"), "tree_level")
        key = F.xxhash64("name")
        nodes = entries.groupBy("node").agg(
            F.count("*").alias("sets"), F.sum("size").alias("total"), F.bit_xor(key).alias("x"), F.sum(key.cast("decimal(38,0)")).alias("y")
        )
        nodes = nodes.filter("sets > 1").groupBy("sets", "total", "x", "y").agg(F.min("node").alias("node"))
        nodes = written(nodes.select("node", "sets", "total"), "nodes")
        done = nodes if level == LAST_LEVEL else nodes.filter(F.col("sets") <= LEAF_SETS)
        found = entries.join(done, "node")
        leaves = found if leaves is None else leaves.union(found)
        large = nodes.filter(F.col("sets") > LEAF_SETS)
        if level == LAST_LEVEL or large.isEmpty():
            return leaves
        entries = entries.join(large.select("node"), "node", "left_semi").join(sets.select("name", "tokens"), "name")


def spanning_links(sets: list[np.ndarray], percent: int, joined: np.ndarray | None = None) -> np.ndarray:
    """For each set, the place of the first one of its component; the sets in `joined` are known to share one.

    A component grows from its first set: each member is compared with those not yet in any.
    """
    sizes = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    ids = np.split(ids, np.cumsum(sizes)[:-1])
    held = np.zeros(max((int(x.max()) for x in ids), default=0) + 1, bool)
    root = np.arange(len(sets))
    left = np.ones(len(sets), bool)

    def grow(members: list[int]) -> None:
        first = min(members)
        root[members], left[members] = first, False
        rest = None
        while members:
            if rest is None:
                rest = np.flatnonzero(left)
                if not len(rest):
                    return
                others = np.concatenate([ids[k] for k in rest])
                starts = np.concatenate([[0], np.cumsum(sizes[rest])[:-1]])
            own = members.pop()
            held[ids[own]] = True
            common = np.add.reduceat(held[others], starts, dtype="int64")
            held[ids[own]] = False
            near = rest[100 * common >= percent * (sizes[own] + sizes[rest] - common)]
            if len(near):
                root[near], left[near], rest = first, False, None
                members += near.tolist()

    if joined is not None and joined.any():
        grow(np.flatnonzero(joined).tolist())
    while left.any():
        grow([int(left.argmax())])
    return root


def _compared(groups: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """Links `a`, `b` that span the components within each group of sets.

    `groups` has the columns `node`, `block`, `other`, `name` and `joined`; a group has at most two blocks.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                group = batch.column(0)[row].values
                names, joined = group.field("name").to_pylist(), group.field("joined").to_numpy(zero_copy_only=False)
                sets = [np.frombuffer(x.as_buffer(), "uint64") for x in group.field("shingles")]
                root = spanning_links(sets, percent, joined.astype(bool))
                to = [(names[i], names[r]) for i, r in enumerate(root) if i != r]
                if to:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in zip(*to, strict=True)], ["a", "b"])

    members = F.collect_list(F.struct("name", "joined", "shingles"))
    packed = groups.join(shingles, "name").groupBy("node", "block", "other").agg(members.alias("sets")).select("sets")
    return packed.mapInArrow(run, "a string, b string")


def _across_blocks(split: DataFrame, roots: DataFrame) -> DataFrame:
    """Groups that bring together sets of one leaf from different blocks and components.

    Sets of the leaf's main component need no comparison with each other. The
    others, few as a rule, are dealt into blocks of their own, and each of these
    meets every block of the leaf.
    """
    rooted = split.join(roots.withColumnRenamed("node", "name"), "name", "left").withColumn("root", F.coalesce("root", "name"))
    main = rooted.groupBy("node", "root").agg(F.count("*").alias("own")).groupBy("node")
    main = main.agg(F.max_by("root", F.struct("own", "root")).alias("main"), F.sum("own").alias("all"), F.max("own").alias("own"))
    main = main.filter("own < all").select("node", "main", (F.col("all") - F.col("own")).alias("apart"))
    rooted = rooted.join(main, "node").withColumn("joined", F.col("root") == F.col("main"))
    parts = F.least("blocks", F.ceil(F.col("apart") / F.lit(BLOCK_SETS) * 2)).cast("int")
    every = rooted.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    seat = F.pmod(F.xxhash64("name", F.lit(2)), parts).cast("int")
    apart = rooted.filter("not joined").withColumn("other", seat).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return every.unionByName(apart).select("node", "block", "other", "name", "joined").distinct()


def _linked(docs: DataFrame, signed: DataFrame, n: int, percent: int, recall: float) -> DataFrame:
    """`node` (the name of a set) and `root` of all sets with links."""
    one = F.min(F.struct("doc_id", "size", "tokens")).alias("one")
    sets = written(signed.filter("size > 0").groupBy("name").agg(one).select("name", "one.*"), "sets")
    blocks = F.greatest(F.ceil(F.col("sets") / BLOCK_SETS), F.ceil(F.col("total") * 8 / BLOCK_BYTES)).cast("int")
    leaves = _leaves(sets, percent, recall).withColumn("blocks", blocks)
    leaves = leaves.withColumn("block", F.pmod(F.xxhash64("name", F.lit(1)), F.col("blocks")).cast("int"))
    leaves = written(leaves.select("node", "name", "blocks", "block"), "leaves")
    shingles = full_sets(docs, sets.join(leaves, "name", "left_semi"), n)
    within = leaves.select("node", "block", F.lit(0).alias("other"), "name", F.lit(False).alias("joined"))
    links = written(_compared(within, shingles, percent), "links")
    roots = near_copies._components(links)
    split = leaves.filter("blocks > 1")
    if split.isEmpty():
        return roots
    more = written(_compared(_across_blocks(split, roots), shingles, percent), "links")
    return roots if more.isEmpty() else near_copies._components(links.union(more))


def _with_component(signed: DataFrame, named: DataFrame) -> DataFrame:
    """Join each document to its set's row; the sets with the most copies are broadcast, so no task gets all copies of one."""
    often = max(200, math.ceil(signed.count() / FREQUENT_SETS))
    frequent = F.broadcast(named.filter(F.col("copies") >= often))
    others = signed.join(frequent.select("name"), "name", "left_anti").join(named, "name")
    return signed.join(frequent, "name").unionByName(others)


def near_copy_components(docs: DataFrame, n: int = 3, percent: int = 85, recall: float = 0.999) -> DataFrame:
    """One row for each document of `doc_id` and `text`: `doc_id`, `n_shingles`, `component_id` and `kept`.

    Texts are linked if their sets of `n`-word shingles have a Jaccard
    similarity of `percent` in a hundred or more; two such texts are found with a
    chance of `recall` at least, and far likelier through their links to others.
    `component_id` is the least doc_id that links lead to, and `kept` marks the
    document that has it. Equal sets are always linked. Texts without words
    (null, empty or blank) are linked with nothing. Documents with a null id are
    kept only if no document of their component has an id. Repeated rows stay.
    Other columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    signed = written(named_sets(docs, n), "named_sets")
    roots = written(_linked(docs, signed, n, percent, recall).withColumnRenamed("node", "name"), "roots")
    sets = signed.filter("size > 0").groupBy("name").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies"))
    sets = written(sets.join(roots, "name", "left").withColumn("root", F.coalesce("root", "name")), "rooted_sets")
    whole = sets.groupBy("root").agg(F.min("least").alias("component_id"))
    named = sets.join(whole, "root").select("name", "copies", "component_id")
    linked = _with_component(signed.filter("size > 0").select("doc_id", "name", "size"), named)
    alone = signed.filter("size = 0").select("doc_id", "size", F.col("doc_id").alias("component_id"))
    both = linked.select("doc_id", "size", "component_id").union(alone)
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return both.select("doc_id", F.col("size").alias("n_shingles"), "component_id", kept.alias("kept"))
