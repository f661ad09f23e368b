"""Hard negatives: vectors with another label that score nearly as high with an anchor as its positives.

Vectors are compared by a vertical scan. Tasks hold blocks of vectors as columns,
one for each dimension, and read them for each anchor in the order of its
largest components. What the dimensions not read yet can still add lies between
two bounds, known from each column's least and greatest value. Vectors that
can't reach the wanted scores any more leave the scan, until the scores of the
rest are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txwatch.storage import written

# A component x counts as floor(SCALE * x), so that scores are whole numbers and don't depend on an order of addition.
SCALE = 256
# Vectors of a block at most, and at least if that gives every one of some tasks a block.
MOST_ROWS, LEAST_ROWS, TASKS = 2**19, 2_048, 48
# Dimensions read before bounds are checked again.
STEP = 8

Bounds = Callable[[np.ndarray, int, int], np.ndarray]


class Columns:
    """One block of vectors by dimension, sorted by label."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels = ids, labels
        self.columns = np.ascontiguousarray(vectors.T)
        self.low, self.high = (f(axis=1).astype("int64") for f in (self.columns.min, self.columns.max))

    def scan(self, anchor: np.ndarray, rows: np.ndarray, possible: Bounds) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of those `rows` that stay `possible`.

        `possible` is given the scores so far and the least and most that the other dimensions can add.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort(np.stack([anchor * self.low, anchor * self.high]), axis=0)[:, order]
        left = ends[:, ::-1].cumsum(axis=1)[:, ::-1]
        score = np.zeros(len(rows), "int64")
        for start in range(0, len(order), STEP):
            if start:
                stay = possible(score, int(left[0, start]), int(left[1, start]))
                rows, score = rows[stay], score[stay]
            if not len(rows):
                break
            for d in order[start : start + STEP]:
                score += self.columns[d][rows] * anchor[d]
        return rows, score

    def best(self, rows: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
        """Which of the rows come first: highest score, then least id."""
        return np.lexsort((self.ids[rows], -score))[:most]

    def with_label(self, label: int) -> tuple[int, int]:
        return int(np.searchsorted(self.labels, label)), int(np.searchsorted(self.labels, label, "right"))


def _greatest(values: np.ndarray, k: int) -> int | None:
    return int(np.partition(values, -k)[-k]) if len(values) >= k else None


def find_positives(block: Columns, vec_id: int, label: int, anchor: np.ndarray, most: int) -> Iterator[tuple]:
    """The block's best vectors with the anchor's own label."""
    rows = np.arange(*block.with_label(label))

    def possible(score: np.ndarray, least: int, greatest: int) -> np.ndarray:
        reached = _greatest(score, most)
        return slice(None) if reached is None else score + greatest >= reached + least

    rows, score = block.scan(anchor, rows[block.ids[rows] != vec_id], possible)
    for i in block.best(rows, score, most):
        yield vec_id, int(block.ids[rows[i]]), int(score[i])


def find_negatives(
    block: Columns, vec_id: int, label: int, anchor: np.ndarray, positives: list[dict], share: int, most: int
) -> Iterator[tuple]:
    """The block's best vectors with another label that score `share` to 100 hundredths of each positive."""
    start, end = block.with_label(label)
    rows = np.concatenate([np.arange(start), np.arange(end, len(block.ids))])
    windows = [(-(-share * p["score"] // 100), p["score"]) for p in positives]

    def possible(score: np.ndarray, least: int, greatest: int) -> np.ndarray:
        stay = np.zeros(len(score), bool)
        for low, high in set(windows):
            # So many vectors are sure to stay below the top, that lower ones can't be among the best.
            reached = _greatest(score[score + greatest <= high], most)
            floor = low if reached is None else max(low, reached + least)
            stay |= (score + greatest >= floor) & (score + least <= high)
        return stay

    rows, score = block.scan(anchor, rows, possible)
    for positive, (low, high) in zip(positives, windows, strict=True):
        inside = np.flatnonzero((score >= low) & (score <= high))
        for i in inside[block.best(rows[inside], score[inside], most)]:
            yield vec_id, positive["id"], positive["score"], int(block.ids[rows[i]]), int(score[i])


def _scanned(vectors: DataFrame, anchors: DataFrame, blocks: int, find: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """What `find` yields for every anchor in every block.

    Each task gets a block's vectors first and then the anchors, one Arrow batch at a time.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, block = [], None, None
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy() for c in ("vec_id", "label"))
            vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            own = batch.column("block").to_numpy()
            for number in np.unique(own):
                if number != block:
                    parts, held, block = [], None, number
                mine = (own == number) & ~asks
                if mine.any():
                    small = np.abs(vectors[mine]).max(initial=0) < 2**15
                    parts.append((ids[mine], labels[mine], vectors[mine].astype("int16" if small else "int32")))
                asking = np.flatnonzero((own == number) & asks)
                if not len(asking) or not (parts or held):
                    continue
                if held is None:
                    held, parts = Columns(*map(np.concatenate, zip(*parts, strict=True))), []
                more = [batch.column("positives")[int(i)].as_py() for i in asking]
                found = [
                    row
                    for i, known in zip(asking, more, strict=True)
                    for row in find(held, int(ids[i]), int(labels[i]), vectors[i].astype("int64"), *([known] if known else []))
                ]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names)

    no_positives = F.lit(None).cast("array<struct<id: bigint, score: bigint>>")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    rows = vectors.select(block.alias("block"), F.lit(False).alias("asks"), "label", "vec_id", "vector", no_positives.alias("positives"))
    known = "positives" if "positives" in anchors.columns else no_positives.alias("positives")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    asked = anchors.select(every, F.lit(True).alias("asks"), "label", "vec_id", "vector", known)
    dealt = rows.union(asked).repartitionById(blocks, "block").sortWithinPartitions("block", "asks", "label", "vec_id")
    return dealt.mapInArrow(run, schema)


def _first(rows: DataFrame, keys: list[str], score: str, other: str, most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: int = 80) -> DataFrame:
    """For each anchor and each of its positives, the vectors with another label that score just below.

    `vectors` has `vec_id`, `embedding` and `label`; `is_anchor` is a condition on
    `vec_id`. A score is the inner product with the anchor, in whole numbers (see
    SCALE; scaled components must fit 32 bits). Higher scores come first, ties by
    `vec_id`. Positives are the first `positives` others with the anchor's label.
    Negatives have another label and `share` to 100 hundredths of the positive's
    score. Returns `anchor_id`, `positive_id`, `rank`, `negative_id`,
    `positive_score` and `negative_score`.

    Rows with a null id or label, or with a null or infinite component or none at
    all, take no part. Rows that share an id count as one: the greatest by label,
    then vector. Short vectors go on with zeros. Other columns are ignored; an
    empty table gives an empty result.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    taken = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & ~odd)
    taken = taken.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("own"))
    taken = written(taken.groupBy("vec_id").agg(F.max("own").alias("own")).select("vec_id", "own.*"), "vectors")
    rows, width = taken.agg(F.count("*"), F.max(F.size("vector"))).first()
    even = F.slice(F.concat("vector", F.array_repeat(F.lit(0), F.lit(width or 0) - F.size("vector"))), 1, width or 1)
    taken = taken.withColumn("vector", even)
    blocks = max(-(-rows // MOST_ROWS), min(TASKS, -(-rows // LEAST_ROWS)), 1)
    anchors = taken.filter(is_anchor)

    def best(*asked: object) -> Iterator[tuple]:
        return find_positives(*asked, most=positives)

    def below(*asked: object) -> Iterator[tuple]:
        return find_negatives(*asked, share=share, most=negatives) if len(asked) == 5 else iter(())

    found = _scanned(taken, anchors, blocks, best, "vec_id bigint, id bigint, score bigint")
    found = _first(found, ["vec_id"], "score", "id", positives)
    found = found.groupBy("vec_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    mined = _scanned(taken, written(anchors.join(found, "vec_id"), "positives"), blocks, below, schema)
    ranked = _first(mined, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
