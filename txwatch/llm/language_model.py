"""Log-probabilities of texts under a word bigram model with deleted interpolation.

Counting needs every word pair of the corpus, and scoring needs the counts of
every pair of a text, so neither pairs nor counts may pass as single rows or
reach one place. Texts are held as blocks of some megabytes. A block asks each
range of the hash space once for its distinct words and pairs; the range sums
up what all blocks hold and answers in the order of the question. Frequent
pairs cost no more than rare ones, as a block names each of them once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.llm.arrow_batches import slices
from txwatch.llm.near_copies import _mixed, word_hashes
from txwatch.storage import new_run_dir, written

# The token after each text's last word, which also stands before its first.
END = np.uint64(0xE2D0_0F7E_87A1_5C3B)
TRAIN, HELD_BACK, UNSEEN = 0, 1, 2
# Text of a block; a single longer text is a block of its own.
BLOCK_BYTES = 3_000_000
# Context frequencies are grouped by powers of two; the last group holds all above.
GROUPS = 24
# Ratios of chances are rounded to an eighth of a power of two for the mixture fit.
STEPS = 8
NEVER = -10_000


def _packed(values: np.ndarray) -> bytes:
    """Non-negative numbers byte by byte, least significant first, without the bytes that are zero in all of them."""
    size = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.view("u1").reshape(-1, values.itemsize)[:, :size]
    return bytes([size]) + np.ascontiguousarray(planes.T).tobytes()


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(data, "u1", offset=1).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], np.dtype(kind).itemsize), "u1")
    values[:, : data[0]] = planes.T
    return values.view(kind).ravel()


def _ascending(keys: np.ndarray) -> bytes:
    return _packed(np.diff(keys, prepend=np.uint64(0)))


class Block(NamedTuple):
    """Tokens of a block: distinct words, distinct pairs, and which of each every token is."""

    words: np.ndarray
    word: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray
    before: np.ndarray


def _block(words: bytes, tokens: bytes) -> Block:
    names, word = np.cumsum(_unpacked(words, "u8")), _unpacked(tokens, "i4")
    before = np.concatenate([[np.searchsorted(names, END)], word[:-1]])
    pairs, pair = np.unique(_mixed(_mixed(names)[before] + names[word]), return_inverse=True)
    return Block(names, word, pairs, pair, before)


def _as_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = 0
    for batch in batches:
        for part in slices(batch, most=BLOCK_BYTES):
            words, starts = word_hashes(pc.ascii_lower(part.column("text").cast(pa.string()).fill_null("")))
            names, word = np.unique(np.insert(words, starts[1:], END), return_inverse=True)
            row = {
                "block": f"{TaskContext.get().partitionId()}-{number}",
                "doc_ids": part.column("doc_id").to_pylist(),
                "roles": part.column("role").to_pylist(),
                "lengths": np.diff(starts) + 1,
                "words": _ascending(names),
                "tokens": _packed(word.astype("i4")),
            }
            number += 1
            yield pa.RecordBatch.from_pylist([row], BLOCKS)


BLOCKS = pa.schema(
    {
        "block": pa.string(),
        "doc_ids": pa.list_(pa.int64()),
        "roles": pa.list_(pa.int32()),
        "lengths": pa.list_(pa.int64()),
        "words": pa.binary(),
        "tokens": pa.binary(),
    }
)


def _questions(rows: Iterable[pd.DataFrame], ranges: int) -> Iterator[pd.DataFrame]:
    """For each block, kind and range of hashes: the keys, and how often training and held-back texts have them."""
    for row in (r for batch in rows for r in batch.itertuples()):
        own = _block(row.words, row.tokens)
        role = np.repeat(row.roles, row.lengths)
        for kind, keys, which in (("word", own.words, own.word), ("pair", own.pairs, own.pair)):
            known = np.bincount(which[role != UNSEEN], minlength=len(keys)).astype("i4")
            back = np.bincount(which[role == HELD_BACK], minlength=len(keys)).astype("i4")
            place = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
            cuts = np.searchsorted(place, np.arange(ranges + 1, dtype="u8"))
            out = [
                (row.block, kind, i, _ascending(keys[a:b]), _packed(known[a:b]), _packed(back[a:b]))
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True))
                if b > a
            ]
            yield pd.DataFrame(out, columns=["block", "kind", "range", "keys", "known", "back"])


def _answers(rows: pd.DataFrame) -> pd.DataFrame:
    """The sums over all blocks, in the order in which each block asked; `names` sums to the distinct training keys."""
    keys = [np.cumsum(_unpacked(k, "u8")) for k in rows["keys"]]
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    out, names = rows[["block", "kind", "range"]].copy(), 0
    for column in ("known", "back"):
        own = np.concatenate([_unpacked(x, "i4") for x in rows[column]])
        sums = np.bincount(which, own, len(distinct)).astype("i8")
        names = names or int(np.count_nonzero(sums))
        out[column] = [_packed(x) for x in np.split(sums[which], cuts)]
    out["names"] = [names] + [0] * (len(rows) - 1)
    return out


class Counts(NamedTuple):
    """Counts of each token of a block, of the token before it and of both together; with the held-back part of each."""

    word: np.ndarray
    before: np.ndarray
    pair: np.ndarray
    back: tuple[np.ndarray, np.ndarray, np.ndarray]


def _counts(row: Any) -> Counts:
    own, found = _block(row.words, row.tokens), {}
    answers = sorted(row.answers, key=lambda a: a["range"])
    for kind in ("word", "pair"):
        for column in ("known", "back"):
            found[kind, column] = np.concatenate([_unpacked(a[column], "i8") for a in answers if a["kind"] == kind])
    known, back = (
        (found["word", c][own.word], found["word", c][own.before], found["pair", c][own.pair]) for c in ("known", "back")
    )
    return Counts(*known, back)


def _chances(word: np.ndarray, before: np.ndarray, pair: np.ndarray, tokens: int) -> tuple[np.ndarray, ...]:
    """Context group, and the chance of each token after the one before it and by itself."""
    group = np.minimum(np.frexp(before.astype("f8"))[1], GROUPS - 1)
    return group, pair / np.maximum(before, 1), word / max(tokens, 1)


def fit_weights(cells: pd.DataFrame, rounds: int = 100) -> np.ndarray:
    """Weights of pair, word and equal chances for each context group, by expectation-maximisation.

    `cells` counts held-back tokens by `group` and by the rounded log ratios
    `pair` and `word` of their chances to the equal chance. Groups without
    held-back tokens take the weights over all groups.
    """

    def fit(own: pd.DataFrame) -> np.ndarray:
        ratio = [np.where(own[c] == NEVER, 0.0, np.exp2(own[c] / STEPS)) for c in ("pair", "word")]
        chances, n = np.stack([*ratio, np.ones(len(own))], axis=1), own.n.to_numpy(float)
        weights = np.full(3, 1 / 3)
        for _ in range(rounds):
            share = chances * weights
            weights = n @ (share / share.sum(axis=1, keepdims=True)) / n.sum()
        return weights

    if cells.empty:
        return np.tile([0.0, 0.5, 0.5], (GROUPS, 1))
    weights = np.tile(fit(cells), (GROUPS, 1))
    weights[0] = [0, 0.5, 0.5]  # unseen contexts have no pairs
    for group, own in cells.groupby("group"):
        weights[int(group)] = fit(own)
    return weights


def text_scores(docs: DataFrame, held_back: float = 0.1) -> DataFrame:
    """Score all documents (`doc_id`, `text`, `train`) by a model of those with `train`.

    Tokens are the words (runs without ASCII white space, A-Z in lower case) and
    one end for each text; a null text has its end only. The chance of a token
    mixes three estimates: its share among the tokens that follow the one before
    it, its share of all tokens, and an equal share for all distinct tokens and
    one unknown. The mixture depends on how often the token before it occurs.

    The weights are learned from `held_back` of the training texts, drawn by
    hash, whose own counts are deleted from the estimates for this; the final
    estimates use all training texts.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens that training texts have),
    `train_tokens`, `base_score` (sum of log10 of add-one word shares) and
    `score` (log10 of the text's chance).
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    back = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1_000)) < int(held_back * 1_000)
    role = F.when(~F.coalesce("train", F.lit(False)), UNSEEN).when(back, HELD_BACK).otherwise(TRAIN)
    blocks = docs.select("doc_id", "text", role.alias("role")).mapInArrow(
        _as_blocks,
        "block string, doc_ids array<bigint>, roles array<int>, lengths array<bigint>, words binary, tokens binary",
    )
    # Stored by block, so that answers come to the blocks and blocks stay where they are.
    path = new_run_dir(spark, "text_blocks")
    name = "text_blocks_" + path.rsplit("/", 1)[-1]
    blocks.write.bucketBy(ranges, "block").option("path", path).saveAsTable(name)
    blocks = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only its name; the files stay, as the path is given

    questions = blocks.select("block", "roles", "lengths", "words", "tokens").mapInPandas(
        lambda rows: _questions(rows, ranges),
        "block string, kind string, range int, keys binary, known binary, back binary",
    )
    answers = questions.groupBy("kind", "range").applyInPandas(
        _answers, "block string, kind string, range int, known binary, back binary, names bigint"
    )
    answers = written(answers, "counts")
    distinct = answers.filter("kind = 'word'").agg(F.sum("names")).first()[0] or 0
    sizes = blocks.select(F.explode(F.arrays_zip("roles", "lengths")).alias("x")).groupBy("x.roles").agg(F.sum("x.lengths"))
    tokens = dict(map(tuple, sizes.collect()))  # a row for each role
    train, back_tokens = tokens.get(TRAIN, 0) + tokens.get(HELD_BACK, 0), tokens.get(HELD_BACK, 0)
    equal = 1 / (distinct + 1)
    answered = answers.groupBy("block").agg(F.collect_list(F.struct("kind", "range", "known", "back")).alias("answers"))
    joined = blocks.join(answered, "block")

    def tally(rows: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for batch in rows for r in batch.itertuples()):
            own, used = _counts(row), np.repeat(row.roles, row.lengths) == HELD_BACK
            rest = [(a - b)[used] for a, b in zip(own[:3], own.back, strict=True)]
            group, *chances = _chances(*rest, train - back_tokens)
            with np.errstate(divide="ignore"):
                logs = [np.log2(c / equal) for c in chances]
            pair, word = (np.where(np.isfinite(x), np.rint(x * STEPS), NEVER).astype(int) for x in logs)
            cells = pd.DataFrame({"group": group, "pair": pair, "word": word})
            yield cells.value_counts().rename("n").reset_index()

    cells = joined.mapInPandas(tally, "group int, pair int, word int, n bigint")
    weights = fit_weights(cells.groupBy("group", "pair", "word").agg(F.sum("n").alias("n")).toPandas())

    def score(rows: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for batch in rows for r in batch.itertuples()):
            own = _counts(row)
            group, *chances = _chances(*own[:3], train)
            mixed = weights[group, 2] * equal
            for i, chance in enumerate(chances):
                mixed += weights[group, i] * chance
            starts = np.cumsum(row.lengths) - row.lengths
            yield pd.DataFrame(
                {
                    "doc_id": pd.array(list(row.doc_ids), "Int64"),
                    "n_tokens": row.lengths,
                    "n_known": np.add.reduceat((own.word > 0).astype(int), starts),
                    "train_tokens": train,
                    "base_score": np.add.reduceat(np.log10((own.word + 1) / (train + distinct + 1)), starts),
                    "score": np.add.reduceat(np.log10(mixed), starts),
                }
            )

    return joined.mapInPandas(
        score, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )
