"""Text quality as a ranking learned from pairs of a good and a bad document (Bradley-Terry)."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.llm.arrow_batches import map_texts
from txwatch.storage import written

# Groups of characters whose share of a text is a feature.
GROUPS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"-()?",
    "!",
    "|",
    "#$%&*+/<=>@[\\]^_`{}~",
    "\n",
)
FEATURES = 2 * (len(GROUPS) + 5) + 1


def features(text: str) -> np.ndarray:
    """Shares of character groups, of repeated words and lines and of loud words; each also as a log; the length."""
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, "uint8"), minlength=256)
    size = max(len(data), 1)
    words, lines = text.split(), text.split("\n")
    n = max(len(words), 1)
    shares = [counts[list(g.encode())].sum() / size for g in GROUPS]
    shares += [
        counts[128:].sum() / size,
        1 - len(set(words)) / n,
        1 - len(set(lines)) / len(lines),
        sum(map(str.isupper, words)) / n,
        n / size,
    ]
    values = np.array(shares)
    return np.concatenate([values, np.log(values + 0.003), [np.log(size)]])


class QualityModel(NamedTuple):
    """Weights of the features, and the score at which a text counts as good."""

    weights: np.ndarray
    threshold: float


def fit(values: np.ndarray, good: np.ndarray, pairs: int = 50_000, seed: int = 11) -> QualityModel:
    """Weights under which good documents outrank bad ones, by logistic loss on feature differences.

    Good and bad documents are paired at random, each one about as often as the
    others of its kind and at least once. Newton's method with a small penalty fits the weights. The threshold is the quantile of the
    scores that equals the share of bad documents. With labels of one kind only
    all weights are 0 and that kind is predicted for every text.
    """
    if good.all() or not good.any():
        return QualityModel(np.zeros(FEATURES), 0.0 if len(good) == 0 or good.all() else np.inf)
    spread = values.std(axis=0) + 1e-9
    draw, pairs = np.random.default_rng(seed), max(pairs, len(good))
    ahead, behind = (draw.permutation(np.resize(draw.permutation(np.flatnonzero(kind)), pairs)) for kind in (good, ~good))
    apart = (values[ahead] - values[behind]) / spread
    weights = np.zeros(FEATURES)
    for _ in range(20):
        miss = 1 / (1 + np.exp(np.clip(apart @ weights, -30, 30)))
        slope = apart.T @ miss / pairs - 1e-3 * weights
        bend = (apart * (miss * (1 - miss))[:, None]).T @ apart / pairs + 1e-3 * np.eye(FEATURES)
        weights += np.linalg.solve(bend, slope)
    weights /= spread
    return QualityModel(weights, float(np.quantile(values @ weights, 1 - good.mean())))


def learn(docs: DataFrame, labels: DataFrame, block_labels: int = 20_000) -> QualityModel:
    """Fit on all documents (`doc_id`, `text`) with a label (`doc_id`, `quality` 0 or 1).

    A hash of the id deals the documents to blocks of about `block_labels`, whose
    weights are fitted in parallel. The model takes their mean, in which a block counts
    by its documents of the rarer kind, and the threshold that suits all documents.
    Labels that are null or have no document are left out.
    """
    known = labels.filter("quality is not null and doc_id is not null").select("doc_id", "quality").distinct()
    table = written(with_features(docs.select("doc_id", "text")).join(known, "doc_id"), "quality_features")
    total, good = table.agg(F.count("*"), F.count_if(F.col("quality") == 1)).first()
    if good in (0, total):
        return fit(np.zeros((total and 1, FEATURES)), np.full(total and 1, good > 0))

    def fit_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("doc_id", "ascending"), ("quality", "ascending")])
        kinds = block["quality"].to_numpy() == 1
        weights = fit(np.array(block["features"].to_pylist(), float), kinds).weights
        return pa.table({"rarer": [min(kinds.sum(), (~kinds).sum())], "weights": pa.array([weights], pa.list_(pa.float64()))})

    block = F.pmod(F.xxhash64("doc_id"), F.lit(-(-total // block_labels))).alias("block")
    blocks = table.groupBy(block).applyInArrow(fit_block, "rarer long, weights array<double>").orderBy("rarer", "weights").toArrow()
    shares = blocks["rarer"].to_numpy()
    if not shares.any():  # no block holds both kinds
        return learn(docs, labels, 2 * block_labels)
    weights = np.average(np.array(blocks["weights"].to_pylist()), axis=0, weights=shares)
    products = F.zip_with("features", F.lit(weights.tolist()), lambda value, weight: value * weight)
    rank = F.aggregate(products, F.lit(0.0), lambda sum_, value: sum_ + value)
    return QualityModel(weights, table.agg(F.percentile_approx(rank, 1 - good / total, 100_000)).first()[0])


def with_features(docs: DataFrame) -> DataFrame:
    """Replace `text` by its `features`; a null text has those of an empty one."""

    def add(texts: pa.Array) -> dict[str, pa.Array]:
        return {"features": pa.array([features(t) for t in texts.to_pylist()], pa.list_(pa.float64()))}

    return map_texts(docs, add, "features array<double>")


def with_quality(docs: DataFrame, model: QualityModel, good_from: float = 0.3, keep_text: bool = False) -> DataFrame:
    """Add `score` (0 to 1) to documents with `text`; scores from `good_from` on are those above the threshold."""
    offset = np.log(good_from / (1 - good_from)) - model.threshold

    def add(texts: pa.Array) -> dict[str, pa.Array]:
        ranks = np.array([features(t) for t in texts.to_pylist()]).reshape(-1, FEATURES) @ model.weights
        return {"score": pa.array(1 / (1 + np.exp(-np.clip(ranks + offset, -500, 500))))}

    return map_texts(docs, add, "score double", keep_text)
