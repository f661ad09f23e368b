"""Language of a text, from piece probabilities summed over all segmentations of its words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txwatch.llm.arrow_batches import built, map_texts
from txwatch.llm.piece_codec import SPACE, model_path
from txwatch.storage import written

UNDETERMINED = "und"
# Longer words are read in stretches of this many characters; pieces may cross from one into the next.
STRETCH = 40
# Numbers held at once while long words are read.
CELLS = 4_000_000
# Chance of a character without a piece, next to pieces whose chances sum to 1.
UNKNOWN = 1e-7
# Sums are rescaled after so many characters, as a few dozen rare ones have a chance below the least double.
RESCALED = 4


def lower_pieces(model_file: str | None = None) -> tuple[str, ...]:
    """The distinct lower-case pieces of a public SentencePiece vocabulary."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file or model_path())
    plain = (
        model.id_to_piece(i)
        for i in range(model.vocab_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    return tuple(sorted({p.lower() for p in plain if p.strip(SPACE)}))


class Pieces:
    """Finds all pieces at all places of many words at once."""

    def __init__(self, pieces: tuple[str, ...]):
        self.longest = max(map(len, pieces))
        keys = np.zeros(len(pieces), "uint64")
        points = self._points(list(pieces), self.longest)
        for i in range(self.longest):
            keys = np.where(points[:, i] > 0, self._extend(keys, points[:, i]), keys)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.seen = np.zeros(2**22, bool)
        self.seen[keys >> np.uint64(42)] = True

    @staticmethod
    def _points(words: list[str], width: int) -> np.ndarray:
        """Code points of words of at most `width` characters; 0 after their end."""
        return np.array(words, f"U{width}").view("uint32").reshape(len(words), width).astype("uint64")

    @staticmethod
    def _extend(key: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Hash of a string extended by one character."""
        key = (key ^ point) * np.uint64(0x9E3779B97F4A7C15)
        return key ^ (key >> np.uint64(29))

    def arcs(self, words: list[str]) -> tuple[int, list[tuple[int, int, np.ndarray, np.ndarray]], np.ndarray]:
        """Width, arcs (start, end, words, pieces) by start, and the length of each word.

        A character that no piece of length one covers has an arc with piece -1.
        Arcs begin in the first `STRETCH` characters.
        """
        width = max(map(len, words))
        points = self._points(words, width)
        arcs = []
        for start in range(min(width, STRETCH)):
            rows = np.flatnonzero(points[:, start])
            key = np.zeros(len(rows), "uint64")
            for end in range(start + 1, min(width, start + self.longest) + 1):
                here = points[rows, end - 1]
                if not here.all():
                    rows, key, here = (x[here > 0] for x in (rows, key, here))
                key = self._extend(key, here)
                near = np.flatnonzero(self.seen[key >> np.uint64(42)])
                place = np.minimum(np.searchsorted(self.keys, key[near]), len(self.keys) - 1)
                hit = self.keys[place] == key[near]
                found = near[hit]
                if end == start + 1:
                    piece = np.full(len(rows), -1)
                    piece[found] = self.order[place[hit]]
                    arcs.append((start, end, rows, piece))
                elif len(found):
                    arcs.append((start, end, rows[found], self.order[place[hit]]))
        return width, arcs, np.count_nonzero(points, axis=1)


def _forward(found: tuple, chances: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Summed chance of all segmentations up to each place, for each word and language, and the scales by place.

    `begin` holds the sums at the first places that come from before the word.
    The sums from a place on are divided by its scale, and by those of the places before it.
    """
    width, arcs, lengths = found
    sums = np.zeros((width + len(begin) + 1, len(lengths), chances.shape[1]))
    sums[: len(begin)] = begin
    scales = {}
    for start, end, rows, piece in arcs:
        if start and start % RESCALED == 0 and start not in scales:
            scales[start] = np.where(sums[start] > 0, sums[start], 1)  # 0 after a word's end
            sums[start:] /= scales[start]
        sums[end, rows] += sums[start, rows] * chances[piece]
    return sums, scales


def _crossings(stretches: list[str], pieces: tuple[str, ...], chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance to get through each stretch, from each place where it may be entered to each place where it may be left.

    Places count from the stretch's begin and from its end, as the piece that
    crosses into it, or out of it, may end some characters later. Returns an
    array (stretch, left, entered, language), and the log of its scale.
    """
    own, languages = built(Pieces, pieces), chances.shape[1]
    places = own.longest
    begin = np.zeros((places, 1, places, languages))
    begin[range(places), 0, range(places)] = 1
    found = own.arcs(stretches)
    sums, scales = _forward(found, np.tile(chances, places), begin.reshape(places, 1, -1))
    ends = np.minimum(found[2], STRETCH)
    left = sums[ends[:, None] + np.arange(places), np.arange(len(ends))[:, None]]
    logs = sum(map(np.log, scales.values())).reshape(-1, 1, places, languages)
    top = logs.max(axis=2, keepdims=True)
    return left.reshape(-1, places, places, languages) * np.exp(logs - top), top[:, 0, 0]


class Stretches(NamedTuple):
    """Long words in stretches: each one's word and text, and how it is entered and left.

    Both are arrays (place, stretch, language): the share of each place where a
    stretch is entered, and the chance, up to a factor, of all that follows
    from each place where it is left.
    """

    word: np.ndarray
    text: list[str]
    entered: np.ndarray
    left: np.ndarray


def _long_words(
    words: list[str], pieces: tuple[str, ...], chances: np.ndarray, both_ways: bool = False
) -> tuple[np.ndarray, Stretches]:
    """Log chance of each word in each language, and the words' stretches (`left` is filled if `both_ways`)."""
    places, languages = built(Pieces, pieces).longest, chances.shape[1]
    word, text = [], []
    for i, w in enumerate(words):
        starts = range(0, len(w), STRETCH)
        word += [i] * len(starts)
        text += [w[k : k + STRETCH + (places - 1 if k + STRETCH < len(w) else 0)] for k in starts]
    most = max(1, CELLS // (places * languages * (STRETCH + 2 * places)))
    entered, left = np.zeros((2, places, len(text), languages))
    totals, outside = np.zeros((len(words), languages)), np.zeros((places, languages))
    outside[0] = 1
    state, before = outside, -1
    for low in range(0, len(text), most):
        through, logs = _crossings(text[low : low + most], pieces, chances)
        for i, cross in enumerate(through, low):
            if word[i] != before:
                state, before = outside, word[i]
            entered[:, i] = state
            state = (cross * state).sum(axis=1)
            size = state.sum(axis=0)
            state = state / size
            totals[before] += logs[i - low] + np.log(size)
    before = -1
    for low in reversed(range(0, len(text), most)) if both_ways else ():
        through, _ = _crossings(text[low : low + most], pieces, chances)
        for i in reversed(range(low, low + len(through))):
            if word[i] != before:
                state, before = outside, word[i]
            left[:, i] = state
            state = (through[i - low] * state[:, None]).sum(axis=0)
            state = state / state.max(axis=0)
    return totals, Stretches(np.array(word, int), text, entered, left)


def _by_length(words: list[str]) -> tuple[list[tuple[int, str]], list[tuple[int, str]]]:
    """All words with their places, those of one stretch by length, and longer ones."""
    marked = sorted(((i, SPACE + w) for i, w in enumerate(words)), key=lambda x: len(x[1]))
    short = sum(len(w) <= STRETCH for _, w in marked)
    return marked[:short], marked[short:]


def word_scores(words: list[str], pieces: tuple[str, ...], chances: np.ndarray) -> np.ndarray:
    """Log chance of each word in each language: the forward sum over all its segmentations.

    `chances` has a row for each piece and a last one for characters without a piece.
    """
    total = np.zeros((len(words), chances.shape[1]))
    short, long = _by_length(words)
    for k in range(0, len(short), 20_000):
        some = short[k : k + 20_000]
        found = built(Pieces, pieces).arcs([w for _, w in some])
        sums, scales = _forward(found, chances, np.ones((1, 1, 1)))
        total[[i for i, _ in some]] = sum(map(np.log, scales.values()), np.log(sums[found[2], np.arange(len(some))]))
    if long:
        total[[i for i, _ in long]] = _long_words([w for _, w in long], pieces, chances)[0]
    return total


def _add_uses(
    uses: np.ndarray, words: list[str], share: np.ndarray, pieces: tuple[str, ...], chances: np.ndarray,
    entered: np.ndarray, left: np.ndarray,
) -> None:
    """Add the expected uses of each piece in words, or in stretches of one, by forward and backward sums."""
    found = built(Pieces, pieces).arcs(words)
    _, arcs, lengths = found
    (ahead, scales), n = _forward(found, chances, entered), np.arange(len(lengths))
    ends = np.minimum(lengths, STRETCH) + np.arange(len(left))[:, None]
    back = np.zeros_like(ahead)
    back[ends, n] = left / (ahead[ends, n] * left).sum(axis=0)
    reach = max(end - start for start, end, _, _ in arcs)
    for start, end, rows, piece in reversed(arcs):
        arc = chances[piece] * back[end, rows]
        back[start, rows] += arc
        np.add.at(uses, piece, share[rows] * ahead[start, rows] * arc)
        if end == start + 1 and start in scales:  # the last arc from here; those before it cross the scale
            back[start : start + reach] /= scales[start]


def _piece_counts(words: list[str], counts: np.ndarray, pieces: tuple[str, ...], chances: np.ndarray) -> np.ndarray:
    """Expected uses of each piece in each language."""
    uses, whole = np.zeros_like(chances), np.ones((1, 1, 1))
    short, long = _by_length(words)
    for k in range(0, len(short), 20_000):
        some = short[k : k + 20_000]
        _add_uses(uses, [w for _, w in some], counts[[i for i, _ in some]], pieces, chances, whole, whole)
    if long:
        _, parts = _long_words([w for _, w in long], pieces, chances, both_ways=True)
        share = counts[[i for i, _ in long]][parts.word]
        for k in range(0, len(share), 20_000):
            some = slice(k, k + 20_000)
            _add_uses(uses, parts.text[some], share[some], pieces, chances, parts.entered[:, some], parts.left[:, some])
    return uses


class LanguageModel(NamedTuple):
    """Piece chances by language; the last row is for characters without a piece."""

    pieces: tuple[str, ...]
    languages: tuple[str, ...]
    chances: np.ndarray


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """For each text its first word's place; the distinct lower-case words; which of them each word is."""
    split = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    coded = pc.dictionary_encode(pc.list_flatten(split))
    return split.offsets.to_numpy(), coded.dictionary, coded.indices.to_numpy()


def learn(
    docs: DataFrame, model_file: str | None = None, most_documents: int = 1_000, rounds: int = 3
) -> LanguageModel:
    """Fit piece chances on documents with `doc_id`, `text` and `lang`, by expectation-maximisation.

    The fit reads a sample drawn by hash, of about `most_documents` a language
    (all of a rare one); rows with a null text or lang are left out. Chances
    start from equal ones; each round counts in the tasks how often each piece
    is expected in the sample's words, and only these sums reach the driver.
    Without any labelled text the model has no language.
    """
    pieces = lower_pieces(model_file)
    known = docs.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    chances = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    chances[-1] = UNKNOWN
    if not languages:
        return LanguageModel(pieces, languages, chances)
    share = F.element_at(
        F.create_map(*(x for l in languages for x in (F.lit(l), F.lit(most_documents / sizes[l])))), F.col("lang")
    )
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**20)) / 2**20 < share

    def count_words(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                _, words, which = _words(pa.array(own.text, pa.string()))
                yield pd.DataFrame({"word": words.to_pandas(), "lang": lang, "n": np.bincount(which, minlength=len(words))})

    counts = known.filter(drawn).mapInPandas(count_words, "word string, lang string, n bigint")
    counts = written(counts.groupBy("word", "lang").agg(F.sum("n").alias("n")), "language_words")

    for _ in range(rounds):

        def expect(batches: Iterable[pd.DataFrame], now: np.ndarray = chances) -> Iterator[pd.DataFrame]:
            uses = np.zeros_like(now)
            for batch in batches:
                n = np.zeros((len(batch), len(languages)))
                n[np.arange(len(batch)), [languages.index(x) for x in batch.lang]] = batch.n
                uses += _piece_counts(batch.word.tolist(), n, pieces, now)
            piece, lang = np.nonzero(uses[:-1])
            yield pd.DataFrame({"piece": piece, "lang": lang, "uses": uses[piece, lang]})

        summed = counts.mapInPandas(expect, "piece int, lang int, uses double").groupBy("piece", "lang").agg(F.sum("uses").alias("uses"))
        uses = np.full((len(pieces), len(languages)), 0.01)
        for r in summed.collect():  # a row for each piece and language at most
            uses[r["piece"], r["lang"]] += r["uses"]
        chances = np.vstack([uses / uses.sum(axis=0), np.full((1, len(languages)), UNKNOWN)])
    return LanguageModel(pieces, languages, chances)


def with_language(docs: DataFrame, model: LanguageModel, keep_text: bool = False) -> DataFrame:
    """Add `lang_pred` and `score` to documents with `text`.

    A text's chance in a language is the product over its words. `score` is the
    share of the best language in the sum over languages, at equal priors.
    Texts that are null or have no letter get `und` with score 0, as do all
    texts if the model has no language.
    """
    names = np.array([*model.languages, UNDETERMINED], object)

    def add(texts: pa.Array) -> dict[str, pa.Array]:
        first, words, which = _words(texts)
        logs = np.zeros((len(texts), len(model.languages)))
        if len(which) and model.languages:
            scores = word_scores(words.to_pylist(), model.pieces, model.chances)
            full = np.flatnonzero(np.diff(first))
            logs[full] = np.add.reduceat(scores[which], first[full] - first[0])
        letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False) & bool(model.languages)
        best = np.where(letters, logs.argmax(axis=1) if model.languages else 0, len(model.languages))
        score = np.zeros(len(texts))
        if model.languages:
            score = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        return {"lang_pred": pa.array(names[best], pa.string()), "score": pa.array(np.where(letters, score, 0.0))}

    return map_texts(docs, add, "lang_pred string, score double", keep_text)
