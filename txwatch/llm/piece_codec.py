"""SentencePiece encoding and decoding with merge-type (BPE) vocabularies."""

from __future__ import annotations

import heapq
import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from txwatch.llm.arrow_batches import built, map_texts

SPACE = "▁"
# White space and the word after it. No piece holds a space after another character, so no merge crosses such a cut.
CHUNK = re.compile(" +[^ ]*")
# Encoded chunks that a Python worker remembers.
MEMORY = 400_000
# Text encoded at once: its chunks and ids take many times its size as Python objects.
SLICE_BYTES = 1_000_000


def model_path(name: str = "piece_bpe_32k.model") -> str:
    """A model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Codec:
    """Encodes texts with a merge-type model, byte fallback and a leading space.

    A text becomes single characters. An agenda holds the adjacent pairs that
    form a piece, best score first and leftmost first on ties; taking a pair
    merges it and puts its new neighbours on the agenda. Characters without a
    piece end as bytes. Chunks new to the worker are checked against the
    library in one call a batch; a difference is an error.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.vocab_size())]
        self.ids = {
            p: i
            for i, p in enumerate(pieces)
            if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))
        }
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("a piece holds a space after another character; texts can't be cut at spaces")
        self.order = {p: -self.library.get_score(i) for p, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.known: dict[str, bytes] = {}

    def merge(self, chunk: str) -> list[int]:
        """The ids of one chunk, by the agenda."""
        order, end = self.order, len(chunk)
        symbols: list[str] = list(chunk)
        left, right = list(range(-1, end - 1)), list(range(1, end + 1))
        agenda = [(order[p], i, p) for i in range(end - 1) if (p := chunk[i : i + 2]) in order]
        heapq.heapify(agenda)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = right[i]
            if not symbols[i] or j >= end or symbols[i] + symbols[j] != pair:
                continue  # a part of the pair has been merged since
            symbols[i], symbols[j] = pair, ""
            right[i] = k = right[j]
            if k < end:
                left[k] = i
                if (p := pair + symbols[k]) in order:
                    heapq.heappush(agenda, (order[p], i, p))
            if (h := left[i]) >= 0 and (p := symbols[h] + pair) in order:
                heapq.heappush(agenda, (order[p], h, p))
        out: list[int] = []
        for s in filter(None, symbols):
            if s in self.ids:
                out.append(self.ids[s])
            else:
                out += [self.bytes[b] for b in s.encode()]
        return out

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks that aren't known yet and check them against the library."""
        new = [c for c in chunks if c not in self.known]
        if len(self.known) + len(new) > MEMORY:
            self.known = {c: self.known[c] for c in chunks if c in self.known}  # the frequent ones, mostly
        marked = [c.replace(" ", SPACE) for c in new]
        checked = self.library.encode([c[1:] for c in marked], num_threads=1)  # it puts the first space back
        for chunk, symbols, expected in zip(new, marked, checked, strict=True):
            ids = self.merge(symbols)
            if chunk != " " and ids != expected:  # the library makes nothing of an empty text
                raise ValueError(f"the agenda encodes {chunk!r} as {ids}, the sentencepiece library as {expected}")
            self.known[chunk] = np.array(ids, "int32").tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        # Plain spaces keep ASCII texts at one byte a character.
        cut = [CHUNK.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        self.learn({c for chunks in cut for c in chunks})
        return [np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), "int32") for chunks in cut]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return [self.library.decode(x.tolist()) if len(x) else "" for x in ids]


def encoded(docs: DataFrame, model_file: str | None = None, keep_text: bool = False) -> DataFrame:
    """Add `ids` (array of int) and `decoded` to documents with `text`.

    Ids equal the library's, without begin and end ids; `decoded` is the text
    read back from them. Null and empty texts have no ids. The model file is
    read once, where the job starts, and travels with the tasks.
    """
    with open(model_file or model_path(), "rb") as f:
        model = f.read()

    def add(texts: pa.Array) -> dict[str, pa.Array]:
        own = built(Codec, model)
        ids = own.encode(texts.to_pylist())
        ends = np.cumsum([0, *map(len, ids)]).astype("int32")
        values = np.concatenate([np.empty(0, "int32"), *ids])
        return {"ids": pa.ListArray.from_arrays(ends, values), "decoded": pa.array(own.decode(ids), pa.string())}

    return map_texts(docs, add, "ids array<int>, decoded string", keep_text, SLICE_BYTES)
