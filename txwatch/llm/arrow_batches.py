"""Arrow helpers of operators that read texts in Python."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Text handled at once; a single longer text is a slice of its own.
SLICE_BYTES = 3_000_000


@functools.lru_cache(maxsize=1)
def built(build: Callable[..., Any], *parts: Any) -> Any:
    """What `build` makes of `parts`, kept between tasks; a worker that turns to another job drops the last one's."""
    return build(*parts)


def release_memory() -> None:
    """Give freed memory back to the system, as later stages reuse this worker and share its machine."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each slice hold about `most` bytes at most."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > most:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += int(size)
    if batch.num_rows > start:
        yield batch.slice(start)


def map_texts(
    docs: DataFrame, add: Callable[[pa.Array], dict[str, pa.Array]], schema: str, keep_text: bool = False,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that `add` makes of each slice of `text`; null texts are passed as empty.

    `schema` names and types the new columns. `text` itself goes unless `keep_text`.
    """
    kept = [f for f in docs.schema.fields if keep_text or f.name != "text"]
    full = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), schema])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            for part in slices(batch, most=slice_bytes):
                columns = {f.name: part.column(f.name) for f in kept}
                columns |= add(part.column("text").cast(pa.string()).fill_null(""))
                yield pa.RecordBatch.from_pydict(columns)
        release_memory()

    return docs.mapInArrow(run, full)
