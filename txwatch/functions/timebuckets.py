"""Epoch-aligned time buckets as integer indexes, exact to the microsecond."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_index(ts: Column, seconds: int) -> Column:
    """Index of the [k*seconds, (k+1)*seconds) bucket since 1970-01-01 UTC holding ts."""
    micros = F.unix_micros(ts)
    step = F.lit(seconds * 1_000_000)
    return ((micros - F.pmod(micros, step)) / step).cast("long")


def bucket_start(index: Column, seconds: int) -> Column:
    """Start timestamp of bucket `index`."""
    return F.timestamp_seconds(index * F.lit(seconds))
