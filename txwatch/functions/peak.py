"""Peak-hour test of a UTC hour against [start, end) hour ranges."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_hour_ranges(hour: Column, ranges: Iterable[tuple[int, int]]) -> Column:
    """True when some range holds `hour`: start <= h < end, wrapping midnight when start > end."""
    test = F.lit(False)
    for start, end in ranges:
        if not (0 <= start <= 23 and 0 <= end <= 24):
            raise ValueError(f"hour range out of bounds: {(start, end)}")
        if start < end:
            test = test | ((hour >= start) & (hour < end))
        elif start > end:
            test = test | (hour >= start) | (hour < end)
    return test
