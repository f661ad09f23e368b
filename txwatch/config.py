"""Defaults of the monitor: window specs, watermark, trigger and score bands."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class WindowSpec:
    """A sliding window: `size` long, starting every `slide`, aligned to the epoch."""

    name: str
    size_seconds: int
    slide_seconds: int

    @property
    def size(self) -> str:
        return f"{self.size_seconds} seconds"

    @property
    def slide(self) -> str:
        return f"{self.slide_seconds} seconds"

    @property
    def panes(self) -> int:
        """Windows each instant belongs to (size is a whole multiple of slide)."""
        return self.size_seconds // self.slide_seconds


MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The monitor's four sliding windows: name, size, slide ("3 months" is 90 days).
WINDOW_SPECS: dict[str, WindowSpec] = {
    "3_hours": WindowSpec("3_hours", 3 * HOUR, 1 * MINUTE),
    "7_days": WindowSpec("7_days", 7 * DAY, 1 * HOUR),
    "3_weeks": WindowSpec("3_weeks", 21 * DAY, 6 * HOUR),
    "3_months": WindowSpec("3_months", 90 * DAY, 1 * DAY),
}

WATERMARK_DELAY = "10 minutes"
WATERMARK_DELAY_SECONDS = 10 * MINUTE
TRIGGER_INTERVAL = "10 seconds"

# Score bands: amount / usual amount at or above these thresholds.
HIGH_SCORE = 5.0
ELEVATED_SCORE = 2.0

# Peak hours, UTC, as [start, end) pairs.
PEAK_HOUR_RANGES: tuple[tuple[int, int], ...] = ((9, 12), (17, 20))

# Dashboard defaults.
TRAILING_HORIZON_SECONDS = 10
FALLBACK_LEGS = 30
ACTIVE_USERS = 20
TOP_USERS = 10
FEED_LEGS = 50
SCORED_FEED_LEGS = 40
PANEL_ROWS = 30
TIMELINE_BUCKET_SECONDS = 1


def window_spec(name: str) -> WindowSpec:
    try:
        return WINDOW_SPECS[name]
    except KeyError:
        raise ValueError(f"unknown window spec {name!r}; expected one of {sorted(WINDOW_SPECS)}") from None
