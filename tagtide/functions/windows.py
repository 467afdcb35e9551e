"""Sliding and tumbling window definitions."""

from dataclasses import dataclass
from math import gcd

from pyspark.sql import Column
from pyspark.sql.functions import expr, window

from tagtide.functions.times import floor_div_sql


@dataclass(frozen=True)
class Windows:
    """Windows `[end - size, end)`, in seconds, that end at every multiple of `slide`.

    A window's *slot* is its end divided by the slide, so the windows containing a timestamp have
    consecutive slots. The size need not be a multiple of the slide.
    """

    size: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size:
            raise ValueError(
                "The window slide must be positive and at most the window size"
            )

    @classmethod
    def fixed(cls, size: int) -> "Windows":
        """Create tumbling (non-overlapping) windows."""
        return cls(size, size)

    @property
    def pane(self) -> int:
        """The length of the longest tumbling intervals that never cross a window boundary."""
        return gcd(self.size, self.slide)

    def slot_sql(self, time_col: str, shift: int = 0) -> str:
        """Build SQL for the slot of the last window ending by the timestamp + `shift` seconds."""
        return floor_div_sql(f"unix_seconds({time_col}) + {shift}", self.slide)

    def span(self, time_col: str, shift: int = 0) -> list[Column]:
        """Return `first_slot` and `last_slot` of windows containing the time + `shift` seconds."""
        return [
            expr(f"{self.slot_sql(time_col, shift + self.slide)} AS first_slot"),
            expr(f"{self.slot_sql(time_col, shift + self.size)} AS last_slot"),
        ]

    def end(self, slot: str) -> Column:
        """Return the window end timestamp for a slot."""
        return expr(f"timestamp_seconds({slot} * {self.slide})")

    def grouping(self, time_col: str) -> Column:
        """Return the equivalent Spark `window` column, required for stateful streaming."""
        offset = -self.size % self.slide
        return window(
            time_col,
            f"{self.size} seconds",
            f"{self.slide} seconds",
            f"{offset} seconds",
        )


# Trends use a ten-minute window that slides every ten seconds.
TRENDING_WINDOWS = Windows(600, 10)
