"""UTC timestamp arithmetic, parsing and formatting, independent of the session time zone.

A `time_col` argument is the name of a timestamp column.
"""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    substring_index,
    timestamp_millis,
    unix_millis,
    when,
)

MINUTE = 60
TEN_MINUTES = 600
HOUR = 3600
MICROS_PER_SECOND = 1_000_000

_ISO_SECONDS_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
)
_EPOCH_MILLIS_PATTERN = r"^[0-9]{1,13}\z"


def utc(text: str) -> datetime:
    """Parse a `T`- or space-separated ISO timestamp to UTC. Assume UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


@dataclass(frozen=True)
class TimeRange:
    """A time interval. Series use `(start, stop]`; archive scans use `(start, stop)`."""

    start: datetime
    stop: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.stop.tzinfo is None:
            raise ValueError("The bounds of a time range need a time zone")
        if self.stop < self.start:
            raise ValueError(
                f"The range stops at {self.stop}, before its start {self.start}"
            )

    @classmethod
    def parse(cls, start: str, stop: str) -> "TimeRange":
        """Build a range from two ISO timestamps."""
        return cls(utc(start), utc(stop))

    def widened_to(self, period: timedelta) -> "TimeRange":
        """Return the smallest enclosing range whose bounds are multiples of `period`."""
        epoch = datetime.fromtimestamp(0, UTC)
        start_padding = (self.start - epoch) % period
        stop_padding = (epoch - self.stop) % period
        return TimeRange(self.start - start_padding, self.stop + stop_padding)

    def holds(self, column: str) -> Column:
        """Check whether `start < column <= stop`."""
        return (col(column) > self.start) & (col(column) <= self.stop)

    def holds_strictly(self, column: str) -> Column:
        """Check whether `start < column < stop`."""
        return (col(column) > self.start) & (col(column) < self.stop)


def floor_div_sql(dividend: str, divisor: int) -> str:
    """Build SQL for exact integer division, rounding toward negative infinity."""
    return f"((({dividend}) - pmod({dividend}, {divisor})) div {divisor})"


def hour_ending_sql(epoch_seconds: str) -> str:
    """Build SQL that converts epoch seconds to an hour-ending index. Hours are end-inclusive."""
    return floor_div_sql(f"{epoch_seconds} + {HOUR - 1}", HOUR)


def period_number(time_col: str, seconds: int) -> Column:
    """Return the timestamp's period index since the epoch, for periods of length `seconds`."""
    return expr(floor_div_sql(f"unix_seconds({time_col})", seconds))


def floor_time(time_col: str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds`."""
    epoch_seconds = f"unix_seconds({time_col})"
    return expr(
        f"timestamp_seconds({epoch_seconds} - pmod({epoch_seconds}, {seconds}))"
    )


def ceil_time(time_col: str, seconds: int) -> Column:
    """Round a timestamp up to a multiple of `seconds`."""
    micros = f"unix_micros({time_col})"
    return expr(
        f"timestamp_micros({micros} + pmod(-{micros}, {seconds * MICROS_PER_SECOND}))"
    )


def add_seconds(time_col: str, seconds: int) -> Column:
    """Add `seconds` to a timestamp."""
    return expr(
        f"timestamp_micros(unix_micros({time_col}) + {seconds * MICROS_PER_SECOND})"
    )


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in milliseconds, truncating each timestamp to milliseconds first."""
    return unix_millis(end) - unix_millis(start)


def format_utc_sql(time_col: str) -> str:
    """Build SQL that formats a timestamp for lines and documents, e.g. 2024-10-19T22:10:00.000Z.

    Avoids `date_format`, which uses the session time zone and loses the hour skipped by DST.
    """
    ntz_sql = (
        f"timestampadd(SECOND, unix_seconds({time_col}), timestamp_ntz'1970-01-01')"
    )
    millis_sql = f"lpad(string(pmod(unix_millis({time_col}), 1000)), 3, '0')"
    return f"concat(replace(string({ntz_sql}), ' ', 'T'), '.', {millis_sql}, 'Z')"


def format_utc(time_col: str) -> Column:
    """Format a timestamp as an ISO 8601 string in UTC."""
    return expr(format_utc_sql(time_col))


def format_utc_hour(time_col: str) -> Column:
    """Format a timestamp as its UTC hour, e.g. 2024-10-19T22."""
    return substring_index(format_utc(time_col), ":", 1)


def parse_iso_seconds(text: Column) -> Column:
    """Read a real time written exactly like 2024-10-19T22:00:00Z; anything else is null."""
    return when(text.rlike(_ISO_SECONDS_PATTERN), text.try_cast("timestamp"))


def parse_epoch_millis(text: Column) -> Column:
    """Parse 1 to 13 digits as milliseconds since the epoch. Null if invalid."""
    return when(
        text.rlike(_EPOCH_MILLIS_PATTERN), timestamp_millis(text.try_cast("bigint"))
    )
