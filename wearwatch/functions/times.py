"""Arithmetic, parsing and formatting for timezone-naive timestamps (``TIMESTAMP_NTZ``).

Built-ins such as ``timestamp_diff``, ``date_trunc`` and ``date_format`` convert through the session time zone and
shift timestamps that fall in a daylight saving transition. These helpers are independent of the session time zone.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_replace,
    try_to_timestamp,
    unix_seconds,
    when,
)

# Durations in microseconds.
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# The two supported formats: "11/21/2015 6:00:00 AM", optionally zero-padded, and "2015-11-21 06:00:00".
_TWELVE_HOUR_TIME_PATTERN = (
    r"\A\d\d?/\d\d?/(?!0000)\d{4} (?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"
)
_ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d\z"


@dataclass(frozen=True)
class Horizon:
    """Prediction horizon in which a warning is useful: ``far_hours`` to ``near_hours`` before a failure, inclusive."""

    near_hours: int = 3
    far_hours: int = 48

    def __post_init__(self) -> None:
        if not 0 <= self.near_hours < self.far_hours:
            raise ValueError(f"a horizon needs 0 <= near_hours < far_hours, got {self}")

    @property
    def length(self) -> int:
        """Duration of the horizon in microseconds."""
        return (self.far_hours - self.near_hours) * MICROS_PER_HOUR


def epoch_micros(ts: str) -> str:
    """Return SQL converting a timestamp to epoch microseconds. Integer arithmetic is much cheaper than intervals."""
    return f"(unix_date(date({ts})) * {MICROS_PER_DAY} + bigint(({ts} - CAST(date({ts}) AS TIMESTAMP_NTZ)) * 1000000))"


def epoch_hour(ts: str) -> str:
    """Return SQL converting a timestamp to hours since the Unix epoch, rounded down."""
    return f"(unix_date(date({ts})) * 24L + hour({ts}))"


def parse_time(text: Column) -> Column:
    """Parse a timestamp in either supported format, returning null if it is invalid."""
    utc_ts = try_to_timestamp(concat(text, lit(" Z")), lit("M/d/yyyy h:mm:ss a X"))
    twelve_hour_ts = expr("TIMESTAMP_NTZ '1970-01-01'") + unix_seconds(utc_ts) * expr(
        "INTERVAL 1 SECOND"
    )
    iso_ts = text.try_cast("timestamp_ntz")
    return when(text.rlike(_TWELVE_HOUR_TIME_PATTERN), twelve_hour_ts).when(
        text.rlike(_ISO_TIME_PATTERN), iso_ts
    )


def format_timestamp(ts: Column) -> Column:
    """Format a timestamp as ``MM/DD/YYYY HH:MM:SS`` on a 24-hour clock, without fractional seconds."""
    return regexp_replace(
        ts.cast("string"), r"\A(.+)-(\d\d)-(\d\d) (.{8}).*", "$2/$3/$1 $4"
    )
