"""Event time helpers. All use second precision and are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    substring,
    timestamp_add,
    timestamp_seconds,
    to_utc_timestamp,
    unix_seconds,
    when,
)

from wardlake.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
POLL_SECONDS = 5 * MINUTE

# yyyy-MM-dd HH:mm:ss, optionally with a T separator or fractional seconds.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?\z"
_CHARS_BEFORE_FRACTION = 19


def parse_time(text: ColumnOrName, timezone: str = "UTC") -> Column:
    """Parse a device's local time string in ``timezone``, dropping fractional seconds.

    Other formats and invalid dates, such as 30 February, return null.
    """
    # The Z suffix bypasses the session time zone. Any other zone suffix needs a per-row lookup.
    wall_clock = concat(substring(text, 1, _CHARS_BEFORE_FRACTION), lit("Z"))
    timestamp = when(
        as_column(text).rlike(_TIMESTAMP_PATTERN), wall_clock.try_cast("timestamp")
    )
    return timestamp if timezone == "UTC" else to_utc_timestamp(timestamp, timezone)


def to_epoch(text: ColumnOrName, timezone: str = "UTC") -> Column:
    """Convert a local time string in ``timezone`` to Unix epoch seconds."""
    return unix_seconds(parse_time(text, timezone))


def from_epoch(seconds: ColumnOrName, timezone: str = "UTC") -> Column:
    """Format epoch seconds as yyyy-MM-dd HH:mm:ss in ``timezone``, dropping fractional seconds."""
    whole_seconds = floor(seconds)
    if timezone != "UTC":
        whole_seconds = unix_seconds(
            from_utc_timestamp(timestamp_seconds(whole_seconds), timezone)
        )
    return timestamp_add(
        "SECOND", whole_seconds, expr("TIMESTAMP_NTZ'1970-01-01'")
    ).cast("string")


def to_utc_string(text: ColumnOrName, timezone: str) -> Column:
    """Convert a local time string in ``timezone`` to UTC, leaving unparseable values unchanged."""
    return coalesce(from_epoch(to_epoch(text, timezone)), text)


def period_index(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its period, such as the UTC hour."""
    return timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def truncate_to_seconds(timestamp: ColumnOrName) -> Column:
    """Drop the fractional seconds of a timestamp."""
    return timestamp_seconds(unix_seconds(timestamp))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def format_day(date: ColumnOrName) -> Column:
    """Format a date as yyyy-MM-dd, or 'unknown' if it is null."""
    return coalesce(as_column(date).cast("string"), lit("unknown"))
