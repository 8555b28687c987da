"""Time range filtering for reports."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def in_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC and truncate it to seconds. Naive values are assumed to be UTC."""
    utc_time = moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)
    return utc_time.replace(microsecond=0)


@dataclass(frozen=True)
class TimeRange:
    """An event time range with exclusive bounds and one-second precision.

    Without a start it matches all events, including those with a null time, and the end is ignored.
    """

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        if self.start is not None and self.end is None:
            raise ValueError("a time range with a start needs an end")

    @classmethod
    def last_hours(cls, hours: int, end: datetime) -> TimeRange:
        """Return the range covering the given number of hours before ``end``; 0 means all time."""
        if isinstance(hours, bool) or not isinstance(hours, int) or hours < 0:
            raise ValueError(
                f"hours must be a whole number of at least 0, not {hours!r}"
            )
        return cls(in_utc(end) - timedelta(hours=hours), end) if hours else cls()

    def holds(self) -> Column:
        """Return a predicate on the raw ``event_time`` column, allowing Parquet filter pushdown."""
        if self.start is None:
            return lit(True)
        event_time = col("event_time")
        return (event_time >= in_utc(self.start) + timedelta(seconds=1)) & (
            event_time < in_utc(self.end)
        )

    def touches(self, date: str) -> bool:
        """Return whether a UTC date (yyyy-MM-dd) can contain events in the range."""
        if self.start is None:
            return True
        return str(in_utc(self.start).date()) <= date <= str(in_utc(self.end).date())

    def filter(self, events: DataFrame) -> DataFrame:
        """Filter events to the range, pruning partitions if they are partitioned by date."""
        if self.start is not None and "event_date" in events.columns:
            date_filter = col("event_date").between(
                in_utc(self.start).date(), in_utc(self.end).date()
            )
            events = events.filter(date_filter)
        return events.filter(self.holds())


ALL_TIME = TimeRange()
