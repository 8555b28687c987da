"""Append-only state, partitioned by hour so that a batch reads only the partitions it needs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.times import HOUR, period_index
from wardlake.operators.keys import unseen
from wardlake.runtime import files
from wardlake.sinks.tables import Table

_MAX_LISTED_HOURS = 2_000

# Hours since the Unix epoch, or None for all hours.
HourSet = set[int] | None


def collect_hours_within_margin(events: DataFrame, margin: int = 0) -> HourSet:
    """Return the epoch hours within ``margin`` hours of any event's hour.

    Returns None (all hours) if the events have more than ``_MAX_LISTED_HOURS`` distinct hours.
    """
    hours = (
        events.select(period_index("event_time", HOUR))
        .distinct()
        .take(_MAX_LISTED_HOURS + 1)
    )
    if len(hours) > _MAX_LISTED_HOURS:
        return None
    return {hour + offset for (hour,) in hours for offset in range(-margin, margin + 1)}


class HourPartitionedTable(Table):
    """A table partitioned by the hour of ``event_time`` and sorted by key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        super().__init__(
            spark, path, f"{schema}, event_hour BIGINT", key, ["event_hour"]
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows to their hourly partitions."""
        super().append(rows.withColumn("event_hour", period_index("event_time", HOUR)))

    def during(self, hours: HourSet = None) -> DataFrame:
        """Read the partitions for ``hours`` without listing the files in other partitions."""
        if hours is None or not self.exists():
            return self.read().drop("event_hour")
        partitions = files.list_numbered_folders(
            self.spark, self._current(), "event_hour="
        )
        return self._scan(
            *(partitions[hour] for hour in hours & partitions.keys())
        ).drop("event_hour")

    def unseen_during(
        self, rows: DataFrame, hours: HourSet, batch: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows whose key is not stored yet. All rows must fall within ``hours``."""
        return (
            unseen(rows, self.during(hours), self._key, batch)
            if self.exists()
            else rows
        )
