"""Streaming deduplication of alerts from overlapping polls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_seconds

from wardlake.functions.times import HOUR
from wardlake.schemas import ALERT
from wardlake.sinks.events import EventTable
from wardlake.sources.landing import Landing
from wardlake.streaming.job import StreamJob, require_positive_hours
from wardlake.triage.alerts import with_valid_event_time
from wardlake.triage.ingest import deduplicate_events

_EVENTS_SCHEMA = (
    "event_id STRING, row_id BIGINT, alert_name STRING, src_ip STRING, dst_ip STRING, "
    "event_time TIMESTAMP"
)
_COLUMNS = (
    "event_id",
    "arrival_seq",
    "polled_at",
    "alert_name",
    "src_ip",
    "dst_ip",
    "event_time",
)


class DedupeAlertsJob(StreamJob):
    """Appends the first arrival of each event that was no older than the lookback when polled.

    The output table doubles as the deduplication state, so duplicates are detected even days
    later. Each batch looks up its IDs in the table's key index without scanning stored rows.
    """

    feeds = (ALERT,)

    def __init__(self, landing: Landing, path: str, lookback_hours: int = 1) -> None:
        super().__init__(landing, path)
        self._lookback = require_positive_hours(lookback_hours) * HOUR
        self._events = EventTable(self.spark, f"{path}/events", _EVENTS_SCHEMA)
        self._events.keeps_index = True

    def source(self, landing: Landing) -> DataFrame:
        """Return the alerts that have an event ID and were polled within the lookback window."""
        alerts = with_valid_event_time(landing.stream(ALERT)).select(*_COLUMNS)
        age_seconds = col("polled_at").cast("double") - unix_seconds("event_time")
        return alerts.filter(
            col("event_id").isNotNull() & (age_seconds <= self._lookback)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Deduplicate the batch and append the events that are not already in the table."""
        self._events.append_new(deduplicate_events(batch))

    def result(self) -> DataFrame:
        """Return all stored events."""
        return self._events.read().select(*_COLUMNS)
