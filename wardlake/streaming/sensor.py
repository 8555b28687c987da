"""Streaming triage of threat sensor reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wardlake.schemas import SENSOR
from wardlake.sinks.store import Store
from wardlake.sources.landing import Landing
from wardlake.streaming.stepwise import STEP_BYTES, StepwiseJob
from wardlake.triage import ingest


class SensorTriageJob(StepwiseJob):
    """Writes the sensor's attacks and weak-password findings to the :class:`Store` at ``path``.

    Source IPs in the store's allowlist table are excluded from attacks. The allowlist is reloaded
    for every step, so an entry applies to reports processed after it was added.
    """

    feeds = (SENSOR,)

    def __init__(
        self, landing: Landing, path: str, step_bytes: int = STEP_BYTES
    ) -> None:
        super().__init__(landing, path, step_bytes)
        self.store = Store(self.spark, path, keeps_indexes=True)

    def step(self, polls: Mapping[str, DataFrame], step_no: int) -> None:
        """Store new events and reject reports that have no key or cannot be routed."""
        self.store.begin_run(step_no + 1)
        ingest.merge_sensor_reports(
            self.store, polls[SENSOR], self.store.allowlist.read()
        )

    def result(self) -> DataFrame:
        """Return all stored events with their table name and arrival sequence number."""
        events = self.store.events("sensor_attacks", "credentials")
        return events.select(
            "table_name", "event_id", "arrival_seq", "src_ip", "event_time"
        )
