"""Backfills that run a streaming job over a data directory's feeds and return its result.

Feeds are read in place, and an interrupted run resumes if given the same ``output``. If
``deliveries`` is set, the polls are instead replayed into a new landing directory in that many
chunks, which keeps micro-batches small. To process feeds that are still receiving data, start the
job directly or use the ``watch`` command.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlake.runtime.scratch import resolve_output_folder
from wardlake.sources.dataset import Dataset
from wardlake.sources.landing import Landing
from wardlake.streaming.attackers import (
    AttackerUpsertJob,
    BanPeriodsJob,
    RollingAttackersJob,
)
from wardlake.streaming.correlate import CorrelateRequestsJob
from wardlake.streaming.counts import BannedSourceHitsJob, SensorThreatCountsJob
from wardlake.streaming.dedupe import DedupeAlertsJob
from wardlake.streaming.job import StreamJob
from wardlake.streaming.sensor import SensorTriageJob
from wardlake.streaming.triage import TriageJob
from wardlake.streaming.unpack import UnpackResponsesJob


class _Backfill:
    """Provides a streaming job's landing zone and output path, and runs it as a backfill."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        deliveries: int | None,
        output: str | None,
    ) -> None:
        self.data = Dataset(spark, data_dir)
        self.path = resolve_output_folder(spark, output)
        self.landing = Landing(
            spark, data_dir if deliveries is None else f"{self.path}/landing"
        )
        self._deliveries = deliveries

    def run(self, job: StreamJob) -> DataFrame:
        """Process the job's feeds, which must exist in the data directory; return its result."""
        archived_feeds = self.data.feeds(*job.feeds)
        if self._deliveries is None:
            job.catch_up()
        else:
            self.landing.replay(archived_feeds, self._deliveries, job.catch_up)
        job.close()
        return job.result()


def triage_polling_run(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback_hours: int = 1,
    deliveries: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Route alerts into attacks and weak credentials, and collect the attackers' web requests."""
    backfill = _Backfill(spark, data_dir, deliveries, output)
    return backfill.run(TriageJob(backfill.landing, backfill.path, lookback_hours))


def triage_sensor_run(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Route sensor reports into attacks from non-allowlisted IPs and weak credentials."""
    backfill = _Backfill(spark, data_dir, deliveries, output)
    job = SensorTriageJob(backfill.landing, backfill.path)
    job.store.allowlist.append_new(backfill.data.allowlist())
    return backfill.run(job)


def stream_unpack_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Parse raw responses into the landing feeds and count the records per poll."""
    backfill = _Backfill(spark, data_dir, deliveries, output)
    return backfill.run(UnpackResponsesJob(backfill.landing, backfill.path))


def stream_dedupe_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback_hours: int = 1,
    deliveries: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate alerts across overlapping polls, dropping those outside the lookback window."""
    backfill = _Backfill(spark, data_dir, deliveries, output)
    return backfill.run(
        DedupeAlertsJob(backfill.landing, backfill.path, lookback_hours)
    )


def stream_rolling_attackers(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 1,
    deliveries: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute the distinct attackers per sliding window, with a five-minute slide."""
    backfill = _Backfill(spark, data_dir, deliveries, output)
    return backfill.run(RollingAttackersJob(backfill.landing, backfill.path, hours))


def stream_correlate_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 1,
    deliveries: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Return requests made shortly before or after an attack alert for the same source IP."""
    backfill = _Backfill(spark, data_dir, deliveries, output)
    return backfill.run(CorrelateRequestsJob(backfill.landing, backfill.path, hours))


def stream_sensor_threat_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Count sensor threat reports per five-minute window."""
    backfill = _Backfill(spark, data_dir, deliveries, output)
    return backfill.run(SensorThreatCountsJob(backfill.landing, backfill.path))


def stream_ban_periods(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 24,
    deliveries: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain a live blocklist with the start and expiry time of each attacker's ban."""
    backfill = _Backfill(spark, data_dir, deliveries, output)
    return backfill.run(BanPeriodsJob(backfill.landing, backfill.path, hours))


def stream_attacker_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Upsert alerts into a table with one row per attacker, seeded from the stored attacks."""
    backfill = _Backfill(spark, data_dir, deliveries, output)
    job = AttackerUpsertJob(backfill.landing, backfill.path)
    job.start_from(backfill.data.ever_stored("attacks"))
    return backfill.run(job)


def stream_banned_source_hits(
    spark: SparkSession,
    data_dir: str,
    *,
    list_file: str | None = None,
    deliveries: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute hourly counts of requests from banned IPs that still reach the servers."""
    backfill = _Backfill(spark, data_dir, deliveries, output)
    banlist_path = list_file or backfill.data.list_file("banlist")
    return backfill.run(
        BannedSourceHitsJob(backfill.landing, backfill.path, banlist_path)
    )
