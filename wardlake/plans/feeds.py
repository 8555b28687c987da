"""Jobs that validate, profile and monitor the incoming feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from wardlake.analytics import estimates, feeds
from wardlake.operators.keys import stack
from wardlake.plans.defaults import FEED_END, LAST_FEED_DAY
from wardlake.runtime.scratch import resolve_output_folder
from wardlake.schemas import ALERT, AUDIT, FEED_SCHEMAS, SENSOR
from wardlake.sinks.store import Store
from wardlake.sources.dataset import Dataset
from wardlake.triage import alerts, sensor, traffic, validation


def validate_feed_records(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine invalid records from all three feeds, each with all its validation errors."""
    quarantine = Store(spark, resolve_output_folder(spark, output)).defects
    quarantine.append_new(
        validation.find_invalid_records(Dataset(spark, data_dir).feeds())
    )
    return quarantine.read().select("feed", "arrival_seq", "event_id", "defects")


def classify_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every IP address in the feeds as private, external or invalid."""
    return feeds.build_address_inventory(Dataset(spark, data_dir).feeds().values())


def normalize_event_times(
    spark: SparkSession, data_dir: str, *, zone: str = "+08:00"
) -> DataFrame:
    """Convert the alerts' local time strings to epoch seconds, for correlation with other logs."""
    return feeds.normalized_times(Dataset(spark, data_dir).feed(ALERT), zone)


def active_attackers_per_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """List for each poll the attackers whose web traffic must be fetched."""
    data = Dataset(spark, data_dir)
    attacks = alerts.filter_attack_alerts(
        data.feed(ALERT), data.ever_stored("credentials")
    )
    return alerts.count_attacks_per_poll_and_source(attacks)


def attacker_traffic_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = LAST_FEED_DAY,
    end: datetime = FEED_END,
) -> DataFrame:
    """Count the web audit records to fetch for each attacker active in a time window."""
    data = Dataset(spark, data_dir)
    return traffic.count_events_per_attacker(
        data.feed(ALERT), data.feed(AUDIT), start, end
    )


def page_feed_records(
    spark: SparkSession,
    data_dir: str,
    *,
    page_size: int = feeds.PAGE_SIZE,
    page: int | None = None,
) -> DataFrame:
    """Paginate each poll's alerts and each source's requests, optionally returning one page."""
    data = Dataset(spark, data_dir)
    return feeds.paginate_feeds(data.feed(ALERT), data.feed(AUDIT), page_size, page)


def sensor_threat_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sensor's reports by day and triage route."""
    data = Dataset(spark, data_dir)
    return sensor.count_daily_reports_by_route(data.feed(SENSOR), data.allowlist())


def allowlist_entry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the threats that each allowlist entry suppresses, and flag redundant entries."""
    data = Dataset(spark, data_dir)
    return feeds.audit_allowlist(data.allowlist(), data.feed(SENSOR))


def feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare which attackers each of the two devices detected, and which detected them first."""
    data = Dataset(spark, data_dir)
    return feeds.compare_device_detections(data.feed(ALERT), data.feed(SENSOR))


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts redelivered with different content, which is not visible in the store."""
    return feeds.find_redelivery_conflicts(Dataset(spark, data_dir).feed(ALERT))


def monitor_poll_health(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback_hours: int = 1,
    end: datetime | None = None,
    branches: bool = False,
) -> DataFrame:
    """Summarize each poll to detect devices that send no data, stale data or invalid data.

    If ``branches`` is set, monitor each branch office device instead of the three feeds.
    """
    data = Dataset(spark, data_dir)
    if branches:
        records = data.branch_feed().withColumnRenamed("device", "feed")
        monitored_feeds = records.select("feed").distinct()
    else:
        records = stack(
            df.withColumn("feed", lit(name)) for name, df in data.feeds().items()
        )
        monitored_feeds = spark.range(1).select(
            explode(lit(list(FEED_SCHEMAS))).alias("feed")
        )
    return feeds.compute_poll_health(records, monitored_feeds, lookback_hours, end)


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's delivery lag, to help choose the polling lookback."""
    return feeds.estimate_delivery_lag(Dataset(spark, data_dir).feeds())


def approx_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct source IPs for each server, per day and overall."""
    return estimates.estimate_sources_per_server(Dataset(spark, data_dir).feed(AUDIT))
