"""Jobs that parse the devices' raw JSON responses. Failed responses are quarantined.

``zone`` is the devices' time zone: a UTC offset such as +08:00, or a region-based zone ID.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wardlake.operators.time_range import TimeRange
from wardlake.plans.defaults import FEED_END
from wardlake.reports.firewall import count_attacks_per_source
from wardlake.runtime.scratch import materialize, resolve_output_folder
from wardlake.runtime.threads import run_concurrently
from wardlake.schemas import ALERT, AUDIT, RAW_RESPONSES, SENSOR
from wardlake.sinks.store import Store
from wardlake.sinks.text import ReportFolder
from wardlake.sources.dataset import Dataset
from wardlake.sources.responses import open_responses, records, extract_typed_records
from wardlake.triage.ingest import merge_attacks, quarantine_responses


def _load_parsed_responses(
    spark: SparkSession, data_dir: str, feed: str | None = None
) -> DataFrame:
    return open_responses(Dataset(spark, data_dir).feed(RAW_RESPONSES), feed)


def _read(
    spark: SparkSession, data_dir: str, feed: str, zone: str, output: str | None
) -> DataFrame:
    parsed_responses = materialize(_load_parsed_responses(spark, data_dir, feed))
    quarantine_responses(
        Store(spark, resolve_output_folder(spark, output)), parsed_responses
    )
    return extract_typed_records(parsed_responses, feed, zone)


def read_alert_responses(
    spark: SparkSession, data_dir: str, *, zone: str = "UTC", output: str | None = None
) -> DataFrame:
    """Parse the monitoring platform's alert responses into typed records."""
    return _read(spark, data_dir, ALERT, zone, output)


def read_audit_responses(
    spark: SparkSession, data_dir: str, *, zone: str = "UTC", output: str | None = None
) -> DataFrame:
    """Parse the web audit search responses into typed request records."""
    return _read(spark, data_dir, AUDIT, zone, output)


def read_sensor_responses(
    spark: SparkSession, data_dir: str, *, zone: str = "UTC", output: str | None = None
) -> DataFrame:
    """Parse the threat sensor's responses into typed records."""
    return _read(spark, data_dir, SENSOR, zone, output)


def quarantine_failed_responses(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine and list missing, malformed or error responses so that they can be refetched."""
    store = Store(spark, resolve_output_folder(spark, output))
    quarantine_responses(store, _load_parsed_responses(spark, data_dir))
    body_length = length("response_body").alias("body_chars")
    return store.failed_responses.read().select(
        "response_id", "feed", "polled_at", "reason", body_length
    )


def responses_to_blocklist(
    spark: SparkSession,
    data_dir: str,
    *,
    hours: int = 24,
    end: datetime = FEED_END,
    zone: str = "UTC",
    output: str | None = None,
) -> DataFrame:
    """Ingest attacks from raw alert responses, then write the blocklist for the last ``hours``."""
    period = TimeRange.last_hours(hours, end)
    store = Store(spark, resolve_output_folder(spark, output))
    parsed_responses = materialize(_load_parsed_responses(spark, data_dir, ALERT))
    alerts = records(parsed_responses, ALERT, zone).withColumnRenamed(
        "response_id", "arrival_seq"
    )
    run_concurrently(
        spark,
        lambda: quarantine_responses(store, parsed_responses),
        lambda: merge_attacks(store, alerts, store.credentials.known()),
    )
    attackers = count_attacks_per_source(store.attacks.read(period))
    ReportFolder(spark, store.root).write("blocklist", attackers, "src_ip")
    return attackers
