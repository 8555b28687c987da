"""Ingestion and maintenance jobs for the store at ``output``.

Missing tables are bootstrapped from the data directory's history, including archived events.
"""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, isnull, lit

from wardlake.functions.times import format_day
from wardlake.operators.joins import SkewedRows
from wardlake.operators.keys import stack
from wardlake.operators.time_range import TimeRange, in_utc
from wardlake.plans.defaults import FEED_END, LAST_STORE_WEEK, STORE_END
from wardlake.reports.exports import Exporter
from wardlake.runtime.scratch import materialize, resolve_output_folder
from wardlake.runtime.threads import run_concurrently
from wardlake.schemas import ALERT, AUDIT, SENSOR
from wardlake.sinks.events import EventTable
from wardlake.sinks.store import History, Store
from wardlake.sinks.text import ReportFolder
from wardlake.sources import lists
from wardlake.sources.dataset import Dataset
from wardlake.triage import alerts, ingest, traffic
from wardlake.triage.journal import (
    BatchJournal,
    build_alert_notices,
    build_live_log_lines,
)

_DEFAULT_STOP_AT = datetime(2024, 2, 1, 12, tzinfo=UTC)
_SHIFT_ENDS = (STORE_END + timedelta(hours=12), FEED_END)


def _is_new() -> Column:
    return (col("run_no") != 0).alias("is_new")


def _read_known_events(data: Dataset, store: Store, name: str) -> DataFrame:
    """Return all events ever stored in a table, from both the data directory and the store."""
    return stack([data.ever_stored(name), store.tables()[name].known()])


def _attackers(feed: DataFrame, known_credentials: DataFrame) -> DataFrame:
    return alerts.get_active_attackers(
        alerts.filter_attack_alerts(feed, known_credentials)
    )


def ingest_attacks(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge external attack alerts into the attacks table, keeping each event's first arrival."""
    data = Dataset(spark, data_dir)
    store = Store(spark, resolve_output_folder(spark, output))
    store.import_history(**data.whole_history("attacks"))
    ingest.merge_attacks(
        store, data.feed(ALERT), _read_known_events(data, store, "credentials")
    )
    return store.attacks.read().select(
        "event_id",
        "src_ip",
        "dst_ip",
        "longitude",
        "latitude",
        "geo_address",
        "event_time",
        "attack_type",
        _is_new(),
    )


def ingest_weak_credentials(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge deduplicated alert and sensor weak-password findings into the credentials table."""
    data = Dataset(spark, data_dir)
    store = Store(spark, resolve_output_folder(spark, output))
    store.import_history(**data.whole_history("credentials"))
    ingest.merge_credentials(store, data.feed(ALERT), data.feed(SENSOR))
    origin = coalesce("feed", lit("store")).alias("origin")
    return store.credentials.read().select(
        "event_id",
        "src_ip",
        "dst_ip",
        "service",
        "username",
        "passwd",
        "event_time",
        origin,
    )


def ingest_attacker_requests(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge web requests from source IPs with an attack alert into the requests table."""
    data = Dataset(spark, data_dir)
    store = Store(spark, resolve_output_folder(spark, output))
    store.import_history(**data.whole_history("requests"))
    attackers = _attackers(
        data.feed(ALERT), _read_known_events(data, store, "credentials")
    )
    ingest.merge_requests(store, data.feed(AUDIT), attackers)
    return store.requests.read().select(
        "event_id",
        "src_ip",
        "dst_ip",
        "status_code",
        "http_method",
        "url",
        "request_body",
        "event_time",
        _is_new(),
    )


def ingest_sensor_attacks(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate and store sensor attacks from external source IPs that are not allowlisted."""
    data = Dataset(spark, data_dir)
    store = Store(spark, resolve_output_folder(spark, output))
    ingest.merge_sensor_attacks(store, data.feed(SENSOR), data.allowlist())
    sensor_attacks = store.sensor_attacks.read()
    return sensor_attacks.select(
        "event_id", "src_ip", "dst_ip", "event_time", "attack_type"
    )


def load_allowlist(
    spark: SparkSession,
    data_dir: str,
    *,
    list_file: str | None = None,
    description: str = lists.DEFAULT_DESCRIPTION,
    output: str | None = None,
) -> DataFrame:
    """Validate the allowlist file and merge its valid entries into the allowlist table."""
    lines = lists.read_lines(
        spark, list_file or Dataset(spark, data_dir).list_file("allowlist")
    )
    entries = lists.parse_allowlist(lines, description)
    ingest.merge_allowlist(Store(spark, resolve_output_folder(spark, output)), entries)
    return entries


def write_live_request_logs(
    spark: SparkSession, data_dir: str, *, batch_id: int = 0, output: str | None = None
) -> DataFrame:
    """Write one batch of live access logs for attacker requests that are not yet stored."""
    data = Dataset(spark, data_dir)
    store = Store(spark, resolve_output_folder(spark, output))
    audit_feed = data.feed(AUDIT)
    known_requests = _read_known_events(data, store, "requests")
    attackers = _attackers(
        data.feed(ALERT), _read_known_events(data, store, "credentials")
    )
    attacker_requests = traffic.filter_attacker_traffic(
        audit_feed.filter(traffic.is_loggable()), attackers
    )
    log_lines = materialize(
        build_live_log_lines(
            ingest.filter_new_events(attacker_requests, known_requests, audit_feed)
        )
    )
    BatchJournal(store.root, batch_id).write_live_logs(log_lines)
    return log_lines.drop("arrival_seq")


def write_alert_notices(
    spark: SparkSession,
    data_dir: str,
    *,
    batch_id: int = 0,
    reveal: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Write a batch of notices, one per attack or weak-password finding that is not yet stored."""
    data = Dataset(spark, data_dir)
    store = Store(spark, resolve_output_folder(spark, output))
    feed = data.feed(ALERT)
    known_attacks, known_credentials = (
        _read_known_events(data, store, name) for name in ("attacks", "credentials")
    )
    new_attacks = ingest.filter_new_events(
        alerts.filter_attack_alerts(feed, known_credentials), known_attacks, feed
    )
    new_findings = ingest.filter_new_events(
        alerts.filter_weak_password_alerts(feed), known_credentials, feed
    )
    notices = materialize(build_alert_notices(new_attacks, new_findings, reveal=reveal))
    BatchJournal(store.root, batch_id).write_notices(notices)
    return notices


def triage_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_at: datetime = _DEFAULT_STOP_AT,
    overlap_hours: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Ingest alerts until ``stop_at``, resume with overlapping polls, then replay the full feed.

    Runs share state only through the store. ``added_by`` identifies the run that wrote each row.
    """
    data = Dataset(spark, data_dir)
    root = resolve_output_folder(spark, output)
    Store(spark, root).import_history(**data.whole_history("attacks", "credentials"))
    feed = data.feed(ALERT)
    polled_at = col("polled_at")
    stop_time = in_utc(stop_at)
    resume_time = stop_time - timedelta(hours=overlap_hours)
    run_inputs = [
        feed.filter(polled_at < stop_time),
        feed.filter(polled_at >= resume_time),
        feed,
    ]
    for run_no, polls in enumerate(run_inputs, start=1):
        store = Store(spark, root)
        store.begin_run(run_no)
        ingest.merge_alerts(store, polls)
    events = Store(spark, root).events("attacks", "credentials")
    added_by = col("run_no").alias("added_by")
    return events.select("table_name", "event_id", "src_ip", "event_time", added_by)


def ingest_then_report(
    spark: SparkSession,
    data_dir: str,
    *,
    ends: Sequence[datetime] = _SHIFT_ENDS,
    hours: int = 24,
    output: str | None = None,
) -> DataFrame:
    """For each shift, ingest its polls and write the five main reports from the store.

    Reports cover the ``hours`` before the shift ends and are written to ``reports/shift-<number>``.
    The last shift also ingests all later polls, which may contain late-arriving events.
    """
    data = Dataset(spark, data_dir)
    root = resolve_output_folder(spark, output)
    Store(spark, root).import_history(**data.whole_history())
    shift_reports, is_ingested = [], lit(False)
    for shift_no, shift_end in enumerate(sorted(map(in_utc, ends)), start=1):
        is_due = col("polled_at") <= shift_end if shift_no < len(ends) else lit(True)
        polls = {
            name: feed.filter(is_due & ~is_ingested)
            for name, feed in data.feeds().items()
        }
        store = Store(spark, root)
        folder = ReportFolder(spark, f"{root}/reports/shift-{shift_no}")
        ingest.merge_polls(store, polls)
        exporter = Exporter(Dataset(spark, data_dir, store), folder)
        reports = exporter.main_reports(TimeRange.last_hours(hours, shift_end))
        shift_reports.append(reports.select(lit(shift_no).alias("round_no"), "*"))
        is_ingested = is_due
    return stack(shift_reports)


def _archive_store(store: Store, cutoff: datetime) -> None:
    is_old = col("event_time") < in_utc(cutoff)
    active_attackers = materialize(
        alerts.get_active_attackers(store.attacks.read().filter(~is_old))
    )

    def archive_table(table: EventTable) -> None:
        events = table.read()
        old_events = events.filter(is_old)
        recent_events = events.filter(~is_old | isnull("event_time"))
        old_by_src_ip = SkewedRows(old_events, ["src_ip"])
        retained_events = stack(
            [recent_events, old_by_src_ip.join(active_attackers, "left_semi")]
        )
        table.move_to_archive(
            old_by_src_ip.join(active_attackers, "left_anti"), retained_events
        )

    run_concurrently(
        store.spark,
        *(partial(archive_table, store.tables()[name]) for name in History._fields),
    )


def archive_old_events(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = LAST_STORE_WEEK,
    output: str | None = None,
) -> DataFrame:
    """Archive events before ``cutoff``, except those from source IPs that have attacked since."""
    store = Store(spark, resolve_output_folder(spark, output))
    store.import_history(**Dataset(spark, data_dir).whole_history())
    _archive_store(store, cutoff)
    events = store.events(*History._fields, with_archives=True)
    return events.select(
        "table_name", "event_id", "row_id", "src_ip", "event_time", "kept_in"
    )


def _join_messages(events: DataFrame, messages: DataFrame, key: list[str]) -> DataFrame:
    """Left join messages to events.

    Avoids shuffling the imported history when every message matches a new event.
    """
    new_events = events.filter(_is_new())
    imported_events = events.filter(~_is_new())
    if messages.select(key).join(new_events, key, "left_anti").isEmpty():
        return stack([new_events.join(messages, key, "left"), imported_events])
    return events.join(messages, key, "left")


def replay_after_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = STORE_END,
    batch_id: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Archive old events, then ingest overlapping polls without notifying on known events again.

    Returns every event with its storage location in ``kept_in`` and its notice or live log line,
    if any, in ``message``. Use a different ``batch_id`` for subsequent polls.
    """
    data = Dataset(spark, data_dir)
    store = Store(spark, resolve_output_folder(spark, output))
    store.import_history(**data.whole_history())
    _archive_store(store, cutoff)

    feed = data.feed(ALERT)
    journal = BatchJournal(store.root, batch_id, keeps_messages=True)
    attackers = _attackers(feed, store.credentials.known())
    ingest.merge_requests(store, data.feed(AUDIT), attackers, journal)
    ingest.merge_alerts(store, feed, journal)

    join_keys = ["table_name", "event_id"]
    events = store.events(*History._fields, with_archives=True)
    events_with_messages = _join_messages(events, journal.messages(spark), join_keys)
    return events_with_messages.select(
        *join_keys, "src_ip", "event_time", "kept_in", _is_new(), "message"
    )


def compact_store(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compact the store's files by event date and return daily statistics for each table."""
    store = Store(spark, resolve_output_folder(spark, output))
    store.compact(**Dataset(spark, data_dir).whole_history())
    events = store.events(*History._fields)
    return events.groupBy(
        "table_name", format_day("event_date").alias("event_day")
    ).agg(
        count("*").alias("row_count"),
        count_distinct("src_ip").alias("sources"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )
