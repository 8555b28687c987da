"""Merge steps that load raw records into the store, shared by the batch and streaming jobs.

Tables are append-only and keep the first arrival of each event, so every step is idempotent: it
can be rerun after a complete or interrupted run without losing or duplicating an event.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from wardlake.functions.times import parse_time
from wardlake.operators.keys import first_per_key, stack, unseen
from wardlake.runtime.scratch import materialize
from wardlake.runtime.threads import run_concurrently
from wardlake.schemas import ALERT, AUDIT, SENSOR
from wardlake.sinks.events import arrival_order_columns
from wardlake.sinks.store import Store
from wardlake.sources import lists, responses
from wardlake.triage import alerts, sensor, traffic
from wardlake.triage.journal import (
    BatchJournal,
    build_alert_notices,
    build_live_log_lines,
)

_FINDING_COLUMNS = (
    "event_id",
    "src_ip",
    "dst_ip",
    "event_time",
    "service",
    "username",
    "passwd",
)


def deduplicate_events(records: DataFrame) -> DataFrame:
    """Deduplicate records by ``event_id``, keeping the first to arrive."""
    return first_per_key(records, ["event_id"], arrival_order_columns(records))


def filter_new_events(
    records: DataFrame, existing: DataFrame, feed: DataFrame | None = None
) -> DataFrame:
    """Deduplicate ``records``, which come from ``feed``, and drop events already in ``existing``."""
    return unseen(deduplicate_events(records), existing, ["event_id"], feed)


def _to_credential_rows(findings: DataFrame, feed_name: str) -> DataFrame:
    rows = findings.select(
        *arrival_order_columns(findings),
        *_FINDING_COLUMNS,
        lit(feed_name).alias("feed")
    )
    return rows.withColumn("event_time", parse_time("event_time"))


def merge_attacks(store: Store, feed: DataFrame, credentials: DataFrame) -> None:
    """Append the alert feed's new attacks, excluding the weak-password IDs in ``credentials``."""
    new_attacks = store.attacks.unseen(
        deduplicate_events(alerts.filter_attack_alerts(feed, credentials)), feed
    )
    run_concurrently(
        store.spark,
        lambda: store.attacks.append(alerts.to_attack_rows(new_attacks)),
        lambda: store.reject(alert=alerts.filter_unroutable_alerts(feed)),
    )


def store_alerts(
    store: Store,
    feed: DataFrame,
    attacks: DataFrame,
    weak_password_alerts: DataFrame,
    journal: BatchJournal | None = None,
) -> None:
    """Append the new events in ``attacks`` (filtered from ``feed``) and ``weak_password_alerts``."""
    new_attacks = store.attacks.unseen(deduplicate_events(attacks), feed)
    new_findings = store.credentials.unseen(
        deduplicate_events(weak_password_alerts), weak_password_alerts
    )
    if journal:
        tasks = (partial(materialize, df) for df in (new_attacks, new_findings))
        new_attacks, new_findings = run_concurrently(store.spark, *tasks)
        journal.write_notices(
            build_alert_notices(new_attacks, new_findings, reveal=journal.reveal)
        )
    run_concurrently(
        store.spark,
        lambda: store.attacks.append(alerts.to_attack_rows(new_attacks)),
        lambda: store.credentials.append(_to_credential_rows(new_findings, ALERT)),
    )


def merge_alerts(
    store: Store, feed: DataFrame, journal: BatchJournal | None = None
) -> None:
    """Append the alert feed's new attacks and weak-password findings; reject unroutable alerts."""
    attacks = alerts.filter_attack_alerts(feed, store.credentials.known())
    run_concurrently(
        store.spark,
        lambda: store_alerts(
            store, feed, attacks, alerts.filter_weak_password_alerts(feed), journal
        ),
        lambda: store.reject(alert=alerts.filter_unroutable_alerts(feed)),
    )


def _store_findings(store: Store, findings_by_feed: Mapping[str, DataFrame]) -> None:
    """Append each feed's new weak-password findings, preferring the alert feed for duplicate IDs."""
    rows = stack(
        _to_credential_rows(df, feed_name) for feed_name, df in findings_by_feed.items()
    )
    rows_with_id = rows.dropna(subset=["event_id"]).withColumn(
        "is_sensor", col("feed") == SENSOR
    )
    deduplicated = first_per_key(
        rows_with_id, ["event_id"], ["is_sensor", *arrival_order_columns(rows)]
    )
    store.credentials.append_new(deduplicated, rows_with_id)


def _missing_id_rejects(records: DataFrame) -> DataFrame:
    return records.filter(isnull("event_id")).withColumn("reason", lit("no_id"))


def merge_credentials(
    store: Store, alert_feed: DataFrame, sensor_feed: DataFrame
) -> None:
    """Append both feeds' new weak-password findings, preferring the alert feed for duplicate IDs."""
    alert_findings = alert_feed.filter(col("alert_name") == alerts.WEAK_PASSWORD)
    sensor_findings = sensor.filter_weak_password_reports(sensor_feed)
    run_concurrently(
        store.spark,
        lambda: _store_findings(
            store, {ALERT: alert_findings, SENSOR: sensor_findings}
        ),
        lambda: store.reject(
            alert=_missing_id_rejects(alert_findings),
            sensor=_missing_id_rejects(sensor_findings),
        ),
    )


def store_requests(
    store: Store,
    events: DataFrame,
    audit: DataFrame,
    journal: BatchJournal | None = None,
) -> None:
    """Append new ``events``, which must be a deduplicated subset of ``audit``, to the request log."""
    new_requests = store.requests.unseen(events, audit)
    if journal:
        new_requests = materialize(new_requests)
        journal.write_live_logs(build_live_log_lines(new_requests))
    store.requests.append(traffic.to_request_log_rows(new_requests))


def merge_requests(
    store: Store,
    audit: DataFrame,
    attackers: DataFrame,
    journal: BatchJournal | None = None,
) -> None:
    """Append new web requests from the given attackers."""
    attackers = materialize(attackers)
    events = deduplicate_events(
        traffic.filter_attacker_traffic(audit.filter(traffic.is_loggable()), attackers)
    )
    run_concurrently(
        store.spark,
        lambda: store_requests(store, events, audit, journal),
        lambda: store.reject(
            audit=traffic.filter_attacker_traffic(_missing_id_rejects(audit), attackers)
        ),
    )


def merge_polls(store: Store, feeds: Mapping[str, DataFrame]) -> None:
    """Merge the three feeds: attacks and attacker requests first, then weak-password findings."""
    known_credentials = store.credentials.known()
    attackers = alerts.get_active_attackers(
        alerts.filter_attack_alerts(feeds[ALERT], known_credentials)
    )
    run_concurrently(
        store.spark,
        lambda: merge_attacks(store, feeds[ALERT], known_credentials),
        lambda: merge_requests(store, feeds[AUDIT], attackers),
    )
    merge_credentials(store, feeds[ALERT], feeds[SENSOR])


def _store_sensor_attacks(store: Store, feed: DataFrame, allowlist: DataFrame) -> None:
    attacks = deduplicate_events(sensor.sensor_attacks(feed, allowlist))
    store.sensor_attacks.append_new(
        attacks, feed.select(sensor.parse_sensor_event_id().alias("event_id"))
    )


def merge_sensor_attacks(store: Store, feed: DataFrame, allowlist: DataFrame) -> None:
    """Append new sensor attacks whose source does not match a valid allowlist entry."""
    run_concurrently(
        store.spark,
        lambda: _store_sensor_attacks(store, feed, allowlist),
        lambda: store.reject(sensor=sensor.find_unroutable_reports(feed)),
    )


def merge_sensor_reports(store: Store, feed: DataFrame, allowlist: DataFrame) -> None:
    """Append the sensor's new attacks from untrusted sources and its new weak-password findings."""
    findings = sensor.filter_weak_password_reports(feed)
    rejects = stack(
        [sensor.find_unroutable_reports(feed), _missing_id_rejects(findings)]
    )
    run_concurrently(
        store.spark,
        lambda: _store_sensor_attacks(store, feed, allowlist),
        lambda: _store_findings(store, {SENSOR: findings}),
        lambda: store.reject(sensor=rejects),
    )


def merge_allowlist(store: Store, entries: DataFrame) -> None:
    """Append new valid entries to the allowlist table and reject the invalid ones."""
    rejects = entries.filter(~col("is_usable")).select(
        "entry", lit("unusable").alias("reason")
    )
    run_concurrently(
        store.spark,
        lambda: store.allowlist.append_new(lists.filter_usable_entries(entries)),
        lambda: store.reject(allowlist=rejects),
    )


def quarantine_responses(store: Store, parsed_responses: DataFrame) -> None:
    """Quarantine failed responses unmodified, along with the failure reason."""
    store.failed_responses.append_new(
        responses.filter_failed_responses(parsed_responses)
    )
