"""Classification of monitoring platform alerts as attacks or weak-password findings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, unix_micros, when

from wardlake import schemas
from wardlake.functions.addresses import is_external, is_valid
from wardlake.functions.columns import once
from wardlake.functions.times import parse_time
from wardlake.operators.joins import lookup_join
from wardlake.operators.keys import prune_by_key_ranges, stack

# The alert name that both devices use for a login with a weak password.
WEAK_PASSWORD = "弱口令"

_MIN_POLL_TIME = -(2**63)
_GEO_COLUMNS = ("longitude", "latitude", "geo_address")


def is_attack_candidate(type_col: str = "alert_name") -> Column:
    """Return whether a record has an ID, a type other than weak password and an external source."""
    return (
        col("event_id").isNotNull()
        & (col(type_col) != WEAK_PASSWORD)
        & is_external("src_ip")
    )


def with_valid_event_time(records: DataFrame) -> DataFrame:
    """Parse ``event_time`` as a timestamp and drop the records where parsing fails."""
    parsed = records.withColumn("event_time", once(parse_time("event_time")))
    return parsed.dropna(subset=["event_time"])


def filter_attacks_with_valid_time(
    records: DataFrame, type_col: str = "alert_name"
) -> DataFrame:
    """Return the attack candidates with a valid ``event_time``, parsed as a timestamp."""
    return with_valid_event_time(records.filter(is_attack_candidate(type_col)))


def filter_weak_password_alerts(alerts: DataFrame) -> DataFrame:
    """Return the weak-password alerts that have an event ID, regardless of source IP."""
    return alerts.filter(
        col("event_id").isNotNull() & (col("alert_name") == WEAK_PASSWORD)
    )


def exclude_known_weak_passwords(
    candidates: DataFrame, findings: DataFrame, credentials: DataFrame | None = None
) -> DataFrame:
    """Drop the alerts whose event ID was reported as a weak password in an earlier poll.

    The platform can change an event's alert name between polls. Weak-password reports come from
    the feed's own ``findings`` and the stored ``credentials``. Reports from the same poll are
    ignored, and stored rows without a poll time are treated as older than every poll. Only poll
    times are compared, so the result does not depend on batch boundaries or replays.
    """
    reports = findings.select("event_id", "polled_at")
    if credentials is not None:
        stored = credentials.select(
            *(c for c in reports.columns if c in credentials.columns)
        )
        reports = stack(
            [reports, prune_by_key_ranges(stored, candidates, ["event_id"])]
        )
    min_poll_time = F.min(coalesce(unix_micros("polled_at"), lit(_MIN_POLL_TIME)))
    first_reports = reports.groupBy("event_id").agg(min_poll_time.alias("weak_since"))
    weak_since = col("weak_since")
    return (
        lookup_join(candidates, first_reports, ["event_id"], "left")
        .filter(weak_since.isNull() | (weak_since >= unix_micros("polled_at")))
        .select(candidates.columns)
    )


def filter_attack_alerts(
    alerts: DataFrame,
    credentials: DataFrame | None = None,
    *,
    among: Column | None = None
) -> DataFrame:
    """Return the attack alerts, including duplicates, that match the optional ``among`` filter.

    Known weak-password events are dropped; see :func:`exclude_known_weak_passwords`.
    """
    candidates = alerts.filter(
        is_attack_candidate() if among is None else is_attack_candidate() & among
    )
    return exclude_known_weak_passwords(
        candidates, filter_weak_password_alerts(alerts), credentials
    )


def get_active_attackers(attacks: DataFrame) -> DataFrame:
    """Return the distinct source IPs of attack alerts. Duplicate alerts keep a source active."""
    return attacks.select("src_ip").distinct()


def count_attacks_per_poll_and_source(attacks: DataFrame) -> DataFrame:
    """Count attack alerts per poll and source IP, including duplicates."""
    return attacks.groupBy("polled_at", "src_ip").agg(count("*").alias("alerts"))


def unroutable_reason() -> Column:
    """Return the rejection reason for an alert that has no key or cannot be routed, else null."""
    alert_name = col("alert_name")
    return (
        when(col("event_id").isNull(), "no_id")
        .when(alert_name.isNull(), "no_name")
        .when((alert_name != WEAK_PASSWORD) & ~is_valid("src_ip"), "bad_source")
    )


def filter_unroutable_alerts(alerts: DataFrame) -> DataFrame:
    """Return the alerts that have no key or cannot be routed, with a ``reason`` column."""
    return alerts.withColumn("reason", unroutable_reason()).dropna(subset=["reason"])


def to_attack_rows(attacks: DataFrame) -> DataFrame:
    """Map attack alerts to the store's schema, blanking all geolocation columns if any is null."""
    has_location = concat(*_GEO_COLUMNS).isNotNull()
    return attacks.withColumns(
        {
            **{
                name: when(has_location, col(name)).otherwise("")
                for name in _GEO_COLUMNS
            },
            "event_time": parse_time("event_time"),
            "attack_type": col("alert_name"),
            "feed": lit(schemas.ALERT),
        }
    )
