"""Routing for threat sensor reports. Unlike platform alerts, these are subject to the allowlist."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, replace, substring_index, when

from wardlake import schemas
from wardlake.functions.addresses import is_private, is_valid
from wardlake.functions.text import parse_unsigned_int
from wardlake.functions.times import parse_time, utc_date
from wardlake.operators.networks import exclude_allowlisted, flag_allowlisted
from wardlake.triage.alerts import (
    WEAK_PASSWORD,
    is_attack_candidate,
    with_valid_event_time,
)

# Weak-password payload format: "<service>账户:<rest>". The keyword is Chinese for "account".
ACCOUNT_KEYWORD = "账户"
LABEL_SEPARATOR = " : "

_MAX_ID_DIGITS = 18
_TRIAGE_ROUTES = (
    "weak_passwords",
    "unroutable",
    "from_private",
    "allowlisted",
    "attacks",
)


def parse_sensor_event_id() -> Column:
    """Parse ``event_id`` as the sensor's numeric ID, returning null if it is invalid."""
    return parse_unsigned_int("event_id", _MAX_ID_DIGITS)


def build_attack_label() -> Column:
    """Concatenate a report's category and signature, returning null if either is null."""
    return concat("category", lit(LABEL_SEPARATOR), "signature")


def extract_payload_service() -> Column:
    """Extract the service name from a weak-password report's payload."""
    return replace(substring_index("payload", ":", 1), lit(ACCOUNT_KEYWORD))


def sensor_attacks(reports: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Return attacks from untrusted sources in the store's schema, including duplicates."""
    attacks = reports.withColumn("event_id", parse_sensor_event_id()).filter(
        is_attack_candidate("category")
    )
    return exclude_allowlisted(
        attacks.select(
            *schemas.ARRIVAL_ORDER,
            "event_id",
            "src_ip",
            "dst_ip",
            parse_time("event_time").alias("event_time"),
            build_attack_label().alias("attack_type"),
            lit(schemas.SENSOR).alias("feed"),
        ),
        allowlist,
    )


def filter_weak_password_reports(reports: DataFrame) -> DataFrame:
    """Return weak-password reports from any source, with a ``service`` column added."""
    findings = reports.filter(col("category") == WEAK_PASSWORD)
    return findings.withColumn("service", extract_payload_service())


def find_unroutable_reports(reports: DataFrame) -> DataFrame:
    """Return potential attacks with an invalid ID or source IP or no category, with a ``reason``."""
    reason = (
        when(parse_sensor_event_id().isNull(), "bad_id")
        .when(col("category").isNull(), "no_category")
        .when(~is_valid("src_ip"), "bad_source")
    )
    potential_attacks = reports.filter(~col("category").eqNullSafe(WEAK_PASSWORD))
    return potential_attacks.withColumn("reason", reason).dropna(subset=["reason"])


def count_daily_reports_by_route(reports: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Count reports per UTC date, in total and by triage route, including duplicates.

    Reports with an unparseable timestamp are excluded.
    """
    event_date = utc_date("event_time").alias("event_date")
    is_weak_password = (col("category") == WEAK_PASSWORD).alias("is_weak")
    source_counts = (
        with_valid_event_time(reports)
        .groupBy(event_date, "src_ip", is_weak_password)
        .count()
    )
    route = (
        when(col("is_weak"), "weak_passwords")
        .when(col("is_weak").isNull() | ~is_valid("src_ip"), "unroutable")
        .when(is_private("src_ip"), "from_private")
        .when(col("is_allowlisted"), "allowlisted")
        .otherwise("attacks")
    )
    routed_counts = flag_allowlisted(source_counts, allowlist).withColumn(
        "route", route
    )
    return routed_counts.groupBy("event_date").agg(
        F.sum("count").alias("threats"),
        *(
            F.sum(when(col("route") == route_name, col("count")).otherwise(0)).alias(
                route_name
            )
            for route_name in _TRIAGE_ROUTES
        ),
    )
