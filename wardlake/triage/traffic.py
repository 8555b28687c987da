"""Filters and transformations that extract attacker web requests from the audit feed."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, lit, when

from wardlake import schemas
from wardlake.functions.addresses import is_valid
from wardlake.functions.times import parse_time
from wardlake.functions.web import clean_body, build_request_url, parse_status_code
from wardlake.operators.joins import salted_join
from wardlake.operators.time_range import in_utc
from wardlake.triage.alerts import get_active_attackers, filter_attack_alerts

# The platform's code for the flow direction to collect, and the HTTP methods to log.
COLLECTED_DIRECTION = "10"
LOGGED_METHODS = ("GET", "HEAD", "POST")


def is_collected_direction() -> Column:
    """Check an audit record's flow direction. Null passes: the platform has already filtered it."""
    direction = col("direction")
    return direction.isNull() | (direction == COLLECTED_DIRECTION)


def is_visit() -> Column:
    """Check whether an audit record has an event ID and the collected flow direction."""
    return col("event_id").isNotNull() & is_collected_direction()


def is_loggable() -> Column:
    """Check whether an audit record belongs in the request log, assuming it is from an attacker."""
    return is_visit() & col("http_method").isin(*LOGGED_METHODS)


def filter_attacker_traffic(audit: DataFrame, attackers: DataFrame) -> DataFrame:
    """Semi-join audit records to ``attackers`` on ``src_ip``, regardless of time or destination."""
    return salted_join(audit, attackers, ["src_ip"], "left_semi").select(audit.columns)


def get_unroutable_reason() -> Column:
    """Return the reject reason for an audit record with no ID or an invalid source IP, else null."""
    return when(col("event_id").isNull(), "no_id").when(
        ~is_valid("src_ip"), "bad_source"
    )


def to_request_log_rows(requests: DataFrame) -> DataFrame:
    """Derive the request log columns from audit records. Only POST requests keep their body."""
    is_post = col("http_method") == "POST"
    return requests.withColumns(
        {
            "status_code": parse_status_code("status_code"),
            "url": build_request_url("dst_ip", "dst_port", "uri"),
            "request_body": when(is_post, clean_body("request_body")).otherwise(""),
            "event_time": parse_time("event_time"),
            "feed": lit(schemas.AUDIT),
        }
    )


def is_in_fetch_window(start: datetime, end: datetime) -> Column:
    """Check if the raw ``event_time`` is in the window. Unlike report ranges, both ends are inclusive."""
    raw_time = col("event_time")
    start_utc = in_utc(start)
    end_utc = in_utc(end)
    # Valid timestamps start with the date, so this filter is pushed down to Parquet and skips parsing.
    in_date_range = (raw_time >= str(start_utc.date())) & (
        raw_time < str(end_utc.date() + timedelta(days=1))
    )
    return in_date_range & parse_time(raw_time).between(start_utc, end_utc)


def count_events_per_attacker(
    alerts: DataFrame, audit: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count distinct audit events, for any HTTP method, per attacker active in the window."""
    in_window = is_in_fetch_window(start, end)
    attackers = get_active_attackers(filter_attack_alerts(alerts, among=in_window))
    events = audit.filter(is_collected_direction() & in_window).select(
        "src_ip", "event_id"
    )
    counts = events.groupBy("src_ip").agg(count_distinct("event_id").alias("records"))
    return attackers.join(counts, "src_ip", "left").fillna(0, ["records"])
