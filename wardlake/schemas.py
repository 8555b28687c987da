"""Explicit schemas for all inputs. Schema inference is never used."""

ALERT = "alert"
AUDIT = "audit"
SENSOR = "sensor"
RAW_RESPONSES = "responses"

# Device fields are read as strings until a job validates them, because any of them can be malformed.
_DELIVERY_FIELDS = (
    "arrival_seq BIGINT, polled_at TIMESTAMP, event_id STRING, src_ip STRING, dst_ip STRING, "
    "event_time STRING"
)
FEED_SCHEMAS = {
    ALERT: (
        f"{_DELIVERY_FIELDS}, alert_name STRING, longitude STRING, latitude STRING, geo_address STRING, "
        "service STRING, username STRING, passwd STRING"
    ),
    AUDIT: (
        f"{_DELIVERY_FIELDS}, dst_port STRING, http_method STRING, uri STRING, status_code STRING, "
        "request_body STRING, direction STRING"
    ),
    SENSOR: (
        f"{_DELIVERY_FIELDS}, category STRING, signature STRING, payload STRING, username STRING, "
        "passwd STRING"
    ),
}
BRANCH_FEED = f"{_DELIVERY_FIELDS}, alert_name STRING, device STRING"
ARRIVAL_ORDER = ("polled_at", "arrival_seq")

RESPONSES = "response_id BIGINT, feed STRING, polled_at TIMESTAMP, response_body STRING"
LANDING_SCHEMAS = FEED_SCHEMAS | {RAW_RESPONSES: RESPONSES}

_STORED_EVENT_FIELDS = (
    "row_id BIGINT, src_ip STRING, dst_ip STRING, event_time TIMESTAMP"
)
ATTACKS = (
    f"event_id STRING, {_STORED_EVENT_FIELDS}, longitude STRING, latitude STRING, geo_address STRING, "
    "attack_type STRING"
)
REQUESTS = (
    f"event_id STRING, {_STORED_EVENT_FIELDS}, status_code INT, http_method STRING, url STRING, "
    "request_body STRING"
)
CREDENTIALS = f"event_id STRING, {_STORED_EVENT_FIELDS}, service STRING, username STRING, passwd STRING"
SENSOR_ATTACKS = f"event_id BIGINT, {_STORED_EVENT_FIELDS}, attack_type STRING"

LIST_LINES = "line_text STRING"

_LOOKUP_FIELDS = "lookup_id BIGINT, fetched_at TIMESTAMP"
REVERSE_IP_PAGES = f"{_LOOKUP_FIELDS}, ip STRING, html STRING"
SITE_TITLES = f"{_LOOKUP_FIELDS}, domain_name STRING, title STRING"
WHOIS_RECORDS = f"{_LOOKUP_FIELDS}, domain_name STRING, whois_text STRING"
