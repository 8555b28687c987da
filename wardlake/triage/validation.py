"""Data quality checks that identify malformed records sent by the devices."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wardlake import schemas
from wardlake.functions.addresses import is_valid
from wardlake.functions.text import matching_condition_names
from wardlake.functions.times import parse_time
from wardlake.functions.web import parse_status_code
from wardlake.operators.keys import stack
from wardlake.sinks.store import with_record_json
from wardlake.triage.sensor import parse_sensor_event_id

_EVENT_TYPE_COLUMNS = {
    schemas.ALERT: "alert_name",
    schemas.AUDIT: "http_method",
    schemas.SENSOR: "category",
}


def _build_defect_checks(feed_name: str) -> dict[str, Column]:
    event_id = (
        parse_sensor_event_id() if feed_name == schemas.SENSOR else col("event_id")
    )
    checks = {
        "bad_id": event_id.isNull(),
        "no_kind": col(_EVENT_TYPE_COLUMNS[feed_name]).isNull(),
        "bad_source": ~is_valid("src_ip"),
        "bad_target": ~is_valid("dst_ip"),
        "bad_time": parse_time("event_time").isNull(),
    }
    if feed_name == schemas.AUDIT:
        checks["no_url"] = col("dst_port").isNull() | col("uri").isNull()
        checks["bad_status"] = parse_status_code("status_code").isNull()
    return checks


def _find_invalid_feed_records(records: DataFrame, feed_name: str) -> DataFrame:
    checks = _build_defect_checks(feed_name)
    invalid_records = with_record_json(
        records.filter(reduce(operator.or_, checks.values()))
    )
    return invalid_records.withColumn(
        "defects", matching_condition_names(checks)
    ).select(
        lit(feed_name).alias("feed"), "arrival_seq", "event_id", "defects", "record"
    )


def find_invalid_records(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return each invalid record with all its ``defects``. Duplicates are validated independently."""
    return stack(
        _find_invalid_feed_records(records, feed_name)
        for feed_name, records in feeds.items()
    )
