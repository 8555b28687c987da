"""Store integrity checks. Externally written rows are unvalidated, and writers can conflict."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from wardlake.functions.addresses import is_private, is_valid
from wardlake.operators.keys import stack
from wardlake.operators.time_range import in_utc
from wardlake.reports.sources import distinct_sources
from wardlake.sinks.store import History

_UNIQUE_KEYS = ("event_id", "row_id")


def _violation_aggregates() -> list[Column]:
    return [count("*").alias("row_count"), F.min("row_id").alias("first_row_id")]


def _count_row_violations(events: DataFrame, end: datetime) -> DataFrame:
    """Count row-level violations per table and rule."""
    event_time = col("event_time")
    rules = {
        "bad_source": ~is_valid("src_ip"),
        "inside_source": (col("table_name") != "credentials") & is_private("src_ip"),
        "bad_target": ~is_valid("dst_ip"),
        "no_time": event_time.isNull(),
        "future_time": event_time > in_utc(end),
    }
    violated_rule = explode(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    violations = events.withColumn("finding", violated_rule).dropna(subset=["finding"])
    return violations.groupBy("table_name", "finding").agg(*_violation_aggregates())


def _count_duplicate_keys(events: DataFrame, key: str) -> DataFrame:
    duplicates = (
        events.groupBy("table_name", key)
        .agg(*_violation_aggregates())
        .filter(col("row_count") > 1)
    )
    return duplicates.withColumn("finding", lit(f"repeated_{key}"))


def check_store_integrity(history: History, end: datetime) -> DataFrame:
    """Return the number of violating rows and the lowest row ID per table and integrity rule.

    The rules cover malformed values, duplicate keys, attacks whose event ID is also in credentials,
    and requests whose source has no attacks. A row is counted under every rule that it violates.
    """
    tables = {
        name: df.withColumn("table_name", lit(name))
        for name, df in history._asdict().items()
    }
    events = stack(tables.values())
    attack_ids = (
        tables["attacks"]
        .groupBy("table_name", "event_id")
        .agg(*_violation_aggregates())
    )
    overlapping_ids = attack_ids.join(
        history.credentials.select("event_id").distinct(), "event_id"
    )
    request_sources = (
        tables["requests"].groupBy("table_name", "src_ip").agg(*_violation_aggregates())
    )
    orphan_sources = request_sources.join(
        distinct_sources(history.attacks), "src_ip", "left_anti"
    )
    findings = [
        _count_row_violations(events, end),
        *(_count_duplicate_keys(events, key) for key in _UNIQUE_KEYS),
        overlapping_ids.withColumn("finding", lit("also_weak_password")),
        orphan_sources.withColumn("finding", lit("source_never_attacked")),
    ]
    return (
        stack(findings)
        .groupBy("table_name", "finding")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_row_id").alias("first_row_id"),
        )
    )
