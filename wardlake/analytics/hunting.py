"""Threat hunting in web traffic for activity that the devices did not alert on."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    contains,
    count,
    count_distinct,
    count_if,
    every,
    inline,
    isnotnull,
    lit,
    when,
)

from wardlake.functions.addresses import is_external
from wardlake.functions.text import ascii_lower, null_to_empty
from wardlake.functions.times import parse_time
from wardlake.functions.web import percent_decode, uri_path
from wardlake.operators.joins import lookup_join
from wardlake.operators.networks import exclude_allowlisted
from wardlake.schemas import ARRIVAL_ORDER
from wardlake.triage.ingest import deduplicate_events
from wardlake.triage.traffic import is_visit

# Path traversal, script injection and two forms of SQL injection.
COMMON_INDICATORS = ("../", "<script", "union select", "' or '")
MIN_MISSING_PATHS = 3

_SEARCH_COLUMNS = {"in_url": "url", "in_body": "request_body"}


def find_indicators(
    requests: DataFrame, indicators: Sequence[str] = COMMON_INDICATORS
) -> DataFrame:
    """Return one row per request and indicator found in its URL or body.

    Both fields are percent-decoded once and searched in full, ignoring ASCII case.
    """
    if not indicators:
        raise ValueError("give at least one indicator")
    decoded = requests.withColumns(
        {c: percent_decode(null_to_empty(c)) for c in _SEARCH_COLUMNS.values()}
    )
    lowercased = decoded.withColumns(
        {c: ascii_lower(c) for c in _SEARCH_COLUMNS.values()}
    )
    unique_indicators = list(dict.fromkeys(indicators))
    search_terms = [
        indicator.encode().lower().decode() for indicator in unique_indicators
    ]
    # A single array literal keeps the generated code small regardless of the number of indicators.
    indicator_array = arrays_zip(
        lit(unique_indicators).alias("indicator_text"),
        lit(search_terms).alias("needle"),
    )
    return (
        lowercased.select("*", inline(indicator_array))
        .withColumns(
            {
                flag: contains(column, "needle")
                for flag, column in _SEARCH_COLUMNS.items()
            }
        )
        .filter(col("in_url") | col("in_body"))
        .select("event_id", "indicator_text", "src_ip", *_SEARCH_COLUMNS)
    )


def find_unalerted_scanners(
    audit: DataFrame,
    alerted: DataFrame,
    allowlist: DataFrame,
    min_missing_paths: int = MIN_MISSING_PATHS,
) -> DataFrame:
    """Find external IPs with many distinct 404 paths that are neither allowlisted nor ``alerted``.

    Audit events are deduplicated, keeping the first delivery.
    """
    is_not_found = col("status_code") == "404"
    records = audit.filter(is_visit() & is_external("src_ip")).select(
        "event_id",
        *ARRIVAL_ORDER,
        "src_ip",
        is_not_found.alias("is_missing"),
        when(is_not_found, uri_path("uri")).alias("missing_path"),
    )
    scanners = (
        deduplicate_events(records)
        .groupBy("src_ip")
        .agg(
            count("*").alias("requests"),
            count_if("is_missing").alias("not_found"),
            count_distinct("missing_path").alias("missing_paths"),
        )
        .filter(col("missing_paths") >= min_missing_paths)
        .join(alerted.select("src_ip").distinct(), "src_ip", "left_anti")
    )
    return exclude_allowlisted(scanners, allowlist)


def find_attacker_only_paths(audit: DataFrame, attacks: DataFrame) -> DataFrame:
    """Find the paths that a host served (2xx) to sources in ``attacks`` but no other external IP.

    Audit events are deduplicated, keeping the first delivery. Paths are not normalized.
    """
    is_served = col("status_code").rlike(r"\A2[0-9]{2}\z") & col("dst_ip").isNotNull()
    records = audit.filter(is_visit() & is_external("src_ip")).select(
        "event_id",
        *ARRIVAL_ORDER,
        "src_ip",
        "dst_ip",
        when(is_served, uri_path("uri")).alias("url_path"),
        (col("http_method") == "POST").alias("is_post"),
        parse_time("event_time").alias("event_time"),
    )
    per_source = (
        deduplicate_events(records)
        .dropna(subset=["url_path"])
        .groupBy("dst_ip", "url_path", "src_ip")
        .agg(
            count("*").alias("requests"),
            count_if("is_post").alias("posts"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    attackers = attacks.select("src_ip", lit(True).alias("is_attacker")).distinct()
    return (
        lookup_join(per_source, attackers, ["src_ip"], "left")
        .groupBy("dst_ip", "url_path")
        .agg(
            F.sum("requests").alias("requests"),
            count("*").alias("attackers"),
            F.sum("posts").alias("posts"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            every(isnotnull("is_attacker")).alias("is_exclusive"),
        )
        .filter("is_exclusive")
        .drop("is_exclusive")
    )
