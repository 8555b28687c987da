"""Sketch-based traffic metrics, for cases where exact aggregation would shuffle nearly every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    lit,
    when,
    xxhash64,
)

from wardlake.analytics.trends import ROLLUP_WILDCARD
from wardlake.functions.times import utc_date
from wardlake.functions.web import url_path
from wardlake.runtime.scratch import materialize
from wardlake.triage.alerts import with_valid_event_time

SOURCES_STANDARD_ERROR = 0.02
HEAVY_HITTER_MIN_SHARE = 0.002


def estimate_sources_per_server(
    audit: DataFrame, standard_error: float = SOURCES_STANDARD_ERROR
) -> DataFrame:
    """Estimate each server's distinct source IPs per UTC day and overall, using HyperLogLog++."""
    return (
        with_valid_event_time(audit.dropna(subset=["dst_ip", "src_ip"]))
        .withColumn("day", utc_date("event_time"))
        .groupingSets([["dst_ip", "day"], ["dst_ip"]], "dst_ip", "day")
        .agg(
            count("*").alias("records"),
            approx_count_distinct("src_ip", standard_error).alias("approx_sources"),
        )
        .withColumn(
            "event_day", coalesce(col("day").cast("string"), lit(ROLLUP_WILDCARD))
        )
        .select("dst_ip", "event_day", "records", "approx_sources")
    )


def find_heavy_hitter_paths(
    requests: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return the URL paths that account for at least ``min_share`` of requests with a non-null path.

    A frequent-items sketch yields at most ``2 / min_share`` candidates, with no false negatives.
    A second scan counts the candidates exactly and groups all other paths under a null key, so
    rare paths are never shuffled.
    """
    path = col("url_path")
    paths = requests.select(url_path("url").alias("url_path")).dropna()
    candidate_hashes = paths.select(xxhash64(path).alias("code")).freqItems(
        ["code"], min_share / 2
    )
    is_candidate = xxhash64(path).isin(candidate_hashes.first()[0])
    counts = materialize(
        paths.groupBy(when(is_candidate, path).alias("url_path")).agg(
            count("*").alias("approx_requests")
        )
    )
    total = counts.agg(F.sum("approx_requests")).scalar()
    return counts.filter(
        path.isNotNull() & (col("approx_requests") / total >= min_share)
    )
