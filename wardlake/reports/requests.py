"""Reports on stored web requests from attackers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from wardlake.functions.lines import format_stored_request_line
from wardlake.operators.time_range import ALL_TIME, TimeRange


def filter_requests_by_source(
    requests: DataFrame, src_ip: str, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Return all requests from ``src_ip`` in the time range, using an exact string match."""
    source_requests = time_range.filter(requests).filter(col("src_ip") == src_ip)
    return source_requests.select(
        "event_id",
        "dst_ip",
        "event_time",
        "http_method",
        "url",
        "status_code",
        "request_body",
    )


def count_requests_per_attacker(
    requests: DataFrame, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Count requests in the time range for every logged source IP, with 0 for inactive IPs."""
    by_source = requests.dropna(subset=["src_ip"]).groupBy("src_ip")
    return by_source.agg(count_if(time_range.holds()).alias("requests"))


def attack_totals(requests: DataFrame, time_range: TimeRange = ALL_TIME) -> DataFrame:
    """Return one row counting all-time source IPs, plus active IPs and requests in the range."""
    return count_requests_per_attacker(requests, time_range).agg(
        count("*").alias("sources"),
        count_if(col("requests") > 0).alias("active_sources"),
        coalesce(F.sum("requests"), lit(0)).alias("requests"),
    )


def build_access_log(
    requests: DataFrame, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Return a ``log_line`` for each request in the time range with a non-null source IP."""
    valid_requests = time_range.filter(requests).dropna(subset=["src_ip"])
    return valid_requests.select(
        "src_ip", "row_id", "event_id", format_stored_request_line().alias("log_line")
    )
