"""Exposure and risk metrics for the monitored hosts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    timestamp_seconds,
    unix_seconds,
)

from wardlake.functions.addresses import is_external, is_valid
from wardlake.functions.times import HOUR, period_index
from wardlake.functions.web import is_success_status
from wardlake.operators.joins import lookup_join
from wardlake.operators.keys import stack
from wardlake.operators.walks import find_earliest_arrivals, personalized_pagerank
from wardlake.reports.sources import distinct_sources
from wardlake.sinks.store import History

SURGE_MIN_ATTACKS = 10
SURGE_FACTOR = 4
PAGERANK_ITERATIONS = 20

_BASELINE_HOURS = 24


def compute_target_exposure(history: History) -> DataFrame:
    """Count attacks, requests, weak accounts and attacker logins per target host."""
    logins = history.credentials.groupBy("src_ip", "dst_ip").count()
    attacker_logins = lookup_join(
        logins, distinct_sources(history.attacks), ["src_ip"], "left_semi"
    )
    metrics = stack(
        [
            history.attacks.groupBy("dst_ip").agg(
                F.count("*").alias("attacks"),
                count_distinct("src_ip").alias("attackers"),
            ),
            history.requests.groupBy("dst_ip").agg(
                F.count("*").alias("requests"),
                count_if(is_success_status("status_code")).alias("answered"),
            ),
            history.credentials.groupBy("dst_ip").agg(
                count_distinct("service", "username").alias("weak_accounts")
            ),
            attacker_logins.groupBy("dst_ip").agg(
                F.sum("count").alias("attacker_logins")
            ),
        ]
    )
    totals = [F.sum(name).alias(name) for name in metrics.columns if name != "dst_ip"]
    return metrics.dropna(subset=["dst_ip"]).groupBy("dst_ip").agg(*totals).fillna(0)


def detect_attack_surges(
    attacks: DataFrame,
    min_attacks: int = SURGE_MIN_ATTACKS,
    factor: float = SURGE_FACTOR,
) -> DataFrame:
    """Return the hours in which a host's attack count is at least ``factor`` times its baseline.

    The baseline is the hourly mean over the previous 24 hours, with empty hours counted as zero.
    The first 24 hours of data are skipped because their baseline is incomplete.
    """
    valid_attacks = attacks.dropna(subset=["dst_ip", "event_time"])
    first_hour = valid_attacks.agg(period_index(F.min("event_time"), HOUR)).scalar()
    hourly = valid_attacks.groupBy(
        "dst_ip", period_index("event_time", HOUR).alias("hour")
    ).agg(F.count("*").alias("attacks"), count_distinct("src_ip").alias("attackers"))
    window = (
        Window.partitionBy("dst_ip").orderBy("hour").rangeBetween(-_BASELINE_HOURS, -1)
    )
    count = col("attacks")
    trailing_count = col("earlier")
    return (
        hourly.withColumn("earlier", coalesce(F.sum(count).over(window), lit(0)))
        .filter(col("hour") >= first_hour + _BASELINE_HOURS)
        .filter(
            (count >= min_attacks)
            & (count * _BASELINE_HOURS >= trailing_count * factor)
        )
        .select(
            "dst_ip",
            timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
            "attacks",
            "attackers",
            (trailing_count / _BASELINE_HOURS).alias("baseline"),
        )
    )


def compute_lateral_reach(credentials: DataFrame, attacks: DataFrame) -> DataFrame:
    """Find the hosts reachable from an attacker via a time-ordered chain of weak-password logins.

    Returns the minimum hop count and the earliest arrival time, which may come from a longer path.
    """
    logins = credentials.filter(col("src_ip") != col("dst_ip")).dropna(
        subset=["event_time"]
    )
    edges = logins.select("src_ip", "dst_ip", unix_seconds("event_time"))
    attackers = distinct_sources(attacks).toDF("src")
    return find_earliest_arrivals(edges.toDF("src", "dst", "second"), attackers).select(
        col("node").alias("host_ip"),
        "min_hops",
        timestamp_seconds("second").alias("earliest_time"),
    )


def compute_risk_rank(
    alerts: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Score each IP by personalized PageRank on the alert graph, seeded from external IPs."""
    edges = (
        alerts.select(col("src_ip").alias("src"), col("dst_ip").alias("dst"))
        .filter(col("src") != col("dst"))
        .filter(is_valid("src") & is_valid("dst"))
    )
    ranked = personalized_pagerank(edges, is_external("node"), iterations)
    return ranked.toDF("ip", "in_degree", "risk_score")
