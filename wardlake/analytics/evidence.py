"""Time-based correlation of alerts, requests and logins by source IP."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_seconds

from wardlake.functions.times import DAY, HOUR, truncate_to_seconds
from wardlake.functions.web import is_success_status, url_path
from wardlake.operators.joins import lookup_join
from wardlake.operators.timeline import WindowCount, count_events_in_windows, asof_join
from wardlake.runtime.scratch import materialize

MIN_DENIED_POSTS = 5


def join_preceding_attacks(
    requests: DataFrame, attacks: DataFrame, window_seconds: int = HOUR
) -> DataFrame:
    """As-of join each request to its source's latest attack in the preceding ``window_seconds``."""
    matched = asof_join(
        requests.select("event_id", "src_ip", "event_time"),
        attacks.select("event_id", "src_ip", "event_time", "row_id", "attack_type"),
        ["src_ip"],
        window_seconds,
        tie_break="row_id",
    )
    return matched.select(
        "event_id",
        "src_ip",
        col("latest.event_id").alias("attack_id"),
        "latest.attack_type",
        (unix_seconds("event_time") - unix_seconds("latest.event_time")).alias(
            "seconds_after"
        ),
    )


def count_requests_around_attacks(
    attacks: DataFrame, requests: DataFrame, window_seconds: int = HOUR
) -> DataFrame:
    """Count requests from the same source in the ``window_seconds`` before and after each attack.

    A request in the same second as the attack counts as after it.
    """
    count_specs = {
        "requests_before": WindowCount(-window_seconds, -1),
        "requests_after": WindowCount(0, window_seconds),
        "answered_after": WindowCount(
            0, window_seconds, is_success_status("status_code")
        ),
    }
    alerts = attacks.select("event_id", "src_ip", "event_time")
    return count_events_in_windows(alerts, requests, ["src_ip"], count_specs).drop(
        "event_time"
    )


def compute_detection_delays(attacks: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each attacker's detection delay and its total and successful pre-alert requests.

    Attackers without requests are excluded. If the first alert is at or before the first request,
    the delay is zero or negative and both counts are zero.
    """
    is_before_alert = col("event_time") < col("first_alert")
    first_alert = truncate_to_seconds(F.min("event_time")).alias("first_alert")
    first_alert_by_source = attacks.groupBy("src_ip").agg(first_alert)
    first_request = truncate_to_seconds(F.min("event_time"))
    return (
        lookup_join(
            requests.select("src_ip", "event_time", "status_code"),
            first_alert_by_source,
            ["src_ip"],
        )
        .dropna(subset=["event_time", "first_alert"])
        .groupBy("src_ip", "first_alert")
        .agg(
            first_request.alias("first_request"),
            (unix_seconds("first_alert") - unix_seconds(first_request)).alias(
                "delay_seconds"
            ),
            count_if(is_before_alert).alias("requests"),
            count_if(is_before_alert & is_success_status("status_code")).alias(
                "answered"
            ),
        )
        .select(
            "src_ip",
            "first_request",
            "first_alert",
            "delay_seconds",
            "requests",
            "answered",
        )
    )


def find_logins_after_attacks(
    credentials: DataFrame, attacks: DataFrame, window_seconds: int = DAY
) -> DataFrame:
    """Find weak-password logins whose source attacked in the preceding ``window_seconds``."""
    logins = credentials.select(
        "event_id", "src_ip", "dst_ip", "service", "username", "event_time"
    )
    attacks = attacks.select("src_ip", "dst_ip", "event_time", "row_id")
    # Few attackers ever log in, so semi-join first: the three passes below reuse a much smaller table.
    login_sources = logins.select("src_ip").distinct()
    candidate_attacks = materialize(
        lookup_join(attacks, login_sources, ["src_ip"], "left_semi")
    )
    matched = asof_join(
        logins, candidate_attacks, ["src_ip"], window_seconds, tie_break="row_id"
    )
    suspicious_logins = materialize(matched.dropna(subset=["latest"]))

    def count_prior_attacks(output_col: str, *keys: str) -> DataFrame:
        return count_events_in_windows(
            suspicious_logins,
            candidate_attacks,
            keys,
            {output_col: WindowCount(-window_seconds, 0)},
        )

    same_target_counts = count_prior_attacks("same_target_attacks", "src_ip", "dst_ip")
    return (
        count_prior_attacks("prior_attacks", "src_ip")
        .join(same_target_counts.select("event_id", "same_target_attacks"), "event_id")
        .withColumn("last_attack_time", truncate_to_seconds("latest.event_time"))
        .drop("latest")
    )


def find_brute_force_logins(
    requests: DataFrame, min_denied: int = MIN_DENIED_POSTS, window_seconds: int = HOUR
) -> DataFrame:
    """Find accepted POSTs preceded by at least ``min_denied`` denied POSTs within ``window_seconds``.

    Denied POSTs (401 or 403) must have the same source, server and path. A successful login
    returns either a page or a redirect, so statuses 200 to 303 count as accepted.
    """
    status = col("status_code")
    posts = requests.filter(col("http_method") == "POST").withColumn(
        "path", url_path("url")
    )
    accepted_posts = posts.filter(status.between(200, 303))
    denied_counts = count_events_in_windows(
        accepted_posts.select(
            "event_id", "src_ip", "dst_ip", "event_time", "url", "path"
        ),
        posts.filter(status.isin(401, 403)),
        ["src_ip", "dst_ip", "path"],
        {"denied_before": WindowCount(-window_seconds, 0)},
    )
    return denied_counts.filter(col("denied_before") >= min_denied).drop("path")
