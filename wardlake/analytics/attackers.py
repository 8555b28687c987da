"""Attacker behavior analytics: profiles, sessions and attack-type transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    unix_seconds,
)

from wardlake.functions.text import null_to_empty
from wardlake.functions.times import MINUTE, truncate_to_seconds
from wardlake.functions.web import is_success_status
from wardlake.operators.joins import lookup_join
from wardlake.operators.keys import most_frequent
from wardlake.operators.ordering import pair_consecutive_rows
from wardlake.operators.timeline import sessionize
from wardlake.runtime.scratch import materialize
from wardlake.sinks.store import History

SESSION_GAP = 30 * MINUTE
_FIRST_ERROR_STATUS = 400


def build_attacker_profiles(history: History, banlist: DataFrame) -> DataFrame:
    """Return one profile per attacker from its attacks, requests, weak logins and ban status.

    Each table is aggregated to one row per source IP before joining, to avoid join fan-out.
    """
    attacks = history.attacks.dropna(subset=["src_ip"])
    profiles = attacks.groupBy("src_ip").agg(
        count("*").alias("attacks"),
        count_distinct("dst_ip").alias("targets"),
        truncate_to_seconds(F.min("event_time")).alias("first_seen"),
        truncate_to_seconds(F.max("event_time")).alias("last_seen"),
        null_to_empty(min_by("geo_address", "row_id")).alias("geo_address"),
    )
    request_counts = history.requests.groupBy("src_ip").agg(
        count("*").alias("requests"),
        count_if(is_success_status("status_code")).alias("answered"),
    )
    login_counts = history.credentials.groupBy("src_ip").agg(
        count("*").alias("weak_logins")
    )
    banned_ips = banlist.select(col("ip").alias("src_ip"), lit(True).alias("is_banned"))
    top_types = most_frequent(attacks, ["src_ip"], "attack_type", "top_type")
    for enrichment_df in (top_types, request_counts, login_counts, banned_ips):
        profiles = profiles.join(enrichment_df, "src_ip", "left")
    defaults = {"requests": 0, "answered": 0, "weak_logins": 0, "is_banned": False}
    attack_cols = [
        "attacks",
        "targets",
        "first_seen",
        "last_seen",
        "top_type",
        "geo_address",
    ]
    return profiles.fillna(defaults).select("src_ip", *attack_cols, *defaults)


def sessionize_requests(requests: DataFrame, max_gap: int = SESSION_GAP) -> DataFrame:
    """Aggregate each source's requests into sessions, split at gaps of over ``max_gap`` seconds."""
    projected = requests.select(
        "src_ip", "event_time", "row_id", "dst_ip", "status_code", "url"
    )
    sort_key = struct(unix_seconds("event_time"), "row_id")
    return (
        sessionize(projected, ["src_ip"], max_gap)
        .groupBy("src_ip", "session_no")
        .agg(
            truncate_to_seconds(F.min("event_time")).alias("session_start"),
            truncate_to_seconds(F.max("event_time")).alias("session_end"),
            count("*").alias("requests"),
            count_distinct("dst_ip").alias("targets"),
            count_if(col("status_code") >= _FIRST_ERROR_STATUS).alias("errors"),
            min_by("url", sort_key).alias("first_url"),
        )
        .drop("session_no")
    )


def count_attack_transitions(attacks: DataFrame) -> DataFrame:
    """Count attack-type transitions between consecutive attacks with the same source and target.

    ``from_share`` is the transition's fraction of all transitions with the same ``from_type``.
    """
    epoch_seconds = unix_seconds("event_time").alias("second")
    valid_attacks = attacks.select(
        "src_ip", "dst_ip", epoch_seconds, "row_id", "attack_type"
    ).dropna()
    attack_pairs = pair_consecutive_rows(
        valid_attacks, ["src_ip", "dst_ip"], ["second", "row_id"]
    )
    transitions = materialize(
        attack_pairs.groupBy(
            col("earlier.attack_type").alias("from_type"),
            col("later.attack_type").alias("to_type"),
        ).agg(
            count("*").alias("transitions"),
            count_distinct("src_ip").alias("sources"),
            avg(col("later.second") - col("earlier.second")).alias("mean_gap_seconds"),
        )
    )
    totals = transitions.groupBy("from_type").agg(F.sum("transitions").alias("total"))
    share = (col("transitions") / col("total")).alias("from_share")
    return lookup_join(transitions, totals, ["from_type"]).select(
        *transitions.columns, share
    )
