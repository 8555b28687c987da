"""Jobs that analysts run to investigate attackers and what they may have compromised."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlake.analytics import (
    attackers,
    estimates,
    evidence,
    exposure,
    hunting,
    infrastructure,
)
from wardlake.operators.keys import stack
from wardlake.reports.firewall import subnet_collateral
from wardlake.schemas import ALERT, AUDIT, SENSOR
from wardlake.sources.dataset import Dataset
from wardlake.triage.alerts import is_attack_candidate
from wardlake.triage.traffic import is_visit


def attacker_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each attacker: attacks, location, web requests, weak logins and ban status."""
    data = Dataset(spark, data_dir)
    return attackers.build_attacker_profiles(data.history(), data.banlist())


def attacker_sessions(
    spark: SparkSession, data_dir: str, *, max_gap: int = attackers.SESSION_GAP
) -> DataFrame:
    """Split each attacker's request log into sessions of continuous activity."""
    return attackers.sessionize_requests(Dataset(spark, data_dir).requests(), max_gap)


def attack_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between an attacker's consecutive attack types on the same target."""
    return attackers.count_attack_transitions(Dataset(spark, data_dir).attacks())


def request_preceding_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored request to its source's latest attack alert in the preceding hour."""
    data = Dataset(spark, data_dir)
    return evidence.join_preceding_attacks(data.requests(), data.attacks())


def attack_evidence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each alert's requests in the hour before and after, to rank alerts for review."""
    data = Dataset(spark, data_dir)
    return evidence.count_requests_around_attacks(data.attacks(), data.requests())


def measure_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each attacker's time to detection and the responses it received in that time."""
    data = Dataset(spark, data_dir)
    return evidence.compute_detection_delays(data.attacks(), data.requests())


def weak_login_after_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely compromises: weak-password logins within a day after the source attacked."""
    data = Dataset(spark, data_dir)
    return evidence.find_logins_after_attacks(data.credentials(), data.attacks())


def guessed_web_logins(
    spark: SparkSession, data_dir: str, *, min_denied: int = evidence.MIN_DENIED_POSTS
) -> DataFrame:
    """Find successful brute-force logins: an accepted POST after many denials within an hour."""
    return evidence.find_brute_force_logins(
        Dataset(spark, data_dir).requests(), min_denied
    )


def hunt_request_indicators(
    spark: SparkSession,
    data_dir: str,
    *,
    indicators: Sequence[str] = hunting.COMMON_INDICATORS,
) -> DataFrame:
    """Search the full request log for attack indicators, including percent-encoded ones."""
    return hunting.find_indicators(Dataset(spark, data_dir).requests(), indicators)


def unalerted_scanners(
    spark: SparkSession,
    data_dir: str,
    *,
    min_missing_paths: int = hunting.MIN_MISSING_PATHS,
) -> DataFrame:
    """Find external sources that probe nonexistent paths but raised no alert on either device."""
    data = Dataset(spark, data_dir)
    audit = data.feed(AUDIT)
    alerts = stack(data.feeds(ALERT, SENSOR).values())
    return hunting.find_unalerted_scanners(
        audit, alerts, data.allowlist(), min_missing_paths
    )


def paths_served_only_to_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths served only to attackers, such as exposed backups or web shells."""
    data = Dataset(spark, data_dir)
    attack_alerts = data.feed(ALERT).filter(is_attack_candidate())
    attacker_ips = stack(df.select("src_ip") for df in (data.attacks(), attack_alerts))
    return hunting.find_attacker_only_paths(data.feed(AUDIT), attacker_ips)


def subnet_ban_collateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the additional attackers and benign visitors that banning each /24 would block."""
    data = Dataset(spark, data_dir)
    attack_alerts = data.feed(ALERT).filter(is_attack_candidate())
    visits = data.feed(AUDIT).filter(is_visit())
    return subnet_collateral(data.attacks(), attack_alerts, visits, data.allowlist())


def approx_heavy_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = estimates.HEAVY_HITTER_MIN_SHARE,
) -> DataFrame:
    """Find the heavy hitters in the long-tailed distribution of paths that attackers request."""
    return estimates.find_heavy_hitter_paths(
        Dataset(spark, data_dir).requests(), min_share
    )


def similar_attacker_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    min_jaccard: float = infrastructure.MIN_JACCARD,
    min_paths: int = infrastructure.MIN_PATHS,
) -> DataFrame:
    """Find attackers that request nearly the same paths, suggesting a shared tool or operator."""
    requests = Dataset(spark, data_dir).requests()
    return infrastructure.find_similar_attackers(requests, min_jaccard, min_paths)


def target_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each host's attack volume, responses to attackers and weak-password accounts."""
    return exposure.compute_target_exposure(Dataset(spark, data_dir).history())


def lateral_movement_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every host that an attacker could have reached by a chain of weak-password logins."""
    data = Dataset(spark, data_dir)
    return exposure.compute_lateral_reach(data.credentials(), data.attacks())


def host_risk_rank(
    spark: SparkSession, data_dir: str, *, steps: int = exposure.PAGERANK_ITERATIONS
) -> DataFrame:
    """Rank hosts by direct and indirect exposure to attacks, using personalized PageRank."""
    return exposure.compute_risk_rank(Dataset(spark, data_dir).feed(ALERT), steps)
