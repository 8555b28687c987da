"""Interactive queries on the stored tables.

Time range bounds are exclusive. A start of ``None`` means all time.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlake.analytics.integrity import check_store_integrity
from wardlake.operators.time_range import TimeRange
from wardlake.plans.defaults import LAST_STORE_DAY, LAST_STORE_WEEK, STORE_END
from wardlake.reports import adhoc, credentials, firewall, requests, sources
from wardlake.sources.dataset import Dataset

# Per attack type, count the source IPs that also got a given HTTP status or made a login.
ATTACK_OUTCOMES_SQL = """
WITH per_source AS (
    SELECT attack_type, src_ip, count(*) AS attacks
    FROM attacks
    WHERE src_ip IS NOT NULL AND event_time >= :since
    GROUP BY attack_type, src_ip
),
answered AS (SELECT DISTINCT src_ip FROM requests WHERE status_code = :status),
logins AS (SELECT DISTINCT src_ip FROM credentials)
SELECT attack_type, sum(attacks) AS attacks, count(*) AS sources,
       count(answered.src_ip) AS answered_sources, count(logins.src_ip) AS login_sources
FROM per_source
LEFT JOIN answered ON answered.src_ip = per_source.src_ip
LEFT JOIN logins ON logins.src_ip = per_source.src_ip
GROUP BY attack_type
"""
_OUTCOME_PARAMETERS = {"since": LAST_STORE_WEEK, "status": 200}


def adhoc_store_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = ATTACK_OUTCOMES_SQL,
    parameters: Mapping[str, object] = _OUTCOME_PARAMETERS,
) -> DataFrame:
    """Run a parameterized SQL statement with the stored tables registered as temp views."""
    return adhoc.run_sql(
        spark, Dataset(spark, data_dir).stored_tables(), statement, parameters
    )


def requests_from_source(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str = "203.0.113.77",
    start: datetime | None = LAST_STORE_DAY,
    end: datetime = STORE_END,
) -> DataFrame:
    """Return all requests from one source IP in a time range."""
    return requests.filter_requests_by_source(
        Dataset(spark, data_dir).requests(TimeRange(start, end)), source
    )


def requests_per_attacker(
    spark: SparkSession, data_dir: str, *, hours: int = 24, end: datetime = STORE_END
) -> DataFrame:
    """Count requests per source IP in the ``hours`` before ``end``, including inactive IPs."""
    time_range = TimeRange.last_hours(hours, end)
    return requests.count_requests_per_attacker(
        Dataset(spark, data_dir).requests(), time_range
    )


def attack_totals(
    spark: SparkSession, data_dir: str, *, hours: int = 24, end: datetime = STORE_END
) -> DataFrame:
    """Count all-time source IPs, plus active IPs and requests in the ``hours`` before ``end``."""
    time_range = TimeRange.last_hours(hours, end)
    return requests.attack_totals(Dataset(spark, data_dir).requests(), time_range)


def sources_by_table(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = LAST_STORE_WEEK,
    end: datetime = STORE_END,
) -> DataFrame:
    """Report which stored tables contain each source IP within a time range."""
    return sources.sources_by_table(
        Dataset(spark, data_dir).history(TimeRange(start, end))
    )


def flag_allowlisted_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored attacker IPs in an allowlisted network, so they aren't blocked by mistake."""
    dataset = Dataset(spark, data_dir)
    return firewall.flag_allowlisted_attackers(dataset.attacks(), dataset.allowlist())


def weak_password_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report password reuse for each weak-password account, without exposing the password."""
    return credentials.password_reuse(Dataset(spark, data_dir).credentials())


def verify_store(
    spark: SparkSession, data_dir: str, *, end: datetime = STORE_END
) -> DataFrame:
    """Count stored rows with duplicate keys, malformed values or a timestamp after ``end``."""
    return check_store_integrity(Dataset(spark, data_dir).history(), end)
