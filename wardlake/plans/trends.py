"""Trend jobs for the on-call report: attacks by day, location and hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlake.analytics import exposure, trends
from wardlake.sources.dataset import Dataset


def daily_attack_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attacks, attackers and targets per day and attack type, with subtotals."""
    return trends.build_daily_rollup(Dataset(spark, data_dir).attacks())


def top_attackers_per_day(
    spark: SparkSession, data_dir: str, *, top: int = trends.TOP_ATTACKERS
) -> DataFrame:
    """Rank the most active attackers per day."""
    return trends.rank_top_attackers(Dataset(spark, data_dir).attacks(), top)


def new_and_returning_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily new and returning attackers, with coverage by the previous day's blocklist."""
    return trends.compute_attacker_turnover(Dataset(spark, data_dir).attacks())


def backtest_ban_lengths(
    spark: SparkSession, data_dir: str, *, ban_hours: Sequence[int] = trends.BAN_HOURS
) -> DataFrame:
    """Backtest ban durations, comparing the attacks blocked and the bans required for each."""
    return trends.backtest_bans(Dataset(spark, data_dir).attacks(), ban_hours)


def attack_origin_grid(
    spark: SparkSession, data_dir: str, *, degrees: int = trends.CELL_DEGREES
) -> DataFrame:
    """Aggregate attack origins into latitude/longitude grid cells."""
    return trends.build_origin_grid(Dataset(spark, data_dir).attacks(), degrees)


def attack_surges(
    spark: SparkSession,
    data_dir: str,
    *,
    min_attacks: int = exposure.SURGE_MIN_ATTACKS,
    factor: float = exposure.SURGE_FACTOR,
) -> DataFrame:
    """Flag hours in which a host's attack count spikes relative to the preceding day."""
    return exposure.detect_attack_surges(
        Dataset(spark, data_dir).attacks(), min_attacks, factor
    )
