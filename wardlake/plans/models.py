"""Jobs that fit models and apply them to the full dataset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardlake.learning import (
    anomalies,
    attacker_model,
    behaviour,
    campaigns,
    forecast,
    templates,
)
from wardlake.plans.defaults import LAST_STORE_DAY
from wardlake.runtime.scratch import resolve_output_folder
from wardlake.schemas import ALERT, AUDIT
from wardlake.sinks.store import Store
from wardlake.sources.dataset import Dataset

_FORECAST_DAY = LAST_STORE_DAY.date()


def learn_attacker_from_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an attacker classifier on web traffic features only, and score each external source."""
    data = Dataset(spark, data_dir)
    return attacker_model.score_sources(data.feed(AUDIT), data.feed(ALERT))


def cluster_attacker_behaviour(
    spark: SparkSession, data_dir: str, *, clusters: int = behaviour.NUM_CLUSTERS
) -> DataFrame:
    """Cluster attackers by behaviour, such as scanning, injection or brute-forcing logins."""
    return behaviour.cluster_by_behaviour(Dataset(spark, data_dir).requests(), clusters)


def forecast_attack_volume(
    spark: SparkSession, data_dir: str, *, day: date = _FORECAST_DAY
) -> DataFrame:
    """Forecast a day's hourly attack counts per type from the previous days, for shift planning."""
    return forecast.forecast_day(Dataset(spark, data_dir).attacks(), day)


def score_unusual_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's anomaly score relative to its server, to surface unknown attacks."""
    return anomalies.score_requests(Dataset(spark, data_dir).feed(AUDIT))


def learn_probe_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine parameterized templates from attacker URLs and bodies, for writing detection rules."""
    return templates.learn_templates(Dataset(spark, data_dir).requests())


def link_attack_campaigns(
    spark: SparkSession,
    data_dir: str,
    *,
    min_overlap: float = campaigns.MIN_OVERLAP,
    recall: float = campaigns.RECALL,
    min_odds: float = campaigns.MIN_ODDS,
    without_draws: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Store each attacker's campaign assignment, and return one attack summary per campaign."""
    data = Dataset(spark, data_dir)
    store = Store(spark, resolve_output_folder(spark, output))
    attacks = data.attacks()
    linkage_inputs = data.requests(), data.pages(), data.whois()
    members = campaigns.campaign_members(
        attacks,
        *linkage_inputs,
        min_overlap,
        recall,
        min_odds=min_odds,
        without_draws=without_draws,
    )
    store.campaign_members.replace(members)
    return campaigns.summarize_campaigns(attacks, store.campaign_members.read())
