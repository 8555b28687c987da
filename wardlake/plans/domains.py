"""Jobs over the saved reverse IP, page title and WHOIS lookups. They make no network calls."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlake.analytics import infrastructure
from wardlake.plans.defaults import LAST_STORE_WEEK
from wardlake.reports import domains
from wardlake.reports.sources import distinct_sources
from wardlake.runtime.scratch import materialize, resolve_output_folder
from wardlake.runtime.threads import run_concurrently
from wardlake.sinks.store import Store
from wardlake.sinks.text import ReportFolder
from wardlake.sources import lookups
from wardlake.sources.dataset import Dataset


def extract_hosted_domains(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild the hosted domains table from the latest saved page for each IP address."""
    store = Store(spark, resolve_output_folder(spark, output))
    rows = materialize(lookups.extract_result_rows(Dataset(spark, data_dir).pages()))
    run_concurrently(
        spark,
        lambda: store.hosted_domains.replace(lookups.filter_rows_with_domain(rows)),
        lambda: store.reject(pages=lookups.filter_rows_without_domain(rows)),
    )
    return store.hosted_domains.read()


def lookup_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    stale_before: datetime = LAST_STORE_WEEK,
    output: str | None = None,
) -> DataFrame:
    """Write the lookups to fetch before the next domain report, as one list per lookup kind."""
    data = Dataset(spark, data_dir)
    folder = ReportFolder(spark, resolve_output_folder(spark, output))
    attackers = distinct_sources(data.attacks())
    backlog = materialize(
        domains.lookup_backlog(attackers, data.lookups(), stale_before)
    )
    write_tasks = [
        partial(
            folder.write,
            f"backlog_{kind}",
            backlog.filter(col("kind") == kind),
            "lookup_key",
        )
        for kind in domains.LOOKUP_KINDS
    ]
    run_concurrently(spark, *write_tasks)
    return backlog


def shared_domain_registrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find attackers whose domains share a WHOIS registrant."""
    data = Dataset(spark, data_dir)
    return infrastructure.find_shared_registrants(
        data.attacks(), data.pages(), data.whois()
    )


def profile_attacker_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attackers' domains with their WHOIS fields and their age at the first attack."""
    data = Dataset(spark, data_dir)
    return infrastructure.build_domain_profiles(
        data.attacks(), data.pages(), data.whois()
    )


def attacker_infrastructure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group attacker IP addresses that are connected by shared hosted domains."""
    data = Dataset(spark, data_dir)
    return infrastructure.group_by_shared_domains(data.attacks(), data.pages())
