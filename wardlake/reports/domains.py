"""Reports on the domains hosted at an IP address, enriched with titles and WHOIS records."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnull, lit, when

from wardlake.functions.lines import (
    TITLE_PLACEHOLDER,
    WHOIS_PLACEHOLDER,
    format_domain_block,
)
from wardlake.operators.joins import lookup_join
from wardlake.operators.keys import stack
from wardlake.operators.time_range import in_utc
from wardlake.sources.lookups import (
    Lookups,
    get_latest_domain_lookups,
    hosted_domains,
    get_latest_lookups,
)

LOOKUP_KINDS = ("page", "title", "whois")


def build_domain_report(
    domains: DataFrame, titles: DataFrame, whois: DataFrame
) -> DataFrame:
    """Enrich (ip, row_no, domain_name) rows with title, whois_text and the rendered report_text.

    A placeholder is used if there is no lookup or the latest one failed. Empty results stay empty.
    """
    latest_titles = get_latest_domain_lookups(titles, domains).select(
        "domain_name", "title"
    )
    latest_whois = get_latest_domain_lookups(whois, domains).select(
        "domain_name", "whois_text"
    )
    return (
        lookup_join(
            domains,
            latest_titles.join(latest_whois, "domain_name", "full"),
            ["domain_name"],
            "left",
        )
        .select("ip", "row_no", "domain_name", "title", "whois_text")
        .fillna({"title": TITLE_PLACEHOLDER, "whois_text": WHOIS_PLACEHOLDER})
        .withColumn("report_text", format_domain_block())
    )


def _latest_lookup_outcomes(
    lookups: DataFrame, kind: str, key_col: str, result_col: str
) -> DataFrame:
    outcomes = lookups.select(
        col(key_col).alias("lookup_key"),
        "fetched_at",
        "lookup_id",
        isnull(result_col).alias("failed"),
    )
    return get_latest_lookups(outcomes, "lookup_key").withColumn("kind", lit(kind))


def lookup_backlog(
    addresses: DataFrame, lookups: Lookups, stale_before: datetime
) -> DataFrame:
    """Return the lookups to fetch or refresh for a domain report on the given distinct IPs.

    ``reason`` is 'missing', 'failed' or 'stale', based on the latest lookup for each key.
    """
    domains = hosted_domains(lookups.pages, addresses).select("domain_name").distinct()
    required_lookups = addresses.select("*", lit("page")).union(
        domains.select("*", explode(lit(["title", "whois"])))
    )
    latest_outcomes = stack(
        [
            _latest_lookup_outcomes(lookups.pages, "page", "ip", "html"),
            _latest_lookup_outcomes(lookups.titles, "title", "domain_name", "title"),
            _latest_lookup_outcomes(
                lookups.whois, "whois", "domain_name", "whois_text"
            ),
        ]
    )
    fetched_at = col("fetched_at")
    reason = (
        when(fetched_at.isNull(), "missing")
        .when(col("failed"), "failed")
        .when(fetched_at < in_utc(stale_before), "stale")
    )
    return (
        required_lookups.toDF("lookup_key", "kind")
        .join(latest_outcomes, ["kind", "lookup_key"], "left")
        .select(
            "kind",
            "lookup_key",
            reason.alias("reason"),
            fetched_at.alias("last_fetched_at"),
        )
        .dropna(subset=["reason"])
    )
