"""Correlation of attacker IPs by shared domains, registrants and request patterns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    nullif,
    regexp_extract,
    struct,
    when,
)

from wardlake.functions.columns import once
from wardlake.functions.text import ascii_lower, extract_labelled_value, strip
from wardlake.functions.times import utc_date
from wardlake.functions.web import url_path
from wardlake.operators.components import connected_components, build_star_edges
from wardlake.operators.joins import lookup_join
from wardlake.operators.similarity import find_similar_sets
from wardlake.reports.firewall import count_attacks_per_source
from wardlake.reports.sources import distinct_sources
from wardlake.runtime.scratch import materialize
from wardlake.sources.lookups import get_latest_domain_lookups, hosted_domains

# Maps each output column to the label of the WHOIS line it is parsed from.
WHOIS_LABELS = {
    "registrar": "Registrar",
    "created_on": "Creation Date",
    "registrant_email": "Registrant Email",
}
MIN_JACCARD = 0.6
MIN_PATHS = 5

_DATE_PREFIX_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _join_domains_with_whois(
    addresses: DataFrame, pages: DataFrame, whois: DataFrame, *fields: str
) -> DataFrame:
    """Join the addresses' distinct (ip, domain_name) pairs to fields of the latest WHOIS record.

    Missing, redacted and unparseable values are null. The email address is lowercased.
    """
    ip_domains = materialize(
        hosted_domains(pages, addresses).select("ip", "domain_name").distinct()
    )
    raw_fields = struct(
        *(
            extract_labelled_value("whois_text", WHOIS_LABELS[f]).alias(f)
            for f in fields
        )
    )
    email = col("lines.registrant_email")
    parsed_fields = {
        "registrar": nullif("lines.registrar", lit("")),
        "created_on": regexp_extract(
            "lines.created_on", _DATE_PREFIX_PATTERN, 0
        ).try_cast("date"),
        "registrant_email": when(email.contains("@"), ascii_lower(email)),
    }
    registrations = (
        get_latest_domain_lookups(whois, ip_domains)
        .withColumn("lines", once(raw_fields))
        .select("domain_name", *(parsed_fields[field].alias(field) for field in fields))
    )
    return lookup_join(ip_domains, materialize(registrations), ["domain_name"], "left")


def get_domain_owners(
    addresses: DataFrame, pages: DataFrame, whois: DataFrame
) -> DataFrame:
    """Return (ip, domain_name, registrant_email) for the addresses' domains with a known owner."""
    return _join_domains_with_whois(
        addresses, pages, whois, "registrant_email"
    ).dropna()


def build_domain_profiles(
    attacks: DataFrame, pages: DataFrame, whois: DataFrame
) -> DataFrame:
    """Profile each domain hosted on an attacker IP, including its age at the first attack.

    A domain registered shortly before the attacks was likely set up for them.
    """
    activity = attacks.groupBy(col("src_ip").alias("ip")).agg(
        count("*").alias("attacks"),
        utc_date(F.min("event_time")).alias("first_attack_date"),
    )
    registrations = _join_domains_with_whois(
        distinct_sources(attacks), pages, whois, *WHOIS_LABELS
    )
    return (
        lookup_join(registrations, activity, ["ip"])
        .groupBy("domain_name", *WHOIS_LABELS)
        .agg(
            count("*").alias("addresses"),
            F.sum("attacks").alias("attacks"),
            F.min("first_attack_date").alias("first_attack_date"),
        )
        .withColumn("age_days", datediff("first_attack_date", "created_on"))
    )


def find_shared_registrants(
    attacks: DataFrame, pages: DataFrame, whois: DataFrame
) -> DataFrame:
    """List the registrants whose domains are hosted on two or more attacker IPs."""
    owners = get_domain_owners(distinct_sources(attacks), pages, whois)
    domain_counts = owners.groupBy("registrant_email").agg(
        count_distinct("domain_name").alias("domains")
    )
    return (
        owners.select("registrant_email", col("ip").alias("src_ip"))
        .distinct()
        .join(count_attacks_per_source(attacks), "src_ip")
        .groupBy("registrant_email")
        .agg(count("*").alias("addresses"), F.sum("attacks").alias("attacks"))
        .filter(col("addresses") > 1)
        .join(domain_counts, "registrant_email")
        .select("registrant_email", "addresses", "domains", "attacks")
    )


def group_by_shared_domains(attacks: DataFrame, pages: DataFrame) -> DataFrame:
    """Group attackers into connected components by shared domains, trimmed and lowercased.

    Each group is identified by its minimum IP. An attacker with no shared domain is its own group.
    """
    attackers = distinct_sources(attacks)
    domain = ascii_lower(strip("domain_name")).alias("domain")
    ip_domains = hosted_domains(pages, attackers).select(
        col("ip").alias("src_ip"), domain
    )
    ip_domains = materialize(ip_domains.filter(col("domain") != "").distinct())
    components = connected_components(build_star_edges(ip_domains, "domain", "src_ip"))
    return (
        attackers.join(components.withColumnRenamed("node", "src_ip"), "src_ip", "left")
        .join(ip_domains.groupBy("src_ip").count(), "src_ip", "left")
        .select(
            "src_ip",
            coalesce("component", "src_ip").alias("group_ip"),
            coalesce("component_size", lit(1)).alias("group_size"),
            coalesce("count", lit(0)).alias("domains"),
        )
    )


def find_similar_attackers(
    requests: DataFrame, min_jaccard: float = MIN_JACCARD, min_paths: int = MIN_PATHS
) -> DataFrame:
    """Return all source pairs whose requested paths are similar by exact Jaccard similarity."""
    paths = requests.select(col("src_ip").alias("owner"), url_path("url").alias("item"))
    pairs = find_similar_sets(paths, min_jaccard, min_paths)
    return pairs.toDF("src_a", "src_b", "shared_paths", "jaccard")
