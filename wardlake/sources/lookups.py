"""Cached responses from external services. Jobs join against these and make no network calls."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, posexplode

from wardlake.operators.joins import salted_join
from wardlake.operators.keys import last_per_key, prune_by_key_ranges
from wardlake.runtime.session import get_shuffle_partitions
from wardlake.sources.result_pages import page_domains


class Lookups(NamedTuple):
    """All cached fetches of reverse IP lookup pages, site titles and WHOIS records."""

    pages: DataFrame
    titles: DataFrame
    whois: DataFrame


def get_latest_lookups(lookups: DataFrame, key_col: str) -> DataFrame:
    """Return the latest lookup for each non-null key, even if that lookup failed."""
    return last_per_key(
        lookups.dropna(subset=[key_col]), [key_col], ["fetched_at", "lookup_id"]
    )


def get_latest_domain_lookups(lookups: DataFrame, domains: DataFrame) -> DataFrame:
    """Return the latest lookup for each of ``domains``. Range pruning may also keep others."""
    return get_latest_lookups(
        prune_by_key_ranges(lookups, domains, ["domain_name"]), "domain_name"
    )


def extract_result_rows(
    pages: DataFrame, addresses: DataFrame | None = None
) -> DataFrame:
    """Return (ip, row_no, domain_name) for the result rows on each IP address's latest page.

    The domain is null for rows without link text. If ``addresses``, a single-column DataFrame, is
    given, only the pages for those addresses are parsed.
    """
    if addresses is not None:
        pages = salted_join(pages, addresses.toDF("ip").distinct(), ["ip"], "left_semi")
    # Pages are highly compressible, so size-based partitioning would leave most cores idle.
    num_partitions = get_shuffle_partitions(pages.sparkSession)
    latest_pages = get_latest_lookups(pages, "ip").repartition(
        num_partitions, "lookup_id"
    )
    rows = latest_pages.select(
        "ip", posexplode(page_domains("html")).alias("place", "domain_name")
    )
    return rows.select("ip", (col("place") + 1).alias("row_no"), "domain_name")


def filter_rows_with_domain(rows: DataFrame) -> DataFrame:
    """Keep the result rows with a non-null domain."""
    return rows.dropna(subset=["domain_name"])


def filter_rows_without_domain(rows: DataFrame) -> DataFrame:
    """Keep the result rows with a null domain and add a rejection ``reason``."""
    return rows.filter(isnull("domain_name")).withColumn("reason", lit("no_link_text"))


def hosted_domains(pages: DataFrame, addresses: DataFrame | None = None) -> DataFrame:
    """Return the rows from :func:`extract_result_rows` that have a domain."""
    return filter_rows_with_domain(extract_result_rows(pages, addresses))
