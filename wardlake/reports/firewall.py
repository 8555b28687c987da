"""Build firewall rules from attacker IPs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    size,
    when,
)

from wardlake.functions import addresses
from wardlake.functions.columns import once
from wardlake.operators.joins import salted_join
from wardlake.operators.keys import stack
from wardlake.operators.networks import (
    cidr_cover,
    join_covering_entries,
    exclude_allowlisted,
    flag_allowlisted,
)
from wardlake.operators.time_range import ALL_TIME, TimeRange
from wardlake.reports.sources import distinct_sources
from wardlake.runtime.scratch import materialize

SUBNET_PREFIX = 24


def count_attacks_per_source(attacks: DataFrame) -> DataFrame:
    """Count attacks per non-null source IP."""
    return (
        attacks.dropna(subset=["src_ip"])
        .groupBy("src_ip")
        .agg(count("*").alias("attacks"))
    )


def build_subnet_blocklist(
    attacks: DataFrame, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Aggregate valid source IPs in the time range by /24 subnet, comparing IPs numerically."""
    prefix_len = lit(SUBNET_PREFIX)
    return (
        count_attacks_per_source(time_range.filter(attacks))
        .withColumn("number", addresses.ip_to_long("src_ip"))
        .groupBy(addresses.network_start("number", prefix_len).alias("start"))
        .agg(
            count_distinct("number").alias("addresses"),
            F.sum("attacks").alias("attacks"),
        )
        .filter(col("addresses") > 0)
        .select(
            addresses.format_cidr("start", prefix_len).alias("network"),
            "addresses",
            "attacks",
        )
    )


def _with_subnet(df: DataFrame) -> DataFrame:
    """Filter to valid source IPs; add the numeric IP (``number``) and subnet base (``start``)."""
    with_ip_number = df.withColumn("number", once(addresses.ip_to_long("src_ip")))
    subnet_start = addresses.network_start("number", lit(SUBNET_PREFIX))
    return with_ip_number.dropna(subset=["number"]).withColumn("start", subnet_start)


def _count_allowlisted_per_subnet(
    subnets: DataFrame, allowlist: DataFrame
) -> DataFrame:
    """Count the distinct allowlisted IPs in each /24 subnet."""
    covers_subnet = col("prefix_len") <= SUBNET_PREFIX
    fully_covered = join_covering_entries(
        subnets.select("start"), col("start"), allowlist.filter(covers_subnet)
    )
    partially_covered = (
        allowlist.filter(~covers_subnet)
        .select(explode(sequence("first_number", "last_number")).alias("number"))
        .groupBy(addresses.network_start("number", lit(SUBNET_PREFIX)).alias("start"))
        .agg(count_distinct("number").alias("trusted"))
    )
    coverage = partially_covered.union(
        fully_covered.select("start", addresses.network_size(lit(SUBNET_PREFIX)))
    )
    return coverage.groupBy("start").agg(F.max("trusted").alias("trusted_addresses"))


def subnet_collateral(
    attacks: DataFrame, new_attacks: DataFrame, visits: DataFrame, allowlist: DataFrame
) -> DataFrame:
    """Measure the collateral impact of blocking each known attacker's /24 subnet.

    Counts new attackers, bystanders (source IPs in ``visits`` with no attacks) and allowlisted IPs,
    whether or not the latter sent traffic. IPs are compared numerically, and duplicate events are
    counted once.
    """
    known_attackers = distinct_sources(attacks).withColumn("is_known", lit(True))
    subnets = materialize(
        _with_subnet(stack([known_attackers, distinct_sources(new_attacks)]))
        .groupBy("start")
        .agg(
            size(collect_set(when(col("is_known"), col("number")))).alias("known"),
            collect_set("number").alias("attackers"),
        )
        .filter(col("known") > 0)
    )
    bystanders = (
        salted_join(
            _with_subnet(visits.select("src_ip", "event_id")), subnets, ["start"]
        )
        .filter(~array_contains("attackers", col("number")))
        .groupBy("start")
        .agg(
            count_distinct("number").alias("bystanders"),
            count_distinct("event_id").alias("bystander_requests"),
        )
    )
    collateral_cols = ["bystanders", "bystander_requests", "trusted_addresses"]
    return (
        subnets.join(bystanders, "start", "left")
        .join(_count_allowlisted_per_subnet(subnets, allowlist), "start", "left")
        .fillna(0, collateral_cols)
        .select(
            addresses.format_cidr("start", lit(SUBNET_PREFIX)).alias("network"),
            col("known").cast("bigint").alias("known_attackers"),
            (size("attackers") - col("known")).cast("bigint").alias("new_attackers"),
            *collateral_cols,
        )
    )


def flag_allowlisted_attackers(attacks: DataFrame, allowlist: DataFrame) -> DataFrame:
    """Flag attackers in an allowlisted network and include the most specific matching entry."""
    return flag_allowlisted(count_attacks_per_source(attacks), allowlist)


def _external_sources(attacks: DataFrame, time_range: TimeRange) -> DataFrame:
    is_external = once(addresses.is_external("src_ip"))
    sources = distinct_sources(attacks, time_range).withColumn(
        "is_external", is_external
    )
    return sources.filter("is_external").select("src_ip")


def build_minimal_cidr_rules(
    attacks: DataFrame, allowlist: DataFrame, time_range: TimeRange = ALL_TIME
) -> DataFrame:
    """Return the fewest CIDR blocks that cover exactly the external, non-allowlisted attackers."""
    return cidr_cover(
        exclude_allowlisted(_external_sources(attacks, time_range), allowlist), "src_ip"
    )


def reconcile_banlist(
    attacks: DataFrame,
    allowlist: DataFrame,
    banlist: DataFrame,
    time_range: TimeRange = ALL_TIME,
) -> DataFrame:
    """Return an add, keep or remove verdict per IP for the banlist, with a reason for removals.

    The desired banlist consists of the external, non-allowlisted attackers in the time range. IPs
    are compared as strings.
    """
    attackers = (
        _external_sources(attacks, time_range)
        .toDF("ip")
        .withColumn("attacked", lit(True))
    )
    ip_flags = (
        stack([attackers, banlist.withColumn("deployed", lit(True))])
        .groupBy("ip")
        .agg(*((count(flag) > 0).alias(flag) for flag in ("attacked", "deployed")))
    )
    should_ban = col("attacked") & ~col("is_allowlisted")
    is_deployed = col("deployed")
    verdict = when(~should_ban, "remove").when(is_deployed, "keep").otherwise("add")
    reason = (
        when(~addresses.is_external("ip"), addresses.address_kind("ip"))
        .when(col("is_allowlisted"), "allowlisted")
        .when(~col("attacked"), "inactive")
    )
    return (
        flag_allowlisted(ip_flags, allowlist, "ip")
        .filter(should_ban | is_deployed)
        .select("ip", verdict.alias("verdict"), reason.alias("reason"))
    )
