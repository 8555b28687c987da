"""Group attackers into campaigns, so that an analyst handles one case instead of many alerts.

Each attacker has indicators (``clue``) of five kinds. The rarer a shared indicator, the higher its
match weight (Fellegi and Sunter, "A theory for record linkage", 1969): a busy server or a privacy
proxy carries almost no weight, while a rare path carries a lot. Attackers are linked when they match
on two or more kinds that together are unlikely to be chance. A campaign is a connected component of
these links.

To avoid pairwise comparison, attackers are grouped on combinations of indicators, in two ways.

Exact matching considers all shared indicators. Indicators of one kind that occur for exactly the
same attackers form one *feature* (``trait``). Its gain for an attacker is its weight plus the log of
its share of that attacker's activity, so an indiscriminate scanner matches nobody. Two attackers are
linked whenever they share a combination of features that reaches the threshold for both.

Large groups can also overlap in hundreds of indicators, none of which is significant on its own. To
link these, weighted MinHash repeatedly samples one indicator per kind for each attacker, so that
attackers with similar indicators tend to get the same samples. The number of samples is derived from
the target recall. Each sample is another chance of a false match, so the weight threshold increases
with the number of samples.

Finally, :mod:`wardlake.learning.campaign_growth` merges in single attackers and smaller campaigns
that match a campaign's overall profile.
"""

import itertools
import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    log,
    min_by,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    split,
    when,
    xxhash64,
)

from wardlake.analytics.infrastructure import get_domain_owners
from wardlake.functions.addresses import ip_to_long, network_start
from wardlake.functions.times import HOUR, period_index, truncate_to_seconds
from wardlake.functions.web import url_path
from wardlake.learning.campaign_growth import MIN_ODDS, find_campaign_merges
from wardlake.learning.combinations import filter_shared_keys, find_shared_combinations
from wardlake.operators.components import connected_components, build_star_edges
from wardlake.operators.joins import lookup_join
from wardlake.operators.keys import most_frequent, stack
from wardlake.operators.skew import find_hot_keys
from wardlake.reports.firewall import SUBNET_PREFIX
from wardlake.reports.sources import distinct_sources
from wardlake.runtime.scratch import materialize
from wardlake.runtime.session import get_shuffle_partitions

INDICATOR_KINDS = ("timing", "subnet", "target", "path", "owner")
# Attackers whose rare indicators overlap by MIN_OVERLAP in two kinds link with probability RECALL.
MIN_OVERLAP = 0.3
RECALL = 0.99
# Upper bound on the expected false matches per attacker, for each matching method. Above 1, false
# links would chain unrelated campaigns together.
EXPECTED_FALSE_MATCHES = 0.5

# A feature counts as evidence only if it at least halves the candidate set.
_MIN_GAIN = math.log(2)
_HASH_RANGE = 2**52
# This many samples take about 150 MB of memory per task.
_SAMPLES_PER_TASK = 250_000


def _count_indicators(
    attacks: DataFrame, requests: DataFrame, owners: DataFrame
) -> DataFrame:
    """Count indicator occurrences per (src_ip, kind, clue)."""

    def extract_indicators(kind: str, df: DataFrame, indicator: Column) -> DataFrame:
        non_null_df = df.filter(indicator.isNotNull()).withColumn("kind", lit(kind))
        return non_null_df.select(
            "src_ip", "kind", xxhash64("kind", indicator).alias("clue")
        )

    subnet = network_start(ip_to_long("src_ip"), lit(SUBNET_PREFIX))
    indicator_dfs = [
        extract_indicators("timing", attacks, period_index("event_time", HOUR)),
        extract_indicators("subnet", distinct_sources(attacks), subnet),
        extract_indicators("target", attacks, col("dst_ip")),
        extract_indicators("path", requests, url_path("url")),
        extract_indicators(
            "owner", owners.withColumnRenamed("ip", "src_ip"), col("registrant_email")
        ),
    ]
    return stack(indicator_dfs).groupBy("src_ip", "kind", "clue").count()


def _weight_shared_indicators(indicators: DataFrame, num_attackers: int) -> DataFrame:
    """Keep indicators shared by multiple sources; add their ``weight`` and a source set hash."""
    source_set_hash = bit_xor(xxhash64("src_ip")).alias("holders")
    weights = (
        indicators.groupBy("clue")
        .agg((count("*") - 1).alias("others"), source_set_hash)
        .filter(col("others") > 0)
        .select(
            "clue",
            "holders",
            "others",
            log(num_attackers / col("others")).alias("weight"),
        )
    )
    return lookup_join(indicators, weights, ["clue"])


def _build_informative_features(indicators: DataFrame) -> DataFrame:
    """Return src_ip, kind, others, trait and gain for each feature above the minimum gain."""
    activity = F.sum(col("count") * col("weight"))
    totals = indicators.groupBy("src_ip", "kind").agg(activity.alias("total"))
    by_feature = indicators.groupBy("src_ip", "kind", "holders", "others", "weight")
    feature_id = xxhash64("kind", "holders")
    gain = col("weight") + log(col("own") / col("total"))
    return (
        lookup_join(by_feature.agg(activity.alias("own")), totals, ["src_ip", "kind"])
        .select(
            "src_ip", "kind", "others", feature_id.alias("trait"), gain.alias("gain")
        )
        .filter(col("gain") > _MIN_GAIN)
    )


def required_sample_count(min_overlap: float, recall: float) -> int:
    """Return the number of samples needed to match on two kinds at once with the given recall.

    The overlap within a kind is the weighted Jaccard similarity of two attackers, which is the
    probability that both sample the same indicator.
    """
    if not (0 < min_overlap < 1 and 0 < recall < 1):
        raise ValueError("the overlap and the recall must lie between 0 and 1")
    return math.ceil(math.log(1 - recall) / math.log(1 - min_overlap**2))


def _sample_indicators(indicators: DataFrame, num_samples: int) -> DataFrame:
    """Sample one shared ``<kind>_clue`` and its ``<kind>_weight`` per source and sample index."""
    # Taking the minimum exponential variate picks an indicator in proportion to count * weight.
    uniform = (pmod(xxhash64("clue", "draw"), _HASH_RANGE) + 1) / _HASH_RANGE
    exponential = -log(uniform) / (col("count") * col("weight"))
    sample_columns = [
        min_by(field, when(col("kind") == kind, col("lot"))).alias(f"{kind}_{field}")
        for kind in INDICATOR_KINDS
        for field in ("clue", "weight")
    ]
    return (
        indicators.withColumn("draw", explode(sequence(lit(1), lit(num_samples))))
        .withColumn("lot", exponential)
        .groupBy("src_ip", "draw")
        .agg(*sample_columns)
    )


def _build_blocking_keys(samples: DataFrame, threshold: float) -> DataFrame:
    """Return a ``key`` for each minimal set of sampled indicators that meets the threshold."""
    keys = []
    for size in range(2, len(INDICATOR_KINDS) + 1):
        for kinds in itertools.combinations(INDICATOR_KINDS, size):
            weights = [col(f"{kind}_weight") for kind in kinds]
            total = reduce(operator.add, weights)
            is_eligible = total >= threshold
            if size > 2:
                is_eligible &= total - least(*weights) < threshold
            key = xxhash64(*(f"{kind}_clue" for kind in kinds))
            keys += [when(is_eligible, key), lit(",".join(kinds))]
    keys_df = samples.select(
        "src_ip", F.stack(lit(len(keys) // 2), *keys).alias("key", "kinds")
    )
    return keys_df.dropna().distinct()


def _find_shared_blocking_keys(
    indicators: DataFrame, num_attackers: int, num_samples: int, threshold: float
) -> DataFrame:
    """Return src_ip, ``kinds`` and ``hub`` for each blocking key shared by multiple sources.

    Indicators are repartitioned by source before being exploded into samples, which avoids
    shuffling the samples. The few hot sources with too many indicators for one task are sampled
    in their existing partitions instead.
    """
    indicators = indicators.select("src_ip", "kind", "clue", "count", "weight")
    num_partitions = math.ceil(num_attackers * num_samples / _SAMPLES_PER_TASK)
    repartitioned = indicators.repartition(
        max(num_partitions, get_shuffle_partitions(indicators.sparkSession)), "src_ip"
    )
    hot_keys = find_hot_keys(indicators.select("src_ip"))
    subsets = (
        [repartitioned.filter(~hot_keys.is_hot), indicators.filter(hot_keys.is_hot)]
        if hot_keys
        else [repartitioned]
    )
    keys = stack(
        _build_blocking_keys(_sample_indicators(subset, num_samples), threshold)
        for subset in subsets
    )
    return filter_shared_keys(keys, "key").select("src_ip", "kinds", "hub")


def _merge_linked_campaigns(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the campaigns connected by edges (a, b), keeping the lowest ID in each component."""
    components = connected_components(edges).withColumnRenamed("node", "campaign_id")
    joined = lookup_join(members, components, ["campaign_id"], "left")
    return joined.select(
        "src_ip", coalesce("component", "campaign_id").alias("campaign_id")
    )


def campaign_members(
    attacks: DataFrame,
    requests: DataFrame,
    pages: DataFrame,
    whois: DataFrame,
    min_overlap: float = MIN_OVERLAP,
    recall: float = RECALL,
    expected_false_matches: float = EXPECTED_FALSE_MATCHES,
    *,
    min_odds: float = MIN_ODDS,
    without_draws: bool = False,
) -> DataFrame:
    """Return each attacker's ``campaign_id`` and the kinds of ``evidence`` that link it.

    A campaign's ID is its minimum ``src_ip``. An unlinked attacker forms its own campaign.
    Exact matching always runs; ``without_draws`` skips MinHash sampling and campaign growth.
    ``min_odds`` is the threshold for merging a campaign into a larger one.
    """
    attackers = materialize(distinct_sources(attacks))
    num_attackers = max(attackers.count(), 1)
    indicators = _count_indicators(
        attacks, requests, get_domain_owners(attackers, pages, whois)
    )
    indicators = materialize(
        lookup_join(indicators, attackers, ["src_ip"], "left_semi")
    )
    shared_indicators = materialize(
        _weight_shared_indicators(indicators, num_attackers)
    )
    threshold = math.log(num_attackers / expected_false_matches)
    keys = find_shared_combinations(
        _build_informative_features(shared_indicators),
        sorted(INDICATOR_KINDS),
        threshold,
    )
    if not without_draws:
        num_samples = required_sample_count(min_overlap, recall)
        keys = keys.union(
            _find_shared_blocking_keys(
                shared_indicators,
                num_attackers,
                num_samples,
                threshold + math.log(num_samples),
            )
        )
    # Keys with the same hub (minimum src_ip) produce the same links, so deduplicate by hub.
    keys = materialize(keys.withColumnRenamed("hub", "key").distinct())

    singletons = attackers.withColumn("campaign_id", col("src_ip"))
    members = materialize(
        _merge_linked_campaigns(singletons, build_star_edges(keys, "key", "src_ip"))
    )
    matched_kinds = keys.select("src_ip", split("kinds", ",").alias("kinds"))
    if not without_draws:
        merges = materialize(find_campaign_merges(indicators, members, min_odds))
        merged_members = lookup_join(members, merges, ["campaign_id"])
        matched_kinds = matched_kinds.union(
            merged_members.select(matched_kinds.columns)
        )
        members = _merge_linked_campaigns(
            members, merges.select("campaign_id", "into").toDF("a", "b")
        )
    evidence = (
        matched_kinds.select("src_ip", explode("kinds").alias("kind"))
        .groupBy("src_ip")
        .agg(sort_array(collect_set("kind")).alias("evidence"))
    )
    members_with_evidence = members.join(evidence, "src_ip", "left")
    return members_with_evidence.withColumn("evidence", coalesce("evidence", array()))


def summarize_campaigns(attacks: DataFrame, members: DataFrame) -> DataFrame:
    """Summarize each campaign's attacks, with every kind of evidence that links its members."""
    membership = (
        members.select(
            "campaign_id", posexplode_outer("evidence").alias("place", "kind")
        )
        .groupBy("campaign_id")
        .agg(
            count_if(coalesce("place", lit(0)) == 0).alias("sources"),
            sort_array(collect_set("kind")).alias("evidence"),
        )
    )
    projected_attacks = attacks.select(
        "row_id", "src_ip", "dst_ip", "event_time", "attack_type"
    )
    campaign_attacks = lookup_join(
        projected_attacks, members.select("src_ip", "campaign_id"), ["src_ip"]
    )
    totals = campaign_attacks.groupBy("campaign_id").agg(
        count("*").alias("attacks"),
        count_distinct("dst_ip").alias("targets"),
        truncate_to_seconds(F.min("event_time")).alias("first_seen"),
        truncate_to_seconds(F.max("event_time")).alias("last_seen"),
    )
    top_types = most_frequent(
        campaign_attacks, ["campaign_id"], "attack_type", "top_type"
    )
    return totals.join(membership, "campaign_id").join(top_types, "campaign_id", "left")
