"""Merge smaller campaigns into larger ones based on the indicators their members share.

Pairwise linking misses attackers seen too briefly to produce two kinds of indicators, as well as
subgroups that operate from another network. Both can be matched against a whole campaign's profile.

An indicator (``clue``) is a *signature* of a campaign (``is_mark``) if at least two members have it
and they make up at least half of all sources that do. Two rates are estimated per indicator kind,
from the campaigns themselves and without labels: the fraction of a member's signatures that belong
to its own campaign (*in-campaign rate*), and the fraction of members that have indicators of that
kind but none of their campaign's signatures (*cross-campaign rate*). These give the odds that a
smaller campaign, or a single attacker, is part of a larger one. Shared signatures raise the odds.
Other signatures lower them, as does any kind in which the candidate has indicators but no signature
at all. Kinds with no observations have no effect. As a result, a low-activity source with matching
indicators is merged, while scanners and sources that use different tools are not.

An indicator is a signature of at most two campaigns, so the cost is linear in the number of
indicators. Each campaign merges into at most one other, so it cannot bridge two larger ones.
"""

import math
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_intersect,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    lit,
    log,
    log1p,
    sort_array,
    struct,
)

from wardlake.operators.joins import lookup_join
from wardlake.runtime.scratch import materialize

# Merge a campaign into another if the probability of a match exceeds 50%.
MIN_ODDS = 1.0

# Round log-odds before comparing, so floating-point summation order cannot affect tie-breaking.
_ROUNDING_DIGITS = 9


def _build_campaign_profiles(
    member_indicators: DataFrame, campaign_sizes: DataFrame
) -> DataFrame:
    """Count members per campaign and indicator (``held``), and flag signatures (``is_mark``)."""
    member_count = col("held")
    campaign_counts = member_indicators.groupBy("campaign_id", "kind", "clue").agg(
        count("*").alias("held")
    )
    global_counts = campaign_counts.groupBy("clue").agg(
        F.sum(member_count).alias("holders")
    )
    profiles = lookup_join(
        lookup_join(campaign_counts, global_counts, ["clue"]),
        campaign_sizes,
        ["campaign_id"],
    )
    return profiles.withColumn(
        "is_mark", (member_count > 1) & (2 * member_count >= col("holders"))
    )


def _smoothed_rate_map(df: DataFrame, successes: Column, trials: Column) -> Column:
    """Return a map from kind to Laplace-smoothed rate. There are few enough kinds to collect."""
    rates = df.groupBy("kind").agg((successes + 1) / (trials + 2)).collect()
    return create_map(*map(lit, chain(*rates))).cast("map<string, double>")


def _estimate_in_campaign_rates(signature_matches: DataFrame) -> Column:
    in_campaign_count = F.sum(col("held") * col("is_mark").cast("int"))
    return _smoothed_rate_map(
        signature_matches.filter(col("size") > 1), in_campaign_count, F.sum("held")
    )


def _estimate_cross_campaign_rates(
    member_indicators: DataFrame, signatures: DataFrame
) -> Column:
    comparable_indicators = lookup_join(
        member_indicators, signatures, ["campaign_id", "kind"], "left_semi"
    )
    by_member = (
        lookup_join(
            comparable_indicators,
            signatures.drop("kind"),
            ["campaign_id", "clue"],
            "left",
        )
        .groupBy("src_ip", "kind")
        .agg((count("is_mark") == 0).alias("strays"))
    )
    return _smoothed_rate_map(by_member, count_if("strays"), count("*"))


def _compute_merge_support(
    signature_matches: DataFrame, in_campaign_rate: Column, num_attackers: int
) -> DataFrame:
    """Return the ``support`` and ``kinds`` of the signatures a campaign shares with larger ones."""
    signatures = signature_matches.filter("is_mark").select(
        "clue", "campaign_id", "size", "held"
    )
    size = col("size")
    target_size = col("into_size")
    lift = col("into_held") / target_size * num_attackers / (col("holders") - 1)
    is_larger = (target_size > size) | (
        (target_size == size) & (col("into") < col("campaign_id"))
    )
    return (
        lookup_join(
            signature_matches,
            signatures.toDF("clue", "into", "into_size", "into_held"),
            ["clue"],
        )
        .filter(is_larger)
        .groupBy("campaign_id", "into", "into_size")
        .agg(
            F.sum(log1p(lift * in_campaign_rate / (1 - in_campaign_rate))).alias(
                "support"
            ),
            sort_array(collect_set("kind")).alias("kinds"),
        )
    )


def _select_best_merge(candidates: DataFrame, log_odds: Column) -> DataFrame:
    best = F.min(struct((-log_odds).alias("against"), "into", "kinds")).alias("best")
    best_merges = (
        candidates.groupBy("campaign_id").agg(best).select("campaign_id", "best.*")
    )
    return best_merges.select(
        "campaign_id", "into", (-col("against")).alias("log_odds"), "kinds"
    )


def find_campaign_merges(
    indicators: DataFrame, members: DataFrame, min_odds: float = MIN_ODDS
) -> DataFrame:
    """Return each ``campaign_id`` to merge, with its target (``into``), ``log_odds`` and ``kinds``.

    ``members`` maps each src_ip to its campaign_id, and ``indicators`` has one row per src_ip and
    clue, with its kind. Between campaigns of equal size, the one with the lower ID counts as larger,
    and ties between equally likely targets go to the lowest ID. The prior odds of merging into a
    campaign are its size divided by the number of campaigns.
    """
    if min_odds <= 0:
        raise ValueError("the odds must be above 0")
    campaign_sizes = materialize(
        members.groupBy("campaign_id").agg(count("*").alias("size"))
    )
    num_campaigns, num_attackers = (
        campaign_sizes.agg(count("*"), F.sum("size")).fillna(0).first()
    )
    member_indicators = lookup_join(
        indicators.select("src_ip", "kind", "clue"), members, ["src_ip"]
    )
    profiles = materialize(_build_campaign_profiles(member_indicators, campaign_sizes))
    signatures = profiles.filter("is_mark")
    signature_matches = materialize(
        lookup_join(profiles, signatures, ["clue"], "left_semi")
    )
    in_campaign_rate = _estimate_in_campaign_rates(signature_matches)[col("kind")]
    cross_campaign_rates = _estimate_cross_campaign_rates(member_indicators, signatures)

    penalties = signature_matches.groupBy("campaign_id").agg(
        F.sum(log1p(-in_campaign_rate)).alias("doubt"),
        collect_set("kind").alias("weighed"),
    )
    observed_kinds = profiles.groupBy("campaign_id").agg(
        collect_set("kind").alias("seen")
    )
    expected_kinds = (
        signatures.groupBy("campaign_id")
        .agg(collect_set("kind"))
        .toDF("into", "expected")
    )
    candidates = lookup_join(
        _compute_merge_support(signature_matches, in_campaign_rate, num_attackers),
        expected_kinds,
        ["into"],
    )
    candidates = lookup_join(
        candidates, penalties.join(observed_kinds, "campaign_id"), ["campaign_id"]
    )
    log_odds = aggregate(
        array_except(array_intersect("seen", "expected"), "weighed"),
        log(col("into_size") / num_campaigns) + col("support") + col("doubt"),
        lambda acc, kind: acc + log(cross_campaign_rates[kind]),
        lambda total: F.round(total, _ROUNDING_DIGITS),
    )
    return _select_best_merge(candidates, log_odds).filter(
        col("log_odds") > math.log(min_odds)
    )
