"""Tests for campaign merging, checked against an all-pairs reference implementation in Python."""

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from tests.support.tables import assert_rows_equal, table, to_tuples
from wardlake.learning.campaign_growth import find_campaign_merges

SINGLETON_CAMPAIGNS = {f"loner-{number}": f"loner-{number}" for number in range(10)}


def run_campaign_merges(spark, indicators, members, **options):
    rows = [
        (source, indicator[0], str(indicator))
        for source, source_indicators in indicators.items()
        for indicator in source_indicators
    ]
    return find_campaign_merges(
        table(spark, "src_ip STRING, kind STRING, clue STRING", rows),
        table(spark, "src_ip STRING, campaign_id STRING", list(members.items())),
        **options,
    )


def get_indicator_kinds(indicators):
    return {kind for kind, _ in indicators}


def reference_merges(indicators, members, min_odds):
    sizes = Counter(members.values())
    indicator_counts = defaultdict(Counter)
    for source, source_indicators in indicators.items():
        indicator_counts[members[source]].update(source_indicators)
    total_counts = sum(indicator_counts.values(), Counter())
    signatures = {
        campaign: {
            indicator
            for indicator, n in indicator_counts[campaign].items()
            if n >= max(2, total_counts[indicator] / 2)
        }
        for campaign in sizes
    }
    all_signatures = set().union(*signatures.values())
    match_counts = Counter()
    observed_counts = Counter()
    expected_counts = Counter()
    mismatch_counts = Counter()
    for source, campaign in members.items():
        expected_kinds = get_indicator_kinds(indicators[source]) & get_indicator_kinds(
            signatures[campaign]
        )
        expected_counts.update(expected_kinds)
        mismatch_counts.update(
            expected_kinds
            - get_indicator_kinds(indicators[source] & signatures[campaign])
        )
        if sizes[campaign] > 1:
            observed_counts.update(
                kind for kind, _ in indicators[source] & all_signatures
            )
            match_counts.update(
                kind for kind, _ in indicators[source] & signatures[campaign]
            )

    candidates = defaultdict(list)
    for campaign, target in itertools.permutations(sizes, 2):
        odds, kinds = sizes[target] / len(sizes), set()
        for indicator in indicator_counts[campaign].keys() & all_signatures:
            match_rate = (match_counts[indicator[0]] + 1) / (
                observed_counts[indicator[0]] + 2
            )
            base_rate = (total_counts[indicator] - 1) / len(members)
            target_rate = 0
            if indicator in signatures[target]:
                target_rate = indicator_counts[target][indicator] / sizes[target]
                kinds.add(indicator[0])
            odds *= (
                match_rate * target_rate + (1 - match_rate) * base_rate
            ) / base_rate
        unmatched_kinds = get_indicator_kinds(
            indicator_counts[campaign]
        ) - get_indicator_kinds(indicator_counts[campaign].keys() & all_signatures)
        for kind in unmatched_kinds & get_indicator_kinds(signatures[target]):
            odds *= (mismatch_counts[kind] + 1) / (expected_counts[kind] + 2)
        if (
            kinds
            and odds > min_odds
            and (-sizes[target], target) < (-sizes[campaign], campaign)
        ):
            candidates[campaign].append(
                (round(-math.log(odds), 9), target, tuple(sorted(kinds)))
            )
    return {campaign: min(merges) for campaign, merges in candidates.items()}


@pytest.mark.parametrize("min_odds", [1, 50])
def test_merges_match_all_pairs_reference(large_spark, min_odds):
    rng = random.Random(21)
    indicators = {}
    members = {}
    for number in range(1200):
        group, source = rng.randrange(160), f"source-{number}"
        members[source] = rng.choice(
            [source, f"{group}-main", f"{group}-main", f"{group}-branch"]
        )
        paths = (
            rng.choice([(group, rng.randrange(8)), rng.randrange(600)])
            for _ in range(9)
        )
        indicators[source] = {
            ("path", path) for path in itertools.islice(paths, rng.randrange(10))
        }
        indicators[source] |= {
            ("subnet", group + (rng.random() < 0.2)),
            ("target", "busy"),
        }
    expected = reference_merges(indicators, members, min_odds)
    actual = to_tuples(
        run_campaign_merges(large_spark, indicators, members, min_odds=min_odds)
    )
    assert len(actual) == len(expected) > 20
    for campaign, target, log_odds, kinds in actual:
        assert (pytest.approx(-log_odds, abs=1e-8), target, kinds) == expected[campaign]


def test_merges_low_activity_source_and_subgroup_but_not_unrelated_sources(spark):
    indicators = {}
    members = dict(SINGLETON_CAMPAIGNS)
    for group, member in itertools.product(range(10), range(6)):
        members[f"{group}.{member}"] = f"crew-{group}"
        indicators[f"{group}.{member}"] = {
            ("subnet", group),
            *(("path", (group, n)) for n in range(4)),
        }
    indicators["quiet"] = {("subnet", 0)}
    indicators["scanner"] = {
        ("subnet", 1),
        *(("path", (group, 0)) for group in range(10)),
    }
    for source in ("branch.0", "branch.1"):
        indicators[source] = {
            ("subnet", "elsewhere"),
            *(("path", (2, n)) for n in range(4)),
        }
        members[source] = "branch"
    indicators["neighbour"] = {("subnet", 3), ("path", "its own")}
    members |= {source: source for source in ("quiet", "scanner", "neighbour")}
    merges_df = run_campaign_merges(spark, indicators, members).drop("log_odds")
    assert_rows_equal(
        merges_df, [("quiet", "crew-0", ("subnet",)), ("branch", "crew-2", ("path",))]
    )


def test_tie_between_campaigns_is_broken_by_lowest_id(spark):
    members = {
        f"{campaign}{number}": campaign for campaign in "ab" for number in range(3)
    }
    indicators = {source: {("path", campaign)} for source, campaign in members.items()}
    indicators["both"], members["both"] = {("path", "a"), ("path", "b")}, "both"
    merges_df = run_campaign_merges(
        spark, indicators, members | SINGLETON_CAMPAIGNS, min_odds=0.01
    )
    assert_rows_equal(merges_df.select("campaign_id", "into"), [("both", "a")])


@pytest.mark.parametrize("members", [{}, SINGLETON_CAMPAIGNS])
def test_no_merges_without_a_multi_member_campaign(spark, members):
    assert run_campaign_merges(
        spark, dict.fromkeys(members, {("subnet", 0)}), members
    ).isEmpty()
