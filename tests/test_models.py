"""Evaluate the models on held-out data and on synthetic data with known patterns.

All attack strings, accounts and registrants in this file are fake.
"""

import itertools
import math
import random
import statistics
import string
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support.awkward import build_result_page
from tests.support.brute_force import area_under_curve, is_external
from tests.support.tables import (
    assert_rows_equal,
    make_timestamp,
    make_audit_record,
    read_rows,
    make_stored_row,
    table,
    to_tuples,
    write_dataset,
)
from tests.support.work import count_rows_shuffled
from wardlake.functions.addresses import ip_to_long
from wardlake.learning import anomalies, attacker_model, behaviour, forecast, templates
from wardlake.plans import models
from wardlake.sinks.store import Store
from wardlake.sources.dataset import Dataset


def read_pandas_df(data_dir, table_name):
    return pd.DataFrame(read_rows(data_dir, table_name))


def test_traffic_model_holdout_auc_is_comparable_to_error_rate_baseline(
    spark, sample_dir
):
    audit_pdf = read_pandas_df(sample_dir, "http_audit")
    error_rate = (
        audit_pdf.status_code.str[0].isin(["4", "5"]).groupby(audit_pdf.src_ip).mean()
    )
    scored_pdf = models.learn_attacker_from_traffic(spark, sample_dir).toPandas()
    assert sorted(scored_pdf.src_ip) == sorted(filter(is_external, error_rate.index))
    assert scored_pdf.score.between(0, 1).all()
    holdout_pdf = scored_pdf[scored_pdf.is_test]
    baseline_auc = area_under_curve(
        error_rate[holdout_pdf.src_ip], holdout_pdf.is_attacker
    )
    assert (
        area_under_curve(holdout_pdf.score, holdout_pdf.is_attacker)
        >= baseline_auc - 0.05
    )

    dataset = Dataset(spark, sample_dir)
    train_alerts_df = dataset.feed("alert").where(ip_to_long("src_ip") % 5 != 0)
    rescored_df = attacker_model.score_sources(dataset.feed("audit"), train_alerts_df)
    expected = dict(zip(scored_pdf.src_ip, scored_pdf.score))
    assert dict(to_tuples(rescored_df.select("src_ip", "score"))) == pytest.approx(
        expected, abs=1e-6
    )


def test_traffic_model_handles_single_class(spark):
    audit_df = table(
        spark, "http_audit", [make_audit_record("1", src_ip="0.0.0.1", uri=None)]
    )
    scored_df = attacker_model.score_sources(audit_df, table(spark, "alert_feed", []))
    assert_rows_equal(scored_df, [("0.0.0.1", False, False, round(1 / 3, 9))])


def test_behaviour_clusters_are_compact_and_converged(spark, sample_dir):
    requests_pdf = (
        read_pandas_df(sample_dir, "stored_requests")
        .groupby("src_ip")
        .filter(lambda g: len(g) >= 10)
    )
    conditions = [
        requests_pdf.http_method == "POST",
        requests_pdf.status_code == 404,
        requests_pdf.status_code.isin([401, 403]),
        requests_pdf.url.str.contains("?", regex=False, na=False),
    ]
    features = (
        pd.concat(conditions, axis=1).groupby(requests_pdf.src_ip).mean().to_numpy()
    )
    clusters_pdf = (
        models.cluster_attacker_behaviour(spark, sample_dir)
        .toPandas()
        .sort_values("src_ip")
    )
    assert clusters_pdf.filter(like="share").to_numpy() == pytest.approx(features)

    centroids = np.array(
        [features[clusters_pdf.cluster_no == n].mean(axis=0) for n in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters_pdf.cluster_no).mean() >= 0.95
    total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
    assert (
        (features - centroids[clusters_pdf.cluster_no]) ** 2
    ).sum() <= total_sum_of_squares / 2


@pytest.mark.parametrize("sources", [1, 3])
def test_identical_sources_form_one_cluster(spark, sources):
    rows = [make_stored_row(None, src_ip=str(n % sources)) for n in range(10 * sources)]
    clusters_df = behaviour.cluster_by_behaviour(table(spark, "stored_requests", rows))
    assert_rows_equal(clusters_df.select("cluster_no"), [(0,)] * sources)


@pytest.mark.parametrize("days_back", [0, 1, 4])
def test_forecast_holdout_error_is_comparable_to_hourly_mean_baseline(
    spark, sample_dir, days_back
):
    start = make_timestamp("00:00", -days_back)
    attacks_pdf = read_pandas_df(sample_dir, "stored_attacks").dropna(
        subset=["attack_type", "event_time"]
    )
    history_pdf = attacks_pdf[attacks_pdf.event_time < start]
    counts_by_hour_of_day = Counter(
        zip(history_pdf.attack_type, history_pdf.event_time.dt.hour)
    )
    counts_by_hour = Counter(
        zip(attacks_pdf.attack_type, attacks_pdf.event_time.dt.floor("h"))
    )

    rows = to_tuples(models.forecast_attack_volume(spark, sample_dir, day=start.date()))
    hours = [start + timedelta(hours=hour) for hour in range(24)]
    expected_keys = sorted(itertools.product(set(history_pdf.attack_type), hours))
    assert sorted(row[:3] for row in rows) == [
        (*key, counts_by_hour[key]) for key in expected_keys
    ]
    actual, predicted = np.array([row[2:] for row in rows]).T
    baseline = np.array(
        [
            counts_by_hour_of_day[attack_type, hour.hour]
            for attack_type, hour, _, _ in rows
        ]
    )
    baseline = baseline / history_pdf.event_time.dt.date.nunique()
    assert (predicted >= 0).all()
    assert np.linalg.norm(predicted - actual) <= 1.1 * np.linalg.norm(baseline - actual)


def test_forecast_reproduces_daily_pattern_without_leaking_target_day(spark):
    nightly_rows = [
        make_stored_row(make_timestamp("03:10", -day), attack_type="nightly")
        for day in range(1, 8)
    ] * 50
    target_day_rows = [
        make_stored_row(make_timestamp("12:00"), attack_type=attack_type)
        for attack_type in ("nightly", "new")
    ] * 500
    attacks_df = table(spark, "stored_attacks", nightly_rows + target_day_rows)
    forecast_df = forecast.forecast_day(attacks_df, make_timestamp("00:00").date())
    expected = {make_timestamp(f"{hour:02}:00"): 50 * (hour == 3) for hour in range(24)}
    hourly_predictions = to_tuples(
        forecast_df.select("hour_start", "predicted_attacks")
    )
    assert len(hourly_predictions) == 24 and dict(hourly_predictions) == pytest.approx(
        expected, abs=0.5
    )


def test_anomaly_model_detects_injections_without_signatures(spark, sample_dir):
    scores_df = models.score_unusual_requests(spark, sample_dir).select(
        "arrival_seq", "score"
    )
    audit_pdf = read_pandas_df(sample_dir, "http_audit").merge(
        scores_df.toPandas(), how="left", validate="1:1"
    )
    assert audit_pdf.score.notna().all()
    request_texts = audit_pdf.uri.fillna("") + audit_pdf.request_body.fillna("")
    assert (
        area_under_curve(
            audit_pdf.score, request_texts.str.contains(r"(?i)union|script|\.\.|'")
        )
        > 0.9
    )


def test_anomaly_scores_are_per_server_and_robust_to_request_floods(spark):
    normal_rows = [
        make_audit_record("usual", src_ip=f"8.8.8.{client}", dst_ip=server, uri=uri)
        for client in range(40)
        for server, uri in [("shop", "/cart"), ("wiki", "/page")]
    ]
    flood_rows = [
        make_audit_record("flood", dst_ip="shop", uri="/.env") for _ in range(500)
    ]
    outlier_rows = [
        make_audit_record("misplaced", dst_ip="wiki", uri="/cart"),
        {"arrival_seq": 0},
    ]
    scored_df = anomalies.score_requests(
        table(spark, "http_audit", normal_rows + flood_rows + outlier_rows)
    )
    results = {
        event_id: rest
        for event_id, *rest in to_tuples(
            scored_df.select("event_id", "score", "main_trait")
        )
    }
    for event_id in ("flood", "misplaced"):
        assert (
            results[event_id][0] > results["usual"][0] + 1
            and results[event_id][1] == "path"
        )
    assert results[None][0] > results["flood"][0]


def test_templates_recover_synthetic_request_patterns(spark):
    rng = random.Random(1)
    words = ["".join(rng.sample(string.ascii_letters, 6)) for _ in range(60)]
    rows = [
        make_stored_row(
            None,
            url=f"h:80/{word}.php?id={n}%27+OR+(1)",
            request_body=f"user={word}&pw=x{n}\\",
        )
        for n, word in enumerate(words)
    ]
    rows += [
        make_stored_row(None, request_body="one of a kind " * 5000),
        make_stored_row(None, url="no path"),
    ]
    templates_df = templates.learn_templates(table(spark, "stored_requests", rows))
    assert_rows_equal(
        templates_df.select("part", "template", "requests"),
        [
            ("path", "/{word}.php", 60),
            ("query", "id={n}' OR ({n})", 60),
            ("body", "user={word}&pw=x{n}\\", 60),
            ("body", templates.FALLBACK_TEMPLATE, 1),
        ],
    )


def test_frequent_value_does_not_create_separate_template(spark):
    usernames = ["admin"] * 15 + list(string.ascii_letters)
    paths = ["/login", "/help"] * len(usernames)
    rows = [
        make_stored_row(None, url=path, request_body=f"user={username}")
        for path, username in zip(paths, usernames)
    ]
    templates_df = templates.learn_templates(table(spark, "stored_requests", rows))
    assert_rows_equal(
        templates_df.select("template"), [("user={word}",), ("/login",), ("/help",)]
    )


def test_small_template_set_has_high_coverage_and_counts_all_requests(setting):
    request_parts = to_tuples(
        templates.extract_request_parts(Dataset(*setting).requests()).select(
            "part", "text"
        )
    )
    templates_pdf = models.learn_probe_templates(*setting).toPandas()
    assert templates_pdf.groupby("part").requests.sum().to_dict() == Counter(
        part for part, _ in request_parts
    )
    assert len(templates_pdf) < 60 and all(
        map(regex.fullmatch, templates_pdf.regex, templates_pdf.example)
    )
    non_fallback_pdf = templates_pdf[
        templates_pdf.template != templates.FALLBACK_TEMPLATE
    ]
    patterns = (
        non_fallback_pdf.groupby("part")
        .regex.agg("|".join)
        .map(regex.compile)
        .to_dict()
    )
    match_count = sum(
        bool(patterns[part].fullmatch(text)) for part, text in request_parts
    )
    assert match_count >= non_fallback_pdf.requests.sum() >= 0.99 * len(request_parts)


def test_campaign_links_require_multiple_rare_features(spark, tmp_path):
    unrelated_ips = [f"11.{n}.0.1" for n in range(200)]
    same_subnet_ips = ["12.0.0.1", "12.0.0.2"]
    campaign_ips = ["13.0.0.1", "14.0.0.1", "15.0.0.1"]
    sources = list(enumerate(unrelated_ips + same_subnet_ips)) + [
        (999, ip) for ip in campaign_ips
    ]
    paths = [(ip, path) for n, ip in sources for path in ("/", f"/{n}")]
    whois_text = "Registrant Email: a@owner.test"
    data_dir = write_dataset(
        tmp_path / "in",
        stored_attacks=[
            make_stored_row(make_timestamp("00:00") - timedelta(hours=n), src_ip=ip)
            for n, ip in sources
        ],
        stored_requests=[
            make_stored_row(None, src_ip=ip, url=path) for ip, path in paths
        ],
        reverse_ip_pages=[
            (n, make_timestamp("00:00"), ip, build_result_page([ip]))
            for n, ip in enumerate(campaign_ips)
        ],
        whois_records=[
            (n, make_timestamp("00:00"), ip, whois_text)
            for n, ip in enumerate(campaign_ips)
        ],
    )
    campaigns_df = models.link_attack_campaigns(spark, data_dir, output=str(tmp_path))
    multi_source_df = campaigns_df.where(col("sources") > 1).select(
        "campaign_id", "attacks", "evidence"
    )
    assert_rows_equal(
        multi_source_df, [(campaign_ips[0], 3, ("owner", "path", "timing"))]
    )
    members_df = (
        Store(spark, str(tmp_path))
        .campaign_members.read()
        .select("src_ip", "campaign_id")
    )
    assert_rows_equal(
        members_df,
        [(ip, campaign_ips[0] if ip in campaign_ips else ip) for _, ip in sources],
    )


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_campaigns_with_hundreds_of_features_meet_target_recall(
    spark, tmp_path, recall
):
    num_campaigns, attacks, requests = 50, [], []
    for campaign, member in itertools.product(range(num_campaigns), range(2)):
        src_ip = f"{20 + member}.{campaign}.0.1"
        # Each member has 130 hours and 130 paths and shares 60 of each: a Jaccard similarity of 0.3.
        for feature_id in range(
            200 * campaign + 70 * member, 200 * campaign + 70 * member + 130
        ):
            attacks.append(
                make_stored_row(
                    make_timestamp("00:00") - timedelta(hours=feature_id), src_ip=src_ip
                )
            )
            requests.append(make_stored_row(None, src_ip=src_ip, url=f"/{feature_id}"))
    unrelated_attacks = [
        make_stored_row(None, src_ip=f"11.{n // 200}.{n % 200}.1") for n in range(2000)
    ]
    data_dir = write_dataset(
        tmp_path, stored_attacks=attacks + unrelated_attacks, stored_requests=requests
    )
    campaigns_df = models.link_attack_campaigns(
        spark, data_dir, min_overlap=0.3, recall=recall
    )
    size_counts = Counter(size for (size,) in campaigns_df.select("sources").collect())
    assert (
        size_counts.keys() == {1, 2}
        and size_counts[2] >= num_campaigns * (1 - 2 * (1 - recall)) - 0.5
    )


def test_campaigns_cover_all_attacks_and_agree_with_held_out_geolocation(
    spark, sample_dir, tmp_path
):
    attacks_pdf = read_pandas_df(sample_dir, "stored_attacks").dropna(subset=["src_ip"])
    campaigns_pdf = models.link_attack_campaigns(
        spark, sample_dir, output=str(tmp_path)
    ).toPandas()
    assert (campaigns_pdf.attacks.sum(), campaigns_pdf.sources.sum()) == (
        len(attacks_pdf),
        attacks_pdf.src_ip.nunique(),
    )
    location_by_ip = attacks_pdf.groupby("src_ip").geo_address.agg(statistics.mode)
    members_pdf = Store(spark, str(tmp_path)).campaign_members.read().toPandas()
    linked_pdf = members_pdf[members_pdf.src_ip != members_pdf.campaign_id]
    assert len(linked_pdf) >= 20
    assert (
        linked_pdf.src_ip.map(location_by_ip)
        == linked_pdf.campaign_id.map(location_by_ip)
    ).mean() > 0.7


def get_campaign_assignments(spark, data_dir, output_dir, **options):
    models.link_attack_campaigns(spark, data_dir, output=str(output_dir), **options)
    members_df = Store(spark, str(output_dir)).campaign_members.read()
    return dict(to_tuples(members_df.select("src_ip", "campaign_id")))


def same_group_pairs(groups):
    return {
        (a, b)
        for a, b in itertools.combinations(sorted(groups), 2)
        if groups[a] == groups[b]
    }


def reference_links(features_by_source):
    """Yield linked source pairs by brute force, given each source's (kind, value) feature counts."""
    sources_by_feature = defaultdict(set)
    strengths = {source: defaultdict(dict) for source in features_by_source}
    for source, feature_counts in features_by_source.items():
        for feature in feature_counts:
            sources_by_feature[feature].add(source)
    weights = {
        frozenset(sources): len(features_by_source) / max(len(sources) - 1, 1)
        for sources in sources_by_feature.values()
    }
    for source, feature_counts in features_by_source.items():
        weighted_counts = defaultdict(Counter)
        for feature, count in feature_counts.items():
            if len(source_set := frozenset(sources_by_feature[feature])) > 1:
                weighted_counts[feature[0]][source_set] += count * math.log(
                    weights[source_set]
                )
        for kind, counts_by_set in weighted_counts.items():
            for source_set, weighted_count in counts_by_set.items():
                strengths[source][kind][source_set] = math.log(
                    weights[source_set] * weighted_count / counts_by_set.total()
                )

    def meets_link_threshold(source, combination):
        scores = [
            strengths[source][kind].get(source_set, 0)
            for kind, source_set in combination
            if source_set
        ]
        meets_min_total = sum(scores) >= math.log(2 * len(features_by_source))
        return len(scores) > 1 and min(scores) > math.log(2) and meets_min_total

    for a, b in itertools.combinations(sorted(features_by_source), 2):
        shared_by_kind = (
            [
                (kind, source_set)
                for source_set in [None, *source_sets]
                if source_set is None or b in source_set
            ]
            for kind, source_sets in list(strengths[a].items())
        )
        if any(
            meets_link_threshold(a, combination)
            and meets_link_threshold(b, combination)
            for combination in itertools.product(*shared_by_kind)
        ):
            yield a, b


def test_exact_campaigns_match_pairwise_reference(large_spark, tmp_path):
    rng = random.Random(8)
    attacks = []
    requests = []
    features_by_source = defaultdict(Counter)
    for host in range(151):
        campaign = rng.randrange(45)
        source = f"20.0.{campaign + rng.randrange(2)}.{host}"
        features_by_source[source]["subnet", source.rpartition(".")[0]] = 1
        for _ in range(rng.choice([1, 2, 5, 40])):
            hour, target, path = (
                rng.choice([campaign, rng.randrange(90)]) for _ in range(3)
            )
            event_time = make_timestamp("00:00") - timedelta(hours=hour)
            attacks.append(
                make_stored_row(event_time, src_ip=source, dst_ip=f"10.0.0.{target}")
            )
            requests.append(make_stored_row(None, src_ip=source, url=f"/{path}"))
            features_by_source[source].update(
                [("timing", hour), ("target", target), ("path", path)]
            )
    expected = {source: source for source in features_by_source}
    for link in reference_links(features_by_source):
        min_id, max_id = sorted(map(expected.get, link))
        expected = {
            source: min_id if campaign_id == max_id else campaign_id
            for source, campaign_id in expected.items()
        }

    data_dir = write_dataset(
        tmp_path / "in", stored_attacks=attacks, stored_requests=requests
    )
    assert (
        get_campaign_assignments(large_spark, data_dir, tmp_path, without_draws=True)
        == expected
    )
    assert 20 < len(set(expected.values())) < 120


def test_campaigns_include_all_exact_links_and_agree_with_analyst_labels(
    spark, sample_dir, tmp_path
):
    assignments = get_campaign_assignments(spark, sample_dir, tmp_path)
    exact_assignments = get_campaign_assignments(
        spark, sample_dir, tmp_path, without_draws=True
    )
    assert same_group_pairs(assignments) >= same_group_pairs(exact_assignments)

    # No threshold was tuned on this sample's analyst cases.
    entries_pdf = (
        read_pandas_df(sample_dir, "case_entries")
        .sort_values("entry_id")
        .drop_duplicates("src_ip")
    )
    case_by_ip = {
        ip: case_id
        for ip, case_id in zip(entries_pdf.src_ip, entries_pdf.case_id)
        if ip in assignments
    }
    true_pairs = same_group_pairs(case_by_ip)
    predicted_pairs = same_group_pairs({ip: assignments[ip] for ip in case_by_ip})
    precision, recall = (
        len(true_pairs & predicted_pairs) / len(pairs)
        for pairs in (predicted_pairs, true_pairs)
    )
    assert precision >= 0.85 and recall >= 0.58


@pytest.mark.parametrize("options", [{"without_draws": True}, {"min_overlap": 0.1}])
def test_campaign_linking_avoids_shuffling_scanner_feature_combinations_or_samples(
    spark, tmp_path, options
):
    fan_out = 500
    scanner_ip = "12.0.0.1"
    peer_ip = "12.0.0.2"
    other_ips = [f"11.{n // 250}.{n % 250}.1" for n in range(4 * fan_out)]
    attacks = [
        make_stored_row(None, src_ip=ip, dst_ip=None) for ip in (peer_ip, *other_ips)
    ]
    requests = [
        make_stored_row(None, src_ip=ip, url="/tool") for ip in (scanner_ip, peer_ip)
    ]
    # The scanner shares each of its many targets and paths with one other source.
    for n in range(fan_out):
        attacks += [
            make_stored_row(None, src_ip=ip, dst_ip=f"host {n}")
            for ip in (scanner_ip, other_ips[n])
        ]
        requests += [
            make_stored_row(None, src_ip=ip, url=f"/{n}")
            for ip in (scanner_ip, other_ips[fan_out + n])
        ]
    data_dir = write_dataset(
        tmp_path / "in", stored_attacks=attacks, stored_requests=requests
    )

    def run_job():
        models.link_attack_campaigns(spark, data_dir, output=str(tmp_path), **options)

    assert count_rows_shuffled(spark, run_job) < fan_out * fan_out / 3
    members_df = Store(spark, str(tmp_path)).campaign_members.read()
    linked_df = members_df.where(F.size("evidence") > 0)
    assert_rows_equal(
        linked_df,
        [(ip, scanner_ip, ("path", "subnet")) for ip in (scanner_ip, peer_ip)],
    )
