"""Compare the page-parsing and graph jobs with pure-Python reference implementations."""

import string
from collections import Counter, defaultdict
from datetime import date

import pytest

from tests.support import brute_force
from tests.support.tables import (
    assert_rows_equal,
    read_rows,
    make_stored_row,
    to_tuples,
    write_dataset,
)
from wardlake.plans import domains, exports, investigation
from wardlake.plans.defaults import LAST_STORE_WEEK

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def count_attacks_by_source(data_dir):
    src_ips = (row["src_ip"] for row in read_rows(data_dir, "stored_attacks"))
    return Counter(src_ip for src_ip in src_ips if src_ip is not None)


def get_hosted_domains(data_dir, ips):
    hosted_domains = brute_force.hosted_domains(read_rows(data_dir, "reverse_ip_pages"))
    return [row for row in hosted_domains if row[0] in ips]


def get_latest_lookup_values(data_dir, table_name, column):
    lookups = brute_force.get_latest_records(
        read_rows(data_dir, table_name), "domain_name"
    )
    return {
        domain: row[column]
        for domain, row in lookups.items()
        if row[column] is not None
    }


def extract_whois_field(whois_text, label):
    lines = (line.strip() for line in whois_text.split("\n"))
    values = (
        line[len(label) :]
        for line in lines
        if line.translate(ASCII_LOWER).startswith(label)
    )
    return next(values, "").strip()


def extract_registrant_email(whois_text):
    email = extract_whois_field(whois_text, "registrant email:").translate(ASCII_LOWER)
    return email if "@" in email else None


def expected_report_rows(data_dir, ips):
    titles = get_latest_lookup_values(data_dir, "site_titles", "title")
    whois_records = get_latest_lookup_values(data_dir, "whois_records", "whois_text")
    for ip, row_no, domain in get_hosted_domains(data_dir, ips):
        title = titles.get(domain, "--")
        whois_text = whois_records.get(domain, "no whois info! ")
        yield ip, row_no, domain, title, whois_text, f"{ip} --- {domain}:{title}\n{whois_text}\n{'-' * 50}"


def test_extract_hosted_domains(setting):
    expected = brute_force.hosted_domains(read_rows(setting[1], "reverse_ip_pages"))
    assert_rows_equal(domains.extract_hosted_domains(*setting), expected)


def test_export_domain_report(setting):
    expected = expected_report_rows(setting[1], count_attacks_by_source(setting[1]))
    assert_rows_equal(exports.export_domain_report(*setting), expected)


def test_domain_report_from_list(setting):
    banned_ips = {
        row["line_text"].strip() for row in read_rows(setting[1], "banlist_lines")
    } - {""}
    expected = [
        (*row[:3], row[5]) for row in expected_report_rows(setting[1], banned_ips)
    ]
    assert_rows_equal(exports.domain_report_from_list(*setting), expected)


def test_lookup_backlog(setting):
    attackers = count_attacks_by_source(setting[1])
    domain_names = {
        domain for _, _, domain in get_hosted_domains(setting[1], attackers)
    }

    def find_pending_lookups(kind, keys, table_name, key_column, value_column):
        lookups = brute_force.get_latest_records(
            read_rows(setting[1], table_name), key_column
        )
        for key in keys:
            if key not in lookups:
                yield kind, key, "missing", None
            elif lookups[key][value_column] is None:
                yield kind, key, "failed", lookups[key]["fetched_at"]
            elif lookups[key]["fetched_at"] < LAST_STORE_WEEK:
                yield kind, key, "stale", lookups[key]["fetched_at"]

    expected = [
        *find_pending_lookups("page", attackers, "reverse_ip_pages", "ip", "html"),
        *find_pending_lookups(
            "title", domain_names, "site_titles", "domain_name", "title"
        ),
        *find_pending_lookups(
            "whois", domain_names, "whois_records", "domain_name", "whois_text"
        ),
    ]
    assert_rows_equal(domains.lookup_backlog(*setting), expected)


def test_shared_domain_registrants(setting):
    attack_counts = count_attacks_by_source(setting[1])
    whois_records = get_latest_lookup_values(setting[1], "whois_records", "whois_text")
    ips_by_email = defaultdict(set)
    domains_by_email = defaultdict(set)
    for ip, _, domain in get_hosted_domains(setting[1], attack_counts):
        email = extract_registrant_email(whois_records.get(domain, ""))
        ips_by_email[email].add(ip)
        domains_by_email[email].add(domain)
    expected = [
        (
            email,
            len(ips),
            len(domains_by_email[email]),
            sum(attack_counts[ip] for ip in ips),
        )
        for email, ips in ips_by_email.items()
        if email and len(ips) > 1
    ]
    assert_rows_equal(domains.shared_domain_registrants(*setting), expected)


def test_profile_attacker_domains(setting):
    attack_counts = count_attacks_by_source(setting[1])
    whois_records = get_latest_lookup_values(setting[1], "whois_records", "whois_text")
    dates_by_ip = defaultdict(list)
    ips_by_domain = defaultdict(set)
    for row in read_rows(setting[1], "stored_attacks"):
        dates_by_ip[row["src_ip"]] += (
            [row["event_time"].date()] if row["event_time"] else []
        )
    for ip, _, domain in get_hosted_domains(setting[1], attack_counts):
        ips_by_domain[domain].add(ip)

    def build_profile(domain, ips):
        whois_text = whois_records.get(domain, "")
        try:
            creation_date = date.fromisoformat(
                extract_whois_field(whois_text, "creation date:")[:10]
            )
        except ValueError:
            creation_date = None
        first_attack_date = min(
            (day for ip in ips for day in dates_by_ip[ip]), default=None
        )
        whois_fields = (
            extract_whois_field(whois_text, "registrar:") or None,
            creation_date,
            extract_registrant_email(whois_text),
        )
        age_days = (
            first_attack_date
            and creation_date
            and (first_attack_date - creation_date).days
        )
        return (
            domain,
            *whois_fields,
            len(ips),
            sum(attack_counts[ip] for ip in ips),
            first_attack_date,
            age_days,
        )

    expected = [build_profile(domain, ips) for domain, ips in ips_by_domain.items()]
    assert_rows_equal(domains.profile_attacker_domains(*setting), expected)


def test_attacker_infrastructure_groups(setting):
    attackers = count_attacks_by_source(setting[1])
    ips_by_domain = defaultdict(set)
    for ip, _, domain in get_hosted_domains(setting[1], attackers):
        ips_by_domain[domain.strip().translate(ASCII_LOWER)].add(ip)
    ips_by_domain.pop("", None)
    domain_counts = Counter(ip for ips in ips_by_domain.values() for ip in ips)
    components = brute_force.components(
        [*ips_by_domain.values(), *([ip] for ip in attackers)]
    )
    expected = [
        (ip, min(component), len(component), domain_counts[ip])
        for ip, component in components.items()
    ]
    assert_rows_equal(domains.attacker_infrastructure_groups(*setting), expected)


def test_lateral_movement_reach(setting):
    logins = {
        (row["src_ip"], row["dst_ip"], row["event_time"].replace(microsecond=0))
        for row in read_rows(setting[1], "stored_credentials")
        if None not in (row["src_ip"], row["dst_ip"], row["event_time"])
        and row["src_ip"] != row["dst_ip"]
    }
    expected = brute_force.time_respecting_reach(
        logins, set(count_attacks_by_source(setting[1]))
    )
    assert_rows_equal(investigation.lateral_movement_reach(*setting), expected)


def test_host_risk_rank(setting):
    pairs = {
        (row["src_ip"], row["dst_ip"]) for row in read_rows(setting[1], "alert_feed")
    }
    edges = {
        p for p in pairs if p[0] != p[1] and all(map(brute_force.address_groups, p))
    }
    seeds = {node for edge in edges for node in edge if brute_force.is_external(node)}
    ranked_hosts = to_tuples(investigation.host_risk_rank(*setting))
    expected_scores = brute_force.pagerank(edges, seeds, steps=20)
    assert {ip: score for ip, _, score in ranked_hosts} == pytest.approx(
        expected_scores, abs=1e-9
    )
    assert Counter({ip: in_degree for ip, in_degree, _ in ranked_hosts}) == Counter(
        dst for _, dst in edges
    )


def test_indicator_hunt_handles_long_lists_and_ignores_only_ascii_case(spark, tmp_path):
    rows = [
        make_stored_row(
            None, event_id="a", url="/Tool-17;Ä", request_body="tool%2d999;"
        )
    ]
    indicators = [f"TOOL-{number};" for number in range(1000)] + ["ä", "Ä", "Ä"]
    data_dir = write_dataset(tmp_path, stored_requests=rows)
    matches_df = investigation.hunt_request_indicators(
        spark, data_dir, indicators=indicators
    )
    assert_rows_equal(
        matches_df.select("indicator_text", "in_url", "in_body"),
        [("TOOL-17;", True, False), ("TOOL-999;", False, True), ("Ä", True, False)],
    )
