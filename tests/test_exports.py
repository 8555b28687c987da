"""Tests for the text output of the export jobs. All credentials are fake."""

import csv
import io
from collections import defaultdict

import pytest

from tests.support.tables import (
    ATTACKER_IP,
    assert_rows_equal,
    make_timestamp,
    make_stored_row,
    text_of,
    to_tuples,
    write_dataset,
)
from wardlake.plans import domains, exports
from wardlake.plans.exports import run_report_actions
from wardlake.sinks.store import Store


@pytest.mark.parametrize(
    ("job", "column", "reports"),
    [
        (exports.export_blocklist, "src_ip", {"blocklist": "true"}),
        (exports.export_subnet_blocklist, "network", {"subnets": "true"}),
        (exports.export_geo_report, "report_line", {"geo": "true"}),
        (exports.export_weak_credentials, "report_line", {"credentials": "true"}),
        (exports.blocklist_cidr_cover, "network", {"blocklist_cidr": "true"}),
        (
            exports.blocklist_reconcile,
            "ip",
            {
                f"blocklist_{verdict}": f"verdict = '{verdict}'"
                for verdict in ("add", "remove")
            },
        ),
        (
            domains.lookup_backlog,
            "lookup_key",
            {
                f"backlog_{kind}": f"kind = '{kind}'"
                for kind in ("page", "title", "whois")
            },
        ),
    ],
)
def test_written_report_matches_returned_rows(
    spark, awkward_dir, tmp_path, job, column, reports
):
    result_df = job(spark, awkward_dir, output=str(tmp_path))
    for name, condition in reports.items():
        entries = to_tuples(result_df.filter(condition).select(column))
        expected = "".join(f"{entry}\n" for (entry,) in entries)
        assert expected
        assert sorted(text_of(tmp_path / name).split("\n")) == sorted(
            expected.split("\n")
        )


def test_access_logs_are_partitioned_by_source_with_ordered_lines_and_counts(
    spark, awkward_dir, tmp_path
):
    logs_df = exports.export_access_logs(spark, awkward_dir, output=str(tmp_path))
    lines_by_ip = defaultdict(list)
    for src_ip, _, _, line in sorted(to_tuples(logs_df)):
        lines_by_ip[src_ip].append(f"{line}\n")
    written_logs = map(text_of, tmp_path.glob("access_logs/src_ip=*"))
    assert sorted(written_logs) == sorted(map("".join, lines_by_ip.values()))
    counts = text_of(tmp_path / "access_log_counts").splitlines()
    assert f"203.0.113.77 {len(lines_by_ip['203.0.113.77'])}" in counts
    assert f"total {sum(map(len, lines_by_ip.values()))}" in counts


def test_line_numbers_are_consecutive_across_arrow_batches_and_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    src_ips = ["1.1.1.1"] * 3 + [ATTACKER_IP] * 200 + ["9.9.9.9"] * 40
    requests = [make_stored_row(None, src_ip=src_ip) for src_ip in src_ips]
    data_dir = write_dataset(tmp_path, stored_requests=requests)
    logs_df = exports.export_access_logs(session, data_dir)
    line_numbers = [*range(1, 4), *range(1, 201), *range(1, 41)]
    event_ids = (request["event_id"] for request in requests)
    assert_rows_equal(logs_df.drop("log_line"), zip(src_ips, line_numbers, event_ids))


def test_combined_log_contains_all_lines_in_order(large_spark, awkward_dir, tmp_path):
    run_report_actions(
        large_spark, awkward_dir, actions=["combined_log"], output=str(tmp_path)
    )
    entries = sorted(to_tuples(exports.export_access_logs(large_spark, awkward_dir)))
    expected = "".join(f"{src_ip} {line}\n" for src_ip, _, _, line in entries)
    assert text_of(tmp_path / "combined_log") == expected


def test_geo_csv_round_trips_location_fields(spark, tmp_path):
    location = {"longitude": "1.50", "latitude": "", "geo_address": ' A, "B" \\\n某市 '}
    data_dir = write_dataset(
        tmp_path / "in", stored_attacks=[make_stored_row(None, **location)]
    )
    run_report_actions(spark, data_dir, actions=["geo_csv"], output=str(tmp_path))
    reader = csv.DictReader(io.StringIO(text_of(tmp_path / "geo_csv")))
    assert list(reader) == [{"src_ip": ATTACKER_IP} | location]


@pytest.mark.parametrize(("spare", "blocked"), [(False, 2), (True, 1)])
def test_blocklist_excludes_allowlisted_ips_only_when_requested(
    spark, tmp_path, spare, blocked
):
    attacks = [make_stored_row(None), make_stored_row(None, src_ip="8.8.8.8")]
    data_dir = write_dataset(
        tmp_path, stored_attacks=attacks, allowlist_lines=[("8.0.0.0/8",)]
    )
    blocklist_df = exports.export_blocklist(
        spark, data_dir, hours=0, spare_allowlisted=spare
    )
    assert_rows_equal(blocklist_df, [(ATTACKER_IP,), ("8.8.8.8",)][:blocked])


def test_domain_report_keeps_blocks_intact_and_rejects_rows_without_link_text(
    spark, awkward_dir, tmp_path
):
    report_df = exports.export_domain_report(spark, awkward_dir, output=str(tmp_path))
    separator = "-" * 50
    blocks = text_of(tmp_path / "domains").split(f"{separator}\n")[:-1]
    assert_rows_equal(
        report_df.select("report_text"), [(block + separator,) for block in blocks]
    )
    rejects_df = Store(spark, str(tmp_path)).rejects.read()
    assert_rows_equal(
        rejects_df.select("origin", "reason").distinct(), [("pages", "no_link_text")]
    )


def test_hours_applies_to_later_actions_and_repeated_report_overwrites_output(
    spark, tmp_path
):
    data_dir = write_dataset(
        tmp_path / "in",
        stored_attacks=[
            make_stored_row(make_timestamp("23:30"), src_ip="8.8.8.8"),
            make_stored_row(None),
        ],
        stored_credentials=[
            make_stored_row(None, service="ftp", username="user4", passwd="fake1")
        ],
    )
    actions = ["blocklist", "credentials", "hours=1", "blocklist"]
    runs_df = run_report_actions(
        spark, data_dir, actions=actions, reveal=True, output=str(tmp_path)
    )
    assert_rows_equal(
        runs_df,
        [(1, "blocklist", 0, 2), (2, "credentials", 0, 1), (3, "blocklist", 1, 1)],
    )
    assert text_of(tmp_path / "blocklist") == "8.8.8.8\n"
    assert (
        text_of(tmp_path / "credentials") == "service: ftp ,user : user4,pass : fake1\n"
    )


@pytest.mark.parametrize("action", ["firewall", "hours=1.5", "hours=-1", "hours="])
def test_invalid_action_raises_before_writing_output(
    spark, awkward_dir, tmp_path, action
):
    with pytest.raises(ValueError, match="neither"):
        run_report_actions(
            spark, awkward_dir, actions=["geo", action], output=str(tmp_path)
        )
    assert not list(tmp_path.iterdir())
