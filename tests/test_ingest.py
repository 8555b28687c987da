"""Tests for the data persisted by the ingest jobs. All credentials are fake."""

import pytest

from tests.support.awkward import build_result_page
from tests.support.tables import (
    ATTACKER_IP,
    make_alert,
    assert_rows_equal,
    make_timestamp,
    make_audit_record,
    make_stored_row,
    table,
    text_of,
    to_tuples,
    write_dataset,
)
from wardlake.plans import ingest as jobs
from wardlake.plans.exports import export_blocklist
from wardlake.plans.feeds import validate_feed_records
from wardlake.plans.responses import responses_to_blocklist
from wardlake.sinks.store import Store
from wardlake.sources.dataset import Dataset
from wardlake.triage import ingest
from wardlake.triage.alerts import WEAK_PASSWORD, filter_attack_alerts
from wardlake.triage.journal import BatchJournal


def make_weak_password_alert(event_id, polled="10:00", **fields):
    credentials = {"service": "ftp", "username": "user4", "passwd": "made-up"}
    return make_alert(
        event_id, polled, alert_name=WEAK_PASSWORD, **credentials, **fields
    )


def stop(*_):
    raise InterruptedError


def test_attack_alerts_exclude_only_ids_previously_seen_as_weak_passwords(spark):
    alerts = [
        make_weak_password_alert(event_id, polled)
        for event_id, polled in [("a", "09:55"), ("b", "10:00"), ("c", "10:05")]
    ]
    alerts += [make_alert(event_id) for event_id in "abcd"]
    credentials_df = table(spark, "stored_credentials", [{"event_id": "d"}])
    attacks_df = filter_attack_alerts(
        table(spark, "alert_feed", alerts), credentials_df
    )
    assert_rows_equal(attacks_df.select("event_id"), [("b",), ("c",)])


@pytest.mark.parametrize("failing", ["attacks", "credentials"])
def test_retry_after_partial_write_does_not_lose_or_duplicate_records(
    spark, tmp_path, monkeypatch, failing
):
    alerts_df = table(
        spark,
        "alert_feed",
        [
            make_weak_password_alert("both"),
            make_alert("both"),
            make_alert("both", "10:05"),
        ],
    )
    journal = BatchJournal(str(tmp_path), batch_id=0)
    failing_store = Store(spark, str(tmp_path))
    monkeypatch.setattr(failing_store.tables()[failing], "append", stop)
    with pytest.raises(InterruptedError):
        ingest.merge_alerts(failing_store, alerts_df, journal)

    store = Store(spark, str(tmp_path))
    ingest.merge_alerts(store, alerts_df, journal)
    events_df = store.events("attacks", "credentials").select("table_name", "event_id")
    assert_rows_equal(events_df, [("attacks", "both"), ("credentials", "both")])
    assert sorted(text_of(tmp_path / "notices/batch=0").splitlines()) == [
        "[+] 发现ftp服务存在弱密码账号user4,密码为:******",
        "[+] 获取态势感知数据both,源ip:203.0.113.7,目的ip:10.9.0.1,事件: XSS,时间: 2024-01-30 10:00:00",
    ]


def test_each_batch_logs_new_requests_once_in_arrival_order(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    attackers_df = table(spark, "src_ip STRING", [(ATTACKER_IP,)])
    first_batch = [
        make_audit_record("2", "10:05", uri="/2"),
        make_audit_record("1", uri="/1"),
        make_audit_record(None),
    ]
    second_batch = [
        *first_batch,
        make_audit_record("3", "10:10", uri="/3"),
        make_audit_record(None, src_ip="8.8.8.8"),
    ]
    for batch_id, records in [(0, first_batch), (1, second_batch), (1, second_batch)]:
        audit_df = table(spark, "http_audit", records)
        ingest.merge_requests(
            store, audit_df, attackers_df, BatchJournal(str(tmp_path), batch_id)
        )

    logs = [
        text_of(tmp_path / f"live_logs/batch={n}/src_ip={ATTACKER_IP}")
        for n in range(2)
    ]
    logged_uris = [[line.split()[5] for line in log.splitlines()] for log in logs]
    assert logged_uris == [["/1", "/2"], ["/3"]]
    assert_rows_equal(
        store.rejects.read().select("origin", "reason"), [("audit", "no_id")]
    )


@pytest.mark.parametrize(
    ("job", "rejects"),
    [
        (jobs.ingest_attacks, {"alert": ["no_id", "no_name", "bad_source"]}),
        (jobs.ingest_weak_credentials, {"alert": ["no_id"], "sensor": ["no_id"]}),
        (
            jobs.ingest_sensor_attacks,
            {"sensor": ["bad_id", "no_category", "bad_source"]},
        ),
        (jobs.load_allowlist, {"allowlist": ["unusable"]}),
        (validate_feed_records, {}),
    ],
)
def test_jobs_are_idempotent_and_quarantine_invalid_records_without_passwords(
    spark, tmp_path, job, rejects
):
    alerts = [
        make_alert("1"),
        make_weak_password_alert("2"),
        make_weak_password_alert(None),
        make_alert("3", alert_name=None),
        make_alert("4", src_ip=""),
    ]
    sensor_records = [
        record | {"category": record["alert_name"]}
        for record in [*alerts, make_alert("x")]
    ]
    allowlist_lines = [("198.18.0.0/24",), ("198.18.0.1/24",)]
    data_dir = write_dataset(
        tmp_path,
        alert_feed=alerts,
        sensor_feed=sensor_records,
        allowlist_lines=allowlist_lines,
    )
    store = Store(spark, str(tmp_path / "store"))

    def run_and_snapshot():
        job(spark, data_dir, output=store.root)
        table_dfs = (
            table.read() for table in store.tables().values() if table.exists()
        )
        return sorted(str(row) for df in table_dfs for row in to_tuples(df))

    assert run_and_snapshot() == run_and_snapshot()
    expected = [
        (origin, reason) for origin, reasons in rejects.items() for reason in reasons
    ]
    assert_rows_equal(store.rejects.read().select("origin", "reason"), expected)
    assert "made-up" not in str(
        to_tuples(store.rejects.read()) + to_tuples(store.defects.read())
    )


def test_weak_password_id_from_earlier_run_is_not_ingested_as_attack(spark, tmp_path):
    store_dir = str(tmp_path / "store")
    jobs.ingest_weak_credentials(
        spark,
        write_dataset(tmp_path / "first", alert_feed=[make_weak_password_alert("x")]),
        output=store_dir,
    )
    alerts = [make_alert("x", "10:05"), make_alert("y", "10:05", src_ip="8.8.8.8")]
    later_data_dir = write_dataset(
        tmp_path / "later", alert_feed=alerts, http_audit=[make_audit_record("r")]
    )
    assert_rows_equal(
        jobs.ingest_attacks(spark, later_data_dir, output=store_dir).select("event_id"),
        [("y",)],
    )
    assert_rows_equal(
        jobs.ingest_attacker_requests(spark, later_data_dir, output=store_dir), []
    )


def test_report_includes_records_ingested_into_its_data_dir(spark, tmp_path):
    history = [make_stored_row(None, src_ip="8.8.8.8")]
    data_dir = write_dataset(
        tmp_path, alert_feed=[make_alert("a")], stored_attacks=history
    )
    jobs.ingest_attacks(spark, data_dir, output=data_dir)
    assert_rows_equal(
        export_blocklist(spark, data_dir, hours=0), [(ATTACKER_IP,), ("8.8.8.8",)]
    )


def test_data_dir_with_two_unrelated_stores_raises(spark, tmp_path):
    data_dir = write_dataset(tmp_path, stored_attacks=[make_stored_row(None)])
    ingest.merge_alerts(
        Store(spark, data_dir), table(spark, "alert_feed", [make_alert("a")])
    )
    with pytest.raises(ValueError, match="not started from stored_attacks"):
        export_blocklist(spark, data_dir)


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_each_shift_reports_historical_and_newly_ingested_records(
    request, tmp_path, session
):
    historical_ip = "8.8.8.8"
    second_shift_ip = "9.9.9.9"
    reclassified_ip = "7.7.7.7"
    data_dir = write_dataset(
        tmp_path / "in",
        stored_attacks=[make_stored_row(make_timestamp("09:30"), src_ip=historical_ip)],
        alert_feed=[
            make_alert("a"),
            make_weak_password_alert("w"),
            make_alert("w", "11:30", src_ip=reclassified_ip),
            make_alert("b", "11:30", src_ip=second_shift_ip),
        ],
        http_audit=[
            make_audit_record("r"),
            make_audit_record("no alert in this shift", "11:30"),
        ],
        reverse_ip_pages=[
            (
                1,
                make_timestamp("00:00"),
                second_shift_ip,
                build_result_page(["late.test"]),
            )
        ],
    )
    entries_df = jobs.ingest_then_report(
        request.getfixturevalue(session),
        data_dir,
        ends=[make_timestamp("11:00"), make_timestamp("12:45")],
        hours=3,
        output=str(tmp_path),
    )
    common_entries = [("access_logs", "r"), ("credentials", "w")]
    expected = [(2, "domains", f"{second_shift_ip}#1")]
    for shift, attackers in [
        (1, [historical_ip, ATTACKER_IP]),
        (2, [ATTACKER_IP, second_shift_ip]),
    ]:
        attacker_entries = [
            (report, ip) for report in ("blocklist", "geo") for ip in attackers
        ]
        expected += [(shift, *entry) for entry in common_entries + attacker_entries]
        assert set(
            text_of(tmp_path / f"reports/shift-{shift}/blocklist").split()
        ) == set(attackers)
    assert_rows_equal(entries_df.drop("report_text"), expected)


def test_last_shift_ingests_records_polled_after_its_end(spark, tmp_path):
    late_arrival = {"polled": "11:05", "seen": "10:58"}
    data_dir = write_dataset(
        tmp_path / "in",
        alert_feed=[
            make_alert("a", **late_arrival),
            make_alert("after the end", "11:05", src_ip="8.8.8.8"),
        ],
        http_audit=[make_audit_record("r", **late_arrival)],
        sensor_feed=[make_alert("7", category=WEAK_PASSWORD, **late_arrival)],
    )
    entries_df = jobs.ingest_then_report(
        spark, data_dir, ends=[make_timestamp("11:00")], output=str(tmp_path)
    )
    attacker_entries = [("blocklist", ATTACKER_IP), ("geo", ATTACKER_IP)]
    assert_rows_equal(
        entries_df.select("report", "entry"),
        [*attacker_entries, ("access_logs", "r"), ("credentials", "7")],
    )
    assert Store(spark, str(tmp_path)).attacks.read().count() == 2


def test_responses_to_blocklist_writes_blocklist_and_quarantines_failures(
    spark, awkward_dir, tmp_path
):
    attackers_df = responses_to_blocklist(spark, awkward_dir, output=str(tmp_path))
    blocked_ips = text_of(tmp_path / "blocklist").splitlines()
    assert blocked_ips
    assert_rows_equal(attackers_df.select("src_ip"), [(ip,) for ip in blocked_ips])
    store = Store(spark, str(tmp_path))
    assert (
        not store.failed_responses.read().isEmpty()
        and not store.rejects.read().isEmpty()
    )


def test_concurrent_merges_write_each_reject_exactly_once(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path / "in",
        alert_feed=[make_alert("a"), make_alert(None)],
        http_audit=[make_audit_record("r"), make_audit_record(None)],
    )
    store = Store(spark, str(tmp_path), keeps_indexes=True)
    store.reject(
        allowlist=table(spark, "entry STRING, reason STRING", [("junk", "unusable")])
    )
    for _ in range(2):
        ingest.merge_polls(store, Dataset(spark, data_dir).feeds())
    assert_rows_equal(
        store.rejects.read().select("origin"), [("alert",), ("allowlist",), ("audit",)]
    )
