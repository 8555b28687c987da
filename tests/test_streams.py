"""Streaming jobs, restarted for every delivery."""

import os

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tests.support.tables import (
    ATTACKER_IP,
    make_alert,
    assert_rows_equal,
    make_timestamp,
    make_audit_record,
    run_duckdb,
    make_stored_row,
    table,
    text_of,
    to_tuples,
)
from tests.support.work import count_rows_read
from wardlake.functions.times import DAY
from wardlake.plans import streams
from wardlake.plans.cross_check import build_duckdb_sql
from wardlake.schemas import FEED_SCHEMAS
from wardlake.sinks.store import Store
from wardlake.sources.dataset import Dataset
from wardlake.sources.landing import Landing
from wardlake.sources.lists import parse_allowlist
from wardlake.streaming.attackers import AttackerUpsertJob, BanPeriodsJob
from wardlake.streaming.correlate import CorrelateRequestsJob
from wardlake.streaming.dedupe import DedupeAlertsJob
from wardlake.streaming.job import StreamJob
from wardlake.streaming.sensor import SensorTriageJob
from wardlake.streaming.triage import TriageJob
from wardlake.triage.alerts import WEAK_PASSWORD, with_valid_event_time


@pytest.fixture
def folders(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing")), str(tmp_path)


def deliver(job, *deliveries):
    for delivery in deliveries:
        for feed, records in delivery.items():
            number = records[0]["arrival_seq"]
            job.landing.deliver(
                {feed: table(job.spark, FEED_SCHEMAS[feed], records)}, number
            )
        job.catch_up()


def get_collected_requests(job):
    return job.result().filter("table_name = 'requests'").select("event_id", "src_ip")


def test_triage_collects_the_requests_that_share_a_tick_with_an_alert(
    folders, tmp_path
):
    job = TriageJob(*folders, journal=True)
    before = [
        make_audit_record("expired", "09:00", "08:59:59"),
        make_audit_record("before", "09:00"),
    ]
    after = [
        make_audit_record("after", "11:00"),
        make_audit_record("too late", "11:05", "10:30"),
    ]
    deliver(
        job, {"audit": before}, {"alert": [make_alert("a", "10:00")]}, {"audit": after}
    )
    assert_rows_equal(
        get_collected_requests(job), [("before", ATTACKER_IP), ("after", ATTACKER_IP)]
    )
    assert Store(job.spark, job.path).credentials.exists()
    assert text_of(tmp_path / "notices/batch=1").count("\n") == 1
    assert (
        text_of(tmp_path / f"live_logs/batch=2/src_ip={ATTACKER_IP}").count("\n") == 1
    )


@pytest.mark.parametrize(
    ("alerted", "winner"), [("10:30", "8.8.8.8"), ("11:05", ATTACKER_IP)]
)
def test_a_later_copy_waits_until_the_first_arrival_is_decided(
    folders, alerted, winner
):
    job = TriageJob(*folders)
    copies = [
        make_audit_record("r", "10:00", src_ip="8.8.8.8"),
        make_audit_record("r", "10:05"),
    ]
    deliver(job, {"audit": copies, "alert": [make_alert("a", "10:05")]})
    assert_rows_equal(get_collected_requests(job), [])
    deliver(job, {"alert": [make_alert("b", alerted, src_ip="8.8.8.8")]})
    assert_rows_equal(get_collected_requests(job), [("r", winner)])


def test_triage_remembers_one_lookback_of_a_source_that_never_rests(
    spark, folders, tmp_path
):
    alerts = [make_alert(str(hour), f"{hour:02}:00") for hour in range(24)]
    visits = [
        make_audit_record(str(hour), f"{hour:02}:00", src_ip="8.8.8.8")
        for hour in range(24)
    ]
    deliver(TriageJob(*folders), {"alert": alerts, "audit": visits})
    spans = spark.read.parquet(str(tmp_path / "state/active"))
    assert_rows_equal(
        spans.selectExpr("src_ip", "last_tick - first_tick"), [(ATTACKER_IP, 12)]
    )
    waiting = spark.read.parquet(str(tmp_path / "state/waiting"))
    assert_rows_equal(waiting.select("event_id"), [("22",), ("23",)])


@pytest.mark.parametrize("kind", [DedupeAlertsJob, TriageJob])
def test_a_file_that_is_dated_a_month_back_is_still_processed(folders, tmp_path, kind):
    job = kind(*folders)
    deliver(job, {"alert": [make_alert("a")]})
    job.landing.deliver(
        {"alert": table(job.spark, "alert_feed", [make_alert("b", "10:05")])}, 0
    )
    for part in tmp_path.glob("landing/alert_feed.parquet/batch=0/part-*"):
        os.utime(part, (0, part.stat().st_mtime - 30 * DAY))
    job.catch_up()
    assert_rows_equal(job.result().select("event_id"), [("a",), ("b",)])


def test_requests_that_wait_through_an_alert_outage_are_written_once(
    spark, folders, tmp_path
):
    job = TriageJob(*folders)
    for step, polled in enumerate(["01:00", "06:00", "11:00"]):
        deliver(job, {"audit": [make_audit_record(polled, polled)]})
        written = spark.read.parquet(str(tmp_path / f"state/waiting/batch={step}"))
        assert_rows_equal(written.select("event_id"), [(polled,)])
    deliver(job, {"alert": [make_alert("a", "06:00")]})
    assert_rows_equal(get_collected_requests(job), [("06:00", ATTACKER_IP)])


def test_a_claimed_copy_also_waits_in_a_batch_without_alerts(folders):
    job = TriageJob(*folders)
    first = {
        "audit": [make_audit_record("r", src_ip="8.8.8.8")],
        "alert": [make_alert("a")],
    }
    deliver(
        job,
        first,
        {"audit": [make_audit_record("r", "10:05"), make_audit_record("s", "10:05")]},
    )
    assert_rows_equal(get_collected_requests(job), [("s", ATTACKER_IP)])
    deliver(job, {"alert": [make_alert("b", "11:05")]})
    assert_rows_equal(
        get_collected_requests(job), [("r", ATTACKER_IP), ("s", ATTACKER_IP)]
    )


def test_a_backlog_is_worked_off_in_steps_and_a_stop_repeats_only_one(
    spark, awkward_dir, tmp_path, monkeypatch
):
    landing = Landing(spark, str(tmp_path / "land ing%20"))
    landing.replay(Dataset(spark, awkward_dir).feeds("alert", "audit"), 4, lambda: None)
    landed_bytes = sum(part.stat().st_size for part in tmp_path.rglob("part-*"))
    taken, step = [], TriageJob.step

    def stop_once_after_the_second_step(job, polls, step_no):
        step(job, polls, step_no)
        taken.append(step_no)
        if taken == [0, 1]:
            raise InterruptedError

    monkeypatch.setattr(TriageJob, "step", stop_once_after_the_second_step)
    job = TriageJob(landing, str(tmp_path), step_bytes=landed_bytes // 6)
    with pytest.raises(StreamingQueryException):
        job.catch_up()
    job.catch_up()
    job.close()
    assert_rows_equal(
        job.result(),
        to_tuples(run_duckdb(awkward_dir, build_duckdb_sql("triage_polling_run"))),
    )
    landing.deliver(
        {"alert": table(spark, "alert_feed", [make_alert("next", days=9)])}, 4
    )
    job.catch_up()
    assert taken == [0, 1, 1, 2, 3, 4]


def test_one_alert_rewrites_one_attacker(spark, folders, tmp_path):
    job = AttackerUpsertJob(*folders)
    history = [
        make_stored_row(make_timestamp("09:00"), src_ip=f"203.0.113.{host}")
        for host in range(50)
    ]
    job.start_from(table(spark, "stored_attacks", history))
    deliver(job, *({"alert": [make_alert(str(batch))]} for batch in range(4)))
    assert spark.read.parquet(str(tmp_path / "attackers/batch=3")).count() == 1
    attacks = dict(to_tuples(job.result().select("src_ip", "attacks")))
    assert attacks == {row["src_ip"]: 1 for row in history} | {ATTACKER_IP: 5}


def test_deduping_a_small_poll_reads_few_of_the_seen_ids(large_spark, tmp_path):
    job = DedupeAlertsJob(Landing(large_spark, str(tmp_path)), str(tmp_path))
    count = 600_000

    def poll(*ids):
        records = table(
            large_spark, "alert_feed", [make_alert(event_id) for event_id in ids]
        )
        return with_valid_event_time(records)

    # Ids that say nothing about their day, so that every day's files span all of them.
    seen = large_spark.range(count).selectExpr(
        "md5(string(id)) AS event_id",
        "id AS arrival_seq",
        f"timestamp_seconds(id % 30 * {DAY}) AS polled_at",
        "polled_at AS event_time",
    )
    job.process(seen, 0)
    job.process(poll("first"), 1)
    batch = poll(seen.first().event_id, "first", "second")
    assert count_rows_read(large_spark, lambda: job.process(batch, 2)) < count / 10
    assert job.result().count() == count + 2


def test_both_devices_can_fill_one_store(folders):
    job = TriageJob(*folders, with_sensor=True)
    reports = [
        make_alert("1", category="scan"),
        make_alert("2", category=WEAK_PASSWORD),
    ]
    deliver(
        job,
        {
            "alert": [make_alert("a"), make_alert("b", alert_name=WEAK_PASSWORD)],
            "sensor": reports,
        },
    )
    assert_rows_equal(
        job.result().select("table_name", "event_id"),
        [
            ("attacks", "a"),
            ("credentials", "b"),
            ("sensor_attacks", "1"),
            ("credentials", "2"),
        ],
    )


def test_triage_needs_a_lookback(folders):
    with pytest.raises(ValueError, match="above 0"):
        TriageJob(*folders, lookback_hours=0)


@pytest.mark.parametrize("job", [BanPeriodsJob, CorrelateRequestsJob])
def test_other_streams_need_a_length_of_time_too(folders, job):
    with pytest.raises(ValueError, match="above 0"):
        job(*folders, hours=0)


def test_an_allowlist_entry_spares_the_reports_that_come_after_it(spark, folders):
    job = SensorTriageJob(*folders)
    deliver(
        job,
        {
            "sensor": [
                make_alert("1", category="scan"),
                make_alert("junk", category="scan"),
            ]
        },
    )
    job.store.allowlist.append(
        parse_allowlist(table(spark, "allowlist_lines", [(ATTACKER_IP,)]))
    )
    deliver(job, {"sensor": [make_alert("2", "10:05", category="scan")]})
    assert_rows_equal(
        job.result().select("table_name", "event_id"), [("sensor_attacks", "1")]
    )
    assert_rows_equal(job.store.rejects.read().select("reason"), [("bad_id",)])


def test_a_backfill_copies_no_feed_and_refuses_a_missing_one(
    spark, awkward_dir, tmp_path
):
    streams.stream_ban_periods(spark, awkward_dir, output=str(tmp_path))
    assert sorted(path.name for path in tmp_path.iterdir()) == ["bans", "checkpoint"]
    with pytest.raises(AnalysisException, match="alert_feed"):
        streams.stream_ban_periods(spark, str(tmp_path))


def test_an_attack_that_is_days_late_still_claims_its_requests(folders):
    job = CorrelateRequestsJob(*folders)
    times = ["08:59:59", "09:00:00", "11:00:00", "11:00:01"]
    late = make_alert("a", days=9, event_time="2024-01-30 10:00:00")
    requests = [make_audit_record(time, "12:00", time) for time in times]
    deliver(job, {"audit": requests}, {"alert": [late]})
    assert_rows_equal(job.result().select("event_id"), [("09:00:00",), ("11:00:00",)])


def test_a_late_attack_joins_two_bans(folders):
    job = BanPeriodsJob(*folders)
    deliver(
        job,
        {
            "alert": [
                make_alert("a"),
                make_alert("b", days=2),
                make_alert("old", days=-5),
            ]
        },
    )
    assert job.result().count() == 3
    deliver(job, {"alert": [make_alert("c", days=3, event_time="2024-01-31 10:00:00")]})
    bans = [
        (ATTACKER_IP, make_timestamp("10:00", start), make_timestamp("10:00", end))
        for start, end in [(-5, -4), (0, 3)]
    ]
    assert_rows_equal(job.result(), bans)


def test_a_started_job_picks_up_polls_as_they_land(folders):
    job = BanPeriodsJob(*folders)
    query = job.start(every_seconds=1)
    try:
        job.landing.deliver(
            {"alert": table(job.spark, "alert_feed", [make_alert("a")])}, 0
        )
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(
        job.result(),
        [(ATTACKER_IP, make_timestamp("10:00"), make_timestamp("10:00", 1))],
    )


@pytest.mark.parametrize(
    "backfill",
    [
        streams.triage_polling_run,
        streams.triage_sensor_run,
        streams.stream_unpack_responses,
        streams.stream_dedupe_alerts,
        streams.stream_rolling_attackers,
        streams.stream_correlate_requests,
        streams.stream_sensor_threat_counts,
        streams.stream_ban_periods,
        streams.stream_attacker_upsert,
        streams.stream_banned_source_hits,
    ],
)
@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_other_batches_and_a_retried_one_change_nothing(
    request, awkward_dir, tmp_path, monkeypatch, backfill, session
):
    spark = request.getfixturevalue(session)
    catch_up = StreamJob.catch_up

    def catch_up_and_retry_the_second_batch(job):
        catch_up(job)
        commits = tmp_path / "checkpoint/commits"
        if (commits / "1").exists() and not (commits / "2").exists():
            for name in ("1", ".1.crc"):
                (commits / name).unlink()
            catch_up(job)

    monkeypatch.setattr(StreamJob, "catch_up", catch_up_and_retry_the_second_batch)
    result = backfill(spark, awkward_dir, deliveries=3, output=str(tmp_path))
    assert_rows_equal(
        result, to_tuples(run_duckdb(awkward_dir, build_duckdb_sql(backfill.__name__)))
    )
