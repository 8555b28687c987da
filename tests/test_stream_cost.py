"""Tests that micro-batch cost scales with its input, not with history. Responses and accounts are synthetic."""

import json
import os
import shutil
import time
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.tables import (
    make_alert,
    assert_rows_equal,
    make_audit_record,
    run_duckdb,
    to_tuples,
    write_table,
)
from tests.support.work import count_files_listed, count_rows_read
from wardlake.functions.times import DAY
from wardlake.plans import streams
from wardlake.plans.cross_check import build_duckdb_sql
from wardlake.runtime import files
from wardlake.schemas import ALERT, AUDIT, FEED_SCHEMAS, RAW_RESPONSES, SENSOR
from wardlake.sinks.store import Store
from wardlake.sources import responses
from wardlake.sources.landing import Landing
from wardlake.streaming import unpack
from wardlake.streaming.counts import SensorThreatCountsJob
from wardlake.streaming.dedupe import DedupeAlertsJob
from wardlake.streaming.progress import streamed_files
from wardlake.streaming.triage import TriageJob
from wardlake.streaming.unpack import UnpackResponsesJob
from wardlake.triage.alerts import WEAK_PASSWORD


def write_delivery(landing, feed, delivery_no, *records):
    return write_table(
        f"{landing.delivery(feed, delivery_no)}/poll.parquet",
        FEED_SCHEMAS[feed],
        records,
    )


def make_weak_password_alert(event_id, polled_at="10:00"):
    return make_alert(
        event_id,
        polled_at,
        alert_name=WEAK_PASSWORD,
        username="user4",
        passwd="made-up",
    )


def save_responses(folder, first_id):
    """Write one valid response and one zero-byte response for each feed."""
    folder.mkdir(parents=True, exist_ok=True)
    platform_payload = {
        "code": 0,
        "data": {"data": [{responses.ALERT_KEYS["event_id"]: "1"}]},
    }
    sensor_payload = {"desc": responses.SENSOR_SUCCESS, "list": [{"id": "1"}]}
    for response_id, feed in enumerate(FEED_SCHEMAS, first_id):
        body = json.dumps(sensor_payload if feed == SENSOR else platform_payload)
        (folder / f"{feed}-{first_id}-{response_id}.json").write_text(body)
        (folder / f"{feed}-{first_id}-{response_id + 3}.json").touch()


def measure_job_io(job):
    rows_read = []
    files_listed = count_files_listed(
        job.spark, lambda: rows_read.append(count_rows_read(job.spark, job.catch_up))
    )
    return {"files": files_listed, "rows": rows_read[0]}


def assert_equal_io(actual, baseline):
    # File counts may differ slightly: with few keys, a sort task can be empty and write no file.
    assert (
        actual["rows"] == baseline["rows"]
        and abs(actual["files"] - baseline["files"]) <= 2
    )


def count_quarantined(job):
    return (
        Store(job.spark, job.path)
        .failed_responses.read()
        .groupBy("feed", "reason")
        .count()
    )


def get_stored_ids(job):
    return sorted(
        event_id for (event_id,) in to_tuples(job.result().select("event_id"))
    )


def test_triage_io_per_poll_is_equal_after_10_and_1000_polls(large_spark, tmp_path):
    def measure_io_after(num_polls):
        landing = Landing(large_spark, f"{tmp_path}/{num_polls}", numbered=True)
        job = TriageJob(landing, landing.path)
        for delivery_no in range(num_polls + 1):
            poll = f"10:{delivery_no // 60:02}:{delivery_no % 60:02}"
            alerts = (
                make_alert(f"{poll}a", poll),
                make_weak_password_alert(f"{poll}w", poll),
                make_alert(None, poll),
            )
            write_delivery(landing, ALERT, delivery_no, *alerts)
            write_delivery(
                landing, AUDIT, delivery_no, make_audit_record(f"{poll}r", poll)
            )
            if delivery_no in (num_polls - 2, num_polls - 1):
                job.catch_up()
        io_metrics = measure_job_io(job)
        assert job.result().count() == 3 * (num_polls + 1)
        return io_metrics

    assert_equal_io(measure_io_after(1000), measure_io_after(10))


def test_unpack_io_per_poll_is_equal_after_10_and_200_polls(large_spark, tmp_path):
    def measure_io_after(num_polls):
        landing = Landing(large_spark, f"{tmp_path}/{num_polls}", numbered=True)
        job = UnpackResponsesJob(landing, landing.path)
        for delivery_no in range(num_polls + 1):
            save_responses(
                tmp_path / f"{num_polls}/{RAW_RESPONSES}/batch={delivery_no}",
                10 * delivery_no,
            )
            if delivery_no in (num_polls - 2, num_polls - 1):
                job.catch_up()
        io_metrics = measure_job_io(job)
        assert_rows_equal(
            count_quarantined(job),
            [(feed, "empty", num_polls + 1) for feed in FEED_SCHEMAS],
        )
        assert_rows_equal(
            job.result().groupBy("feed").sum("records"),
            [(f, num_polls + 1) for f in FEED_SCHEMAS],
        )
        return io_metrics

    assert_equal_io(measure_io_after(200), measure_io_after(10))


def test_unnumbered_landing_batch_includes_only_its_own_empty_files(
    spark, tmp_path, monkeypatch
):
    job = UnpackResponsesJob(Landing(spark, str(tmp_path)), str(tmp_path / "out"))
    batch_sizes = []

    def spy_open_responses(batch_df):
        batch_sizes.append(batch_df.count())
        return responses.open_responses(batch_df)

    monkeypatch.setattr(unpack, "open_responses", spy_open_responses)
    for first_id in (10, 20, 30):
        save_responses(tmp_path / RAW_RESPONSES / "a b%20", first_id)
        job.catch_up()
    assert batch_sizes == [6, 6, 6]
    assert_rows_equal(
        count_quarantined(job), [(feed, "empty", 3) for feed in FEED_SCHEMAS]
    )


def test_streamed_files_handles_compacted_source_log(spark, tmp_path):
    folder = tmp_path / "in"
    checkpoint = str(tmp_path / "checkpoint")
    files_per_batch = []
    folder.mkdir()
    writer = spark.readStream.text(str(folder)).writeStream.foreachBatch(
        lambda _, batch_id: files_per_batch.append(
            to_tuples(streamed_files(spark, checkpoint, batch_id))
        )
    )
    for file_no in range(11):
        (folder / str(file_no)).touch()
        writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint
        ).awaitTermination()
    assert files_per_batch == [
        [((folder / str(file_no)).as_uri(),)] for file_no in range(11)
    ]


def test_step_deduplicates_against_credentials_without_reading_their_data_files(
    spark, tmp_path
):
    job = TriageJob(Landing(spark, str(tmp_path)), str(tmp_path))
    for delivery_no in range(2):
        write_delivery(
            job.landing,
            ALERT,
            delivery_no,
            make_weak_password_alert(f"w{delivery_no}", f"10:0{5 * delivery_no}"),
        )
        job.catch_up()
    # Corrupt the data files so that the step fails if it reads any of them.
    for part in tmp_path.glob("credentials/*/event_date=*/*/part-*"):
        part.write_text("ruined")
    write_delivery(
        job.landing,
        ALERT,
        2,
        *(make_alert(name, "10:05") for name in ("w0", "w1", "new")),
    )
    job.catch_up()
    assert_rows_equal(
        Store(spark, job.path).attacks.read().select("event_id"), [("w1",), ("new",)]
    )


@pytest.mark.parametrize(
    "backfill",
    [
        streams.triage_polling_run,
        streams.triage_sensor_run,
        streams.stream_unpack_responses,
        streams.stream_rolling_attackers,
        streams.stream_correlate_requests,
        streams.stream_ban_periods,
        streams.stream_attacker_upsert,
        streams.stream_banned_source_hits,
    ],
)
def test_numbered_landing_results_match_duckdb(
    spark, awkward_dir, tmp_path, monkeypatch, backfill
):
    monkeypatch.setattr(streams, "Landing", partial(Landing, numbered=True))
    result_df = backfill(spark, awkward_dir, deliveries=2, output=str(tmp_path))
    assert_rows_equal(
        result_df,
        to_tuples(run_duckdb(awkward_dir, build_duckdb_sql(backfill.__name__))),
    )
    assert not (tmp_path / "checkpoint/sources").exists()


@pytest.fixture
def job(spark, tmp_path):
    return DedupeAlertsJob(Landing(spark, str(tmp_path), numbered=True), str(tmp_path))


def test_waits_for_missing_delivery_and_tolerates_deleting_processed_ones(job, caplog):
    for delivery_no in (5, 7):
        write_delivery(job.landing, ALERT, delivery_no, make_alert(str(delivery_no)))
    for _ in range(2):
        job.catch_up()
    assert get_stored_ids(job) == ["5"] and "batch=6" in caplog.text

    shutil.rmtree(job.landing.delivery(ALERT, 5))
    os.utime(
        write_delivery(job.landing, ALERT, 6, make_alert("6")),
        (0, time.time() - 30 * DAY),
    )
    job.catch_up()
    assert get_stored_ids(job) == ["5", "6", "7"]


def test_retried_batch_gets_same_deliveries_and_batch_id(job, monkeypatch):
    batches = []

    def fail_once(batch_df, batch_id):
        batches.append((batch_id, *(row.event_id for row in batch_df.collect())))
        if len(batches) == 1:
            raise InterruptedError

    monkeypatch.setattr(job, "process", fail_once)
    write_delivery(job.landing, ALERT, 0, make_alert("first"))
    with pytest.raises(StreamingQueryException):
        job.catch_up()
    write_delivery(job.landing, ALERT, 1, make_alert("second"))
    for _ in range(2):
        job.catch_up()
    write_delivery(job.landing, ALERT, 2, make_alert("third"))
    job.catch_up()
    assert batches == [(0, "first"), (0, "first"), (1, "second"), (2, "third")]


def test_running_job_retains_only_latest_cursors(job, tmp_path):
    write_delivery(job.landing, ALERT, 0, make_alert("a"))
    query = job.start(every_seconds=0)
    try:
        while not (tmp_path / "checkpoint/commits/5").exists():
            query.awaitTermination(1)
    finally:
        query.stop()
    assert (
        get_stored_ids(job) == ["a"]
        and len(list(tmp_path.glob("checkpoint/deliveries/b*"))) <= 3
    )


def test_numbered_landing_rejects_incompatible_files_jobs_and_checkpoints(
    job, spark, tmp_path
):
    write_table(
        f"{tmp_path}/alert_feed.parquet/loose.parquet",
        FEED_SCHEMAS[ALERT],
        [make_alert("a")],
    )
    with pytest.raises(StreamingQueryException, match="loose.parquet"):
        job.catch_up()
    with pytest.raises(ValueError, match="find the files itself"):
        SensorThreatCountsJob(job.landing, job.path)
    DedupeAlertsJob(Landing(spark, job.path), f"{tmp_path}/other").catch_up()
    with pytest.raises(ValueError, match="another kind of landing"):
        DedupeAlertsJob(job.landing, f"{tmp_path}/other").catch_up()


def test_batch_does_not_list_earlier_backlog_plans(spark, tmp_path, monkeypatch):
    landing = Landing(spark, str(tmp_path))
    steps = []
    listed_folders = []
    original_names_in = files.names_in

    def spy_names_in(session, folder):
        listed_folders.append(folder)
        return original_names_in(session, folder)

    def run_backlog_and_get_listed_plans():
        for delivery_no in (len(steps), len(steps) + 1):
            write_delivery(
                landing,
                ALERT,
                delivery_no,
                make_alert(str(delivery_no), f"10:{delivery_no:02}"),
            )
        listed_folders.clear()
        TriageJob(landing, landing.path, step_bytes=1).catch_up()
        return [
            folder.rpartition("/")[2]
            for folder in listed_folders
            if "checkpoint/backlogs" in folder
        ]

    monkeypatch.setattr(files, "names_in", spy_names_in)
    monkeypatch.setattr(
        TriageJob, "step", lambda job, polls, step_no: steps.append(step_no)
    )
    run_backlog_and_get_listed_plans()
    assert [run_backlog_and_get_listed_plans() for _ in range(2)] == [
        ["batch=1"],
        ["batch=2"],
    ]
    # Step numbering must resume correctly even if the checkpoint has no step counter.
    shutil.rmtree(tmp_path / "checkpoint/steps")
    run_backlog_and_get_listed_plans()
    assert steps == list(range(8))
