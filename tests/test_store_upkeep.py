"""Tests for per-partition reads, compaction and archiving of the store. All accounts are synthetic."""

import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support.tables import (
    ATTACKER_IP,
    make_alert,
    assert_rows_equal,
    make_timestamp,
    make_audit_record,
    make_stored_row,
    table,
    text_of,
    write_dataset,
)
from tests.support.work import count_files_listed, count_rows_read, count_rows_shuffled
from wardlake.operators.time_range import TimeRange
from wardlake.plans import ingest as jobs
from wardlake.plans.exports import export_blocklist
from wardlake.plans.feeds import active_attackers_per_poll
from wardlake.plans.store import requests_from_source
from wardlake.plans.streams import stream_attacker_upsert
from wardlake.runtime import files
from wardlake.sinks.store import Store
from wardlake.sinks.tables import CopyMismatchError
from wardlake.triage.alerts import WEAK_PASSWORD

ARRIVAL_SCHEMA = (
    "event_id STRING, src_ip STRING, arrival_seq BIGINT, event_time TIMESTAMP"
)


def create_arrivals_df(spark, **days):
    """Create one event per keyword, offset by that many days from 30 January (None for a null time)."""
    times = {
        name: None if day is None else make_timestamp("10:00", day)
        for name, day in days.items()
    }
    return table(
        spark, ARRIVAL_SCHEMA, [(name, name, 0, time) for name, time in times.items()]
    )


def ids(df):
    return "".join(sorted(row.event_id for row in df.select("event_id").collect()))


def get_changed_folders(root, action):
    """Run ``action`` and return the folders with new files, asserting existing data files are unchanged."""

    def snapshot():
        return {(part, part.stat().st_mtime_ns) for part in root.rglob("part-*")}

    before = snapshot()
    action()
    assert all("_keys" in part.parts for part, _ in before - snapshot())
    return {str(part.parent.relative_to(root)) for part, _ in snapshot() - before}


def test_daily_report_file_listing_is_independent_of_history_length(spark, tmp_path):
    def measure_files_listed(days):
        store = Store(spark, f"{tmp_path}/{days}")
        store.attacks.append(
            create_arrivals_df(
                spark, untimed=None, **{f"d{n}": -n for n in range(days)}
            )
        )
        return count_files_listed(
            spark,
            lambda: assert_rows_equal(export_blocklist(spark, store.root), [("d0",)]),
        )

    assert measure_files_listed(2) == measure_files_listed(25)


def test_compaction_rewrites_only_appended_partitions_and_preserves_index(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path), keeps_indexes=True)
    store.attacks.import_history(create_arrivals_df(spark, a=-1, b=0, c=None))
    for event_id in "de":
        store.attacks.append_new(create_arrivals_df(spark, **{event_id: 0}))
    pre_compaction_df = store.attacks.read()
    partition = "attacks/generation-0/event_date=2024-01-30"

    assert get_changed_folders(tmp_path, store.compact) == {f"{partition}/packed-1"}
    assert get_changed_folders(tmp_path, store.compact) == set()
    assert (
        len(
            store.attacks.read(
                TimeRange.last_hours(2, make_timestamp("11:00"))
            ).inputFiles()
        )
        == 1
    )
    assert ids(pre_compaction_df) == "abcde"

    superseded = store.attacks.superseded()
    assert sorted(Path(folder).name for folder in superseded) == [
        "added-0",
        "packed-0",
        "run-1",
    ]
    for folder in superseded:
        shutil.rmtree(folder)
    overlapping_df = create_arrivals_df(spark, a=0, d=0, f=0)
    changed_folders = get_changed_folders(
        tmp_path, lambda: store.attacks.append_new(overlapping_df)
    )
    assert changed_folders == {
        f"{partition}/added-1",
        "attacks/generation-0/_keys/run-3/up-to-row-3",
    }
    assert ids(store.attacks.read()) == "abcdef"


def test_compaction_keeps_original_partition_on_copy_mismatch(
    spark, tmp_path, monkeypatch
):
    attacks = Store(spark, str(tmp_path)).attacks
    attacks.append(create_arrivals_df(spark, a=0, b=0))
    monkeypatch.setattr(attacks, "_packed", lambda df: df.filter("event_id = 'a'"))
    with pytest.raises(CopyMismatchError):
        attacks.compact()
    assert ids(attacks.read()) == "ab" and not attacks.superseded()


def test_archiving_rewrites_only_affected_partitions(spark, tmp_path):
    attacks = Store(spark, str(tmp_path), keeps_indexes=True).attacks
    attacks.import_history(
        create_arrivals_df(spark, a=-2, b=-1, c=-1, d=0, e=None, f=None)
    )
    attacks.append_new(create_arrivals_df(spark, g=0))

    def archive():
        attacks.move_to_archive(attacks.read().filter(col("event_id").isin(*"abe")))

    assert get_changed_folders(tmp_path / "attacks/generation-0", archive) == {
        "event_date=2024-01-29/packed-1",
        "event_date=__HIVE_DEFAULT_PARTITION__/packed-1",
    }
    assert get_changed_folders(tmp_path, archive) == set()
    attacks.append_new(create_arrivals_df(spark, a=-2, h=-2))
    assert (ids(attacks.read()), ids(attacks.archive.read())) == ("cdfgh", "abe")


@pytest.mark.parametrize("renames", range(6))
def test_failure_at_any_rename_causes_no_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, renames
):
    attacks = Store(spark, str(tmp_path)).attacks
    original_rename = files.rename
    completed_renames = []
    attacks.append(create_arrivals_df(spark, a=-1, b=-1, c=0, d=0))

    def rename_or_fail(*args):
        if len(completed_renames) == renames:
            raise InterruptedError
        completed_renames.append(original_rename(*args))

    def run_maintenance():
        attacks.compact()
        attacks.move_to_archive(attacks.read().filter(col("event_id").isin(*"ac")))

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(files, "rename", rename_or_fail)
        run_maintenance()
    assert ids(attacks.read()) in ("abcd", "bcd")
    run_maintenance()
    assert (ids(attacks.read()), ids(attacks.archive.read())) == ("bd", "ac")


def test_read_rejects_files_written_directly_to_a_partition(spark, tmp_path):
    spark.range(1).write.parquet(
        f"{tmp_path}/attacks/generation-0/event_date=2024-01-30"
    )
    with pytest.raises(ValueError, match="not of this table"):
        Store(spark, str(tmp_path)).attacks.read()


@pytest.mark.parametrize("write", ["import_history", "append"])
def test_selective_source_lookup_skips_most_rows(spark, tmp_path, write):
    row_count = 300_000
    requests = Store(spark, str(tmp_path)).requests
    # Every source recurs throughout each day, so data stored in arrival order could not be pruned.
    log_df = spark.range(row_count).selectExpr(
        "format_string('R%07d', id) AS event_id",
        "id AS arrival_seq",
        "format_string('9.9.%d.%d', id % 4999 DIV 256, id % 4999 % 256) AS src_ip",
        "timestamp_seconds(id DIV 2) AS event_time",
    )
    getattr(requests, write)(log_df)
    matched_df = requests_from_source(
        spark, str(tmp_path), source="9.9.7.7", start=None
    )
    assert (
        matched_df.count() == 60
        and count_rows_read(spark, matched_df.collect) < row_count / 10
    )


def test_jobs_deduplicate_against_archived_events(spark, tmp_path):
    old_time = make_timestamp("10:00", -30)
    account = {"service": "ftp", "username": "user4", "passwd": "made-up"}
    data_dir = write_dataset(
        tmp_path / "data",
        stored_attacks=[make_stored_row(old_time, event_id="a")],
        stored_requests=[make_stored_row(old_time, event_id="r")],
        stored_credentials=[
            make_stored_row(old_time, event_id=name) for name in ("w", "renamed")
        ],
        alert_feed=[
            make_alert("a"),
            make_alert("w", alert_name=WEAK_PASSWORD, **account),
            make_alert("renamed", src_ip="8.8.8.8"),
        ],
        http_audit=[
            make_audit_record("r"),
            make_audit_record("of no attacker", src_ip="8.8.8.8"),
        ],
    )
    locations_df = jobs.archive_old_events(spark, data_dir, output=data_dir).select(
        "kept_in"
    )
    assert_rows_equal(locations_df, [("archive",)] * 4)

    ingest_jobs = (
        jobs.ingest_attacks,
        jobs.ingest_weak_credentials,
        jobs.ingest_attacker_requests,
    )
    for output in (data_dir, str(tmp_path / "new")):
        for job in (
            jobs.write_alert_notices,
            jobs.write_live_request_logs,
            *ingest_jobs,
        ):
            assert_rows_equal(job(spark, data_dir, output=output), [])
    assert_rows_equal(
        active_attackers_per_poll(spark, data_dir).select("src_ip"), [(ATTACKER_IP,)]
    )
    profiles_df = stream_attacker_upsert(spark, data_dir).filter(
        col("src_ip") == ATTACKER_IP
    )
    assert_rows_equal(profiles_df.select("attacks", "last_seen"), [(1, old_time)])

    jobs.compact_store(spark, data_dir, output=str(tmp_path / "copy"))
    replayed_df = jobs.replay_after_archive(
        spark, data_dir, output=str(tmp_path / "copy")
    )
    assert_rows_equal(
        replayed_df.select("kept_in", "is_new", "message"),
        [("archive", False, None)] * 4,
    )


def test_replay_notifies_once_per_new_event(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data",
        stored_attacks=[make_stored_row(make_timestamp("09:00"), event_id="a")],
        alert_feed=[make_alert("a"), make_alert("b", days=2)],
        http_audit=[make_audit_record("r", days=2)],
    )
    first_run = jobs.replay_after_archive(
        spark, data_dir, output=str(tmp_path)
    ).collect()
    messages = {row.event_id: row.message for row in first_run}
    assert text_of(tmp_path / "notices/batch=0") == f"{messages['b']}\n"
    assert (
        text_of(tmp_path / f"live_logs/batch=0/src_ip={ATTACKER_IP}")
        == f"{messages['r']}\n"
    )

    second_run = jobs.replay_after_archive(
        spark, data_dir, batch_id=1, output=str(tmp_path)
    ).collect()
    assert set(second_run) == set(first_run) and len(second_run) == 3
    assert text_of(tmp_path / "notices/batch=1") == ""


def test_replay_does_not_shuffle_history_for_archiving_or_message_lookup(
    spark, tmp_path
):
    row_count, session = 20_000, spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    history = [
        make_stored_row(make_timestamp("09:00", -n % 3 - 3), src_ip=f"9.9.9.{n % 100}")
        for n in range(row_count)
    ]
    data_dir = write_dataset(
        tmp_path / "data",
        stored_attacks=[
            *history,
            make_stored_row(make_timestamp("09:00", 1), src_ip="9.9.9.7"),
        ],
        alert_feed=[make_alert("new", days=2)],
    )
    jobs.compact_store(session, data_dir, output=data_dir)
    Store(session, data_dir).attacks.known()
    results = []

    def replay():
        events_df = jobs.replay_after_archive(session, data_dir, output=data_dir)
        results.extend(
            (row.kept_in, row.is_new, bool(row.message)) for row in events_df.collect()
        )

    assert count_rows_shuffled(session, replay) < row_count / 10
    assert Counter(results) == {
        ("archive", False, False): row_count - row_count // 100,
        ("live", False, False): row_count // 100 + 1,
        ("live", True, True): 1,
    }


@pytest.mark.parametrize("said_to_stay", ["bc", "b", "abc"])
def test_incorrect_retained_rows_hint_causes_no_data_loss_or_duplicates(
    spark, tmp_path, said_to_stay
):
    attacks = Store(spark, str(tmp_path)).attacks
    attacks.import_history(create_arrivals_df(spark, a=0, b=0, c=None, d=None))
    to_archive_df, retained_df = (
        attacks.read().filter(col("event_id").isin(*x)) for x in ("ad", said_to_stay)
    )
    attacks.move_to_archive(to_archive_df, retained_df)
    assert (ids(attacks.read()), ids(attacks.archive.read())) == ("bc", "ad")


@pytest.mark.parametrize(("day", "shuffles"), [("id DIV 20000", 0), ("id % 10", 1)])
def test_import_history_shuffles_only_when_dates_are_interleaved(
    spark, tmp_path, day, shuffles
):
    row_count = 200_000
    attacks = Store(spark, str(tmp_path)).attacks
    history_df = spark.range(0, row_count, 1, 6).selectExpr(
        "string(id) AS event_id",
        "id AS row_id",
        "format_string('9.9.9.%d', id % 251) AS src_ip",
        f"timestamp_seconds(({day}) * 86400) AS event_time",
    )
    assert (
        count_rows_shuffled(spark, lambda: attacks.import_history(history_df))
        // row_count
        == shuffles
    )
    imported_df = attacks.read().select(history_df.columns)
    assert (
        imported_df.count() == row_count and history_df.exceptAll(imported_df).isEmpty()
    )
    assert attacks.has_history() and len(imported_df.inputFiles()) <= 15
    attacks.compact()
    assert len(attacks.read().inputFiles()) == 10
