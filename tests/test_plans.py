"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tests.support.tables import make_timestamp, write_dataset
from wardlake.operators.time_range import TimeRange
from wardlake.plans.catalog import JOBS
from wardlake.reports.sources import distinct_sources
from wardlake.sinks.store import Store
from wardlake.sources.dataset import Dataset
from wardlake.sources.responses import open_responses, records
from wardlake.streaming.hourly import HourPartitionedTable, collect_hours_within_margin
from wardlake.triage.ingest import deduplicate_events


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_report_prunes_date_partitions_and_columns(
    spark, awkward_dir, tmp_path, plan_of
):
    attacks = Store(spark, str(tmp_path)).attacks
    attacks.import_history(Dataset(spark, awkward_dir).attacks())
    plan = plan_of(
        distinct_sources(
            attacks.read(), TimeRange.last_hours(2, make_timestamp("10:00"))
        )
    )
    assert re.search(r"PartitionFilters: .*event_date#\d+ >= 2024-01-30", plan)
    assert re.search(r"PushedFilters: .*LessThan\(event_time", plan)
    assert "ReadSchema: struct<src_ip:string,event_time:timestamp>" in plan


def test_fetch_window_filter_is_pushed_down_for_string_timestamps(
    spark, awkward_dir, plan_of
):
    plan = plan_of(JOBS["attacker_traffic_volume"](spark, awkward_dir))
    assert (
        len(re.findall(r"PushedFilters: .*LessThan\(event_time,2024-02-04", plan)) == 2
    )


def test_stream_state_reads_only_requested_hour_partitions(
    spark, awkward_dir, tmp_path
):
    state = HourPartitionedTable(
        spark, str(tmp_path), "row_id BIGINT, event_time TIMESTAMP", ["row_id"]
    )
    state.append(Dataset(spark, awkward_dir).attacks())
    partitions = {
        file.split("/")[-2] for file in state.during({474048, 474049, 1}).inputFiles()
    }
    assert partitions == {"event_hour=474048", "event_hour=474049"}


def test_partition_pruning_is_skipped_when_batch_spans_too_many_hours(spark):
    events_df = spark.range(3000).selectExpr(
        "timestamp_seconds(id * 3600) AS event_time"
    )
    assert collect_hours_within_margin(events_df.filter("id = 7"), margin=1) == {
        6,
        7,
        8,
    }
    assert collect_hours_within_margin(events_df) is None


def test_duplicate_events_are_dropped_before_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(deduplicate_events(Dataset(spark, awkward_dir).feed("alert")))
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan)


def test_response_json_is_parsed_once(spark, awkward_dir, plan_of):
    parsed_df = open_responses(Dataset(spark, awkward_dir).feed("responses"), "alert")
    assert plan_of(records(parsed_df, "alert")).count("from_json") == 1


def test_allowlist_is_applied_in_a_single_event_scan(spark, awkward_dir, plan_of):
    plan = plan_of(JOBS["sensor_threat_totals"](spark, awkward_dir))
    assert plan.count("sensor_feed.parquet") == 1


@pytest.mark.parametrize(
    "job",
    [
        "flag_allowlisted_sources",
        "allowlist_entry_audit",
        "request_preceding_attack",
        "attack_evidence_counts",
        "attack_surges",
        "hunt_request_indicators",
    ],
)
def test_range_joins_avoid_nested_loops_and_python_udfs(
    spark, awkward_dir, plan_of, job
):
    assert not re.search(
        "NestedLoop|Cartesian|EvalPython", plan_of(JOBS[job](spark, awkward_dir))
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job", JOBS)
def test_every_job_runs_on_empty_tables(spark, empty_dir, job):
    summary_row_counts = {"attack_totals": 1, "run_report_actions": 5}
    assert len(JOBS[job](spark, empty_dir).collect()) == summary_row_counts.get(job, 0)
