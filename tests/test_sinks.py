"""Test table and report writes, including interruptions and retries."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, floor, lit

from tests.support.tables import (
    assert_rows_equal,
    make_timestamp,
    make_stored_row,
    table,
    text_of,
    to_tuples,
    write_dataset,
)
from tests.support.work import count_rows_read
from wardlake.plans.store import verify_store
from wardlake.runtime import files
from wardlake.runtime.scratch import materialize, scratch_scope, get_shared_folder
from wardlake.runtime.threads import run_concurrently
from wardlake.sinks.batches import ShardedTable
from wardlake.sinks.store import Store
from wardlake.sinks.tables import CopyMismatchError, Table
from wardlake.sinks.text import ReportFolder, write_source_logs

ARRIVAL_SCHEMA = (
    "event_id STRING, polled_at TIMESTAMP, arrival_seq BIGINT, event_time TIMESTAMP"
)


def names_in(directory):
    return sorted(
        path.name
        for path in directory.iterdir()
        if not path.name.startswith((".", "_S"))
    )


def test_append_inserts_only_new_keys_in_arrival_order_partitioned_by_date(
    spark, tmp_path
):
    attacks = Store(spark, str(tmp_path)).attacks
    attacks.import_history(
        table(
            spark, "stored_attacks", [make_stored_row(None, event_id="a", row_id=900)]
        )
    )
    incoming_rows = [
        ("a", make_timestamp("09:00"), 1, make_timestamp("09:00")),
        ("c", make_timestamp("10:05"), 2, make_timestamp("23:59:59", -1)),
        ("b", make_timestamp("10:00"), 3, make_timestamp("00:00")),
    ]
    for _ in range(2):
        attacks.append_new(table(spark, ARRIVAL_SCHEMA, incoming_rows))
    assert to_tuples(
        attacks.read().orderBy("row_id").select("event_id", "run_no", "event_date")
    ) == [
        ("a", 0, None),
        ("b", 1, date(2024, 1, 30)),
        ("c", 1, date(2024, 1, 29)),
    ]
    assert "event_date=2024-01-29" in names_in(tmp_path / "attacks/generation-0")


def create_arrivals_df(spark, *ids):
    return table(
        spark,
        ARRIVAL_SCHEMA,
        [
            (id_, make_timestamp("10:00"), n, make_timestamp("10:00"))
            for n, id_ in enumerate(ids)
        ],
    )


def stop(*_):
    raise InterruptedError


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_row_ids_are_contiguous_across_appends(request, tmp_path, session):
    spark = request.getfixturevalue(session)
    attacks = Store(spark, str(tmp_path)).attacks
    ids = [f"e{99 - n}" for n in range(60)]
    for batch_size in (10, 20, 20, 30, 40, 50, 60):
        attacks.append_new(create_arrivals_df(spark, *ids[:batch_size]))
    assert_rows_equal(
        attacks.read().select("row_id", "event_id"), enumerate(ids, start=1)
    )


def test_small_batch_scans_few_stored_keys_despite_old_and_malformed_ids(
    large_spark, tmp_path
):
    attacks = Store(large_spark, str(tmp_path)).attacks
    row_count = 1_000_000
    event_id_expr = (
        "if(id % 997 = 5, md5(string(id)), format_string('A%09d', id)) AS event_id"
    )
    history_df = large_spark.range(row_count).selectExpr(event_id_expr, "id AS row_id")
    attacks.import_history(
        history_df.withColumn("event_time", lit(make_timestamp("09:00")))
    )
    attacks.append_new(create_arrivals_df(large_spark, "A001000000"))

    batch_df = create_arrivals_df(
        large_spark, "A000000007", "~junk", "A001000000", "A001000001"
    )
    assert (
        count_rows_read(large_spark, lambda: attacks.append_new(batch_df, batch_df))
        < row_count / 10
    )
    appended_df = attacks.read().filter("run_no > 0").select("row_id", "event_id")
    assert_rows_equal(
        appended_df, enumerate(["A001000000", "~junk", "A001000001"], start=row_count)
    )


@pytest.mark.parametrize("rows_were_written", [False, True])
def test_key_index_recovers_from_interrupted_append(
    large_spark, tmp_path, monkeypatch, rows_were_written
):
    failing_table = Store(large_spark, str(tmp_path)).attacks
    failing_table.append_new(create_arrivals_df(large_spark, "a"))
    write_fn = failing_table._add if rows_were_written else stop
    monkeypatch.setattr(failing_table, "_add", lambda *args: stop(write_fn(*args)))
    with pytest.raises(InterruptedError):
        failing_table.append_new(create_arrivals_df(large_spark, "a", "b"))

    attacks = Store(large_spark, str(tmp_path)).attacks
    for _ in range(2):
        attacks.append_new(create_arrivals_df(large_spark, "a", "b", "c"))
    assert to_tuples(attacks.read().orderBy("row_id").select("event_id")) == [
        ("a",),
        ("b",),
        ("c",),
    ]


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_archiving_is_idempotent_and_archived_rows_are_not_reinserted(
    request, tmp_path, monkeypatch, session
):
    spark = request.getfixturevalue(session)
    failing_table, attacks = (Store(spark, str(tmp_path)).attacks for _ in range(2))
    attacks.append_new(create_arrivals_df(spark, "live", "old"))
    monkeypatch.setattr(failing_table, "remove", stop)
    with pytest.raises(InterruptedError):
        failing_table.move_to_archive(failing_table.read().filter("event_id = 'old'"))
    for _ in range(2):
        attacks.move_to_archive(attacks.read().filter("event_id = 'old'"))

    attacks.append_new(create_arrivals_df(spark, "old", "new"))
    assert_rows_equal(
        attacks.read().select("event_id", "row_id"), [("live", 1), ("new", 3)]
    )
    assert_rows_equal(attacks.archive.read().select("event_id", "row_id"), [("old", 2)])
    assert len(attacks.superseded()) == 1


def test_append_does_not_commit_orphaned_files_from_killed_write(spark, tmp_path):
    id_table = Table(spark, str(tmp_path), "id BIGINT", ["id"])
    id_table.append(spark.range(3))
    orphaned_task_dir = (
        tmp_path / "generation-0/_temporary/0/task_202401301000_0001_m_000000"
    )
    orphaned_task_dir.mkdir(parents=True)
    shutil.copy(
        next(tmp_path.glob("generation-0/part-*")),
        orphaned_task_dir / "part-left.parquet",
    )
    id_table.append_new(spark.range(4))
    assert_rows_equal(id_table.read(), [(0,), (1,), (2,), (3,)])


@pytest.fixture
def fragmented(spark, tmp_path):
    id_table = Table(spark, str(tmp_path), "id BIGINT", ["id"])
    for start in range(3):
        id_table.append(spark.range(start, start + 1))
    return id_table


def test_compaction_merges_files_and_retains_previous_generation(fragmented, tmp_path):
    fragmented.compact()
    assert len(fragmented.read().inputFiles()) == 1
    assert_rows_equal(fragmented.read(), [(0,), (1,), (2,)])
    assert fragmented.superseded() == [f"{tmp_path}/generation-0"]


def test_compaction_leaves_table_unchanged_on_copy_mismatch(
    fragmented, tmp_path, monkeypatch
):
    monkeypatch.setattr(fragmented, "_packed", lambda df: df.replace(2, 7))
    with pytest.raises(CopyMismatchError):
        fragmented.compact()
    assert names_in(tmp_path) == ["generation-0"]
    assert_rows_equal(fragmented.read(), [(0,), (1,), (2,)])


def test_compaction_imports_history_only_if_table_does_not_exist(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for event_id in ("first", "ignored"):
        store.compact(
            attacks=table(
                spark, "stored_attacks", [make_stored_row(None, event_id=event_id)]
            )
        )
    assert_rows_equal(store.attacks.read().select("event_id", "run_no"), [("first", 0)])


def test_verify_store_detects_duplicate_keys_from_concurrent_writers(spark, tmp_path):
    rows = [
        make_stored_row(make_timestamp("10:00"), event_id=event_id, row_id=n)
        for event_id, n in zip("aabc", (1, 2, 2, 3))
    ]
    assert_rows_equal(
        verify_store(spark, write_dataset(tmp_path, stored_attacks=rows)),
        [("attacks", "repeated_event_id", 2, 1), ("attacks", "repeated_row_id", 2, 2)],
    )


def test_report_is_replaced_only_after_successful_write(spark, tmp_path):
    report_folder = ReportFolder(spark, str(tmp_path / "new/folder"))
    for line in ("first", "second"):
        report_folder.write("report", table(spark, "line STRING", [(line,)]), "line")
    with pytest.raises(InterruptedError), report_folder.replacing(
        "report"
    ) as staging_path:
        spark.range(1).selectExpr("'half'").write.text(staging_path)
        raise InterruptedError
    assert names_in(Path(report_folder.path)) == ["_replaced", "report"]
    assert text_of(Path(report_folder.path, "report")) == "second\n"
    assert text_of(Path(report_folder.path, "_replaced/report/version-1")) == "first\n"


@pytest.mark.parametrize("is_mounted", [True, False])
def test_source_logs_preserve_order_when_source_spans_partitions(
    spark, tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(files, "mounted_path", lambda *_: None)
    hot_source_rows = [("1.1.1.1", n, f"页 {n}\r\n ") for n in reversed(range(400))]
    lines_df = table(
        spark,
        "src_ip STRING, n INT, log_line STRING",
        [*hot_source_rows, ("../x", 0, "odd")],
    )
    write_source_logs(lines_df, ["n"], str(tmp_path / "logs"))
    plain_dir, hashed_dir = (
        tmp_path / "logs" / name for name in names_in(tmp_path / "logs")
    )
    assert plain_dir.name == "src_ip=1.1.1.1" and len(names_in(plain_dir)) > 1
    assert text_of(plain_dir) == "".join(f"页 {n}\r\n \n" for n in range(400))
    assert (
        hashed_dir.name.startswith("src_ip=sha256-") and text_of(hashed_dir) == "odd\n"
    )


def test_revise_rewrites_shards_idempotently_and_can_empty_a_shard(spark, tmp_path):
    sharded_table = ShardedTable(
        spark, str(tmp_path), "id BIGINT", floor(col("id") / 10)
    )
    sharded_table.replace(0, spark.range(0, 30, 10))
    assert sharded_table.shards_of(spark.range(25, 45)) == {2}
    for _ in range(2):
        sharded_table.revise(1, lambda df: df.withColumn("id", df.id + 10), {2})
    assert_rows_equal(sharded_table.read(), [(0,), (10,), (30,)])
    assert_rows_equal(sharded_table.read(before=1), [(0,), (10,), (20,)])
    assert names_in(tmp_path / "batch=1") == ["shard=2", "shard=3"]


def test_replace_supersedes_all_older_shards_without_relisting_them(spark, tmp_path):
    ShardedTable(spark, str(tmp_path), "id BIGINT", col("id")).replace(
        0, spark.range(3)
    )
    reopened_table = ShardedTable(spark, str(tmp_path), "id BIGINT", col("id"))
    reopened_table.replace(1, spark.range(0))
    reopened_table.revise(2, lambda _: spark.range(7, 8), shards=set())
    assert names_in(tmp_path / "batch=1") == ["_whole"]
    assert_rows_equal(reopened_table.read(), [(7,)])


def test_cleanup_deletes_only_stale_batches_written_by_current_run(spark, tmp_path):
    ShardedTable(spark, str(tmp_path), "id BIGINT").replace(0, spark.range(1))
    reopened_table = ShardedTable(spark, str(tmp_path), "id BIGINT")
    for batch_id in range(1, 5):
        reopened_table.replace(batch_id, spark.range(batch_id))
    assert names_in(tmp_path) == ["batch=0", "batch=3", "batch=4"]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        (df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        part_file = df.inputFiles()[0]
        assert spark.conf.get("spark.checkpoint.dir") in part_file and files.exists(
            spark, part_file
        )
    assert not files.exists(spark, part_file)


def test_get_shared_folder_requires_checkpoint_dir_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
