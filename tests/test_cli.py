"""End-to-end CLI tests, from raw response ingestion to reports. The alert is synthetic."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from tests.support.awkward import build_result_page
from tests.support.tables import (
    ATTACKER_IP,
    make_alert,
    assert_rows_equal,
    make_timestamp,
    make_stored_row,
    table,
    text_of,
    write_dataset,
)
from wardlake.cli import main
from wardlake.schemas import RAW_RESPONSES
from wardlake.sources.landing import Landing
from wardlake.sources.responses import ALERT_KEYS


def test_end_to_end_from_raw_response_to_domain_report(spark, tmp_path, capsys):
    def run_cli(command, *extra_args):
        main([*command.format(root=tmp_path).split(), *extra_args])

    record = {
        key: make_alert("A1", seen="18:00").get(column)
        for column, key in ALERT_KEYS.items()
    }
    response = (
        1,
        "alert",
        make_timestamp("10:00"),
        json.dumps({"code": 0, "data": {"data": [record]}}),
    )
    raw_landing = Landing(spark, f"{tmp_path}/raw")
    raw_landing.deliver({RAW_RESPONSES: table(spark, "feed_responses", [response])}, 0)
    run_cli(
        "watch unpack --landing {root}/raw --output {root}/landing --zone +08:00 --once"
    )
    run_cli("run classify_addresses --data {root}/landing")
    assert ATTACKER_IP in capsys.readouterr().out
    options = "--lookback-hours", "2", "--numbered", "--once"
    run_cli("watch triage --landing {root}/landing --output {root}/store", *options)

    run_cli("compact {root}/store")
    assert f"{tmp_path}/store/attacks/generation-0" in capsys.readouterr().out

    run_cli(
        "report hours=24 blocklist geo --data {root}/store --output {root} --end 2024-01-31"
    )
    assert text_of(tmp_path / "geo") == f"{ATTACKER_IP},,,,\n"

    statement = "SELECT attack_type, event_time FROM attacks WHERE src_ip = :ip OR dst_ip = :quoted"
    param_args = ["--param", "quoted", "'", "--param", "ip", ATTACKER_IP]
    run_cli("sql --data {root}/store --save {root}/types", statement, *param_args)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/types"), [("XSS", make_timestamp("10:00"))]
    )

    page = (1, make_timestamp("10:00"), ATTACKER_IP, build_result_page(["site.test"]))
    write_dataset(tmp_path / "lookups", reverse_ip_pages=[page])
    run_cli("domains {root}/blocklist --data {root}/lookups --output {root}")
    expected_report = f"{ATTACKER_IP} --- site.test:--\nno whois info! \n{'-' * 50}\n"
    assert text_of(tmp_path / "domains") == expected_report


def test_job_parameters_are_exposed_as_cli_options(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    options = ["--data", awkward_dir, "--save", output_path, "--ban-hours", "2", "3"]
    main(["run", "backtest_ban_lengths", *options])
    assert_rows_equal(spark.read.parquet(output_path).select("ban_hours"), [(2,), (3,)])


def test_cli_does_not_default_to_hardcoded_timestamps(spark, tmp_path):
    recent_attack = make_stored_row(
        datetime.now(UTC) - timedelta(hours=1), src_ip="8.8.8.8"
    )
    data_dir = write_dataset(
        tmp_path / "in",
        stored_attacks=[recent_attack, make_stored_row(make_timestamp("10:00"))],
    )
    main(["run", "export_blocklist", "--data", data_dir, "--output", str(tmp_path)])
    assert text_of(tmp_path / "blocklist") == "8.8.8.8\n"
    main(
        [
            "run",
            "sources_by_table",
            "--data",
            data_dir,
            "--save",
            str(tmp_path / "sources"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "sources")).count() == 2
    with pytest.raises(SystemExit):
        main(["run", "lookup_backlog", "--data", data_dir])


def test_preview_redacts_passwords(spark, awkward_dir, capsys):
    main(["sql", "SELECT * FROM credentials", "--data", awkward_dir])
    stdout = capsys.readouterr().out
    assert "user1" in stdout and "made-up" not in stdout


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--data", "."])
