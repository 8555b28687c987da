"""Tests for the analytics jobs, using small hand-written examples that illustrate each use case."""

from tests.support.tables import (
    ATTACKER_IP,
    make_alert,
    assert_rows_equal,
    make_timestamp,
    make_audit_record,
    make_stored_row,
    to_tuples,
    write_dataset,
)
from wardlake.plans.exports import export_break_in_timelines
from wardlake.plans.feeds import monitor_poll_health
from wardlake.plans.investigation import guessed_web_logins, measure_detection_delay


def test_guessed_login_requires_prior_denials_on_same_path(spark, tmp_path):
    def make_post(time_of_day, url, status):
        return make_stored_row(
            make_timestamp(time_of_day), http_method="POST", url=url, status_code=status
        )

    denied = [
        make_post(f"10:0{minute}", f"h:80/login?try={minute}", 401)
        for minute in range(5)
    ]
    accepted = [
        make_post("10:10", "h:80/search", 200),
        make_post("10:10", "h:80/login", 302),
    ]
    logins_df = guessed_web_logins(
        spark, write_dataset(tmp_path, stored_requests=denied + accepted)
    )
    assert_rows_equal(logins_df.select("url", "denied_before"), [("h:80/login", 5)])


def test_detection_delay_is_not_positive_when_alert_precedes_first_request(
    spark, tmp_path
):
    request_times = {"1.1.1.1": "09:59", "2.2.2.2": "10:00", "3.3.3.3": "10:02"}
    data_dir = write_dataset(
        tmp_path,
        stored_attacks=[
            make_stored_row(make_timestamp("10:00"), src_ip=ip) for ip in request_times
        ],
        stored_requests=[
            make_stored_row(
                make_timestamp(request_times[ip]), src_ip=ip, status_code=200
            )
            for ip in request_times
        ],
    )
    assert_rows_equal(
        measure_detection_delay(spark, data_dir).select(
            "src_ip", "delay_seconds", "answered"
        ),
        [("1.1.1.1", 60, 1), ("2.2.2.2", 0, 0), ("3.3.3.3", -120, 0)],
    )


def test_poll_health_reports_empty_polls_for_stopped_and_never_started_feeds(
    spark, tmp_path
):
    alerts = [make_alert("a", "10:00"), make_alert("b", "10:15")]
    requests = [make_audit_record("r", "10:00")]
    data_dir = write_dataset(tmp_path, alert_feed=alerts, http_audit=requests)

    def collect_poll_health(feed, **options):
        health_df = monitor_poll_health(spark, data_dir, **options).where(
            f"feed = '{feed}'"
        )
        return to_tuples(
            health_df.orderBy("poll_start").select("records", "silent_polls_before")
        )

    assert collect_poll_health("audit") == [(1, 0), (0, 0), (0, 1), (0, 2)]
    assert collect_poll_health("sensor") == [(0, 0), (0, 1), (0, 2), (0, 3)]
    assert collect_poll_health("alert", end=make_timestamp("10:20")) == [
        (1, 0),
        (0, 0),
        (0, 1),
        (1, 2),
        (0, 0),
    ]


def test_poll_health_covers_every_branch_device_through_last_poll(spark, sample_dir):
    health_pdf = monitor_poll_health(spark, sample_dir, branches=True).toPandas()
    device_counts_df = (
        spark.read.parquet(f"{sample_dir}/branch_feed.parquet")
        .groupBy("device")
        .count()
    )
    assert health_pdf.groupby("feed").records.sum().to_dict() == dict(
        to_tuples(device_counts_df)
    )
    assert health_pdf.groupby("feed").size().nunique() == 1


def test_timeline_spans_first_probe_to_lateral_movement(spark, tmp_path):
    host_ip, internal_ip = "10.9.0.1", "10.9.0.2"
    data_dir = write_dataset(
        tmp_path / "in",
        stored_attacks=[make_stored_row(make_timestamp("09:00"), attack_type="XSS")],
        stored_requests=[
            make_stored_row(make_timestamp("08:00"), url="/probe"),
            make_stored_row(make_timestamp("08:00"), src_ip="8.8.8.8"),
        ],
        stored_credentials=[
            make_stored_row(
                make_timestamp("08:59"),
                src_ip=host_ip,
                dst_ip=internal_ip,
                username="before",
            ),
            make_stored_row(
                make_timestamp("09:00"),
                src_ip=host_ip,
                dst_ip=internal_ip,
                username="after",
            ),
            make_stored_row(make_timestamp("09:00"), username="guest"),
        ],
    )
    timeline_df = export_break_in_timelines(spark, data_dir, output=str(tmp_path))
    assert to_tuples(
        timeline_df.select("host_ip", "step_no", "kind", "src_ip", "detail")
    ) == [
        (host_ip, 1, "request", ATTACKER_IP, "/probe"),
        (host_ip, 2, "attack", ATTACKER_IP, "XSS"),
        (host_ip, 3, "login", ATTACKER_IP, "guest"),
        (host_ip, 4, "onward", host_ip, "after"),
    ]
