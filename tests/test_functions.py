"""Unit tests for column functions, using hand-picked values. All credentials are fake."""

import ipaddress
import random

import pytest
from pyspark.sql.functions import array, lit

from tests.support import brute_force
from tests.support.tables import (
    make_alert,
    make_timestamp,
    make_audit_record,
    evaluate_expression,
    make_stored_row,
    table,
    to_tuples,
)
from wardlake.functions import addresses, lines, text, times, web

MALFORMED_ADDRESSES = [
    "1.2.3",
    "1.2.3.256",
    "1.2.3.4\n",
    " 1.2.3.4",
    "1.2.3.0004",
    "１.2.3.4",
    "::1",
    "",
]
MALFORMED_ADDRESSES += [None, "1.2.3.4:80", "1.2.3.4.5", "1.2.-3.4"]


def assert_evaluates_to(spark, expression, expected):
    assert evaluate_expression(spark, expression, expected) == expected


def test_ip_to_long_parses_octets_as_decimal(spark):
    valid = {
        "192.168.1.13": 3232235789,
        "010.0.0.1": 167772161,
        "255.255.255.255": 2**32 - 1,
    }
    assert_evaluates_to(
        spark, addresses.ip_to_long("text"), valid | dict.fromkeys(MALFORMED_ADDRESSES)
    )


def test_only_rfc1918_addresses_are_private(spark):
    private = ["10.0.0.0", "010.1.1.1", "172.16.0.0", "172.031.255.255", "192.168.0.1"]
    external = [
        "172.15.255.255",
        "172.32.0.0",
        "127.0.0.1",
        "169.254.0.1",
        "110.0.0.1",
        "0.0.0.0",
    ]
    expected = dict.fromkeys(private, "private") | dict.fromkeys(external, "external")
    assert_evaluates_to(
        spark,
        addresses.address_kind("text"),
        expected | dict.fromkeys(MALFORMED_ADDRESSES, "invalid"),
    )


def test_is_external_matches_reference_for_any_zero_padding_of_leading_octets(spark):
    octets = {f"{value:0{width}}" for value in range(300) for width in (1, 2, 3)}
    ips = [f"{first}.{second}.0.1" for first in ("172", "192") for second in octets]
    ips += [f"{first}.168.0.1" for first in octets]
    assert_evaluates_to(
        spark,
        addresses.is_external("text"),
        {ip: brute_force.is_external(ip) for ip in ips},
    )


def test_ip_round_trips_through_long(spark):
    ips = [
        str(ipaddress.IPv4Address(n))
        for n in random.Random(1).sample(range(2**32), 300)
    ]
    round_trip = addresses.long_to_ip(addresses.ip_to_long("text"))
    assert_evaluates_to(spark, round_trip, {ip: ip for ip in ips} | {"junk": None})


def test_parse_network_accepts_only_addresses_and_strict_cidr(spark):
    valid = {
        "0.0.1.0/24": (24, 256, 511),
        "0.0.0.7": (32, 7, 7),
        "0.0.0.0/00": (0, 0, 2**32 - 1),
    }
    invalid = [
        "0.0.1.1/24",
        "0.0.0.0/33",
        "0.0.0.0/008",
        "0.0.0.0/",
        "0.0.0.0/8/8",
        "0.0.0.*",
        None,
    ]
    assert_evaluates_to(
        spark, addresses.parse_network("text"), valid | dict.fromkeys(invalid)
    )


def test_in_network_includes_the_last_address(spark):
    expected = {
        "198.18.1.0": True,
        "198.18.1.15": True,
        "198.18.1.16": False,
        None: False,
    }
    assert_evaluates_to(
        spark, addresses.in_network("text", lit("198.18.1.0/28")), expected
    )


@pytest.mark.parametrize(
    ("zone", "seconds"),
    [("UTC", 1557086400), ("+08:00", 1557057600), ("Asia/Shanghai", 1557057600)],
)
def test_epoch_round_trip_is_independent_of_session_timezone(
    large_spark, zone, seconds
):
    valid = [
        "2019-05-05 20:00:00",
        "2019-05-05T20:00:00",
        "2019-05-05 20:00:00.9999999999",
    ]
    invalid = [
        "2019-02-30 08:00:00",
        "2019-05-05 24:00:00",
        "0000-01-01 00:00:00",
        "2019-05-05",
    ]
    epoch = times.to_epoch("text", zone)
    assert_evaluates_to(
        large_spark,
        epoch,
        dict.fromkeys(valid, seconds) | dict.fromkeys([*invalid, None]),
    )
    assert_evaluates_to(
        large_spark, times.from_epoch(epoch + 0.9, zone), dict.fromkeys(valid, valid[0])
    )


def test_to_utc_string_converts_local_time_and_preserves_invalid_values_for_rejects(
    large_spark,
):
    invalid = {
        value: value for value in ("2019-02-30 08:00:00", "2019-05-05", "", None)
    }
    expected = {"2019-05-05T02:00:00.9": "2019-05-04 18:00:00"} | invalid
    assert_evaluates_to(
        large_spark, times.to_utc_string("text", "Asia/Shanghai"), expected
    )


def test_unknown_timezone_raises_instead_of_returning_null(spark):
    with pytest.raises(Exception, match="Asia/Nowhere"):
        evaluate_expression(
            spark, times.to_epoch("text", "Asia/Nowhere"), ["2019-05-05 20:00:00"]
        )


def test_time_in_session_timezone_dst_gap_round_trips(large_spark):
    dst_gap_time = "2024-03-10 02:30:00"
    assert_evaluates_to(
        large_spark,
        times.from_epoch(times.to_epoch("text")),
        {dst_gap_time: dst_gap_time},
    )


def test_utc_date_floors_pre_epoch_timestamps(large_spark):
    day = times.format_day(times.utc_date(times.parse_time("text")))
    assert_evaluates_to(
        large_spark, day, {"1969-12-31 23:59:59": "1969-12-31", "junk": "unknown"}
    )


def test_strip_trims_only_unicode_whitespace(spark):
    padded = {
        "\t\xa0a b\u3000\r\n\x1c\x85": "a b",
        "\u200ba\x00": "\u200ba\x00",
        " \n": "",
    }
    assert_evaluates_to(spark, text.strip("text"), padded | {None: None})


def test_ascii_lower_preserves_non_ascii_letters(spark):
    assert_evaluates_to(
        spark,
        text.ascii_lower("text"),
        {"AbC": "abc", "ÄB\u212a": "Äb\u212a", None: None},
    )


def test_extract_labelled_value_uses_first_line_starting_with_label(spark):
    expected = {
        "x Key: 1\r\n\t kEY:  2 \r\nKey: 3": "2",
        "Key:\nKey: 3": "",
        "a\rKey: 1": "",
    }
    assert_evaluates_to(spark, text.extract_labelled_value("text", "Key"), expected)


def test_parse_status_code_requires_one_to_nine_digits(spark):
    invalid = dict.fromkeys(["200 OK", " 200", "-1", "1" * 10, "", None])
    assert_evaluates_to(
        spark, web.parse_status_code("text"), {"200": 200, "000000404": 404} | invalid
    )


def test_percent_decode_decodes_once_and_preserves_invalid_escapes(spark):
    expected = {
        "a+b%2B%2f": "a b+/",
        "%252e": "%2e",
        "%zz%%E4%4": "%zz%%E4%4",
        "页%41": "页A",
    }
    assert_evaluates_to(spark, web.percent_decode("text"), expected)


def test_url_path_starts_at_the_first_slash(spark):
    expected = {"h:80/a?b=/c": "/a", "h:80?b=/c?d": "/c", "h:80": None, None: None}
    assert_evaluates_to(spark, web.url_path("text"), expected)


def render_lines(spark, table_name, rows, line_expr):
    return [
        rendered
        for (rendered,) in to_tuples(table(spark, table_name, rows).select(line_expr))
    ]


def test_format_stored_request_line(spark):
    request = {"url": "10.9.0.1:80/a", "status_code": 200}
    rows = [
        make_stored_row(
            make_timestamp("10:00:00.9"), http_method="GET", request_body="", **request
        ),
        make_stored_row(
            make_timestamp("10:00"), http_method="POST", request_body="q=1", **request
        ),
        make_stored_row(None, dst_ip=None),
    ]
    assert render_lines(
        spark, "stored_requests", rows, lines.format_stored_request_line()
    ) == [
        '10.9.0.1 - [2024-01-30 10:00:00] "GET 10.9.0.1:80/a HTTP/1.1" 200 -  ',
        '10.9.0.1 - [2024-01-30 10:00:00] "POST 10.9.0.1:80/a HTTP/1.1" 200 - q=1 ',
        ' - [] "  HTTP/1.1"  -  ',
    ]


def test_live_request_line_includes_body_only_for_post(spark):
    rows = [
        make_audit_record("1", http_method=m, request_body="\tq='1\n")
        for m in ("GET", "POST")
    ]
    assert render_lines(
        spark, "http_audit", rows, lines.format_live_request_line()
    ) == [
        '10.9.0.1 - [2024-01-30 10:00:00] "GET /a HTTP/1.1" 200 ',
        '10.9.0.1 - [2024-01-30 10:00:00] "POST /a HTTP/1.1" 200 - q=\'1 ',
    ]


@pytest.mark.parametrize(("reveal", "shown"), [(False, "******"), (True, "fake1")])
def test_passwords_are_masked_unless_reveal_is_set(spark, reveal, shown):
    rows = [make_alert("A1", service="ftp", username="user4", passwd="fake1")]
    line_and_notice = array(
        lines.format_credential_line(reveal=reveal),
        lines.format_credential_notice(reveal=reveal),
    )
    assert render_lines(spark, "alert_feed", rows, line_and_notice) == [
        (
            f"service: ftp ,user : user4,pass : {shown}",
            f"[+] 发现ftp服务存在弱密码账号user4,密码为:{shown}",
        )
    ]
