"""Format report, log and notification lines from the columns named in their templates."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, unix_seconds, when

from wardlake.functions.text import format_template
from wardlake.functions.times import from_epoch
from wardlake.functions.web import clean_body

# Downstream consumers expect these exact templates and placeholders, including irregular spacing.
GEO_LINE_TEMPLATE = "{src_ip},{longitude},{latitude},{geo_address},"
REQUEST_LINE_TEMPLATE = (
    '{dst_ip} - [{event_time}] "{http_method} {target} HTTP/1.1" {status_code} '
)
REQUEST_BODY_TEMPLATE = "- {request_body} "
CREDENTIAL_LINE_TEMPLATE = "service: {service} ,user : {username},pass : {passwd}"
DOMAIN_BLOCK_TEMPLATE = "{ip} --- {domain_name}:{title}\n{whois_text}\n" + "-" * 50
ATTACK_NOTICE_TEMPLATE = "[+] 获取态势感知数据{event_id},源ip:{src_ip},目的ip:{dst_ip},事件: {alert_name},时间: {event_time}"
CREDENTIAL_NOTICE_TEMPLATE = (
    "[+] 发现{service}服务存在弱密码账号{username},密码为:{passwd}"
)
PASSWORD_MASK = "******"
TITLE_PLACEHOLDER = "--"
WHOIS_PLACEHOLDER = "no whois info! "


def _format_password(reveal: bool) -> Column:
    return col("passwd") if reveal else lit(PASSWORD_MASK)


def format_geo_line() -> Column:
    """Format an attacker's geolocation."""
    return format_template(GEO_LINE_TEMPLATE)


def format_stored_request_line() -> Column:
    """Format a stored request as an access log line with its full URL and body."""
    event_time = from_epoch(unix_seconds("event_time"))
    return format_template(
        REQUEST_LINE_TEMPLATE + REQUEST_BODY_TEMPLATE,
        event_time=event_time,
        target=col("url"),
    )


def format_live_request_line() -> Column:
    """Format an audit record from raw feed values, with the URI and, for POST only, the body."""
    body = format_template(
        REQUEST_BODY_TEMPLATE, request_body=clean_body("request_body")
    )
    line = format_template(REQUEST_LINE_TEMPLATE, target=col("uri"))
    return concat_ws("", line, when(col("http_method") == "POST", body))


def format_credential_line(*, reveal: bool = False) -> Column:
    """Format a weak-password report line, masking the password unless ``reveal`` is set."""
    return format_template(CREDENTIAL_LINE_TEMPLATE, passwd=_format_password(reveal))


def format_domain_block() -> Column:
    """Format a hosted domain with its title and WHOIS record."""
    return format_template(DOMAIN_BLOCK_TEMPLATE)


def format_attack_notice() -> Column:
    """Format the operator notification for an attack alert."""
    return format_template(ATTACK_NOTICE_TEMPLATE)


def format_credential_notice(*, reveal: bool = False) -> Column:
    """Format the operator notification for a weak password, masked unless ``reveal`` is set."""
    return format_template(CREDENTIAL_NOTICE_TEMPLATE, passwd=_format_password(reveal))
