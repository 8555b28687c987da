"""Batch and streaming parsing of the devices' landed JSON responses.

A response is an envelope with a status and a list of records. A failed response yields no records
and is reported with a reason so that its poll can be retried.
"""

import secrets
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    timestamp_seconds,
    try_variant_get,
    when,
    xxhash64,
)

from wardlake import schemas
from wardlake.functions.columns import once
from wardlake.functions.times import to_utc_string, parse_time
from wardlake.functions.web import parse_status_code
from wardlake.runtime import files

# Mappings from column name to the JSON key sent by the devices.
ALERT_KEYS = {
    "event_id": "事件ID(eventId)",
    "alert_name": "事件名称(name)",
    "src_ip": "来源IP(srcAddress)",
    "dst_ip": "目的IP(destAddress)",
    "event_time": "采集器接收时间(collectorReceiptTime)",
    "longitude": "来源经度(srcGeoLongitude)",
    "latitude": "来源纬度(srcGeoLatitude)",
    "geo_address": "来源地理详细地址(srcGeoAddress)",
    "service": "应用协议(appProtocol)",
    "username": "来源用户名(srcUserName)",
    "passwd": "密码(passwd)",
}
AUDIT_KEYS = {
    "event_id": "事件ID(eventId)",
    "src_ip": "来源IP(srcAddress)",
    "dst_ip": "目的IP(destAddress)",
    "dst_port": "目的端口(destPort)",
    "event_time": "采集器接收时间(collectorReceiptTime)",
    "http_method": "请求方法(requestMethod)",
    "uri": "URI(requestUrlQuery)",
    "status_code": "请求响应码(responseCode)",
    "request_body": "请求Body(requestBody)",
}
SENSOR_KEYS = {
    "event_id": "id",
    "src_ip": "sip",
    "dst_ip": "dip",
    "event_time": "happentime",
    "category": "type",
    "signature": "signame",
    "payload": "payload",
    "username": "loginuser",
    "passwd": "message",
}
SENSOR_SUCCESS = "update success"

# By default, a file stream ignores files more than a week older than the newest file it has seen.
NO_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "1000000d"}

_FILE_NAME_PATTERN = r"\A(.*)-([0-9]{1,11})-([0-9]{1,18})\.json\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# The parser would normalize numbers like 1.50 or 1e3, so they are quoted with a marker prefix.
_NUMBER_MARKER = f"number-{secrets.token_hex(8)}:"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_INTEGER_PATTERN = r"(?:0|-?[1-9][0-9]*+)(?![.eE])"
_JSON_NUMBER_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*[,}\]])"
)
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|{_JSON_STRING_PATTERN}|{_JSON_INTEGER_PATTERN})*+)({_JSON_NUMBER_PATTERN})'
_MARKED_NUMBER_PATTERN = rf'\A{_NUMBER_MARKER}(.*)|"{_NUMBER_MARKER}([^"]*)"'


def _is_number_zero(status: Column) -> Column:
    is_number = schema_of_variant(status).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    is_marked_zero = try_variant_get(status, "$", "string").rlike(
        rf"\A{_NUMBER_MARKER}-?[0.]+(?:[eE]|\z)"
    )
    return is_marked_zero | is_number & (try_variant_get(status, "$", "double") == 0)


def _restore_number_literals(value: Column) -> Column:
    """Restore the original number literals in a scalar, object or array value."""
    unmarked = regexp_replace(value, _MARKED_NUMBER_PATTERN, "$1$2")
    return when(value.contains(_NUMBER_MARKER), unmarked).otherwise(value)


def _is_sensor_success(status: Column) -> Column:
    is_string = schema_of_variant(status) == "STRING"
    return is_string & try_variant_get(status, "$", "string").contains(SENSOR_SUCCESS)


@dataclass(frozen=True)
class _Envelope:
    """Describes where the status and the records are located in a feed's responses."""

    status_key: str
    is_success: Callable[[Column], Column]
    list_path: tuple[str, ...]
    record_keys: Mapping[str, str]

    @property
    def status_field(self) -> str:
        # VARIANT preserves the JSON type, so the string "0" is not mistaken for the number 0.
        return f"`{self.status_key}` VARIANT"

    @property
    def list_field(self) -> str:
        record_ddl = ", ".join(f"`{key}` STRING" for key in self.record_keys.values())
        field_ddl = f"`{self.list_path[-1]}` ARRAY<STRUCT<{record_ddl}>>"
        for key in reversed(self.list_path[:-1]):
            field_ddl = f"`{key}` STRUCT<{field_ddl}>"
        return field_ddl

    @property
    def records_type(self) -> str:
        record_ddl = ", ".join(f"{name} STRING" for name in self.record_keys)
        return f"ARRAY<STRUCT<{record_ddl}>>"


_ENVELOPES = {
    schemas.ALERT: _Envelope("code", _is_number_zero, ("data", "data"), ALERT_KEYS),
    schemas.AUDIT: _Envelope("code", _is_number_zero, ("data", "data"), AUDIT_KEYS),
    schemas.SENSOR: _Envelope("desc", _is_sensor_success, ("list",), SENSOR_KEYS),
}


def _file_name(path_col: str) -> Column:
    return substring_index(path_col, "/", -1).alias("name")


def _to_response_rows(files_df: DataFrame, body: Column) -> DataFrame:
    name = col("name")
    feed, poll_epoch, response_id = (
        when(
            name.rlike(_FILE_NAME_PATTERN),
            regexp_extract(name, _FILE_NAME_PATTERN, group),
        )
        for group in (1, 2, 3)
    )
    negative_hash = xxhash64(name).bitwiseOR(-(2**63))
    return files_df.select(
        coalesce(response_id.cast("bigint"), negative_hash).alias("response_id"),
        coalesce(feed, name).alias("feed"),
        timestamp_seconds(poll_epoch.cast("bigint")).alias("polled_at"),
        body.alias("response_body"),
    )


def build_empty_file_responses(files_df: DataFrame, responses: DataFrame) -> DataFrame:
    """Return an empty response for each ``path`` in ``files_df`` with no row in ``responses``.

    These are the zero-byte files, for which Spark's readers produce no rows.
    """
    candidates = _to_response_rows(files_df.select(_file_name("path")), lit(""))
    return candidates.join(responses, ["response_id", "feed"], "left_anti")


def read_response_files(
    spark: SparkSession, *folders: str, stream: bool = False
) -> DataFrame:
    """Read responses saved one per file as ``<feed>-<poll in epoch seconds>-<id>.json``.

    A file that does not match this pattern gets its name as the feed, a negative id and a null poll
    time. A file containing only a newline is an empty response. A stream reads a single folder and
    omits zero-byte files, so the job must add :func:`build_empty_file_responses` to each batch.
    """
    options = {"wholetext": True, "recursiveFileLookup": True}
    if stream:
        bodies = spark.readStream.options(**NO_MAX_FILE_AGE_OPTIONS).text(
            *folders, **options
        )
    else:
        bodies = spark.read.text(list(folders), **options)
    body = when(col("value") == "\n", "").otherwise(col("value"))
    responses = _to_response_rows(
        bodies.select(_file_name("_metadata.file_path"), "value"), body
    )
    if stream:
        return responses
    binary_files = spark.read.load(
        list(folders), "binaryFile", recursiveFileLookup=True
    )
    non_empty_files = _to_response_rows(
        binary_files.select(_file_name("_metadata.file_path")), lit(None)
    )
    return responses.union(
        build_empty_file_responses(
            files.list_input_files(binary_files), non_empty_files
        )
    )


def _parse_with_sentinel(*fields: str) -> Column:
    """Parse the body with a trailing sentinel (``seal``) that :func:`_is_fully_parsed` checks.

    Spark's parser stops after the first JSON value, so it would not detect trailing content.
    The sentinel is the hash of the body, so the body cannot forge it.
    """
    body = regexp_replace(
        "response_body", _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'
    )
    parts = lit('{"items":['), body, lit(',{"_seal":'), "seal", lit("}]}")
    item_ddl = ", ".join([*fields, "_seal STRING"])
    schema = f"items ARRAY<STRUCT<{item_ddl}>>, damage STRING"
    return from_json(concat(*parts), schema, _STRICT_JSON_OPTIONS)


def _is_fully_parsed(parsed_col: str) -> Column:
    content, sentinel = (get(f"{parsed_col}.items", index) for index in (0, 1))
    sentinel_matches = sentinel["_seal"].eqNullSafe(col("seal"))
    return isnull(f"{parsed_col}.damage") & content.isNotNull() & sentinel_matches


def _extract_success_records(feed: str) -> Column:
    """Return the records of a successful response from this feed, or null for any other."""
    envelope = _ENVELOPES[feed]
    content = record_array = get(f"parsed.{feed}.items", 0)
    for key in envelope.list_path:
        record_array = record_array[key]
    is_valid = (
        col("polled_at").isNotNull()
        & _is_fully_parsed(f"parsed.{feed}")
        & envelope.is_success(content[envelope.status_key])
        & forall(record_array, isnotnull)
    )
    return when(is_valid, record_array.cast(envelope.records_type))


def _failure_reason(feeds: Sequence[str]) -> Column:
    body = col("response_body")
    reason = (
        when(isnull("polled_at"), "bad_name")
        .when(~col("feed").isin(*feeds), "unknown_feed")
        .when(body.isNull() | (body == ""), "empty")
        .when(~_is_fully_parsed("reparsed"), "malformed")
    )
    for feed in feeds:
        envelope = _ENVELOPES[feed]
        status = from_json(body, envelope.status_field, _STRICT_JSON_OPTIONS)[
            envelope.status_key
        ]
        reason = reason.when(
            (col("feed") == feed) & envelope.is_success(status), "no_list"
        )
    return reason.otherwise("refused")


def open_responses(responses: DataFrame, feed: str | None = None) -> DataFrame:
    """Parse and deduplicate the responses of one feed, or of all feeds by default.

    A successful response has its records in the column named after its feed. A failed one keeps
    its body and gets the first applicable ``reason``: bad_name, unknown_feed, empty, malformed,
    refused or no_list.
    """
    envelopes = {feed: _ENVELOPES[feed]} if feed else _ENVELOPES
    parsed_cols = [
        when(
            col("feed") == name,
            _parse_with_sentinel(envelope.status_field, envelope.list_field),
        ).alias(name)
        for name, envelope in envelopes.items()
    ]
    has_failed = col("has_failed")
    return (
        (responses.filter(col("feed") == feed) if feed else responses)
        .withColumn("seal", xxhash64("response_body").cast("string"))
        .withColumn("parsed", once(struct(*parsed_cols)))
        .withColumns({name: _extract_success_records(name) for name in envelopes})
        .withColumn("has_failed", isnull(coalesce(*map(array_size, envelopes))))
        # Reparse without the feed's schema to tell invalid JSON from a schema mismatch.
        .withColumn("reparsed", when(has_failed, _parse_with_sentinel()))
        .select(
            "response_id",
            "feed",
            "polled_at",
            "has_failed",
            when(has_failed, col("response_body")).alias("response_body"),
            when(has_failed, _failure_reason(list(envelopes))).alias("reason"),
            *envelopes,
        )
        .dropDuplicates(["response_id", "has_failed"])
    )


def filter_failed_responses(parsed_responses: DataFrame) -> DataFrame:
    """Keep the failed responses from the output of :func:`open_responses`."""
    failed = parsed_responses.filter("has_failed")
    return failed.select("response_id", "feed", "polled_at", "response_body", "reason")


def records(
    parsed_responses: DataFrame, feed: str, time_zone: str = "UTC"
) -> DataFrame:
    """Explode a feed's responses into one row of string fields per record, numbered from 1.

    Downstream steps assume UTC, so event times are converted from the device's ``time_zone``.
    """
    exploded = parsed_responses.select(
        "response_id", "polled_at", posexplode(feed).alias("place", "record")
    )
    record_no = (col("place") + 1).alias("record_no")
    field_names = _ENVELOPES[feed].record_keys
    fields = (
        _restore_number_literals(col("record")[name]).alias(name)
        for name in field_names
    )
    df = exploded.select("response_id", record_no, "polled_at", *fields)
    return (
        df
        if time_zone == "UTC"
        else df.withColumn("event_time", to_utc_string("event_time", time_zone))
    )


def extract_typed_records(
    parsed_responses: DataFrame, feed: str, time_zone: str = "UTC"
) -> DataFrame:
    """Return a feed's :func:`records` with event times and status codes parsed, null if invalid."""
    typed_df = records(parsed_responses, feed, time_zone).withColumn(
        "event_time", parse_time("event_time")
    )
    if feed == schemas.AUDIT:
        typed_df = typed_df.withColumn("status_code", parse_status_code("status_code"))
    return typed_df
