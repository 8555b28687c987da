"""Helpers for converting small test tables between Python, Spark, DuckDB and files."""

import itertools
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from wardlake import schemas

TABLE_SCHEMAS = {
    "alert_feed": schemas.FEED_SCHEMAS[schemas.ALERT],
    "http_audit": schemas.FEED_SCHEMAS[schemas.AUDIT],
    "sensor_feed": schemas.FEED_SCHEMAS[schemas.SENSOR],
    "feed_responses": schemas.RESPONSES,
    "stored_attacks": schemas.ATTACKS,
    "stored_requests": schemas.REQUESTS,
    "stored_credentials": schemas.CREDENTIALS,
    "allowlist_lines": schemas.LIST_LINES,
    "banlist_lines": schemas.LIST_LINES,
    "reverse_ip_pages": schemas.REVERSE_IP_PAGES,
    "site_titles": schemas.SITE_TITLES,
    "whois_records": schemas.WHOIS_RECORDS,
}
ATTACKER_IP = "203.0.113.7"
SERVER_IP = "10.9.0.1"

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_sequence_counter = itertools.count(1)


def make_timestamp(time_of_day: str, days: int = 0) -> datetime:
    """Return the UTC timestamp for a time of day on 2024-01-30, offset by ``days``."""
    return datetime.fromisoformat(f"2024-01-30 {time_of_day}").replace(
        tzinfo=UTC
    ) + timedelta(days)


def _make_feed_record(
    event_id: str | None, polled: str, seen: str | None, days: int
) -> dict:
    return {
        "arrival_seq": next(_sequence_counter),
        "polled_at": make_timestamp(polled, days),
        "event_id": event_id,
        "src_ip": ATTACKER_IP,
        "dst_ip": SERVER_IP,
        "event_time": f"{make_timestamp(seen or polled, days):%Y-%m-%d %H:%M:%S}",
    }


def make_alert(event_id, polled="10:00", seen=None, days=0, **fields) -> dict:
    """Build an attack alert from ATTACKER_IP."""
    return (
        _make_feed_record(event_id, polled, seen, days) | {"alert_name": "XSS"} | fields
    )


def make_audit_record(event_id, polled="10:00", seen=None, days=0, **fields) -> dict:
    """Build an audit record for a successful GET request from ATTACKER_IP."""
    request = {
        "dst_port": "80",
        "http_method": "GET",
        "uri": "/a",
        "status_code": "200",
    }
    return _make_feed_record(event_id, polled, seen, days) | request | fields


def make_stored_row(event_time: datetime | None, **fields) -> dict:
    """Build a row for any stored table, with source ATTACKER_IP and destination SERVER_IP."""
    row_id = next(_sequence_counter)
    common = {
        "event_id": f"S{row_id}",
        "row_id": row_id,
        "src_ip": ATTACKER_IP,
        "dst_ip": SERVER_IP,
    }
    return common | {"event_time": event_time} | fields


def _to_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    types = {
        name: _ARROW_TYPES[sql_type]
        for name, sql_type in map(str.split, schema.split(","))
    }
    records = [row if isinstance(row, dict) else dict(zip(types, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(types))


def table(spark: SparkSession, schema: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Build a DataFrame; ``schema`` is a DDL string or a table name from TABLE_SCHEMAS."""
    return spark.createDataFrame(
        _to_arrow_table(TABLE_SCHEMAS.get(schema, schema), rows)
    )


def write_table(path: str, schema: str, rows: Iterable[dict | tuple]) -> str:
    """Write rows as one Parquet file without Spark, and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)
    return path


def write_dataset(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write a dataset to ``folder``; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_table(f"{folder}/{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    """Read one table from a dataset without Spark."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_duckdb(folder: str, statement: str, *extra_tables: str) -> pa.Table:
    """Run SQL in DuckDB against the standard tables and any ``extra_tables`` in ``folder``."""
    with duckdb.connect() as connection:
        for name in (*TABLE_SCHEMAS, *extra_tables):
            connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_normalize_value, value)) if isinstance(value, list) else value


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, with UTC timestamps, arrays as tuples and floats to nine decimals."""
    arrow_table = data if isinstance(data, pa.Table) else data.toArrow()
    return list(map(_normalize_value, arrow_table.to_pylist()))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match ``expected``, ignoring order but counting duplicates."""
    actual_counts = Counter(to_tuples(actual))
    expected_counts = Counter(expected)
    assert (actual_counts - expected_counts, expected_counts - actual_counts) == (
        Counter(),
        Counter(),
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> dict:
    """Map each text to the value of an expression over the column ``text``."""
    input_df = table(spark, "text STRING", [(text,) for text in texts])
    return dict(to_tuples(input_df.select("text", expression.alias("value"))))


def text_of(folder: Path) -> str:
    """Concatenate a folder's part files in name order, preserving line endings."""
    return "".join(part.read_bytes().decode() for part in sorted(folder.glob("part-*")))
