"""The tables populated by triage and read by the reports."""

from functools import partial
from itertools import starmap
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    sha2,
    struct,
    to_json,
    unix_seconds,
)

from wardlake import schemas
from wardlake.operators.keys import stack
from wardlake.runtime.threads import run_concurrently
from wardlake.sinks.events import EventTable
from wardlake.sinks.tables import IndexedTable

_ALLOWLIST_SCHEMA = "entry STRING, description STRING, prefix_len INT, first_number BIGINT, last_number BIGINT"
_HOSTED_DOMAINS_SCHEMA = "ip STRING, row_no INT, domain_name STRING"
_CAMPAIGN_MEMBERS_SCHEMA = "src_ip STRING, campaign_id STRING, evidence ARRAY<STRING>"
_REJECTS_SCHEMA = "record_key STRING, reason STRING, record STRING, origin STRING"
_FAILED_RESPONSES_SCHEMA = f"{schemas.RESPONSES}, reason STRING"
_DEFECTS_SCHEMA = "arrival_seq BIGINT, event_id STRING, defects ARRAY<STRING>, record STRING, feed STRING"


class History(NamedTuple):
    """The stored events that reports and analyses read."""

    attacks: DataFrame
    requests: DataFrame
    credentials: DataFrame


def with_record_json(records: DataFrame) -> DataFrame:
    """Add a ``record`` column with the row as JSON for manual inspection, omitting the password."""
    record_struct = struct(
        *(name for name in records.columns if name not in ("passwd", "reason"))
    )
    return records.withColumn("record", to_json(record_struct, {"timeZone": "UTC"}))


def _to_reject_rows(origin: str, records: DataFrame) -> DataFrame:
    # Prefix keys with the poll time so that a batch's keys are clustered in the key index.
    key_prefix = [unix_seconds("polled_at")] if "polled_at" in records.columns else []
    record_key = concat_ws("-", *key_prefix, sha2("record", 256)).alias("record_key")
    return with_record_json(records).select(
        record_key, "reason", "record", lit(origin).alias("origin")
    )


class Store:
    """All tables under one root folder. Jobs that append continuously should set ``keeps_indexes``."""

    def __init__(
        self, spark: SparkSession, root: str, *, keeps_indexes: bool = False
    ) -> None:
        def make_event_table(
            name: str, schema: str, *extra_index_columns: str
        ) -> EventTable:
            return EventTable(spark, f"{root}/{name}", schema, extra_index_columns)

        def make_table(
            name: str, schema: str, key: list[str], *partition_by: str
        ) -> IndexedTable:
            return IndexedTable(spark, f"{root}/{name}", schema, key, partition_by)

        self.spark = spark
        self.root = root
        self.attacks = make_event_table("attacks", schemas.ATTACKS)
        self.requests = make_event_table("requests", schemas.REQUESTS)
        self.credentials = make_event_table(
            "credentials", schemas.CREDENTIALS, "polled_at"
        )
        self.sensor_attacks = make_event_table("sensor_attacks", schemas.SENSOR_ATTACKS)
        self.allowlist = make_table("allowlist", _ALLOWLIST_SCHEMA, ["entry"])
        self.hosted_domains = make_table(
            "hosted_domains", _HOSTED_DOMAINS_SCHEMA, ["ip", "row_no"]
        )
        self.campaign_members = make_table(
            "campaign_members", _CAMPAIGN_MEMBERS_SCHEMA, ["src_ip"]
        )
        self.rejects = make_table(
            "rejects", _REJECTS_SCHEMA, ["record_key", "origin"], "origin"
        )
        self.defects = make_table(
            "quarantine/records", _DEFECTS_SCHEMA, ["arrival_seq", "feed"], "feed"
        )
        self.failed_responses = make_table(
            "quarantine/responses", _FAILED_RESPONSES_SCHEMA, ["response_id"], "reason"
        )
        # Concurrent merges share the rejects table, which supports only one writer at a time.
        self._rejecting = Lock()
        for table in self.tables().values():
            table.keeps_index = keeps_indexes

    def tables(self) -> dict[str, IndexedTable]:
        """Return all tables by name, including those not yet written."""
        return {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, IndexedTable)
        }

    def begin_run(self, run_no: int) -> None:
        """Set the run number recorded on subsequently appended events (1 by default)."""
        for table in self.tables().values():
            if isinstance(table, EventTable):
                table.run_no = run_no

    def events(self, *names: str, with_archives: bool = False) -> DataFrame:
        """Union the named event tables, adding ``table_name`` and casting ``event_id`` to string."""
        tables = self.tables()
        event_id = col("event_id").cast("string")
        read_table = EventTable.ever_stored if with_archives else EventTable.read
        return stack(
            read_table(tables[name]).withColumns(
                {"table_name": lit(name), "event_id": event_id}
            )
            for name in names
        )

    def import_history(self, **history_by_table: DataFrame) -> None:
        """Initialize the named event tables with historical rows, skipping those that already exist."""
        tables = self.tables()
        actions = [
            partial(tables[name].import_history, df)
            for name, df in history_by_table.items()
        ]
        run_concurrently(self.spark, *actions)

    def reject(self, **records_by_origin: DataFrame) -> None:
        """Store distinct rejected records with their ``reason``, skipping those already stored."""
        with self._rejecting:
            self.rejects.append_new(
                stack(starmap(_to_reject_rows, records_by_origin.items()))
            )

    def compact(self, **history_by_table: DataFrame) -> None:
        """Compact the small files left by appends. Stop all writers first.

        For event tables and their archives, only partitions that have appends are rewritten. An
        event table that does not exist yet is initialized from its historical rows, if provided.
        """
        actions = []
        for name, table in self.tables().items():
            if table.exists():
                actions.append(table.compact)
            elif name in history_by_table:
                actions.append(
                    partial(
                        table.import_history, history_by_table[name], is_checked=True
                    )
                )
        run_concurrently(self.spark, *actions)
