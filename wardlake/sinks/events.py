"""The store's event tables and their archives."""

from collections.abc import Collection, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardlake.functions.times import utc_date
from wardlake.operators.keys import unseen
from wardlake.operators.ordering import add_global_row_number
from wardlake.runtime import files
from wardlake.runtime.session import column_types
from wardlake.schemas import ARRIVAL_ORDER
from wardlake.sinks.dated import (
    DatePartitionedTable,
    collect_partition_dates,
    in_date_partitions,
    is_clustered_by_date,
)
from wardlake.sinks.tables import IndexedTable, checksums_match

LIVE = "live"
ARCHIVE = "archive"

_IMPORTED = "_imported"
_PROVENANCE_FIELDS = "feed STRING, polled_at TIMESTAMP, arrival_seq BIGINT, run_no INT"


def arrival_order_columns(df: DataFrame) -> list[str]:
    """Return the arrival sort columns in ``df``, including the position within a raw response."""
    return [name for name in (*ARRIVAL_ORDER, "record_no") if name in df.columns]


class EventTable(DatePartitionedTable, IndexedTable):
    """An event table keyed by ``event_id`` and partitioned by UTC ``event_date``.

    ``row_id`` increases in insertion order. Each appended row also records its provenance: feed,
    poll time, arrival sequence and run number. Imported rows have only a run number of 0. Rows moved
    to the ``archive`` still count as stored, so neither archiving nor compaction changes the key
    index. The index also includes ``extra_index_columns``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        extra_index_columns: Sequence[str] = (),
    ) -> None:
        schema_and_key = f"{schema}, {_PROVENANCE_FIELDS}", ["event_id"]
        super().__init__(spark, path, *schema_and_key)
        self.archive = DatePartitionedTable(spark, f"{path}/{ARCHIVE}", *schema_and_key)
        self.run_no = 1
        self._indexed += extra_index_columns

    def ever_stored(self) -> DataFrame:
        """Return the union of live and archived rows, with their location in ``kept_in``."""
        live_df = self.read().withColumn("kept_in", lit(LIVE))
        if not self.archive.exists():
            return live_df
        return live_df.unionByName(
            self.archive.read().withColumn("kept_in", lit(ARCHIVE))
        )

    def import_history(self, rows: DataFrame, *, is_checked: bool = False) -> None:
        """Initialize the table with historical rows as they are, unless it already exists.

        Rows marked as archived in ``kept_in`` are written to the archive. A large history that is
        already clustered by date is copied without a shuffle and left for the next compaction.
        """
        if self.exists():
            return
        history_df = rows.withColumns(
            {"run_no": lit(0), "event_date": utc_date("event_time")}
        )
        if "kept_in" in rows.columns:
            archived_df, history_df = (
                history_df.filter(col("kept_in") == tier) for tier in (ARCHIVE, LIVE)
            )
            if not archived_df.isEmpty():
                self.archive.replace(archived_df)
        with self._next_generation() as staging:
            if not is_checked and is_clustered_by_date(history_df):
                self.append_in_place(history_df, staging.path)
            else:
                self._fill(staging.path, lambda: history_df, is_checked)
            files.make_folder(self.spark, f"{staging.path}/{_IMPORTED}")

    def has_history(self) -> bool:
        """Return whether the table was initialized from imported history."""
        return files.exists(self.spark, f"{self._current()}/{_IMPORTED}")

    def _last_row_id(self) -> int:
        if not self.exists():
            return 0
        return self.ever_stored().agg(F.max("row_id")).first()[0] or 0

    def append(self, rows: DataFrame) -> None:
        """Append new events, assigning row ids in arrival order after the last stored id."""
        index = self._index()
        last_row_id = index.last_row_id() if index else self._last_row_id()
        sort_columns = [*arrival_order_columns(rows), "event_id"]
        required_columns = [
            name
            for name in rows.columns
            if name in (*sort_columns, *column_types(self._schema))
        ]
        numbered_df, count = add_global_row_number(
            rows.select(required_columns), sort_columns, "row_id", last_row_id + 1
        )
        if not count:
            files.make_folder(self.spark, self._current())
            return
        metadata_columns = {
            "run_no": lit(self.run_no),
            "event_date": utc_date("event_time"),
        }
        events_df = self._conform(numbered_df.withColumns(metadata_columns))
        with index.adding(events_df, last_row_id + count) if index else nullcontext():
            self._add(events_df.sortWithinPartitions(*self._order))

    def _is_rest_of(self, retained_df: DataFrame, dates: Collection[str]) -> bool:
        """Return whether the live keys for ``dates`` match the archived keys plus ``retained_df``'s."""
        archived_keys_df = self.archive.on_dates(dates).select(self._key)
        live_keys_df = self.on_dates(dates).select(self._key)
        return checksums_match(
            live_keys_df, archived_keys_df.union(retained_df.select(self._key))
        )

    def move_to_archive(
        self, rows: DataFrame, remaining_df: DataFrame | None = None
    ) -> None:
        """Move the given live rows to the archive, or resume an interrupted move.

        Rows are deleted from the live table only once they are in the archive, so an interruption
        loses no data. Unaffected partitions are not rewritten. If ``remaining_df`` gives the rows
        that stay live, partitions archived for the first time are rewritten from it without a join,
        provided the checksums match.
        """
        dates = collect_partition_dates(rows)
        existing_dates = dates & self.archive.dates()
        if existing_dates:
            candidates_df = rows.filter(in_date_partitions(existing_dates))
            self.archive.append(
                unseen(
                    candidates_df,
                    self.archive.on_dates(existing_dates),
                    self._key,
                    candidates_df,
                )
            )
        if new_dates := dates - existing_dates:
            self.archive.append_in_place(rows.filter(in_date_partitions(new_dates)))
        shared_dates = self.dates() & self.archive.dates()
        if (
            new_dates
            and remaining_df is not None
            and self._is_rest_of(
                retained_df := remaining_df.filter(in_date_partitions(new_dates)),
                new_dates,
            )
        ):
            self._fill(
                self._current(),
                lambda: retained_df,
                is_checked=False,
                replaced=new_dates,
            )
            shared_dates -= new_dates
        self.remove(self.archive.on_dates(shared_dates).select(self._key), shared_dates)

    def compact(self) -> None:
        """Compact the partitions that have appends, in both the live table and the archive."""
        super().compact()
        self.archive.compact()

    def superseded(self) -> list[str]:
        """List the superseded folders of both the live table and the archive."""
        return super().superseded() + self.archive.superseded()
