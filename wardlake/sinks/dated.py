"""Event tables that are listed, appended to and rewritten per date partition.

A partition consists of ``event_date=<date>/packed-<n>``, the output of its last rewrite, and
``added-<n>``, which holds subsequent appends. A rewrite publishes ``packed-<n + 1>`` with a single
rename. Unlike Spark's partition overwrite, which deletes first, this keeps the partition complete
if the job is interrupted and never deletes files that a running report is reading.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, spark_partition_id

from wardlake.operators.time_range import ALL_TIME, TimeRange
from wardlake.runtime import files
from wardlake.runtime.sizes import estimate_size_bytes
from wardlake.sinks.tables import Table

_DATE_PREFIX = "event_date="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMPACTED = "packed"
_APPENDED = "added"
# File budget for skipping a shuffle: _FILES_PER_DATE per date, plus one per _ROWS_PER_FILE rows.
_FILES_PER_DATE = 3
_ROWS_PER_FILE = 40_000
# Below this size, shuffling the data is faster than inspecting its partitioning.
_SMALL_SIZE_BYTES = 1 << 22


class _PartitionFolders(NamedTuple):
    """A date partition's latest version number, with its current and superseded folders."""

    number: int
    current: list[str]
    superseded: list[str]

    @property
    def has_appends(self) -> bool:
        """Whether rows have been appended since the partition was last rewritten."""
        return any(
            folder.endswith(f"{_APPENDED}-{self.number}") for folder in self.current
        )


def collect_partition_dates(df: DataFrame) -> set[str]:
    """Return the distinct partition dates in ``df``, formatted as in the folder names."""
    dates_df = df.select("event_date").distinct()
    return {
        date or _NULL_PARTITION
        for (date,) in dates_df.selectExpr("string(event_date)").collect()
    }


def in_date_partitions(dates: Collection[str]) -> Column:
    """Return a predicate matching the given partition dates, formatted as in the folder names."""
    return coalesce(col("event_date").cast("string"), lit(_NULL_PARTITION)).isin(*dates)


def is_clustered_by_date(df: DataFrame) -> bool:
    """Return whether ``df`` is large and would yield few files if written by date without a shuffle."""
    if estimate_size_bytes(df) < _SMALL_SIZE_BYTES:
        return False
    task_counts_df = (
        df.withColumn("task", spark_partition_id())
        .groupBy("event_date", "task")
        .count()
    )
    date_stats = (
        task_counts_df.groupBy("event_date").agg(count("*"), F.sum("count")).collect()
    )
    return (
        sum(
            num_tasks - _FILES_PER_DATE - num_rows / _ROWS_PER_FILE
            for _, num_tasks, num_rows in date_stats
        )
        < 0
    )


class DatePartitionedTable(Table):
    """A table partitioned by ``event_date`` and sorted by ``src_ip`` within each file.

    Parquet stores min/max statistics per page, so a filter on one source IP can skip almost all
    pages that don't contain it.
    """

    _write_options = {"parquet.page.row.count.limit": 2000}

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        super().__init__(spark, path, f"{schema}, event_date DATE", key, ["event_date"])
        self._order = ["event_date", "src_ip", *key]

    def _dates_in(self, folder: str) -> set[str]:
        names = files.names_in(self.spark, folder)
        return {
            name.removeprefix(_DATE_PREFIX)
            for name in names
            if name.startswith(_DATE_PREFIX)
        }

    def dates(self) -> set[str]:
        """Return the dates of the existing partitions, without listing their contents."""
        return self._dates_in(self._current())

    def _folders(self, dates: Collection[str]) -> dict[str, _PartitionFolders]:
        if not dates:
            return {}
        generation = self._current()
        versions_by_date = defaultdict(lambda: defaultdict(list))
        for path in files.glob_paths(
            self.spark, f"{generation}/{_DATE_PREFIX}{{{','.join(dates)}}}/[a-z]*"
        ):
            date, name = path.rpartition(_DATE_PREFIX)[2].split("/")
            kind, _, version = name.partition("-")
            if kind not in (_COMPACTED, _APPENDED):
                raise ValueError(
                    f"{path} is not of this table; import such rows into a new one"
                )
            versions_by_date[date][int(version)].append(
                f"{generation}/{_DATE_PREFIX}{date}/{name}"
            )
        return {
            date: _PartitionFolders(
                max(versions),
                versions.pop(max(versions)),
                list(chain(*versions.values())),
            )
            for date, versions in versions_by_date.items()
        }

    def on_dates(self, dates: Collection[str]) -> DataFrame:
        """Read the given date partitions without listing the files of any others."""
        folders = [
            folder
            for partition in self._folders(dates).values()
            for folder in partition.current
        ]
        return self._scan(*folders, basePath=self._current())

    def read(self, time_range: TimeRange = ALL_TIME) -> DataFrame:
        """Return the rows in a time range, listing only the partitions that overlap it."""
        return time_range.filter(
            self.on_dates(list(filter(time_range.touches, self.dates())))
        )

    @contextmanager
    def _drafted(self, rows: DataFrame) -> Iterator[str]:
        """Write rows by date to a hidden staging folder, yield its path and delete it on exit."""
        staging = files.ManagedFolder(self.spark, self.path, "_draft")
        try:
            self._write(rows, staging.path)
            yield staging.path
        finally:
            staging.remove()

    def _add(self, rows: DataFrame, generation: str | None = None) -> None:
        with self._drafted(rows) as staging_path:
            generation, dates = generation or self._current(), self._dates_in(
                staging_path
            )
            versions = {
                date: partition.number
                for date, partition in self._folders(dates).items()
            }
            files.make_folder(self.spark, generation)
            for date in dates:
                append_path = f"{generation}/{_DATE_PREFIX}{date}/{_APPENDED}-{versions.get(date, 0)}"
                files.move_folder_contents(
                    self.spark, f"{staging_path}/{_DATE_PREFIX}{date}", append_path
                )

    def _fill(
        self,
        generation: str,
        read_rows: Callable[[], DataFrame],
        is_checked: bool,
        replaced: Collection[str] = (),
    ) -> None:
        next_versions = {
            date: partition.number + 1
            for date, partition in self._folders(replaced).items()
        }
        with self._drafted(self._packed(read_rows())) as staging_path:
            if is_checked:
                self._check_copy(read_rows(), staging_path)
            files.make_folder(self.spark, generation)
            for date in sorted(self._dates_in(staging_path) | next_versions.keys()):
                # A partition that is now empty must still supersede its older folders.
                files.make_folder(self.spark, f"{staging_path}/{_DATE_PREFIX}{date}")
                compacted_path = f"{generation}/{_DATE_PREFIX}{date}/{_COMPACTED}-{next_versions.get(date, 0)}"
                files.rename(
                    self.spark, f"{staging_path}/{_DATE_PREFIX}{date}", compacted_path
                )

    def append_in_place(self, rows: DataFrame, generation: str | None = None) -> None:
        """Append new rows that are already clustered by date, without a shuffle."""
        self._add(self._conform(rows).sortWithinPartitions(*self._order), generation)

    def remove(self, keys_df: DataFrame, dates: Collection[str]) -> None:
        """Delete rows by key from the given dates, rewriting only the partitions that have a match."""
        if affected_dates := collect_partition_dates(
            self.on_dates(dates).join(keys_df, self._key, "left_semi")
        ):
            remaining_df = self.on_dates(affected_dates).join(
                keys_df, self._key, "left_anti"
            )
            self._fill(
                self._current(),
                lambda: remaining_df,
                is_checked=False,
                replaced=affected_dates,
            )

    def compact(self) -> None:
        """Compact the partitions that have appends, verifying the output before publishing it."""
        if dates := [
            date
            for date, partition in self._folders(self.dates()).items()
            if partition.has_appends
        ]:
            read_rows = partial(self.on_dates, dates)
            self._fill(self._current(), read_rows, is_checked=True, replaced=dates)

    def superseded(self) -> list[str]:
        """List the superseded table generations and partition versions, which the owner may delete."""
        partition_folders = (
            partition.superseded for partition in self._folders(self.dates()).values()
        )
        return list(chain(super().superseded(), *partition_folders))
