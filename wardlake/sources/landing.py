"""The landing zone for feed records. Batch and streaming jobs read the same files."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from wardlake import schemas
from wardlake.operators.keys import stack
from wardlake.runtime import files
from wardlake.runtime.session import empty_dataframe
from wardlake.runtime.threads import run_concurrently
from wardlake.sinks.batches import get_batch_folder, list_batch_folders, write_once
from wardlake.sources.responses import (
    NO_MAX_FILE_AGE_OPTIONS,
    build_empty_file_responses,
    read_response_files,
)

_FEED_TABLES = {
    schemas.ALERT: "alert_feed",
    schemas.AUDIT: "http_audit",
    schemas.SENSOR: "sensor_feed",
    schemas.RAW_RESPONSES: "feed_responses",
}
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


@dataclass(frozen=True)
class Landing:
    """A landing zone with each feed at ``<path>/<table>.parquet``, a file or a directory tree.

    Files must land in poll order. Raw responses may instead be JSON files under ``responses``.

    Streams list and track every file unless ``numbered`` is set. In that case, each feed must be
    delivered in consecutively numbered ``batch=<n>`` folders, each of which appears atomically.
    """

    spark: SparkSession
    path: str
    numbered: bool = False

    def _table(self, feed: str) -> str:
        return f"{self.path}/{_FEED_TABLES[feed]}.parquet"

    def _json_folder(self, feed: str) -> str | None:
        folder = f"{self.path}/{feed}"
        uses_json = feed == schemas.RAW_RESPONSES and files.exists(self.spark, folder)
        return folder if uses_json else None

    def _folder(self, feed: str) -> str:
        return self._json_folder(feed) or self._table(feed)

    def delivery(self, feed: str, delivery_no: int) -> str:
        """Return the folder path of a feed's numbered delivery."""
        return get_batch_folder(self._folder(feed), delivery_no)

    def first_delivery(self, feed: str) -> int | None:
        """Return the lowest delivery number. Raise if the feed has files outside batch folders."""
        folder = self._folder(feed)
        visible_names = {
            name for name in files.names_in(self.spark, folder) if name[0] not in "._"
        }
        deliveries = list_batch_folders(self.spark, folder)
        if unexpected := visible_names - {
            basename(get_batch_folder(folder, number)) for number in deliveries
        }:
            raise ValueError(f"{min(unexpected)} in {folder} is no numbered delivery")
        return min(deliveries, default=None)

    def read(self, feed: str) -> DataFrame:
        """Read all landed records of a feed."""
        if folder := self._json_folder(feed):
            return read_response_files(self.spark, folder)
        reader = self.spark.read.schema(schemas.LANDING_SCHEMAS[feed])
        return reader.parquet(self._table(feed), recursiveFileLookup=True)

    def _watch(self, feed: str, file_format: str, schema: str) -> DataFrame:
        # Unlike a plain path, a glob can match a single file or a path that does not exist yet.
        glob_pattern = f"{self.path}/{{{_FEED_TABLES[feed]}}}.parquet"
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, **NO_MAX_FILE_AGE_OPTIONS
        )
        return reader.load(glob_pattern, file_format, schema)

    def stream(self, feed: str) -> DataFrame:
        """Stream a feed's records as they land, starting with the existing files."""
        if folder := self._json_folder(feed):
            return read_response_files(self.spark, folder, stream=True)
        return self._watch(feed, "parquet", schemas.LANDING_SCHEMAS[feed])

    def stream_files(self, feed: str) -> DataFrame:
        """Stream the ``path`` and ``length`` of a feed's files without reading their contents."""
        return self._watch(feed, "binaryFile", _BINARY_FILE_SCHEMA).select(
            "path", "length"
        )

    def read_files(self, feed: str, paths: Sequence[str]) -> DataFrame:
        """Read a feed's records from the given files."""
        schema = schemas.LANDING_SCHEMAS[feed]
        if not paths:
            return empty_dataframe(self.spark, schema)
        escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
        return self.spark.read.schema(schema).parquet(
            *escaped_paths, recursiveFileLookup=True
        )

    def with_empty_files(
        self, responses: DataFrame, list_files: Callable[[], DataFrame]
    ) -> DataFrame:
        """Add an empty response to a micro-batch for each zero-byte file from ``list_files``."""
        if self.numbered or not self._json_folder(schemas.RAW_RESPONSES):
            return responses
        return responses.union(build_empty_file_responses(list_files(), responses))

    def deliver(self, feeds: Mapping[str, DataFrame], delivery_no: int) -> None:
        """Write each feed's records atomically. Idempotent for a given delivery number."""
        writes = [
            partial(
                write_once,
                self.spark,
                self._table(feed),
                delivery_no,
                records.write.parquet,
            )
            for feed, records in feeds.items()
        ]
        run_concurrently(self.spark, *writes)

    def replay(
        self,
        archive: Mapping[str, DataFrame],
        num_deliveries: int,
        on_delivery: Callable[[], None],
    ) -> None:
        """Replay archived feeds in poll order, split into deliveries of equal duration."""
        if num_deliveries < 1:
            raise ValueError("a replay needs at least one delivery")
        poll_epoch = unix_seconds("polled_at")
        polls = stack(records.select("polled_at") for records in archive.values())
        min_epoch, max_epoch = (
            polls.agg(F.min(poll_epoch), F.max(poll_epoch)).fillna(0).first()
        )
        bounds = [
            min_epoch + (max_epoch + 1 - min_epoch) * n // num_deliveries
            for n in range(num_deliveries + 1)
        ]
        for delivery_no, interval in enumerate(pairwise(bounds)):
            start, end = (timestamp_seconds(lit(bound)) for bound in interval)
            in_interval = (col("polled_at") >= start) & (col("polled_at") < end)
            self.deliver(
                {feed: df.filter(in_interval) for feed, df in archive.items()},
                delivery_no,
            )
            on_delivery()


@dataclass(frozen=True)
class LandingBatch(Landing):
    """A single-batch view of a landing zone. Streams read only the deliveries in ``numbers``."""

    numbers: Mapping[str, range] = field(default_factory=dict)

    def _folders(self, feed: str) -> list[str]:
        folder = self._folder(feed)
        return [
            get_batch_folder(folder, number) for number in self.numbers.get(feed, ())
        ]

    def _watch(self, feed: str, file_format: str, schema: str) -> DataFrame:
        if folders := self._folders(feed):
            return self.spark.read.load(
                folders, file_format, schema, recursiveFileLookup=True
            )
        return empty_dataframe(self.spark, schema)

    def stream(self, feed: str) -> DataFrame:
        """Read the records in the feed's new deliveries, including zero-byte responses."""
        if self._json_folder(feed) and (folders := self._folders(feed)):
            return read_response_files(self.spark, *folders)
        return self._watch(feed, "parquet", schemas.LANDING_SCHEMAS[feed])
