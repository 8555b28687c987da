"""Tracking of each batch's input files and offsets, without scanning the batch history."""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlake.runtime import files
from wardlake.sinks.batches import get_batch_folder, write_once
from wardlake.sources.landing import LandingBatch, Landing

logger = logging.getLogger(__name__)

_BATCHES = "batches"


def streamed_files(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """Return the ``path`` of each input file in a batch, for a stream with a single file source.

    Paths are read from the checkpoint's source log, the only place that records zero-byte files.
    """

    def read_log_offset(batch_no: int) -> int:
        offsets = files.read_text(spark, f"{checkpoint}/offsets/{batch_no}")
        return int(re.search(r'"logOffset":([0-9]+)', offsets)[1])

    first = read_log_offset(batch_id - 1) + 1 if batch_id else 0
    last = read_log_offset(batch_id)
    base_paths = (
        f"{checkpoint}/sources/0/{offset}" for offset in range(first, last + 1)
    )
    log_paths = [
        path if files.exists(spark, path) else f"{path}.compact" for path in base_paths
    ]
    entries = spark.read.schema("path STRING, batchId BIGINT").json(log_paths)
    return entries.filter(col("batchId").between(first, last)).select("path")


class BatchCounters:
    """Named counters that are committed once per batch and carried forward to the next batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._own: list[files.ManagedFolder] = []

    def after(self, batch_id: int) -> dict[str, int]:
        """Return the counters committed by a batch, or an empty dict before the first batch."""
        entries = files.names_in(self._spark, get_batch_folder(self._path, batch_id))
        return {
            name: int(value) for name, value in (entry.split("=") for entry in entries)
        }

    def fix(
        self, batch_id: int, compute: Callable[[], Mapping[str, int]]
    ) -> dict[str, int]:
        """Compute, commit and return the batch's counters. Retries reuse the committed values."""

        def write_counters(folder: str) -> None:
            for name, value in compute().items():
                files.make_folder(self._spark, f"{folder}/{name}={value}")

        if batch_folder := write_once(
            self._spark, self._path, batch_id, write_counters
        ):
            self._own.append(batch_folder)
            if len(self._own) > 2:
                self._own.pop(0).remove()
        return self.after(batch_id)


class DeliveryCursor:
    """Tracks numbered deliveries by checking for the next sequence numbers on each trigger.

    Only one offset per feed is tracked and earlier deliveries are never listed again, so the
    producer may delete them. The cursor waits at a gap in the sequence, so nothing is skipped.
    """

    def __init__(self, landing: Landing, feeds: Sequence[str], path: str) -> None:
        self._landing = landing
        self._feeds = feeds
        self._next = BatchCounters(landing.spark, path)

    def ticks(self) -> DataFrame:
        """Return a stream that emits one batch per trigger, which Spark replays if interrupted."""
        return self._landing.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )

    def _landed_from(self, feed: str, start: int) -> range:
        def delivery_exists(number: int) -> bool:
            return files.exists(
                self._landing.spark, self._landing.delivery(feed, number)
            )

        end = start + len(list(takewhile(delivery_exists, count(start))))
        if delivery_exists(end + 1):
            logger.warning(
                "waiting for the missing %s", self._landing.delivery(feed, end)
            )
        return range(start, end)

    def _advanced(self, previous: Mapping[str, int]) -> dict[str, int]:
        offsets, is_idle = {}, True
        for feed in self._feeds:
            start = (
                previous[feed]
                if feed in previous
                else self._landing.first_delivery(feed)
            )
            if start is not None:
                available = self._landed_from(feed, start)
                offsets |= {f"{feed}-from": available.start, feed: available.stop}
                is_idle &= not available
        return offsets | {_BATCHES: previous.get(_BATCHES, 0) + (not is_idle)}

    def take(self, tick: int) -> tuple[LandingBatch, int] | None:
        """Return the new deliveries for a tick and their batch ID, or None if there are none."""
        previous = self._next.after(tick - 1)
        offsets = self._next.fix(tick, lambda: self._advanced(previous))
        started_feeds = offsets.keys() & self._feeds
        ranges = {
            feed: range(offsets[f"{feed}-from"], offsets[feed])
            for feed in started_feeds
        }
        if not any(ranges.values()):
            return None
        landing_batch = LandingBatch(
            self._landing.spark, self._landing.path, numbers=ranges
        )
        return landing_batch, offsets[_BATCHES] - 1
