"""Base class for streaming jobs, with shared source, checkpoint and trigger handling."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlake.functions.times import POLL_SECONDS
from wardlake.operators.keys import stack
from wardlake.runtime import files
from wardlake.runtime.scratch import scratch_scope
from wardlake.sources.landing import Landing
from wardlake.streaming.progress import DeliveryCursor

logger = logging.getLogger(__name__)


def union_feeds(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union the streams, adding a ``feed`` column, so that data in any of them triggers a batch."""
    return stack(
        stream.withColumn("feed", lit(feed)) for feed, stream in streams.items()
    )


def require_positive_hours(hours: int) -> int:
    """Return ``hours``, raising ``ValueError`` unless it is a positive integer."""
    if isinstance(hours, bool) or not isinstance(hours, int) or hours < 1:
        raise ValueError(f"hours must be a whole number above 0, not {hours!r}")
    return hours


class StreamJob(ABC):
    """A streaming job that stores its output, state and checkpoint under ``path``.

    Spark replays an interrupted batch, so ``process`` must be idempotent. Every action on a batch
    rereads its source files, so jobs should materialize any DataFrame they use more than once.
    """

    feeds: tuple[str, ...]

    def __init__(self, landing: Landing, path: str) -> None:
        self.spark = landing.spark
        self.landing = landing
        self.path = path
        self.checkpoint = f"{path}/checkpoint"

    @abstractmethod
    def source(self, landing: Landing) -> DataFrame:
        """Return the input stream from the landing zone with only the required rows and columns."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the output with one micro-batch from the source."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's output."""

    def close(self) -> None:
        """Flush output buffered for later records. Call only after the feeds have ended."""

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch, batch_id)
        logger.info("batch %d is written to %s", batch_id, self.path)

    def _following_numbers(self) -> DataStreamWriter:
        cursor = DeliveryCursor(
            self.landing, self.feeds, f"{self.checkpoint}/deliveries"
        )

        def run_tick(_: DataFrame, tick: int) -> None:
            if batch := cursor.take(tick):
                landing_batch, batch_id = batch
                self._run_batch(self.source(landing_batch), batch_id)

        return cursor.ticks().writeStream.foreachBatch(run_tick)

    def _writer(self) -> DataStreamWriter:
        incompatible_dir = "sources" if self.landing.numbered else "deliveries"
        if files.exists(self.spark, f"{self.checkpoint}/{incompatible_dir}"):
            raise ValueError(f"{self.path} was started on another kind of landing")
        if self.landing.numbered:
            writer = self._following_numbers()
        else:
            writer = self.source(self.landing).writeStream.foreachBatch(self._run_batch)
        return writer.outputMode("update").option("checkpointLocation", self.checkpoint)

    def start(self, every_seconds: int = POLL_SECONDS) -> StreamingQuery:
        """Start the query in the background, resuming from the checkpoint if there is one."""
        return self._writer().trigger(processingTime=f"{every_seconds} seconds").start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._writer().trigger(availableNow=True).start().awaitTermination()
