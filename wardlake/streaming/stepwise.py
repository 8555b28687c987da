"""Streaming jobs that read entire feeds and process a backlog in size-bounded steps.

Spark's batch size limits order files by modification time, which need not match poll order, and
Spark applies neither predicate pushdown nor column pruning to a batch. These jobs therefore stream
only the paths of new files and read the files directly. Large batches are split at poll
boundaries, so deduplication still keeps the first arrival.
"""

from abc import abstractmethod
from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, struct, timestamp_micros, unix_micros

from wardlake.operators.keys import stack
from wardlake.operators.ordering import with_cumulative_offsets
from wardlake.runtime import files
from wardlake.runtime.scratch import scratch_scope
from wardlake.sources.landing import Landing
from wardlake.streaming.job import StreamJob, union_feeds
from wardlake.streaming.progress import BatchCounters

STEP_BYTES = 1 << 36

# The driver collects only this many buckets per step, regardless of the number of polls.
_BUCKETS_PER_STEP = 16
_BATCH_PREFIX = "batch="
_BOUNDARY_PREFIX = "cut-"
_DONE_PREFIX = "done-"


def _is_polled_between(lower_bound: int | None, upper_bound: int | None) -> Column:
    polled_at = col("polled_at")
    in_range = lit(True)
    if lower_bound is not None:
        in_range &= polled_at > timestamp_micros(lit(lower_bound))
    if upper_bound is not None:
        in_range &= polled_at <= timestamp_micros(lit(upper_bound))
    return in_range


class StepwiseJob(StreamJob):
    """Processes about ``step_bytes`` of files per step, and replays only one step on restart.

    Steps are numbered from 0 across all batches. A poll is never split between steps, and every
    batch has at least one step.
    """

    def __init__(
        self, landing: Landing, path: str, step_bytes: int = STEP_BYTES
    ) -> None:
        super().__init__(landing, path)
        self._step_bytes = step_bytes
        self._backlogs = f"{self.checkpoint}/backlogs"
        self._taken = BatchCounters(self.spark, f"{self.checkpoint}/steps")

    @abstractmethod
    def step(self, polls: Mapping[str, DataFrame], step_no: int) -> None:
        """Update the output with the records from a range of polls. Must be idempotent."""

    def source(self, landing: Landing) -> DataFrame:
        """Return a stream of the new files in all of the job's feeds."""
        return union_feeds({feed: landing.stream_files(feed) for feed in self.feeds})

    def _find_cuts(self, records: Mapping[str, DataFrame]) -> list[int]:
        """Return step boundaries as poll times in microseconds, about one per ``step_bytes``."""
        file_info = struct("_metadata.file_path", "_metadata.file_size").alias("file")
        poll_sizes = (
            stack(df.select(file_info, "polled_at") for df in records.values())
            .groupBy("file")
            .agg(unix_micros(F.max("polled_at")).alias("poll"))
            .groupBy("poll")
            .agg(F.sum("file.file_size").alias("size"))
        )
        buckets = (
            with_cumulative_offsets(poll_sizes, ["poll"], col("size"), "before")
            .groupBy(floor(col("before") * _BUCKETS_PER_STEP / self._step_bytes))
            .agg(F.max("poll"), F.sum("size"))
        )
        boundaries, accumulated_bytes = [], 0
        for _, poll_time, size in sorted(buckets.collect())[:-1]:
            accumulated_bytes += size
            if accumulated_bytes >= self._step_bytes:
                boundaries = [*boundaries, poll_time]
                accumulated_bytes = 0
        return boundaries

    def _plan_backlog(self, batch_id: int, records: Mapping[str, DataFrame]) -> None:
        """Persist a large batch's step boundaries once, so that a retry runs the same steps."""
        if not files.exists(self.spark, f"{self._backlogs}/{_BATCH_PREFIX}{batch_id}"):
            with files.publish(
                self.spark, self._backlogs, f"{_BATCH_PREFIX}{batch_id}"
            ) as plan:
                files.make_folder(self.spark, plan.path)
                for boundary in self._find_cuts(records):
                    files.make_folder(
                        self.spark, f"{plan.path}/{_BOUNDARY_PREFIX}{boundary}"
                    )

    def _cuts(self, plan_path: str) -> list[int]:
        return list(
            files.list_numbered_folders(self.spark, plan_path, _BOUNDARY_PREFIX)
        )

    def _first_step(self, batch_id: int) -> int:
        """Return the batch's first step number.

        Uses the previous batch's counter, and falls back to summing the steps of earlier plans.
        """
        if counters := self._taken.after(batch_id - 1):
            return counters["steps"]
        plans = files.list_numbered_folders(self.spark, self._backlogs, _BATCH_PREFIX)
        return batch_id + sum(
            len(self._cuts(plan)) for n, plan in plans.items() if n < batch_id
        )

    def _read(self, new_files: list[Row]) -> dict[str, DataFrame]:
        return {
            feed: self.landing.read_files(
                feed, [file.path for file in new_files if file.feed == feed]
            )
            for feed in self.feeds
        }

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Run the batch's steps in poll order, skipping those already completed."""
        new_files = batch.collect()
        records = self._read(new_files)
        if sum(file.length for file in new_files) > self._step_bytes:
            self._plan_backlog(
                batch_id, {file.feed: records[file.feed] for file in new_files}
            )

        plan_path = f"{self._backlogs}/{_BATCH_PREFIX}{batch_id}"
        first_step = self._first_step(batch_id)
        boundaries = self._cuts(plan_path)
        self._taken.fix(batch_id, lambda: {"steps": first_step + len(boundaries) + 1})
        for step_no, bounds in enumerate(
            pairwise([None, *boundaries, None]), first_step
        ):
            done_marker = f"{plan_path}/{_DONE_PREFIX}{step_no}" if boundaries else None
            if done_marker and files.exists(self.spark, done_marker):
                continue
            in_range = _is_polled_between(*bounds)
            with scratch_scope(self.spark):
                self.step(
                    {feed: df.filter(in_range) for feed, df in records.items()}, step_no
                )
            if done_marker:
                files.make_folder(self.spark, done_marker)
