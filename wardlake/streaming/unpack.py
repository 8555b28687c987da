"""Parsing of raw responses into the landing zone feeds that other streaming jobs read."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from wardlake.operators.keys import stack
from wardlake.operators.ordering import add_row_number
from wardlake.runtime.scratch import materialize
from wardlake.runtime.threads import run_concurrently
from wardlake.schemas import FEED_SCHEMAS, RAW_RESPONSES
from wardlake.sinks.store import Store
from wardlake.sinks.tables import IndexedTable
from wardlake.sources.landing import Landing
from wardlake.sources.responses import open_responses, records
from wardlake.streaming.job import StreamJob
from wardlake.streaming.progress import BatchCounters, streamed_files
from wardlake.triage.ingest import quarantine_responses

# Upper bound on the records in one response, given Spark's 2 GB limit on string size.
_RECORDS_PER_RESPONSE = 1 << 30


def _unpack_with_arrival_seq(numbered: DataFrame, feed: str, zone: str) -> DataFrame:
    unpacked = records(
        numbered.withColumn("response_id", col("response_no")), feed, zone
    )
    arrival_seq = col("response_id") * _RECORDS_PER_RESPONSE + col("record_no")
    return unpacked.withColumn("arrival_seq", arrival_seq).drop(
        "response_id", "record_no"
    )


class UnpackResponsesJob(StreamJob):
    """Writes the records of each new valid response to its feed and quarantines failed responses.

    The output directory serves as a landing zone for the other jobs. Responses are numbered in
    arrival order, and ``arrival_seq`` combines that number with the record's position in the
    response. Device timestamps are converted from time zone ``zone`` to UTC. Each batch lists only
    its own files and checks for previously processed responses through a key index.
    """

    feeds = (RAW_RESPONSES,)

    def __init__(self, landing: Landing, path: str, zone: str = "UTC") -> None:
        super().__init__(landing, path)
        self._zone = zone
        self._feeds = Landing(self.spark, path)
        self._store = Store(self.spark, path, keeps_indexes=True)
        self._counted = BatchCounters(self.spark, f"{path}/state/counted")
        schema_and_key = "response_id BIGINT", ["response_id"]
        self._unpacked = IndexedTable(
            self.spark, f"{path}/state/unpacked", *schema_and_key
        )
        self._unpacked.keeps_index = True

    def source(self, landing: Landing) -> DataFrame:
        """Return the stream of raw responses."""
        return landing.stream(RAW_RESPONSES)

    def _numbered(self, responses: DataFrame, batch_id: int) -> DataFrame:
        """Number the responses within each feed, offset by the total from earlier batches."""
        offset = self._counted.after(batch_id - 1)["responses"] if batch_id else 0
        order_by = ["polled_at", "response_id"]
        numbered = materialize(
            add_row_number(responses, ["feed"], order_by, "response_no")
        )
        self._counted.fix(batch_id, lambda: {"responses": offset + numbered.count()})
        return numbered.withColumn("response_no", col("response_no") + offset)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Unpack the responses that were not processed by an earlier batch."""
        list_files = partial(streamed_files, self.spark, self.checkpoint, batch_id)
        parsed = open_responses(self.landing.with_empty_files(batch, list_files))
        new_responses = materialize(self._unpacked.unseen(parsed))
        numbered = self._numbered(new_responses.dropna(subset=["polled_at"]), batch_id)
        records_by_feed = {
            feed: _unpack_with_arrival_seq(numbered, feed, self._zone)
            for feed in FEED_SCHEMAS
        }
        run_concurrently(
            self.spark,
            lambda: self._feeds.deliver(records_by_feed, batch_id),
            lambda: quarantine_responses(self._store, new_responses),
        )
        # Mark responses as processed last, so a retry after a partial write still sees them as new.
        self._unpacked.append(numbered.select("response_id").distinct())

    def result(self) -> DataFrame:
        """Count the records and distinct events written so far, per feed and poll."""
        all_records = stack(
            self._feeds.read(feed).withColumn("feed", lit(feed))
            for feed in FEED_SCHEMAS
        )
        return all_records.groupBy("feed", "polled_at").agg(
            count("*").alias("records"), count_distinct("event_id").alias("events")
        )
